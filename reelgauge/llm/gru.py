"""A bidirectional GRU for byte-level sequence labelling, implemented in NumPy.

Inputs are byte codes with shape (time, batch). The forward and reverse directions are stacked on
one axis, so a single set of array operations advances both by one time step.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from reelgauge.llm.learning import Adam, softmax

# Padding code for short sequences. It closes the update gate, leaving the hidden state unchanged.
PADDING = 256
_N_CODES = 257
_RESET, _UPDATE, _CANDIDATE = range(3)
_CLOSED_GATE_LOGIT = -40.0


def pad_sequences(sequences: Sequence[bytes], length: int) -> np.ndarray:
    """Pad sequences of at most ``length`` bytes into a (time, batch) matrix."""
    padded = b"".join(sequence.ljust(length) for sequence in sequences)
    codes = (
        np.frombuffer(padded, np.uint8).reshape(-1, length).T.astype(np.intp, order="C")
    )
    codes[np.arange(length)[:, None] >= [len(sequence) for sequence in sequences]] = (
        PADDING
    )
    return codes


@dataclass(frozen=True)
class ByteGru:
    """GRU weights by gate and direction: ``inputs`` per code, ``recurrent`` per hidden unit."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(cls, n_units: int, n_labels: int, rng: np.random.Generator) -> "ByteGru":
        def sample(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        inputs = sample(0.5, 3, 2, _N_CODES, n_units)
        # Bias the update gate towards long memory: each byte replaces about 20% of the state.
        inputs[_UPDATE] -= 0.7
        inputs[_UPDATE, :, PADDING] = _CLOSED_GATE_LOGIT
        scale = n_units**-0.5
        recurrent = sample(scale / 2, 3, 2, n_units, n_units)
        return cls(
            inputs,
            recurrent,
            sample(scale, 2, n_labels, n_units),
            sample(0, n_labels, 1),
        )

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.outputs, self.bias]

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Return label probabilities with shape (time, label, batch); padded positions are 0."""
        direction_logits = np.stack(
            [self._votes(state) for state, _, _ in self._steps(codes)]
        )
        return self._label(direction_logits, codes)

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
        states, gates, hidden_proj = map(np.stack, zip(*self._steps(codes)))
        mask = (codes != PADDING).astype(states.dtype)
        d_logits = self._label(self._votes(states), codes)
        d_logits[:, labels, np.arange(len(labels))] -= mask
        d_logits /= mask.sum()
        d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_state_from_outputs = d_direction_logits.swapaxes(2, 3) @ self.outputs

        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
        reset, update, candidate = gates.swapaxes(0, 1)
        # Derivatives of the hidden state with respect to each gate's pre-activation.
        d_gates = np.empty_like(gates)
        d_gates[:, _CANDIDATE] = update * (1 - candidate**2)
        d_gates[:, _UPDATE] = (candidate - prev_states) * 2 * update * (1 - update)
        d_gates[:, _RESET] = (
            d_gates[:, _CANDIDATE] * hidden_proj * 2 * reset * (1 - reset)
        )

        recurrent_t = np.ascontiguousarray(self.recurrent.swapaxes(2, 3))
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = np.zeros_like(states[0])
        for step in reversed(range(len(codes))):
            d_state += d_state_from_outputs[step]
            d_gates[step] *= d_state
            d_hidden_proj = d_gates[step].copy()
            d_hidden_proj[_CANDIDATE] *= reset[step]
            d_recurrent += prev_states[step].swapaxes(1, 2) @ d_hidden_proj
            d_state = d_state * (1 - update[step]) + (d_hidden_proj @ recurrent_t).sum(
                axis=0
            )

        n_units = states.shape[-1]
        indices = np.stack(list(self._input_rows(codes)))[
            ..., None
        ] * n_units + np.arange(n_units)
        d_inputs = np.bincount(indices.ravel(), d_gates.ravel(), self.inputs.size)
        return [
            d_inputs.reshape(self.inputs.shape),
            d_recurrent,
            (d_direction_logits @ states).sum(axis=0),
            d_logits.sum(axis=(0, 2))[:, None],
        ]

    def train(
        self, batches: Sequence[tuple[np.ndarray, np.ndarray]], lr: float = 0.03
    ) -> None:
        """Run one Adam step per (codes, labels) batch, with linear learning rate decay."""
        optimiser = Adam(self.weights)
        for step, (codes, labels) in enumerate(batches):
            optimiser.step(
                self.gradients(codes, labels), lr * (1 - step / len(batches))
            )

    @staticmethod
    def _input_rows(codes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each step's row indices into the flattened ``inputs``, by gate and direction."""
        offsets = np.arange(6).reshape(3, 2, 1) * _N_CODES
        return (
            step_codes + offsets
            for step_codes in np.stack([codes, codes[::-1]], axis=1)
        )

    def _steps(
        self, codes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Run the forward pass one time step at a time.

        Yield the new hidden state, the gate activations, and the candidate's hidden-state
        projection before the reset gate is applied.
        """
        n_units = self.inputs.shape[-1]
        embeddings = self.inputs.reshape(-1, n_units)
        state = np.zeros((2, codes.shape[1], n_units), embeddings.dtype)
        for rows in self._input_rows(codes):
            gates = embeddings.take(rows, axis=0)
            hidden_proj = state @ self.recurrent
            # (1 + tanh(x)) / 2 equals sigmoid(2x) and is much faster to compute.
            sigmoid_gates = gates[:_CANDIDATE]
            sigmoid_gates += hidden_proj[:_CANDIDATE]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate = gates[_CANDIDATE]
            candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
            np.tanh(candidate, out=candidate)
            delta = candidate - state
            delta *= gates[_UPDATE]
            state = np.add(delta, state, out=delta)
            yield state, gates, hidden_proj[_CANDIDATE]

    def _votes(self, states: np.ndarray) -> np.ndarray:
        return self.outputs @ states.swapaxes(-1, -2)

    def _label(self, direction_logits: np.ndarray, codes: np.ndarray) -> np.ndarray:
        logits = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias
        return softmax(logits, axis=1) * (codes != PADDING)[:, None]
