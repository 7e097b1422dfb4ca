"""A tree-structured conditional random field with exact inference by sum-product message passing.

Every node has a hidden state. Its features define a unary potential per state, and the edge to its
parent defines a pairwise potential per pair of states. Inference is vectorised over nodes at the
same depth, across all trees in a batch.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from reelgauge.llm.learning import Adam, softmax


class Forest(NamedTuple):
    """A batch of trees.

    ``levels`` groups the nodes by depth, roots first. ``features`` has one row per feature.
    """

    parents: np.ndarray
    levels: list[np.ndarray]
    features: np.ndarray
    edge_kinds: np.ndarray


@dataclass(frozen=True)
class TreeModel:
    """A tree CRF whose weights are log potentials.

    Node weights are indexed by (feature, value, state), and edge weights by (edge kind, parent
    state, child state).
    """

    node_weights: np.ndarray
    edge_weights: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[Forest, np.ndarray]],
        n_values: int,
        n_states: int,
        n_steps: int = 400,
        l2_penalty: float = 3e-6,
        dropout: float = 0.25,
    ) -> "TreeModel":
        """Train by maximising the conditional likelihood of each forest's true node states.

        Each step applies feature dropout by setting random features to the last value, which must
        be reserved for this. A feature then stays predictive on pages that lack the features it
        usually co-occurs with.
        """
        rng = np.random.default_rng(0)
        n_features = len(batches[0][0].features)
        model = cls(
            np.zeros((n_features, n_values, n_states)),
            np.zeros((n_values, n_states, n_states)),
        )
        weights = [model.node_weights, model.edge_weights]
        optimiser = Adam(weights)
        for step in range(n_steps):
            forest, states = batches[step % len(batches)]
            dropout_mask = rng.random(forest.features.shape) < dropout
            features = np.where(dropout_mask, n_values - 1, forest.features)
            gradients = model.gradients(forest._replace(features=features), states)
            regularised = [
                grad + l2_penalty * weight for grad, weight in zip(gradients, weights)
            ]
            optimiser.step(regularised, rate=0.15 * (1 - step / n_steps))
        return model

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Return the node marginals and the pairwise parent-child marginals (0 at roots)."""
        scores = sum(
            table[values] for table, values in zip(self.node_weights, forest.features)
        )
        pairwise = self.edge_weights[forest.edge_kinds]
        # Upward pass: each node sends its subtree's log score for each state of its parent.
        for level in forest.levels[:0:-1]:
            joint = pairwise[level] + scores[level][:, None, :]
            message = np.logaddexp.reduce(joint, axis=2)
            pairwise[level] = np.exp(joint - message[:, :, None])
            np.add.at(scores, forest.parents[level], message)

        # Downward pass: each node receives its parent's belief, excluding its own upward message.
        roots = forest.levels[0]
        node_probs = np.empty_like(scores)
        node_probs[roots], pairwise[roots] = softmax(scores[roots], axis=1), 0
        for level in forest.levels[1:]:
            pairwise[level] *= node_probs[forest.parents[level]][:, :, None]
            node_probs[level] = pairwise[level].sum(axis=1)
        return node_probs, pairwise

    def gradients(self, forest: Forest, states: np.ndarray) -> list[np.ndarray]:
        """Return gradients of the mean negative log-likelihood: expected minus observed counts."""
        node_errors, edge_errors = self.marginals(forest)
        children = np.concatenate([np.zeros(0, int), *forest.levels[1:]])
        node_errors[np.arange(len(states)), states] -= 1
        edge_errors[children, states[forest.parents[children]], states[children]] -= 1
        node_grads = np.zeros_like(self.node_weights)
        edge_grads = np.zeros_like(self.edge_weights)
        for table, values in zip(node_grads, forest.features):
            for state, errors in enumerate(node_errors.T):
                table[:, state] = np.bincount(values, errors, len(table))
        np.add.at(edge_grads, forest.edge_kinds, edge_errors)
        return [node_grads / len(states), edge_grads / len(states)]
