"""Interpolated Kneser-Ney bigram models for non-toxic and toxic text.

All counts are continuation counts: an n-gram is counted once per distinct preceding word, so
duplicated passages do not inflate them. The two classes share their backoff counts. An n-gram's
discounted count is split between the classes in the same proportions as its lower-order backoff
n-gram, unless there is enough evidence to estimate its own split. Rare n-grams and purely topical
differences therefore have little effect on the likelihood ratio.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from reelgauge.llm.hashing import chain_hashes, positions_in_segments
from reelgauge.llm.learning import sigmoid

WORD_DISCOUNT = 0.75
# Singleton bigrams are discounted to zero, so they do not need to be stored.
PAIR_DISCOUNT = 1
# Cap on the effective sample size, because occurrences cluster by topic and language.
_MAX_TRIALS = 40
# Evidence, in nats, at which an n-gram's own class shares and the backoff's are weighted equally.
_HALF_WEIGHT_EVIDENCE = 8.0


class NgramCounts(NamedTuple):
    """Sorted n-gram hashes with their non-toxic and toxic counts."""

    keys: np.ndarray
    by_class: np.ndarray


def lag_words(words: np.ndarray, lengths: np.ndarray, offset: int) -> np.ndarray:
    """Return the word ``offset`` positions earlier in the same text, or 0 if there is none."""
    return np.where(
        positions_in_segments(lengths) >= offset, np.roll(words, offset), np.uint64(0)
    )


def _find_key_indices(keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Return each lookup key's index in the sorted ``keys``, or ``len(keys)`` if it is missing."""
    if not len(keys):
        return np.zeros(len(lookup_keys), np.intp)
    indices = keys.searchsorted(lookup_keys)
    return np.where(keys.take(indices, mode="clip") == lookup_keys, indices, len(keys))


def _smooth_class_shares(class_counts: np.ndarray, backoff: np.ndarray) -> np.ndarray:
    """Estimate each n-gram's class shares, shrinking toward ``backoff`` when evidence is weak."""
    totals = class_counts.sum(axis=1, keepdims=True)
    observed = class_counts / np.maximum(totals, 1)
    kl_divergence = (observed * np.log(np.maximum(observed, 1e-12) / backoff)).sum(
        1, keepdims=True
    )
    effective_trials = totals * _MAX_TRIALS / (totals + _MAX_TRIALS)
    weight = sigmoid(effective_trials * kl_divergence - _HALF_WEIGHT_EVIDENCE)
    return backoff + weight * ((class_counts + backoff) / (totals + 1) - backoff)


@dataclass(frozen=True)
class KneserNey:
    """Two-class bigram model. Each table has a column per class and a last row for unseen keys."""

    words: np.ndarray
    word_probabilities: np.ndarray
    backoff_weights: np.ndarray
    pairs: np.ndarray
    pair_probabilities: np.ndarray

    @classmethod
    def from_counts(
        cls,
        words: NgramCounts,
        successors: NgramCounts,
        pairs: NgramCounts,
        pair_words: np.ndarray,
    ) -> "KneserNey":
        """Build the model from unigram and bigram continuation counts.

        ``successors`` counts the distinct words that follow each word. ``pair_words`` holds the
        first and second word hashes of each bigram in ``pairs``.
        """
        counts = np.vstack([words.by_class, [0, 0]])
        totals = counts.sum(axis=1, keepdims=True)
        prior = (counts.sum(axis=0) + 1) / (counts.sum() + 2)
        word_shares = _smooth_class_shares(counts, prior)
        # Redistribute the discounted mass uniformly across the vocabulary.
        word_mass = (
            word_shares * np.maximum(totals - WORD_DISCOUNT, 0) + prior * WORD_DISCOUNT
        )

        context_idx, target_idx = (
            _find_key_indices(words.keys, hashes) for hashes in pair_words
        )
        discounted_counts = np.maximum(
            pairs.by_class.sum(axis=1, keepdims=True) - PAIR_DISCOUNT, 0
        )
        pair_mass = (
            _smooth_class_shares(pairs.by_class, word_shares[target_idx])
            * discounted_counts
        )
        backoff_counts = np.zeros(len(counts))
        backoff_counts[_find_key_indices(words.keys, successors.keys)] = (
            successors.by_class.sum(axis=1)
        )
        backoff_mass = np.maximum(PAIR_DISCOUNT * backoff_counts, 1)[:, None] * prior
        context_mass = backoff_mass.copy()
        np.add.at(context_mass, context_idx, pair_mass)
        return cls(
            words.keys,
            (word_mass / word_mass.sum(axis=0)).astype(np.float32),
            (backoff_mass / context_mass).astype(np.float32),
            pairs.keys,
            np.vstack([pair_mass / context_mass[context_idx], [0, 0]]).astype(
                np.float32
            ),
        )

    def probabilities(self, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the per-class P(word | previous word) for every word in a batch of texts."""
        word_idx = _find_key_indices(self.words, words)
        context_idx = np.where(
            positions_in_segments(lengths) > 0, np.roll(word_idx, 1), len(self.words)
        )
        pair_idx = _find_key_indices(
            self.pairs, chain_hashes(lag_words(words, lengths, 1), words)
        )
        unigram_probs = self.word_probabilities.take(word_idx, axis=0)
        backoff_probs = self.backoff_weights.take(context_idx, axis=0) * unigram_probs
        return self.pair_probabilities.take(pair_idx, axis=0) + backoff_probs

    def log_ratios(
        self, words: np.ndarray, lengths: np.ndarray, padding: int
    ) -> np.ndarray:
        """Return each text's toxic vs. non-toxic log-likelihood ratio, averaged per word.

        ``padding`` unknown words are added to every text to stabilize the ratio for short texts.
        """
        non_toxic_log_probs, toxic_log_probs = np.log(
            self.probabilities(words, lengths)
        ).T
        text_idx = np.repeat(np.arange(len(lengths)), lengths)
        oov_log_ratio = np.diff(np.log(self.word_probabilities[-1]))
        totals = (
            np.bincount(text_idx, toxic_log_probs - non_toxic_log_probs, len(lengths))
            + padding * oov_log_ratio
        )
        return totals / (lengths + padding)
