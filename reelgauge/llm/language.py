"""Identify languages with a bidirectional GRU over UTF-8 bytes.

The network classifies every byte of a text. Texts are split into consecutive windows that are
processed in batches, so one very long text needs no more memory than many short ones. A document's
probabilities are the mean over all its bytes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched as in_groups

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    substring,
    when,
    xxhash64,
)

from reelgauge.llm.gru import ByteGru, pad_sequences
from reelgauge.llm.workers import apply_batch_udf, with_struct_fields
from reelgauge.operators.groups import top_k_per_group
from reelgauge.operators.joins import prepare_join_side

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang_pred string, score double"
SPANS_TYPE = "array<struct<start: bigint, length: bigint, lang: string>>"
WINDOW_BYTES = 256
# Small enough for the arrays of one time step to fit in the CPU cache.
_INFERENCE_BATCH_SIZE = 512
_PASSAGE_BYTES = 1024
_TRAINING_WINDOW_BYTES = 48
_TRAINING_BATCH_SIZE = 96


def _encode_if_has_letters() -> Column:
    """Return ``text`` as UTF-8 bytes, or empty bytes if it contains no letters."""
    return when(col("text").rlike(r"\p{L}"), col("text")).otherwise("").cast("binary")


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: ByteGru | None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        docs_per_language: int = 1000,
        max_docs: int = 50_000,
        n_units: int = 16,
        n_steps: int = 300,
    ) -> "LanguageModel":
        """Train on ``text`` and ``lang``, skipping rows with a null language or no letters.

        The training sample is one passage of up to 1 KB per document, from at most
        ``docs_per_language`` documents per language and ``max_docs`` in total. Documents and
        passages are sampled by text hash, so the model does not depend on input partitioning.
        """
        passages = _sample_passages(docs, docs_per_language, max_docs)
        languages = tuple(sorted(passages))
        if not languages:
            return cls((), None)
        rng = np.random.default_rng(0)
        network = ByteGru.random(n_units, len(languages), rng)
        passages_by_label = [passages[language] for language in languages]
        network.train(
            [_sample_training_batch(passages_by_label, rng) for _ in range(n_steps)]
        )
        return cls(languages, network)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each UTF-8 text and its mean-pooled probability."""
        # Column 0 is "undetermined", which argmax selects when no bytes were classified.
        totals = np.zeros((len(texts), 1 + len(self.languages)))
        for text_indices, probabilities in self._label_windows(texts):
            np.add.at(totals[:, 1:], list(text_indices), probabilities.sum(axis=0).T)
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            totals.argmax(axis=1)
        )
        scores = totals.max(axis=1) / np.maximum(totals.sum(axis=1), 1e-9)
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores)], ["lang_pred", "score"]
        )

    def spans(self, texts: pa.Array) -> pa.Array:
        """Split each UTF-8 text into contiguous byte spans with the same predicted language."""
        labels = [[] for _ in range(len(texts))]
        for text_indices, probabilities in self._label_windows(texts):
            predictions = probabilities.argmax(axis=1).T
            valid_masks = probabilities.any(axis=1).T
            for text_idx, window_labels, valid_mask in zip(
                text_indices, predictions, valid_masks
            ):
                labels[text_idx].append(window_labels[valid_mask])
        span_type = pa.struct(
            {"start": pa.int64(), "length": pa.int64(), "lang": pa.string()}
        )
        return pa.array(
            [self._runs(windows) for windows in labels], pa.list_(span_type)
        )

    def _runs(self, labels_by_window: list[np.ndarray]) -> list[tuple[int, int, str]]:
        labels = np.concatenate([np.zeros(0, int), *labels_by_window])
        starts = np.flatnonzero(np.diff(labels, prepend=-1))
        lengths = np.diff(starts, append=len(labels))
        return [
            (start, length, self.languages[labels[start]])
            for start, length in zip(starts, lengths)
        ]

    def _label_windows(
        self, texts: pa.Array
    ) -> Iterator[tuple[Sequence[int], np.ndarray]]:
        """Yield the source text indices and per-byte probabilities for each batch of windows."""
        windows = (
            (text_idx, text[start : start + WINDOW_BYTES])
            for text_idx, text in enumerate(texts.to_pylist() if self.network else ())
            for start in range(0, len(text), WINDOW_BYTES)
        )
        for batch in in_groups(windows, _INFERENCE_BATCH_SIZE):
            text_indices, sequences = zip(*batch)
            padded = pad_sequences(sequences, max(map(len, sequences)))
            yield text_indices, self.network.probabilities(padded)


def _sample_passages(
    docs: DataFrame, docs_per_language: int, max_docs: int
) -> dict[str, list[bytes]]:
    """Collect a sample of training passages, stratified by language.

    Each language is downsampled to about twice its quota during the scan to avoid task skew.
    """
    labeled_df = docs.filter("lang IS NOT NULL").select("lang", "text")
    lang_counts_df = prepare_join_side(
        labeled_df.groupBy("lang").count(), octet_length("lang")
    )
    sampled_df = (
        labeled_df.join(lang_counts_df, "lang")
        .filter(pmod(xxhash64("text"), "count") < 2 * docs_per_language)
        .select(
            "lang",
            F.hash("text").alias("draw"),
            _encode_if_has_letters().alias("bytes"),
        )
        .filter(F.length("bytes") > 0)
    )
    start = pmod("draw", greatest(F.length("bytes") - _PASSAGE_BYTES, lit(0)) + 1) + 1
    passages_df = sampled_df.withColumn(
        "cut", substring("bytes", start, _PASSAGE_BYTES)
    ).drop("bytes")
    top_k_df = top_k_per_group(
        passages_df.distinct(), ["lang"], ["draw", "cut"], docs_per_language
    )
    passages_by_language = {}
    for row in top_k_df.orderBy("place", "lang").limit(max_docs).collect():
        passages_by_language.setdefault(row.lang, []).append(bytes(row.cut))
    return passages_by_language


def _sample_training_batch(
    passages_by_label: Sequence[Sequence[bytes]], rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample a batch of random windows from random passages, choosing languages uniformly."""
    labels = rng.integers(len(passages_by_label), size=_TRAINING_BATCH_SIZE)
    windows = []
    for label, (passage_frac, offset_frac) in zip(labels, rng.random((len(labels), 2))):
        passage = passages_by_label[label][
            int(passage_frac * len(passages_by_label[label]))
        ]
        start = int(offset_frac * max(len(passage) - _TRAINING_WINDOW_BYTES, 0))
        windows.append(passage[start : start + _TRAINING_WINDOW_BYTES])
    return pad_sequences(windows, _TRAINING_WINDOW_BYTES), labels


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the ``lang_pred`` column and its probability, ``score``.

    Predictions use the full ``text`` and no other column. A text that is null or has no letters
    gets ``und`` with a score of 0, as does every text if the model had no training data. Ties are
    broken alphabetically. Rows are processed independently, so duplicates are preserved.
    """
    prediction = apply_batch_udf(
        docs, model.predict, PREDICTION_SCHEMA, _encode_if_has_letters()
    )
    return with_struct_fields(docs, prediction, PREDICTION_SCHEMA)


def find_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``spans``: the byte ranges of each language in a text, empty if ``und``."""
    return docs.withColumn(
        "spans",
        apply_batch_udf(docs, model.spans, SPANS_TYPE, _encode_if_has_letters()),
    )
