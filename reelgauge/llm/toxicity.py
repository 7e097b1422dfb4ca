"""Score toxicity by comparing a text's likelihood under toxic and non-toxic language models.

Spark counts the n-grams in a labelled sample. The per-word log-likelihood ratio is calibrated to a
probability with a logistic curve. The curve is fitted on out-of-fold scores, so each text is scored
by models that were not trained on it.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count_if,
    element_at,
    expr,
    inline,
    lit,
    octet_length,
    pmod,
    tanh,
)

from reelgauge.llm.corpus import document_key, or_empty
from reelgauge.llm.hashing import chain_hashes, hash_words, lengths_to_offsets
from reelgauge.llm.kneser_ney import PAIR_DISCOUNT, NgramCounts, KneserNey, lag_words
from reelgauge.llm.learning import fit_logistic_curve
from reelgauge.llm.workers import apply_batch_udf
from reelgauge.operators.groups import spread, union_all
from reelgauge.operators.joins import prepare_join_side
from reelgauge.storage.lineage import materialize, materialize_measured

THRESHOLD = 0.3
N_FOLDS = 3
_PADDING_WORDS = 50
_SAMPLE_TASKS = 16
# Fractions of the sample's size limits allocated to non-toxic and toxic texts.
_CLASS_SHARES = (0.75, 0.25)
_ASCII_SYMBOLS_TO_SPACES = bytes(
    b if b > 0x7F or chr(b).isalnum() else ord(" ") for b in range(256)
)
_NON_ASCII_SYMBOLS = r"[^\x00-\x7F\p{L}\p{N}\p{M}]+"


def _tokenize_and_hash(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the lowercased alphanumeric tokens and the token count per text."""
    lowercased = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SYMBOLS, " "
    )
    cleaned = [
        raw.translate(_ASCII_SYMBOLS_TO_SPACES)
        for raw in lowercased.cast("binary").to_pylist()
    ]
    return hash_words(pa.array(cleaned, pa.binary()).view(pa.string()))


def _trigrams(texts: pa.Array) -> pa.ListArray:
    words, lengths = _tokenize_and_hash(texts)
    columns = [lag_words(words, lengths, lag).view(np.int64) for lag in (2, 1, 0)]
    trigrams = pa.StructArray.from_arrays(columns, ["earlier", "previous", "word"])
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), trigrams)


def _log_likelihood_ratio(docs: DataFrame, models: KneserNey) -> Column:
    def compare_likelihoods(texts: pa.Array) -> pa.Array:
        return pa.array(models.log_ratios(*_tokenize_and_hash(texts), _PADDING_WORDS))

    return apply_batch_udf(docs, compare_likelihoods, "double", or_empty("text"))


@dataclass(frozen=True)
class ToxicityModel:
    models: KneserNey
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_docs: int = 100_000,
        max_bytes: int = 2**25,
    ) -> "ToxicityModel":
        """Train on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

        The sample is limited to ``max_docs`` distinct, untruncated texts and ``max_bytes`` of text,
        which also bounds the model size. Other labels and null ids are ignored, and a text with
        both labels counts in both classes. If only one class is present, the model always predicts
        it; with no labels, it always predicts non-toxic.
        """
        sample, class_sizes = _sample_by_class(docs, labels, max_docs, max_bytes)
        counts = _FoldCounts.count(sample)
        if not all(class_sizes):
            return cls(counts.without(N_FOLDS), 0.0, 20.0 if class_sizes[1] else -20.0)

        out_of_fold = []
        for fold in range(N_FOLDS):
            ratio = _log_likelihood_ratio(sample, counts.without(fold)).alias("ratio")
            out_of_fold.append(
                sample.filter(col("fold") == fold).select(ratio, "toxic").toArrow()
            )
        ratios, toxic = (
            column.to_numpy() for column in pa.concat_tables(out_of_fold).columns
        )
        # Reweight to the original class proportions, as classes were sampled at different rates.
        weights = (np.array(class_sizes) / np.bincount(toxic, minlength=2).clip(1))[
            toxic
        ]
        calibration = fit_logistic_curve(
            ratios, toxic, weights * len(toxic) / sum(class_sizes)
        )
        return cls(counts.without(N_FOLDS), *calibration)

    def score(self, docs: DataFrame) -> Column:
        """Return a column with the probability that each ``text`` in ``docs`` is toxic."""
        return (
            1
            + tanh(
                (self.slope * _log_likelihood_ratio(docs, self.models) + self.intercept)
                / 2
            )
        ) / 2


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace a ``score`` column with the toxicity of the full ``text``, from 0 to 1.

    A null text or one with no tokens scores like a text of out-of-vocabulary words. Rows are scored
    independently, so duplicates are preserved and identical texts get the same score.
    """
    return docs.withColumn("score", model.score(docs))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(model.score(docs) < threshold)


def _sample_by_class(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_bytes: int
) -> tuple[DataFrame, list[int]]:
    """Return a stratified sample taken in text hash order, and the class sizes before sampling."""
    texts = docs.select(
        "doc_id", document_key().alias("doc_key"), or_empty("text").alias("text")
    )
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    labelled, class_sizes = materialize_measured(
        texts.select("doc_id", "doc_key", octet_length("text").alias("n_bytes"))
        .join(valid_labels.distinct(), "doc_id")
        .groupBy("toxic", "n_bytes", "doc_key.text_hash")
        .agg(F.min("doc_key").alias("doc_key")),
        ordinary=count_if(col("toxic") == 0),
        toxic=count_if(col("toxic") == 1),
    )
    cumulative_bytes = F.sum("n_bytes").over(
        Window.partitionBy("toxic").orderBy("text_hash")
    )
    sampled_keys = [
        # Exclude oversized texts so that a single one cannot exhaust its class's byte budget.
        labelled.filter(
            (col("toxic") == label) & (col("n_bytes") <= share * max_bytes / 4)
        )
        .orderBy("text_hash")
        .limit(max(int(share * max_docs), 1))
        .withColumn("so_far", cumulative_bytes)
        .filter(col("so_far") <= share * max_bytes)
        .select("doc_key", "toxic")
        for label, share in enumerate(_CLASS_SHARES)
    ]
    fold = pmod("doc_key.text_hash", lit(N_FOLDS)).cast("int").alias("fold")
    sample = texts.join(prepare_join_side(union_all(*sampled_keys)), "doc_key").select(
        "text", "toxic", fold
    )
    sample = materialize(spread(sample.distinct(), _SAMPLE_TASKS))
    return sample, [class_sizes["ordinary"], class_sizes["toxic"]]


@dataclass(frozen=True)
class _FoldCounts:
    """Continuation counts with each fold held out in turn, followed by the full-sample counts."""

    words: NgramCounts
    followers: NgramCounts
    pairs: NgramCounts
    pair_words: np.ndarray

    @classmethod
    def count(cls, sample: DataFrame) -> "_FoldCounts":
        """Count n-grams, tracking the (class, fold) pairs each occurs in as a ``seen`` bitmask."""
        schema = "array<struct<earlier: bigint, previous: bigint, word: bigint>>"
        trigrams = sample.select(
            expr(f"shiftleft(1, toxic * {N_FOLDS} + fold)").alias("seen"),
            apply_batch_udf(sample, _trigrams, schema, "text").alias("trigrams"),
        ).select("seen", inline("trigrams"))
        seen_mask = bit_or("seen").alias("seen")
        training_masks = [
            (2**N_FOLDS - 1 & ~(1 << fold)) << label * N_FOLDS
            for fold in range(N_FOLDS + 1)
            for label in (0, 1)
        ]
        count_exprs = [
            count_if(col("seen").bitwiseAND(mask) != 0) for mask in training_masks
        ]
        counts = array(*count_exprs).cast("array<int>").alias("counts")
        bigrams = materialize(
            trigrams.groupBy("earlier", "previous", "word")
            .agg(seen_mask)
            .groupBy("previous", "word")
            .agg(seen_mask, counts)
        )
        unpadded = bigrams.filter("previous != 0")
        total = element_at("counts", -2) + element_at("counts", -1)
        words, _ = _collect_counts(bigrams.groupBy("word").agg(counts))
        followers, _ = _collect_counts(unpadded.groupBy("previous").agg(counts))
        return cls(
            words,
            followers,
            *_collect_counts(unpadded.filter(total > PAIR_DISCOUNT).drop("seen")),
        )

    def without(self, fold: int) -> KneserNey:
        tables = (self.words, self.followers, self.pairs)
        training_counts = (
            NgramCounts(table.keys, table.by_class[:, fold]) for table in tables
        )
        return KneserNey.from_counts(*training_counts, self.pair_words)


def _collect_counts(df: DataFrame) -> tuple[NgramCounts, np.ndarray]:
    """Collect counts and their words, sorted by n-gram hash. The sample size bounds the result."""
    *word_columns, counts = df.toArrow().columns
    words = np.stack([column.to_numpy() for column in word_columns]).view(np.uint64)
    keys = reduce(chain_hashes, words)
    order = keys.argsort()
    by_class = pc.list_flatten(counts).to_numpy().reshape(-1, N_FOLDS + 1, 2)
    return NgramCounts(keys[order], by_class[order]), words[:, order]
