"""Binary classifier, trained on labelled pairs, that predicts whether two titles are the same work."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    contains,
    exp,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    when,
)

from reelgauge.functions.evaluation import pushdown_barrier
from reelgauge.functions.spellings import sorted_words, spelling, extract_release_year
from reelgauge.functions.text import trigram_similarity
from reelgauge.functions.titles import sequel_key
from reelgauge.operators.groups import spread
from reelgauge.operators.tallies import WEIGHT_COLUMN, tally
from reelgauge.storage.lineage import materialize_measured
from reelgauge.storage.sinks import create_literal_df, read_parquet, overwrite_parquet

_MODEL_SCHEMA = "feature string, weight double"
_MAX_EDITS = 6
_LETTERS_PER_TYPO = 4
# Fall back to key equality when the training data does not contain both classes.
_DEFAULT_WEIGHTS = {"constant": -2.0, "keys_equal": 4.0}


def _add_comparison_columns(pairs: DataFrame) -> DataFrame:
    """Precompute the expensive comparisons between ``review_title`` and ``catalog_title``."""
    review_title = col("review_title")
    catalog_title = col("catalog_title")
    names = col("first.name"), col("second.name")
    return (
        spread(pairs)
        .withColumns(
            {
                "first": spelling(review_title),
                "second": spelling(catalog_title),
                "keys_equal": sequel_key(review_title) == sequel_key(catalog_title),
                "same_words": sorted_words(review_title) == sorted_words(catalog_title),
                "years_differ": extract_release_year(review_title)
                != extract_release_year(catalog_title),
            }
        )
        .withColumns(
            {
                "edits": levenshtein(*names, _MAX_EDITS),
                "overlap": trigram_similarity(*names),
            }
        )
    )


def _build_features() -> dict[str, Column]:
    """Build feature expressions over the output of ``_add_comparison_columns``.

    Values lie in [0, 1] and are discretized so that pairs can be aggregated into weighted rows.
    """
    numbers = col("first.numbers"), col("second.numbers")
    names = col("first.name"), col("second.name")
    # Reordered words count as one edit. A distance that is large for the name's length gets the maximum.
    is_minor_edit = col("edits").between(
        0, greatest(*map(length, names)) / _LETTERS_PER_TYPO
    )
    edits = when(is_minor_edit, col("edits")).otherwise(_MAX_EDITS)
    edits = when(col("same_words"), least(edits, lit(1))).otherwise(edits)
    same_numbers = numbers[0] == numbers[1]
    features = {
        "constant": lit(1),
        "keys_equal": col("keys_equal"),
        "years_differ": col("years_differ"),
        "name_edits": edits / _MAX_EDITS,
        "name_overlap": F.round("overlap", 1),
        "name_inside_other": contains(*names) | contains(*reversed(names)),
        "same_numbers": same_numbers,
        "one_unnumbered": (numbers[0] == "") != (numbers[1] == ""),
        "same_name_and_numbers": same_numbers & (edits == 0),
        "near_name_same_numbers": same_numbers & (edits <= 2),
        "related_name_same_numbers": same_numbers & (col("overlap") >= 0.6),
    }
    return {
        name: coalesce(value.cast("double"), lit(0.0))
        for name, value in features.items()
    }


@dataclass(frozen=True)
class TitleMatcher:
    """Logistic regression over named features, saved as a human-readable table of weights."""

    weights: dict[str, float]

    @classmethod
    def fit(cls, labelled_pairs: DataFrame) -> "TitleMatcher":
        """Train on title pairs with a ``same_work`` label of 0 or 1."""
        features = _build_features()
        training_df, label_range = materialize_measured(
            tally(
                _add_comparison_columns(labelled_pairs),
                array(*features.values()).alias("values"),
                "same_work",
            ),
            lowest=F.min("same_work"),
            highest=F.max("same_work"),
        )
        if label_range["lowest"] == label_range["highest"]:
            return cls(_DEFAULT_WEIGHTS)
        estimator = LogisticRegression(
            labelCol="same_work",
            weightCol=WEIGHT_COLUMN,
            regParam=1e-3,
            maxIter=25,
            tol=1e-4,
        )
        model = estimator.fit(
            training_df.withColumn("features", array_to_vector(col("values")))
        )
        weights = dict(zip(features, map(float, model.coefficients.toArray())))
        return cls(weights | {"constant": model.intercept})

    def save(self, spark: SparkSession, path: str) -> None:
        overwrite_parquet(
            create_literal_df(spark, _MODEL_SCHEMA, list(self.weights.items())), path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TitleMatcher":
        return cls(dict(read_parquet(spark, _MODEL_SCHEMA, path).collect()))

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add ``keys_equal``, the match ``probability`` and ``is_match`` to each pair."""
        features = _build_features()
        log_odds = sum(
            weight * features[name] for name, weight in sorted(self.weights.items())
        )
        probability = pushdown_barrier(1 / (1 + exp(-log_odds))).alias("probability")
        scored = _add_comparison_columns(pairs).select(
            *pairs.columns, "keys_equal", probability
        )
        return scored.withColumn("is_match", col("probability") >= 0.5)
