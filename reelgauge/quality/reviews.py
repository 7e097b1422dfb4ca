"""Validate reviews and deduplicate them to their latest version."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, trim, when

from reelgauge.functions.numbers import is_valid_rating
from reelgauge.functions.text import empty_to_null, row_digest, to_int, to_iso_date
from reelgauge.operators.groups import max_per_key
from reelgauge.operators.tallies import WEIGHT_COLUMN, count_where, tally
from reelgauge.sources.reviews import REVIEW_COLUMNS

# Non-key columns of a clean review, in order of precedence when comparing two versions.
VERSION_ORDER = {
    "review_date": "date",
    "rating": "int",
    "total_votes": "int",
    "helpful_votes": "int",
    "product_id": "string",
    "product_title": "string",
    "product_category": "string",
    "customer_id": "string",
    "review_headline": "string",
    "review_body": "string",
}
CLEAN_REVIEW_SCHEMA = ", ".join(
    f"{name} {dtype}"
    for name, dtype in {"review_id": "string", **VERSION_ORDER}.items()
)


def _rejection_reason() -> Column:
    """Return the reason a raw review fails validation, or null if it is valid."""
    return (
        when(empty_to_null(col("review_id")).isNull(), "no_review_id")
        .when(empty_to_null(col("product_id")).isNull(), "no_product")
        .when(~is_valid_rating(to_int(col("star_rating"))), "bad_rating")
        .when(to_iso_date(col("review_date")).isNull(), "bad_date")
    )


def get_invalid_reviews(reviews: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, with a ``reason`` column."""
    return reviews.withColumn("reason", _rejection_reason()).filter(
        col("reason").isNotNull()
    )


def get_latest_reviews(
    reviews: DataFrame, columns: Sequence[str] = tuple(VERSION_ORDER)
) -> DataFrame:
    """Return ``review_id`` and the requested typed columns of each review's latest valid version.

    Columns after the last requested one in ``VERSION_ORDER`` cannot affect the result, so they are
    pruned. As a result, most jobs never read review bodies.
    """
    precedence = list(VERSION_ORDER)
    order_columns = precedence[: max(map(precedence.index, columns)) + 1]
    converters = {"date": to_iso_date, "int": to_int, "string": empty_to_null}
    valid = reviews.filter(_rejection_reason().isNull()).withColumnRenamed(
        "star_rating", "rating"
    )
    typed = valid.select(
        "review_id",
        *(
            converters[VERSION_ORDER[name]](col(name)).alias(name)
            for name in order_columns
        ),
    )
    return max_per_key(typed, ["review_id"], order_columns).select(
        "review_id", *columns
    )


def count_validation_errors(reviews: DataFrame) -> DataFrame:
    """Count rows, exact duplicates and each type of validation error per product category."""
    helpful_votes = to_int(col("helpful_votes"))
    total_votes = to_int(col("total_votes"))
    error_flags = {
        "n_no_product": empty_to_null(col("product_id")).isNull(),
        "n_no_title": empty_to_null(trim("product_title")).isNull(),
        "n_bad_rating": ~is_valid_rating(to_int(col("star_rating"))),
        "n_bad_date": to_iso_date(col("review_date")).isNull(),
        "n_bad_votes": ~coalesce(helpful_votes.between(0, total_votes), lit(False)),
    }
    distinct_rows = tally(
        reviews.withColumns({"digest": row_digest(*REVIEW_COLUMNS), **error_flags}),
        "product_category",
        "digest",
        *error_flags,
    )
    return distinct_rows.groupBy("product_category").agg(
        F.sum(WEIGHT_COLUMN).alias("n_rows"),
        F.sum(col(WEIGHT_COLUMN) - 1).alias("n_repeats"),
        *(count_where(col(name)).alias(name) for name in error_flags),
    )
