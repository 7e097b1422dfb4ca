"""Helpers for tallies: data pre-aggregated into distinct rows with a count.

Billions of votes for a popular title reduce to a few tallies, one per star rating. Pattern
matching, joins and windows therefore run on tallies, which have no hot keys. Tallies are expanded
back into individual rows only for writing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    when,
)

from reelgauge.operators.groups import spread

WEIGHT_COLUMN = "n_rows"
ROWS_PER_CHUNK = 250_000


def tally(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Count rows grouped by the given columns, or by all columns if none are given."""
    return df.groupBy(*(columns or df.columns)).agg(count("*").alias(WEIGHT_COLUMN))


def as_tallies(df: DataFrame) -> DataFrame:
    """Add a weight of 1 to each row, for use when a downstream step already aggregates."""
    return df.withColumn(WEIGHT_COLUMN, lit(1).cast("bigint"))


def merge_tallies(tallies: DataFrame, *columns: Column | str) -> DataFrame:
    """Sum tally weights grouped by the given columns."""
    return tallies.groupBy(*columns).agg(F.sum(WEIGHT_COLUMN).alias(WEIGHT_COLUMN))


def count_where(condition: Column) -> Column:
    """Return the weighted count of rows matching ``condition``, or 0 if none match."""
    return coalesce(F.sum(when(condition, col(WEIGHT_COLUMN))), lit(0))


def sum_where(value: Column, condition: Column) -> Column:
    """Return the weighted sum of ``value`` over rows matching ``condition``, or 0 if none match."""
    return coalesce(F.sum(when(condition, value * col(WEIGHT_COLUMN))), lit(0))


def expand_tallies(
    tallies: DataFrame,
    partitions: int | None = None,
    sort_by: Sequence[str] = (),
    rows_per_piece: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Expand tallies into individual rows, distributed evenly across ``partitions``.

    Large tallies are split into chunks first, so only chunks are shuffled, never expanded rows.
    """
    remaining_rows = explode(sequence(WEIGHT_COLUMN, lit(1), lit(-rows_per_piece)))
    chunks = spread(tallies.withColumn(WEIGHT_COLUMN, remaining_rows), partitions)
    if sort_by:
        chunks = chunks.sortWithinPartitions(*sort_by)
    chunk_size = least(WEIGHT_COLUMN, lit(rows_per_piece)).cast("int")
    return chunks.withColumn(
        WEIGHT_COLUMN, explode(array_repeat(lit(True), chunk_size))
    ).drop(WEIGHT_COLUMN)
