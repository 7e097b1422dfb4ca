"""Forward fills and running totals over sequences too long for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

_HASH_BUCKETS = 16_384

Level = str | tuple[str, ...]


def _flatten_levels(*levels: Level) -> list[str]:
    return [
        name
        for level in levels
        for name in ([level] if isinstance(level, str) else level)
    ]


def with_preceding_aggregates(
    df: DataFrame,
    levels: Sequence[Level],
    groups: Sequence[str] = (),
    last: Mapping[str, str] | None = None,
    total: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows in each group, excluding the current row.

    ``last`` and ``total`` map output columns to source columns. ``last`` gives the last preceding
    non-null value, and ``total`` gives the sum of all preceding values (0 if there are none).

    ``levels`` are sort keys from coarse to fine, such as day and timestamp; each is a column or a
    tuple of columns. The window runs only within the finest bucket. Values from earlier buckets are
    computed recursively on one summary row per bucket. No window partition holds more than one
    bucket's rows, and the top-level window holds one row per coarsest bucket.

    Group and level columns must not be null. ``df`` is read once per level.
    """
    last, total = last or {}, total or {}
    *coarser_levels, finest_level = levels
    bucket_keys = _flatten_levels(*groups, *coarser_levels)
    sort_keys = _flatten_levels(finest_level)
    window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within_bucket = df.withColumns(
        {
            name: F.last(source, ignorenulls=True).over(window)
            for name, source in last.items()
        }
        | {
            name: coalesce(F.sum(source).over(window), lit(0))
            for name, source in total.items()
        }
    )
    if not coarser_levels:
        return within_bucket

    sort_expr = (
        col(finest_level) if isinstance(finest_level, str) else struct(*finest_level)
    )
    bucket_summaries = df.groupBy(*bucket_keys).agg(
        *(
            max_by(source, when(isnotnull(source), sort_expr)).alias(name)
            for name, source in last.items()
        ),
        *(F.sum(source).alias(name) for name, source in total.items()),
    )
    carry_columns = {name: f"_carried_{name}" for name in (*last, *total)}
    across_buckets = with_preceding_aggregates(
        bucket_summaries,
        coarser_levels,
        groups,
        last={carry_columns[name]: name for name in last},
        total={carry_columns[name]: name for name in total},
    )
    return (
        within_bucket.join(across_buckets.drop(*carry_columns), bucket_keys, "left")
        .withColumns(
            {name: coalesce(name, carry_columns[name]) for name in last}
            | {name: col(name) + col(carry_columns[name]) for name in total}
        )
        .select(within_bucket.columns)
    )


def assign_row_numbers(
    df: DataFrame, key: str, output_column: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Assign deterministic, consecutive row numbers starting at 0. ``key`` must be unique.

    Rows are ordered by the ``order_by`` columns, then by the hash of the key.
    """
    hashed = df.withColumns(
        {"_bucket": pmod(xxhash64(key), lit(_HASH_BUCKETS)), "_one": lit(1)}
    )
    numbered = with_preceding_aggregates(
        hashed, [*order_by, "_bucket", key], total={output_column: "_one"}
    )
    return numbered.drop("_bucket", "_one")
