"""Union, repartitioning and per-group helpers that avoid processing a whole group in one task."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, struct, xxhash64

_SALTS_PER_TASK = 4


def union_all(*dfs: DataFrame, fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, or the default parallelism if unset."""
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured) if configured else spark.sparkContext.defaultParallelism


def spread(
    df: DataFrame, partitions: int | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Repartition round-robin, or by unskewed keys, ahead of a compute-heavy step.

    The partition count is explicit because adaptive query execution would base it on data size.
    """
    return df.repartition(partitions or get_shuffle_partitions(df.sparkSession), *by)


def compute_salt(spark: SparkSession, column: str) -> Column:
    """Return a salt that is stable across retries and can distribute one key over all tasks."""
    return pmod(xxhash64(column), lit(_SALTS_PER_TASK * get_shuffle_partitions(spark)))


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    least: Mapping[str, str] | None = None,
    greatest: Mapping[str, str] | None = None,
    size: str | None = None,
) -> DataFrame:
    """Add group aggregates to a materialized DataFrame, as a skew-safe alternative to a window.

    ``least`` and ``greatest`` map output columns to the source columns for min and max, and
    ``size`` names the row count column. Groups are salted into shards by ``spread_by``, so the
    window sees only one partial aggregate per shard. Null keys are grouped like any other value.
    """
    aggs = {
        name: (F.min(source), F.min(name)) for name, source in (least or {}).items()
    }
    aggs |= {
        name: (F.max(source), F.max(name)) for name, source in (greatest or {}).items()
    }
    aggs |= {size: (count("*"), F.sum(size))} if size else {}
    salted = df.withColumns(
        {"_group": struct(*keys), "_shard": compute_salt(df.sparkSession, spread_by)}
    )
    group_window = Window.partitionBy("_group")
    aggregated = (
        salted.groupBy("_group", "_shard")
        .agg(*(partial_agg.alias(name) for name, (partial_agg, _) in aggs.items()))
        .withColumns(
            {
                name: final_agg.over(group_window)
                for name, (_, final_agg) in aggs.items()
            }
        )
    )
    return salted.join(aggregated, ["_group", "_shard"]).drop("_group", "_shard")


def max_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the maximum tuple of ``order_by`` columns for each key; nulls sort lowest.

    Map-side aggregation means each task shuffles only one row per key. ``extra_aggs`` are
    additional aliased aggregates computed over all rows for the key.
    """
    max_rows = df.groupBy(*keys).agg(
        F.max(struct(*order_by)).alias("_greatest"), *extra_aggs
    )
    return max_rows.select(
        ["_greatest.*" if name == "_greatest" else name for name in max_rows.columns]
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int = 1
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit in each map task before the shuffle, for any ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)
