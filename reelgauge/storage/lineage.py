"""Truncate DataFrame lineage by writing intermediate results to shared storage.

A materialized table survives executor loss. It also gives Spark accurate size statistics, so
downstream joins broadcast it only if it is small, and can split skewed keys otherwise.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from reelgauge.session import changed_settings
from reelgauge.storage.folders import make_unique_path, get_fs_and_path
from reelgauge.storage.sinks import overwrite_parquet

NARROW_ROWS_PER_TASK = 250_000
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store data materialized inside the block in a scratch directory that is deleted on exit.

    Results must be written elsewhere before the block exits. Data materialized outside a scope is
    retained, because DataFrames returned by jobs may still depend on it.
    """
    scratch_dir = make_unique_path(spark, "scratch")
    token = _scope_folder.set(scratch_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs, hadoop_path = get_fs_and_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each query in the block as soon as that query finishes.

    Otherwise they accumulate until the driver next runs garbage collection.
    """
    with changed_settings(spark, {_SHUFFLE_CLEANUP: "true"}):
        yield


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, inside the current scratch scope if one is active."""
    return make_unique_path(spark, label, _scope_folder.get())


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, to avoid recomputing it on reuse."""
    return overwrite_parquet(rows, make_scratch_path(rows.sparkSession, "step"))


def materialize_measured(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute global aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in measures.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    materialized_df, metrics = materialize_measured(rows, n_rows=count("*"))
    return materialized_df, metrics["n_rows"]


def estimate_task_count(narrow_row_count: int) -> int:
    return narrow_row_count // NARROW_ROWS_PER_TASK + 1


def materialize_narrow(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count a DataFrame of a few numeric columns, then coalesce it by row count.

    An iterative job's tables shrink with each iteration, so its task count should shrink too.
    """
    materialized_df, row_count = materialize_and_count(rows)
    return materialized_df.coalesce(estimate_task_count(row_count)), row_count
