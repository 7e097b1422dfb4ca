"""An append-only, partitioned Parquet table for incremental streaming writes.

Rows are stored under ``<partition>=<number>/batch_no=<number>``. A batch lists and reads only the
partitions it requests and writes only its own directories, so earlier data is never rewritten and
replays are idempotent. A batch becomes visible to readers once its commit marker is written.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from reelgauge.operators.groups import max_per_key
from reelgauge.storage.folders import exists, list_names, write_marker
from reelgauge.storage.lineage import materialize
from reelgauge.storage.sinks import read_parquet
from reelgauge.storage.versions import TOMBSTONE_COLUMN


def collect_partition_ids(df: DataFrame, partition_column: Column | str) -> list[int]:
    """Collect the distinct partition ids; the result is bounded by the number of directories."""
    return [value for (value,) in df.select(partition_column).distinct().collect()]


@dataclass(frozen=True)
class Journal:
    """An append-only table. ``schema`` includes the integer ``partition`` column, e.g. a day number."""

    spark: SparkSession
    folder: str
    schema: str
    partition: str = "day_no"

    def append(self, df: DataFrame, batch_no: int) -> None:
        entries = df.select(self._columns).withColumn("batch_no", lit(batch_no))
        writer = entries.hint("rebalance", self.partition).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.folder, partitionBy=[self.partition, "batch_no"]
        )
        write_marker(self.spark, f"{self.folder}/_complete/{batch_no}", "")

    def read(
        self, partitions: Iterable[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the given partitions from batches earlier than ``before``.

        Defaults to all partitions and all committed batches.
        """
        return self._entries(partitions, before).drop("batch_no")

    def latest(
        self,
        keys: Sequence[str],
        partitions: Iterable[int] | None = None,
        before: int | None = None,
    ) -> DataFrame:
        """Like ``read``, but keep the latest row per partition and key, unless it is a tombstone."""
        keys = [self.partition, *keys]
        order_columns = [
            "batch_no",
            *(name for name in self._columns if name not in keys),
        ]
        df = max_per_key(self._entries(partitions, before), keys, order_columns)
        df = df.select(self._columns)
        return (
            df.filter(~col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)
            if TOMBSTONE_COLUMN in df.columns
            else df
        )

    def append_unseen(self, df: DataFrame, key: str, batch_no: int) -> DataFrame:
        """Deduplicate by ``key``, then append and return rows new to the affected partitions.

        ``df`` must already be materialized.
        """
        existing_rows = self.read(collect_partition_ids(df, self.partition), batch_no)
        new_rows = materialize(
            df.dropDuplicates([key]).join(existing_rows, key, "anti")
        )
        self.append(new_rows, batch_no)
        return new_rows

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _entries(
        self, partitions: Iterable[int] | None, before: int | None
    ) -> DataFrame:
        schema = f"{self.schema}, batch_no bigint"
        partition_paths = (
            f"{self.folder}/{self.partition}={value}" for value in partitions or ()
        )
        paths = [self.folder] if partitions is None else partition_paths
        paths = [path for path in paths if exists(self.spark, path)]
        if not paths:
            return read_parquet(self.spark, schema)
        if before is None:
            committed_batches = list_names(self.spark, f"{self.folder}/_complete")
            before = max(map(int, committed_batches), default=-1) + 1
        entries = (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*paths)
        )
        return entries.filter(col("batch_no") < before).select(
            *self._columns, "batch_no"
        )
