"""A versioned, keyed Parquet table with atomic writes.

Each write goes to a new version directory, which becomes visible only once Spark writes its
``_SUCCESS`` marker. A version is either a full snapshot or a change set, which keeps small merges
into a large table cheap. Assumes a single writer at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from reelgauge.operators.groups import max_per_key, union_all
from reelgauge.storage.folders import exists, list_names
from reelgauge.storage.sinks import read_parquet

TOMBSTONE_COLUMN = "removed"
_SNAPSHOT_KIND = "snapshot"
_CHANGES_KIND = "changes"


def _parse_version(dir_name: str) -> int:
    return int(dir_name.partition("-")[0])


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table stored as snapshots and change sets.

    ``keys`` are the merge keys for ``apply`` and must be non-null. ``replace`` does not need them.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str] = ()
    compact_after: int = 8

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state just before the given version."""
        return self._assemble(self._live_names(before))

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents by writing ``df`` as a snapshot."""
        if version is None:
            version = self._next_version(self._live_names())
        self._write(df.select(self._columns()), version, _SNAPSHOT_KIND)

    def apply(self, changes_df: DataFrame, version: int | None = None) -> None:
        """Upsert one row per key, deleting those whose optional ``removed`` column is true.

        Streaming jobs pass the batch ID as ``version``, which makes batch replays idempotent.
        """
        if TOMBSTONE_COLUMN not in changes_df.columns:
            changes_df = changes_df.withColumn(TOMBSTONE_COLUMN, lit(False))
        changes_df = changes_df.select(*self._columns(), TOMBSTONE_COLUMN)
        live_dirs = self._live_names(before=version)
        if version is None:
            version = self._next_version(live_dirs)
        if len(live_dirs) > self.compact_after:
            self._write(self._assemble(live_dirs, changes_df), version, _SNAPSHOT_KIND)
        else:
            self._write(changes_df, version, _CHANGES_KIND)

    def superseded(self) -> list[str]:
        """List expirable directories, needed by neither readers nor a replay of the last write."""
        latest_version = self._next_version(self._live_names()) - 1
        oldest_required = min(self._live_names(before=latest_version), default="")
        return [
            f"{self.folder}/{name}" for name in self._names() if name < oldest_required
        ]

    def _names(self) -> list[str]:
        return [
            n
            for n in list_names(self.spark, self.folder)
            if n.endswith((_SNAPSHOT_KIND, _CHANGES_KIND))
        ]

    def _live_names(self, before: int | None = None) -> list[str]:
        """List the latest committed snapshot and later committed change sets, oldest first."""
        live_dirs: list[str] = []
        for name in reversed(self._names()):
            is_in_range = before is None or _parse_version(name) < before
            if is_in_range and exists(self.spark, f"{self.folder}/{name}/_SUCCESS"):
                live_dirs.insert(0, name)
                if name.endswith(_SNAPSHOT_KIND):
                    break
        return live_dirs

    @staticmethod
    def _next_version(live_dirs: list[str]) -> int:
        return _parse_version(live_dirs[-1]) + 1 if live_dirs else 0

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _assemble(self, dir_names: list[str], *pending_dfs: DataFrame) -> DataFrame:
        paths = [f"{self.folder}/{name}" for name in dir_names]
        snapshot_df = read_parquet(
            self.spark, self.schema, *(p for p in paths if p.endswith(_SNAPSHOT_KIND))
        )
        change_schema = f"{self.schema}, {TOMBSTONE_COLUMN} boolean"
        committed_dfs = [
            read_parquet(self.spark, change_schema, p)
            for p in paths
            if p.endswith(_CHANGES_KIND)
        ]
        change_sets = [*committed_dfs, *pending_dfs]
        if not change_sets:
            return snapshot_df
        latest_df = self._latest(change_sets)
        unchanged_df = snapshot_df.join(
            union_all(*change_sets), list(self.keys), "left_anti"
        )
        return union_all(
            latest_df.filter(~col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN),
            unchanged_df,
        )

    def _latest(self, change_sets: list[DataFrame]) -> DataFrame:
        if len(change_sets) == 1:
            return change_sets[0]
        columns = change_sets[0].columns
        sequenced_dfs = (
            df.withColumn("_order", lit(i)) for i, df in enumerate(change_sets)
        )
        order_by = ["_order", *(name for name in columns if name not in self.keys)]
        return max_per_key(union_all(*sequenced_dfs), self.keys, order_by).select(
            columns
        )

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.folder}/{version:010d}-{kind}", mode="overwrite")
