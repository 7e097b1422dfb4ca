"""Base class and shared helpers for streaming jobs.

Jobs never drop late data, so none sets a watermark. State is kept on disk, in RocksDB or in a
partitioned journal, and each batch looks up only the keys or days it affects. Writes are keyed by
batch ID, so a batch replayed after a restart overwrites its own output without data loss or
duplicates.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from reelgauge.sources.inputs import TABLE_SCHEMAS
from reelgauge.storage.lineage import scratch_scope
from reelgauge.streaming.state import enable_rocksdb_state_store

# Caps the input per batch, and therefore per task, when catching up on a backlog.
MAX_BYTES_PER_BATCH = 64 * 2**30
_POLL_INTERVAL_SECONDS = 5


def build_foreach_batch_writer(
    df: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer that cleans up the handler's scratch data after each call."""

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    return df.writeStream.foreachBatch(process_in_scratch_scope)


def build_parquet_writer(df: DataFrame, path: str) -> DataStreamWriter:
    return df.writeStream.format("parquet").option("path", path)


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that stores its results and checkpoints under ``out``.

    A new instance with the same ``out`` resumes from those checkpoints.
    """

    # Names of the job's source tables, each landed as Parquet files under an input directory.
    watches: ClassVar[tuple[str, ...]]

    spark: SparkSession
    out: str

    @abstractmethod
    def writers(self, *source_dfs: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by query name, with no checkpoint or trigger set."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def read_arrivals(
        self, reader: DataStreamReader, table: str, input_dir: str
    ) -> DataFrame:
        rate_limited_reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
        return rate_limited_reader.schema(TABLE_SCHEMAS[table]).parquet(input_dir)

    def run(self, *input_dirs: str, every: str | None = None) -> None:
        """Process all available data and stop, or keep running if ``every`` is set.

        ``every`` is a trigger interval such as ``1 minute``. If any query fails, the others are
        stopped and its error is raised.
        """
        enable_rocksdb_state_store(self.spark)
        source_dfs = [
            self.read_arrivals(
                self.spark.readStream.option("recursiveFileLookup", True), *source
            )
            for source in zip(self.watches, input_dirs, strict=True)
        ]
        trigger = {"processingTime": every} if every else {"availableNow": True}
        active_queries = []
        try:
            for name, writer in self.writers(*source_dfs).items():
                checkpoint = f"{self.out}/checkpoints/{name}"
                active_queries.append(
                    writer.trigger(**trigger).start(checkpointLocation=checkpoint)
                )
            while active_queries:
                active_queries = [
                    q
                    for q in active_queries
                    if not q.awaitTermination(_POLL_INTERVAL_SECONDS)
                ]
        finally:
            for query in active_queries:
                query.stop()
