"""Exact document deduplication as a stateful streaming query over Parquet files.

State is stored in RocksDB and never expires. For each digest it holds the id and locator (file and
row) of the first document seen, but not its text. When a document matches a known digest, both
texts are fetched by locator and compared byte for byte, so even a hash collision cannot merge
different texts.

The state is an aggregation, so each task shuffles one row per digest regardless of how many
duplicates it reads. Each micro-batch overwrites its own ledger partition, making replays
idempotent. Source files must not be moved or modified after they arrive.
"""

from collections.abc import Callable
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    desc,
    expr,
    first,
    lit,
    octet_length,
    sha2,
    struct,
)

from reelgauge.llm.corpus import or_empty
from reelgauge.operators.groups import compute_salt, union_all, with_group_aggregates
from reelgauge.operators.joins import prepare_join_side, salted_join
from reelgauge.session import changed_settings
from reelgauge.sources.files import escape_glob
from reelgauge.storage.lineage import materialize, make_scratch_path
from reelgauge.storage.sinks import read_if_exists, overwrite_parquet
from reelgauge.streaming.base import MAX_BYTES_PER_BATCH, build_foreach_batch_writer
from reelgauge.streaming.state import enable_rocksdb_state_store

DOCUMENT_SCHEMA = "doc_id bigint, text string"
LEDGER_SCHEMA = (
    "doc_id bigint, locator struct<file: string, row: bigint>, digest string, first_id bigint, "
    "other_text string"
)
_UNLOAD_ON_COMMIT_CONF = "spark.sql.streaming.stateStore.unloadOnCommit"


def sha256(text: Column) -> Column:
    return sha2(text, 256)


def _row_locator() -> Column:
    return expr(
        "named_struct('file', _metadata.file_path, 'row', _metadata.row_index) locator"
    )


def _to_literal_glob(path: str) -> str:
    """Return a glob matching only this path. A stream can read a single file only via a glob."""
    directory, slash, name = escape_glob(path.rstrip("/")).rpartition("/")
    return f"{directory}{slash}{{{name}}}"


@dataclass(frozen=True)
class ExactDeduplicator:
    """Streaming deduplicator that stores its state and ledger under ``out``.

    A new instance with the same path resumes from the checkpoint.
    """

    spark: SparkSession = field(repr=False)
    out: str
    digest_of: Callable[[Column], Column] = sha256

    def run(self, source: str, every: str | None = None) -> None:
        """Process new data from a file or directory once, or poll at the ``every`` interval."""
        enable_rocksdb_state_store(self.spark)
        reader = self.spark.readStream.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
        docs = reader.schema(DOCUMENT_SCHEMA).parquet(
            _to_literal_glob(source), recursiveFileLookup=True
        )
        digest = self.digest_of(or_empty("text")).alias("digest")
        new_docs = docs.select("doc_id", _row_locator(), digest)
        state = (
            new_docs.withColumn("batch_time", current_timestamp())
            .groupBy("digest")
            .agg(F.min(struct("batch_time", "locator", "doc_id")).alias("first"))
        )

        writer = build_foreach_batch_writer(
            union_all(new_docs, state, fill_missing=True), self._take
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        configured_writer = writer.outputMode("update").trigger(**trigger)
        # Loaded state stores hold off-heap memory and would otherwise stay open into the next job.
        unload_on_commit = self.spark.conf.get(
            _UNLOAD_ON_COMMIT_CONF, "false" if every else "true"
        )
        with changed_settings(self.spark, {_UNLOAD_ON_COMMIT_CONF: unload_on_commit}):
            query = configured_writer.start(checkpointLocation=f"{self.out}/checkpoint")
        query.awaitTermination()

    def ledger(self) -> DataFrame:
        """Return all processed documents, each with the ``first_id`` seen for its digest.

        ``other_text`` is null if the text is byte-identical to that first document's. On a hash
        collision it holds the text itself.
        """
        return read_if_exists(self.spark, LEDGER_SCHEMA, f"{self.out}/ledger")

    def decisions(self) -> DataFrame:
        """Return the ``keep_id``, ``group_size`` and ``kept`` flag of each processed document.

        Among identical texts (null is treated as empty), the row with the largest id is kept. Null
        ids sort lowest. For ties, including duplicate rows, only the last in file order is kept.
        """
        entries = self.ledger().withColumn("row", struct("doc_id", "locator"))
        with_group_stats = with_group_aggregates(
            entries,
            ["digest", "first_id", "other_text"],
            spread_by="locator",
            greatest={"keeper": "row"},
            size="group_size",
        )
        return with_group_stats.select(
            "doc_id",
            col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (col("locator") == col("keeper.locator")).alias("kept"),
            "digest",
            "locator",
        )

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        new_docs = batch.filter("first IS NULL").drop("first")
        first_seen = batch.filter("first IS NOT NULL").select("digest", "first")
        entries = materialize(
            salted_join(new_docs, first_seen, "digest", spread_by="locator")
        )
        collisions = _find_hash_collisions(entries.filter("locator != first.locator"))
        verified = entries.join(collisions, "locator", "left").select(
            "doc_id",
            "locator",
            "digest",
            col("first.doc_id").alias("first_id"),
            "other_text",
        )
        overwrite_parquet(verified, f"{self.out}/ledger/batch_no={batch_id}")


def _find_hash_collisions(matches: DataFrame) -> DataFrame:
    """Return ``locator`` and ``other_text`` for digest matches that differ from the first text.

    Each digest's matches are salted into shards, and the first text is replicated to every shard.
    Only the files containing these texts are read.
    """
    spark = matches.sparkSession
    matches = matches.withColumn("shard", compute_salt(spark, "locator"))
    lookup = union_all(
        matches.selectExpr("digest", "shard", "locator", "false AS is_first"),
        matches.selectExpr(
            "digest", "shard", "first.locator", "true AS is_first"
        ).distinct(),
    )
    lookup = prepare_join_side(
        lookup, octet_length("digest") + octet_length("locator.file")
    )
    # Safe to collect: the stream already holds these paths in its file listing.
    paths = [row.file for row in lookup.select("locator.file").distinct().collect()]
    if not paths:
        return matches.select(
            "locator", lit(None).cast("string").alias("other_text")
        ).limit(0)

    docs = spark.read.schema(DOCUMENT_SCHEMA).parquet(
        *(escape_glob(unquote(p)) for p in paths)
    )
    texts = docs.select(_row_locator(), or_empty("text").alias("other_text")).join(
        lookup, "locator"
    )
    window = Window.partitionBy("digest", "shard").orderBy(desc("is_first"))
    first_text = first("other_text").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    compared = texts.withColumn("differs", col("other_text") != first_text)
    return materialize(compared.filter("differs").select("locator", "other_text"))


def find_exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return deduplication decisions for a Parquet file or directory; empty if it has no rows."""
    deduplicator = ExactDeduplicator(spark, make_scratch_path(spark, "exact-copies"))
    deduplicator.run(source)
    return deduplicator.decisions()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate on ``text`` of any length, preserving all columns regardless of their names.

    Rows are first staged as Parquet files so that each has a locator.
    """
    spark = docs.sparkSession
    other_cols = [name for name in docs.columns if name != "text"]
    staging_path = make_scratch_path(spark, "documents")
    packed = docs.select(
        col("doc_id").cast("bigint"),
        "text",
        struct(*map(_quote_identifier, other_cols)),
    )
    staged = overwrite_parquet(packed.toDF("doc_id", "text", "others"), staging_path)
    duplicates = (
        find_exact_duplicates(spark, staging_path).filter("NOT kept").select("locator")
    )
    deduplicated = staged.select("text", "others", _row_locator()).join(
        prepare_join_side(duplicates, octet_length("locator.file")), "locator", "anti"
    )
    return deduplicated.select("text", "others.*").select(
        *map(_quote_identifier, docs.columns)
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
