"""Merge incremental review deliveries into the cleaned reviews table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from reelgauge.operators.groups import union_all
from reelgauge.quality.reviews import (
    CLEAN_REVIEW_SCHEMA,
    get_invalid_reviews,
    get_latest_reviews,
)
from reelgauge.sources.reviews import (
    STATUS_ACCEPTED,
    REVIEW_COLUMNS,
    parse_review_lines,
)
from reelgauge.storage.lineage import materialize
from reelgauge.storage.sinks import overwrite_parquet
from reelgauge.storage.versions import VersionedTable


def get_reviews_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, CLEAN_REVIEW_SCHEMA, keys=["review_id"])


def validate_delivery(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine a delivery's malformed and invalid lines, and return its clean reviews."""
    parsed = materialize(parse_review_lines(lines))
    is_accepted = col("status") == STATUS_ACCEPTED
    accepted = parsed.filter(is_accepted).drop("status")
    malformed = parsed.filter(~is_accepted).withColumnRenamed("status", "reason")
    rejected = union_all(malformed, get_invalid_reviews(accepted)).drop(*REVIEW_COLUMNS)
    overwrite_parquet(rejected, quarantine_path)
    return get_latest_reviews(accepted)


def upsert_reviews(table: VersionedTable, incoming: DataFrame) -> DataFrame:
    """Upsert clean reviews that are no older than the stored ones.

    Reads only IDs and dates from the table, and writes only inserted or updated rows. Returns each
    incoming ``review_id`` with its ``outcome``.
    """
    existing = table.read().select("review_id", col("review_date").alias("stored_date"))
    outcome = (
        when(col("stored_date").isNull(), "inserted")
        .when(col("review_date") >= col("stored_date"), "updated")
        .otherwise("stale")
    )
    classified = materialize(
        incoming.join(existing, "review_id", "left").withColumn("outcome", outcome)
    )
    table.apply(classified.filter(col("outcome") != "stale"))
    return classified.select("review_id", "outcome")
