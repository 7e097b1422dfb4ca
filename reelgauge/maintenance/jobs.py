"""Jobs that backfill tables from landed history and then apply incremental updates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelgauge.concurrency import run_concurrently
from reelgauge.maintenance import catalog, deliveries, feed, reviews
from reelgauge.maintenance.archive import TieredRatings, compute_tier_totals
from reelgauge.quality.block_ratings import latest_ratings
from reelgauge.quality.reviews import get_latest_reviews
from reelgauge.sources.inputs import Landing
from reelgauge.storage.database import Database
from reelgauge.storage.folders import make_unique_path
from reelgauge.storage.lineage import materialize
from reelgauge.storage.sinks import overwrite_parquet

ARCHIVE_CUTOFF = date(2022, 7, 1)


def _split_history_and_latest(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into earlier deliveries and the latest delivery."""
    latest_date = lit(df.agg(F.max("delivered_on")).first()[0])
    delivered_on = col("delivered_on")
    return df.filter(delivered_on < latest_date), df.filter(delivered_on == latest_date)


def _load_film_versions(inputs: Landing) -> DataFrame:
    return catalog.build_film_versions(
        catalog.build_initial_catalog(inputs.catalog()), inputs.changes()
    )


def append_staged_deliveries(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Backfill earlier deliveries, append any not yet loaded, and return control totals."""
    database = Database.create(
        spark, f"{out or make_unique_path(spark, 'deliveries')}/warehouse"
    )
    all_deliveries = Landing(spark, data_dir).deliveries()
    history, _ = _split_history_and_latest(all_deliveries)
    deliveries.append_deliveries(database, history)
    return deliveries.compute_delivery_totals(
        deliveries.append_deliveries(database, all_deliveries)
    )


def reload_provider_snapshots(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Keep each provider's latest snapshot, rewriting only providers in the latest delivery."""
    path = f"{out or make_unique_path(spark, 'snapshots')}/provider_snapshots"
    history, latest = _split_history_and_latest(Landing(spark, data_dir).deliveries())
    deliveries.apply_snapshots(history, path)
    return deliveries.apply_snapshots(latest, path)


def refresh_avg_ratings(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge the latest delivery into the summary of earlier deliveries and return the diff."""
    summary = deliveries.IncrementalSummary(
        spark, out or make_unique_path(spark, "running-summary")
    )
    history, latest = _split_history_and_latest(Landing(spark, data_dir).deliveries())
    summary.merge(history)
    updated_summary = summary.merge(latest)
    return deliveries.compare_summaries(summary.before_last_delivery(), updated_summary)


def merge_review_delivery(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert a new delivery into the cleaned reviews and report each review's merge outcome."""
    out = out or make_unique_path(spark, "review-merge")
    inputs = Landing(spark, data_dir)
    table = reviews.get_reviews_table(spark, f"{out}/current_reviews")
    _, incoming = run_concurrently(
        spark,
        lambda: table.replace(get_latest_reviews(inputs.reviews())),
        lambda: reviews.validate_delivery(
            inputs.table("review_lines"), f"{out}/delivery_quarantine"
        ),
    )
    outcomes = reviews.upsert_reviews(table, incoming)
    merged = (
        table.read()
        .join(outcomes, "review_id", "left")
        .fillna({"outcome": "untouched"})
    )
    return merged.select(
        "review_id", "review_date", "rating", "product_id", "product_title", "outcome"
    )


def compact_rating_feed(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the current ratings after applying all corrections and withdrawals in the feed."""
    current = feed.standing_ratings(Landing(spark, data_dir).feed())
    return overwrite_parquet(
        current, f"{out or make_unique_path(spark, 'feed')}/standing_ratings"
    )


def merge_rating_feed(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the ratings snapshot from the block files, then apply the feed atomically."""
    inputs = Landing(spark, data_dir)
    table = feed.get_ratings_table(
        spark, f"{out or make_unique_path(spark, 'feed')}/current_ratings"
    )
    table.replace(
        latest_ratings(inputs.block_lines()).withColumn("origin", lit("snapshot"))
    )
    return feed.apply_feed(table, inputs.feed())


def merge_catalog_changes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the initial title catalogue, then apply its change log."""
    inputs = Landing(spark, data_dir)
    table = catalog.get_catalog_table(
        spark, f"{out or make_unique_path(spark, 'catalog')}/current_catalog"
    )
    initial_catalog = catalog.build_initial_catalog(inputs.catalog())
    table.replace(initial_catalog.withColumn("change_id", lit(None).cast("bigint")))
    return catalog.apply_changes(table, inputs.changes())


def catalog_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each film's title and year."""
    versions = _load_film_versions(Landing(spark, data_dir))
    return overwrite_parquet(
        versions, f"{out or make_unique_path(spark, 'catalog')}/catalog_history"
    )


def ratings_with_title_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each feed event with its film's title and year as of the event time."""
    inputs = Landing(spark, data_dir)
    return catalog.join_versions_as_of(
        inputs.feed(), materialize(_load_film_versions(inputs))
    )


def resolve_merged_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each merged film to its final target so that its ratings can be reassigned."""
    return catalog.resolve_merge_targets(Landing(spark, data_dir).changes())


def credit_merged_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each merge target's rating count and average before and after its merges."""
    inputs = Landing(spark, data_dir)
    merge_targets = catalog.resolve_merge_targets(inputs.changes())
    return catalog.reassign_merged_ratings(
        latest_ratings(inputs.block_lines()), merge_targets
    )


def archive_old_ratings(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    cutoff: date = ARCHIVE_CUTOFF,
) -> DataFrame:
    """Load the clean ratings, archive those before ``cutoff``, and return totals for both tiers."""
    out = out or make_unique_path(spark, "tiers")
    tiers = TieredRatings(Database.create(spark, f"{out}/warehouse"), f"{out}/archive")
    tiers.load(latest_ratings(Landing(spark, data_dir).block_lines()))
    return compute_tier_totals(tiers.move_before(cutoff))
