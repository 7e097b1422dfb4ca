"""Data cleaning and audit jobs for the landing tables."""

from pyspark.sql import DataFrame, SparkSession

from reelgauge.concurrency import run_concurrently
from reelgauge.plans.unify import build_unified_votes
from reelgauge.quality import audits
from reelgauge.quality.block_ratings import faulty_lines, latest_ratings
from reelgauge.quality.reviews import (
    count_validation_errors,
    get_invalid_reviews,
    get_latest_reviews,
)
from reelgauge.sources.blocks import tally_blocks
from reelgauge.sources.inputs import Landing
from reelgauge.storage.folders import make_unique_path
from reelgauge.storage.sinks import overwrite_parquet


def clean_block_ratings(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the latest valid rating per user and movie, the input to all audience analysis."""
    ratings = latest_ratings(Landing(spark, data_dir).block_lines())
    return overwrite_parquet(
        ratings, f"{out or make_unique_path(spark, 'clean')}/block_ratings"
    )


def quarantine_block_lines(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Quarantine invalid block lines, partitioned by reason, to be sent back or repaired."""
    invalid_lines = faulty_lines(Landing(spark, data_dir).block_lines()).hint(
        "rebalance", "reason"
    )
    path = f"{out or make_unique_path(spark, 'clean')}/block_quarantine"
    return overwrite_parquet(invalid_lines, path, partition_by=["reason"])


def clean_reviews(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the latest valid version of each review and quarantine the invalid rows."""
    out = out or make_unique_path(spark, "clean")
    reviews = Landing(spark, data_dir).reviews()
    cleaned, _ = run_concurrently(
        spark,
        lambda: overwrite_parquet(get_latest_reviews(reviews), f"{out}/reviews"),
        lambda: overwrite_parquet(
            get_invalid_reviews(reviews), f"{out}/review_quarantine"
        ),
    )
    return cleaned


def validate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation errors per review file set, to decide whether the study can use it."""
    return count_validation_errors(Landing(spark, data_dir).reviews())


def check_catalog_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List movies with mismatches between the ratings and the catalog before joining the two."""
    inputs = Landing(spark, data_dir)
    return audits.find_catalog_problems(
        tally_blocks(inputs.block_lines()), inputs.catalog()
    )


def reconcile_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each source's row counts across the input, fact table and summary."""
    return audits.count_rows_by_stage(Landing(spark, data_dir))


def audit_title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies whose titles collide in the warehouse after normalization and truncation."""
    return audits.find_title_collisions(Landing(spark, data_dir).catalog())


def audit_year_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how reliable an imputed release year is for each provider title."""
    return audits.assess_year_fill_risks(Landing(spark, data_dir).deliveries())


def audit_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the method of rounding averages to two decimals affects the well-rated lists."""
    return audits.measure_rounding_effects(
        build_unified_votes(Landing(spark, data_dir))
    )
