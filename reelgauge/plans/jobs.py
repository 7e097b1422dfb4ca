"""Market study jobs that run on the landing tables."""

from pyspark.sql import DataFrame, SparkSession

from reelgauge.concurrency import run_concurrently
from reelgauge.operators.tallies import as_tallies, tally
from reelgauge.plans import comparisons, reports, stages
from reelgauge.plans.conform import load_block_votes, load_review_votes
from reelgauge.plans.rules import (
    BLOCK_COMPANY,
    INSTALMENT_RULES,
    CORRECTED_RULES,
    REVIEW_COMPANY,
    StudyRules,
)
from reelgauge.plans.summary import average_by_title, build_study_summary
from reelgauge.plans.unify import build_unified_votes, unify, write_fact
from reelgauge.plans.warehouse import Warehouse, publish_summary
from reelgauge.sources.inputs import Landing
from reelgauge.storage.database import Database
from reelgauge.storage.folders import make_unique_path
from reelgauge.storage.lineage import materialize
from reelgauge.storage.sinks import export_delimited, overwrite_parquet


def _load_summary(
    spark: SparkSession, data_dir: str, rules: StudyRules = INSTALMENT_RULES
) -> DataFrame:
    return build_study_summary(Landing(spark, data_dir), rules)


def _export_report(report: DataFrame, name: str, out: str | None) -> DataFrame:
    df = materialize(report)
    export_delimited(df, f"{out or make_unique_path(df.sparkSession, 'report')}/{name}")
    return df


def unify_staged_sources(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stage both sources and combine them into a fact table keyed by franchise."""
    out = out or make_unique_path(spark, "unify")
    inputs = Landing(spark, data_dir)
    staged_paths = [f"{out}/staged_reviews", f"{out}/staged_blocks"]
    run_concurrently(
        spark,
        lambda: stages.stage_reviews(inputs, staged_paths[0]),
        lambda: stages.stage_blocks(inputs, staged_paths[1]),
    )
    return stages.unify_staged(spark, staged_paths, f"{out}/fact")


def load_avg_ratings(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the fact table and load its averages per company, title and year into the warehouse."""
    out = out or make_unique_path(spark, "summary")
    stages.build_fact(Landing(spark, data_dir), f"{out}/fact", files=None)
    return Warehouse.below(spark, out).load_summary()


def export_business_reports(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    rules: StudyRules = INSTALMENT_RULES,
) -> DataFrame:
    """Write the summary table, export all six reports from it, and return the exported lines."""
    out = out or make_unique_path(spark, "reports")
    database = Database.create(spark, f"{out}/warehouse")
    summary = publish_summary(database, _load_summary(spark, data_dir, rules), rules)
    reports.export_reports(
        spark, reports.build_business_reports(summary, rules.rounding), f"{out}/reports"
    )
    return reports.read_exported_lines(spark, f"{out}/reports")


def export_corrected_reports(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the six reports with whole-word keys and no comma or width truncation of titles."""
    return export_business_reports(spark, data_dir, out, CORRECTED_RULES)


def add_providers_to_study(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a company-partitioned fact table and a summary for both sources and all providers."""
    out = out or make_unique_path(spark, "providers")
    inputs = Landing(spark, data_dir)
    provider_tallies = tally(inputs.deliveries().drop("delivered_on"))
    tallies = unify(
        load_review_votes(inputs), load_block_votes(inputs), provider_tallies
    )
    fact = write_fact(tallies, f"{out}/fact", partition_by=["company"])
    return overwrite_parquet(average_by_title(as_tallies(fact)), f"{out}/avg_ratings")


def catalog_size(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the number of titles per company."""
    return _export_report(
        reports.count_titles_per_company(_load_summary(spark, data_dir)),
        "catalog_size",
        out,
    )


def catalog_overlap(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the overlap between the two catalogues, relative to the review source's size."""
    report = reports.overlap_ratio(
        _load_summary(spark, data_dir), REVIEW_COMPANY, BLOCK_COMPANY
    )
    return _export_report(report, "catalog_overlap", out)


def source_avg_rating(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export each company's overall average rating, weighting all titles equally."""
    return _export_report(
        reports.compute_mean_of_averages(_load_summary(spark, data_dir)),
        "source_avg_rating",
        out,
    )


def top_release_year(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export each company's most common release year."""
    return _export_report(
        reports.get_most_common_year(_load_summary(spark, data_dir)),
        "top_release_year",
        out,
    )


def best_review_exclusives(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the review source's highly rated titles that are not in the block source."""
    report = reports.find_exclusives(
        _load_summary(spark, data_dir), REVIEW_COMPANY, BLOCK_COMPANY
    )
    return _export_report(report, "best_review_exclusives", out)


def best_block_exclusives(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the block source's highly rated titles that are not in the review source."""
    report = reports.find_exclusives(
        _load_summary(spark, data_dir), BLOCK_COMPANY, REVIEW_COMPANY
    )
    return _export_report(report, "best_block_exclusives", out)


def release_year_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all release years per company to show the top year's margin over the rest."""
    return reports.rank_release_years(_load_summary(spark, data_dir))


def shared_title_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare average ratings for each title rated in both sources."""
    return comparisons.compute_rating_gaps(
        build_unified_votes(Landing(spark, data_dir))
    )


def rating_cube_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dashboard cube of rating and title counts, mean and median by company and decade."""
    return comparisons.build_decade_cube(build_unified_votes(Landing(spark, data_dir)))
