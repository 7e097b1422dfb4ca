"""Business reports, each computed from the summary table in a single pass."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, row_number, when
from pyspark.sql.types import DecimalType

from reelgauge.concurrency import run_concurrently
from reelgauge.functions.numbers import GOOD_RATING, Rounding, exact_ratio
from reelgauge.operators.groups import union_all
from reelgauge.plans.rules import BLOCK_COMPANY, REVIEW_COMPANY
from reelgauge.plans.summary import AVERAGE_TYPE
from reelgauge.storage.sinks import export_delimited

REPORT_NAMES = (
    "catalog_size",
    "catalog_overlap",
    "source_avg_rating",
    "top_release_year",
    "best_review_exclusives",
    "best_block_exclusives",
)


def count_titles_per_company(summary: DataFrame) -> DataFrame:
    """Count rows with a non-null title per company; a title with two years counts twice."""
    return summary.groupBy("company").agg(count("title").alias("n_titles"))


def overlap_ratio(summary: DataFrame, company: str, other_company: str) -> DataFrame:
    """Divide the number of cross-company row pairs matching on title by ``company``'s row count.

    Remakes cause many-to-many matches, so the ratio can exceed 1. Pairs are counted without a join.
    """
    per_title = summary.groupBy("title").agg(
        count_if(col("company") == company).alias("own"),
        count_if(col("company") == other_company).alias("others"),
    )
    pair_count = when(col("title").isNotNull(), col("own") * col("others")).otherwise(0)
    totals = per_title.agg(F.sum(pair_count).alias("pairs"), F.sum("own").alias("rows"))
    ratio = exact_ratio(col("pairs"), col("rows"), DecimalType(18, 3))
    return totals.select(ratio.alias("overlap_ratio"))


def compute_mean_of_averages(
    summary: DataFrame, rounding: Rounding = Rounding.HALF_UP
) -> DataFrame:
    """Compute the mean of each company's title averages, without weighting by rating count."""
    scale_factor = 10**AVERAGE_TYPE.scale
    totals = summary.groupBy("company").agg(
        F.sum((col("avg_rating") * scale_factor).cast("bigint")).alias("hundredths"),
        count("avg_rating").alias("n_averages"),
    )
    mean = exact_ratio(
        col("hundredths"), col("n_averages") * scale_factor, AVERAGE_TYPE, rounding
    )
    return totals.select("company", mean.alias("global_avg_rating"))


def rank_release_years(summary: DataFrame) -> DataFrame:
    """Rank each company's years by row count, breaking ties by earliest year, with nulls last."""
    per_year = summary.groupBy("company", "year").agg(
        count("title").alias("n_titles"), count("year").alias("n_dated")
    )
    rank_window = Window.partitionBy("company").orderBy(desc("n_dated"), "year")
    rank = row_number().over(rank_window).alias("place")
    return per_year.select("company", rank, "year", "n_titles", "n_dated")


def get_most_common_year(summary: DataFrame) -> DataFrame:
    return (
        rank_release_years(summary).filter(col("place") == 1).select("company", "year")
    )


def find_exclusives(
    summary: DataFrame,
    company: str,
    other_company: str,
    min_rating: float = GOOD_RATING,
) -> DataFrame:
    """Return ``company``'s rows rated at least ``min_rating`` with no match in ``other_company``.

    Rows match on title regardless of year. A null title never matches, so it is always exclusive.
    """
    is_competitor = (col("company") == other_company) & col("title").isNotNull()
    is_candidate = (col("company") == company) & (col("avg_rating") >= min_rating)
    return (
        summary.filter(is_candidate | is_competitor)
        .withColumn(
            "n_rivals", count_if(is_competitor).over(Window.partitionBy("title"))
        )
        .filter(col("n_rivals") == 0)
        .select("title", "avg_rating")
    )


def build_business_reports(
    summary: DataFrame, rounding: Rounding = Rounding.HALF_UP
) -> dict[str, DataFrame]:
    """Build all six reports, keyed by the names in ``REPORT_NAMES``."""
    return {
        "catalog_size": count_titles_per_company(summary),
        "catalog_overlap": overlap_ratio(summary, REVIEW_COMPANY, BLOCK_COMPANY),
        "source_avg_rating": compute_mean_of_averages(summary, rounding),
        "top_release_year": get_most_common_year(summary),
        "best_review_exclusives": find_exclusives(
            summary, REVIEW_COMPANY, BLOCK_COMPANY
        ),
        "best_block_exclusives": find_exclusives(
            summary, BLOCK_COMPANY, REVIEW_COMPANY
        ),
    }


def export_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], export_dir: str
) -> None:
    """Write each report as pipe-delimited text, overwriting its subdirectory of ``export_dir``."""
    run_concurrently(
        spark,
        *(
            partial(export_delimited, df, f"{export_dir}/{name}")
            for name, df in reports.items()
        ),
    )


def read_exported_lines(
    spark: SparkSession, export_dir: str, report_names: Sequence[str] = REPORT_NAMES
) -> DataFrame:
    """Read the exported lines, tagging each with its report name."""
    return union_all(
        *(
            spark.read.text(f"{export_dir}/{name}", lineSep="\n").select(
                lit(name).alias("report"), col("value").alias("line")
            )
            for name in report_names
        )
    )


def compare_exports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count the occurrences of each report line in two ``read_exported_lines`` results."""
    lines = union_all(
        before.selectExpr("*", "false is_new"), after.selectExpr("*", "true is_new")
    )
    return lines.groupBy("report", "line").agg(
        count_if(~col("is_new")).alias("n_before"), count_if("is_new").alias("n_after")
    )
