"""Summary table used by all reports: average rating per company, truncated title and year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

from reelgauge.functions.numbers import exact_ratio
from reelgauge.functions.text import truncate_text
from reelgauge.operators.tallies import WEIGHT_COLUMN, count_where, sum_where
from reelgauge.plans.rules import INSTALMENT_RULES, COMPANY_WIDTH, StudyRules
from reelgauge.plans.unify import build_unified_votes
from reelgauge.sources.inputs import StudyInputs

SUMMARY_KEYS = ("company", "title", "year")
AVERAGE_TYPE = DecimalType(3, 2)
_MAX_STORABLE_RATING = 9


def truncate_to_column_widths(
    df: DataFrame, rules: StudyRules = INSTALMENT_RULES
) -> DataFrame:
    """Truncate title and company to the warehouse's column widths."""
    return df.withColumns(
        {
            "title": truncate_text(col("title"), rules.title_width),
            "company": truncate_text(col("company"), COMPANY_WIDTH),
        }
    )


def totals_by_title(
    tallies: DataFrame, rules: StudyRules = INSTALMENT_RULES
) -> DataFrame:
    """Aggregate fact tallies by ``SUMMARY_KEYS``, keeping groups with a null title or year.

    Ratings that are null or would overflow ``AVERAGE_TYPE`` are excluded from ``rating_sum`` and
    ``n_ratings``, but still count in ``n_rows``.
    """
    rating = col("rating")
    is_in_range = rating.between(-_MAX_STORABLE_RATING, _MAX_STORABLE_RATING)
    return (
        truncate_to_column_widths(tallies, rules)
        .groupBy(*SUMMARY_KEYS)
        .agg(
            sum_where(rating, is_in_range).alias("rating_sum"),
            count_where(is_in_range).alias("n_ratings"),
            F.sum(WEIGHT_COLUMN).alias(WEIGHT_COLUMN),
        )
    )


def average_by_title(
    tallies: DataFrame, rules: StudyRules = INSTALMENT_RULES
) -> DataFrame:
    """Compute the summary from fact tallies; groups with no in-range rating get a null average."""
    average = exact_ratio(
        col("rating_sum"), col("n_ratings"), AVERAGE_TYPE, rules.rounding
    )
    return totals_by_title(tallies, rules).select(
        *SUMMARY_KEYS, average.alias("avg_rating"), WEIGHT_COLUMN
    )


def build_study_summary(
    inputs: StudyInputs, rules: StudyRules = INSTALMENT_RULES
) -> DataFrame:
    """Build the summary directly from both sources' tallies, without writing the fact table."""
    return average_by_title(build_unified_votes(inputs, rules), rules)
