"""Combine staged sources into the fact table: company, title key, imputed year and rating."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from reelgauge.functions.titles import title_key
from reelgauge.operators.groups import union_all
from reelgauge.operators.tallies import WEIGHT_COLUMN, expand_tallies, merge_tallies
from reelgauge.plans.conform import load_block_votes, load_review_votes
from reelgauge.plans.rules import INSTALMENT_RULES, StudyRules
from reelgauge.sources.inputs import StudyInputs
from reelgauge.storage.sinks import overwrite_parquet

FACT_COLUMNS = ("company", "title", "year", "rating")


def normalize_titles(*staged_tallies: DataFrame, profile: str = "sequel") -> DataFrame:
    """Union staged tallies, replace each raw title with its normalized key, and re-aggregate."""
    normalized = union_all(*staged_tallies).withColumn(
        "title", title_key("title", profile)
    )
    return merge_tallies(normalized, *FACT_COLUMNS)


def fill_missing_years(tallies: DataFrame) -> DataFrame:
    """Fill null years with the earliest year for the same title across all companies.

    Null titles share one window partition. Partitions stay small because the input is aggregated:
    each title has one row per company, year and rating, regardless of its rating count.
    """
    earliest_year = F.min("year").over(Window.partitionBy("title"))
    return tallies.withColumn("year", coalesce("year", earliest_year))


def unify(*staged_tallies: DataFrame, profile: str = "sequel") -> DataFrame:
    """Combine any number of staged tallies into fact tallies."""
    return fill_missing_years(normalize_titles(*staged_tallies, profile=profile))


def build_unified_votes(
    inputs: StudyInputs, rules: StudyRules = INSTALMENT_RULES
) -> DataFrame:
    """Build fact tallies from both sources in a single query plan with no intermediate writes."""
    return unify(
        load_review_votes(inputs),
        load_block_votes(inputs, rules),
        profile=rules.profile,
    )


def write_fact(
    tallies: DataFrame,
    path: str,
    num_files: int | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the fact table with one row per individual rating, and return it.

    Each file is sorted by company and title, which improves compression and lets readers skip row
    groups. If ``num_files`` is None, one file is written per shuffle partition.
    """
    fact = expand_tallies(
        tallies.select(*FACT_COLUMNS, WEIGHT_COLUMN), num_files, sort_by=FACT_COLUMNS
    )
    return overwrite_parquet(fact, path, partition_by)
