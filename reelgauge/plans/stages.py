"""Pipeline stages from the inputs to the fact table. Each overwrites and returns its output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelgauge.operators.tallies import expand_tallies, tally
from reelgauge.plans.conform import STAGED_SCHEMA, load_block_votes, conform_reviews
from reelgauge.plans.rules import FRANCHISE_RULES, INSTALMENT_RULES, StudyRules
from reelgauge.plans.unify import build_unified_votes, unify, write_fact
from reelgauge.sources.inputs import StudyInputs
from reelgauge.storage.sinks import read_parquet, overwrite_parquet

DEFAULT_FACT_FILES = 10


def stage_reviews(inputs: StudyInputs, path: str) -> DataFrame:
    """Stage the review source, without a shuffle."""
    return overwrite_parquet(conform_reviews(inputs.reviews()), path)


def stage_blocks(
    inputs: StudyInputs, path: str, rules: StudyRules = FRANCHISE_RULES
) -> DataFrame:
    """Stage the block source."""
    return overwrite_parquet(expand_tallies(load_block_votes(inputs, rules)), path)


def unify_staged(
    spark: SparkSession,
    staged_paths: Sequence[str],
    path: str,
    rules: StudyRules = FRANCHISE_RULES,
) -> DataFrame:
    """Build the fact table from the staging directories without modifying them."""
    staged_tallies = tally(read_parquet(spark, STAGED_SCHEMA, *staged_paths))
    return write_fact(unify(staged_tallies, profile=rules.profile), path)


def build_fact(
    inputs: StudyInputs,
    path: str,
    rules: StudyRules = INSTALMENT_RULES,
    files: int | None = DEFAULT_FACT_FILES,
) -> DataFrame:
    """Build the fact table directly from the inputs, skipping staging.

    ``files`` sets the number of both output files and write tasks. Increase it as the data grows,
    or pass None for one file per shuffle partition.
    """
    return write_fact(build_unified_votes(inputs, rules), path, files)
