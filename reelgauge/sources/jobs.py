"""Jobs that parse raw text lines from the landing tables."""

from pyspark.sql import DataFrame, SparkSession

from reelgauge.sources.blocks import flatten_blocks, index_blocks
from reelgauge.sources.inputs import Landing
from reelgauge.sources.reviews import parse_review_lines, store_review_lines
from reelgauge.storage.folders import make_unique_path


def flatten_rating_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten header/detail lines to one row per rating, forward-filling movie ids across files."""
    return flatten_blocks(Landing(spark, data_dir).block_lines())


def index_rating_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index block boundaries to help find empty, duplicate and multi-file blocks."""
    return index_blocks(Landing(spark, data_dir).block_lines())


def read_title_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the title catalog into typed columns, keeping invalid and duplicate records."""
    return Landing(spark, data_dir).catalog()


def read_review_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Parse review files with differing schemas and quarantine malformed lines."""
    out = out or make_unique_path(spark, "review-files")
    parsed = parse_review_lines(Landing(spark, data_dir).table("review_lines"))
    return store_review_lines(parsed, f"{out}/accepted", f"{out}/quarantine")
