"""Read deliveries from additional providers, which arrive as staged CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower, trim

from reelgauge.functions.text import empty_to_null, to_int
from reelgauge.sources.files import read_with_headers

DELIVERY_SCHEMA = (
    "delivered_on date, rating int, year int, title string, company string"
)


def parse_deliveries(staged: DataFrame) -> DataFrame:
    """Cast the staged columns and normalize provider names, without dropping any rows."""
    return staged.select(
        col("delivered_on").cast("date"),
        to_int(col("rating")).alias("rating"),
        to_int(col("release_year")).alias("year"),
        empty_to_null(col("title")).alias("title"),
        empty_to_null(lower(trim("company"))).alias("company"),
    )


def read_delivery_files(spark: SparkSession, file_sets: Sequence[str]) -> DataFrame:
    """Read quoted CSV files into typed rows, matching columns by header name."""
    return parse_deliveries(read_with_headers(spark, file_sets, ",", quoted=True))
