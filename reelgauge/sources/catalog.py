"""Parse the block source's title catalog: ``movie id,year,title`` lines, no header or quoting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, split

from reelgauge.functions.text import empty_to_null, to_int

CATALOG_SCHEMA = "movie_id bigint, year int, title string"


def parse_catalog(lines: DataFrame, keep_commas: bool = False) -> DataFrame:
    """Parse each non-blank line into a typed catalog record; invalid ids and years become null.

    The format has no quoting, so a title ends at its first comma unless ``keep_commas`` is set.
    """
    fields = split("line_text", ",", 3 if keep_commas else 4)
    return lines.filter(col("line_text").rlike(r"\S")).select(
        "file_name",
        "line_no",
        to_int(get(fields, 0), "bigint").alias("movie_id"),
        to_int(get(fields, 1)).alias("year"),
        empty_to_null(get(fields, 2)).alias("title"),
    )
