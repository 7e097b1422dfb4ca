"""Parse review TSV files that may have differing headers and malformed lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    get,
    size,
    split,
    struct,
    when,
)

from reelgauge.functions.text import empty_to_null
from reelgauge.operators.groups import union_all
from reelgauge.storage.lineage import materialize
from reelgauge.storage.sinks import overwrite_parquet

REVIEW_COLUMNS = (
    "review_id",
    "customer_id",
    "product_id",
    "product_parent",
    "product_title",
    "product_category",
    "star_rating",
    "helpful_votes",
    "total_votes",
    "verified_purchase",
    "review_headline",
    "review_body",
    "review_date",
)
STATUS_ACCEPTED = "ok"


def _parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header and the 1-based position of each review column (0 if missing)."""
    headers = lines.groupBy("file_name").agg(
        F.min(struct("line_no", "line_text")).alias("header")
    )
    header_names = split("header.line_text", "\t")
    positions = [
        array_position(header_names, column).cast("int") for column in REVIEW_COLUMNS
    ]
    return headers.withColumns(
        {"n_fields": size(header_names), "places": array(*positions)}
    )


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """Parse each line using its file's header and assign it a ``status``.

    The review columns are populated for accepted lines only. The headers are materialized before
    the join so that Spark knows their size and can broadcast them instead of shuffling the lines.
    """
    text, fields = col("line_text"), col("fields")
    status = (
        when(text == "", "blank")
        .when(text == col("header.line_text"), "repeated_header")
        .when(size(fields) < col("n_fields"), "too_few_fields")
        .when(size(fields) > col("n_fields"), "too_many_fields")
        .otherwise(STATUS_ACCEPTED)
    )
    is_accepted = col("status") == STATUS_ACCEPTED
    values = [
        when(is_accepted, empty_to_null(get(fields, col("places")[i] - 1))).alias(
            column
        )
        for i, column in enumerate(REVIEW_COLUMNS)
    ]
    return (
        lines.join(materialize(_parse_file_headers(lines)), "file_name")
        .filter(col("line_no") != col("header.line_no"))
        .withColumn("fields", split(text, "\t"))
        .withColumn("status", status)
        .select("file_name", "line_no", "status", *values, "line_text")
    )


def store_review_lines(
    parsed: DataFrame, accepted_path: str, quarantine_path: str
) -> DataFrame:
    """Write accepted rows, quarantine the rest with their raw text, and return their union."""
    is_accepted = col("status") == STATUS_ACCEPTED
    accepted = overwrite_parquet(
        parsed.filter(is_accepted).drop("line_text"), accepted_path
    )
    rejected = overwrite_parquet(
        parsed.filter(~is_accepted).drop(*REVIEW_COLUMNS), quarantine_path
    )
    return union_all(accepted, rejected.drop("line_text"), fill_missing=True)
