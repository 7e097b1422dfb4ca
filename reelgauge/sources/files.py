"""Readers for text and delimited files. All reading and decompression runs on the executors."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    shiftright,
    struct,
    substring_index,
    url_decode,
    zeroifnull,
)
from pyspark.sql.types import IntegralType, StructType

from reelgauge.functions.text import to_int
from reelgauge.operators.groups import union_all
from reelgauge.operators.ordering import with_preceding_aggregates
from reelgauge.storage.lineage import materialize

# A chunk is a section of a file that fits in one task: an input split, or 2 ** 20 numbered lines.
CHUNK_KEYS = ("file_name", "stretch")
_CHUNK_BITS = 20
_PART_FILE_PATTERN = r"/part-([0-9]+)[^/]*$"

_UNQUOTED_CSV_OPTIONS = {"quote": ""}
_QUOTED_CSV_OPTIONS = {"quote": '"', "escape": '"', "multiLine": "true"}


def is_text_scan(lines: DataFrame) -> bool:
    """Check if ``lines`` is a text scan, whose splits and line numbers may vary between reads."""
    return "stretch" in lines.columns


def with_chunks(lines: DataFrame) -> DataFrame:
    """Add the chunk id column ``stretch``, unless a text scan already provided it."""
    if is_text_scan(lines):
        return lines
    return lines.withColumn("stretch", shiftright("line_no", _CHUNK_BITS))


def read_lines(spark: SparkSession, *patterns: str, parts: bool = False) -> DataFrame:
    """Read all lines of the matching files; ``CHUNK_KEYS`` then ``line_no`` give the read order.

    With ``parts``, a directory of ``part-<number>`` files is treated as one file with that path.
    """
    path = col("_metadata.file_path")
    chunk_id = col("_metadata.file_block_start")
    if parts:
        part_no = zeroifnull(
            regexp_extract(path, _PART_FILE_PATTERN, 1).try_cast("bigint")
        )
        path, chunk_id = get_logical_file_path(path), struct(
            part_no.alias("part"), path, chunk_id
        )
    return spark.read.text(list(patterns)).select(
        path.alias("file_name"),
        chunk_id.alias("stretch"),
        col("value").alias("line_text"),
        monotonically_increasing_id().alias("line_no"),
    )


def get_logical_file_path(path: Column) -> Column:
    """Return the parent directory of a part file; other paths are returned unchanged."""
    return regexp_replace(path, _PART_FILE_PATTERN, "")


def extract_file_name(path: Column) -> Column:
    """Return the decoded file name. Spark URL-encodes paths but leaves plus signs literal."""
    return url_decode(replace(substring_index(path, "/", -1), lit("+"), lit("%2B")))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


def number_lines(raw_lines: DataFrame) -> DataFrame:
    """Materialize scanned lines and renumber ``line_no`` from 1 within each file.

    Line numbers are already consecutive within a chunk, so each chunk only needs an offset.
    """
    lines = materialize(raw_lines)
    chunk_sizes = lines.groupBy(*CHUNK_KEYS).agg(
        F.min("line_no").alias("first"), count("*").alias("size")
    )
    chunk_offsets = with_preceding_aggregates(
        chunk_sizes, ["stretch"], groups=["file_name"], total={"earlier": "size"}
    )
    return lines.join(materialize(chunk_offsets), list(CHUNK_KEYS)).selectExpr(
        "file_name", "earlier + line_no - first + 1 AS line_no", "line_text"
    )


def read_with_headers(
    spark: SparkSession, file_sets: Sequence[str], separator: str, quoted: bool
) -> DataFrame:
    """Read delimited files as string columns, taking the column names from their headers.

    Each file set is a file, directory or glob. Sets may differ in their columns and column order.
    Within a set, a header mismatch fails the read instead of populating the wrong columns.
    Unless ``quoted``, quotes are literal and large uncompressed files are read in parallel.
    """
    options = {"sep": separator, "header": "true", "enforceSchema": "false"}
    options |= _QUOTED_CSV_OPTIONS if quoted else _UNQUOTED_CSV_OPTIONS
    dfs = [spark.read.options(**options).csv(path) for path in file_sets]
    return union_all(*dfs, fill_missing=True)


def read_headerless(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read headerless, unquoted CSV; extra fields are dropped and invalid values become null."""
    fields = StructType.fromDDL(schema).fields
    string_schema = ", ".join(f"`{field.name}` string" for field in fields)
    casts = {
        field.name: (
            to_int(col(field.name), field.dataType.simpleString())
            if isinstance(field.dataType, IntegralType)
            else col(field.name).try_cast(field.dataType)
        )
        for field in fields
    }
    return (
        spark.read.options(**_UNQUOTED_CSV_OPTIONS)
        .csv(path, schema=string_schema)
        .withColumns(casts)
    )
