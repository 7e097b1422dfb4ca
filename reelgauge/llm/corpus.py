"""Corpus table schemas, plus column expressions and joins shared by the text operators."""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    lower,
    regexp_extract_all,
    struct,
    xxhash64,
)

from reelgauge.operators.joins import prepare_join_side

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
# The redundant a-z range is a fast path: it is tried first, so most letters skip Unicode lookups.
WORD_PATTERN = r"[a-z[\p{L}\p{N}\p{M}]]+"


@dataclass(frozen=True)
class Corpus:
    """A directory of ``<name>.parquet`` tables with at least the columns in ``TABLE_SCHEMAS``."""

    spark: SparkSession = field(repr=False)
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def is_held_out() -> Column:
    """Flag documents in the 25% holdout set excluded from training; false for a null ID."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def tokenize_words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens."""
    return regexp_extract_all(lower(or_empty(text)), lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Build a composite key (ID, text hash) to distinguish documents with null or duplicate IDs."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return struct(doc_id, xxhash64(or_empty("text")).alias("text_hash"))


def exclude_documents(df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``df`` against the ``doc_key`` values in ``excluded_df``, keeping all columns."""
    keyed_df = df.select(document_key().alias("doc_key"), struct("*").alias("row"))
    return keyed_df.join(
        prepare_join_side(excluded_df.select("doc_key")), "doc_key", "anti"
    ).select("row.*")
