"""Input sources: raw provider files and Parquet landing tables."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from reelgauge.sources.catalog import CATALOG_SCHEMA, parse_catalog
from reelgauge.sources.files import read_headerless, read_lines, read_with_headers
from reelgauge.sources.providers import parse_deliveries
from reelgauge.sources.reviews import REVIEW_COLUMNS

LINE_SCHEMA = "file_name string, line_no bigint, line_text string"

TABLE_SCHEMAS = {
    "block_lines": LINE_SCHEMA,
    "catalog_lines": LINE_SCHEMA,
    "review_lines": LINE_SCHEMA,
    "reviews": ", ".join(f"{column} string" for column in REVIEW_COLUMNS),
    "staged_ratings": (
        "delivered_on date, rating string, release_year string, title string, company string"
    ),
    "rating_feed": (
        "event_id bigint, movie_id bigint, user_id bigint, rating int, "
        "rated_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "catalog_changes": (
        "change_id bigint, movie_id bigint, change_type string, release_year int, title string, "
        "merged_into bigint, changed_at timestamp_ntz"
    ),
    "title_pairs": (
        "pair_id bigint, review_title string, catalog_title string, same_work int, judged_on date"
    ),
}


class StudyInputs(Protocol):
    """Interface for the market study's input datasets."""

    spark: SparkSession

    def reviews(self) -> DataFrame: ...

    def block_lines(self) -> DataFrame: ...

    def catalog(self, keep_commas: bool = False) -> DataFrame: ...


@dataclass(frozen=True)
class RawFiles:
    """Raw files from the review and block sources. Each location is a file, directory or glob."""

    spark: SparkSession = field(repr=False)
    review_sets: Sequence[str] = ()
    block_files: str = ""
    catalog_files: str = ""
    quoted_reviews: bool = False

    def reviews(self) -> DataFrame:
        return read_with_headers(
            self.spark, self.review_sets, "\t", self.quoted_reviews
        )

    def block_lines(self) -> DataFrame:
        return read_lines(self.spark, self.block_files)

    def catalog(self, keep_commas: bool = False) -> DataFrame:
        if keep_commas:
            return parse_catalog(
                read_lines(self.spark, self.catalog_files), keep_commas
            )
        return read_headerless(self.spark, self.catalog_files, CATALOG_SCHEMA)


@dataclass(frozen=True)
class Landing:
    """A landing zone with one ``<name>.parquet`` file or directory per ``TABLE_SCHEMAS`` entry."""

    spark: SparkSession = field(repr=False)
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def reviews(self) -> DataFrame:
        return self.table("reviews")

    def block_lines(self) -> DataFrame:
        return self.table("block_lines")

    def catalog(self, keep_commas: bool = False) -> DataFrame:
        return parse_catalog(self.table("catalog_lines"), keep_commas)

    def deliveries(self) -> DataFrame:
        return parse_deliveries(self.table("staged_ratings"))

    def feed(self) -> DataFrame:
        return self.table("rating_feed")

    def changes(self) -> DataFrame:
        return self.table("catalog_changes")
