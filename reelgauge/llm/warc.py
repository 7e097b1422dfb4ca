"""Archive pages as WARC records in seekable Zstandard bundles, and read them back.

Tasks write ``bundles/*.warc.zst`` in parallel. The Parquet table ``index`` maps each record id to
its bundle, frame and offset within that frame. Spark commits index rows only for successful task
attempts, and readers locate bundles only through the index, so partial files left by a lost
executor are never read.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    length,
    octet_length,
    sha2,
    struct,
    unhex,
)

from reelgauge.llm.corpus import or_empty
from reelgauge.llm.seekable import BundleReader, BundleWriter
from reelgauge.llm.warc_records import RECORD_SCHEMA, Page, format_record, parse_records
from reelgauge.llm.workers import map_rows
from reelgauge.operators.groups import spread, with_group_aggregates
from reelgauge.operators.joins import prepare_join_side
from reelgauge.storage.folders import qualify_path
from reelgauge.storage.lineage import materialize
from reelgauge.storage.sinks import read_parquet, overwrite_parquet

INDEX_SCHEMA = "record_id string, page_id bigint, bundle string, frame int, offset bigint, length bigint"
MIN_REVISIT_BYTES = 1000
# A lookup decompresses one frame, so smaller frames trade compression ratio for faster lookups.
FRAME_BYTES = 256 * 2**10
BUNDLE_BYTES = 256 * 2**20


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")


def _deduplicate_payloads(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return each page's ``payload`` and, for duplicates, the ``original`` page that stores it."""
    hashed = pages.select(
        struct(col("page_id").cast("bigint").alias("page_id"), "url").alias("page"),
        or_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", unhex(sha2("payload", 256)))
    candidates = materialize(
        hashed.filter(length("payload") >= min_bytes).drop("payload")
    )
    revisits = (
        with_group_aggregates(
            candidates, ["digest"], spread_by="page", greatest={"original": "page"}
        )
        .filter(~col("page.page_id").eqNullSafe(col("original.page_id")))
        .select("page", "digest", "original")
        .distinct()
    )
    url_bytes = octet_length(concat_ws("", "page.url", "original.url"))
    joined = hashed.join(
        prepare_join_side(revisits, url_bytes + 100), ["page", "digest"], "left"
    )
    return joined.select("page", "payload", "original")


@dataclass(frozen=True)
class Archive:
    """A WARC archive. Its folder must be accessible to both Spark and Arrow on every executor."""

    spark: SparkSession = field(repr=False)
    folder: str

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
        frame_bytes: int = FRAME_BYTES,
        bundle_bytes: int = BUNDLE_BYTES,
    ) -> DataFrame:
        """Write one record per row of ``page_id``, ``url`` and ``html``, and return the new index.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
        largest id becomes a response record and the others become revisit records. Null ids sort
        lowest, and rows tied for the largest id all become responses. Null html is written as an
        empty payload and a missing URL as ``about:blank``. Whitespace and non-ASCII characters in
        URLs are percent-encoded.

        Duplicate rows produce duplicate records, an oversized page produces a larger frame, and
        empty input produces an empty index. Other columns are ignored. Bundles from earlier writes
        are not deleted, but are no longer indexed.
        """
        bundles_uri = self._bundle_folder
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )

        def write_bundles(rows: Iterator[tuple]) -> Iterator[tuple]:
            file_system, folder = _resolve_file_system(bundles_uri)
            for first_row in rows:
                bundle = f"{uuid.uuid4().hex}.warc.zst"
                file_system.create_dir(folder)
                with file_system.open_output_stream(
                    f"{folder}/{bundle}", compression=None
                ) as sink:
                    writer = BundleWriter(sink, frame_bytes)
                    for page, payload, original in chain([first_row], rows):
                        page, original = Page(**page), original and Page(**original)
                        record_id, record = format_record(page, payload, original, date)
                        yield record_id, page.page_id, bundle, *writer.add(record), len(
                            record
                        )
                        if writer.n_bytes >= bundle_bytes:
                            break
                    writer.finish()

        entries = map_rows(
            _deduplicate_payloads(pages, min_revisit_bytes), write_bundles, INDEX_SCHEMA
        )
        return overwrite_parquet(entries, f"{self.folder}/index")

    def index(self) -> DataFrame:
        return read_parquet(self.spark, INDEX_SCHEMA, f"{self.folder}/index")

    def records(self) -> DataFrame:
        """Read all records, using each bundle's seek table to locate its frames."""
        bundles_uri = self._bundle_folder

        def read_bundles(bundles: Iterator[tuple]) -> Iterator[tuple]:
            file_system, folder = _resolve_file_system(bundles_uri)
            for (bundle,) in bundles:
                with file_system.open_input_file(f"{folder}/{bundle}") as source:
                    reader = BundleReader(source)
                    for frame_index in range(reader.n_frames):
                        yield from parse_records(reader.frame(frame_index))

        bundles = spread(self.index().select("bundle").distinct())
        return map_rows(bundles, read_bundles, RECORD_SCHEMA)

    def fetch(self, record_ids: DataFrame) -> DataFrame:
        """Look up records by ``record_id``, reading only the frames that hold them, once each."""
        bundles_uri = self._bundle_folder

        def read_records(positions: Iterator[tuple]) -> Iterator[tuple]:
            file_system, folder = _resolve_file_system(bundles_uri)
            for bundle, bundle_rows in groupby(positions, itemgetter(0)):
                with file_system.open_input_file(f"{folder}/{bundle}") as source:
                    reader = BundleReader(source)
                    for frame_index, frame_rows in groupby(bundle_rows, itemgetter(1)):
                        frame = reader.frame(frame_index)
                        yield from (
                            next(parse_records(frame, row[2])) for row in frame_rows
                        )

        entries = self.index().join(
            record_ids.select("record_id").distinct(), "record_id", "semi"
        )
        positions = spread(entries.select("bundle", "frame", "offset"), by=["bundle"])
        return map_rows(
            positions.sortWithinPartitions(positions.columns),
            read_records,
            RECORD_SCHEMA,
        )

    @property
    def _bundle_folder(self) -> str:
        return qualify_path(self.spark, f"{self.folder}/bundles")
