"""Streaming ingestion of reviews and block files."""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from reelgauge.functions.text import row_digest
from reelgauge.functions.titles import title_key
from reelgauge.operators.groups import union_all
from reelgauge.plans.conform import STAGED_SCHEMA, conform_reviews
from reelgauge.sources.blocks import (
    BLOCK_RATINGS_SCHEMA,
    flatten_blocks,
    is_header_line,
)
from reelgauge.sources.files import (
    extract_file_name,
    escape_glob,
    number_lines,
    read_lines,
    get_logical_file_path,
)
from reelgauge.sources.inputs import TABLE_SCHEMAS
from reelgauge.sources.reviews import REVIEW_COLUMNS
from reelgauge.storage.folders import read_marker, write_marker
from reelgauge.storage.lineage import scratch_scope
from reelgauge.storage.sinks import create_literal_df, read_if_exists, overwrite_parquet
from reelgauge.streaming.base import (
    MAX_BYTES_PER_BATCH,
    StreamJob,
    build_parquet_writer,
    build_foreach_batch_writer,
)


class ReviewIngest(StreamJob):
    """Deduplicate and conform incoming reviews, and normalize their titles to title keys.

    Exact duplicates are dropped however late they arrive. The state store holds a hash of each
    distinct row rather than its full text.
    """

    watches = ("reviews",)

    def writers(self, reviews_df: DataFrame) -> dict[str, DataStreamWriter]:
        deduplicated_df = reviews_df.select(
            "review_id",
            "product_title",
            "star_rating",
            row_digest(*REVIEW_COLUMNS).alias("digest"),
        ).dropDuplicates(["digest"])
        staged_df = conform_reviews(deduplicated_df, "review_id").withColumn(
            "title", title_key("title")
        )
        return {"reviews": build_parquet_writer(staged_df, f"{self.out}/reviews")}

    def result(self) -> DataFrame:
        schema = f"review_id string, {STAGED_SCHEMA}"
        return read_if_exists(self.spark, schema, f"{self.out}/reviews")


@dataclass(frozen=True)
class BlockIngest(StreamJob):
    """Flatten block files, delivered as single files or as directories of part files.

    Files must arrive complete and in name order. Each batch lists all new files to preserve that
    order, then processes them in chunks of about ``step_bytes``. The latest header is prepended to
    each chunk's lines. It is also saved in a marker file for the next batch, so a block that spans
    batches survives a restart.
    """

    watches = ("block_lines",)

    step_bytes: int = MAX_BYTES_PER_BATCH

    def read_arrivals(
        self, reader: DataStreamReader, table: str, input_dir: str
    ) -> DataFrame:
        """Stream file names, paths and sizes without reading file contents."""
        schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        files_df = reader.format("binaryFile").schema(schema).load(input_dir)
        path = col("_metadata.file_path")
        return files_df.select(
            extract_file_name(get_logical_file_path(path)).alias("name"), path, "length"
        )

    def writers(self, files_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"blocks": build_foreach_batch_writer(files_df, self._take)}

    def result(self) -> DataFrame:
        return read_if_exists(self.spark, BLOCK_RATINGS_SCHEMA, f"{self.out}/ratings")

    def _take(self, files_df: DataFrame, batch_id: int) -> None:
        resume_state = json.loads(
            read_marker(self.spark, self._marker(batch_id - 1)) or "{}"
        )
        for chunk_index, paths in enumerate(self._steps(files_df)):
            with scratch_scope(self.spark):
                output_dir = f"{self.out}/ratings/batch={batch_id}/step={chunk_index}"
                resume_state |= self._flatten(paths, resume_state, output_dir)
        write_marker(self.spark, self._marker(batch_id), json.dumps(resume_state))

    def _steps(self, files_df: DataFrame) -> Iterator[list[str]]:
        """Yield chunks of paths, keeping all parts of a file in the same chunk.

        Collecting is safe because the rows are just the file listing the stream already holds.
        """
        paths, chunk_bytes = [], 0
        for _, parts in groupby(sorted(files_df.collect()), lambda part: part.name):
            for part in parts:
                paths.append(escape_glob(unquote(part.file_path)))
                chunk_bytes += part.length
            if chunk_bytes >= self.step_bytes:
                yield paths
                paths, chunk_bytes = [], 0
        if paths:
            yield paths

    def _flatten(self, paths: list[str], resume_state: dict, output_dir: str) -> dict:
        """Write the ratings in the given files and return the last file name and header, if any."""
        lines_df = number_lines(read_lines(self.spark, *paths, parts=True))
        lines_df = lines_df.withColumn("file_name", extract_file_name(col("file_name")))
        header = struct("file_name", "line_no", "line_text")
        boundary_lines_df = lines_df.filter(is_header_line() | (col("line_no") == 1))
        summary = boundary_lines_df.agg(
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
            F.max(when(is_header_line(), header)).alias("header"),
        ).first()
        if summary["first_file"] is not None and summary[
            "first_file"
        ] <= resume_state.get("last_file", ""):
            raise ValueError(
                f"{summary['first_file']} arrived after {resume_state['last_file']}"
            )
        if "header" in resume_state:
            previous_header_df = create_literal_df(
                self.spark, TABLE_SCHEMAS["block_lines"], [resume_state["header"]]
            )
            lines_df = union_all(lines_df, previous_header_df)
        overwrite_parquet(flatten_blocks(lines_df), output_dir)
        return {key: summary[key] for key in ("last_file", "header") if summary[key]}

    def _marker(self, batch_id: int) -> str:
        return f"{self.out}/left_off/{batch_id}"
