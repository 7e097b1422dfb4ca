"""Parse the block format: a ``movie id:`` header followed by ``user,rating,date`` detail lines.

Files are split by size, so a block may continue across many files. The input has one row per line,
in any order, with columns ``file_name``, ``line_no`` and ``line_text``.

To avoid sorting the lines, they are aggregated to one row per *run* of consecutive lines, and only
the runs are ordered to forward-fill the headers. Each run is then split into *spans*, one for each
block it overlaps. A popular movie is spread over many small spans, which avoids data skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_count,
    bit_or,
    col,
    collect_list,
    contains,
    count,
    expr,
    get,
    isnotnull,
    lit,
    octet_length,
    pmod,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    when,
)

from reelgauge.functions.evaluation import pushdown_barrier
from reelgauge.functions.text import to_int
from reelgauge.operators.joins import prepare_join_side
from reelgauge.operators.ordering import with_preceding_aggregates
from reelgauge.operators.tallies import WEIGHT_COLUMN, merge_tallies
from reelgauge.sources.files import CHUNK_KEYS, is_text_scan, with_chunks
from reelgauge.storage.lineage import materialize

BLOCK_RATINGS_SCHEMA = "file_name string, line_no bigint, movie_id bigint, user_id string, rating int, rated_on string"

USER_FIELD, RATING_FIELD, DATE_FIELD = range(3)

# A run holds up to 2 ** 6 lines, so any subset of them fits in a 64-bit mask.
_RUN_BITS = 6
_RUN_KEYS = ["run", *CHUNK_KEYS]


def is_header_line() -> Column:
    return contains("line_text", lit(":"))


def _parse_detail_fields() -> Column:
    """Split a detail line into an array of user, rating and date strings; null for a header."""
    return when(~is_header_line(), split("line_text", ",", 4))


def _with_runs(lines: DataFrame) -> DataFrame:
    run_index = shiftright("line_no", _RUN_BITS)
    offset = pmod("line_no", lit(2**_RUN_BITS))
    return with_chunks(lines).withColumns(
        {"run": run_index, "place": offset.cast("int")}
    )


def _runs(lines: DataFrame, **mask_keys: Column) -> DataFrame:
    """Aggregate lines to one row per run, with its sorted ``headers`` and line bitmasks.

    ``present`` has a bit set for every line, and ``masks`` has one entry per distinct value of
    ``mask_keys``. Consecutive lines are pre-aggregated before the shuffle. The result is
    materialized, so the input is scanned once and line numbers need not be stable across scans.
    """
    is_header = is_header_line()
    header_columns = {
        "header_place": when(is_header, col("place")),
        "header_id": when(
            is_header, to_int(substring_index("line_text", ":", 1), "bigint")
        ),
    }
    headers = collect_list(when(isnotnull("header_place"), struct(*header_columns)))
    return materialize(
        _with_runs(lines)
        .withColumns(header_columns | mask_keys)
        .groupBy(*_RUN_KEYS, *header_columns, *mask_keys)
        .agg(expr("bit_or(shiftleft(1L, place)) AS mask"))
        .groupBy(*_RUN_KEYS)
        .agg(
            sort_array(headers).alias("headers"),
            collect_list(struct(*mask_keys, "mask")).alias("masks"),
            bit_or("mask").alias("present"),
        )
    )


def _spans(runs: DataFrame) -> DataFrame:
    """Split each run into one span per block, covering offsets ``first_place`` to ``last_place``.

    ``block_no`` numbers headers from 1 and is 0 before the first. ``movie_id`` is null before the
    first header and after a header with an unparseable id, which still ends the previous block.
    ``lines_before`` is the total number of lines preceding the run.
    """
    run_stats = {
        "last_header": array_max("headers"),
        "n_headers": size("headers"),
        "n_lines": bit_count("present"),
    }
    forward_filled = with_preceding_aggregates(
        runs.withColumns(run_stats),
        [CHUNK_KEYS, "run"],
        last={"open_header": "last_header"},
        total={"headers_before": "n_headers", "lines_before": "n_lines"},
    )
    spans = forward_filled.selectExpr(
        "*", "explode(sequence(0, n_headers)) AS span"
    ).selectExpr(
        *runs.columns,
        "lines_before",
        "headers_before + span AS block_no",
        "coalesce(get(headers, span - 1), open_header).header_id AS movie_id",
        "coalesce(get(headers, span - 1).header_place, 0) AS first_place",
        f"coalesce(get(headers, span).header_place, {2**_RUN_BITS}) - 1 AS last_place",
    )
    return spans.filter("first_place <= last_place")


def _count_lines(
    mask: str, start: str = "first_place", end: str = "last_place"
) -> Column:
    """Count the bits set in ``mask`` between offsets ``start`` and ``end``, inclusive."""
    return expr(f"bit_count({mask} & shiftleft(-1L, {start}) & ~shiftleft(-2L, {end}))")


def _position(offset: str) -> Column:
    """Return a line's 1-based global position in read order."""
    return col("lines_before") + _count_lines("present", "0", offset)


def attach_headers(lines: DataFrame) -> DataFrame:
    """Add ``position``, ``block_no`` and ``movie_id`` to all lines, and ``fields`` to detail lines.

    The lines are not shuffled if the materialized spans are small enough to broadcast; otherwise
    they are hash-joined on the run keys. They are read twice, so a text scan is materialized first.
    """
    if is_text_scan(lines):
        lines = materialize(lines)
    spans = prepare_join_side(
        _spans(_runs(lines)).drop("headers", "masks"), octet_length("file_name")
    )
    return (
        _with_runs(lines)
        .join(spans, _RUN_KEYS)
        .filter("place BETWEEN first_place AND last_place")
        .select(
            *lines.columns, "block_no", "movie_id", _position("place").alias("position")
        )
        .withColumn("fields", pushdown_barrier(_parse_detail_fields()))
    )


def flatten_blocks(lines: DataFrame) -> DataFrame:
    """Return one row per detail line that has an integer rating and a parseable header."""
    details = attach_headers(lines).select(
        "file_name",
        "line_no",
        "movie_id",
        get("fields", USER_FIELD).alias("user_id"),
        pushdown_barrier(to_int(get("fields", RATING_FIELD))).alias("rating"),
        get("fields", DATE_FIELD).alias("rated_on"),
    )
    return details.dropna(subset=["movie_id", "rating"])


def tally_blocks(lines: DataFrame) -> DataFrame:
    """Count the rows ``flatten_blocks`` would return per movie and rating, in a single scan."""
    runs = _runs(lines, stars=get(_parse_detail_fields(), RATING_FIELD))
    span_counts = (
        _spans(runs)
        .selectExpr("*", "inline(masks)")
        .withColumns(
            {"rating": to_int(col("stars")), WEIGHT_COLUMN: _count_lines("mask")}
        )
        .filter(col(WEIGHT_COLUMN) > 0)
    )
    return merge_tallies(
        span_counts.dropna(subset=["movie_id", "rating"]), "movie_id", "rating"
    )


def index_blocks(lines: DataFrame) -> DataFrame:
    """Return one row per block with its header position, detail line count and file count."""
    per_file = (
        _spans(_runs(lines))
        .withColumn("n_lines", _count_lines("present"))
        .filter("block_no > 0 AND n_lines > 0")
        .groupBy("block_no", "movie_id", "file_name")
        .agg(
            F.min(shiftleft("run", _RUN_BITS) + col("first_place")).alias("line_no"),
            F.min(_position("first_place")).alias("start_position"),
            F.sum("n_lines").alias("n_lines"),
        )
    )
    blocks = per_file.groupBy("block_no", "movie_id").agg(
        F.min(struct("start_position", "file_name", "line_no")).alias("header"),
        (F.sum("n_lines") - 1).alias("n_details"),
        count("*").alias("n_files"),
    )
    return blocks.select(
        "header.file_name",
        "header.line_no",
        "block_no",
        "header.start_position",
        "movie_id",
        "n_details",
        "n_files",
    )
