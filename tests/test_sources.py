"""Test the raw file readers. The malformed lines are synthetic test data."""

import gzip
from collections import Counter
from datetime import date, datetime
from random import Random

import pytest

from reelgauge.sources import blocks, files
from reelgauge.sources.inputs import LINE_SCHEMA, Landing, RawFiles
from reelgauge.sources.landing import land
from reelgauge.sources.providers import read_delivery_files
from reelgauge.sources.reviews import parse_review_lines, store_review_lines
from tests.support import assert_same_rows, number_lines

BLOCK_FILES = {
    "a.txt": ["9,1,2005-01-01", "1:", "11,5,2005-01-02", "12,x", "7:", "23:"],
    "b.txt": ["13,2,2005-01-04,extra", ""],
    "c.txt": ["14,55", "bad:", "15,4,2005-01-05", " 45 :", ",3,"],
}


def write_gzipped(path, text):
    path.write_bytes(gzip.compress(text.encode()))


def test_flatten_blocks_forward_fills_headers_across_files_and_drops_invalid_blocks(
    frame,
):
    lines_df = frame(LINE_SCHEMA, reversed(number_lines(BLOCK_FILES)))
    assert_same_rows(
        blocks.flatten_blocks(lines_df),
        [
            ("a.txt", 3, 1, "11", 5, "2005-01-02"),
            ("b.txt", 1, 23, "13", 2, "2005-01-04"),
            ("c.txt", 1, 23, "14", 55, None),
            ("c.txt", 5, 45, "", 3, ""),
        ],
    )


def test_index_includes_empty_invalid_and_multi_file_blocks(frame):
    assert_same_rows(
        blocks.index_blocks(frame(LINE_SCHEMA, number_lines(BLOCK_FILES))),
        [
            ("a.txt", 2, 1, 2, 1, 2, 1),
            ("a.txt", 5, 2, 5, 7, 0, 1),
            ("a.txt", 6, 3, 6, 23, 3, 3),
            ("c.txt", 2, 4, 10, None, 1, 1),
            ("c.txt", 4, 5, 12, 45, 1, 1),
        ],
    )


@pytest.fixture
def block_folder(tmp_path):
    """Write three block files (one gzipped), skewed so that one film has a third of the lines."""
    rng = Random(1)
    lines = []
    rating_counts = Counter()
    for movie_id in range(120):
        lines.append(f"{movie_id}:")
        for user_id in range(
            2500 if movie_id == 70 else rng.choice([0, 0, 1, 62, 63, 64, 130])
        ):
            rating = rng.randint(1, 5)
            lines.append(f"{user_id},{rating},2020-01-01")
            rating_counts[movie_id, rating] += 1
    (tmp_path / "combined_1.txt").write_text("\n".join(lines[:3000]))
    write_gzipped(tmp_path / "combined_2.txt.gz", "\n".join(lines[3000:4000]))
    (tmp_path / "combined_3.txt").write_text("\r\n".join(lines[4000:]) + "\r\n")
    (tmp_path / "notes.txt").write_text("999:\n1,1,2020-01-01")
    return f"{tmp_path}/combined*", lines, rating_counts


@pytest.mark.parametrize("split_bytes", ["1024", "128m"])
def test_ratings_are_independent_of_input_split_size(
    spark, configure, block_folder, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    pattern, _, counts = block_folder
    lines_df = files.read_lines(spark, pattern)
    expected = [(*key, n) for key, n in counts.items()]
    assert_same_rows(blocks.tally_blocks(lines_df), expected)
    flattened_df = blocks.flatten_blocks(lines_df)
    configure({"spark.sql.files.maxPartitionBytes": "16k"})
    assert_same_rows(flattened_df.groupBy("movie_id", "rating").count(), expected)


def test_landing_preserves_lines_and_numbers_them_from_one_per_file(
    spark, configure, block_folder, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "4096"})
    pattern, lines, _ = block_folder
    landed = sorted(
        land(Landing(spark, f"{tmp_path}/landed"), "block_lines", [pattern]).collect()
    )
    assert [row.line_text for row in landed] == lines
    line_counts = 3000, 1000, len(lines) - 4000
    assert [row.line_no for row in landed] == [
        n + 1 for count in line_counts for n in range(count)
    ]


def test_landing_casts_columns_by_header_name(spark, tmp_path):
    (tmp_path / "feed.csv").write_text(
        "rated_at,user_id,event_id,movie_id,rating\n2024-01-02 03:04:05,7,1,9,\n"
    )
    landing = Landing(spark, f"{tmp_path}/landed")
    land(landing, "rating_feed", [f"{tmp_path}/feed.csv"])
    assert_same_rows(
        landing.feed(), [(1, 9, 7, None, datetime(2024, 1, 2, 3, 4, 5), None)]
    )


@pytest.mark.parametrize(
    "keep_commas, title", [(False, "Beta"), (True, "Beta, the Sequel")]
)
def test_catalog_parses_invalid_values_as_null(spark, tmp_path, keep_commas, title):
    path = tmp_path / "titles.csv"
    path.write_text('1,2003,"Alpha\n\n 23 ,NULL,Beta, the Sequel\nx,19??,\n7\n')
    catalog_df = RawFiles(spark, catalog_files=str(path)).catalog(keep_commas)
    assert_same_rows(
        catalog_df.select("movie_id", "year", "title"),
        [(1, 2003, '"Alpha'), (23, None, title), (None, None, None), (7, None, None)],
    )


def test_review_sets_support_gzip_and_different_schemas(spark, tmp_path):
    (tmp_path / "disc.tsv").write_text('product_title\tstar_rating\n"Unclosed \t5\n')
    write_gzipped(tmp_path / "tape.tsv.gz", "star_rating\tx\tproduct_title\n1\t\tB\n")
    reviews_df = RawFiles(
        spark, [f"{tmp_path}/disc.tsv", f"{tmp_path}/tape.tsv.gz"]
    ).reviews()
    assert_same_rows(
        reviews_df.select("product_title", "star_rating"),
        [('"Unclosed ', "5"), ("B", "1")],
    )


def test_header_mismatch_within_review_set_raises_instead_of_swapping_columns(
    spark, tmp_path
):
    (tmp_path / "1.tsv").write_text("product_title\tstar_rating\nA\t5\n")
    (tmp_path / "2.tsv").write_text("star_rating\tproduct_title\n1\tB\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        RawFiles(spark, [str(tmp_path)]).reviews().collect()


def test_delivery_reader_preserves_quoted_titles_and_normalizes_company(
    spark, tmp_path
):
    (tmp_path / "delivery.csv").write_text(
        "company,title,rating,release_year,delivered_on\n"
        '" Alba ","Up, ""Down""\nAway",4.5,1999,2024-01-05\n'
        '"  ","",12,199x,2024-01-05\n'
    )
    day = date(2024, 1, 5)
    assert_same_rows(
        read_delivery_files(spark, [str(tmp_path)]),
        [(day, None, 1999, 'Up, "Down"\nAway', "alba"), (day, 12, None, None, None)],
    )


def test_malformed_review_lines_are_quarantined_with_raw_text(spark, frame, tmp_path):
    header = "star_rating\tunknown\treview_id"
    raw_lines = [header, '5\t"\tR1', "", header, "4", "\t" * 3]
    lines_df = frame(LINE_SCHEMA, number_lines({"delivery.tsv": raw_lines}))
    store_review_lines(
        parse_review_lines(lines_df), f"{tmp_path}/ok", f"{tmp_path}/bad"
    )
    valid_df = spark.read.parquet(f"{tmp_path}/ok").select(
        "review_id", "star_rating", "product_id"
    )
    assert_same_rows(valid_df, [("R1", "5", None)])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/bad").select("status", "line_text"),
        [
            ("blank", ""),
            ("repeated_header", header),
            ("too_few_fields", "4"),
            ("too_many_fields", "\t" * 3),
        ],
    )
