from pathlib import Path

import pytest
from pyspark import SparkFiles
from pyspark.sql.functions import length

from reelgauge.llm.exact_dedup import ExactDeduplicator, drop_exact_duplicates
from tests.llm.support import DOC_SCHEMA
from tests.support import assert_same_rows


@pytest.fixture
def deliver(spark, frame, configure, tmp_path):
    """Append rows and run a new deduplicator, forcing it to replay the last micro-batch first."""
    configure({"spark.sql.shuffle.partitions": "2"})

    def append_and_run(rows, **settings):
        frame(DOC_SCHEMA, rows).coalesce(2).write.parquet(
            f"{tmp_path}/in [box]", mode="append"
        )
        for last_commit in sorted(
            Path(tmp_path, "out/checkpoint/commits").glob("[0-9]*")
        )[-1:]:
            last_commit.unlink()
            last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
        deduplicator = ExactDeduplicator(spark, f"{tmp_path}/out", **settings)
        deduplicator.run(f"{tmp_path}/in [box]")
        return deduplicator.decisions().select(
            "doc_id", "keep_id", "group_size", "kept"
        )

    return append_and_run


def test_detects_duplicates_across_restarts_from_checkpointed_state(deliver, tmp_path):
    decisions = deliver([(5, "a"), (1, "a"), (2, "A"), (3, None)])
    assert_same_rows(
        decisions, [(5, 5, 2, True), (1, 5, 2, False), (2, 2, 1, True), (3, 3, 1, True)]
    )
    assert_same_rows(
        deliver([(4, "a"), (9, ""), (6, "a ")]).filter("kept"),
        [(5, 5, 3, True), (2, 2, 1, True), (9, 9, 2, True), (6, 6, 1, True)],
    )
    assert list(tmp_path.glob("out/checkpoint/state/0/*/*.changelog"))


def test_closes_state_stores_after_run(deliver):
    def get_open_state_stores():
        return set(Path(SparkFiles.getRootDirectory()).parent.glob("StateStoreId*"))

    stores_before = get_open_state_stores()
    assert_same_rows(deliver([(1, "a"), (2, "a")]), [(1, 2, 2, False), (2, 2, 2, True)])
    assert get_open_state_stores() <= stores_before


def test_hash_collisions_do_not_merge_distinct_texts(deliver, at_scale):
    def hash_by_length(text):
        return length(text).cast("string")

    deliver([(n, "aa") for n in range(30)] + [(40, "bb")], digest_of=hash_by_length)
    decisions = deliver([(50, "bb"), (51, "cc"), (30, "aa")], digest_of=hash_by_length)
    assert_same_rows(
        decisions.filter("kept"),
        [(30, 30, 31, True), (50, 50, 2, True), (51, 51, 1, True)],
    )


def test_keeps_one_full_row_per_text_with_duplicates_ties_and_null_ids(frame):
    long_text = "x" * 2_000_000
    schema = "locator int, doc_id bigint, text string, `others.digest` string"
    expected = [(1, 1, "twice", "a"), (2, 7, None, None), (3, None, "lone", "b")]
    expected += [(4, 8, f"{long_text}a", ""), (5, 9, f"{long_text}b", "")]
    docs = frame(
        schema,
        [*expected, expected[0], (6, None, "", "c"), (7, 2, f"{long_text}a", "d")],
    )
    result = drop_exact_duplicates(docs)
    assert result.dtypes == docs.dtypes
    assert_same_rows(result, expected)
    assert drop_exact_duplicates(frame(DOC_SCHEMA, [])).isEmpty()
