"""Test the streaming jobs, stopping after each input and replaying the last batch on restart."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from reelgauge.sources.inputs import TABLE_SCHEMAS
from reelgauge.sources.reviews import REVIEW_COLUMNS
from reelgauge.streaming.alerts import RetiredFilmAlerts
from reelgauge.streaming.averages import CurrentFilmAverages
from reelgauge.streaming.charts import BestExclusives, DailyFilmRatings, TrendingFilms
from reelgauge.streaming.ingest import BlockIngest, ReviewIngest
from reelgauge.streaming.sessions import RaterSessions
from tests.support import assert_same_rows

DAY = date(2024, 3, 1)
MINUTES_PER_DAY = 24 * 60


def at(minute):
    return datetime(2024, 3, 1) + timedelta(minutes=minute)


def event(event_id, minute, film=1, rater=1, rating=4, delay=0):
    return event_id, film, rater, rating, at(minute), at(minute + delay)


def delete_last_commit(job):
    """Delete each checkpoint's latest commit to simulate a crash after batch output is written."""
    for commits_dir in Path(job.out).glob("checkpoints/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def deliver(frame, configure, tmp_path):
    configure({"spark.sql.shuffle.partitions": "2"})

    def append_and_run(job, *input_batches):
        source_dirs = [f"{tmp_path}/{table}" for table in job.watches]
        for table, source_dir, rows in zip(job.watches, source_dirs, input_batches):
            frame(TABLE_SCHEMAS[table], rows).coalesce(1).write.parquet(
                source_dir, mode="append"
            )
        delete_last_commit(job)
        job.run(*source_dirs)
        return job.result()

    return append_and_run


def test_review_ingest_drops_exact_duplicates_and_keeps_edits(spark, deliver, tmp_path):
    def make_review(body):
        values = {
            "review_id": "R1",
            "product_title": "Tide Part Two (1999)",
            "review_body": body,
        }
        return [values.get(name) for name in REVIEW_COLUMNS]

    job = ReviewIngest(spark, f"{tmp_path}/out")
    deliver(job, [make_review(None), make_review(None)])
    stored_df = deliver(job, [make_review(None), make_review("")]).drop("company")
    assert_same_rows(stored_df, [("R1", None, 1999, "tide 2")] * 2)


def test_block_ingest_restores_open_block_and_rejects_out_of_order_files(
    spark, tmp_path
):
    job = BlockIngest(spark, f"{tmp_path}/out")
    source_dir = tmp_path / "watched"
    source_dir.mkdir()
    for name, text in [
        ("b 1", "0,1\n7:\n1,2"),
        ("b+2", "2,3"),
        ("c", "3,4\nx:"),
        ("d", "4,5"),
    ]:
        (source_dir / name).write_text(text)
        job.run(str(source_dir))
        delete_last_commit(job)
    assert_same_rows(
        job.result().select("file_name", "line_no", "movie_id", "rating"),
        [("b 1", 3, 7, 2), ("b+2", 1, 7, 3), ("c", 1, 7, 4)],
    )
    (source_dir / "a").write_text("5,5")
    with pytest.raises(StreamingQueryException, match="a arrived after d"):
        job.run(str(source_dir))


def test_best_exclusives_removes_and_restores_titles_as_ratings_arrive(
    spark, deliver, tmp_path
):
    def make_ratings(*rows):
        return [(DAY, rating, None, title, company) for company, title, rating in rows]

    job = BestExclusives(spark, f"{tmp_path}/out")
    exclusives_df = deliver(job, make_ratings(("a", "Tide", "5"), ("a", "Salt", "4")))
    assert_same_rows(exclusives_df, [("a", "tide", 1, 5.0), ("a", "salt", 1, 4.0)])
    assert_same_rows(
        deliver(job, make_ratings(("b", "TIDE", "5"), ("a", "Salt", "3"))), []
    )
    assert_same_rows(
        deliver(job, make_ratings(("A ", "Salt", "5"))), [("a", "salt", 3, 4.0)]
    )


def test_late_ratings_are_counted_separately_and_deduplicated(spark, deliver, tmp_path):
    job = DailyFilmRatings(spark, f"{tmp_path}/out")
    late_event = event(2, 0, rating=1, delay=MINUTES_PER_DAY + 1)
    deliver(job, [event(1, 0, delay=MINUTES_PER_DAY), late_event])
    daily_df = deliver(
        job, [late_event, event(3, 0, rating=5, delay=-9), event(4, 0, rating=None)]
    )
    assert_same_rows(daily_df, [(1, DAY, 2, 1, 4.5)])
    assert_same_rows(job.late_events(), [late_event])


def test_stale_events_do_not_override_newer_updates_or_deletes(
    spark, frame, deliver, tmp_path
):
    titles_df = frame("movie_id bigint, title string", [(1, "Tide")])
    job = CurrentFilmAverages(spark, f"{tmp_path}/out", titles_df)
    averages_df = deliver(job, [event(1, 5), event(2, 5, rater=2), event(3, 5, film=2)])
    assert_same_rows(averages_df, [(1, "Tide", 2, 4.0), (2, None, 1, 4.0)])
    deliver(job, [event(4, 9, rating=1), event(5, 9, film=2, rating=None)])
    averages_df = deliver(
        job, [event(6, 7, rating=5), event(7, 7, film=2), event(8, 20, rating=9)]
    )
    assert_same_rows(averages_df, [(1, "Tide", 2, 2.5)])


def test_late_event_merges_two_sessions(spark, deliver, tmp_path):
    job = RaterSessions(spark, f"{tmp_path}/out")
    assert deliver(job, [event(1, 0), event(2, 60, film=2), event(3, 91)]).count() == 3
    sessions_df = deliver(
        job, [event(1, 0), event(4, 30, rating=None), event(5, -30, film=3)]
    )
    assert_same_rows(
        sessions_df, [(1, at(-30), at(60), 4, 3), (1, at(91), at(91), 1, 1)]
    )


def test_trending_films_retains_counts_for_films_outside_top_n(
    spark, deliver, tmp_path
):
    job = TrendingFilms(spark, f"{tmp_path}/out", period_days=2, places=1)
    deliver(job, [event(1, 0), event(2, 0), event(3, 0, film=2)])
    next_day_events = [event(n, MINUTES_PER_DAY, film=2) for n in (4, 5, 5)]
    assert_same_rows(
        deliver(job, next_day_events),
        [(date(2024, 2, 29), 1, 1, 2), (DAY, 1, 2, 3), (date(2024, 3, 2), 1, 2, 2)],
    )


def test_alerts_are_emitted_once_regardless_of_arrival_order(spark, deliver, tmp_path):
    job = RetiredFilmAlerts(spark, f"{tmp_path}/out")
    week = 7 * MINUTES_PER_DAY
    deletion = 8, 1, "delete", None, None, None, at(0)
    merge = 9, 2, "merge", None, None, 1, at(0)
    early_event = event(1, 0, film=2)
    deliver(job, [early_event, event(2, -1, film=2)], [deletion])
    alerts_df = deliver(
        job, [event(3, week - 1), event(4, week), early_event], [deletion, merge]
    )
    assert_same_rows(alerts_df.select("event_id", "change_id"), [(1, 9), (3, 8)])


@pytest.mark.parametrize(
    "kind, n_rows",
    [
        (RetiredFilmAlerts, 2),
        (RaterSessions, 2),
        (DailyFilmRatings, 2),
        (CurrentFilmAverages, 1),
    ],
)
def test_batch_reads_only_affected_partitions(
    spark, frame, deliver, tmp_path, kind, n_rows
):
    extra_args = [frame("movie_id bigint, title string", [])] * (
        kind is CurrentFilmAverages
    )
    job = kind(spark, f"{tmp_path}/out", *extra_args)

    def make_inputs(row_id, minute):
        return [event(row_id, minute, rater=row_id)], [
            (row_id, 1, "delete", 0, "", 0, at(minute))
        ]

    deliver(job, *make_inputs(1, 0))
    backups = {
        path: path.read_bytes()
        for path in tmp_path.glob("out/*/*=*/batch_no=*/*.parquet")
    }
    assert backups
    # Corrupt the existing files for the duration of one batch so that any read of them fails.
    for path in backups:
        path.write_bytes(b"spoilt")
    deliver(job, *make_inputs(2, 30 * MINUTES_PER_DAY))
    for path, content in backups.items():
        path.write_bytes(content)
    assert job.result().count() == n_rows


def test_state_store_uses_rocksdb(spark, deliver, tmp_path):
    deliver(TrendingFilms(spark, f"{tmp_path}/out"), [event(1, 0)])
    assert list(tmp_path.glob("out/checkpoints/*/state/*/*/1.changelog"))


def test_block_ingest_processes_single_and_multipart_files_in_bounded_steps(
    spark, tmp_path
):
    files = {
        "c": "3,3",
        "b/part-10.txt": "8:\n2,2",
        "b/part-9.txt": "7:\n1,1",
        "a": "6:",
    }
    for name, text in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(text)
    job = BlockIngest(spark, f"{tmp_path}/out", step_bytes=5)
    job.run(f"{tmp_path}/in")
    ratings_df = job.result().select("file_name", "line_no", "movie_id")
    assert_same_rows(ratings_df, [("b", 2, 7), ("b", 4, 8), ("c", 1, 8)])
    assert len(list(tmp_path.glob("out/ratings/batch=0/step=*"))) == 2
