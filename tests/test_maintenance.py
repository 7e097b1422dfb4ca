"""Check that table updates are idempotent, including after an interrupted run."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from reelgauge.maintenance import catalog, deliveries, feed, reviews
from reelgauge.maintenance.archive import RECENT_TABLE, UNION_VIEW, TieredRatings
from reelgauge.maintenance.jobs import refresh_avg_ratings
from reelgauge.sources.inputs import LINE_SCHEMA, TABLE_SCHEMAS
from reelgauge.sources.providers import DELIVERY_SCHEMA
from reelgauge.storage.database import Database
from tests.support import assert_same_rows, number_lines

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def noon(day):
    return datetime(day.year, day.month, day.day, 12)


def test_reloads_partial_delivery_and_skips_complete_delivery(spark, frame, tmp_path):
    database = Database.create(spark, str(tmp_path))
    jan_rows, feb_rows = (
        [(day, 4, None, "Tide", "alba")] * 2 for day in (JANUARY, FEBRUARY)
    )
    initial_files = deliveries.append_deliveries(
        database, frame(DELIVERY_SCHEMA, jan_rows)
    ).inputFiles()
    database.insert(deliveries.DELIVERED_TABLE, frame(DELIVERY_SCHEMA, feb_rows[:1]))
    for _ in range(2):
        result_df = deliveries.append_deliveries(
            database, frame(DELIVERY_SCHEMA, jan_rows + feb_rows)
        )
        assert_same_rows(
            deliveries.compute_delivery_totals(result_df),
            [(d, "alba", 2, 2, 8) for d in (JANUARY, FEBRUARY)],
        )
    assert set(initial_files) < set(result_df.inputFiles())


def test_overwrites_only_company_partition_and_ignores_stale_snapshots(frame, tmp_path):
    def apply_snapshot_rows(*rows):
        incoming_df = frame(
            DELIVERY_SCHEMA, [(day, 4, None, "Tide", company) for day, company in rows]
        )
        return deliveries.apply_snapshots(incoming_df, f"{tmp_path}/snapshots")

    initial_files = apply_snapshot_rows(
        (JANUARY, "alba"), (JANUARY, "007"), (JANUARY, None)
    ).inputFiles()
    for rows in ([(MARCH, "alba")] * 2, [(MARCH, "alba")] * 2, [(FEBRUARY, "alba")]):
        result_df = apply_snapshot_rows(*rows)
        assert_same_rows(
            result_df.select("company", "delivered_on"),
            [("alba", MARCH)] * 2 + [("007", JANUARY)],
        )
    assert {path for path in initial_files if "=007" in path} < set(
        result_df.inputFiles()
    )


def test_summary_merge_reimputes_earlier_year_and_is_idempotent(spark, frame, tmp_path):
    summary = deliveries.IncrementalSummary(spark, str(tmp_path))
    history = [(JANUARY, 5, 2004, "Tide", "a"), (JANUARY, 3, None, "Tide", "b")]
    summary.merge(frame(DELIVERY_SCHEMA, [*history, (JANUARY, 1, None, None, "a")]))
    for _ in range(2):
        summary.merge(frame(DELIVERY_SCHEMA, [(MARCH, 4, 1998, "TIDE!", "b")]))
        assert_same_rows(
            summary.read(),
            [
                ("a", "tide", 2004, Decimal("5.00")),
                ("b", "tide", 1998, Decimal("3.50")),
                ("a", None, None, Decimal("1.00")),
            ],
        )


def test_upsert_ignores_stale_reviews_and_quarantines_invalid_ones(
    spark, frame, tmp_path
):
    table = reviews.get_reviews_table(spark, f"{tmp_path}/table")

    def ingest_delivery(*lines):
        header = "review_id\tproduct_id\tstar_rating\treview_date"
        delivery_df = frame(
            LINE_SCHEMA, number_lines({"delivery.tsv": [header, *lines]})
        )
        reviews.upsert_reviews(
            table, reviews.validate_delivery(delivery_df, f"{tmp_path}/quarantine")
        )

    ingest_delivery(*(f"R{n}\tP\t1\t2024-02-01" for n in (1, 2, 3)))
    # The last two lines are deliberately malformed.
    updates = (
        "R1\tP\t2\t2024-02-01",
        "R2\tP\t2\t2024-01-01",
        "R3\tP\tfive\t2024-03-01",
        "R4\tP",
    )
    for _ in range(2):
        ingest_delivery(*updates)
        stored_df = table.read().select("review_id", "rating")
        assert_same_rows(stored_df, [("R1", 2), ("R2", 1), ("R3", 1)])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select("reason", "line_text"),
        [("bad_rating", updates[2]), ("too_few_fields", updates[3])],
    )


def test_feed_merge_is_idempotent(spark, frame, tmp_path):
    table = feed.get_ratings_table(spark, str(tmp_path))
    table.replace(
        frame(
            table.schema,
            [(1, user_id, 3, FEBRUARY, "snapshot") for user_id in (1, 2, 3)],
        )
    )
    tombstones = [(2, None, JANUARY), (3, None, MARCH), (5, None, MARCH)]
    events = [(1, 5, FEBRUARY), (4, 2, MARCH), *tombstones]
    rows = [
        (user_id, 1, user_id, rating, noon(day), noon(day))
        for user_id, rating, day in events
    ]
    for _ in range(2):
        assert_same_rows(
            feed.apply_feed(table, frame(TABLE_SCHEMAS["rating_feed"], rows)),
            [
                (1, 1, 5, FEBRUARY, "feed"),
                (1, 2, 3, FEBRUARY, "snapshot"),
                (1, 4, 2, MARCH, "feed"),
            ],
        )


def test_applying_catalog_changes_is_idempotent(spark, frame, tmp_path):
    table = catalog.get_catalog_table(spark, str(tmp_path))
    table.replace(
        frame(table.schema, [(movie_id, 1999, "Old", None) for movie_id in (1, 2, 3)])
    )
    change_log = [
        (10, 1, "upsert", None, "New", None, noon(MARCH)),
        (11, 1, "delete", None, None, None, noon(JANUARY)),
        (12, 2, "merge", None, None, 3, noon(MARCH)),
        (13, 9, "delete", None, None, None, noon(MARCH)),
    ]
    for _ in range(2):
        current_df = catalog.apply_changes(
            table, frame(TABLE_SCHEMAS["catalog_changes"], change_log)
        )
        assert_same_rows(current_df, [(1, None, "New", 10), (3, 1999, "Old", None)])


def test_view_returns_each_rating_once_when_archiving_is_interrupted(
    spark, frame, tmp_path
):
    tiers = TieredRatings(
        Database.create(spark, f"{tmp_path}/db"), f"{tmp_path}/archive"
    )
    days = date(2023, 12, 31), date(2024, 1, 31), FEBRUARY
    schema = (
        "movie_id bigint, user_id bigint, rating int, rated_on date, n_versions bigint"
    )
    tiers.load(
        frame(schema, [(1, user_id, 4, day, 1) for user_id, day in enumerate(days)])
    )
    expected = list(zip(["archive", "archive", "recent"], days))

    tiers.copy_to_archive(FEBRUARY)
    tiers.publish_view(FEBRUARY)
    assert_same_rows(
        tiers.database.read(UNION_VIEW).select("tier", "rated_on"), expected
    )
    for _ in range(2):
        assert_same_rows(
            tiers.move_before(FEBRUARY).select("tier", "rated_on"), expected
        )

    assert tiers.database.read(RECENT_TABLE).count() == 1
    partitions = sorted(
        path.name for path in (tmp_path / "archive").glob("rated_year=*")
    )
    assert partitions == ["rated_year=2023", "rated_year=2024"]
    with pytest.raises(ValueError, match="already reaches"):
        tiers.move_before(JANUARY)


@pytest.mark.parametrize("stops_after_copy", [False, True])
def test_rerunning_archive_in_new_session_leaves_no_duplicates_on_disk(
    spark, frame, tmp_path, stops_after_copy
):
    schema = (
        "movie_id bigint, user_id bigint, rating int, rated_on date, n_versions bigint"
    )
    ratings_df = frame(schema, [(1, 1, 4, JANUARY, 1), (1, 2, 4, FEBRUARY, 1)])
    # Reuse the directory under another database name to simulate a new session's empty catalog.
    first_run, second_run = (
        TieredRatings(
            Database.create(spark, f"{tmp_path}/db", name), f"{tmp_path}/archive"
        )
        for name in (f"first_{stops_after_copy}", f"second_{stops_after_copy}")
    )
    first_run.load(ratings_df)
    (first_run.copy_to_archive if stops_after_copy else first_run.move_before)(FEBRUARY)
    second_run.load(ratings_df)
    second_run.move_before(FEBRUARY)
    for subdir, user_id in ("archive", 1), (f"db/{RECENT_TABLE}", 2):
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/{subdir}").select("user_id"), [(user_id,)]
        )


def test_repeated_refresh_to_same_directory_returns_same_changes(
    spark, tiny_dir, tmp_path
):
    first_result = refresh_avg_ratings(spark, tiny_dir, str(tmp_path)).collect()
    assert_same_rows(refresh_avg_ratings(spark, tiny_dir, str(tmp_path)), first_result)
