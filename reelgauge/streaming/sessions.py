"""Sessionize rating events per user, allowing late events to extend or merge sessions at any time.

Spark's session windows need a watermark to emit individual sessions, and would hold every film a
bot rates in one state row. Instead, time is bucketed into slots as long as the session gap. All of
a user's events in a slot belong to one session, so window functions process one row per slot
regardless of the user's event volume.

Sessions and their visits (events aggregated by user, slot and film) are stored in journals
partitioned by day, with each session written to every day it spans. A batch reads only the
partitions covering its own events and the sessions they affect.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    floor,
    lit,
    sequence,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from reelgauge.functions.calendar import day_number, minute_number
from reelgauge.operators.groups import union_all
from reelgauge.storage.journal import Journal, collect_partition_ids
from reelgauge.storage.lineage import materialize
from reelgauge.storage.versions import TOMBSTONE_COLUMN
from reelgauge.streaming.base import StreamJob, build_foreach_batch_writer

_SESSION_SCHEMA = (
    "user_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, "
    f"n_events bigint, n_films bigint, {TOMBSTONE_COLUMN} boolean, day_no bigint"
)
_SESSION_KEYS = ["user_id", "started_at"]
_VISIT_SCHEMA = "user_id bigint, slot bigint, movie_id bigint, day_no bigint"


def _explode_days(margin: timedelta = timedelta(0)) -> Column:
    """Explode an interval, padded by ``margin`` on both sides, into one row per day."""
    start = col("started_at") - lit(margin)
    end = col("ended_at") + lit(margin)
    return explode(sequence(day_number(start), day_number(end)))


def _session_aggregates() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_events").alias("n_events"),
    ]


@dataclass(frozen=True)
class RaterSessions(StreamJob):
    """Track user sessions, starting a new one after more than ``gap_minutes`` of inactivity."""

    watches = ("rating_feed",)

    gap_minutes: int = 30

    def writers(self, feed_df: DataFrame) -> dict[str, DataStreamWriter]:
        events_df = feed_df.select("event_id", "user_id", "movie_id", "rated_at")
        return {
            "sessions": build_foreach_batch_writer(
                events_df.dropDuplicates(["event_id"]), self._merge
            )
        }

    def result(self) -> DataFrame:
        sessions_df = self._sessions().latest(_SESSION_KEYS)
        return sessions_df.filter(col("day_no") == day_number(col("started_at"))).drop(
            "day_no"
        )

    def _sessions(self) -> Journal:
        return Journal(self.spark, f"{self.out}/sessions", _SESSION_SCHEMA)

    def _visits(self) -> Journal:
        return Journal(self.spark, f"{self.out}/visits", _VISIT_SCHEMA)

    def _gap(self) -> Column:
        return lit(timedelta(minutes=self.gap_minutes))

    def _slot(self, timestamp_col: str) -> Column:
        return floor(minute_number(col(timestamp_col)) / self.gap_minutes)

    def _merge(self, events_df: DataFrame, batch_id: int) -> None:
        event_time = col("rated_at")
        time_buckets = day_number(event_time).alias("day_no"), self._slot(
            "rated_at"
        ).alias("slot")
        visits_df = materialize(
            events_df.withColumns(
                {"started_at": event_time, "ended_at": event_time, "n_events": lit(1)}
            )
            .groupBy("user_id", *time_buckets, "movie_id")
            .agg(*_session_aggregates())
        )
        self._visits().append(visits_df, batch_id)
        intervals_df = materialize(self._chained(self._spans(visits_df, batch_id)))
        upserts_df = (
            intervals_df.groupBy("user_id", "session_start")
            .agg(*_session_aggregates(), F.max("is_new").alias("is_new"))
            .filter("is_new")
        )
        superseded_df = intervals_df.filter(
            ~col("is_new") & (col("started_at") != col("session_start"))
        )
        changes_df = union_all(
            self._with_film_counts(materialize(upserts_df), batch_id).withColumn(
                TOMBSTONE_COLUMN, lit(False)
            ),
            superseded_df.withColumn(TOMBSTONE_COLUMN, lit(True)),
            fill_missing=True,
        )
        self._sessions().append(
            changes_df.withColumn("day_no", _explode_days()), batch_id
        )

    def _spans(self, visits_df: DataFrame, batch_id: int) -> DataFrame:
        """Union the batch's per-slot intervals with the stored sessions they could extend."""
        slots_df = (
            visits_df.groupBy("user_id", "slot")
            .agg(*_session_aggregates())
            .drop("slot")
        )
        days = collect_partition_ids(
            visits_df, _explode_days(timedelta(minutes=self.gap_minutes))
        )
        stored_sessions_df = self._sessions().latest(
            _SESSION_KEYS, days, before=batch_id
        )
        users_df = visits_df.select("user_id").distinct()
        candidates_df = (
            stored_sessions_df.drop("n_films", "day_no")
            .join(users_df, "user_id", "semi")
            .distinct()
        )
        return union_all(
            slots_df.withColumn("is_new", lit(True)),
            candidates_df.withColumn("is_new", lit(False)),
        )

    def _chained(self, intervals_df: DataFrame) -> DataFrame:
        """Assign each interval its ``session_start`` using gaps-and-islands grouping."""
        user_window = Window.partitionBy("user_id").orderBy("started_at", "is_new")
        max_previous_end = F.max("ended_at").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_within_gap = col("started_at") <= max_previous_end + self._gap()
        flagged_df = intervals_df.withColumn(
            "opening", when(is_within_gap, None).otherwise(col("started_at"))
        )
        return flagged_df.withColumn(
            "session_start", F.max("opening").over(user_window)
        ).drop("opening")

    def _with_film_counts(self, sessions_df: DataFrame, batch_id: int) -> DataFrame:
        """Count distinct films per session by joining all visits so far on user and slot."""
        visits_df = self._visits().read(
            collect_partition_ids(sessions_df, _explode_days()), before=batch_id + 1
        )
        slots = explode(sequence(self._slot("started_at"), self._slot("ended_at")))
        return (
            sessions_df.withColumn("slot", slots)
            .join(visits_df, ["user_id", "slot"])
            .groupBy("user_id", "started_at", "ended_at", "n_events")
            .agg(count_distinct("movie_id").alias("n_films"))
        )
