"""Alerts for ratings submitted shortly after a film was removed or merged."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, isnull, lit, sequence, struct
from pyspark.sql.streaming import DataStreamWriter

from reelgauge.concurrency import run_concurrently
from reelgauge.functions.calendar import day_number
from reelgauge.functions.numbers import is_valid_rating
from reelgauge.maintenance.catalog import REMOVAL_CHANGE_TYPES
from reelgauge.operators.groups import union_all
from reelgauge.operators.joins import salted_join
from reelgauge.storage.journal import Journal, collect_partition_ids
from reelgauge.storage.lineage import materialize
from reelgauge.storage.sinks import read_if_exists, overwrite_parquet
from reelgauge.streaming.base import StreamJob, build_foreach_batch_writer

_EVENT_SCHEMA = "event_id bigint, movie_id bigint, rating int, rated_at timestamp_ntz, day_no bigint"
_CHANGE_SCHEMA = "change_id bigint, movie_id bigint, merged_into bigint, changed_at timestamp_ntz, day_no bigint"
_ALERT_SCHEMA = (
    "event_id bigint, change_id bigint, movie_id bigint, rating int, "
    "rated_at timestamp_ntz, merged_into bigint"
)


@dataclass(frozen=True)
class RetiredFilmAlerts(StreamJob):
    """Join the rating and catalog change streams, allowing unbounded lag on either side.

    The streaming query is stateless. Both sides are stored in journals partitioned by day, and each
    batch is joined only with partitions within ``watch_days`` of its own events.
    """

    watches = ("rating_feed", "catalog_changes")

    watch_days: int = 7

    def writers(
        self, feed_df: DataFrame, changes_df: DataFrame
    ) -> dict[str, DataStreamWriter]:
        combined_df = union_all(
            feed_df.filter(is_valid_rating(col("rating"))).drop(
                "user_id", "received_at"
            ),
            changes_df.filter(col("change_type").isin(*REMOVAL_CHANGE_TYPES)).drop(
                "title"
            ),
            fill_missing=True,
        ).withColumn("day_no", day_number(coalesce("rated_at", "changed_at")))
        return {"alerts": build_foreach_batch_writer(combined_df, self._pair_up)}

    def result(self) -> DataFrame:
        return read_if_exists(self.spark, _ALERT_SCHEMA, f"{self.out}/alerts")

    def _pair_up(self, batch_df: DataFrame, batch_id: int) -> None:
        """Emit each matching rating/change pair once, in the batch where its later side arrives."""
        event_journal = Journal(self.spark, f"{self.out}/events", _EVENT_SCHEMA)
        change_journal = Journal(self.spark, f"{self.out}/retirements", _CHANGE_SCHEMA)
        batch_df, is_event = materialize(batch_df), isnull("change_type")
        new_events_df, new_changes_df = run_concurrently(
            self.spark,
            lambda: event_journal.append_unseen(
                batch_df.filter(is_event), "event_id", batch_id
            ),
            lambda: change_journal.append_unseen(
                batch_df.filter(~is_event), "change_id", batch_id
            ),
        )
        day = col("day_no")
        lookback_days = collect_partition_ids(
            new_events_df, explode(sequence(day - self.watch_days, day))
        )
        lookahead_days = collect_partition_ids(
            new_changes_df, explode(sequence(day, day + self.watch_days))
        )
        alerts_df = union_all(
            self._alerts(
                new_events_df, change_journal.read(lookback_days, before=batch_id + 1)
            ),
            self._alerts(
                event_journal.read(lookahead_days, before=batch_id), new_changes_df
            ),
        )
        overwrite_parquet(alerts_df, f"{self.out}/alerts/batch={batch_id}")

    def _alerts(self, events_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        day = col("day_no")
        join_key = struct("movie_id", "day_no").alias("film_day")
        exploded_changes_df = changes_df.withColumn(
            "day_no", explode(sequence(day, day + self.watch_days))
        )
        joined_df = salted_join(
            events_df.select(join_key, "event_id", "movie_id", "rating", "rated_at"),
            exploded_changes_df.select(
                join_key, "change_id", "merged_into", "changed_at"
            ),
            "film_day",
            spread_by="event_id",
        )
        window_end = col("changed_at") + lit(timedelta(days=self.watch_days))
        is_in_window = (col("rated_at") >= col("changed_at")) & (
            col("rated_at") < window_end
        )
        return joined_df.filter(is_in_window).drop("film_day", "changed_at")
