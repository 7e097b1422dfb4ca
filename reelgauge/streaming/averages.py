"""Maintain each film's average rating as users add, update and retract ratings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    struct,
    try_divide,
    unix_millis,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from reelgauge.concurrency import run_concurrently
from reelgauge.maintenance.feed import EVENT_ORDER, RATING_KEYS, filter_valid_events
from reelgauge.operators.groups import union_all
from reelgauge.storage.journal import Journal, collect_partition_ids
from reelgauge.storage.lineage import materialize
from reelgauge.storage.versions import TOMBSTONE_COLUMN, VersionedTable
from reelgauge.streaming.base import StreamJob, build_foreach_batch_writer


@dataclass(frozen=True)
class CurrentFilmAverages(StreamJob):
    """Incrementally update the average rating per film.

    ``titles`` is a lookup table with one row per ``movie_id`` and its ``title``.

    Streaming state holds the latest event per user and film, including retractions, so an
    out-of-order event cannot overwrite a newer one. Each batch applies deltas to the film totals.
    To compute them, a journal stores the latest events partitioned by *cohort*, the batch in which
    the user first rated the film. New ratings need no lookup, and an update reads only its cohort.
    """

    watches = ("rating_feed",)

    titles: DataFrame

    def writers(self, feed_df: DataFrame) -> dict[str, DataStreamWriter]:
        latest_events_df = (
            filter_valid_events(feed_df)
            .withColumn("batch_time", unix_millis(current_timestamp()))
            .groupBy(RATING_KEYS)
            .agg(
                F.max(struct(*EVENT_ORDER)).alias("event"),
                F.min("batch_time").alias("cohort"),
                (F.min("batch_time") < F.max("batch_time")).alias("is_known"),
            )
        )
        return {
            "averages": build_foreach_batch_writer(
                latest_events_df, self._merge
            ).outputMode("update")
        }

    def result(self) -> DataFrame:
        return self._averages().read().drop("rating_sum")

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        updates_df = batch_df.filter("is_known")
        history_df = self._events().read(
            collect_partition_ids(updates_df, "cohort"), before=batch_id
        )
        previous_df = (
            history_df.join(updates_df, RATING_KEYS, "semi")
            .groupBy(RATING_KEYS)
            .agg(F.max(struct(*EVENT_ORDER)).alias("replaced"))
        )
        joined_df = batch_df.join(previous_df, RATING_KEYS, "left")
        changed_df = materialize(
            joined_df.filter("NOT event <=> replaced").select("*", "event.*")
        )
        run_concurrently(
            self.spark,
            lambda: self._events().append(changed_df, batch_id),
            lambda: self._averages().apply(
                self._moved_averages(changed_df, batch_id), batch_id
            ),
        )

    def _moved_averages(self, changed_df: DataFrame, batch_id: int) -> DataFrame:
        new_rating = col("rating")
        old_rating = col("replaced.rating")
        deltas_df = changed_df.select(
            "movie_id",
            (
                new_rating.isNotNull().cast("int") - old_rating.isNotNull().cast("int")
            ).alias("n_raters"),
            (zeroifnull(new_rating) - zeroifnull(old_rating)).alias("rating_sum"),
        )
        totals_df = self._averages().read(before=batch_id).select(deltas_df.columns)
        return (
            union_all(
                deltas_df,
                totals_df.join(
                    changed_df.select("movie_id").distinct(), "movie_id", "semi"
                ),
            )
            .groupBy("movie_id")
            .agg(
                F.sum("n_raters").alias("n_raters"),
                F.sum("rating_sum").alias("rating_sum"),
            )
            .join(self.titles.select("movie_id", "title"), "movie_id", "left")
            .withColumn("avg_rating", try_divide("rating_sum", "n_raters"))
            .withColumn(TOMBSTONE_COLUMN, col("n_raters") == 0)
        )

    def _events(self) -> Journal:
        schema = (
            "movie_id bigint, user_id bigint, rated_at timestamp_ntz, event_id bigint, rating int, "
            "cohort bigint"
        )
        return Journal(
            self.spark, f"{self.out}/deciding_events", schema, partition="cohort"
        )

    def _averages(self) -> VersionedTable:
        schema = "movie_id bigint, title string, n_raters bigint, avg_rating double, rating_sum bigint"
        return VersionedTable(self.spark, f"{self.out}/averages", schema, ["movie_id"])
