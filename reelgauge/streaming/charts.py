"""Rankings and counts maintained with Spark's built-in streaming aggregations.

Map-side partial aggregation means a hot film key sends only one row per task to the state store.
Each aggregation runs in update mode, emitting only the groups that changed in the batch.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    lit,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from reelgauge.analytics.providers import get_valid_votes
from reelgauge.functions.calendar import day_number
from reelgauge.functions.numbers import GOOD_RATING
from reelgauge.maintenance.feed import deduplicate_rating_events
from reelgauge.operators.groups import top_k_per_group, union_all
from reelgauge.sources.inputs import TABLE_SCHEMAS
from reelgauge.sources.providers import parse_deliveries
from reelgauge.storage.journal import Journal
from reelgauge.storage.sinks import read_if_exists
from reelgauge.storage.versions import TOMBSTONE_COLUMN, VersionedTable
from reelgauge.streaming.base import (
    StreamJob,
    build_parquet_writer,
    build_foreach_batch_writer,
)


class BestExclusives(StreamJob):
    """Track highly rated titles that have votes from exactly one provider."""

    watches = ("staged_ratings",)

    def writers(self, staged_df: DataFrame) -> dict[str, DataStreamWriter]:
        has_multiple_providers = F.min("company") != F.max("company")
        is_below_threshold = F.sum("rating") < GOOD_RATING * count("*")
        title_stats_df = (
            get_valid_votes(parse_deliveries(staged_df))
            .groupBy("title_key")
            .agg(
                F.min("company").alias("company"),
                count("*").alias("n_ratings"),
                avg("rating").alias("avg_rating"),
                (has_multiple_providers | is_below_threshold).alias(TOMBSTONE_COLUMN),
            )
        )
        return {
            "titles": build_foreach_batch_writer(
                title_stats_df, self._table().apply
            ).outputMode("update")
        }

    def result(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> VersionedTable:
        schema = "company string, title_key string, n_ratings bigint, avg_rating double"
        return VersionedTable(
            self.spark, f"{self.out}/exclusives", schema, ["title_key"]
        )


@dataclass(frozen=True)
class DailyFilmRatings(StreamJob):
    """Aggregate ratings per film and day.

    Late events are counted separately and written to a side output.
    """

    watches = ("rating_feed",)

    late_after: timedelta = timedelta(hours=24)

    def writers(self, feed_df: DataFrame) -> dict[str, DataStreamWriter]:
        is_late = col("received_at") > col("rated_at") + lit(self.late_after)
        daily_stats_df = (
            deduplicate_rating_events(feed_df)
            .groupBy("movie_id", col("rated_at").cast("date").alias("rated_on"))
            .agg(
                count_if(~is_late).alias("n_on_time"),
                count_if(is_late).alias("n_late"),
                avg(when(~is_late, col("rating"))).alias("avg_rating"),
            )
            .withColumn("day_no", day_number(col("rated_on")))
        )
        late_events_df = deduplicate_rating_events(feed_df.filter(is_late))
        return {
            "days": build_foreach_batch_writer(
                daily_stats_df, self._table().append
            ).outputMode("update"),
            "late": build_parquet_writer(late_events_df, f"{self.out}/late_events"),
        }

    def result(self) -> DataFrame:
        return self._table().latest(["movie_id"]).drop("day_no")

    def late_events(self) -> DataFrame:
        return read_if_exists(
            self.spark, TABLE_SCHEMAS["rating_feed"], f"{self.out}/late_events"
        )

    def _table(self) -> Journal:
        schema = (
            "movie_id bigint, rated_on date, n_on_time bigint, n_late bigint, avg_rating double, "
            "day_no bigint"
        )
        return Journal(self.spark, f"{self.out}/days", schema)


@dataclass(frozen=True)
class TrendingFilms(StreamJob):
    """Rank the top films by rating count over a window that slides by one day."""

    watches = ("rating_feed",)

    period_days: int = 7
    places: int = 10

    def writers(self, feed_df: DataFrame) -> dict[str, DataStreamWriter]:
        rating_date = col("rated_at").cast("date")
        window_starts = array(
            *(date_sub(rating_date, offset) for offset in range(self.period_days))
        )
        counts_df = (
            deduplicate_rating_events(feed_df)
            .select(explode(window_starts).alias("period_start"), "movie_id")
            .groupBy("period_start", "movie_id")
            .agg(count("*").alias("n_ratings"))
        )
        return {
            "counts": build_foreach_batch_writer(counts_df, self._rerank).outputMode(
                "update"
            )
        }

    def result(self) -> DataFrame:
        return self._table().read()

    def _rerank(self, updated_counts_df: DataFrame, batch_id: int) -> None:
        """Recompute each window's top films from the previous ranking and the updated counts.

        Counts only increase, so a film can enter a ranking only in a batch that changes its count.
        """
        candidates_df = (
            union_all(
                updated_counts_df, self._table().read(before=batch_id).drop("place")
            )
            .groupBy("period_start", "movie_id")
            .agg(F.max("n_ratings").alias("n_ratings"))
        )
        order_by = [desc("n_ratings"), "movie_id"]
        top_films_df = top_k_per_group(
            candidates_df, ["period_start"], order_by, self.places
        )
        self._table().replace(top_films_df, batch_id)

    def _table(self) -> VersionedTable:
        schema = "period_start date, place int, movie_id bigint, n_ratings bigint"
        return VersionedTable(self.spark, f"{self.out}/chart", schema)
