"""Derive current ratings from the event feed of ratings, corrections and withdrawals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from reelgauge.functions.numbers import is_valid_rating
from reelgauge.operators.groups import max_per_key
from reelgauge.storage.versions import TOMBSTONE_COLUMN, VersionedTable

RATING_KEYS = ["movie_id", "user_id"]
EVENT_ORDER = ["rated_at", "event_id", "rating"]


def filter_valid_events(feed: DataFrame) -> DataFrame:
    """Keep events that are either a valid rating or a withdrawal (null rating)."""
    rating = col("rating")
    return feed.filter(rating.isNull() | is_valid_rating(rating))


def deciding_events(feed: DataFrame) -> DataFrame:
    """Return the latest valid event for each film and user."""
    latest = max_per_key(filter_valid_events(feed), RATING_KEYS, EVENT_ORDER)
    return latest.select(*RATING_KEYS, "rating", "rated_at", "event_id")


def standing_ratings(feed: DataFrame) -> DataFrame:
    """Return the current rating for each film and user, excluding withdrawn ratings."""
    return deciding_events(feed).filter(col("rating").isNotNull())


def deduplicate_rating_events(feed: DataFrame) -> DataFrame:
    """Deduplicate valid ratings, including corrections, by ``event_id``. Supports streaming."""
    valid_events = feed.filter(is_valid_rating(col("rating")))
    return valid_events.dropDuplicates(["event_id"])


def get_ratings_table(spark: SparkSession, path: str) -> VersionedTable:
    schema = "movie_id bigint, user_id bigint, rating int, rated_on date, origin string"
    return VersionedTable(spark, path, schema, keys=RATING_KEYS)


def apply_feed(table: VersionedTable, feed: DataFrame) -> DataFrame:
    """Apply the feed's upserts and deletes unless the stored rating is newer; return the table."""
    existing = table.read().select(*RATING_KEYS, col("rated_on").alias("stored_on"))
    events = deciding_events(feed).withColumns(
        {
            "rated_on": col("rated_at").cast("date"),
            "origin": lit("feed"),
            TOMBSTONE_COLUMN: col("rating").isNull(),
        }
    )
    should_apply = coalesce(col("rated_on") >= col("stored_on"), ~col(TOMBSTONE_COLUMN))
    table.apply(events.join(existing, RATING_KEYS, "left").filter(should_apply))
    return table.read()
