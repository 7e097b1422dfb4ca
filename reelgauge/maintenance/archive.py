"""Tiered ratings storage behind one view: a managed table, and an external archive for old rows."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, trunc, year

from reelgauge.maintenance.feed import RATING_KEYS
from reelgauge.storage.database import Database
from reelgauge.storage.sinks import read_if_exists

RECENT_TABLE = "recent_ratings"
ARCHIVE_TABLE = "archived_ratings"
UNION_VIEW = "all_ratings"

_COLUMNS = "movie_id, user_id, rating, rated_on, n_versions"
_SCHEMA = (
    "movie_id bigint, user_id bigint, rating int, rated_on date, n_versions bigint"
)
_ARCHIVE_SCHEMA = f"{_SCHEMA}, rated_year int"


@dataclass(frozen=True)
class TieredRatings:
    """Manages the recent and archive tiers of ratings.

    The managed table is partitioned by month, so old rows are dropped without rewriting the rest.
    """

    database: Database
    archive_path: str

    def load(self, ratings: DataFrame) -> None:
        """Load cleaned ratings into the managed table, overwriting the matching partitions."""
        self.database.create_managed(
            RECENT_TABLE, f"{_SCHEMA}, rated_month date", "rated_month"
        )
        with_month = ratings.withColumn("rated_month", trunc("rated_on", "month"))
        self.database.insert(RECENT_TABLE, with_month.hint("rebalance", "rated_month"))

    def move_before(self, cutoff: date) -> DataFrame:
        """Archive the months before ``cutoff`` and return the view over both tiers.

        Rows are copied and the view is replaced before the source partitions are dropped. The view
        always returns each rating exactly once, and every step is safe to retry after a failure.
        """
        if cutoff.day != 1:
            raise ValueError(
                f"the cut-off must be the first day of a month, not {cutoff}"
            )
        self.copy_to_archive(cutoff)
        self.publish_view(cutoff)
        self.drop_from_recent(cutoff)
        return self.database.read(UNION_VIEW)

    def copy_to_archive(self, cutoff: date) -> None:
        """Append the rows before ``cutoff`` that are not already in the archive."""
        path = self.archive_path
        archived = read_if_exists(self.database.spark, _ARCHIVE_SCHEMA, path)
        if not archived.filter(col("rated_on") >= cutoff).isEmpty():
            raise ValueError(f"the archive already reaches beyond {cutoff}")
        old_ratings = self.database.read(RECENT_TABLE).filter(
            col("rated_month") < cutoff
        )
        unarchived = old_ratings.withColumn("rated_year", year("rated_on")).join(
            archived, ["rated_year", "rated_on", *RATING_KEYS], "anti"
        )
        unarchived.select(archived.columns).write.parquet(
            path, "append", partitionBy="rated_year"
        )
        self.database.declare_external(
            ARCHIVE_TABLE, _ARCHIVE_SCHEMA, path, "rated_year"
        )

    def publish_view(self, cutoff: date) -> None:
        qualify = self.database.qualified
        self.database.spark.sql(f"""
            CREATE OR REPLACE VIEW {qualify(UNION_VIEW)} AS
            SELECT 'archive' AS tier, rated_year, {_COLUMNS}
            FROM {qualify(ARCHIVE_TABLE)} WHERE rated_on < DATE '{cutoff}'
            UNION ALL
            SELECT 'recent', year(rated_month), {_COLUMNS}
            FROM {qualify(RECENT_TABLE)} WHERE rated_month >= DATE '{cutoff}'
            """)

    def drop_from_recent(self, cutoff: date) -> None:
        months = self.database.partition_values(RECENT_TABLE)
        old_months = [month for month in months if date.fromisoformat(month) < cutoff]
        self.database.drop_partitions(RECENT_TABLE, "rated_month", old_months)


def compute_tier_totals(all_ratings: DataFrame) -> DataFrame:
    return all_ratings.groupBy("tier", "rated_year").agg(
        count("*").alias("n_ratings"),
        count_distinct("movie_id").alias("n_films"),
        F.sum("rating").alias("rating_sum"),
    )
