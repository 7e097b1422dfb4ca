"""Rater behaviour and film rating trends.

Ratings are pre-aggregated by day or month before applying window functions, so a window partition
has one row per calendar period even for hot keys such as popular films or very active raters.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, trunc, try_divide

from reelgauge.functions.calendar import day_number, month_number
from reelgauge.functions.numbers import is_valid_rating
from reelgauge.maintenance.feed import deduplicate_rating_events
from reelgauge.operators.joins import broadcast_or_salted_join
from reelgauge.storage.lineage import materialize


def aggregate_ratings(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``n_ratings`` and ``rating_sum``, grouped by ``keys``."""
    return ratings.groupBy(*keys).agg(
        count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum")
    )


def _mean_rating_over(window: WindowSpec) -> Column:
    return F.sum("rating_sum").over(window) / F.sum("n_ratings").over(window)


def compute_monthly_trend(ratings: DataFrame) -> DataFrame:
    """Compute each film's monthly, rolling three-calendar-month and cumulative mean ratings."""
    monthly_stats = aggregate_ratings(
        ratings, "movie_id", trunc("rated_on", "month").alias("rated_month")
    )
    movie_window = Window.partitionBy("movie_id").orderBy("month_no")
    return monthly_stats.withColumn(
        "month_no", month_number(col("rated_month"))
    ).select(
        "movie_id",
        "rated_month",
        "n_ratings",
        (col("rating_sum") / col("n_ratings")).alias("avg_rating"),
        _mean_rating_over(movie_window.rangeBetween(-2, 0)).alias("avg_3_months"),
        _mean_rating_over(
            movie_window.rangeBetween(Window.unboundedPreceding, 0)
        ).alias("avg_to_date"),
    )


def build_rater_profiles(ratings: DataFrame) -> DataFrame:
    """Compute each rater's activity metrics and other raters' mean rating of the same films."""
    ratings = materialize(ratings.select("movie_id", "user_id", "rating", "rated_on"))
    leave_one_out_mean = try_divide(
        col("rating_sum") - col("rating"), col("n_ratings") - 1
    )
    daily_stats = (
        broadcast_or_salted_join(
            ratings,
            aggregate_ratings(ratings, "movie_id"),
            "movie_id",
            spread_by="user_id",
        )
        .groupBy("user_id", "rated_on")
        .agg(
            count("*").alias("n_own"),
            F.sum("rating").alias("own_sum"),
            count(leave_one_out_mean).alias("n_shared"),
            F.sum(leave_one_out_mean).alias("peer_sum"),
        )
    )
    return daily_stats.groupBy("user_id").agg(
        F.sum("n_own").alias("n_ratings"),
        (F.sum("own_sum") / F.sum("n_own")).alias("avg_rating"),
        F.min("rated_on").alias("first_on"),
        F.max("rated_on").alias("last_on"),
        F.max("n_own").alias("max_per_day"),
        try_divide(F.sum("peer_sum"), F.sum("n_shared")).alias("peer_rating"),
    )


def compute_cohort_retention(ratings: DataFrame) -> DataFrame:
    """Compute monthly retention for rater cohorts, defined by the month of their first rating."""
    user_months = ratings.select(
        "user_id", trunc("rated_on", "month").alias("month")
    ).distinct()
    months_later = month_number(col("month")) - month_number(col("cohort_month"))
    cohort_activity = (
        user_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_month", months_later.alias("months_later"))
        .agg(count("*").alias("n_active"))
    )
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort_month"))
    return cohort_activity.withColumn("retention", col("n_active") / cohort_size)


def detect_rating_bursts(
    feed: DataFrame, min_ratings: int = 10, baseline_days: int = 7
) -> DataFrame:
    """Find days when a film's rating count exceeds its total over the preceding ``baseline_days``.

    Days at the start of the feed are excluded because their baseline window is incomplete.
    """
    daily_stats = aggregate_ratings(
        deduplicate_rating_events(feed),
        "movie_id",
        col("rated_at").cast("date").alias("rated_on"),
    ).withColumn("day_no", day_number(col("rated_on")))
    first_day = (
        feed.filter(is_valid_rating(col("rating")))
        .agg(day_number(F.min("rated_at")))
        .scalar()
    )
    baseline_window = (
        Window.partitionBy("movie_id")
        .orderBy("day_no")
        .rangeBetween(-baseline_days, -1)
    )
    n_ratings = col("n_ratings")
    return (
        daily_stats.withColumns(
            {
                "avg_rating": col("rating_sum") / n_ratings,
                "n_before": coalesce(F.sum(n_ratings).over(baseline_window), lit(0)),
                "avg_before": _mean_rating_over(baseline_window),
            }
        )
        .filter((n_ratings >= min_ratings) & (n_ratings > col("n_before")))
        .filter(col("day_no") >= first_day + baseline_days)
        .drop("rating_sum", "day_no")
    )
