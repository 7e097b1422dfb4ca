"""Approximate analytics using bounded-size data sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from reelgauge.analytics.providers import PROVIDER_PAIR_COLUMNS, get_valid_votes
from reelgauge.functions.numbers import is_valid_rating
from reelgauge.functions.titles import title_key

# Each sketch keeps at most 2 ** 14 entries, for a standard error below one percent.
SKETCH_LG_SIZE = 14
PERCENTILES = (10, 25, 50, 75, 90, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
_COUNTERS_PER_HEAVY_HITTER = 10


def build_daily_audience_sketches(feed: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of raters per film and day; duplicate events have no effect."""
    return (
        feed.filter(is_valid_rating(col("rating")))
        .groupBy("movie_id", col("rated_at").cast("date").alias("rated_on"))
        .agg(hll_sketch_agg("user_id", SKETCH_LG_SIZE).alias("raters"))
    )


def estimate_audiences(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct raters per film and overall (null ``movie_id``)."""
    n_raters = hll_sketch_estimate(hll_union_agg("raters")).alias("n_raters")
    per_film = sketches.groupBy("movie_id").agg(n_raters)
    return per_film.unionByName(sketches.agg(n_raters), allowMissingColumns=True)


def catalog_sketches(deliveries: DataFrame) -> DataFrame:
    """Build a theta sketch of each provider's title keys, supporting union and intersection."""
    valid_votes = get_valid_votes(
        deliveries.select("company", "title", "rating").distinct()
    )
    return valid_votes.groupBy("company").agg(
        theta_sketch_agg("title_key", SKETCH_LG_SIZE).alias("titles")
    )


def estimate_overlaps(sketches: DataFrame) -> DataFrame:
    """Estimate pairwise catalogue union and intersection sizes from one sketch per provider."""
    all_providers = sketches.agg(collect_list("company")).scalar()
    pairs = (
        sketches.withColumn("roster", all_providers)
        .withColumn("other_company", explode("roster"))
        .filter(col("company") < col("other_company"))
        .join(sketches.toDF("other_company", "other_titles"), "other_company")
    )
    union_size = theta_sketch_estimate(
        theta_union("titles", "other_titles", SKETCH_LG_SIZE)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("titles", "other_titles")
    )
    return pairs.select(
        *PROVIDER_PAIR_COLUMNS,
        union_size.alias("n_either"),
        least(intersection_size, union_size).alias("n_shared"),
    )


def estimate_title_quantiles(stats: DataFrame) -> DataFrame:
    """Estimate ``PERCENTILES`` of per-title mean ratings and rating counts for each provider."""
    metrics = stats.unpivot("company", ["avg_rating", "n_ratings"], "metric", "value")
    estimates = percentile_approx(
        "value", [pct / 100 for pct in PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        metrics.groupBy("company", "metric")
        .agg(map_from_arrays(lit(list(PERCENTILES)), estimates).alias("estimates"))
        .select("company", "metric", explode("estimates").alias("pct", "estimate"))
    )


def find_heavy_hitters(reviews: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find franchises with at least ``min_share`` of all reviews.

    False positives are possible, but none has a true share below ``min_share / 2``. Only one
    frequent-items sketch per task is shuffled. With ten counters per potential heavy hitter, a
    share is never underestimated and is overestimated by less than ``min_share / 3``.
    """
    franchise_keys = reviews.select(
        title_key("product_title", "franchise").alias("title_key")
    )
    max_heavy_hitters = math.ceil(1 / min_share)
    frequent_items = call_function(
        "approx_top_k",
        "title_key",
        lit(2 * max_heavy_hitters),
        lit(_COUNTERS_PER_HEAVY_HITTER * max_heavy_hitters),
    )
    return (
        franchise_keys.filter(col("title_key") != "")
        .agg(frequent_items.alias("frequent"), count("*").alias("n_all"))
        .select(inline("frequent").alias("title_key", "n_reviews"), "n_all")
        .filter(col("n_reviews") / col("n_all") >= min_share)
        .drop("n_all")
    )
