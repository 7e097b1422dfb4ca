"""Analytics jobs that read from the landing tables."""

from pyspark.sql import DataFrame, SparkSession

from reelgauge.analytics import audience, films, products, providers, sketches
from reelgauge.maintenance.feed import standing_ratings
from reelgauge.quality.block_ratings import latest_ratings
from reelgauge.sources.inputs import Landing
from reelgauge.storage.folders import make_unique_path
from reelgauge.storage.sinks import overwrite_parquet


def _load_block_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_ratings(Landing(spark, data_dir).block_lines())


def provider_title_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating count, sum, mean and standard deviation per additional provider and title."""
    return providers.compute_title_stats(Landing(spark, data_dir).deliveries())


def provider_overlap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise catalogue overlap between providers."""
    return providers.compute_overlap_matrix(provider_title_stats(spark, data_dir))


def provider_catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly rated competitor titles missing from each provider's catalogue."""
    return providers.find_catalog_gaps(provider_title_stats(spark, data_dir))


def provider_rating_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating correlations and the mean rating difference for each provider pair."""
    return providers.compute_rating_agreement(provider_title_stats(spark, data_dir))


def top_titles_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each provider's top 100 titles by Bayesian average to account for low rating counts."""
    return providers.rank_by_bayesian_average(provider_title_stats(spark, data_dir))


def catalog_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each provider's ratings are in its most popular titles."""
    return providers.compute_vote_concentration(provider_title_stats(spark, data_dir))


def franchise_instalment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each season's or sequel's mean rating with that of the previous instalment."""
    return products.compute_instalment_trend(Landing(spark, data_dir).reviews())


def format_rating_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each title's tape, disc and download ratings to isolate the effect of format."""
    return products.compare_formats(Landing(spark, data_dir).reviews())


def most_helpful_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the most helpful favourable review and most helpful critical review per title."""
    return products.select_most_helpful_reviews(Landing(spark, data_dir).reviews())


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each film's monthly, rolling three-month and cumulative mean ratings."""
    return audience.compute_monthly_trend(_load_block_ratings(spark, data_dir))


def rater_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each rater's activity and mean rating alongside their peers' mean rating."""
    return audience.build_rater_profiles(_load_block_ratings(spark, data_dir))


def rater_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of new raters."""
    return audience.compute_cohort_retention(_load_block_ratings(spark, data_dir))


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect single-day spikes in rating volume, which often indicate a coordinated campaign."""
    return audience.detect_rating_bursts(Landing(spark, data_dir).feed())


def similar_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each film's ten most similar films by overlap in users who rated them positively."""
    return films.find_similar_films(_load_block_ratings(spark, data_dir))


def film_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score films by PageRank on the graph of raters' film-to-film transitions."""
    return films.compute_film_pagerank(
        standing_ratings(Landing(spark, data_dir).feed())
    )


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute film ratings on the k-core, excluding low-activity raters and rarely rated films."""
    return films.compute_k_core_ratings(
        standing_ratings(Landing(spark, data_dir).feed())
    )


def approx_distinct_raters(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a sketch per film and day, then estimate distinct raters per film and overall."""
    daily_sketches = sketches.build_daily_audience_sketches(
        Landing(spark, data_dir).feed()
    )
    path = f"{out or make_unique_path(spark, 'sketches')}/audience_sketches"
    return sketches.estimate_audiences(overwrite_parquet(daily_sketches, path))


def approx_provider_overlap(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a sketch per provider, then estimate catalogue overlaps from the sketches alone."""
    provider_sketches = sketches.catalog_sketches(Landing(spark, data_dir).deliveries())
    path = f"{out or make_unique_path(spark, 'sketches')}/catalog_sketches"
    return sketches.estimate_overlaps(overwrite_parquet(provider_sketches, path))


def approx_title_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of per-title mean ratings and rating counts for each provider."""
    return sketches.estimate_title_quantiles(provider_title_stats(spark, data_dir))


def approx_most_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find franchises with at least 0.1% of all reviews in a single bounded-memory pass."""
    return sketches.find_heavy_hitters(Landing(spark, data_dir).reviews())
