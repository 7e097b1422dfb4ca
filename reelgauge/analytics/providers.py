"""Compare the additional providers' catalogues.

Title and rating volumes are unbounded, but provider cardinality is low. Each title's providers
therefore fit in an array, and comparisons use these arrays instead of joining catalogues by title.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    avg,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    covar_pop,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    posexplode,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from reelgauge.functions.numbers import (
    GOOD_RATING,
    jaccard,
    is_valid_rating,
    widen_integer,
)
from reelgauge.functions.titles import title_key
from reelgauge.operators.groups import top_k_per_group
from reelgauge.operators.joins import prepare_join_side
from reelgauge.operators.ordering import with_preceding_aggregates
from reelgauge.operators.tallies import WEIGHT_COLUMN, count_where, tally
from reelgauge.storage.lineage import materialize

PROVIDER_PAIR_COLUMNS = ["company", "other_company"]
_EPSILON = 1e-9


def get_valid_votes(deliveries: DataFrame) -> DataFrame:
    """Return raw or aggregated rows with a company, valid rating and non-empty ``title_key``."""
    valid = deliveries.filter(
        col("company").isNotNull() & is_valid_rating(col("rating"))
    )
    return valid.withColumn("title_key", title_key("title")).filter(
        col("title_key") != ""
    )


def compute_title_stats(deliveries: DataFrame) -> DataFrame:
    """Compute rating count, sum, mean and sample standard deviation per provider and title."""
    rating = col("rating")
    weight = col(WEIGHT_COLUMN)
    sums = (
        get_valid_votes(tally(deliveries, "company", "title", "rating"))
        .groupBy("company", "title_key")
        .agg(
            F.sum(weight).alias("n_ratings"),
            F.sum(rating * weight).alias("rating_sum"),
            F.sum(rating * rating * weight).alias("square_sum"),
        )
    )
    n, total = col("n_ratings"), col("rating_sum")
    # Integer arithmetic ensures that identical ratings have a standard deviation of exactly 0.
    variance_numerator = widen_integer(n) * widen_integer(
        col("square_sum")
    ) - widen_integer(total) * widen_integer(total)
    stddev = sqrt(try_divide(variance_numerator.cast("double") / n, n - 1))
    return sums.withColumns({"avg_rating": total / n, "spread": stddev}).drop(
        "square_sum"
    )


def compute_overlap_matrix(stats: DataFrame) -> DataFrame:
    """Compute shared title count, shared fraction and Jaccard index per ordered provider pair."""
    providers = sort_array(collect_list("company")).alias("carriers")
    provider_set_counts = materialize(
        tally(stats.groupBy("title_key").agg(providers), "carriers")
    )
    exploded = provider_set_counts.withColumn("company", explode("carriers"))
    catalog_sizes = exploded.groupBy("company").agg(
        F.sum(WEIGHT_COLUMN).alias("n_titles")
    )
    all_providers = catalog_sizes.agg(
        collect_list(struct("company", "n_titles"))
    ).scalar()
    pair_counts = (
        exploded.withColumn("roster", all_providers)
        .select("*", inline("roster").alias("other_company", "n_other"))
        .filter(col("company") != col("other_company"))
        .groupBy(*PROVIDER_PAIR_COLUMNS, "n_other")
        .agg(
            F.sum(WEIGHT_COLUMN).alias("n_titles"),
            count_where(array_contains("carriers", col("other_company"))).alias(
                "n_shared"
            ),
        )
    )
    n_titles = col("n_titles")
    n_shared = col("n_shared")
    return pair_counts.select(
        *PROVIDER_PAIR_COLUMNS,
        n_titles,
        n_shared,
        (n_shared / n_titles).alias("shared_fraction"),
        jaccard(n_shared, n_titles, col("n_other")).alias("jaccard"),
    )


def find_catalog_gaps(stats: DataFrame) -> DataFrame:
    """Find each provider's missing titles whose pooled mean rating is at least ``GOOD_RATING``."""
    stats = materialize(stats)
    all_providers = stats.agg(collect_set("company")).scalar()
    title_totals = stats.groupBy("title_key").agg(
        collect_list("company").alias("carriers"),
        F.sum("n_ratings").alias("n_ratings"),
        F.sum("rating_sum").alias("rating_sum"),
    )
    return (
        title_totals.filter(col("rating_sum") >= GOOD_RATING * col("n_ratings"))
        .withColumn("lacking", array_except(all_providers, "carriers"))
        .select(
            explode("lacking").alias("company"),
            "title_key",
            size("carriers").cast("bigint").alias("n_carriers"),
            "n_ratings",
            (col("rating_sum") / col("n_ratings")).alias("avg_rating"),
        )
    )


def _compute_average_ranks(paired_ratings: DataFrame) -> DataFrame:
    """Rank mean ratings on each side of a provider pair, assigning ties their average rank.

    Values are sorted within narrow range buckets, so no single task sorts all rows for a pair.
    """
    values = paired_ratings.select(
        *PROVIDER_PAIR_COLUMNS, posexplode(array("own", "other")).alias("side", "value")
    )
    bucketed = materialize(tally(values).withColumn("band", floor(col("value") * 1000)))
    ranked = with_preceding_aggregates(
        bucketed,
        ["band", "value"],
        [*PROVIDER_PAIR_COLUMNS, "side"],
        total={"n_below": WEIGHT_COLUMN},
    )
    rank = col("n_below") + (col(WEIGHT_COLUMN) + 1) / 2
    return ranked.select(*PROVIDER_PAIR_COLUMNS, "side", "value", rank.alias("rank"))


def _correlation(x: str, y: str) -> Column:
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))


def _snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) < _EPSILON, 0.0).otherwise(value)


def compute_rating_agreement(stats: DataFrame, min_votes: int = 5) -> DataFrame:
    """Compare each provider pair's mean ratings on shared titles.

    Return the mean difference and the Pearson and Spearman correlations.
    """
    provider_ratings = collect_list(struct("company", "avg_rating")).alias("verdicts")
    paired_ratings = materialize(
        stats.filter(col("n_ratings") >= min_votes)
        .groupBy("title_key")
        .agg(provider_ratings)
        .select("verdicts", inline("verdicts").alias("company", "own"))
        .select("company", "own", inline("verdicts").alias("other_company", "other"))
        .filter(col("company") < col("other_company"))
    )
    ranks = prepare_join_side(
        _compute_average_ranks(paired_ratings),
        octet_length(concat(*PROVIDER_PAIR_COLUMNS)),
    )
    for side, name in enumerate(("own", "other")):
        side_ranks = ranks.filter(col("side") == side).drop("side")
        paired_ratings = paired_ratings.join(
            side_ranks.toDF(*PROVIDER_PAIR_COLUMNS, name, f"{name}_rank"),
            [*PROVIDER_PAIR_COLUMNS, name],
        )
    return paired_ratings.groupBy(*PROVIDER_PAIR_COLUMNS).agg(
        count("*").alias("n_titles"),
        _snap_to_zero(avg(col("own") - col("other"))).alias("mean_gap"),
        _snap_to_zero(_correlation("own", "other")).alias("correlation"),
        _snap_to_zero(_correlation("own_rank", "other_rank")).alias("rank_correlation"),
    )


def rank_by_bayesian_average(
    stats: DataFrame, k: int = 100, prior_votes: int = 10
) -> DataFrame:
    """Return each provider's top ``k`` titles by Bayesian average, using its mean as the prior."""
    stats = materialize(stats)
    provider_totals = stats.groupBy("company").agg(
        F.sum("n_ratings").cast("double").alias("all_votes"),
        F.sum("rating_sum").cast("double").alias("all_stars"),
    )
    # Divide only once so that floating-point rounding does not break ties between equal scores.
    score = (col("rating_sum") * col("all_votes") + prior_votes * col("all_stars")) / (
        (col("n_ratings") + prior_votes) * col("all_votes")
    )
    provider_totals = prepare_join_side(provider_totals, octet_length("company"))
    scored = stats.join(provider_totals, "company").withColumn("score", score)
    order_by = [desc("score"), desc("n_ratings"), "title_key"]
    top_titles = top_k_per_group(scored, ["company"], order_by, k)
    return top_titles.select("company", "place", "title_key", "n_ratings", "score")


def compute_vote_concentration(stats: DataFrame, head_percent: int = 80) -> DataFrame:
    """Measure each provider's vote concentration: top title share, head size and Gini coefficient.

    Titles are grouped by vote count. V votes yield at most about sqrt(2V) distinct counts, so
    window partitions stay small regardless of catalogue size.
    """
    vote_count = col("n_ratings")
    title_count = col(WEIGHT_COLUMN)
    provider_window = Window.partitionBy("company")
    preceding_window = provider_window.orderBy(vote_count.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    histogram = tally(stats, "company", "n_ratings").withColumns(
        {
            "all_titles": F.sum(title_count).over(provider_window),
            "all_votes": F.sum(vote_count * title_count).over(provider_window),
            "titles_above": coalesce(F.sum(title_count).over(preceding_window), lit(0)),
            "votes_above": coalesce(
                F.sum(vote_count * title_count).over(preceding_window), lit(0)
            ),
        }
    )
    scaled_shortfall = head_percent * col("all_votes") - 100 * col("votes_above")
    titles_needed = call_function(
        "div", scaled_shortfall + 100 * vote_count - 1, 100 * vote_count
    )
    head_title_count = greatest(least(titles_needed, title_count), lit(0))
    titles_below = col("all_titles") - col("titles_above") - title_count
    gini_term = widen_integer(vote_count * title_count) * widen_integer(
        titles_below - col("titles_above")
    )
    n_titles = F.sum(title_count)
    n_ratings = F.sum(vote_count * title_count)
    return histogram.groupBy("company").agg(
        n_titles.alias("n_titles"),
        n_ratings.alias("n_ratings"),
        (F.max(vote_count) / n_ratings).alias("top_share"),
        F.sum(head_title_count).alias("n_head_titles"),
        (F.sum(gini_term).cast("double") / n_titles / n_ratings).alias("gini"),
    )
