"""Check that sketches stay within their error bounds, even on inputs too large for exact mode."""

import math
from collections import defaultdict
from itertools import combinations

from reelgauge.analytics import jobs, sketches
from reelgauge.analytics.expected_sql import PROVIDER_TITLE_STATS
from reelgauge.functions.expected_sql import franchise_key
from tests.support import fetch_sql_rows


def assert_estimates_close(estimates, exact_counts, rel_tol, floor=0):
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[key] - n) <= max(rel_tol * n, floor)
        for key, n in exact_counts.items()
    )


def test_approx_distinct_raters_on_sample_data(spark, sample_dir):
    exact_sql = """SELECT movie_id, count(DISTINCT user_id) FROM rating_feed
               WHERE rating BETWEEN 1 AND 5 GROUP BY ROLLUP (movie_id)"""
    estimates = dict(jobs.approx_distinct_raters(spark, sample_dir).collect())
    assert_estimates_close(
        estimates, dict(fetch_sql_rows(exact_sql, sample_dir)), 0.05, floor=2
    )


def test_repeat_raters_do_not_inflate_large_distinct_counts(spark):
    feed_df = spark.range(600_000).selectExpr(
        "id % 2 AS movie_id",
        "id % 200000 AS user_id",
        "4 AS rating",
        "timestampadd(DAY, id % 7, TIMESTAMP_NTZ '2024-01-01 00:00:00') AS rated_at",
    )
    estimates = dict(
        sketches.estimate_audiences(
            sketches.build_daily_audience_sketches(feed_df)
        ).collect()
    )
    assert_estimates_close(estimates, {0: 100_000, 1: 100_000, None: 200_000}, 0.05)


def assert_overlaps_close(estimates_df, catalogs):
    estimates = {
        (a, b): (union, intersection)
        for a, b, union, intersection in estimates_df.collect()
    }
    assert sorted(estimates) == list(combinations(sorted(catalogs), 2))
    for (a, b), (union, intersection) in estimates.items():
        exact_union = len(catalogs[a] | catalogs[b])
        errors = union - exact_union, intersection - len(catalogs[a] & catalogs[b])
        assert 0 <= intersection <= union
        assert max(map(abs, errors)) <= max(0.05 * exact_union, 2)


def test_approx_provider_overlap_on_edge_case_data(spark, awkward_dir):
    catalogs = defaultdict(set)
    for company, title_key, *_ in fetch_sql_rows(PROVIDER_TITLE_STATS, awkward_dir):
        catalogs[company].add(title_key)
    assert_overlaps_close(jobs.approx_provider_overlap(spark, awkward_dir), catalogs)


def test_overlap_estimates_when_catalogs_exceed_sketch_capacity(spark):
    deliveries_df = spark.range(60_000).selectExpr(
        "stack(3, 'a', string(id), 'b', string(id + 40000), 'c', 'own') AS (company, title)",
        "5 AS rating",
    )
    catalogs = {"a": set(range(60_000)), "b": set(range(40_000, 100_000)), "c": {"own"}}
    estimates_df = sketches.estimate_overlaps(sketches.catalog_sketches(deliveries_df))
    assert_overlaps_close(estimates_df, catalogs)


def test_quantile_rank_error_is_within_half_a_percent(spark, sample_dir):
    values = defaultdict(list)
    for company, _, n_ratings, _, avg_rating, _ in fetch_sql_rows(
        PROVIDER_TITLE_STATS, sample_dir
    ):
        values[company, "n_ratings"].append(n_ratings)
        values[company, "avg_rating"].append(avg_rating)
    estimates = jobs.approx_title_quantiles(spark, sample_dir).collect()
    assert len(estimates) == len(values) * len(sketches.PERCENTILES)
    for company, metric, pct, estimate in estimates:
        sorted_values = sorted(values[company, metric])
        min_rank = max(math.floor((pct - 0.5) / 100 * len(sorted_values)), 1)
        assert (
            estimate
            in sorted_values[
                min_rank - 1 : math.ceil((pct + 0.5) / 100 * len(sorted_values))
            ]
        )


def assert_heavy_hitters(estimates_df, counts, total_count):
    estimates = dict(estimates_df.collect())
    assert {
        key for key, n in counts.items() if 1000 * n >= total_count
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert 2000 * counts[key] >= total_count
        assert 2000 * abs(estimate - counts[key]) <= total_count


def test_finds_heavy_hitters_in_sample_data(spark, sample_dir):
    exact_sql = f"""SELECT {franchise_key("product_title")} AS title_key, count(*) FROM reviews
                WHERE title_key <> '' GROUP BY title_key"""
    counts = dict(fetch_sql_rows(exact_sql, sample_dir))
    assert_heavy_hitters(
        jobs.approx_most_reviewed(spark, sample_dir), counts, sum(counts.values())
    )


def test_finds_heavy_hitters_in_long_tail_distribution(spark):
    title_expr = """CASE WHEN id % 4 = 0 THEN 'hit' WHEN id % 1000 = 1 THEN 'just enough'
                    WHEN id % 2500 = 2 THEN 'too few' ELSE string(id) END AS product_title"""
    counts = defaultdict(lambda: 1, {"hit": 50_000, "just enough": 200, "too few": 80})
    estimates_df = sketches.find_heavy_hitters(
        spark.range(200_000).selectExpr(title_expr)
    )
    assert_heavy_hitters(estimates_df, counts, 200_000)
