"""DuckDB reference queries for the exact analytics jobs, run on landing tables in tests only."""

from reelgauge.functions.expected_sql import instalment, sequel_key
from reelgauge.maintenance.expected_sql import COMPACT_RATING_FEED
from reelgauge.quality.expected_sql import CLEAN_BLOCK_RATINGS, CLEAN_REVIEWS
from reelgauge.sources.expected_sql import TYPED_DELIVERIES

PROVIDER_TITLE_STATS = f"""
SELECT company, title_key, count(*) AS n_ratings, CAST(sum(rating) AS BIGINT) AS rating_sum,
       sum(rating) / count(*) AS avg_rating, stddev_samp(rating) AS spread
FROM (SELECT *, {sequel_key("title")} AS title_key FROM ({TYPED_DELIVERIES}))
WHERE company IS NOT NULL AND rating BETWEEN 1 AND 5 AND title_key <> ''
GROUP BY company, title_key
"""

_STATS_CTE = f"stats AS MATERIALIZED ({PROVIDER_TITLE_STATS})"

PROVIDER_OVERLAP_MATRIX = f"""
WITH {_STATS_CTE}, catalogs AS (SELECT company, list(title_key) AS titles FROM stats GROUP BY company)
SELECT a.company, b.company AS other_company, len(a.titles) AS n_titles,
       len(list_intersect(a.titles, b.titles)) AS n_shared, n_shared / n_titles AS shared_fraction,
       n_shared / list_unique(a.titles || b.titles) AS jaccard
FROM catalogs a JOIN catalogs b ON a.company <> b.company
"""

PROVIDER_CATALOG_GAPS = f"""
WITH {_STATS_CTE}, titles AS (
    SELECT title_key, list(company) AS carriers, CAST(sum(n_ratings) AS BIGINT) AS votes,
           sum(rating_sum) AS stars
    FROM stats GROUP BY title_key
)
SELECT company, title_key, len(carriers) AS n_carriers, votes AS n_ratings,
       stars / votes AS avg_rating
FROM titles JOIN (SELECT DISTINCT company FROM stats) ON NOT list_contains(carriers, company)
WHERE stars >= 4 * votes
"""

PROVIDER_RATING_AGREEMENT = f"""
WITH {_STATS_CTE}, shared AS (
    SELECT a.company, b.company AS other_company, a.avg_rating AS x, b.avg_rating AS y
    FROM stats a JOIN stats b ON a.title_key = b.title_key AND a.company < b.company
    WHERE a.n_ratings >= 5 AND b.n_ratings >= 5
), ranked AS (
    SELECT *, (rank() OVER by_x + count(*) OVER by_x) / 2 AS x_rank,
           (rank() OVER by_y + count(*) OVER by_y) / 2 AS y_rank
    FROM shared WINDOW by_x AS (PARTITION BY company, other_company ORDER BY x),
                       by_y AS (PARTITION BY company, other_company ORDER BY y)
), measured AS (
    SELECT company, other_company, count(*) AS n_titles, avg(x - y) AS gap,
           count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 AS varies,
           CASE WHEN varies THEN corr(x, y) END AS plain,
           CASE WHEN varies THEN corr(x_rank, y_rank) END AS of_ranks
    FROM ranked GROUP BY company, other_company
)
SELECT company, other_company, n_titles, if(abs(gap) < 1e-9, 0, gap) AS mean_gap,
       if(abs(plain) < 1e-9, 0, plain) AS correlation,
       if(abs(of_ranks) < 1e-9, 0, of_ranks) AS rank_correlation
FROM measured
"""

TOP_TITLES_WEIGHTED = f"""
WITH {_STATS_CTE}, scored AS (
    SELECT *, (rating_sum * sum(n_ratings) OVER own + 10 * sum(rating_sum) OVER own)
              / ((n_ratings + 10) * sum(n_ratings) OVER own) AS score
    FROM stats WINDOW own AS (PARTITION BY company)
)
SELECT company, CAST(row_number() OVER chart AS INTEGER) AS place, title_key, n_ratings, score
FROM scored WINDOW chart AS (PARTITION BY company ORDER BY score DESC, n_ratings DESC, title_key)
QUALIFY place <= 100
"""

CATALOG_CONCENTRATION = f"""
WITH {_STATS_CTE}, placed AS (
    SELECT company, n_ratings AS votes,
           sum(n_ratings) OVER (PARTITION BY company) AS all_votes,
           sum(n_ratings) OVER (PARTITION BY company ORDER BY n_ratings DESC, title_key) AS so_far,
           (SELECT sum(abs(own.n_ratings - n_ratings)) FROM stats WHERE company = own.company)
               AS differences
    FROM stats own
)
SELECT company, count(*) AS n_titles, CAST(sum(votes) AS BIGINT) AS n_ratings,
       max(votes) / sum(votes) AS top_share,
       count(*) FILTER (5 * (so_far - votes) < 4 * all_votes) AS n_head_titles,
       sum(differences) / 2 / count(*) / sum(votes) AS gini
FROM placed GROUP BY company
"""

_KEYED_REVIEWS = f"""
SELECT * FROM (SELECT *, {sequel_key("product_title")} AS title_key FROM ({CLEAN_REVIEWS}))
WHERE title_key <> ''
"""

FRANCHISE_INSTALMENT_TREND = f"""
SELECT series_key, instalment, count(*) AS n_reviews, avg(rating) AS avg_rating,
       lag(instalment) OVER series AS previous_instalment,
       avg(rating) - lag(avg(rating)) OVER series AS rating_change
FROM (SELECT rating, regexp_replace(title_key, ' ?[0-9]+$', '') AS series_key,
             TRY_CAST({instalment("product_title")} AS INTEGER) AS instalment
      FROM ({_KEYED_REVIEWS}))
WHERE instalment IS NOT NULL AND series_key <> ''
GROUP BY series_key, instalment WINDOW series AS (PARTITION BY series_key ORDER BY instalment)
"""

FORMAT_RATING_COMPARISON = f"""
SELECT title_key,
       count(*) FILTER (product_category = 'tape') AS n_tape,
       count(*) FILTER (product_category = 'disc') AS n_disc,
       count(*) FILTER (product_category = 'download') AS n_download,
       avg(rating) FILTER (product_category = 'tape') AS avg_tape,
       avg(rating) FILTER (product_category = 'disc') AS avg_disc,
       avg(rating) FILTER (product_category = 'download') AS avg_download
FROM ({_KEYED_REVIEWS}) WHERE product_category IN ('tape', 'disc', 'download')
GROUP BY title_key HAVING count(DISTINCT product_category) > 1
"""

MOST_HELPFUL_REVIEWS = f"""
SELECT title_key, if(rating >= 4, 'favourable', 'critical') AS side,
       review_id, rating, helpful_votes, total_votes, review_headline
FROM ({_KEYED_REVIEWS}) WHERE helpful_votes BETWEEN 1 AND total_votes
QUALIFY row_number()
        OVER (PARTITION BY title_key, side ORDER BY helpful_votes DESC, total_votes, review_id) = 1
"""

MONTHLY_RATING_TREND = f"""
SELECT DISTINCT movie_id, rated_month,
       count(*) OVER this_month AS n_ratings, avg(rating) OVER this_month AS avg_rating,
       avg(rating) OVER (so_far RANGE INTERVAL 2 MONTH PRECEDING) AS avg_3_months,
       avg(rating) OVER so_far AS avg_to_date
FROM (SELECT *, CAST(date_trunc('month', rated_on) AS DATE) AS rated_month
      FROM ({CLEAN_BLOCK_RATINGS}))
WINDOW this_month AS (PARTITION BY movie_id, rated_month),
       so_far AS (PARTITION BY movie_id ORDER BY rated_month)
"""

RATER_PROFILES = f"""
SELECT user_id, count(*) AS n_ratings, avg(rating) AS avg_rating, min(rated_on) AS first_on,
       max(rated_on) AS last_on, max(that_day) AS max_per_day, avg(peers) AS peer_rating
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, rated_on) AS that_day,
             avg(rating) OVER (PARTITION BY movie_id ROWS BETWEEN UNBOUNDED PRECEDING
                               AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS peers
      FROM ({CLEAN_BLOCK_RATINGS}))
GROUP BY user_id
"""

RATER_COHORT_RETENTION = f"""
WITH joined AS MATERIALIZED (
    SELECT *, CAST(date_trunc('month', min(rated_on) OVER (PARTITION BY user_id)) AS DATE) AS cohort
    FROM ({CLEAN_BLOCK_RATINGS})
), sizes AS (SELECT cohort, count(DISTINCT user_id) AS n_raters FROM joined GROUP BY cohort)
SELECT cohort AS cohort_month, CAST(datediff('month', cohort, rated_on) AS INTEGER) AS months_later,
       count(DISTINCT user_id) AS n_active, n_active / any_value(n_raters) AS retention
FROM joined JOIN sizes USING (cohort) GROUP BY cohort_month, months_later
"""

RATED_EVENTS = """
SELECT DISTINCT *, CAST(rated_at AS DATE) AS rated_on FROM rating_feed WHERE rating BETWEEN 1 AND 5
"""

RATING_BURSTS = f"""
SELECT DISTINCT movie_id, rated_on,
       count(*) OVER that_day AS n_ratings, avg(rating) OVER that_day AS avg_rating,
       count(*) OVER week_before AS n_before, avg(rating) OVER week_before AS avg_before
FROM ({RATED_EVENTS})
WINDOW that_day AS (PARTITION BY movie_id, rated_on),
       week_before AS (PARTITION BY movie_id ORDER BY rated_on
                       RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY n_ratings >= 10 AND n_ratings > n_before AND rated_on >= min(rated_on) OVER () + 7
"""

SIMILAR_FILMS = f"""
WITH fans AS MATERIALIZED (
    SELECT movie_id, user_id, count(*) OVER (PARTITION BY movie_id) AS n_fans
    FROM ({CLEAN_BLOCK_RATINGS}) WHERE rating >= 4
), pairs AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS n_common,
           count(*) / (any_value(a.n_fans + b.n_fans) - count(*)) AS similarity
    FROM fans a JOIN fans b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY 1, 2 HAVING count(*) >= 3
)
SELECT movie_id, CAST(row_number() OVER best AS INTEGER) AS place, * EXCLUDE (movie_id)
FROM pairs WINDOW best AS (PARTITION BY movie_id ORDER BY similarity DESC, other_movie_id)
QUALIFY place <= 10
"""

_PAGERANK_ITERATION_CTES = ", ".join(f"""pass_{n + 1} AS MATERIALIZED (
        SELECT movie_id, is_sink, n_films, 0.15 / n_films + 0.85 * (
            coalesce(received, 0) + coalesce(sum(score) FILTER (is_sink) OVER (), 0) / n_films
        ) AS score
        FROM pass_{n} LEFT JOIN (
            SELECT next_film, sum(score * share) AS received
            FROM steps JOIN pass_{n} USING (movie_id) GROUP BY next_film
        ) ON movie_id = next_film
    )""" for n in range(15))

FILM_PAGERANK = f"""
WITH histories AS MATERIALIZED (
    SELECT movie_id,
           lead(movie_id) OVER (PARTITION BY user_id ORDER BY rated_at, event_id) AS next_film
    FROM ({COMPACT_RATING_FEED})
), steps AS MATERIALIZED (
    SELECT *, 1 / count(*) OVER (PARTITION BY movie_id) AS share
    FROM histories WHERE next_film IS NOT NULL
), pass_0 AS MATERIALIZED (
    SELECT movie_id, count(next_film) = 0 AS is_sink, count(*) OVER () AS n_films,
           1 / n_films AS score
    FROM histories GROUP BY movie_id
), {_PAGERANK_ITERATION_CTES}
SELECT movie_id, score FROM pass_15
"""

DENSE_RATING_CORE = f"""
WITH RECURSIVE peeled AS (
    SELECT movie_id, user_id, rating, count(*) OVER (PARTITION BY movie_id) AS n_ratings,
           false AS settled
    FROM ({COMPACT_RATING_FEED})
    UNION ALL
    SELECT movie_id, user_id, rating, n_ratings, bool_and(stays) OVER ()
    FROM (SELECT *, least(count(*) OVER (PARTITION BY movie_id),
                          count(*) OVER (PARTITION BY user_id)) >= 5 AS stays
          FROM peeled WHERE NOT settled)
    QUALIFY stays
)
SELECT movie_id, count(*) AS n_core, avg(rating) AS avg_core, n_ratings
FROM peeled WHERE settled GROUP BY movie_id, n_ratings
"""
