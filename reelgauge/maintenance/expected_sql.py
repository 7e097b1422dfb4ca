"""DuckDB reference queries for the expected results of the maintenance jobs. Used only in tests."""

from reelgauge.plans.expected_sql import build_fact_sql, build_summary_sql
from reelgauge.quality.expected_sql import (
    CLEAN_BLOCK_RATINGS,
    CLEAN_REVIEWS,
    build_clean_reviews_sql,
)
from reelgauge.sources.expected_sql import (
    READ_REVIEW_FILES,
    READ_TITLE_CATALOG,
    TYPED_DELIVERIES,
)

APPEND_STAGED_DELIVERIES = f"""
SELECT delivered_on, company, count(*) AS n_rows, count(rating) AS n_ratings,
       CAST(coalesce(sum(rating), 0) AS BIGINT) AS rating_sum
FROM ({TYPED_DELIVERIES}) GROUP BY delivered_on, company
"""

RELOAD_PROVIDER_SNAPSHOTS = f"""
SELECT company, delivered_on, title, year, rating FROM ({TYPED_DELIVERIES})
WHERE company IS NOT NULL QUALIFY delivered_on = max(delivered_on) OVER (PARTITION BY company)
"""

_EARLIER_DELIVERIES = (
    f"FROM ({TYPED_DELIVERIES}) QUALIFY delivered_on < max(delivered_on) OVER ()"
)

REFRESH_AVG_RATINGS = f"""
SELECT coalesce(was.company, now.company) AS company, coalesce(was.title, now.title) AS title,
       coalesce(was.year, now.year) AS year, was.avg_rating AS old_avg, now.avg_rating AS new_avg,
       CASE WHEN was.n_rows IS NULL THEN 'inserted' WHEN now.n_rows IS NULL THEN 'deleted'
            WHEN old_avg IS NOT DISTINCT FROM new_avg THEN 'unchanged'
            ELSE 'updated' END AS change_kind
FROM ({build_summary_sql(build_fact_sql(_EARLIER_DELIVERIES))}) was
FULL JOIN ({build_summary_sql(build_fact_sql(TYPED_DELIVERIES))}) now
  ON was.company IS NOT DISTINCT FROM now.company AND was.title IS NOT DISTINCT FROM now.title
 AND was.year IS NOT DISTINCT FROM now.year
"""

MERGE_REVIEW_DELIVERY = f"""
WITH judged AS (
    SELECT CASE WHEN kept.review_id IS NULL THEN 'inserted'
                WHEN sent.review_id IS NULL THEN 'untouched'
                WHEN sent.review_date >= kept.review_date THEN 'updated'
                ELSE 'stale' END AS outcome,
           CASE WHEN outcome IN ('inserted', 'updated') THEN sent ELSE kept END AS winner
    FROM ({CLEAN_REVIEWS}) kept
    FULL JOIN ({build_clean_reviews_sql(f"({READ_REVIEW_FILES})")}) sent ON kept.review_id = sent.review_id
)
SELECT winner.review_id, winner.review_date, winner.rating, winner.product_id,
       winner.product_title, outcome
FROM judged
"""

_LATEST_EVENTS = """
SELECT movie_id, user_id, rating, rated_at, event_id FROM rating_feed
WHERE rating IS NULL OR rating BETWEEN 1 AND 5
QUALIFY row_number() OVER (PARTITION BY movie_id, user_id ORDER BY rated_at DESC, event_id DESC) = 1
"""

COMPACT_RATING_FEED = f"SELECT * FROM ({_LATEST_EVENTS}) WHERE rating IS NOT NULL"

MERGE_RATING_FEED = f"""
SELECT * FROM (
    SELECT movie_id, user_id, rating, rated_on, 'snapshot' AS origin FROM ({CLEAN_BLOCK_RATINGS})
    UNION ALL
    SELECT movie_id, user_id, rating, CAST(rated_at AS DATE), 'feed' FROM ({_LATEST_EVENTS})
)
QUALIFY row_number() OVER (PARTITION BY movie_id, user_id ORDER BY rated_on DESC, origin) = 1
    AND rating IS NOT NULL
"""

INITIAL_CATALOG = f"""
SELECT movie_id, year, title FROM ({READ_TITLE_CATALOG}) WHERE movie_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY file_name DESC, line_no DESC) = 1
"""


def _latest_changes_sql(partition_by: str) -> str:
    return f"""
    SELECT * FROM catalog_changes WHERE change_type IN ('upsert', 'delete', 'merge')
    QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY changed_at DESC, change_id DESC) = 1
    """


MERGE_CATALOG_CHANGES = f"""
WITH deciding AS ({_latest_changes_sql("movie_id")})
SELECT movie_id, release_year AS year, title, change_id FROM deciding WHERE change_type = 'upsert'
UNION ALL
SELECT *, NULL FROM ({INITIAL_CATALOG}) ANTI JOIN deciding USING (movie_id)
"""

CATALOG_HISTORY = f"""
WITH states AS (
    SELECT movie_id, true AS listed, year, title, CAST(NULL AS TIMESTAMP) AS valid_from
    FROM ({INITIAL_CATALOG})
    UNION ALL
    SELECT movie_id, change_type = 'upsert', release_year, title, changed_at
    FROM ({_latest_changes_sql("movie_id, changed_at")})
), turns AS (
    SELECT * FROM states WINDOW film AS (PARTITION BY movie_id ORDER BY valid_from NULLS FIRST)
    QUALIFY (listed, year, title) IS DISTINCT FROM lag((listed, year, title)) OVER film
)
SELECT movie_id, CAST(count(*) FILTER (listed) OVER film AS INTEGER) AS version_no, year, title,
       valid_from, lead(valid_from) OVER film AS valid_to
FROM turns WINDOW film AS (PARTITION BY movie_id ORDER BY valid_from NULLS FIRST)
QUALIFY listed
"""

RATINGS_WITH_TITLE_AS_OF = f"""
SELECT event_id, feed.movie_id, rating, rated_at, version_no, year, title
FROM (SELECT DISTINCT * FROM rating_feed) feed LEFT JOIN ({CATALOG_HISTORY}) history
  ON feed.movie_id = history.movie_id
 AND rated_at >= coalesce(valid_from, '-infinity') AND rated_at < coalesce(valid_to, 'infinity')
"""

RESOLVE_MERGED_FILMS = f"""
WITH RECURSIVE pointers AS MATERIALIZED (
    SELECT movie_id, merged_into FROM ({_latest_changes_sql("movie_id")})
    WHERE change_type = 'merge' AND merged_into IS NOT NULL
), ending (movie_id, final_movie_id, hops) AS (
    SELECT movie_id, merged_into, CAST(1 AS BIGINT) FROM pointers
    WHERE merged_into NOT IN (SELECT movie_id FROM pointers)
    UNION ALL
    SELECT pointers.movie_id, final_movie_id, hops + 1
    FROM ending JOIN pointers ON merged_into = ending.movie_id
)
SELECT movie_id, final_movie_id, hops, hops IS NULL AS circular
FROM pointers LEFT JOIN ending USING (movie_id)
"""

CREDIT_MERGED_RATINGS = f"""
WITH moves AS MATERIALIZED (FROM ({RESOLVE_MERGED_FILMS}) WHERE NOT circular), credited AS (
    SELECT *, coalesce(final_movie_id, movie_id) AS survivor, final_movie_id IS NULL AS is_own,
           row_number() OVER (PARTITION BY survivor, user_id
                              ORDER BY rated_on DESC, is_own DESC, movie_id DESC) = 1 AS stands
    FROM ({CLEAN_BLOCK_RATINGS}) LEFT JOIN moves USING (movie_id)
)
SELECT survivor AS movie_id,
       count(*) FILTER (is_own) AS n_before, avg(rating) FILTER (is_own) AS avg_before,
       count(*) FILTER (stands) AS n_after, avg(rating) FILTER (stands) AS avg_after
FROM credited WHERE survivor IN (SELECT final_movie_id FROM moves) GROUP BY survivor
"""

ARCHIVE_OLD_RATINGS = f"""
SELECT CASE WHEN rated_on < DATE '2022-07-01' THEN 'archive' ELSE 'recent' END AS tier,
       CAST(year(rated_on) AS INTEGER) AS rated_year, count(*) AS n_ratings,
       count(DISTINCT movie_id) AS n_films, CAST(sum(rating) AS BIGINT) AS rating_sum
FROM ({CLEAN_BLOCK_RATINGS}) GROUP BY tier, rated_year
"""
