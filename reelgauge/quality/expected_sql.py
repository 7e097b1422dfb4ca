"""Expected cleaning and audit results as DuckDB SQL over the landing tables. Used only by tests."""

from reelgauge.functions.expected_sql import integer, iso_date, sequel_key
from reelgauge.plans.expected_sql import (
    INSTALMENT_FACT,
    LOAD_AVG_RATINGS,
    RATED_ROWS,
    build_fact_sql,
    build_summary_sql,
)
from reelgauge.plans.rules import BLOCK_COMPANY, REVIEW_COMPANY
from reelgauge.sources.expected_sql import (
    FLATTEN_RATING_BLOCKS,
    LINES_IN_BLOCKS,
    READ_TITLE_CATALOG,
    TYPED_DELIVERIES,
)

CLEAN_BLOCK_RATINGS = f"""
SELECT movie_id, rater AS user_id, rating, day AS rated_on,
       count(*) OVER (PARTITION BY movie_id, rater) AS n_versions
FROM (SELECT *, {integer("user_id", "BIGINT")} AS rater, {iso_date("rated_on")} AS day
      FROM ({FLATTEN_RATING_BLOCKS}))
WHERE rating BETWEEN 1 AND 5 AND rater IS NOT NULL AND day IS NOT NULL
QUALIFY row_number()
        OVER (PARTITION BY movie_id, rater ORDER BY day DESC, file_name DESC, line_no DESC) = 1
"""

QUARANTINE_BLOCK_LINES = f"""
SELECT file_name, line_no, line_text,
       CASE WHEN is_header THEN CASE WHEN movie_id IS NULL THEN 'bad_header' END
            WHEN line_text = '' THEN 'blank'
            WHEN block_no = 0 THEN 'no_header'
            WHEN movie_id IS NULL THEN 'under_bad_header'
            WHEN len(fields) < 3 THEN 'too_few_fields'
            WHEN coalesce({integer("fields[2]")}, 0) NOT BETWEEN 1 AND 5 THEN 'bad_rating'
            WHEN {integer("fields[1]", "BIGINT")} IS NULL THEN 'bad_user'
            WHEN {iso_date("fields[3]")} IS NULL THEN 'bad_date' END AS reason
FROM ({LINES_IN_BLOCKS}) WHERE reason IS NOT NULL
"""


def build_clean_reviews_sql(reviews_relation: str) -> str:
    """Build a query that deduplicates raw reviews, keeping the latest valid version of each."""
    return f"""
    SELECT * FROM (
        SELECT nullif(review_id, '') AS review_id, {iso_date("review_date")} AS review_date,
               {integer("star_rating")} AS rating, {integer("total_votes")} AS total_votes,
               {integer("helpful_votes")} AS helpful_votes, nullif(product_id, '') AS product_id,
               nullif(product_title, '') AS product_title,
               nullif(product_category, '') AS product_category,
               nullif(customer_id, '') AS customer_id,
               nullif(review_headline, '') AS review_headline,
               nullif(review_body, '') AS review_body
        FROM {reviews_relation}
    )
    WHERE review_id IS NOT NULL AND product_id IS NOT NULL AND review_date IS NOT NULL
      AND rating BETWEEN 1 AND 5
    QUALIFY row_number() OVER (
        PARTITION BY review_id
        ORDER BY review_date DESC, rating DESC, total_votes DESC NULLS LAST,
                 helpful_votes DESC NULLS LAST, product_id DESC, product_title DESC NULLS LAST,
                 product_category DESC NULLS LAST, customer_id DESC NULLS LAST,
                 review_headline DESC NULLS LAST, review_body DESC NULLS LAST
    ) = 1
    """


CLEAN_REVIEWS = build_clean_reviews_sql("reviews")

VALIDATE_REVIEWS = f"""
SELECT product_category, count(*) AS n_rows, count(*) - count(DISTINCT review) AS n_repeats,
       count(*) FILTER (coalesce(product_id, '') = '') AS n_no_product,
       count(*) FILTER (coalesce(trim(product_title, ' '), '') = '') AS n_no_title,
       count(*) FILTER (coalesce({integer("star_rating")}, 0) NOT BETWEEN 1 AND 5) AS n_bad_rating,
       count(*) FILTER ({iso_date("review_date")} IS NULL) AS n_bad_date,
       count(*) FILTER (
           ({integer("helpful_votes")} BETWEEN 0 AND {integer("total_votes")}) IS NOT TRUE
       ) AS n_bad_votes
FROM reviews review GROUP BY product_category
"""

CHECK_CATALOG_REFERENCES = f"""
SELECT movie_id,
       CASE WHEN listed IS NULL THEN 'unlisted' WHEN listed > 1 THEN 'listed_twice'
            WHEN rated IS NULL THEN 'unrated' END AS problem,
       coalesce(rated, 0) AS n_ratings, coalesce(listed, 0) AS n_listings
FROM (SELECT movie_id, count(*) AS rated FROM ({FLATTEN_RATING_BLOCKS}) GROUP BY ALL)
FULL JOIN (SELECT movie_id, count(*) AS listed FROM ({READ_TITLE_CATALOG}) GROUP BY ALL)
    USING (movie_id)
WHERE movie_id IS NOT NULL AND problem IS NOT NULL
"""

RECONCILE_STAGE_COUNTS = f"""
WITH sources (company, n_input, n_parsed) AS (
    SELECT '{REVIEW_COMPANY}', count(*), count(*) FROM reviews
    UNION ALL
    SELECT '{BLOCK_COMPANY}', (SELECT count(*) FROM block_lines), count(*)
    FROM ({FLATTEN_RATING_BLOCKS})
), fact AS (
    SELECT company, count(*) AS n_fact, count(*) - count(title) AS n_null_title,
           count(*) FILTER (title = '') AS n_empty_title,
           count(year) FILTER (was_undated) AS n_year_filled,
           count(*) - count(year) AS n_year_missing, count(*) - count(rating) AS n_null_rating
    FROM ({build_fact_sql(RATED_ROWS)}) GROUP BY company
), summary AS (SELECT company, count(*) AS n_summary FROM ({LOAD_AVG_RATINGS}) GROUP BY company)
SELECT company, coalesce(COLUMNS('^n_.*'), 0)
FROM sources LEFT JOIN fact USING (company) LEFT JOIN summary USING (company)
"""

AUDIT_TITLE_COLLISIONS = f"""
SELECT left(title_key, 60) AS stored_title, count(DISTINCT movie_id) AS n_films,
       count(DISTINCT title_key) AS n_keys, count(DISTINCT year) AS n_years,
       min(movie_id) AS first_movie_id
FROM (SELECT *, {sequel_key("title")} AS title_key FROM ({READ_TITLE_CATALOG}))
WHERE movie_id IS NOT NULL AND title IS NOT NULL
GROUP BY stored_title HAVING n_films > 1
"""

AUDIT_YEAR_FILL = f"""
WITH keyed AS (SELECT year, {sequel_key("title")} AS title_key FROM ({TYPED_DELIVERIES}))
SELECT title_key, count(*) AS n_rows, count(*) - count(year) AS n_missing,
       count(DISTINCT year) AS n_years, min(year) AS fill_year,
       first(year ORDER BY n_in_year DESC, year) AS usual_year
FROM (SELECT *, count(year) OVER (PARTITION BY title_key, year) AS n_in_year FROM keyed)
GROUP BY title_key HAVING n_missing > 0
"""

AUDIT_ROUNDING = f"""
SELECT company, count(avg_rating) AS n_averages,
       count(*) FILTER (100 * avg_rating <> (100 * total) // n_usable) AS n_changed,
       count(*) FILTER (avg_rating >= 4) AS n_well_rated,
       count(*) FILTER (total >= 4 * n_usable) AS n_well_rated_if_cut
FROM ({build_summary_sql(INSTALMENT_FACT)}) GROUP BY company
"""
