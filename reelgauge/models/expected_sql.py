"""DuckDB reference query for debiased film scores, the only model with an exact result. Test-only."""

from reelgauge.quality.expected_sql import CLEAN_BLOCK_RATINGS

_ITERATION_CTES = ", ".join(f"""films_{n + 1} AS MATERIALIZED (
        SELECT movie_id, sum(rating - mean - shift) / (count(*) + 5) AS shift
        FROM ratings JOIN raters_{n} USING (user_id) GROUP BY movie_id
    ), raters_{n + 1} AS MATERIALIZED (
        SELECT user_id, sum(rating - mean - shift) / (count(*) + 5) AS shift
        FROM ratings JOIN films_{n + 1} USING (movie_id) GROUP BY user_id
    )""" for n in range(10))

DEBIASED_FILM_SCORES = f"""
WITH ratings AS MATERIALIZED (SELECT *, avg(rating) OVER () AS mean FROM ({CLEAN_BLOCK_RATINGS})),
     raters_0 AS (SELECT DISTINCT user_id, 0 AS shift FROM ratings), {_ITERATION_CTES}
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating, any_value(mean + shift) AS score
FROM ratings JOIN films_10 USING (movie_id) GROUP BY movie_id
"""
