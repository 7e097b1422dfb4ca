"""Expected market study results as DuckDB SQL over the landing tables. Used only by tests."""

from reelgauge.functions.expected_sql import (
    franchise_key,
    integer,
    sequel_key,
    rounded_ratio,
    year_from_title,
)
from reelgauge.plans.rules import BLOCK_COMPANY, REVIEW_COMPANY
from reelgauge.sources.expected_sql import (
    FLATTEN_RATING_BLOCKS,
    LISTINGS,
    TYPED_DELIVERIES,
)

STAGED_REVIEWS = f"""
SELECT {integer("star_rating")} AS rating, {year_from_title("product_title")} AS year,
       nullif(product_title, '') AS title, '{REVIEW_COMPANY}' AS company
FROM reviews
"""


def _staged_blocks_sql(join_type: str, title_column: str = "title") -> str:
    return f"""
    SELECT rating, year, {title_column} AS title, '{BLOCK_COMPANY}' AS company
    FROM ({FLATTEN_RATING_BLOCKS}) {join_type} JOIN ({LISTINGS}) USING (movie_id)
    """


def build_fact_sql(staged_sql: str, key_expr: str = sequel_key("title")) -> str:
    """Build the fact table query over staged rows, adding a ``was_undated`` flag."""
    return f"""
    SELECT company, title_key AS title,
           coalesce(year, min(year) OVER (PARTITION BY title_key)) AS year, rating, was_undated
    FROM (SELECT *, {key_expr} AS title_key, year IS NULL AS was_undated FROM ({staged_sql}))
    """


def build_summary_sql(fact_sql: str, stored_title: str = "left(title, 60)") -> str:
    """Build the summary query, including each mean's sum (``total``) and count (``n_usable``)."""
    return f"""
    SELECT *, {rounded_ratio("total", "n_usable")} AS avg_rating FROM (
        SELECT left(company, 40) AS company, {stored_title} AS title, year, count(*) AS n_rows,
               sum(rating) FILTER (rating BETWEEN -9 AND 9) AS total,
               count(*) FILTER (rating BETWEEN -9 AND 9) AS n_usable
        FROM ({fact_sql}) GROUP BY 1, 2, 3
    )
    """


STAGED_BLOCKS = _staged_blocks_sql("FULL")
RATED_ROWS = f"{STAGED_REVIEWS} UNION ALL {_staged_blocks_sql('LEFT')}"
INSTALMENT_FACT = f"SELECT * EXCLUDE (was_undated) FROM ({build_fact_sql(RATED_ROWS)})"

UNIFY_STAGED_SOURCES = f"""
SELECT * EXCLUDE (was_undated)
FROM ({build_fact_sql(f"{STAGED_REVIEWS} UNION ALL {STAGED_BLOCKS}", franchise_key("title"))})
"""

LOAD_AVG_RATINGS = f"SELECT avg_rating, year, title, company FROM ({build_summary_sql(INSTALMENT_FACT)})"

_ALL_PROVIDERS = (
    f"{RATED_ROWS} UNION ALL SELECT * EXCLUDE (delivered_on) FROM ({TYPED_DELIVERIES})"
)

ADD_PROVIDERS_TO_STUDY = f"""
SELECT company, title, year, avg_rating, n_rows FROM ({build_summary_sql(build_fact_sql(_ALL_PROVIDERS))})
"""


def _exclusives_sql(company: str, other_company: str) -> str:
    return f"""
    SELECT title, avg_rating FROM summary own
    WHERE company = '{company}' AND avg_rating >= 4
      AND NOT EXISTS (FROM summary rival WHERE company = '{other_company}' AND rival.title = own.title)
    """


_REPORTS = {
    "catalog_size": "SELECT company, count(title) AS n_titles FROM summary GROUP BY ALL",
    "catalog_overlap": f"""
        SELECT CAST(CAST((2000 * sum(n_matches) + count(*)) // (2 * count(*)) AS BIGINT) * 0.001
                    AS DECIMAL(18, 3)) AS overlap_ratio
        FROM (SELECT (SELECT count(*) FROM summary rival
                      WHERE company = '{BLOCK_COMPANY}' AND rival.title = own.title) AS n_matches
              FROM summary own WHERE company = '{REVIEW_COMPANY}')
    """,
    "source_avg_rating": f"""
        SELECT company,
               {rounded_ratio("sum(CAST(100 * avg_rating AS BIGINT))", "(100 * count(avg_rating))")}
                   AS global_avg_rating
        FROM summary GROUP BY company
    """,
    "top_release_year": """
        SELECT company, first(year ORDER BY n DESC, year) AS year
        FROM (SELECT company, year, count(year) AS n FROM summary GROUP BY ALL) GROUP BY company
    """,
    "best_review_exclusives": _exclusives_sql(REVIEW_COMPANY, BLOCK_COMPANY),
    "best_block_exclusives": _exclusives_sql(BLOCK_COMPANY, REVIEW_COMPANY),
}


def _with_summary_cte(query: str, summary_sql: str = LOAD_AVG_RATINGS) -> str:
    return f"WITH summary AS MATERIALIZED ({summary_sql}) {query}"


def build_report_lines_sql(summary_sql: str) -> str:
    line_queries = (f"""
        SELECT '{name}' AS report, concat_ws('|', *COLUMNS(*)) AS line
        FROM (SELECT coalesce(CAST(COLUMNS(*) AS VARCHAR), '') FROM ({query}))
        """ for name, query in _REPORTS.items())
    return _with_summary_cte(" UNION ALL ".join(line_queries), summary_sql)


CATALOG_SIZE = _with_summary_cte(_REPORTS["catalog_size"])
CATALOG_OVERLAP = _with_summary_cte(_REPORTS["catalog_overlap"])
SOURCE_AVG_RATING = _with_summary_cte(_REPORTS["source_avg_rating"])
TOP_RELEASE_YEAR = _with_summary_cte(_REPORTS["top_release_year"])
BEST_REVIEW_EXCLUSIVES = _with_summary_cte(_REPORTS["best_review_exclusives"])
BEST_BLOCK_EXCLUSIVES = _with_summary_cte(_REPORTS["best_block_exclusives"])
EXPORT_BUSINESS_REPORTS = build_report_lines_sql(LOAD_AVG_RATINGS)

_CORRECTED_FACT = build_fact_sql(
    f"{STAGED_REVIEWS} UNION ALL {_staged_blocks_sql('LEFT', 'full_title')}",
    sequel_key("title", strict=True),
)

EXPORT_CORRECTED_REPORTS = build_report_lines_sql(
    build_summary_sql(_CORRECTED_FACT, stored_title="title")
)

RELEASE_YEAR_RANKING = _with_summary_cte("""
SELECT company,
       CAST(rank() OVER (PARTITION BY company ORDER BY n_dated DESC, year) AS INTEGER) AS place,
       year, n_titles, n_dated
FROM (SELECT company, year, count(title) AS n_titles, count(year) AS n_dated
      FROM summary GROUP BY ALL)
""")

SHARED_TITLE_RATING_GAP = f"""
SELECT title,
       count(*) FILTER (company = '{REVIEW_COMPANY}') AS n_review,
       avg(rating) FILTER (company = '{REVIEW_COMPANY}') AS avg_review,
       count(*) FILTER (company = '{BLOCK_COMPANY}') AS n_block,
       avg(rating) FILTER (company = '{BLOCK_COMPANY}') AS avg_block,
       avg_review - avg_block AS gap
FROM ({INSTALMENT_FACT}) WHERE rating BETWEEN 1 AND 5 AND title <> ''
GROUP BY title HAVING count(DISTINCT company) = 2
"""

RATING_CUBE_BY_DECADE = f"""
SELECT ['company_decade', 'company', 'decade', 'all'][grouping(company, decade) + 1] AS grain,
       company, decade, count(*) AS n_ratings, count(DISTINCT title) AS n_titles,
       avg(rating) AS avg_rating, list(rating ORDER BY rating)[(count(*) + 1) // 2] AS median_rating
FROM (SELECT *, TRY_CAST(floor(year / 10) * 10 AS INTEGER) AS decade FROM ({INSTALMENT_FACT}))
WHERE rating BETWEEN 1 AND 5
GROUP BY CUBE (company, decade) HAVING count(*) > 0
"""
