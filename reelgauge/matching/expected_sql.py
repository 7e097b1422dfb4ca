"""DuckDB reference queries for title matching over the landed tables. Used only in tests."""

from reelgauge.functions import expected_sql as text
from reelgauge.functions.expected_sql import franchise_key, instalment, sequel_key
from reelgauge.plans.expected_sql import LOAD_AVG_RATINGS
from reelgauge.sources.expected_sql import LISTINGS

_TITLES = "(SELECT DISTINCT product_title FROM reviews WHERE product_title IS NOT NULL)"
_REVIEW_KEYS = f"SELECT {sequel_key('product_title')} AS review_key FROM reviews"
_CATALOG_KEYS = f"SELECT {sequel_key('title')} AS catalog_key FROM ({LISTINGS})"

TITLE_KEY_SEQUEL = f"""
SELECT product_title, {instalment("product_title")} AS instalment,
       {sequel_key("product_title")} AS title_key
FROM {_TITLES}
"""

TITLE_KEY_FRANCHISE = f"""
SELECT product_title, {franchise_key("product_title")} AS title_key FROM {_TITLES}
"""

TITLE_KEYS_STRICT = f"""
SELECT product_title, {sequel_key("product_title", strict=True)} AS sequel_key,
       {franchise_key("product_title", strict=True)} AS franchise_key
FROM {_TITLES}
"""

EXPLAIN_TITLE_KEYS = f"""
SELECT product_title, {text.year_from_title("product_title")} AS year, lower(product_title) AS lowered,
       {text.raw_part_number("lowered")} AS part_as_written,
       {instalment("product_title")} AS part_in_digits,
       {text.without_marker("lowered")} AS without_marker,
       {text.plain(text.before_bracket("without_marker"))} AS without_punctuation,
       {sequel_key("product_title")} AS sequel_key, left(sequel_key, 60) AS stored_title,
       {text.before_bracket("lowered")} AS before_bracket,
       {text.without_qualifier("before_bracket")} AS without_qualifier,
       regexp_extract(without_qualifier, ' ?[-:][^-:]*$') AS last_segment,
       {text.without_packaging("without_qualifier")} AS without_packaging,
       {franchise_key("product_title")} AS franchise_key
FROM {_TITLES}
"""

RESTORE_COMMA_TITLES = f"""
WITH reviewed AS MATERIALIZED (FROM ({_REVIEW_KEYS}) WHERE review_key <> '')
SELECT *, (SELECT count(*) FROM reviewed WHERE review_key = full_key) AS n_full_reviews,
       (SELECT count(*) FROM reviewed WHERE review_key = cut_key) AS n_cut_reviews
FROM (SELECT file_name, line_no, movie_id, full_title,
             {sequel_key("full_title")} AS full_key, {sequel_key("title")} AS cut_key
      FROM ({LISTINGS}) WHERE contains(full_title, ','))
"""

_PROFILES = {
    "lower": "lower(title)",
    "sequel": sequel_key("title"),
    "franchise": franchise_key("title"),
    "sequel_strict": sequel_key("title", strict=True),
    "franchise_strict": franchise_key("title", strict=True),
}

COMPARE_KEY_PROFILES = " UNION ALL ".join(f"""(
    WITH reviewed AS (
        SELECT nullif({key_expr}, '') AS title_key FROM (SELECT product_title AS title FROM reviews)
    ), listed AS (SELECT DISTINCT nullif({key_expr}, '') AS title_key FROM ({LISTINGS}))
    SELECT '{profile}' AS profile, count(DISTINCT reviewed.title_key) AS n_review_keys,
           (SELECT count(title_key) FROM listed) AS n_catalog_keys,
           count(DISTINCT listed.title_key) AS n_shared_keys,
           count(listed.title_key) AS n_matched_reviews
    FROM reviewed LEFT JOIN listed ON reviewed.title_key = listed.title_key
    )""" for profile, key_expr in _PROFILES.items())


def _fuzzy_match_sql(left: str, right: str) -> str:
    return f"""
    regexp_replace({left}, '[^0-9]', '', 'g') = regexp_replace({right}, '[^0-9]', '', 'g')
    AND CASE WHEN abs(length({left}) - length({right})) <= 2
             THEN levenshtein({left}, {right}) <= 2 END
    """


FUZZY_TITLE_MATCHES = f"""
SELECT review_key, catalog_key, CAST(levenshtein(review_key, catalog_key) AS INTEGER) AS distance
FROM ({_REVIEW_KEYS} EXCEPT {_CATALOG_KEYS})
JOIN (SELECT DISTINCT * FROM ({_CATALOG_KEYS})) ON {_fuzzy_match_sql("review_key", "catalog_key")}
WHERE length(review_key) >= 8 AND length(catalog_key) >= 8
"""

FIND_FALSE_EXCLUSIVES = f"""
WITH titles AS MATERIALIZED (
    SELECT company, title,
           max(avg_rating) >= 4 AND count(*) OVER (PARTITION BY title) = 1 AS is_reported
    FROM ({LOAD_AVG_RATINGS}) GROUP BY company, title
)
SELECT own.company, own.title, rival.title AS lookalike,
       CAST(levenshtein(own.title, rival.title) AS INTEGER) AS distance,
       1 - distance / greatest(length(own.title), length(rival.title)) AS likeness
FROM titles own JOIN titles rival
  ON own.company <> rival.company AND {_fuzzy_match_sql("own.title", "rival.title")}
WHERE own.is_reported
QUALIFY row_number() OVER (PARTITION BY own.company, own.title ORDER BY distance, lookalike) = 1
"""

LINK_PRODUCT_VARIANTS = f"""
WITH RECURSIVE products AS MATERIALIZED (
    SELECT DISTINCT product_id, nullif(product_parent, '') AS parent,
           nullif({sequel_key("product_title")}, '') AS title_key
    FROM reviews WHERE product_id <> ''
), links (one, other) AS MATERIALIZED (
    SELECT a.product_id, b.product_id FROM products a JOIN products b USING (parent)
    UNION
    SELECT a.product_id, b.product_id FROM products a JOIN products b USING (title_key)
), reached (product_id, one) AS (
    SELECT product_id, product_id FROM products
    UNION
    SELECT product_id, other FROM reached JOIN links USING (one)
)
SELECT product_id, min(one) AS group_id, count(*) AS group_size FROM reached GROUP BY product_id
"""
