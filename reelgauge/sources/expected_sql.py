"""DuckDB reference queries for the source readers, run on the landing tables in tests only."""

from reelgauge.functions.expected_sql import WHITE_SPACE, integer
from reelgauge.sources.reviews import REVIEW_COLUMNS

LINES_IN_BLOCKS = f"""
WITH placed AS (
    SELECT *, contains(line_text, ':') AS is_header, string_split(line_text, ',') AS fields,
           row_number() OVER read_order AS place,
           count(*) FILTER (contains(line_text, ':')) OVER read_order AS block_no
    FROM block_lines WINDOW read_order AS (ORDER BY file_name, line_no)
)
SELECT *, max({integer("split_part(line_text, ':', 1)", "BIGINT")})
              FILTER (is_header) OVER (PARTITION BY block_no) AS movie_id
FROM placed
"""

FLATTEN_RATING_BLOCKS = f"""
SELECT file_name, line_no, movie_id,
       fields[1] AS user_id, {integer("fields[2]")} AS rating, fields[3] AS rated_on
FROM ({LINES_IN_BLOCKS})
WHERE NOT is_header AND movie_id IS NOT NULL AND rating IS NOT NULL
"""

INDEX_RATING_BLOCKS = f"""
SELECT any_value(file_name) FILTER (is_header) AS file_name,
       any_value(line_no) FILTER (is_header) AS line_no,
       block_no, min(place) AS start_position, any_value(movie_id) AS movie_id,
       count(*) - 1 AS n_details, count(DISTINCT file_name) AS n_files
FROM ({LINES_IN_BLOCKS}) WHERE block_no > 0 GROUP BY block_no
"""

LISTINGS = f"""
SELECT file_name, line_no,
       {integer("fields[1]", "BIGINT")} AS movie_id, {integer("fields[2]")} AS year,
       nullif(fields[3], '') AS title, nullif(array_to_string(fields[3:], ','), '') AS full_title
FROM (SELECT *, string_split(line_text, ',') AS fields FROM catalog_lines)
WHERE regexp_matches(line_text, '[^{WHITE_SPACE}]')
"""

READ_TITLE_CATALOG = f"SELECT * EXCLUDE (full_title) FROM ({LISTINGS})"

_REVIEW_FIELDS = ", ".join(
    f"CASE WHEN status = 'ok' THEN nullif(fields[list_position(names, '{name}')], '') END AS {name}"
    for name in REVIEW_COLUMNS
)

READ_REVIEW_FILES = f"""
WITH headed AS (
    SELECT *, first_value(line_text) OVER in_file AS header_text
    FROM review_lines WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no)
    QUALIFY row_number() OVER in_file > 1
), judged AS (
    SELECT *, string_split(line_text, chr(9)) AS fields, string_split(header_text, chr(9)) AS names,
           CASE WHEN line_text = '' THEN 'blank'
                WHEN line_text = header_text THEN 'repeated_header'
                WHEN len(fields) < len(names) THEN 'too_few_fields'
                WHEN len(fields) > len(names) THEN 'too_many_fields'
                ELSE 'ok' END AS status
    FROM headed
)
SELECT file_name, line_no, status, {_REVIEW_FIELDS} FROM judged
"""

TYPED_DELIVERIES = f"""
SELECT delivered_on, {integer("rating")} AS rating, {integer("release_year")} AS year,
       nullif(title, '') AS title, nullif(lower(trim(company, ' ')), '') AS company
FROM staged_ratings
"""
