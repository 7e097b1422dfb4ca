"""Helpers for building small test tables and comparing results regardless of row order."""

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelgauge.sources.inputs import TABLE_SCHEMAS

# DuckDB type names that differ in Spark. Integer sums are 128-bit in DuckDB and 64-bit in Spark.
_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "hugeint": "bigint",
    "timestamp": "timestamp_ntz",
}


def write_landing(
    landing_dir: Path,
    tables: Mapping[str, Sequence[Sequence]],
    schemas: Mapping[str, str] = TABLE_SCHEMAS,
) -> str:
    """Write every landing table as Parquet; those missing from `tables` are written empty."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in schemas.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), landing_dir / f"{name}.parquet"
        )
    return str(landing_dir)


def number_lines(files: Mapping[str, Sequence[str]]) -> list[tuple[str, int, str]]:
    return [
        (name, n, text)
        for name, lines in files.items()
        for n, text in enumerate(lines, 1)
    ]


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query in DuckDB and return its schema (using Spark type names) and rows."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
    result = connection.execute(sql)
    dtypes = {name: str(dtype).lower() for name, dtype, *_ in result.description}
    return [
        (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in dtypes.items()
    ], result.fetchall()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return run_sql(sql, data_dir)[1]


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, counting duplicates and allowing a float tolerance."""
    if isinstance(expected, DataFrame):
        expected = expected.collect()
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual.collect(), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        is_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            is_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert (
        actual.dtypes == expected_dtypes
    ), f"got {actual.dtypes}, expected {expected_dtypes}"
    assert_same_rows(actual, expected_rows)
