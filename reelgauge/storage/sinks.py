"""Idempotent writers and related read helpers."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    raise_error,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelgauge.storage.folders import exists


def read_parquet(
    spark: SparkSession, schema: StructType | str, *paths: str
) -> DataFrame:
    """Read Parquet directories with an explicit schema, resolving columns by name.

    Returns an empty DataFrame if no paths are given.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if not paths:
        null_columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return spark.range(1).select(null_columns).limit(0)
    df = spark.read.schema(schema).parquet(*paths)
    return df if df.columns == schema.names else df.select(schema.names)


def create_literal_df(
    spark: SparkSession, schema: str, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a small DataFrame (e.g. model parameters) via Arrow, avoiding Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def read_if_exists(
    spark: SparkSession, schema: StructType | str, path: str
) -> DataFrame:
    """Read a Parquet directory, or return an empty DataFrame if it does not exist yet."""
    return read_parquet(spark, schema, *([path] if exists(spark, path) else []))


def overwrite_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite an entire Parquet directory and return its new contents."""
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    return read_parquet(rows.sparkSession, rows.schema, path)


def overwrite_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite only the partitions present in ``rows`` and return the full table."""
    writer = rows.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    return read_parquet(rows.sparkSession, rows.schema, path)


def export_delimited(rows: DataFrame, path: str, separator: str = "|") -> None:
    """Overwrite a directory with headerless, unquoted delimited text; nulls become empty fields.

    The format cannot escape newlines, so the export fails if any row contains one.
    """
    fields = [coalesce(col(name).cast("string"), lit("")) for name in rows.columns]
    line = concat_ws(separator, *fields)
    newline_error = raise_error(
        concat(lit("cannot export a row with a line break: "), line)
    )
    lines_df = rows.select(when(line.contains("\n"), newline_error).otherwise(line))
    lines_df.write.mode("overwrite").text(path)
