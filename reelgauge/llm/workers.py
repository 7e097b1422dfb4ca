"""Run NumPy and Arrow code on size-limited batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelgauge.session import apply_default_settings
from reelgauge.shipping import ship_library

# Intermediate arrays take about 20x the batch size. A row over this limit is never split.
BATCH_BYTES = 2**20


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    ship_library(spark.sparkContext)
    apply_default_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def apply_batch_udf(
    df: DataFrame,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: Column | str,
) -> Column:
    """Return a column that applies ``func`` to ``column`` of ``df``, one Arrow batch at a time."""
    _configure_arrow_batch_size(df.sparkSession)

    def apply(values: pa.Array) -> pa.Array:
        return func(values)

    apply.__name__ = func.__name__
    # The UDF is deterministic; the flag only stops Catalyst from re-evaluating it per reference.
    return arrow_udf(apply, return_type).asNondeterministic()(column)


def with_struct_fields(df: DataFrame, struct: Column, schema: str) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns with the same names."""
    names = StructType.fromDDL(schema).names
    temp_col = names[0]
    return df.withColumn(temp_col, struct).withColumns(
        {n: col(temp_col)[n] for n in names}
    )


def _estimate_row_bytes(row: tuple) -> int:
    return sum(
        8 + len(value) if isinstance(value, str | bytes | list) else 8 for value in row
    )


def to_arrow_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer tuples into Arrow record batches of about ``BATCH_BYTES``."""
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += _estimate_row_bytes(row)
        if n_bytes >= BATCH_BYTES:
            yield pa.record_batch(list(map(list, zip(*buffer))), schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(map(list, zip(*buffer))), schema)


def as_tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: StructType | str,
    unpack: Callable[[pa.RecordBatch], Iterable[tuple]] = as_tuples,
) -> DataFrame:
    """Stream each partition through ``func``, using ``unpack`` to convert batches to tuples."""
    _configure_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in unpack(batch))
        return to_arrow_batches(func(rows), arrow_schema)

    apply.__name__ = func.__name__
    return df.mapInArrow(apply, spark_schema)
