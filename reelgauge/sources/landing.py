"""Ingest raw files into the landing tables that most jobs read."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from reelgauge.sources.files import number_lines, read_lines, read_with_headers
from reelgauge.sources.inputs import LINE_SCHEMA, TABLE_SCHEMAS, Landing
from reelgauge.storage.lineage import scratch_scope
from reelgauge.storage.sinks import overwrite_parquet


def land(
    landing: Landing, table: str, file_sets: Sequence[str], parts: bool = False
) -> DataFrame:
    """Overwrite a landing table with the contents of the files and return it.

    Line tables accept any text and identify each file by its full path. Reviews are read as
    unquoted TSV and the other tables as quoted CSV. Columns are matched by header name, and those
    missing from every file are null. With ``parts``, a text file may be a directory of numbered
    part files, as written by multiple tasks.
    """
    spark = landing.spark
    schema = TABLE_SCHEMAS[table]
    with scratch_scope(spark):
        if schema == LINE_SCHEMA:
            df = number_lines(read_lines(spark, *file_sets, parts=parts))
        elif table == "reviews":
            df = read_with_headers(spark, file_sets, "\t", quoted=False)
        else:
            df = read_with_headers(spark, file_sets, ",", quoted=True)
        fields = StructType.fromDDL(schema)
        missing_columns = {
            name: lit(None) for name in fields.names if name not in df.columns
        }
        typed = df.withColumns(missing_columns).select(
            [col(f.name).cast(f.dataType) for f in fields]
        )
        return overwrite_parquet(typed, landing.path(table))
