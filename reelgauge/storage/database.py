"""Manage a database in the Spark catalog with idempotent DDL."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelgauge.storage.folders import qualify_path, exists
from reelgauge.storage.lineage import make_scratch_path


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Database:
    """A named database whose managed tables are stored under ``location``."""

    spark: SparkSession
    name: str
    location: str

    @classmethod
    def create(
        cls, spark: SparkSession, location: str, name: str | None = None
    ) -> "Database":
        """Create the database if it does not exist. The default name uses a hash of ``location``."""
        location = qualify_path(spark, location)
        name = name or f"reelgauge_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} LOCATION {_quote_literal(location)}"
        )
        return cls(spark, name, location)

    def qualified(self, table: str) -> str:
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table)}"

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def create_managed(
        self, table: str, schema: str, partition_by: str | None = None
    ) -> None:
        """Create a managed Parquet table with the given schema if it does not exist.

        Without a metastore, table metadata is lost when the session ends. Files left at the table
        location by an earlier session are then registered as a managed table again. Spark only
        creates managed tables in an unused location, so the table is created at a scratch path and
        then pointed at the existing files, which are not modified.
        """
        if self.spark.catalog.tableExists(self.qualified(table)):
            return
        ddl = self._definition(table, schema, partition_by)
        table_path = f"{self.location}/{table}"
        if not exists(self.spark, table_path):
            self.spark.sql(ddl)
            return
        self._place_new_tables(
            qualify_path(self.spark, make_scratch_path(self.spark, "table"))
        )
        try:
            self.spark.sql(ddl)
        finally:
            self._place_new_tables(self.location)
        self._point_at(table, table_path, partition_by)

    def declare_external(
        self, table: str, schema: str, path: str, partition_by: str | None = None
    ) -> None:
        """Create or repoint an external table over a Parquet directory; columns resolve by name."""
        location = _quote_literal(qualify_path(self.spark, path))
        self.spark.sql(
            f"{self._definition(table, schema, partition_by)} LOCATION {location}"
        )
        self._point_at(table, path, partition_by)

    def insert(self, table: str, df: DataFrame, overwrite: bool = True) -> None:
        """Insert by column name. In a partitioned table, only partitions in ``df`` are replaced."""
        df.select(self.read(table).columns).write.insertInto(
            self.qualified(table), overwrite
        )

    def partition_values(self, table: str) -> list[str]:
        """Return a table's partition values as strings, using only catalog metadata."""
        partitions = self.spark.sql(
            f"SHOW PARTITIONS {self.qualified(table)}"
        ).collect()
        return [row.partition.partition("=")[2] for row in partitions]

    def drop_partitions(self, table: str, column: str, values: Sequence[str]) -> None:
        if values:
            specs = ", ".join(
                f"PARTITION ({_quote_identifier(column)} = {_quote_literal(v)})"
                for v in values
            )
            self.spark.sql(
                f"ALTER TABLE {self.qualified(table)} DROP IF EXISTS {specs}"
            )

    def _place_new_tables(self, location: str) -> None:
        self.spark.sql(
            f"ALTER DATABASE {_quote_identifier(self.name)} SET LOCATION {_quote_literal(location)}"
        )

    def _point_at(self, table: str, path: str, partition_by: str | None) -> None:
        name = self.qualified(table)
        location = _quote_literal(qualify_path(self.spark, path))
        self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
        if partition_by:
            self.spark.catalog.recoverPartitions(name)

    def _definition(self, table: str, schema: str, partition_by: str | None) -> str:
        ddl = f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} ({schema}) USING parquet"
        if partition_by is None:
            return ddl
        return (
            f"{ddl} OPTIONS (partitionOverwriteMode 'dynamic')"
            f" PARTITIONED BY ({_quote_identifier(partition_by)})"
        )
