"""Warehouse tables for analysts: ``ratings`` and its summary ``avg_ratings``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelgauge.operators.tallies import as_tallies
from reelgauge.plans.conform import STAGED_SCHEMA
from reelgauge.plans.rules import INSTALMENT_RULES, COMPANY_WIDTH, StudyRules
from reelgauge.plans.summary import (
    AVERAGE_TYPE,
    average_by_title,
    truncate_to_column_widths,
)
from reelgauge.storage.database import Database

FACT_TABLE = "fact"
RATINGS_TABLE = "ratings"
SUMMARY_TABLE = "avg_ratings"


def _columns(measure_ddl: str, rules: StudyRules) -> str:
    title_type = (
        "string" if rules.title_width is None else f"varchar({rules.title_width})"
    )
    return (
        f"{measure_ddl}, year int, title {title_type}, company varchar({COMPANY_WIDTH})"
    )


def _create_summary_table(database: Database, rules: StudyRules) -> None:
    database.create_managed(
        SUMMARY_TABLE, _columns(f"avg_rating {AVERAGE_TYPE.simpleString()}", rules)
    )


def publish_summary(
    database: Database, summary: DataFrame, rules: StudyRules = INSTALMENT_RULES
) -> DataFrame:
    """Overwrite ``avg_ratings`` with a precomputed summary; no stored fact table is required."""
    _create_summary_table(database, rules)
    database.insert(SUMMARY_TABLE, summary)
    return database.read(SUMMARY_TABLE)


@dataclass(frozen=True)
class Warehouse:
    """Fully refreshes both managed tables from an external table over the fact directory."""

    database: Database
    rules: StudyRules = INSTALMENT_RULES

    @classmethod
    def below(
        cls,
        spark: SparkSession,
        out: str,
        rules: StudyRules = INSTALMENT_RULES,
        name: str | None = None,
    ) -> "Warehouse":
        """Register ``out/fact`` as an external table; create missing ``out/warehouse`` tables."""
        database = Database.create(spark, f"{out}/warehouse", name)
        database.declare_external(FACT_TABLE, STAGED_SCHEMA, f"{out}/fact")
        database.create_managed(RATINGS_TABLE, _columns("rating int", rules))
        _create_summary_table(database, rules)
        return cls(database, rules)

    def load_ratings(self) -> DataFrame:
        fact = self.database.read(FACT_TABLE)
        self.database.insert(RATINGS_TABLE, truncate_to_column_widths(fact, self.rules))
        return self.ratings()

    def load_summary(self) -> DataFrame:
        tallies = as_tallies(self.database.read(FACT_TABLE))
        self.database.insert(SUMMARY_TABLE, average_by_title(tallies, self.rules))
        return self.summary()

    def ratings(self) -> DataFrame:
        return self.database.read(RATINGS_TABLE)

    def summary(self) -> DataFrame:
        return self.database.read(SUMMARY_TABLE)

    def ask(self, query: str) -> DataFrame:
        """Run a SQL query, resolving unqualified table names against this database."""
        spark = self.database.spark
        previous_database = spark.catalog.currentDatabase()
        spark.catalog.setCurrentDatabase(self.database.name)
        try:
            return spark.sql(query)
        finally:
            spark.catalog.setCurrentDatabase(previous_database)
