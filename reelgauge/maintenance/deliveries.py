"""Ingest provider deliveries by append, snapshot overwrite or incremental aggregation."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, count, lit, when

from reelgauge.functions.text import truncate_text
from reelgauge.functions.titles import title_key
from reelgauge.operators.groups import union_all
from reelgauge.operators.tallies import WEIGHT_COLUMN, merge_tallies, tally
from reelgauge.plans.conform import STAGED_SCHEMA
from reelgauge.plans.rules import INSTALMENT_RULES, StudyRules
from reelgauge.plans.summary import AVERAGE_TYPE, SUMMARY_KEYS, average_by_title
from reelgauge.plans.unify import FACT_COLUMNS, fill_missing_years
from reelgauge.storage.database import Database
from reelgauge.storage.lineage import materialize
from reelgauge.storage.sinks import read_if_exists, overwrite_partitions
from reelgauge.storage.versions import VersionedTable

DELIVERED_TABLE = "delivered_ratings"
LEDGER_TABLE = "loaded_deliveries"
SNAPSHOT_SCHEMA = (
    "company string, delivered_on date, title string, year int, rating int"
)


def append_deliveries(database: Database, incoming: DataFrame) -> DataFrame:
    """Load deliveries not yet recorded in the ledger and return the updated table.

    Each delivery overwrites its own partition before it is recorded in the ledger, so a partial
    load is retried in full.
    """
    database.create_managed(
        DELIVERED_TABLE, f"{STAGED_SCHEMA}, delivered_on date", "delivered_on"
    )
    database.create_managed(LEDGER_TABLE, "delivered_on date")
    dates = incoming.select("delivered_on").distinct()
    new_dates = materialize(
        dates.join(database.read(LEDGER_TABLE), "delivered_on", "anti")
    )
    database.insert(DELIVERED_TABLE, incoming.join(new_dates, "delivered_on", "semi"))
    database.insert(LEDGER_TABLE, new_dates, overwrite=False)
    return database.read(DELIVERED_TABLE)


def compute_delivery_totals(deliveries: DataFrame) -> DataFrame:
    """Compute control totals per delivery and company for reconciliation with the provider."""
    return deliveries.groupBy("delivered_on", "company").agg(
        count("*").alias("n_rows"),
        count("rating").alias("n_ratings"),
        coalesce(F.sum("rating"), lit(0)).alias("rating_sum"),
    )


def apply_snapshots(incoming: DataFrame, path: str) -> DataFrame:
    """Overwrite each company's partition with its latest delivery and return the updated table.

    Companies with no incoming delivery are not rewritten, and a delivery older than the stored
    one is ignored.
    """
    existing = read_if_exists(incoming.sparkSession, SNAPSHOT_SCHEMA, path)
    incoming = incoming.select(existing.columns)
    max_date = F.max("delivered_on").alias("delivered_on")
    latest_dates = materialize(
        union_all(existing, incoming).groupBy("company").agg(max_date)
    )
    latest_snapshots = incoming.join(latest_dates, ["company", "delivered_on"], "semi")
    return overwrite_partitions(latest_snapshots, path, ["company"])


@dataclass(frozen=True)
class IncrementalSummary:
    """A summary table that is updated incrementally as deliveries arrive.

    Averages cannot be updated on their own, because an earlier year regroups ratings whose year
    was imputed. Each delivery therefore also stores its counts by full title key and original
    year, and affected titles are recomputed from the counts of all deliveries.
    """

    spark: SparkSession
    folder: str
    rules: StudyRules = INSTALMENT_RULES

    def read(self) -> DataFrame:
        return self._table().read()

    def merge(self, deliveries: DataFrame) -> DataFrame:
        """Merge complete deliveries idempotently and return the updated summary."""
        raw_counts = tally(deliveries, "delivered_on", *FACT_COLUMNS)
        keyed = materialize(
            raw_counts.withColumn("title", title_key("title", self.rules.profile))
        )
        history = overwrite_partitions(
            keyed, f"{self.folder}/tallies", ["delivered_on"]
        )

        stored_title = truncate_text(col("title"), self.rules.title_width)
        affected_titles = keyed.select(stored_title.alias("touched")).distinct()
        is_affected = stored_title.eqNullSafe(col("touched"))
        rating_counts = fill_missing_years(
            merge_tallies(
                history.join(affected_titles, is_affected, "semi"), *FACT_COLUMNS
            )
        )
        unaffected = self.read().join(affected_titles, is_affected, "anti")
        recomputed = average_by_title(rating_counts, self.rules).select(
            unaffected.columns
        )
        self._table().replace(union_all(unaffected, recomputed))
        return self.read()

    def before_last_delivery(self) -> DataFrame:
        """Rebuild the summary from stored counts, excluding the latest delivery date.

        The result is the same however many times that delivery was merged.
        """
        schema = f"{STAGED_SCHEMA}, {WEIGHT_COLUMN} bigint, delivered_on date"
        history = read_if_exists(self.spark, schema, f"{self.folder}/tallies")
        earlier = history.filter(
            col("delivered_on") < history.agg(F.max("delivered_on")).scalar()
        )
        rating_counts = fill_missing_years(merge_tallies(earlier, *FACT_COLUMNS))
        return average_by_title(rating_counts, self.rules).select(self.read().columns)

    def _table(self) -> VersionedTable:
        schema = f"company string, title string, year int, avg_rating {AVERAGE_TYPE.simpleString()}"
        return VersionedTable(self.spark, f"{self.folder}/avg_ratings", schema)


def compare_summaries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two summaries, returning each group's old average, new average and change kind."""
    combined = union_all(
        old.withColumn("is_new", lit(False)), new.withColumn("is_new", lit(True))
    )
    is_new = col("is_new")
    avg_rating = col("avg_rating")
    paired = combined.groupBy(*SUMMARY_KEYS).agg(
        F.max(when(~is_new, avg_rating)).alias("old_avg"),
        F.max(when(is_new, avg_rating)).alias("new_avg"),
        bool_and(is_new).alias("only_new"),
        bool_and(~is_new).alias("only_old"),
    )
    change_kind = (
        when(col("only_new"), "inserted")
        .when(col("only_old"), "deleted")
        .when(col("old_avg").eqNullSafe(col("new_avg")), "unchanged")
        .otherwise("updated")
    )
    return paired.select(
        *SUMMARY_KEYS, "old_avg", "new_avg", change_kind.alias("change_kind")
    )
