"""Resumable end-to-end pipeline, from the inputs to the exported reports."""

import hashlib
import logging
import uuid
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from reelgauge.concurrency import run_concurrently
from reelgauge.operators.groups import union_all
from reelgauge.plans import stages
from reelgauge.plans.conform import STAGED_SCHEMA
from reelgauge.plans.reports import (
    REPORT_NAMES,
    build_business_reports,
    export_reports,
    read_exported_lines,
)
from reelgauge.plans.rules import FRANCHISE_RULES, StudyRules
from reelgauge.plans.warehouse import SUMMARY_TABLE, Warehouse
from reelgauge.sources.inputs import StudyInputs
from reelgauge.storage.folders import read_marker, write_marker
from reelgauge.storage.lineage import scratch_scope
from reelgauge.storage.sinks import read_parquet

_log = logging.getLogger(__name__)

# Stages in execution order, each mapped to its upstream dependencies.
STAGE_DEPENDENCIES = {
    "staged_reviews": (),
    "staged_blocks": (),
    "fact": ("staged_reviews", "staged_blocks"),
    "tables": ("fact",),
    "ratings": ("tables",),
    "avg_ratings": ("tables",),
    "reports": ("avg_ratings",),
}


class IncompleteStageError(RuntimeError):
    """Raised when a required stage's output is missing, partially written or stale."""


def _require_stage_complete(spark: SparkSession, study_dir: str, stage: str) -> None:
    run_id = read_marker(spark, f"{study_dir}/progress/run")
    if run_id is None or read_marker(spark, f"{study_dir}/progress/{stage}") != run_id:
        raise IncompleteStageError(
            f"stage {stage} of the study in {study_dir} is not finished"
        )


def export_stored_report(
    spark: SparkSession,
    study_dir: str,
    name: str,
    export_dir: str,
    rules: StudyRules = FRANCHISE_RULES,
) -> DataFrame:
    """Overwrite ``export_dir/name`` with one report from a study's summary, and return its lines.

    Reads only the summary's Parquet files, so neither the inputs nor the table names are required.
    """
    if name not in REPORT_NAMES:
        raise ValueError(
            f"unknown report {name!r}; choose from {', '.join(REPORT_NAMES)}"
        )
    _require_stage_complete(spark, study_dir, "avg_ratings")
    summary = spark.read.parquet(f"{study_dir}/warehouse/{SUMMARY_TABLE}")
    export_reports(
        spark, {name: build_business_reports(summary, rules.rounding)[name]}, export_dir
    )
    return read_exported_lines(spark, export_dir, [name])


@dataclass(frozen=True)
class MarketStudy:
    """Writes ``staged_reviews``, ``staged_blocks``, ``fact``, ``warehouse`` and ``reports``.

    All outputs go under ``out``, along with a ``progress`` directory of marker files. Each run
    records its run ID there, and each stage writes that ID to its own marker on completion. Output
    whose marker does not match the current run ID is always treated as incomplete.
    """

    inputs: StudyInputs
    out: str
    rules: StudyRules = FRANCHISE_RULES
    database: str | None = None

    def run(self, resume: bool = False) -> list[str]:
        """Run the stages in order; a failure stops all later ones.

        With ``resume``, stages completed by the previous run are reused, provided it had the same
        input locations and rules. Returns the names of the reused stages.
        """
        run_id = self._open_run(resume)
        reused = self._run(run_id, "staged_reviews", "staged_blocks") + self._run(
            run_id, "fact"
        )
        self._perform(run_id, "tables")
        return (
            reused
            + self._run(run_id, "ratings", "avg_ratings")
            + self._run(run_id, "reports")
        )

    def run_stage(self, name: str) -> None:
        """Run a single stage from stored upstream output or from its own source.

        If its input is missing or incomplete, nothing is modified. Otherwise all downstream stages
        are invalidated until they are rerun.
        """
        spark = self.inputs.spark
        for upstream in STAGE_DEPENDENCIES[name]:
            _require_stage_complete(spark, self.out, upstream)
        source_readers = {
            "staged_reviews": [self.inputs.reviews],
            "staged_blocks": [self.inputs.block_lines, self.inputs.catalog],
        }
        for read_source in source_readers.get(name, ()):
            read_source()

        run_id = read_marker(spark, self._marker("run")) or self._open_run(resume=False)
        stale_stages = [name]
        for stage, dependencies in STAGE_DEPENDENCIES.items():
            if any(upstream in stale_stages for upstream in dependencies):
                stale_stages.append(stage)
        for stage in reversed(stale_stages):
            write_marker(spark, self._marker(stage), "")
        self._perform(run_id, name)

    def stage_reviews(self) -> None:
        stages.stage_reviews(self.inputs, f"{self.out}/staged_reviews")

    def stage_blocks(self) -> None:
        stages.stage_blocks(self.inputs, f"{self.out}/staged_blocks", self.rules)

    def unify(self) -> None:
        staged_paths = [f"{self.out}/staged_reviews", f"{self.out}/staged_blocks"]
        stages.unify_staged(
            self.inputs.spark, staged_paths, f"{self.out}/fact", self.rules
        )

    def warehouse(self) -> Warehouse:
        return Warehouse.below(self.inputs.spark, self.out, self.rules, self.database)

    def export(self) -> None:
        reports = build_business_reports(
            self.warehouse().summary(), self.rules.rounding
        )
        export_reports(self.inputs.spark, reports, f"{self.out}/reports")

    def report_lines(self) -> DataFrame:
        return read_exported_lines(self.inputs.spark, f"{self.out}/reports")

    def outputs(self) -> dict[str, DataFrame]:
        """Return the stored outputs of a completed run, keyed by stage name."""
        warehouse = self.warehouse()
        return {
            **{
                name: read_parquet(
                    self.inputs.spark, STAGED_SCHEMA, f"{self.out}/{name}"
                )
                for name in ("staged_reviews", "staged_blocks", "fact")
            },
            "ratings": warehouse.ratings(),
            "avg_ratings": warehouse.summary(),
            "reports": self.report_lines(),
        }

    def control_totals(self, kept: Collection[str] = ()) -> DataFrame:
        """Return each stage's row count and rating sum, flagging stages in ``kept`` as reused."""
        rating_sum = coalesce(F.sum("rating"), lit(0))
        return union_all(
            *(
                df.agg(
                    lit(name).alias("dataset"),
                    lit(name in kept).alias("reused"),
                    count("*").alias("n_rows"),
                    (rating_sum if "rating" in df.columns else lit(None)).alias(
                        "rating_sum"
                    ),
                )
                for name, df in self.outputs().items()
            )
        )

    def _marker(self, name: str) -> str:
        return f"{self.out}/progress/{name}"

    def _open_run(self, resume: bool) -> str:
        config_hash = hashlib.sha256(
            repr((self.inputs, self.rules, self.database)).encode()
        ).hexdigest()
        run_id = read_marker(self.inputs.spark, self._marker("run")) if resume else None
        if run_id is None or not run_id.startswith(config_hash):
            run_id = f"{config_hash} {uuid.uuid4().hex}"
            write_marker(self.inputs.spark, self._marker("run"), run_id)
        return run_id

    def _run(self, run_id: str, *stage_names: str) -> list[str]:
        """Run independent stages concurrently, and return those skipped as already complete."""
        spark = self.inputs.spark
        reused = [
            name
            for name in stage_names
            if read_marker(spark, self._marker(name)) == run_id
        ]
        for name in reused:
            _log.info("stage %s was finished by an earlier run", name)
        if pending := [name for name in stage_names if name not in reused]:
            run_concurrently(
                spark, *(partial(self._perform, run_id, name) for name in pending)
            )
        return reused

    def _perform(self, run_id: str, name: str) -> None:
        stage_runners = {
            "staged_reviews": self.stage_reviews,
            "staged_blocks": self.stage_blocks,
            "fact": self.unify,
            "tables": self.warehouse,
            "ratings": lambda: self.warehouse().load_ratings(),
            "avg_ratings": lambda: self.warehouse().load_summary(),
            "reports": self.export,
        }
        with scratch_scope(self.inputs.spark):
            stage_runners[name]()
        write_marker(self.inputs.spark, self._marker(name), run_id)
        _log.info("stage %s finished", name)
