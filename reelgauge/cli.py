"""Compare film catalogues by their audience ratings using Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelgauge.analytics import jobs as analytics_jobs
from reelgauge.maintenance import jobs as maintenance_jobs
from reelgauge.maintenance.catalog import build_initial_catalog
from reelgauge.matching import jobs as matching_jobs
from reelgauge.models import jobs as model_jobs
from reelgauge.plans import jobs as study_jobs
from reelgauge.plans import stages
from reelgauge.plans.reports import REPORT_NAMES
from reelgauge.plans.rules import FRANCHISE_RULES, INSTALMENT_RULES, CORRECTED_RULES
from reelgauge.plans.study import STAGE_DEPENDENCIES, MarketStudy, export_stored_report
from reelgauge.plans.warehouse import Warehouse
from reelgauge.quality import jobs as quality_jobs
from reelgauge.session import build_session
from reelgauge.sources import jobs as source_jobs
from reelgauge.sources.inputs import TABLE_SCHEMAS, Landing, RawFiles
from reelgauge.sources.landing import land
from reelgauge.storage.lineage import materialize, scratch_scope
from reelgauge.storage.sinks import export_delimited, overwrite_parquet
from reelgauge.streaming.alerts import RetiredFilmAlerts
from reelgauge.streaming.averages import CurrentFilmAverages
from reelgauge.streaming.charts import BestExclusives, DailyFilmRatings, TrendingFilms
from reelgauge.streaming.ingest import BlockIngest, ReviewIngest
from reelgauge.streaming.sessions import RaterSessions

RULES = {
    "franchise": FRANCHISE_RULES,
    "instalment": INSTALMENT_RULES,
    "corrected": CORRECTED_RULES,
}

_JOB_MODULES = (
    study_jobs,
    source_jobs,
    matching_jobs,
    quality_jobs,
    maintenance_jobs,
    analytics_jobs,
    model_jobs,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

STREAMS = {
    "review_ingest": ReviewIngest,
    "block_files": BlockIngest,
    "best_exclusives": BestExclusives,
    "daily_film_ratings": DailyFilmRatings,
    "current_film_averages": CurrentFilmAverages,
    "rater_sessions": RaterSessions,
    "trending_films": TrendingFilms,
    "retired_film_ratings": RetiredFilmAlerts,
}


def _build_raw_files(spark: SparkSession, args: argparse.Namespace) -> RawFiles:
    review_paths = tuple(args.reviews or ())
    return RawFiles(spark, review_paths, args.blocks, args.catalog, args.quoted_reviews)


def _study(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the market study on raw files and export the six reports."""
    study = MarketStudy(
        _build_raw_files(spark, args), args.out, RULES[args.rules], args.database
    )
    study.control_totals(kept=study.run(args.resume)).show()


def _stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run individual study stages, for example to reload a single source."""
    study = MarketStudy(
        _build_raw_files(spark, args), args.out, RULES[args.rules], args.database
    )
    for name in args.stages:
        study.run_stage(name)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export one report from a completed study. The original inputs are not required."""
    report_df = export_stored_report(
        spark, args.study, args.name, args.export, RULES[args.rules]
    )
    report_df.show(truncate=False)


def _fact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build only the unified fact table, directly from raw files."""
    stages.build_fact(
        _build_raw_files(spark, args), args.out, RULES[args.rules], args.files
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run an ad hoc SQL query against a completed study's ratings and avg_ratings."""
    result_df = Warehouse.below(spark, args.study, name=args.database).ask(args.query)
    if args.export:
        export_delimited(result_df, args.export)
    else:
        result_df.show(truncate=False)


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite one landing table with data from raw files."""
    land(Landing(spark, args.data), args.table, args.files, args.parts)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a batch job on the landing tables."""
    result_df = JOBS[args.job](
        spark, args.data, **({"out": args.out} if args.out else {})
    )
    (overwrite_parquet(result_df, args.result) if args.result else result_df).show()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    options = {}
    if args.data:
        options["titles"] = materialize(
            build_initial_catalog(Landing(spark, args.data).catalog())
        )
    STREAMS[args.job](spark, args.out, **options).run(*args.watch, every=args.every)


def _add_study_arguments(
    parser: argparse.ArgumentParser, rules: str, needed: bool = True
) -> None:
    parser.add_argument(
        "--reviews", nargs="+", required=needed, help="tab-separated file sets"
    )
    parser.add_argument(
        "--quoted-reviews", action="store_true", help="review fields are quoted"
    )
    parser.add_argument(
        "--blocks", required=needed, help="pattern of the header/detail files"
    )
    parser.add_argument(
        "--catalog", required=needed, help="the title catalogue's files"
    )
    parser.add_argument(
        "--rules", choices=RULES, default=rules, help="how titles are matched"
    )
    parser.add_argument("--out", required=True, help="folder for the output")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelgauge", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable[..., None]) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        return subparser

    study = add_command("study", _study)
    _add_study_arguments(study, rules="franchise")
    study.add_argument("--database", help="name of the warehouse database")
    study.add_argument(
        "--resume", action="store_true", help="keep the stages that were finished"
    )

    stage = add_command("stage", _stage)
    stage.add_argument("stages", nargs="+", choices=STAGE_DEPENDENCIES)
    _add_study_arguments(stage, rules="franchise", needed=False)
    stage.add_argument("--database", help="name of the warehouse database")

    report = add_command("report", _report)
    report.add_argument("name", choices=REPORT_NAMES)
    report.add_argument("--study", required=True, help="the study's output folder")
    report.add_argument(
        "--export", required=True, help="folder in which to replace the report's"
    )
    report.add_argument(
        "--rules", choices=RULES, default="franchise", help="the study's rules"
    )

    fact = add_command("fact", _fact)
    _add_study_arguments(fact, rules="instalment")
    fact.add_argument(
        "--files", type=int, default=stages.DEFAULT_FACT_FILES, help="files to write"
    )

    sql = add_command("sql", _sql)
    sql.add_argument("query", help="a query in Spark SQL")
    sql.add_argument("--study", required=True, help="the study's output folder")
    sql.add_argument("--database", help="name of the warehouse database")
    sql.add_argument("--export", help="folder to replace with pipe-delimited text")

    landing = add_command("land", _land)
    landing.add_argument("table", choices=TABLE_SCHEMAS)
    landing.add_argument("files", nargs="+", help="files, folders or patterns")
    landing.add_argument(
        "--parts", action="store_true", help="a folder of parts is one text file"
    )
    landing.add_argument("--data", required=True, help="folder of the landed tables")

    run = add_command("run", _run)
    run.add_argument(
        "job", choices=JOBS, metavar="job", help="a name that `jobs` lists"
    )
    run.add_argument("--data", required=True, help="folder of the landed tables")
    run.add_argument(
        "--out", help="folder for the tables, models or exports that the job keeps"
    )
    run.add_argument(
        "--result", help="Parquet folder to replace with the rows the job returns"
    )

    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--watch", nargs="+", required=True, help="one folder per input stream"
    )
    stream.add_argument(
        "--out", required=True, help="folder for results and checkpoints"
    )
    stream.add_argument(
        "--every", help="keep running, with batches such as '1 minute' apart"
    )
    stream.add_argument(
        "--data", help="landed tables with the titles for current_film_averages"
    )

    subparsers.add_parser("jobs", help="List the batch jobs.")
    return parser


def _find_usage_error(args: argparse.Namespace) -> str | None:
    """Validate job-specific arguments and return an error message, or None if they are valid."""
    if args.command == "run":
        requires_out = "out" in inspect.signature(JOBS[args.job]).parameters
        if requires_out != bool(args.out):
            return f"{args.job} {'needs' if requires_out else 'takes no'} --out"
    if args.command == "stage":
        if "staged_reviews" in args.stages and not args.reviews:
            return "staged_reviews needs --reviews"
        if "staged_blocks" in args.stages and not (args.blocks and args.catalog):
            return "staged_blocks needs --blocks and --catalog"
    if args.command == "stream":
        job = STREAMS[args.job]
        if len(args.watch) != len(job.watches):
            return (
                f"{args.job} watches one folder for each of: {', '.join(job.watches)}"
            )
        if (job is CurrentFilmAverages) != bool(args.data):
            return f"{args.job} {'takes no' if args.data else 'needs'} --data"
    return None


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if usage_error := _find_usage_error(args):
        parser.error(usage_error)
    if args.command == "jobs":
        print(
            "\n".join(
                f"{name:28}{job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
            )
        )
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reelgauge").setLevel(logging.INFO)
    spark = build_session()
    with scratch_scope(spark):
        args.action(spark, args)
