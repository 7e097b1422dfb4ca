"""Run one corpus job on a directory of corpus tables."""

import argparse
from collections.abc import Sequence

from reelgauge.llm import jobs
from reelgauge.session import build_session
from reelgauge.storage.lineage import scratch_scope
from reelgauge.storage.sinks import overwrite_parquet

JOBS = {
    job.__name__: job
    for job in (
        jobs.archive_pages,
        jobs.extract_page_texts,
        jobs.label_languages,
        jobs.rate_toxicity,
        jobs.report_licenses,
        jobs.group_exact_copies,
        jobs.group_near_copies,
        jobs.remove_repeated_lines,
        jobs.flag_benchmark_leaks,
        jobs.tokenize_documents,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="reelgauge.llm",
        description=__doc__,
        epilog="\n".join(f"{name:23}{job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the names below"
    )
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument(
        "--result", help="Parquet folder to replace with the rows the job returns"
    )
    parser.add_argument("--out", help="folder for the archive of archive_pages")
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    if (job is jobs.archive_pages) != bool(args.out):
        parser.error(f"{args.job} {'takes no' if args.out else 'needs'} --out")

    spark = build_session()
    with scratch_scope(spark):
        result_df = job(spark, args.data, **({"out": args.out} if args.out else {}))
        (overwrite_parquet(result_df, args.result) if args.result else result_df).show()


if __name__ == "__main__":
    main()
