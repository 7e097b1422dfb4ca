import pytest

from reelgauge import cli
from reelgauge.plans.study import IncompleteStageError
from tests.support import assert_same_rows


def test_lists_every_job_with_description(capsys):
    cli.main(["jobs"])
    listed_jobs = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_jobs] == list(cli.JOBS)


@pytest.mark.parametrize(
    "arguments, message",
    [
        ("run clean_reviews --data d", "needs --out"),
        ("run validate_reviews --data d --out o", "takes no --out"),
        ("stage staged_blocks --blocks b --out o", "needs --blocks and --catalog"),
        (
            "stream retired_film_ratings --watch a --out o",
            "rating_feed, catalog_changes",
        ),
        ("stream current_film_averages --watch a --out o", "needs --data"),
    ],
)
def test_invalid_arguments_fail_fast_with_usage_error(capsys, arguments, message):
    with pytest.raises(SystemExit):
        cli.main(arguments.split())
    assert message in capsys.readouterr().err


def test_job_runs_on_newly_landed_files(spark, tmp_path):
    (tmp_path / "titles.csv").write_text(
        "1,1987,Tide\n2,2004,TIDE (Remake)\n3,2004,Other\n"
    )
    data_args = ["--data", f"{tmp_path}/landed"]
    cli.main(["land", "catalog_lines", f"{tmp_path}/titles.csv", *data_args])
    cli.main(
        ["run", "audit_title_collisions", *data_args, "--result", f"{tmp_path}/result"]
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/result"), [("tide", 2, 1, 2, 1)])


def test_stream_processes_available_files_and_stops(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/1.txt").write_text("4:\n7,5,2020-01-01\n")
    cli.main(
        [
            "stream",
            "block_files",
            "--watch",
            f"{tmp_path}/in",
            "--out",
            f"{tmp_path}/out",
        ]
    )
    ratings_df = spark.read.parquet(f"{tmp_path}/out/ratings")
    assert_same_rows(ratings_df.select("movie_id", "rating"), [(4, 5)])


def test_stages_run_individually_and_report_requires_only_stored_summary(
    spark, tmp_path
):
    raw_files = {
        "reviews": "product_title\tstar_rating\nTide\t5\n",
        "blocks": "1:\n7,5,2020-01-01\n",
        "catalog": "1,1999,Salt\n",
    }
    out_args = ["--out", f"{tmp_path}/study"]
    report_args = [
        "report",
        "best_block_exclusives",
        "--study",
        out_args[1],
        f"--export={tmp_path}/export",
    ]
    for name, text in raw_files.items():
        (tmp_path / name).write_text(text)
    source_args = [f"--{name}={tmp_path}/{name}" for name in raw_files]

    cli.main(["stage", "staged_blocks", *source_args[1:], *out_args])
    for downstream_args in (["stage", "fact", *out_args], report_args):
        with pytest.raises(IncompleteStageError):
            cli.main(downstream_args)
    assert not (tmp_path / "study/fact").exists() and not (tmp_path / "export").exists()

    cli.main(["stage", "staged_reviews", source_args[0], *out_args])
    for name in raw_files:
        (tmp_path / name).unlink()
    cli.main(["stage", "fact", "tables", "avg_ratings", *out_args])
    cli.main(report_args)
    assert_same_rows(
        spark.read.text(f"{tmp_path}/export/best_block_exclusives"), [("salt|5.00",)]
    )

    cli.main(["stage", "fact", *out_args])
    with pytest.raises(IncompleteStageError):
        cli.main(report_args)
