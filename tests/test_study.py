from decimal import Decimal
from pathlib import Path

import pytest

from reelgauge import cli
from reelgauge.functions.numbers import Rounding
from reelgauge.operators.tallies import as_tallies
from reelgauge.plans import reports, stages
from reelgauge.plans.conform import STAGED_SCHEMA
from reelgauge.plans.rules import BLOCK_COMPANY, INSTALMENT_RULES, REVIEW_COMPANY
from reelgauge.plans.study import MarketStudy
from reelgauge.plans.summary import average_by_title
from reelgauge.plans.unify import unify
from reelgauge.plans.warehouse import Warehouse
from reelgauge.sources.inputs import RawFiles
from tests.support import assert_same_rows

A, B = REVIEW_COMPANY, BLOCK_COMPANY
SUMMARY_SCHEMA = "company string, title string, year int, avg_rating decimal(3,2)"
FRANCHISE_REPORTS = [
    ("catalog_size", f"{A}|3"),
    ("catalog_size", f"{B}|3"),
    ("catalog_overlap", "0.667"),
    ("source_avg_rating", f"{A}|4.50"),
    ("source_avg_rating", f"{B}|4.17"),
    ("top_release_year", f"{A}|1995"),
    ("top_release_year", f"{B}|1995"),
    ("best_review_exclusives", "only here|4.00"),
    ("best_block_exclusives", "up|5.00"),
    ("best_block_exclusives", "|4.00"),
]


@pytest.fixture
def summary(frame):
    rows = [
        (A, "alpha", 2000, "4.50"),
        (A, "alpha", 2004, "3.00"),
        (A, "beta", 2004, "4.00"),
        (A, "gamma", None, "3.99"),
        (A, "delta", None, "2.00"),
        (A, None, None, "5.00"),
        (B, "alpha", 2000, "4.20"),
        (B, "alpha", 2001, "4.10"),
        (B, "omega", 2000, "4.30"),
        (B, "omega", 2001, "4.00"),
    ]
    return frame(SUMMARY_SCHEMA, [(*key, Decimal(average)) for *key, average in rows])


@pytest.fixture
def raw(spark, tmp_path):
    (tmp_path / "reviews.tsv").write_text(
        "product_title\tstar_rating\n"
        "Tide: Season 1\t5\nTide: Season 2\t4\nOnly Here\t4\nOnly Here\tfive\nHeat [VHS]\t5\n"
    )
    (tmp_path / "combined_1.txt").write_text("1:\n7,3,2020-01-01\n")
    (tmp_path / "combined_2.txt").write_text(
        "8,4,2020-01-01\n2:\n7,5,2020-01-01\n99:\n7,4,\n"
    )
    (tmp_path / "titles.csv").write_text(
        "1,2001,Tide: Season 1\n2,NULL,Up, Away\n3,1995,Heat\n"
    )
    return RawFiles(
        spark,
        (f"{tmp_path}/reviews.tsv",),
        f"{tmp_path}/combined*.txt",
        f"{tmp_path}/titles.csv",
    )


def test_reports_count_title_year_pairs_and_never_match_null_titles(summary):
    assert_same_rows(reports.count_titles_per_company(summary), [(A, 5), (B, 4)])
    assert_same_rows(reports.overlap_ratio(summary, A, B), [(Decimal("0.667"),)])
    assert_same_rows(reports.overlap_ratio(summary, "nobody", B), [(None,)])
    assert_same_rows(reports.get_most_common_year(summary), [(A, 2004), (B, 2000)])
    assert_same_rows(
        reports.find_exclusives(summary, A, B),
        [("beta", Decimal("4.00")), (None, Decimal("5.00"))],
    )
    assert_same_rows(
        reports.find_exclusives(summary, B, A),
        [("omega", Decimal("4.30")), ("omega", Decimal("4.00"))],
    )


@pytest.mark.parametrize(
    "rounding, mean", [(Rounding.HALF_UP, "3.75"), (Rounding.DOWN, "3.74")]
)
def test_overall_rating_weights_titles_equally(summary, rounding, mean):
    expected = [(A, Decimal(mean)), (B, Decimal("4.15"))]
    assert_same_rows(reports.compute_mean_of_averages(summary, rounding), expected)


def test_missing_years_are_imputed_with_earliest_year_across_companies(frame):
    staged_rows = [
        (1, 2004, "Alpha", A),
        (2, 1998, "ALPHA!", B),
        (3, None, "Alpha", A),
        (4, None, "Beta", A),
        (5, 2001, None, B),
        (6, None, None, A),
        (7, None, "(Empty)", A),
    ]
    fact_df = unify(as_tallies(frame(STAGED_SCHEMA, staged_rows)))
    year_by_rating = dict(fact_df.select("rating", "year").collect())
    assert year_by_rating == {
        1: 2004,
        2: 1998,
        3: 1998,
        4: None,
        5: 2001,
        6: 2001,
        7: None,
    }


def test_averages_handle_trillions_of_ratings_and_skip_overflowing_values(frame):
    rating_counts_df = frame(
        f"{STAGED_SCHEMA}, n_rows bigint",
        [
            (4, 1, "hit", A, 199 * 10**12),
            (3, 1, "hit", A, 10**12),
            (55, 1, "odd", A, 2),
        ],
    )
    assert_same_rows(
        average_by_title(rating_counts_df).select("title", "avg_rating"),
        [("hit", Decimal("4.00")), ("odd", None)],
    )


def test_warehouse_load_truncates_strings_resolves_columns_by_name_and_is_idempotent(
    spark, frame, tmp_path
):
    prefix = "x" * 59 + " "
    fact_rows = [
        ("c" * 41, f"{prefix}north", 2000, 5),
        ("c" * 41, f"{prefix}south", 2000, 2),
    ]
    schema = "company string, title string, year int, rating int"
    frame(schema, fact_rows).write.parquet(f"{tmp_path}/fact")
    for _ in range(2):
        warehouse = Warehouse.below(spark, str(tmp_path), name="market")
        assert_same_rows(
            warehouse.load_ratings(), [(n, 2000, prefix, "c" * 40) for n in (5, 2)]
        )
        assert_same_rows(
            warehouse.load_summary(), [(Decimal("3.50"), 2000, prefix, "c" * 40)]
        )
    table_types = {
        table.name: table.tableType for table in spark.catalog.listTables("market")
    }
    assert table_types == {
        "fact": "EXTERNAL",
        "ratings": "MANAGED",
        "avg_ratings": "MANAGED",
    }


def test_build_fact_keeps_instalments_distinct_and_writes_requested_file_count(
    raw, tmp_path
):
    fact_df = stages.build_fact(raw, f"{tmp_path}/fact", files=2)
    assert_same_rows(
        fact_df,
        [
            (A, "tide 1", 2001, 5),
            (A, "tide 2", None, 4),
            (A, "only here", None, 4),
            (A, "only here", None, None),
            (A, "heat", None, 5),
            (B, "tide 1", 2001, 3),
            (B, "tide 1", 2001, 4),
            (B, "up", None, 5),
            (B, None, None, 4),
        ],
    )
    assert len(fact_df.inputFiles()) == 2


def stop(*_):
    raise InterruptedError


def test_stage_failure_aborts_study_and_resume_skips_completed_stages(
    raw, tmp_path, monkeypatch
):
    study = MarketStudy(raw, f"{tmp_path}/study")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(MarketStudy, "stage_blocks", stop)
        study.run()
    assert sorted(path.name for path in Path(study.out).iterdir()) == [
        "progress",
        "staged_reviews",
    ]

    assert study.run(resume=True) == ["staged_reviews"]
    assert_same_rows(study.report_lines(), FRANCHISE_REPORTS)
    assert len(study.run(resume=True)) == 6


def test_resume_ignores_stale_output_from_earlier_run_or_different_rules(
    raw, tmp_path, monkeypatch
):
    output_dir = f"{tmp_path}/study"
    MarketStudy(raw, output_dir, INSTALMENT_RULES).run()
    study = MarketStudy(raw, output_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(MarketStudy, "unify", stop)
        study.run(resume=True)
    assert study.run(resume=True) == ["staged_reviews", "staged_blocks"]
    assert_same_rows(study.report_lines(), FRANCHISE_REPORTS)


def test_cli_exports_reports_and_runs_ad_hoc_sql(raw, tmp_path):
    input_args = ["--reviews", *raw.review_sets, "--blocks", raw.block_files]
    cli.main(
        [
            "study",
            *input_args,
            "--catalog",
            raw.catalog_files,
            "--out",
            f"{tmp_path}/study",
        ]
    )
    parts = (tmp_path / "study/reports").glob("*/part-*")
    lines = [
        (part.parent.name, line)
        for part in parts
        for line in part.read_text().splitlines()
    ]
    assert sorted(lines) == sorted(FRANCHISE_REPORTS)

    query = "SELECT title, count(*) FROM ratings WHERE rating < 5 GROUP BY 1 HAVING count(*) > 1"
    cli.main(
        ["sql", query, "--study", f"{tmp_path}/study", "--export", f"{tmp_path}/answer"]
    )
    assert (
        "".join(part.read_text() for part in tmp_path.glob("answer/part-*"))
        == "tide|3\n"
    )
