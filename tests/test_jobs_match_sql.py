"""Check that each job with an exact result matches its reference SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from reelgauge.cli import JOBS
from reelgauge.operators import joins
from reelgauge.storage.lineage import scratch_scope
from tests.support import assert_matches_sql


def expected_sql(name):
    package = JOBS[name].__module__.removesuffix(".jobs")
    return getattr(import_module(f"{package}.expected_sql"), name.upper(), None)


def check_job(spark, name, data_dir):
    with scratch_scope(spark):
        result_df = JOBS[name](spark, data_dir)
        if expected_sql(name):
            assert_matches_sql(result_df, expected_sql(name), data_dir)
        else:
            result_df.collect()


@pytest.fixture(scope="class", params=["sample_dir", "awkward_dir", "empty_dir"])
def checks(request, spark):
    """Run the selected job checks concurrently, since small jobs leave most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    )
    job_names = [
        params["name"]
        for params in selected_params
        if params["checks"] == request.param
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(check_job, spark, name, data_dir) for name in job_names
        }
        pool.shutdown(cancel_futures=True)


class TestEveryJob:
    @pytest.mark.parametrize("name", JOBS)
    def test_runs_and_matches_its_sql(self, checks, name):
        checks[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "best_review_exclusives",
        "read_review_files",
        "rater_profiles",
        "film_pagerank",
        "dense_rating_core",
        "link_product_variants",
        "credit_merged_ratings",
    ],
)
def test_same_result_with_skewed_keys_and_broadcast_disabled(
    spark, awkward_dir, configure, monkeypatch, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 5)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    check_job(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "rating_bursts",
        "ratings_with_title_as_of",
        "merge_rating_feed",
        "load_avg_ratings",
    ],
)
def test_same_result_in_another_time_zone_and_without_ansi_mode(
    spark, awkward_dir, configure, name
):
    configure(
        {
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.ansi.enabled": "false",
        }
    )
    check_job(spark, name, awkward_dir)
