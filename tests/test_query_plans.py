"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from reelgauge.analytics.products import compare_formats, select_most_helpful_reviews
from reelgauge.analytics.providers import compute_title_stats
from reelgauge.plans.conform import conform_reviews
from reelgauge.plans.summary import build_study_summary
from reelgauge.sources.blocks import flatten_blocks
from reelgauge.sources.inputs import Landing


@pytest.fixture
def plan(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def no_broadcasts(configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100"})
    monkeypatch.setattr("reelgauge.operators.joins.MAX_BROADCAST_BYTES", 100)


@pytest.fixture
def tables(spark, tiny_dir):
    return Landing(spark, tiny_dir)


def test_conform_reviews_prunes_columns_and_avoids_shuffle(plan, tables):
    plan_text = plan(conform_reviews(tables.reviews()))
    assert "ReadSchema: struct<product_title:string,star_rating:string>" in plan_text
    assert "Exchange" not in plan_text


def test_flatten_blocks_shuffles_only_when_spans_exceed_broadcast_limit(
    plan, tables, request
):
    assert not re.search(
        r"\bExchange|Window|Sort", plan(flatten_blocks(tables.block_lines()))
    )
    request.getfixturevalue("no_broadcasts")
    assert not re.search("Broadcast|Window", plan(flatten_blocks(tables.block_lines())))


def test_summary_avoids_python_udfs_and_cartesian_joins(plan, tables):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", plan(build_study_summary(tables))
    )


def test_title_keys_are_computed_after_aggregation(plan, tables):
    post_shuffle, pre_shuffle = plan(compute_title_stats(tables.deliveries())).rsplit(
        "Exchange", 1
    )
    assert "season" in post_shuffle
    assert "season" not in pre_shuffle


def test_compare_formats_does_not_read_review_body(plan, tables):
    assert "review_body" not in plan(compare_formats(tables.reviews()))


def test_window_group_limit_is_applied_before_shuffle(plan, tables):
    assert re.search(
        "WindowGroupLimit .* Partial",
        plan(select_most_helpful_reviews(tables.reviews())),
    )
