from collections import defaultdict
from datetime import date

import pytest

from reelgauge.matching import jobs, works
from reelgauge.matching.matcher import TitleMatcher
from reelgauge.matching.near_titles import find_suspect_exclusives
from reelgauge.plans.rules import BLOCK_COMPANY, REVIEW_COMPANY
from reelgauge.sources.catalog import CATALOG_SCHEMA
from reelgauge.sources.inputs import Landing
from reelgauge.sources.providers import DELIVERY_SCHEMA
from tests.support import assert_same_rows, fetch_sql_rows, write_landing


def test_matcher_outperforms_key_equality_on_held_out_pairs(spark, sample_dir):
    rows = jobs.learn_title_matcher(spark, sample_dir).collect()
    holdout_sql = f"""SELECT pair_id, same_work FROM title_pairs
                 WHERE (same_work IN (0, 1) AND judged_on < '{jobs.MATCHER_CUTOFF}') IS NOT TRUE"""
    assert sorted(row[:2] for row in rows) == sorted(
        fetch_sql_rows(holdout_sql, sample_dir)
    )
    assert all(
        0 <= r.probability <= 1 and r.is_match == (r.probability >= 0.5) for r in rows
    )
    labelled = [row for row in rows if row.same_work is not None]
    net_gain = sum(
        (r.is_match == r.same_work) - (r.keys_equal == r.same_work) for r in labelled
    )
    assert net_gain >= 0.05 * len(labelled)


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    def score_pairs(holdout_label):
        train_date = date(2024, 1, 1)
        pairs = [(1, "Tide", "TIDE", 1, train_date), (2, "Tide", "Salt", 0, train_date)]
        pairs.append((3, "Ferry", "Ferri", holdout_label, jobs.MATCHER_CUTOFF))
        data_dir = write_landing(tmp_path / str(holdout_label), {"title_pairs": pairs})
        return jobs.learn_title_matcher(spark, data_dir).drop("same_work")

    assert_same_rows(score_pairs(0), score_pairs(1))


def test_clusters_spelling_variants_and_separates_remakes_and_instalments(
    spark, frame, sample_dir
):
    pairs_df = (
        Landing(spark, sample_dir).table("title_pairs").dropna(subset="same_work")
    )
    catalog = [
        (1, 1960, "The Lantern Keeper"),
        (2, 2010, "The Lantern Keeper"),
        (3, 2001, "Salt & Harbour Tide: Season 1"),
        (4, 2002, "Salt & Harbour Tide: Season 2"),
        (5, 2002, None),
    ]
    reviews = [
        ("old", "LANTERN KEEPER (1960) [VHS]"),
        ("new", "The Lantern Keper (2010)"),
        ("new", None),
        ("old", "Lantern Keeper"),
        ("second", "Salt and Harbour Tide: The Complete Second Season"),
        ("other", "灯台守"),
        ("blank", None),
    ]
    listings_df = works.combine_listings(
        frame("product_id string, product_title string", reviews),
        frame(CATALOG_SCHEMA, catalog),
        frame(
            DELIVERY_SCHEMA,
            [(date(2024, 1, 1), 5, 2000, "Salt & Harbour Tide Part I", "alba")],
        ),
    )
    clusters = defaultdict(set)
    for row in works.assign_works(listings_df, TitleMatcher.fit(pairs_df)).collect():
        clusters[row.work_id, row.work_title, row.work_year].add(
            row.listing_id or row.company
        )
    assert sorted((sorted(ids), *work[1:]) for work, ids in clusters.items()) == [
        (["1", "old"], "The Lantern Keeper", 1960),
        (["2", "new"], "The Lantern Keeper", 2010),
        (["3", "alba"], "Salt & Harbour Tide: Season 1", 2001),
        (["4", "second"], "Salt & Harbour Tide: Season 2", 2002),
        (["5"], None, 2002),
        (["blank"], None, None),
        (["other"], "灯台守", None),
    ]


def test_separates_works_by_numeral_and_matches_short_or_reordered_titles(
    spark, frame, sample_dir
):
    pairs_df = (
        Landing(spark, sample_dir).table("title_pairs").dropna(subset="same_work")
    )
    expected = [
        ["Harbour Tide Season 2 Volume 1"],
        ["Harbour Tide Season 2 Volume 2"],
        ["It"],
        ["Lantern Keeper Part 2", "The Lantern Keeper II"],
        ["Meadow", "Meadw"],
        ["Silent Winter Orchard", "Winter Orchard, Silent"],
        ["Station 1 Part 3"],
        ["Station 13"],
        ["The Lantern Keeper III"],
        ["Up"],
    ]
    listings_df = works.combine_listings(
        frame(
            "product_id string, product_title string",
            [(t, t) for w in expected for t in w],
        ),
        frame(CATALOG_SCHEMA, []),
        frame(DELIVERY_SCHEMA, []),
    )
    clusters = defaultdict(list)
    for row in works.assign_works(listings_df, TitleMatcher.fit(pairs_df)).collect():
        clusters[row.work_id].append(row.title)
    assert sorted(map(sorted, clusters.values())) == expected


def test_short_exclusive_titles_are_flagged_with_low_similarity(frame):
    rows = [(REVIEW_COMPANY, title, 5.0) for title in ("tide", "up", "harbour", None)]
    rows += [(BLOCK_COMPANY, title, 1.0) for title in ("tyde", "it")]
    summary_df = frame("company string, title string, avg_rating double", rows)
    flagged_df = find_suspect_exclusives(summary_df).drop("company")
    assert_same_rows(flagged_df, [("tide", "tyde", 1, 0.75), ("up", "it", 2, 0.0)])


@pytest.mark.parametrize("tables", ["tiny_dir", "awkward_dir"])
def test_every_input_row_is_assigned_to_exactly_one_work(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = jobs.resolve_works(spark, data_dir).collect()
    input_count_sql = r"""SELECT (SELECT count(*) FROM reviews) + (SELECT count(*) FROM staged_ratings)
                   + count(*) FROM catalog_lines WHERE regexp_matches(line_text, '\S')"""
    assert [(sum(row.n_rows for row in rows),)] == fetch_sql_rows(
        input_count_sql, data_dir
    )
    assert len({row[:4] for row in rows}) == len(rows)
    distinct_works = {(row.work_id, row.work_title, row.work_year) for row in rows}
    assert len(distinct_works) == len(
        {work_id for work_id, *_ in distinct_works if work_id}
    )
