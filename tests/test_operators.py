"""Test the general-purpose operators against brute-force Python reference implementations."""

from collections import defaultdict
from itertools import pairwise
from random import Random
from string import ascii_lowercase

import pytest
from pyspark.sql.functions import col, spark_partition_id

from reelgauge.operators import graphs
from reelgauge.operators.buckets import split_skewed_buckets
from reelgauge.operators.edit_distance import edit_distance_join
from reelgauge.operators.joins import Salting
from reelgauge.operators.neighbours import find_nearest_neighbours
from reelgauge.operators.ordering import with_preceding_aggregates, assign_row_numbers
from reelgauge.operators.tallies import expand_tallies, tally
from reelgauge.operators.trigram_join import _scored, trigram_join
from tests.support import assert_same_rows


def test_preceding_aggregates_match_sequential_scan(frame):
    rng = Random(0)
    sort_keys = sorted({tuple(rng.randrange(5) for _ in range(4)) for _ in range(300)})
    rows = [
        (*key, rng.choice([None] * 9 + [rng.randrange(-5, 9)])) for key in sort_keys
    ]
    expected, values_by_group = [], defaultdict(list)
    for row in rows:
        preceding = values_by_group[row[0]]
        expected.append((*row, preceding[-1] if preceding else None, sum(preceding)))
        preceding += [] if row[-1] is None else [row[-1]]
    df = frame("g int, a int, b int, c int, v int", rng.sample(rows, len(rows)))
    for levels in (["a", "b", "c"], [("a", "b"), "c"], ["a", ("b", "c")]):
        actual = with_preceding_aggregates(
            df, levels, ["g"], last={"last": "v"}, total={"total": "v"}
        )
        assert_same_rows(actual, expected)


def test_row_numbers_are_contiguous_and_follow_sort_order(spark):
    df = spark.range(500).withColumn("tier", col("id") % 3)
    numbered = sorted(
        assign_row_numbers(df, "id", "n", ["tier"]).select("n", "tier").collect()
    )
    assert [n for n, _ in numbered] == list(range(500))
    assert all(
        previous.tier <= current.tier for previous, current in pairwise(numbered)
    )


def test_expand_tallies_preserves_counts_and_balances_hot_key(frame):
    counts_df = frame(
        "key string, n_rows bigint", [("hot", 4001), ("exact", 100), (None, 1)]
    )
    expanded_df = expand_tallies(counts_df, partitions=4, rows_per_piece=100)
    assert_same_rows(tally(expanded_df), counts_df)
    assert (
        max(row.n_rows for row in tally(expanded_df, spark_partition_id()).collect())
        <= 1200
    )


def test_salting_splits_only_hot_keys_and_preserves_join_results(frame):
    keys = [0] * 600 + [None, *range(300, 450), *range(300, 450)]
    df = frame("id int, key int", enumerate(keys))
    lookup_df = frame("key int, value int", [(key, -key) for key in range(400)])
    salting = Salting.measure(df, "key", spread_by="id", rows_per_shard=100)
    assert_same_rows(salting.hot_keys, [(0, 6)])
    assert (
        max(
            row.n_rows for row in tally(salting.salt(df), *salting.shard_keys).collect()
        )
        < 150
    )
    for how in ("inner", "left"):
        assert_same_rows(
            salting.join(df, lookup_df, how), df.join(lookup_df, "key", how)
        )


def edit_distance(left, right):
    prev_row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        row = [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
        prev_row = row
    return prev_row[-1]


def generate_shared_affix_texts(seed):
    """Generate strings from a small alphabet, most of which share a long prefix or suffix."""
    rng = Random(seed)
    stems = ["".join(rng.choices("abc ", k=rng.randrange(8))) for _ in range(130)]
    templates = ["{}", "the chronicle of {}", "{} of the lantern", "{0} and é {0}"]
    return sorted({rng.choice(templates).format(stem) for stem in stems})


@pytest.mark.parametrize(
    "max_distance, comparisons_per_member", [(1, 128), (2, 128), (2, 2)]
)
def test_edit_distance_join_finds_every_pair(
    frame, max_distance, comparisons_per_member
):
    probes, targets = (
        [(t, t.count("c") // 4) for t in generate_shared_affix_texts(seed)]
        for seed in (1, 2)
    )
    pairs = (
        (x, a, b, edit_distance(a, b)) for a, x in probes for b, y in targets if x == y
    )
    input_dfs = (frame("text string, block int", rows) for rows in (probes, targets))
    assert_same_rows(
        edit_distance_join(*input_dfs, max_distance, comparisons_per_member),
        [pair for pair in pairs if pair[-1] <= max_distance],
    )


def test_trigram_join_has_no_false_positives_and_is_unaffected_by_bucket_splitting(
    frame,
):
    probes = generate_shared_affix_texts(3)
    targets = generate_shared_affix_texts(4)
    trigrams = {t: {t[i : i + 3] for i in range(len(t) - 2)} for t in probes + targets}
    scored_pairs = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a in probes
        for b in targets
        if a != b and trigrams[a]
    )
    true_pairs = {pair for pair in scored_pairs if pair[-1] >= 0.7}
    input_dfs = [frame("text string", zip(texts)) for texts in (probes, targets)]
    matches = trigram_join(*input_dfs, 0.7).collect()
    assert len(true_pairs) > 100
    assert set(matches) <= true_pairs
    assert len(set(matches)) == len(matches) >= 0.9 * len(true_pairs)
    assert_same_rows(trigram_join(*input_dfs, 0.7, comparisons_per_member=1), matches)


def test_trigram_join_prunes_prefix_only_matches_before_scoring(frame, monkeypatch):
    candidate_counts = []

    def spy_on_scoring(pairs, texts):
        candidate_counts.append(pairs.count())
        return _scored(pairs, texts)

    monkeypatch.setattr("reelgauge.operators.trigram_join._scored", spy_on_scoring)
    rng = Random(9)
    names = ["".join(rng.choices(ascii_lowercase, k=12)) for _ in range(200)]
    titles = [f"who took the lantern from {name}" for name in names]
    probes = titles[:100]
    targets = [*titles[100:], f"{titles[0]}s"]
    matches_df = trigram_join(
        *(frame("text string", zip(side)) for side in (probes, targets)), 0.7
    )
    assert_same_rows(matches_df.drop("similarity"), [(probes[0], targets[-1])])
    assert sum(candidate_counts) < 20


def test_trigram_join_excludes_self_matches_from_candidates(frame, monkeypatch):
    candidate_counts = []

    def spy_on_scoring(pairs, texts):
        candidate_counts.append(pairs.count())
        return _scored(pairs, texts)

    monkeypatch.setattr("reelgauge.operators.trigram_join._scored", spy_on_scoring)
    titles = ["stolen bargain", "hollow crossing", "brass apprentice"]
    input_dfs = (
        frame("text string", zip(side))
        for side in (titles, [*titles, "brass apprentices"])
    )
    matches_df = trigram_join(*input_dfs, 0.7)
    assert_same_rows(matches_df, [("brass apprentice", "brass apprentices", 14 / 15)])
    assert candidate_counts == [1]


def test_split_skewed_buckets_does_not_shuffle_rows(frame, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sizes = {
        "crowded": (5, 5),
        "at the limit": (4, 4),
        "lopsided": (1, 30),
        "small": (1, 1),
    }
    rows = [(bucket, i < n) for bucket, (n, m) in sizes.items() for i in range(n + m)]
    regular_df, skewed_df = split_skewed_buckets(
        frame("bucket string, is_probe boolean", rows), 2
    )
    regular_df.union(skewed_df).explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert_same_rows(regular_df, [row for row in rows if row[0] != "crowded"])
    assert_same_rows(skewed_df, [row for row in rows if row[0] == "crowded"])


@pytest.mark.parametrize(
    "items_per_tile, n_busy, load",
    [(256, 5, 45), (8, 5, 45), (8, 4, 50), (8, 100, 15), (1, 2, 30)],
)
def test_nearest_neighbours_are_exact_with_high_degree_members(
    frame, items_per_tile, n_busy, load
):
    rng, members_by_item = Random(5), defaultdict(set)
    for member in range(n_busy + 55):
        for item in rng.sample(
            range(50), load if member < n_busy else rng.randrange(1, 8)
        ):
            members_by_item[item].add(member)
    expected = []
    for item, ids in members_by_item.items():
        neighbours = sorted(
            (
                -len(ids & other_ids) / len(ids | other_ids),
                other_item,
                len(ids & other_ids),
            )
            for other_item, other_ids in members_by_item.items()
            if other_item != item and len(ids & other_ids) >= 3
        )
        expected += [
            (item, rank, o, n, -s) for rank, (s, o, n) in enumerate(neighbours[:4], 1)
        ]
    edges_df = frame(
        "item int, member int",
        [(i, m) for i, ids in members_by_item.items() for m in ids],
    )
    assert_same_rows(find_nearest_neighbours(edges_df, 4, 3, items_per_tile), expected)


def test_resolve_chains_finds_terminal_nodes_and_detects_cycles(frame):
    chain = [(n, n + 1) for n in range(300)]
    cycles = [(-1, -2), (-2, -3), (-3, -1), (-4, -1), (-5, -5)]
    paths_df = graphs.resolve_chains(frame("node int, target int", chain + cycles))
    assert_same_rows(
        paths_df.filter("ended"), [(n, 300, 300 - n, True) for n in range(300)]
    )
    assert_same_rows(
        paths_df.filter("NOT ended").select("node"), [(node,) for node, _ in cycles]
    )


def test_connected_components_handles_long_paths_and_star_graphs(frame):
    rng = Random(6)
    path = rng.sample(range(200), 200)
    star = [(399, n) for n in range(200, 399)]
    edges_df = frame(
        "node int, target int", [*pairwise(path), *star, *star, (400, 400)]
    )
    components_df = graphs.connected_components(
        frame("node int", zip(range(402))), edges_df
    )
    assert_same_rows(
        tally(components_df, "component"), [(0, 200), (200, 200), (400, 1), (401, 1)]
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_bipartite_core_iteratively_prunes_low_degree_nodes(
    frame, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        "reelgauge.operators.joins.MAX_BROADCAST_BYTES", broadcast_bytes
    )
    core = [(a, b) for a in (0, 1) for b in (0, 1)]
    tail = [(n + offset, n) for n in range(1, 7) for offset in (0, 1)][1:]
    assert_same_rows(
        graphs.bipartite_core(frame("a int, b int", core + tail), "a", "b", 2), core
    )
