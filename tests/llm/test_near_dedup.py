import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from reelgauge.llm import linking
from reelgauge.llm.minhash import MinHash
from reelgauge.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    DOC_SCHEMA,
    find_connected_components,
    apply_random_edits,
    generate_text,
    shingles,
)
from tests.support import assert_same_rows


def find_near_duplicates_brute_force(rows, width):
    shingle_sets = {}
    for doc_id, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingle_sets[doc_id] = (
            shingles(words, min(width, len(words))) if words else set()
        )
    components = find_connected_components(
        shingle_sets,
        lambda a, b: shingle_sets[a]
        and 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b]),
    )
    return [
        (n, len(shingle_sets[n]), min(components[n]), n == min(components[n]))
        for n in shingle_sets
    ]


def generate_near_duplicate_docs():
    rng = Random(1)
    texts = [
        None,
        "",
        " \t",
        "one",
        "ONE",
        "Über all",
        "über all",
        "a\xa0b",
        "a\x0bb",
        "a b",
    ]
    texts += ["a b c d e f", "a b c d e", "p q r s t u v w x", "p q r s t u v w"]
    for cluster_size in (2, 5, 60):
        base_text = generate_text(rng, 100)
        texts += [
            apply_random_edits(rng, base_text, rng.randrange(8))
            for _ in range(cluster_size)
        ]
    for _ in range(20):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("width, is_huge", [(2, False), (2, True), (5, False)])
def test_components_match_brute_force(frame, request, width, is_huge):
    if is_huge:
        request.getfixturevalue("at_scale")
    rows = generate_near_duplicate_docs()
    result_df = find_near_duplicates(
        frame(DOC_SCHEMA, rows), MinHash(shingle_words=width)
    )
    assert_same_rows(
        result_df.drop("doc_key"), find_near_duplicates_brute_force(rows, width)
    )


def test_handles_edge_case_rows_and_column_name_collisions(frame):
    rng = Random(2)
    long_text = generate_text(rng, 150_000)
    suffix = generate_text(rng, 60_000)
    retained = [
        (1, long_text),
        (3, f"{long_text} {suffix}"),
        (4, "twice"),
        (4, "twice"),
        (None, "alone"),
    ]
    retained += [(5, None), (6, None), (7, "its own text")]
    duplicates = [
        (2, apply_random_edits(rng, long_text, 50)),
        (None, "twice"),
        (7, "TWICE"),
    ]
    docs_df = frame(
        f"{DOC_SCHEMA}, doc_key int, row int",
        [(*row, 1, 2) for row in retained + duplicates],
    )
    assert_same_rows(drop_near_duplicates(docs_df), [(*row, 1, 2) for row in retained])
    assert find_near_duplicates(frame(DOC_SCHEMA, [])).isEmpty()


def test_minhash_estimates_jaccard_similarity_with_expected_variance():
    rng, minhash = Random(3), MinHash(shingle_words=1)
    word_lists = [[f"w{n}" for n in rng.sample(range(10**9), 100)] for _ in range(2000)]
    batches = [
        pa.array([" ".join(w[span]) for w in word_lists])
        for span in (slice(90), slice(10, 100))
    ]
    left, right = (
        np.array(minhash.sketch(batch).field("signature").to_pylist())
        for batch in batches
    )
    match_counts = (left == right).sum(axis=1)
    assert match_counts.mean() == pytest.approx(0.8 * 128, abs=0.4)
    assert match_counts.std() == pytest.approx((0.16 * 128) ** 0.5, rel=0.06)
    assert match_counts.min() >= minhash.min_matches


def test_large_duplicate_cluster_needs_few_comparisons_per_doc(spark):
    comparison_counts = []

    def link_all_pairs(probes_df, targets_df):
        pairs_df = (
            probes_df.alias("a")
            .join(targets_df.alias("b"), "tile")
            .filter("a.rank < b.rank")
        )
        comparison_counts.append(pairs_df.count())
        return pairs_df.selectExpr("a.node", "b.node AS target")

    postings_df = spark.range(3000).selectExpr(
        "explode(sequence(1, 20)) AS key", "id AS node"
    )
    edges_df = linking.link_lists(
        linking.find_shared_postings(postings_df), link_all_pairs
    )
    assert_same_rows(
        linking.assign_components(edges_df).groupBy("component").count(), [(0, 3000)]
    )
    assert sum(comparison_counts) < 12 * 3000
