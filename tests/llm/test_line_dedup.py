from fractions import Fraction
from itertools import product
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, md5

from reelgauge.llm import line_dedup, linking, postings
from reelgauge.llm.line_dedup import (
    LineSimilarityRule,
    drop_duplicate_lines,
    within_edit_distance,
)
from tests.llm.support import (
    DOC_SCHEMA,
    find_connected_components,
    apply_random_edits,
    tokenize_words,
    generate_text,
)
from tests.support import assert_same_rows


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_word in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_word != right_word),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return row[-1]


def deduplicate_lines_brute_force(rows, rule):
    lines = {
        tuple(tokenize_words(line)) for _, text in rows for line in text.split("\n")
    }
    max_edit_ratio = 1 - Fraction(str(rule.similarity))

    def are_similar(left, right):
        return edit_distance(left, right) <= max_edit_ratio * max(len(left), len(right))

    components = find_connected_components(lines, are_similar)
    seen = set()
    for doc_id, text in sorted(rows):
        kept_lines = []
        for line in text.split("\n"):
            words = tuple(tokenize_words(line))
            if not words or words not in seen:
                kept_lines.append(line)
            seen |= components[words]
        n_lines = text.count("\n") + 1
        yield doc_id, "\n".join(kept_lines), n_lines, n_lines - len(kept_lines)


@pytest.mark.parametrize("is_huge", [False, True])
def test_line_dedup_matches_brute_force(frame, request, is_huge):
    if is_huge:
        request.getfixturevalue("at_scale")
    random, lines = Random(4), ["", "---", "Über, all!", "über all"] * 4
    for n_words, n_copies in (6, 5), (20, 20), (60, 70):
        base = generate_text(random, n_words)
        lines += [
            apply_random_edits(random, base, random.randrange(4))
            for _ in range(n_copies)
        ]
        lines += [" ".join(random.sample(base.split(), n_words)) for _ in range(3)]
    for _ in range(15):
        lines.append(apply_random_edits(random, lines[-1], 1))
    random.shuffle(lines)
    rows = [(n, "\n".join(lines[n::30])) for n in range(30)]
    expected = list(deduplicate_lines_brute_force(rows, LineSimilarityRule()))
    assert (
        sum(n_removed for *_, n_removed in expected) > len(lines) - len(set(lines)) + 50
    )
    assert_same_rows(drop_duplicate_lines(frame(DOC_SCHEMA, rows)), expected)


@pytest.mark.parametrize("similarity", [0.8, 0.6, 0.5])
def test_drops_lines_at_edit_threshold_and_keeps_lines_above_it(frame, similarity):
    random = Random(7)
    max_edit_ratio = 1 - Fraction(str(similarity))
    pairs = []
    for n_words in [*range(5, 41), 100, 2001]:
        max_edits = int(n_words * max_edit_ratio)
        for n_edits, n_new, order in product(
            (max_edits, max_edits + 1), (1, 0), (1, -1)
        ):
            words = generate_text(random, n_words).split()
            # Evenly spaced edits leave the fewest shingles intact.
            positions = {(2 * n + 1) * n_words // (2 * n_edits) for n in range(n_edits)}
            edited = [
                generate_text(random, n_new) if i in positions else word
                for i, word in enumerate(words)
            ]
            pairs.append(
                (
                    [" ".join(words), " ".join(edited)][::order],
                    int(n_edits == max_edits),
                )
            )
    rows = [(n, "\n".join(lines)) for n, (lines, _) in enumerate(pairs)]
    assert_same_rows(
        drop_duplicate_lines(frame(DOC_SCHEMA, rows), LineSimilarityRule(similarity)),
        [
            (n, "\n".join(lines[: 2 - n_removed]), 2, n_removed)
            for n, (lines, n_removed) in enumerate(pairs)
        ],
    )


def test_lines_sharing_only_a_common_passage_are_not_compared(frame, monkeypatch):
    candidate_counts = []

    def spy_link_lists(candidates, compare):
        candidate_counts.append(candidates.select("node").distinct().count())
        return linking.link_lists(candidates, compare)

    monkeypatch.setattr(line_dedup, "link_lists", spy_link_lists)
    random = Random(8)
    passage = generate_text(random, 35)
    lines = [
        f"{generate_text(random, 8)} {passage} {generate_text(random, 7)}"
        for _ in range(200)
    ]
    # Edit every other word outside the passage so this near-duplicate shares no other shingles.
    positions = (1, 3, 5, 7, 43, 45, 47, 49, 0)
    edited = [
        f"new{i}" if i in positions else word for i, word in enumerate(lines[0].split())
    ]
    result = drop_duplicate_lines(
        frame(DOC_SCHEMA, enumerate([*lines, " ".join(edited)]))
    )
    assert_same_rows(result.filter("n_removed > 0"), [(200, "", 1, 1)])
    assert sum(candidate_counts) < 20


def test_long_near_duplicate_does_not_emit_a_posting_per_word(frame, monkeypatch):
    posting_counts = []
    original_fn = line_dedup._frequent_meetings

    def spy_frequent_meetings(postings, rule):
        posting_counts.append(postings.count())
        return original_fn(postings, rule)

    monkeypatch.setattr(line_dedup, "_frequent_meetings", spy_frequent_meetings)
    random = Random(9)
    line = generate_text(random, 500)
    result = drop_duplicate_lines(
        frame(DOC_SCHEMA, enumerate([line, apply_random_edits(random, line, 5)]))
    )
    assert_same_rows(result, [(0, line, 1, 0), (1, "", 1, 1)])
    assert posting_counts == [2]


def test_materializes_one_posting_list_row_per_repeated_shingle(frame, monkeypatch):
    materialized_dfs = []
    original_fn = postings.materialize

    def spy_materialize(df):
        materialized_dfs.append(original_fn(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(postings, "materialize", spy_materialize)
    sizes = [1, 2, 3, 4, 5, 8, 9, 17, 65, 513, 8193, 8200]
    rows = [(size << 32, node, None) for size in sizes for node in range(size)]
    result = postings.find_repeated_postings(
        frame("key bigint, node bigint, hot_rank int", rows),
        n_nodes=max(sizes),
        n_tasks=1,
    )
    posting_stats = (
        result.groupBy("key", "count").agg(count("node"), F.sum("node")).drop("key")
    )
    assert_same_rows(
        posting_stats, [(size, size, sum(range(size))) for size in sizes[1:]]
    )
    assert [df.count() for df in materialized_dfs] == [len(sizes) - 1]


def test_merges_shingles_with_identical_posting_lists(frame):
    rows = [(key << 32, node, None) for key in range(100) for node in (1, 2)]
    rows += [(100 << 32, 3, None)] * 2 + [(101 << 32, 3, 1)]
    result = postings.find_repeated_postings(
        frame("key bigint, node bigint, hot_rank int", rows), n_nodes=4, n_tasks=2
    )
    assert result.count() == 3
    assert_same_rows(result.select("node", "n_keys"), [(1, 100), (2, 100), (3, 1)])


def test_ranks_hot_shingles_by_sampled_line_count(frame):
    nodes_by_key = {-5: [0, 1, 2], 6: [0, 1, 2, 3, 7], 7: [0, 0, 0, 1, 6, 7], 8: [2]}
    rows = [(key << 32 | 5, node) for key in nodes_by_key for node in nodes_by_key[key]]
    postings_df = frame("key bigint, node bigint", rows)
    expected_ranks = {6: 1, -5: 2}
    result = postings.with_hot_ranks(
        postings_df, postings_df.filter("node < 4"), n_nodes=8, n_tasks=1
    )
    assert_same_rows(
        result, [(key, node, expected_ranks.get(key >> 32)) for key, node in rows]
    )


def test_near_duplicate_cluster_needs_about_one_comparison_per_line(frame, monkeypatch):
    comparison_counts = []
    original_fn = line_dedup._similar

    def spy_similar(rule, lines, pairs):
        comparison_counts.append(pairs.count())
        return original_fn(rule, lines, pairs)

    monkeypatch.setattr(line_dedup, "_similar", spy_similar)
    # In a large corpus, shingles from a cluster this small would not be hot keys in the sample.
    monkeypatch.setattr(postings, "_MIN_HOT_NODES", 100)
    random = Random(12)
    line = generate_text(random, 100)
    rows = [(n, apply_random_edits(random, line, 2)) for n in range(25)]
    result = drop_duplicate_lines(frame(DOC_SCHEMA, rows))
    assert_same_rows(result.filter("n_removed = 0"), [(*rows[0], 1, 0)])
    assert sum(comparison_counts) < 2 * len(rows)


def test_stores_word_hashes_as_flat_list_without_dictionary_encoding(
    frame, monkeypatch
):
    files = []
    original_fn = line_dedup.materialize_measured

    def spy_materialize_measured(df, **metric_exprs):
        materialized_df, metrics = original_fn(df, **metric_exprs)
        files.extend(materialized_df.inputFiles())
        return materialized_df, metrics

    monkeypatch.setattr(line_dedup, "materialize_measured", spy_materialize_measured)
    line = " ".join(Random(10).choices(generate_text(Random(11), 100).split(), k=1000))
    assert_same_rows(
        drop_duplicate_lines(frame(DOC_SCHEMA, [(1, line)])), [(1, line, 1, 0)]
    )
    (footer,) = (footer for footer in map(pq.read_metadata, files) if footer.num_rows)
    words_column = footer.row_group(0).column(0)
    assert (words_column.path_in_schema, words_column.has_dictionary_page) == (
        "words.array",
        False,
    )


def test_word_hash_collisions_do_not_merge_short_lines(spark, frame):
    words = spark.range(300_000).select(md5(col("id").cast("string")).alias("word"))
    words_by_hash = words.groupBy(F.hash("word")).agg(
        F.min("word").alias("a"), F.max("word").alias("b")
    )
    _, word_a, word_b = words_by_hash.filter("a != b").first()
    text = f"{word_a}\n{word_b}\nsee also {word_a}\nsee also {word_b}"
    result = drop_duplicate_lines(
        frame(DOC_SCHEMA, [(1, text), (2, f"{word_b.upper()}!")])
    )
    assert_same_rows(result, [(1, text, 4, 0), (2, "", 1, 1)])


def test_preserves_session_config(spark, frame):
    original_conf = spark.conf.getAll
    drop_duplicate_lines(frame(DOC_SCHEMA, [(1, "one line")]))
    assert spark.conf.getAll == original_conf


def test_within_edit_distance_matches_reference(frame):
    random = Random(5)
    lines = [random.choices(range(-2, 2), k=random.randrange(9)) for _ in range(800)]
    pairs = zip(lines[::2], lines[1::2])
    rows = [
        (a, b, limit, edit_distance(a, b) <= limit)
        for a, b in pairs
        for limit in (0, 1, 3)
    ]
    cases = frame("a array<int>, b array<int>, limit int, expected boolean", rows)
    assert cases.filter(
        within_edit_distance(*map(col, cases.columns[:3])) != col("expected")
    ).isEmpty()


def test_handles_edge_case_rows_and_column_collisions(frame):
    long_text = generate_text(Random(6), 120_000)
    cases = [
        ((None, "first\r\nFIRST"), ("first\r", 2, 1)),
        ((1, None), (None, 0, 0)),
        ((2, ""), ("", 0, 0)),
        ((3, "twice\nfirst"), ("twice", 2, 1)),
        ((3, "twice\nfirst"), ("twice", 2, 1)),
        ((4, long_text), (long_text, 1, 0)),
        ((5, f"{long_text} more\n\nend"), ("\nend", 3, 1)),
        ((6, "again\n" * 50_000), ("again\n", 50_001, 49_999)),
    ]
    schema = f"{DOC_SCHEMA}, n_lines string, lines int"
    result = drop_duplicate_lines(frame(schema, [(*row, "x", 7) for row, _ in cases]))
    assert_same_rows(
        result.select("doc_id", "text", "n_lines", "n_removed", "lines"),
        [(doc_id, *expected, 7) for (doc_id, _), expected in cases],
    )
    assert drop_duplicate_lines(frame(DOC_SCHEMA, [])).isEmpty()
