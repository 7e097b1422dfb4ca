"""Integration tests for the corpus jobs and pipeline, using the sample tables."""

import html
import re
import zlib
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reelgauge.llm import expected_sql, jobs
from reelgauge.llm.__main__ import JOBS, main
from reelgauge.llm.corpus import TABLE_SCHEMAS, Corpus
from reelgauge.storage.lineage import materialize
from tests.llm.support import shingles
from tests.support import assert_matches_sql, assert_same_rows, write_landing


def read_column_by_id(data_dir, table, column):
    rows = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(rows[0].to_pylist(), rows[column].to_pylist()))


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.archive_pages, expected_sql.ARCHIVED_RECORDS),
        (jobs.group_exact_copies, expected_sql.EXACT_COPY_GROUPS),
        (jobs.group_near_copies, expected_sql.NEAR_COPY_GROUPS),
    ],
    ids=["archive", "exact copies", "near copies"],
)
def test_exact_jobs_match_reference_sql(spark, sample_dir, job, sql):
    assert_matches_sql(job(spark, sample_dir), sql, sample_dir)


def test_token_digests_match_reference_tokenizer(spark, sample_dir, tokenizer):
    def compute_digests(text):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        return (
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    texts = read_column_by_id(sample_dir, "documents", "text")
    expected = [(doc_id, *compute_digests(text)) for doc_id, text in texts.items()]
    assert_same_rows(jobs.tokenize_documents(spark, sample_dir), expected)


def test_encoding_and_decoding_share_one_python_worker(spark, sample_dir, capsys):
    jobs.tokenize_documents(spark, sample_dir).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_base_license_notices_match_brute_force(spark, sample_dir):
    labels = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    texts = read_column_by_id(sample_dir, "documents", "text")
    for row in jobs.report_licenses(spark, sample_dir).collect():
        words = re.findall(
            r"[0-9a-z\x80-\U0010FFFF]+", texts[row.doc_id].encode().lower().decode()
        )
        matches = {
            i: label
            for i in range(len(words))
            for length in (2, 3)
            if (label := labels.get(" ".join(words[i : i + length])))
        }
        positions = min(matches, default=None), max(matches, default=None)
        assert row[1:6] == (
            len(words),
            len(matches),
            *positions,
            ",".join(sorted({*matches.values()})),
        )
        assert {*matches.values()} <= {*row.labels.split(",")} and 0 <= row.score <= 1


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    languages = read_column_by_id(sample_dir, "documents", "lang")
    rows = jobs.label_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )


def test_toxicity_precision_and_recall_on_held_out_documents(spark, sample_dir):
    labels = read_column_by_id(sample_dir, "labels", "toxic")
    rows = jobs.rate_toxicity(spark, sample_dir).filter("held_out").collect()
    outcomes = [
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    ]
    assert outcomes.count((1, 1)) > max(
        outcomes.count((1, 0)), 5 * outcomes.count((0, 1))
    )


def test_extracted_text_matches_article_content(spark, sample_dir):
    pages = read_column_by_id(sample_dir, "pages", "html")
    for row in jobs.extract_page_texts(spark, sample_dir).collect():
        article = re.search("<article>(.*)</article>", pages[row.page_id], re.DOTALL)[1]
        assert (
            row.text.split() == html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
        assert row.n_chars == len(row.text)


def test_every_pipeline_stage_takes_effect(spark, sample_dir):
    docs = input_docs = Corpus(spark, sample_dir).table("documents")
    snapshots = [read_column_by_id(sample_dir, "documents", "text")]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sample_dir))
        assert docs.dtypes == input_docs.dtypes
        snapshots.append(dict(docs.select("doc_id", "text").collect()))
        assert snapshots[-1].items() < snapshots[-2].items() and len(
            snapshots[-1]
        ) > 0.85 * len(snapshots[-2])
    _, non_toxic, exact_deduped, near_deduped, decontaminated = snapshots
    assert sorted(exact_deduped.values()) == sorted(set(non_toxic.values()))
    shingle_sets = [shingles(text.lower().split(), 5) for text in near_deduped.values()]
    assert not any(
        a and 9 * len(a & b) >= 4 * (len(a) + len(b))
        for a, b in combinations(shingle_sets, 2)
    )
    items = read_column_by_id(sample_dir, "benchmark", "text").values()
    assert not any(item in text for item in items for text in decontaminated.values())
    assert_same_rows(
        corpus_pipeline.tokenize(spark, docs, sample_dir).select("doc_id"),
        zip(decontaminated),
    )


def test_empty_tables_produce_empty_results(spark, tmp_path):
    data_dir = write_landing(tmp_path, {}, TABLE_SCHEMAS)
    all_jobs = [*JOBS.values(), corpus_pipeline.run]
    with ThreadPoolExecutor(4) as pool:
        assert not any(pool.map(lambda job: job(spark, data_dir).collect(), all_jobs))


def test_cli_runs_job(spark, tiny_dir, tmp_path):
    main(["report_licenses", "--data", tiny_dir, "--result", f"{tmp_path}/result"])
    n_documents = Corpus(spark, tiny_dir).table("documents").count()
    assert spark.read.parquet(f"{tmp_path}/result").count() == n_documents
