"""Corpus jobs. Each takes a SparkSession and a directory of corpus tables."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    flatten,
    length,
    sha2,
    size,
    sort_array,
)

from reelgauge.llm.bpe import Vocabulary, encode_texts
from reelgauge.llm.corpus import Corpus, is_held_out
from reelgauge.llm.decontamination import flag_contaminated
from reelgauge.llm.exact_dedup import find_exact_duplicates
from reelgauge.llm.extraction import extract_main_text
from reelgauge.llm.language import LanguageModel, identify_languages
from reelgauge.llm.licenses import scan_licenses
from reelgauge.llm.line_dedup import drop_duplicate_lines
from reelgauge.llm.minhash import MinHash
from reelgauge.llm.near_dedup import find_near_duplicates
from reelgauge.llm.toxicity import THRESHOLD, ToxicityModel, score_toxicity
from reelgauge.llm.warc import Archive
from reelgauge.storage.lineage import make_scratch_path

# The license report lists all licenses found, but gives counts and positions only for these notices.
BASE_NOTICES = ("cc by", "general public license", "all rights reserved")


def archive_pages(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, then read it back and return the record metadata."""
    archive = Archive(spark, out or make_scratch_path(spark, "archive"))
    archive.write(Corpus(spark, data_dir).table("pages"))
    return archive.records().select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _digest_ids(token_ids: pa.ListArray) -> pa.Array:
    ids = token_ids.values.to_numpy().astype("<u4")
    offsets = token_ids.offsets.to_numpy()
    digests = [
        hashlib.sha256(ids[start:end]) for start, end in zip(offsets, offsets[1:])
    ]
    return pa.array([digest.hexdigest() for digest in digests], pa.string())


def tokenize_and_check(
    docs: DataFrame, vocabulary_file: str | None = None
) -> DataFrame:
    """Return each document's token IDs, with SHA-256 digests of the IDs and the decoded text."""
    vocabulary = Vocabulary.load(vocabulary_file)
    encoded_df = encode_texts(
        docs.select("doc_id", "text"),
        vocabulary,
        ids_sha256=("string", _digest_ids),
        decoded=("string", vocabulary.decode),
    )
    return encoded_df.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        "ids_sha256",
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def tokenize_documents(
    spark: SparkSession, data_dir: str, vocabulary_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report token counts and digests of both results."""
    docs = Corpus(spark, data_dir).table("documents")
    return tokenize_and_check(docs, vocabulary_file).drop("token_ids")


def group_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    decisions_df = find_exact_duplicates(
        spark, Corpus(spark, data_dir).path("documents")
    )
    return decisions_df.withColumnRenamed("digest", "text_sha256").drop("locator")


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of a line in an earlier document."""
    deduplicated_df = drop_duplicate_lines(Corpus(spark, data_dir).table("documents"))
    return deduplicated_df.select("doc_id", "text", "n_lines", "n_removed")


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    extracted_df = extract_main_text(Corpus(spark, data_dir).table("pages"))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates at 80% word-bigram similarity and pick one to keep per cluster."""
    docs = Corpus(spark, data_dir).table("documents")
    return find_near_duplicates(docs, MinHash(shingle_words=2)).drop("doc_key")


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document contains."""
    corpus = Corpus(spark, data_dir)
    return flag_contaminated(corpus.table("documents"), corpus.table("benchmark"))


def fit_toxicity_model(corpus: Corpus) -> ToxicityModel:
    train_labels_df = corpus.table("labels").filter(~is_held_out())
    return ToxicityModel.fit(corpus.table("documents"), train_labels_df)


def rate_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the training split and score every document."""
    corpus = Corpus(spark, data_dir)
    return score_toxicity(corpus.table("documents"), fit_toxicity_model(corpus)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def label_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language classifier on the training split and predict every document's language."""
    docs = Corpus(spark, data_dir).table("documents")
    model = LanguageModel.fit(docs.filter(~is_held_out()))
    predictions_df = identify_languages(docs, model)
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def _joined_licenses(findings: Column) -> Column:
    return array_join(sort_array(array_distinct(flatten(findings["licenses"]))), ",")


def report_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses found in each document and score their restrictiveness."""
    scanned_df = scan_licenses(Corpus(spark, data_dir).table("documents"))
    base_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*BASE_NOTICES)
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        size(base_findings).cast("bigint").alias("n_base"),
        array_min(base_findings["word"]).alias("first_word"),
        array_max(base_findings["word"]).alias("last_word"),
        _joined_licenses(base_findings).alias("base_labels"),
        _joined_licenses(col("findings")).alias("labels"),
        col("restriction").alias("score"),
        "terms",
    )
