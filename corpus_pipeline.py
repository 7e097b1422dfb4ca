"""From raw documents to token ids: filter, deduplicate, decontaminate and tokenize a corpus.

Each stage takes a SparkSession, the previous stage's output, and the corpus table directory. The
first four stages filter rows without modifying them. Every stage's output is materialized as
Parquet in shared storage, so losing an executor recomputes at most part of one stage.

Null text is treated as empty, long texts are not truncated, and empty input produces empty output.
See each stage's operator for its handling of ties, null ids and duplicate rows. The filtering
stages preserve extra columns regardless of their names.

    spark-submit corpus_pipeline.py CORPUS_FOLDER RESULT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from reelgauge.llm.corpus import Corpus
from reelgauge.llm.decontamination import drop_contaminated
from reelgauge.llm.exact_dedup import drop_exact_duplicates
from reelgauge.llm.jobs import fit_toxicity_model, tokenize_and_check
from reelgauge.llm.near_dedup import drop_near_duplicates
from reelgauge.llm.toxicity import drop_toxic
from reelgauge.session import build_session
from reelgauge.storage.lineage import materialize, scratch_scope
from reelgauge.storage.sinks import overwrite_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the corpus's labelled data and drop documents scoring 0.3 or more."""
    return drop_toxic(docs, fit_toxicity_model(Corpus(spark, sf_dir)))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (five-word shingle similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item's five-word shingles."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).table("benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count, and hashes of the ids and decoded text."""
    return tokenize_and_check(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``."""
    docs = Corpus(spark, sf_dir).table("documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder of the corpus tables")
    parser.add_argument("result", help="Parquet folder to replace with the token ids")
    args = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        overwrite_parquet(run(spark, args.data), args.result)


if __name__ == "__main__":
    main()
