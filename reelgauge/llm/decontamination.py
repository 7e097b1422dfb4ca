"""Detect benchmark items in documents with MinHash containment search, using only SQL functions.

The Jaccard similarity of a short item and a long document is tiny, so the search uses containment
instead. An item's sketch is its k smallest shingle hashes, and a document is a candidate if it
contains enough of them. Items are partitioned by size, in powers of two. Each partition's sketch
length exceeds the number of shingles a match may be missing, so there are no false negatives. Each
partition also has a maximum hash and a minimum document size, used to prune lookups that cannot
match. Candidates are then verified against the actual shingles.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_distinct,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    octet_length,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from reelgauge.llm.corpus import document_key, tokenize_words, exclude_documents
from reelgauge.operators.joins import prepare_join_side, salted_join
from reelgauge.storage.lineage import materialize

# Hashes added to the minimum sketch length, so one common phrase does not produce a candidate.
_EXTRA_SKETCH_HASHES = 3


def find_contamination(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, containment: float = 0.8
) -> DataFrame:
    """Return one row per ``doc_key`` and ``item_id`` whose ``containment`` meets the threshold.

    Containment is the fraction of the item's distinct word shingles that occur anywhere in the
    document, ignoring case and punctuation. An item shorter than ``shingle_words`` is one shingle.
    Null texts, texts without words and empty tables produce no matches. Null ids are reported like
    any other id, duplicate rows count once, and other columns are ignored.
    """
    threshold = Fraction(str(containment))
    tokenized = items.select("item_id", tokenize_words("text").alias("words"))
    tokenized = materialize(tokenized.withColumn("item_key", xxhash64("words")))
    sketches = materialize(_build_item_sketches(tokenized, shingle_words, threshold))
    # Safe to collect: at most one row per shingle width and power of two.
    partitions = (
        sketches.groupBy("width", "size_class")
        .agg(
            F.min("needed").alias("needed"), F.max(array_max("sketch")).alias("ceiling")
        )
        .collect()
    )
    widths = sorted({shingle_words, *(partition.width for partition in partitions)})

    texts = docs.select(document_key().alias("doc_key"), "text")
    candidates = materialize(_find_candidates(texts, sketches, partitions, widths))
    verified = materialize(_verify_candidates(texts, sketches, candidates, widths))
    item_ids = tokenized.select("item_key", "item_id").distinct()
    return (
        salted_join(verified, item_ids, "item_key", spread_by="doc_key")
        .groupBy("doc_key", "item_id")
        .agg(F.max("containment").alias("containment"))
    )


def flag_contaminated(
    docs: DataFrame, items: DataFrame, **match_options: float
) -> DataFrame:
    """Return each row's ``contaminated`` flag, maximum ``containment`` and matched ``item_ids``."""
    item_ids = collect_list(struct("item_id"))["item_id"]
    matches = (
        find_contamination(docs, items, **match_options)
        .groupBy("doc_key")
        .agg(F.max("containment").alias("most"), item_ids.alias("ids"))
    )
    doc_keys = docs.select("doc_id", document_key().alias("doc_key"))
    return doc_keys.join(matches, "doc_key", "left").select(
        "doc_id",
        isnotnull("most").alias("contaminated"),
        coalesce("most", lit(0.0)).alias("containment"),
        sort_array(coalesce("ids", array())).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, **match_options: float
) -> DataFrame:
    """Drop the documents matched by ``find_contamination``, preserving all columns."""
    return exclude_documents(docs, find_contamination(docs, items, **match_options))


def _map_ngrams(width: int, func: Callable[..., Column]) -> Column:
    """Apply ``func`` to each ``width``-gram of ``words``, or to all the words if there are fewer.

    Words are indexed individually because each slice would copy the whole array.
    """
    starts = sequence(lit(0), greatest(F.size("words") - width, lit(0)))
    return transform(
        starts, lambda start: func(*(get("words", start + n) for n in range(width)))
    )


def _shingles(width: int) -> Column:
    return array_distinct(_map_ngrams(width, partial(concat_ws, " ")))


def _build_item_sketches(
    items: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Compute each distinct item's ``shingles``, minimum overlap (``needed``) and ``sketch``."""

    def min_overlap(size: Column) -> Column:
        return ceil(size.cast("bigint") * threshold.numerator / threshold.denominator)

    max_size = F.pow(2, "size_class").cast("bigint")
    sketch_size = (max_size - min_overlap(max_size) + 1 + _EXTRA_SKETCH_HASHES).cast(
        "int"
    )
    hashes = sort_array(array_distinct(_map_ngrams(shingle_words, xxhash64)))
    return (
        items.filter(F.size("words") > 0)
        .select("item_key", "words")
        .distinct()
        .withColumn("width", least(F.size("words"), lit(shingle_words)))
        .withColumn("shingles", _shingles(shingle_words))
        .withColumn("n_shingles", F.size("shingles"))
        .withColumn("size_class", ceil(log2("n_shingles")))
        .withColumns(
            {
                "needed": min_overlap(col("n_shingles")),
                "sketch": F.slice(hashes, 1, sketch_size),
            }
        )
        .drop("words")
    )


def _find_candidates(
    texts: DataFrame, sketches: DataFrame, partitions: list[Row], widths: list[int]
) -> DataFrame:
    """Return the (``doc_key``, ``item_key``) pairs with enough matching sketch hashes."""
    max_misses = col("n_shingles") - col("needed")
    index = sketches.select(
        explode("sketch").alias("hash"),
        "item_key",
        (F.size("sketch") - max_misses).alias("quorum"),
    )
    min_int64 = lit(-(2**63))
    max_hashes = [
        when(F.size("words") >= p.needed + p.width - 1, p.ceiling) for p in partitions
    ]
    hashes = concat(*(_map_ngrams(width, xxhash64) for width in widths))
    return (
        texts.select("doc_key", tokenize_words("text").alias("words"))
        .withColumn("ceiling", array_max(array(min_int64, *max_hashes)))
        .select("doc_key", "ceiling", explode(hashes).alias("hash"))
        .filter("hash <= ceiling")
        .join(prepare_join_side(index), "hash")
        .groupBy("doc_key", "item_key", "quorum")
        .agg(count_distinct("hash").alias("n_found"))
        .filter("n_found >= quorum")
        .select("doc_key", "item_key")
    )


def _verify_candidates(
    texts: DataFrame, sketches: DataFrame, candidates: DataFrame, widths: list[int]
) -> DataFrame:
    """Compute the candidates' exact ``containment`` and keep those that meet the threshold."""
    candidate_docs = texts.join(
        prepare_join_side(candidates.select("doc_key")), "doc_key", "semi"
    )
    index = sketches.join(
        candidates.select("item_key").distinct(), "item_key", "semi"
    ).select(explode("shingles").alias("shingle"), "item_key", "n_shingles", "needed")
    return (
        candidate_docs.select("doc_key", tokenize_words("text").alias("words"))
        .select("doc_key", explode(concat(*map(_shingles, widths))).alias("shingle"))
        .join(prepare_join_side(index, octet_length("shingle")), "shingle")
        .groupBy("doc_key", "item_key", "n_shingles", "needed")
        .agg(count_distinct("shingle").alias("n_shared"))
        .filter("n_shared >= needed")
        .selectExpr("doc_key", "item_key", "n_shared / n_shingles AS containment")
    )
