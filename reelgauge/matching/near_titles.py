"""Fuzzy-match review titles to catalogue titles whose keys differ slightly."""

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    greatest,
    length,
    lit,
    regexp_replace,
    struct,
)

from reelgauge.functions.titles import title_key
from reelgauge.operators.edit_distance import edit_distance_join
from reelgauge.operators.groups import top_k_per_group, union_all
from reelgauge.operators.trigram_join import trigram_join
from reelgauge.plans.reports import find_exclusives
from reelgauge.plans.rules import BLOCK_COMPANY, REVIEW_COMPANY
from reelgauge.storage.lineage import materialize

MAX_TYPOS = 2
# find_typo_matches skips shorter keys, which are within a few edits of many unrelated keys.
MIN_KEY_LENGTH = 8
_PAIR_COLUMN_NAMES = {"probe_text": "review_key", "target_text": "catalog_key"}


def _extract_digits(column: str) -> Column:
    """Extract digits as a blocking key, so that different seasons are not matched as typos."""
    return regexp_replace(column, "[^0-9]+", "")


def _get_distinct_keys(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return distinct title keys as ``text``, with ``reviewed`` and ``listed`` source flags."""
    titles = union_all(
        reviews.select(col("product_title").alias("title"), lit(False).alias("listed")),
        catalog.select("title", lit(True).alias("listed")),
    )
    keyed_titles = titles.dropna().distinct().withColumn("text", title_key("title"))
    return materialize(
        keyed_titles.groupBy("text").agg(
            bool_or(~col("listed")).alias("reviewed"), bool_or("listed").alias("listed")
        )
    )


def find_typo_matches(
    reviews: DataFrame, catalog: DataFrame, max_typos: int = MAX_TYPOS
) -> DataFrame:
    """Find catalogue keys within ``max_typos`` edits of each review key that has no exact match."""
    keys = _get_distinct_keys(reviews, catalog).filter(length("text") >= MIN_KEY_LENGTH)
    unmatched_keys, catalog_keys = (
        keys.filter(condition).select("text", _extract_digits("text").alias("block"))
        for condition in ("NOT listed", "listed")
    )
    pairs = edit_distance_join(unmatched_keys, catalog_keys, max_typos)
    return pairs.drop("block").withColumnsRenamed(_PAIR_COLUMN_NAMES)


def find_suspect_exclusives(
    summary: DataFrame, max_typos: int = MAX_TYPOS
) -> DataFrame:
    """Find well-rated exclusives that fuzzy-match a competitor's title, with the closest as ``lookalike``.

    No minimum title length applies. ``likeness`` is 1 minus the edit distance divided by the longer
    title's length, so a low value indicates a possible false positive between short titles.
    """
    summary = materialize(summary.dropna(subset="title"))
    exclusive_dfs, competitor_dfs = [], []
    for company, competitor in permutations([REVIEW_COMPANY, BLOCK_COMPANY]):
        blocking_key = struct(
            lit(company).alias("company"), _extract_digits("title")
        ).alias("block")
        text = col("title").alias("text")
        exclusive_dfs.append(
            find_exclusives(summary, company, competitor).select(text, blocking_key)
        )
        competitor_dfs.append(
            summary.filter(col("company") == competitor).select(text, blocking_key)
        )
    pairs = edit_distance_join(
        union_all(*exclusive_dfs).distinct(),
        union_all(*competitor_dfs).distinct(),
        max_typos,
    ).selectExpr(
        "block.company", "probe_text AS title", "target_text AS lookalike", "distance"
    )
    nearest = top_k_per_group(
        pairs, ["company", "title"], ["distance", "lookalike"]
    ).drop("place")
    max_length = greatest(length("title"), length("lookalike"))
    return nearest.withColumn("likeness", 1 - col("distance") / max_length)


def find_trigram_matches(
    reviews: DataFrame, catalog: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """Match non-identical review and catalogue keys by trigram similarity. May miss a few pairs."""
    keys = _get_distinct_keys(reviews, catalog)
    review_keys, catalog_keys = (
        keys.filter(condition).select("text") for condition in ("reviewed", "listed")
    )
    return trigram_join(review_keys, catalog_keys, threshold).withColumnsRenamed(
        _PAIR_COLUMN_NAMES
    )
