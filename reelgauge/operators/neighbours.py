"""Exact top-k nearest neighbours by the Jaccard similarity of items' member sets.

A *light* member has at most one tile of items, so generating its pairs is linear in the number of
links. For *heavy* members (counted in ``n_busy``), a few seed candidates are scored first, and an
item's k-th best score becomes its pruning threshold (``bar``). Prefix filtering (Bayardo et al.,
"Scaling Up All Pairs Similarity Search", 2007) then finds every pair that can still meet it: heavy
members are ordered by ascending frequency, so a pair's overlap is bounded by the length of the
suffix starting at their first common member.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bit_xor,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    greatest,
    least,
    lit,
    shiftright,
    when,
    zeroifnull,
)

from reelgauge.functions.numbers import jaccard
from reelgauge.operators.groups import spread, top_k_per_group, union_all
from reelgauge.operators.joins import broadcast_or_salted_join
from reelgauge.operators.ordering import with_preceding_aggregates, assign_row_numbers
from reelgauge.storage.lineage import materialize, materialize_and_count

ITEMS_PER_TILE = 256
# An item's heavy members are XORed into this many 64-bit words for a cheap upper bound on overlap.
_PARITY_WORDS = range(4)
_PAIR_COLUMNS = ["item", "other_item"]


def _add_other_prefix(df: DataFrame, *join_keys: str) -> DataFrame:
    return df.toDF(
        *(name if name in join_keys else f"other_{name}" for name in df.columns)
    )


def _similarity(n_common: Column) -> Column:
    return jaccard(n_common, col("size"), col("other_size"))


def _heavy_overlap_upper_bound() -> Column:
    """Bound the heavy-member overlap: each differing parity bit implies an unshared member."""
    hamming_terms = " - ".join(
        f"bit_count(parity[{n}] ^ other_parity[{n}])" for n in _PARITY_WORDS
    )
    return expr(
        f"least(n_busy, other_n_busy, (n_busy + other_n_busy - {hamming_terms}) div 2)"
    )


def _meets_threshold(similarity: Column, other_item: Column) -> Column:
    """Check whether a candidate ranks at or above the threshold; a null ID wins any tie."""
    wins_tie = coalesce(other_item <= col("bar_item"), lit(True))
    return (similarity > col("bar")) | (similarity == col("bar")) & wins_tie


def _select_top_neighbours(overlaps: DataFrame, k: int, min_overlap: int) -> DataFrame:
    scored = overlaps.filter(col("n_common") >= min_overlap)
    scored = scored.select(
        *_PAIR_COLUMNS, "n_common", _similarity(col("n_common")).alias("similarity")
    )
    top_k = top_k_per_group(scored, ["item"], [desc("similarity"), "other_item"], k)
    return top_k.select("item", "place", "other_item", "n_common", "similarity")


def _count_light_overlaps(
    links: DataFrame, items: DataFrame, min_overlap: int
) -> DataFrame:
    """Count shared light members per item pair, emitting each pair in both directions.

    Nearly all pairs co-occur only once, so those that cannot reach ``min_overlap`` even with their
    heavy members are dropped in the same stage that counts them.
    """
    heavy_counts = items.filter("n_busy > 0").select(
        "item", least("n_busy", lit(min_overlap))
    )
    links = broadcast_or_salted_join(
        links, heavy_counts.toDF("item", "n_busy"), "item", "member", "left"
    )
    links = spread(links.fillna({"n_busy": 0}), by=["member"])
    return materialize(
        links.join(_add_other_prefix(links, "member").hint("merge"), "member")
        .filter("item < other_item")
        .groupBy(*_PAIR_COLUMNS, least("n_busy", "other_n_busy").alias("most_busy"))
        .count()
        .filter(col("count") + col("most_busy") >= min_overlap)
        .selectExpr(
            "stack(2, item, other_item, other_item, item) AS (item, other_item)",
            "count",
        )
        .toDF(*_PAIR_COLUMNS, "n_light")
    )


def _with_sizes(pairs: DataFrame, items: DataFrame) -> DataFrame:
    pairs = broadcast_or_salted_join(pairs, items, "item", spread_by="other_item")
    return broadcast_or_salted_join(
        pairs, _add_other_prefix(items), "other_item", spread_by="item"
    )


def _count_exact_overlaps(pairs: DataFrame, bitmasks: DataFrame) -> DataFrame:
    """Compute ``n_common``, joining first on the bitmasks of the item with fewer heavy members."""
    pairs = materialize(pairs)
    ordered_pair = when(col("n_busy") <= col("other_n_busy"), array(*_PAIR_COLUMNS))
    ordered_pair = ordered_pair.otherwise(array(*reversed(_PAIR_COLUMNS)))
    heavy_overlap = zeroifnull(F.sum(bit_count(expr("mask & other_mask"))))
    return (
        pairs.withColumns({"fewer": ordered_pair[0], "more": ordered_pair[1]})
        .join(bitmasks.toDF("fewer", "word", "mask"), "fewer", "left")
        .join(bitmasks.toDF("more", "word", "other_mask"), ["more", "word"], "left")
        .groupBy(*_PAIR_COLUMNS, "size", "other_size", "n_light")
        .agg((col("n_light") + heavy_overlap).alias("n_common"))
    )


def _build_posting_lists(
    heavy_links: DataFrame, items: DataFrame, min_overlap: int
) -> DataFrame:
    """Build a posting list per heavy member, with ``position`` ordered by item size and ID.

    ``n_left`` counts the item's heavy members from the current one onwards. An item's most frequent
    members are omitted, since a pair's first common member needs ``n_left >= min_overlap``.
    """
    ranked_links = with_preceding_aggregates(
        heavy_links, ["word", "rank"], ["item"], total={"n_rarer": "one"}
    )
    postings = materialize(
        broadcast_or_salted_join(ranked_links, items, "item", spread_by="rank")
        .selectExpr(
            *items.columns, "rank", "n_rarer", "n_busy - n_rarer AS n_left", "one"
        )
        .filter(col("n_left") >= min_overlap)
        .withColumn("id_range", shiftright("item", 16))
    )
    levels = [("size", "id_range"), "item"]
    return materialize(
        with_preceding_aggregates(postings, levels, ["rank"], total={"position": "one"})
    )


def _find_seed_candidates(
    postings: DataFrame, k: int, items_per_tile: int
) -> DataFrame:
    """Return each item's top candidates from the first tile of its least frequent heavy member."""
    first_tile = _add_other_prefix(
        postings.filter(col("position") < items_per_tile), "rank"
    )
    pairs = (
        postings.filter("n_rarer = 0")
        .join(first_tile, "rank")
        .filter("item != other_item")
    )
    order_by = [_similarity(_heavy_overlap_upper_bound()).desc(), "other_item"]
    return top_k_per_group(pairs, ["item"], order_by, 2 * k).select(_PAIR_COLUMNS)


def find_prefix_candidates(
    postings: DataFrame, thresholds: DataFrame, items_per_tile: int
) -> DataFrame:
    """Return candidate pairs that could meet an item's threshold on heavy members alone.

    An item probes a posting list tile only if the tile's smallest item could meet the threshold.
    The result may contain duplicates.
    """
    tiled = postings.withColumn("tile", floor(col("position") / items_per_tile))
    tile_bounds = tiled.filter(col("position") % items_per_tile == 0)
    tile_bounds = tile_bounds.selectExpr(
        "rank", "tile", "size AS least_size", "item AS first_item"
    )
    suffix_length = col("n_left")
    min_size = col("least_size")
    max_similarity = jaccard(
        suffix_length, col("size"), greatest(min_size, suffix_length)
    )
    posting_columns = ["rank", "item", "size", "n_busy", "parity", "n_left"]
    probes = (
        broadcast_or_salted_join(
            postings.select(posting_columns), thresholds, "item", spread_by="rank"
        )
        .filter(suffix_length / col("size") >= col("bar"))
        .join(tile_bounds, "rank")
        .filter(
            _meets_threshold(
                max_similarity, when(min_size >= suffix_length, col("first_item"))
            )
        )
    )
    targets = _add_other_prefix(tiled.select("tile", *posting_columns), "rank", "tile")
    max_similarity = _similarity(
        least("n_left", "other_n_left", _heavy_overlap_upper_bound())
    )
    # Use a sort-merge join: a broadcast would leave all of a member's tiles in one scan task.
    return (
        probes.join(targets.hint("merge"), ["rank", "tile"])
        .filter(
            expr("item != other_item")
            & _meets_threshold(max_similarity, col("other_item"))
        )
        .select(_PAIR_COLUMNS)
    )


def find_nearest_neighbours(
    links: DataFrame, k: int, min_overlap: int, items_per_tile: int = ITEMS_PER_TILE
) -> DataFrame:
    """Find each item's ``k`` nearest neighbours that share at least ``min_overlap`` members.

    ``links`` must have distinct ``item`` and ``member`` rows. Returns ``item``, ``place``,
    ``other_item``, ``n_common`` and ``similarity``; ties are broken by the smaller neighbour ID.
    """
    links = materialize(links)
    heavy_members, n_heavy_members = materialize_and_count(
        links.groupBy("member").count().filter(col("count") > items_per_tile)
    )
    member_ranks = assign_row_numbers(heavy_members, "member", "rank", ["count"]).drop(
        "count"
    )
    ranked_links = broadcast_or_salted_join(
        links, member_ranks, "member", spread_by="item", how="left"
    )
    member_bit = expr("shiftleft(1L, int(rank % 64))")
    word_index = shiftright("rank", 6) % len(_PARITY_WORDS)
    parities = [
        bit_xor(when(word_index == n, member_bit).otherwise(0)) for n in _PARITY_WORDS
    ]
    items = materialize(
        ranked_links.groupBy("item").agg(
            count("*").alias("size"),
            count("rank").alias("n_busy"),
            array(*parities).alias("parity"),
        )
    )
    light_overlaps = _count_light_overlaps(
        ranked_links.filter("rank IS NULL").drop("rank"), items, min_overlap
    )
    if not n_heavy_members:
        overlaps = light_overlaps.withColumnRenamed("n_light", "n_common")
        return _select_top_neighbours(_with_sizes(overlaps, items), k, min_overlap)

    max_overlap = col("n_light") + _heavy_overlap_upper_bound()
    light_overlaps = materialize(
        _with_sizes(light_overlaps, items).filter(max_overlap >= min_overlap)
    )
    heavy_links = materialize(
        ranked_links.dropna().selectExpr(
            "item", "rank", "shiftright(rank, 6) AS word", "1 AS one"
        )
    )
    bitmasks = materialize(heavy_links.groupBy("item", "word").agg(bit_or(member_bit)))
    postings = _build_posting_lists(heavy_links, items, min_overlap)

    def rank_candidates(light_pairs: DataFrame, heavy_pairs: DataFrame) -> DataFrame:
        pairs = union_all(light_pairs, heavy_pairs, fill_missing=True).groupBy(
            _PAIR_COLUMNS
        )
        pairs = pairs.agg(zeroifnull(F.max("n_light")).alias("n_light"))
        return _select_top_neighbours(
            _count_exact_overlaps(_with_sizes(pairs, items), bitmasks), k, min_overlap
        )

    # Seed overlaps may omit light members. This is safe because it only lowers the threshold.
    light_order = [_similarity(col("n_light")).desc(), "other_item"]
    seeds = rank_candidates(
        top_k_per_group(light_overlaps, ["item"], light_order, k),
        _find_seed_candidates(postings, k, items_per_tile),
    )
    kth_seeds = seeds.filter(col("place") == k)
    kth_seeds = kth_seeds.selectExpr(
        "item", "similarity AS bar", "other_item AS bar_item"
    )
    thresholds = materialize(
        items.select("item").join(kth_seeds, "item", "left").fillna({"bar": 0.0})
    )
    max_similarity = _similarity(max_overlap)
    light_candidates = broadcast_or_salted_join(
        light_overlaps, thresholds, "item", spread_by="other_item"
    ).filter(_meets_threshold(max_similarity, col("other_item")))
    return rank_candidates(
        light_candidates, find_prefix_candidates(postings, thresholds, items_per_tile)
    )
