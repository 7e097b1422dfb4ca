"""Approximate join on the Jaccard similarity of character trigrams.

MinHash LSH generates candidate pairs from texts that agree on a band. Every candidate is verified,
so the result may have false negatives but no false positives. Formulaic titles skew some buckets.
These are split losslessly by a prefix filter (Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection", 2008): similar texts must share one of their rarest trigrams.

Candidates far outnumber matches. A small parity signature on each text prunes nearly all
non-matching pairs inside the join, also losslessly, so those pairs are never shuffled.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    desc,
    explode,
    expr,
    least,
    length,
    lit,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    transform,
    xxhash64,
)

from reelgauge.functions.evaluation import pushdown_barrier
from reelgauge.functions.numbers import jaccard
from reelgauge.functions.text import trigrams
from reelgauge.operators.buckets import (
    COMPARISONS_PER_MEMBER,
    union_sides,
    select_side,
    join_sides,
    split_skewed_buckets,
)
from reelgauge.operators.groups import spread, union_all
from reelgauge.operators.joins import prepare_join_side
from reelgauge.storage.lineage import materialize

HASHES_PER_BAND = 6
# Keeps a pair that lies exactly on the threshold from being pruned by floating-point error.
_EPSILON = 1e-9
_PARITY_COLUMNS = [f"parity_{word_index}" for word_index in range(4)]
_SIGNATURE_COLUMNS = ["id", "size", *_PARITY_COLUMNS]


def _hashed_trigrams(text: str) -> Column:
    return transform(trigrams(col(text)), lambda gram: xxhash64(gram))


def _text_id() -> Column:
    """Return a hash of the text, with the join side encoded in the lowest bit."""
    return shiftleft(xxhash64("text"), 1).bitwiseOR(col("is_probe").cast("bigint"))


def _parity(word_index: int) -> Column:
    """Compute one 64-bit word of the parity signature, in which each trigram flips one bit."""
    is_in_word = f"pmod(shiftright(gram, 6), {len(_PARITY_COLUMNS)}) = {word_index}"
    updated_bits = f"if({is_in_word}, bits ^ shiftleft(1L, int(gram & 63)), bits)"
    return expr(f"aggregate(grams, 0L, (bits, gram) -> {updated_bits})")


def _may_match(threshold: float, *overlap_bounds: str) -> Column:
    """Check whether two texts differ and could meet the threshold, given ``overlap_bounds``.

    Each differing parity bit implies a trigram that occurs in only one of the texts.
    """
    total_size = col("probe_size") + col("target_size")
    hamming_distance = expr(
        " + ".join(
            f"bit_count(probe_{name} ^ target_{name})" for name in _PARITY_COLUMNS
        )
    )
    max_overlap = least(*overlap_bounds, shiftright(total_size - hamming_distance, 1))
    texts_differ = shiftright("probe_id", 1) != shiftright("target_id", 1)
    return texts_differ & (
        max_overlap >= threshold / (1 + threshold) * total_size - _EPSILON
    )


def _assign_lsh_buckets(texts: DataFrame, n_bands: int) -> DataFrame:
    """Assign each text to one LSH ``bucket`` per band."""
    minhashes = (F.min(F.hash("gram", "band", lit(i))) for i in range(HASHES_PER_BAND))
    return (
        texts.withColumn("band", explode(sequence(lit(1), lit(n_bands))))
        .withColumn("gram", explode("grams"))
        .groupBy(*_SIGNATURE_COLUMNS, "is_probe", "band")
        .agg(xxhash64(*minhashes).alias("bucket"))
        .drop("band")
    )


def _find_prefix_candidates(
    members: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Return the pairs in each bucket that share a prefix trigram and could meet the threshold."""
    grams = texts.select("id", "size", explode("grams").alias("gram"))
    frequency_window = Window.partitionBy("id").orderBy(desc("count"), "gram")
    prefixes = (
        grams.join(prepare_join_side(members.select("id").distinct()), "id", "semi")
        .join(materialize(grams.groupBy("gram").count()), "gram")
        .withColumn("n_left", row_number().over(frequency_window))
        .filter(col("n_left") >= threshold * col("size") - _EPSILON)
    )
    prefix_index = members.join(prefixes, ["id", "size"])
    pairs = join_sides(prefix_index, ["bucket", "gram"], *_SIGNATURE_COLUMNS, "n_left")
    return pairs.filter(_may_match(threshold, "probe_n_left", "target_n_left"))


def _scored(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Compute exact ``similarity`` per pair. Shuffles text, a ninth of the size of its hashes."""
    for side in "probe", "target":
        pairs = pairs.join(
            select_side(texts, side, [], "id", "text", "size"), f"{side}_id"
        )
    overlap = size(
        array_intersect(*map(_hashed_trigrams, ("probe_text", "target_text")))
    )
    similarity = jaccard(col("shared"), col("probe_size"), col("target_size"))
    return (
        pairs.filter("probe_text != target_text")
        .withColumn("shared", pushdown_barrier(overlap))
        .select("probe_text", "target_text", similarity.alias("similarity"))
    )


def trigram_join(
    probes: DataFrame,
    targets: DataFrame,
    threshold: float,
    recall: float = 0.96,
    comparisons_per_member: float = COMPARISONS_PER_MEMBER,
) -> DataFrame:
    """Return non-identical ``probe_text``, ``target_text`` pairs with ``similarity >= threshold``.

    Both inputs must have distinct ``text`` rows. A pair exactly at the threshold is found with
    probability ``recall``, and the probability increases with similarity.
    """
    texts = materialize(
        spread(union_sides(probes, targets).filter(length("text") >= 3))
        .withColumn("grams", _hashed_trigrams("text"))
        .withColumns({"id": _text_id(), "size": size("grams")})
        .withColumns(
            {
                name: _parity(word_index)
                for word_index, name in enumerate(_PARITY_COLUMNS)
            }
        )
    )
    n_bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**HASHES_PER_BAND))
    members = _assign_lsh_buckets(spread(texts, by=["id"]), n_bands)
    unskewed, skewed = split_skewed_buckets(members, comparisons_per_member)
    may_match = _may_match(threshold, "probe_size", "target_size")
    candidates = [
        join_sides(unskewed, ["bucket"], *_SIGNATURE_COLUMNS).filter(may_match)
    ]
    if skewed is not None:
        candidates.append(_find_prefix_candidates(skewed, texts, threshold))

    pairs = union_all(
        *(df.select("probe_id", "target_id") for df in candidates)
    ).distinct()
    return _scored(pairs, texts).filter(col("similarity") >= threshold)
