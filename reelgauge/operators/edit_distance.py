"""Exact edit distance join that avoids an all-pairs comparison.

If a text is split into k + 1 segments, k edits leave at least one segment unchanged and near its
original position (Li et al., "Pass-Join", 2011). Texts that share such a segment are assigned to
the same bucket. Formulaic titles skew some buckets, which are split again after removing the shared
segment: the remainders of a matching pair are still within k edits. Any segment boundaries give a
correct result, so skewed buckets use boundaries based on where their texts differ.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    substr,
    try_divide,
    when,
    xxhash64,
)

from reelgauge.functions.evaluation import pushdown_barrier
from reelgauge.operators.buckets import (
    COMPARISONS_PER_MEMBER,
    union_sides,
    join_sides,
    split_skewed_buckets,
)
from reelgauge.operators.groups import union_all
from reelgauge.storage.lineage import materialize


def _explode_probe_range(low: Column, high: Column) -> Column:
    """Explode a probe into one row per integer in ``[low, high]``; emit a single 0 for a target."""
    return explode(
        when(~col("is_probe"), array(lit(0))).when(low <= high, sequence(low, high))
    )


def _with_even_boundaries(members: DataFrame, n_segments: int) -> DataFrame:
    boundaries = (
        expr(f"int(width * {i} div {n_segments})") for i in range(n_segments + 1)
    )
    return members.withColumn("cuts", array(*boundaries))


def _with_adaptive_boundaries(members: DataFrame, n_segments: int) -> DataFrame:
    """Add per-bucket boundaries that balance the targets' character entropy across segments."""
    chars = members.filter("NOT is_probe").selectExpr(
        "bucket", "posexplode(split(rest, ''))"
    )
    position_entropy = (
        chars.groupBy("bucket", "pos", "col")
        .count()
        .groupBy("bucket", "pos")
        .agg(expr("ln(sum(count) / max(count)) AS variety"))
    )
    bucket_window = Window.partitionBy("bucket")
    cumulative_entropy = (
        F.sum("variety").over(bucket_window.orderBy("pos")) - col("variety") / 2
    )
    cumulative_share = try_divide(
        cumulative_entropy, F.sum("variety").over(bucket_window)
    )
    boundaries, width = [lit(0)], count("*")
    for i in range(1, n_segments):
        ideal = count_if(col("share") < i / n_segments)
        # Segments must be non-empty, since an empty one would leave its bucket unchanged.
        boundaries.append(
            least(greatest(ideal, boundaries[-1] + 1), width - (n_segments - i))
        )
    bucket_boundaries = (
        position_entropy.withColumn("share", cumulative_share)
        .groupBy("bucket")
        .agg(array(*boundaries, width).cast("array<int>").alias("cuts"))
    )
    return members.join(materialize(bucket_boundaries), "bucket")


def _split_into_segments(members: DataFrame, max_distance: int) -> DataFrame:
    """Assign members to one sub-bucket per segment, using the boundaries in ``cuts``.

    ``rest`` is a member's text with the bucket's shared segments removed, and ``width`` is its
    length for the bucket's targets. Probes emit each segment at every feasible offset.
    """
    segment = col("piece")
    width = col("width")
    rest = col("rest")
    start = get("cuts", segment)
    end = get("cuts", segment + 1)
    length_diff = length(rest) - width
    remaining_edits = max_distance - segment
    shift = _explode_probe_range(
        greatest(-segment, length_diff - remaining_edits),
        least(segment, length_diff + remaining_edits),
    )
    offset = start + col("shift")
    segment_length = end - start
    return (
        members.withColumn("piece", explode(lit(list(range(max_distance + 1)))))
        .withColumn("shift", shift)
        .filter((offset >= 0) & (offset + segment_length <= length(rest)))
        .select(
            "is_probe",
            "text",
            "block",
            xxhash64("bucket", segment, substr(rest, offset + 1, segment_length)).alias(
                "bucket"
            ),
            overlay(rest, lit(""), offset + 1, segment_length).alias("rest"),
            (width - segment_length).alias("width"),
        )
    )


def edit_distance_join(
    probes: DataFrame,
    targets: DataFrame,
    max_distance: int,
    comparisons_per_member: float = COMPARISONS_PER_MEMBER,
) -> DataFrame:
    """Return ``probe_text``, ``target_text`` and ``distance`` for pairs within ``max_distance``.

    Both inputs must have distinct ``text`` and ``block`` rows. ``block`` is the blocking key: only
    texts in the same block are paired.
    """
    members = _with_even_boundaries(
        union_sides(probes, targets)
        .withColumn(
            "slack", _explode_probe_range(lit(-max_distance), lit(max_distance))
        )
        .withColumns({"width": length("text") + col("slack"), "rest": col("text")})
        .filter("width >= 0")
        .withColumn("bucket", xxhash64("block", "width")),
        max_distance + 1,
    )
    final_buckets = []
    can_split = F.min("width") > max_distance
    while True:
        segments = _split_into_segments(members, max_distance)
        unskewed, skewed = split_skewed_buckets(
            segments, comparisons_per_member, can_split
        )
        final_buckets.append(unskewed)
        if skewed is None:
            break
        members = _with_adaptive_boundaries(skewed, max_distance + 1)
    distance = levenshtein("probe_text", "target_text", max_distance)
    return (
        join_sides(union_all(*final_buckets), ["bucket", "block"], "text", "rest")
        .filter(levenshtein("probe_rest", "target_rest", max_distance) >= 0)
        .select("block", "probe_text", "target_text")
        .distinct()
        .withColumn("distance", pushdown_barrier(distance))
        .filter("distance >= 0")
    )
