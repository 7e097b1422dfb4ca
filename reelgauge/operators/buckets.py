"""Helpers for similarity join candidate buckets, in which each row is a probe or a target."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count_if, lit

from reelgauge.operators.joins import fits_broadcast
from reelgauge.storage.lineage import materialize, materialize_and_count

# A bucket is skewed when joining its two sides takes more than this many comparisons per member.
COMPARISONS_PER_MEMBER = 128


def split_skewed_buckets(
    members: DataFrame, comparisons_per_member: float, can_split: Column | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of non-skewed buckets and the rows of skewed buckets (None if there are none).

    ``members`` must have ``bucket`` and ``is_probe`` columns. Non-skewed buckets can be compared in
    linear time; skewed ones need a finer key first. A bucket is treated as non-skewed if the
    aggregate ``can_split`` is false or either side is empty.

    Only the few skewed bucket keys are joined back, so the split avoids shuffling ``members``.
    """
    members = materialize(members)
    is_probe = col("is_probe")
    # Both sides of a skewed bucket exceed the threshold, so counting one side prunes most buckets.
    target_counts = members.filter(~is_probe).groupBy("bucket").count()
    large_buckets = _materialize_buckets(
        target_counts.filter(col("count") > comparisons_per_member)
    )
    if large_buckets is None:
        return members, None

    n_probes, n_targets = (
        count_if(side).cast("double") for side in (is_probe, ~is_probe)
    )
    is_skewed = n_probes * n_targets > comparisons_per_member * (n_probes + n_targets)
    if can_split is not None:
        is_skewed &= can_split
    buckets = (
        members.join(large_buckets, "bucket", "semi")
        .groupBy("bucket")
        .agg(is_skewed.alias("crowded"))
    )
    skewed_buckets = _materialize_buckets(buckets.filter("crowded"))
    if skewed_buckets is None:
        return members, None
    return members.join(skewed_buckets, "bucket", "anti"), members.join(
        skewed_buckets, "bucket", "semi"
    )


def _materialize_buckets(buckets: DataFrame) -> DataFrame | None:
    """Materialize the ``bucket`` keys, with a broadcast hint if they fit. Return None if empty."""
    bucket_keys, n_buckets = materialize_and_count(buckets.select("bucket"))
    if not n_buckets:
        return None
    return broadcast(bucket_keys) if fits_broadcast(n_buckets) else bucket_keys


def select_side(
    members: DataFrame, side: str, keys: list[str], *columns: str
) -> DataFrame:
    """Select the ``probe`` or ``target`` rows, prefixing ``columns`` with the side's name."""
    side_df = members.filter(col("is_probe") == (side == "probe"))
    return side_df.select(*keys, *columns).toDF(
        *keys, *(f"{side}_{name}" for name in columns)
    )


def join_sides(members: DataFrame, keys: list[str], *columns: str) -> DataFrame:
    """Join probes to targets on ``keys``, prefixing ``columns`` with ``probe_`` and ``target_``."""
    probes, targets = (
        select_side(members, side, keys, *columns) for side in ("probe", "target")
    )
    return probes.join(targets, keys)


def union_sides(probes: DataFrame, targets: DataFrame) -> DataFrame:
    return probes.withColumn("is_probe", lit(True)).unionByName(
        targets.withColumn("is_probe", lit(False))
    )
