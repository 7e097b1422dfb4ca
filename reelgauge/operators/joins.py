"""Broadcast and salted lookup joins for data with skewed join keys."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, desc, expr, lit, pmod, xxhash64

from reelgauge.operators.groups import spread
from reelgauge.storage.lineage import materialize_and_count, materialize_measured

ROWS_PER_SHARD = 500_000
# Caps the broadcast list of salted keys. Any key past the cap has less than 0.01% of the rows
# and is joined unsalted, which gives the same result.
MAX_HOT_KEYS = 10_000
# Approximate number of rows sampled per shard to estimate key frequencies.
_PROBES_PER_SHARD = 1000
MAX_BROADCAST_BYTES = 128 * 2**20
# Upper bound on the hash table footprint of a row with a few numeric columns.
NARROW_ROW_BYTES = 100


def fits_broadcast(n_rows: int, row_bytes: int = NARROW_ROW_BYTES) -> bool:
    """Return whether ``n_rows`` rows of at most ``row_bytes`` each fit the broadcast limit."""
    return n_rows * row_bytes <= MAX_BROADCAST_BYTES


def prepare_join_side(df: DataFrame, extra_bytes: Column | int = 0) -> DataFrame:
    """Materialize the smaller side of a join and add a join hint based on its size.

    Row size is estimated as a few numeric columns plus ``extra_bytes``. A small enough DataFrame is
    broadcast to avoid shuffling the large table. Otherwise, a shuffle hash join avoids sorting it.
    """
    materialized, metrics = materialize_measured(
        df, n_bytes=F.sum(lit(extra_bytes).cast("bigint") + NARROW_ROW_BYTES)
    )
    can_broadcast = (metrics["n_bytes"] or 0) <= MAX_BROADCAST_BYTES
    return materialized.hint("broadcast" if can_broadcast else "shuffle_hash")


@dataclass(frozen=True)
class Salting:
    """Salts each hot value of ``key`` into a number of shards proportional to its row count.

    A row's shard is a hash of ``spread_by``, so it is deterministic across task retries.
    """

    key: str
    spread_by: str
    hot_keys: DataFrame | None

    @classmethod
    def measure(
        cls, df: DataFrame, key: str, spread_by: str, rows_per_shard: int | None = None
    ) -> "Salting":
        """Sample a materialized DataFrame to detect hot keys. Estimates only affect partitioning."""
        rows_per_shard = rows_per_shard or ROWS_PER_SHARD
        samples_per_shard = min(_PROBES_PER_SHARD, rows_per_shard)
        sample_counts = (
            df.sample(samples_per_shard / rows_per_shard, seed=0).groupBy(key).count()
        )
        return cls.from_counts(sample_counts, key, spread_by, samples_per_shard)

    @classmethod
    def from_counts(
        cls,
        counts: DataFrame,
        key: str,
        spread_by: str,
        rows_per_shard: int | None = None,
    ) -> "Salting":
        """Detect hot keys from a DataFrame with a row ``count`` per key."""
        n_shards = ceil(col("count") / (rows_per_shard or ROWS_PER_SHARD))
        hot_keys, n_hot_keys = materialize_and_count(
            counts.select(key, n_shards.alias("_n_shards"))
            .filter("_n_shards > 1")
            .orderBy(desc("_n_shards"), key)
            .limit(MAX_HOT_KEYS)
        )
        return cls(key, spread_by, hot_keys if n_hot_keys else None)

    @property
    def shard_keys(self) -> list[str]:
        """The key columns that partition salted rows into groups small enough for one task."""
        return [self.key] if self.hot_keys is None else [self.key, self._shard]

    def salt(self, df: DataFrame) -> DataFrame:
        """Add the salt column used in ``shard_keys``, if it is needed and not already present."""
        if self.hot_keys is None or self._shard in df.columns:
            return df
        shard = pmod(xxhash64(self.spread_by), "_n_shards")
        return (
            self._with_shard_counts(df).withColumn(self._shard, shard).drop("_n_shards")
        )

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Inner or left join with ``lookup``, replicating its hot-key rows to every shard."""
        if self.hot_keys is not None:
            shards = expr("explode(sequence(0, _n_shards - 1))")
            lookup = self._with_shard_counts(lookup).withColumn(self._shard, shards)
        return (
            self.salt(df)
            .join(lookup, self.shard_keys, how)
            .drop(self._shard, "_n_shards")
        )

    @contextmanager
    def pinned(self, df: DataFrame) -> Iterator[DataFrame]:
        """Cache ``df`` partitioned and sorted by join key, so joins shuffle only the lookup side.

        If an executor is lost, its cached partitions are recomputed from the source.
        """
        keys = self.shard_keys
        cached = spread(self.salt(df), by=keys).sortWithinPartitions(*keys).persist()
        try:
            yield cached
        finally:
            cached.unpersist()

    @property
    def _shard(self) -> str:
        return f"_{self.key}_shard"

    def _with_shard_counts(self, df: DataFrame) -> DataFrame:
        return df.join(broadcast(self.hot_keys), self.key, "left").fillna(
            {"_n_shards": 1}
        )


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Join a materialized DataFrame to a lookup table with one row per key, salting hot keys."""
    return Salting.measure(df, key, spread_by).join(df, lookup)


def broadcast_or_salted_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join to a narrow lookup table, using a broadcast join if it fits and salting otherwise."""
    lookup, n_lookup_rows = materialize_and_count(lookup)
    if fits_broadcast(n_lookup_rows):
        return df.join(broadcast(lookup), key, how)
    return Salting.measure(df, key, spread_by).join(df, lookup, how)
