"""Find the few repeated keys in a very large set of postings, using only Spark SQL functions.

A shuffled row costs several times as much as a posting's two integers. Each posting is therefore
packed into one long, with the key in the high bits and the node in the low bits, and shuffled in an
array per bucket. Sorting the array makes equal keys adjacent, and each run of equal keys is
extracted and stored as one posting list.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    lit,
    row_number,
    shiftright,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from reelgauge.functions.evaluation import pushdown_barrier
from reelgauge.session import changed_settings
from reelgauge.storage.lineage import materialize

_BUCKETS_PER_TASK = 4
_ABOVE_ALL_COUNTS = 1 << 62
_MIN_HOT_NODES, _MAX_HOT_KEYS = 3, 10_000
# Lookahead sizes: scan the smallest one that contains the run, or else the rest of the bucket.
_RUN_BOUNDS = (2, 3, 4, 8, 16, 64, 512, 8192)


@contextmanager
def even_tasks(spark: SparkSession, n_tasks: int) -> Iterator[None]:
    """Temporarily use ``n_tasks`` shuffle partitions and one input partition per file.

    By default, Spark sizes partitions by compressed bytes, a poor predictor of the posting count.
    """
    settings = {
        "spark.sql.shuffle.partitions": str(n_tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.openCostInBytes": spark.conf.get(
            "spark.sql.files.maxPartitionBytes"
        ),
    }
    with changed_settings(spark, settings):
        yield


def with_hot_ranks(
    postings: DataFrame, sample: DataFrame, n_nodes: int, n_tasks: int
) -> DataFrame:
    """Add a ``hot_rank``, by descending frequency, to keys found in several nodes of ``sample``.

    The sample is a bounded subset of the postings, read from ``n_tasks`` files.
    """
    node_bits = n_nodes.bit_length()
    most_frequent_first = (desc("count"), "key")
    unranked = sample.withColumn("hot_rank", lit(None))
    with _packed_posting_lists(unranked, node_bits, n_tasks) as posting_lists:
        hot_keys = materialize(
            posting_lists.select(
                "key", pushdown_barrier(size(array_distinct("nodes"))).alias("count")
            )
            .filter(col("count") >= _MIN_HOT_NODES)
            .orderBy(*most_frequent_first)
            .limit(_MAX_HOT_KEYS)
            .select("key", row_number().over(Window.orderBy(*most_frequent_first)))
            .toDF("hot_key", "hot_rank")
        )
    join_condition = shiftright("key", node_bits) == col("hot_key")
    return postings.join(broadcast(hot_keys), join_condition, "left").drop("hot_key")


def find_repeated_postings(
    postings: DataFrame, n_nodes: int, n_tasks: int
) -> DataFrame:
    """Return ``key``, ``node`` and ``count`` for each posting whose key occurs in multiple nodes.

    ``postings`` come from ``n_tasks`` files, and each file's postings must fit in memory. They have
    a hashed ``key`` and a ``node`` in [0, ``n_nodes``). Keys too frequent for one task have a 1-based
    ``hot_rank``. Instead of being counted, they get sentinel counts above all others, in rank order.

    Output keys are reassigned. Keys with identical posting lists are merged into one, and
    ``n_keys`` records how many were merged.
    """
    with _packed_posting_lists(
        postings, n_nodes.bit_length(), n_tasks
    ) as posting_lists:
        posting_lists = materialize(posting_lists.drop("key"))
    merged = (
        posting_lists.filter(
            "hot_rank IS NOT NULL OR nodes[0] != element_at(nodes, -1)"
        )
        .groupBy("hot_rank", "nodes")
        .agg(F.count("*").alias("n_keys"))
    )
    key = coalesce("hot_rank", xxhash64("nodes"))
    count = coalesce(_ABOVE_ALL_COUNTS - col("hot_rank"), size("nodes"))
    keyed = merged.select(
        pushdown_barrier(key).alias("key"), "nodes", count.alias("count"), "n_keys"
    )
    return keyed.select("key", explode("nodes").alias("node"), "count", "n_keys")


@contextmanager
def _packed_posting_lists(
    postings: DataFrame, node_bits: int, n_tasks: int
) -> Iterator[DataFrame]:
    """Yield all buckets' posting lists. Materialize them inside the block, so its settings apply."""
    n_buckets = _BUCKETS_PER_TASK * n_tasks
    node_mask = f"{2**node_bits - 1}L"
    bucket_sql = (
        f"if(hot_rank IS NULL, pmod(key, {n_buckets}), -1 - node % {n_buckets})"
    )
    posting_sql = (
        f"coalesce(shiftleft(bigint(hot_rank), {node_bits}), key & ~{node_mask}) | node"
    )
    buckets = (
        postings.selectExpr(f"int({bucket_sql}) AS bucket", f"{posting_sql} AS posting")
        .groupBy("bucket")
        .agg(collect_list("posting").alias("packed"))
        .select("bucket", pushdown_barrier(sort_array("packed")).alias("packed"))
    )
    spark = postings.sparkSession
    hash_agg_settings = {
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
            2 * n_buckets + 1
        )
    }
    with even_tasks(spark, n_tasks), changed_settings(spark, hash_agg_settings):
        yield _runs(buckets, node_bits)


def _runs(buckets: DataFrame, node_bits: int) -> DataFrame:
    """Extract the ``nodes`` of each repeated or hot ``key`` from the sorted buckets."""

    def key_at(offset: int) -> Column:
        return shiftright(get("packed", col("at") + offset), node_bits)

    key, is_hot = col("key"), col("bucket") < 0
    bounds = (when(~key.eqNullSafe(key_at(n)), n) for n in _RUN_BOUNDS)
    lookahead = F.slice("packed", col("at") + 1, coalesce(*bounds, size("packed")))
    run = F.filter("ahead", lambda posting: shiftright(posting, node_bits) == key)
    nodes = transform(run, lambda posting: posting.bitwiseAND(2**node_bits - 1))
    return (
        buckets.selectExpr("*", "posexplode(packed) AS (at, posting)")
        .withColumn("key", shiftright("posting", node_bits))
        .filter((is_hot | (key == key_at(1))) & ~key.eqNullSafe(key_at(-1)))
        # Without the barrier, each row would carry its whole bucket into the lambda evaluation.
        .select("bucket", "key", pushdown_barrier(lookahead).alias("ahead"))
        .select("key", when(is_hot, key).alias("hot_rank"), nodes.alias("nodes"))
    )
