"""Connect similar nodes in posting lists without an all-pairs comparison.

A list's smallest node is its leader. Lists with the same leader are merged, so that near duplicates
are compared once rather than once per shared key. Members are first compared with their leader,
which connects most of a duplicate group in linear time. After that, only members still outside
their list's largest component are compared with the rest. No edge that could change a component is
missed.

Comparisons are split into tiles of about ``PIECE_ROWS`` probes and targets, whatever the list size.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from reelgauge.operators.graphs import connected_components
from reelgauge.operators.groups import union_all
from reelgauge.operators.joins import Salting, broadcast_or_salted_join
from reelgauge.storage.lineage import (
    materialize,
    materialize_and_count,
    materialize_narrow,
)

PIECE_ROWS = 256
# Sample about this many extra probes from a long list, in case its leader matches no member.
_SCOUTS = 4
_ABOVE_ALL = 2**63 - 1

# Takes probes and targets, each with ``tile``, ``node``, ``component`` and ``rank``. Compares each
# probe with the higher-ranked targets in its tile and returns similar (``node``, ``target``) pairs.
# Pairs may be omitted as long as the connected components stay the same.
CompareFn = Callable[[DataFrame, DataFrame], DataFrame]


def find_shared_postings(
    postings: DataFrame, may_link: Column | bool = True
) -> DataFrame:
    """Return (``key``, ``node``) postings that share a key, with the list's ``count`` and ``leader``.

    ``may_link`` is an aggregate predicate that is false only for lists with no similar pair.
    """
    list_stats = postings.groupBy("key").agg(
        count("*").alias("count"),
        F.min("node").alias("leader"),
        lit(may_link).alias("open"),
    )
    list_stats = materialize(list_stats.filter("count > 1 AND open").drop("open"))
    return Salting.from_counts(list_stats, "key", "node").join(
        postings, list_stats.hint("shuffle_hash")
    )


def link_lists(postings: DataFrame, compare: CompareFn) -> DataFrame:
    """Build edges connecting each list's similar nodes; ``postings`` has ``leader`` and ``node``."""
    merged = materialize(
        postings.filter("node != leader").select("leader", "node").distinct()
    )
    piece_counts = merged.groupBy("leader").agg(
        _count_pieces(count("*")).alias("n_pieces")
    )
    members = broadcast_or_salted_join(
        merged, piece_counts.filter("n_pieces > 1"), "leader", "node", "left"
    )
    members = members.fillna({"n_pieces": 1})

    components = materialize(assign_components(compare(*_build_leader_tiles(members))))
    edges = components.select("node", col("component").alias("target"))
    unresolved, n_unresolved = materialize_and_count(
        _find_multi_component_lists(members, components)
    )
    return (
        union_all(edges, compare(*_build_cross_component_tiles(unresolved)))
        if n_unresolved
        else edges
    )


def assign_components(edges: DataFrame) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has an edge."""
    edges, _ = materialize_narrow(edges)
    nodes = edges.select(explode(array("node", "target")).alias("node")).distinct()
    return connected_components(nodes, edges)


def _count_pieces(n_rows: Column) -> Column:
    return ceil(n_rows / PIECE_ROWS)


def _hash_to_piece(n_pieces: str) -> Column:
    return pmod(xxhash64("node"), n_pieces)


def _explode_piece_ids(n_pieces: str) -> Column:
    return explode(sequence(lit(0), col(n_pieces) - 1))


def _assign_tiles(
    df: DataFrame, component_col: str, rank: Column, *place: str
) -> DataFrame:
    tile = xxhash64("leader", *place).alias("tile")
    rank = rank.cast("bigint").alias("rank")
    return df.select(tile, "node", col(component_col).alias("component"), rank)


def _build_leader_tiles(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    targets = members.withColumn("piece", _hash_to_piece("n_pieces"))
    leaders = (
        targets.select("leader", "piece").distinct().withColumn("node", col("leader"))
    )
    sample_bucket = pmod(xxhash64("leader", "node"), col("n_pieces") * PIECE_ROWS)
    extra_probes = members.filter((col("n_pieces") > 1) & (sample_bucket < _SCOUTS))
    probes = union_all(
        leaders,
        extra_probes.select(
            "leader", "node", _explode_piece_ids("n_pieces").alias("piece")
        ),
    )
    return _assign_tiles(probes, "node", lit(0), "piece"), _assign_tiles(
        targets, "node", lit(1), "piece"
    )


def _find_multi_component_lists(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of multi-component lists, with their component and the list's ``main`` one."""
    labelled = broadcast_or_salted_join(members, components, "node", "leader", "left")
    labelled = labelled.withColumn("component", coalesce("component", "node"))
    list_stats = (
        labelled.groupBy("leader", "component")
        .count()
        .groupBy("leader")
        .agg(
            max_by("component", "count").alias("main"),
            _count_pieces(F.sum("count") - F.max("count")).alias("n_strips"),
        )
    )
    return broadcast_or_salted_join(
        labelled, list_stats.filter("n_strips > 0"), "leader", "node"
    )


def _build_cross_component_tiles(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_outside_main = col("component") != col("main")
    rank = when(is_outside_main, col("component")).otherwise(_ABOVE_ALL)
    probes = members.filter(is_outside_main).withColumns(
        {"strip": _hash_to_piece("n_strips"), "piece": _explode_piece_ids("n_pieces")}
    )
    targets = members.withColumns(
        {"strip": _explode_piece_ids("n_strips"), "piece": _hash_to_piece("n_pieces")}
    )
    return tuple(
        _assign_tiles(side, "component", rank, "strip", "piece")
        for side in (probes, targets)
    )
