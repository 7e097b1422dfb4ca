"""Graph algorithms implemented as iterative joins and aggregations.

Each iteration is materialized to shared storage, so losing an executor costs at most one iteration.
Joins run between materialized tables, which lets adaptive query execution (AQE) split the skewed
partitions of high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
)

from reelgauge.operators.groups import union_all
from reelgauge.operators.joins import Salting, fits_broadcast, broadcast_or_salted_join
from reelgauge.storage.lineage import (
    materialize,
    materialize_measured,
    materialize_narrow,
    estimate_task_count,
)


def resolve_chains(pointers: DataFrame) -> DataFrame:
    """Resolve each ``node`` to its root by following its single ``target`` pointer.

    Returns ``node``, the final ``target``, the number of ``hops`` and ``ended``, which is false if
    the path enters a cycle. Pointer jumping doubles the distance covered in each iteration. While
    unresolved acyclic paths remain, every iteration resolves at least one, so an iteration without
    progress means that only cycles are left.
    """
    paths, n_unresolved = materialize_narrow(
        pointers.select(
            "node",
            "target",
            lit(1).cast("bigint").alias("hops"),
            lit(False).alias("ended"),
        )
    )
    n_tasks = estimate_task_count(n_unresolved)
    while n_unresolved:
        next_paths = paths.toDF("target", "next_target", "next_hops", "next_ended")
        extended_paths = (
            paths.filter(~col("ended"))
            .join(next_paths, "target", "left")
            .select(
                "node",
                coalesce("next_target", "target").alias("target"),
                (col("hops") + coalesce("next_hops", lit(0))).alias("hops"),
                coalesce("next_ended", lit(True)).alias("ended"),
            )
        )
        paths, metrics = materialize_measured(
            union_all(extended_paths, paths.filter("ended")),
            n_open=count_if(~col("ended")),
        )
        paths = paths.coalesce(n_tasks)
        if metrics["n_open"] == n_unresolved:
            break
        n_unresolved = metrics["n_open"]
    return paths


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace values in ``column`` using the ``node`` to ``target`` mapping in ``labels``."""
    mapping = labels.select(col("node").alias(column), col("target").alias("_new"))
    relabelled = df.join(mapping, column, "left").withColumn(
        column, coalesce("_new", column)
    )
    return relabelled.select(df.columns)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, direct each edge to its smaller node and deduplicate."""
    return (
        edges.filter(col("node") != col("target"))
        .select(
            greatest("node", "target").alias("node"),
            least("node", "target").alias("target"),
        )
        .distinct()
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the smallest node in it.

    ``edges`` between ``node`` and ``target`` are undirected. Each iteration links every node to its
    smallest neighbour and contracts the resulting trees to their roots, keeping only the edges
    between different trees. The number of nodes with edges at least halves every two iterations.
    """
    remaining_edges, n_edges = materialize_narrow(_canonicalize_edges(edges))
    contractions = []
    while n_edges:
        roots = resolve_chains(
            remaining_edges.groupBy("node").agg(F.min("target").alias("target"))
        )
        contractions.append(roots)
        contracted_edges = relabel(
            relabel(remaining_edges, "node", roots), "target", roots
        )
        remaining_edges, n_edges = materialize_narrow(
            _canonicalize_edges(contracted_edges)
        )
    labelled = nodes.withColumn("component", col("node"))
    for roots in contractions:
        labelled = relabel(labelled, "component", roots)
    return labelled


def pagerank(
    nodes: DataFrame, edges: DataFrame, n_iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` over ``n_iterations``; scores sum to 1.

    ``edges`` are directed from ``node`` to ``target`` and have a ``weight``. A sink (a node without
    outgoing edges) distributes its score uniformly across all nodes. That contribution is tracked
    as a single scalar, separately from the table of contributions received along edges.
    """
    edges = materialize(edges)
    out_weights = edges.groupBy("node").agg(F.sum("weight").alias("outflow"))
    is_sink = col("outflow").isNull()
    nodes, counts = materialize_measured(
        nodes.join(out_weights, "node", "left"),
        nodes=count("*"),
        sinks=count_if(is_sink),
    )
    state = nodes.select("node", lit(0.0).alias("received"))
    if not counts["nodes"]:
        return state.withColumnRenamed("received", "score")

    normalized_edges = edges.join(nodes, "node").select(
        "node", "target", (damping * col("weight") / col("outflow")).alias("share")
    )
    # Zero-weight self-loops keep nodes without incoming edges in the result.
    self_loops = nodes.select(
        "node",
        col("node").alias("target"),
        lit(0.0).alias("share"),
        is_sink.alias("is_sink"),
    )
    transitions = materialize(
        union_all(normalized_edges, self_loops, fill_missing=True)
    )

    base_score = 1 / counts["nodes"]
    sink_inflow = 0.0
    salting = Salting.measure(transitions, "node", spread_by="target")
    with salting.pinned(transitions) as cached_transitions:
        for _ in range(n_iterations):
            scores = state.select("node", (col("received") + base_score).alias("value"))
            contributions = (
                salting.join(cached_transitions, scores)
                .groupBy("target")
                .agg(expr("sum(share * value)"), F.max("is_sink"))
                .toDF("node", "received", "is_sink")
            )
            sink_mass = sink_inflow + base_score * counts["sinks"]
            base_score = (1 - damping + damping * sink_mass) / counts["nodes"]
            state, metrics = materialize_measured(
                contributions, sinks=expr("sum(if(is_sink, received, 0))")
            )
            sink_inflow = metrics["sinks"]
    return state.select("node", (col("received") + base_score).alias("score"))


def bipartite_core(
    edges: DataFrame, left: str, right: str, min_degree: int
) -> DataFrame:
    """Return the bipartite k-core: the largest subgraph with all degrees at least ``min_degree``.

    Only degrees are carried between iterations: removing a node below the threshold decrements
    the degree of each neighbour. ``edges`` should be materialized, as it is reread in each
    iteration but never rewritten.
    """
    adjacency = edges.selectExpr(
        f"stack(2, true, {left}, {right}, false, {right}, {left}) AS (is_left, node, neighbour)"
    )
    node_keys = ["is_left", "node"]
    below_min_degree = col("degree") < min_degree
    counts = adjacency.selectExpr(*node_keys, "1L AS degree", "true AS remains")
    while True:
        degrees, metrics = materialize_measured(
            counts.groupBy(*node_keys)
            .agg(F.sum("degree").alias("degree"), F.max("remains").alias("remains"))
            .filter("remains"),
            n_weak=count_if(below_min_degree),
        )
        if not metrics["n_weak"]:
            break
        pruned_nodes = degrees.filter(below_min_degree)
        if fits_broadcast(metrics["n_weak"]):
            pruned_nodes = broadcast(pruned_nodes)
        decrements = adjacency.join(pruned_nodes, node_keys, "semi").selectExpr(
            "NOT is_left AS is_left",
            "neighbour AS node",
            "-1L AS degree",
            "false AS remains",
        )
        counts = union_all(degrees.filter(~below_min_degree), decrements)
    left_nodes = degrees.filter("is_left").selectExpr(f"node AS {left}")
    right_nodes = degrees.filter("NOT is_left").selectExpr(f"node AS {right}")
    filtered_edges = broadcast_or_salted_join(edges, left_nodes, left, spread_by=right)
    return broadcast_or_salted_join(
        filtered_edges, right_nodes, right, spread_by=left
    ).select(edges.columns)
