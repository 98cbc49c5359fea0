"""Graph algorithms as iterative joins. Edges are DataFrames with `source` and `target` columns.

Every algorithm runs until convergence. Each iteration is materialized, which truncates the query
plan and limits recomputation after an executor failure to one iteration.
"""

from __future__ import annotations

from functools import reduce
from itertools import count, cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import join_summary
from tallyhouse.scratch import materialize, materialize_counting

# Number of frontiers to union before materializing, which keeps query plans short in deep searches.
_FRONTIERS_PER_TABLE = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, the maximum reachable node (which itself has no row).

    Edges are undirected. The graph is contracted by alternating the large-star and small-star steps
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
    never grows, and a path of length n converges in O(log n) iterations.
    """
    links = materialize(
        edges.filter(F.col("source") != F.col("target")).select(
            F.least("source", "target").alias("low"),
            F.greatest("source", "target").alias("high"),
        )
    )
    unchanged_steps = 0
    for step in cycle((_large_star, _small_star)):
        updated_links = (
            step(links).groupBy("low", "high").agg(F.max("moved").alias("moved"))
        )
        links, changed_count = materialize_counting(updated_links, F.count_if("moved"))
        unchanged_steps = 0 if changed_count else unchanged_steps + 1
        if unchanged_steps == 2:
            break
    return links.select(F.col("low").alias("node"), F.col("high").alias("component"))


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Run a breadth-first search from `origins`.

    Returns each reachable `node`, its distance in `hops`, and its smallest predecessor on a
    shortest path in `via`.
    """
    null_node = F.lit(None).cast(edges.schema["source"].dataType)
    frontier = materialize(
        origins.select("node", F.lit(0).alias("hops"), null_node.alias("via"))
    )
    visited = frontier
    for hops in count(1):
        # The frontier is materialized separately, so the edges are not shuffled while it is small.
        frontier, frontier_size = materialize_counting(
            edges.join(
                frontier.select(F.col("node").alias("source")), "source", "left_semi"
            )
            .groupBy(F.col("target").alias("node"))
            .agg(F.lit(hops).alias("hops"), F.min("source").alias("via"))
            .join(visited, "node", "left_anti")
        )
        if not frontier_size:
            break
        visited = visited.unionByName(frontier)
        if hops % _FRONTIERS_PER_TABLE == 0:
            visited = materialize(visited.hint("rebalance"))
    return visited


def strong_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `component`) rows for strongly connected components of two or more nodes.

    Nodes are ranked in an order independent of the edges, then labelled with their minimum upstream
    and downstream ranks. A node's component is resolved when its two labels are equal. Nodes in the
    same component always share both labels, so edges between nodes with different labels are
    dropped, and the search continues on all remaining subgraphs in parallel.
    """
    edges = materialize(
        _prune_dangling_edges(edges.filter(F.col("source") != F.col("target")))
    )
    nodes = edges.select(F.col("source").alias("node")).distinct()
    hash_ordered = nodes.sortWithinPartitions(F.xxhash64("node"))
    ranks = materialize(
        hash_ordered.withColumn("rank", F.monotonically_increasing_id())
    )
    for endpoint in ("source", "target"):
        edges = edges.join(ranks, edges[endpoint] == ranks["node"]).withColumn(
            endpoint, F.col("rank")
        )
        edges = edges.select("source", "target")
    edges = materialize(edges)
    components = []
    while True:
        min_ranks = _find_min_reachable_ranks(edges)
        is_resolved = F.col("upstream") == F.col("downstream")
        components.append(
            min_ranks.filter(is_resolved).select(
                "rank", F.col("upstream").alias("component")
            )
        )
        subgraphs = min_ranks.filter(~is_resolved).select(
            "rank", F.struct("upstream", "downstream")
        )
        subgraph_edges = (
            edges.join(subgraphs.toDF("source", "source_piece"), "source")
            .join(subgraphs.toDF("target", "target_piece"), "target")
            .filter(F.col("source_piece") == F.col("target_piece"))
            .select("source", "target")
        )
        edges, edge_count = materialize_counting(
            _prune_dangling_edges(materialize(subgraph_edges))
        )
        if not edge_count:
            break
    members = reduce(DataFrame.unionByName, components)
    multi_node_components = (
        members.filter(F.col("rank") != F.col("component"))
        .select("component")
        .distinct()
    )
    cycle_members = join_summary(members, multi_node_components, "component")
    return cycle_members.join(ranks, "rank").select("node", "component")


def _greatest_neighbours(links: DataFrame, node_alias: str) -> DataFrame:
    return links.groupBy(F.col("low").alias(node_alias)).agg(
        F.max("high").alias("greatest")
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to the largest node in its neighbourhood."""
    return join_summary(
        links, _greatest_neighbours(links, "high"), "high", "left"
    ).select(
        "low",
        F.coalesce("greatest", "high").alias("high"),
        F.col("greatest").isNotNull().alias("moved"),
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Reconnect each node and its larger neighbours to the largest of those neighbours."""
    is_changed = F.col("high") != F.col("greatest")
    return join_summary(links, _greatest_neighbours(links, "low"), "low").select(
        F.when(is_changed, F.col("high")).otherwise(F.col("low")).alias("low"),
        F.col("greatest").alias("high"),
        is_changed.alias("moved"),
    )


def _prune_dangling_edges(edges: DataFrame) -> DataFrame:
    """Drop edges whose source has no incoming edge or whose target has no outgoing edge.

    This removes most of the edges in a payment graph.
    """
    with_outgoing = edges.select(F.col("source").alias("target")).distinct()
    with_incoming = edges.select(F.col("target").alias("source")).distinct()
    pruned = join_summary(
        edges.select("source", "target"), with_outgoing, "target", "left_semi"
    )
    return join_summary(pruned, with_incoming, "source", "left_semi")


def _find_min_reachable_ranks(edges: DataFrame) -> DataFrame:
    """Return the minimum `upstream` and `downstream` rank for each `rank`, including itself."""
    bidirectional_edges = edges.selectExpr("true AS forward", "source", "target").union(
        edges.selectExpr("false", "target", "source")
    )
    endpoints = bidirectional_edges.selectExpr(
        "forward", "explode(array(source, target)) AS rank", "source"
    )
    labels = materialize(
        endpoints.groupBy("forward", "rank").agg(
            F.least("rank", F.min("source")).alias("lowest")
        )
    )
    while True:
        # Pointer jumping: also propagate from each node's lowest known rank to converge faster.
        shortcuts = labels.selectExpr("forward", "lowest AS source", "rank AS target")
        messages = (
            bidirectional_edges.union(shortcuts)
            .join(
                labels.selectExpr("forward", "rank AS source", "lowest"),
                ["forward", "source"],
            )
            .selectExpr("forward", "target AS rank", "lowest", "NULL AS known")
        )
        updated = (
            messages.union(labels.selectExpr("forward", "rank", "lowest", "lowest"))
            .groupBy("forward", "rank")
            .agg(F.min("lowest").alias("lowest"), F.min("known").alias("known"))
        )
        labels, changed_count = materialize_counting(
            updated, F.expr("count_if(lowest < known)")
        )
        if not changed_count:
            break
    return materialize(
        labels.groupBy("rank").agg(
            F.min(F.when(F.col("forward"), F.col("lowest"))).alias("upstream"),
            F.min(F.when(~F.col("forward"), F.col("lowest"))).alias("downstream"),
        )
    )
