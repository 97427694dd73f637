"""Graph analysis of the road network: connected components, congestion clusters and link PageRank."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from roadtick.analytics.congestion import find_congested_minutes
from roadtick.analytics.junctions import compute_turn_shares
from roadtick.network.propagation import (
    Graph,
    sum_damped_walk_weights,
    propagate_min_labels,
)
from roadtick.operators.joins import lookup_join
from roadtick.sources.workspace import materialize


def find_strongly_connected_components(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Assign each node to its strongly connected component, identified by the component's smallest node ID.

    Forward and backward label propagation find each node's highest-ranked ancestor and descendant. If they
    are the same node, that node is the component's pivot. Nodes with different label pairs cannot share a
    component, so the edges between them are dropped and the process repeats on the remaining graph.
    High-degree nodes rank highest, which resolves the large components first.
    """
    edges = links.selectExpr("from_node AS node", "to_node AS next_node")
    all_nodes = nodes.select("node").union(
        edges.selectExpr("explode(array(node, next_node))")
    )
    assignments = [all_nodes.selectExpr("node", "CAST(null AS string) AS pivot")]

    edges = edges.filter("node <> next_node").distinct()
    while not (seeds := _pivot_candidates(edges)).isEmpty():
        directions = "stack(2, true, node, next_node, false, next_node, node) AS (forward, node, next_node)"
        labels = propagate_min_labels(
            Graph(edges.selectExpr(directions), layer=["forward"]),
            seeds,
            {"rank": "rank"},
        )
        label_pairs = materialize(
            labels.groupBy("node").agg(
                expr("min(rank.node) FILTER (WHERE forward) AS upstream"),
                expr("min(rank.node) FILTER (WHERE NOT forward) AS downstream"),
            )
        )
        assignments.append(
            label_pairs.filter("upstream = downstream").select("node", "upstream")
        )
        unassigned = label_pairs.filter("upstream <> downstream")
        targets = unassigned.withColumnRenamed("node", "next_node")
        edges = materialize(
            lookup_join(
                lookup_join(edges, unassigned, ["node"]), targets, targets.columns
            ).select("node", "next_node")
        )

    node_pivots = (
        reduce(DataFrame.union, assignments)
        .groupBy("node")
        .agg(expr("coalesce(max(pivot), node) AS pivot"))
    )
    node_pivots = materialize(node_pivots)
    components = node_pivots.groupBy("pivot").agg(
        F.min("node").alias("component"), count("*").alias("n_nodes")
    )
    return lookup_join(node_pivots, components, ["pivot"]).drop("pivot")


def _pivot_candidates(edges: DataFrame) -> DataFrame:
    """Return ranked forward and backward seeds for nodes that could be on a cycle (nonzero in- and out-degree)."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, next_node, 0, 1) AS (node, n_out, n_in)"
    )
    degrees = endpoints.groupBy("node").agg(
        expr("least(sum(n_in), sum(n_out)) AS ways"), count("*").alias("degree")
    )
    # Break ties by hash; ordering by node ID would remove only one node per iteration from a one-way chain.
    rank = "struct(-degree AS degree, xxhash64(node) AS lot, node) AS rank"
    return materialize(
        degrees.filter("ways > 0").selectExpr(
            "explode(array(true, false)) AS forward", "node", rank
        )
    )


def find_congestion_clusters(
    stats: DataFrame, links: DataFrame, speed_ratio: float = 0.5
) -> DataFrame:
    """Cluster each minute's congested links into weakly connected components."""
    congested = find_congested_minutes(stats, links, speed_ratio)
    directions = "stack(2, true, from_node, to_node, false, to_node, from_node) AS (forward, node, next_node)"
    graph = Graph(
        congested.selectExpr("minute", "link", "length", directions), layer=["minute"]
    )
    seeds = graph.edges.groupBy("minute", "node").agg(F.min("link").alias("cluster"))
    clusters = propagate_min_labels(graph, seeds, {"cluster": "cluster"})

    members = materialize(
        lookup_join(graph.edges.filter("forward"), clusters, ["minute", "node"])
    )
    sizes = members.groupBy("minute", "cluster").agg(
        count("*").alias("n_links"), F.sum("length").alias("total_length")
    )
    return lookup_join(members, sizes, ["minute", "cluster"]).select(
        "minute", "link", "cluster", "n_links", "total_length"
    )


def compute_link_pagerank(
    positions: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute each link's PageRank over the observed turns, to within a relative ``tolerance``.

    Teleportation and dangling-node mass are distributed uniformly, which only scales the solution. A link's
    score is therefore proportional to the damped sum of all walks ending on it, so no iteration needs a
    global aggregation.
    """
    graph = Graph(
        compute_turn_shares(positions).selectExpr(
            "from_link AS node", "to_link AS next_node", "share"
        )
    )
    all_links = graph.edges.selectExpr(
        "explode(array(node, next_node)) AS node"
    ).distinct()
    walk_weights = sum_damped_walk_weights(
        graph, all_links, "share", damping, tolerance
    )
    score = col("total") / walk_weights.select(F.sum("total")).scalar()
    return walk_weights.select(col("node").alias("link"), score.alias("score"))
