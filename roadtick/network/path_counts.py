"""Shortest-path counting for legs, each from a ``source`` to a ``target``.

An edge from ``node`` to ``next_node`` is *tight* for a source if it lies on a shortest path from that source.
``ways`` is the edge's multiplicity, the number of paths its ``link`` represents. Paths are counted without being
enumerated, by multiplying the number of paths into a link by the number onward from it. The output has one row
per leg with its ``n_paths``, plus one row per leg and ``link`` with that link's ``share``.
"""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from roadtick.network.propagation import Graph, sum_walk_weights
from roadtick.operators.joins import lookup_join

LEG_KEY = ["source", "target"]

_PATH_COUNT_SCHEMA = (
    "source string, target string, n_paths double, link string, share double"
)
_BIDIRECTIONAL_EDGES_SQL = "stack(2, true, node, next_node, false, next_node, node) AS (forward, node, next_node)"


def count_by_hops(tight_edges: DataFrame, legs: DataFrame) -> DataFrame:
    """Count paths for sources of any size, at the cost of joining all their tight edges on every hop."""
    # Count forward from each source and backward from each target in one traversal, using two graph layers.
    graph = Graph(
        tight_edges.selectExpr("source", "link", "ways", _BIDIRECTIONAL_EDGES_SQL),
        layer=["source", "forward"],
    )
    endpoints_sql = "stack(2, true, source, source, false, target, target) AS (forward, target, node)"
    counts = sum_walk_weights(
        graph, legs.selectExpr("source", endpoints_sql).distinct(), "ways"
    )

    forward_counts = counts.where("forward").selectExpr(
        "source", "node AS next_node", "total AS paths_to"
    )
    backward_counts = counts.where("NOT forward")
    leg_paths = backward_counts.where("node = source").selectExpr(
        *LEG_KEY, "total AS n_paths"
    )
    leg_edges = graph.follow(backward_counts.withColumn("active", lit(True))).where(
        "next_node IS NOT NULL"
    )
    visited = backward_counts.selectExpr("source", "node AS next_node")
    leg_edges = lookup_join(
        leg_edges, forward_counts, ["source", "next_node"], skewed_like=visited
    ).join(leg_paths, LEG_KEY)
    shares = leg_edges.selectExpr(
        *LEG_KEY, "link", "paths_to * ways * total / n_paths AS share"
    )
    return leg_paths.unionByName(shares, allowMissingColumns=True)


def count_paths_in_batches(
    tight_edges: DataFrame, legs: DataFrame, n_batches: int
) -> DataFrame:
    """Count paths for small sources in hash-partitioned pandas batches, with one shuffle regardless of hop count."""

    def count_walks(
        start_nodes: pd.Series, edges: pd.DataFrame, from_col: str, to_col: str
    ) -> pd.DataFrame:
        frontier = pd.DataFrame(
            {"walk": start_nodes.index, "place": start_nodes.to_numpy(), "total": 1.0}
        )
        hop_counts = []
        adjacency = edges[[from_col, to_col, "ways"]].set_axis(
            ["place", "there", "ways"], axis=1
        )
        while len(frontier):
            hop_counts.append(frontier)
            expanded = frontier.merge(adjacency, on="place")
            expanded = expanded.assign(
                place=expanded.there, total=expanded.total * expanded.ways
            )
            frontier = expanded.groupby(["walk", "place"], as_index=False).total.sum()
        return (
            pd.concat(hop_counts).groupby(["walk", "place"], as_index=False).total.sum()
        )

    def count_batch(edges: pd.DataFrame, batch_legs: pd.DataFrame) -> pd.DataFrame:
        # Give each (source, node) an integer ID, used as ``place``, to keep the sources' subgraphs separate.
        node_cols = [
            (edges, "node"),
            (edges, "next_node"),
            (batch_legs, "source"),
            (batch_legs, "target"),
        ]
        nodes = pd.concat(
            {
                name: pd.DataFrame({"source": pdf.source, "node": pdf[name]})
                for pdf, name in node_cols
            }
        )
        node_ids = nodes.groupby(["source", "node"], sort=False).ngroup()
        for pdf, name in node_cols:
            pdf[f"at_{name}"] = node_ids[name] if len(pdf) else 0

        forward_counts = (
            count_walks(
                batch_legs.at_source.drop_duplicates(), edges, "at_node", "at_next_node"
            )
            .set_index("place")
            .total
        )
        batch_legs["n_paths"] = batch_legs.at_target.map(forward_counts)
        backward_counts = count_walks(
            batch_legs.at_target, edges, "at_next_node", "at_node"
        )
        leg_edges = backward_counts.merge(
            edges, left_on="place", right_on="at_next_node"
        )
        leg_edges = leg_edges.join(batch_legs[["target", "n_paths"]], on="walk")
        leg_edges["share"] = (
            leg_edges.at_node.map(forward_counts)
            * leg_edges.ways
            * leg_edges.total
            / leg_edges.n_paths
        )
        return pd.concat(
            [
                batch_legs[[*LEG_KEY, "n_paths"]].dropna(),
                leg_edges[[*LEG_KEY, "link", "share"]].dropna(subset="share"),
            ]
        )

    batch_id = pmod(xxhash64("source"), lit(n_batches)).alias("batch")
    edge_batches = tight_edges.select(
        batch_id, "source", "node", "next_node", "link", "ways"
    ).groupBy("batch")
    return edge_batches.cogroup(
        legs.select(batch_id, *LEG_KEY).groupBy("batch")
    ).applyInPandas(count_batch, _PATH_COUNT_SCHEMA)
