"""Distributed connected components for graphs of any size and diameter."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, least

from roadtick.llm.tasks import checkpoint
from roadtick.operators.joins import lookup_join
from roadtick.sources.workspace import release


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest id in its component. Roots themselves have no row.

    ``edges`` has two id columns. Large-star and small-star steps (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014) alternate until every component is a star, so a chain converges in a logarithmic
    number of steps. Neighbours are aggregated to their minimum, never collected into adjacency lists.
    """
    oriented_edges = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("root")
    )
    edges = checkpoint(oriented_edges.filter("node > root").distinct())
    while True:
        # Large-star: connect each node's larger neighbours to its smallest neighbour.
        min_neighbours = (
            edges.groupBy("node")
            .agg(F.min("root").alias("lowest"))
            .withColumnRenamed("node", "root")
        )
        large_star_changes = Observation()
        large_star_edges = lookup_join(
            edges, min_neighbours, ["root"], "left"
        ).selectExpr("node", "coalesce(lowest, root) AS root", "lowest")
        large_star_edges = checkpoint(
            large_star_edges.observe(
                large_star_changes, count("lowest").alias("n")
            ).drop("lowest")
        )
        release(edges)

        # Small-star: connect each node's smaller neighbours to the smallest of them.
        small_star_changes = Observation()
        min_neighbours = large_star_edges.groupBy("node").agg(
            F.min("root").alias("lowest"), F.max("root").alias("highest")
        )
        min_neighbours = checkpoint(
            min_neighbours.observe(
                small_star_changes, expr("count_if(lowest < highest) AS n")
            )
        )
        node_roots = min_neighbours.selectExpr("node", "lowest AS root")
        if not large_star_changes.get["n"] and not small_star_changes.get["n"]:
            release(large_star_edges)
            return node_roots
        edges_to_rewire = lookup_join(
            large_star_edges, min_neighbours.filter("lowest < highest"), ["node"]
        ).filter("root > lowest")
        edges = checkpoint(
            edges_to_rewire.selectExpr("root AS node", "lowest AS root")
            .union(node_roots)
            .distinct()
        )
        release(large_star_edges, min_neighbours)
