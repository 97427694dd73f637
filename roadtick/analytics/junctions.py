"""Turning movements between links and frequently used corridors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc

from roadtick.operators.joins import lookup_join, with_share_of_total
from roadtick.operators.tracks import extract_link_traversals, extract_turns


def compute_turn_shares(positions: DataFrame) -> DataFrame:
    """Count turns per link pair and compute each pair's ``share`` of all turns out of ``from_link``."""
    turns = extract_turns(positions).selectExpr(
        "link AS from_link", "next_link AS to_link"
    )
    counts = turns.groupBy("from_link", "to_link").agg(count("*").alias("n_turns"))
    return with_share_of_total(counts, ["from_link"], "n_turns", "share")


def count_junction_turns(positions: DataFrame, links: DataFrame) -> DataFrame:
    """Return turn counts and shares with the junction ``node``, which is null if the links are not connected."""
    shares = lookup_join(
        compute_turn_shares(positions),
        links.selectExpr("link AS from_link", "to_node"),
        ["from_link"],
        "left",
    )
    shares = lookup_join(
        shares, links.selectExpr("link AS to_link", "from_node"), ["to_link"], "left"
    )
    node_expr = "if(to_node = from_node, to_node, null) AS node"
    return shares.selectExpr("from_link", "to_link", node_expr, "n_turns", "share")


def find_frequent_corridors(positions: DataFrame, top_n: int = 50) -> DataFrame:
    """Return the ``top_n`` most frequently traversed three-link sequences.

    Counts are exact because partial aggregation already reduces the data as much as a heavy-hitter sketch would.
    """
    corridor_cols = ["first_link", "second_link", "third_link"]
    traversals = (
        extract_link_traversals(positions)
        .select("previous_link", "link", "next_link")
        .toDF(*corridor_cols)
    )
    counts = traversals.groupBy(corridor_cols).agg(count("*").alias("approx_passages"))
    return counts.orderBy(desc("approx_passages"), *corridor_cols).limit(top_n)
