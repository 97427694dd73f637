"""Shortest-path analyses of observed traffic: travel times, detours and track repair."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, desc_nulls_last, expr

from roadtick.analytics.trips import TRIP_ORDER, get_finished_trips, select_trip_rows
from roadtick.functions.measures import safe_divide
from roadtick.network.paths import PAIR_KEY, PathSearch
from roadtick.network.propagation import Graph, propagate_min_labels
from roadtick.operators.joins import lookup_join
from roadtick.operators.ordering import sum_collapsed_sequence
from roadtick.operators.roads import get_drivable_links, select_road_attributes
from roadtick.operators.tracks import (
    deduplicate_observations,
    get_observations,
    with_neighbours,
)
from roadtick.sources.workspace import materialize


def compute_times_from_busiest_link(
    positions: DataFrame, links: DataFrame
) -> DataFrame:
    """Compute the minimum travel time from the end of the most observed link to every reachable node.

    Each link uses its mean observed speed, falling back to free-flow speed if the mean is missing or not positive.
    """
    link_speeds = (
        get_observations(positions)
        .groupBy("link")
        .agg(count("*").alias("n_obs"), avg("speed").alias("speed"))
    )
    roads = select_road_attributes(
        links, "from_node", "to_node", "length", "free_flow_speed"
    )
    roads = materialize(roads.join(link_speeds, "link", "left"))
    link_seconds = safe_divide("length", expr("if(speed > 0, speed, free_flow_speed)"))
    edges = roads.filter("length > 0").select(
        col("from_node").alias("node"),
        col("to_node").alias("next_node"),
        link_seconds.alias("link_seconds"),
    )
    source = (
        roads.orderBy(desc_nulls_last("n_obs"), "link")
        .limit(1)
        .selectExpr("to_node AS node", "0D AS seconds")
    )
    return propagate_min_labels(
        Graph(edges.dropna()), source, {"seconds": "seconds + link_seconds"}
    )


def compute_route_detours(export: DataFrame, links: DataFrame) -> DataFrame:
    """Compare each finished trip's route length with the shortest path from its origin to its destination."""
    roads = get_drivable_links(links)
    trip_links = lookup_join(
        select_trip_rows(export).select("name", *TRIP_ORDER, "link"),
        roads.select("link", "length"),
        ["link"],
    )
    route_lengths = sum_collapsed_sequence(
        trip_links, "name", TRIP_ORDER, "link", "length", "route_length"
    )
    endpoints = get_finished_trips(export).selectExpr(
        "name", "origin AS orig", "destination AS dest"
    )
    trips = materialize(
        endpoints.join(route_lengths, "name", "left").fillna({"route_length": 0.0})
    )

    shortest_paths = PathSearch(
        roads.withColumnRenamed("length", "cost"), trips.select(PAIR_KEY).distinct()
    ).cheapest()
    return lookup_join(trips, shortest_paths, PAIR_KEY, "left").select(
        "name",
        col("orig").alias("origin"),
        col("dest").alias("destination"),
        "route_length",
        col("cost").alias("shortest_length"),
        safe_divide("route_length", "cost").alias("detour_ratio"),
    )


def repair_tracks(
    positions: DataFrame, links: DataFrame, max_gap: int = 90
) -> DataFrame:
    """Find the shortest connecting path wherever consecutive observations in a track are on non-adjacent links."""
    roads = get_drivable_links(links)
    tracks = lookup_join(
        deduplicate_observations(positions, "link"),
        roads.drop("length"),
        ["link"],
        skewed_like=positions,
    )
    gaps = materialize(
        with_neighbours(tracks, max_gap)
        .filter("next_link <> link AND next_from_node <> to_node")
        .selectExpr(
            "name",
            "time",
            "link",
            "next_link",
            "to_node AS orig",
            "next_from_node AS dest",
        )
    )
    search = PathSearch(
        roads.withColumnRenamed("length", "cost"),
        gaps.select(PAIR_KEY).distinct(),
        keep_links=True,
    )
    return lookup_join(gaps, search.cheapest(), PAIR_KEY, "left").selectExpr(
        "name",
        "time",
        "link AS from_link",
        "next_link AS to_link",
        "cost AS missing_length",
        "links AS missing_links",
    )
