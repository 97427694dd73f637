"""Graph analysis jobs over the road network."""

from pyspark.sql import DataFrame, SparkSession

from roadtick.network import demand, routing, structure
from roadtick.sources.tables import read_table, read_tables


def fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute travel times at observed speeds from the end of the busiest link to every reachable node."""
    return routing.compute_times_from_busiest_link(
        *read_tables(spark, data_dir, "raw_positions", "road_links")
    )


def route_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each completed trip's length with the shortest path between its endpoints."""
    return routing.compute_route_detours(
        *read_tables(spark, data_dir, "trajectories", "road_links")
    )


def track_path_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the links that vehicles traversed during reporting gaps."""
    return routing.repair_tracks(
        *read_tables(spark, data_dir, "raw_positions", "road_links")
    )


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly connected components, which reveal one-way dead ends and disconnected areas."""
    return structure.find_strongly_connected_components(
        *read_tables(spark, data_dir, "road_links", "road_nodes")
    )


def congestion_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group congested links into clusters for each minute."""
    return structure.find_congestion_clusters(
        *read_tables(spark, data_dir, "stored_link_stats", "road_links")
    )


def link_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each link's PageRank over the observed turns."""
    return structure.compute_link_pagerank(read_table(spark, data_dir, "raw_positions"))


def demand_link_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute link loads by assigning all planned demand to shortest paths."""
    return demand.compute_link_loads(
        *read_tables(spark, data_dir, "demands", "road_links")
    )


def demand_from_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate planned demand so that its link loads fit the stored link counts."""
    demands, stats, links = read_tables(
        spark, data_dir, "demands", "stored_link_stats", "road_links"
    )
    return demand.fit_to_counts(
        demands, demand.estimate_vehicle_counts(stats, links), links
    )


def demand_from_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate planned demand to roadside counter readings, corrected for outages."""
    demands, readings, links = read_tables(
        spark, data_dir, "demands", "link_counts", "road_links"
    )
    return demand.fit_to_counts(
        demands, demand.aggregate_counter_readings(readings), links
    )
