"""Traffic analytics jobs for links and junctions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roadtick.analytics import congestion, junctions, links
from roadtick.plans.defaults import QUESTION_SECONDS, RUN_START, Seconds
from roadtick.sources.tables import read_table, read_tables
from roadtick.sources.versioned import SnapshotTable
from roadtick.sources.workspace import new_scratch_path


def busiest_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten links by distinct vehicle count per five-minute window, including ties."""
    return links.find_busiest_links(read_table(spark, data_dir, "raw_positions"))


def unused_links(
    spark: SparkSession, data_dir: str, seconds: Seconds = QUESTION_SECONDS
) -> DataFrame:
    """Return the links with no traffic in a time range, with their previous and next use."""
    return links.find_unused_links(
        *read_tables(spark, data_dir, "road_links", "stored_link_stats"), *seconds
    )


def link_stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate counts and speeds per link and minute, with link and minute subtotals and a network total."""
    return links.roll_up_link_stats(read_table(spark, data_dir, "stored_link_stats"))


def link_flow_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density, speed and flow per link and minute."""
    return links.compute_flow_and_density(
        *read_tables(spark, data_dir, "raw_positions", "road_links")
    )


def time_space_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate speeds along each link into cells of 50 metres by 30 seconds."""
    return links.build_time_space_grid(read_table(spark, data_dir, "raw_positions"))


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the simulated run with the stored observations for each link."""
    return links.compare_with_simulation(
        *read_tables(spark, data_dir, "trajectories", "raw_positions")
    )


def approx_link_vehicles(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Store vehicle sketches per link and period, then estimate distinct vehicle counts at four aggregation levels."""
    sketches = links.build_vehicle_sketches(
        read_table(spark, data_dir, "raw_positions")
    )
    return links.estimate_vehicles(
        SnapshotTable(spark, path or new_scratch_path(spark, "sketches")).replace(
            sketches
        )
    )


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 15th, 50th and 85th percentile speeds for each link."""
    return links.compute_speed_quantiles(read_table(spark, data_dir, "raw_positions"))


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each link's congestion episodes, with their duration and severity."""
    return congestion.find_congestion_episodes(
        *read_tables(spark, data_dir, "stored_link_stats", "road_links")
    )


def link_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical and worst-case travel times for each link."""
    return congestion.compute_travel_times(read_table(spark, data_dir, "raw_positions"))


def queue_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the longest queue of stopped vehicles per link and minute."""
    return congestion.queue_lengths(
        *read_tables(spark, data_dir, "raw_positions", "road_links")
    )


def signal_performance(
    spark: SparkSession, data_dir: str, run_start: datetime = RUN_START
) -> DataFrame:
    """Summarize moving and stopped traffic during green and red phases for each signalized approach."""
    positions, roads, nodes = read_tables(
        spark, data_dir, "raw_positions", "road_links", "road_nodes"
    )
    return congestion.signal_performance(positions, roads, nodes, run_start)


def turn_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the turning movements between links and compute their turn shares."""
    return junctions.count_junction_turns(
        *read_tables(spark, data_dir, "raw_positions", "road_links")
    )


def approx_frequent_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50 most frequent three-link sequences."""
    return junctions.find_frequent_corridors(
        read_table(spark, data_dir, "raw_positions")
    )
