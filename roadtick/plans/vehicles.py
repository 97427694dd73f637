"""Vehicle-level and trip-level analytics jobs."""

from pyspark.sql import DataFrame, SparkSession

from roadtick.analytics import trips, vehicles
from roadtick.sources.tables import read_table, read_tables


def vehicle_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's links and positions in order."""
    return vehicles.build_full_tracks(read_table(spark, data_dir, "raw_positions"))


def driven_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's distance from actual link lengths, including revisits."""
    return vehicles.compute_driven_distance(
        *read_tables(spark, data_dir, "raw_positions", "road_links")
    )


def vehicle_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the intervals in which each vehicle was stationary."""
    return vehicles.detect_stops(read_table(spark, data_dir, "raw_positions"))


def driving_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count speeding and hard braking events per vehicle."""
    return vehicles.count_driving_events(
        *read_tables(spark, data_dir, "raw_positions", "road_links")
    )


def closing_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect rear-end conflicts with a time to collision of under five seconds."""
    return vehicles.closing_conflicts(read_table(spark, data_dir, "raw_positions"))


def track_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tracks with missing ticks interpolated."""
    return vehicles.fill_gaps(read_table(spark, data_dir, "raw_positions"))


def network_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map coordinates of every active vehicle at each minute boundary."""
    return vehicles.build_map_snapshots(
        *read_tables(spark, data_dir, "raw_positions", "road_links", "road_nodes")
    )


def probe_vehicle_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full tracks for a deterministic 10% sample of vehicles."""
    return vehicles.sample_probe_vehicles(read_table(spark, data_dir, "raw_positions"))


def trip_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per trip in the export, with its state and timing."""
    return trips.summarize_trips(read_table(spark, data_dir, "trajectories"))


def od_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip counts and travel times per origin-destination pair."""
    return trips.build_od_matrix(read_table(spark, data_dir, "trajectories"))


def route_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's share of trips per origin-destination pair."""
    return trips.compute_route_shares(read_table(spark, data_dir, "trajectories"))


def demand_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare planned and actual departures per node pair and five-minute window."""
    return trips.demand_served(*read_tables(spark, data_dir, "demands", "trajectories"))
