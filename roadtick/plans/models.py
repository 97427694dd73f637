"""Machine learning jobs. Predictive models are trained only on the early part of the run."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roadtick.models import forecasts, incidents, link_behaviour, turning
from roadtick.plans.defaults import (
    SPEED_TRAINING_MINUTES,
    TRIP_TRAINING_SECONDS,
    TURN_TRAINING_END,
)
from roadtick.sources.tables import read_table, read_tables


def link_speed_forecast(
    spark: SparkSession, data_dir: str, train_minutes: int = SPEED_TRAINING_MINUTES
) -> DataFrame:
    """Forecast each link's mean speed one minute ahead and return predicted and actual values."""
    stats, links = read_tables(spark, data_dir, "stored_link_stats", "road_links")
    return forecasts.forecast_link_speeds(stats, links, train_minutes)


def trip_time_prediction(
    spark: SparkSession, data_dir: str, train_seconds: int = TRIP_TRAINING_SECONDS
) -> DataFrame:
    """Predict each trip's travel time from its route and departure, and return predicted and actual values."""
    export, links = read_tables(spark, data_dir, "trajectories", "road_links")
    return forecasts.predict_trip_times(export, links, train_seconds)


def next_link_prediction(
    spark: SparkSession, data_dir: str, train_until: datetime = TURN_TRAINING_END
) -> DataFrame:
    """Predict each vehicle's next link and return predicted and actual values."""
    return turning.predict_next_links(
        read_table(spark, data_dir, "raw_positions"), train_until
    )


def speed_spacing_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit speed as a function of spacing to the vehicle ahead, per link."""
    return link_behaviour.fit_speed_to_spacing(
        read_table(spark, data_dir, "raw_positions")
    )


def link_speed_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster links into four traffic classes by speed distribution."""
    return link_behaviour.cluster_by_speed(read_table(spark, data_dir, "raw_positions"))


def incident_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect slowdowns not explained by a link's baseline, traffic signal or inflow."""
    return incidents.detect_incidents(
        *read_tables(spark, data_dir, "stored_link_stats", "road_links", "road_nodes")
    )
