"""Congestion metrics: episodes, queue lengths, signal performance and travel times."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, percentile, pmod

from roadtick.functions.clock import elapsed_seconds, floor_time
from roadtick.functions.measures import is_standing
from roadtick.operators import link_stats
from roadtick.operators.joins import lookup_join
from roadtick.operators.roads import filter_within_link_bounds, get_signal_approaches
from roadtick.operators.tracks import deduplicate_observations, extract_link_traversals


def find_congested_minutes(
    stats: DataFrame, links: DataFrame, speed_ratio_threshold: float
) -> DataFrame:
    """Return link-minutes with mean speed below ``speed_ratio_threshold`` of free flow, joined to link attributes."""
    minute_stats = link_stats.aggregate_per_minute(stats).join(links, "link")
    return minute_stats.filter(
        col("vspeed") < col("free_flow_speed") * speed_ratio_threshold
    )


def find_congestion_episodes(
    stats: DataFrame, links: DataFrame, speed_ratio_threshold: float = 0.25
) -> DataFrame:
    """Group each link's consecutive congested minutes into episodes, with total vehicle count and lowest mean speed."""
    # Each window partition has one row per minute, regardless of the link's traffic volume.
    row_number = F.row_number().over(Window.partitionBy("link").orderBy("minute"))
    return (
        find_congested_minutes(stats, links, speed_ratio_threshold)
        .withColumn("episode", col("minute") - row_number)
        .groupBy("link", "episode")
        .agg(
            F.min("minute").alias("start_minute"),
            F.max("minute").alias("end_minute"),
            F.sum("vcount").alias("sum_count"),
            F.min("vspeed").alias("worst_speed"),
        )
        .drop("episode")
    )


def compute_travel_times(positions: DataFrame) -> DataFrame:
    """Compute the mean, median and 95th percentile travel time per link, in seconds."""
    # An exact percentile is cheap here: it keeps one counter per distinct value, and travel times are whole seconds.
    summary = (
        extract_link_traversals(positions)
        .groupBy("link")
        .agg(
            count("*").alias("n_visits"),
            avg("seconds").alias("mean_seconds"),
            percentile("seconds", [0.5, 0.95]).alias("q"),
        )
    )
    return summary.selectExpr(
        "link",
        "n_visits",
        "mean_seconds",
        "q[0] AS median_seconds",
        "q[1] AS p95_seconds",
    )


def queue_lengths(positions: DataFrame, links: DataFrame) -> DataFrame:
    """Compute the peak number of stopped vehicles and the maximum queue length per link and minute.

    Queue length is measured back from the end of the link.
    """
    stopped = deduplicate_observations(positions, "link", "position", "speed").filter(
        is_standing()
    )
    queues = (
        filter_within_link_bounds(
            stopped, links, skewed_like=positions.filter(is_standing())
        )
        .groupBy("link", "time")
        .agg(count("*").alias("size"), expr("max(length - position) AS reach"))
    )
    return queues.groupBy("link", floor_time("time", 60).alias("minute")).agg(
        F.max("size").alias("max_size"),
        expr("min_by(time, struct(-size, time)) AS peak_time"),
        F.max("reach").alias("max_reach"),
    )


def signal_performance(
    positions: DataFrame, links: DataFrame, nodes: DataFrame, run_start: datetime
) -> DataFrame:
    """Count total and stopped observations in the green and red phases of each signalled approach."""
    approaches = get_signal_approaches(links, nodes)
    observations = lookup_join(
        deduplicate_observations(positions, "link", "speed"),
        approaches,
        ["link"],
        skewed_like=positions,
    )
    is_green = pmod(
        elapsed_seconds("time", run_start) - col("green_from"), "cycle"
    ) < col("green_seconds")
    with_phase = observations.select(
        "link", "node", is_green.alias("green"), is_standing().alias("standing")
    )
    # Add a null-phase row per approach so that approaches with no observations get zero counts.
    return (
        with_phase.unionByName(
            approaches.select("link", "node"), allowMissingColumns=True
        )
        .groupBy("link", "node")
        .agg(
            expr("count_if(green) AS n_green"),
            expr("count_if(NOT green) AS n_red"),
            expr("count_if(standing AND green) AS stopped_green"),
            expr("count_if(standing AND NOT green) AS stopped_red"),
        )
    )
