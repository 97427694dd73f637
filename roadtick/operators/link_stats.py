"""Link statistics: vehicle count and mean speed per link and elapsed second.

A tick that spans micro-batches or arrives late produces several partial aggregates in the store. Each holds
a speed sum and count, so partials merge exactly without averaging averages.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from roadtick.functions.clock import elapsed_seconds, timestamp_literal
from roadtick.model import MARKER
from roadtick.operators.tracks import get_observations

HAS_SPEEDS = "speed_n > 0 AND abs(speed_sum) < double('inf')"


def aggregate_per_second(positions: DataFrame, run_start: datetime) -> DataFrame:
    """Aggregate positions per link and elapsed second. ``vcount`` counts reports, not distinct vehicles."""
    return positions.groupBy(
        "link", elapsed_seconds("time", run_start).alias("time")
    ).agg(
        count("*").alias("vcount"),
        avg("speed").alias("vspeed"),
        F.sum("speed").alias("speed_sum"),
        count("speed").alias("speed_n"),
    )


def compute_run_stats(positions: DataFrame, run_start: datetime) -> DataFrame:
    """Compute link statistics for all raw observations at or after ``run_start``."""
    return aggregate_per_second(
        get_observations(positions).filter(col("time") >= timestamp_literal(run_start)),
        run_start,
    )


def drop_marker_stats(stats: DataFrame) -> DataFrame:
    """Drop rows with a null link and rows from start markers that were aggregated as data."""
    return stats.filter(f"link <> '{MARKER}'")


def filter_to_run(stats: DataFrame) -> DataFrame:
    """Return the link statistics at or after the run start, excluding markers."""
    return drop_marker_stats(stats).filter("time >= 0")


def deduplicate_partials(stats: DataFrame) -> DataFrame:
    """Return the run's partial aggregates without the duplicates written by retried batches."""
    return filter_to_run(stats).distinct()


def build_merge_aggregates() -> list[Column]:
    """Build the expressions that merge partial aggregates: ``vcount``, ``vspeed``, ``speed_sum`` and ``speed_n``."""
    speed_sum, speed_n = (
        f"sum({name}) FILTER (WHERE {HAS_SPEEDS})" for name in ("speed_sum", "speed_n")
    )
    return [
        expr("sum(vcount) AS vcount"),
        expr(f"{speed_sum} / {speed_n} AS vspeed"),
        expr(f"{speed_sum} AS speed_sum"),
        expr(f"coalesce({speed_n}, 0) AS speed_n"),
    ]


def merge(stats: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per link and second, counting the input rows in ``n_partials``."""
    return stats.groupBy("link", "time").agg(
        count("*").alias("n_partials"), *build_merge_aggregates()
    )


def compact(stats: DataFrame) -> DataFrame:
    """Deduplicate retried batches and merge the partial aggregates per link and second."""
    return merge(deduplicate_partials(stats))


def aggregate_per_minute(stats: DataFrame) -> DataFrame:
    """Deduplicate retried batches and merge the partial aggregates per link and elapsed ``minute``."""
    return (
        deduplicate_partials(stats)
        .groupBy("link", expr("time DIV 60 AS minute"))
        .agg(*build_merge_aggregates())
    )
