"""The three standard report queries: least busy links, fastest links and longest routes.

All results include ties, and all time ranges are inclusive.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, expr, lit, when

from roadtick.functions.clock import floor_time
from roadtick.model import LINK_LENGTH
from roadtick.operators import link_stats
from roadtick.operators.ranking import select_winners, summarize_winners, with_rank
from roadtick.operators.tracks import get_observations, get_observations_between
from roadtick.sources.workspace import materialize


def least_busy_links(
    stats: DataFrame, first_second: int, last_second: int
) -> DataFrame:
    """Return the links with the lowest total vehicle count. Links with no rows in the range are excluded."""
    totals = (
        _filter_stats_by_time(stats, first_second, last_second)
        .groupBy("link")
        .agg(F.sum("vcount").alias("sum_count"))
    )
    return select_winners(totals, "sum_count", lowest=True)


def compute_link_totals(
    stats: DataFrame, first_second: int, last_second: int
) -> DataFrame:
    """Compute each link's total vehicle count and peak second, breaking ties by earliest time."""
    counts_per_second = (
        _filter_stats_by_time(stats, first_second, last_second)
        .groupBy("link", "time")
        .agg(F.sum("vcount").alias("n"))
    )
    return counts_per_second.groupBy("link").agg(
        F.sum("n").alias("sum_count"),
        count("*").alias("n_seconds"),
        F.max("n").alias("peak_count"),
        expr("min_by(time, struct(-n, time)) AS peak_time"),
    )


def find_fastest_links(
    positions: DataFrame, start: datetime, end: datetime, decimals: int | None = None
) -> DataFrame:
    """Return the links with the highest mean speed, weighting all observations equally."""
    return select_winners(
        _compute_mean_speeds(positions, start, end).drop("n_speeds"),
        "avg_speed",
        decimals=decimals,
    )


def rank_links_by_speed(
    positions: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Rank all observed links by mean speed, fastest first."""
    return with_rank(
        _compute_mean_speeds(positions, start, end), "avg_speed", "speed_rank"
    )


def compute_route_distances(
    positions: DataFrame,
    start: datetime,
    end: datetime,
    link_length: float = LINK_LENGTH,
) -> DataFrame:
    """Compute the distance travelled by each vehicle, as defined by ``route_distance``."""
    return _aggregate_route_distances(
        get_observations_between(positions, start, end), ["name"], link_length
    )


def longest_routes(
    positions: DataFrame,
    start: datetime,
    end: datetime,
    link_length: float = LINK_LENGTH,
    decimals: int | None = None,
) -> DataFrame:
    """Return the vehicles with the longest route distance."""
    distances = compute_route_distances(positions, start, end, link_length).select(
        "name", "route_distance"
    )
    return select_winners(distances, "route_distance", decimals=decimals)


def route_distance(link_length: float = LINK_LENGTH) -> Column:
    """Build the distance expression from ``n_links``, ``n_positions``, ``first_position`` and ``last_position``.

    Each distinct link is assumed to be ``link_length`` long, so revisited links count once and
    unobserved links are not counted. A single observation gives 0.
    """
    distance = (
        (col("n_links") - 1) * float(link_length)
        + col("last_position")
        - col("first_position")
    )
    return when(expr("n_positions = 1"), 0.0).otherwise(distance)


def traffic_report(
    stats: DataFrame,
    positions: DataFrame,
    elapsed_range: tuple[int, int],
    time_range: tuple[datetime, datetime],
    link_length: float = LINK_LENGTH,
    decimals: int | None = None,
) -> DataFrame:
    """Build a report with one row per query.

    The least busy query covers ``elapsed_range``, in seconds; the other two cover ``time_range``.
    """
    least_busy = least_busy_links(stats, *elapsed_range)
    fastest = find_fastest_links(positions, *time_range, decimals)
    longest = longest_routes(positions, *time_range, link_length, decimals)
    return (
        summarize_winners(least_busy, "least_busy", "link", "sum_count")
        .union(summarize_winners(fastest, "fastest", "link", "avg_speed"))
        .union(summarize_winners(longest, "longest_route", "name", "route_distance"))
    )


def build_winner_rows(
    stats: DataFrame,
    positions: DataFrame,
    elapsed_range: tuple[int, int],
    time_range: tuple[datetime, datetime],
    decimals: int | None = None,
) -> DataFrame:
    """Return the results of ``traffic_report`` as one row per winner.

    ``n_rows`` is the number of observations in the query's range.
    """
    stats_count = (
        _filter_stats_by_time(stats, *elapsed_range).select(F.sum("vcount")).scalar()
    )
    raw_count = (
        get_observations_between(positions, *time_range).select(count("*")).scalar()
    )
    results = [
        ("least_busy", least_busy_links(stats, *elapsed_range), stats_count),
        ("fastest", find_fastest_links(positions, *time_range, decimals), raw_count),
        (
            "longest_route",
            longest_routes(positions, *time_range, decimals=decimals),
            raw_count,
        ),
    ]
    result_dfs = [
        winners.select(lit(query_name), "*", n_rows)
        for query_name, winners, n_rows in results
    ]
    return reduce(DataFrame.union, result_dfs).toDF(
        "question", "winner", "value", "n_rows"
    )


def find_winners_per_minute(
    positions: DataFrame, link_length: float = LINK_LENGTH
) -> DataFrame:
    """Return the winners of all three queries for each minute in the raw store."""
    observations = get_observations(positions).withColumn(
        "minute", floor_time("time", 60)
    )
    minute_stats = observations.groupBy("minute", "link").agg(
        count("*").alias("n_obs"), avg("speed").alias("avg_speed")
    )
    link_candidates = minute_stats.selectExpr(
        "minute",
        "stack(2, 'least_busy', double(n_obs), 'fastest', avg_speed) AS (question, value)",
        "link AS winner",
    )
    vehicle_candidates = _aggregate_route_distances(
        observations, ["minute", "name"], link_length
    ).selectExpr(
        "minute",
        "'longest_route' AS question",
        "route_distance AS value",
        "name AS winner",
    )
    candidates = materialize(link_candidates.unionByName(vehicle_candidates))
    scored = candidates.withColumn(
        "merit", expr("if(question = 'least_busy', -value, value)")
    )
    return select_winners(scored, "merit", per=["minute", "question"]).select(
        "minute", "question", "winner", "value"
    )


def _filter_stats_by_time(
    stats: DataFrame, first_second: int, last_second: int
) -> DataFrame:
    return link_stats.drop_marker_stats(stats).filter(
        col("time").between(first_second, last_second)
    )


def _compute_mean_speeds(
    positions: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Compute and materialize the mean speed per link.

    Recomputing could change the floating-point summation order, which could break a tie or drop a winner.
    """
    observations = get_observations_between(positions, start, end)
    mean_speeds = observations.groupBy("link").agg(
        count("speed").alias("n_speeds"), avg("speed").alias("avg_speed")
    )
    return materialize(mean_speeds)


def _aggregate_route_distances(
    observations: DataFrame, keys: Sequence[str], link_length: float
) -> DataFrame:
    """Compute route distance per group from four scalar aggregates, without collecting positions or links."""
    route_stats = observations.groupBy(*keys).agg(
        count_distinct("link").alias("n_links"),
        count("*").alias("n_positions"),
        expr("min_by(position, struct(time, seq)) AS first_position"),
        expr("max_by(position, struct(time, seq)) AS last_position"),
    )
    return route_stats.select(
        *keys,
        "n_links",
        "n_positions",
        route_distance(link_length).alias("route_distance")
    )
