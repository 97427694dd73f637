"""Jobs for the standard traffic queries and their underlying aggregates."""

from pyspark.sql import DataFrame, SparkSession

from roadtick.analytics import questions
from roadtick.model import LINK_LENGTH
from roadtick.plans.defaults import QUESTION_PERIOD, QUESTION_SECONDS, Period, Seconds
from roadtick.sources.tables import read_table, read_tables


def least_busy_links(
    spark: SparkSession, data_dir: str, seconds: Seconds = QUESTION_SECONDS
) -> DataFrame:
    """Return the links with the fewest vehicles in a time range, including ties."""
    return questions.least_busy_links(
        read_table(spark, data_dir, "stored_link_stats"), *seconds
    )


def fastest_links(
    spark: SparkSession, data_dir: str, period: Period = QUESTION_PERIOD
) -> DataFrame:
    """Return the links with the highest mean speed in a time range, including ties."""
    return questions.find_fastest_links(
        read_table(spark, data_dir, "raw_positions"), *period
    )


def longest_routes(
    spark: SparkSession,
    data_dir: str,
    period: Period = QUESTION_PERIOD,
    link_length: float = LINK_LENGTH,
) -> DataFrame:
    """Return the vehicles that travelled farthest in a time range, including ties."""
    return questions.longest_routes(
        read_table(spark, data_dir, "raw_positions"), *period, link_length
    )


def traffic_report(
    spark: SparkSession,
    data_dir: str,
    seconds: Seconds = QUESTION_SECONDS,
    period: Period = QUESTION_PERIOD,
    link_length: float = LINK_LENGTH,
) -> DataFrame:
    """Report the outcome and top-ranked results of all three standard queries in one table."""
    stats, positions = read_tables(
        spark, data_dir, "stored_link_stats", "raw_positions"
    )
    return questions.traffic_report(stats, positions, seconds, period, link_length)


def link_totals(
    spark: SparkSession, data_dir: str, seconds: Seconds = QUESTION_SECONDS
) -> DataFrame:
    """Compute each link's vehicle count and peak second in a time range."""
    return questions.compute_link_totals(
        read_table(spark, data_dir, "stored_link_stats"), *seconds
    )


def link_avg_speed(
    spark: SparkSession, data_dir: str, period: Period = QUESTION_PERIOD
) -> DataFrame:
    """Rank links by mean speed in a time range."""
    return questions.rank_links_by_speed(
        read_table(spark, data_dir, "raw_positions"), *period
    )


def route_distance(
    spark: SparkSession,
    data_dir: str,
    period: Period = QUESTION_PERIOD,
    link_length: float = LINK_LENGTH,
) -> DataFrame:
    """Compute each vehicle's distance in a time range, assuming a uniform link length."""
    return questions.compute_route_distances(
        read_table(spark, data_dir, "raw_positions"), *period, link_length
    )


def winners_per_minute(
    spark: SparkSession, data_dir: str, link_length: float = LINK_LENGTH
) -> DataFrame:
    """Return the top-ranked results of the three standard queries for each minute in the raw store."""
    return questions.find_winners_per_minute(
        read_table(spark, data_dir, "raw_positions"), link_length
    )
