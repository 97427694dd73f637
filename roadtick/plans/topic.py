"""Batch jobs over the archived topic."""

from pyspark.sql import DataFrame, SparkSession

from roadtick.analytics import topic_health
from roadtick.operators import messages
from roadtick.sources.tables import read_archive, read_table
from roadtick.streaming import ingest


def wire_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into a typed row, classified as a position, start marker or reject."""
    return messages.decode_archive(read_archive(spark, data_dir))


def run_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start marker that ingestion would use to compute elapsed time for this topic."""
    return messages.first_marker(read_table(spark, data_dir, "topic_messages"))


def elapsed_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions that ingestion would accept, with time in seconds since the topic's run start."""
    return ingest.backfill(read_archive(spark, data_dir)).select(
        "seq", "name", "link", "time"
    )


def producer_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per start marker, summarizing the positions sent before the next marker."""
    return topic_health.producer_runs(read_archive(spark, data_dir))


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute delivery lag and out-of-order metrics for the topic's positions."""
    return topic_health.delivery_lag(read_archive(spark, data_dir))
