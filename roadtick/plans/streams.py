"""Jobs that replay the archived tables through a streaming job and return its final output."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roadtick.analytics.topic_health import count_message_fields
from roadtick.operators import link_stats
from roadtick.plans.defaults import RUN_START
from roadtick.sources.stores import Store
from roadtick.sources.tables import read_table
from roadtick.sources.workspace import new_scratch_path
from roadtick.streaming import links, vehicles
from roadtick.streaming.ingest import Ingest
from roadtick.streaming.monitor import (
    PREVIEW_SCHEMA,
    BatchPreview,
    MessagePrinter,
    TopicTap,
)
from roadtick.streaming.runner import Archive, replay_into


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into both stores and the quarantine, and return the raw store's rows."""
    ingest = Ingest.in_folder(spark, new_scratch_path(spark, "ingest"))
    return replay_into(ingest, _read_sorted_topic(spark, data_dir)).raw.read()


def stream_link_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into a statistics store, and merge its partial aggregates per link and second."""
    ingest = replace(
        Ingest.in_folder(spark, new_scratch_path(spark, "ingest")),
        raw=None,
        rejects=None,
    )
    stats = replay_into(ingest, _read_sorted_topic(spark, data_dir)).stats.read()
    return link_stats.merge(stats).select("link", "time", "vcount", "vspeed")


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejection reason and payload size of each message quarantined during ingestion."""
    ingest = replace(
        Ingest.in_folder(spark, new_scratch_path(spark, "ingest")), raw=None, stats=None
    )
    rejects = replay_into(ingest, _read_sorted_topic(spark, data_dir)).rejects.read()
    return rejects.selectExpr(
        "seq", "reason", "bigint(coalesce(length(value), 0)) AS n_bytes"
    )


def batch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a few raw and aggregated rows from each ingested micro-batch."""
    preview_store = Store(spark, new_scratch_path(spark, "preview"), PREVIEW_SCHEMA)
    preview_store.create()
    ingest = replace(
        Ingest.in_folder(spark, new_scratch_path(spark, "ingest")),
        watch=BatchPreview(store=preview_store),
    )
    replay_into(ingest, _read_sorted_topic(spark, data_dir))
    return preview_store.read()


def topic_tap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic without a schema and count the JSON keys in its messages."""
    return count_message_fields(
        replay_into(
            TopicTap(spark, new_scratch_path(spark, "tap")),
            _read_topic(spark, data_dir),
        ).read()
    )


def topic_print(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print every valid JSON message without truncation, and read the printed lines back."""
    return replay_into(
        MessagePrinter(spark, new_scratch_path(spark, "print")),
        _read_topic(spark, data_dir),
    ).read()


def stream_link_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live table of traffic per link and minute."""
    return replay_into(
        links.LinkWindows(spark, new_scratch_path(spark, "live")),
        _read_topic(spark, data_dir),
    ).read()


def stream_sliding_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live table of link speeds over five-minute sliding windows, excluding late data."""
    return replay_into(
        links.SlidingSpeeds(spark, new_scratch_path(spark, "live")),
        _read_topic(spark, data_dir),
    ).read()


def stream_link_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live table of link totals streamed from the statistics store, flagging the least busy links."""
    return replay_into(
        links.LinkTotals(spark, new_scratch_path(spark, "live")),
        _stats(spark, data_dir),
    ).read()


def stream_congestion_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the congestion alerts raised and cleared over the whole topic."""
    alerts_job = links.CongestionAlerts(
        spark,
        new_scratch_path(spark, "live"),
        read_table(spark, data_dir, "road_links"),
    )
    return replay_into(alerts_job, _read_topic(spark, data_dir)).read()


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic's positions, dropping resent reports."""
    return replay_into(
        vehicles.ReportDeduplicator(spark, new_scratch_path(spark, "live")),
        _read_sorted_topic(spark, data_dir),
    ).read()


def stream_vehicle_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live table of each vehicle's last known position and speed."""
    return replay_into(
        vehicles.VehicleStates(spark, new_scratch_path(spark, "live")),
        _read_topic(spark, data_dir),
    ).read()


def stream_route_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live table of route distances, flagging the longest."""
    return replay_into(
        vehicles.RouteDistances(spark, new_scratch_path(spark, "live")),
        _read_topic(spark, data_dir),
    ).read()


def stream_trip_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live table of trips, sessionized per vehicle on inactivity gaps of over a minute."""
    return replay_into(
        vehicles.TripSessions(spark, new_scratch_path(spark, "live")),
        _read_topic(spark, data_dir),
    ).read()


def stream_slow_vehicles(
    spark: SparkSession, data_dir: str, run_start: datetime = RUN_START
) -> DataFrame:
    """Find positions far slower than recent traffic on their link, using the topic and the statistics stream."""
    slow_vehicles_job = vehicles.SlowVehicles(
        spark, new_scratch_path(spark, "live"), run_start
    )
    return replay_into(
        slow_vehicles_job, _read_topic(spark, data_dir), _stats(spark, data_dir)
    ).read()


def _read_sorted_topic(spark: SparkSession, data_dir: str) -> Archive:
    """Read the topic in ``seq`` order for order-sensitive jobs. Other jobs use ``_read_topic`` to avoid the sort."""
    return Archive(read_table(spark, data_dir, "topic_messages"), ["seq"])


def _read_topic(spark: SparkSession, data_dir: str) -> Archive:
    return Archive(read_table(spark, data_dir, "topic_messages"))


def _stats(spark: SparkSession, data_dir: str) -> Archive:
    return Archive(read_table(spark, data_dir, "stored_link_stats"))
