"""Publish simulator exports to a topic."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, size

from roadtick.model import FIELDS, MARKER, MARKER_SEQ, TICK_SECONDS
from roadtick.operators import messages, trajectories
from roadtick.operators.joins import lookup_join
from roadtick.operators.ordering import with_preceding_sum
from roadtick.sources.topics import FolderTopic, Topic, sort_for_publishing
from roadtick.sources.workspace import materialize
from roadtick.streaming.runner import await_end, start_file_sink

BURST_SCHEMA = "seq bigint, tick bigint, name string, link string, value binary"


def build_position_messages(
    export: DataFrame, run_start: datetime, tick_seconds: int = TICK_SECONDS
) -> DataFrame:
    """Return the export's on-road rows with ``tick`` and payload ``value``, sorted by tick and then input order."""
    on_road = trajectories.filter_on_road_ticks(
        trajectories.normalize(export), tick_seconds
    )
    return messages.encode(
        trajectories.with_event_time(
            sort_for_publishing(on_road, ["time", "seq"]), run_start
        )
    )


def publish(
    export: DataFrame,
    topic: Topic,
    run_start: datetime,
    tick_seconds: int = TICK_SECONDS,
) -> None:
    """Publish the start marker followed by one message per on-road tick, sorted by tick and then input order.

    On an empty topic, messages keep the export's ``seq``. Later runs are offset to follow the topic's highest ``seq``.
    """
    last_seq = topic.read().agg(F.max("seq")).first()[0]
    seq_offset = 0 if last_seq is None else last_seq + 1 - MARKER_SEQ
    positions = build_position_messages(export, run_start, tick_seconds)
    topic.publish(
        messages.build_start_marker(
            export.sparkSession, run_start, MARKER_SEQ + seq_offset
        )
    )
    topic.publish(positions.withColumn("seq", col("seq") + seq_offset))


def read_published_runs(topic: FolderTopic) -> DataFrame:
    """Return the fields of each message written by ``publish``, with a 1-based ``message_no`` and ``run_no``.

    Both numbers are derived from the physical message order. Only the start marker offsets are collected to the driver.
    """
    records = topic.read().selectExpr(
        "value", "_metadata.file_name AS segment", "_metadata.row_index AS place"
    )
    segment_offsets = with_preceding_sum(
        records.groupBy("segment").count(), ["segment"], "count", "sent_before"
    )
    numbered = lookup_join(records, materialize(segment_offsets), ["segment"])
    numbered = numbered.withColumn("message_no", expr("sent_before + place + 1"))
    # Markers are published separately, so each is the first row of a segment. Positions never have a string speed.
    markers = numbered.filter(
        f"""place = 0 AND endswith(string(value), '"speed":"{MARKER}"}}')"""
    )
    run_offsets = lit(
        [row.message_no for row in markers.select("message_no").collect()]
    ).cast("array<bigint>")
    run_no = size(
        F.filter(run_offsets, lambda offset: offset <= col("message_no"))
    ).cast("bigint")
    return messages.parse(numbered).select(
        "message_no", run_no.alias("run_no"), *FIELDS
    )


def replay_bursts(
    export: DataFrame,
    folder: str,
    run_start: datetime,
    tick_seconds: int = TICK_SECONDS,
) -> DataFrame:
    """Replay an export through a topic in ``folder``, one burst per tick, and return the consumed messages.

    ``send_no`` is derived from each message's physical offset in the topic rather than by re-sorting the messages.
    """
    spark = export.sparkSession
    topic = FolderTopic(spark, f"{folder}/topic", BURST_SCHEMA)
    topic.publish(build_position_messages(export, run_start, tick_seconds))

    stream_df = topic.stream().selectExpr(
        "seq",
        "name",
        "link",
        "tick",
        "_metadata.file_name AS segment",
        "_metadata.row_index AS place",
    )
    await_end(
        start_file_sink(
            stream_df, f"{folder}/received", f"{folder}/checkpoint", interval=None
        )
    )
    received = spark.read.schema(stream_df.schema.toDDL()).parquet(f"{folder}/received")

    segment_offsets = with_preceding_sum(
        received.groupBy("segment").count(), ["segment"], "count", "sent_before"
    )
    ticks = received.selectExpr("tick", "1 AS n_bursts").distinct()
    burst_offsets = with_preceding_sum(ticks, ["tick"], "n_bursts", "bursts_before")
    numbered = lookup_join(
        lookup_join(received, segment_offsets, ["segment"]), burst_offsets, ["tick"]
    )
    return numbered.selectExpr(
        "seq",
        "name",
        "link",
        "tick",
        "bursts_before + 1 AS burst_no",
        "sent_before + place + 1 AS send_no",
    )
