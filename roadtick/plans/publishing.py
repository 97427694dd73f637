"""Jobs that publish a simulator export to the topic, as individual stages and end to end."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roadtick.model import FIELDS
from roadtick.operators import messages, trajectories
from roadtick.plans.defaults import (
    QUESTION_PERIOD,
    QUESTION_SECONDS,
    RUN_START,
    SECOND_RUN_START,
    Period,
    Seconds,
)
from roadtick.sources.exports import import_csv
from roadtick.sources.tables import read_table
from roadtick.sources.topics import FolderTopic
from roadtick.sources.workspace import new_scratch_path
from roadtick.streaming import end_to_end, publish


def trajectory_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import an export's CSV lines, quarantine the malformed ones, and report on every record."""
    lines = read_table(spark, data_dir, "export_lines")
    imported, quarantined = import_csv(
        lines,
        new_scratch_path(spark, "trajectories"),
        new_scratch_path(spark, "quarantine"),
    )
    return trajectories.build_import_report(imported, quarantined)


def trajectory_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the export's columns to match the position report schema."""
    return trajectories.normalize(read_table(spark, data_dir, "trajectories"))


def trajectory_on_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the export to publishable rows: on-road positions aligned to a tick."""
    return trajectories.filter_on_road_ticks(trajectory_normalize(spark, data_dir))


def trajectory_event_time(
    spark: SparkSession, data_dir: str, run_start: datetime = RUN_START
) -> DataFrame:
    """Return the event time string for each publishable row."""
    return trajectories.with_event_time(
        trajectory_on_road(spark, data_dir), run_start
    ).select("seq", "name", "time")


def publish_trajectories(
    spark: SparkSession, data_dir: str, run_start: datetime = RUN_START
) -> DataFrame:
    """Publish a start marker followed by the export, and read every message back from the topic."""
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"))
    publish.publish(read_table(spark, data_dir, "trajectories"), topic, run_start)
    return messages.parse(topic.read()).select("seq", *FIELDS)


def topic_republish(
    spark: SparkSession,
    data_dir: str,
    run_start: datetime = RUN_START,
    second_start: datetime = SECOND_RUN_START,
) -> DataFrame:
    """Publish the export twice to one topic, and read back both runs in topic order."""
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"))
    for start in (run_start, second_start):
        publish.publish(read_table(spark, data_dir, "trajectories"), topic, start)
    return publish.read_published_runs(topic)


def replay_batches(
    spark: SparkSession, data_dir: str, run_start: datetime = RUN_START
) -> DataFrame:
    """Replay the export as a stream with one batch per tick, and number the batches a consumer receives."""
    return publish.replay_bursts(
        read_table(spark, data_dir, "trajectories"),
        new_scratch_path(spark, "replay"),
        run_start,
    )


def end_to_end_run(
    spark: SparkSession,
    data_dir: str,
    run_start: datetime = RUN_START,
    seconds: Seconds = QUESTION_SECONDS,
    period: Period = QUESTION_PERIOD,
) -> DataFrame:
    """Publish the export, ingest it into both stores and run the standard queries against them."""
    export = read_table(spark, data_dir, "trajectories")
    return end_to_end.run(
        export, new_scratch_path(spark, "run"), run_start, seconds, period
    )
