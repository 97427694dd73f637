"""Measure the shuffle writes of Spark jobs using stage metrics."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ShuffleMetrics:
    """Shuffle write totals across the stages of a job group."""

    shuffled_rows: int = 0
    shuffled_bytes: int = 0


@contextmanager
def costs(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Yield shuffle metrics for the jobs run in a ``with`` block. The metrics are populated on exit."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    metrics = ShuffleMetrics()
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(30_000)
    tracker = sc.statusTracker()
    for stage_id in {
        sid
        for job in tracker.getJobIdsForGroup(group_id)
        for sid in tracker.getJobInfo(job).stageIds
    }:
        if tracker.getStageInfo(stage_id) is not None:
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.shuffled_rows += stage.shuffleWriteRecords()
            metrics.shuffled_bytes += stage.shuffleWriteBytes()
