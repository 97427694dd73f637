"""End-to-end pipeline: publish an export, ingest the topic and build the traffic report."""

from datetime import datetime

from pyspark.sql import DataFrame

from roadtick.analytics.questions import traffic_report
from roadtick.model import MARKER, TICK_SECONDS
from roadtick.sources.folders import Folder
from roadtick.sources.topics import FolderTopic
from roadtick.streaming.ingest import Ingest
from roadtick.streaming.publish import publish
from roadtick.streaming.runner import await_end

# Batch boundaries affect summation order, so round to keep floating-point error from breaking ties.
TIE_DECIMALS = 6


def run(
    export: DataFrame,
    output_dir: str,
    run_start: datetime,
    seconds: tuple[int, int],
    period: tuple[datetime, datetime],
    tick_seconds: int = TICK_SECONDS,
) -> DataFrame:
    """Return an export's traffic report. The topic and stores persist in ``output_dir``, which must be new or empty."""
    spark = export.sparkSession
    if Folder(spark, output_dir).names():
        raise FileExistsError(
            f"{output_dir} is not empty; a second run there would publish every position again."
        )
    topic = FolderTopic(spark, f"{output_dir}/topic")
    publish(export, topic, run_start, tick_seconds)

    ingest = Ingest.in_folder(spark, output_dir)
    await_end(ingest.start(topic.stream(), interval=None))

    positions = ingest.raw.between(*period).filter(f"link <> '{MARKER}'")
    return traffic_report(
        ingest.stats.between(*seconds),
        positions,
        seconds,
        period,
        decimals=TIE_DECIMALS,
    )
