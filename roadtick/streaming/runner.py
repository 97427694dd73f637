"""Helpers for starting streaming queries and replaying archived data as streams."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple, Protocol, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadtick.session import WRITE_SETTINGS, get_parallelism, settings
from roadtick.sources.topics import SEGMENT_ROWS, FolderTopic, sort_for_publishing
from roadtick.sources.workspace import new_scratch_path

DEFAULT_INTERVAL = "2 seconds"

# Late reports are never dropped, so state is retained for the whole run and stored off-heap in RocksDB.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamingJob(Protocol):
    """A streaming job that manages its own checkpoint."""

    def start(
        self, *streams: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint."""


Job = TypeVar("Job", bound=StreamingJob)


class Archive(NamedTuple):
    """A static DataFrame to replay as a stream, with optional columns that define its arrival order."""

    rows: DataFrame
    order: Sequence[str] = ()


def start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start or resume a query that triggers every ``interval``. With ``None``, process the available data and stop."""
    defaults = {
        **_STATE_DEFAULTS,
        "spark.sql.shuffle.partitions": str(get_parallelism(spark)),
    }
    missing_conf = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    configured_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    # A query snapshots the session config at startup, so the settings still apply after this block exits.
    with settings(spark, {**missing_conf, **WRITE_SETTINGS}):
        return configured_writer.option("checkpointLocation", checkpoint).start()


def start_file_sink(
    df: DataFrame, path: str, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Append a stream to a Parquet folder with exactly-once semantics."""
    return start_query(
        df.sparkSession,
        df.writeStream.format("parquet").option("path", path),
        checkpoint,
        interval,
    )


def await_end(query: StreamingQuery) -> None:
    """Wait for a query to terminate, raising its error if it fails. Stop the query if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse within a ``with`` block and unpersist it on exit."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


def discard(batch: DataFrame) -> None:
    """Send a retried, already written micro-batch to the noop sink; query state advances only if it is consumed."""
    batch.write.format("noop").mode("append").save()


def replay_into(job: Job, *archives: Archive, n_chunks: int = 2) -> Job:
    """Run a streaming job over archived tables, one per input stream, and return the job so its output can be read.

    Each archive is published to a scratch topic in ``n_chunks`` chunks. The job processes each chunk and stops,
    so every subsequent chunk resumes it from its checkpoint.
    """
    topics, publishers = zip(
        *[_stage_archive(archive, n_chunks) for archive in archives]
    )
    for _ in zip(*publishers, strict=True):
        await_end(job.start(*[topic.stream() for topic in topics], interval=None))
    return job


def _stage_archive(
    archive: Archive, n_chunks: int
) -> tuple[FolderTopic, Iterator[None]]:
    """Return a scratch topic and an iterator that publishes one chunk per step. Unordered archives avoid a shuffle."""
    df = archive.rows
    spark = archive.rows.sparkSession
    segment_rows = SEGMENT_ROWS
    if archive.order:
        df = sort_for_publishing(df, archive.order, n_chunks)
    else:
        segment_rows = min(
            segment_rows, 1 + df.count() // (n_chunks * get_parallelism(spark))
        )
    topic = FolderTopic(
        spark, new_scratch_path(spark, "topic"), df.schema.toDDL(), segment_rows
    )
    return topic, topic.deliver(df, n_chunks)
