"""The positions topic, backed by Kafka or by a folder of Parquet segments."""

import math
import re
import time
from collections.abc import Iterator, Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.types import StructType

from roadtick.model import MESSAGE_SCHEMA
from roadtick.session import WRITE_SETTINGS, get_parallelism, settings
from roadtick.sources.folders import Folder

SEGMENT_ROWS = 2_000_000
# A Kafka record's fallback ``seq`` packs its offset into this many low bits and its partition into the high bits.
OFFSET_BITS = 47


def sort_for_publishing(
    df: DataFrame, sort_cols: Sequence[str], deliveries: int = 1
) -> DataFrame:
    """Sort rows for publishing, using enough range partitions to read each delivery at full parallelism."""
    num_partitions = deliveries * get_parallelism(df.sparkSession)
    return df.repartitionByRange(num_partitions, *sort_cols).sortWithinPartitions(
        *sort_cols
    )


class Topic(Protocol):
    """An ordered log of messages: ``seq``, ``broker_time`` and the payload ``value``."""

    def publish(self, messages: DataFrame) -> None:
        """Append messages to the topic, preserving the DataFrame's row order."""

    def read(self) -> DataFrame:
        """Read all messages published so far."""

    def stream(self) -> DataFrame:
        """Read the topic as a streaming DataFrame."""


class FolderTopic:
    """A topic stored as sequentially numbered segment files.

    Spark's file source orders files by modification time, so segments get increasing modification times as
    they are published. This preserves message order regardless of micro-batch boundaries.
    Only one publisher may write to a folder at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str = MESSAGE_SCHEMA,
        segment_rows: int = SEGMENT_ROWS,
        segments_per_batch: int | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.segment_rows = segment_rows
        self.segments_per_batch = segments_per_batch or 2 * get_parallelism(spark)
        self.folder.create()

    def publish(self, messages: DataFrame) -> None:
        """Append messages to the topic, preserving the DataFrame's row order."""
        for _ in self.deliver(messages, deliveries=1):
            pass

    def deliver(self, messages: DataFrame, deliveries: int) -> Iterator[None]:
        """Publish messages in ``deliveries`` batches of roughly equal size, yielding after each.

        All messages are staged in one parallel write; publishing a batch only renames its segment files.
        """
        if "broker_time" in self.schema.names and "broker_time" not in messages.columns:
            messages = messages.withColumn("broker_time", current_timestamp())
        with self.folder.staging() as staging_dir:
            with settings(messages.sparkSession, WRITE_SETTINGS):
                messages.select(self.schema.names).write.option(
                    "maxRecordsPerFile", self.segment_rows
                ).parquet(staging_dir)
            files = sorted(
                Folder(self.spark, staging_dir).names(), key=_write_order_key
            )
            batch_size = math.ceil(len(files) / deliveries)
            for i in range(deliveries):
                self._append_segments(
                    [
                        f"{staging_dir}/{name}"
                        for name in files[i * batch_size : (i + 1) * batch_size]
                    ]
                )
                yield

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        return self.spark.read.schema(self.schema).parquet(self.folder.path)

    def stream(self) -> DataFrame:
        """Stream messages in micro-batches of at most ``segments_per_batch`` segments."""
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", self.segments_per_batch
        )
        return reader.parquet(self.folder.path)

    def _append_segments(self, files: Sequence[str]) -> None:
        segments = self.folder.names()
        last_segment_id = int(segments[-1].partition(".")[0]) if segments else 0
        base_mtime_ms = max(
            time.time_ns() // 1_000_000,
            self.folder.modified(segments[-1]) if segments else 0,
        )
        for i, file in enumerate(files, start=1):
            self.folder.adopt(
                file, f"{last_segment_id + i:012d}.parquet", modified=base_mtime_ms + i
            )


def _write_order_key(file_name: str) -> tuple[int, int]:
    """Parse the partition ID and the file index within that partition from a part file name."""
    partition_id, file_index = re.fullmatch(
        r"part-(\d+)-.*-c(\d+)\..*", file_name
    ).groups()
    return int(partition_id), int(file_index)


class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    Records are keyed by vehicle, and ``seq`` is stored in a record header because offsets are not comparable
    across partitions. If the header is missing, ``seq`` is derived from the partition and offset, which is
    unique but only ordered within a partition. In that case ``arrived`` holds the broker timestamp, which
    ingestion uses as the primary sort key.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        connection = {"kafka.bootstrap.servers": servers, **(options or {})}
        self.write_options = {"topic": name, **connection}
        self.read_options = {
            "subscribe": name,
            "includeHeaders": "true",
            "startingOffsets": "earliest",
            **connection,
        }
        self.stream_options = {
            "maxOffsetsPerTrigger": str(SEGMENT_ROWS * get_parallelism(spark)),
            **self.read_options,
        }

    def publish(self, messages: DataFrame) -> None:
        """Append messages to the topic. Tasks run in parallel, so order is only guaranteed per vehicle."""
        self.to_records(messages).write.save(format="kafka", **self.write_options)

    def read(self) -> DataFrame:
        """Read all retained messages."""
        return self.from_records(
            self.spark.read.load(format="kafka", **self.read_options)
        )

    def stream(self) -> DataFrame:
        """Read the topic as a streaming DataFrame."""
        return self.from_records(
            self.spark.readStream.load(format="kafka", **self.stream_options)
        )

    @staticmethod
    def to_records(messages: DataFrame) -> DataFrame:
        """Convert messages to Kafka records, partitioned by vehicle because order only holds within a task."""
        sort_cols = [name for name in ("tick", "seq") if name in messages.columns]
        header_expr = "named_struct('key', 'seq', 'value', binary(string(seq)))"
        sorted_messages = messages.repartition("name").sortWithinPartitions(*sort_cols)
        return sorted_messages.selectExpr(
            "binary(name) AS key", "value", f"array({header_expr}) AS headers"
        )

    @staticmethod
    def from_records(records: DataFrame) -> DataFrame:
        """Convert Kafka records, with or without headers, to messages."""
        header_expr = "get(filter(headers, header -> header.key = 'seq'), 0).value"
        seq_expr = (
            f"try_cast(string({header_expr}) AS bigint)"
            if "headers" in records.columns
            else "null"
        )
        return records.selectExpr(
            f"coalesce({seq_expr}, shiftleft(bigint(partition), {OFFSET_BITS}) + offset) AS seq",
            "timestamp AS broker_time",
            "value",
            f"if({seq_expr} IS NULL, unix_micros(timestamp), null) AS arrived",
        )


def with_partition_and_offset(df: DataFrame) -> DataFrame:
    """Replace a fallback ``seq`` with the ``topic_partition`` and ``topic_offset`` it encodes."""
    location_exprs = (
        f"int(shiftright(seq, {OFFSET_BITS})) AS topic_partition",
        f"seq % {2**OFFSET_BITS} AS topic_offset",
    )
    return df.selectExpr(*location_exprs, "* EXCEPT (seq)")
