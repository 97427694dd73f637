"""Ingest the positions topic into the raw, statistics and quarantine stores."""

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from roadtick.functions.clock import (
    elapsed_seconds,
    epoch_seconds,
    from_epoch_seconds,
    timestamp_literal,
)
from roadtick.model import FIELDS, REJECT_SCHEMA
from roadtick.operators import link_stats
from roadtick.operators.messages import decode, first_marker
from roadtick.sources.folders import Folder
from roadtick.sources.stores import RawStore, StatsStore, Store
from roadtick.streaming.runner import DEFAULT_INTERVAL, cached, start_query

_RUN_START_NAME = "run_start"


@dataclass(frozen=True)
class RunStart:
    """A run's start time and the ``seq`` of its start marker, if any.

    When ``seq`` is not globally ordered, messages are compared by their ``arrived`` timestamp first.
    """

    time: datetime
    marker_seq: int | None = None
    arrived: int | None = None

    @classmethod
    def from_messages(cls, messages: DataFrame) -> "RunStart | None":
        """Return the run start from the earliest marker in ``messages``, or ``None`` if there is no marker."""
        marker = first_marker(_with_arrival_time(messages), "arrived")
        marker_rows = marker.selectExpr(
            "unix_seconds(run_start)", "marker_seq", "arrived"
        ).collect()
        return next(
            (
                cls(from_epoch_seconds(second), *sort_keys)
                for second, *sort_keys in marker_rows
            ),
            None,
        )

    def admits(self) -> Column:
        """Return a predicate for decoded messages that follow the marker and have an event time at or after the start."""
        has_valid_time = col("time") >= timestamp_literal(self.time)
        if self.marker_seq is None:
            return has_valid_time
        marker_key = array(lit(self.arrived), lit(self.marker_seq)).cast(
            "array<bigint>"
        )
        return has_valid_time & (array("arrived", "seq") > marker_key)


def _with_arrival_time(messages: DataFrame) -> DataFrame:
    arrival_expr = (
        "arrived" if "arrived" in messages.columns else "bigint(null) AS arrived"
    )
    return messages.selectExpr("seq", "value", arrival_expr)


def validate_messages(messages: DataFrame, start: RunStart | None) -> DataFrame:
    """Decode messages and tag invalid ones with a rejection ``reason``. Only rejects retain their raw payload.

    Markers are filtered out because they are neither data nor rejects.
    """
    is_in_run = start.admits() if start else lit(False)
    reason = coalesce("fault", when(~is_in_run, "before_start"))
    validated = (
        decode(_with_arrival_time(messages))
        .filter("kind <> 'marker'")
        .withColumn("reason", reason)
    )
    return validated.selectExpr(
        "seq", *FIELDS, "reason", "if(reason IS NULL, null, value) AS value"
    )


def select_valid_positions(validated: DataFrame) -> DataFrame:
    """Select the valid positions for the raw store from the output of ``validate_messages``."""
    return validated.filter("reason IS NULL").select("seq", *FIELDS)


def backfill(archive: DataFrame) -> DataFrame:
    """Return the valid positions in an archived topic, with ``time`` in seconds since the run start."""
    start = RunStart.from_messages(archive)
    seconds = elapsed_seconds("time", start.time) if start else lit(None).cast("bigint")
    return select_valid_positions(validate_messages(archive, start)).withColumn(
        "time", seconds
    )


@dataclass
class Ingest:
    """Streaming ingestion job for one run. Stores set to ``None`` are skipped.

    Unless ``run_start`` is given, the run start comes from the topic's first marker and is saved with the
    checkpoint before any data is written. File store commits are keyed by query ID and batch ID, so retries
    are idempotent: a retried batch completes any missing writes without creating duplicates.

    The query is stateless and has no watermark: a late position adds a partial aggregate row in its own batch.
    The ``watch`` callback receives each batch's ID, positions and statistics.
    """

    checkpoint: str
    raw: Store | None = None
    stats: Store | None = None
    rejects: Store | None = None
    run_start: datetime | None = None
    watch: Callable[[int, DataFrame, DataFrame], None] | None = None
    _start: RunStart | None = field(default=None, init=False, repr=False)

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "Ingest":
        """Create an ingestion job with its checkpoint and three Parquet stores under ``folder``."""
        raw = RawStore(spark, f"{folder}/raw")
        stats = StatsStore(spark, f"{folder}/stats")
        return cls(
            f"{folder}/checkpoint",
            raw,
            stats,
            Store(spark, f"{folder}/rejects", REJECT_SCHEMA),
        )

    def start(
        self, messages: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Start ingesting a stream of messages, resuming from the checkpoint if one exists."""
        spark = messages.sparkSession
        self._start = (
            RunStart(self.run_start)
            if self.run_start
            else load_run_start(spark, self.checkpoint)
        )
        for store in filter(None, (self.raw, self.stats, self.rejects)):
            store.create()
        writer = _with_arrival_time(messages).writeStream.foreachBatch(self._process)
        return start_query(spark, writer, self.checkpoint, interval)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        if self._start is None:
            self._start = self._latch(batch)
        # Include the query ID: batch IDs restart with each new checkpoint, and several queries may share a store.
        commit_id = f"{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id:012d}"

        with cached(validate_messages(batch, self._start)) as validated:
            if self.rejects:
                self.rejects.append(validated.filter("reason IS NOT NULL"), commit_id)
            if self._start is None:
                return
            positions = select_valid_positions(validated)
            stats = link_stats.aggregate_per_second(
                positions, self._start.time
            ).selectExpr(f"{batch_id}L AS batch_id", "*")
            if self.raw:
                self.raw.append(positions, commit_id)
            if self.stats:
                self.stats.append(stats, commit_id)
            if self.watch:
                self.watch(batch_id, positions, stats)

    def _latch(self, batch: DataFrame) -> RunStart | None:
        start = RunStart.from_messages(batch)
        if start is not None:
            state = {
                "second": epoch_seconds(start.time),
                "marker_seq": start.marker_seq,
                "arrived": start.arrived,
            }
            df = batch.sparkSession.range(1, numPartitions=1)
            df = df.select(
                [lit(value).cast("bigint").alias(name) for name, value in state.items()]
            )
            Folder(batch.sparkSession, self.checkpoint).commit(
                _RUN_START_NAME, df, "json"
            )
        return start


def load_run_start(spark: SparkSession, checkpoint: str) -> RunStart | None:
    """Load the run start saved with a checkpoint, or return ``None`` if no marker has been ingested yet."""
    folder = Folder(spark, checkpoint)
    if not folder.exists(_RUN_START_NAME):
        return None
    state = spark.read.json(
        folder.child(_RUN_START_NAME),
        "second bigint, marker_seq bigint, arrived bigint",
    ).first()
    return RunStart(from_epoch_seconds(state.second), state.marker_seq, state.arrived)
