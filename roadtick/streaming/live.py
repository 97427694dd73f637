"""Base classes for streaming jobs that incrementally maintain a keyed table."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, current_timestamp, explode, expr, lit
from pyspark.sql.streaming import StreamingQuery

from roadtick.sources.versioned import KeyedTable
from roadtick.sources.workspace import short_lived_scratch
from roadtick.streaming.runner import DEFAULT_INTERVAL, cached, discard, start_query


class LiveTable(ABC):
    """A table maintained by a streaming query and stored in ``folder`` with the query's checkpoint.

    Each micro-batch upserts only its changed keys, using the batch ID as the table version. Retries are
    idempotent: a batch whose version is already committed is skipped.
    Subclasses that read the table in each batch set ``second`` to a SQL expression for a row's time in seconds,
    so that reads can be pruned to the affected time buckets.
    """

    schema: str
    keys: Sequence[str]
    second: str | None = None

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.table = KeyedTable(
            spark, f"{folder}/table", self.schema, self.keys, second=self.second
        )

    def start(
        self, *streams: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint."""
        writer = (
            self.updates(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
        )
        return start_query(self.spark, writer, f"{self.folder}/checkpoint", interval)

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self.table.read()

    @abstractmethod
    def updates(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``apply``."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch into the table."""
        self.table.upsert(batch_df, batch_id)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.version() >= batch_id:
            discard(batch_df)
            return
        with short_lived_scratch(self.spark):
            self.apply(batch_df, batch_id)


class DistinctCountTable(LiveTable):
    """A live table of running aggregates plus an exact distinct count in the column named by ``count``.

    The state store holds one small entry per (key, value) pair instead of an unbounded set per key. Each batch
    increments the stored count by the number of newly seen values.
    """

    count: str

    def with_new_values(
        self, stream_df: DataFrame, value_col: str, *aggregates: Column
    ) -> DataFrame:
        """Compute a row of ``aggregates`` per key and an ``is_new`` row per (key, value) pair in a single pass."""
        exploded_df = stream_df.withColumn(
            "counted", explode(array(lit(None), value_col))
        )
        return aggregate_with_new_flag(
            exploded_df, [*self.keys, "counted"], *aggregates
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        agg_cols = [
            name for name in self.table.columns if name not in (*self.keys, self.count)
        ]
        updates = batch_df.groupBy(*self.keys).agg(
            expr(f"count_if(is_new AND counted IS NOT NULL) AS {self.count}"),
            *[
                expr(f"max({name}) FILTER (WHERE counted IS NULL) AS {name}")
                for name in agg_cols
            ],
        )
        with cached(updates):
            stored = self.table.read(self.table.buckets_of(updates)).selectExpr(
                *self.keys, f"{self.count} AS before"
            )
            joined = updates.join(stored, list(self.keys), "left")
            self.table.upsert(
                joined.withColumn(
                    self.count, expr(f"{self.count} + coalesce(before, 0)")
                ),
                batch_id,
            )


def aggregate_with_new_flag(
    stream_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream, setting ``is_new`` for groups first seen in the current micro-batch.

    Unlike ``dropDuplicates``, this combines duplicates before the shuffle, so a heavily duplicated key doesn't
    overload the task that holds its state.
    """
    timestamped_df = stream_df.withColumn("batch_time", current_timestamp())
    return timestamped_df.groupBy(*keys).agg(
        expr("min(batch_time) = max(batch_time) AS is_new"), *aggregates
    )
