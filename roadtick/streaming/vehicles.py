"""Streaming jobs that maintain vehicle-level tables."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    make_interval,
    session_window,
    struct,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from roadtick.analytics.questions import route_distance
from roadtick.functions.clock import elapsed_seconds, floor_time
from roadtick.model import LINK_STATS_SCHEMA, POSITION_SCHEMA, REPORT_KEY, REPORT_VALUES
from roadtick.operators import link_stats
from roadtick.operators.joins import lookup_join
from roadtick.operators.messages import decode_positions
from roadtick.operators.ranking import flag_winners
from roadtick.sources.stores import RawStore
from roadtick.sources.versioned import BUCKET_SECONDS, KeyedTable
from roadtick.sources.workspace import materialize
from roadtick.streaming.live import (
    DistinctCountTable,
    LiveTable,
    aggregate_with_new_flag,
)
from roadtick.streaming.runner import DEFAULT_INTERVAL, cached, discard, start_query


class ReportDeduplicator:
    """Deduplicates reports by vehicle and event time, appending the first occurrence to a raw store."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.store = RawStore(spark, f"{folder}/table")
        self.store.create()

    def start(
        self, messages: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint.

        ``dropDuplicates`` would keep an arbitrary duplicate within a batch, so an aggregation selects the first.
        """
        first_report = F.min(struct("seq", *REPORT_VALUES)).alias("first")
        reports = aggregate_with_new_flag(
            decode_positions(messages), REPORT_KEY, first_report
        )
        writer = (
            reports.select("*", "first.*")
            .writeStream.outputMode("update")
            .foreachBatch(self._append)
        )
        return start_query(self.spark, writer, f"{self.folder}/checkpoint", interval)

    def read(self) -> DataFrame:
        """Return the deduplicated reports written so far."""
        return self.store.read()

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.store.append(batch_df.filter("is_new"), f"{batch_id:012d}"):
            discard(batch_df)


class VehicleStates(LiveTable):
    """Tracks each vehicle's latest position by event time and its report count."""

    schema = f"{POSITION_SCHEMA}, n_positions bigint"
    keys = ("name",)

    def updates(self, messages: DataFrame) -> DataFrame:
        report = struct("time", "seq", *REPORT_VALUES)
        aggregates = F.max(report).alias("latest"), F.count("*").alias("n_positions")
        states = decode_positions(messages).groupBy("name").agg(*aggregates)
        return states.select("name", "latest.*", "n_positions")


class RouteDistances(DistinctCountTable):
    """Tracks each vehicle's cumulative route distance, bucketed by the processing time of its first report."""

    schema = (
        "name string, n_links bigint, n_positions bigint, first_position double, last_position double, "
        "first_seen timestamp"
    )
    keys = ("name",)
    second = "unix_seconds(first_seen)"
    count = "n_links"

    def updates(self, messages: DataFrame) -> DataFrame:
        return self.with_new_values(
            decode_positions(messages),
            "link",
            F.count("*").alias("n_positions"),
            expr("min_by(position, struct(time, seq)) AS first_position"),
            expr("max_by(position, struct(time, seq)) AS last_position"),
            F.min("batch_time").alias("first_seen"),
        )

    def read(self) -> DataFrame:
        """Return the distances with ``is_longest``, computed at read time so that a new maximum rewrites no rows."""
        distances = self.table.read().select(
            "name", "n_links", "n_positions", route_distance().alias("route_distance")
        )
        return flag_winners(distances, "route_distance", "is_longest", decimals=6)


class TripSessions(LiveTable):
    """Sessionizes each vehicle's reports into trips, splitting on gaps longer than ``max_gap`` seconds.

    A streaming session window needs a watermark, which would drop late reports. The table holds the state
    instead: each batch merges its reports with the stored sessions that they could extend or connect.
    Sessions are stored as one partial session per time bucket, so a batch reads only the buckets it affects.
    """

    schema = (
        "name string, start_time timestamp, end_time timestamp, n_positions bigint, speed_sum double, speed_n bigint, "
        "first struct<time: timestamp, seq: bigint, link: string>, "
        "last struct<time: timestamp, seq: bigint, link: string>"
    )
    keys = ("name", "start_time")
    second = "unix_seconds(start_time)"

    def __init__(self, spark: SparkSession, folder: str, max_gap: int = 60):
        super().__init__(spark, folder)
        self.max_gap = max_gap

    def updates(self, messages: DataFrame) -> DataFrame:
        return decode_positions(messages).selectExpr(
            "name",
            "struct(time, seq, link) AS first",
            "struct(time, seq, link) AS last",
            "1L AS n_positions",
            "speed AS speed_sum",
            "bigint(speed IS NOT NULL) AS speed_n",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # A tumbling window of max_gap seconds can't contain a session gap, so pre-aggregate it before sessionizing.
        window_start = floor_time("first.time", self.max_gap)
        bucket = floor_time("first.time", BUCKET_SECONDS)
        with cached(self._merged(batch_df, window_start, bucket)) as partials:
            existing_sessions = self.table.read(self.table.buckets_of(partials)).join(
                partials, "name", "left_semi"
            )
            sessions = self._merged(
                partials.unionByName(existing_sessions), bucket, self._session()
            )
            self.table.upsert(sessions, batch_id, removed=existing_sessions)

    def read(self) -> DataFrame:
        """Return all sessions, including open ones, merging partial sessions across bucket boundaries."""
        df = self.table.read()
        lower = unix_seconds("start_time") - self.max_gap
        upper = unix_seconds("end_time") + self.max_gap
        within_bucket = floor(lower / BUCKET_SECONDS) == floor(upper / BUCKET_SECONDS)
        return (
            df.filter(within_bucket)
            .unionByName(self._merged(df.filter(~within_bucket), self._session()))
            .selectExpr(
                "name",
                "start_time",
                "end_time",
                "first.link AS first_link",
                "last.link AS last_link",
                "n_positions",
                "try_divide(speed_sum, speed_n) AS avg_speed",
            )
        )

    def _session(self) -> Column:
        duration = unix_seconds("end_time") - unix_seconds("start_time")
        return session_window("start_time", make_interval(secs=duration + self.max_gap))

    def _merged(self, partials: DataFrame, *group_cols: Column) -> DataFrame:
        merged = partials.groupBy("name", *group_cols).agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.min("first.time").alias("start_time"),
            F.max("last.time").alias("end_time"),
            *[
                F.sum(name).alias(name)
                for name in ("n_positions", "speed_sum", "speed_n")
            ],
        )
        return merged.select(self.table.columns)


class SlowVehicles(LiveTable):
    """Flags positions whose speed is below half their link's mean speed over the trailing ``lookback`` seconds.

    Positions and statistics may arrive out of order, and a late statistic can set or clear a flag. A
    stream-stream join could not retract a flag, and would pair every position with every statistic in its time
    range. Both streams are stored in tables instead, and each batch recomputes the affected (link, minute) pairs.
    """

    schema = "seq bigint, name string, link string, elapsed bigint, speed double, link_speed double"
    keys = ("link", "elapsed", "seq")
    second = "elapsed"

    def __init__(
        self, spark: SparkSession, folder: str, run_start: datetime, lookback: int = 30
    ):
        super().__init__(spark, folder)
        self.run_start = run_start
        self.lookback = lookback
        position_schema = (
            "seq bigint, name string, link string, time bigint, speed double"
        )
        self._positions = KeyedTable(
            spark, f"{folder}/positions", position_schema, ["seq"], second="time"
        )
        # Keying on all columns deduplicates the rows written by a retried batch.
        all_columns = StructType.fromDDL(LINK_STATS_SCHEMA).names
        self._stats = KeyedTable(
            spark, f"{folder}/stats", LINK_STATS_SCHEMA, all_columns, second="time"
        )

    def updates(self, messages: DataFrame, stats: DataFrame) -> DataFrame:
        positions = (
            decode_positions(messages)
            .filter("speed >= 0")
            .withColumn("time", elapsed_seconds("time", self.run_start))
        )
        valid_stats = stats.dropna(subset=["link", "time"]).filter(
            link_stats.HAS_SPEEDS
        )
        return positions.select(self._positions.columns).unionByName(
            valid_stats, allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            self._positions.upsert(cached_df.filter("seq IS NOT NULL"), batch_id)
            self._stats.upsert(cached_df.filter("seq IS NULL"), batch_id)
            affected_keys = materialize(
                cached_df.select("link", self._minutes_in_reach()).distinct()
            )

        buckets = self.table.buckets_of(
            affected_keys.selectExpr("60 * minute AS elapsed")
        )
        stats_buckets = {
            bucket + delta
            for bucket in buckets
            for delta in range(-self.lookback // BUCKET_SECONDS, 1)
        }

        def filter_affected(df: DataFrame) -> DataFrame:
            with_minute = df.selectExpr("*", "floor(elapsed / 60) AS minute")
            return lookup_join(
                with_minute, affected_keys, ["link", "minute"], "left_semi"
            )

        positions = materialize(
            filter_affected(
                self._positions.read(buckets).withColumnRenamed("time", "elapsed")
            )
        )
        stats = self._stats.read(stats_buckets)
        joined = lookup_join(
            positions, self._link_speeds(positions, stats), ["link", "elapsed"]
        )
        previously_flagged = filter_affected(self.table.read(buckets))
        self.table.upsert(
            joined.filter("speed < link_speed / 2"),
            batch_id,
            removed=previously_flagged,
        )

    def _minutes_in_reach(self) -> Column:
        """Explode to one row per minute that contains a second whose lookback window includes ``time``."""
        return expr(
            f"explode(sequence(floor(time / 60), floor((time + {self.lookback}) / 60))) AS minute"
        )

    def _link_speeds(self, positions: DataFrame, stats: DataFrame) -> DataFrame:
        """Compute the trailing mean speed for each (link, second) pair that has a position."""
        sum_cols = ("speed_sum", "speed_n")
        speeds = stats.select(
            "link", self._minutes_in_reach(), col("time").alias("elapsed"), *sum_cols
        )
        lookup_keys = positions.selectExpr("link", "minute", "elapsed", "true AS asked")
        per_second = (
            speeds.unionByName(lookup_keys, allowMissingColumns=True)
            .groupBy("link", "minute", "elapsed")
            .agg(
                *[F.sum(name).alias(name) for name in sum_cols],
                F.max("asked").alias("asked"),
            )
        )
        trailing_window = (
            Window.partitionBy("link", "minute")
            .orderBy("elapsed")
            .rangeBetween(-self.lookback, 0)
        )
        link_speed = F.sum("speed_sum").over(trailing_window) / F.sum("speed_n").over(
            trailing_window
        )
        return (
            per_second.withColumn("link_speed", link_speed)
            .filter("asked")
            .select("link", "elapsed", "link_speed")
        )
