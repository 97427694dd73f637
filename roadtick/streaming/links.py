"""Live tables for per-link metrics and congestion alerts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, lag, window

from roadtick.functions.clock import floor_time
from roadtick.model import POSITION_SCHEMA
from roadtick.operators import link_stats
from roadtick.operators.messages import decode_positions
from roadtick.operators.ranking import flag_winners
from roadtick.sources.stores import Store
from roadtick.sources.versioned import BUCKET_SECONDS, KeyedTable
from roadtick.streaming.live import (
    DistinctCountTable,
    LiveTable,
    aggregate_with_new_flag,
)
from roadtick.streaming.runner import cached


class LinkWindows(DistinctCountTable):
    """Position count, distinct vehicle count and average speed per link and minute, updated as late data arrives."""

    schema = "link string, window_start timestamp, n_positions bigint, n_vehicles bigint, avg_speed double"
    keys = ("link", "window_start")
    second = "unix_seconds(window_start)"
    count = "n_vehicles"

    def updates(self, messages: DataFrame) -> DataFrame:
        positions = decode_positions(messages).withColumn(
            "window_start", floor_time("time", 60)
        )
        aggregates = F.count("*").alias("n_positions"), avg("speed").alias("avg_speed")
        return self.with_new_values(positions, "name", *aggregates)


class SlidingSpeeds(LiveTable):
    """Speed statistics per link over five-minute windows that slide every minute.

    Positions that reach the topic more than ``max_lag`` seconds after their event time are routed to ``too_late``.
    Unlike a watermark, this rule is independent of micro-batch boundaries. It also means only recent windows
    can change, so the table itself serves as the state: each batch is merged into the windows it affects.
    """

    schema = "link string, window_start timestamp, n_positions bigint, speed_sum double, speed_n bigint, max_speed double"
    keys = ("link", "window_start")
    second = "unix_seconds(window_start)"

    def __init__(self, spark: SparkSession, folder: str, max_lag: int = 60):
        super().__init__(spark, folder)
        self.max_lag = max_lag
        self.too_late = Store(
            spark, f"{folder}/too_late", f"{POSITION_SCHEMA}, broker_time timestamp"
        )
        self.too_late.create()

    def updates(self, messages: DataFrame) -> DataFrame:
        return decode_positions(messages)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_too_late = expr(
            f"unix_micros(broker_time) - unix_micros(time) > {self.max_lag * 1_000_000}"
        )
        with cached(batch) as positions:
            self.too_late.append(positions.filter(is_too_late), f"{batch_id:012d}")
            increments = (
                positions.filter(~is_too_late)
                .withColumn(
                    "window_start", window("time", "5 minutes", "1 minute")["start"]
                )
                .selectExpr(
                    *self.keys,
                    "1L AS n_positions",
                    "speed AS speed_sum",
                    "bigint(speed IS NOT NULL) AS speed_n",
                    "speed AS max_speed",
                    "true AS touched",
                )
            )
            existing = self.table.read(self.table.buckets_of(increments))
            windows = (
                increments.unionByName(existing, allowMissingColumns=True)
                .groupBy(*self.keys)
                .agg(
                    *[
                        F.sum(name).alias(name)
                        for name in ("n_positions", "speed_sum", "speed_n")
                    ],
                    *[F.max(name).alias(name) for name in ("max_speed", "touched")],
                )
            )
            self.table.upsert(windows.filter("touched"), batch_id)

    def read(self) -> DataFrame:
        """Read all windows, including those still open."""
        return self.table.read().selectExpr(
            *self.keys,
            "n_positions",
            "try_divide(speed_sum, speed_n) AS avg_speed",
            "max_speed",
        )


class LinkTotals(LiveTable):
    """Running totals per link, streamed from the statistics store. Rows from retried batches are deduplicated."""

    schema = "link string, vcount bigint, speed_sum double, speed_n bigint, time bigint"
    keys = ("link",)

    def updates(self, stats: DataFrame) -> DataFrame:
        return aggregate_with_new_flag(link_stats.filter_to_run(stats), stats.columns)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        combined = batch.filter("is_new").unionByName(
            self.table.read(), allowMissingColumns=True
        )
        max_aggs = [F.max(name).alias(name) for name in ("time", "is_new")]
        self.table.upsert(
            combined.groupBy("link")
            .agg(*link_stats.build_merge_aggregates(), *max_aggs)
            .filter("is_new"),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Read the totals. ``is_least_busy`` is computed at read time so that ranking changes don't rewrite rows."""
        totals = self.table.read().selectExpr(
            "link",
            "vcount AS sum_count",
            "try_divide(speed_sum, speed_n) AS avg_speed",
            "time AS last_time",
        )
        return flag_winners(totals, "sum_count", "is_least_busy", lowest=True)


class CongestionAlerts(LiveTable):
    """Alerts raised when average speed drops below 25% of free-flow speed and cleared when it reaches 50%.

    A late position can change a minute's average speed and therefore the link's events. Averages are stored in a
    separate table, and each batch recomputes events for its links in the affected time buckets. Each bucket stores
    the link's initial state and every transition, so buckets are independent of each other.
    """

    schema = "link string, minute timestamp, event string, avg_speed double"
    keys = ("link", "minute")
    second = "unix_seconds(minute)"

    # Alert state per link and minute. Between the two thresholds, the link keeps its previous state (hysteresis).
    _STATE = """
        CASE WHEN round(avg_speed, 6) < round(free_flow_speed / 4, 6) THEN 'raised'
             WHEN round(avg_speed, 6) >= round(free_flow_speed / 2, 6) THEN 'cleared' END
    """

    def __init__(self, spark: SparkSession, folder: str, links: DataFrame):
        super().__init__(spark, folder)
        self._free_flow = links.select("link", "free_flow_speed")
        schema = "link string, minute timestamp, avg_speed double"
        self._means = KeyedTable(
            spark, f"{folder}/means", schema, self.keys, second=self.second
        )

    def updates(self, messages: DataFrame) -> DataFrame:
        speeds = decode_positions(messages).filter("speed IS NOT NULL")
        return speeds.groupBy("link", floor_time("time", 60).alias("minute")).agg(
            avg("speed").alias("avg_speed")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as updates:
            buckets = self.table.buckets_of(updates)
            self._means.upsert(updates, batch_id)
            avg_speeds = self._means.read(buckets).join(
                self._free_flow.join(updates, "link", "left_semi"), "link"
            )
            states = avg_speeds.selectExpr(
                "link", "minute", f"{self._STATE} AS event", "avg_speed"
            ).dropna(subset="event")
            bucket_window = Window.partitionBy(
                "link", floor_time("minute", BUCKET_SECONDS)
            ).orderBy("minute")
            changes = states.withColumn(
                "before", lag("event").over(bucket_window)
            ).filter("event IS DISTINCT FROM before")
            self.table.upsert(
                changes,
                batch_id,
                removed=self.table.read(buckets).join(updates, "link", "left_semi"),
            )

    def read(self) -> DataFrame:
        """Read the alerts, dropping a bucket's initial state when it repeats the link's previous state."""
        previous_event = lag("event", default="cleared").over(
            Window.partitionBy("link").orderBy("minute")
        )
        return (
            self.table.read()
            .withColumn("before", previous_event)
            .filter("event <> before")
            .drop("before")
        )
