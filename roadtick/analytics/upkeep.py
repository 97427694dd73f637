"""Maintenance of the raw and statistics stores: deduplication, merging, validation and reconciliation."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, struct

from roadtick.functions.clock import (
    elapsed_seconds,
    floor_time,
    timestamp_literal,
    to_local_time,
)
from roadtick.model import FIELDS, MARKER, REPORT_KEY, REPORT_VALUES
from roadtick.operators import link_stats
from roadtick.operators.bitmaps import bitmap_join
from roadtick.operators.joins import lookup_join
from roadtick.operators.tracks import get_observations
from roadtick.sources.workspace import materialize

# Data quality rules for the raw store, mapping each rule name to the SQL predicate that flags a violation.
QUALITY_RULES = {
    "marker": f"name = '{MARKER}'",
    "no_name": "name IS NULL",
    "no_time": "time IS NULL",
    "no_link": "link IS NULL",
    "unknown_link": "link IS NOT NULL AND is_road IS NULL",
    "bad_position": "(position >= 0 AND position < double('inf')) IS NOT TRUE OR position > length",
    "bad_speed": "(speed >= 0 AND speed < double('inf')) IS NOT TRUE",
    "before_start": "time < run_start",
    "repeat": "seq > first_seq",
}


def with_local_time(positions: DataFrame, time_zone: str) -> DataFrame:
    """Return the observations with a ``local_time`` column in ``time_zone``, leaving ``time`` unchanged."""
    return get_observations(positions).withColumn(
        "local_time", to_local_time("time", time_zone)
    )


def deduplicate(positions: DataFrame) -> DataFrame:
    """Keep the first stored observation per vehicle and time, with a copy count and a flag for conflicting values."""
    payload = struct("link", "position", "spacing", "speed")
    deduplicated = (
        get_observations(positions)
        .groupBy(*REPORT_KEY)
        .agg(
            F.min(struct("seq", *REPORT_VALUES)).alias("first"),
            count("*").alias("n_copies"),
            (F.min(payload) != F.max(payload)).alias("conflicting"),
        )
    )
    return deduplicated.select("*", "first.*").select(
        "seq", *FIELDS, "n_copies", "conflicting"
    )


def select_one_per_key(positions: DataFrame, latest: bool = False) -> DataFrame:
    """Keep the observation with the lowest ``seq`` per vehicle and time, or the highest if ``latest`` is true."""
    selected_row = (F.max if latest else F.min)(struct("seq", *REPORT_VALUES)).alias(
        "chosen"
    )
    return (
        get_observations(positions)
        .groupBy(*REPORT_KEY)
        .agg(selected_row)
        .select("*", "chosen.*")
        .select("seq", *FIELDS)
    )


def prefilter_by_report_keys(
    positions: DataFrame, reports: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``positions`` into possible matches and definite non-matches against ``reports`` on vehicle and time.

    Avoids shuffling ``positions``. Times are truncated to the hour to keep the bitmap sparse when ``reports`` is large.
    """
    join_keys = ["name", floor_time("time", 3600)]
    return bitmap_join(positions, reports, join_keys, "left_semi"), bitmap_join(
        positions, reports, join_keys, "left_anti"
    )


def find_rule_violations(
    positions: DataFrame, links: DataFrame, run_start: datetime
) -> DataFrame:
    """Return rows that violate any of the ``QUALITY_RULES``, with the violated rule names in ``rules``."""
    keyed_rows = positions.dropna(subset=list(REPORT_KEY))
    seq_ranges = keyed_rows.groupBy(*REPORT_KEY).agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")
    )
    duplicate_keys = materialize(
        seq_ranges.filter("last_seq > first_seq").drop("last_seq")
    )

    enriched = lookup_join(
        positions,
        links.selectExpr("link", "length", "true AS is_road"),
        ["link"],
        "left",
    )
    enriched = lookup_join(
        enriched, duplicate_keys, REPORT_KEY, "left", skewed_like=positions
    )
    enriched = enriched.withColumn("run_start", timestamp_literal(run_start))
    rule_exprs = ", ".join(
        f"if({condition}, '{rule}', null)" for rule, condition in QUALITY_RULES.items()
    )
    violations = enriched.filter(
        " OR ".join(f"({condition})" for condition in QUALITY_RULES.values())
    )
    return violations.selectExpr(
        *positions.columns, f"array_compact(array({rule_exprs})) AS rules"
    )


def count_rule_violations(violations: DataFrame, total_rows: int) -> DataFrame:
    """Return each rule's violation count and its share of ``total_rows``, including rules with no violations."""
    counts = violations.selectExpr(
        *[
            f"count_if(array_contains(rules, '{rule}')) AS {rule}"
            for rule in QUALITY_RULES
        ]
    )
    per_rule = counts.unpivot([], list(QUALITY_RULES), "rule", "n_rows")
    return per_rule.withColumn("share", col("n_rows") / max(total_rows, 1))


def reconcile(positions: DataFrame, stats: DataFrame, run_start: datetime) -> DataFrame:
    """Return the (link, second) pairs whose counts differ between the raw and statistics stores."""
    raw = get_observations(positions).withColumn(
        "time", elapsed_seconds("time", run_start)
    )
    combined = raw.selectExpr(
        "link", "time", "1L AS raw_count", "0L AS stats_count"
    ).union(stats.selectExpr("link", "time", "0L", "vcount"))
    counts = (
        link_stats.filter_to_run(combined)
        .groupBy("link", "time")
        .agg(
            F.sum("raw_count").alias("raw_count"),
            F.sum("stats_count").alias("stats_count"),
        )
    )
    status = "CASE WHEN stats_count = 0 THEN 'raw_only' WHEN raw_count = 0 THEN 'stats_only' ELSE 'differs' END"
    return counts.filter("raw_count <> stats_count").withColumn("status", expr(status))


def compute_minute_totals(positions: DataFrame) -> DataFrame:
    """Compute the observation count, speed sum and non-null speed count per link and minute."""
    return (
        get_observations(positions)
        .groupBy("link", floor_time("time", 60).alias("minute"))
        .agg(
            count("*").alias("n_obs"),
            F.sum("speed").alias("speed_sum"),
            count("speed").alias("speed_n"),
        )
    )


def merge_minute_history(history: DataFrame, positions: DataFrame) -> DataFrame:
    """Merge the totals of expired and retained rows per link and minute.

    ``history`` is the output of ``compute_minute_totals`` for the expired rows.
    """
    retained = compute_minute_totals(positions).selectExpr("*", "false AS expired")
    combined = history.selectExpr("*", "true AS expired").unionByName(retained)
    return combined.groupBy("link", "minute").agg(
        expr("sum(if(expired, n_obs, 0)) AS n_expired"),
        expr("sum(if(expired, 0, n_obs)) AS n_kept"),
        expr("try_divide(sum(speed_sum), sum(speed_n)) AS avg_speed"),
    )


def compute_store_totals(positions: DataFrame, stats: DataFrame) -> DataFrame:
    """Compute per-link totals for both ingest stores. The three counts match unless data was lost or duplicated."""
    raw_totals = positions.groupBy("link").agg(
        count("*").alias("raw_rows"), count_distinct("seq").alias("n_messages")
    )
    stats_totals = stats.groupBy("link").agg(
        F.sum("vcount").alias("sum_count"), F.max("time").alias("last_elapsed")
    )
    return raw_totals.join(stats_totals, "link", "full").fillna(
        0, ["raw_rows", "n_messages", "sum_count"]
    )
