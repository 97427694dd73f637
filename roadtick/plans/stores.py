"""Jobs that write, maintain and validate the raw and statistics stores.

Jobs write their tables to ``path``, or to scratch space if no path is given.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roadtick import maintenance
from roadtick.analytics import compression, questions, upkeep
from roadtick.model import FIELDS, REPORT_KEY
from roadtick.operators import link_stats
from roadtick.operators.messages import decode_positions
from roadtick.operators.tracks import get_observations
from roadtick.plans.defaults import (
    LOCAL_ZONE,
    QUESTION_PERIOD,
    QUESTION_SECONDS,
    RETENTION_CUTOFF,
    RUN_START,
    Period,
    Seconds,
)
from roadtick.session import bounded_task_size
from roadtick.sources.stores import RawStore, StatsStore, Store
from roadtick.sources.tables import read_archive, read_table, read_tables
from roadtick.sources.versioned import SnapshotTable
from roadtick.sources.workspace import materialize, release, new_scratch_path
from roadtick.streaming.end_to_end import TIE_DECIMALS
from roadtick.streaming.ingest import Ingest
from roadtick.streaming.runner import Archive, replay_into


def raw_store_range(
    spark: SparkSession,
    data_dir: str,
    period: Period = QUESTION_PERIOD,
    path: str | None = None,
    store_format: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Load all observations into a new raw store and query it by time range."""
    store = RawStore(
        spark, path or new_scratch_path(spark, "raw"), store_format, options
    )
    _load_in_arrival_order(
        store, get_observations(read_table(spark, data_dir, "raw_positions")), "seq"
    )
    return store.between(*period)


def stats_store_range(
    spark: SparkSession,
    data_dir: str,
    seconds: Seconds = QUESTION_SECONDS,
    path: str | None = None,
    store_format: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Load all link statistics into a new store and query it by time range."""
    store = StatsStore(
        spark, path or new_scratch_path(spark, "stats"), store_format, options
    )
    _load_in_arrival_order(
        store, read_table(spark, data_dir, "stored_link_stats"), "batch_id"
    )
    return store.between(*seconds).select(
        "batch_id", "link", "time", "vcount", "vspeed"
    )


def local_time_store(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE, path: str | None = None
) -> DataFrame:
    """Store the observations with both event time and local time, and read them back."""
    localized = upkeep.with_local_time(
        read_table(spark, data_dir, "raw_positions"), zone
    )
    store = RawStore(
        spark, path or new_scratch_path(spark, "local"), schema=localized.schema.toDDL()
    )
    store.append(localized)
    return store.read().select("seq", "name", "link", "time", "local_time")


def link_stats_rebuild(
    spark: SparkSession,
    data_dir: str,
    run_start: datetime = RUN_START,
    path: str | None = None,
) -> DataFrame:
    """Rebuild the statistics store from the raw store."""
    stats = link_stats.compute_run_stats(
        read_table(spark, data_dir, "raw_positions"), run_start
    )
    return _round_trip_through_store(
        StatsStore, maintenance.with_default_batch_id(stats), path
    ).drop("batch_id")


def link_stats_compaction(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Compact the statistics store to one row per link and second, dropping duplicates from retried batches."""
    compacted = link_stats.compact(read_table(spark, data_dir, "stored_link_stats"))
    return _round_trip_through_store(
        StatsStore, maintenance.with_default_batch_id(compacted), path
    ).drop("batch_id")


def raw_store_dedup(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Deduplicate the raw store by vehicle and time, flagging conflicting duplicates."""
    return _round_trip_through_store(
        RawStore, upkeep.deduplicate(read_table(spark, data_dir, "raw_positions")), path
    )


def raw_store_merge(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Upsert the topic's positions into the raw store by vehicle and time, and report each row's merge action."""
    store = RawStore(spark, path or new_scratch_path(spark, "raw"))
    if not store.folder.names():
        initial_rows = upkeep.select_one_per_key(
            read_table(spark, data_dir, "raw_positions")
        )
        with bounded_task_size(initial_rows):
            store.append(initial_rows)
    updates = upkeep.select_one_per_key(
        decode_positions(read_archive(spark, data_dir)), latest=True
    )
    with bounded_task_size(updates):
        updates = materialize(updates)

    join_keys = list(REPORT_KEY)
    existing_keys = (
        upkeep.prefilter_by_report_keys(store.read(), updates)[0]
        .select(join_keys)
        .distinct()
        .withColumn("action", lit("updated"))
    )
    actions = materialize(
        updates.select(join_keys)
        .join(existing_keys, join_keys, "left")
        .fillna({"action": "inserted"})
    )
    maintenance.upsert(store, updates)
    candidates, unchanged = upkeep.prefilter_by_report_keys(store.read(), actions)
    release(updates)
    merged = candidates.join(actions, join_keys, "left").unionByName(
        unchanged, allowMissingColumns=True
    )
    return merged.fillna({"action": "kept"}).select(*FIELDS, "action")


def store_maintenance_run(
    spark: SparkSession,
    data_dir: str,
    run_start: datetime = RUN_START,
    seconds: Seconds = QUESTION_SECONDS,
    period: Period = QUESTION_PERIOD,
    path: str | None = None,
) -> DataFrame:
    """Ingest, deduplicate, backfill, rebuild and compact one pair of stores, then run the standard queries."""
    ingest = replace(
        Ingest.in_folder(spark, path or new_scratch_path(spark, "run")),
        run_start=run_start,
    )
    replay_into(ingest, Archive(read_table(spark, data_dir, "topic_messages")))
    raw_store, stats_store = ingest.raw, ingest.stats

    maintenance.deduplicate(raw_store)
    backfill = maintenance.drop_marker_rows(
        read_table(spark, data_dir, "raw_positions")
    )
    maintenance.upsert(raw_store, upkeep.select_one_per_key(backfill, latest=True))
    maintenance.rebuild_stats(stats_store, raw_store, run_start)
    maintenance.compact_stats(stats_store)
    return questions.build_winner_rows(
        stats_store.between(*seconds),
        raw_store.between(*period),
        seconds,
        period,
        TIE_DECIMALS,
    )


def store_retention(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = RETENTION_CUTOFF,
    path: str | None = None,
) -> DataFrame:
    """Load a raw store, roll up expired rows into a history per link and minute, and compact the store."""
    base_path = path or new_scratch_path(spark, "retention")
    raw_store = RawStore(spark, f"{base_path}/raw")
    history_store = Store(spark, f"{base_path}/history", maintenance.HISTORY_SCHEMA)
    if not raw_store.folder.exists():
        _load_in_arrival_order(
            raw_store,
            get_observations(read_table(spark, data_dir, "raw_positions")),
            "seq",
        )
    maintenance.expire_observations(raw_store, history_store, cutoff)
    raw_store.compact()
    return upkeep.merge_minute_history(history_store.read(), raw_store.read())


def raw_store_quality(
    spark: SparkSession,
    data_dir: str,
    run_start: datetime = RUN_START,
    path: str | None = None,
) -> DataFrame:
    """Quarantine stored rows that violate a data quality rule, and count violations by rule."""
    positions = read_table(spark, data_dir, "raw_positions")
    violations = upkeep.find_rule_violations(
        positions, read_table(spark, data_dir, "road_links"), run_start
    )
    quarantined = SnapshotTable(
        spark, path or new_scratch_path(spark, "quarantine")
    ).replace(violations)
    return upkeep.count_rule_violations(quarantined, positions.count())


def store_reconciliation(
    spark: SparkSession, data_dir: str, run_start: datetime = RUN_START
) -> DataFrame:
    """Return mismatches between the raw and statistics stores by link and second."""
    positions, stats = read_tables(
        spark, data_dir, "raw_positions", "stored_link_stats"
    )
    return upkeep.reconcile(positions, stats, run_start)


def track_compression(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Archive the fewest observations needed to interpolate the rest to within ten metres."""
    compressed = compression.compress_tracks(
        read_table(spark, data_dir, "raw_positions")
    )
    return SnapshotTable(spark, path or new_scratch_path(spark, "archive")).replace(
        compressed
    )


def _round_trip_through_store(
    kind: type[RawStore | StatsStore], rows: DataFrame, path: str | None
) -> DataFrame:
    """Overwrite a store with ``rows`` and read them back. Other readers ignore any extra columns."""
    store = kind(
        rows.sparkSession,
        path or new_scratch_path(rows.sparkSession, "store"),
        schema=rows.schema.toDDL(),
    )
    store.replace(rows)
    return store.read()


def _load_in_arrival_order(store: Store, rows: DataFrame, arrival: str) -> None:
    """Append ``rows`` in two batches split at the midpoint of the ``arrival`` column, earlier batch first."""
    midpoint = rows.selectExpr(
        f"coalesce(min({arrival}) DIV 2 + max({arrival}) DIV 2, 0)"
    ).first()[0]
    store.append(rows.filter(col(arrival) <= midpoint))
    store.append(rows.filter(col(arrival) > midpoint))
