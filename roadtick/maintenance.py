"""In-place maintenance of the ingestion stores. Each step is atomic and idempotent."""

import time
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roadtick.analytics import upkeep
from roadtick.functions.clock import as_utc, timestamp_literal
from roadtick.model import MARKER, REPORT_KEY
from roadtick.operators import link_stats
from roadtick.sources.stores import (
    RawStore,
    StatsStore,
    Store,
    in_full_files,
    partition_of,
)

HISTORY_SCHEMA = (
    "link string, minute timestamp, n_obs bigint, speed_sum double, speed_n bigint"
)


def drop_marker_rows(positions: DataFrame) -> DataFrame:
    """Return the rows whose link is not the start marker placeholder."""
    return positions.filter(col("link") != MARKER)


def deduplicate(raw_store: RawStore) -> None:
    """Deduplicate by vehicle and time, keeping the first stored observation on a link."""
    raw_store.rewrite(
        lambda positions: upkeep.select_one_per_key(drop_marker_rows(positions))
    )


def upsert(raw_store: RawStore, reports: DataFrame) -> None:
    """Upsert ``reports``, which must be unique by vehicle and time. Only affected date partitions are rewritten."""

    def merge(existing: DataFrame) -> DataFrame:
        candidates, unaffected = upkeep.prefilter_by_report_keys(existing, reports)
        return unaffected.unionByName(
            candidates.join(reports, list(REPORT_KEY), "left_anti")
        ).unionByName(reports)

    raw_store.rewrite(merge, raw_store.pieces(raw_store.partitions_of(reports)))


def rebuild_stats(
    stats_store: StatsStore, raw_store: RawStore, run_start: datetime
) -> None:
    """Rebuild the statistics from the raw store. Stop ingestion first, as it writes to both stores."""
    stats_store.replace(
        with_default_batch_id(link_stats.compute_run_stats(raw_store.read(), run_start))
    )


def compact_stats(stats_store: StatsStore) -> None:
    """Compact the statistics to one row per link and second, deduplicating retried batches."""
    stats_store.rewrite(
        lambda partials: with_default_batch_id(link_stats.compact(partials))
    )


def with_default_batch_id(stats: DataFrame) -> DataFrame:
    """Add a ``batch_id`` of -1 to mark statistics that were not written by a micro-batch."""
    return stats.selectExpr("-1L AS batch_id", "*")


def expire_observations(
    raw_store: RawStore, history_store: Store, cutoff: datetime
) -> None:
    """Roll up observations before ``cutoff`` into ``history_store`` by link and minute, then delete them.

    The history is committed first, with metadata listing the raw store pieces it covers. If the job then fails,
    rerunning it deletes those rows without double counting. Rerun it before any other maintenance.
    """

    def delete_expired(pieces: list[str], before: str) -> None:
        if live_pieces := sorted(set(pieces).intersection(raw_store.pieces())):
            is_expired = col("time") < timestamp_literal(datetime.fromisoformat(before))
            raw_store.rewrite(
                lambda df: in_full_files(df).filter(~is_expired | col("time").isNull()),
                live_pieces,
            )

    history_store.create()
    if expiry_commits := history_store.folder.names("commit=expiry-*"):
        delete_expired(**history_store.folder.note(expiry_commits[-1]))

    pieces = [
        piece
        for piece in raw_store.pieces()
        if partition_of(piece) <= as_utc(cutoff).date().isoformat()
    ]
    expired = raw_store.read(pieces).filter(col("time") < timestamp_literal(cutoff))
    if not expired.isEmpty():
        metadata = {"pieces": pieces, "before": as_utc(cutoff).isoformat()}
        history_store.append(
            upkeep.compute_minute_totals(expired),
            f"expiry-{time.time_ns():020d}",
            note=metadata,
        )
        delete_expired(**metadata)
