"""Tests for in-place store maintenance: partition rewrites, file cleanup and failure recovery."""

import shutil

import pytest

from roadtick import maintenance
from roadtick.analytics.upkeep import merge_minute_history
from roadtick.plans import stores
from roadtick.sources.stores import RawStore, StatsStore, Store
from roadtick.streaming.runner import await_end, start_file_sink
from tests.builders import at, make_positions
from tests.compare import assert_rows, collect_rows
from tests.costs import costs

DAY = 86_400


@pytest.fixture
def raw(spark, tmp_path):
    """Return a raw store with two appends from the same writer, each spanning two day partitions."""
    store = RawStore(spark, str(tmp_path / "raw"))
    store.append(
        make_positions(spark, [("a", 10, "AB", 0.0, 10.0), ("a", DAY, "AB", 0.0, 1.0)]),
        "writer-1",
    )
    store.append(
        make_positions(
            spark, [("b", 30, "AB", 0.0, 20.0), ("b", DAY, "AB", 0.0, None)]
        ),
        "writer-2",
    )
    return store


@pytest.mark.parametrize(
    ("job", "kind"),
    [
        (stores.link_stats_compaction, StatsStore),
        (stores.raw_store_dedup, RawStore),
        (stores.raw_store_merge, RawStore),
    ],
)
def test_job_writes_readable_store_and_is_idempotent(
    spark, tmp_path, awkward_dir, job, kind
):
    n_returned = job(spark, awkward_dir, path=str(tmp_path)).count()
    stored_rows = collect_rows(kind(spark, str(tmp_path)).read())
    assert len(stored_rows) == n_returned > 0
    job(spark, awkward_dir, path=str(tmp_path))
    assert_rows(kind(spark, str(tmp_path)).read(), stored_rows)


def test_upsert_rewrites_only_affected_day_partitions(spark, tmp_path, raw):
    next_day_files = sorted(tmp_path.glob("raw/*/day=2024-06-22/*.parquet"))
    maintenance.upsert(raw, make_positions(spark, [("a", 10, "BC", None, None)]))
    assert_rows(
        raw.between(at(0), at(60)).select("name", "link", "speed"),
        [("a", "BC", None), ("b", "AB", 20.0)],
    )
    assert sorted(tmp_path.glob("raw/*/day=2024-06-22/*.parquet")) == next_day_files


def test_upsert_does_not_shuffle_rows_of_unaffected_vehicles(
    spark, tmp_path, no_broadcast
):
    stored_rows = [
        (f"v{vehicle}", 5 * tick, "AB", 0.0, 1.0)
        for vehicle in range(100)
        for tick in range(20)
    ]
    store = RawStore(spark, str(tmp_path / "raw"))
    store.append(make_positions(spark, stored_rows))
    updates = [("v0", 0, "BC", 0.0, 2.0), ("v0", 100, "BC", 0.0, 2.0)]
    with costs(spark) as metrics:
        maintenance.upsert(store, make_positions(spark, updates))
    assert 0 < metrics.shuffled_rows < len(stored_rows) / 10
    assert_rows(
        store.read().drop("seq"),
        collect_rows(make_positions(spark, stored_rows[1:] + updates).drop("seq")),
    )


def test_compaction_deletes_superseded_files_and_keeps_append_retries_idempotent(
    spark, tmp_path, raw
):
    rows = collect_rows(raw.read())
    raw.compact()
    assert (
        len(list(tmp_path.glob("raw/*/day=*/*.parquet"))) == 2 and not raw.leftovers()
    )
    assert not raw.append(
        make_positions(spark, [("b", 30, "AB", 0.0, 20.0)]), "writer-2"
    )
    assert_rows(raw.read(), rows)


def test_files_from_another_run_are_superseded_but_not_deleted(spark, tmp_path, raw):
    copied_store = RawStore(
        spark, str(shutil.copytree(tmp_path / "raw", tmp_path / "inherited"))
    )
    files = list(tmp_path.glob("inherited/**/*.parquet"))
    pieces = copied_store.pieces()
    for _ in range(2):
        maintenance.deduplicate(copied_store)
    assert_rows(copied_store.read(), collect_rows(raw.read()))
    assert all(file.exists() for file in files) and copied_store.leftovers() == pieces


def test_streaming_reader_does_not_reprocess_compacted_rows(spark, tmp_path, raw):
    for _ in range(2):
        await_end(
            start_file_sink(
                raw.stream(),
                str(tmp_path / "copy"),
                str(tmp_path / "checkpoint"),
                interval=None,
            )
        )
        raw.compact()
    assert spark.read.parquet(str(tmp_path / "copy")).count() == 4


def test_expiry_retry_after_partial_failure_does_not_double_count(
    spark, tmp_path, raw, monkeypatch
):
    history = Store(spark, str(tmp_path / "history"), maintenance.HISTORY_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(raw, "replace", None)
        maintenance.expire_observations(raw, history, at(30))
    assert history.read().count() == 1 and raw.read().count() == 4

    raw.append(make_positions(spark, [("late", 29, "AB", 0.0, 60.0)]))
    for _ in range(2):
        maintenance.expire_observations(raw, history, at(30))
        totals = merge_minute_history(history.read(), raw.read())
        assert_rows(totals, [("AB", at(0), 2, 1, 30.0), ("AB", at(DAY), 0, 2, 1.0)])
