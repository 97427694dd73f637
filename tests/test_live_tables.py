"""Tests for live tables with late data, restarts and retried batches. All messages are synthetic."""

import pytest

from roadtick.model import LINK_STATS_SCHEMA
from roadtick.plans.catalog import load_sql_definitions
from roadtick.plans.defaults import RUN_START
from roadtick.sources.stores import StatsStore
from roadtick.sources.tables import read_table
from roadtick.sources.topics import FolderTopic, sort_for_publishing
from roadtick.streaming import links, vehicles
from roadtick.streaming.runner import await_end
from tests.builders import at, make_messages, report, road_links
from tests.compare import assert_matches_sql, assert_rows

TOPIC = "topic_messages"
STATS = "stored_link_stats"


@pytest.fixture
def feed(spark, tmp_path):
    """Publish payloads, run a job on all available data, and return its output table."""
    topic = FolderTopic(spark, str(tmp_path / "topic"))

    def publish_and_run(job, *payloads, arrival=0, extra_streams=()):
        if payloads:
            topic.publish(make_messages(spark, payloads, topic.read().count(), arrival))
        await_end(job.start(topic.stream(), *extra_streams, interval=None))
        return job.read()

    return publish_and_run


@pytest.mark.parametrize(
    ("name", "make", "tables"),
    [
        ("stream_link_windows", links.LinkWindows, [TOPIC]),
        ("stream_sliding_speed", links.SlidingSpeeds, [TOPIC]),
        ("stream_link_totals", links.LinkTotals, [STATS]),
        ("stream_congestion_alerts", links.CongestionAlerts, [TOPIC]),
        ("stream_dedup", vehicles.ReportDeduplicator, [TOPIC]),
        ("stream_vehicle_state", vehicles.VehicleStates, [TOPIC]),
        ("stream_route_distance", vehicles.RouteDistances, [TOPIC]),
        ("stream_trip_sessions", vehicles.TripSessions, [TOPIC]),
        ("stream_slow_vehicles", vehicles.SlowVehicles, [TOPIC, STATS]),
    ],
)
def test_out_of_order_arrival_and_batch_retry_do_not_change_results(
    spark, tmp_path, awkward_dir, name, make, tables
):
    extra_args = {
        links.CongestionAlerts: [read_table(spark, awkward_dir, "road_links")],
        vehicles.SlowVehicles: [RUN_START],
    }
    # Deduplication keeps the first report to arrive, so that job needs the original arrival order.
    order_expr = (
        "seq"
        if make is vehicles.ReportDeduplicator
        else "hash(monotonically_increasing_id())"
    )
    source_dfs = [read_table(spark, awkward_dir, table) for table in tables]
    topics = [
        FolderTopic(spark, str(tmp_path / table), df.schema.toDDL())
        for table, df in zip(tables, source_dfs)
    ]
    deliveries = [
        topic.deliver(
            sort_for_publishing(
                df.selectExpr("*", f"{order_expr} AS arrival"), ["arrival"], 3
            ),
            deliveries=3,
        )
        for topic, df in zip(topics, source_dfs)
    ]
    for batch_id, _ in enumerate(zip(*deliveries, strict=True)):
        job = make(spark, str(tmp_path / "job"), *extra_args.get(make, []))
        await_end(job.start(*[topic.stream() for topic in topics], interval=None))
        if batch_id == 1:
            # Simulate a crash just before the batch is committed to the checkpoint.
            for commit_file in ("1", ".1.crc"):
                (tmp_path / "job" / "checkpoint" / "commits" / commit_file).unlink()
    assert_matches_sql(job.read(), awkward_dir, load_sql_definitions()[name])


def test_late_position_merges_two_sessions(spark, tmp_path, feed):
    job = vehicles.TripSessions(spark, str(tmp_path / "job"))
    initial_sessions = feed(
        job,
        report("a", 0, "first", speed=2),
        report("a", 120, "last"),
        report("a", 181),
    )
    assert initial_sessions.count() == 3
    assert_rows(
        feed(job, report("a", 60, speed=4)),
        [
            ("a", at(0), at(120), "first", "last", 3, 3.0),
            ("a", at(181), at(181), "AB", "AB", 1, None),
        ],
    )


def test_session_spanning_buckets_is_merged_on_read(spark, tmp_path, feed):
    job = vehicles.TripSessions(spark, str(tmp_path / "job"))
    feed(
        job, *[report("a", second) for second in range(540, 1300, 60) if second != 900]
    )
    assert_rows(
        feed(job, report("a", 900)).select("start_time", "end_time", "n_positions"),
        [(at(540), at(1260), 13)],
    )


@pytest.mark.parametrize(
    "make",
    [
        vehicles.TripSessions,
        vehicles.SlowVehicles,
        links.CongestionAlerts,
        links.LinkWindows,
    ],
)
def test_day_old_position_scans_only_affected_buckets(spark, tmp_path, feed, make):
    extra_args = {
        links.CongestionAlerts: [road_links(spark, [("AB", "A", "B")])],
        vehicles.SlowVehicles: [RUN_START],
    }
    extra_streams = (
        [StatsStore(spark, str(tmp_path / "stats")).stream()]
        if make is vehicles.SlowVehicles
        else []
    )
    job = make(spark, str(tmp_path / "job"), *extra_args.get(make, []))
    feed(job, report("a", 0, speed=1), extra_streams=extra_streams)

    # Corrupt the existing files to verify that buckets between the two new event times are never read.
    assert (bucket_files := list(tmp_path.glob("job/*/*/bucket=*/*.parquet")))
    for file in bucket_files:
        file.write_bytes(b"not parquet")
    feed(
        job,
        report("a", -86_400, speed=1),
        report("a", 7200, speed=1),
        extra_streams=extra_streams,
    )
    assert job.table.version() == 1


@pytest.mark.parametrize("make", [links.LinkWindows, vehicles.RouteDistances])
def test_distinct_counts_scan_topic_once_and_run_in_jvm(spark, tmp_path, make, capsys):
    make(spark, str(tmp_path / "job")).updates(
        FolderTopic(spark, str(tmp_path / "topic")).stream()
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("StreamingRelation") == 1 and "Arrow" not in plan


def test_late_position_updates_alert_time(spark, tmp_path, feed):
    job = links.CongestionAlerts(
        spark, str(tmp_path / "job"), road_links(spark, [("AB", "A", "B")])
    )
    alerts = feed(
        job,
        *[
            report("a", 60 * minute, speed=speed)
            for minute, speed in enumerate([5, 4, 9, 1, 10])
        ],
    )
    assert_rows(
        alerts, [("AB", at(60), "raised", 4.0), ("AB", at(240), "cleared", 10.0)]
    )
    updated_alerts = feed(job, report("b", 65, speed=20))
    assert_rows(
        updated_alerts,
        [("AB", at(180), "raised", 1.0), ("AB", at(240), "cleared", 10.0)],
    )


def test_positions_beyond_allowed_lateness_are_quarantined(spark, tmp_path, feed):
    job = links.SlidingSpeeds(spark, str(tmp_path / "job"))
    windows = feed(
        job,
        report("just in time", 1, speed=10),
        report("too late", 0, speed=99),
        arrival=61,
    )
    assert_rows(
        windows,
        [("AB", at(-60 * minutes_back), 1, 10.0, 10.0) for minutes_back in range(5)],
    )
    assert_rows(job.too_late.read().select("name"), [("too late",)])


def test_late_stats_set_and_clear_slow_vehicle_flag(spark, tmp_path, feed):
    job = vehicles.SlowVehicles(spark, str(tmp_path / "job"), RUN_START)
    store = StatsStore(spark, str(tmp_path / "stats"))
    assert_rows(feed(job, report("a", 70, speed=5), extra_streams=[store.stream()]), [])

    store.append(
        spark.createDataFrame(
            [(0, "AB", time, 1, 20.0, 20.0, 1) for time in (39, 40, 71)],
            LINK_STATS_SCHEMA,
        )
    )
    assert_rows(
        feed(job, extra_streams=[store.stream()]), [(0, "a", "AB", 70, 5.0, 20.0)]
    )

    store.append(
        spark.createDataFrame([(1, "AB", 70, 1, 0.0, 0.0, 1)], LINK_STATS_SCHEMA)
    )
    assert_rows(feed(job, extra_streams=[store.stream()]), [])
