"""Tests for streaming ingestion across micro-batches, restarts and failures. All messages are synthetic."""

import pytest
from pyspark.errors import StreamingQueryException

from roadtick.analytics.upkeep import reconcile, compute_store_totals
from roadtick.operators import link_stats
from roadtick.plans import streams
from roadtick.sources.topics import FolderTopic, KafkaTopic, with_partition_and_offset
from roadtick.streaming.ingest import Ingest, RunStart, load_run_start
from roadtick.streaming.runner import await_end
from tests.builders import at, make_marker_payload, make_messages, report
from tests.compare import assert_rows


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def ingest(spark, tmp_path, topic):
    """Publish payloads and process the backlog with a new ``Ingest`` instance, simulating a restart."""

    def run_ingest(*payloads, setup=lambda job: None):
        if payloads:
            topic.publish(
                make_messages(spark, payloads, first_seq=topic.read().count())
            )
        job = Ingest.in_folder(spark, str(tmp_path))
        setup(job)
        await_end(job.start(topic.stream(), interval=None))
        return job

    return run_ingest


def test_run_start_is_set_by_first_marker_and_persists_across_restarts(spark, ingest):
    assert load_run_start(spark, ingest(report("no marker yet", 10)).checkpoint) is None
    ingest(
        report("ahead", 10),
        make_marker_payload(3),
        report("same batch", 10),
        report("backdated", 2),
        b"\xff",
    )
    job = ingest(make_marker_payload(8), report("restarted", 5))

    assert load_run_start(spark, job.checkpoint) == RunStart(at(3), marker_seq=2)
    assert_rows(job.raw.read().select("name"), [("same batch",), ("restarted",)])
    assert_rows(
        job.stats.read().select("batch_id", "link", "time"),
        [(1, "AB", 7), (2, "AB", 2)],
    )
    early_payloads = [
        report("no marker yet", 10),
        report("ahead", 10),
        report("backdated", 2),
    ]
    expected_rejects = [
        ("not_object", b"\xff"),
        *[("before_start", value) for value in early_payloads],
    ]
    assert_rows(job.rejects.read().drop("seq"), expected_rejects)


def test_multi_partition_records_are_filtered_by_arrival_order_not_offset(
    spark, tmp_path
):
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    early_records = [
        (2, 900, at(1), report("earlier", 9)),
        (0, 7, at(2), report("tied, lower partition", 9)),
    ]
    start_records = [
        (1, 5, at(2), make_marker_payload(3)),
        (2, 901, at(2), report("a", 9)),
        (0, 8, at(3), make_marker_payload(0)),
    ]
    later_records = [
        (0, 9, at(4), report("b", 9)),
        (1, 9, at(4), report("c", 9)),
        (3, 0, at(4), report("d", 9)),
    ]
    records_topic = FolderTopic(spark, str(tmp_path / "records"), schema)
    for batch in (early_records + start_records, later_records):
        records_topic.publish(spark.createDataFrame(batch, schema))
        job = Ingest.in_folder(spark, str(tmp_path))
        await_end(
            job.start(KafkaTopic.from_records(records_topic.stream()), interval=None)
        )

    actual = with_partition_and_offset(job.raw.read()).select(
        "topic_partition", "topic_offset", "name"
    )
    assert_rows(actual, [(2, 901, "a"), (0, 9, "b"), (1, 9, "c"), (3, 0, "d")])
    assert_rows(link_stats.merge(job.stats.read()).select("time", "vcount"), [(6, 4)])
    assert_rows(job.rejects.read().select("reason"), [("before_start",)] * 2)


def test_explicit_run_start_does_not_require_marker(ingest):
    job = ingest(
        report("a", 10),
        make_marker_payload(60),
        report("b", 10),
        setup=lambda job: setattr(job, "run_start", at(4)),
    )
    assert_rows(job.stats.read().select("time", "vcount"), [(6, 2)])


def test_tick_split_across_batches_merges_to_overall_mean_speed(ingest):
    ingest(
        make_marker_payload(),
        report("a", 10, speed=10),
        report("b", 10, speed=20),
        report("c", 9000, speed=1),
    )
    stats = ingest(report("late", 10, speed=60), report("unknown", 10)).stats.read()
    merged = link_stats.merge(stats).select("time", "n_partials", "vcount", "vspeed")
    assert_rows(merged, [(10, 2, 4, 30.0), (9000, 1, 1, 1.0)])


def test_restart_recovers_from_crash_between_raw_and_stats_writes(
    spark, tmp_path, ingest
):
    def inject_stats_failure(job):
        def fail_append(*_):
            raise OSError("made-up outage")

        job.stats.append = fail_append

    with pytest.raises(StreamingQueryException):
        ingest(make_marker_payload(), report("a", 5), b"", setup=inject_stats_failure)
    failed_job = Ingest.in_folder(spark, str(tmp_path))
    assert_rows(
        reconcile(failed_job.raw.read(), failed_job.stats.read(), at(0)),
        [("AB", 5, 1, 0, "raw_only")],
    )

    job = ingest(report("a", 10))
    assert_rows(
        compute_store_totals(job.raw.read(), job.stats.read()), [("AB", 2, 2, 2, 10)]
    )
    assert job.rejects.read().count() == 1


def test_new_query_on_same_stores_is_not_treated_as_retry(tmp_path, ingest):
    ingest(make_marker_payload(), report("a", 5))
    job = ingest(setup=lambda job: setattr(job, "checkpoint", str(tmp_path / "other")))
    assert job.raw.read().count() == 2


def test_running_ingest_consumes_new_messages(spark, tmp_path, topic):
    job = Ingest.in_folder(spark, str(tmp_path))
    query = job.start(topic.stream(), interval="100 milliseconds")
    try:
        for seq, payload in enumerate(
            [make_marker_payload(), report("a", 5), report("a", 10)]
        ):
            topic.publish(make_messages(spark, [payload], first_seq=seq))
            query.processAllAvailable()
            assert job.raw.read().count() == seq
    finally:
        query.stop()


def test_preview_shows_limited_rows_per_batch(spark, sample_dir):
    preview_df = streams.batch_preview(spark, sample_dir)
    counts = (
        preview_df.filter("link = get_json_object(content, '$.link')")
        .groupBy("batch_id", "section")
        .count()
    )
    assert_rows(
        counts,
        [(batch, section, 5) for batch in (0, 1) for section in ("raw", "aggregated")],
    )
