"""Test stores, versioned tables, topics, exports and scratch space. Server addresses are placeholders."""

import csv
import json
from pathlib import Path
from unittest.mock import Mock, patch
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.functions import col, expr

from roadtick.analytics.topic_health import producer_runs
from roadtick.plans.defaults import RUN_START
from roadtick.session import settings
from roadtick.sources import exports, workspace
from roadtick.sources.stores import FILE_FORMATS, RawStore
from roadtick.sources.topics import FolderTopic, KafkaTopic
from roadtick.sources.versioned import KeyedTable, SnapshotTable
from roadtick.streaming.publish import build_position_messages, publish
from roadtick.streaming.runner import await_end, start_query
from tests.builders import (
    SMALL_EXPORT,
    at,
    make_messages,
    make_positions,
    make_small_export,
)
from tests.compare import assert_rows, collect_rows

CSV_HEADER = ["seq", "name", "dn", "orig", "dest", "t", "link", "x", "s", "v"]


def create_key_value_df(spark, **values):
    return spark.createDataFrame(values.items(), "key string, value int")


def inject_runtime_failure(df):
    return df.where(expr("assert_true(monotonically_increasing_id() < 0) IS NULL"))


def write_csv(path, rows):
    with path.open("w", newline="") as file:
        csv.writer(file).writerows(rows)


@pytest.mark.parametrize("store_format", FILE_FORMATS)
def test_store_round_trips_appended_rows(spark, tmp_path, store_format):
    store = RawStore(spark, str(tmp_path / "new"), store_format)
    with pytest.raises(FileNotFoundError):
        store.read()
    store.create()
    assert_rows(store.between(at(0), at(9)), [])

    names = ["", " padded ", 'van, "blue"', "two\nlines", "配送"]
    df = make_positions(
        spark, [(name, i * 40_000, "AB", 13.7, None) for i, name in enumerate(names)]
    )
    store.append(df.limit(0))
    assert_rows(store.read(), [])
    store.append(df)
    store.append(df)
    assert_rows(store.read(), collect_rows(df) * 2)
    assert_rows(store.between(at(40_000), at(120_000)), collect_rows(df)[1:4] * 2)


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    store = RawStore(spark, str(tmp_path))
    df = make_positions(spark, [("a", 0, "AB", 0.0, 0.0)])
    with pytest.raises(PySparkException):
        store.append(inject_runtime_failure(df), "batch-1")
    assert not list(tmp_path.iterdir())
    assert [store.append(df, "batch-1") for _ in range(2)] == [True, False]
    assert_rows(store.read(), collect_rows(df))


def test_store_prunes_day_partitions_and_writes_timestamp_statistics(spark, tmp_path):
    store = RawStore(spark, str(tmp_path))
    store.append(
        make_positions(spark, [("a", day * 86_400, "AB", 0.0, 0.0) for day in range(2)])
    )
    [first_day_file], [second_day_file] = (
        list(tmp_path.glob(f"*/day=2024-06-{day}/*.parquet")) for day in (21, 22)
    )
    assert pq.read_metadata(first_day_file).row_group(0).column(4).statistics.min == at(
        0
    )

    # Corrupt the second day's file to verify that its partition is never read.
    second_day_file.write_bytes(b"not parquet")
    assert store.between(at(0), at(60)).count() == 1


def test_connector_options_are_passed_through(spark):
    options = {
        "connection.uri": "mongodb://db.example",
        "database": "traffic",
        "collection": "raw",
    }
    store = RawStore(spark, None, "mongodb", options)
    with patch.object(DataFrameWriter, "save") as save, patch.object(
        DataFrameReader, "load"
    ) as load:
        store.append(make_positions(spark, []))
        store.read()
    save.assert_called_once_with(None, format="mongodb", mode="append", **options)
    load.assert_called_once_with(None, format="mongodb", schema=store.schema, **options)


def test_snapshot_replace_is_atomic(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(create_key_value_df(spark, a=1, b=2))
    table.replace(table.read().where("key = 'a'"))
    with pytest.raises(PySparkException):
        table.replace(inject_runtime_failure(create_key_value_df(spark, c=3)))
    assert_rows(table.read(), [("a", 1)])


@pytest.mark.parametrize("compact_every", [1, 2, 50])
def test_upsert_updates_inserts_and_deletes_rows(spark, tmp_path, compact_every):
    table = KeyedTable(
        spark, str(tmp_path), "key string, value int", ["key"], compact_every
    )
    assert_rows(table.read(), [])
    table.upsert(create_key_value_df(spark, a=1, b=1, c=1, e=1))
    table.upsert(
        create_key_value_df(spark, b=2),
        removed=create_key_value_df(spark, b=1, c=1, e=1),
    )
    table.upsert(create_key_value_df(spark, a=9), version=1)
    table.upsert(create_key_value_df(spark, a=None, d=3, e=3))
    expected = [("a", None), ("b", 2), ("d", 3), ("e", 3)]
    assert_rows(table.read(), expected)

    table.upsert(create_key_value_df(spark, a=None, d=3, e=3))
    assert_rows(table.read(), expected)


def test_compaction_bounds_keyed_table_directory_count(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key bigint, value int", ["key"], 2, second="600 * key"
    )
    expected = {}
    for version in range(13):
        deletes_df = spark.sql(f"SELECT {(version + 2) % 5}L AS key, 0 AS value")
        table.upsert(
            spark.sql(f"SELECT {version % 5}L AS key, {version} AS value"),
            removed=deletes_df,
        )
        expected[version % 5] = version
        expected.pop((version + 2) % 5, None)
    assert_rows(table.read(), expected.items())
    assert_rows(table.read(buckets=[1, 3]), [(1, 11)])
    assert (
        len(table.folder.names()) - len(table.leftovers()) == 3
        and len(table.leftovers()) == 2
    )


def test_topic_streams_start_marker_then_messages_in_event_time_order(spark, tmp_path):
    topic = FolderTopic(
        spark, str(tmp_path / "topic"), segment_rows=2, segments_per_batch=1
    )
    publish(
        make_small_export(spark).withColumn("seq", 20 - col("seq")), topic, RUN_START
    )
    topic.publish(make_messages(spark, [b"later"], first_seq=99))

    received = []
    writer = topic.stream().writeStream.foreachBatch(
        lambda batch_df, _: received.extend(batch_df.toPandas().seq)
    )
    await_end(start_query(spark, writer, str(tmp_path / "checkpoint"), interval=None))
    assert received == [-1, 17, 18, 14, 15, 16, 12, 13, 9, 7, 8, 99]


def test_kafka_records_are_keyed_by_vehicle_with_seq_header(spark):
    messages_df = build_position_messages(make_small_export(spark), RUN_START)
    metadata_exprs = (
        "0 AS partition",
        "77L AS offset",
        "timestamp_seconds(0) AS timestamp",
    )
    records_df = KafkaTopic.to_records(messages_df).selectExpr("*", *metadata_exprs)
    assert_rows(
        records_df.selectExpr("string(key)"), collect_rows(messages_df.select("name"))
    )
    assert_rows(
        KafkaTopic.from_records(records_df).select("seq", "value"),
        collect_rows(messages_df.select("seq", "value")),
    )

    headerless_df = records_df.withColumn("headers", expr("if(false, headers, null)"))
    assert_rows(
        KafkaTopic.from_records(headerless_df).select("seq").distinct(), [(77,)]
    )
    options = KafkaTopic(
        spark, "broker.example:9092", "positions", {"startingOffsets": "latest"}
    ).read_options
    assert (options["subscribe"], options["startingOffsets"]) == ("positions", "latest")


def test_kafka_records_are_partitioned_by_vehicle_and_sorted_by_time(spark):
    messages_df = build_position_messages(
        make_small_export(spark).withColumn("seq", 20 - col("seq")), RUN_START
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        records = (
            KafkaTopic.to_records(messages_df)
            .selectExpr("key", "value", "spark_partition_id() AS task")
            .collect()
        )
    vehicle_records = [record for record in records if record.key == b"a"]
    times = [json.loads(record.value)["time"] for record in vehicle_records]
    assert (
        len(vehicle_records) == 5
        and len({record.task for record in vehicle_records}) == 1
        and times == sorted(times)
    )
    assert (
        "maxOffsetsPerTrigger"
        in KafkaTopic(spark, "broker.example:9092", "positions").stream_options
    )


def test_second_producer_run_is_appended_after_first(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    publish(make_small_export(spark), topic, at(0))
    publish(make_small_export(spark).where("name = 'b'"), topic, at(-3600))
    assert_rows(
        producer_runs(topic.read()),
        [(-1, at(0), 10, 4, 5, 25), (14, at(-3600), 2, 1, 10, 15)],
    )


def test_read_export_is_consistent_across_formats(spark, tmp_path):
    make_small_export(spark).write.parquet(str(tmp_path / "parquet"))
    (tmp_path / "json").write_text(
        "\n".join(json.dumps(dict(zip(CSV_HEADER, row))) for row in SMALL_EXPORT)
    )
    write_csv(tmp_path / "csv", [CSV_HEADER, *SMALL_EXPORT])
    for file_format in ("parquet", "json", "csv"):
        assert_rows(
            exports.read_export(spark, str(tmp_path / file_format), file_format),
            SMALL_EXPORT,
        )


def test_rows_without_seq_are_numbered_in_file_order(spark, tmp_path):
    for name, rows in {"b.csv": SMALL_EXPORT[3:], "a.csv": SMALL_EXPORT[:3]}.items():
        write_csv(tmp_path / name, [row[1:] for row in [CSV_HEADER, *rows]])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        assert_rows(
            exports.read_export(spark, str(tmp_path), "csv", has_seq=False),
            SMALL_EXPORT,
        )


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    [file, *_] = workspace.materialize(spark.range(3)).inputFiles()
    assert file.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())


def test_short_lived_scratch_deletes_only_its_own_tables_on_exit(spark):
    outer_df = workspace.materialize(spark.range(3))
    with workspace.short_lived_scratch(spark):
        [file, *_] = workspace.materialize(outer_df).inputFiles()
        assert Path(urlparse(file).path).exists()
    assert not Path(urlparse(file).path).exists()
    assert outer_df.count() == 3


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "own"))
    scratch_df = workspace.materialize(spark.range(3))
    external_df = spark.read.parquet(str(tmp_path / "own"))
    [file, *_] = scratch_df.inputFiles()
    workspace.release(scratch_df, external_df)
    assert not Path(urlparse(file).path).exists() and external_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(mock_spark)
