"""Check that skew-resistant operators match the equivalent window function or plain join."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, spark_partition_id, when

from roadtick.operators import joins, ordering, ranking, tracks
from roadtick.session import settings
from roadtick.sources.workspace import materialize
from tests.builders import at
from tests.compare import assert_rows, collect_rows

PARTITIONS = 12


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE partition coalescing so that groups span partitions even for small inputs."""
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(
        spark, {"spark.sql.shuffle.partitions": str(PARTITIONS), **no_coalesce_conf}
    ):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with one hot key (50% of rows), null keys (25%) and many tied values."""
    return spark.range(2400).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 4 = 1 THEN string(id % 50) END AS key",
        "if(id % 7 = 0 OR id BETWEEN 600 AND 1800, null, pmod(hash(id), id + 1) DIV 20) AS value",
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_preceding_max_spans_range_buckets(skewed, keys):
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.withColumn("largest", F.max("value").over(preceding_window))
    assert_rows(
        ordering.with_preceding_max(skewed, keys, ["id"], col("value"), "largest"),
        collect_rows(expected_df),
    )


def test_range_buckets_split_hot_key(skewed):
    bucket_sizes_df = (
        ordering.with_range_bucket(skewed, ["key", "id"]).groupBy("stretch").count()
    )
    assert bucket_sizes_df.agg(F.max("count")).first()[0] < 2 * 2400 / PARTITIONS


def test_partition_size_stays_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr("roadtick.session.SORT_TASK_BYTES", 8 << 10, raising=False)

    def get_max_partition_size(n_rows):
        df = materialize(
            spark.range(n_rows, numPartitions=1).selectExpr(
                "id", "xxhash64(id) AS filler"
            )
        )
        result_df = ordering.with_preceding_max(df, [], ["id"], col("id"), "previous")
        rows = result_df.select("*", spark_partition_id().alias("task")).toPandas()
        assert (rows.previous.fillna(-1) == rows.id - 1).all() and len(rows) == n_rows
        return rows.task.value_counts().max()

    assert get_max_partition_size(40_000) < 2 * get_max_partition_size(10_000)


def test_preceding_sum(spark):
    counts = [i % 5 for i in range(300)]
    df = spark.createDataFrame(enumerate(counts), "id int, n int")
    expected = zip(range(300), counts, accumulate(counts, initial=0))
    assert_rows(ordering.with_preceding_sum(df, ["id"], "n", "total"), expected)


def test_collapsed_sequence_merges_runs_across_partitions(spark):
    rows = [("long" if i % 10 else "short", i, "ABA"[i // 400]) for i in range(1200)]
    df = spark.createDataFrame(rows, "name string, t int, link string")
    collapsed_df = ordering.collect_collapsed_sequence(
        df, "name", ["t"], col("link"), "links"
    )
    assert_rows(collapsed_df, [("long", list("ABA")), ("short", list("ABA"))])


def test_ranking_preserves_ties(skewed):
    rank = when(
        col("value").isNotNull(),
        F.rank().over(Window.orderBy(desc_nulls_last("value"))),
    )
    assert_rows(
        ranking.with_rank(skewed, "value", "rank"),
        collect_rows(skewed.withColumn("rank", rank)),
    )

    non_null_df = skewed.dropna()
    top_df = non_null_df.withColumn(
        "rank", F.rank().over(Window.partitionBy("key").orderBy(desc("value")))
    ).where("rank <= 3")
    assert_rows(
        ranking.top_n_by_count(non_null_df, "value", ["key"], 3, "rank"),
        collect_rows(top_df),
    )
    assert_rows(
        ranking.select_winners(non_null_df, "value", per=["key"]),
        collect_rows(top_df.where("rank = 1").drop("rank")),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_lookup_join_matches_plain_join(spark, skewed, no_broadcast, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("5", 3), ("unused", 4), (None, 5)],
        "key string, found int",
    )
    assert_rows(
        joins.lookup_join(skewed, lookup_df, ["key"], how),
        collect_rows(skewed.join(lookup_df, "key", how)),
    )


def test_hot_keys_are_detected_and_salted_into_small_shards(skewed):
    hot_keys_df = joins.find_hot_keys(skewed, ["key"])
    assert_rows(hot_keys_df.select("hot_key.key"), [("hot",), (None,)])
    shard_sizes_df = (
        joins.with_salt(skewed, hot_keys_df, ["key"]).groupBy("key", "shard").count()
    )
    assert shard_sizes_df.agg(F.max("count")).first()[0] < 2400 / PARTITIONS


@pytest.mark.parametrize("slice_seconds", [7, 60, 3600])
def test_neighbours_and_runs_are_independent_of_time_slice_size(spark, slice_seconds):
    rng = random.Random(slice_seconds)
    seconds = list(accumulate(rng.choice([5] * 30 + [15, 16]) for _ in range(600)))
    links = list(
        accumulate(
            seconds,
            lambda link, _: rng.choice([link] * 40 + ["A", "B", None]),
            initial="A",
        )
    )
    track_df = spark.createDataFrame(
        [("v", at(s), link) for s, link in zip(seconds, links)],
        ["name", "time", "link"],
    )
    neighbours_df = tracks.with_neighbours(track_df, 15, slice_seconds)

    gaps = [
        end - start if end - start <= 15 else None
        for start, end in zip(seconds, seconds[1:])
    ] + [None]
    assert_rows(neighbours_df.select("time", "gap"), zip(map(at, seconds), gaps))

    session_ids = accumulate((gap is None for gap in gaps), initial=0)
    runs = [
        list(run)
        for (link, _), run in groupby(
            zip(seconds, links, session_ids), lambda row: row[1:]
        )
        if link
    ]
    expected = [
        ("v", run[0][1], at(run[0][0]), at(run[-1][0]), len(run)) for run in runs
    ]
    assert_rows(tracks.collapse_runs(neighbours_df, "link"), expected)
