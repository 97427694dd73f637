"""Test that ``map_batches`` passes every row to the batch function in size-limited Arrow batches."""

import pytest

from roadtick.llm import tasks
from roadtick.session import settings
from tests.compare import collect_rows

N_ROWS, ROW_BYTES = 1000, 10_000


@pytest.fixture
def wide_rows(spark):
    return spark.range(N_ROWS, numPartitions=1).selectExpr(
        f"repeat('x', {ROW_BYTES}) AS text"
    )


def batch_lengths(df):
    return [
        n_rows
        for (n_rows,) in collect_rows(
            tasks.map_batches(df, lambda batch: [[batch.num_rows]], "n long")
        )
    ]


def test_limits_spark_batch_size_by_default(wide_rows):
    lengths = batch_lengths(wide_rows)
    assert sum(lengths) == N_ROWS
    assert max(lengths) * ROW_BYTES == pytest.approx(tasks.BATCH_BYTES, abs=ROW_BYTES)


def test_preserves_session_batch_limit_and_slices_large_batches(spark, wide_rows):
    with settings(spark, {tasks.BATCH_SETTING: "1g"}):
        lengths = batch_lengths(wide_rows)
        assert spark.conf.get(tasks.BATCH_SETTING) == "1g"
    assert sum(lengths) == N_ROWS
    assert max(lengths) * ROW_BYTES <= 2 * tasks.BATCH_BYTES


def test_row_exceeding_batch_limit_is_not_split(spark):
    oversized_df = spark.range(2, numPartitions=1).selectExpr(
        f"repeat('x', {3 * tasks.BATCH_BYTES} + int(id)) AS text"
    )
    lengths_df = tasks.map_batches(
        oversized_df,
        lambda batch: [list(map(len, batch["text"].to_pylist()))],
        "n long",
    )
    assert collect_rows(lengths_df) == [
        (3 * tasks.BATCH_BYTES,),
        (3 * tasks.BATCH_BYTES + 1,),
    ]
