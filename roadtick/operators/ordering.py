"""Cumulative and ordered aggregations that scale to groups of any size.

A window function processes a whole group, or the whole table, in one task. These operators instead
range-partition the rows into similarly sized buckets (the ``stretch`` column), ignoring group boundaries.
Each bucket is scanned independently, then adjusted by a carry from the preceding buckets, which requires
only one summary row per bucket.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    greatest,
    lag,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from roadtick.session import bounded_task_size, estimate_sort_partitions
from roadtick.sources.workspace import materialize


def with_range_bucket(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add the bucket ID ``stretch``, non-decreasing along ``order_by``. Larger inputs get more buckets.

    Range boundaries are sampled, so the result must be materialized before it is reused.
    """
    return df.repartitionByRange(estimate_sort_partitions(df), *order_by).withColumn(
        "stretch", spark_partition_id()
    )


def _repartition_by_bucket(bucketed: DataFrame, source_df: DataFrame) -> DataFrame:
    """Put each bucket in its own partition; hash partitioning would cause collisions and leave tasks idle."""
    return bucketed.repartitionById(estimate_sort_partitions(source_df), "stretch")


def with_preceding_sum(
    df: DataFrame, order_by: Sequence[Column | str], count_col: str, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of the integer column ``count_col``. ``order_by`` must be unique."""
    bucketed = materialize(with_range_bucket(df, order_by))
    bucket_sums = dict(bucketed.groupBy("stretch").agg(F.sum(count_col)).collect())
    offsets = accumulate(
        (bucket_sums.get(bucket, 0) for bucket in range(max(bucket_sums, default=0))),
        initial=0,
    )
    bucket_offset = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[stretch]"
    )
    running_window = (
        Window.partitionBy("stretch")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_sum = (
        bucket_offset + F.sum(count_col).over(running_window) - col(count_col)
    )
    return _repartition_by_bucket(bucketed, df).select(
        *df.columns, preceding_sum.alias(output_col)
    )


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the maximum of ``value`` over the preceding rows with the same keys, or null if there are none.

    ``order_by`` must be unique within a key. If ``value`` is a struct starting with the ``order_by``
    columns, the result is the last preceding non-null value, like ``lag`` with ``IGNORE NULLS``.
    """
    with bounded_task_size(df):
        bucketed = materialize(with_range_bucket(df, [*keys, *order_by]))
    # The constant field keeps the struct valid when there are no keys.
    group = struct(lit(True).alias("any"), *keys)

    # Only a bucket's last group can continue into a later bucket, and only as that bucket's first group.
    boundaries = bucketed.groupBy("stretch").agg(
        F.min(group).alias("first_group"),
        F.max(struct(group.alias("group"), value.alias("value"))).alias("last"),
    )
    # Each bucket reads the carry for its first group (side 0) before emitting its last group's maximum (side 1).
    events = boundaries.selectExpr(
        "stretch",
        "inline(array(struct(first_group AS group, null AS value, 0 AS side), struct(last.*, 1 AS side)))",
    )
    group_window = Window.partitionBy("group").orderBy("stretch", "side")
    carry = events.withColumn("handed_on", F.max("value").over(group_window)).filter(
        "side = 0"
    )

    with_carry = (
        _repartition_by_bucket(bucketed, df)
        .join(broadcast(carry.select("stretch", "group", "handed_on")), "stretch")
        .withColumn("handed_on", when(group == col("group"), col("handed_on")))
    )
    preceding_window = (
        Window.partitionBy("stretch", *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return with_carry.select(
        *df.columns,
        greatest(F.max(value).over(preceding_window), "handed_on").alias(output_col),
    )


def collect_collapsed_sequence(
    df: DataFrame, key: str, order_by: Sequence[str], item: Column, output_col: str
) -> DataFrame:
    """Collect each key's items into an ordered array, collapsing consecutive duplicates.

    Duplicates are dropped within each bucket first, so the final aggregation for a key scales with the
    length of its result rather than its input row count.
    """
    bucketed = with_range_bucket(
        df.select(key, *order_by, item.alias("item")), [key, *order_by]
    )
    previous = lag("item").over(Window.partitionBy(key, "stretch").orderBy(*order_by))
    changes = (
        _repartition_by_bucket(bucketed, df)
        .withColumn("previous", previous)
        .filter("previous IS DISTINCT FROM item")
    )
    collected = changes.groupBy(key).agg(
        sort_array(collect_list(struct(*order_by, "item")))["item"].alias("items")
    )
    return collected.select(
        key,
        expr("filter(items, (item, i) -> i = 0 OR item <> items[i - 1])").alias(
            output_col
        ),
    )


def sum_collapsed_sequence(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    item_col: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Sum ``value_col`` per key, counting only the first of consecutive rows with the same ``item_col``.

    The final merge shuffles only one partial aggregate per key and bucket.
    """
    bucketed = with_range_bucket(
        df.select(key, *order_by, item_col, value_col), [key, *order_by]
    )
    previous = lag(item_col).over(Window.partitionBy(key, "stretch").orderBy(*order_by))
    row = struct(*order_by, item_col, value_col)
    value_on_change = expr(f"if(previous <> {item_col}, {value_col}, 0)")
    partials = (
        _repartition_by_bucket(bucketed, df)
        .withColumn("previous", previous)
        .groupBy(key, "stretch")
        .agg(
            F.sum(value_on_change).alias("inner"),
            F.min(row).alias("head"),
            F.max(row).alias("tail"),
        )
    )
    continues_run = lag(f"tail.{item_col}").over(
        Window.partitionBy(key).orderBy("stretch")
    ) == col(f"head.{item_col}")
    subtotals = partials.withColumn(
        "part",
        col("inner") + when(continues_run, 0).otherwise(col(f"head.{value_col}")),
    )
    return subtotals.groupBy(key).agg(F.sum("part").alias(output_col))
