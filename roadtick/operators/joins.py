"""Skew-aware joins that use broadcasting or salting to spread hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    pmod,
    struct,
    xxhash64,
)

from roadtick.session import estimate_size_bytes, fits_broadcast, get_parallelism
from roadtick.sources.workspace import materialize

# Target sample size for large tables; a sample is enough to detect hot keys.
_SAMPLE_BYTES = 1 << 30
_MIN_SAMPLE_FRACTION = 0.01


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with few rows per key.

    The table is broadcast if it fits the session's threshold. Otherwise hot keys are salted, and only the
    lookup rows for those keys are replicated. ``how`` must be an inner or left join type.

    Hot key detection requires a scan of ``rows``, or of ``skewed_like`` if given: a table that is cheaper
    to read and has a similar key distribution.
    """
    keys = list(keys)
    if fits_broadcast(table):
        return rows.join(broadcast(table), keys, how)
    return salted_join(
        rows,
        table,
        find_hot_keys(rows if skewed_like is None else skewed_like, keys),
        keys,
        how,
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    hot_keys: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Shuffle join ``rows`` to ``table``, salting the precomputed ``hot_keys``."""
    replicated = with_salt_count(table, hot_keys, keys).withColumn(
        "shard", expr("explode(sequence(0, n_shards - 1))")
    )
    return (
        with_salt(rows, hot_keys, keys)
        .join(replicated.drop("n_shards"), [*keys, "shard"], how)
        .drop("shard")
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that exceed half the average row count per task, with the salt count for each.

    There are at most two such keys per shuffle partition, so the result is safe to broadcast.
    """
    fraction = max(
        _SAMPLE_BYTES / max(estimate_size_bytes(rows), _SAMPLE_BYTES),
        _MIN_SAMPLE_FRACTION,
    )
    counts = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(count("*").alias("n_rows"))
    )
    rows_per_salt = counts.select(
        F.sum("n_rows") / (2 * get_parallelism(rows.sparkSession))
    ).scalar()
    n_salts = ceil(col("n_rows") / rows_per_salt).cast("int")
    salt_counts = counts.select(
        struct(*keys).alias("hot_key"), n_salts.alias("n_shards")
    )
    return materialize(salt_counts.filter("n_shards > 1"))


def with_salt_count(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the salt count ``n_shards`` from the output of ``find_hot_keys``, defaulting to 1 for other keys."""
    joined = rows.join(broadcast(hot_keys), struct(*keys) == col("hot_key"), "left")
    return joined.select(*rows.columns, expr("coalesce(n_shards, 1) AS n_shards"))


def with_salt(rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the salt column ``shard``, bounded by the salt count of each row's key.

    The salt is a hash of the whole row, so it is deterministic across task retries.
    """
    salt = pmod(xxhash64(*rows.columns), col("n_shards")).cast("int")
    return with_salt_count(rows, hot_keys, keys).select(
        *rows.columns, salt.alias("shard")
    )


def with_share_of_total(
    counts: DataFrame, keys: Sequence[str], count_col: str, output_col: str
) -> DataFrame:
    """Add ``count_col`` as a fraction of its per-key total, without moving all of a key's rows to one task."""
    counts = materialize(counts)
    totals = counts.groupBy(*keys).agg(F.sum(count_col).alias("key_total"))
    return lookup_join(counts, totals, keys).select(
        *counts.columns, expr(f"{count_col} / key_total").alias(output_col)
    )
