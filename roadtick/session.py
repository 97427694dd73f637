"""Spark session setup and the settings that jobs depend on.

Jobs accept any session. They don't depend on its time zone or ANSI mode, and any setting that a job overrides
is restored once it is no longer needed.
"""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
WRITE_SETTINGS = {
    # Parquet keeps no statistics for Spark's default INT96 timestamps, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A task rarely spans more than a few date partitions, so concurrent writers let it avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}
# Input bytes per sort task. Kept small because rows take about 20 times more space in a sort than on disk.
SORT_TASK_BYTES = 8 << 20


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session for the command line; ``spark-submit`` supplies the master unless one is given."""
    builder = SparkSession.builder.appName("roadtick").config(
        map={**_SESSION_DEFAULTS, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override SQL settings for the duration of a ``with`` block."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_parallelism(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, falling back to the default parallelism."""
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and does not trigger a Spark job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_sort_partitions(df: DataFrame) -> int:
    """Estimate the partitions needed to sort ``df``: ``get_parallelism``, or more if its input files are large."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    relations = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    ]
    sizes = [int(relation.stats().sizeInBytes()) for relation in relations]
    unknown_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    return max(
        get_parallelism(df.sparkSession),
        sum(size for size in sizes if size < unknown_size) // SORT_TASK_BYTES,
    )


def bounded_task_size(df: DataFrame) -> AbstractContextManager[None]:
    """Cap partition sizes in a ``with`` block that computes ``df``, so the task count scales with the input."""
    spark = df.sparkSession
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    limits = {
        "spark.sql.files.maxPartitionBytes": SORT_TASK_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 4 * SORT_TASK_BYTES,
    }
    size_settings = {
        key: str(min(parse_bytes(spark.conf.get(key)), limit))
        for key, limit in limits.items()
    }
    return settings(
        spark,
        {
            **size_settings,
            "spark.sql.shuffle.partitions": str(estimate_sort_partitions(df)),
        },
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(1).select(null_columns).limit(0)
