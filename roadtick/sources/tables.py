"""Readers for input tables. Explicit schemas avoid running a Spark job for schema inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadtick import model
from roadtick.session import estimate_size_bytes
from roadtick.sources.folders import Folder
from roadtick.sources.stores import RawStore, StatsStore, list_rewrite_commits

SCHEMAS = {
    "raw_positions": model.POSITION_SCHEMA,
    "topic_messages": model.MESSAGE_SCHEMA,
    "trajectories": model.TRAJECTORY_SCHEMA,
    "export_lines": model.EXPORT_LINE_SCHEMA,
    "stored_link_stats": model.LINK_STATS_SCHEMA,
    "road_links": model.ROAD_LINK_SCHEMA,
    "road_nodes": model.ROAD_NODE_SCHEMA,
    "demands": model.DEMAND_SCHEMA,
    "link_counts": model.LINK_COUNT_SCHEMA,
}

_STORES = {"raw_positions": RawStore, "stored_link_stats": StatsStore}
_BYTES_PER_CORE = 16 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which can be a file or a folder such as a Parquet store or topic."""
    path = f"{data_dir}/{name}.parquet"
    if name in _STORES and list_rewrite_commits(Folder(spark, path)):
        return _STORES[name](spark, path).read()
    return (
        spark.read.schema(SCHEMAS[name])
        .parquet(path)
        .select(StructType.fromDDL(SCHEMAS[name]).names)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir``."""
    return [read_table(spark, data_dir, name) for name in names]


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived topic for decoding.

    Payloads compress well, so an archive too small for Spark to split can still take seconds per core to
    parse. Small archives are repartitioned for parallelism; large ones are never shuffled.
    """
    messages = read_table(spark, data_dir, "topic_messages")
    cores = spark.sparkContext.defaultParallelism
    return (
        messages.repartition(cores, "seq")
        if estimate_size_bytes(messages) < cores * _BYTES_PER_CORE
        else messages
    )
