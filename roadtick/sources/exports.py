"""Readers for simulator trajectory exports in Parquet, JSON Lines or CSV format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id
from pyspark.sql.types import StructType

from roadtick.model import TRAJECTORY_SCHEMA
from roadtick.operators.joins import lookup_join
from roadtick.operators.ordering import with_preceding_sum
from roadtick.operators.trajectories import EXPORT_COLUMNS, parse_csv_lines
from roadtick.sources.versioned import SnapshotTable
from roadtick.sources.workspace import materialize

FORMATS = ("parquet", "json", "csv", "table")
_CSV_OPTIONS = {"header": "true", "escape": '"', "enforceSchema": "false"}


def read_export(
    spark: SparkSession, path: str, file_format: str = "parquet", has_seq: bool = True
) -> DataFrame:
    """Read an export with the trajectory schema. The ``table`` format reads the output of ``import_csv``.

    For files without a ``seq`` column (``has_seq=False``), one is generated in file name order, then row order.
    """
    if file_format == "table":
        return SnapshotTable(spark, path).read()
    schema = StructType(
        [
            field
            for field in StructType.fromDDL(TRAJECTORY_SCHEMA)
            if has_seq or field.name != "seq"
        ]
    )
    options = _CSV_OPTIONS if file_format == "csv" else {}
    df = spark.read.load(path, format=file_format, schema=schema, **options)
    return df if has_seq else _number_in_file_order(df, "seq").drop("file_name")


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as ``line_id, file_name, line`` so that the import can quarantine malformed lines."""
    lines = _number_in_file_order(spark.read.text(path), "line_id")
    return lines.select("line_id", "file_name", col("value").alias("line"))


def import_csv(
    lines: DataFrame, table_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write an export's valid CSV lines to a trajectory table and malformed lines to a quarantine table.

    Both tables are read back and returned. Each valid line's ``line_id`` becomes its row's ``seq``.
    """
    spark = lines.sparkSession
    records = materialize(
        parse_csv_lines(lines).withColumn("line", expr("if(status = 'ok', null, line)"))
    )
    valid = records.filter("status = 'ok'").selectExpr(
        "line_id AS seq", *EXPORT_COLUMNS
    )
    malformed = records.filter("status <> 'ok'").select(
        "line_id", "file_name", "line", "status"
    )
    return SnapshotTable(spark, table_path).replace(valid), SnapshotTable(
        spark, quarantine_path
    ).replace(malformed)


def _number_in_file_order(df: DataFrame, output_col: str) -> DataFrame:
    """Add 1-based row numbers to a file scan without sorting its rows.

    Each file split is read sequentially by one task, so a row's number is its position within the split
    plus the row count of all preceding splits.
    """
    split_keys = ["file_path", "file_block_start"]
    indexed = materialize(
        df.select(
            *df.columns,
            *[f"_metadata.{name}" for name in ("file_name", *split_keys)],
            monotonically_increasing_id().alias("place"),
        )
    )
    split_sizes = indexed.groupBy(split_keys).agg(
        count("*").alias("n_rows"), F.min("place").alias("first_place")
    )
    offsets = with_preceding_sum(split_sizes, split_keys, "n_rows", "n_before")
    with_offsets = lookup_join(indexed, offsets, split_keys)
    return with_offsets.select(
        expr("n_before + place - first_place + 1").alias(output_col),
        "file_name",
        *df.columns,
    )
