"""Parse, validate and filter simulator CSV exports into position reports for publishing."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, from_csv, inline, lit, when

from roadtick.functions.clock import format_wire_time
from roadtick.functions.measures import finite_or_null
from roadtick.model import FIELDS, OFF_ROAD, TICK_SECONDS

# Export schema: column names and types, in file order.
EXPORT_COLUMNS = {
    "name": "string",
    "dn": "bigint",
    "orig": "string",
    "dest": "string",
    "t": "bigint",
    "link": "string",
    "x": "double",
    "s": "double",
    "v": "double",
}
# Maps abbreviated export columns to position report field names.
EXPORT_TO_REPORT_COLUMNS = {
    "orig": "origin",
    "dest": "destination",
    "t": "time",
    "x": "position",
    "s": "spacing",
    "v": "speed",
}

# Stricter than casts, which also accept padding, type suffixes and "Infinity"; valid exports never contain these.
_NUMBER_PATTERNS = {
    "bigint": r"\A[+-]?\d+\z",
    "double": r"\A(NaN|[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\z",
}
_EXTRA_FIELD_PATTERN = r'\A(?:(?:"[^"]*+")*+[^,]*+,){9}'


def normalize(export: DataFrame) -> DataFrame:
    """Rename export columns to the report field names and drop the platoon size. ``time`` stays in elapsed seconds."""
    return export.withColumnsRenamed(EXPORT_TO_REPORT_COLUMNS).drop("dn")


def filter_on_road_ticks(
    reports: DataFrame, tick_seconds: int = TICK_SECONDS
) -> DataFrame:
    """Keep the normalized rows that fall on a tick and are not marked as off-road. Null links are kept."""
    if tick_seconds <= 0:
        raise ValueError("The tick step must be positive.")
    on_tick = expr(f"time >= 0 AND time % {tick_seconds} = 0")
    return reports.filter(
        on_tick & (col("link").isNull() | ~col("link").isin(*OFF_ROAD))
    )


def with_event_time(reports: DataFrame, run_start: datetime) -> DataFrame:
    """Convert ``time`` from seconds since ``run_start`` to a wire-format timestamp, keeping the seconds as ``tick``."""
    return reports.withColumns(
        {"tick": col("time"), "time": format_wire_time("time", run_start)}
    )


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse an export's CSV lines, adding a validation ``status`` and the typed export columns.

    Headers and empty lines are skipped. The status is ``ok``, ``field_count`` or ``bad_number``, and the
    columns are null unless it is ``ok``.
    """
    schema = ", ".join(f"{name} string" for name in (*EXPORT_COLUMNS, "misshapen"))
    # The parser fails on many thousands of fields, so replace lines with ten or more by a short malformed record.
    line = when(
        col("line").rlike(_EXTRA_FIELD_PATTERN), "," * len(EXPORT_COLUMNS)
    ).otherwise(col("line"))
    record = from_csv(
        line, lit(schema), {"escape": '"', "columnNameOfCorruptRecord": "misshapen"}
    )
    records = lines.filter(~col("line").isin("", ",".join(EXPORT_COLUMNS))).select(
        "*", inline(array(record))
    )

    status = when(col("misshapen").isNotNull(), "field_count")
    for name, data_type in EXPORT_COLUMNS.items():
        if data_type in _NUMBER_PATTERNS:
            status = status.when(_is_bad_number(name, data_type), "bad_number")
    typed_columns = [
        when(expr("status = 'ok'"), _cast_column(name, data_type)).alias(name)
        for name, data_type in EXPORT_COLUMNS.items()
    ]
    return records.withColumn("status", status.otherwise("ok")).select(
        *lines.columns, "status", *typed_columns
    )


def build_import_report(imported: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Report the import status of each CSV record by combining the imported and quarantined rows."""
    accepted = normalize(imported).selectExpr(
        "seq AS line_id", "'ok' AS status", *FIELDS
    )
    return accepted.unionByName(
        quarantined.select("line_id", "status"), allowMissingColumns=True
    )


def _is_bad_number(name: str, data_type: str) -> Column:
    overflows = expr(f"{name} IS NOT NULL AND try_cast({name} AS {data_type}) IS NULL")
    return ~col(name).rlike(_NUMBER_PATTERNS[data_type]) | overflows


def _cast_column(name: str, data_type: str) -> Column:
    cast_sql = f"try_cast({name} AS {data_type})"
    return finite_or_null(cast_sql) if data_type == "double" else expr(cast_sql)
