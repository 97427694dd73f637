"""Encoding and decoding of topic messages, for both batch and streaming DataFrames."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, explode, lit, translate, trim

from roadtick.functions.clock import format_wire_time, parse_wire_time
from roadtick.functions.measures import finite_or_null
from roadtick.functions.wire import (
    WIRE_SCHEMA,
    is_json,
    last_value_per_key,
    extract_number_field,
    extract_object,
    parse_envelope,
    extract_text_field,
    to_payload,
)
from roadtick.model import FIELDS, MARKER, MARKER_SEQ, MEASURES, TEXT_FIELDS

# Rejection reason for a message that is neither a position nor a start marker. The first match takes precedence.
_REJECT_REASON_SQL = f"""
    CASE WHEN coalesce(length(value), 0) = 0 THEN 'empty'
         WHEN NOT is_object THEN 'not_object'
         WHEN name IS NULL THEN 'no_name'
         WHEN time IS NULL THEN 'bad_time'
         WHEN link IS NULL AND name <> '{MARKER}' THEN 'no_link' END
"""
_MESSAGE_KIND_SQL = f"CASE WHEN fault IS NOT NULL THEN 'reject' WHEN name = '{MARKER}' THEN 'marker' ELSE 'position' END"


def encode(reports: DataFrame) -> DataFrame:
    """Serialize the eight report fields into a ``value`` column. ``time`` must already be in wire format."""
    return reports.withColumn(
        "value",
        to_payload(
            *TEXT_FIELDS, *[finite_or_null(name).alias(name) for name in MEASURES]
        ),
    )


def build_start_marker(
    spark: SparkSession, run_start: datetime, seq: int = MARKER_SEQ
) -> DataFrame:
    """Build the marker message that gives consumers the run's start time."""
    fields = [
        (format_wire_time("0", run_start) if name == "time" else lit(MARKER)).alias(
            name
        )
        for name in FIELDS
    ]
    marker = spark.range(seq, seq + 1, numPartitions=1).toDF("seq")
    return marker.withColumns({"name": lit(MARKER), "value": to_payload(*fields)})


def parse(messages: DataFrame) -> DataFrame:
    """Parse the payload, adding ``is_object`` and the eight report fields. ``time`` remains a string."""
    parsed = _with_computed_once(
        messages, parse_envelope("value", f"struct<{WIRE_SCHEMA}>"), "envelope"
    )
    return _with_computed_once(
        parsed, extract_object("envelope", "value"), "body"
    ).select(
        *messages.columns,
        F.expr("body IS NOT NULL AS is_object"),
        *[
            (
                "body.time"
                if name == "time"
                else extract_text_field("body", name, "value").alias(name)
            )
            for name in TEXT_FIELDS
        ],
        *[extract_number_field("envelope", name).alias(name) for name in MEASURES],
    )


def decode(messages: DataFrame) -> DataFrame:
    """Add the eight typed fields, ``kind`` (position, marker or reject) and the rejection reason ``fault``."""
    parsed = _with_computed_once(parse(messages), parse_wire_time("time"), "instant")
    return (
        parsed.withColumn("time", col("instant"))
        .withColumn("fault", F.expr(_REJECT_REASON_SQL))
        .selectExpr(*messages.columns, f"{_MESSAGE_KIND_SQL} AS kind", "fault", *FIELDS)
    )


def decode_archive(messages: DataFrame) -> DataFrame:
    """Decode each message to a typed row, nulling all report fields for rejects and all but ``time`` for markers."""
    field_conditions = dict.fromkeys(FIELDS, "kind = 'position'") | {
        "time": "kind <> 'reject'"
    }
    fields = [
        f"if({condition}, {name}, null) AS {name}"
        for name, condition in field_conditions.items()
    ]
    return decode(messages).selectExpr("seq", "kind", *fields)


def decode_positions(messages: DataFrame) -> DataFrame:
    """Return the decoded position messages without their raw payload."""
    return decode(messages).filter("kind = 'position'").drop("value", "kind", "fault")


def first_marker(messages: DataFrame, *ahead_of_seq: str) -> DataFrame:
    """Return ``marker_seq`` and ``run_start`` of the earliest start marker, or no rows if there is none.

    Messages are ordered by the ``ahead_of_seq`` columns, which are also returned, and then by ``seq``.
    """
    # Prefilter to avoid parsing every payload: a marker must contain its name literally or with Unicode escapes.
    text = col("value").cast("string")
    candidates = messages.filter(text.contains(f'"{MARKER}"') | text.contains("\\u00"))
    markers = decode(candidates).filter("kind = 'marker'").orderBy(*ahead_of_seq, "seq")
    return markers.limit(1).selectExpr(
        "seq AS marker_seq", "time AS run_start", *ahead_of_seq
    )


def decode_schemaless(messages: DataFrame) -> DataFrame:
    """Return ``seq`` and a map of all top-level ``fields`` for each message that is a JSON object."""
    parsed = _with_computed_once(
        messages, parse_envelope("value", "map<string, string>"), "envelope"
    )
    objects = parsed.withColumn("fields", extract_object("envelope", "value")).filter(
        "fields IS NOT NULL"
    )
    return objects.select("seq", last_value_per_key("fields").alias("fields"))


def as_lines(messages: DataFrame) -> DataFrame:
    """Format each valid JSON message, of any type, as a tab-separated ``line`` of ``seq`` and the payload."""
    # Safe to replace: in valid JSON, raw line breaks and tabs occur only as whitespace between tokens.
    single_line = trim(translate(col("value").cast("string"), "\n\r\t", "   "))
    return messages.filter(is_json("value")).select(
        concat_ws("\t", "seq", single_line).alias("line")
    )


def from_lines(lines: DataFrame) -> DataFrame:
    """Parse the output of ``as_lines`` into ``seq``, ``json_type`` and the JSON string ``message``."""
    json_type = """
        CASE left(message, 1) WHEN '{' THEN 'object' WHEN '[' THEN 'array' WHEN '"' THEN 'string'
             WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null' ELSE 'number' END
    """
    fields = lines.selectExpr(
        "bigint(split_part(line, '\\t', 1)) AS seq",
        "split_part(line, '\\t', 2) AS message",
    )
    return fields.selectExpr("seq", f"{json_type} AS json_type", "message")


def _with_computed_once(df: DataFrame, expr: Column, output_col: str) -> DataFrame:
    """Add an expensive column through a generator so that predicate pushdown does not re-evaluate it."""
    return df.select("*", explode(array(expr)).alias(output_col))
