"""Producer and delivery health metrics for an archived topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
)

from roadtick.functions.clock import floor_time
from roadtick.model import TICK_SECONDS
from roadtick.operators.messages import decode, decode_positions
from roadtick.operators.ordering import with_preceding_max
from roadtick.sources.workspace import materialize


def producer_runs(messages: DataFrame) -> DataFrame:
    """Split a topic into producer runs at its start markers and summarize the positions in each run."""
    decoded = materialize(
        decode(messages)
        .filter("kind <> 'reject'")
        .selectExpr("seq", "name", "time", "kind")
    )
    run_marker = expr(
        "if(kind = 'marker', struct(seq AS marker_seq, time AS run_start), null)"
    )
    with_run = with_preceding_max(decoded, [], ["seq"], run_marker, "run").withColumn(
        "run", coalesce(run_marker, "run")
    )
    run_messages = with_run.filter("run IS NOT NULL").selectExpr(
        "run.*",
        "if(kind = 'position', name, null) AS name",
        "if(kind = 'position', unix_seconds(time) - unix_seconds(run.run_start), null) AS elapsed",
    )
    return run_messages.groupBy("marker_seq", "run_start").agg(
        count("name").alias("n_positions"),
        count_distinct("name").alias("n_vehicles"),
        F.min("elapsed").alias("first_elapsed"),
        F.max("elapsed").alias("last_elapsed"),
    )


def delivery_lag(
    messages: DataFrame, late_threshold_seconds: float = TICK_SECONDS
) -> DataFrame:
    """Compute delivery lag and count late and out-of-order positions per minute of broker time.

    A position is out of order if it arrives after one with a later event time for the same vehicle.
    """
    positions = materialize(
        decode_positions(messages).select("seq", "name", "time", "broker_time")
    )
    arrivals = with_preceding_max(
        positions, ["name"], ["seq"], col("time"), "newest_before"
    )
    with_lag = arrivals.withColumn(
        "lag", expr("(unix_micros(broker_time) - unix_micros(time)) / 1e6")
    )
    return with_lag.groupBy(floor_time("broker_time", 60).alias("minute")).agg(
        count("*").alias("n_positions"),
        avg("lag").alias("avg_lag"),
        F.max("lag").alias("max_lag"),
        count_if(col("lag") > late_threshold_seconds).alias("n_late"),
        expr("count_if(time < newest_before) AS n_out_of_order"),
    )


def count_message_fields(decoded_messages: DataFrame) -> DataFrame:
    """Count occurrences and null values of each field in messages decoded without a schema."""
    entries = decoded_messages.select(explode("fields").alias("field", "value"))
    return entries.groupBy("field").agg(
        count("*").alias("n_messages"), expr("count_if(value IS NULL) AS n_null")
    )
