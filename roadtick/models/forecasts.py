"""Link speed and trip time forecasts, returned alongside the actual values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, when

from roadtick.analytics.trips import select_trip_rows
from roadtick.model import TICK_SECONDS, TRIP_END
from roadtick.models.regression import fit_linear
from roadtick.operators import link_stats
from roadtick.operators.joins import lookup_join
from roadtick.operators.roads import select_road_attributes
from roadtick.sources.workspace import materialize

# Upper bound on plausible vehicle speed. The models clip faulty readings to this value.
MAX_SPEED = 70.0
HISTORY_MINUTES = 30

# ``trust`` shifts weight from a link's free-flow speed to its historical average as more minutes are observed.
_SPEED_FEATURES = (
    "last_speed",
    "recent_speed",
    "weighted_speed",
    "ln(last_n)",
    "free_flow",
    "free_flow * signalled",
    "trust * usual_speed",
    "(1 - trust) * free_flow",
    "(1 - trust) * free_flow * signalled",
)


def clip_speed_sql(speed_expr: str) -> str:
    """Return a SQL expression that clips a speed to ``[0, MAX_SPEED]`` and maps null to 0."""
    return f"least(greatest({speed_expr}, 0), {MAX_SPEED})"


def forecast_link_speeds(
    stats: DataFrame, links: DataFrame, train_minutes: int
) -> DataFrame:
    """Train on the first ``train_minutes`` of a run, then forecast link speeds one minute ahead for the remainder."""
    minute_stats = (
        link_stats.aggregate_per_minute(stats)
        .filter("vspeed IS NOT NULL")
        .join(select_road_attributes(links, "free_flow_speed", "signal_group"), "link")
        .selectExpr("*", f"{clip_speed_sql('vspeed')} AS speed")
    )
    # Window partitions hold one row per minute, so busy links do not cause skew.
    link_window = "PARTITION BY link ORDER BY minute"
    history_window = f"OVER ({link_window} RANGE BETWEEN {HISTORY_MINUTES} PRECEDING AND 1 PRECEDING)"
    features = minute_stats.selectExpr(
        "link",
        "minute",
        "speed",
        "vspeed AS actual_speed",
        f"lag(minute) OVER ({link_window}) AS previous_minute",
        f"lag(vspeed) OVER ({link_window}) AS previous_speed",
        f"lag(speed) OVER ({link_window}) AS last_speed",
        f"lag(speed_n) OVER ({link_window}) AS last_n",
        f"avg(speed) OVER ({link_window} RANGE BETWEEN 3 PRECEDING AND 1 PRECEDING) AS recent_speed",
        f"avg(speed) {history_window} AS usual_speed",
        f"sum(speed * speed_n) {history_window} / sum(speed_n) {history_window} AS weighted_speed",
        f"1 - 2 / (count(*) {history_window} + 2) AS trust",
        f"{clip_speed_sql('free_flow_speed')} AS free_flow",
        "int(signal_group IS NOT NULL) AS signalled",
    )
    examples = materialize(features.filter("previous_minute = minute - 1"))
    prediction = fit_linear(
        examples.filter(col("minute") < train_minutes), _SPEED_FEATURES, "speed"
    )
    return (
        examples.filter(col("minute") >= train_minutes)
        .withColumn("predicted", coalesce(prediction, "last_speed"))
        .selectExpr(
            "link",
            "minute",
            "actual_speed",
            "previous_speed",
            f"{clip_speed_sql('predicted')} AS predicted_speed",
        )
    )


def predict_trip_times(
    export: DataFrame, links: DataFrame, train_seconds: int
) -> DataFrame:
    """Train on trips that depart before ``train_seconds`` and predict the duration of each later trip.

    Features use only information available at departure: the departure time and the links on the route.
    """
    link_visits = (
        select_trip_rows(export)
        .groupBy("name", "link", "on_road")
        .agg(F.min("t").alias("t"))
    )
    roads = select_road_attributes(
        links, "length", "free_flow_speed", "number_of_lanes", "signal_group"
    )
    roads = roads.filter("length > 0 AND free_flow_speed > 0")
    trips = (
        lookup_join(link_visits, roads, ["link"], "left")
        .groupBy("name")
        .agg(
            expr("min(t) FILTER (WHERE on_road) AS depart_t"),
            expr(f"min(t) FILTER (WHERE link = '{TRIP_END}') AS arrive_t"),
            expr("count(length) AS n_links"),
            expr("count(signal_group) AS n_signals"),
            expr("coalesce(sum(length / free_flow_speed), 0) AS free_flow_seconds"),
            expr("coalesce(sum(length * number_of_lanes), 0) AS lane_metres"),
        )
    )
    trips = materialize(
        trips.selectExpr("*", "arrive_t - depart_t AS actual_seconds").dropna()
    )

    # Clip the departure time to the training range to avoid extrapolating its trend.
    clipped_departure = f"least(greatest(depart_t, 0), {train_seconds})"
    features = [
        "n_links",
        "n_signals",
        "free_flow_seconds",
        "lane_metres",
        clipped_departure,
    ]
    prediction = fit_linear(
        trips.filter(col("depart_t") < train_seconds), features, "actual_seconds"
    )
    predicted = (
        when(prediction < TICK_SECONDS, TICK_SECONDS)
        .otherwise(prediction)
        .alias("predicted_seconds")
    )
    return trips.filter(col("depart_t") >= train_seconds).select(
        "name", "depart_t", "actual_seconds", predicted
    )
