"""Trip and travel demand metrics for simulator exports, where each vehicle name identifies one trip."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, avg, col, count, expr, struct

from roadtick.model import OFF_ROAD, TRIP_END
from roadtick.operators.joins import with_share_of_total
from roadtick.operators.ordering import collect_collapsed_sequence

TRIP_ORDER = ("t", "seq")
DEFAULT_PLATOON_SIZE = 5


def select_trip_rows(export: DataFrame) -> DataFrame:
    """Drop export rows with a null vehicle name, time or link, and add an ``on_road`` flag."""
    return export.dropna(subset=["name", "t", "link"]).withColumn(
        "on_road", ~col("link").isin(*OFF_ROAD)
    )


def summarize_trips(export: DataFrame) -> DataFrame:
    """Return one row per trip with its origin, destination, status (waiting, driving or arrived) and timings."""
    trips = (
        select_trip_rows(export)
        .groupBy("name")
        .agg(
            expr(
                "min_by(orig, struct(t, seq)) FILTER (WHERE orig IS NOT NULL) AS origin"
            ),
            expr(
                "min_by(dest, struct(t, seq)) FILTER (WHERE dest IS NOT NULL) AS destination"
            ),
            expr("min(t) AS first_t"),
            expr("min(t) FILTER (WHERE on_road) AS depart_t"),
            expr(f"min(t) FILTER (WHERE link = '{TRIP_END}') AS arrive_t"),
            expr("count(DISTINCT if(on_road, link, null)) AS n_links"),
        )
    )
    status = "CASE WHEN arrive_t IS NOT NULL THEN 'arrived' WHEN depart_t IS NOT NULL THEN 'driving' ELSE 'waiting' END"
    return trips.selectExpr(
        "name",
        "origin",
        "destination",
        f"{status} AS status",
        "depart_t",
        "arrive_t",
        "depart_t - first_t AS wait_seconds",
        "arrive_t - depart_t AS travel_seconds",
        "n_links",
    )


def get_finished_trips(export: DataFrame) -> DataFrame:
    """Return trips that both departed and arrived and have a non-null origin and destination."""
    return (
        summarize_trips(export)
        .select("name", "origin", "destination", "travel_seconds")
        .dropna()
    )


def build_od_matrix(export: DataFrame) -> DataFrame:
    """Compute trip counts and travel times per origin-destination (OD) pair, and its share of the origin's trips."""
    od_pairs = (
        summarize_trips(export)
        .dropna(subset=["origin", "destination"])
        .groupBy("origin", "destination")
        .agg(
            count("*").alias("n_trips"),
            count("travel_seconds").alias("n_finished"),
            avg("travel_seconds").alias("avg_travel_seconds"),
            F.max("travel_seconds").alias("max_travel_seconds"),
        )
    )
    return with_share_of_total(od_pairs, ["origin"], "n_trips", "origin_share")


def compute_route_shares(export: DataFrame) -> DataFrame:
    """Compute each route's mean travel time and its share of the finished trips for its OD pair."""
    routes = collect_collapsed_sequence(
        select_trip_rows(export).filter("on_road"),
        "name",
        TRIP_ORDER,
        col("link"),
        "links",
    )
    route_stats = (
        get_finished_trips(export)
        .join(routes, "name")
        .groupBy("origin", "destination", array_join("links", ">").alias("route"))
        .agg(
            count("*").alias("n_trips"),
            avg("travel_seconds").alias("avg_travel_seconds"),
        )
    )
    shares = with_share_of_total(
        route_stats, ["origin", "destination"], "n_trips", "share"
    )
    return shares.select(
        "origin", "destination", "route", "n_trips", "share", "avg_travel_seconds"
    )


def get_planned_periods(demands: DataFrame) -> DataFrame:
    """Return demand rows with a non-null OD pair, a positive duration and a positive, finite demand.

    The output columns are ``orig``, ``dest``, ``t_start``, ``t_end`` and ``demand``.
    """
    periods = demands.select("orig", "dest", "times.*", "demand").dropna(
        subset=["orig", "dest"]
    )
    return periods.filter("t_end > t_start AND demand > 0 AND demand < double('inf')")


def demand_served(
    demands: DataFrame, export: DataFrame, period_seconds: int = 300
) -> DataFrame:
    """Compare planned and departed vehicle counts per OD pair and period, with running totals of both."""

    def period_start_expr(time_col: str) -> str:
        return f"{time_col} - pmod({time_col}, {period_seconds})"

    periods = f"explode(sequence({period_start_expr('t_start')}, t_end - 1, {period_seconds})) AS period_start"
    overlap = f"least(t_end, period_start + {period_seconds}) - greatest(t_start, period_start)"
    planned = (
        get_planned_periods(demands)
        .selectExpr("*", periods)
        .selectExpr(
            "orig",
            "dest",
            "period_start",
            f"demand * ({overlap}) AS planned",
            "0L AS departed",
        )
    )
    departed = (
        select_trip_rows(export)
        .filter("on_road")
        .groupBy("name")
        .agg(F.min(struct(*TRIP_ORDER, "orig", "dest", "dn")).alias("first"))
        .select("first.*")
        .dropna(subset=["orig", "dest"])
        .selectExpr(
            "orig",
            "dest",
            period_start_expr("t"),
            "0D",
            f"bigint(coalesce(dn, {DEFAULT_PLATOON_SIZE}))",
        )
    )
    totals = (
        planned.union(departed)
        .groupBy("orig", "dest", "period_start")
        .agg(F.sum("planned").alias("planned"), F.sum("departed").alias("departed"))
    )
    # Each window partition has one row per period, regardless of the OD pair's trip count.
    od_window = Window.partitionBy("orig", "dest").orderBy("period_start")
    return totals.withColumns(
        {
            f"{name}_so_far": F.sum(name).over(od_window)
            for name in ("planned", "departed")
        }
    )
