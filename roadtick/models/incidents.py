"""Detection of slowdowns not explained by a link's baseline speed, signal timing or upstream traffic."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, median

from roadtick.model import TICK_SECONDS
from roadtick.models.forecasts import clip_speed_sql
from roadtick.models.regression import fit_linear
from roadtick.operators import link_stats
from roadtick.operators.joins import lookup_join
from roadtick.operators.roads import select_road_attributes, get_signal_approaches
from roadtick.sources.workspace import materialize

# Number of observed minutes at which a link's median and its peer group's median have equal weight. With fewer, a
# single incident can dominate the link's median, so its weight falls quadratically with the number of minutes.
PRIOR_MINUTES = 6
# Converts the median absolute deviation (MAD) of normally distributed noise to its standard deviation.
_MAD_TO_SIGMA = 1.4826
_MIN_SIGMA = 0.02


def detect_incidents(
    stats: DataFrame,
    links: DataFrame,
    nodes: DataFrame,
    min_minutes: int = 2,
    min_score: float = 4.0,
) -> DataFrame:
    """Return one row per likely incident: consecutive minutes in which a link is below half its expected speed.

    A link's baseline is its median ratio of speed to free-flow speed, shrunk towards the median of its peer group
    (links with the same free-flow speed and signal presence). Every link can therefore be scored, with sparsely
    observed links compared mostly against their peers. A network-wide regression then adjusts the baseline for
    deviations in green time and upstream arrivals. ``score`` is the residual speed shortfall in standard deviations,
    combined across the incident's minutes as independent evidence. Minutes with few observations are downweighted.
    """
    deviations = materialize(_compute_baseline_deviations(stats, links, nodes))
    adjustment = fit_linear(
        deviations, ["extra_green", "extra_arrivals"], "share - normal_share"
    )
    residuals = deviations.withColumn(
        "expected_share", col("normal_share") + adjustment
    )
    residuals = residuals.selectExpr("*", "expected_share - share AS shortfall")
    sigma = residuals.selectExpr(
        f"greatest({_MAD_TO_SIGMA} * percentile_approx(abs(shortfall), 0.5), {_MIN_SIGMA})"
    )

    row_number = F.row_number().over(Window.partitionBy("link").orderBy("minute"))
    coverage = f"least(speed_n * {TICK_SECONDS} / 60, 1)"
    slowdowns = (
        residuals.filter("share < expected_share / 2")
        .withColumn("slowdown", col("minute") - row_number)
        .groupBy("link", "slowdown")
        .agg(
            F.min("minute").alias("start_minute"),
            F.max("minute").alias("end_minute"),
            F.sum("vcount").alias("sum_count"),
            expr("avg(share * free_flow_speed) AS speed"),
            expr("avg(expected_share * free_flow_speed) AS expected_speed"),
            expr(f"sum(shortfall * sqrt({coverage})) / sqrt(count(*)) AS score"),
        )
        .withColumn("score", col("score") / sigma.scalar())
    )
    return slowdowns.filter(
        f"end_minute - start_minute + 1 >= {min_minutes} AND score >= {min_score}"
    ).drop("slowdown")


def _compute_baseline_deviations(
    stats: DataFrame, links: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Compute the speed ratio, its baseline, and the deviations in green time and arrivals per link and minute."""
    roads = select_road_attributes(
        links, "from_node", "to_node", "length", "free_flow_speed", "number_of_lanes"
    )
    roads = roads.filter("length > 0 AND free_flow_speed > 0")
    minute_stats = (
        link_stats.aggregate_per_minute(stats)
        .filter("vspeed IS NOT NULL")
        .join(roads, "link")
    )
    minute_stats = materialize(
        minute_stats.selectExpr("*", f"{clip_speed_sql('vspeed')} AS speed")
    )

    arrivals = minute_stats.groupBy(col("to_node").alias("from_node"), "minute").agg(
        expr(f"sum(vcount * {TICK_SECONDS} * speed / length) AS arriving")
    )
    minute_stats = lookup_join(minute_stats, arrivals, ["from_node", "minute"], "left")
    minute_stats = lookup_join(
        minute_stats, get_signal_approaches(links, nodes), ["link"], "left"
    )

    def total_green_sql(end_second: str) -> str:
        last_cycle_green = (
            f"least(greatest({end_second} % cycle - green_from, 0), green_seconds)"
        )
        return f"({end_second} DIV cycle * green_seconds + {last_cycle_green})"

    metrics = minute_stats.selectExpr(
        "link",
        "minute",
        "vcount",
        "speed_n",
        "free_flow_speed",
        "cycle IS NOT NULL AS signalled",
        "least(speed / free_flow_speed, 1.5) AS share",
        f"coalesce({total_green_sql('(minute * 60 + 60)')} - {total_green_sql('(minute * 60)')}, 60) / 60 AS green",
        "log1p(coalesce(arriving, 0) / greatest(number_of_lanes, 1)) AS arrivals",
    )
    metrics = materialize(metrics)
    peer_keys = ["free_flow_speed", "signalled"]
    peer_medians = metrics.groupBy(peer_keys).agg(
        median(F.round("share", 2)).alias("kind_share")
    )
    # Window partitions hold one row per minute, so busy links do not cause skew.
    link_window = "OVER (PARTITION BY link)"
    link_weight = f"(1 / (1 + pow({PRIOR_MINUTES} / count(*) {link_window}, 2)))"
    return lookup_join(metrics, peer_medians, peer_keys).selectExpr(
        "*",
        f"kind_share + (median(share) {link_window} - kind_share) * {link_weight} AS normal_share",
        f"green - avg(green) {link_window} AS extra_green",
        f"arrivals - median(arrivals) {link_window} AS extra_arrivals",
    )
