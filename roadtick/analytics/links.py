"""Traffic volume and speed metrics per link."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from roadtick.functions.clock import floor_time
from roadtick.functions.measures import finite_or_null, geh, safe_divide
from roadtick.model import OFF_ROAD, TICK_SECONDS
from roadtick.operators import link_stats
from roadtick.operators.ranking import top_n_by_count
from roadtick.operators.roads import select_road_attributes
from roadtick.operators.tracks import deduplicate_observations, get_observations

PERIOD_SECONDS = 300


def find_busiest_links(
    positions: DataFrame, top_n: int = 10, period_seconds: int = PERIOD_SECONDS
) -> DataFrame:
    """Return the ``top_n`` links by distinct vehicle count in each period, including ties."""
    vehicle_counts = (
        get_observations(positions)
        .groupBy(floor_time("time", period_seconds).alias("period_start"), "link")
        .agg(count_distinct("name").alias("n_vehicles"))
    )
    return top_n_by_count(
        vehicle_counts, "n_vehicles", ["period_start"], top_n, "busy_rank"
    )


def find_unused_links(
    links: DataFrame, stats: DataFrame, first_second: int, last_second: int
) -> DataFrame:
    """Return links with no traffic in the inclusive time range, with their last use before it and first use after."""
    time = col("time")
    usage = (
        stats.filter("vcount > 0")
        .groupBy("link")
        .agg(
            bool_or(time.between(first_second, last_second)).alias("used"),
            F.max(when(time < first_second, time)).alias("last_before"),
            F.min(when(time > last_second, time)).alias("first_after"),
        )
    )
    return (
        links.select("link")
        .join(usage, "link", "left")
        .filter("used IS NOT TRUE")
        .drop("used")
    )


def roll_up_link_stats(stats: DataFrame) -> DataFrame:
    """Aggregate vehicle count and mean speed per link and minute, per link, per minute and network-wide."""
    return (
        link_stats.aggregate_per_minute(stats)
        .cube("link", "minute")
        .agg(_grouping_level("minute"), *link_stats.build_merge_aggregates())
        .selectExpr(
            "level", "link", "minute", "vcount AS sum_count", "vspeed AS avg_speed"
        )
    )


def compute_flow_and_density(positions: DataFrame, links: DataFrame) -> DataFrame:
    """Compute density (vehicles/km/lane), mean speed and flow (vehicles/hour/lane) per link and minute."""
    minute_stats = (
        deduplicate_observations(positions, "link", "speed")
        .groupBy("link", floor_time("time", 60).alias("minute"))
        .agg(count("*").alias("n_obs"), avg("speed").alias("avg_speed"))
    )
    avg_vehicle_count = col("n_obs") / (60 / TICK_SECONDS)
    density = safe_divide(
        safe_divide(avg_vehicle_count, col("length") / 1000), "number_of_lanes"
    )
    return minute_stats.join(
        select_road_attributes(links, "length", "free_flow_speed", "number_of_lanes"),
        "link",
    ).select(
        "link",
        "minute",
        "n_obs",
        density.alias("density"),
        "avg_speed",
        (density * col("avg_speed") * 3.6).alias("flow"),
        safe_divide("avg_speed", "free_flow_speed").alias("speed_ratio"),
    )


def build_time_space_grid(
    positions: DataFrame, cell_metres: int = 50, cell_seconds: int = 30
) -> DataFrame:
    """Bin each link's observations by position and time for time-space diagrams."""
    from_position = expr(
        f"try_cast(position - position % {cell_metres} AS bigint) AS from_position"
    )
    return (
        get_observations(positions)
        .filter("position >= 0")
        .groupBy(
            "link", floor_time("time", cell_seconds).alias("slot_start"), from_position
        )
        .agg(
            count("*").alias("n_obs"),
            count_distinct("name").alias("n_vehicles"),
            avg("speed").alias("avg_speed"),
            F.min("speed").alias("min_speed"),
        )
    )


def compare_with_simulation(export: DataFrame, positions: DataFrame) -> DataFrame:
    """Compare simulated and observed volume and mean speed per link, with the GEH statistic for the volumes."""
    on_road = export.dropna(subset=["name", "t", "link"]).filter(
        ~col("link").isin(*OFF_ROAD)
    )
    simulated = on_road.select(
        "link", "name", finite_or_null("v").alias("speed"), lit(True).alias("simulated")
    )
    observed = get_observations(positions).selectExpr(
        "link", "name", "speed", "false AS simulated"
    )
    vehicle_totals = (
        simulated.union(observed)
        .groupBy("link", "simulated", "name")
        .agg(F.sum("speed").alias("speed_sum"), count("speed").alias("speed_n"))
    )
    source_filters = {
        "sim": "FILTER (WHERE simulated)",
        "obs": "FILTER (WHERE NOT simulated)",
    }
    comparison = vehicle_totals.groupBy("link").agg(
        *[
            expr(f"count(*) {clause} AS {source}_vehicles")
            for source, clause in source_filters.items()
        ],
        *[
            expr(
                f"try_divide(sum(speed_sum) {clause}, sum(speed_n) {clause}) AS {source}_speed"
            )
            for source, clause in source_filters.items()
        ],
    )
    return comparison.withColumn("geh", geh("sim_vehicles", "obs_vehicles"))


def build_vehicle_sketches(
    positions: DataFrame, period_seconds: int = PERIOD_SECONDS, precision: int = 14
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of distinct vehicles per link and period.

    A sketch has at most ``2 ** precision`` registers; the default gives a standard error under 1%.
    """
    return (
        get_observations(positions).groupBy(
            "link", floor_time("time", period_seconds).alias("period_start")
        )
        # Hash the names first because the sketch ignores empty strings.
        .agg(
            count("*").alias("n_obs"),
            hll_sketch_agg(xxhash64("name"), precision).alias("sketch"),
        )
    )


def estimate_vehicles(sketches: DataFrame) -> DataFrame:
    """Merge stored sketches to estimate distinct vehicles per link and period, per link, per period and overall."""
    return (
        sketches.cube("link", "period_start")
        .agg(
            _grouping_level("period"),
            F.sum("n_obs").alias("n_obs"),
            hll_union_agg("sketch").alias("sketch"),
        )
        .selectExpr(
            "level",
            "link",
            "period_start",
            "n_obs",
            "hll_sketch_estimate(sketch) AS approx_vehicles",
        )
    )


def compute_speed_quantiles(positions: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the 15th, 50th and 85th percentile speed per link, with relative rank error up to ``1 / accuracy``."""
    quantiles = percentile_approx("speed", [0.15, 0.5, 0.85], accuracy).alias("q")
    speeds = get_observations(positions).filter("speed >= 0")
    summary = speeds.groupBy("link").agg(count("*").alias("n_speeds"), quantiles)
    return summary.selectExpr(
        "link", "n_speeds", "q[0] AS p15", "q[1] AS p50", "q[2] AS p85"
    )


def _grouping_level(time_unit: str) -> Column:
    """Return a ``level`` column that labels each grouping set in a cube over link and ``time_unit``."""
    return expr(
        f"array('link_{time_unit}', 'link', '{time_unit}', 'network')[int(grouping_id())] AS level"
    )
