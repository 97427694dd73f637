"""Traffic assignment and calibration of origin-destination (OD) demand against traffic counts."""

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    try_divide,
)

from roadtick.analytics.trips import DEFAULT_PLATOON_SIZE, get_planned_periods
from roadtick.functions.measures import geh
from roadtick.model import TICK_SECONDS
from roadtick.network.paths import PAIR_KEY, PathSearch
from roadtick.operators import link_stats
from roadtick.operators.joins import find_hot_keys, lookup_join, salted_join
from roadtick.operators.roads import get_drivable_links
from roadtick.session import fits_broadcast
from roadtick.sources.workspace import materialize, release

# The fit has converged once the deviance falls to this fraction of its initial value.
_FIT_TOLERANCE = 1e-5
# Lower bound on counts, so that a zero count cannot permanently scale demand to zero.
_MIN_VEHICLES = 0.5


def assign(demands: DataFrame, links: DataFrame) -> DataFrame:
    """Split each OD pair's ``planned`` vehicles evenly across its shortest paths, with one row per pair and link."""
    pairs = materialize(
        get_planned_periods(demands)
        .filter("orig <> dest")
        .groupBy(PAIR_KEY)
        .agg(expr("sum(demand * (t_end - t_start)) AS planned"))
    )
    roads = get_drivable_links(links).selectExpr("*", "double(ceil(length)) AS cost")
    return PathSearch(roads, pairs).link_shares().join(pairs, PAIR_KEY)


def compute_link_loads(demands: DataFrame, links: DataFrame) -> DataFrame:
    """Compute each link's expected traffic volume and the number of OD pairs that use it."""
    loads = (
        assign(demands, links)
        .groupBy("link")
        .agg(expr("sum(planned * share) AS volume"), F.count("*").alias("n_pairs"))
    )
    return links.select("link").join(loads, "link", "left").fillna(0)


def estimate_vehicle_counts(
    stats: DataFrame, links: DataFrame, platoon_size: float = DEFAULT_PLATOON_SIZE
) -> DataFrame:
    """Estimate each link's vehicle count as ``counted``, weighting each reporting vehicle by ``platoon_size``.

    The store counts a vehicle at every tick, which overstates traffic on congested links. Following Edie (1963),
    the count is instead the total distance travelled across all observations, divided by the link's length.
    """
    totals = (
        link_stats.deduplicate_partials(stats)
        .groupBy("link")
        .agg(*link_stats.build_merge_aggregates())
    )
    count_sql = f"{platoon_size} * vcount * {TICK_SECONDS} * vspeed / length AS counted"
    link_counts = totals.join(get_drivable_links(links), "link").selectExpr(
        "link", count_sql
    )
    return link_counts.filter("counted > 0")


def aggregate_counter_readings(readings: DataFrame) -> DataFrame:
    """Aggregate roadside counter readings into the number of vehicles that entered each link, as ``counted``.

    Counters on the same link are summed, and their number is inferred from the link's median readings per period.
    Missing, null or negative readings are imputed from their period's share of network-wide traffic, so a peak
    outage gets a larger correction than an off-peak one. Links with no usable readings are omitted.
    """
    valid_readings = (
        readings.select("link", "times.t_start", "vehicles")
        .dropna()
        .filter("vehicles >= 0")
    )
    period_totals = materialize(
        valid_readings.groupBy("link", "t_start").agg(
            F.sum("vehicles").alias("vehicles"), F.count("*").alias("n_readings")
        )
    )
    profile = materialize(
        period_totals.groupBy("t_start").agg(
            expr("sum(vehicles) / sum(n_readings) AS usual")
        )
    )
    shares = profile.select(
        "t_start",
        try_divide("usual", profile.select(F.sum("usual")).scalar()).alias("share"),
    )
    # An exact median requires a sort, so pre-aggregate to each link's few distinct values and their frequencies.
    histogram = lookup_join(period_totals, shares, ["t_start"]).groupBy(
        "link", "n_readings"
    )
    histogram = histogram.agg(
        *map(
            expr,
            [
                "sum(vehicles) AS vehicles",
                "sum(share) AS share",
                "count(*) AS n_periods",
            ],
        )
    )
    n_counters_sql = "ceil(percentile(n_readings, 0.5, n_periods))"
    imputed_count = expr(
        f"try_divide(sum(vehicles) * {n_counters_sql}, sum(n_readings * share)) AS counted"
    )
    totals = histogram.groupBy("link").agg(imputed_count).dropna()
    return totals.withColumn("counted", greatest("counted", lit(_MIN_VEHICLES)))


def fit_to_counts(
    demands: DataFrame,
    counts: DataFrame,
    links: DataFrame,
    max_passes: int | None = None,
    min_improvement: float = 0.02,
) -> DataFrame:
    """Calibrate each OD pair's demand so that the assigned link loads fit the ``counted`` values in ``counts``.

    Each pass scales a pair by the share-weighted mean ratio of count to load over its links. This is the
    expectation-maximization step for Poisson counts (Vardi, 1996): demand stays positive and the deviance never
    increases. Iteration stops when the relative drop in deviance is at most ``min_improvement``, which keeps
    weakly constrained pairs close to their planned demand, or when the deviance is negligible. Raises
    ``RuntimeError`` if neither happens within ``max_passes``. Pairs that use no counted link are left unchanged.

    ``geh_before`` and ``geh_after`` are the mean GEH statistic of load against count on the pair's links.
    """
    # Every pass rescans the same rows, so replace the string keys of pairs and counts with numeric surrogate keys.
    indexed_counts = materialize(
        counts.select(
            "link", "counted", monotonically_increasing_id().alias("count_id")
        )
    )
    assignments = materialize(
        lookup_join(assign(demands, links), indexed_counts, ["link"], "left")
    )
    pairs = assignments.groupBy(PAIR_KEY).agg(
        F.max("planned").alias("planned"), F.count("counted").alias("n_counted_links")
    )
    pairs = materialize(pairs.withColumn("pair_id", monotonically_increasing_id()))
    counted_assignments = assignments.filter("counted IS NOT NULL").join(
        pairs, PAIR_KEY
    )
    counted_assignments = materialize(
        counted_assignments.select("pair_id", "count_id", "counted", "share")
    )
    release(indexed_counts, assignments)

    volumes = pairs.selectExpr("pair_id", "planned AS adjusted")
    initial_loads, deviance = _compute_loads_and_deviance(counted_assignments, volumes)
    hot_keys = (
        None
        if fits_broadcast(initial_loads)
        else find_hot_keys(counted_assignments, ["count_id"])
    )

    def join_assignments(count_loads: DataFrame) -> DataFrame:
        if hot_keys is None:
            return lookup_join(counted_assignments, count_loads, ["count_id"])
        return salted_join(counted_assignments, count_loads, hot_keys, ["count_id"])

    loads, initial_deviance = initial_loads, deviance
    for n_passes in count():
        if n_passes == max_passes:
            raise RuntimeError(f"The demand has not settled after {max_passes} passes.")
        stale_tables = [volumes, loads] if n_passes else []
        assignment_loads = join_assignments(loads.select("count_id", "load"))
        ratios = assignment_loads.groupBy("pair_id").agg(
            expr("sum(share * counted / load) / sum(share) AS ratio")
        )
        volumes = materialize(
            ratios.join(volumes, "pair_id").selectExpr(
                "pair_id", "adjusted * ratio AS adjusted"
            )
        )
        prev_deviance = deviance
        loads, deviance = _compute_loads_and_deviance(counted_assignments, volumes)
        release(*stale_tables)
        if not (
            prev_deviance - deviance > min_improvement * prev_deviance
            and deviance > _FIT_TOLERANCE * initial_deviance
        ):
            break

    fit_metrics = initial_loads.selectExpr("count_id", "load AS first_load").join(
        loads, "count_id"
    )
    fit_metrics = (
        join_assignments(materialize(fit_metrics))
        .groupBy("pair_id")
        .agg(
            avg(geh("first_load", "counted")).alias("geh_before"),
            avg(geh("load", "counted")).alias("geh_after"),
        )
    )
    return (
        pairs.join(volumes, "pair_id", "left")
        .join(fit_metrics, "pair_id", "left")
        .selectExpr(
            *PAIR_KEY,
            "planned",
            "coalesce(adjusted, planned) AS adjusted",
            "n_counted_links",
            "geh_before",
            "geh_after",
        )
    )


def _compute_loads_and_deviance(
    assignments: DataFrame, volumes: DataFrame
) -> tuple[DataFrame, float]:
    """Return the ``load`` that ``volumes`` assigns to each counted link, and the total Poisson deviance."""
    loads = assignments.join(volumes, "pair_id").groupBy("count_id")
    loads = loads.agg(
        F.max("counted").alias("counted"), expr("sum(adjusted * share) AS load")
    )
    metrics = Observation()
    observed = loads.observe(
        metrics, expr("sum(counted * ln(counted / load) - counted + load) AS deviance")
    )
    return (
        materialize(observed.select("count_id", "load")),
        metrics.get["deviance"] or 0.0,
    )
