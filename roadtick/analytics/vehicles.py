"""Per-vehicle analytics computed from the tracks in the raw store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from roadtick.functions.clock import floor_time
from roadtick.functions.measures import is_standing
from roadtick.model import TICK_SECONDS
from roadtick.operators.joins import lookup_join
from roadtick.operators.ordering import with_preceding_max
from roadtick.operators.roads import (
    get_link_geometry,
    filter_within_link_bounds,
    select_road_attributes,
)
from roadtick.operators.tracks import (
    MAX_GAP_SECONDS,
    deduplicate_observations,
    get_observations,
    collapse_runs,
    with_neighbours,
)


def build_track_segments(positions: DataFrame, segment_seconds: int = 60) -> DataFrame:
    """Collect links and ordered positions into one row per vehicle and time window.

    Use this for tracks that are too long for the single row that ``build_full_tracks`` produces.
    """
    return (
        get_observations(positions)
        .groupBy("name", floor_time("time", segment_seconds).alias("piece_start"))
        .agg(
            collect_set("link").alias("links"),
            expr(
                "sort_array(collect_list(struct(time, seq, position))).position AS positions"
            ),
        )
    )


def build_full_tracks(positions: DataFrame) -> DataFrame:
    """Return one row per vehicle with its distinct links and ordered positions, including nulls and duplicates.

    Positions are sorted per segment, so the final aggregation only concatenates each vehicle's segments in order.
    """
    sorted_segments = expr(
        "sort_array(collect_list(struct(piece_start, links, positions))) AS pieces"
    )
    tracks = (
        build_track_segments(positions)
        .groupBy("name")
        .agg(sorted_segments)
        .selectExpr(
            "name",
            "sort_array(array_distinct(flatten(pieces.links))) AS links",
            "flatten(pieces.positions) AS positions",
        )
    )
    return tracks.selectExpr(
        "name",
        "links",
        "bigint(size(links)) AS n_links",
        "positions",
        "bigint(size(positions)) AS n_positions",
        "element_at(positions, 1) AS first_position",
        "element_at(positions, -1) AS last_position",
    )


def compute_driven_distance(
    positions: DataFrame, links: DataFrame, max_gap: int = 60
) -> DataFrame:
    """Sum each vehicle's distance step by step using actual link lengths, so that revisited links are counted."""
    in_bounds = filter_within_link_bounds(
        deduplicate_observations(positions, "link", "position"),
        links,
        skewed_like=positions,
    )
    step_distance_sql = "if(next_link = link, next_position - position, length - position + next_position)"
    return (
        with_neighbours(in_bounds, max_gap)
        .groupBy("name")
        .agg(
            expr(f"coalesce(sum({step_distance_sql}), 0) AS distance"),
            expr("coalesce(sum(gap), 0) AS seconds"),
            expr("count_if(next_link <> link) AS n_link_changes"),
        )
    )


def detect_stops(positions: DataFrame, max_gap: int = MAX_GAP_SECONDS) -> DataFrame:
    """Return each period in which a vehicle was stationary on one link, with the position where it stopped."""
    observations = deduplicate_observations(positions, "link", "position", "speed")
    stop_links = observations.select(
        "name", "time", when(is_standing(), col("link")).alias("link"), "position"
    )
    stops = collapse_runs(
        with_neighbours(stop_links, max_gap), "link", first=["position"]
    )
    return stops.select("name", "start_time", "end_time", "link", "n_obs", "position")


def count_driving_events(
    positions: DataFrame, links: DataFrame, hard_braking_threshold: float = 3.0
) -> DataFrame:
    """Count each vehicle's speeds above the free-flow speed and decelerations of at least ``hard_braking_threshold``."""
    valid_speeds = deduplicate_observations(positions, "link", "speed").filter(
        "speed >= 0"
    )
    with_free_flow = lookup_join(
        valid_speeds,
        select_road_attributes(links, "free_flow_speed"),
        ["link"],
        "left",
        skewed_like=positions,
    )
    flagged = with_free_flow.selectExpr(
        "name", "time", "speed", "speed > free_flow_speed AS speeding"
    )
    steps = with_neighbours(flagged, MAX_GAP_SECONDS).selectExpr(
        "*", "(speed - next_speed) / gap AS deceleration"
    )
    return steps.groupBy("name").agg(
        count("*").alias("n_obs"),
        F.max("speed").alias("max_speed"),
        count_if("speeding").alias("n_speeding"),
        count_if(col("deceleration") >= hard_braking_threshold).alias("n_hard_brakes"),
        F.max("deceleration").alias("max_deceleration"),
    )


def closing_conflicts(positions: DataFrame, horizon_seconds: float = 5.0) -> DataFrame:
    """Return observations where the time to collision with the next vehicle on the link is under ``horizon_seconds``."""
    observations = deduplicate_observations(
        positions, "seq", "link", "position", "speed"
    ).filter("position >= 0 AND speed >= 0")
    vehicle = struct("position", "seq", "name", "speed")
    pairs = with_preceding_max(
        observations, ["link", "time"], ["position", "seq"], vehicle, "follower"
    ).selectExpr(
        "follower.name",
        "time",
        "link",
        "name AS leader",
        "position - follower.position AS gap",
        "follower.speed - speed AS closing_speed",
    )
    conflicts = pairs.filter(
        f"closing_speed > 0 AND gap < {horizon_seconds} * closing_speed"
    )
    return conflicts.selectExpr("*", "gap / closing_speed AS seconds_to_reach")


def fill_gaps(positions: DataFrame, max_gap: int = 60) -> DataFrame:
    """Fill missing ticks between a vehicle's observations on the same link by linear interpolation."""
    steps = with_neighbours(
        deduplicate_observations(positions, "link", "position", "speed"), max_gap
    )
    ticks = steps.selectExpr(
        "*",
        f"explode(sequence(0, if(next_link = link, gap - 1, 0), {TICK_SECONDS})) AS ahead",
    )
    return ticks.selectExpr(
        "name",
        "timestamp_seconds(unix_seconds(time) + ahead) AS time",
        "link",
        *[
            f"if(ahead = 0, {m}, {m} + (next_{m} - {m}) * ahead / gap) AS {m}"
            for m in ("position", "speed")
        ],
        "ahead > 0 AS filled",
    )


def build_map_snapshots(
    positions: DataFrame, links: DataFrame, nodes: DataFrame, max_age: int = 30
) -> DataFrame:
    """Return each vehicle's coordinates at every full minute, if its latest report is at most ``max_age`` seconds old."""
    seconds_to_next_minute = "pmod(-unix_seconds(time), 60)"
    recent = (
        get_observations(positions)
        .filter(f"{seconds_to_next_minute} <= {max_age}")
        .selectExpr(
            "*",
            f"explode(sequence({seconds_to_next_minute}, {max_age}, 60)) AS age_seconds",
        )
    )
    snapshot_time = expr(
        "timestamp_seconds(unix_seconds(time) + age_seconds) AS snapshot_time"
    )
    # A single aggregation selects the latest report and deduplicates it, keeping the lowest seq.
    latest_report = expr("min(struct(age_seconds, seq, link, position)) AS report")
    latest = (
        recent.groupBy(snapshot_time, "name")
        .agg(latest_report)
        .select("snapshot_time", "name", "report.*")
    )
    with_geometry = lookup_join(
        latest, get_link_geometry(links, nodes), ["link"], "left", skewed_like=positions
    )
    link_fraction_sql = "CASE WHEN position < 0 THEN 0 WHEN position > length THEN 1 ELSE position / length END"
    coordinates = [
        f"from_{axis} + (to_{axis} - from_{axis}) * {link_fraction_sql} AS {axis}"
        for axis in "xy"
    ]
    return with_geometry.selectExpr(
        "snapshot_time", "name", "link", "position", "age_seconds", *coordinates
    )


def sample_probe_vehicles(
    positions: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample approximately ``fraction`` of the vehicles and return their full tracks.

    Sampling is based on a hash of the vehicle name, so it is deterministic and needs no shuffle. A smaller
    sample is a subset of a larger one with the same seed.
    """
    n_buckets = 1_000_000
    return get_observations(positions).filter(
        pmod(xxhash64("name", lit(seed)), n_buckets) < fraction * n_buckets
    )
