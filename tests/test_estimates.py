"""Tests that sketches, sampling and track compression stay within their documented error bounds."""

import math
import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings as hypothesis_settings, strategies

from roadtick.analytics import links, vehicles
from roadtick.analytics.compression import compress_tracks, select_minimal_points
from roadtick.plans.catalog import get_jobs
from roadtick.session import settings
from tests.builders import at, make_positions
from tests.compare import assert_rows, collect_rows, collect_sql_rows

JOBS = get_jobs()


def is_within_tolerance(points, i, j):
    (t0, p0), (t1, p1) = points[i], points[j]
    return all(
        abs(p - (p0 + (p1 - p0) * (t - t0) / (t1 - t0))) <= 10
        for t, p in points[i + 1 : j]
    )


def brute_force_min_points(points):
    min_counts = [1]
    for j in range(1, len(points)):
        min_counts.append(
            1
            + min(min_counts[i] for i in range(j) if is_within_tolerance(points, i, j))
        )
    return min_counts[-1]


def assert_recoverable(points, retained_indices):
    assert retained_indices[0] == 0 and retained_indices[-1] == len(points) - 1
    assert all(is_within_tolerance(points, i, j) for i, j in pairwise(retained_indices))


def test_approx_vehicle_counts_are_within_tolerance_at_every_grouping_level(
    spark, data_dir
):
    exact = collect_sql_rows(
        data_dir,
        """SELECT link, period, count(*), count(DISTINCT name)
           FROM (SELECT *, to_timestamp(floor(epoch(time) / 300) * 300) AS period FROM observations)
           GROUP BY CUBE (link, period)""",
    )
    levels = {
        (True, True): "link_period",
        (True, False): "link",
        (False, True): "period",
        (False, False): "network",
    }
    estimates = collect_rows(JOBS["approx_link_vehicles"](spark, data_dir))
    actual = {
        (link, period): (level, *rest) for level, link, period, *rest in estimates
    }
    assert len(actual) == len(exact)
    for link, period, n_obs, n_vehicles in exact:
        level = levels[link is not None, period is not None]
        assert actual[link, period] == (
            level,
            n_obs,
            pytest.approx(n_vehicles, rel=0.03),
        )


def test_sketches_stay_small_and_merge_accurately_at_high_cardinality(spark):
    df = spark.range(400_000).selectExpr(
        "string(id % 150000) AS name",
        "'AB' AS link",
        "timestamp_seconds(id DIV 500) AS time",
    )
    sketches = links.build_vehicle_sketches(
        df.selectExpr("*", "0D AS position", "0D AS spacing", "0D AS speed")
    )
    assert sketches.selectExpr("max(length(sketch))").first()[0] < 17_000
    network_totals = (
        links.estimate_vehicles(sketches).filter("level = 'network'").first()
    )
    assert (network_totals.n_obs, network_totals.approx_vehicles) == (
        400_000,
        pytest.approx(150_000, rel=0.03),
    )


def test_speed_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    speeds = dict(
        collect_sql_rows(
            data_dir,
            "SELECT link, list(speed) FROM observations WHERE speed >= 0 GROUP BY link",
        )
    )
    actual = collect_rows(JOBS["approx_speed_quantiles"](spark, data_dir))
    assert_rows(
        [row[:2] for row in actual],
        [(link, len(values)) for link, values in speeds.items()],
    )
    for link, n, *estimates in actual:
        assert estimates == sorted(estimates)
        for q, estimate in zip((0.15, 0.5, 0.85), estimates):
            assert estimate in speeds[link]
            assert sum(speed < estimate for speed in speeds[link]) <= (q + 0.01) * n + 1
            assert (
                sum(speed <= estimate for speed in speeds[link]) >= (q - 0.01) * n - 1
            )


def test_probe_sample_contains_full_tracks_for_ten_percent_of_vehicles(spark, data_dir):
    observations = collect_sql_rows(data_dir, "SELECT * FROM observations")
    sample = collect_rows(JOBS["probe_vehicle_sample"](spark, data_dir))
    sampled_names = {row[1] for row in sample}
    n_vehicles = len({row[1] for row in observations})
    assert abs(len(sampled_names) - n_vehicles / 10) <= 1.2 * math.sqrt(n_vehicles) + 1
    assert_rows(sample, [row for row in observations if row[1] in sampled_names])


def test_sample_membership_depends_only_on_vehicle_name(spark):
    def sample_names(names, fraction=0.1):
        positions_df = make_positions(
            spark, [(str(name), 0, "AB", 0.0, 1.0) for name in names]
        )
        return {
            int(row.name)
            for row in vehicles.sample_probe_vehicles(positions_df, fraction).collect()
        }

    baseline_sample = sample_names(range(2000))
    assert sample_names(reversed(range(1000))) == {
        name for name in baseline_sample if name < 1000
    }
    assert sample_names(range(2000), 0.05) < baseline_sample


def test_compression_is_within_tolerance_and_nearly_minimal(spark, data_dir):
    visits = collect_sql_rows(
        data_dir,
        """WITH steps AS (
               SELECT *, epoch(time) - epoch(lag(time) OVER along) AS gap,
                      coalesce(lag(link) OVER along <> link OR gap > 15, true) AS opens
               FROM tracks WHERE position IS NOT NULL WINDOW along AS (PARTITION BY name ORDER BY time))
           SELECT name, link, list([epoch(time), position] ORDER BY time)
           FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY name ORDER BY time) AS visit FROM steps)
           GROUP BY name, link, visit""",
    )
    compressed_df = JOBS["track_compression"](spark, data_dir)
    compressed_rows = collect_rows(
        compressed_df.selectExpr("name", "link", "unix_seconds(time)", "position")
    )
    compressed_set = set(compressed_rows)
    n_retained = 0
    for name, link, points in visits:
        retained_indices = [
            i
            for i, point in enumerate(points)
            if (name, link, *point) in compressed_set
        ]
        assert_recoverable(points, retained_indices)
        n_retained += len(retained_indices)
    assert (
        len(compressed_rows)
        == n_retained
        <= 1.01 * sum(brute_force_min_points(points) for _, _, points in visits)
    )


@hypothesis_settings(deadline=None, database=None)
@given(
    strategies.lists(
        strategies.lists(strategies.integers(0, 12), min_size=1, max_size=25),
        min_size=1,
        max_size=5,
    )
)
def test_select_minimal_points_matches_brute_force_count(visits):
    """Positions are multiples of pi so that none falls exactly on the tolerance boundary."""
    visits = [
        [(5 * i, math.pi * step) for i, step in enumerate(visit)] for visit in visits
    ]
    seconds, positions = map(
        np.array, zip(*[point for visit in visits for point in visit])
    )
    keep_mask = select_minimal_points(seconds, positions, seconds == 0, 10.0)
    for points, visit_mask in zip(
        visits, np.split(keep_mask, np.flatnonzero(seconds == 0)[1:])
    ):
        assert_recoverable(points, np.flatnonzero(visit_mask))
        assert visit_mask.sum() == brute_force_min_points(points)


def test_compression_does_not_split_visit_at_arrow_batch_boundaries(spark):
    rng = random.Random(0)
    parked = [
        ("p", second, "AB", 100 + rng.random(), 0.0) for second in range(0, 5000, 5)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = collect_rows(
            compress_tracks(
                make_positions(spark, [*parked, ("p", 5000, "BC", 0.0, 5.0)])
            ).select("time")
        )
    assert_rows(actual, [(at(0),), (at(4995),), (at(5000),)])
