"""Boundary condition tests for jobs, using small synthetic inputs and hand-computed expected results."""

import math

import pytest

from roadtick.plans.catalog import get_jobs
from tests.awkward import write_tables
from tests.builders import at, make_marker_payload, report
from tests.compare import assert_rows

ROADS = [
    ("AB", "A", "B", 500.0, 20.0, 0.2, 1, 1),
    ("CB", "C", "B", 500.0, 20.0, 0.2, 1, 0),
]
NODES = [("A", 0.0, 0.0, None), ("B", 10.0, 20.0, [20, 30])]
MIDNIGHT = 27_600


@pytest.fixture
def job(spark, tmp_path):
    """Run a job on positions ``(name, second, link, position, speed)`` and messages ``(arrival, payload)``."""

    def run_job(name, positions=(), messages=(), **tables):
        tables["raw_positions"] = [
            (
                seq,
                vehicle,
                None,
                None,
                None if second is None else at(second),
                link,
                position,
                -1.0,
                speed,
            )
            for seq, (vehicle, second, link, position, speed) in enumerate(positions)
        ]
        tables["topic_messages"] = [
            (seq, at(arrival), payload)
            for seq, (arrival, payload) in enumerate(messages)
        ]
        return get_jobs()[name](
            spark,
            write_tables(
                tmp_path, {"road_links": ROADS, "road_nodes": NODES, **tables}
            ),
        )

    return run_job


def test_signal_phase_is_start_inclusive_and_repeats_before_run_start(job):
    speeds = {19: 0.0, 20: 0.49, 49: 0.5, 50: -0.1, -1: 0.0, -31: None}
    positions = [
        ("a", second, "AB", 0.0, speed) for second, speed in speeds.items()
    ] + [("a", 49, "AB", 0.0, 0.0)]
    assert_rows(
        job("signal_performance", positions),
        [("AB", "B", 3, 3, 2, 1), ("CB", "B", 0, 0, 0, 0)],
    )


def test_queue_vehicle_count_and_length_can_peak_at_different_times(job):
    pairs = [
        (name, second, "AB", x, 0.0)
        for second in (10, 20)
        for name, x in [("a", 500.0), ("b", 490.0)]
    ]
    others = [("c", 20, "AB", 500.5, 0.0), ("d", 20, "AB", 9.0, 0.5)]
    others += [("e", 59, "AB", 0.0, 0.4), ("a", 60, "AB", 500.0, 0.0)]
    assert_rows(
        job("queue_lengths", pairs + others),
        [("AB", at(0), 2, at(10), 500.0), ("AB", at(60), 1, at(60), 0.0)],
    )


def test_conflicts_exclude_five_second_time_to_collision_and_include_zero_gap(job):
    vehicles = [
        ("a", 0.0, 30.0),
        ("b", 50.0, 20.0),
        ("wild", 60.0, -1.0),
        ("c", 99.0, 10.0),
        ("d", 99.0, 8.0),
    ]
    actual = job(
        "closing_conflicts",
        [(name, 5, "AB", position, speed) for name, position, speed in vehicles],
    )
    assert_rows(
        actual,
        [
            ("b", at(5), "AB", "c", 49.0, 10.0, 4.9),
            ("c", at(5), "AB", "d", 0.0, 2.0, 0.0),
        ],
    )


def test_demand_is_prorated_across_periods_and_trips_depart_on_first_road_link(job):
    demands = [
        ("A", "B", (-10, 300), 0.5),
        ("A", "B", (299, 300), 2.0),
        ("A", "B", (900, 900), 1.0),
    ]
    states = [
        ("a", None, 295, "waiting_at_origin_node"),
        ("a", None, 300, "AB"),
        ("a", 9, 605, "AB"),
    ]
    states += [("b", 3, 299, "AB")]
    export = [
        (seq, name, dn, "A", "B", t, link, 0.0, 0.0, 0.0)
        for seq, (name, dn, t, link) in enumerate(states)
    ]
    expected = [
        (-300, 5.0, 0, 5.0, 0),
        (0, 152.0, 3, 157.0, 3),
        (300, 0.0, 5, 157.0, 8),
    ]
    assert_rows(
        job("demand_served", demands=demands, trajectories=export),
        [("A", "B", *row) for row in expected],
    )


def test_one_tick_lag_is_not_late_and_duplicate_is_not_out_of_order(job):
    messages = [
        (15, report("a", 10)),
        (15.5, report("a", 10)),
        (19.5, report("b", 30)),
        (60, report("a", 9)),
    ]
    assert_rows(
        job("delivery_lag", messages=messages),
        [(at(0), 3, 0.0, 5.5, 1, 0), (at(60), 1, 51.0, 51.0, 1, 1)],
    )


def test_each_valid_marker_starts_a_producer_run(job):
    payloads = [
        report("ahead", 0),
        make_marker_payload(10),
        make_marker_payload(10),
        report("a", 4),
    ]
    payloads += [report("null", 0, time="soon"), report("a", 30)]
    actual = job("producer_runs", messages=[(0, payload) for payload in payloads])
    assert_rows(actual, [(1, at(10), 0, 0, None, None), (2, at(10), 2, 1, -6, 20)])


def test_snapshot_uses_thirty_second_lookback_and_clamps_coordinates_to_link(job):
    positions = [
        ("gone", 29, "AB", 0.0),
        ("old", 30, "AB", 125.0),
        ("new", 55, "AB", 0.0),
        ("new", 60, "AB", 900.0),
    ]
    actual = job(
        "network_snapshots",
        [(*row, 0.0) for row in [*positions, ("lost", 59, "CB", 1.0)]],
    )
    expected = [("old", "AB", 125.0, 30, 2.5, 5.0), ("new", "AB", 900.0, 0, 10.0, 20.0)]
    expected += [("lost", "CB", 1.0, 1, None, None)]
    assert_rows(actual, [(at(60), *row) for row in expected])


def test_row_is_counted_for_every_quality_rule_it_violates(job):
    positions = [
        ("a", 0, "AB", 500.0, 0.0),
        ("a", 0, "AB", 500.5, math.nan),
        ("null", -1, "ab", 900.0, 1.0),
    ]
    positions += [(None,) * 5] * 2
    counts = {
        "marker": 1,
        "no_name": 2,
        "no_time": 2,
        "no_link": 2,
        "unknown_link": 1,
        "bad_position": 3,
    }
    counts |= {"bad_speed": 3, "before_start": 1, "repeat": 1}
    assert_rows(
        job("raw_store_quality", positions),
        [(rule, n, n / 5) for rule, n in counts.items()],
    )


def test_constant_speed_visit_compresses_to_endpoints_across_day_and_hour_boundaries(
    job,
):
    overnight = [("a", MIDNIGHT - 30 + 5 * i, "AB", 40.0 * i, 8.0) for i in range(13)]
    parked = [("b", second, "AB", 7.0, 0.0) for second in range(2000, 6501, 15)] + [
        ("b", 6505, "CB", 0.0, 0.0)
    ]
    endpoints = [overnight[0], overnight[-1], parked[0], *parked[-2:]]
    expected = [
        (name, at(second), link, position)
        for name, second, link, position, _ in endpoints
    ]
    assert_rows(job("track_compression", overnight + parked), expected)
