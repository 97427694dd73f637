"""Test the traffic report queries against hand-computed results on a small dataset."""

import pytest

from roadtick.analytics import questions
from roadtick.operators import link_stats
from roadtick.operators.messages import decode_positions
from roadtick.plans.defaults import RUN_START
from roadtick.sources.workspace import materialize
from roadtick.streaming.publish import build_position_messages
from tests.builders import at, make_positions, make_small_export
from tests.compare import assert_rows

NO_MATCH_RESULT = ("none", 0, None, [])


@pytest.fixture(scope="module")
def stored(spark):
    return materialize(
        decode_positions(
            build_position_messages(make_small_export(spark), RUN_START).select(
                "seq", "value"
            )
        )
    )


def test_link_statistics(stored):
    assert_rows(
        link_stats.compute_run_stats(stored, RUN_START).select(
            "link", "time", "vcount", "vspeed"
        ),
        [
            ("E1I4", 5, 1, 50.0),
            ("N1I1", 5, 1, 30.0),
            ("E1I4", 10, 2, 45.0),
            ("I1S1", 10, 1, 30.0),
            ("E1I4", 15, 1, 20.0),
            ("I4I3", 15, 1, 50.0),
            ("I4I3", 20, 1, 40.0),
            ("I3I2", 25, 1, 30.0),
            ("S2I2", 25, 1, 45.0),
        ],
    )


@pytest.mark.parametrize(
    ("seconds", "least_busy", "fastest", "longest"),
    [
        (
            (0, 25),
            ("tie", 4, 1.0, ["I1S1", "I3I2", "N1I1", "S2I2"]),
            ("tie", 2, 45.0, ["I4I3", "S2I2"]),
            ("single", 1, 950.0, ["a"]),
        ),
        (
            (10, 20),
            ("single", 1, 1.0, ["I1S1"]),
            ("single", 1, 45.0, ["I4I3"]),
            ("single", 1, 500.0, ["a"]),
        ),
        (
            (25, 25),
            ("tie", 2, 1.0, ["I3I2", "S2I2"]),
            ("single", 1, 45.0, ["S2I2"]),
            ("tie", 2, 0.0, ["a", "d"]),
        ),
        ((100, 200), NO_MATCH_RESULT, NO_MATCH_RESULT, NO_MATCH_RESULT),
    ],
)
def test_report_preserves_ties_and_uses_inclusive_time_range(
    stored, seconds, least_busy, fastest, longest
):
    report_df = questions.traffic_report(
        link_stats.compute_run_stats(stored, RUN_START),
        stored,
        seconds,
        tuple(map(at, seconds)),
    )
    assert_rows(
        report_df,
        [
            ("least_busy", *least_busy),
            ("fastest", *fastest),
            ("longest_route", *longest),
        ],
    )


@pytest.mark.parametrize(
    ("link_length", "a", "c"), [(500, 950.0, 150.0), (1000, 1950.0, 650.0)]
)
def test_route_distance_for_multiple_links_single_link_and_single_row(
    stored, link_length, a, c
):
    distances_df = questions.compute_route_distances(
        stored, at(0), at(25), link_length
    ).select("name", "route_distance")
    assert_rows(distances_df, [("a", a), ("c", c), ("b", 200.0), ("d", 0.0)])


def test_route_distance_with_nulls_reversals_and_revisits(spark):
    rows = [
        ("lone", 0, "AB", None, 1.0),
        ("open end", 0, "AB", 5.0, 1.0),
        ("open end", 5, "AB", float("nan"), 1.0),
        ("reverses", 5, "AB", 10.0, 1.0),
        ("reverses", 0, "AB", 40.0, 1.0),
        ("same second", 0, "AB", 1.0, 1.0),
        ("same second", 0, "AB", 3.0, 1.0),
        *[
            ("circles", 5 * i, link, 0.0, 1.0)
            for i, link in enumerate(["AB", "BA", "AB", "BA"])
        ],
    ]
    distances_df = questions.compute_route_distances(
        make_positions(spark, rows), at(0), at(60)
    ).select("name", "route_distance")
    expected = {
        "lone": 0.0,
        "open end": None,
        "reverses": -30.0,
        "same second": 2.0,
        "circles": 500.0,
    }
    assert_rows(distances_df, expected.items())


def test_fastest_links_excludes_null_and_infinite_speeds(spark):
    invalid_df = make_positions(
        spark, [("a", 0, "AB", 0.0, None), ("b", 0, "BC", 0.0, float("inf"))]
    )
    assert_rows(questions.find_fastest_links(invalid_df, at(0), at(0)), [])
