"""Tests for the message wire format. All payloads, including the corrupted ones, are synthetic."""

import json
import math
import random
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings, strategies

from roadtick.analytics.topic_health import count_message_fields
from roadtick.analytics.upkeep import with_local_time
from roadtick.model import FIELDS, TRAJECTORY_SCHEMA
from roadtick.operators import messages as wire
from roadtick.plans.defaults import RUN_START
from roadtick.streaming.publish import build_position_messages
from tests.builders import (
    at,
    make_marker_payload,
    make_messages,
    make_positions,
    report,
)
from tests.compare import assert_rows, collect_rows

VALID_PAYLOAD = report("a", 5)


def decode_payloads(spark, payloads, *columns):
    return collect_rows(
        wire.decode(make_messages(spark, payloads)).orderBy("seq").select(*columns)
    )


def test_invalid_messages_report_first_matching_fault(spark):
    bad_times = [
        "31/02/2024 10:00:00",
        "1/6/2024 10:00:00",
        "21/06/2024 24:00:00",
        "21/06/2024 10:00:60",
        None,
        5,
    ]
    bad_times += [
        "21/06/2024 10:00:00\n",
        "2024-06-21T10:00:00",
        "21/06/0000 10:00:00",
        "٢١/06/2024 10:00:00",
    ]
    payloads_by_fault = {
        "empty": [None, b""],
        "not_object": [
            b" ",
            b"null",
            b"17",
            b"[%b]" % VALID_PAYLOAD,
            VALID_PAYLOAD[:-1],
            VALID_PAYLOAD + b"x",
            VALID_PAYLOAD + b"]",
            VALID_PAYLOAD + b"," + VALID_PAYLOAD,
        ]
        + [
            VALID_PAYLOAD.replace(b'"', b"'"),
            VALID_PAYLOAD.replace(b"AB", b"A\xff"),
            VALID_PAYLOAD.replace(b"AB", b"A\nB"),
            VALID_PAYLOAD[:-1] + b",}",
        ],
        "no_name": [
            b"{}",
            report(None, 5, None),
            VALID_PAYLOAD.replace(b"name", b"Name"),
        ],
        "bad_time": [
            report(name, 5, None, time=time)
            for time in bad_times
            for name in ("a", "null")
        ],
        "no_link": [report("a", 5, None)],
        None: [
            VALID_PAYLOAD,
            b"\n " + VALID_PAYLOAD + b"\r\n",
            make_marker_payload(),
            report("null", 0, None),
            report("", 5, ""),
        ],
    }
    cases = [
        (payload, fault)
        for fault, payloads in payloads_by_fault.items()
        for payload in payloads
    ]
    assert (
        decode_payloads(spark, [payload for payload, _ in cases], "value", "fault")
        == cases
    )


def test_rejects_json_envelope_injection_and_infinity_literals(spark):
    templates = [
        b'%b],"x":[1',
        b'%b],"closed":true} junk',
        b'1],"body":[%b',
        b'],"body":[%b',
        b"%b,0]",
    ]
    payloads = [
        template % message
        for template in templates
        for message in (VALID_PAYLOAD, make_marker_payload())
    ]
    literals = b"+INF", b"-INF", b"Infinity", b"-Infinity", b"-NaN"
    payloads += [
        b'{"speed": %b, %b' % (literal, VALID_PAYLOAD[1:]) for literal in literals
    ]
    assert decode_payloads(spark, payloads, "kind", "fault") == [
        ("reject", "not_object")
    ] * len(payloads)
    for decoder in (wire.decode_schemaless, wire.as_lines, wire.first_marker):
        assert_rows(decoder(make_messages(spark, payloads)), [])
    assert decode_payloads(
        spark, [report("INF]", 5, x=[math.nan], y="Infinity")], "name"
    ) == [("INF]",)]


def test_any_json_value_is_printed_on_one_line_without_truncation(spark):
    values = {
        "object": {"A": {"b": ["x\ty\n" * 9000]}},
        "array": [],
        "string": "é\u2028",
        "number": -1.5,
    }
    values |= {"boolean": False, "null": None}
    payloads = [
        b"\r\n\t%b " % json.dumps(value, indent="\t", ensure_ascii=False).encode()
        for value in values.values()
    ]
    parsed_df = wire.from_lines(
        wire.as_lines(
            make_messages(
                spark, [*payloads, b"NaN", None, b"", b"1 2", b"1,2", b'"\xff"']
            )
        )
    )
    *rows, nan_row = collect_rows(parsed_df.orderBy("seq"))
    assert {kind: json.loads(text) for _, kind, text in rows} == values and nan_row == (
        6,
        "number",
        "NaN",
    )


def test_numeric_fields_accept_only_finite_json_numbers(spark):
    valid_numbers = {
        "7": 7.0,
        "-1.5e2": -150.0,
        "13.7": 13.7,
        '"x", "speed": 2': 2.0,
        '2.5, "position": "x"': 2.5,
    }
    invalid_values = [
        '"8.1"',
        '"NaN"',
        '""',
        "NaN",
        "-1e999",
        "1e999",
        "true",
        "null",
        "[1]",
        '{"a": 1}',
        '2, "speed": "3"',
    ]
    cases = valid_numbers | dict.fromkeys(invalid_values)
    payloads = [
        b'{"speed": %b, %b' % (text.encode(), VALID_PAYLOAD[1:]) for text in cases
    ]
    assert decode_payloads(spark, payloads, "kind", "speed") == [
        ("position", speed) for speed in cases.values()
    ]


def test_non_string_values_in_string_fields_decode_to_json_text(spark):
    names = {
        "7": "7",
        "true": "true",
        "[1,2]": "[1,2]",
        r'"é🚚"': "é🚚",
        '"old", "name": "new"': "new",
    }
    names |= {
        text: text for text in ["1.50", "1e3", "-0", "1E999", "NaN", '{"name":2}']
    }
    names |= {
        r'1.50, "x": "\": 7", "y": [{"z": 1e3}]': "1.50",
        r'"\"NaN\""': '"NaN"',
        '"1.5"': "1.5",
    }
    payloads = [VALID_PAYLOAD.replace(b'"a"', text.encode()) for text in names]
    assert decode_payloads(spark, payloads, "name") == [
        (name,) for name in names.values()
    ]


def test_object_detection_matches_python_json_parser_on_fuzzed_payloads(spark):
    rng = random.Random(0)
    base_payload = report(
        'a "b"', 5, speed=-1.5, position="3", origin={"x": [1, None]}, debug={"y": [{}]}
    )

    def mutate(payload):
        offset = rng.randrange(len(payload))
        replacement = bytes(rng.choices(b'{}[]",:\\ 0e\xc3', k=rng.randrange(3)))
        return payload[:offset] + replacement + payload[offset + rng.randrange(3) :]

    def is_object(payload):
        try:
            return isinstance(json.loads(payload.decode()), dict)
        except ValueError:
            return False

    payloads = [
        mutate(rng.choice([base_payload, mutate(base_payload)])) for _ in range(20_000)
    ]
    expected = [(seq,) for seq, payload in enumerate(payloads) if is_object(payload)]
    assert_rows(
        wire.parse(make_messages(spark, payloads)).filter("is_object").select("seq"),
        expected,
    )
    assert_rows(
        wire.decode_schemaless(make_messages(spark, payloads)).select("seq"), expected
    )


def test_first_marker_is_found_when_escaped(spark):
    payloads = [
        VALID_PAYLOAD,
        report("null", 0, time="soon"),
        make_marker_payload(7).replace(b"null", rb"null"),
        make_marker_payload(0),
    ]
    assert_rows(wire.first_marker(make_messages(spark, payloads)), [(2, at(7))])


def test_start_marker_has_all_eight_keys(spark):
    assert json.loads(
        wire.build_start_marker(spark, RUN_START).first().value
    ) == json.loads(make_marker_payload())


def test_duplicate_json_key_is_counted_once_using_last_value(spark):
    payloads = [
        b'{"a": 1, "a": null, "A": "null"}',
        b'{"a": null, "a": NaN, " a": {"b": 1}, "": null}',
        b"{}",
        b"[]",
    ]
    counts = count_message_fields(
        wire.decode_schemaless(make_messages(spark, payloads))
    )
    assert_rows(counts, [("a", 2, 1), ("A", 1, 0), (" a", 1, 0), ("", 1, 1)])


@settings(max_examples=5, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.tuples(
            strategies.none() | strategies.text(),
            strategies.integers(0, 10**9),
            strategies.floats(),
        ),
        min_size=40,
    )
)
def test_encode_decode_round_trip(spark, reports):
    rows = [
        (i, name, 5, name, None, 5 * tick, "AB", x, None, -x)
        for i, (name, tick, x) in enumerate(reports)
    ]
    messages_df = build_position_messages(
        spark.createDataFrame(rows, TRAJECTORY_SCHEMA), RUN_START
    ).select("seq", "value")

    def finite_or_none(x):
        return x if math.isfinite(x) else None

    assert all(
        tuple(json.loads(value)) == FIELDS for _, value in collect_rows(messages_df)
    )
    assert collect_rows(wire.decode(messages_df).orderBy("seq").select(*FIELDS)) == [
        (
            name,
            name,
            None,
            at(5 * tick),
            "AB",
            finite_or_none(x),
            None,
            finite_or_none(-x),
        )
        for name, tick, x in reports
    ]


def test_wire_time_is_unaffected_by_session_timezone_dst_gap(spark):
    dst_gap_time = datetime(2024, 9, 29, 3, 0, tzinfo=UTC)
    rows = [(t, "a", 5, "A", "B", t, "AB", 0.0, 0.0, 0.0) for t in (0, 5 * 10**17)]
    messages_df = build_position_messages(
        spark.createDataFrame(rows, TRAJECTORY_SCHEMA), dst_gap_time
    )
    assert_rows(messages_df.select("time"), [("29/09/2024 03:00:00",), (None,)])
    assert_rows(
        wire.decode_positions(messages_df.select("seq", "value")).select("time"),
        [(dst_gap_time,)],
    )


@pytest.mark.parametrize(
    ("zone", "summer", "winter"),
    [("+03:00", 19, 19), ("Europe/Athens", 19, 18), ("+09:00", 1, 1)],
)
def test_local_time_supports_utc_offsets_and_named_timezones(
    spark, zone, summer, winter
):
    positions_df = make_positions(
        spark, [("a", days * 86_400, "AB", 0.0, 0.0) for days in (0, 180)]
    )
    assert_rows(
        with_local_time(positions_df, zone).selectExpr("seq", "hour(local_time)"),
        [(0, summer), (1, winter)],
    )
