"""Helpers for building synthetic test data."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from roadtick import model
from roadtick.plans.defaults import RUN_START

# Four vehicles. Includes off-road rows for a trip start and a trip end, and one row not aligned to a tick.
SMALL_EXPORT = [
    (1, "a", 5, "E1", "W1", 0, "waiting_at_origin_node", -1.0, -1.0, -1.0),
    (2, "a", 5, "E1", "W1", 5, "E1I4", 100.0, -1.0, 50.0),
    (3, "c", 5, "N1", "S1", 5, "N1I1", 450.0, -1.0, 30.0),
    (4, "a", 5, "E1", "W1", 10, "E1I4", 350.0, -1.0, 50.0),
    (5, "b", 5, "E1", "W1", 10, "E1I4", 0.0, 350.0, 40.0),
    (6, "c", 5, "N1", "S1", 10, "I1S1", 100.0, -1.0, 30.0),
    (7, "a", 5, "E1", "W1", 15, "I4I3", 100.0, -1.0, 50.0),
    (8, "b", 5, "E1", "W1", 15, "E1I4", 200.0, -1.0, 20.0),
    (9, "c", 5, "N1", "S1", 15, "trip_end", -1.0, -1.0, -1.0),
    (10, "b", 5, "E1", "W1", 17, "E1I4", 240.0, -1.0, 20.0),
    (11, "a", 5, "E1", "W1", 20, "I4I3", 350.0, -1.0, 40.0),
    (12, "a", 5, "E1", "W1", 25, "I3I2", 50.0, -1.0, 30.0),
    (13, "d", 5, "S2", "N2", 25, "S2I2", 25.0, -1.0, 45.0),
]


def at(second: float) -> datetime:
    """Return the timestamp ``second`` seconds after the start of the run."""
    return RUN_START + timedelta(seconds=second)


def make_small_export(spark: SparkSession) -> DataFrame:
    """Return ``SMALL_EXPORT`` as a DataFrame."""
    return spark.createDataFrame(SMALL_EXPORT, model.TRAJECTORY_SCHEMA)


def make_positions(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build raw positions from ``(name, second, link, position, speed)`` tuples, assigning ``seq`` in input order."""
    records = [
        (seq, name, None, None, at(second), link, position, -1.0, speed)
        for seq, (name, second, link, position, speed) in enumerate(rows)
    ]
    return spark.createDataFrame(records, model.POSITION_SCHEMA)


def road_links(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build unsignalled 500 m links with a free-flow speed of 20 m/s from ``(link, from_node, to_node)`` tuples."""
    return spark.createDataFrame(
        [(*row, 500.0, 20.0, 0.2, 1, None) for row in rows], model.ROAD_LINK_SCHEMA
    )


def report(name: str, second: int, link: str = "AB", **others) -> bytes:
    """Build the JSON payload of a position report."""
    return json.dumps(
        {
            "name": name,
            "time": f"{at(second):%d/%m/%Y %H:%M:%S}",
            "link": link,
            **others,
        }
    ).encode()


def make_marker_payload(second: int = 0) -> bytes:
    """Build the JSON payload of a start marker."""
    return report(
        second=second, **{name: "null" for name in model.FIELDS if name != "time"}
    )


def make_messages(
    spark: SparkSession,
    payloads: Iterable[bytes | None],
    first_seq: int = 0,
    arrival: int = 0,
) -> DataFrame:
    """Build messages that arrive ``arrival`` seconds into the run, assigning ``seq`` in payload order."""
    rows = [
        (seq, at(arrival), payload) for seq, payload in enumerate(payloads, first_seq)
    ]
    return spark.createDataFrame(rows, model.MESSAGE_SCHEMA)
