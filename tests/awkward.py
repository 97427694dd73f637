"""Generate small edge-case input tables with frequent ties, boundary values and invalid records.

All data, including the corrupted payloads, is synthetic. Measures are multiples of 0.25, so floating-point sums
are order-independent and ties are exact. Tracks span 17:00, which is a time slice boundary.
"""

import csv
import io
import json
import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from roadtick.model import FIELDS, TRIP_END, WAITING
from roadtick.plans.defaults import RUN_START

_TIMESTAMP = pa.timestamp("us", "UTC")
_TEXT = pa.string()
_LONG = pa.int64()
_INT = pa.int32()
_DOUBLE = pa.float64()
_PERIOD = pa.struct(dict(t_start=_LONG, t_end=_LONG))
COLUMNS = {
    "raw_positions": dict(
        zip(
            ("seq", *FIELDS),
            [_LONG, _TEXT, _TEXT, _TEXT, _TIMESTAMP, _TEXT, *[_DOUBLE] * 3],
        )
    ),
    "topic_messages": dict(seq=_LONG, broker_time=_TIMESTAMP, value=pa.binary()),
    "trajectories": dict(
        seq=_LONG,
        name=_TEXT,
        dn=_INT,
        orig=_TEXT,
        dest=_TEXT,
        t=_LONG,
        link=_TEXT,
        x=_DOUBLE,
        s=_DOUBLE,
        v=_DOUBLE,
    ),
    "export_lines": dict(line_id=_LONG, file_name=_TEXT, line=_TEXT),
    "stored_link_stats": dict(
        batch_id=_LONG,
        link=_TEXT,
        time=_LONG,
        vcount=_LONG,
        vspeed=_DOUBLE,
        speed_sum=_DOUBLE,
        speed_n=_LONG,
    ),
    "road_links": dict(
        link=_TEXT,
        from_node=_TEXT,
        to_node=_TEXT,
        length=_DOUBLE,
        free_flow_speed=_DOUBLE,
        jam_density=_DOUBLE,
        number_of_lanes=_INT,
        signal_group=_INT,
    ),
    "road_nodes": dict(node=_TEXT, x=_DOUBLE, y=_DOUBLE, signal=pa.list_(_INT)),
    "demands": dict(orig=_TEXT, dest=_TEXT, times=_PERIOD, demand=_DOUBLE),
    "link_counts": dict(count_id=_LONG, link=_TEXT, times=_PERIOD, vehicles=_LONG),
}

NAMES = [
    "",
    " 7",
    "7",
    "NULL",
    "null",
    'van, "blue"',
    "φορτηγό",
    "\uffee",
    "🚚",
    *map(str, range(100, 140)),
]
GAPS = [5] * 14 + [0, 0, 1, 6, 10, 15, 16, 30, 60, 61, 90, 91]
SPEEDS = [0.0, 0.0, 0.0, 0.25, 0.5, 2.0, 5.0, 10.0, 15.0, 20.0, 30.0, 140.0, -1.0]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"{}",
    b"17",
    b"null",
    b"[1, 2]",
    b"heartbeat",
    b"\xff\xfe",
    b'{"name": "a", "ti',
]
EDGE_CASE_FIELDS = [
    {"name": 7},
    {"link": True},
    {"speed": "1.5"},
    {"Speed": {"a": None}},
]
MALFORMED_TIMES = [
    "31/02/2024 10:00:00",
    "21/6/2024 16:22:00",
    "2024-06-21T16:22:00",
    "21/06/2024 16:22:00 ",
    17,
]


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table to ``folder`` as Parquet; those missing from ``tables`` are written empty."""
    for name, columns in COLUMNS.items():
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def make_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate all input tables with their rows in random order."""
    generator = _TableGenerator(seed)
    tables = {name: getattr(generator, name)() for name in COLUMNS}
    return {
        name: generator.dice.sample(rows, len(rows)) for name, rows in tables.items()
    }


class _TableGenerator:
    def __init__(self, seed: int):
        self.dice = random.Random(seed)
        self.pick = self.dice.choice
        self.nodes = [f"n{i}" for i in range(16)]
        self.ends = {
            f"L{i}": (self.pick(self.nodes), self.pick(self.nodes)) for i in range(26)
        }
        for i, node in enumerate(self.nodes[:6]):
            self.ends |= {
                f"in{i}": (node, "hub"),
                f"out{i}": ("hub", self.nodes[-i - 1]),
            }
        self.stored = self._reports()

    def road_links(self) -> list[tuple]:
        lengths = [500.0] * 12 + [250.0, 250.0, 249.25, 1000.0, 0.0, -5.0, math.nan]
        return [
            (
                link,
                *endpoints,
                self.pick(lengths),
                self.pick([20.0, 20.0, 30.0, 40.0, 60.0, 0.0]),
                0.2,
                self.pick([None, 1, 2, 3, 0]),
                self.pick([None, 0, 0, 1, 1, 2, -1]),
            )
            for link, endpoints in self.ends.items()
        ]

    def road_nodes(self) -> list[tuple]:
        plans = [
            None,
            [],
            [20, 20],
            [20, 20],
            [25, 25, 10],
            [30, 15],
            [7],
            [20, 0],
            [20, None],
        ]
        nodes = [*self.nodes[1:], "hub", "island"]
        return [
            (
                node,
                self.dice.randrange(99) / 4,
                self.dice.randrange(99) / 4,
                self.pick(plans),
            )
            for node in nodes
        ]

    def raw_positions(self) -> list[tuple]:
        return self._numbered(self.dice.sample(self.stored, len(self.stored)))

    def topic_messages(self) -> list[tuple]:
        messages = []
        for report in self._reports() + self.dice.sample(self.stored, 60):
            lag = timedelta(
                seconds=self.pick([0.25, 0.25, 1, 5, 5.001, -2, 60, 60.001, 600])
            )
            messages.append(((report[3] or RUN_START) + lag, self._payload(report)))
        markers = [
            (-30, "00/06/2024 16:19:00"),
            (20, "21/06/2024 16:20:03"),
            *[(900, "21/06/2024 16:00:00")] * 2,
        ]
        for second, time_str in markers:
            marker = {**dict.fromkeys(FIELDS, "null"), "time": time_str}
            messages.append(
                (RUN_START + timedelta(seconds=second), json.dumps(marker).encode())
            )
        return self._numbered(sorted(messages, key=lambda message: message[0]))

    def trajectories(self) -> list[tuple]:
        rows = []
        for name in NAMES:
            track = self._drive()
            orig = self.ends[track[0][1]][0]
            dest = self.ends[track[-1][1]][1]
            waiting_steps = [(track[0][0] - 5, WAITING, -1.0, -1.0, -1.0)] * self.pick(
                [0, 1, 2]
            )
            trip_end_steps = [
                (track[-1][0] + 5, TRIP_END, -1.0, -1.0, -1.0)
            ] * self.pick([0, 1, 1, 2])
            for step in waiting_steps + self.pick([track] * 9 + [[]]) + trip_end_steps:
                rows.append(
                    self._spoiled(
                        (
                            name,
                            self.pick([5, 5, 3]),
                            orig,
                            self.pick([dest] * 9 + [orig]),
                            *step,
                        )
                    )
                )
        return self._numbered(self.dice.sample(rows, len(rows)))

    def export_lines(self) -> list[tuple]:
        lines = [
            "",
            ",".join(list(COLUMNS["trajectories"])[1:]),
            " ",
            ",,,,,,,,",
            ",,,,,,,,,",
        ] * 2
        lines += ["," * 30_000, '"' + 'a,""' * 30_000 + '",5,n1,n2,5,L1,1,2,3']
        for row in self.trajectories()[:300]:
            fields = ["NaN" if value != value else value for value in row[1:]]
            if self.dice.random() < 0.3:
                edge_cases = [
                    " 5",
                    "5.0",
                    "+5",
                    "1e3",
                    ".5",
                    "5.",
                    "12:05",
                    "nan",
                    "1d",
                    "9223372036854775808",
                    "-0",
                ]
                fields[self.pick([1, 4, 6, 7, 8])] = self.pick(edge_cases)
            buffer = io.StringIO()
            csv.writer(buffer, lineterminator="").writerow(
                self.pick([fields] * 18 + [fields[:-1], [*fields, ""]])
            )
            lines.append(buffer.getvalue())
        return self._numbered([("export.csv", line) for line in lines])

    def stored_link_stats(self) -> list[tuple]:
        rows = []
        for _ in range(2500):
            link = self.pick([*list(self.ends)[:-3], "null", "l1", None])
            time = self.pick(
                [self.dice.randrange(-12, 360) * 5] * 20 + [199, 200, 500, 501, None]
            )
            n = self.pick([0, 1, 1, 2, 4])
            speed = self.pick([*SPEEDS, None, math.nan, math.inf])
            row = (
                self.dice.randrange(3),
                link,
                time,
                n + self.pick([0, 0, 1]),
                speed,
                speed and speed * n,
                n,
            )
            rows += [row] * self.pick([1] * 8 + [3]) + [(7, *row[1:])] * self.pick(
                [0] * 8 + [1]
            )
        return rows

    def demands(self) -> list[tuple]:
        rows = []
        for _ in range(150):
            start = self.pick([-310, -30, 0, 270, 299, 300, 900])
            times = self._spoiled(
                (start, start + self.pick([30, 30, 30, 1, 0, -30, 700]))
            )
            endpoints = [self.pick([*self.nodes, "hub", "nowhere"]) for _ in range(2)]
            rows += [
                self._spoiled(
                    (*endpoints, times, self.pick([0.25, 0.5, 2.0, 0.0, -1.0]))
                )
            ] * self.pick([1, 1, 2])
        return rows

    def link_counts(self) -> list[tuple]:
        rows = []
        for link in [*list(self.ends)[3:], "L5", "l1"]:
            for start in self.dice.sample(range(0, 600, 60), self.pick([1, 9, 10])):
                rows.append(
                    self._spoiled(
                        (
                            link,
                            self._spoiled((start, start + 60)),
                            self.pick([-1, 0, 0, 4, 30]),
                        )
                    )
                )
        return self._numbered(rows)

    def _drive(self) -> list[tuple]:
        """Generate one vehicle's track as ``(second, link, position, spacing, speed)`` tuples."""
        second = self.pick([-40, 100, 115, 190, 230, 850, 1150, 2300, 2370])
        link, speed = self.pick(list(self.ends)), 0.0
        steps = []
        for _ in range(self.pick([1, 2, 30, 40, 60])):
            position = float(self.pick([*range(0, 501, 25), -1, 1200]))
            steps.append((second, link, position, self.pick([-1.0, 8.0, 100.0]), speed))
            second += self.pick(GAPS)
            speed = self.pick([speed, self.pick(SPEEDS)])
            next_links = [
                candidate
                for candidate, endpoints in self.ends.items()
                if endpoints[0] == self.ends[link][1]
            ]
            link = self.pick(
                [link] * 3
                + [self.pick([*next_links, "L0", "L1", self.pick(list(self.ends))])]
            )
        return steps

    def _reports(self) -> list[tuple]:
        return [
            self._spoiled(
                (
                    name,
                    "n0",
                    self.pick(self.nodes[:2]),
                    RUN_START + timedelta(seconds=second),
                    *rest,
                )
            )
            for name in NAMES + NAMES[:12]
            for second, *rest in self._drive()
        ]

    def _spoiled(self, row: tuple) -> tuple:
        def corrupt_value(value):
            if isinstance(value, float):
                return self.pick([None, math.nan, math.inf, -math.inf])
            return (
                self.pick([None, "null", f"{value} "])
                if isinstance(value, str)
                else None
            )

        return tuple(
            corrupt_value(value) if self.dice.random() < 0.03 else value
            for value in row
        )

    def _payload(self, report: tuple) -> bytes | None:
        fields = dict(
            zip(FIELDS, report), time=report[3] and f"{report[3]:%d/%m/%Y %H:%M:%S}"
        )
        overrides = [{"time": self.pick(MALFORMED_TIMES)}, *EDGE_CASE_FIELDS]
        fields |= self.pick([{}] * 60 + overrides)
        fields.pop(self.pick([None] * 200 + list(FIELDS)), None)
        payload = json.dumps(
            fields,
            ensure_ascii=self.pick([True, False]),
            indent=self.pick([None] * 9 + [1]),
        ).encode()
        malformed = self.pick(
            [
                *MALFORMED_PAYLOADS,
                payload[:-1],
                payload + b" x",
                payload * 2,
                b"[%b]" % payload,
            ]
        )
        return self.pick([payload] * 40 + [malformed])

    def _numbered(self, rows: list[tuple]) -> list[tuple]:
        return [
            (1000 * i + self.dice.randrange(1000), *row) for i, row in enumerate(rows)
        ]
