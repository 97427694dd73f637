"""End-to-end CLI tests that chain commands as an operator would run them."""

import shlex

import pytest

from roadtick.cli import main
from roadtick.sources.stores import RawStore, StatsStore
from tests.builders import SMALL_EXPORT, make_positions, road_links, make_small_export
from tests.compare import assert_rows, collect_rows

START = "--run-start 2024-06-21T19:20:00+03:00"
RANGES = "--seconds 10 20 --period 2024-06-21T16:20:10 2024-06-21T16:20:20"
REPORT = [
    ("least_busy", "single", 1, 1.0, ["I1S1"]),
    ("fastest", "single", 1, 45.0, ["I4I3"]),
    ("longest_route", "single", 1, 500.0, ["a"]),
]


@pytest.fixture
def run(spark, tmp_path):
    """Run a CLI command, expanding ``@`` to the test's temporary directory."""
    return lambda command: main(
        shlex.split(command.replace("@", f"{tmp_path}/")), spark
    )


def test_csv_to_report_pipeline(spark, tmp_path, run, capsys):
    # The last line is intentionally malformed.
    lines = [
        "name,dn,orig,dest,t,link,x,s,v",
        *[",".join(map(str, row[1:])) for row in SMALL_EXPORT],
        "e,5,cut",
    ]
    (tmp_path / "export.csv").write_text("\n".join(lines))
    store_args = (
        "--raw @raw --stats @stats --stats-format json --stats-option compression=gzip"
    )

    run("import-csv --input @export.csv --table @export --quarantine @malformed")
    run(f"publish --input @export --input-format table --topic @topic {START}")
    run(
        f"ingest --topic @topic {store_args} --rejects @rejects --checkpoint @checkpoint --once --preview 2"
    )
    run(f"report {store_args} {RANGES} --output @report")

    assert_rows(spark.read.parquet(str(tmp_path / "report")), REPORT)
    assert list(tmp_path.glob("stats/**/*.json.gz"))
    stdout = capsys.readouterr().out
    assert (
        "Imported 13 lines and quarantined 1." in stdout
        and "Batch 0, aggregated:" in stdout
    )


def test_run_command_and_downstream_jobs(spark, tmp_path, run, capsys):
    make_small_export(spark).write.parquet(str(tmp_path / "export"))
    road_links(spark, [("E1I4", "E1", "I4")]).write.parquet(str(tmp_path / "links"))

    def run_and_read(command):
        name = command.split()[0]
        run(f"{command} --folder @{name} --output @{name}-result")
        return spark.read.parquet(str(tmp_path / f"{name}-result"))

    assert_rows(run_and_read(f"run --input @export {START} {RANGES}"), REPORT)
    with pytest.raises(FileExistsError):
        run_and_read(f"run --input @export {START} {RANGES}")

    assert (
        run_and_read("live route-distances --topic @run/topic --once")
        .filter("is_longest")
        .first()
        .name
        == "a"
    )
    assert (
        run_and_read("totals --stats @run/stats --once").filter("is_least_busy").count()
        == 4
    )
    assert run_and_read("alerts --topic @run/topic --links @links --once").isEmpty()
    assert run_and_read(
        f"slow-vehicles --topic @run/topic --stats @run/stats {START} --once"
    ).isEmpty()
    for option, n_printed in {"": 11, "--rows 2": 2}.items():
        run(f"tap --topic @run/topic --once {option}")
        assert capsys.readouterr().out.count('{"name":') == n_printed


def test_jobs_read_ingest_stores_and_accept_job_specific_parameters(
    spark, tmp_path, run
):
    make_small_export(spark).write.parquet(str(tmp_path / "export"))
    store_args = "--raw @raw_positions.parquet --stats @stored_link_stats.parquet --rejects @rejects"
    run(f"publish --input @export --topic @topic {START}")
    run(f"ingest --topic @topic {store_args} --checkpoint @checkpoint --once")

    run(f"job traffic_report --data @ {RANGES} --output @report")
    assert_rows(spark.read.parquet(str(tmp_path / "report")), REPORT)

    for second in ("00", "21"):
        run(
            f"job link_stats_rebuild --data @ --run-start 2024-06-21T16:20:{second} --path @rebuilt"
        )
    rebuilt = StatsStore(spark, str(tmp_path / "rebuilt")).read()
    assert_rows(rebuilt.select("link", "time"), [("I3I2", 4), ("S2I2", 4)])


def test_maintenance_commands_are_idempotent_and_keep_stores_readable(
    spark, tmp_path, run
):
    make_small_export(spark).write.parquet(str(tmp_path / "export"))
    # One speed update, plus a new vehicle with two reports for the same key (last write wins).
    backfill = [
        ("a", 15, "I4I3", 100.0, 10.0),
        ("e", 20, "I1S1", 0.0, 1.0),
        ("e", 20, "I1S1", 0.0, 70.0),
    ]
    make_positions(spark, backfill).write.parquet(str(tmp_path / "backfill"))
    raw_arg = "--raw @raw_positions.parquet"
    stats_arg = "--stats @stored_link_stats.parquet"
    for _ in range(2):
        run(f"publish --input @export --topic @topic {START}")
        run(
            f"ingest --topic @topic {raw_arg} {stats_arg} --rejects @rejects --checkpoint @checkpoint --once"
        )

    stores = [RawStore(spark, f"{tmp_path}/raw_positions.parquet")]
    stores += [StatsStore(spark, f"{tmp_path}/stored_link_stats.parquet")]
    steps = [
        f"compact {raw_arg} {stats_arg}",
        f"dedup {raw_arg}",
        f"merge {raw_arg} --input @backfill",
    ]
    steps += [f"rebuild {raw_arg} {stats_arg} {START}"]
    for step, expected_counts in zip(steps, [[20, 9], [10, 9], [11, 9], [11, 10]]):
        run(step)
        first_run_rows = [collect_rows(store.read()) for store in stores]
        assert list(map(len, first_run_rows)) == expected_counts
        run(step)
        for store, rows in zip(stores, first_run_rows):
            assert_rows(store.read(), rows)

    expected = [
        ("least_busy", "tie", 2, 2.0, ["I1S1", "I4I3"]),
        ("fastest", "single", 1, 50.0, ["I1S1"]),
        REPORT[2],
    ]
    for name, command in {
        "report": f"report {raw_arg} {stats_arg}",
        "job": "job traffic_report --data @",
    }.items():
        run(f"{command} {RANGES} --output @{name}")
        assert_rows(spark.read.parquet(str(tmp_path / name)), expected)
    for invalid_path in ("@misspelt", "@export"):
        with pytest.raises(FileNotFoundError):
            run(f"report --raw {invalid_path} {stats_arg} {RANGES}")
