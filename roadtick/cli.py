"""Command-line interface. Run ``python -m roadtick COMMAND --help`` for details on each command."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from roadtick import maintenance
from roadtick.analytics.questions import traffic_report
from roadtick.analytics.upkeep import select_one_per_key
from roadtick.model import (
    LINK_LENGTH,
    POSITION_SCHEMA,
    REJECT_SCHEMA,
    ROAD_LINK_SCHEMA,
    TICK_SECONDS,
)
from roadtick.plans.catalog import Job, get_jobs
from roadtick.session import WRITE_SETTINGS, build_session, settings
from roadtick.sources import exports
from roadtick.sources.stores import RawStore, StatsStore, Store
from roadtick.sources.topics import FolderTopic, KafkaTopic, Topic
from roadtick.sources.workspace import new_scratch_path
from roadtick.streaming import end_to_end, links, vehicles
from roadtick.streaming.ingest import Ingest
from roadtick.streaming.live import LiveTable
from roadtick.streaming.monitor import BatchPreview, MessagePrinter, TopicTap
from roadtick.streaming.publish import publish
from roadtick.streaming.runner import DEFAULT_INTERVAL, await_end

Arguments = argparse.Namespace
Parser = argparse.ArgumentParser

# Live tables whose only input is the topic.
_TOPIC_TABLES = {
    "link-windows": links.LinkWindows,
    "sliding-speeds": links.SlidingSpeeds,
    "first-reports": vehicles.ReportDeduplicator,
    "vehicle-states": vehicles.VehicleStates,
    "route-distances": vehicles.RouteDistances,
    "trip-sessions": vehicles.TripSessions,
}

# argparse settings for the parameters shared across jobs.
_RANGE_KWARGS = {"nargs": 2, "metavar": ("FROM", "TO")}
_PARAMETERS = {
    "run_start": {"type": datetime.fromisoformat, "help": "when the run began"},
    "second_start": {
        "type": datetime.fromisoformat,
        "help": "when the second run began",
    },
    "cutoff": {
        "type": datetime.fromisoformat,
        "help": "positions before this time expire",
    },
    "seconds": {
        "type": int,
        "help": "elapsed seconds to read from the statistics store",
        **_RANGE_KWARGS,
    },
    "period": {
        "type": datetime.fromisoformat,
        "help": "times to read from the raw store",
        **_RANGE_KWARGS,
    },
    "link_length": {"type": float, "help": "metres that each link counts for"},
    "zone": {"help": "an offset such as +03:00, or a region name"},
    "path": {"help": "where to keep the table that the job writes"},
    "store_format": {"help": "a file format or a connector"},
    "options": {"type": json.loads, "help": "the store's options, as a JSON object"},
    "train_minutes": {"type": int, "help": "learn from this many minutes of the run"},
    "train_seconds": {"type": int, "help": "learn from this many seconds of the run"},
    "train_until": {
        "type": datetime.fromisoformat,
        "help": "learn from what happened before this time",
    },
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, creating a Spark session if ``spark`` is not provided."""
    args = _build_parser().parse_args(argv)
    args.command(spark or build_session(args.master), args)


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Publish a trajectory export to the topic, preceded by a start marker."""
    publish(
        _load_export(spark, args),
        _open_topic(spark, args),
        args.run_start or datetime.now(UTC),
        args.tick,
    )


def _import_csv(spark: SparkSession, args: Arguments) -> None:
    """Load an export's CSV files into a trajectory table, quarantining malformed lines."""
    lines = exports.read_export_lines(spark, args.input)
    imported, quarantined = exports.import_csv(lines, args.table, args.quarantine)
    print(f"Imported {imported.count()} lines and quarantined {quarantined.count()}.")


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest the topic into the raw store and the statistics store."""
    rejects = Store(spark, args.rejects, REJECT_SCHEMA)
    preview = BatchPreview(args.preview) if args.preview else None
    ingest = Ingest(
        args.checkpoint,
        _open_raw_store(spark, args),
        _open_stats_store(spark, args),
        rejects,
        args.run_start,
        preview,
    )
    await_end(ingest.start(_open_topic(spark, args).stream(), interval=args.interval))


def _tap(spark: SparkSession, args: Arguments) -> None:
    """Print the topic's messages in full, or write them to text files or a table."""
    if args.folder and not args.text:
        tap = TopicTap(spark, args.folder)
    else:
        tap = MessagePrinter(
            spark,
            args.folder or new_scratch_path(spark, "tap"),
            args.folder is None,
            args.rows,
        )
    await_end(tap.start(_open_topic(spark, args).stream(), interval=args.interval))


def _dedup(spark: SparkSession, args: Arguments) -> None:
    """Deduplicate the raw store by vehicle and time, keeping the first stored report."""
    maintenance.deduplicate(raw := _open_raw_store(spark, args))
    _print_obsolete_paths(raw)


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Upsert a Parquet table of positions into the raw store, keeping the latest record per vehicle and time."""
    reports = select_one_per_key(
        spark.read.schema(POSITION_SCHEMA).parquet(args.input), latest=True
    )
    maintenance.upsert(raw := _open_raw_store(spark, args), reports)
    _print_obsolete_paths(raw)


def _rebuild(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the statistics store from the raw store. Ingestion must be stopped first."""
    maintenance.rebuild_stats(
        stats := _open_stats_store(spark, args),
        _open_raw_store(spark, args),
        args.run_start,
    )
    _print_obsolete_paths(stats)


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact small appends in the raw store and merge partial aggregates in the statistics store."""
    raw = _open_raw_store(spark, args)
    stats = _open_stats_store(spark, args)
    raw.compact()
    maintenance.compact_stats(stats)
    _print_obsolete_paths(raw, stats)


def _expire(spark: SparkSession, args: Arguments) -> None:
    """Aggregate expired positions into a history table by link and minute, and remove them from the raw store."""
    history = Store(spark, args.history, maintenance.HISTORY_SCHEMA)
    maintenance.expire_observations(
        raw := _open_raw_store(spark, args), history, args.cutoff
    )
    _print_obsolete_paths(raw)


def _print_obsolete_paths(*stores: Store) -> None:
    for path in (
        store.folder.child(name) for store in stores for name in store.leftovers()
    ):
        print(f"No longer read, and safe to remove: {path}")


def _report(spark: SparkSession, args: Arguments) -> None:
    """Find the least busy links, the fastest links and the longest routes."""
    stats = _open_stats_store(spark, args).between(*args.seconds)
    positions = _open_raw_store(spark, args).between(*args.period)
    _output_result(
        traffic_report(stats, positions, args.seconds, args.period, args.link_length),
        args,
    )


def _run(spark: SparkSession, args: Arguments) -> None:
    """Publish an export, ingest it and report on it, all in one new folder."""
    report = end_to_end.run(
        _load_export(spark, args),
        args.folder,
        args.run_start,
        args.seconds,
        args.period,
        args.tick,
    )
    _output_result(report, args)


def _live(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update a live table from the topic."""
    _run_live_table(
        _TOPIC_TABLES[args.table](spark, args.folder),
        [_open_topic(spark, args).stream()],
        args,
    )


def _alerts(spark: SparkSession, args: Arguments) -> None:
    """Raise and clear congestion alerts from the topic."""
    roads = spark.read.schema(ROAD_LINK_SCHEMA).parquet(args.links)
    _run_live_table(
        links.CongestionAlerts(spark, args.folder, roads),
        [_open_topic(spark, args).stream()],
        args,
    )


def _totals(spark: SparkSession, args: Arguments) -> None:
    """Maintain running totals per link from the statistics store."""
    _run_live_table(
        links.LinkTotals(spark, args.folder),
        [_open_stats_store(spark, args).stream()],
        args,
    )


def _slow_vehicles(spark: SparkSession, args: Arguments) -> None:
    """Flag vehicles far slower than the traffic on their link, using the topic and the statistics store."""
    streams = [
        _open_topic(spark, args).stream(),
        _open_stats_store(spark, args).stream(),
    ]
    _run_live_table(
        vehicles.SlowVehicles(spark, args.folder, args.run_start), streams, args
    )


def _job(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined job on a folder of input tables."""
    job_kwargs = {
        name: value
        for name, value in vars(args).items()
        if name in _get_job_parameters(args.job)
    }
    _output_result(args.job(spark, args.data, **job_kwargs), args)


def _load_export(spark: SparkSession, args: Arguments) -> DataFrame:
    return exports.read_export(
        spark, args.input, args.input_format, has_seq=not args.number_rows
    )


def _open_topic(spark: SparkSession, args: Arguments) -> Topic:
    if args.kafka:
        return KafkaTopic(spark, args.kafka, args.topic, dict(args.kafka_option))
    return FolderTopic(spark, args.topic)


def _open_raw_store(spark: SparkSession, args: Arguments) -> RawStore:
    return RawStore(spark, args.raw, args.raw_format, dict(args.raw_option))


def _open_stats_store(spark: SparkSession, args: Arguments) -> StatsStore:
    return StatsStore(spark, args.stats, args.stats_format, dict(args.stats_option))


def _run_live_table(
    table: LiveTable | vehicles.ReportDeduplicator,
    streams: Sequence[DataFrame],
    args: Arguments,
) -> None:
    await_end(table.start(*streams, interval=args.interval))
    _output_result(table.read(), args)


def _output_result(result: DataFrame, args: Arguments) -> None:
    if args.output is None:
        result.show(args.rows, truncate=False)
        return
    with settings(result.sparkSession, WRITE_SETTINGS):
        result.write.parquet(args.output)


def _build_parser() -> Parser:
    parser = Parser(
        prog="roadtick",
        description="Road-traffic telemetry on Spark. Times without a zone are UTC.",
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *groups: Callable[[Parser], None]
    ) -> Parser:
        sub = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(command=handler)
        for add_group in groups:
            add_group(sub)
        return sub

    sub = add_command("publish", _publish, _add_export_arguments, _add_topic_arguments)
    _add_parameter(sub, "run_start", help="when the run began (default: now)")

    sub = add_command("import-csv", _import_csv)
    sub.add_argument("--input", required=True, help="a CSV file or a folder of them")
    sub.add_argument(
        "--table", required=True, help="where to write the trajectory table"
    )
    sub.add_argument(
        "--quarantine", required=True, help="where to write the malformed lines"
    )

    sub = add_command(
        "ingest",
        _ingest,
        _add_topic_arguments,
        _add_raw_arguments,
        _add_stats_arguments,
        _add_trigger_arguments,
    )
    sub.add_argument(
        "--rejects", required=True, help="folder for messages that cannot be stored"
    )
    sub.add_argument(
        "--checkpoint", required=True, help="folder for the progress and the run start"
    )
    _add_parameter(sub, "run_start", help="use this start and ignore markers")
    sub.add_argument(
        "--preview",
        type=int,
        default=0,
        metavar="ROWS",
        help="print this many rows of each batch",
    )

    sub = add_command("tap", _tap, _add_topic_arguments, _add_trigger_arguments)
    sub.add_argument("--folder", help="keep the messages here instead of printing them")
    sub.add_argument(
        "--text",
        action="store_true",
        help="keep lines of text in the folder instead of a table",
    )
    sub.add_argument(
        "--rows", type=int, help="print only this many messages of each batch"
    )

    add_command("dedup", _dedup, _add_raw_arguments)
    add_command("merge", _merge, _add_raw_arguments).add_argument(
        "--input", required=True, help="the positions, as Parquet"
    )
    _add_parameter(
        add_command("rebuild", _rebuild, _add_raw_arguments, _add_stats_arguments),
        "run_start",
        required=True,
    )
    add_command("compact", _compact, _add_raw_arguments, _add_stats_arguments)

    sub = add_command("expire", _expire, _add_raw_arguments)
    sub.add_argument(
        "--history", required=True, help="folder for the totals of expired positions"
    )
    _add_parameter(sub, "cutoff", required=True)

    sub = add_command(
        "report",
        _report,
        _add_raw_arguments,
        _add_stats_arguments,
        _add_range_arguments,
        _add_output_arguments,
    )
    _add_parameter(sub, "link_length", default=LINK_LENGTH)

    sub = add_command(
        "run", _run, _add_export_arguments, _add_range_arguments, _add_output_arguments
    )
    sub.add_argument(
        "--folder", required=True, help="a new folder for the topic and the stores"
    )
    _add_parameter(sub, "run_start", required=True)

    sub = add_command("live", _live, _add_topic_arguments, _add_live_arguments)
    sub.add_argument("table", choices=_TOPIC_TABLES)

    sub = add_command("alerts", _alerts, _add_topic_arguments, _add_live_arguments)
    sub.add_argument("--links", required=True, help="the road links, as Parquet")

    add_command("totals", _totals, _add_stats_arguments, _add_live_arguments)

    sub = add_command(
        "slow-vehicles",
        _slow_vehicles,
        _add_topic_arguments,
        _add_stats_arguments,
        _add_live_arguments,
    )
    _add_parameter(sub, "run_start", required=True)

    job_parsers = add_command("job", _job).add_subparsers(required=True, metavar="NAME")
    for name, job in get_jobs().items():
        _add_job_arguments(
            job_parsers.add_parser(name, help=job.__doc__, description=job.__doc__), job
        )
    return parser


def _get_job_parameters(job: Job) -> dict[str, object]:
    """Return a job's optional parameters and their defaults."""
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _add_job_arguments(parser: Parser, job: Job) -> None:
    parser.set_defaults(job=job)
    parser.add_argument("--data", required=True, help="the folder of input tables")
    for name, default in _get_job_parameters(job).items():
        _add_parameter(parser, name, default=default)
    _add_output_arguments(parser)


def _add_parameter(parser: Parser, name: str, **overrides) -> None:
    parser.add_argument(
        f"--{name.replace('_', '-')}", **(_PARAMETERS[name] | overrides)
    )


def _add_export_arguments(parser: Parser) -> None:
    parser.add_argument("--input", required=True, help="the trajectory export")
    parser.add_argument(
        "--input-format",
        choices=exports.FORMATS,
        default="parquet",
        help="import-csv writes a table",
    )
    parser.add_argument(
        "--number-rows",
        action="store_true",
        help="the export has no seq column; use the file order",
    )
    parser.add_argument(
        "--tick", type=int, default=TICK_SECONDS, help="seconds between published ticks"
    )


def _add_topic_arguments(parser: Parser) -> None:
    parser.add_argument(
        "--topic", required=True, help="the topic's folder, or its name with --kafka"
    )
    parser.add_argument("--kafka", metavar="SERVERS", help="Kafka bootstrap servers")
    _add_options(parser, "--kafka-option")


def _add_raw_arguments(parser: Parser) -> None:
    parser.add_argument("--raw", help="the raw store's folder")
    parser.add_argument(
        "--raw-format",
        default="parquet",
        help="a file format or a connector such as mongodb",
    )
    _add_options(parser, "--raw-option")


def _add_stats_arguments(parser: Parser) -> None:
    parser.add_argument("--stats", help="the statistics store's folder")
    parser.add_argument(
        "--stats-format",
        default="parquet",
        help="a file format or a connector such as mongodb",
    )
    _add_options(parser, "--stats-option")


def _add_range_arguments(parser: Parser) -> None:
    _add_parameter(parser, "seconds", required=True)
    _add_parameter(parser, "period", required=True)


def _add_trigger_arguments(parser: Parser) -> None:
    parser.add_argument(
        "--interval",
        default=DEFAULT_INTERVAL,
        help="time between batches (default: %(default)s)",
    )
    parser.add_argument(
        "--once",
        dest="interval",
        action="store_const",
        const=None,
        help="catch up and stop",
    )


def _add_output_arguments(parser: Parser) -> None:
    parser.add_argument(
        "--output",
        help="write the result to this new folder as Parquet instead of printing it",
    )
    parser.add_argument("--rows", type=int, default=20, help="rows to print")


def _add_live_arguments(parser: Parser) -> None:
    parser.add_argument(
        "--folder", required=True, help="folder for the table and its checkpoint"
    )
    _add_trigger_arguments(parser)
    _add_output_arguments(parser)


def _add_options(parser: Parser, flag: str) -> None:
    def option(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    parser.add_argument(
        flag,
        type=option,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="passed on to Spark",
    )
