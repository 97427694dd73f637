"""Time expressions. They work on instants, so the session's time zone never changes a result."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, convert_timezone, expr, lit, regexp_replace, when

DAY_SECONDS = 86_400

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_EPOCH_SQL = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# dd/MM/yyyy HH:mm:ss with every digit present. Whether the date exists is left to the parser.
_WIRE_TIME_PATTERN = r"\A\d\d/\d\d/(?!0000)\d{4} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def as_utc(moment: datetime) -> datetime:
    """The same instant in UTC; a datetime without a zone is taken to be UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def epoch_seconds(moment: datetime) -> int:
    """Whole seconds from 1970 to ``moment``."""
    return (as_utc(moment) - _EPOCH) // timedelta(seconds=1)


def from_epoch_seconds(seconds: int) -> datetime:
    """The instant that lies ``seconds`` after 1970."""
    return _EPOCH + timedelta(seconds=seconds)


def timestamp_literal(moment: datetime) -> Column:
    """A timestamp literal."""
    return expr(
        f"timestamp_micros({(as_utc(moment) - _EPOCH) // timedelta(microseconds=1)})"
    )


def elapsed_seconds(time: str, run_start: datetime) -> Column:
    """Whole seconds from the start of the run to a timestamp column."""
    return expr(f"unix_seconds({time}) - ({epoch_seconds(run_start)})")


def floor_time(time: str, seconds: int) -> Column:
    """The start of the period of ``seconds``, counted from midnight UTC, that holds a timestamp."""
    return expr(
        f"timestamp_seconds(unix_seconds({time}) - pmod(unix_seconds({time}), {seconds}))"
    )


def to_local_time(time: str, zone: str) -> Column:
    """What a clock in ``zone``, an offset such as ``+03:00`` or a region name, shows at a timestamp."""
    in_utc = expr(f"timestampadd(MICROSECOND, unix_micros({time}), {_EPOCH_SQL})")
    return convert_timezone(lit("UTC"), lit(zone), in_utc)


def parse_wire_time(text: str) -> Column:
    """Read a message's day-first time as UTC. Unpadded text and impossible dates give null."""
    parsed = expr(f"try_to_timestamp(concat({text}, 'Z'), 'dd/MM/yyyy HH:mm:ssX')")
    return when(col(text).rlike(_WIRE_TIME_PATTERN), parsed)


def format_wire_time(seconds: str, run_start: datetime) -> Column:
    """Write the run start plus a column of seconds as day-first text; null beyond four-digit years."""
    base = epoch_seconds(run_start)
    first = epoch_seconds(datetime.min) - base
    last = epoch_seconds(datetime.max) - base
    iso = expr(
        f"string(timestampadd(SECOND, bigint({seconds}) + {base}, {_EPOCH_SQL}))"
    )
    return when(
        expr(seconds).between(first, last),
        regexp_replace(iso, r"^(\d+)-(\d+)-(\d+)", "$3/$2/$1"),
    )
