"""Build vehicle tracks from stored position reports.

A track has one row per vehicle and timestamp. Windows are partitioned by vehicle and time slice, so their
size is bounded by the slice duration, regardless of how long or how often a vehicle reports.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from roadtick.functions.clock import timestamp_literal
from roadtick.functions.measures import finite_or_null
from roadtick.model import MARKER, MEASURES
from roadtick.sources.workspace import materialize

# Maximum gap between reports that still counts as continuous movement.
MAX_GAP_SECONDS = 15
SLICE_SECONDS = 3600


def get_observations(positions: DataFrame) -> DataFrame:
    """Return the non-marker rows with a vehicle name, link and time, replacing non-finite measures with null."""
    valid = positions.filter(
        f"name <> '{MARKER}' AND link IS NOT NULL AND time IS NOT NULL"
    )
    return valid.withColumns({measure: finite_or_null(measure) for measure in MEASURES})


def get_observations_between(
    positions: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the observations between ``start`` and ``end``, inclusive."""
    return get_observations(
        positions.filter(
            col("time").between(timestamp_literal(start), timestamp_literal(end))
        )
    )


def deduplicate_observations(positions: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate observations by ``name`` and ``time``, keeping ``columns`` from the row with the lowest ``seq``."""
    first_values = [expr(f"min_by({name}, seq) AS {name}") for name in columns]
    return get_observations(positions).groupBy("name", "time").agg(*first_values)


def with_neighbours(
    track: DataFrame, max_gap: int, slice_seconds: int = SLICE_SECONDS
) -> DataFrame:
    """Add lag and lead values to a track, using null if the adjacent row is over ``max_gap`` seconds away.

    Each column ``c`` except ``name`` gets ``previous_c`` and ``next_c``; ``gap`` is the seconds to the next
    row. Rows near a time ``slice`` boundary are replicated to the adjacent slice, so one shuffle is enough.
    """
    columns = [name for name in track.columns if name != "name"]
    epoch_seconds = "unix_seconds(time)"
    first_slice, last_slice = (
        f"floor(({epoch_seconds} {sign} {max_gap}) / {slice_seconds})" for sign in "-+"
    )
    over_clause = "OVER (PARTITION BY name, slice ORDER BY time)"
    gaps = {
        "previous": f"{epoch_seconds} - unix_seconds(previous_time)",
        "next": f"unix_seconds(next_time) - {epoch_seconds}",
    }
    return (
        track.selectExpr(
            "*", f"explode(sequence({first_slice}, {last_slice})) AS slice"
        )
        .selectExpr(
            "*",
            *[f"lag({name}) {over_clause} AS previous_{name}" for name in columns],
            *[f"lead({name}) {over_clause} AS next_{name}" for name in columns],
        )
        .filter(f"slice = floor({epoch_seconds} / {slice_seconds})")
        .selectExpr(
            *track.columns,
            "slice",
            f"if({gaps['next']} <= {max_gap}, {gaps['next']}, null) AS gap",
            *[
                f"if({gap} <= {max_gap}, {prefix}_{name}, null) AS {prefix}_{name}"
                for prefix, gap in gaps.items()
                for name in columns
            ],
        )
    )


def collapse_runs(
    track: DataFrame,
    label_col: str,
    first: Sequence[str] = (),
    last: Sequence[str] = (),
) -> DataFrame:
    """Collapse ``with_neighbours`` output into contiguous runs of the same non-null label (gaps and islands).

    Each run has ``start_time``, ``end_time``, ``n_obs``, the ``first`` columns of its first row and the
    ``last`` columns of its last row. Runs are aggregated within each slice first. Only partial runs that
    cross a slice boundary, at most two per slice, are then shuffled by vehicle and merged.
    """

    def aggregate_runs(df: DataFrame) -> DataFrame:
        running_window = (
            Window.partitionBy("name", "slice")
            .orderBy("time")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            df.withColumn("run", count_if("opens").over(running_window))
            .groupBy("name", "slice", "run", label_col)
            .agg(
                F.min("time").alias("time"),
                F.sum("n_obs").alias("n_obs"),
                *[F.max(name).alias(name) for name in ("end_time", "opens", "closes")],
                *[
                    expr(f"max({name}) FILTER (WHERE opens) AS {name}")
                    for name in first
                ],
                *[
                    expr(f"max({name}) FILTER (WHERE closes) AS {name}")
                    for name in last
                ],
            )
        )

    with_boundaries = track.filter(f"{label_col} IS NOT NULL").selectExpr(
        "*",
        "time AS end_time",
        "1L AS n_obs",
        f"previous_{label_col} IS DISTINCT FROM {label_col} AS opens",
        f"next_{label_col} IS DISTINCT FROM {label_col} AS closes",
    )
    slice_runs = materialize(aggregate_runs(with_boundaries))
    merged_runs = aggregate_runs(
        slice_runs.filter("NOT (opens AND closes)").withColumn("slice", lit(None))
    )
    all_runs = slice_runs.filter("opens AND closes").unionByName(merged_runs)
    return all_runs.selectExpr(
        "name", label_col, "time AS start_time", "end_time", "n_obs", *first, *last
    )


def extract_turns(
    positions: DataFrame, *columns: str, max_gap: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Return one row per link transition: the last observation on ``link``, its ``columns`` and ``next_link``."""
    track = with_neighbours(
        deduplicate_observations(positions, "link", *columns), max_gap
    )
    return track.filter("next_link <> link").select(
        "name", "time", "link", "next_link", *columns
    )


def extract_link_traversals(
    positions: DataFrame, max_gap: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Return the traversals observed from entry to exit, with the previous link, next link and duration in ``seconds``."""
    track = with_neighbours(deduplicate_observations(positions, "link"), max_gap)
    traversals = collapse_runs(
        track, "link", first=["previous_link"], last=["next_link", "next_time"]
    )
    return traversals.filter(
        "previous_link IS NOT NULL AND next_link IS NOT NULL"
    ).selectExpr(
        "name",
        "previous_link",
        "link",
        "next_link",
        "unix_seconds(next_time) - unix_seconds(start_time) AS seconds",
    )
