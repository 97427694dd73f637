"""Error-bounded compression of vehicle tracks for archiving."""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    lag,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
)

from roadtick.operators.tracks import (
    MAX_GAP_SECONDS,
    SLICE_SECONDS,
    deduplicate_observations,
    collapse_runs,
    with_neighbours,
)
from roadtick.sources.workspace import materialize

# Pickle the two helpers below by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compress_tracks(positions: DataFrame, tolerance: float = 10.0) -> DataFrame:
    """Return the fewest observations needed to linearly interpolate the rest within ``tolerance`` metres.

    The first and last observations of each link visit are always kept. Tracks are partitioned by vehicle and time
    slice. A visit that spans several slices is assigned to its starting slice and compressed as a whole.
    """

    def slice_index(time_col: str) -> Column:
        return floor(unix_seconds(time_col) / SLICE_SECONDS)

    tracks = materialize(
        deduplicate_observations(positions, "link", "position").filter(
            "position IS NOT NULL"
        )
    )
    start_slice = slice_index("start_time")
    end_slice = slice_index("end_time")
    spanning_visits = collapse_runs(
        with_neighbours(tracks.drop("position"), MAX_GAP_SECONDS), "link"
    ).filter(start_slice < end_slice)
    later_slices = explode(sequence(start_slice + 1, end_slice))
    slice_mapping = spanning_visits.select(
        "name", "end_time", start_slice.alias("began"), later_slices.alias("slice")
    )
    sliced_tracks = (
        tracks.withColumn("slice", slice_index("time"))
        .join(materialize(slice_mapping), ["name", "slice"], "left")
        .withColumns(
            {
                "slice": expr("if(time <= end_time, began, slice)"),
                "second": unix_seconds("time"),
            }
        )
    )
    track_window = Window.partitionBy("name", "slice").orderBy("second")
    is_same_visit = (lag("link").over(track_window) == col("link")) & (
        col("second") - lag("second").over(track_window) <= MAX_GAP_SECONDS
    )
    visits = (
        sliced_tracks.withColumn("opens", ~coalesce(is_same_visit, lit(False)))
        .sortWithinPartitions("name", "slice", "second")
        .select("name", "second", "link", "position", "opens")
    )
    compressed = visits.mapInArrow(
        partial(_compress_batches, tolerance=tolerance), visits.schema
    )
    return compressed.select(
        "name", timestamp_seconds("second").alias("time"), "link", "position"
    )


def _compress_batches(
    batches: Iterator[pa.RecordBatch], tolerance: float
) -> Iterator[pa.RecordBatch]:
    """Compress a sorted partition batch by batch, buffering the last visit as it may continue in the next batch."""

    def compress_visits(visits: pa.Table) -> list[pa.RecordBatch]:
        seconds, positions, is_visit_start = (
            visits[name].to_numpy() for name in ("second", "position", "opens")
        )
        return visits.filter(
            select_minimal_points(seconds, positions, is_visit_start, tolerance)
        ).to_batches()

    pending_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        last_visit_start = np.flatnonzero(table["opens"].to_numpy())[-1]
        pending_batches = table.slice(last_visit_start).to_batches()
        if last_visit_start:
            yield from compress_visits(table.slice(0, last_visit_start))
    if pending_batches:
        yield from compress_visits(pa.Table.from_batches(pending_batches))


def select_minimal_points(
    seconds: np.ndarray,
    positions: np.ndarray,
    is_visit_start: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Return a boolean mask of the points to keep, vectorized across the visits delimited by ``is_visit_start``.

    Uses breadth-first search to find the shortest path of admissible segments (Imai and Iri, 1988). The slopes
    that stay within ``tolerance`` of all skipped points form a cone that narrows with each point, and
    a segment is admissible when its slope lies in the cone.
    """
    visit_ids = np.cumsum(is_visit_start) - 1
    end_indices = np.append(np.flatnonzero(is_visit_start)[1:], len(is_visit_start)) - 1
    margin = tolerance * (1 - 1e-9)
    predecessors = np.where(is_visit_start, np.arange(len(is_visit_start)), -1)

    frontier = np.flatnonzero(is_visit_start)
    while (
        anchors := frontier[predecessors[end_indices[visit_ids[frontier]]] < 0]
    ).size:
        min_slope = np.full(anchors.size, -np.inf)
        max_slope = np.full(anchors.size, np.inf)
        points, next_frontier = anchors, []
        while anchors.size:
            points = points + 1
            dx = positions[points] - positions[anchors]
            dt = seconds[points] - seconds[anchors]
            newly_reached = (
                (min_slope <= dx / dt)
                & (dx / dt <= max_slope)
                & (predecessors[points] < 0)
            )
            predecessors[points[newly_reached]] = anchors[newly_reached]
            next_frontier.append(points[newly_reached])
            min_slope = np.maximum(min_slope, (dx - margin) / dt)
            max_slope = np.minimum(max_slope, (dx + margin) / dt)
            active = (min_slope <= max_slope) & (
                points < end_indices[visit_ids[anchors]]
            )
            anchors = anchors[active]
            points = points[active]
            min_slope = min_slope[active]
            max_slope = max_slope[active]
        frontier = np.concatenate(next_frontier)

    keep_mask = is_visit_start.copy()
    while (end_indices := end_indices[~keep_mask[end_indices]]).size:
        keep_mask[end_indices] = True
        end_indices = predecessors[end_indices]
    return keep_mask
