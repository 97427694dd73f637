"""Road network views. The network grows with the data, so jobs join to it using ``lookup_join``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadtick.functions.measures import finite_or_null
from roadtick.operators.joins import lookup_join
from roadtick.sources.workspace import materialize


def select_road_attributes(links: DataFrame, *columns: str) -> DataFrame:
    """Select ``link`` and ``columns``, replacing non-finite measures with null and defaulting the lane count to 1."""
    cleaned = {
        "length": finite_or_null("length"),
        "free_flow_speed": finite_or_null("free_flow_speed"),
        "number_of_lanes": expr("coalesce(number_of_lanes, 1)"),
    }
    return links.withColumns(cleaned).select("link", *columns)


def get_drivable_links(links: DataFrame) -> DataFrame:
    """Return the links that have a finite positive length, with their endpoint nodes."""
    return select_road_attributes(links, "from_node", "to_node", "length").filter(
        "length > 0"
    )


def filter_within_link_bounds(
    df: DataFrame, links: DataFrame, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Keep the rows whose ``position`` is within the bounds of a known link, adding that link's ``length``."""
    with_length = lookup_join(
        df, select_road_attributes(links, "length"), ["link"], skewed_like=skewed_like
    )
    return with_length.filter("position BETWEEN 0 AND length")


def get_link_geometry(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join drivable links to their endpoint coordinates: ``from_x``, ``from_y``, ``to_x`` and ``to_y``."""
    geometry = get_drivable_links(links)
    for end in ("from", "to"):
        coords = nodes.select("node", finite_or_null("x"), finite_or_null("y")).toDF(
            f"{end}_node", f"{end}_x", f"{end}_y"
        )
        geometry = lookup_join(geometry, coords, [f"{end}_node"])
    return materialize(geometry.drop("from_node", "to_node"))


def get_signal_approaches(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the links that end at a ``node`` with a valid signal plan.

    A link's green phase starts ``green_from`` seconds into each ``cycle`` and lasts ``green_seconds``.
    Cycles are measured from the start of the run.
    """
    signal_plans = nodes.filter("forall(signal, phase -> phase > 0)").select(
        "node", "signal"
    )
    incoming_links = links.selectExpr("link", "to_node AS node", "signal_group")
    approaches = lookup_join(incoming_links, signal_plans, ["node"]).filter(
        "signal_group BETWEEN 0 AND size(signal) - 1"
    )
    return materialize(
        approaches.selectExpr(
            "link",
            "node",
            "aggregate(signal, 0L, (total, phase) -> total + phase) AS cycle",
            "aggregate(slice(signal, 1, signal_group), 0L, (total, phase) -> total + phase) AS green_from",
            "signal[signal_group] AS green_seconds",
        )
    )
