"""Exact Jaccard similarity self-join of documents over their shingle sets.

Points are partitioned into Voronoi regions around pivots. The triangle inequality determines which boundary points
must be replicated to neighbouring regions, and each region is partitioned recursively until it is small (Jacox and
Samet, "Metric Space Similarity Joins", 2008). Large regions are split by Spark and small ones within a task.

Unrelated documents are all at distance 1, so a pivot can only separate points that it overlaps with.
The initial pivots therefore come from shared rare shingles (see ``shingles``), and each region receives only
the points that could have a match in it.

A pair can occur in several regions but is evaluated only once: each region member carries ``marks``, and pairs
that share a mark are handled elsewhere. Tasks emit only link counts and a spanning forest, never the pairs.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    get,
    greatest,
    lit,
    min_by,
    pmod,
    row_number,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from roadtick.llm import metric_space
from roadtick.llm.components import find_connected_components
from roadtick.llm.shingles import (
    build_distinct_points,
    flag_singletons,
    build_shingle_sets,
)
from roadtick.llm.sieve import select_by_keys, prefilter_by_keys
from roadtick.llm.tasks import checkpoint, map_rows
from roadtick.operators.joins import lookup_join
from roadtick.sources.workspace import release

SHINGLE_WORDS = 5
MIN_PERCENT = 80
TASK_POINTS = 1024

# A point with more bundles than this is weighted as multiple points when estimating task load.
_BUNDLES_PER_POINT = 1024
_MEMBER_COLUMNS = ("region", "point_id", "copies", "point", "marks", "crowd")


def jaccard_join(
    documents: DataFrame,
    min_percent: int = MIN_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    count_links: bool = True,
    task_points: int = TASK_POINTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and, with ``count_links``, ``n_links`` for each document.

    A document's shingle set holds its distinct n-grams of ``shingle_words`` words, with ASCII letters lowercased;
    a shorter text is a single shingle. Two documents are linked if their Jaccard similarity is at least
    ``min_percent`` percent. ``component_id`` is the smallest id in the connected component, and ``n_links`` is the
    number of directly linked documents. Comparing shingles by 64-bit hash is the only approximation.

    A region that pivots can't split, such as a large cluster of near-duplicates, is joined in tiles of at most twice
    ``task_points``. Points in the *core* close to a pivot are never compared with each other. Counting links requires
    a core radius small enough that every pair in the core is linked. Without ``count_links`` the core includes every
    point linked to the pivot, so the cost of a near-duplicate cluster grows only linearly.

    A text that is null or has no words has an empty set and no links. Rows are deduplicated by ``doc_id``, keeping
    the maximum text. Rows with a null id are dropped, and other columns are ignored.
    """
    if not 0 < min_percent <= 100:
        raise ValueError(f"min_percent must lie between 1 and 100, not {min_percent}.")
    texts = _deduplicate_by_id(
        documents.select(col("doc_id").cast("long"), "text").filter(
            "doc_id IS NOT NULL"
        )
    )
    flagged = flag_singletons(texts, shingle_words, min_percent)
    candidates = select_by_keys(
        texts,
        flagged.filter("NOT alone").select("doc_id"),
        flagged.filter("alone").select("doc_id"),
    )
    shingle_sets = build_shingle_sets(candidates, shingle_words)
    points = build_distinct_points(shingle_sets, min_percent)
    set_sizes = checkpoint(shingle_sets.drop("shingles"))
    release(shingle_sets)

    members = _assign_initial_regions(
        points, min_percent, (1 - min_percent / 100) / (2 if count_links else 1)
    )
    cores = checkpoint(
        members.filter("core IS NOT NULL")
        .select("point_id", "copies", "core")
        .distinct()
    )
    joined = _join_regions(members.select(*_MEMBER_COLUMNS), min_percent, task_points)
    roots = find_connected_components(
        joined.select("point_id", "root").union(cores.select("point_id", "core"))
    )

    partial_results = [
        points.selectExpr(
            "point_id", "fingerprint", "point_id AS root", "copies - 1 AS n_links"
        ),
        roots.withColumnRenamed("node", "point_id"),
    ]
    if count_links:
        core_totals = lookup_join(
            cores, cores.groupBy("core").agg(F.sum("copies").alias("total")), ["core"]
        )
        partial_results += [
            joined.drop("root"),
            core_totals.selectExpr("point_id", "total - copies AS n_links"),
        ]
    components = checkpoint(
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            partial_results,
        )
        .groupBy("point_id")
        .agg(
            *map(
                expr,
                [
                    "max(fingerprint) AS fingerprint",
                    "min(root) AS root",
                    "sum(n_links) AS n_links",
                ],
            )
        )
    )
    release(points, members, cores, joined)

    singletons = flagged.filter("alone").selectExpr(
        "doc_id", "size", "doc_id AS root", "0L AS n_links"
    )
    candidate_results = lookup_join(set_sizes, components, ["fingerprint"]).select(
        *singletons.columns
    )
    result = singletons.union(candidate_results).toDF(
        "doc_id", "n_shingles", "component_id", "n_links"
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame,
    min_percent: int = MIN_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, preserving all columns.

    If several rows share that id, one with the maximum text is kept. All rows with a null id are kept.
    """
    components = jaccard_join(documents, min_percent, shingle_words, count_links=False)
    near_duplicate_ids = checkpoint(
        components.filter("doc_id <> component_id").select("doc_id")
    )
    rows = documents.select(col("doc_id").cast("long"), struct("*").alias("row"))
    candidates, unmatched = prefilter_by_keys(
        rows.filter("doc_id IS NOT NULL"),
        near_duplicate_ids.union(_find_duplicate_ids(rows)),
    )
    dedup_window = Window.partitionBy("doc_id").orderBy(
        desc("row.text"), xxhash64(to_json("row"))
    )
    deduplicated = (
        candidates.withColumn("place", row_number().over(dedup_window))
        .filter("place = 1")
        .drop("place")
    )
    result = unmatched.union(
        deduplicated.join(near_duplicate_ids, "doc_id", "left_anti")
    ).union(rows.filter("doc_id IS NULL"))
    return result.select("row.*")


def _find_duplicate_ids(rows: DataFrame) -> DataFrame:
    return checkpoint(
        rows.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )


def _deduplicate_by_id(texts: DataFrame) -> DataFrame:
    """Keep the maximum text for each id. Only rows with a potentially duplicated id are shuffled."""
    candidates, unique_rows = prefilter_by_keys(texts, _find_duplicate_ids(texts))
    return unique_rows.union(candidates.groupBy("doc_id").agg(F.max("text")))


def _assign_initial_regions(
    points: DataFrame, min_percent: int, core_radius: float
) -> DataFrame:
    """Assign each point to the regions of all its pivots, and to the ``core`` of the first pivot within range.

    A point flagged ``is_twin`` differs from the pivot only in unshared shingles. Its distance to every other point
    equals the pivot's, so it belongs to the core whenever it is linked to the pivot.

    ``crowd`` is the mark that a point may share with a very large group: its core's mark, or otherwise the mark for
    points with so many unshared shingles that they can only match smaller sets, and therefore never each other.
    """
    assignments = points.selectExpr(
        "point_id",
        "copies",
        "point",
        "pivots AS regions",
        "posexplode(pivots) AS (n_earlier, pivot)",
    ).selectExpr(
        "* EXCEPT (regions, n_earlier)",
        "string(pivot) AS region",
        "slice(regions, 1, n_earlier) AS met",
    )
    pivots = points.selectExpr("point_id AS pivot", "array(point) AS pivots")
    with_distances = _assign_cells(
        lookup_join(assignments, pivots, ["pivot"]).withColumn(
            "is_twin", expr("point = pivots[0]")
        ),
        min_percent,
    )
    radius = when(col("is_twin"), 1 - min_percent / 100).otherwise(core_radius)
    core_pivot = when(
        col("distance") < radius - metric_space.DISTANCE_EPSILON, col("pivot")
    )
    shared_count_sql = "aggregate(point.weights, 0L, (sum, weight) -> sum + weight)"
    low_overlap_sql = (
        f"{shared_count_sql} * {100 + min_percent} < {2 * min_percent} * point.size"
    )
    group_marks_sql = f"array(if(core IS NULL, NULL, xxhash64('core', core)), if({low_overlap_sql}, xxhash64('loose'), NULL))"
    return checkpoint(
        with_distances.withColumn(
            "core", F.min(core_pivot).over(Window.partitionBy("point_id"))
        )
        .withColumn("crowds", array_compact(expr(group_marks_sql)))
        .withColumn(
            "marks",
            concat("crowds", expr("transform(met, pivot -> xxhash64('met', pivot))")),
        )
        .select(*_MEMBER_COLUMNS[:-1], get("crowds", 0).alias("crowd"), "core")
    )


def _assign_cells(members: DataFrame, min_percent: int) -> DataFrame:
    """Replace ``pivots`` with each member's ``distance`` to the nearest pivot and its Voronoi ``cells``."""

    def assign_batch(
        regions: pa.Array, points: pa.StructArray, pivots: pa.ListArray
    ) -> list:
        region_codes = regions.dictionary_encode().indices.to_numpy()
        order = np.argsort(region_codes)
        min_distances = np.empty(len(region_codes))
        cells = [None] * len(region_codes)
        for rows in np.split(order, np.flatnonzero(np.diff(region_codes[order])) + 1):
            distances = metric_space.jaccard_distances(
                points.take(rows), pivots[rows[0]].values
            )
            min_distances[rows] = distances.min(axis=1)
            for row, cell_mask in zip(
                rows,
                metric_space.assign_voronoi_cells(distances, 1 - min_percent / 100),
            ):
                cells[row] = np.flatnonzero(cell_mask)
        return [min_distances, cells]

    passthrough_cols = [name for name in members.columns if name != "pivots"]
    input_cols = [col(name) for name in ("region", "point", "pivots")]
    return map_rows(
        members,
        passthrough_cols,
        input_cols,
        assign_batch,
        "distance double, cells array<long>",
    )


def _join_regions(members: DataFrame, min_percent: int, task_points: int) -> DataFrame:
    """Split large regions while that reduces cost, then self-join each small region and each tile of the rest."""
    task_inputs, checkpoints = [], []
    while True:
        large_regions = checkpoint(
            _compute_region_loads(members).filter(col("load") > task_points)
        )
        checkpoints.append(large_regions)
        small_region_members = (
            members
            if large_regions.isEmpty()
            else lookup_join(members, large_regions, ["region"], "left_anti")
        )
        task_inputs.append(
            small_region_members.selectExpr(*_MEMBER_COLUMNS, "array(0L, 0L) AS tile")
        )
        if small_region_members is members:
            break
        pivots = _sample_pivots(
            lookup_join(members, large_regions, ["region"], "left_semi")
        )
        located = checkpoint(
            _assign_cells(lookup_join(members, pivots, ["region"]), min_percent)
        )
        split_costs = checkpoint(
            _count_candidate_pairs(located).join(large_regions, "region")
        )
        checkpoints += [pivots, located, split_costs]
        should_split = (
            col("n_pairs") <= F.pow("n_points", 2) * metric_space.MAX_SPLIT_COST_RATIO
        )
        with_costs = lookup_join(located, split_costs, ["region"])
        task_inputs.append(_tiles(with_costs.filter(~should_split), task_points))
        if split_costs.filter(should_split).isEmpty():
            break
        members = _subregions(with_costs.filter(should_split))

    def join_tile(table: pa.Table) -> pa.Table:
        ids = table["point_id"].to_numpy()
        marks = table["marks"].combine_chunks()
        adjacency = metric_space.links(table["point"].combine_chunks(), min_percent)
        adjacency &= metric_space.pairwise_overlaps(marks, marks) == 0
        link_counts = adjacency @ table["copies"].to_numpy()
        roots = metric_space.label_components(adjacency, ids)
        return pa.table(
            {"point_id": ids, "root": roots, "n_links": link_counts}
        ).filter(link_counts > 0)

    grouped = (
        reduce(DataFrame.unionByName, task_inputs)
        .drop("crowd")
        .groupBy("region", "tile")
    )
    joined = checkpoint(
        grouped.applyInArrow(join_tile, "point_id long, root long, n_links long")
    )
    release(*checkpoints)
    return joined


def _compute_region_loads(members: DataFrame) -> DataFrame:
    """Compute ``n_points``, ``load`` and the ``largest`` group by ``crowd`` for each region."""
    load = F.sum(greatest(size("point.bundles") / _BUNDLES_PER_POINT, lit(1)))
    group_loads = members.groupBy("region", "crowd").agg(
        count("*").alias("n_points"), load.alias("load")
    )
    return group_loads.groupBy("region").agg(
        F.sum("n_points").alias("n_points"),
        F.sum("load").alias("load"),
        expr("max(struct(load, crowd)) FILTER (WHERE crowd IS NOT NULL) AS largest"),
    )


def _sample_pivots(members: DataFrame) -> DataFrame:
    """Sample pivots from each region by hash, so the sample is deterministic across task retries."""
    hashed = members.withColumn("lot", xxhash64("region", "point_id"))
    buckets = hashed.groupBy(
        "region", pmod("lot", lit(metric_space.PIVOTS)).alias("slot")
    )
    sampled = buckets.agg(min_by("point", "lot").alias("point")).groupBy("region")
    return checkpoint(
        sampled.agg(
            expr("sort_array(collect_list(struct(slot, point))).point AS pivots")
        )
    )


def _count_candidate_pairs(located: DataFrame) -> DataFrame:
    cell_counts = (
        located.select("region", explode("cells").alias("cell"))
        .groupBy("region", "cell")
        .count()
    )
    return cell_counts.groupBy("region").agg(F.sum(F.pow("count", 2)).alias("n_pairs"))


def _subregions(located: DataFrame) -> DataFrame:
    """Turn each cell into a region. Points replicated into it share a mark, as they are compared in their own cells."""
    assignments = located.withColumn("cell", explode("cells")).withColumn(
        "region", concat_ws("/", "region", "cell")
    )
    marks_sql = "if(cell = array_max(cells), marks, array_append(marks, xxhash64('visitor', region)))"
    return assignments.withColumn("marks", expr(marks_sql)).select(*_MEMBER_COLUMNS)


def _tiles(members: DataFrame, task_points: int) -> DataFrame:
    """Hash-partition each region into strips and pair them into tiles, skipping pairs within its largest ``crowd``."""
    return (
        members.selectExpr(
            *_MEMBER_COLUMNS,
            "(crowd = largest.crowd) IS TRUE AS in_crowd",
            f"ceil((load - coalesce(largest.load, 0)) / {task_points}) AS n_open",
            f"ceil(coalesce(largest.load, 0) / {task_points}) AS n_closed",
        )
        .filter("n_open > 0")
        .withColumn("lot", xxhash64("point_id"))
        .withColumn(
            "strip",
            expr("if(in_crowd, n_open + pmod(lot, n_closed), pmod(lot, n_open))"),
        )
        .withColumn(
            "other",
            expr("explode(sequence(0, n_open + if(in_crowd, 0, n_closed) - 1))"),
        )
        .withColumn(
            "marks",
            expr(
                "if(strip = other, marks, array_append(marks, xxhash64('strip', strip)))"
            ),
        )
        .selectExpr(*_MEMBER_COLUMNS, "sort_array(array(strip, other)) AS tile")
    )
