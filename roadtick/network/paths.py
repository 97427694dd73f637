"""Shortest paths for many origin-destination pairs.

Searching the whole network from every origin would cost O(origins * nodes). Long routes in road networks tend to
pass through hubs (high-degree nodes), so every search, from an origin or a hub, stops at each hub it reaches. A
path either has no hub, or splits at its first and last hubs into a first leg, a middle segment and a last leg. The
middle segment is a path in the much smaller overlay graph of hub-to-hub legs, which is searched recursively for
the pairs that need it. Results are exact regardless of which nodes are chosen as hubs.
"""

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    lit,
    product,
    struct,
    when,
)

from roadtick.network.path_counts import LEG_KEY, count_by_hops, count_paths_in_batches
from roadtick.network.propagation import Graph, propagate_min_labels
from roadtick.operators.joins import lookup_join
from roadtick.session import fits_broadcast
from roadtick.sources.workspace import materialize

PAIR_KEY = ["orig", "dest"]
# An ordinary junction has at most five roads, each with two directions.
HUB_MIN_DEGREE = 11
# A source's load is its label count times its leg count. Above this limit, its paths are counted across tasks.
BATCH_LOAD = 100_000

_LEG_NAME_SQL = "to_json(array(source, target)) AS link"


class PathSearch:
    """Shortest-path search for distinct node ``pairs`` (``orig``, ``dest``).

    ``roads`` must have ``link``, ``from_node``, ``to_node`` and a positive ``cost``. The search runs eagerly in
    the constructor. With ``keep_links``, it also records the links of one shortest path per pair.
    """

    def __init__(
        self,
        roads: DataFrame,
        pairs: DataFrame,
        keep_links: bool = False,
        hub_degree: int = HUB_MIN_DEGREE,
    ):
        self._values = ["cost", "links"] if keep_links else ["cost"]
        links_sql = "links" if "links" in roads.columns else "array(link)"
        endpoint_exprs = "from_node AS node", "to_node AS next_node"
        self._edges = roads.selectExpr(
            "link", *endpoint_exprs, "cost AS road_cost", f"{links_sql} AS road_links"
        )
        self._pairs = materialize(pairs.select(PAIR_KEY))
        degrees = (
            self._edges.selectExpr("explode(array(node, next_node)) AS node")
            .groupBy("node")
            .count()
        )
        self._hubs = materialize(
            degrees.filter(col("count") >= hub_degree).select("node")
        )
        self._plain_pairs = self._by_hubs(
            self._by_hubs(self._pairs, "orig", "left_anti"), "dest", "left_anti"
        )

        # Only a search starting at a hub may leave it, so exclude its outgoing edges and use them as seeds instead.
        self._graph = Graph(self._by_hubs(self._edges, "node", "left_anti"))
        self._exits = self._by_hubs(self._edges, "node")
        sources = self._pairs.select("orig").union(self._hubs)
        seeds = sources.selectExpr(
            "orig AS source", "orig AS node", "0D AS cost", "array() AS links"
        )
        seeds = seeds.union(
            self._exits.select("node", "next_node", "road_cost", "road_links")
        )
        update_exprs = dict(
            zip(self._values, ["cost + road_cost", "concat(links, road_links)"])
        )
        seeds = seeds.select("source", "node", *self._values)
        self._labels = propagate_min_labels(
            self._graph, seeds, update_exprs, self._stop_beyond_destinations
        )

        # With at most two hubs, any hub-to-hub path is a single leg, so no overlay search is needed.
        self._between: PathSearch | None = None
        hub_labels = materialize(
            self._with_hub_flags(self._labels).filter("source_hub OR node_hub")
        )
        self._outlines = materialize(self._outline(hub_labels))
        self._hub_legs = hub_labels.filter(
            "source <> node AND source_hub AND node_hub"
        ).withColumnRenamed("node", "target")
        if self._hubs.count() > 2:
            legs = self._hub_legs.selectExpr(
                _LEG_NAME_SQL, "source AS from_node", "target AS to_node", *self._values
            )
            hub_pairs = (
                self._outlines.filter("has_hub")
                .selectExpr("source AS orig", "target AS dest")
                .distinct()
            )
            self._between = PathSearch(
                materialize(legs), hub_pairs, keep_links, 2 * hub_degree
            )

    def cheapest(self) -> DataFrame:
        """Return the minimum ``cost`` for each reachable pair, plus its ``links`` if ``keep_links`` was set."""
        best_routes = (
            self._all_routes()
            .groupBy(PAIR_KEY)
            .agg(F.min(struct(*self._values)).alias("best"))
        )
        return materialize(best_routes.select(*PAIR_KEY, "best.*"))

    def link_shares(self) -> DataFrame:
        """Return the ``share`` of each pair's shortest paths that use each link.

        Paths are counted without being enumerated, by multiplying the number of paths into a link by the number
        onward from it. Costs must be whole numbers, so that floating-point error cannot break ties.
        """
        return self._count_paths(None)[1]

    def n_labels(self) -> int:
        """Return the number of (source, node) cost labels across all levels, as a measure of search effort."""
        return self._labels.count() + (self._between.n_labels() if self._between else 0)

    def _by_hubs(
        self, df: DataFrame, node_col: str, how: str = "left_semi"
    ) -> DataFrame:
        return lookup_join(df, self._hubs.toDF(node_col), [node_col], how)

    def _with_hub_flags(self, labels: DataFrame) -> DataFrame:
        for key in ("source", "node"):
            labels = lookup_join(
                labels,
                self._hubs.selectExpr(f"node AS {key}", f"true AS {key}_hub"),
                [key],
                "left",
            )
        return labels

    def _outline(self, flagged_labels: DataFrame) -> DataFrame:
        """Build each pair's candidate routes, with a first leg to ``source`` and a last leg from ``target``.

        If ``has_hub`` is true, these are the first and last hubs. Otherwise the middle segment is the entire route.
        """

        def select_legs(
            endpoint_col: str, hub_col: str, *output_cols: str
        ) -> DataFrame:
            # An endpoint that is a hub is itself the route's first or last hub.
            valid_labels = flagged_labels.filter(
                f"{hub_col}_hub AND ({endpoint_col}_hub IS NULL OR source = node)"
            )
            return valid_labels.select(
                endpoint_col, hub_col, struct(*self._values)
            ).toDF(*output_cols)

        first_legs = select_legs("source", "node", "orig", "source", "first")
        last_legs = select_legs("node", "source", "dest", "target", "last")
        hub_routes = lookup_join(
            lookup_join(self._pairs, first_legs, ["orig"]),
            last_legs,
            ["dest"],
            skewed_like=self._pairs,
        )
        direct_routes = self._plain_pairs.selectExpr(
            *PAIR_KEY, "orig AS source", "dest AS target", "false AS has_hub"
        )
        return hub_routes.withColumn("has_hub", lit(True)).unionByName(
            direct_routes, allowMissingColumns=True
        )

    def _routes(self, candidates: DataFrame, middle_segments: DataFrame) -> DataFrame:
        total_exprs = {
            "cost": "coalesce(first.cost + cost + last.cost, cost) AS cost",
            "links": "coalesce(concat(first.links, links, last.links), links) AS links",
        }
        joined = lookup_join(
            candidates, middle_segments.toDF(*LEG_KEY, *self._values), LEG_KEY
        )
        return joined.selectExpr(
            *PAIR_KEY,
            *LEG_KEY,
            "has_hub",
            *[total_exprs[name] for name in self._values],
        )

    def _all_routes(self) -> DataFrame:
        if self._between is None:
            return self._routes(self._outlines, self._labels)
        direct_routes = self._routes(self._outlines.filter("NOT has_hub"), self._labels)
        return direct_routes.union(
            self._routes(self._outlines.filter("has_hub"), self._between.cheapest())
        )

    def _stop_beyond_destinations(self, labels: DataFrame) -> DataFrame:
        """Deactivate labels whose cost exceeds the best known cost of every pair their search could contribute to.

        This keeps searches local in large regions without hubs. It is not worth the overhead for small label sets.
        """
        if fits_broadcast(labels):
            return labels
        costs = labels.drop("active")
        known_costs = self._routes(
            self._outline(self._with_hub_flags(costs)), costs
        ).select(*PAIR_KEY, "cost")
        default_costs = self._possible_pairs.selectExpr(
            *PAIR_KEY, "double('inf') AS cost"
        )
        best_costs = (
            known_costs.union(default_costs)
            .groupBy(PAIR_KEY)
            .agg(F.min("cost").alias("cost"))
        )
        bounds = materialize(
            best_costs.groupBy(expr("orig AS source")).agg(F.max("cost").alias("reach"))
        )
        # A search from a hub may contribute to any pair, so it gets the largest bound.
        max_bound = bounds.agg(F.max("reach")).first()[0] or 0.0
        bounds = self._by_hubs(bounds, "source", "left_anti").union(
            self._hubs.withColumn("reach", lit(max_bound))
        )
        bounded_labels = lookup_join(labels, materialize(bounds), ["source"], "left")
        return bounded_labels.withColumn(
            "active", expr("active AND (cost <= reach) IS TRUE")
        ).drop("reach")

    @cached_property
    def _possible_pairs(self) -> DataFrame:
        """The pairs left after removing provably unreachable ones, which would leave a search unbounded.

        Each node is labelled with the minimum node hash among its ancestors, its descendants and its weakly
        connected component. Along a path, the first is non-increasing, the second non-decreasing and the third
        constant. This detects all pairs in different components and nearly all that are blocked by one-way edges.
        """
        layers_sql = "0, node, next_node, 1, next_node, node, 2, node, next_node, 2, next_node, node"
        graph = Graph(
            self._edges.selectExpr(f"stack(4, {layers_sql}) AS (way, node, next_node)"),
            layer=["way"],
        )
        nodes = graph.edges.select("node").distinct()
        seeds = nodes.selectExpr(
            "explode(array(0, 1, 2)) AS way", "node", "xxhash64(node) AS lot"
        )
        min_hash_exprs = [
            expr(f"min(lot) FILTER (WHERE way = {direction})") for direction in range(3)
        ]
        min_hashes = (
            propagate_min_labels(graph, seeds, {"lot": "lot"})
            .groupBy("node")
            .agg(array(*min_hash_exprs))
        )
        pairs = lookup_join(self._pairs, min_hashes.toDF("orig", "at_orig"), ["orig"])
        pairs = lookup_join(pairs, min_hashes.toDF("dest", "at_dest"), ["dest"])
        may_be_reachable = "at_dest[0] <= at_orig[0] AND at_dest[1] >= at_orig[1] AND at_dest[2] = at_orig[2]"
        return materialize(pairs.filter(may_be_reachable).select(PAIR_KEY))

    def _count_paths(
        self, multiplicities: DataFrame | None
    ) -> tuple[DataFrame, DataFrame]:
        """Return each pair's ``n_paths`` and per-link ``share``. ``multiplicities`` holds each link's path count."""
        min_cost = F.min("cost").over(Window.partitionBy(PAIR_KEY))
        routes = (
            self._all_routes()
            .withColumn("cheapest", min_cost)
            .filter("cost = cheapest")
        )
        is_overlay_sql = "has_hub" if self._between else "false"
        legs_sql = f"stack(3, 0, orig, source, false, 1, source, target, {is_overlay_sql}, 2, target, dest, false)"
        legs = routes.selectExpr(
            *PAIR_KEY,
            "struct(source, target) AS route",
            f"{legs_sql} AS (part, source, target, above)",
        )
        legs = materialize(legs.filter("part = 1 OR source <> target"))

        local_legs = legs.filter("NOT above").select(LEG_KEY)
        local_legs = (
            local_legs.union(self._hub_legs.select(LEG_KEY))
            if self._between
            else local_legs
        )
        leg_paths, leg_links = (
            df.withColumn("above", lit(False))
            for df in self._count_leg_paths(local_legs, multiplicities)
        )
        if self._between:
            middle_paths, middle_legs = self._between._count_paths(
                leg_paths.selectExpr(_LEG_NAME_SQL, "n_paths AS ways")
            )
            road_shares = leg_links.selectExpr(
                _LEG_NAME_SQL, "link AS road", "share AS road_share"
            )
            expanded_legs = lookup_join(middle_legs, road_shares, ["link"])
            middle_links = expanded_legs.groupBy(*PAIR_KEY, "road").agg(
                expr("sum(share * road_share)")
            )
            leg_paths = materialize(
                leg_paths.union(middle_paths.withColumn("above", lit(True)))
            )
            leg_links = materialize(
                leg_links.union(middle_links.withColumn("above", lit(True)))
            )

        # Window partitions are small: a pair has at most one route per first and last hub, each with up to three legs.
        route_paths = product("n_paths").over(Window.partitionBy(*PAIR_KEY, "route"))
        pair_paths = F.sum(expr("if(part = 1, route_paths, 0)")).over(
            Window.partitionBy(PAIR_KEY)
        )
        weighted_legs = (
            lookup_join(legs, leg_paths, [*LEG_KEY, "above"])
            .repartition(*PAIR_KEY)
            .withColumn("route_paths", route_paths)
            .withColumn("pair_paths", pair_paths)
        )
        weighted_links = lookup_join(
            weighted_legs, leg_links, [*LEG_KEY, "above"], skewed_like=legs
        )
        return (
            weighted_legs.groupBy(PAIR_KEY).agg(F.max("pair_paths").alias("n_paths")),
            weighted_links.groupBy(*PAIR_KEY, "link").agg(
                expr("sum(route_paths / pair_paths * share) AS share")
            ),
        )

    def _count_leg_paths(
        self, legs: DataFrame, multiplicities: DataFrame | None
    ) -> tuple[DataFrame, DataFrame]:
        """Compute each leg's ``n_paths`` and per-link ``share`` from the search labels."""
        legs, labels = materialize(legs.distinct()), self._labels.select(
            "source", "node", "cost"
        )
        leg_counts = legs.groupBy("source").agg(count("*").alias("n_legs"))
        sizes = (
            labels.groupBy("source")
            .agg(count("*").alias("n_labels"))
            .join(leg_counts, "source")
        )
        loads = materialize(sizes.selectExpr("source", "n_labels * n_legs AS load"))
        is_small = col("load") <= BATCH_LOAD
        small_load, n_large = loads.agg(
            F.sum(when(is_small, col("load"))), count_if(~is_small)
        ).first()

        def get_edges_and_legs(source_loads: DataFrame) -> tuple[DataFrame, DataFrame]:
            sources = materialize(source_loads.select("source"))
            source_labels, source_legs = (
                lookup_join(df, sources, ["source"], "left_semi")
                for df in (labels, legs)
            )
            return (
                self._tight_edges(materialize(source_labels), multiplicities),
                source_legs,
            )

        counts = count_paths_in_batches(
            *get_edges_and_legs(loads.filter(is_small)),
            1 + (small_load or 0) // BATCH_LOAD,
        )
        if n_large:
            counts = counts.unionByName(
                count_by_hops(*get_edges_and_legs(loads.filter(~is_small)))
            )
        counts = materialize(counts)
        leg_paths = materialize(
            counts.filter("n_paths IS NOT NULL").select(*LEG_KEY, "n_paths")
        )
        return leg_paths, counts.filter("n_paths IS NULL").select(
            *LEG_KEY, "link", "share"
        )

    def _tight_edges(
        self, labels: DataFrame, multiplicities: DataFrame | None
    ) -> DataFrame:
        """Return the edges that lie on a shortest path from each source in ``labels``."""
        out_edges = self._graph.follow(labels.withColumn("active", lit(True))).filter(
            "next_node IS NOT NULL"
        )
        out_edges = out_edges.drop("active").unionByName(
            self._exits.selectExpr("*", "node AS source", "0D AS cost")
        )
        next_costs = labels.selectExpr(
            "source", "node AS next_node", "cost AS next_cost"
        )
        tight_edges = lookup_join(
            out_edges, next_costs, ["source", "next_node"]
        ).filter("cost + road_cost = next_cost")
        return (
            tight_edges.withColumn("ways", lit(1.0))
            if multiplicities is None
            else lookup_join(tight_edges, multiplicities, ["link"])
        )
