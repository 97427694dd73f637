"""Pregel-style label propagation along graph edges until convergence.

A label is keyed by ``node`` and any columns that identify its search, such as the source. Each hop is a join
with the edges followed by an aggregation, so many searches advance together. Only changed labels are
propagated, and the labels are materialized every few hops to truncate the lineage.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit

from roadtick.operators.joins import find_hot_keys, with_salt, with_salt_count
from roadtick.session import fits_broadcast, get_parallelism, settings
from roadtick.sources.workspace import materialize, release

HOPS_PER_PASS = 7
# A multiple of the most common cycle lengths (2 and 3), so cyclic walks are in the same phase at each estimate.
_HOPS_PER_ESTIMATE = 6
# The frontier is shrinking if a pass's last hop changes less than this fraction of the mean labels added per hop.
_DECAY_THRESHOLD = 0.9


class Graph:
    """Directed edges from ``node`` to ``next_node``, materialized once and joined on every hop.

    ``layer`` lists the columns that distinguish several graphs in one table; labels only follow edges in their
    own layer. Edges are broadcast if small enough. Otherwise, high-degree nodes are salted to avoid join skew.
    """

    def __init__(self, edges: DataFrame, layer: Sequence[str] = ()):
        self.spark = edges.sparkSession
        self.keys = [*layer, "node"]
        self.edges = materialize(edges)
        self.is_broadcast = fits_broadcast(self.edges)
        if self.is_broadcast:
            self._sharded = broadcast(self.edges.selectExpr("*", "0 AS shard"))
        else:
            self._hubs = find_hot_keys(self.edges, self.keys)
            self._sharded = with_salt(self.edges, self._hubs, self.keys)

    def follow(self, labels: DataFrame) -> DataFrame:
        """Return each label with a null ``next_node``, plus one row per outgoing edge of each ``active`` label."""
        if self.is_broadcast:
            shards_sql = "if(active, array(-1, 0), array(-1))"
        else:
            # Negative shards match no edge; hashing over many of them keeps a hub's retained labels from causing skew.
            labels = with_salt_count(labels, self._hubs, self.keys)
            shards_sql = "concat(array(-1 - pmod(hash(*), 65536)), if(active, sequence(0, n_shards - 1), array()))"
        salted_labels = labels.selectExpr("*", f"explode({shards_sql}) AS shard")
        joined = salted_labels.join(self._sharded, [*self.keys, "shard"], "left")
        return joined.filter("shard < 0 OR next_node IS NOT NULL").drop(
            "shard", "n_shards"
        )


def propagate_min_labels(
    graph: Graph,
    seeds: DataFrame,
    update_exprs: Mapping[str, str],
    prune: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Compute the minimum label for every node reachable from ``seeds``.

    ``update_exprs`` maps each value column to the SQL for its value after traversing an edge. Labels are compared
    by the first value column; the others are payload. The remaining columns of ``seeds`` form the label key. Between
    passes, ``prune`` may deactivate labels; it is skipped while the frontier is already shrinking.
    """
    keys = [name for name in seeds.columns if name not in update_exprs]
    order_col, *payload_cols = update_exprs
    is_improved = F.expr(
        f"NOT min({order_col}) <=> min({order_col}) FILTER (WHERE stays)"
    )
    aggregates = [
        F.min(order_col).alias(order_col),
        *[
            F.expr(f"min(struct({order_col}, {name})).{name} AS {name}")
            for name in payload_cols
        ],
        is_improved.alias("active"),
    ]
    message_exprs = [
        f"if(next_node IS NULL, {name}, {expr}) AS {name}"
        for name, expr in update_exprs.items()
    ]
    return _propagate(
        graph, seeds, keys, message_exprs, aggregates, col("active"), prune
    )


def sum_walk_weights(
    graph: Graph, seeds: DataFrame, weight_sql: str = "1"
) -> DataFrame:
    """Sum the product of edge weights over all walks from a seed to each node, as ``total``.

    With the default weight, this counts paths. The graph must be acyclic.
    """
    labels = seeds.selectExpr("*", "1D AS total", "1D AS latest")
    return _propagate(
        graph, labels, seeds.columns, *_build_walk_sum_exprs(weight_sql), col("active")
    ).drop("latest")


def sum_damped_walk_weights(
    graph: Graph, seeds: DataFrame, share_sql: str, damping: float, tolerance: float
) -> DataFrame:
    """Sum walk weights on a cyclic graph, weighting each edge by ``damping`` times its share of its node's weight.

    The increment per pass soon decays at a constant rate, so the remainder is extrapolated as a geometric series
    (Aitken's method). Iteration stops when no node's estimate changes by more than the relative ``tolerance``.
    """
    state_cols = ("before", "gain", "estimate", "moved")
    decay_sql = f"least(coalesce(try_divide(total - before, gain), 1), {damping**_HOPS_PER_ESTIMATE}D)"
    estimate = F.expr(f"total + (total - before) * {decay_sql} / (1 - {decay_sql})")
    delta = F.abs(estimate - col("estimate"))
    state_updates = dict(
        zip(state_cols, [col("total"), F.expr("total - before"), estimate, delta])
    )
    message_exprs, aggregates = _build_walk_sum_exprs(
        f"{share_sql} * {damping}", state_cols
    )

    labels = seeds.selectExpr(
        "*", "1D AS total", "1D AS latest", *[f"0D AS {name}" for name in state_cols]
    )
    is_unconverged = col("moved") > tolerance * col("total")
    sums = _propagate(
        graph,
        labels,
        seeds.columns,
        message_exprs,
        aggregates,
        is_unconverged,
        None,
        state_updates,
        _HOPS_PER_ESTIMATE,
    )
    return sums.selectExpr(*seeds.columns, "estimate AS total")


def _build_walk_sum_exprs(
    weight_sql: str, state_cols: Sequence[str] = ()
) -> tuple[list[str], list[Column]]:
    """Build the message and aggregate expressions that extend the ``latest`` walks by one edge."""
    message_exprs = [
        f"if(next_node IS NULL, total, latest * {weight_sql}) AS total",
        f"if(next_node IS NULL, 0, latest * {weight_sql}) AS latest",
        *[f"if(next_node IS NULL, {name}, 0) AS {name}" for name in state_cols],
    ]
    sums = [F.sum(name).alias(name) for name in ("total", "latest", *state_cols)]
    return message_exprs, [*sums, F.expr("sum(latest) > 0 AS active")]


def _propagate(
    graph: Graph,
    seeds: DataFrame,
    keys: Sequence[str],
    message_exprs: Sequence[str],
    aggregates: Sequence[Column],
    is_unconverged: Column,
    prune: Callable[[DataFrame], DataFrame] | None = None,
    state_updates: Mapping[str, Column] | None = None,
    hops_per_pass: int = HOPS_PER_PASS,
) -> DataFrame:
    """Propagate until no label matches ``is_unconverged``. Inactive labels are merged in on each pass's last hop.

    ``message_exprs`` computes the values a label sends to its own node and its neighbours. ``aggregates`` merges
    a node's messages into its new label and sets ``active``. ``state_updates`` is applied after each pass. Each
    pass's materialized table is released as soon as the next one is written.
    """
    recipient_keys = [
        "coalesce(next_node, node) AS node" if name == "node" else name for name in keys
    ]

    def run_hop(
        labels: DataFrame, inactive_labels: DataFrame | None = None
    ) -> DataFrame:
        messages = graph.follow(labels).selectExpr(
            *recipient_keys, *message_exprs, "next_node IS NULL AS stays"
        )
        if inactive_labels is not None:
            messages = messages.unionByName(
                inactive_labels.selectExpr(*seeds.columns, "true AS stays")
            )
        return messages.groupBy(*keys).agg(*aggregates)

    # With broadcast edges there is no join to re-plan, so adaptive query execution would only add latency per hop.
    broadcast_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(get_parallelism(graph.spark)),
    }
    with settings(graph.spark, broadcast_conf if graph.is_broadcast else {}):
        frontier, inactive, checkpoints = (
            seeds.withColumn("active", lit(True)),
            None,
            [],
        )
        n_labels = seeds.count() if prune is not None else 0
        while True:
            for _ in range(hops_per_pass - 1):
                frontier = run_hop(frontier)
            metrics = Observation()
            labels = run_hop(frontier, inactive).withColumns(dict(state_updates or {}))
            metric_exprs = count_if(is_unconverged).alias("unsettled"), count(
                "*"
            ).alias("labels")
            labels = materialize(labels.observe(metrics, *metric_exprs))
            release(*checkpoints)
            checkpoints = [labels]
            if not metrics.get["unsettled"]:
                return labels.drop("active")
            n_added, n_labels = metrics.get["labels"] - n_labels, metrics.get["labels"]
            if (
                prune is not None
                and metrics.get["unsettled"]
                >= _DECAY_THRESHOLD * n_added / hops_per_pass
            ):
                labels = prune(labels)
            frontier, inactive = labels.filter("active"), labels.filter("NOT active")
