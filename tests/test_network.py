"""Compare graph jobs with reference implementations in plain Python."""

import heapq
import math
from collections import Counter, defaultdict
from itertools import groupby, pairwise

import numpy as np
import pytest

from roadtick.model import DEMAND_SCHEMA, LINK_COUNT_SCHEMA, LINK_STATS_SCHEMA
from roadtick.network import demand, path_counts, structure
from roadtick.network.paths import PathSearch
from roadtick.operators import joins
from roadtick.plans import network
from roadtick.sources.workspace import materialize
from tests.builders import road_links
from tests.compare import assert_rows, collect_rows, collect_sql_rows

ROADS = "SELECT link, from_node, to_node, {} FROM road_links WHERE isfinite(length) AND length > 0"


def dijkstra(roads, source):
    adjacency = defaultdict(list)
    for _, start, end, cost in roads:
        adjacency[start].append((end, cost))
    settled, heap = {}, [(0.0, source)]
    while heap:
        cost, node = heapq.heappop(heap)
        if node not in settled:
            settled[node] = cost
            for end, edge_cost in adjacency[node]:
                heapq.heappush(heap, (cost + edge_cost, end))
    return settled


def all_shortest_paths(roads, source, target):
    costs = dijkstra(roads, source)

    def find_paths_to(node):
        if node == source:
            return [[]]
        predecessors = [
            (link, start)
            for link, start, end, cost in roads
            if end == node and start in costs and costs[start] + cost == costs[node]
        ]
        return [
            [*path, link]
            for link, start in predecessors
            for path in find_paths_to(start)
        ]

    return find_paths_to(target) if target in costs else []


def expected_components(edges, nodes):
    nodes = set(nodes) | {endpoint for edge in edges for endpoint in edge}
    reachable = {
        node: dijkstra([(None, *edge, 1) for edge in edges], node) for node in nodes
    }
    components = {
        node: [other for other in reachable[node] if node in reachable[other]]
        for node in nodes
    }
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def make_grid(size):
    """Build a bidirectional unit-cost grid with many equal-cost paths between opposite corners."""
    nodes = [(x, y) for x in range(size) for y in range(size)]
    return [
        (f"{a}{b}", str(a), str(b), 1.0)
        for a in nodes
        for b in nodes
        if math.dist(a, b) == 1
    ]


def test_fastest_paths(spark, data_dir):
    links = collect_sql_rows(
        data_dir,
        """SELECT link, from_node, to_node, length, if(avg(speed) > 0, avg(speed), free_flow_speed)
           FROM road_links LEFT JOIN observations USING (link)
           GROUP BY link, from_node, to_node, length, free_flow_speed ORDER BY count(seq) DESC, link""",
    )
    roads = [
        (*edge, length / speed)
        for *edge, length, speed in links
        if 0 < length < math.inf and speed > 0
    ]
    assert_rows(
        network.fastest_paths(spark, data_dir), dijkstra(roads, links[0][2]).items()
    )


def test_route_detours(spark, data_dir):
    roads = collect_sql_rows(data_dir, ROADS.format("length"))
    lengths = {link: length for link, _, _, length in roads}
    routes = dict(
        collect_sql_rows(
            data_dir,
            "SELECT name, list(link ORDER BY t, seq) FROM trip_rows GROUP BY name",
        )
    )
    trip_sql = """SELECT name, origin, destination FROM trips
                  WHERE travel_seconds IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL"""
    expected = []
    for name, origin, destination in collect_sql_rows(data_dir, trip_sql):
        length = float(
            sum(
                lengths[link]
                for link, _ in groupby(link for link in routes[name] if link in lengths)
            )
        )
        shortest = dijkstra(roads, origin).get(destination)
        expected.append(
            (
                name,
                origin,
                destination,
                length,
                shortest,
                length / shortest if shortest else None,
            )
        )
    assert_rows(network.route_detours(spark, data_dir), expected)


def test_track_path_repair(spark, data_dir):
    roads = collect_sql_rows(data_dir, ROADS.format("length"))
    roads_by_link = {link: rest for link, *rest in roads}
    gaps = collect_sql_rows(
        data_dir,
        f"""SELECT name, time, link, lead(link) OVER along AS to_link, to_node, lead(from_node) OVER along AS target
            FROM tracks JOIN ({ROADS.format("length")}) USING (link) WINDOW along AS (PARTITION BY name ORDER BY time)
            QUALIFY link <> to_link AND to_node <> target AND epoch(lead(time) OVER along) - epoch(time) <= 90""",
    )
    repaired = collect_rows(network.track_path_repair(spark, data_dir))

    assert gaps
    expected = [(*gap, dijkstra(roads, start).get(end)) for *gap, start, end in gaps]
    assert_rows([row[:5] for row in repaired], expected)
    for _, _, from_link, to_link, length, missing_links in repaired:
        assert (length is None) == (missing_links is None)
        if missing_links is not None:
            assert all(
                roads_by_link[a][1] == roads_by_link[b][0]
                for a, b in pairwise([from_link, *missing_links, to_link])
            )
            assert sum(
                roads_by_link[link][2] for link in missing_links
            ) == pytest.approx(length)


def test_demand_link_loads(spark, data_dir):
    roads = collect_sql_rows(data_dir, ROADS.format("ceil(length)"))
    demand_sql = """SELECT orig, dest, sum(demand * (times.t_end - times.t_start)) FROM demands
                 WHERE orig <> dest AND isfinite(demand) AND demand > 0 AND times.t_end > times.t_start GROUP BY ALL"""
    volumes = defaultdict(float)
    pair_counts = Counter()
    for orig, dest, volume in collect_sql_rows(data_dir, demand_sql):
        paths = all_shortest_paths(roads, orig, dest)
        for link, n_paths in Counter(link for path in paths for link in path).items():
            volumes[link] += volume * n_paths / len(paths)
            pair_counts[link] += 1
    expected = [
        (link, volumes[link], pair_counts[link])
        for (link,) in collect_sql_rows(data_dir, "SELECT link FROM road_links")
    ]
    assert_rows(network.demand_link_loads(spark, data_dir), expected)


def test_network_components(spark, data_dir):
    edges = collect_sql_rows(data_dir, "SELECT from_node, to_node FROM road_links")
    nodes = [
        node for (node,) in collect_sql_rows(data_dir, "SELECT node FROM road_nodes")
    ]
    assert_rows(
        network.network_components(spark, data_dir), expected_components(edges, nodes)
    )


def test_strongly_connected_components_of_cycles_joined_by_one_way_edges(spark):
    cycles = [
        [f"r{cycle_id}.{i}" for i in range(size)]
        for cycle_id, size in enumerate([2, 17, 1, 3, 2])
    ]
    edges = [edge for cycle in cycles for edge in pairwise([*cycle, cycle[0]])]
    edges += [(cycle[0], next_cycle[-1]) for cycle, next_cycle in pairwise(cycles)]
    links_df = spark.createDataFrame(edges * 2, "from_node string, to_node string")
    nodes_df = spark.createDataFrame([("alone",)], "node string")
    assert_rows(
        structure.find_strongly_connected_components(links_df, nodes_df),
        expected_components(edges, ["alone"]),
    )


def test_congestion_clusters(spark, data_dir):
    congested = collect_sql_rows(
        data_dir,
        """SELECT minute, link, from_node, to_node, length FROM partials JOIN road_links USING (link)
           GROUP BY minute, link, from_node, to_node, length, free_flow_speed
           HAVING sum(speed_sum) / sum(speed_n) < free_flow_speed / 2 ORDER BY minute""",
    )
    expected = []
    for minute, rows in groupby(congested, key=lambda row: row[0]):
        links = [row[1:] for row in rows]
        undirected_edges = [
            (link, a, b, 1)
            for link, start, end, _ in links
            for a, b in [(start, end), (end, start)]
        ]
        for link, start, _, _ in links:
            cluster = [
                other
                for other in links
                if other[1] in dijkstra(undirected_edges, start)
            ]
            expected.append(
                (
                    minute,
                    link,
                    min(cluster)[0],
                    len(cluster),
                    sum(other[3] for other in cluster),
                )
            )
    assert_rows(network.congestion_clusters(spark, data_dir), expected)


def test_link_importance_matches_exact_pagerank(spark, data_dir):
    turns = collect_sql_rows(data_dir, "SELECT link, next_link FROM turns")
    links = sorted({link for turn in turns for link in turn})
    transitions = np.zeros((len(links), len(links)))
    for link, next_link in turns:
        transitions[links.index(next_link), links.index(link)] += 1
    transitions[:, transitions.sum(axis=0) == 0] = 1
    reset_probs = np.full(len(links), 0.15 / len(links))
    scores = np.linalg.solve(
        np.eye(len(links)) - 0.85 * transitions / transitions.sum(axis=0), reset_probs
    )
    assert_rows(
        network.link_importance(spark, data_dir),
        zip(links, scores.tolist()),
        tolerance=2e-7,
    )


@pytest.mark.parametrize(
    "hub_degree",
    [6, 8, 99],
    ids=["most nodes are hubs", "inner nodes are hubs", "no hubs"],
)
def test_equal_cost_paths_are_counted_once_for_any_hub_threshold(spark, hub_degree):
    roads = make_grid(4)
    nodes = sorted({road[1] for road in roads})
    pairs = [(a, b) for a in nodes for b in nodes if a != b]
    search = PathSearch(
        spark.createDataFrame(
            roads, "link string, from_node string, to_node string, cost double"
        ),
        spark.createDataFrame(pairs, "orig string, dest string"),
        hub_degree=hub_degree,
    )
    expected = []
    for pair in pairs:
        paths = all_shortest_paths(roads, *pair)
        link_counts = Counter(link for path in paths for link in path)
        expected += [
            (*pair, link, n_paths / len(paths)) for link, n_paths in link_counts.items()
        ]
    assert_rows(search.link_shares(), expected)


@pytest.mark.parametrize(("batch_load", "n_by_hops"), [(1, 3), (50, 1), (1000, 0)])
def test_count_by_hops_is_used_only_for_large_sources(
    spark, monkeypatch, batch_load, n_by_hops
):
    captured_sources = set()

    def spy_count_by_hops(tight_edges_df, legs_df):
        captured_sources.update(collect_rows(legs_df.select("source")))
        return path_counts.count_by_hops(tight_edges_df, legs_df)

    monkeypatch.setattr("roadtick.network.paths.count_by_hops", spy_count_by_hops)
    monkeypatch.setattr("roadtick.network.paths.BATCH_LOAD", batch_load)
    roads = make_grid(4)
    first, second, third, *others = sorted({road[1] for road in roads})
    pairs = [
        (second, others[-1]),
        (third, others[-2]),
        *[(first, other) for other in others],
    ]
    paths = {pair: all_shortest_paths(roads, *pair) for pair in pairs}
    link_counts = Counter(
        (*pair, link)
        for pair, pair_paths in paths.items()
        for path in pair_paths
        for link in path
    )
    expected = [
        (a, b, link, n / len(paths[a, b])) for (a, b, link), n in link_counts.items()
    ]
    assert_rows(make_path_search(spark, roads, pairs).link_shares(), expected)
    assert len(captured_sources) == n_by_hops


def make_towns(n_towns):
    """Build roads and OD pairs for towns with a hub, equal-cost paths to a neighbour, and on/off ramps to a bridge."""
    edges, pairs = [("XA", "XB", 5.0), ("island", "shore", 1.0)], [
        ("0.0", "island"),
        ("shore", "XA"),
        ("XB", "1.1"),
    ]
    for town in range(n_towns):
        hub, neighbour = f"hub{town}", f"hub{town ^ 1}"
        edges += [
            road
            for i in range(5)
            for road in [(hub, f"{town}.{i}", 1.0), (f"{town}.{i}", hub, 1.0)]
        ]
        edges += [
            (hub, "XA", 3.0),
            ("XB", hub, 3.0),
            (hub, neighbour, 11.0),
            (f"{town}.4", neighbour, 10.0),
        ]
        pairs += [
            (f"{town}.0", f"{(town * 7 + 2) % n_towns}.1"),
            (f"{town}.2", f"{town ^ 1}.3"),
        ]
        pairs += [(f"{town}.4", neighbour)]
    return [(f"{start}>{end}", start, end, cost) for start, end, cost in edges], pairs


def make_path_search(spark, roads, pairs, **options):
    roads = spark.createDataFrame(
        roads, "link string, from_node string, to_node string, cost double"
    )
    return PathSearch(
        materialize(roads),
        spark.createDataFrame(pairs, "orig string, dest string"),
        **options,
    )


def test_search_is_exact_and_scales_linearly_with_hub_count(spark):
    roads, pairs = make_towns(100)
    search = make_path_search(spark, roads, pairs, keep_links=True)
    paths = {
        pair: shortest_paths
        for pair in pairs
        if (shortest_paths := all_shortest_paths(roads, *pair))
    }
    result_rows = collect_rows(search.cheapest())
    assert_rows(
        [row[:3] for row in result_rows],
        [(a, b, dijkstra(roads, a)[b]) for a, b in paths],
    )
    assert all(links in paths[a, b] for a, b, _, links in result_rows)

    link_counts = Counter(
        (*pair, link)
        for pair, pair_paths in paths.items()
        for path in pair_paths
        for link in path
    )
    assert_rows(
        search.link_shares(),
        [(a, b, link, n / len(paths[a, b])) for (a, b, link), n in link_counts.items()],
    )
    assert search.n_labels() < 2.1 * make_path_search(spark, *make_towns(50)).n_labels()


def test_search_terminates_early_despite_unreachable_destination(spark, monkeypatch):
    monkeypatch.setattr("roadtick.network.paths.fits_broadcast", lambda labels: False)
    chain = [
        (f"{a}>{b}", f"n{a}", f"n{b}", 1.0)
        for i in range(20)
        for a, b in [(i, i + 1), (i + 1, i)]
    ]
    search = make_path_search(
        spark,
        [*chain, ("ferry", "island", "shore", 1.0)],
        [("n0", "n2"), ("n0", "shore")],
    )
    assert_rows(search.cheapest(), [("n0", "n2", 2.0)])
    assert search.n_labels() < 10


def test_search_skips_pruning_when_frontier_is_shrinking(spark, monkeypatch):
    monkeypatch.setattr(
        PathSearch,
        "_stop_beyond_destinations",
        lambda *_: pytest.fail("the search was bounded"),
    )
    chain = [(f"lane{i}", f"n{i}", f"n{i + 1}", 1.0) for i in range(10)]
    leaf_edges = [(f"drive{i}", "n1", f"house{i}", 1.0) for i in range(8)]
    assert_rows(
        make_path_search(spark, chain + leaf_edges, [("n0", "n10")]).cheapest(),
        [("n0", "n10", 10.0)],
    )


def test_search_without_broadcast_handles_skewed_hub(spark, no_broadcast):
    """Check shortest paths on a graph with a long low-cost chain and a hub incident to most edges."""
    chain = [(f"c{i}", f"n{i}", f"n{i + 1}", 1.0) for i in range(20)]
    hub_edges = [
        edge
        for i in range(21)
        for edge in [(f"in{i}", f"n{i}", "hub", 8.0), (f"out{i}", "hub", f"n{i}", 8.0)]
    ]
    pairs = [
        ("n0", "n2"),
        ("n1", "n15"),
        ("n1", "n17"),
        ("n2", "n20"),
        ("n9", "n3"),
        ("n4", "n4"),
        ("n5", "nowhere"),
    ]
    search = PathSearch(
        spark.createDataFrame(
            chain + hub_edges,
            "link string, from_node string, to_node string, cost double",
        ),
        spark.createDataFrame(pairs, "orig string, dest string"),
    )
    assert_rows(
        search.cheapest(),
        [(a, b, dijkstra(chain + hub_edges, a)[b]) for a, b in pairs[:-1]],
    )
    shares_df = search.link_shares().where("dest = 'n17'").select("link", "share")
    assert_rows(
        shares_df,
        [(link, 0.5) for link in ["in1", "out17", *[f"c{i}" for i in range(1, 17)]]],
    )


def test_fit_to_counts_recovers_true_demand(spark):
    links_df = road_links(
        spark, [("AC", "A", "C"), ("BC", "B", "C"), ("CD", "C", "D"), ("EF", "E", "F")]
    )
    demands_df = spark.createDataFrame(
        [(orig, dest, (0, 100), 1.0) for orig, dest in ["AD", "BD", "EF"]],
        DEMAND_SCHEMA,
    )
    # One in five vehicles reports its position. At 10 m/s, each produces ten observations on a 500 m link.
    probe_counts = {"AC": 60, "BC": 10, "CD": 70}
    stats_df = spark.createDataFrame(
        [
            (0, link, 0, n * 10, 10.0, n * 100.0, n * 10)
            for link, n in probe_counts.items()
        ],
        LINK_STATS_SCHEMA,
    )
    counts_df = demand.estimate_vehicle_counts(stats_df, links_df)
    with pytest.raises(RuntimeError, match="not settled"):
        demand.fit_to_counts(demands_df, counts_df, links_df, max_passes=1)
    fitted_df = demand.fit_to_counts(demands_df, counts_df, links_df).select(
        "orig", "planned", "adjusted"
    )
    assert_rows(
        fitted_df,
        [("A", 100.0, 300.0), ("B", 100.0, 50.0), ("E", 100.0, 100.0)],
        tolerance=0.01,
    )


def test_hot_keys_are_not_recomputed_on_each_iteration(
    spark, no_broadcast, monkeypatch
):
    assignments = [
        (orig, "D", link, 1.0, 100.0) for orig in "AB" for link in (f"{orig}C", "CD")
    ]
    assigned_df = spark.createDataFrame(
        assignments,
        "orig string, dest string, link string, share double, planned double",
    )
    counts_df = spark.createDataFrame(
        [("AC", 300.0), ("BC", 50.0), ("CD", 350.0)], "link string, counted double"
    )
    monkeypatch.setattr(demand, "assign", lambda *_: assigned_df)

    def count_hot_key_scans(n_passes):
        calls = []
        monkeypatch.setattr(
            joins,
            "materialize",
            lambda hot_keys_df: calls.append(hot_keys_df) or materialize(hot_keys_df),
        )
        with pytest.raises(RuntimeError, match="not settled"):
            demand.fit_to_counts(None, counts_df, None, max_passes=n_passes)
        return len(calls)

    assert count_hot_key_scans(2) == count_hot_key_scans(0)


def test_counter_readings_are_summed_and_outages_imputed_by_period_share(spark):
    # Each list holds one counter's per-minute readings. Valid readings average 10, 30 and 0 vehicles.
    counters = [
        ("whole", [20, 60, 0]),
        ("twice", [10, 30, 0]),
        ("twice", [10, 30, 0]),
        ("idle", [0, 0, 0]),
    ]
    counters += [
        ("failed", [10, -1, 0]),
        ("late", [None, 30]),
        ("dead", [-1, None, -1]),
        (None, [99, 99, 99]),
    ]
    rows = [
        (0, link, (60 * i, 60 * i + 60), n)
        for link, counts in counters
        for i, n in enumerate(counts)
    ]
    readings_df = spark.createDataFrame(
        [*rows, (0, "whole", None, 99)], LINK_COUNT_SCHEMA
    )
    expected = [
        ("whole", 80.0),
        ("twice", 80.0),
        ("idle", 0.5),
        ("failed", 40.0),
        ("late", 40.0),
    ]
    assert_rows(demand.aggregate_counter_readings(readings_df), expected)


@pytest.mark.parametrize(
    "job", [network.demand_from_counts, network.demand_from_counters]
)
def test_fitted_demand_has_lower_geh_than_planned_demand(spark, data_dir, job):
    fitted = job(spark, data_dir).toPandas()
    assert (fitted.adjusted > 0).all() and np.isfinite(fitted.adjusted).all()
    assert fitted.geh_after.mean() < 0.8 * fitted.geh_before.mean()
