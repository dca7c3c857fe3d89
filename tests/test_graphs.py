"""Tests that graph algorithms match brute-force references, even with small edge blocks."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from roadtick.graphs.blocks import Supersteps, partition_edges
from roadtick.graphs.components import connected_components
from roadtick.graphs.pagerank import pagerank
from roadtick.graphs.pairs import find_pair_shortest_paths
from roadtick.graphs.paths import distances_from
from roadtick.graphs.strong_components import strong_components
from roadtick.plans import network, network_sql
from tests.building import create_df
from tests.comparing import assert_same_rows, collect_rows, run_sql

WEIGHTED_EDGE_SCHEMA = "src string, dst string, weight double"
PAIR_SCHEMA = "source string, target string, bound double"


def random_edges(seed: int, num_nodes: int, num_edges: int) -> list[tuple]:
    """Generate random weighted edges, adding a self-loop, a parallel edge and a hub."""
    rng = random.Random(seed)
    nodes = [f"n{i:02}" for i in range(num_nodes)]
    pairs = [rng.choices(nodes, k=2) for _ in range(num_edges)]
    pairs += [
        pairs[0],
        ["n01", "n01"],
        *(["n00", node] for node in rng.sample(nodes, num_nodes // 3)),
    ]
    return [(src, dst, float(rng.randint(1, 9))) for src, dst in pairs]


def all_pairs_distances(edges: list[tuple]) -> dict[tuple[str, str], float]:
    """Compute shortest distances with Floyd-Warshall, omitting unreachable pairs."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    matrix = np.where(np.eye(len(nodes)), 0, math.inf)
    for src, dst, weight in edges:
        cell = nodes.index(src), nodes.index(dst)
        matrix[cell] = min(matrix[cell], weight)
    for k in range(len(nodes)):
        matrix = np.minimum(matrix, matrix[:, [k]] + matrix[[k], :])
    return {
        (nodes[i], nodes[j]): float(matrix[i, j])
        for i, j in np.argwhere(matrix < math.inf)
    }


def exact_pagerank(edges: list[tuple]) -> dict[str, float]:
    """Compute PageRank by solving the linear system for the stationary distribution."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[nodes.index(src), nodes.index(dst)] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    return dict(
        zip(nodes, np.linalg.solve(np.eye(len(nodes)) - 0.85 * transitions.T, teleport))
    )


def group_pairs(pairs) -> set[frozenset]:
    groups = {}
    for node, root in pairs:
        groups.setdefault(root, set()).add(node)
    return set(map(frozenset, groups.values()))


def reference_strong_components(edges: list[tuple]) -> set[frozenset]:
    distances = all_pairs_distances(edges)
    return group_pairs((a, b) for a, b in distances if (b, a) in distances)


def assert_is_path(
    route: list[str], edges_by_id: dict, source: str, target: str, length: float
) -> None:
    path_edges = [edges_by_id[edge_id] for edge_id in route]
    assert [source, *(dst for _, dst, _ in path_edges)] == [
        *(src for src, _, _ in path_edges),
        target,
    ]
    assert sum(weight for _, _, weight in path_edges) == pytest.approx(length)


@pytest.fixture
def steps(monkeypatch) -> list:
    """Record the input and output of every superstep run during the test."""
    calls, original_run = [], Supersteps.run

    def run_and_record(self, rows, work):
        calls.append((rows, original_run(self, rows, work)))
        return calls[-1][1]

    monkeypatch.setattr(Supersteps, "run", run_and_record)
    return calls


def collect_block_ids(supersteps: list) -> set:
    return {
        block
        for df, _ in supersteps[:3]
        for block in collect_rows(df.select("block").distinct())
    }


def test_block_size_is_bounded_despite_degree_skew(spark):
    edges = random_edges(0, 60, 100) + [("hub", f"leaf{n}", 1.0) for n in range(200)]
    rows = collect_rows(
        partition_edges(
            create_df(spark, WEIGHTED_EDGE_SCHEMA, edges), edges_per_block=20
        )
    )
    assert sorted(row[:3] for row in rows) == sorted(edges)
    assert max(Counter(row[3] for row in rows).values()) < 60


@pytest.mark.parametrize("edges_per_block", [8, 1000])
def test_single_source_distances_match_reference(spark, edges_per_block):
    edges = random_edges(1, 30, 55)
    result_df = distances_from(
        create_df(spark, WEIGHTED_EDGE_SCHEMA, edges), "n00", edges_per_block
    ).drop("via")
    expected = [
        (b, distance)
        for (a, b), distance in all_pairs_distances(edges).items()
        if a == "n00"
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(("scrambled", "most_steps"), [(False, 8), (True, 30)])
def test_long_chain_converges_in_few_supersteps_regardless_of_id_order(
    spark, steps, scrambled, most_steps
):
    nodes = [
        f"{zlib.crc32(b'node %d' % n) if scrambled else n:010}" for n in range(3001)
    ]
    chain_df = create_df(
        spark,
        WEIGHTED_EDGE_SCHEMA,
        [(src, dst, 2.0) for src, dst in zip(nodes, nodes[1:])],
    )
    result_df = distances_from(chain_df, nodes[0]).drop("via")
    assert_same_rows(result_df, [(node, 2.0 * n) for n, node in enumerate(nodes)])
    assert len(steps) <= most_steps and len(collect_block_ids(steps)) > 1


def test_pair_shortest_paths_across_hubs_and_blocks(spark):
    edges = random_edges(2, 24, 45)
    exact = all_pairs_distances(edges)
    edges_by_id = {f"e{n}": edge for n, edge in enumerate(edges)}
    nodes = sorted({node for node, _ in exact})
    pairs = random.Random(2).sample([(a, b) for a in nodes for b in nodes], 150)
    slack = [0.0, 7.0, math.inf, -1.0]
    bounds = {pair: exact.get(pair, 9) + slack[n % 4] for n, pair in enumerate(pairs)}
    result_df = find_pair_shortest_paths(
        create_df(
            spark,
            f"{WEIGHTED_EDGE_SCHEMA}, edge string",
            [(*edge, edge_id) for edge_id, edge in edges_by_id.items()],
        ),
        create_df(
            spark, PAIR_SCHEMA, [(*pair, bound) for pair, bound in bounds.items()]
        ),
        hub_degree=3,
    )
    pairs_within_bound = [
        pair for pair in pairs if pair in exact and exact[pair] <= bounds[pair]
    ]
    assert_same_rows(
        result_df.drop("route"), [(*pair, exact[pair]) for pair in pairs_within_bound]
    )
    for source, target, distance, route in collect_rows(result_df):
        assert_is_path(route, edges_by_id, source, target, distance)


def test_shared_destination_is_searched_once(spark, steps):
    cells = {(x, y): f"{x:02}-{y:02}" for x in range(40) for y in range(40)}
    offsets = ((0, 1), (1, 0), (0, -1), (-1, 0))
    adjacent_pairs = [
        ((x, y), (x + dx, y + dy)) for x, y in cells for dx, dy in offsets
    ]
    grid_df = create_df(
        spark,
        WEIGHTED_EDGE_SCHEMA,
        [(cells[a], cells[b], 1.0) for a, b in adjacent_pairs if b in cells],
    )
    pairs_df = create_df(
        spark, PAIR_SCHEMA, [(node, "00-00", 100.0) for node in cells.values()]
    )
    expected = [(node, "00-00", x + y) for (x, y), node in cells.items()]
    assert_same_rows(
        find_pair_shortest_paths(grid_df, pairs_df).drop("route"), expected
    )
    assert sum(labels_df.count() for _, labels_df in steps) < 2 * len(cells)


@pytest.mark.parametrize("edges_per_chunk", [20, 10_000])
def test_connected_components_of_chain_and_star_graphs(spark, edges_per_chunk):
    chains = [(n, n + 1) for n in range(600) if n % 200 != 199]
    edges = chains + [(-1, -n) for n in range(2, 300)] + [(2**62 + 1, 2**62 + 1)]
    random.Random(3).shuffle(edges)
    components_df = connected_components(
        create_df(spark, "src long, dst long", edges), edges_per_chunk
    )
    expected = [
        range(200),
        range(200, 400),
        range(400, 600),
        range(-299, 0),
        [2**62 + 1],
    ]
    assert group_pairs(collect_rows(components_df)) == set(map(frozenset, expected))


@pytest.mark.parametrize(("seed", "edges_per_block"), [(4, 1000), (5, 1000), (6, 8)])
def test_strong_components_match_reference(spark, seed, edges_per_block):
    edges = random_edges(seed, 30, 42)
    components_df = strong_components(
        create_df(spark, WEIGHTED_EDGE_SCHEMA, edges), edges_per_block
    )
    assert group_pairs(collect_rows(components_df)) == reference_strong_components(
        edges
    )


def test_cycle_spanning_multiple_blocks_is_one_strong_component(spark):
    cycle = [(f"r{n:03}", f"r{(n + 1) % 100:03}", 1.0) for n in range(100)]
    edges = cycle + [("r000", "out", 1.0), ("in", "r050", 1.0)]
    components_df = strong_components(
        create_df(spark, WEIGHTED_EDGE_SCHEMA, edges), edges_per_block=60
    )
    assert group_pairs(collect_rows(components_df)) == reference_strong_components(
        edges
    )


@pytest.mark.parametrize("edges_per_block", [8, 1000])
def test_pagerank_is_within_tolerance(spark, edges_per_block):
    edges = random_edges(7, 30, 35)
    scores_df = pagerank(
        create_df(spark, WEIGHTED_EDGE_SCHEMA, edges), edges_per_block=edges_per_block
    )
    assert dict(collect_rows(scores_df)) == pytest.approx(
        exact_pagerank(edges), rel=1e-4
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_link_importance_matches_exact_pagerank(spark, request, steps, tables):
    data_dir = request.getfixturevalue(tables)
    scores = dict(collect_rows(network.link_importance(spark, data_dir)))
    expected = exact_pagerank(run_sql(data_dir, network_sql.LINK_CHANGE_COUNTS))
    assert scores == pytest.approx(expected, rel=1e-4)
    assert sum(scores.values()) == pytest.approx(1)
    assert len(collect_block_ids(steps)) > 1


@pytest.mark.parametrize(
    ("tables", "target"),
    [("awkward_dir", "CORE"), ("awkward_dir", "?"), ("sample_dir", "CORE")],
)
def test_shortest_travel_times_and_next_links_match_reference(
    spark, request, steps, tables, target
):
    data_dir = request.getfixturevalue(tables)
    edges_by_link = {
        link: edge for link, *edge in run_sql(data_dir, network_sql.ROAD_TIMES)
    }
    exact = all_pairs_distances(list(edges_by_link.values()))
    actual = collect_rows(network.quickest_times_to_centre(spark, data_dir, target))

    nodes = {node for node, _ in exact}
    assert_same_rows(
        [row[:2] for row in actual], [(n, exact.get((n, target))) for n in nodes]
    )
    for node, seconds, next_link in actual:
        assert (next_link is None) == (not seconds)
        if next_link:
            src, dst, link_seconds = edges_by_link[next_link]
            assert src == node
            assert link_seconds + exact[dst, target] == pytest.approx(seconds)
    assert target not in nodes or len(collect_block_ids(steps)) > 1


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_route_gaps_are_filled_with_shortest_paths(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    edges_by_link = {
        link: edge for link, *edge in run_sql(data_dir, network_sql.ROAD_LENGTHS)
    }
    exact = all_pairs_distances(list(edges_by_link.values()))
    endpoints = {gap[:5]: gap[5:] for gap in run_sql(data_dir, network_sql.ROUTE_HOLES)}
    actual = collect_rows(network.reconstruct_lost_routes(spark, data_dir))

    assert endpoints
    assert_same_rows(
        [row[:6] for row in actual],
        [(*gap, exact.get(endpoints[gap])) for gap in endpoints],
    )
    for *gap, metres, route, is_plausible in actual:
        seconds = (gap[2] - gap[1]).total_seconds()
        assert is_plausible == (metres is not None and metres <= 50 * seconds)
        assert (route is None) == (metres is None)
        if route:
            assert_is_path(
                route.split(">"), edges_by_link, *endpoints[tuple(gap)], metres
            )
