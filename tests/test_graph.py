"""Tests comparing the graph algorithms with single-machine reference implementations."""

import heapq
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pytest

from railclock.operators import graph
from railclock.queries.geography import station_importance
from railclock.queries.sql import statement
from tests.builders import make_df, collect_sorted_tuples
from tests.comparison import run_sql


def test_connected_components_handles_long_chain_hub_and_cycles(spark):
    rng = Random(1)
    nodes = rng.sample(range(1000), 260)
    chain = nodes[:120]
    spokes = nodes[120:200]
    other_nodes = nodes[200:]
    edges = [*pairwise(chain), *((spokes[0], spoke) for spoke in spokes)]
    edges += [
        (rng.choice(other_nodes), rng.choice(other_nodes)) for _ in range(40)
    ] + edges[:10]

    labels = {node: node for node in nodes}
    for _ in nodes:
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    expected = sorted((node, label) for node, label in labels.items() if node != label)
    assert (
        collect_sorted_tuples(
            graph.connected_components(make_df(spark, "a int, b int", edges))
        )
        == expected
    )


def test_find_roots_handles_deep_chain_wide_tree_and_isolated_node(spark):
    parents = (
        {0: None, 100: None, 200: None}
        | {n: n - 1 for n in range(1, 70)}
        | dict.fromkeys(range(101, 150), 100)
    )

    def find_root(node, depth=0):
        return (
            (node, depth)
            if parents[node] is None
            else find_root(parents[node], depth + 1)
        )

    roots = graph.find_roots(make_df(spark, "node int, parent int", parents.items()))
    assert collect_sorted_tuples(roots) == sorted(
        (node, *find_root(node)) for node in parents
    )


def test_shortest_paths_match_dijkstra_and_break_ties_by_fewest_hops(spark):
    rng, rows, edges = Random(2), [], defaultdict(list)
    for line in range(14):
        nodes, costs = rng.sample(range(40), 5), rng.choices([1, 2, 4], k=4)
        rows += [
            (line, *stop) for stop in zip(nodes, accumulate(costs, initial=0), range(5))
        ]
        for (source, target), cost in zip(pairwise(nodes), costs):
            edges[source].append((target, cost))

    start = rows[0][1]
    shortest, queue = {}, [(0, 0, start)]
    while queue:
        cost, hops, node = heapq.heappop(queue)
        if node not in shortest:
            shortest[node] = (node, cost, hops)
            for target, edge_cost in edges[node]:
                heapq.heappush(queue, (cost + edge_cost, hops + 1, target))

    lines = make_df(spark, "line int, node int, line_cost bigint, line_hops int", rows)
    assert collect_sorted_tuples(
        graph.shortest_paths(lines, make_df(spark, "node int", [(start,)]))
    ) == sorted(shortest.values())
    assert 10 < len(shortest) < len({node for _, node, *_ in rows})


def exact_page_rank(nodes: list, weights: dict[tuple, int]) -> dict:
    adjacency = np.array(
        [[weights.get((source, target), 0) for source in nodes] for target in nodes],
        float,
    )
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
        )
    )


def test_page_rank_handles_hub_rank_sink_dangling_and_isolated_nodes(spark):
    nodes = list(range(90))
    hub = {(spoke, 0): 1 for spoke in range(40, 89)}
    chain = dict.fromkeys(pairwise(range(30)), 9)
    weights = (
        hub | chain | {(3, 31): 1, (31, 32): 5, (32, 31): 5, (4, 33): 1, (33, 33): 2}
    )
    edges = make_df(
        spark,
        "source int, target int, weight bigint",
        [(*edge, weight) for edge, weight in weights.items()],
    )
    scores = dict(
        collect_sorted_tuples(
            graph.page_rank(
                make_df(spark, "node int", zip(nodes)), edges, tolerance=0.005
            )
        )
    )
    assert scores == pytest.approx(exact_page_rank(nodes, weights), rel=0.005)


def test_station_importance_matches_page_rank_over_consecutive_stops(
    spark, awkward_dir
):
    stops = run_sql(statement("number_run_stops"), awkward_dir).to_pylist()
    codes = {
        (s["train_id"], s["train_instance_date"], s["stop_number"]): s["station_code"]
        for s in stops
    }
    edge_weights = Counter(
        (code, codes.get((train_id, day, stop_number + 1)))
        for (train_id, day, stop_number), code in codes.items()
    )
    stop_counts = Counter(codes.values())

    result = collect_sorted_tuples(station_importance(spark, awkward_dir))
    assert {code: n_stops for code, n_stops, _ in result} == stop_counts
    assert {code: score for code, _, score in result} == pytest.approx(
        exact_page_rank(list(stop_counts), edge_weights), rel=0.005
    )
