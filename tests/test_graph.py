"""Compare graph algorithms with brute-force implementations on adversarial graphs."""

import random
from itertools import pairwise, permutations
from unittest.mock import patch

import pytest

from tallyhouse.operators import graph
from tallyhouse.operators.reach import SOURCES_PER_ROW, find_reachable_nodes
from tests import brute_force
from tests.support import assert_same_rows, create_df


@pytest.fixture(scope="module")
def edges() -> list[tuple[str, str]]:
    """Return edges for a long cycle leading into a long chain, a hub on a cycle, a clique and a random subgraph."""
    rng = random.Random(7)
    names = [f"n{i}" for i in rng.sample(range(1000), 260)]
    cycle = names[:40]
    chain = names[40:140]
    spokes = names[140:200]
    random_nodes = names[200:]
    hub_edges = [(spoke, "hub") for spoke in spokes[:31]] + [
        ("hub", spoke) for spoke in spokes[29:]
    ]
    clique_edges = [*permutations([f"d{i}" for i in range(25)], 2), (spokes[-1], "d0")]
    random_edges = {tuple(rng.sample(random_nodes, 2)) for _ in range(80)}
    return [
        *pairwise([*cycle, cycle[0], *chain]),
        *hub_edges,
        *clique_edges,
        *sorted(random_edges),
    ]


@pytest.fixture
def edge_table(spark, edges):
    return create_df(spark, "src string, dst string", edges)


def test_shortest_paths(edge_table, edges):
    expected = [
        (src, dst, hops)
        for src, distances in brute_force.compute_shortest_distances(edges).items()
        for dst, hops in distances.items()
        if hops
    ]
    assert_same_rows(graph.shortest_paths(edge_table), expected)


@pytest.mark.usefixtures("either_plan")
def test_shortest_paths_from_selected_sources(spark, edge_table, edges):
    sources = ["hub", edges[-1][0]]
    distances = brute_force.compute_shortest_distances(edges)
    expected = [
        (source, node, hops)
        for source in sources
        for node, hops in distances[source].items()
        if hops
    ]
    assert_same_rows(
        graph.shortest_paths_from(
            edge_table, create_df(spark, "src string", zip(sources))
        ),
        expected,
    )


@pytest.mark.usefixtures("scalable_plans")
def test_reachability_source_counts_are_exact_across_multiple_bitset_rows(spark):
    rng = random.Random(5)
    names = [f"n{i}" for i in range(3 * SOURCES_PER_ROW)]
    cycle, spokes = names[:7], names[7:]
    edges = [
        *pairwise([*cycle, cycle[0], "end"]),
        ("self", "self"),
        *((spoke, "hub") for spoke in spokes[::2]),
    ]
    edges += [
        ("hub", cycle[3]),
        *(tuple(rng.sample(spokes, 2)) for _ in range(500)),
    ] * 2
    sources = [cycle[0], "self", "alone", *rng.sample(spokes, 2 * SOURCES_PER_ROW + 70)]
    paths_by_node = {}
    for source, distances in brute_force.compute_shortest_distances(edges).items():
        for node, hops in distances.items():
            if hops and source in sources:
                paths_by_node.setdefault(node, []).append((hops, source))
    reachable_df = find_reachable_nodes(
        create_df(spark, "src string, dst string", edges),
        create_df(spark, "name string", zip(sources)),
    )
    assert_same_rows(
        reachable_df,
        [(node, len(paths), *min(paths)) for node, paths in paths_by_node.items()],
    )


def test_strongly_connected_components(edge_table, edges):
    assert_same_rows(
        graph.strongly_connected_components(edge_table),
        brute_force.units(edges).items(),
    )


def test_longest_path_depths(spark, edges):
    components = brute_force.units(edges)
    dag_edges = sorted(
        {
            (components[src], components[dst])
            for src, dst in edges
            if components[src] != components[dst]
        }
    )
    depths_df = graph.longest_path_depths(
        create_df(spark, "src string, dst string", dag_edges)
    )
    assert_same_rows(
        depths_df, brute_force.compute_topological_levels(dag_edges).items()
    )


def test_longest_path_depths_converges_quickly_on_chain_with_shortcuts(spark):
    chain = [f"n{i}" for i in random.Random(0).sample(range(1000), 300)]
    edges = [
        *pairwise(chain),
        *((hub, node) for hub in ("a hub", "the other hub") for node in chain),
    ]
    with patch.object(graph, "materialize", wraps=graph.materialize) as materialize_spy:
        depths_df = graph.longest_path_depths(
            create_df(spark, "src string, dst string", edges)
        )
    assert_same_rows(
        depths_df, [("a hub", 0), ("the other hub", 0), *zip(chain, range(1, 301))]
    )
    assert materialize_spy.call_count <= 10


def test_connected_components(edge_table, edges):
    expected = brute_force.units([*edges, *((dst, src) for src, dst in edges)])
    assert_same_rows(graph.connected_components(edge_table), expected.items())
