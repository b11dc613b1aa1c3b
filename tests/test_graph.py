"""Tests for the graph operators on long chains and large components, against plain Python."""

import random

import pytest

from barflow.operators.graph import resolve_chain_ends, connected_components
from barflow.session import setting
from tests.support import make_arrow_table


@pytest.fixture(autouse=True, params=["10MB", "-1"])
def broadcast_threshold(spark, request):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", request.param):
        yield


def make_edges_df(spark, edges, *columns):
    rows = [dict(zip(columns, edge)) for edge in edges]
    return spark.createDataFrame(make_arrow_table(rows, dict.fromkeys(columns, "int")))


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((399, leaf) for leaf in range(100, 399)),
        (999, 999),
    ]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)]
    edges += [(dst, src) for src, dst in edges[::7]]

    component_ids = {node: node for edge in edges for node in edge}
    while any(component_ids[src] != component_ids[dst] for src, dst in edges):
        for src, dst in edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )

    actual = connected_components(
        make_edges_df(spark, edges, "a", "b"), "a", "b"
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in component_ids.items() if node != root
    )


def test_converging_chains_resolve_to_terminal_node(spark):
    edges = [(node, node + 1) for node in range(70)] + [(200, 35), (300, 301)]
    actual = resolve_chain_ends(
        make_edges_df(spark, edges, "origin", "destination")
    ).collect()
    assert sorted(actual) == [(n, 70, 70 - n) for n in range(70)] + [
        (200, 70, 36),
        (300, 301, 1),
    ]
