"""Compare root resolution and connected components with Python reference implementations."""

from random import Random

import pytest

from adwinnow.operators.graphs import connected_components, resolve_roots
from tests.support import assert_same_rows, large_scale_plans, values


def test_resolve_roots_with_long_chain_hub_and_cycles(spark):
    rng = Random(0)
    parents = {0: None, 1000: 9999, 2000: 2001, 2001: 2002, 2002: 2000, 2003: 2002}
    parents |= {node: node - 1 for node in range(1, 65)}
    parents |= {node: 30 for node in range(100, 300)}
    for node in range(300, 500):
        parents[node] = rng.choice(list(parents))

    def get_path_to_root(node):
        path = [node]
        while parents.get(path[-1]) is not None and len(path) <= len(parents):
            path.append(parents[path[-1]])
        return path

    paths = {
        node: path
        for node in parents
        if len(path := get_path_to_root(node)) <= len(parents)
    }
    expected = []
    for node, path in paths.items():
        subtree = {
            member: lineage.index(node)
            for member, lineage in paths.items()
            if node in lineage
        }
        expected.append(
            (node, path[-1], len(path) - 1, sum(subtree), max(subtree.values()))
        )

    rows = [(node, parent, node) for node, parent in parents.items()]
    nodes = spark.createDataFrame(rows, "node long, parent long, weight long")
    resolved = resolve_roots(nodes, ["weight"])
    actual = values(
        resolved.filter("NOT in_loop"), "node", "root", "depth", "weight", "height"
    )
    assert_same_rows(actual, expected)
    cyclic_rows = values(resolved.filter("in_loop"), "node", "root", "depth")
    assert sorted(cyclic_rows) == [
        (node, None, None) for node in sorted(set(parents) - set(paths))
    ]


@pytest.mark.parametrize("shape", ["shuffled chain", "hub and random edges"])
def test_connected_components(spark, shape):
    rng = Random(1)
    nodes = rng.sample(range(300), 300)
    if shape == "shuffled chain":
        edges = list(zip(nodes[:80], nodes[1:]))
    else:
        edges = [(150, node) for node in range(100)] + [
            rng.sample(nodes, 2) for _ in range(120)
        ]
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)

    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "high int, low int"
    )
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    with large_scale_plans(spark):
        assert_same_rows(connected_components(edges_df).collect(), expected)
