import random
from collections import defaultdict
from itertools import pairwise

import pytest

from epiframe.operators.graph import connected_components, find_roots
from tests.support.comparison import rows


def collect_components(node_labels: list[tuple]) -> set[frozenset]:
    nodes_by_label = defaultdict(set)
    for node, label in node_labels:
        nodes_by_label[label].add(node)
    return set(map(frozenset, nodes_by_label.values()))


def brute_force_components(edges: list[tuple]) -> set[frozenset]:
    component_by_node = {}
    for edge in edges:
        merged = frozenset().union(
            *(component_by_node.get(node, {node}) for node in edge)
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


@pytest.mark.parametrize("one_task", ["true", "false"])
def test_connected_components_handles_paths_stars_cycles_and_random_edges(
    table, settings, one_task
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": one_task})
    rng = random.Random(0)
    edges = [
        *pairwise(range(600)),
        *((-1, leaf) for leaf in range(1000, 1500)),
        *pairwise([2000, 2001, 2002, 2000]),
        *[(2**62, 2**62 + 1)] * 3,
        (2500, 2500),
        *((rng.randrange(3000, 3600), rng.randrange(3000, 3600)) for _ in range(350)),
    ]
    node_labels = rows(connected_components(table("a bigint, b bigint", *edges)))
    assert collect_components(node_labels) == brute_force_components(edges)
    assert len(node_labels) == len({node for edge in edges for node in edge})


def test_connected_components_handles_string_nodes_and_empty_input(table):
    edges = [("a", "b"), ("c", "b"), ("", "é")]
    assert collect_components(
        rows(connected_components(table("a string, b string", *edges)))
    ) == brute_force_components(edges)
    assert rows(connected_components(table("a string, b string"))) == []


@pytest.mark.parametrize("depth", [2, 37])
def test_roots_are_found_at_any_depth(table, depth):
    forest = [
        (0, None),
        *((node, node - 1) for node in range(1, depth + 1)),
        (100, None),
    ]
    expected = [*((node, 0, node) for node in range(depth + 1)), (100, 100, 0)]
    assert rows(find_roots(table("node int, parent int", *forest))) == expected
