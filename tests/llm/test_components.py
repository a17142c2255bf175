"""Test distributed union-find against a label propagation reference."""

import random

import numpy as np
import pytest

from ridelens.layout import create_local_dataframe
from ridelens.llm import components
from tests.llm.support import reference_connected_components
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("links_per_task", [60, 10**6])
def test_matches_reference_on_chains_stars_and_cycles(spark, links_per_task):
    rng = random.Random(0)
    sparse_ids = rng.sample(range(-(2**62), 2**62 - 1), 80)
    edges = (
        [(n, n + 1) for n in range(100)]
        + list(zip(sparse_ids, sparse_ids[1:]))
        + [(999, n) for n in range(200, 300)]
    )
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(70)] + [
        (7, 8),
        (600, 600),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = create_local_dataframe(
        spark, [*edges, (None, 5)], "a long, b long"
    ).repartition(8)
    result_df = components.connected_components(edges_df, links_per_task)
    assert collect_sorted_rows(result_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
    assert components.connected_components(edges_df.limit(0), links_per_task).isEmpty()


def test_distributes_edges_even_if_they_fit_in_one_task(spark, monkeypatch):
    edges = [(n, n + 1) for n in range(400) if n % 10 < 9]
    original_union_task = components._unite_task
    max_task_edges = len(edges) // 2

    def union_with_size_check(batches):
        batches = list(batches)
        if sum(map(len, batches)) > max_task_edges:
            raise ValueError("one task holds most of the links")
        return original_union_task(iter(batches))

    monkeypatch.setattr(components, "_unite_task", union_with_size_check)
    result_df = components.connected_components(
        create_local_dataframe(spark, edges, "a long, b long")
    )
    assert collect_sorted_rows(result_df) == [
        (n, n - n % 10) for n in range(400) if n % 10
    ]


def test_task_merges_components_across_batches():
    nodes = np.array([*range(100, 152), 100])
    forest = components.build_spanning_links(
        nodes, ((np.array([n, 0]), np.array([n + 2, 52])) for n in range(50))
    )
    assert forest.to_pydict() == {
        "node": list(range(102, 152)),
        "root": [100, 101] * 25,
    }
