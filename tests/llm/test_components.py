"""Tests that connected components do not depend on how edges are partitioned across tasks."""

import pytest

from tabgrove.llm import frames
from tabgrove.llm.components import connected_components


@pytest.mark.parametrize("links_per_task", [25, 10_000])
def test_finds_complete_components_regardless_of_edge_partitioning(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", links_per_task)
    chain = [(node, node + 1) for node in range(150)]
    star = [(1000, leaf) for leaf in range(1001, 1080)]
    corner_cases = [(-7, -7), (2**63 - 1, -(2**63)), (-(2**63), 2**63 - 1)]
    edges_df = spark.createDataFrame(
        chain + star + corner_cases, "a bigint, b bigint"
    ).repartition(8, "b")

    nodes_by_component = {}
    for row in connected_components(edges_df).collect():
        nodes_by_component.setdefault(row.component, []).append(row.node)

    expected = [[-(2**63), 2**63 - 1], [-7], list(range(151)), list(range(1000, 1080))]
    assert sorted(map(sorted, nodes_by_component.values())) == expected
    assert all(label in nodes for label, nodes in nodes_by_component.items())
