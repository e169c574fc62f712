"""Connected components, using iterative graph contraction across an edge table and union-find within each task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from tabgrove.llm import frames
from tabgrove.llm.batches import batch_by_size
from tabgrove.runtime import pin

# Approximate number of edges per union-find batch within a task.
EDGE_BATCH_SIZE = 500_000


def spanning_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same components, linking each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = _find_roots(endpoints.reshape(2, -1), len(nodes))
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[non_roots], nodes[roots[non_roots]]


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return a pinned table with a ``component`` label for every ``node`` in the integer columns ``a`` and ``b``.

    In each round, every task finds the components of its local edges and proposes the member with the smallest hash
    as the label. Each node takes the proposed label with the smallest hash. Edges within a label are dropped, so the
    graph shrinks by a constant factor regardless of its diameter. The final label is one of the component's nodes.
    """
    edges_df = pin(edges_df.selectExpr("bigint(a) AS a", "bigint(b) AS b"))
    label_mappings = []
    while (edge_count := frames.row_count(edges_df)) or not label_mappings:
        edges_df = frames.coalesce_by_row_count(edges_df, edge_count)
        seeded_hash = partial(xxhash64, lit(len(label_mappings)))
        proposals_df = edges_df.select(
            "a", "b", seeded_hash("a"), seeded_hash("b")
        ).mapInArrow(_propose_labels, "node bigint, name bigint")
        mapping_df = pin(
            proposals_df.groupBy("node").agg(
                min_by("name", seeded_hash("name")).alias("name")
            )
        )
        edges_df = pin(
            _relabel_nodes(_relabel_nodes(edges_df, "a", mapping_df), "b", mapping_df)
            .filter("a != b")
            .distinct()
        )
        label_mappings.append(mapping_df)

    labels_df = label_mappings.pop()
    for mapping_df in reversed(label_mappings):
        labels_df = pin(_relabel_nodes(mapping_df, "name", labels_df))
    return labels_df.withColumnRenamed("name", "component")


def _propose_labels(partition: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batches in batch_by_size(partition, EDGE_BATCH_SIZE):
        src, dst, *hashes = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        nodes, first_indices, endpoints = np.unique(
            np.concatenate([src, dst]), return_index=True, return_inverse=True
        )
        hash_order = np.concatenate(hashes)[first_indices].argsort(kind="stable")
        nodes = nodes[hash_order]
        endpoints = hash_order.argsort()[endpoints]
        yield pa.record_batch(
            [nodes, nodes[_find_roots(endpoints.reshape(2, -1), len(nodes))]],
            ["node", "name"],
        )


def _find_roots(endpoints: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest zero-based node index in each node's component. ``endpoints`` has shape (2, edges)."""
    roots = np.arange(num_nodes)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        endpoints = roots[endpoints]
    return roots


def _relabel_nodes(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    joined_df = frames.join_lookup(df, mapping_df.toDF(column, "new_name"), [column])
    return joined_df.withColumn(column, coalesce("new_name", column)).select(
        *df.columns
    )
