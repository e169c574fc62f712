"""Fit a regression tree with exact splits, apply cost-complexity pruning, and return it as a table of rules."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabgrove.models.deep.coding import fit_coding
from tabgrove.models.deep.rules import LABEL, ROOT_NODE_ID
from tabgrove.models.deep.samples import value_matrix
from tabgrove.models.deep.tables import Arrivals, grow_trees
from tabgrove.models.formula import Formula
from tabgrove.models.settings import ForestSettings
from tabgrove.operators.encoding import MISSING_LEVEL
from tabgrove.runtime import run_concurrently, pin
from tabgrove.sources.outputs import create_local_df, scratch_folder

# Nodes use binary heap numbering, which must fit in 64 bits.
MAX_DEPTH = 62
_NODE_SCHEMA = "node bigint, n bigint, mean double, squared_error double, feature string, threshold double"
# Each row holds either partial label statistics for a leaf, or one category level observed in that leaf.
_LEAF_STATS_SCHEMA = (
    "leaf bigint, n bigint, mean double, error double, feature bigint, code bigint"
)


class _Subtree(NamedTuple):
    """A node's statistics and optimal subtree. ``leaves`` is recorded before pruning, ``children`` after."""

    n: int
    mean: float
    error: float
    cost: float
    leaves: list[int]
    split: Row | None = None
    children: tuple[_Subtree, ...] = ()


def pruned_tree(
    train: DataFrame,
    formula: Formula,
    settings: ForestSettings,
    order: Sequence[str] = (),
) -> DataFrame:
    """Return the smallest tree that minimises total leaf squared error plus a penalty for each split.

    The penalty is ``complexity`` times the root's squared error.

    The root is ``node`` 1, and the children of node k are 2k (with the lower ``mean``) and 2k + 1. Each node has a row
    count ``n`` and a ``squared_error``. A split also has a ``feature`` and either a ``threshold``, midway between two
    adjacent values, or the ``low_levels`` routed to 2k, sorted and joined by ``|``. Ties between splits go to the
    feature that comes first in ``order``. ``train`` is read three times, so pin it if it is expensive to compute.

    A node whose error is below the penalty is never split. Each depth therefore has fewer than ``2 / complexity``
    nodes regardless of the row count, which is few enough to prune on the driver.
    """
    if formula.classes or settings.trees > 1 or settings.bootstrap:
        raise ValueError(
            "Only a single tree for an amount, grown on all rows, is pruned."
        )
    if settings.complexity <= 0 or settings.max_depth > MAX_DEPTH:
        raise ValueError(
            f"Pruning needs a positive complexity and a depth of at most {MAX_DEPTH}."
        )
    spark = train.sparkSession
    encoder = fit_coding(train, formula, order)
    encoded_df = encoder.encode(train, records=False).where(f"{LABEL} IS NOT NULL")
    penalty = (
        settings.complexity
        * encoded_df.selectExpr(f"nvl(count(*) * var_pop({LABEL}), 0)").first()[0]
    )
    aggregate_stats = partial(
        _aggregate_leaf_stats,
        to_arrow_schema(StructType.fromDDL(_LEAF_STATS_SCHEMA)),
        np.flatnonzero(encoder.widths),
    )
    with scratch_folder(spark) as scratch_dir:
        tree = grow_trees(
            encoded_df,
            encoder.rules(replace(settings, complexity=0.0), min_error=penalty),
            scratch_dir,
        )
        stats_dfs = tree.reports(encoded_df, aggregate_stats, _LEAF_STATS_SCHEMA)
        [leaf_stats_df], tree_nodes = run_concurrently(
            spark, lambda: list(map(pin, stats_dfs)), tree.nodes().collect
        )

    leaves = {
        leaf: _Subtree(n, mean, error, error, [leaf])
        for leaf, n, mean, error in _moments(leaf_stats_df).collect()
    }
    node_rows, low_leaf_rows = [], []
    for heap_index, subtree in (
        _enumerate_nodes(
            _prune_subtree(
                ROOT_NODE_ID, {row.node: row for row in tree_nodes}, leaves, penalty
            )
        )
        if tree_nodes
        else ()
    ):
        feature = encoder.features[subtree.split.feature] if subtree.split else None
        node_rows.append(
            (
                heap_index,
                subtree.n,
                subtree.mean,
                subtree.error,
                feature,
                subtree.split and subtree.split.threshold,
            )
        )
        if feature in formula.categories:
            low_leaf_rows += [
                (leaf, subtree.split.feature, heap_index, feature)
                for leaf in subtree.children[0].leaves
            ]

    low_leaves_df = create_local_df(
        spark,
        low_leaf_rows,
        "leaf bigint, feature bigint, node bigint, column_name string",
    )
    low_levels_df = (
        leaf_stats_df.join(broadcast(low_leaves_df), ["leaf", "feature"])
        .select("node", "column_name", "code")
        .distinct()
        .join(encoder.levels, ["column_name", "code"], "left")
        .groupBy("node")
        .agg(
            expr(
                f"array_join(sort_array(collect_list(nvl(level, '{MISSING_LEVEL}'))), '|') AS low_levels"
            )
        )
    )
    return create_local_df(spark, node_rows, _NODE_SCHEMA).join(
        low_levels_df, "node", "left"
    )


def _aggregate_leaf_stats(
    schema: pa.Schema,
    categories: np.ndarray,
    rows: pa.Table,
    arrivals: Iterable[Arrivals],
) -> pa.Table:
    """Compute partial statistics (``_LEAF_STATS_SCHEMA``) for the leaves that ``rows`` reach. Runs on executors."""
    tables = [schema.empty_table()]
    for batch in (batch for batch in arrivals if len(batch.places)):
        unique_leaves, first_idx, group_idx, n = np.unique(
            batch.leaves, return_index=True, return_inverse=True, return_counts=True
        )
        leaf_ids = batch.subtrees.ids(unique_leaves)
        labels = rows[LABEL].to_numpy()[batch.places]
        values = value_matrix(rows)
        mean = (
            labels[first_idx]
            + np.bincount(group_idx, labels - labels[first_idx][group_idx]) / n
        )
        error = np.bincount(group_idx, np.square(labels - mean[group_idx]))
        tables.append(
            pa.table({"leaf": leaf_ids, "n": n, "mean": mean, "error": error})
        )
        for feature in categories:
            leaf_idx, codes = np.divmod(
                np.unique(
                    group_idx << 32 | values[batch.places, feature].astype(np.int64)
                ),
                2**32,
            )
            tables.append(
                pa.table(
                    {
                        "leaf": leaf_ids[leaf_idx],
                        "feature": np.full(len(codes), feature),
                        "code": codes,
                    }
                )
            )
    return pa.concat_tables(tables, promote_options="default")


def _moments(leaf_stats_df: DataFrame) -> DataFrame:
    """Merge partial statistics into each leaf's row count, mean label and squared error."""
    leaf_window = Window.partitionBy("leaf")
    return (
        leaf_stats_df.where("n IS NOT NULL")
        .withColumn("least", F.min("mean").over(leaf_window))
        .withColumn(
            "centre",
            col("least")
            + expr("sum(n * (mean - least))").over(leaf_window)
            / F.sum("n").over(leaf_window),
        )
        .groupBy("leaf")
        .agg(
            F.sum("n"), F.min("centre"), expr("sum(error + n * pow(mean - centre, 2))")
        )
    )


def _prune_subtree(
    node_id: int,
    nodes_by_id: Mapping[int, Row],
    leaves: Mapping[int, _Subtree],
    penalty: float,
) -> _Subtree:
    if node_id in leaves:
        return leaves[node_id]
    split = nodes_by_id[node_id]
    children = (
        _prune_subtree(child, nodes_by_id, leaves, penalty)
        for child in (split.left_node, split.right_node)
    )
    low, high = sorted(children, key=lambda child: child.mean)
    n = low.n + high.n
    mean_diff = high.mean - low.mean
    error = low.error + high.error + mean_diff**2 * low.n * high.n / n
    cost = low.cost + high.cost + penalty
    collapsed = _Subtree(
        n, low.mean + mean_diff * high.n / n, error, error, low.leaves + high.leaves
    )
    return (
        collapsed._replace(cost=cost, split=split, children=(low, high))
        if cost < error
        else collapsed
    )


def _enumerate_nodes(
    subtree: _Subtree, heap_index: int = 1
) -> Iterator[tuple[int, _Subtree]]:
    yield heap_index, subtree
    for offset, child in enumerate(subtree.children):
        yield from _enumerate_nodes(child, 2 * heap_index + offset)
