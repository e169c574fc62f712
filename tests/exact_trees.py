"""Reference decision trees, grown node by node with exhaustive split search, for validating the deep forests."""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd

from tabgrove.models.deep.rules import ROOT_NODE_ID, get_descendant_ids

NULL_LEVEL = "\U0010ffff"
MAX_EXHAUSTIVE_LEVELS = 6


@dataclass
class Node:
    """A tree node. ``reached`` masks all table rows routed here; ``sums`` totals the targets of the sampled ones."""

    reached: np.ndarray
    rows: float
    sums: np.ndarray
    error: float
    depth: int
    feature: str | None = None
    cut: float | frozenset | None = None
    children: tuple = ()

    def walk(self):
        yield self
        for child in self.children:
            yield from child.walk()

    def leaves(self):
        return [node for node in self.walk() if not node.children]

    @property
    def gain(self):
        return self.error - sum(child.error for child in self.children)


def completed(pdf, formula):
    """Return imputed feature arrays: missing numbers get the labelled rows' mean, null categories the last level."""
    numeric = pdf[list(formula.numbers)].astype(float)
    categorical = (
        pdf[list(formula.categories)]
        .astype(object)
        .map(lambda x: NULL_LEVEL if pd.isna(x) else str(x))
    )
    imputed = pd.concat(
        [
            numeric.fillna(numeric[pdf[formula.label].notna()].mean()).fillna(0),
            categorical,
        ],
        axis=1,
    )
    return {
        name: imputed[name].to_numpy(float if name in formula.numbers else object)
        for name in imputed
    }


def grow_tree(
    pdf, formula, settings, weights, sample_features=None, order=None, min_error=0.0
):
    """Grow a greedy tree on rows repeated ``weights`` times. ``sample_features(node_id)`` gives a node's candidates."""
    columns = completed(pdf, formula)
    labels = pdf[formula.label].fillna(0).to_numpy(float)
    targets = (
        labels[:, None] == np.arange(formula.classes)
        if formula.classes
        else labels[:, None]
    ).astype(float)
    is_labelled = pdf[formula.label].notna().to_numpy()
    min_leaf = max(
        settings.min_leaf_rows, settings.min_leaf_fraction * is_labelled.sum()
    )
    min_split = max(
        settings.min_split_rows, settings.min_split_fraction * is_labelled.sum()
    )

    def squared_error(idx):
        return (
            weights[idx]
            @ np.square(targets[idx] - weights[idx] @ targets[idx] / weights[idx].sum())
        ).sum()

    def get_categorical_splits(feature, idx):
        levels = sorted(set(columns[feature][idx]))
        if formula.indicators:
            return [
                {level}
                for level in levels
                if level > min(columns[feature][is_labelled])
            ]
        groups = {level: idx[columns[feature][idx] == level] for level in levels}
        means = {
            level: weights[group] @ targets[group] / weights[group].sum()
            for level, group in groups.items()
        }
        target_cols = (
            np.flatnonzero(targets[idx].any(axis=0)) if formula.classes > 2 else [-1]
        )
        orderings = [
            sorted(levels, key=lambda level: means[level][target_col])
            for target_col in target_cols
        ]
        subsets = [
            set(ordering[:size])
            for ordering in orderings
            for size in range(1, len(levels))
        ]
        if (
            formula.classes <= 2
            and min_leaf <= 1
            and len(levels) <= MAX_EXHAUSTIVE_LEVELS
        ):
            subsets += [
                set(subset)
                for size in range(1, len(levels))
                for subset in combinations(levels, size)
            ]
        is_smaller = [
            2 * sum(weights[groups[level]].sum() for level in subset)
            < weights[idx].sum()
            for subset in subsets
        ]
        return [
            subset if smaller else set(levels) - subset
            for subset, smaller in zip(subsets, is_smaller)
        ]

    def goes_right(values, split):
        return (
            values > split
            if isinstance(split, float)
            else np.array([value in split for value in values])
        )

    def build_node(mask, node_id, depth):
        idx = np.flatnonzero(mask & (weights > 0))
        node = Node(
            mask,
            weights[idx].sum(),
            weights[idx] @ targets[idx],
            squared_error(idx),
            depth,
        )
        if (
            depth == settings.max_depth
            or node.rows < min_split
            or node.error <= max(min_error, 1e-18)
        ):
            return node
        best_gain = 1e-12 * node.error
        for feature in (
            sample_features(node_id) if sample_features else order or formula.features
        ):
            values = columns[feature][idx]
            if feature in formula.numbers:
                splits = np.convolve(np.unique(values), [0.5, 0.5])[1:-1].tolist()
            else:
                splits = map(frozenset, get_categorical_splits(feature, idx))
            for split in splits:
                right = goes_right(values, split)
                if (
                    min(weights[idx[right]].sum(), weights[idx[~right]].sum())
                    >= min_leaf
                ):
                    gain = (
                        node.error
                        - squared_error(idx[right])
                        - squared_error(idx[~right])
                    )
                    if gain > best_gain * (1 + 1e-9):
                        best_gain, node.feature, node.cut = gain, feature, split
        if node.feature:
            right = goes_right(columns[node.feature], node.cut)
            ids = get_descendant_ids(np.array([node_id]), [1, 2])
            node.children = build_node(mask & ~right, ids[0], depth + 1), build_node(
                mask & right, ids[1], depth + 1
            )
        return node

    return build_node(np.ones(len(pdf), bool), ROOT_NODE_ID, 0)


def outputs(tree, vote):
    """Return the tree's prediction for every row: the leaf's majority class if ``vote``, otherwise its mean."""
    predictions = np.zeros(len(tree.reached))
    for leaf in tree.leaves():
        predictions[leaf.reached] = (
            leaf.sums.argmax() if vote else leaf.sums[-1] / leaf.rows
        )
    return predictions


def prune_and_flatten(node, penalty, columns, node_number=1):
    """Apply cost-complexity pruning to a subtree and return its cost and its rows in ``pruned_tree`` format."""
    node_stats = (
        node_number,
        int(node.rows),
        float(node.sums[0] / node.rows),
        float(node.error),
    )
    children = sorted(node.children, key=lambda child: child.sums[0] / child.rows)
    subtrees = [
        prune_and_flatten(child, penalty, columns, 2 * node_number + side)
        for side, child in enumerate(children)
    ]
    cost = penalty + sum(cost for cost, _ in subtrees)
    if not subtrees or cost >= node.error:
        return node.error, [(*node_stats, None, None, None)]
    if isinstance(node.cut, float):
        split_rule = node.cut, None
    else:
        left_levels = set(columns[node.feature][children[0].reached])
        split_rule = None, "|".join(
            sorted(
                "(missing)" if level == NULL_LEVEL else level for level in left_levels
            )
        )
    return cost, [
        (*node_stats, node.feature, *split_rule),
        *subtrees[0][1],
        *subtrees[1][1],
    ]
