"""Shared definitions for deep forests: encoded column names, tree growth limits and random sampling."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tabgrove.models.sampling import derive_seeds, paired_counts, splitmix64
from tabgrove.models.settings import ForestSettings

# Columns of an encoded row: unique row id, key hash, nullable label, fold and feature array.
ROW = "_serial"
HASH = "_hash"
LABEL = "_label"
FOLD = "_fold"
VALUES = "_values"
# Within a tree, a node's id is a hash of its path from the root.
ROOT_NODE_ID = 0
MAX_CLASSES = 500


@dataclass(frozen=True)
class TreeConfig:
    """Forest settings combined with metadata about the encoded training data.

    Attributes:
        widths: Cardinality of each categorical feature, or 0 for a numeric feature.
        classes, indicators: See ``Formula``.
        folds: If nonzero, one forest is trained per held-out fold. Trees are numbered consecutively across forests.
        min_error: A node whose squared error is at or below this threshold is not split.
        rows, centre: The labelled row count, and the mean label or majority class. Populated during training.
        patterns: Approximate number of distinct (label, features) combinations, which bounds a tree's leaf count.
    """

    settings: ForestSettings
    widths: tuple[int, ...]
    classes: int = 0
    indicators: bool = False
    folds: int = 0
    min_error: float = 0.0
    rows: int = 0
    centre: float = 0.0
    patterns: int = 0

    def __post_init__(self) -> None:
        if self.settings.complexity:
            raise ValueError("A deep forest is not pruned; see pruning.pruned_tree.")
        if self.classes > MAX_CLASSES or (self.classes > 2 and not self.settings.vote):
            raise ValueError(
                f"Over two classes need voting trees, and there may be at most {MAX_CLASSES}."
            )

    @property
    def trees(self) -> int:
        return self.settings.trees * max(self.folds, 1)

    @property
    def channels(self) -> int:
        """Number of label sums to track: one for regression or binary classification, otherwise one per class."""
        return self.classes if self.classes > 2 else 1

    @property
    def gain_scale(self) -> int:
        """Gain multiplier. Gini impurity is the squared error of all class indicators; binary labels track only one."""
        return 2 if 0 < self.classes <= 2 else 1

    @property
    def cells_per_row(self) -> int:
        """Approximate number of values that the split search holds in memory per row."""
        num_candidates = min(
            self.settings.features_per_split or len(self.widths), len(self.widths)
        )
        return num_candidates * self.channels + int(self._inputs.sum()) // 4

    @property
    def min_leaf(self) -> float:
        return max(
            self.settings.min_leaf_rows,
            self.settings.min_leaf_fraction * self._fitted_rows,
        )

    @property
    def min_split(self) -> float:
        settings = self.settings
        return max(
            settings.min_split_rows,
            settings.min_split_fraction * self._fitted_rows,
            2 * self.min_leaf,
        )

    def copies(
        self, tree_ids: np.ndarray, row_hashes: np.ndarray, fold_ids: np.ndarray
    ) -> np.ndarray:
        """Return how many times each row occurs in each tree's sample. Arguments follow NumPy broadcasting rules."""
        counts = paired_counts(self._tree_seeds[tree_ids], row_hashes)
        counts = counts if self.settings.bootstrap else np.ones_like(counts)
        return counts * ~self.holds_out(tree_ids, fold_ids) if self.folds else counts

    def holds_out(self, tree_ids: np.ndarray, fold_ids: np.ndarray) -> np.ndarray:
        """Return whether each tree belongs to the forest that holds out the given fold."""
        return tree_ids // self.settings.trees == fold_ids

    def seeds(self, tree_ids: np.ndarray, node_ids: np.ndarray) -> np.ndarray:
        """Return the per-node seeds used for feature subsampling."""
        return self._tree_seeds[tree_ids] ^ node_ids.view(np.uint64)

    def tries(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return candidate (node, feature) pairs in tie-breaking order, and each node's priority cutoff.

        Each node assigns a sampling priority to every input and selects the inputs with the lowest values.
        """
        usable_features = np.flatnonzero(self._inputs)
        priorities = self._lots(seeds[:, None], np.arange(max(self._inputs.sum(), 1)))
        cutoffs = np.sort(priorities, axis=1)[:, : self.settings.features_per_split][
            :, -1
        ]
        min_priorities = (
            np.minimum.reduceat(priorities, self._first_inputs[usable_features], axis=1)
            if self.indicators
            else priorities
        )
        order = min_priorities.argsort(axis=1)
        node_idx, ranks = np.nonzero(
            np.take_along_axis(min_priorities, order, axis=1) <= cutoffs[:, None]
        )
        return node_idx, usable_features[order[node_idx, ranks]], cutoffs

    def offers(
        self,
        seeds: np.ndarray,
        cutoffs: np.ndarray,
        features: np.ndarray,
        codes: np.ndarray,
    ) -> np.ndarray:
        """Return whether each node sampled the given level's indicator. The first level has no indicator."""
        return (codes > 0) & (
            self._lots(seeds, self._first_inputs[features] + codes - 1) <= cutoffs
        )

    def _lots(self, seeds: np.ndarray, input_idx: np.ndarray) -> np.ndarray:
        if self.settings.features_per_split is None:
            return np.broadcast_arrays(input_idx, seeds)[0]
        return splitmix64(seeds ^ splitmix64(input_idx))

    @property
    def _fitted_rows(self) -> float:
        return self.rows * (1 - 1 / self.folds) if self.folds else self.rows

    @cached_property
    def _tree_seeds(self) -> np.ndarray:
        return np.resize(
            derive_seeds(self.settings.seed, self.settings.trees), self.trees
        )

    @cached_property
    def _inputs(self) -> np.ndarray:
        return np.array(
            [
                cardinality - 1 if cardinality and self.indicators else 1
                for cardinality in self.widths
            ]
        )

    @cached_property
    def _first_inputs(self) -> np.ndarray:
        return self._inputs.cumsum() - self._inputs


def get_descendant_ids(node_ids: np.ndarray, offsets: np.ndarray | int) -> np.ndarray:
    """Return the ids of the given nodes' descendants. Offsets 1 and 2 are the left and right child."""
    return splitmix64(splitmix64(node_ids) + np.uint64(offsets)).view(np.int64)
