"""Forest training hyperparameters."""

from __future__ import annotations

from dataclasses import dataclass

UNLIMITED_DEPTH = 2**31 - 1


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for a forest. For a single decision tree, use one tree and disable bootstrap.

    Attributes:
        max_depth: Maximum number of splits from the root to a leaf, or ``UNLIMITED_DEPTH``.
        features_per_split: Number of input features sampled at each node; None uses all of them.
        min_split_rows, min_split_fraction: Minimum node size required to split, as a row count and as a fraction
            of the tree's sample.
        min_leaf_rows, min_leaf_fraction: Minimum size of each child of a split.
        complexity: Pruning threshold. A subtree is kept only if it removes this fraction of the root's error per split.
        vote: Whether a tree predicts its leaf's majority class instead of the leaf's mean label.
    """

    trees: int
    max_depth: int
    features_per_split: int | None = None
    min_split_rows: int = 2
    min_split_fraction: float = 0.0
    min_leaf_rows: int = 1
    min_leaf_fraction: float = 0.0
    complexity: float = 0.0
    bootstrap: bool = True
    vote: bool = False
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.trees, self.max_depth, self.min_leaf_rows) < 1
            or self.features_per_split == 0
        ):
            raise ValueError(
                f"Trees, depth, features per split and leaf size must be at least 1: {self}"
            )
