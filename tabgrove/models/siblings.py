"""Histogram subtraction: train shallow trees on large data by aggregating only the smaller child of each split.

The sibling's histogram is the parent's minus the smaller child's. Histograms must therefore cover all encoded features,
not just the split candidates, and the driver caches them between levels. Their size depends on the trees, not the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tabgrove.models.histograms import (
    MAX_CODES_PER_TRY,
    MAX_JOINT_BINS,
    MAX_JOINT_PATHS,
    EncodingSpec,
    Frontier,
    CompressedRows,
)
from tabgrove.models.settings import ForestSettings
from tabgrove.models.trees import Trees

# Differences below this fraction of the parent's sum are treated as floating-point error.
_ROUNDING_TOLERANCE = 1e-12


def max_cached_cells(settings: ForestSettings, encoding: EncodingSpec) -> int | None:
    """Return the maximum histogram cells cached per tree, or None unless it is a shallow regression tree with few bins."""
    num_bins = int(encoding.widths[encoding.usable].sum())
    num_candidates = len(encoding.usable[: settings.features_per_split])
    if (
        encoding.classes
        or settings.complexity
        or settings.max_depth >= MAX_JOINT_PATHS.bit_length()
    ):
        return None
    if (
        num_bins > MAX_JOINT_BINS
        or len(encoding.usable) > MAX_CODES_PER_TRY * num_candidates
    ):
        return None
    return num_bins << (settings.max_depth - 1)


@dataclass(frozen=True)
class SiblingFrontier:
    """A frontier grouped by ``parents``. ``turns`` marks each parent's smaller child (False for left, True for right).

    A root acts as its own parent. Histograms have shape (parents, channels, bins of all usable features).
    """

    frontier: Frontier
    parents: np.ndarray
    turns: np.ndarray
    parent_places: np.ndarray

    @classmethod
    def of(cls, trees: Trees, frontier: Frontier) -> SiblingFrontier:
        left_children = trees.nodes["left_child"]
        row_counts = trees.nodes["rows"]
        parent_ids = np.arange(len(left_children))
        split_nodes = np.flatnonzero(trees.nodes["gain"] > 0)
        parent_ids[left_children[split_nodes]] = parent_ids[
            left_children[split_nodes] + 1
        ] = split_nodes
        parents, parent_indices = np.unique(
            parent_ids[frontier.nodes], return_inverse=True
        )
        return cls(
            frontier,
            parents,
            2 * row_counts[left_children[parents]] > row_counts[parents],
            parent_indices,
        )

    @property
    def coding(self) -> EncodingSpec:
        return self.frontier.coding

    def tally(self, compressed_rows: CompressedRows) -> np.ndarray:
        """Compute the flattened histogram of the training rows that fall in a root or a smaller child."""
        routes = self.frontier.routes
        usable = self.coding.usable
        joint_rows = compressed_rows.joint(self.coding, max(routes.depth - 1, 0))
        bin_order = np.concatenate(
            [
                joint_rows.first_bins[code] + np.arange(self.coding.widths[code])
                for code in usable
            ]
        )
        direction_by_parent = dict(
            zip(self.parents.tolist(), self.turns.tolist(), strict=True)
        )
        histogram = np.zeros(
            (len(self.parents), self.frontier.channels, len(bin_order))
        )
        for tree, seed in enumerate(self.frontier.tree_seeds):
            tree_args = (
                routes,
                tree,
                compressed_rows.copies(
                    seed if self.frontier.settings.bootstrap else None
                ),
            )
            bins, path_by_node = (
                joint_rows.tally_children(*tree_args, direction_by_parent)
                if routes.depth
                else joint_rows.tally(*tree_args)
            )
            histogram[self.parents.searchsorted(list(path_by_node))] = bins[
                bin_order
            ].T[list(path_by_node.values())]
        return histogram.ravel()

    def completed(
        self,
        partial_histograms: np.ndarray,
        previous_level: tuple[np.ndarray, np.ndarray] | None,
    ) -> np.ndarray:
        """Derive the histograms of all frontier nodes by subtraction, given the previous level's (nodes, histograms)."""
        frontier = self.frontier
        parents = self.parents[self.parent_places]
        histograms = partial_histograms.reshape(
            len(self.parents), frontier.channels, -1
        )[self.parent_places]
        if previous_level:
            is_larger = (
                frontier.nodes
                != frontier.routes.left_children[parents]
                + self.turns[self.parent_places]
            )
            parent_hists = previous_level[1][
                previous_level[0].searchsorted(parents[is_larger])
            ]
            sibling_hists = parent_hists - histograms[is_larger]
            sibling_hists[:, 1] *= (sibling_hists[:, 0] > 0) & (
                abs(sibling_hists[:, 1]) > _ROUNDING_TOLERANCE * abs(parent_hists[:, 1])
            )
            histograms[is_larger] = sibling_hists
        return histograms

    def as_tried(self, histograms: np.ndarray) -> np.ndarray:
        """Select the candidate features from completed histograms, in the layout of ``Frontier.tally``."""
        (candidates, _, column_offsets, num_columns), usable = (
            self.frontier.layout(),
            self.coding.usable,
        )
        bin_offsets = np.zeros_like(self.coding.widths)
        widths = self.coding.widths[candidates].ravel()
        bin_offsets[usable] = (
            self.coding.widths[usable].cumsum() - self.coding.widths[usable]
        )
        nodes = np.tile(np.arange(len(histograms)), len(candidates)).repeat(widths)
        return histograms[
            nodes,
            :,
            np.arange(num_columns)
            + (bin_offsets[candidates] - column_offsets).repeat(widths),
        ].T.ravel()
