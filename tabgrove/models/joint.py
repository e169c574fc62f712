"""Task-side histogram aggregation for shallow trees over many rows, using few additions per row.

Codes with few distinct combinations are grouped into a *joint* code. Each row is accumulated once per joint code,
and per-code histograms are recovered as marginal sums. Node membership is a bitmap, so each byte routes eight rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import NamedTuple

import numpy as np

from tabgrove.models.slabs import PAIRS_PER_CHUNK, chunks
from tabgrove.models.trees import RoutingTable, gather

MAX_JOINT_CELLS = 2048


class _JointBins(NamedTuple):
    """A group of ``codes``, their ``bins`` in each combination, and each row's combination index (``cells``)."""

    codes: tuple[int, ...]
    bins: np.ndarray
    cells: np.ndarray

    def joined(
        self, code: int, column: np.ndarray, width: int, max_cells: int
    ) -> _JointBins | None:
        """Return the group extended with ``code``, or None if it would exceed ``max_cells`` combinations.

        A sample of the rows is checked first, which is often enough to exit early.
        """
        for rows in (
            slice(None, None, 1 + len(column) // (8 * max_cells)),
            slice(None),
        ):
            pairs = self.cells[rows] * width + column[rows]
            present = np.bincount(pairs) > 0
            if np.count_nonzero(present) > max_cells:
                return None
        prev_cells, new_bins = np.divmod(np.flatnonzero(present), width)
        return _JointBins(
            (*self.codes, code),
            np.vstack([self.bins[:, prev_cells], new_bins]),
            gather(present.cumsum() - 1, pairs),
        )


class JointBinnedRows:
    """Rows preprocessed for reuse by all trees of one depth. A node is identified by its *path*, one bit per branch."""

    def __init__(
        self,
        codes: np.ndarray,
        labels: np.ndarray,
        widths: dict[int, int],
        classes: int,
        depth: int,
    ) -> None:
        self._depth = depth
        self._classes = classes
        self._rows = len(labels)
        columns = np.ascontiguousarray(codes.T)
        groups = []
        max_cells = max(
            1, min(MAX_JOINT_CELLS, len(labels) // (max(classes, 2) << depth))
        )
        for code in sorted(widths, key=widths.get):
            for i, group in enumerate(groups):
                if extended := group.joined(
                    code, columns[code], widths[code], max_cells
                ):
                    groups[i] = extended
                    break
            else:
                groups.append(
                    _JointBins(
                        (code,),
                        np.arange(widths[code])[None],
                        columns[code].astype(np.intp),
                    )
                )

        self.first_bins = np.zeros(len(columns), np.intp)
        bin_offset = 0
        self._margins = []
        for group in groups:
            for code in group.codes:
                self.first_bins[code], bin_offset = (
                    bin_offset,
                    bin_offset + widths[code],
                )
            indicators = [
                bins == np.arange(widths[code])[:, None]
                for code, bins in zip(*group[:2], strict=True)
            ]
            self._margins.append(np.concatenate(indicators).astype(float))
        class_offsets = labels.astype(np.intp) if classes else 0
        self._cells = [
            (group.cells * max(classes, 1) + class_offsets) << depth for group in groups
        ]
        # Store each row's count and label as one complex number so that a single addition accumulates both.
        self._amounts = None if classes else 1 + 1j * labels
        self._everything = np.packbits(np.ones(len(labels), bool))
        self._at_least = {
            code: [
                np.packbits(columns[code] >= threshold)
                for threshold in range(widths[code])
            ]
            for code in widths
        }

    def tally(
        self, routes: RoutingTable, root: int, weights: np.ndarray
    ) -> tuple[np.ndarray, dict[int, int]]:
        """Return one tree's histogram, shaped (bins, channels, paths), and the path of each of its deepest nodes."""
        paths, level = self._paths(routes, root)
        return self._bins(paths, weights, chunks(self._rows, PAIRS_PER_CHUNK)), {
            node: path for node, path, _ in level
        }

    def tally_children(
        self,
        routes: RoutingTable,
        root: int,
        weights: np.ndarray,
        branches: Mapping[int, int],
    ) -> tuple[np.ndarray, dict[int, int]]:
        """Like ``tally``, but only for rows that follow the branch (0 or 1) in ``branches`` at their deepest node."""
        (paths, level), selected = self._paths(routes, root), np.zeros_like(
            self._everything
        )
        level = [entry for entry in level if entry[0] in branches]
        for node, _, node_bitmap in level:
            right = self._answers(routes, node)
            selected |= node_bitmap & (right if branches[node] else ~right)
        rows = np.flatnonzero(
            np.unpackbits(selected, count=self._rows).view(bool) & (weights > 0)
        )
        row_chunks = (rows[chunk] for chunk in chunks(len(rows), PAIRS_PER_CHUNK))
        return self._bins(paths, weights, row_chunks), {
            node: path for node, path, _ in level
        }

    def members(self, routes: RoutingTable, branches: Mapping[int, int]) -> np.ndarray:
        """Return the indices of rows that follow the given branch (0 or 1) at every node in ``branches``."""
        masks = (
            self._answers(routes, node) if branch else ~self._answers(routes, node)
            for node, branch in branches.items()
        )
        bitmap = reduce(np.bitwise_and, masks, self._everything)
        return np.flatnonzero(np.unpackbits(bitmap, count=self._rows).view(bool))

    def _bins(
        self,
        paths: np.ndarray,
        weights: np.ndarray,
        row_chunks: Iterable[slice | np.ndarray],
    ) -> np.ndarray:
        cell_stride = max(self._classes, 1) << self._depth
        dtype = float if self._classes else complex
        totals = [
            np.zeros(margins.shape[1] * cell_stride, dtype) for margins in self._margins
        ]
        for rows in row_chunks:
            row_paths = paths[rows].astype(np.intp)
            increments = weights[rows].astype(dtype)
            if not self._classes:
                increments *= self._amounts[rows]
            for total, cells in zip(totals, self._cells, strict=True):
                np.add.at(total, cells[rows] + row_paths, increments)
        pairs = zip(self._margins, totals, strict=True)
        bins = np.concatenate(
            [
                margins @ total.view(float).reshape(margins.shape[1], -1)
                for margins, total in pairs
            ]
        )
        if self._classes:
            return bins.reshape(len(bins), self._classes, -1)
        return bins.reshape(len(bins), -1, 2).swapaxes(1, 2)

    def _paths(
        self, routes: RoutingTable, root: int
    ) -> tuple[np.ndarray, list[tuple[int, int, np.ndarray]]]:
        """Return each row's path, and a (node, path, row bitmap) tuple for each of the deepest nodes.

        Rows that reach a leaf early are padded with left branches, so their path matches none of those nodes.
        """
        paths = np.zeros(self._rows, np.uint8)
        level = [(root, 0, self._everything)]
        for _ in range(self._depth):
            goes_right = np.zeros_like(self._everything)
            children = []
            for node, path, node_bitmap in level:
                if (left_child := int(routes.left_children[node])) != node:
                    right = node_bitmap & self._answers(routes, node)
                    goes_right |= right
                    children += [
                        (left_child, 2 * path, node_bitmap ^ right),
                        (left_child + 1, 2 * path + 1, right),
                    ]
            paths += paths
            paths += np.unpackbits(goes_right, count=self._rows)
            level = children
        return paths, level

    def _answers(self, routes: RoutingTable, node: int) -> np.ndarray:
        """Return the bitmap of rows that a split sends right, by XORing threshold bitmaps where the side changes."""
        threshold_bitmaps = self._at_least[routes.tested[node]]
        sides = [
            0,
            *np.unpackbits(
                routes.bitsets[routes.bitset_starts[node] :],
                count=len(threshold_bitmaps),
            ).tolist(),
        ]
        return reduce(
            np.bitwise_xor,
            (
                bitmap
                for i, bitmap in enumerate(threshold_bitmaps)
                if sides[i] != sides[i + 1]
            ),
        )
