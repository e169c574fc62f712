"""Task-side logic for one level of tree growth: aggregate rows into histograms and find the best splits."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np

from tabgrove.models.binning import SplitType
from tabgrove.models.joint import JointBinnedRows
from tabgrove.models.sampling import paired_counts, splitmix64
from tabgrove.models.settings import ForestSettings
from tabgrove.models.slabs import PAIRS_PER_CHUNK, chunks
from tabgrove.models.trees import (
    SPLIT_DTYPE,
    SUMMARY_DTYPE,
    RoutingTable,
    Splits,
    Trees,
    gather,
)

# Gains within this ratio of the best are treated as ties, so summation order cannot affect the chosen split.
TIE_THRESHOLD = 1 - 1e-9
# Relative differences between means below this tolerance are treated as floating-point error.
GAIN_TOLERANCE = 1e-10
# Joint binning pays off with many rows, few bins, few nodes x channels per tree, and many candidate codes per node.
MIN_JOINT_ROWS = 20_000
MAX_JOINT_BINS = 1024
MAX_JOINT_PATHS = 256
MAX_CODES_PER_TRY = 6
# Maximum number of (tree, run) bootstrap counts that a task caches for reuse across folds.
MAX_CACHED_BOOTSTRAP_COUNTS = 8_000_000
# Up to this depth, same-seed trees mostly share splits across folds. A task caches this many node histograms.
MAX_SHARED_DEPTH, MAX_SHARED_NODES = 4, 20_000


@dataclass(frozen=True)
class CompressedRows:
    """Run-length encoded training rows: consecutive rows with the same codes and label are stored once.

    The data is shared across folds. Each fold subtracts its ``held_out`` rows from the full bootstrap counts.
    """

    hashes: np.ndarray
    starts: np.ndarray | None
    codes: np.ndarray
    labels: np.ndarray
    held_out: tuple[np.ndarray, np.ndarray] | None = None
    fold: int | None = None
    _copies: dict = field(default_factory=dict)
    _joint: dict = field(default_factory=dict)
    node_tallies: dict = field(default_factory=dict)

    @classmethod
    def of(
        cls, hashes: np.ndarray, codes: np.ndarray, labels: np.ndarray
    ) -> CompressedRows:
        """Build an instance, run-length encoding the rows only if that at least halves the row count."""
        is_boundary = (codes[1:] != codes[:-1]).any(axis=1) | (
            labels[1:] != labels[:-1]
        )
        starts = np.flatnonzero(np.append(True, is_boundary))
        if 2 * len(starts) > len(hashes):
            return cls(hashes, None, codes, labels)
        return cls(hashes, starts, codes[starts], labels[starts])

    def without(self, rows: np.ndarray, fold: int | None = None) -> CompressedRows:
        """Return a view with ``rows`` held out. Forests that pass the same ``fold`` share cached bootstrap counts."""
        run_ids = (
            rows
            if self.starts is None
            else self.starts.searchsorted(rows, side="right") - 1
        )
        return replace(
            self,
            held_out=(run_ids, self.hashes[rows]) if len(rows) else None,
            fold=fold,
        )

    def parted(self) -> tuple[CompressedRows, CompressedRows]:
        """Return the full dataset and the held-out subset."""
        run_ids, hashes = self.held_out
        return replace(self, held_out=None), CompressedRows.of(
            hashes, self.codes.take(run_ids, axis=0), self.labels[run_ids]
        )

    def copies(self, seed: np.uint64 | None) -> np.ndarray:
        """Return one tree's bootstrap count for each run. Without a seed, every row counts once."""
        if not self.held_out:
            return self._of_all_rows(seed)
        if (counts := self._copies.get((seed, self.fold))) is None:
            (run_ids, hashes), counts = self.held_out, self.kept_copies(seed).copy()
            np.subtract.at(
                counts,
                run_ids,
                _draw_bootstrap_counts(seed, hashes).astype(counts.dtype),
            )
            # Caching is only worth the memory when there are fewer runs than held-out rows.
            if self.fold is not None and len(counts) < len(run_ids):
                self._keep((seed, self.fold), counts)
        return counts

    def kept_copies(self, seed: np.uint64 | None) -> np.ndarray:
        """Return the bootstrap counts with no rows held out, caching them for reuse across folds."""
        return self._keep(seed, self._of_all_rows(seed))

    def _keep(self, key: Hashable, copies: np.ndarray) -> np.ndarray:
        if len(self._copies) * len(copies) < MAX_CACHED_BOOTSTRAP_COUNTS:
            self._copies[key] = copies
        return copies

    def _of_all_rows(self, seed: np.uint64 | None) -> np.ndarray:
        if (counts := self._copies.get(seed)) is None:
            counts = _draw_bootstrap_counts(seed, self.hashes)
            counts = (
                counts
                if self.starts is None
                else np.add.reduceat(counts, self.starts, dtype=np.int32)
            )
        return counts

    def joint(self, encoding: EncodingSpec, depth: int) -> JointBinnedRows:
        """Return the jointly binned runs, cached and shared by all trees of the same depth."""
        if depth not in self._joint:
            widths = {int(code): int(encoding.widths[code]) for code in encoding.usable}
            self._joint[depth] = JointBinnedRows(
                self.codes, self.labels, widths, int(encoding.classes), depth
            )
        return self._joint[depth]


def _draw_bootstrap_counts(seed: np.uint64 | None, hashes: np.ndarray) -> np.ndarray:
    if seed is None:
        return np.ones(len(hashes), np.uint8)
    return np.concatenate(
        [
            paired_counts(seed, hashes[chunk])
            for chunk in chunks(len(hashes), 2 * PAIRS_PER_CHUNK)
        ]
    )


class Placed(NamedTuple):
    """Row ``codes`` and ``labels``, plus the row index, bootstrap count and node of each sampled (row, tree) pair."""

    codes: np.ndarray
    labels: np.ndarray
    rows: np.ndarray
    counts: np.ndarray
    nodes: np.ndarray


class EncodingSpec(NamedTuple):
    """Shape of the encoded features, the codes trees may split on, and the number of classes (0 for regression)."""

    widths: np.ndarray
    cuts: np.ndarray
    input_counts: np.ndarray
    usable: np.ndarray
    classes: int


class HistogramLayout(NamedTuple):
    """For each (candidate, node): the candidate code, a bitmask of its sampled inputs, and its column offset."""

    tried: np.ndarray
    drawn: np.ndarray
    first_columns: np.ndarray
    columns: int


@dataclass(frozen=True)
class Frontier:
    """The nodes in a tree batch that are still to be split.

    The histogram has one column per bin of each node's candidate codes. Its rows (channels) are the class counts
    for classification, or the count, sum and, when pruning, sum of squares for regression. Histograms are
    additive across training rows, so the work can be distributed over any number of tasks.
    """

    settings: ForestSettings
    coding: EncodingSpec
    tree_seeds: np.ndarray
    routes: RoutingTable
    nodes: np.ndarray
    node_seeds: np.ndarray
    sample_rows: np.ndarray

    @classmethod
    def of(
        cls,
        trees: Trees,
        active_mask: np.ndarray,
        settings: ForestSettings,
        encoding: EncodingSpec,
    ) -> Frontier | None:
        """Build a frontier from the nodes selected by ``active_mask``, or return None if there are none."""
        nodes = np.flatnonzero(active_mask)
        seeds = trees.nodes["seed"]
        if not len(nodes):
            return None
        sample_sizes = trees.roots["rows"][trees.nodes["tree"][nodes]]
        return cls(
            settings,
            encoding,
            seeds[: trees.count].copy(),
            trees.routes(),
            nodes,
            seeds[nodes],
            sample_sizes,
        )

    @property
    def channels(self) -> int:
        """Number of histogram rows."""
        return self.coding.classes or (3 if self.settings.complexity else 2)

    @property
    def expected_cells(self) -> float:
        """Estimated number of histogram cells."""
        usable = self.coding.usable
        num_candidates = len(usable[: self.settings.features_per_split])
        return (
            len(self.nodes)
            * num_candidates
            * self.coding.widths[usable].mean()
            * self.channels
        )

    def layout(self) -> HistogramLayout:
        """Sample each node's input features and assign histogram columns to the codes that contain them."""
        usable = self.coding.usable
        max_features = self.settings.features_per_split
        counts = self.coding.input_counts[usable]
        input_offsets = counts.cumsum() - counts
        index_in_code = np.arange(counts.sum()) - input_offsets.repeat(counts)

        # Each node assigns every input a random key and selects the smallest. Codes are ordered by their minimum key.
        random_keys = splitmix64(
            self.node_seeds[:, None] ^ splitmix64(np.arange(counts.sum()))
        )
        selected = random_keys <= np.sort(random_keys, axis=1)[:, :max_features][:, -1:]
        masks = np.add.reduceat(selected << index_in_code, input_offsets, axis=1)
        order = np.minimum.reduceat(random_keys, input_offsets, axis=1).argsort(axis=1)[
            :, :max_features
        ]

        candidates = np.ascontiguousarray(usable[order].T)
        widths = self.coding.widths[candidates]
        offsets = widths.cumsum().reshape(widths.shape) - widths
        return HistogramLayout(
            candidates,
            np.take_along_axis(masks, order, axis=1).T,
            offsets,
            int(widths.sum()),
        )

    def tally(self, runs: CompressedRows) -> np.ndarray:
        """Compute the flattened histogram of the given training rows."""
        tree_weights = (
            runs.copies(seed if self.settings.bootstrap else None)
            for seed in self.tree_seeds
        )
        if len(runs.labels) >= MIN_JOINT_ROWS and self._suits_joint_codes():
            if (
                runs.held_out
                and self.coding.classes
                and self.routes.depth <= MAX_SHARED_DEPTH
            ):
                all_runs, held_out = runs.parted()
                return self._tally_shared_nodes(all_runs) - self.tally(held_out)
            return self._tally_jointly(
                runs.joint(self.coding, self.routes.depth), tree_weights
            )
        traverse = self.routes.descent()
        weights = np.array(list(tree_weights))

        def assign_nodes(chunk: slice) -> Placed:
            codes = runs.codes[chunk]
            row_weights = np.ascontiguousarray(weights[:, chunk].T)
            in_bag = np.flatnonzero(row_weights > 0)
            rows = in_bag // len(weights)
            nodes = traverse(
                in_bag - rows * len(weights),
                codes.astype(np.intp),
                rows * codes.shape[1],
            )
            return Placed(
                codes,
                runs.labels[chunk],
                rows,
                gather(row_weights, in_bag).astype(float),
                nodes,
            )

        return self.tally_placed(map(assign_nodes, chunks(len(runs.labels))))

    def tally_placed(self, samples: Iterable[Placed]) -> np.ndarray:
        """Compute the flattened histogram of sampled rows that are already assigned to nodes."""
        candidates, _, offsets, num_columns = self.layout()
        histogram = np.zeros(self.channels * num_columns)
        node_positions = np.full(len(self.routes.tested), -1)
        node_positions[self.nodes] = np.arange(len(self.nodes))

        for codes, labels, rows, counts, nodes in samples:
            codes, row_starts, positions = (
                codes.astype(np.intp),
                rows * codes.shape[1],
                gather(node_positions, nodes),
            )
            # Rows in finished leaves must not contribute. When there are few, zeroing is cheaper than filtering.
            counts = counts * (positions >= 0)
            if np.count_nonzero(positions < 0) > len(positions) / 5:
                active = np.flatnonzero(positions >= 0)
                positions, rows, row_starts, counts = (
                    gather(values, active)
                    for values in (positions, rows, row_starts, counts)
                )

            if self.coding.classes:
                # Offset each row's bins into its class channel so that one scatter-add covers all classes.
                codes += labels.astype(np.intp)[:, None] * num_columns
                channel_values = [counts]
            else:
                channel_values = [
                    counts * gather(labels**power, rows)
                    for power in range(self.channels)
                ]
            for code, offset in zip(candidates, offsets, strict=True):
                column = gather(codes, gather(code, positions) + row_starts)
                column += gather(offset, positions)
                for channel, increments in enumerate(channel_values):
                    np.add.at(histogram[channel * num_columns :], column, increments)
        return histogram

    def _suits_joint_codes(self) -> bool:
        usable = self.coding.usable
        return (
            not self.settings.complexity
            and int(self.channels) * 2**self.routes.depth <= MAX_JOINT_PATHS
            and self.coding.widths[usable].sum() <= MAX_JOINT_BINS
            and len(usable)
            <= MAX_CODES_PER_TRY * len(usable[: self.settings.features_per_split])
        )

    def _tally_jointly(
        self, rows: JointBinnedRows, tree_weights: Iterable[np.ndarray]
    ) -> np.ndarray:
        (trees, paths), histograms = np.zeros((2, len(self.routes.tested)), np.intp), []
        for tree, weights in enumerate(tree_weights):
            bins, path_by_node = rows.tally(self.routes, tree, weights)
            trees[list(path_by_node)], paths[list(path_by_node)] = tree, list(
                path_by_node.values()
            )
            histograms.append(bins)
        candidates, _, offsets, num_columns = self.layout()
        widths = self.coding.widths[candidates].ravel()
        nodes = np.tile(self.nodes, len(candidates)).repeat(widths)
        bins = np.arange(num_columns) + (rows.first_bins[candidates] - offsets).repeat(
            widths
        )
        return np.array(histograms)[trees[nodes], bins, :, paths[nodes]].T.ravel()

    def _tally_shared_nodes(self, runs: CompressedRows) -> np.ndarray:
        """Compute class counts over all rows, reusing cached counts for nodes with the same path in another fold."""
        (candidates, _, offsets, num_columns), num_classes = (
            self.layout(),
            self.coding.classes,
        )
        histogram = np.zeros((num_columns, num_classes))
        joint_rows = runs.joint(self.coding, self.routes.depth)
        for position, seed, decision_path, branches in self._ways():
            codes = candidates[:, position].tolist()
            if (
                class_counts := runs.node_tallies.get(
                    key := (seed, decision_path, *codes)
                )
            ) is None:
                node_rows = joint_rows.members(self.routes, branches)
                class_counts = []
                node_codes = runs.codes.take(node_rows, axis=0)
                labels = gather(runs.labels, node_rows).astype(np.intp)
                weights = gather(runs.kept_copies(seed), node_rows).astype(float)
                for code in codes:
                    cells = node_codes[:, code].astype(np.intp) * num_classes + labels
                    class_counts.append(
                        np.bincount(
                            cells, weights, self.coding.widths[code] * num_classes
                        ).reshape(-1, num_classes)
                    )
                if len(runs.node_tallies) < MAX_SHARED_NODES:
                    runs.node_tallies[key] = class_counts
            for offset, bins in zip(
                offsets[:, position].tolist(), class_counts, strict=True
            ):
                histogram[offset : offset + len(bins)] = bins
        return histogram.T.ravel()

    def _ways(self) -> Iterator[tuple[int, np.uint64 | None, tuple, dict[int, int]]]:
        """Yield each frontier node's position, bootstrap seed, decision path, and branch taken at each ancestor."""
        split_codes, starts, left_children, widths = (
            array.tolist() for array in (*self.routes[:3], self.coding.widths)
        )
        positions = {node: i for i, node in enumerate(self.nodes.tolist())}
        bitsets = self.routes.bitsets.tobytes()
        seeds = (
            self.tree_seeds
            if self.settings.bootstrap
            else [None] * len(self.tree_seeds)
        )
        stack = [(root, seed, (), {}) for root, seed in enumerate(seeds)]
        while stack:
            node, seed, path, branches = stack.pop()
            if node in positions:
                yield positions[node], seed, path, branches
            elif left_children[node] != node:
                split = (
                    split_codes[node],
                    bitsets[
                        starts[node] : starts[node] + -(-widths[split_codes[node]] // 8)
                    ],
                )
                stack += [
                    (
                        left_children[node] + branch,
                        seed,
                        (*path, *split, branch),
                        branches | {node: branch},
                    )
                    for branch in (0, 1)
                ]

    def best_splits(self, histogram: np.ndarray) -> Splits:
        """Find each node's best split from the fully aggregated histogram. A gain of 0 means no valid split."""
        candidates, input_masks, offsets, _ = self.layout()
        histogram = histogram.reshape(self.channels, -1)
        gains = np.zeros(candidates.shape)
        right_masks = []
        parent_stats, left_stats = np.zeros((2, self.channels, *candidates.shape))
        for code in np.unique(candidates):
            slots, nodes = index = np.nonzero(candidates == code)
            bins = histogram.take(
                offsets[index] + np.arange(self.coding.widths[code])[:, None], axis=1
            )
            result = self._best_cuts(
                bins,
                self.coding.cuts[code],
                input_masks[index],
                self.sample_rows[nodes],
            )
            (
                gains[index],
                goes_right,
                parent_stats[:, slots, nodes],
                left_stats[:, slots, nodes],
            ) = result
            right_masks.append((slots, nodes, goes_right))

        best = _argmax_with_tolerance(gains), np.arange(len(self.nodes))
        parent = parent_stats[:, *best]
        left = left_stats[:, *best]
        splits = np.zeros(len(self.nodes), SPLIT_DTYPE)
        splits["gain"], splits["code"] = gains[best], candidates[best]
        splits["whole"], splits["left"], splits["right"] = map(
            self._summary, (parent, left, parent - left)
        )

        bitsets = np.zeros(0, np.uint8)
        for slots, nodes, goes_right in right_masks:
            selected = (best[0][nodes] == slots) & (gains[slots, nodes] > 0)
            packed = np.packbits(goes_right.T[selected], axis=1)
            splits["bitset"][nodes[selected]] = (
                len(bitsets) + np.arange(len(packed)) * packed.shape[1]
            )
            bitsets = np.append(bitsets, packed)
        return Splits(splits, bitsets)

    def _best_cuts(
        self,
        bins: np.ndarray,
        kind: SplitType,
        input_masks: np.ndarray,
        sample_sizes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's best gain, right-bin mask, and parent and left statistics for one code.

        ``bins`` has shape (channels, bins, nodes). Categorical levels are first sorted by mean label, so the optimal
        subset is a prefix. With more than two classes, the majority class's proportion is used instead of the mean.
        """
        node_ids = np.arange(bins.shape[2])
        bin_ids = np.arange(bins.shape[1])[:, None]
        if kind == SplitType.ANY_SET:
            counts, sums = self._moments(bins)
            dominant_sums = sums[sums.sum(axis=1).argmax(axis=0), :, node_ids].T
            order = np.where(
                counts > 0, dominant_sums / np.maximum(counts, 1), np.inf
            ).argsort(axis=0, kind="stable")
            bins = bins[:, order, node_ids]
            counts = counts[order, node_ids]
        parent = bins.sum(axis=1, keepdims=True)
        left = parent - bins if kind == SplitType.ONE_BIN else bins.cumsum(axis=1)
        eligible = (
            input_masks >> bin_ids if kind == SplitType.ONE_BIN else input_masks
        ) & 1
        gains = self._gains(parent, left, sample_sizes) * eligible
        best_bin = _argmax_with_tolerance(gains)

        goes_right = (
            bin_ids == best_bin if kind == SplitType.ONE_BIN else bin_ids > best_bin
        )
        if kind == SplitType.ANY_SET:
            # Route levels unseen at this node to the larger child.
            goes_right &= (counts > 0) | (
                2 * (counts * goes_right).sum(axis=0) > counts.sum(axis=0)
            )
            goes_right[order, node_ids] = goes_right.copy()
        return (
            gains[best_bin, node_ids],
            goes_right,
            parent[:, 0],
            left[:, best_bin, node_ids],
        )

    def _gains(
        self, parent: np.ndarray, left: np.ndarray, sample_sizes: np.ndarray
    ) -> np.ndarray:
        """Compute the squared-error reduction of each candidate split, or 0 where the settings disallow it."""
        (node_rows, node_sums), (left_rows, left_sums) = self._moments(
            parent
        ), self._moments(left)
        right_rows = node_rows - left_rows
        node_means = node_sums / np.maximum(node_rows, 1)
        gains = np.square(left_sums - left_rows * node_means).sum(axis=0)
        gains *= node_rows / np.maximum(left_rows * right_rows, 1)
        # At the root, the tree's sample size is not recorded yet, so fall back to the node's row count.
        min_leaf = self.settings.min_leaf_fraction * np.maximum(sample_sizes, node_rows)
        return gains * (
            (
                np.minimum(left_rows, right_rows)
                >= np.maximum(min_leaf, self.settings.min_leaf_rows)
            )
            & (gains > node_rows * np.square(GAIN_TOLERANCE * node_means[0]))
            & (node_rows >= self.settings.min_split_rows)
        )

    def _moments(self, stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return row counts and label sums.

        Gini impurity equals the squared error of the class indicators, so one criterion covers classification and
        regression. With two classes, the second indicator alone gives exactly half the impurity.
        """
        if not self.coding.classes:
            return stats[0], stats[1:2]
        return stats.sum(axis=0), stats[1:] if self.coding.classes == 2 else stats

    def _summary(self, stats: np.ndarray) -> np.ndarray:
        counts, sums = self._moments(stats)
        if self.coding.classes:
            sum_squares = sums.sum(axis=0)
        else:
            sum_squares = stats[2] if self.settings.complexity else np.inf
        means = sums / counts.clip(min=1)
        summary = np.zeros(len(counts), SUMMARY_DTYPE)
        summary["rows"], summary["mean"], summary["error"] = (
            counts,
            means[0],
            sum_squares - (sums * means).sum(axis=0),
        )
        return summary


def _argmax_with_tolerance(gains: np.ndarray) -> np.ndarray:
    return (gains >= TIE_THRESHOLD * gains.max(axis=0)).argmax(axis=0)
