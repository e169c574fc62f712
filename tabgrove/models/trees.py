"""Fitted decision trees stored as flat arrays and batched for vectorised traversal within a task."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np

from tabgrove.models.sampling import splitmix64
from tabgrove.models.settings import ForestSettings

# Statistics of the sampled rows in a node: row count, mean label and sum of squared errors.
SUMMARY_DTYPE = np.dtype([("rows", "f8"), ("mean", "f8"), ("error", "f8")])
NODE_DTYPE = np.dtype(
    [
        ("tree", "i4"),
        ("depth", "i4"),
        ("seed", "u8"),
        *SUMMARY_DTYPE.descr,
        ("gain", "f8"),
        ("code", "i2"),
        ("bitset", "i4"),
        ("left_child", "i4"),
    ]
)
SPLIT_DTYPE = np.dtype(
    [
        ("gain", "f8"),
        ("code", "i2"),
        ("bitset", "i4"),
        ("whole", SUMMARY_DTYPE),
        ("left", SUMMARY_DTYPE),
        ("right", SUMMARY_DTYPE),
    ]
)
NO_BITSET = np.iinfo(np.int32).max

# Maps (start nodes, flat array of encoded features, row offsets into that array) to the leaves the rows reach.
TraversalFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values.flat[indices]`` without the cost of bounds checking. The indices must be in range."""
    return values.take(indices, mode="wrap")


class Splits(NamedTuple):
    """One ``SPLIT_DTYPE`` record per evaluated node, and the byte buffer that holds their bitsets."""

    records: np.ndarray
    bitsets: np.ndarray


class RoutingTable(NamedTuple):
    """The arrays of a tree batch that are needed to route rows to leaves."""

    tested: np.ndarray
    bitset_starts: np.ndarray
    left_children: np.ndarray
    bitsets: np.ndarray
    depth: int

    def descent(self) -> TraversalFn:
        """Unpack the routing table into a traversal function for use inside a task."""
        split_features = self.tested.astype(np.intp)
        left_children = self.left_children.astype(np.intp)
        bit_offsets = self.bitset_starts.astype(np.intp) * 8
        bits = np.unpackbits(np.append(self.bitsets, np.uint8(0)))

        def traverse(
            nodes: np.ndarray, codes: np.ndarray, row_offsets: np.ndarray
        ) -> np.ndarray:
            for _ in range(self.depth):
                code_idx = gather(split_features, nodes)
                code_idx += row_offsets
                bit_idx = gather(bit_offsets, nodes)
                bit_idx += gather(codes, code_idx)
                nodes = gather(left_children, nodes)
                nodes += bits.take(bit_idx, mode="clip")
            return nodes

        return traverse


@dataclass(frozen=True)
class Trees:
    """Binary trees whose roots are the first ``count`` nodes; children always come after their parent.

    A split tests one encoded feature, ``code``. Its bitset starts at byte offset ``bitset`` in ``bitsets`` and has one
    bit per bin; a set bit routes to the right child, stored directly after the left. A leaf points past all bitsets,
    where every bit reads as 0, and is its own left child, so all rows can take the same number of steps.
    """

    nodes: np.ndarray
    count: int
    bitsets: np.ndarray

    @classmethod
    def planted(cls, seeds: np.ndarray) -> Trees:
        """Create a batch of untrained trees with one root per seed."""
        roots = np.zeros(len(seeds), NODE_DTYPE)
        roots["seed"] = seeds
        return cls.growing_from(roots)

    @classmethod
    def growing_from(cls, leaves: np.ndarray) -> Trees:
        """Create a batch whose roots are copies of the given leaves of other trees."""
        roots = leaves.copy()
        roots["tree"] = roots["left_child"] = np.arange(len(roots))
        roots["bitset"] = NO_BITSET
        return cls(roots, len(roots), np.zeros(0, np.uint8))

    @property
    def roots(self) -> np.ndarray:
        return self.nodes[: self.count]

    def routes(self) -> RoutingTable:
        """Build the routing table that a task needs to assign rows to leaves."""
        columns = (self.nodes[name].copy() for name in ("code", "bitset", "left_child"))
        return RoutingTable(
            *columns,
            self.bitsets,
            int(self.nodes["depth"][self.nodes["gain"] > 0].max(initial=-1)) + 1,
        )

    @cached_property
    def descend(self) -> TraversalFn:
        return self.routes().descent()

    def leaves(self, codes: np.ndarray) -> np.ndarray:
        """Return the leaf index of every row in every tree, with shape (trees, rows)."""
        roots = np.arange(self.count)[:, None].repeat(len(codes), axis=1)
        return self.descend(
            roots, codes.astype(np.intp), np.arange(len(codes)) * codes.shape[1]
        )

    def may_split(self, settings: ForestSettings) -> np.ndarray:
        """Return a mask of the nodes that meet the depth, size and impurity criteria for splitting."""
        nodes = self.nodes
        sample_size, root_error = (
            self.roots[name][nodes["tree"]] for name in ("rows", "error")
        )
        return (
            (nodes["depth"] < settings.max_depth)
            & (
                nodes["rows"]
                >= max(settings.min_split_rows, 2 * settings.min_leaf_rows)
            )
            & (
                nodes["rows"]
                >= max(settings.min_split_fraction, 2 * settings.min_leaf_fraction)
                * sample_size
            )
            & (nodes["error"] > 0)
            & (
                nodes["error"]
                >= (settings.complexity * root_error if settings.complexity else 0)
            )
        )

    def split(self, node_ids: np.ndarray, splits: Splits) -> Trees:
        """Return a new batch with the best split applied to each node in ``node_ids`` that has one."""
        if len(self.bitsets) + len(splits.bitsets) >= NO_BITSET:
            raise ValueError(
                "The trees hold too many sets of levels; lower the depth or raise the leaf size."
            )
        has_split = splits.records["gain"] > 0
        parents = node_ids[has_split]
        best_splits = splits.records[has_split]
        best_splits["bitset"] += len(self.bitsets)
        first_child = len(self.nodes)
        nodes = np.concatenate([self.nodes, self.nodes[parents].repeat(2)])

        children = nodes[first_child:]
        children["depth"] += 1
        children["seed"] = splitmix64(
            children["seed"] + np.arange(len(children), dtype=np.uint64) % 2
        )
        children["left_child"] = np.arange(first_child, len(nodes))
        for name in SUMMARY_DTYPE.names:
            nodes[name][node_ids] = splits.records["whole"][name]
            children[name][0::2], children[name][1::2] = (
                best_splits["left"][name],
                best_splits["right"][name],
            )
        for name in ("gain", "code", "bitset"):
            nodes[name][parents] = best_splits[name]
        nodes["left_child"][parents] = children["left_child"][0::2]
        return replace(
            self, nodes=nodes, bitsets=np.concatenate([self.bitsets, splits.bitsets])
        )

    def keeping(self, split_mask: np.ndarray) -> Trees:
        """Return a new batch with every branch pruned at its first node that is not set in ``split_mask``."""
        nodes = self.nodes.copy()
        is_internal = np.zeros(len(nodes), bool)
        level = np.arange(self.count)
        while len(level := level[split_mask[level] & (nodes["gain"][level] > 0)]):
            is_internal[level] = True
            level = np.concatenate(
                [nodes["left_child"][level], nodes["left_child"][level] + 1]
            )
        nodes["gain"][~is_internal], nodes["bitset"][~is_internal] = 0, NO_BITSET
        nodes["left_child"][~is_internal] = np.flatnonzero(~is_internal)
        return replace(self, nodes=nodes)

    def pruned(self, complexity: float) -> Trees:
        """Apply cost-complexity pruning: a subtree must gain at least ``complexity`` times the root's error per split."""
        nodes = self.nodes
        net_gain = nodes["gain"] - complexity * self.roots["error"][nodes["tree"]]
        for depth in reversed(range(nodes["depth"].max())):
            parents = np.flatnonzero((nodes["depth"] == depth) & (nodes["gain"] > 0))
            left = nodes["left_child"][parents]
            net_gain[parents] += net_gain[left].clip(min=0) + net_gain[left + 1].clip(
                min=0
            )
        return self.keeping(net_gain >= 0)
