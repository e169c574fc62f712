"""Merkle manifests for datasets: a root hash that commits to every record, plus per-record inclusion proofs.

Each group of records has its own tree, and the group roots (subroots) are the leaves of a top-level tree. Each parent
is the SHA-256 of its two children's concatenated hex digests. An unpaired last node is hashed on its own.

Trees are stored as node rows with parent pointers. A recursive CTE follows these pointers from each leaf to the root,
collecting the sibling hashes and folding them into a running hash.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftright,
    struct,
    when,
)

from tabgrove.llm import frames
from tabgrove.operators.ordering import with_row_numbers
from tabgrove.runtime import resolve_output_folder, pin
from tabgrove.sources.outputs import published, publishing, write_table

# Tree levels built per shuffle. A task holds 2 ** LEVELS_PER_PASS hashes at a time.
LEVELS_PER_PASS = 10
# All paths share the nodes near the root, so replicate those nodes per band of this many leaves to avoid join skew.
LEAVES_PER_BAND = 1 << 14
# Node IDs are ``_NODE_ID_STRIDE * first_leaf + level``. Subroots are at ``SUBROOT_LEVEL`` regardless of tree height.
SUBROOT_LEVEL = 64
_NODE_ID_STRIDE = 2 * SUBROOT_LEVEL

# Each path step is encoded as the sibling's side (L, R, or - for none) followed by its 32-byte hash.
_SIDE = "string(substr(step, 1, 1))"
_SIBLING = "lower(hex(substr(step, 2)))"
_HASH_FOLD_SQL = f"(hash, step) -> sha2(if({_SIDE} = 'L', {_SIBLING} || hash, hash || {_SIBLING}), 256)"
MERKLE_PROOF_SQL = f"""
WITH RECURSIVE climb (record, band, target, path, folded) MAX RECURSION LEVEL {_NODE_ID_STRIDE} AS (
    SELECT leaf.record, leaf.band, hop.target, hop.path, aggregate(hop.path, leaf.claimed, {_HASH_FOLD_SQL})
    FROM {{leaves}} AS leaf JOIN {{first_hops}} AS hop ON leaf.node = hop.node
    UNION ALL
    SELECT climb.record, climb.band, hop.target, climb.path || hop.path, aggregate(hop.path, climb.folded, {_HASH_FOLD_SQL})
    FROM climb JOIN {{later_hops}} AS hop ON climb.target = hop.node AND climb.band = hop.band
)
SELECT record, path, folded FROM climb WHERE target IS NULL LIMIT ALL
"""


def leaf_hash(*fields: Column | str) -> Column:
    """Return the SHA-256 of the fields, each encoded as ``<byte length>:<text>``, or as ``-`` if null."""
    strings = (
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    )
    encoded = (
        coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))
        for text in strings
    )
    return sha2(concat(*encoded), 256)


def fold_proof(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """Recompute the root from a leaf and its proof, so a record can be verified without the manifest.

    Returns null if the leaf or proof is null.
    """

    def hash_with_sibling(acc: Column, step: Column) -> Column:
        pair = when(step["side"] == "L", concat(step["sibling"], acc)).otherwise(
            concat(acc, step["sibling"])
        )
        return sha2(pair, 256)

    return aggregate(proof, leaf, hash_with_sibling)


@dataclass(frozen=True)
class Manifest:
    """A persisted Merkle manifest.

    Attributes:
        leaves: The input records, each with its ``leaf_node`` ID and its group's ``subroot``.
        nodes: One row per ``node``, with its ``hash``, ``parent``, ``sibling`` hash and ``side``, and leaf range.
    """

    leaves: DataFrame
    nodes: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, output: str) -> Manifest:
        """Load the latest manifest that ``build_manifest`` published under ``output``."""
        folder = published(spark, output)
        return cls(
            spark.read.parquet(f"{folder}/leaves"),
            spark.read.parquet(f"{folder}/nodes"),
        )

    def root(self) -> str | None:
        """Return the root hash, or ``None`` if the manifest is empty."""
        return self._top()[1]

    def prove(
        self, claimed: Column, leaves: DataFrame | None = None, levels_per_step: int = 8
    ) -> DataFrame:
        """Build inclusion proofs and verify the ``claimed`` hash of every leaf, or only of those in ``leaves``.

        Adds ``root``, ``proof`` (``side`` and ``sibling`` per level; ``sibling`` is empty for an unpaired node),
        ``folded_root`` (recomputed from the claimed hash) and ``verified`` (whether the roots match). A null claimed
        hash fails verification.

        Spark materializes all rows after each recursive step, so each step covers ``levels_per_step`` levels, which
        must be a power of two.
        """
        if levels_per_step.bit_count() != 1:
            raise ValueError("The levels per step must be a power of two.")
        root_node, root_hash = self._top()
        hops = self._hops(root_node, levels_per_step)
        bands_sql = f"explode(sequence(first_leaf DIV {LEAVES_PER_BAND}, last_leaf DIV {LEAVES_PER_BAND})) AS band"
        node = col("leaf_node")
        band = expr(f"leaf_node DIV {_NODE_ID_STRIDE * LEAVES_PER_BAND}")
        packed_leaves = frames.pack_columns(
            leaves or self.leaves, node=node, band=band, claimed=claimed.cast("string")
        )
        proofs = self.nodes.sparkSession.sql(
            MERKLE_PROOF_SQL,
            leaves=packed_leaves.withColumnRenamed(frames.ROW_STRUCT_COLUMN, "record"),
            first_hops=hops,
            later_hops=frames.join_side(
                hops.filter("level > 0").selectExpr("node", "target", "path", bands_sql)
            ),
        )
        output_cols = {
            "root": lit(root_hash).cast("string"),
            "proof": expr(
                f"transform(path, step -> struct({_SIDE} AS side, {_SIBLING} AS sibling))"
            ),
            "folded_root": col("folded"),
            "verified": col("folded").eqNullSafe(root_hash),
        }
        return frames.unpack_columns(
            proofs.withColumnRenamed("record", frames.ROW_STRUCT_COLUMN), output_cols
        )

    def differences(self, records: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the keys for which ``records``, with a ``leaf_hash`` in ``leaf``, differs from the manifest.

        Each row has the record counts in the manifest (``listed``), in ``records`` (``found``) and in both
        (``intact``), plus the ``change`` type: ``added``, ``missing`` or ``altered``. Unlike proofs, this also detects
        new records and changes in duplicate counts. Keys are compared null-safely. Identical data returns no rows.
        """

        def tag_origin(df: DataFrame, in_manifest: int) -> DataFrame:
            indicators = lit(in_manifest).alias("listed"), lit(1 - in_manifest).alias(
                "found"
            )
            return df.select(
                struct(*keys).alias(frames.ROW_STRUCT_COLUMN), "leaf", *indicators
            )

        sums = expr("sum(listed) AS listed"), expr("sum(found) AS found")
        hash_counts = (
            tag_origin(self.leaves, 1)
            .union(tag_origin(records, 0))
            .groupBy(frames.ROW_STRUCT_COLUMN, "leaf")
            .agg(*sums)
        )
        key_counts = hash_counts.groupBy(frames.ROW_STRUCT_COLUMN).agg(
            expr("sum(least(listed, found)) AS intact"), *sums
        )
        output_cols = {name: col(name) for name in ("listed", "found", "intact")}
        change = expr(
            "CASE WHEN listed = 0 THEN 'added' WHEN found = 0 THEN 'missing' ELSE 'altered' END"
        )
        return frames.unpack_columns(
            key_counts.filter("intact < greatest(listed, found)"),
            output_cols | {"change": change},
        )

    def _top(self) -> tuple[int, str | None]:
        return self.nodes.filter("parent IS NULL").select("node", "hash").first() or (
            0,
            None,
        )

    def _hops(self, root_node: int, levels: int) -> DataFrame:
        """Use pointer doubling to compute the ``path`` from a node to its ``target`` ancestor (null for the root)."""
        step_sql = "array(binary(side) || unhex(nvl(sibling, '')))"
        hops = self.nodes.selectExpr(
            "node",
            "level",
            "first_leaf",
            "last_leaf",
            f"nullif(parent, {root_node}L) AS target",
            f"if(parent IS NULL, array(), {step_sql}) AS path",
        )
        for i in range(levels.bit_length() - 1):
            lower_filter, upper_filter = (
                f"level >= {SUBROOT_LEVEL} OR level % {2 << i} = {offset}"
                for offset in (0, 1 << i)
            )
            next_hops = hops.filter(upper_filter).selectExpr(
                "node AS via", "target AS onward_target", "path AS onward_path"
            )
            joined = hops.filter(lower_filter).join(
                next_hops, expr("target = via"), "left"
            )
            path = expr("path || nvl(onward_path, array())")
            hops = joined.withColumns(
                {"target": col("onward_target"), "path": path}
            ).select(*hops.columns)
        return hops


def build_manifest(
    records: DataFrame, group: str, order: Sequence[str], output: str | None = None
) -> Manifest:
    """Build and persist a manifest from narrow records that have a ``leaf_hash`` in the ``leaf`` column.

    Groups are sorted by value (strings bytewise) and their leaves by ``order``, both ascending with nulls first. Ties
    are broken by leaf hash, and each duplicate row gets its own leaf. A single-record group uses that leaf as its
    subroot. Empty input produces a manifest with no nodes. Other columns are preserved in the leaves table;
    ``leaf_node`` and ``subroot`` are overwritten.

    Nodes and leaves are published atomically, so an interrupted rebuild leaves the previous manifest intact.
    """
    spark = records.sparkSession
    sort_keys = {
        "tree": struct(col(group).alias("value")),
        "key": struct(*order),
        "hash": col("leaf"),
    }
    packed = pin(
        frames.pack_columns(records, **sort_keys, copy=monotonically_increasing_id())
    )
    numbered = with_row_numbers(packed, ["tree", "key", "hash", "copy"])
    leaves = pin(
        numbered.selectExpr(
            frames.ROW_STRUCT_COLUMN, "tree", "hash", "position - 1 AS leaf"
        )
    )
    trees = pin(
        leaves.groupBy("tree").agg(
            expr("min(leaf) AS origin"), expr("count(*) AS width")
        )
    )
    num_groups, max_width = frames.collect_aggregates(trees, count("*"), F.max("width"))

    leaves_with_tree = frames.join_lookup(leaves, trees, ["tree"])
    base_nodes = leaves_with_tree.selectExpr(
        "*", "leaf - origin AS place", "leaf AS first_leaf", "leaf AS last_leaf"
    )
    lower_nodes, subroots = _build_levels(base_nodes, max_width or 1, 0, SUBROOT_LEVEL)
    ranked = with_row_numbers(subroots, ["first_leaf"]).selectExpr(
        "*", "0L origin", "total width", "position - 1 place"
    )
    root_level = SUBROOT_LEVEL + _tree_height(num_groups or 1)
    upper_nodes, root = _build_levels(
        ranked, num_groups or 1, SUBROOT_LEVEL, root_level
    )
    null_links = (
        "bigint(NULL) AS parent",
        "string(NULL) AS side",
        "string(NULL) AS sibling",
    )
    root = root.selectExpr(
        f"{root_level}L AS node", f"{root_level} AS level", "*", *null_links
    )

    tree_roots = pin(
        trees.join(
            subroots.selectExpr("first_leaf AS origin", "hash AS subroot"), "origin"
        )
    )
    node_id = expr(f"{_NODE_ID_STRIDE} * leaf + if(width = 1, {SUBROOT_LEVEL}, 0)")
    leaf_records = frames.unpack_columns(
        frames.join_lookup(leaves, tree_roots, ["tree"]),
        {"leaf_node": node_id, "subroot": col("subroot")},
    )
    with publishing(spark, resolve_output_folder(spark, output, "manifest")) as folder:
        nodes = write_table(
            reduce(DataFrame.unionByName, [*lower_nodes, *upper_nodes, root]),
            f"{folder}/nodes",
        )
        return Manifest(write_table(leaf_records, f"{folder}/leaves"), nodes)


def _tree_height(width: int) -> int:
    return (width - 1).bit_length()


def _build_levels(
    base_nodes: DataFrame, max_width: int, base_level: int, root_level: int
) -> tuple[list[DataFrame], DataFrame]:
    """Build trees bottom-up and return their non-root node rows and their roots.

    Each row of ``base_nodes`` is a node at ``base_level``, at index ``place`` of ``width`` nodes in tree ``origin``.
    """
    node_cols = ("first_leaf", "last_leaf", "hash")
    node_dfs = []
    roots = []
    for level_offset in range(0, _tree_height(max_width), LEVELS_PER_PASS):
        roots.append(base_nodes.filter("width = 1").select(*node_cols))
        subtrees = pin(_build_subtrees(base_nodes.filter("width > 1")))
        node_dfs.append(_node_rows(subtrees, base_level + level_offset, root_level))
        next_width_sql = f"shiftright(width - 1, {LEVELS_PER_PASS}) + 1 AS width"
        base_nodes = subtrees.selectExpr(
            "origin", next_width_sql, "tile AS place", "inline(element_at(levels, -1))"
        )
    return node_dfs, frames.coalesce_by_row_count(
        pin(reduce(DataFrame.union, [*roots, base_nodes.select(*node_cols)]))
    )


def _build_subtrees(base_nodes: DataFrame) -> DataFrame:
    """Group adjacent nodes into tiles and compute each tile's ``levels``, up to its subtree root."""
    children = "element_at(levels, -1)"
    left = f"{children}[2 * i]"
    right = f"get({children}, 2 * i + 1)"
    parents = f"""transform(sequence(0, int((size({children}) - 1) DIV 2)), i -> struct(
        {left}.first_leaf AS first_leaf,
        coalesce({right}.last_leaf, {left}.last_leaf) AS last_leaf,
        sha2(concat_ws('', {left}.hash, {right}.hash), 256) AS hash))"""
    initial = "CAST(array(run) AS array<array<struct<first_leaf: bigint, last_leaf: bigint, hash: string>>>)"
    passes = f"sequence(1, least({LEVELS_PER_PASS}, length(bin(width - 1))))"
    return (
        base_nodes.withColumn("tile", shiftright("place", LEVELS_PER_PASS))
        .groupBy("origin", "width", "tile")
        .agg(
            expr("sort_array(collect_list(struct(first_leaf, last_leaf, hash))) AS run")
        )
        .withColumn(
            "levels",
            expr(
                f"aggregate({passes}, {initial}, (levels, pass) -> levels || array({parents}))"
            ),
        )
        .drop("run")
    )


def _node_rows(subtrees: DataFrame, base_level: int, root_level: int) -> DataFrame:
    """Flatten subtrees to one row per node, excluding their roots, which are the input to the next pass."""
    parent_level = (
        f"if(shiftright(width - 1, up + 1) = 0, {root_level}, {base_level} + up + 1)"
    )
    node_sql = f"""struct(
        {_NODE_ID_STRIDE} * own.first_leaf + {base_level} + up AS node,
        {base_level} + up AS level,
        own.first_leaf AS first_leaf,
        own.last_leaf AS last_leaf,
        own.hash AS hash,
        {_NODE_ID_STRIDE} * run[i - i % 2].first_leaf + {parent_level} AS parent,
        CASE WHEN i % 2 = 1 THEN 'L' WHEN i + 1 < size(run) THEN 'R' ELSE '-' END AS side,
        get(run, i ^ 1).hash AS sibling)"""
    rows_sql = f"transform(slice(levels, 1, size(levels) - 1), (run, up) -> transform(run, (own, i) -> {node_sql}))"
    return subtrees.selectExpr(f"inline(flatten({rows_sql}))")
