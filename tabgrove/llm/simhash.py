"""Near-duplicate detection using SimHash fingerprints and exact, tiled Hamming distance comparison.

Fingerprints with a small Hamming distance also have similar population counts. Distinct fingerprints are therefore
grouped into tiles by popcount, and only tiles whose popcounts are within the radius are compared. A task compares two
tiles using XOR and popcount, and emits only the edges needed to preserve the connectivity of its matches.

Tile comparison is quadratic, so tiles are built within LSH buckets of a fixed size. This causes no false negatives:
when the bits are split into blocks, a matching pair differs in at most ``radius`` blocks, and each combination of
blocks hashes the fingerprints into its own set of buckets (Manku, Jain and Das Sarma, 2007). Using more blocks allows
more distinct buckets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, combinations, islice, pairwise, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from tabgrove.llm import frames
from tabgrove.llm.batches import batch_by_size
from tabgrove.llm.components import (
    EDGE_BATCH_SIZE,
    connected_components,
    spanning_edges,
)
from tabgrove.llm.text import encode_utf8
from tabgrove.runtime import pin

FINGERPRINT_BITS = 64
# Number of shingle hashes and Hamming distances a task holds in memory at a time.
HASH_BATCH_SIZE = 16_384
DISTANCE_BATCH_SIZE = 65_536


@dataclass(frozen=True)
class SimHashConfig:
    """Fingerprinting and matching parameters. ``tile_size`` and ``bucket_size`` only affect performance."""

    shingle_words: int = 4
    radius: int = 4
    seed: int = 42
    tile_size: int = 8192
    bucket_size: int = 4096

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.tile_size, self.bucket_size) < 1
            or not 0 <= self.radius < FINGERPRINT_BITS
        ):
            raise ValueError(
                f"Sizes must be at least 1, and the radius between 0 and {FINGERPRINT_BITS - 1}: {self}"
            )


def compute_simhash(text: bytes, shingle_words: int, seed: int) -> int:
    """Compute a text's SimHash: the bits set in more than half of its XXH64 shingle hashes, counting duplicates.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words forms
    a single shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(seed))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    while len(hash_batch := np.fromiter(islice(hashes, HASH_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1), "little"
    )


def fingerprint(text: Column | str, config: SimHashConfig = SimHashConfig()) -> Column:
    """Apply ``compute_simhash`` to a text column, returning a signed 64-bit integer."""

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        values = (
            compute_simhash(text.as_py(), config.shingle_words, config.seed)
            for text in texts
        )
        return pa.array(np.fromiter(values, np.uint64, len(texts)).view(np.int64))

    return simhash(encode_utf8(text))


def find_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its connected component's minimum ``doc_id``).

    ``is_first`` flags the representative document of each component, and ``digest`` distinguishes texts that share an
    ID. Null and empty texts have fingerprint 0 and are matched like any other. Duplicate rows get identical results,
    null IDs sort last, and empty input produces empty output. Long texts are not truncated; tokenizing a text takes
    about ten times its size in memory.
    """
    node = fingerprint("text", config).alias("node")
    fingerprinted = pin(
        docs.select("doc_id", frames.digest("text").alias("digest"), node)
    )
    labels = connected_components(
        find_similarity_edges(pin(fingerprinted.select("node").distinct()), config)
    )
    members = frames.join_lookup(fingerprinted, labels, ["node"]).withColumns(
        {
            "component": coalesce("component", "node"),
            "order": struct(isnull("doc_id"), "doc_id", "digest"),
        }
    )
    component_stats = members.groupBy("component").agg(
        F.min("order").alias("first"), count("*").alias("rows")
    )
    representative = coalesce("first", "order")
    return frames.join_lookup(
        members, pin(component_stats.filter("rows > 1").drop("rows")), ["component"]
    ).select(
        "doc_id",
        col("node").alias("fingerprint"),
        representative["doc_id"].alias("component_id"),
        (representative == col("order")).alias("is_first"),
        "digest",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` component: the representative document's row with the lowest hash."""
    doc_counts = (
        find_near_duplicates(docs, config)
        .groupBy("doc_id", "digest", "is_first")
        .count()
    )
    duplicates = pin(doc_counts.filter("NOT is_first OR count > 1"))
    unique_docs = frames.without(docs, duplicates)
    repeated_representatives = duplicates.filter("is_first")
    if not frames.row_count(repeated_representatives):
        return unique_docs
    packed = frames.pack_columns(
        frames.semi_join_documents(docs, repeated_representatives),
        doc_id=col("doc_id"),
        digest=frames.digest("text"),
    )
    min_hash_row = min_by(
        frames.ROW_STRUCT_COLUMN, xxhash64(to_json(frames.ROW_STRUCT_COLUMN))
    ).alias(frames.ROW_STRUCT_COLUMN)
    return unique_docs.union(
        frames.unpack_columns(packed.groupBy("doc_id", "digest").agg(min_hash_row), {})
    )


def find_similarity_edges(
    nodes: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges (``a``, ``b``) between the distinct fingerprints in ``node``.

    The edges produce the same connected components as the full set of pairs within the radius.
    """
    bucket = explode(_lsh_buckets(frames.row_count(nodes), config))
    bucketed = nodes.select(
        "node", bucket.alias("bucket"), bit_count("node").alias("ones")
    )
    slice_counts = bucketed.groupBy("bucket", "ones").agg(
        ceil(count("*") / config.tile_size).alias("slices")
    )
    tile_key = expr(
        "struct(bucket, ones, pmod(xxhash64(node), nvl(slices, 1)) AS slice) AS tile"
    )
    tiled_nodes = frames.join_lookup(
        bucketed, pin(slice_counts.filter("slices > 1")), ["bucket", "ones"]
    ).select(tile_key, "node")
    tiles = pin(
        tiled_nodes.repartition("tile").groupBy("tile").agg(collect_list("node"))
    )

    candidate_popcounts = expr(
        f"explode(sequence(tile.ones, tile.ones + {config.radius:d})) AS ones"
    )
    tile_pairs = (
        tiles.select(col("tile").alias("low"), "tile.bucket", candidate_popcounts)
        .join(
            tiles.selectExpr("tile AS high", "tile.bucket", "tile.ones"),
            ["bucket", "ones"],
        )
        .filter("low <= high")
    )
    return (
        tile_pairs.join(tiles.toDF("low", "left"), "low")
        .join(tiles.toDF("high", "right"), "high")
        .repartition(frames.shuffle_partitions(nodes), "low", "high")
        .select("left", "right")
        .mapInArrow(partial(_compare_tiles, config.radius), "a bigint, b bigint")
    )


def _lsh_buckets(num_fingerprints: int, config: SimHashConfig) -> Column:
    """Return the LSH buckets of ``node``: one per block combination, or a single global bucket if that is cheaper."""
    num_buckets, radius, num_blocks = (
        num_fingerprints // config.bucket_size,
        config.radius,
        config.radius + 1,
    )
    while (
        num_blocks < FINGERPRINT_BITS
        and 2 ** ((num_blocks - radius) * (FINGERPRINT_BITS // num_blocks))
        < num_buckets
    ):
        num_blocks += 1
    if comb(num_blocks, radius) >= num_buckets:
        return lit([0])
    block_masks = [
        2**end - 2**start
        for start, end in pairwise(
            FINGERPRINT_BITS * n // num_blocks for n in range(num_blocks + 1)
        )
    ]
    masks = (
        np.array(
            list(map(sum, combinations(block_masks, num_blocks - radius))), np.uint64
        )
        .view(np.int64)
        .tolist()
    )
    keys = (xxhash64(col("node").bitwiseAND(mask)) for mask in masks)
    return array(
        *(
            pmod(key, lit(num_buckets)) + mask_index * num_buckets
            for mask_index, key in enumerate(keys)
        )
    )


def _compare_tiles(
    radius: int, tile_pairs: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tiles = (
        pair
        for batch in tile_pairs
        for pair in zip(*map(_iter_tiles, batch.columns), strict=True)
    )
    matches = (
        pairs
        for left, right in tiles
        for pairs in _find_pairs_within_radius(left, right, radius)
    )
    edges = np.zeros((0, 2), np.uint64)
    for match_batch, next_batch in pairwise(
        chain(batch_by_size(matches, EDGE_BATCH_SIZE), [None])
    ):
        edges = np.column_stack(
            spanning_edges(*np.concatenate([edges, *match_batch]).T)
        )
        if next_batch is None or len(edges) > EDGE_BATCH_SIZE:
            yield pa.record_batch(list(edges.T.astype(np.int64, order="C")), ["a", "b"])
            edges = edges[:0]


def _iter_tiles(column: pa.ListArray) -> Iterator[np.ndarray]:
    fingerprints = column.values.to_numpy().view(np.uint64)
    return (
        fingerprints[start:end] for start, end in pairwise(column.offsets.to_pylist())
    )


def _find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield, in batches, all pairs of distinct fingerprints from two tiles that are within the Hamming radius."""
    step = max(1, DISTANCE_BATCH_SIZE // len(right))
    for start in range(0, len(left), step):
        # Subtracting 1 wraps a distance of 0 around to 255, which excludes self-matches.
        match_indices = np.flatnonzero(
            np.bitwise_count(left[start : start + step, None] ^ right) - np.uint8(1)
            < radius
        )
        if len(match_indices):
            yield np.column_stack(
                [
                    left[start + match_indices // len(right)],
                    right[match_indices % len(right)],
                ]
            )
