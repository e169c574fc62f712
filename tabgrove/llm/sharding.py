"""Sharding by weighted rendezvous hashing.

Each shard gets an exponentially distributed score from a hash of the record key and the shard index, and the record
is assigned to the shard with the lowest score. Scores are independent across shards, so adding a shard only moves
records into it, and setting a weight to zero only moves that shard's records.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    expr,
    floor,
    lit,
    log,
    pmod,
    row_number,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tabgrove.llm import frames
from tabgrove.llm.text import bind_once
from tabgrove.runtime import pin

# Number of consecutive, randomly ordered runs per shard. A power of two, so that any odd stride visits every lane.
LANES = 16


def rendezvous_shard(key: Column | str, weights: Sequence[float]) -> Column:
    """Return the zero-based shard index for a key, with probability proportional to the shard's weight.

    Keys are hashed as strings, so an ID maps to the same shard regardless of its data type. Null is a valid key.
    """
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise ValueError(
            "Shard weights must be finite and not negative, and at least one must be positive."
        )

    def score_shard(key_str: Column, weight: Column, shard: Column) -> Column:
        return struct(
            when(
                weight > 0, -log(frames.hash_uniform(key_str, shard)) / weight
            ).otherwise(math.inf),
            shard,
        )

    weights_array = lit(list(map(float, weights)))
    key_str = (col(key) if isinstance(key, str) else key).cast("string")
    scores = bind_once(
        key_str,
        lambda bound_key: transform(weights_array, partial(score_shard, bound_key)),
    )
    return array_min(scores).cast("struct<wait: double, shard: int>")["shard"]


def assign_shards(
    records: DataFrame, weights: Sequence[float], key: str = "doc_id"
) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, its contiguous zero-based position within the shard.

    Slots are ordered by a hash of the whole record, so the order is pseudorandom but deterministic. Records with the
    same key, including null, go to the same shard. Every row gets a unique slot, and duplicate rows are distributed
    across the shard's ``LANES`` so that they are not read consecutively. Empty input produces empty output. Records
    are shuffled once regardless of their size; ``records`` is scanned twice, so pin it if it is expensive to compute.
    """
    packed = frames.pack_columns(
        records, shard=rendezvous_shard(key, weights), digest=frames.row_digest(records)
    )
    num_blocks = math.ceil(
        frames.BLOCKS_PER_PARTITION
        * frames.shuffle_partitions(records)
        * max(weights)
        / sum(weights)
    )
    duplicate_rank = row_number().over(
        Window.partitionBy("shard", "block", "digest").orderBy("digest")
    )
    bucketed = (
        packed.withColumn("block", pmod(xxhash64("digest"), lit(num_blocks)))
        .repartition("shard", "block")
        .withColumn("copy", duplicate_rank)
        .withColumn(
            "lane",
            expr(
                f"pmod(digest % {LANES} + copy * (shiftright(digest, 32) % {LANES} | 1), {LANES})"
            ),
        )
    )
    start_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("lane", "block")
    ) - col("count")
    offsets_by_block = (
        bucketed.groupBy("shard", "block", "lane")
        .count()
        .withColumn("first", start_offset)
        .groupBy("shard", "block")
    )
    lane_offsets = pin(
        offsets_by_block.agg(
            expr("map_from_entries(collect_list(struct(lane, first))) AS firsts")
        )
    )
    local_rank = row_number().over(
        Window.partitionBy("shard", "block", "lane").orderBy(xxhash64("digest", "copy"))
    )
    with_offsets = bucketed.join(
        frames.broadcast_if_small(lane_offsets) or lane_offsets, ["shard", "block"]
    )
    return frames.unpack_columns(
        with_offsets,
        {"shard": col("shard"), "slot": expr("firsts[lane] - 1") + local_rank},
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the output of ``assign_shards`` to a new directory, with one slot-sorted file per ``shard=S/part=P``.

    If the records already have a ``part`` column, underscores are appended to the partition column until it is unique.
    """
    part_col = "part"
    while part_col in map(str.lower, sharded.columns):
        part_col += "_"
    partitioned = sharded.withColumn(
        part_col, floor(col("slot") / rows_per_file)
    ).repartition("shard", part_col)
    partitioned.sortWithinPartitions("shard", part_col, "slot").write.partitionBy(
        "shard", part_col
    ).parquet(path)


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_shards``, given the schema of the DataFrame that was written."""
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select(*(f"`{name}`" for name in schema.names))
    )
