"""Partition and chunk sizing: limits on how many rows a Spark task, and NumPy within it, holds at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

SLAB_ROWS = 1_000_000
# Above this limit, partitions grow in size rather than in number, and each task processes several slabs.
MAX_TASKS = 65_536
# Keeps the arrays for one tree batch and one chunk of rows within the CPU cache.
CHUNK_ROWS = 2048
# The equivalent limit for a single tree.
PAIRS_PER_CHUNK = 8192


def task_count(spark: SparkSession, rows: int) -> int:
    """Return a partition count that uses every core and, up to ``MAX_TASKS``, gives each task about one slab at most."""
    return max(
        spark.sparkContext.defaultParallelism, min(-(-rows // SLAB_ROWS), MAX_TASKS)
    )


def iter_slabs(
    partition: Iterable[pa.RecordBatch],
    group_column: str | None = None,
    size: int | None = None,
) -> Iterator[pa.Table]:
    """Yield a partition as Arrow tables (slabs) of about ``SLAB_ROWS`` rows, or ``size`` if smaller, to bound task memory.

    If the partition is sorted by ``group_column``, rows with the same value in that column stay in one slab.
    """
    buffer, buffered_rows = [], 0
    for batch in partition:
        if buffered_rows >= min(size or SLAB_ROWS, SLAB_ROWS):
            table = pa.Table.from_batches(buffer)
            end = (
                np.searchsorted(
                    table[group_column].to_numpy(), table[group_column][-1].as_py()
                )
                if group_column
                else buffered_rows
            )
            if end:
                yield table[:end]
                buffer = table[end:].to_batches()
                buffered_rows = buffered_rows - end
        buffer.append(batch)
        buffered_rows += len(batch)
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def chunks(rows: int, size: int = CHUNK_ROWS) -> list[slice]:
    """Split a row count into nearly equal slices of at most ``size`` rows."""
    num_chunks = -(-rows // size)
    return [
        slice(rows * i // num_chunks, rows * (i + 1) // num_chunks)
        for i in range(num_chunks)
    ]
