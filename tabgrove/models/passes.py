"""Spark job for one level of tree growth: build per-partition histograms, merge them, and select the best splits."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import groupby, starmap
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabgrove.models.binning import unpack_codes
from tabgrove.models.histograms import Frontier, CompressedRows
from tabgrove.models.packs import PACK_ROWS
from tabgrove.models.settings import ForestSettings
from tabgrove.models.siblings import SiblingFrontier
from tabgrove.models.slabs import iter_slabs
from tabgrove.models.trees import SPLIT_DTYPE, Splits

# Maximum number of partitions whose histograms one task merges; more partitions require an extra shuffle.
FAN_IN = 256
# A level within both limits (counting cells across all tasks) is collected and merged directly to avoid a shuffle.
MAX_COLLECTED_CELLS = 2_000_000
MAX_COLLECTED_BATCHES = 40
# Maximum number of cells that a task accumulates across slabs. Histograms that do not fit are emitted once per slab.
MAX_HELD_CELLS = 8_000_000
# Number of rows that a task aggregates at a time, regardless of partition size. Rows that must be unpacked first
# use several times the memory, so they are processed roughly one pack at a time.
HISTOGRAM_CHUNK_ROWS = 250_000

# Histograms are serialized sparsely: a bitmap of non-zero cells, terminated by a sentinel 1, and those cells' values.
_HISTOGRAM_SCHEMA = "batch int, filled binary, cells binary"
_SPLIT_SCHEMA = "batch int, records binary, bitsets binary"


class FitSpec(NamedTuple):
    """A forest to train on all rows, on a single ``part``, or, with ``hold_out``, on all other parts."""

    settings: ForestSettings
    part: int | None = None
    hold_out: bool = False


LevelFrontiers = list[tuple[FitSpec, Frontier | SiblingFrontier]]
# Converts a partition into batches of training rows. Runs inside a task.
BatchReader = Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]]


def find_splits(
    rows: DataFrame,
    num_partitions: int,
    level: LevelFrontiers,
    read: BatchReader | None = None,
) -> Mapping[int, Splits]:
    """Return the best splits for each tree batch that has training rows, keyed by its index in ``level``.

    ``rows`` must have ``num_partitions`` partitions and the columns codes, hash, label and part, unless ``read``
    derives those columns from it.
    """
    partials_df = rows.mapInArrow(
        partial(_build_partial_histograms, level, read or iter), _HISTOGRAM_SCHEMA
    )
    total_cells = num_partitions * sum(frontier.expected_cells for _, frontier in level)
    if total_cells <= MAX_COLLECTED_CELLS and len(level) <= MAX_COLLECTED_BATCHES:
        best_splits = _select_best_splits(
            level, partials_df.toArrow().sort_by("batch").to_batches()
        )
    else:
        shuffled_df = _repartition_by_batch(partials_df, num_partitions, len(level))
        best_splits = (
            shuffled_df.mapInArrow(partial(_select_best_splits, level), _SPLIT_SCHEMA)
            .toArrow()
            .to_batches()
        )
    return {
        row["batch"]: Splits(
            np.frombuffer(row["records"], SPLIT_DTYPE),
            np.frombuffer(row["bitsets"], np.uint8),
        )
        for record_batch in best_splits
        for row in record_batch.to_pylist()
    }


def compute_histograms(
    rows: DataFrame, num_partitions: int, level: LevelFrontiers
) -> Iterator[tuple[int, np.ndarray]]:
    """Like ``find_splits``, but return each tree batch's merged histogram and leave split selection to the caller."""
    shuffled_df = _repartition_by_batch(
        rows.mapInArrow(
            partial(_build_partial_histograms, level, iter), _HISTOGRAM_SCHEMA
        ),
        num_partitions,
        len(level),
    )
    return _sum_histograms_by_batch(
        shuffled_df.mapInArrow(_merge_partial_histograms, _HISTOGRAM_SCHEMA)
        .toArrow()
        .to_batches(1)
    )


def _repartition_by_batch(
    tallies: DataFrame, num_partitions: int, batches: int
) -> DataFrame:
    num_groups = num_partitions
    while num_groups > FAN_IN:
        num_groups = -(-num_groups // FAN_IN)
        partition_id = expr(
            f"batch * {num_groups} + spark_partition_id() % {num_groups}"
        )
        shuffled_df = tallies.withColumn("slot", partition_id).repartitionById(
            batches * num_groups, "slot"
        )
        tallies = shuffled_df.mapInArrow(_merge_partial_histograms, _HISTOGRAM_SCHEMA)
    return tallies.repartitionById(
        min(batches, num_partitions), "batch"
    ).sortWithinPartitions("batch")


def _build_partial_histograms(
    level: LevelFrontiers, read: BatchReader, partition: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffered, remaining_cells = {}, MAX_HELD_CELLS
    for slab in iter_slabs(
        read(partition), size=HISTOGRAM_CHUNK_ROWS if read is iter else PACK_ROWS
    ):
        for batch_id, histogram in _tally_slab(level, slab):
            if batch_id in buffered:
                buffered[batch_id] += histogram
            elif len(histogram) <= remaining_cells:
                buffered[batch_id], remaining_cells = histogram, remaining_cells - len(
                    histogram
                )
            else:
                yield _serialize_histogram(batch_id, histogram)
    yield from starmap(_serialize_histogram, buffered.items())


def _tally_slab(
    level: LevelFrontiers, slab: pa.Table
) -> Iterator[tuple[int, np.ndarray]]:
    packed_codes, *other_columns = slab.columns
    codes = unpack_codes(packed_codes, len(level[0][1].coding.widths))
    hashes, labels, parts = (column.to_numpy() for column in other_columns)

    all_runs = None
    for spec, batch_ids in groupby(
        range(len(level)), key=lambda number: level[number][0]
    ):
        part_rows = (
            np.flatnonzero(parts == spec.part)
            if spec.part is not None
            else np.zeros(0, np.intp)
        )
        if spec.part is None or spec.hold_out:
            all_runs = all_runs or CompressedRows.of(hashes, codes, labels)
            runs = (
                all_runs.without(part_rows, spec.part)
                if len(part_rows) < len(codes)
                else None
            )
        else:
            runs = (
                CompressedRows.of(
                    hashes[part_rows], codes.take(part_rows, axis=0), labels[part_rows]
                )
                if len(part_rows)
                else None
            )
        if runs:
            yield from (
                (batch_id, level[batch_id][1].tally(runs)) for batch_id in batch_ids
            )


def _merge_partial_histograms(
    tallies: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return starmap(_serialize_histogram, _sum_histograms_by_batch(tallies))


def _select_best_splits(
    level: LevelFrontiers, tallies: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch_id, histogram in _sum_histograms_by_batch(tallies):
        records, bitsets = (
            [array.tobytes()] for array in level[batch_id][1].best_splits(histogram)
        )
        yield pa.record_batch(
            {
                "batch": pa.array([batch_id], pa.int32()),
                "records": records,
                "bitsets": bitsets,
            }
        )


def _serialize_histogram(number: int, histogram: np.ndarray) -> pa.RecordBatch:
    nonzero = histogram != 0
    bitmap = np.packbits(np.append(nonzero, True)).tobytes()
    values = histogram.take(np.flatnonzero(nonzero)).tobytes()
    return pa.record_batch(
        {"batch": pa.array([number], pa.int32()), "filled": [bitmap], "cells": [values]}
    )


def _sum_histograms_by_batch(
    tallies: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the summed histogram of each tree batch. The partial histograms must be sorted by batch."""
    rows = (row for record_batch in tallies for row in record_batch.to_pylist())
    for batch_id, partials in groupby(rows, key=itemgetter("batch")):
        histogram = None
        for record in partials:
            indices = np.flatnonzero(
                np.unpackbits(np.frombuffer(record["filled"], np.uint8)).view(bool)
            )
            histogram = np.zeros(indices[-1]) if histogram is None else histogram
            np.add.at(histogram, indices[:-1], np.frombuffer(record["cells"]))
        yield batch_id, histogram
