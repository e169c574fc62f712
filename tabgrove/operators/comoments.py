"""Co-moments of every column pair over pairwise-complete rows, for tables with thousands of columns.

Each task computes them per batch from a few matrix products of the values and their non-null mask. The pair matrix
is split into square tiles, and only each task's partial tiles are shuffled and merged (Chan, Golub and LeVeque, 1979).
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import spark_partition_id

TILE = 128
# Maximum number of partitions whose tiles one task merges; more partitions require an extra shuffle.
FAN_IN = 256
# Recompute a pair separately if centring would leave less than this fraction of a sum of squares (catastrophic cancellation).
CANCELLATION_THRESHOLD = 1e-5

_TILE_SCHEMA = "tile int, moments binary"
_PAIR_SCHEMA = (
    "i int, j int, n bigint, squares_i double, squares_j double, products double"
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_pairwise_moments(df: DataFrame, columns: Sequence[Column]) -> DataFrame:
    """For each column pair ``i >= j``, compute the complete-row count ``n`` and centred sums of squares and products.

    Null and NaN are treated as missing. A sum of squares is exactly 0 if the column is constant over those rows.
    """
    num_columns = len(columns)
    values_df = df.select(
        *(column.cast("double").alias(f"_{i}") for i, column in enumerate(columns))
    )
    tiles_df = values_df.mapInArrow(_compute_partial_moments, _TILE_SCHEMA)
    num_partitions = values_df.rdd.getNumPartitions()
    while num_partitions > FAN_IN:
        num_partitions = -(-num_partitions // FAN_IN)
        shuffled_df = tiles_df.withColumn(
            "group", spark_partition_id() % num_partitions
        ).repartitionById(num_partitions, "group")
        tiles_df = shuffled_df.sortWithinPartitions("tile").mapInArrow(
            lambda batches: _serialize_tiles(_merge_moments_by_tile(batches)),
            _TILE_SCHEMA,
        )
    return (
        tiles_df.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(partial(_expand_tiles_to_pairs, num_columns), _PAIR_SCHEMA)
    )


def _get_tile_offsets(size: int) -> list[tuple[int, int]]:
    return [
        (top, left) for top in range(0, size, TILE) for left in range(0, top + 1, TILE)
    ]


def _compute_partial_moments(
    partition: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    moments_by_tile = {}
    for batch in filter(len, partition):
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        is_valid = ~np.isnan(values)
        # Shift each column by one of its non-null values. Any will do, and a constant column becomes exactly zero.
        shifts = np.nan_to_num(values[np.arange(len(values)), is_valid.argmax(axis=1)])
        shifted = np.where(is_valid, values - shifts[:, None], 0)
        powers = is_valid.astype(float), shifted, np.square(shifted)
        for tile, (top, left) in enumerate(_get_tile_offsets(len(values))):
            moments = _moments(
                values, shifts, powers, slice(top, top + TILE), slice(left, left + TILE)
            )
            moments_by_tile[tile] = (
                _merge_moments(moments_by_tile[tile], moments)
                if tile in moments_by_tile
                else moments
            )
    return _serialize_tiles(moments_by_tile.items())


def _moments(
    values: np.ndarray,
    shifts: np.ndarray,
    powers: tuple,
    i_slice: slice,
    j_slice: slice,
) -> np.ndarray:
    """Return a (6, pairs) array for one tile: count, both means, both sums of squares, and sum of products."""
    exponents = (0, 0), (1, 0), (0, 1), (2, 0), (0, 2), (1, 1)
    sums = np.array([powers[p][i_slice] @ powers[q][j_slice].T for p, q in exponents])
    pair_shifts = np.array(np.meshgrid(shifts[i_slice], shifts[j_slice], indexing="ij"))
    is_unstable = (
        np.square(sums[1:3]) > (1 - CANCELLATION_THRESHOLD) * sums[0] * sums[3:5]
    ).any(axis=0)
    for i in np.flatnonzero(is_unstable.any(axis=1)):
        js = np.flatnonzero(is_unstable[i])
        pair_values = np.array(
            np.broadcast_arrays(values[i_slice][i], values[j_slice][js])
        )
        is_complete = ~np.isnan(pair_values).any(axis=0)
        pair_shifts[:, i, js] = new_shifts = pair_values[
            :, np.arange(len(js)), is_complete.argmax(axis=1)
        ]
        x, y = np.where(is_complete, pair_values - new_shifts[:, :, None], 0)
        sums[1:, i, js] = [term.sum(axis=1) for term in (x, y, x * x, y * y, x * y)]
    n = sums[0]
    shifted_means = sums[1:3] / sums[0].clip(min=1)
    centred = sums[3:] - n * shifted_means[[0, 1, 0]] * shifted_means[[0, 1, 1]]
    return np.array([n, *(pair_shifts + shifted_means) * (n > 0), *centred]).reshape(
        6, -1
    )


def _merge_moments(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    n = one[0] + other[0]
    weight = other[0] / n.clip(min=1)
    deltas = other[1:3] - one[1:3]
    correction = one[0] * weight * deltas[[0, 1, 0]] * deltas[[0, 1, 1]]
    return np.array(
        [n, *(one[1:3] + weight * deltas), *(one[3:] + other[3:] + correction)]
    )


def _serialize_tiles(
    tiles: Iterable[tuple[int, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    for tile, moments in tiles:
        yield pa.record_batch(
            {"tile": pa.array([tile], pa.int32()), "moments": [moments.tobytes()]}
        )


def _merge_moments_by_tile(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for tile, tile_rows in groupby(rows, itemgetter("tile")):
        yield tile, reduce(
            _merge_moments,
            (np.frombuffer(row["moments"]).reshape(6, -1) for row in tile_rows),
        )


def _expand_tiles_to_pairs(
    size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tile_offsets = _get_tile_offsets(size)
    indices = np.arange(size, dtype=np.int32)
    for tile, (n, _, _, *centred) in _merge_moments_by_tile(batches):
        i, j = (
            grid.ravel()
            for grid in np.meshgrid(
                *(indices[start : start + TILE] for start in tile_offsets[tile]),
                indexing="ij",
            )
        )
        columns = [column[i >= j] for column in (i, j, n.astype(np.int64), *centred)]
        yield pa.record_batch(
            columns, ["i", "j", "n", "squares_i", "squares_j", "products"]
        )
