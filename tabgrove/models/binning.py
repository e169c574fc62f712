"""Encode predictors as small integer bin indices, the only row representation that trees need."""

from __future__ import annotations

from dataclasses import dataclass
from enum import IntEnum
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast

from tabgrove.functions.numbers import log_scale_bucket
from tabgrove.models.formula import Formula

# The indicators that a node samples from one code are stored as a signed 64-bit mask.
INDICATORS_PER_CODE = 63
# All categorical levels are sent to every task. Exceeding this limit raises an error; levels are never merged.
MAX_LEVELS = 1_000_000
# Numeric values are first counted in log-scale blocks with a relative width below 0.07%. A block that holds a large
# fraction of a bin's rows is then recounted in slices, until it is small enough or contains a single value.
BLOCKS_PER_DOUBLING = 1024
SLICES_PER_BLOCK = 1024
DENSE_BLOCK_BIN_FRACTION = 0.25


class SplitType(IntEnum):
    """The subsets of a code's bins that a split may assign to the right child."""

    THRESHOLD = 0
    ANY_SET = 1
    ONE_BIN = 2


@dataclass(frozen=True)
class NumberBins:
    """Ordered, approximately equal-frequency bins. Nulls are replaced with ``fill``, the training mean."""

    name: str
    edges: list[float]
    fill: float
    cut = SplitType.THRESHOLD

    @property
    def widths(self) -> list[int]:
        return [len(self.edges) + 1]

    def encode(self, values: pa.Array) -> np.ndarray:
        return np.searchsorted(self.edges, np.asarray(values.fill_null(self.fill)))


@dataclass(frozen=True)
class LevelBins:
    """One bin per level, including null, plus a final bin for levels not seen during training."""

    name: str
    levels: list[str | None]
    cut = SplitType.ANY_SET

    @property
    def widths(self) -> list[int]:
        return [len(self.levels) + 1]

    def encode(self, values: pa.Array) -> np.ndarray:
        return np.asarray(
            pc.index_in(values, pa.array(self.levels, values.type)).fill_null(
                len(self.levels)
            )
        )


@dataclass(frozen=True)
class Indicators:
    """One 0/1 indicator per level, dropping the first level.

    At most one indicator is set per row, so up to ``INDICATORS_PER_CODE`` of them share a code. The code holds the
    index of the active indicator, or a final bin if none is set.
    """

    name: str
    levels: list[str | None]
    cut = SplitType.ONE_BIN

    def _groups(self) -> list[LevelBins]:
        return [
            LevelBins(self.name, list(levels))
            for levels in batched(self.levels[1:], INDICATORS_PER_CODE)
        ]

    @property
    def widths(self) -> list[int]:
        return [len(group.levels) + 1 for group in self._groups()]

    def encode(self, values: pa.Array) -> np.ndarray:
        groups = self._groups()
        return (
            np.array([group.encode(values) for group in groups])
            .reshape(len(groups), len(values))
            .T
        )


@dataclass(frozen=True)
class Binning:
    """The fitted encoders for all predictors. ``rows`` is the number of training rows."""

    coders: tuple[NumberBins | LevelBins | Indicators, ...]
    rows: int

    @property
    def sources(self) -> list[str]:
        """The source column name of each code."""
        return [encoder.name for encoder in self.coders for _ in encoder.widths]

    @property
    def widths(self) -> np.ndarray:
        """The number of bins of each code."""
        return np.array([width for encoder in self.coders for width in encoder.widths])

    @property
    def code_type(self) -> np.dtype:
        """The smallest integer dtype that fits every code. It is big-endian so that SQL can decode it too."""
        return np.min_scalar_type(self.widths.max() - 1).newbyteorder(">")

    @property
    def cuts(self) -> np.ndarray:
        """The ``SplitType`` of each code."""
        return np.array(
            [encoder.cut for encoder in self.coders for _ in encoder.widths]
        )

    @property
    def input_counts(self) -> np.ndarray:
        """The number of model inputs that each code represents."""
        return np.where(self.cuts == SplitType.ONE_BIN, self.widths - 1, 1)

    def coder(self, name: str) -> NumberBins | LevelBins | Indicators:
        """Return the encoder for the given column."""
        return next(encoder for encoder in self.coders if encoder.name == name)

    def arguments(self) -> list[Column]:
        """Return the predictor columns in the order and types that ``encode`` expects."""
        return [
            F.expr(
                f"{_cast_predictor_sql(c.name, isinstance(c, NumberBins))} AS `{c.name}`"
            )
            for c in self.coders
        ]

    def encode(self, *columns: pa.Array) -> np.ndarray:
        """Encode the predictors as a matrix of bin indices with shape (rows, codes)."""
        encoded = [
            encoder.encode(values)
            for encoder, values in zip(self.coders, columns, strict=True)
        ]
        return np.column_stack(encoded).astype(self.code_type)

    def column(self) -> Column:
        """Return a column that packs each row's bin indices into one binary value."""

        @arrow_udf("binary")
        def bins(*columns: pa.Array) -> pa.Array:
            return pack_codes(self.encode(*columns))

        return bins(*self.arguments())


def _cast_predictor_sql(name: str, is_numeric: bool) -> str:
    """Build SQL that casts a predictor to its encoder's input type: double with NaN as null, or string."""
    return f"nanvl(double(`{name}`), NULL)" if is_numeric else f"string(`{name}`)"


def pack_codes(codes: np.ndarray) -> pa.Array:
    """Pack a matrix of bin indices into a binary column."""
    data = np.ascontiguousarray(codes).view(np.uint8)
    return pa.Array.from_buffers(
        pa.binary(data.shape[1]), len(codes), [None, pa.py_buffer(data)]
    ).cast(pa.binary())


def unpack_codes(column: pa.ChunkedArray, size: int) -> np.ndarray:
    """Unpack a non-empty binary column into a read-only matrix with ``size`` codes per row."""
    row_bytes = len(column[0].as_py())
    fixed_width = column.cast(pa.binary(row_bytes)).combine_chunks()
    codes = np.frombuffer(
        fixed_width.buffers()[1],
        f">u{row_bytes // size}",
        len(fixed_width) * size,
        fixed_width.offset * row_bytes,
    )
    return codes.reshape(-1, size)


def distinct_codes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of a bin index matrix, and each input row's index into them."""
    encoded = pack_codes(codes).dictionary_encode()
    return (
        unpack_codes(pa.chunked_array([encoded.dictionary]), codes.shape[1]),
        encoded.indices.to_numpy(),
    )


def fit_binning(df: DataFrame, formula: Formula) -> Binning:
    """Fit the encoders from exact counts over all rows, so that the result is independent of partitioning.

    Every level gets a bin. Fitting takes one pass, plus one for each round of splitting dense numeric blocks.
    """
    counts = _count_blocks_and_levels(df, formula)
    feature_counts = {
        name: counts.filter(pc.field("place") == index)
        for index, name in enumerate((*formula.features, None))
    }
    blocks = {
        name: feature_counts[name]
        .filter(pc.field("low").is_valid())
        .drop_columns("level")
        for name in formula.numbers
    }
    blocks = _split_dense_blocks(df, blocks, formula.bins)

    encoder_cls = Indicators if formula.indicators else LevelBins
    encoders = [
        _fit_numeric_bins(name, blocks[name].sort_by("low"), formula.bins)
        for name in formula.numbers
    ]
    encoders += [
        encoder_cls(name, feature_counts[name].sort_by("level")["level"].to_pylist())
        for name in formula.categories
    ]
    return Binning(tuple(encoders), rows=sum(feature_counts[None]["rows"].to_pylist()))


def _summary_aggregates() -> list[Column]:
    return list(
        map(
            F.expr,
            (
                "count(*) AS rows",
                "sum(value) AS total",
                "min(value) AS low",
                "max(value) AS high",
            ),
        )
    )


def _count_blocks_and_levels(df: DataFrame, formula: Formula) -> pa.Table:
    """Aggregate numeric blocks and categorical levels by feature index (``place``). An extra index counts all rows."""
    stack_exprs = [
        f"{_cast_predictor_sql(name, True)}, NULL" for name in formula.numbers
    ]
    stack_exprs += [
        f"NULL, {_cast_predictor_sql(name, False)}" for name in formula.categories
    ]
    stack_exprs = [
        f"{index}, {expr}"
        for index, expr in enumerate([*stack_exprs, "double(NULL), string(NULL)"])
    ]
    counts = (
        df.selectExpr(
            f"stack({len(stack_exprs)}, {', '.join(stack_exprs)}) AS (place, value, level)"
        )
        .filter(f"value IS NOT NULL OR place >= {len(formula.numbers)}")
        .groupBy(
            "place",
            "level",
            log_scale_bucket("value", BLOCKS_PER_DOUBLING).alias("block"),
        )
        .agg(*_summary_aggregates())
        .limit(MAX_LEVELS + 1)
        .toArrow()
    )
    if len(counts) > MAX_LEVELS:
        raise ValueError(
            f"The predictors have over {MAX_LEVELS:,} levels; collapse the infrequent ones first."
        )
    return counts


def _split_dense_blocks(
    df: DataFrame, blocks: dict[str, pa.Table], bins: int
) -> dict[str, pa.Table]:
    """Split each numeric feature's dense blocks into slices until no dense block has multiple distinct values."""
    value_exprs = ", ".join(_cast_predictor_sql(name, True) for name in blocks)
    while blocks:
        is_dense = {
            name: (
                pc.field("rows")
                > DENSE_BLOCK_BIN_FRACTION
                * _rows_per_bin(table["rows"].to_numpy(), bins)
            )
            & (pc.field("low") < pc.field("high"))
            for name, table in blocks.items()
        }
        # Each feature has at most ``bins / DENSE_BLOCK_BIN_FRACTION`` dense blocks, so they can be broadcast.
        dense_blocks = pa.concat_tables(
            table.filter(is_dense[name]) for name, table in blocks.items()
        ).combine_chunks()
        if not len(dense_blocks):
            break
        ranges_df = df.sparkSession.createDataFrame(dense_blocks).selectExpr(
            "place", "block", "low AS start", "high AS stop"
        )
        slices = (
            df.selectExpr(f"posexplode(array({value_exprs})) AS (place, value)")
            .withColumn("block", log_scale_bucket("value", BLOCKS_PER_DOUBLING))
            .join(broadcast(ranges_df), ["place", "block"])
            .filter("value BETWEEN start AND stop")
            .groupBy(
                "place",
                "block",
                "start",
                F.expr(f"floor((value - start) / (stop - start) * {SLICES_PER_BLOCK})"),
            )
            .agg(*_summary_aggregates())
            .toArrow()
            .select(dense_blocks.column_names)
            .cast(dense_blocks.schema)
        )
        blocks = {
            name: pa.concat_tables(
                [
                    table.filter(~is_dense[name]),
                    slices.filter(pc.field("place") == index),
                ]
            )
            for index, (name, table) in enumerate(blocks.items())
        }
    return blocks


def _rows_per_bin(rows: np.ndarray, bins: int) -> float:
    """Return the target rows per bin, after assigning a dedicated bin to every block at least that large."""
    top_counts = np.sort(rows)[::-1][:bins]
    candidate_sizes = (rows.sum() - top_counts.cumsum() + top_counts) / (
        bins - np.arange(len(top_counts))
    )
    return float(candidate_sizes.min()) if len(rows) > bins else 1.0


def _fit_numeric_bins(name: str, blocks: pa.Table, bins: int) -> NumberBins:
    """Give each high-frequency value its own bin, and split the remaining rows into equal-frequency bins."""
    rows, total, low, high = (
        blocks[column].to_numpy() for column in ("rows", "total", "low", "high")
    )
    bin_size = _rows_per_bin(rows, bins)
    is_frequent = rows >= bin_size
    bin_by_rank = ((rows * ~is_frequent).cumsum() - rows / 2) // bin_size
    boundary_indices = np.flatnonzero(
        is_frequent[:-1] | is_frequent[1:] | (bin_by_rank[:-1] != bin_by_rank[1:])
    )
    lower = high[boundary_indices]
    upper = low[boundary_indices + 1]
    edges = (lower / 2 + upper / 2).clip(lower, np.nextafter(upper, lower))
    return NumberBins(
        name, edges.tolist(), fill=float(total.sum() / max(rows.sum(), 1))
    )
