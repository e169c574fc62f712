"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module aggregates rows to
value counts, then uses counts per log-scale block to locate the target ranks. The matching blocks are subdivided into
slices in the same way, and only the values in matching slices are sorted. Because doubles have finite precision,
no task sorts more than a few million rows of a group, even if all its values fall into one block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tabgrove.functions.numbers import log_scale_bucket

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# The values in one block differ by less than 0.02%.
BLOCKS_PER_OCTAVE = 4096
VALUES_PER_SLICE = 64
MAX_SLICES = 2**20


def value_counts(df: DataFrame, column: str, keys: Sequence[str] = ()) -> DataFrame:
    """Return the ``count`` of each non-null ``value`` per group. Rows with a null key are excluded."""
    not_null_filter = " AND ".join(f"`{name}` IS NOT NULL" for name in (column, *keys))
    return (
        df.filter(not_null_filter)
        .groupBy(*keys, expr(f"double(`{column}`) AS value"))
        .count()
    )


def exact_quantiles(
    df: DataFrame,
    column: str,
    keys: Sequence[str] = (),
    probabilities: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Return each group's non-null count ``n`` and one quantile column per entry of ``probabilities``.

    Quantile p is linearly interpolated at 0-based rank ``(n - 1) * p``. Groups with only null values are omitted.
    """
    return quantiles_from_counts(value_counts(df, column, keys), keys, probabilities)


def quantiles_from_counts(
    counts: DataFrame,
    keys: Sequence[str] = (),
    probabilities: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute ``exact_quantiles`` from the output of ``value_counts``."""
    rank_exprs = {
        name: f"((n - 1) * {probability!r}D)"
        for name, probability in probabilities.items()
    }
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*keys, "_range").orderBy("value")
    )
    ranked = values_near_ranks(counts, keys, list(rank_exprs.values())).withColumn(
        "_through", cumulative_count
    )

    def build_interpolation_expr(rank: str) -> str:
        lower, upper = (
            f"min(if(_start + _through > {round_func}{rank}, value, NULL))"
            for round_func in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * ({rank} - floor{rank})"

    return ranked.groupBy(*keys, "n").agg(
        *(
            expr(f"{build_interpolation_expr(rank)} AS `{name}`")
            for name, rank in rank_exprs.items()
        )
    )


def values_near_ranks(
    counts: DataFrame, keys: Sequence[str], rank_exprs: Sequence[str]
) -> DataFrame:
    """Filter value counts to the slices containing any of ``rank_exprs``, SQL expressions over the group size ``n``.

    Adds ``n``, the slice ID ``_range``, and ``_start``, the number of the group's rows before the slice.
    """

    def filter_to_target_ranges(
        values: DataFrame,
        partition_by: Sequence[str],
        offset: Column,
        group_size: Column,
    ) -> DataFrame:
        range_stats = values.groupBy(*partition_by, "_range").agg(
            expr("sum(count) AS _rows"),
            expr(
                f"least(ceil(count(*) / {VALUES_PER_SLICE}), {MAX_SLICES}) AS _slices"
            ),
            expr("min(value) AS _low"),
            expr("max(value) AS _high"),
        )
        cumulative_count = F.sum("_rows").over(
            Window.partitionBy(*partition_by).orderBy("_range")
        )
        range_offsets = range_stats.withColumns(
            {"_start": offset + cumulative_count - col("_rows"), "n": group_size}
        )
        target_ranges = range_offsets.filter(
            " OR ".join(
                f"_start <= ceil{rank} AND floor{rank} < _start + _rows"
                for rank in rank_exprs
            )
        )
        return values.select(*keys, "_range", "value", "count").join(
            target_ranges, [*keys, "_range"]
        )

    blocked = counts.withColumn("_range", log_scale_bucket("value", BLOCKS_PER_OCTAVE))
    candidates = filter_to_target_ranges(
        blocked, keys, lit(0), F.sum("_rows").over(Window.partitionBy(*keys))
    )
    slice_index_expr = (
        "nvl(floor(try_divide(value - _low, _high - _low) * (_slices - 1)), 0)"
    )
    sliced = candidates.withColumn(
        "_range", expr(f"_range * {MAX_SLICES} + {slice_index_expr}")
    )
    return filter_to_target_ranges(
        sliced, [*keys, "_start", "n"], col("_start"), col("n")
    )
