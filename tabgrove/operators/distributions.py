"""Summary statistics for box plots, histograms and density curves."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from tabgrove.functions.numbers import EqualWidthBins
from tabgrove.operators.cleaning import drop_incomplete
from tabgrove.operators.lookups import (
    GROUP_ROWS_COLUMN,
    join_small_lookup,
    join_large_lookup,
)
from tabgrove.operators.profiling import numeric_summary
from tabgrove.operators.quantiles import quantiles_from_counts, value_counts

WHISKER_IQR_MULTIPLIER = 1.5
# Prevents floating-point error from turning a value exactly on a Tukey fence into an outlier.
FENCE_TOLERANCE = 1e-9

# Beyond this many bandwidths, a Gaussian kernel is below 3e-18 of its peak.
KERNEL_CUTOFF = 9
CELLS_PER_BANDWIDTH = 256


def box_stats(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Compute ``n``, exact quartiles, whiskers and ``n_outliers`` per group.

    The whiskers are the furthest values within 1.5 interquartile ranges of the box; outliers lie beyond.
    """
    counts_df = value_counts(df, column, keys)
    quartiles_df = quantiles_from_counts(counts_df, keys).withColumnRenamed(
        "n", GROUP_ROWS_COLUMN
    )
    fence_offset = f"({WHISKER_IQR_MULTIPLIER!r}D * (q3 - q1) + {FENCE_TOLERANCE!r}D)"
    return (
        join_large_lookup(counts_df, quartiles_df, keys)
        .withColumn(
            "_inside",
            expr(f"value BETWEEN q1 - {fence_offset} AND q3 + {fence_offset}"),
        )
        .groupBy(*keys)
        .agg(
            expr("sum(count) AS n"),
            *(expr(f"min({name}) AS {name}") for name in ("q1", "median", "q3")),
            expr("min(if(_inside, value, NULL)) AS whisker_low"),
            expr("max(if(_inside, value, NULL)) AS whisker_high"),
            expr("sum(if(_inside, 0, count)) AS n_outliers"),
        )
    )


def with_equal_width_bins(
    df: DataFrame, column: str, bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``bin``, ``bin_low`` and ``bin_high`` for equal-width bins between the min and max of a non-null column."""
    value = col(column).cast("double")
    bounds_df = df.groupBy(*by).agg(
        F.min(value).alias("_low"), F.max(value).alias("_high")
    )
    grid = EqualWidthBins(col("_low"), col("_high"), bins)
    binned_df = join_small_lookup(df, bounds_df, by).withColumn(
        "bin", grid.number(value)
    )
    return binned_df.withColumns(grid.edges(col("bin"))).drop("_low", "_high")


def binned_box_stats(
    df: DataFrame, x: str, y: str, bins: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``box_stats`` of ``y`` within equal-width bins of ``x``, over rows where both are non-null."""
    binned_df = with_equal_width_bins(drop_incomplete(df, [x, y]), x, bins, by)
    return box_stats(binned_df, y, [*by, "bin", "bin_low", "bin_high"])


def faceted_histogram(
    df: DataFrame, column: str, facets: Sequence[str], bins: int = 30
) -> DataFrame:
    """Return the count ``n`` per facet and non-empty bin. All facets share the same bins."""
    binned_df = with_equal_width_bins(
        drop_incomplete(df, [column, *facets]), column, bins
    )
    return binned_df.groupBy(*facets, "bin", "bin_low", "bin_high").agg(
        expr("count(*) AS n")
    )


def density_histogram(
    df: DataFrame, column: str, series: Mapping[str, Column]
) -> DataFrame:
    """Compute unit-area histograms on shared bins: ``n_<name>`` and ``density_<name>`` for each named row filter.

    The first series sets the range and, by Sturges' rule, the number of bins. Empty bins are included.
    The result is empty unless that series has at least two distinct values.
    """
    values_df = drop_incomplete(df, [column]).select(
        expr(f"double(`{column}`) AS _value"),
        *(condition.alias(name) for name, condition in series.items()),
    )
    reference_value = expr(f"if(`{next(iter(series))}`, _value, NULL)")
    low, high, *sizes = values_df.agg(
        F.min(reference_value), F.max(reference_value), *map(count_if, series)
    ).first()
    bins = 0 if low == high else (sizes[0] - 1).bit_length() + 1
    grid = EqualWidthBins(lit(low).cast("double"), lit(high).cast("double"), bins)

    counts_df = values_df.groupBy(grid.number(col("_value")).alias("bin")).agg(
        *(count_if(name).alias(name) for name in series)
    )
    columns = grid.edges(col("bin"))
    for name, size in zip(series, sizes, strict=True):
        n = coalesce(name, lit(0))
        columns |= {
            f"n_{name}": n,
            f"density_{name}": try_divide(n * bins, (grid.high - grid.low) * size),
        }
    all_bins_df = df.sparkSession.range(1, bins + 1, 1, 1).selectExpr("int(id) AS bin")
    return all_bins_df.join(counts_df, "bin", "left").withColumns(columns).drop(*series)


def kernel_density(df: DataFrame, column: str, num_points: int = 512) -> DataFrame:
    """Estimate a Gaussian kernel ``density`` on an even grid from the column's min to max, using Silverman's bandwidth.

    ``n``, ``bandwidth`` and ``median`` repeat on every row. Fewer than two distinct values give an empty result.
    """
    stats = numeric_summary(df, [column]).first()
    low, high = stats.min_value, stats.max_value
    if low == high:
        schema = "point int, value double, density double, n bigint, bandwidth double, median double"
        return df.sparkSession.createDataFrame([], schema)
    bandwidth = (
        0.9 * (min(stats.sd, (stats.q3 - stats.q1) / 1.34) or stats.sd) * stats.n**-0.2
    )
    step = (high - low) / (num_points - 1)

    scaled_df = drop_incomplete(df, [column]).select(
        ((col(column) - low) / bandwidth).alias("z")
    )
    point = col("point")
    return _sum_kernels(scaled_df, num_points, step / bandwidth).select(
        point.cast("int"),
        when(point == num_points - 1, high)
        .otherwise(point * step + low)
        .alias("value"),
        (col("height") / (stats.n * bandwidth * math.sqrt(math.tau))).alias("density"),
        lit(stats.n).cast("bigint").alias("n"),
        lit(bandwidth).alias("bandwidth"),
        lit(stats.median).alias("median"),
    )


def _sum_kernels(scaled_df: DataFrame, num_points: int, spacing: float) -> DataFrame:
    """Sum the ``height`` of a unit kernel centred on each ``z``, at grid points ``spacing`` apart starting from 0.

    Values are first averaged into cells 1/256 of a bandwidth wide, which changes a sum by less than 0.02%.
    Each cell then contributes to the points within the kernel cutoff, so that step's cost does not grow with the table.
    """
    cells_df = scaled_df.groupBy(expr(f"rint(z * {CELLS_PER_BANDWIDTH})")).agg(
        expr("avg(z) AS z"), expr("count(*) AS n")
    )
    z = col("z")
    first_point = greatest(floor((z - KERNEL_CUTOFF) / spacing), lit(0))
    last_point = least(ceil((z + KERNEL_CUTOFF) / spacing), lit(num_points - 1))
    height = col("n") * exp(-0.5 * (z - col("point") * spacing) ** 2)
    heights_df = cells_df.withColumn(
        "point", explode(sequence(first_point, last_point))
    ).select("point", height.alias("height"))
    all_points_df = scaled_df.sparkSession.range(0, num_points, 1, 1).selectExpr(
        "id", "0D"
    )
    return (
        heights_df.union(all_points_df)
        .groupBy("point")
        .agg(expr("sum(height) AS height"))
    )
