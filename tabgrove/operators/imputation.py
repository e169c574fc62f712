"""Impute missing values from summary statistics. Non-null values are never changed and no rows are dropped.

Statistics are computed from the input DataFrame, or from ``stats_from`` to avoid leakage from a test set.
A value stays null if its grouping key is null or its group has no non-null values. Forest-based imputation is in
``tabgrove.models.chained_imputation``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    pmod,
)

from tabgrove.functions.numbers import seeded_hash
from tabgrove.operators.cleaning import drop_incomplete, update_where
from tabgrove.operators.groups import group_mean, group_mode
from tabgrove.operators.lookups import GROUP_ROWS_COLUMN, join_small_lookup
from tabgrove.operators.quantiles import exact_quantiles
from tabgrove.operators.sketches import QUANTILE_ACCURACY

FILL_COLUMN = "fill"


def compute_mean_fills(
    df: DataFrame, column: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return a lookup table of fill values containing each group's mean."""
    return group_mean(df, {FILL_COLUMN: column}, keys)


def compute_median_fills(
    df: DataFrame, column: str, keys: Sequence[str] = (), exact: bool = True
) -> DataFrame:
    """Return a lookup table of each group's median: interpolated if ``exact``, else an observed value close in rank."""
    if exact:
        return exact_quantiles(df, column, keys, {FILL_COLUMN: 0.5}).withColumnRenamed(
            "n", GROUP_ROWS_COLUMN
        )
    median = percentile_approx(column, 0.5, QUANTILE_ACCURACY).alias(FILL_COLUMN)
    return (
        drop_incomplete(df, [column, *keys])
        .groupBy(*keys)
        .agg(expr(f"count(*) AS {GROUP_ROWS_COLUMN}"), median)
    )


def compute_mode_fills(
    df: DataFrame, column: str, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return a lookup table of each group's mode, breaking ties by first occurrence in ``order_by`` order."""
    modes = group_mode(df, column, keys, order_by)
    return modes.select(
        *keys,
        expr(f"n_known AS {GROUP_ROWS_COLUMN}"),
        expr(f"mode_value AS {FILL_COLUMN}"),
    )


def fill_from(df: DataFrame, column: str, fills: DataFrame) -> DataFrame:
    """Fill nulls from a lookup table of fill values, which may have been saved by an earlier run."""
    keys = [
        name for name in fills.columns if name not in (FILL_COLUMN, GROUP_ROWS_COLUMN)
    ]
    joined = join_small_lookup(df, fills.withColumnRenamed(FILL_COLUMN, "_fill"), keys)
    return joined.withColumn(column, coalesce(column, "_fill")).select(*df.columns)


def fill_group_mean(
    df: DataFrame,
    column: str,
    keys: Sequence[str] = (),
    stats_from: DataFrame | None = None,
) -> DataFrame:
    """Fill nulls with the group mean, or with the overall mean if no keys are given."""
    return fill_from(df, column, compute_mean_fills(stats_from or df, column, keys))


def fill_group_median(
    df: DataFrame,
    column: str,
    keys: Sequence[str] = (),
    stats_from: DataFrame | None = None,
    exact: bool = True,
) -> DataFrame:
    """Fill nulls with the group median, or with the overall median if no keys are given."""
    return fill_from(
        df, column, compute_median_fills(stats_from or df, column, keys, exact)
    )


def fill_group_mode(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    stats_from: DataFrame | None = None,
) -> DataFrame:
    """Fill nulls with the group mode."""
    return fill_from(
        df, column, compute_mode_fills(stats_from or df, column, keys, order_by)
    )


def replace_sentinel_with_mean(
    df: DataFrame, column: str, mean: str, sentinel: float = 0
) -> DataFrame:
    """Replace a sentinel value with the group ``mean``, a column joined from ``groups.group_mean``."""
    return update_where(df, column, col(column) == sentinel, col(mean))


def fill_cohort_median(df: DataFrame, column: str, cohort: Column) -> DataFrame:
    """Fill nulls in rows matching ``cohort`` with the cohort median, leaving all other rows unchanged."""
    joined = join_small_lookup(
        df,
        compute_median_fills(df.filter(cohort), column).withColumnRenamed(
            FILL_COLUMN, "_fill"
        ),
        (),
    )
    return update_where(joined, column, cohort & isnull(column), col("_fill")).drop(
        "_fill"
    )


def fill_random(
    df: DataFrame, columns: Sequence[str], key_columns: Sequence[str], seed: int
) -> DataFrame:
    """Fill nulls with integers sampled uniformly within one standard deviation of the column mean.

    Adds the inclusive bounds ``<column>_low`` and ``<column>_high``, and the flag ``<column>_filled``. Sampling
    is deterministic given the seed, column and row key. Columns with fewer than two non-null values are not filled.
    """
    bound_exprs = [
        f"{round_func}(avg(`{name}`) {sign} stddev_samp(`{name}`)) AS `{name}_{suffix}`"
        for name in columns
        for round_func, sign, suffix in (("floor", "-", "low"), ("ceil", "+", "high"))
    ]
    filled = join_small_lookup(df, df.selectExpr(*bound_exprs), ())
    for name in columns:
        range_size = expr(f"`{name}_high` - `{name}_low` + 1")
        random_value = col(f"{name}_low") + pmod(
            seeded_hash(seed, lit(name), *key_columns), range_size
        )
        filled = filled.withColumn(
            f"{name}_filled", isnull(name) & isnotnull(range_size)
        )
        filled = filled.withColumn(name, coalesce(name, random_value))
    return filled
