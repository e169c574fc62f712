"""Grouped aggregations, and features that compare a row with its group.

Rows with a null key belong to no group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, try_divide

from tabgrove.operators.cleaning import drop_incomplete, update_where
from tabgrove.operators.lookups import GROUP_ROWS_COLUMN, join_large_lookup


def group_counts(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the row count ``n_rows`` and each column's non-null count ``n_<column>`` per group."""
    non_null_counts = (expr(f"count(`{name}`) AS `n_{name}`") for name in columns)
    return (
        drop_incomplete(df, keys)
        .groupBy(*keys)
        .agg(expr("count(*) AS n_rows"), *non_null_counts)
    )


def group_mean(
    df: DataFrame, columns_by_alias: Mapping[str, str], keys: Sequence[str]
) -> DataFrame:
    """Build a lookup table of each group's size and, for each ``{alias: column}``, the mean of the non-null values."""
    mean_exprs = (
        expr(f"avg(`{column}`) AS `{alias}`")
        for alias, column in columns_by_alias.items()
    )
    filtered_df = drop_incomplete(df, keys) if keys else df
    return filtered_df.groupBy(*keys).agg(
        expr(f"count(*) AS {GROUP_ROWS_COLUMN}"), *mean_exprs
    )


def group_mode(
    df: DataFrame, column: str, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the most frequent non-null value per group, breaking ties by first occurrence in ``order_by``.

    The result has ``mode_value``, its count ``n_mode``, the group's non-null count ``n_known`` and the number of values
    ``n_tied`` that share the top count. Every step is an aggregation, so no task sorts a whole group.
    """
    return (
        drop_incomplete(df, [column, *keys])
        .groupBy(*keys, column)
        .agg(expr("count(*) AS _n"), F.min(struct(*order_by)).alias("_first"))
        .groupBy(*keys, "_n")
        .agg(expr(f"min_by(`{column}`, _first) AS _value"), expr("count(*) AS _values"))
        .groupBy(*keys)
        .agg(
            expr("max_by(_value, _n) AS mode_value"),
            expr("max(_n) AS n_mode"),
            expr("sum(_n * _values) AS n_known"),
            expr("max_by(_values, _n) AS n_tied"),
        )
    )


def with_group_size(
    df: DataFrame, keys: Sequence[str], name: str = "group_size"
) -> DataFrame:
    """Add a column with the number of rows that share each row's key."""
    sizes_df = (
        drop_incomplete(df, keys)
        .groupBy(*keys)
        .agg(expr(f"count(*) AS {GROUP_ROWS_COLUMN}"))
    )
    return join_large_lookup(
        df, sizes_df.withColumn(name, col(GROUP_ROWS_COLUMN)), keys
    )


def ratio_to_group_mean(df: DataFrame, column: str, mean: str, name: str) -> DataFrame:
    """Add a value's ratio to its group's ``mean``, a column joined from ``group_mean``. A mean of 0 gives null."""
    return df.withColumn(name, try_divide(column, mean))


def find_infrequent_levels(
    df: DataFrame, column: str, max_count: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the values that occur in at most ``max_count`` rows, with their count as ``n``."""
    counts_df = (
        drop_incomplete(df, [*by, column])
        .groupBy(*by, column)
        .agg(expr("count(*) AS n"))
    )
    return counts_df.filter(f"n <= {max_count:d}")


def collapse_infrequent(
    df: DataFrame, column: str, max_count: int, other: Any, by: Sequence[str] = ()
) -> DataFrame:
    """Replace values that occur in at most ``max_count`` rows with ``other``."""
    counted_df = with_group_size(df, [*by, column], "_rows")
    return update_where(
        counted_df, column, expr(f"_rows <= {max_count:d}"), other
    ).drop("_rows")
