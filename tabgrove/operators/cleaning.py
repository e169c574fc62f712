"""Data cleaning: null handling, casting, keyed updates and deduplication."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, nullif, struct, when

# SQL literals that represent a missing value besides null, by column type.
MISSING_LITERALS = {"string": "''", "double": "double('nan')", "float": "float('nan')"}


def normalise_missing(df: DataFrame) -> DataFrame:
    """Convert NaN and empty strings to null. Zeros and whitespace-only strings are preserved."""
    return df.selectExpr(
        *(
            (
                f"if(`{name}` = {MISSING_LITERALS[dtype]}, NULL, `{name}`) AS `{name}`"
                if dtype in MISSING_LITERALS
                else f"`{name}`"
            )
            for name, dtype in df.dtypes
        )
    )


def sentinel_to_null(df: DataFrame, column: str, sentinel: Any) -> DataFrame:
    """Replace a sentinel value, such as a fare of 0, with null."""
    return df.withColumn(column, nullif(column, lit(sentinel)))


def update_where(
    df: DataFrame, column: str, condition: Column, value: Any
) -> DataFrame:
    """Overwrite a column where the condition is true. Rows where it is null are unchanged."""
    return df.withColumn(column, when(condition, value).otherwise(col(column)))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given SQL types. Values that cannot be cast become null."""
    return df.withColumns(
        {name: expr(f"try_cast(`{name}` AS {dtype})") for name, dtype in types.items()}
    )


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this filter supports predicate pushdown."""
    return df.filter(
        " AND ".join(f"`{name}` IS NOT NULL" for name in columns or df.columns)
    )


def replace_columns_by_key(
    df: DataFrame, source_df: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Replace ``columns`` with the values from ``source_df``, left-joined on a unique key."""
    return (
        df.drop(*columns)
        .join(source_df.select(*key, *columns), list(key), "left")
        .select(*df.columns)
    )


def patch_by_key(
    df: DataFrame, updates_df: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Update ``columns`` with the non-null values of ``updates_df``, which must have at most one row per key.

    A null never overwrites an existing value. Extra columns of ``updates_df`` are added to the result.
    """
    temp_names = {name: f"_new_{name}" for name in columns}
    return (
        df.join(updates_df.withColumnsRenamed(temp_names), list(key), "left")
        .withColumns(
            {name: coalesce(temp_name, name) for name, temp_name in temp_names.items()}
        )
        .select(
            *df.columns,
            *(name for name in updates_df.columns if name not in df.columns),
        )
    )


def get_latest_rows(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Return the latest row per key by ``order_by``, with any ``aggregations`` computed over all rows of that key.

    Using an aggregation deduplicates hot keys map-side before the shuffle, and also works on streaming DataFrames.
    """
    value_columns = [name for name in df.columns if name not in key]
    latest_df = df.groupBy(*key).agg(
        max_by(struct(*value_columns), struct(*order_by)).alias("_latest"),
        *aggregations,
    )
    return latest_df.select(*key, "_latest.*", *latest_df.columns[len(key) + 1 :])
