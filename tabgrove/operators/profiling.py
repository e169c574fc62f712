"""What a table holds: types, gaps, frequencies, summaries and correlations. None runs a job per column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, posexplode
from pyspark.sql.types import NumericType

from tabgrove.functions.categories import array_literal
from tabgrove.operators.cleaning import drop_incomplete
from tabgrove.operators.comoments import compute_pairwise_moments
from tabgrove.operators.quantiles import exact_quantiles
from tabgrove.operators.reshaping import unpivot_columns

HAS_VALUE_FILTER = "text_value IS NOT NULL OR number_value IS NOT NULL"


def column_profile(df: DataFrame) -> DataFrame:
    """Each column's name, place, type, and count of rows and of known values."""
    rows = ", ".join(
        f"'{name}', {ordinal}, '{kind}', count(*), count(`{name}`)"
        for ordinal, (name, kind) in enumerate(df.dtypes, start=1)
    )
    return df.selectExpr(
        f"stack({len(df.columns)}, {rows}) AS (column_name, ordinal, data_type, n_rows, n_present)"
    )


def value_frequencies(df: DataFrame, keep_missing: bool = False) -> DataFrame:
    """The count ``n`` of every value of every column, as a ``text_value`` or a ``number_value``."""
    cells = ", ".join(
        (
            f"'{field.name}', string(NULL), double(`{field.name}`)"
            if isinstance(field.dataType, NumericType)
            else f"'{field.name}', string(`{field.name}`), double(NULL)"
        )
        for field in df.schema
    )
    values = df.selectExpr(
        f"stack({len(df.columns)}, {cells}) AS (column_name, text_value, number_value)"
    )
    if not keep_missing:
        values = values.filter(HAS_VALUE_FILTER)
    return values.groupBy(*values.columns).agg(expr("count(*) AS n"))


def missing_and_distinct_counts(df: DataFrame) -> DataFrame:
    """Per column: ``n_rows``, ``n_missing`` and the exact ``n_distinct``, in which missing counts as one value."""
    kinds = sorted({kind for _, kind in df.dtypes})
    slots = ", ".join(f"_value{index}" for index in range(len(kinds)))
    cells = ", ".join(
        f"'{name}', `{name}` IS NULL, "
        + ", ".join(f"`{name}`" if slot == kind else "NULL" for slot in kinds)
        for name, kind in df.dtypes
    )
    values = df.selectExpr(
        f"stack({len(df.columns)}, {cells}) AS (column_name, _missing, {slots})"
    )
    return _aggregate_counts_by_column(
        values.groupBy(*values.columns)
        .count()
        .select("column_name", "_missing", "count"),
        df.columns,
    )


def counts_from_frequencies(
    frequencies: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """``missing_and_distinct_counts`` from ``value_frequencies`` that kept the missing values."""
    return _aggregate_counts_by_column(
        frequencies.selectExpr(
            "column_name", f"NOT ({HAS_VALUE_FILTER}) AS _missing", "n AS count"
        ),
        columns,
    )


def _aggregate_counts_by_column(
    frequencies: DataFrame, columns: Sequence[str]
) -> DataFrame:
    # A zero count per column keeps the columns of an empty table in the report.
    zeros = frequencies.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(columns))), lit(True), lit(0)
    )
    return (
        frequencies.union(zeros)
        .groupBy("column_name")
        .agg(
            expr("sum(count) AS n_rows"),
            expr("sum(if(_missing, count, 0)) AS n_missing"),
            expr("count_if(count > 0) AS n_distinct"),
        )
    )


def missing_patterns(df: DataFrame) -> DataFrame:
    """Rows per ``pattern``, which spells the columns in order as 1 for known and 0 for missing."""
    pattern = ", ".join(f"if(`{name}` IS NULL, '0', '1')" for name in df.columns)
    return (
        df.groupBy(expr(f"concat({pattern}) AS pattern"))
        .agg(expr("count(*) AS n_rows"))
        .withColumn("n_missing_columns", expr("length(replace(pattern, '1', ''))"))
    )


def column_stats(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Per group: counts of known and missing values, mean, sample deviation, extremes and exact quartiles."""
    values = drop_incomplete(df, keys).select(
        *keys, expr(f"double(`{column}`) AS value")
    )
    moments = values.groupBy(*keys).agg(
        expr("count(value) AS n"),
        expr("count_if(value IS NULL) AS n_missing"),
        expr("avg(value) AS mean"),
        expr("stddev_samp(value) AS sd"),
        expr("min(value) AS min_value"),
        expr("max(value) AS max_value"),
    )
    return moments.join(
        exact_quantiles(values, "value", keys).drop("n"), list(keys), "left"
    ).select(
        *keys,
        "n",
        "n_missing",
        "mean",
        "sd",
        "min_value",
        "q1",
        "median",
        "q3",
        "max_value",
    )


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_stats`` of the whole table, one row per column."""
    stats = column_stats(
        unpivot_columns(df, columns, "double"), "value", ["column_name"]
    )
    names = df.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(columns))).alias("column_name")
    )
    return names.join(stats, "column_name", "left").fillna(0, ["n", "n_missing"])


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson's ``correlation`` of each ordered pair of columns, over the ``n`` rows where both are known.

    It is null where either column is constant on those rows. The table is read once, however wide it is.
    """
    return expression_correlations(df, {name: col(f"`{name}`") for name in columns})


def expression_correlations(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """The ``correlation_matrix`` of numbers or conditions, by names that need not be fit for columns."""
    r = "products / sqrt(squares_i) / sqrt(squares_j)"
    triangle = compute_pairwise_moments(df, list(columns.values())).selectExpr(
        "array(j, i) AS cell",
        "n",
        f"if(least(squares_i, squares_j) > 0, {r}, NULL) AS r",
    )
    names = array_literal(columns, "string")
    return (
        df.sparkSession.range(0, 1, 1, 1)
        .select(posexplode(names).alias("i", "column_x"))
        .select("*", posexplode(names).alias("j", "column_y"))
        .withColumn("cell", expr("array(least(i, j), greatest(i, j))"))
        .join(triangle, "cell", "left")
        .selectExpr(
            "column_x",
            "column_y",
            "coalesce(n, 0) AS n",
            "if(i = j OR abs(r) > 1, signum(r), r) AS correlation",
        )
    )
