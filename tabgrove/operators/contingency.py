"""Contingency tables for pairs of categorical columns."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, expr, get, lit

from tabgrove.operators.cleaning import drop_incomplete
from tabgrove.operators.lookups import join_small_lookup
from tabgrove.runtime import pin


def count_value_pairs(df: DataFrame, x: str, y: str) -> DataFrame:
    """Return the count ``n`` of each observed pair of non-null values."""
    return drop_incomplete(df, [x, y]).groupBy(x, y).agg(expr("count(*) AS n"))


def crosstab(
    df: DataFrame,
    level_column: str,
    outcome_column: str,
    outcomes: Sequence[Any],
    by: Sequence[str] = (),
) -> DataFrame:
    """Cross-tabulate each observed level against each observed value in ``outcomes``, including empty cells.

    Returns ``n`` and the marginal totals ``level_total``, ``outcome_total`` and ``total``, per ``by`` group.
    Outcomes are counted in wide format and then unpivoted, so the number of levels is unbounded.
    """
    indices = range(len(outcomes))
    outcome_counts = array(
        *(count_if(col(outcome_column) == value) for value in outcomes)
    )
    level_counts_df = pin(
        drop_incomplete(df, [*by, level_column])
        .groupBy(*by, level_column)
        .agg(outcome_counts.alias("_counts"))
    )
    marginals_df = level_counts_df.groupBy(*by).agg(
        *(expr(f"sum(_counts[{i}]) AS _total{i}") for i in indices)
    )
    total_columns = [f"_total{i}" for i in indices]
    return (
        join_small_lookup(level_counts_df, marginals_df, by)
        .selectExpr("*", "posexplode(_counts) AS (_place, n)")
        .select(
            *by,
            level_column,
            get(lit(list(outcomes)), "_place").alias(outcome_column),
            "n",
            expr(" + ".join(f"_counts[{i}]" for i in indices) + " AS level_total"),
            get(array(*total_columns), "_place").alias("outcome_total"),
            expr(" + ".join(total_columns) + " AS total"),
        )
        .filter("level_total > 0 AND outcome_total > 0")
    )


def with_proportions(crosstab_df: DataFrame) -> DataFrame:
    """Replace the marginal totals of a ``crosstab`` with each cell's proportion of its outcome and of its level."""
    proportions = {
        "share_of_outcome": expr("n / outcome_total"),
        "share_of_level": expr("n / level_total"),
    }
    return crosstab_df.withColumns(proportions).drop(
        "level_total", "outcome_total", "total"
    )


def with_pearson_residuals(crosstab_df: DataFrame) -> DataFrame:
    """Replace the marginal totals of a ``crosstab`` with proportions, expected counts under independence and Pearson residuals."""
    return crosstab_df.selectExpr(
        "* EXCEPT (level_total, outcome_total, total)",
        "n / total AS share",
        "n / level_total AS share_of_level",
        "double(level_total) * outcome_total / total AS expected",
        "(n - expected) / sqrt(expected) AS residual",
    )
