"""Single-pass approximate aggregations that shuffle a fixed-size sketch per task, regardless of cardinality."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, lit

from tabgrove.operators.cleaning import drop_incomplete
from tabgrove.operators.reshaping import union_by_name

# 2^15 HyperLogLog registers give a standard error of about 0.6%.
REGISTER_BITS = 15
# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_counts(
    tables: Mapping[str, DataFrame], columns: Sequence[str], combined_scope: str = "all"
) -> DataFrame:
    """Return exact ``n_present`` and estimated ``approx_distinct`` per column, for each table and all tables combined.

    ``scope`` is the table name or ``combined_scope``. Combined rows merge the per-table sketches without another scan.
    """
    stack_args = ", ".join(
        f"'{name}', count(`{name}`), hll_sketch_agg(nvl2(`{name}`, xxhash64(`{name}`), NULL), {REGISTER_BITS})"
        for name in columns
    )
    stack_expr = f"stack({len(columns)}, {stack_args}) AS (column_name, n, sketch)"
    # An unmerged sketch's estimate depends on input order. Merging it with itself makes the estimate deterministic.
    estimate_expr = "hll_sketch_estimate(hll_union(hll_union_agg(sketch), hll_union_agg(sketch))) AS approx_distinct"
    return (
        union_by_name(
            {name: df.selectExpr(stack_expr) for name, df in tables.items()}, "scope"
        )
        .withColumn("scope", explode(array("scope", lit(combined_scope))))
        .groupBy("scope", "column_name")
        .agg(expr("sum(n) AS n_present"), expr(estimate_expr))
    )


def approx_quartiles(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Return the exact ``n``, min and max, and approximate quartiles per group and column.

    Quartiles are observed values from the group. Group and column pairs with only null values are omitted.
    """
    stack_args = ", ".join(
        f"'{name}', count(`{name}`), double(min(`{name}`)), double(max(`{name}`)), "
        f"percentile_approx(double(`{name}`), array(0.25, 0.5, 0.75), {QUANTILE_ACCURACY})"
        for name in columns
    )
    quartiles = (
        expr(f"q[{index}] AS {name}")
        for index, name in enumerate(("q1", "median", "q3"))
    )
    return (
        drop_incomplete(df, keys)
        .groupBy(*keys)
        .agg(
            expr(
                f"stack({len(columns)}, {stack_args}) AS (column_name, n, min_value, max_value, q)"
            )
        )
        .filter("n > 0")
        .select(*keys, "column_name", "n", "min_value", *quartiles, "max_value")
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return every ``level`` with at least ``min_share`` of a string column's non-null values, and none below half that.

    A sketch that tracks k items has a count error of at most 3.5 / k of the values, here under a tenth of
    ``min_share``. A threshold of three quarters of ``min_share`` therefore satisfies both guarantees.
    """
    threshold = 0.75 * min_share
    top_k = int(2 / min_share) + 1
    max_items_tracked = int(40 / min_share) + 1
    stack_args = ", ".join(
        f"'{name}', count(`{name}`), approx_top_k(`{name}`, {top_k}, {max_items_tracked}) FILTER (WHERE `{name}` IS NOT NULL)"
        for name in columns
    )
    return (
        df.selectExpr(
            f"stack({len(columns)}, {stack_args}) AS (column_name, n_present, top)"
        )
        .selectExpr("column_name", "inline(top) AS (level, approx_count)", "n_present")
        .filter(f"approx_count >= {threshold!r}D * n_present")
    )
