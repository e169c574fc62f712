"""Union and unpivot helpers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit


def union_by_name(
    tables: Mapping[str, DataFrame], source_column: str = "split"
) -> DataFrame:
    """Union tables by column name, prepending a column with each table's name. Missing columns are filled with null."""
    tagged_dfs = [
        df.select(lit(name).alias(source_column), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    data_type: str,
    id_columns: Sequence[str] = (),
    name: str = "column_name",
    value: str = "value",
) -> DataFrame:
    """Unpivot to one row per input row and column, so one aggregation can process many columns in a single scan."""
    stack_args = ", ".join(
        f"'{column}', CAST(`{column}` AS {data_type})" for column in columns
    )
    return df.select(
        *id_columns,
        expr(f"stack({len(columns)}, {stack_args}) AS (`{name}`, `{value}`)"),
    )
