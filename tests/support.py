"""Test helpers for building small tables and comparing results."""

import contextlib
import io
import math
import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tabgrove.sources.outputs import published
from tabgrove.sources.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
NAN = float("nan")


def create_arrow_table(schema, rows):
    """Create an Arrow table from row tuples and a DDL schema such as ``"id int, name string"``."""
    fields = [part.replace("`", "").split() for part in schema.split(",")]
    rows = list(rows)
    columns = [
        pa.array([row[i] for row in rows], ARROW_TYPES[dtype])
        for i, (_, dtype) in enumerate(fields)
    ]
    return pa.table(columns, [name for name, _ in fields])


def create_df(spark, schema, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows))


def collect_sorted_rows(table):
    """Return the rows of a DataFrame, Arrow table or iterable as sorted tuples.

    Non-float values are compared first so that floating-point noise does not affect the order.
    """
    if isinstance(table, DataFrame):
        table = table.toArrow()
    rows = (
        zip(*(column.to_pylist() for column in table.columns))
        if isinstance(table, pa.Table)
        else table
    )

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected):
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        matches = (
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(matches), f"{actual_row} instead of {expected_row}"


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = f"{data_dir}/{name}.parquet"
            if os.path.exists(path):
                files = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df, data_dir, sql):
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def to_pandas(df):
    return df.toArrow().to_pandas()


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_latest_output_path(spark, output_dir):
    return Path(published(spark, str(output_dir)))


def read_lines_by_file(folder):
    return [path.read_text().splitlines() for path in folder.glob("part-*")]


def fit_predict_least_squares(features, formula):
    """Fit exact least squares on the training split and predict all rows; NaN where the prediction is not unique."""
    is_train = (features.split == "train").to_numpy()
    numeric = features[list(formula.numbers)]
    numeric = (numeric - numeric[is_train].mean()).fillna(0)
    one_hot = pd.get_dummies(features[list(formula.categories)], dummy_na=True)
    design_matrix = np.column_stack([np.ones(len(features)), numeric, one_hot]).astype(
        float
    )
    pseudoinverse = np.linalg.pinv(design_matrix[is_train], rcond=1e-11)
    is_estimable = np.isclose(
        design_matrix @ (pseudoinverse @ design_matrix[is_train]),
        design_matrix,
        atol=1e-6,
    ).all(axis=1)
    return np.where(
        is_estimable,
        design_matrix @ (pseudoinverse @ features[formula.label][is_train]),
        np.nan,
    )
