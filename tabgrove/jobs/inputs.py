"""Readers for the train and test CSV inputs of each job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, monotonically_increasing_id

from tabgrove.operators.cleaning import cast_columns
from tabgrove.operators.reshaping import union_by_name
from tabgrove.runtime import run_concurrently, pin
from tabgrove.sources.csv_files import SINGLE_LINE, CsvOptions, csv_scan
from tabgrove.sources.csv_lines import PASSENGER_FEED, RETAIL_FEED, Feed
from tabgrove.sources.schemas import (
    PASSENGER_TEST_LAYOUT,
    PASSENGER_TRAIN_LAYOUT,
    RETAIL_TEST_LAYOUT,
    RETAIL_TRAIN_LAYOUT,
)
from tabgrove.sources.tables import IS_TEST, SPLITS


def read_passengers(
    spark: SparkSession, train_path: str, test_path: str, options: CsvOptions
) -> DataFrame:
    """Read, union and validate the passenger train and test inputs."""
    inputs = {
        "train": (train_path, PASSENGER_TRAIN_LAYOUT),
        "test": (test_path, PASSENGER_TEST_LAYOUT),
    }
    split_dfs = {
        split: csv_scan(spark, *source, options) for split, source in inputs.items()
    }
    return _validate_input(union_by_name(split_dfs), "passenger_id", PASSENGER_FEED)


def read_listings(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    options: CsvOptions,
    row_ids: bool,
) -> DataFrame:
    """Read, union and validate the retail inputs, generating ids for files without a leading Row_Id column."""
    split_dfs = {}
    for split, path, layout in (
        ("train", train_path, RETAIL_TRAIN_LAYOUT),
        ("test", test_path, RETAIL_TEST_LAYOUT),
    ):
        if row_ids:
            split_dfs[split] = csv_scan(spark, path, layout, options)
        else:
            df = csv_scan(spark, path, layout.without("row_id"), options)
            split_dfs[split] = df.select(
                monotonically_increasing_id().alias("row_id"), "*"
            )
    return _validate_input(
        union_by_name(split_dfs), "row_id", RETAIL_FEED, may_repeat=row_ids
    )


def read_with_inferred_schema(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    options: CsvOptions = SINGLE_LINE,
) -> DataFrame:
    """Read both inputs with schema inference and union them by name. ``column_types`` lists each input's inferred types."""

    def read(path: str) -> DataFrame:
        df = csv_scan(spark, path, options=options)
        return df.withColumn(
            "column_types", lit(",".join(dtype for _, dtype in df.dtypes))
        )

    split_dfs = dict(
        zip(
            SPLITS,
            run_concurrently(spark, lambda: read(train_path), lambda: read(test_path)),
            strict=True,
        )
    )
    string_cols = {
        name
        for df in split_dfs.values()
        for name, dtype in df.dtypes
        if dtype == "string"
    }
    for split, df in split_dfs.items():
        split_dfs[split] = cast_columns(
            df, dict.fromkeys(string_cols.intersection(df.columns), "string")
        )
    return union_by_name(split_dfs)


def load_inferred_listings(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    options: CsvOptions = SINGLE_LINE,
) -> DataFrame:
    """Read listings with ``read_with_inferred_schema`` and cast known columns to their retail schema types."""
    df = read_with_inferred_schema(spark, train_path, test_path, options)
    return cast_columns(
        df,
        {
            name: dtype
            for name, dtype, _ in RETAIL_TRAIN_LAYOUT.fields
            if name in df.columns
        },
    )


def _validate_input(
    df: DataFrame, id_col: str, feed: Feed, may_repeat: bool = True
) -> DataFrame:
    """Eagerly parse all fields and validate keys and labels, so invalid input fails before any output is written."""
    parsed_df = pin(df)
    rules = [
        *(f"{name} IS NOT NULL" for name in (id_col, *feed.key)),
        f"({IS_TEST} OR {feed.label_rule}) IS TRUE",
    ]
    validation_df = parsed_df.select(
        "split", id_col, expr(f"{' AND '.join(rules)} AS sound")
    )
    if may_repeat:
        validation_df = validation_df.groupBy("split", id_col).agg(
            expr("count(*) = 1 AND every(sound) AS sound")
        )
    invalid_row = validation_df.filter("NOT sound").first()
    if invalid_row:
        raise ValueError(
            f"In {invalid_row.split}, {id_col} {invalid_row[id_col]} is repeated or lacks a key or valid label."
        )
    return parsed_df
