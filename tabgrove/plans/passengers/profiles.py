"""Data profiling for the passenger tables: previews, missing values, summary statistics and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabgrove.operators import profiling
from tabgrove.operators.cleaning import drop_incomplete
from tabgrove.operators.groups import group_counts
from tabgrove.operators.ordering import get_first_rows
from tabgrove.operators.reshaping import union_by_name
from tabgrove.operators.sketches import find_frequent_values
from tabgrove.plans.passengers import columns
from tabgrove.plans.passengers.features import (
    categorical_features,
    build_numeric_features,
    with_ticket_groups,
)
from tabgrove.runtime import pin
from tabgrove.sources.schemas import PASSENGER_TRAIN_LAYOUT
from tabgrove.sources.tables import (
    read_combined_splits,
    read_splits,
    read_table,
    read_train,
)

PROFILED_COLUMNS = PASSENGER_TRAIN_LAYOUT.without("passenger_id").names
NUMERIC_COLUMNS = ("survived", "pclass", "age", "sib_sp", "parch", "fare")

PREVIEW_ROWS = 10
# Higher fares are extreme outliers that would distort chart scales.
BELOW_FARE_CAP = "fare < 300"
MIN_FREQUENT_SHARE = 0.005


def table_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten passengers of each split, ordered by id."""
    tables = read_splits(spark, data_dir, "passenger")
    previews = {
        split: get_first_rows(table, PREVIEW_ROWS, ["passenger_id"])
        for split, table in tables.items()
    }
    return union_by_name(previews).select(
        "split", "row_position", *PASSENGER_TRAIN_LAYOUT.names
    )


def complete_case_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the free-text columns and return the training rows with no missing values or outlier fares."""
    filtered = read_table(spark, data_dir, "passenger_train", where=BELOW_FARE_CAP)
    return drop_incomplete(filtered.drop("name", "ticket", "cabin"))


def passenger_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and non-null count of every column in both splits."""
    tables = read_splits(spark, data_dir, "passenger")
    return union_by_name(
        {split: profiling.column_profile(table) for split, table in tables.items()}
    )


def passenger_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, mean, standard deviation, min, max and exact quartiles of each numeric training column."""
    return profiling.numeric_summary(
        read_table(spark, data_dir, "passenger_train"), NUMERIC_COLUMNS
    )


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows for each combination of missing columns, across both splits."""
    return profiling.missing_patterns(
        read_combined_splits(spark, data_dir, "passenger").select(*PROFILED_COLUMNS)
    )


def cohort_fare_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and exact median of fare by class and port."""
    stats = profiling.column_stats(
        read_combined_splits(spark, data_dir, "passenger"),
        "fare",
        ["pclass", "embarked"],
    )
    return stats.selectExpr(
        "pclass",
        "embarked",
        "n + n_missing AS n_rows",
        "n AS n_fares",
        "mean AS mean_fare",
        "sd AS sd_fare",
        "median AS median_fare",
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric and encoded training columns, before imputation."""
    derived_columns = {"family": columns.family_size(), **columns.ordinal_codes()}
    encoded = read_table(spark, data_dir, "passenger_train").withColumns(
        derived_columns
    )
    return profiling.correlation_matrix(encoded, [*NUMERIC_COLUMNS, *derived_columns])


def _load_filled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_numeric_features(read_train(spark, data_dir, "passenger")).drop(
        *columns.KEY
    )


def filled_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each numeric training feature after encoding and imputation, as it is passed to a model."""
    features = pin(_load_filled_features(spark, data_dir))
    return profiling.numeric_summary(features, features.columns)


def filled_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among the label and the final numeric features, to identify redundant features."""
    features = _load_filled_features(spark, data_dir)
    return profiling.correlation_matrix(features, features.columns)


def imputed_missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing-value patterns left in the categorical feature table after cleaning and imputation."""
    features = categorical_features(read_combined_splits(spark, data_dir, "passenger"))
    return profiling.missing_patterns(features.drop(*columns.KEY))


def ticket_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null values in each column per ticket group of the training split."""
    train = read_train(spark, data_dir, "passenger")
    # Only null checks are needed, so replace values with flags to keep strings out of the shuffle.
    non_null_flags = train.withColumn(
        "ticket_number", columns.ticket_number()
    ).selectExpr(
        *columns.KEY,
        "ticket_number",
        *(f"nvl2({name}, true, NULL) AS {name}" for name in PROFILED_COLUMNS),
    )
    return group_counts(
        with_ticket_groups(non_null_flags), ["ticket_group"], PROFILED_COLUMNS
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the surnames, tickets and cabins that account for at least 0.5% of their column's values."""
    passengers = read_combined_splits(spark, data_dir, "passenger").withColumn(
        "surname", columns.surname()
    )
    return find_frequent_values(
        passengers, ["surname", "ticket", "cabin"], MIN_FREQUENT_SHARE
    )
