"""Data profiling for the retail tables: missing values, frequencies, modes and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tabgrove.functions.numbers import divide_half_even
from tabgrove.operators import profiling, sketches
from tabgrove.operators.groups import group_mode
from tabgrove.operators.ordering import reorder_levels
from tabgrove.operators.reshaping import union_by_name
from tabgrove.plans.retail.features import POOLED_ORDER, with_pooled_order
from tabgrove.runtime import pin
from tabgrove.sources.schemas import RETAIL_TRAIN_LAYOUT
from tabgrove.sources.tables import SPLITS, read_combined_splits, read_table

PROFILED_COLUMNS = RETAIL_TRAIN_LAYOUT.without("row_id").names
MEASURE_COLUMNS = ("item_outlet_sales", "item_mrp", "item_weight", "item_visibility")
MODE_GROUP_KEYS = {"outlet_size": "outlet_type", "item_fat_content": "item_identifier"}


def retail_missing_and_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and exact distinct count of every column across both splits."""
    return profiling.missing_and_distinct_counts(
        read_combined_splits(spark, data_dir, "retail").select(*PROFILED_COLUMNS)
    )


def retail_value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full frequency table of every column across both splits, which exposes inconsistent spellings."""
    return profiling.value_frequencies(
        read_combined_splits(spark, data_dir, "retail").select(*PROFILED_COLUMNS)
    )


def group_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent size per outlet type and fat content per item, breaking ties by first occurrence."""
    combined_df = with_pooled_order(read_combined_splits(spark, data_dir, "retail"))
    modes_by_column = {
        column: group_mode(
            combined_df, column, [group_key], POOLED_ORDER
        ).withColumnRenamed(group_key, "group_key")
        for column, group_key in MODE_GROUP_KEYS.items()
    }
    return union_by_name(modes_by_column, "column_name")


def items_ranked_by_mean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order all items by mean sales and assign a dense rank.

    Means are computed in integer cents, so ties do not depend on floating-point summation order.
    """
    totals_df = (
        read_table(spark, data_dir, "retail_train")
        .groupBy("item_identifier")
        .agg(
            expr("count(*) AS n"),
            expr("sum(bigint(rint(item_outlet_sales * 100))) AS cents"),
        )
    )
    mean_sales = divide_half_even(col("cents"), col("n")) / 100
    items_df = pin(
        totals_df.select("item_identifier", "n", mean_sales.alias("mean_sales"))
    )
    return reorder_levels(items_df, "item_identifier", "mean_sales")


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every column, per split and overall, without shuffling raw values."""
    combined_df = read_combined_splits(spark, data_dir, "retail")
    return sketches.approx_distinct_counts(
        {split: combined_df.filter(f"split = '{split}'") for split in SPLITS},
        PROFILED_COLUMNS,
    )


def approx_outlet_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of sales, price, weight and visibility for each outlet."""
    return sketches.approx_quartiles(
        read_table(spark, data_dir, "retail_train"),
        MEASURE_COLUMNS,
        ["outlet_identifier"],
    )
