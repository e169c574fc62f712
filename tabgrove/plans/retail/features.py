"""Build and encode the twelve features used by the sales models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr

from tabgrove.functions.categories import recode_values
from tabgrove.functions.numbers import linear_combination
from tabgrove.functions.text import prefix_category
from tabgrove.models.formula import Formula
from tabgrove.operators import encoding
from tabgrove.operators.cleaning import update_where
from tabgrove.operators.groups import group_mean, ratio_to_group_mean
from tabgrove.operators.imputation import (
    fill_from,
    compute_mode_fills,
    replace_sentinel_with_mean,
)
from tabgrove.operators.lookups import (
    GROUP_ROWS_COLUMN,
    SkewedLookup,
    join_large_lookup,
)
from tabgrove.operators.ordering import split_by_position
from tabgrove.operators.profiling import expression_correlations
from tabgrove.operators.reshaping import union_by_name
from tabgrove.runtime import run_concurrently, resolve_output_folder, pin
from tabgrove.sources.outputs import publishing, write_table
from tabgrove.sources.tables import IS_TEST, IS_TRAIN, read_combined_splits, read_splits

# row_id is unique only within a split.
KEY = ("split", "row_id")
LISTING_KEY = ("item_identifier", "outlet_identifier")
POOLED_ORDER = ("is_test", "row_id")

# Maps variant spellings to the two canonical fat content values.
FAT_CONTENT_SYNONYMS = {"low fat": "Low Fat", "LF": "Low Fat", "reg": "Regular"}
# Item identifier prefix for non-consumable goods; also used as their fat content value.
NON_CONSUMABLE = "NC"
# The year in which the sales were recorded.
SALES_YEAR = 2013
DEFAULT_OUTLET_SIZE = "Small"
COMMON_LEVEL_SHARE = 0.001

FEATURE_COLUMNS = (
    *KEY,
    "item_identifier",
    "item_fat_content",
    "item_visibility",
    "item_weight",
    "item_type",
    "item_mrp",
    "outlet_identifier",
    "outlet_size",
    "outlet_location_type",
    "outlet_type",
    "mean_visibility",
    "general_type",
    "open_years",
    "item_outlet_sales",
)
SALES_FORMULA = Formula(
    label="item_outlet_sales",
    key=KEY,
    numbers=(
        "item_visibility",
        "item_weight",
        "item_mrp",
        "mean_visibility",
        "open_years",
    ),
    categories=(
        "item_fat_content",
        "item_type",
        "outlet_identifier",
        "outlet_size",
        "outlet_location_type",
        "outlet_type",
        "general_type",
    ),
)


def with_pooled_order(df: DataFrame) -> DataFrame:
    """Add the ``is_test`` column that ``POOLED_ORDER`` uses to sort train rows before test rows."""
    return df.withColumn("is_test", expr(IS_TEST))


def item_means(df: DataFrame) -> DataFrame:
    """Compute the mean weight and mean visibility of each item, including zero values."""
    return group_mean(
        df,
        {"avg_weight": "item_weight", "avg_visibility": "item_visibility"},
        ["item_identifier"],
    )


def compute_outlet_size_modes(df: DataFrame) -> DataFrame:
    """Return the most frequent outlet size for each outlet type, as an imputation lookup table."""
    return compute_mode_fills(
        with_pooled_order(df), "outlet_size", ["outlet_type"], POOLED_ORDER
    )


def save_statistics(train: DataFrame, folder: str) -> list[DataFrame]:
    """Write and return the item means and outlet size modes used to impute missing values in later batches."""
    return run_concurrently(
        train.sparkSession,
        lambda: write_table(item_means(train), f"{folder}/item_means"),
        lambda: write_table(compute_outlet_size_modes(train), f"{folder}/outlet_sizes"),
    )


def load_statistics(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Read the item means and outlet size modes written by ``save_statistics``."""
    return [
        spark.read.parquet(f"{folder}/{name}")
        for name in ("item_means", "outlet_sizes")
    ]


def build_sales_features(
    df: DataFrame,
    means_lookup: DataFrame | SkewedLookup | None = None,
    sizes_lookup: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build the sales features for listings with a ``split`` column, passing through the columns in ``keep``.

    Imputation statistics are computed from ``df`` unless ``means_lookup`` and ``sizes_lookup`` supply precomputed
    ones, in which case ``df`` may be a streaming DataFrame. A visibility of 0 is treated as missing and imputed
    with the item's mean. ``mean_visibility`` is the ratio of the visibility to that mean.
    """
    size_imputed_df = fill_from(
        df, "outlet_size", sizes_lookup or compute_outlet_size_modes(df)
    )
    derived_columns = {
        "item_weight": coalesce("item_weight", "avg_weight"),
        "item_fat_content": recode_values(
            col("item_fat_content"), FAT_CONTENT_SYNONYMS
        ),
        "general_type": prefix_category("item_identifier", 2),
        "open_years": linear_combination(
            {"outlet_establishment_year": -1}, constant=SALES_YEAR
        ),
    }
    return (
        join_large_lookup(
            size_imputed_df, means_lookup or item_means(df), ["item_identifier"]
        )
        .withColumns(derived_columns)
        .fillna({"outlet_size": DEFAULT_OUTLET_SIZE})
        .transform(replace_sentinel_with_mean, "item_visibility", "avg_visibility")
        .transform(
            ratio_to_group_mean, "item_visibility", "avg_visibility", "mean_visibility"
        )
        .transform(
            update_where,
            "item_fat_content",
            col("general_type") == NON_CONSUMABLE,
            NON_CONSUMABLE,
        )
        .select(*FEATURE_COLUMNS, *keep)
    )


def retail_sales_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales features for train and test, using statistics computed over both splits."""
    return build_sales_features(read_combined_splits(spark, data_dir, "retail"))


def union_and_positional_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union and number the train and test rows, then split by row position to recover the original splits."""
    tables = read_splits(spark, data_dir, "retail")
    passthrough_columns = ["row_id", *LISTING_KEY, "item_outlet_sales"]
    combined_df = with_pooled_order(union_by_name(tables)).select(
        "is_test", *passthrough_columns
    )
    split_df = split_by_position(combined_df, POOLED_ORDER, tables["train"].count())
    return split_df.select(
        "row_position", "split", "split_position", *passthrough_columns
    )


def retail_factor_levels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the integer code and per-split row counts for every level of the categorical features.

    Publishes the encoding ``dictionary``, fitted on the train rows only, and the ``coded`` table for both splits.
    """
    features_df = pin(retail_sales_features(spark, data_dir))
    with publishing(
        spark, resolve_output_folder(spark, output, "factor-levels")
    ) as folder:
        levels_df = write_table(
            encoding.fit_levels(features_df.filter(IS_TRAIN), SALES_FORMULA.categories),
            f"{folder}/dictionary",
        )
        encoded_df = write_table(
            encoding.encode_factors(features_df, levels_df, SALES_FORMULA.categories),
            f"{folder}/coded",
        )

    stack_args = ", ".join(
        f"'{name}', {name}, {name}_code" for name in SALES_FORMULA.categories
    )
    return (
        encoded_df.selectExpr(
            "split",
            f"stack({len(SALES_FORMULA.categories)}, {stack_args}) AS (column_name, level, code)",
        )
        .filter("level IS NOT NULL")
        .groupBy("column_name", "level", "code")
        .agg(
            expr(f"count_if({IS_TRAIN}) AS n_train"),
            expr(f"count_if({IS_TEST}) AS n_test"),
        )
    )


def sales_term_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of sales, numeric features and common-level indicators on the train rows.

    Nulls remaining in the numeric features are not imputed.
    """
    train_df = pin(
        retail_sales_features(spark, data_dir)
        .filter(IS_TRAIN)
        .select(SALES_FORMULA.label, *SALES_FORMULA.features)
    )
    # At most 1 / COMMON_LEVEL_SHARE levels per column can meet this threshold, which bounds the collect below.
    is_common = col(GROUP_ROWS_COLUMN) >= COMMON_LEVEL_SHARE * train_df.count()
    common_levels_df = encoding.level_counts(train_df, SALES_FORMULA.categories).filter(
        is_common
    )
    terms = {name: col(name) for name in (SALES_FORMULA.label, *SALES_FORMULA.numbers)}
    terms |= {
        f"{name}={level}": col(name) == level
        for name, level, _ in sorted(common_levels_df.collect())
    }
    return expression_correlations(train_df, terms)


def retail_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse design matrix for the linear sales model, with one row per listing and term."""
    features_df = pin(
        retail_sales_features(spark, data_dir).select(*KEY, *SALES_FORMULA.features)
    )
    return encoding.design_matrix(
        features_df,
        features_df.filter(IS_TRAIN),
        KEY,
        SALES_FORMULA.numbers,
        SALES_FORMULA.categories,
    )
