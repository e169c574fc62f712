"""The three passenger feature tables (numeric, binned and categorical) and the transformations that build them.

Each builder takes a passenger DataFrame with a ``split`` column and returns one row per passenger.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tabgrove.functions.categories import (
    bin_right_closed,
    indicator_flag,
    bin_left_closed,
    first_matching_label,
)
from tabgrove.functions.text import composite_key, prefix_category
from tabgrove.models.chained_imputation import ChainedImputer
from tabgrove.operators.cleaning import sentinel_to_null
from tabgrove.operators.groups import collapse_infrequent, find_infrequent_levels
from tabgrove.operators.imputation import (
    fill_from,
    fill_group_mean,
    fill_group_median,
    compute_mean_fills,
    compute_median_fills,
)
from tabgrove.operators.ordering import group_consecutive_values
from tabgrove.plans.passengers import columns
from tabgrove.plans.passengers.columns import KEY, MAX_SMALL_FAMILY_SIZE
from tabgrove.runtime import run_concurrently, pin
from tabgrove.sources.tables import read_combined_splits

ADULT_AGE = 18
# Inclusive lower bound on age for each band.
AGE_BANDS = {"Child": -math.inf, "Teen": 9, "Adult": ADULT_AGE}

# Fare bands are right-closed, so a fare of exactly 10 is labeled <10.
FARE_BREAKS = (-1, 10, 20, 30, 600)
FARE_LABELS = ("<10", "10-20", "20-30", "30+")

NO_FAMILY_ID = "Small"
DEFAULT_PORT = "C"

AGE_AND_DECK_IMPUTER = ChainedImputer(
    key=KEY,
    targets=("age", "deck"),
    numbers=("age", "sib_sp", "parch", "fare", "family_size", "alone"),
    categories=("deck", "pclass", "sex", "embarked", "title", "family_band"),
)


def with_ticket_groups(passengers: DataFrame) -> DataFrame:
    """Add ``sort_position``, ``ticket_group`` and ``group_size`` from ``ticket_number``, within each split.

    Passengers traveling together have equal or consecutive ticket numbers.
    """
    grouped = group_consecutive_values(
        passengers, "ticket_number", ["passenger_id"], by=["split"]
    )
    return grouped.withColumnsRenamed(
        {"position": "sort_position", "run": "ticket_group", "run_size": "group_size"}
    )


def build_numeric_features(
    passengers: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build ordinal codes, family flags and ticket groups, imputing fare by family size and age by title.

    Statistics are computed per split. A fare of 0 is treated as missing. Columns in ``keep`` are passed through.
    """
    family_size = col("family")
    flags = {
        "child": indicator_flag(col("age") < ADULT_AGE),
        "single": indicator_flag(family_size == 1),
        "small_fam": indicator_flag(family_size <= MAX_SMALL_FAMILY_SIZE),
        "large_fam": indicator_flag(family_size > MAX_SMALL_FAMILY_SIZE),
    }
    output_columns = [
        *KEY,
        "survived",
        "pclass",
        "sex",
        "title",
        "embarked",
        "family",
        "age",
        "fare",
        "cabin",
        *flags,
    ]
    encoded = pin(
        passengers.withColumns(
            {**columns.ordinal_codes(), "family": columns.family_size()}
        )
        .withColumns(flags)
        .transform(sentinel_to_null, "fare", 0)
        .select(*output_columns, "ticket_number", *keep)
    )
    grouped, median_fares, mean_ages = run_concurrently(
        passengers.sparkSession,
        lambda: with_ticket_groups(encoded),
        lambda: pin(compute_median_fills(encoded, "fare", ["split", "family"])),
        lambda: pin(compute_mean_fills(encoded, "age", ["split", "title"])),
    )
    return (
        grouped.transform(fill_from, "fare", median_fares)
        .transform(fill_from, "age", mean_ages)
        .select(*output_columns, "ticket_number", "ticket_group", "group_size", *keep)
    )


def build_binned_features(passengers: DataFrame) -> DataFrame:
    """Build fare bands, merged titles, a child flag and family ids. Statistics are computed per split."""
    return (
        fill_group_mean(passengers, "fare", ["split"])
        .select(
            *KEY,
            "survived",
            "pclass",
            "sex",
            columns.family_size().alias("family_size"),
            bin_right_closed(col("fare"), FARE_BREAKS, FARE_LABELS).alias("fare_band"),
            columns.is_young_child().alias("child"),
            columns.merged_title().alias("title"),
            columns.large_family_id().alias("family_id"),
        )
        .transform(
            collapse_infrequent,
            "family_id",
            MAX_SMALL_FAMILY_SIZE,
            NO_FAMILY_ID,
            by=["split"],
        )
        .fillna({"family_id": NO_FAMILY_ID})
    )


def clean_passengers(passengers: DataFrame) -> DataFrame:
    """Derive the categorical features that need no model (name parts, family, deck) and fill missing port and fare."""
    size = columns.family_size()
    surname = columns.surname()
    enriched = passengers.fillna({"embarked": DEFAULT_PORT}).withColumns(
        {
            "surname": surname,
            "title": columns.common_title(),
            "family_size": size,
            "family": composite_key([surname, size], "_"),
            "family_band": columns.family_band(),
            "alone": indicator_flag(size == 1),
            "deck": prefix_category("cabin", 1),
        }
    )
    return fill_group_median(
        enriched.drop("name", "ticket", "cabin"), "fare", ["pclass", "embarked"]
    )


def with_life_stage(passengers: DataFrame) -> DataFrame:
    """Add the ``child`` and ``mother`` columns. Expects cleaned passengers with imputed ages."""
    is_mother = expr(
        f"sex = 'female' AND parch > 0 AND age >= {ADULT_AGE} AND title = 'Mrs'"
    )
    return passengers.withColumns(
        {
            "child": bin_left_closed(col("age"), AGE_BANDS),
            "mother": first_matching_label([(is_mother, "Mother")], "Not Mother"),
        }
    )


def categorical_features(passengers: DataFrame) -> DataFrame:
    """Build categorical features, computing statistics across both splits and imputing ages with random forests.

    Imputed decks are only used to predict age; the output keeps the original deck values.
    """
    imputed = AGE_AND_DECK_IMPUTER.fill(clean_passengers(passengers), wanted=["age"])
    return with_life_stage(imputed).select(
        *KEY,
        "survived",
        "pclass",
        "sex",
        "surname",
        "title",
        "family_size",
        "family",
        "family_band",
        "alone",
        "deck",
        "embarked",
        "fare",
        "age",
        "child",
        "mother",
    )


def passenger_ordinal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's sex, port, deck, ticket and title encoded as numbers."""
    codes = columns.ordinal_codes()
    return (
        read_combined_splits(spark, data_dir, "passenger")
        .withColumns(codes)
        .select(*KEY, *codes)
    )


def passenger_name_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's surname, and their title under both title mappings."""
    return read_combined_splits(spark, data_dir, "passenger").select(
        *KEY,
        columns.surname().alias("surname"),
        columns.merged_title().alias("merged_title"),
        columns.common_title().alias("common_title"),
    )


def ticket_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's position in ticket order, ticket group and group size."""
    tickets = read_combined_splits(spark, data_dir, "passenger").select(
        *KEY, columns.ticket_number().alias("ticket_number")
    )
    return with_ticket_groups(tickets)


def rare_family_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the large-family ids that are too infrequent within a split to get their own category."""
    families = read_combined_splits(spark, data_dir, "passenger").withColumn(
        "family_id", columns.large_family_id()
    )
    return find_infrequent_levels(
        families, "family_id", MAX_SMALL_FAMILY_SIZE, by=["split"]
    )


def numeric_survival_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric feature table for both splits, used to train the shallow forest."""
    return build_numeric_features(
        read_combined_splits(spark, data_dir, "passenger")
    ).drop("ticket_number")


def binned_survival_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the binned feature table for both splits, used to train the tuned forest."""
    return build_binned_features(read_combined_splits(spark, data_dir, "passenger"))


def categorical_survival_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categorical feature table for both splits, used to train the voting forest."""
    return categorical_features(read_combined_splits(spark, data_dir, "passenger"))
