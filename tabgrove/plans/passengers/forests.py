"""Features, hyperparameters, training and diagnostics for the three random forest survival classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabgrove.models import importance, metrics, out_of_bag
from tabgrove.models.forest import Forest
from tabgrove.models.formula import Formula
from tabgrove.models.settings import ForestSettings
from tabgrove.models.training import fit_forest
from tabgrove.plans.passengers.columns import KEY
from tabgrove.plans.passengers.features import (
    categorical_features,
    build_numeric_features,
)
from tabgrove.runtime import pin, ensure_min_partitions
from tabgrove.sources.tables import IS_TRAIN, read_combined_splits, read_train

NUMERIC_FORMULA = Formula(
    label="survived",
    key=KEY,
    classes=2,
    numbers=(
        "pclass",
        "sex",
        "title",
        "embarked",
        "family",
        "age",
        "fare",
        "cabin",
        "small_fam",
        "group_size",
    ),
)
SHALLOW_FOREST_SETTINGS = ForestSettings(
    trees=50,
    max_depth=5,
    features_per_split=2,
    min_split_fraction=0.001,
    min_leaf_fraction=0.0001,
)

CATEGORICAL_FORMULA = Formula(
    label="survived",
    key=KEY,
    classes=2,
    numbers=("family_size", "fare"),
    categories=("pclass", "sex", "title", "family_band", "child", "mother"),
)
VOTING_FOREST_SETTINGS = ForestSettings(
    trees=300, max_depth=8, features_per_split=2, vote=True, seed=214
)

BINNED_FORMULA = Formula(
    label="survived",
    key=KEY,
    classes=2,
    numbers=("pclass", "family_size", "child"),
    categories=("sex", "fare_band", "title", "family_id"),
    indicators=True,
)
TUNED_FOREST_SETTINGS = ForestSettings(
    trees=50, max_depth=8, min_split_fraction=0.001, vote=True
)


def materialize_model_input(features: DataFrame, formula: Formula) -> DataFrame:
    """Materialize the key, label and feature columns so that fitting and scoring passes do not recompute them."""
    return pin(features.select(*formula.key, formula.label, *formula.features))


def fit_shallow_forest(passengers: DataFrame) -> tuple[Forest, DataFrame]:
    """Fit the shallow forest on the training split and return it with the numeric features of all rows."""
    features = materialize_model_input(
        build_numeric_features(passengers), NUMERIC_FORMULA
    )
    return (
        fit_forest(features.filter(IS_TRAIN), NUMERIC_FORMULA, SHALLOW_FOREST_SETTINGS),
        features,
    )


def fit_voting_forest(passengers: DataFrame) -> tuple[Forest, DataFrame]:
    """Fit the voting forest on the training split and return it with the categorical features of all rows."""
    features = materialize_model_input(
        categorical_features(passengers), CATEGORICAL_FORMULA
    )
    return (
        fit_forest(
            features.filter(IS_TRAIN), CATEGORICAL_FORMULA, VOTING_FOREST_SETTINGS
        ),
        features,
    )


def survival_shallow_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each passenger's survival probability, averaged over 50 shallow trees."""
    forest, features = fit_shallow_forest(
        read_combined_splits(spark, data_dir, "passenger")
    )
    return forest.classify(features).drop(*NUMERIC_FORMULA.features)


def survival_voting_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each passenger by how many of the 300 trees vote for survival."""
    forest, features = fit_voting_forest(
        read_combined_splits(spark, data_dir, "passenger")
    )
    return forest.classify(features).drop(*CATEGORICAL_FORMULA.features)


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shallow forest's normalized feature importances and their variation across trees."""
    forest, _ = fit_shallow_forest(read_train(spark, data_dir, "passenger"))
    return importance.compute_feature_importance(spark, forest)


def gini_importance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the voting forest's features by mean decrease in Gini impurity."""
    forest, _ = fit_voting_forest(read_combined_splits(spark, data_dir, "passenger"))
    return importance.compute_gini_importance(spark, forest)


def oob_error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the voting forest's out-of-bag error by number of trees, to show where it plateaus."""
    forest, features = fit_voting_forest(
        read_combined_splits(spark, data_dir, "passenger")
    )
    return out_of_bag.oob_error_curve(
        forest, ensure_min_partitions(features).filter(IS_TRAIN)
    )


def oob_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the voting forest's confusion matrix from out-of-bag predictions on the training split."""
    forest, features = fit_voting_forest(
        read_combined_splits(spark, data_dir, "passenger")
    )
    predictions = out_of_bag.oob_predictions(
        forest, ensure_min_partitions(features).filter(IS_TRAIN)
    )
    return metrics.confusion_matrix(predictions, "survived", "predicted")
