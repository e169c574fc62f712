"""Train the survival random forest once and score later batches with the saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabgrove.models.forest import Forest
from tabgrove.plans.passengers.deliveries import get_latest_records
from tabgrove.plans.passengers.features import build_numeric_features
from tabgrove.plans.passengers.forests import fit_shallow_forest
from tabgrove.runtime import run_concurrently, resolve_output_folder, pin
from tabgrove.sources.csv_lines import PASSENGER_FEED, parse_lines, rejected_lines
from tabgrove.sources.outputs import (
    published,
    publishing,
    read_json_document,
    write_json_document,
    write_table,
)
from tabgrove.sources.prediction_files import write_predictions
from tabgrove.sources.tables import IS_TEST, read_table, read_train


def train_survival_model(train: DataFrame, model: str) -> Forest:
    """Fit the shallow forest and publish it to the ``model`` path with its feature list and imputation values."""
    forest, _ = fit_shallow_forest(train)
    with publishing(train.sparkSession, model) as folder:
        write_json_document(
            train.sparkSession, forest.to_document(), f"{folder}/forest"
        )
    return forest


def score_delivery(lines: DataFrame, model: str, output: str) -> DataFrame:
    """Score the latest record for each test passenger in a batch, using only the saved model.

    Publishes the results to ``predictions`` and the rejected lines to ``quarantine``.
    """
    spark = lines.sparkSession
    model_dir = published(spark, model)
    parsed_df = pin(parse_lines(lines.filter(IS_TEST).distinct(), PASSENGER_FEED))
    with publishing(spark, output) as folder:
        latest_df, forest, _ = run_concurrently(
            spark,
            lambda: pin(get_latest_records(parsed_df)),
            lambda: Forest.from_document(
                read_json_document(spark, f"{model_dir}/forest")
            ),
            lambda: write_table(rejected_lines(parsed_df), f"{folder}/quarantine"),
        )
        features_df = build_numeric_features(latest_df).join(
            latest_df.select("passenger_id", "line_id"), "passenger_id"
        )
        predictions_df = pin(
            forest.classify(features_df).select(
                "passenger_id", "line_id", "probability", "predicted"
            )
        )
        write_predictions(predictions_df, f"{folder}/predictions")
    return predictions_df


def saved_model_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a model to ``<output>/model``, then reload it to score the incoming test passengers."""
    folder = resolve_output_folder(spark, output, "survival-scoring")
    train_survival_model(read_train(spark, data_dir, "passenger"), f"{folder}/model")
    return score_delivery(
        read_table(spark, data_dir, "passenger_csv_lines"), f"{folder}/model", folder
    )
