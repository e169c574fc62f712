"""Train and persist the sales models, and backtest them against sales data that arrives later."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tabgrove.models.forest import Forest
from tabgrove.models.linear import LinearModel
from tabgrove.models.settings import ForestSettings
from tabgrove.plans.retail.features import (
    SALES_FORMULA,
    load_statistics,
    build_sales_features,
    save_statistics,
)
from tabgrove.plans.retail.models import (
    SALES_FOREST,
    Models,
    fit_sales_models,
    with_predictions,
)
from tabgrove.runtime import (
    run_concurrently,
    resolve_output_folder,
    pin,
    ensure_min_partitions,
)
from tabgrove.sources.csv_lines import IS_OK, RETAIL_FEED, parse_lines, rejected_lines
from tabgrove.sources.outputs import (
    published,
    publishing,
    read_json_document,
    write_json_document,
    write_table,
)
from tabgrove.sources.tables import IS_TRAIN, read_table, read_train

BACKTEST_GROUP_KEYS = ("export_day", "outlet_identifier")


def train_sales_models(
    train: DataFrame, model: str, settings: ForestSettings = SALES_FOREST
) -> None:
    """Fit the four sales models and publish them with the statistics used to impute listings."""
    with publishing(train.sparkSession, model) as folder:
        models = fit_sales_models(
            pin(build_sales_features(train, *save_statistics(train, folder))), settings
        ).items()
        serialized = {
            name: m.to_document() if isinstance(m, Forest) else asdict(m)
            for name, m in models
        }
        write_json_document(train.sparkSession, serialized, f"{folder}/models")


def load_sales_models(spark: SparkSession, model_dir: str) -> Models:
    """Load the models from a directory published by ``train_sales_models``."""
    serialized = read_json_document(spark, f"{model_dir}/models").items()
    return {
        name: Forest.from_document(doc) if "batches" in doc else LinearModel(**doc)
        for name, doc in serialized
    }


def backtest_sales(lines: DataFrame, model: str, output: str) -> DataFrame:
    """Score incoming CSV lines that include actual sales, using only the published models and statistics.

    Publishes rejected lines as ``quarantine``, per-line ``predictions``, and error metrics as ``by_day_and_outlet``
    and ``overall``. Returns the RMSE by day and outlet.
    """
    spark = lines.sparkSession
    model_dir = published(spark, model)
    parsed_df, models = run_concurrently(
        spark,
        lambda: pin(parse_lines(lines.filter(IS_TRAIN).distinct(), RETAIL_FEED)),
        lambda: load_sales_models(spark, model_dir),
    )
    sales_df = (
        ensure_min_partitions(parsed_df)
        .filter(IS_OK)
        .selectExpr("*", "line_id AS row_id", "date(exported_at) AS export_day")
    )
    features_df = build_sales_features(
        sales_df, *load_statistics(spark, model_dir), keep=["line_id", "export_day"]
    )
    predictions_df = with_predictions(features_df, models, "pred_")
    output_df = predictions_df.select(
        "line_id",
        *BACKTEST_GROUP_KEYS,
        SALES_FORMULA.label,
        *(f"pred_{name}" for name in models),
    )
    metrics = (
        expr("count(*) AS n"),
        expr(f"avg({SALES_FORMULA.label}) AS mean_sales"),
        *(
            expr(
                f"sqrt(avg(pow(pred_{name} - {SALES_FORMULA.label}, 2))) AS rmse_{name}"
            )
            for name in models
        ),
    )
    with publishing(spark, output) as folder:
        scored_df = write_table(output_df, f"{folder}/predictions")
        report_df, *_ = run_concurrently(
            spark,
            lambda: write_table(
                scored_df.groupBy(*BACKTEST_GROUP_KEYS).agg(*metrics),
                f"{folder}/by_day_and_outlet",
            ),
            lambda: write_table(scored_df.agg(*metrics), f"{folder}/overall"),
            lambda: write_table(rejected_lines(parsed_df), f"{folder}/quarantine"),
        )
    return report_df


def sales_backtest_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the sales models into ``saved`` and return their RMSE on incoming lines by export day and outlet."""
    folder = resolve_output_folder(spark, output, "sales-backtest")
    train_sales_models(read_train(spark, data_dir, "retail"), f"{folder}/saved")
    return backtest_sales(
        read_table(spark, data_dir, "retail_csv_lines"), f"{folder}/saved", folder
    )
