"""Streaming jobs for retail data quality metrics, item means and sales predictions."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from tabgrove.models.linear import LinearModel, fit_linear_regression
from tabgrove.operators.lookups import SkewedLookup
from tabgrove.plans.retail.features import (
    LISTING_KEY,
    SALES_FORMULA,
    load_statistics,
    build_sales_features,
    save_statistics,
)
from tabgrove.runtime import resolve_output_folder, pin
from tabgrove.sources.csv_lines import IS_OK, IS_REJECTED, RETAIL_FEED, parse_lines
from tabgrove.sources.keyed_table import KeyedTable
from tabgrove.sources.outputs import (
    is_write_complete,
    read_json_document,
    read_or_empty,
    write_json_document,
)
from tabgrove.sources.tables import read_train, read_table_stream
from tabgrove.streaming.copies import deduplicate_by_key
from tabgrove.streaming.sinks import append_stream, upsert_stream

OUTPUT_FEATURES = ("item_weight", "item_visibility", "mean_visibility", "outlet_size")


def upsert_delivery_quality(lines_df: DataFrame, output_dir: str) -> KeyedTable:
    """Update ``<output_dir>/days`` from a stream of raw CSV lines. A late file updates its export day's counts."""
    metric_conditions = {
        "n_ok": IS_OK,
        "n_rejected": IS_REJECTED,
        "n_missing_weight": f"{IS_OK} AND item_weight IS NULL",
        "n_missing_size": f"{IS_OK} AND outlet_size IS NULL",
        "n_zero_visibility": "item_visibility = 0",
    }
    flags_df = parse_lines(lines_df, RETAIL_FEED).selectExpr(
        "line_id",
        "date(exported_at) AS export_day",
        "split",
        *(f"{expr} AS {name}" for name, expr in metric_conditions.items()),
    )
    daily_df = (
        deduplicate_by_key(flags_df, "line_id")
        .groupBy("export_day", "split")
        .agg(
            F.expr("count(*) AS n_lines"),
            *(count_if(name).alias(name) for name in metric_conditions),
        )
    )
    table = KeyedTable(
        lines_df.sparkSession,
        f"{output_dir}/days",
        daily_df.schema.toDDL(),
        ["export_day", "split"],
    )
    upsert_stream(daily_df, table)
    return table


def upsert_item_means(listings_df: DataFrame, output_dir: str) -> KeyedTable:
    """Update ``<output_dir>/item_means`` from a stream of listings."""
    means_df = listings_df.groupBy("item_identifier").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count(item_weight) AS n_weights"),
        F.expr("avg(item_weight) AS avg_weight"),
        F.expr("count(item_visibility) AS n_visibilities"),
        F.expr("avg(item_visibility) AS avg_visibility"),
    )
    table = KeyedTable(
        listings_df.sparkSession,
        f"{output_dir}/item_means",
        means_df.schema.toDDL(),
        ["item_identifier"],
    )
    upsert_stream(means_df, table)
    return table


def fit_and_save_sales_model(train_df: DataFrame, output_dir: str) -> None:
    """Fit and save the item means, outlet sizes and linear model, unless they are already saved.

    The model is written last, so its presence implies that the other outputs are complete.
    """
    spark = train_df.sparkSession
    if is_write_complete(spark, f"{output_dir}/model"):
        return
    model = fit_linear_regression(
        pin(build_sales_features(train_df, *save_statistics(train_df, output_dir))),
        SALES_FORMULA,
    )
    write_json_document(spark, asdict(model), f"{output_dir}/model")


def score_listings(listings_df: DataFrame, output_dir: str) -> DataFrame:
    """Score a stream of listings by what ``save_sales_scorer`` stored; returns ``<folder>/predictions``."""
    spark = listings_df.sparkSession
    model = LinearModel(**read_json_document(spark, f"{output_dir}/model"))
    unlabelled_df = listings_df.selectExpr(
        "'test' AS split", "*", f"double(NULL) AS {SALES_FORMULA.label}"
    )
    item_means_df, outlet_sizes_df = load_statistics(spark, output_dir)
    with SkewedLookup.of(item_means_df, ["item_identifier"]).held() as means_lookup:
        features_df = build_sales_features(unlabelled_df, means_lookup, outlet_sizes_df)
        scored_df = model.predict(features_df).select(
            "row_id", *LISTING_KEY, *OUTPUT_FEATURES, "prediction"
        )
        append_stream(scored_df, f"{output_dir}/predictions")
    return read_or_empty(spark, f"{output_dir}/predictions", scored_df.schema)


def stream_daily_delivery_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all available retail lines and count rejected lines, missing values and invalid zeros per export day."""
    lines_df = read_table_stream(spark, data_dir, "retail_csv_lines")
    return upsert_delivery_quality(
        lines_df, resolve_output_folder(spark, output, "delivery-quality")
    ).read()


def stream_item_means(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the train table and return each item's mean weight and visibility."""
    listings_df = read_table_stream(spark, data_dir, "retail_train")
    return upsert_item_means(
        listings_df, resolve_output_folder(spark, output, "item-means")
    ).read()


def stream_sales_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the test listings and score them with the statistics and linear model fitted on the train table."""
    output_dir = resolve_output_folder(spark, output, "sales-scoring")
    fit_and_save_sales_model(read_train(spark, data_dir, "retail"), output_dir)
    return score_listings(read_table_stream(spark, data_dir, "retail_test"), output_dir)
