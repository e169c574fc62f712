"""Read passenger CSV files with an inferred schema and profile the encoded, imputed features."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bround, col, isnotnull, lit

from tabgrove.operators.ordering import get_first_rows
from tabgrove.operators.profiling import (
    column_profile,
    correlation_matrix,
    numeric_summary,
)
from tabgrove.plans.passengers.charts import box_panels
from tabgrove.plans.passengers.columns import KEY
from tabgrove.plans.passengers.features import build_numeric_features
from tabgrove.plans.passengers.profiles import PREVIEW_ROWS
from tabgrove.runtime import run_concurrently, pin
from tabgrove.sources.csv_files import SINGLE_LINE, CsvOptions, csv_scan
from tabgrove.sources.outputs import publishing, write_table
from tabgrove.sources.schemas import PASSENGER_TRAIN_LAYOUT

FAMILY_COLUMNS = ("sib_sp", "parch")
ENCODED_COLUMNS = (
    "pclass",
    "sex",
    "cabin",
    "embarked",
    "title",
    "family",
    *FAMILY_COLUMNS,
    "ticket_number",
)
# Imputed values are means whose last digits depend on summation order, so round them before using them as levels.
LEVEL_DECIMALS = 6


def numeric_exploration_job(
    spark: SparkSession, train: str, output: str, options: CsvOptions = SINGLE_LINE
) -> DataFrame:
    """Encode and impute the passenger training data, and profile the resulting model features.

    Publishes the ``head`` of the input, and the ``columns``, ``summary``, ``correlations`` and ``box_panels`` reports
    for the imputed table. Returns the box plot panels, which exclude passengers with a null name.
    """
    raw_df = csv_scan(spark, train, options=options).select(
        *PASSENGER_TRAIN_LAYOUT.headings
    )
    inferred_df = pin(raw_df.toDF(*PASSENGER_TRAIN_LAYOUT.names))
    # All-digit tickets are inferred as numeric and whole-number ages as integers, but features need strings and doubles.
    passengers_df = inferred_df.select(
        lit("train").alias("split"),
        *(
            col(field.name).cast(field.data_type)
            for field in PASSENGER_TRAIN_LAYOUT.fields
        ),
        isnotnull("name").alias("named"),
    )
    features_df = pin(
        build_numeric_features(passengers_df, keep=(*FAMILY_COLUMNS, "named"))
    )
    imputed_df = features_df.drop("split", "named")
    model_input_df = features_df.drop(*KEY, *FAMILY_COLUMNS, "named")
    variables = {name: col(name) for name in ENCODED_COLUMNS}
    variables |= {name: bround(name, LEVEL_DECIMALS) for name in ("age", "fare")}
    reports = {
        "box_panels": box_panels(features_df.filter("named"), variables),
        "head": get_first_rows(inferred_df, PREVIEW_ROWS, ["passenger_id"]),
        "columns": column_profile(imputed_df),
        "summary": numeric_summary(imputed_df, imputed_df.columns),
        "correlations": correlation_matrix(model_input_df, model_input_df.columns),
    }
    with publishing(spark, output) as folder:
        write_tasks = (
            partial(write_table, df, f"{folder}/{name}") for name, df in reports.items()
        )
        return run_concurrently(spark, *write_tasks)[0]
