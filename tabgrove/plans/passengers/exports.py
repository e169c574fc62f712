"""Export passenger data to CSV and read it back to show what downstream consumers will receive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabgrove.operators.reshaping import union_by_name
from tabgrove.plans.passengers import columns
from tabgrove.runtime import run_concurrently, resolve_output_folder
from tabgrove.sources.csv_files import LOSSLESS, csv_scan, csv_sink
from tabgrove.sources.outputs import publishing
from tabgrove.sources.prediction_files import (
    DIALECTS,
    check_predictions,
    read_predictions,
    write_predictions,
)
from tabgrove.sources.schemas import PASSENGER_TRAIN_LAYOUT
from tabgrove.sources.tables import read_table

QUOTE_ALL_BY_DIALECT = {"minimal": False, "all_quoted": True}


def passenger_csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the training table as ``minimal`` and ``all_quoted`` CSV and return the lossless round-trip result."""
    train = read_table(spark, data_dir, "passenger_train")

    def export_dialect(folder: str, dialect: str) -> tuple[str, DataFrame]:
        csv_sink(
            train,
            f"{folder}/{dialect}",
            PASSENGER_TRAIN_LAYOUT,
            QUOTE_ALL_BY_DIALECT[dialect],
        )
        return dialect, csv_scan(
            spark, f"{folder}/{dialect}", PASSENGER_TRAIN_LAYOUT, LOSSLESS
        )

    with publishing(
        spark, resolve_output_folder(spark, output, "passenger-export")
    ) as run_dir:
        return union_by_name(
            dict(
                run_concurrently(
                    spark,
                    *(
                        partial(export_dialect, run_dir, name)
                        for name in QUOTE_ALL_BY_DIALECT
                    ),
                )
            ),
            "dialect",
        )


def sex_rule_submission(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the baseline predictions (only women survive) in every CSV dialect, and publish once all are validated."""
    test = read_table(spark, data_dir, "passenger_test")
    predictions = test.withColumn("predicted", columns.predict_survival_by_sex())

    def write_and_validate(folder: str, dialect: str) -> tuple[str, DataFrame]:
        write_predictions(predictions, f"{folder}/{dialect}", dialect)
        written = read_predictions(spark, f"{folder}/{dialect}")
        check_predictions(written, test)
        return dialect, written.withColumnRenamed("predicted", "survived")

    with publishing(
        spark, resolve_output_folder(spark, output, "baseline-predictions")
    ) as run_dir:
        return union_by_name(
            dict(
                run_concurrently(
                    spark,
                    *(partial(write_and_validate, run_dir, name) for name in DIALECTS),
                )
            ),
            "dialect",
        )
