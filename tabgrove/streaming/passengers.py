"""Streaming upserts of passenger records and corrections.

Late rows must not be dropped and late duplicates must not be counted twice, so there are no watermarks: the
state holds one id per line or correction and one row per passenger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, when

from tabgrove.operators.cleaning import get_latest_rows
from tabgrove.plans.passengers.columns import KEY
from tabgrove.plans.passengers.deliveries import RECENCY_ORDER, get_latest_corrections
from tabgrove.runtime import cached, resolve_output_folder
from tabgrove.sources.csv_lines import (
    IS_REJECTED,
    IS_SKIPPED,
    PASSENGER_FEED,
    parse_lines,
    rejected_lines,
)
from tabgrove.sources.keyed_table import KeyedTable
from tabgrove.sources.outputs import write_table
from tabgrove.sources.schemas import PASSENGER_TRAIN_LAYOUT
from tabgrove.sources.tables import read_table_stream
from tabgrove.streaming.copies import deduplicate_by_key
from tabgrove.streaming.sinks import merge_stream, upsert_stream


def upsert_passengers(lines_df: DataFrame, output_dir: str) -> KeyedTable:
    """Update ``<output_dir>/passengers`` and ``<output_dir>/quarantine`` from a stream of raw CSV lines.

    One stream feeds both tables, so each line is read and parsed once. Each rejected line forms its own group in
    the aggregation.
    """
    parsed_df = parse_lines(lines_df, PASSENGER_FEED).filter(f"NOT {IS_SKIPPED}")
    rejection_col = when(
        expr(IS_REJECTED), struct(*rejected_lines(parsed_df).columns)
    ).alias("rejection")
    records_df = parsed_df.select(
        "split", *PASSENGER_TRAIN_LAYOUT.names, "line_id", "exported_at", rejection_col
    )
    deduped_df = deduplicate_by_key(records_df, "line_id").withColumn(
        "rejected_id", col("rejection.line_id")
    )
    latest_df = get_latest_rows(
        deduped_df, [*KEY, "rejected_id"], RECENCY_ORDER, expr("count(*) AS n_versions")
    )
    schema = latest_df.drop("exported_at", "rejection", "rejected_id").schema

    def write_batch(table: KeyedTable, batch_df: DataFrame, version: int) -> None:
        with cached(batch_df):
            rejected_df = batch_df.filter("rejected_id IS NOT NULL").select(
                "rejection.*"
            )
            write_table(rejected_df, f"{output_dir}/quarantine/batch={version}")
            table.upsert(
                batch_df.filter("rejected_id IS NULL").select(*schema.names), version
            )

    passengers_table = KeyedTable(
        lines_df.sparkSession, f"{output_dir}/passengers", schema.toDDL(), KEY
    )
    merge_stream(latest_df, passengers_table, write_batch)
    return passengers_table


def upsert_corrections(corrections_df: DataFrame, output_dir: str) -> KeyedTable:
    """Update ``<output_dir>/patches`` from a stream of corrections."""
    patches_df = get_latest_corrections(
        deduplicate_by_key(corrections_df, "correction_id")
    )
    table = KeyedTable(
        corrections_df.sparkSession,
        f"{output_dir}/patches",
        patches_df.schema.toDDL(),
        ["passenger_id"],
    )
    upsert_stream(patches_df, table)
    return table


def stream_passenger_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all available lines and return each passenger's latest record and version count."""
    lines_df = read_table_stream(spark, data_dir, "passenger_csv_lines")
    return upsert_passengers(
        lines_df, resolve_output_folder(spark, output, "current-passengers")
    ).read()


def stream_corrections_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all available corrections and return the latest one for each passenger and field."""
    corrections_df = read_table_stream(spark, data_dir, "passenger_corrections")
    return upsert_corrections(
        corrections_df, resolve_output_folder(spark, output, "current-corrections")
    ).read()
