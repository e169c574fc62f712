"""Incremental ingestion of retail CSV files, with an audit ledger that reconciles line counts per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tabgrove.operators.lookups import broadcast_if_small
from tabgrove.operators.reshaping import union_by_name
from tabgrove.runtime import resolve_output_folder, pin
from tabgrove.sources.csv_lines import (
    IS_OK,
    IS_REJECTED,
    IS_SKIPPED,
    RETAIL_FEED,
    load_lines,
)
from tabgrove.sources.keyed_table import KeyedTable
from tabgrove.sources.outputs import append_new_rows, read_or_empty
from tabgrove.sources.tables import read_table

FILE_KEY = ["file_name", "split"]
LEDGER_SCHEMA = """
    file_name string, split string, n_lines bigint, n_skipped bigint, n_loaded bigint, n_rejected bigint,
    n_items bigint, sum_mrp double, sum_sales double"""


def load_retail_files(lines_df: DataFrame, folder: str) -> DataFrame:
    """Load the lines not yet recorded in ``<folder>/journal`` and return the full ``<folder>/ledger``.

    A line is journaled only after it is stored or quarantined. A file's ledger row is recomputed from the stored
    rows whenever its line count in the journal exceeds that in the ledger. A file can therefore arrive across any
    number of batches, and a restart processes only the unfinished work.
    """
    spark = lines_df.sparkSession
    processed_df = read_or_empty(spark, f"{folder}/journal", "line_id bigint")
    parsed_df, tables = load_lines(
        lines_df.join(processed_df, "line_id", "left_anti"), RETAIL_FEED, folder
    )
    journal_df = append_new_rows(
        parsed_df.select("line_id", *FILE_KEY, "status"),
        f"{folder}/journal",
        ["line_id"],
    )

    ledger = KeyedTable(spark, f"{folder}/ledger", LEDGER_SCHEMA, FILE_KEY)
    counts_df = journal_df.groupBy(*FILE_KEY).agg(
        expr("count(*) AS n_lines"),
        expr(f"count_if({IS_SKIPPED}) AS n_skipped"),
        expr(f"count_if({IS_OK}) AS n_loaded"),
        expr(f"count_if({IS_REJECTED}) AS n_rejected"),
    )
    changed_df = pin(counts_df.join(ledger.read(), [*FILE_KEY, "n_lines"], "left_anti"))
    totals_df = (
        union_by_name(tables)
        .join(broadcast_if_small(changed_df) or changed_df, FILE_KEY, "left_semi")
        .groupBy(*FILE_KEY)
        .agg(
            expr("count(DISTINCT item_identifier) AS n_items"),
            expr("sum(item_mrp) AS sum_mrp"),
            expr("sum(item_outlet_sales) AS sum_sales"),
        )
    )
    ledger.upsert(
        changed_df.join(totals_df, FILE_KEY, "left").fillna({"n_items": 0}),
        ledger.next_version(),
    )
    return ledger.read()


def retail_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the retail CSV files into typed tables under ``output`` and return the audit ledger."""
    lines_df = read_table(spark, data_dir, "retail_csv_lines")
    return load_retail_files(
        lines_df, resolve_output_folder(spark, output, "retail-ingest")
    )
