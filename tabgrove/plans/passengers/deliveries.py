"""Ingest delivered passenger files and merge manual corrections into the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tabgrove.operators.cleaning import get_latest_rows, patch_by_key
from tabgrove.operators.lookups import GROUP_ROWS_COLUMN, join_large_lookup
from tabgrove.plans.passengers.columns import KEY
from tabgrove.runtime import run_concurrently, resolve_output_folder, pin
from tabgrove.sources.csv_lines import (
    IS_OK,
    PASSENGER_FEED,
    load_lines,
    parse_lines,
    quarantine,
)
from tabgrove.sources.keyed_table import KeyedTable
from tabgrove.sources.outputs import publishing, write_table
from tabgrove.sources.schemas import PASSENGER_TRAIN_LAYOUT
from tabgrove.sources.tables import read_combined_splits, read_table

CORRECTABLE_COLUMNS = ("embarked", "fare", "age")
RECENCY_ORDER = ("exported_at", "line_id")


def passenger_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the passenger CSV lines and return each line's status and, if it is valid, its typed values.

    Valid lines are written to ``<output>/train`` and ``<output>/test``, and rejected lines to ``<output>/quarantine``.
    """
    lines = read_table(spark, data_dir, "passenger_csv_lines")
    parsed, _ = load_lines(
        lines, PASSENGER_FEED, resolve_output_folder(spark, output, "passenger-ingest")
    )
    return parsed.select("line_id", "split", "status", *PASSENGER_TRAIN_LAYOUT.names)


def get_latest_records(parsed: DataFrame) -> DataFrame:
    """Return the most recently exported valid record for each passenger."""
    valid_records = parsed.filter(IS_OK).select(
        "split", *PASSENGER_TRAIN_LAYOUT.names, "line_id", "exported_at"
    )
    return get_latest_rows(valid_records, KEY, RECENCY_ORDER)


def passenger_register(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the keyed passenger table for both splits, which tracks each record's source line, if any."""
    schema = f"split string, {PASSENGER_TRAIN_LAYOUT.schema}, action string, line_id bigint, exported_at timestamp_ntz"
    return KeyedTable(spark, f"{folder}/passengers", schema, KEY)


def init_passenger_table(passengers: DataFrame, folder: str) -> None:
    """Write the initial version of the passenger table if it does not exist yet."""
    table = passenger_register(passengers.sparkSession, folder)
    if table.next_version() == 0:
        lineage_exprs = (
            "'kept' AS action",
            "bigint(NULL) AS line_id",
            "CAST(NULL AS timestamp_ntz) AS exported_at",
        )
        table.upsert(passengers.selectExpr("*", *lineage_exprs), version=0)


def upsert_delivery(lines: DataFrame, folder: str) -> None:
    """Upsert valid lines into the passenger table and quarantine the rejected lines.

    A line only overwrites an older record, so the merge is idempotent and deliveries can be applied
    in any order or in batches.
    """
    spark = lines.sparkSession
    table = passenger_register(spark, folder)
    parsed = pin(parse_lines(lines.distinct(), PASSENGER_FEED))
    existing = table.read().selectExpr(
        *KEY, "action AS stored_action", "struct(exported_at, line_id) AS stored_line"
    )
    changes = (
        get_latest_records(parsed)
        .join(existing, list(KEY), "left")
        .filter(
            "stored_line.line_id IS NULL OR struct(exported_at, line_id) > stored_line"
        )
        .withColumn(
            "action",
            expr("if(stored_action IN ('kept', 'updated'), 'updated', 'inserted')"),
        )
        .drop("stored_action", "stored_line")
    )
    run_concurrently(
        spark,
        lambda: table.upsert(changes, table.next_version()),
        lambda: quarantine(parsed, folder),
    )


def passenger_delivery_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the delivered files into both splits and return every record with its merge action."""
    folder = resolve_output_folder(spark, output, "passenger-register")
    init_passenger_table(read_combined_splits(spark, data_dir, "passenger"), folder)
    upsert_delivery(read_table(spark, data_dir, "passenger_csv_lines"), folder)
    return passenger_register(spark, folder).read().drop("exported_at")


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest non-null value of each field per passenger.

    Expects deduplicated corrections. Also supports streaming DataFrames.
    """
    sort_key = "struct(issued_at, correction_id)"
    return corrections.groupBy("passenger_id").agg(
        *(
            expr(f"max_by({name}, nvl2({name}, {sort_key}, NULL)) AS {name}")
            for name in CORRECTABLE_COLUMNS
        ),
        expr(f"max_by(correction_id, {sort_key}) AS last_correction_id"),
        expr("count(*) AS n_corrections"),
    )


def apply_corrections(
    passengers: DataFrame, correction_log: DataFrame, folder: str
) -> DataFrame:
    """Write the corrected passengers as a new version of ``<folder>/passengers`` and return that table.

    ``passengers`` may be read from the target table itself. Corrections that match no passenger are
    published as ``unmatched`` once the new version is written.
    """
    spark = passengers.sparkSession
    corrections = correction_log.distinct()
    patches = pin(get_latest_corrections(corrections).drop("last_correction_id"))
    corrected = patch_by_key(
        passengers.drop("n_corrections"), patches, ["passenger_id"], CORRECTABLE_COLUMNS
    )
    corrected = corrected.fillna({"n_corrections": 0})
    table = KeyedTable(spark, f"{folder}/passengers", corrected.schema.toDDL(), KEY)
    version = table.next_version()
    with publishing(spark, folder) as run_dir:
        run_concurrently(
            spark,
            lambda: table.upsert(
                corrected.subtract(table.read()) if version else corrected, version
            ),
            lambda: write_table(
                _find_unmatched_corrections(corrections, patches, passengers),
                f"{run_dir}/unmatched",
            ),
        )
    return table.read()


def _find_unmatched_corrections(
    corrections: DataFrame, patches: DataFrame, passengers: DataFrame
) -> DataFrame:
    """Return corrections that match no passenger. Each id is looked up once, regardless of its correction count."""
    known_ids = passengers.selectExpr("passenger_id", "true AS known").distinct()
    id_lookup = patches.selectExpr(
        "passenger_id", f"n_corrections AS {GROUP_ROWS_COLUMN}"
    ).join(known_ids, "passenger_id", "left")
    return (
        join_large_lookup(corrections, id_lookup, ["passenger_id"])
        .filter("known IS NULL")
        .drop("known")
    )


def passenger_corrections_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each passenger's port, fare and age after applying the latest manual correction to each field."""
    corrected = apply_corrections(
        read_combined_splits(spark, data_dir, "passenger"),
        read_table(spark, data_dir, "passenger_corrections"),
        resolve_output_folder(spark, output, "corrected-passengers"),
    )
    return corrected.select(*KEY, *CORRECTABLE_COLUMNS, "n_corrections")
