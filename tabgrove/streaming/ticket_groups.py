"""Incrementally maintained ticket groups, for passengers arriving in any order.

A new ticket number can merge two groups, so a group has no stable key for Spark's state store. The output table
serves as the state instead, and each micro-batch recomputes only the groups that it affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tabgrove.operators.intervals import merge_points_into_runs
from tabgrove.plans.passengers.columns import ticket_number
from tabgrove.runtime import resolve_output_folder
from tabgrove.sources.keyed_table import KeyedTable
from tabgrove.sources.tables import read_table_stream
from tabgrove.streaming.sinks import merge_stream

GROUPS_SCHEMA = (
    "first_number bigint, last_number bigint, group_size bigint, n_survived bigint"
)


def merge_passengers(groups: KeyedTable, passengers: DataFrame, version: int) -> None:
    """Merge a batch of passengers into the previous version of ``groups`` and write the result as ``version``."""
    ticket_counts_df = passengers.groupBy(ticket_number().alias("number")).agg(
        expr("count(*) AS group_size"), expr("count_if(survived = 1) AS n_survived")
    )
    merged_df, superseded_df = merge_points_into_runs(
        groups.read(before=version), ticket_counts_df
    )
    groups.upsert(merged_df, version, deleted_keys=superseded_df)


def upsert_ticket_groups(passengers: DataFrame, output_dir: str) -> KeyedTable:
    """Update ``<output_dir>/groups`` from a stream of passengers."""
    groups = KeyedTable(
        passengers.sparkSession, f"{output_dir}/groups", GROUPS_SCHEMA, ["first_number"]
    )
    merge_stream(passengers.select("ticket", "survived"), groups, merge_passengers)
    return groups


def stream_ticket_groups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the train table and return each run of consecutive ticket numbers with its size and survivor count."""
    passengers = read_table_stream(spark, data_dir, "passenger_train")
    return upsert_ticket_groups(
        passengers, resolve_output_folder(spark, output, "ticket-groups")
    ).read()
