"""Streaming sinks that process all available input and then stop.

Each job stores its offsets in a checkpoint next to its output. Rerunning it with the same directory, after an
interruption or on a schedule, resumes from the checkpoint with exactly-once semantics.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tabgrove.sources.keyed_table import KeyedTable


def _run_available_now(writer: DataStreamWriter, path: str) -> None:
    writer.option("checkpointLocation", f"{path}_checkpoint").trigger(
        availableNow=True
    ).start().awaitTermination()


def append_stream(df: DataFrame, path: str) -> None:
    """Append a stream to a Parquet table."""
    _run_available_now(df.writeStream.format("parquet").option("path", path), path)


def upsert_stream(aggregated_df: DataFrame, table: KeyedTable) -> None:
    """Keep a table in sync with a streaming aggregation by upserting the keys that each micro-batch changes."""
    _run_available_now(
        aggregated_df.writeStream.outputMode("update").foreachBatch(table.upsert),
        table.path,
    )


def merge_stream(
    df: DataFrame,
    table: KeyedTable,
    merge_fn: Callable[[KeyedTable, DataFrame, int], None],
) -> None:
    """Call ``merge_fn(table, batch_df, version)`` on each micro-batch. It must write that version of the table."""
    _run_available_now(
        df.writeStream.outputMode("update").foreachBatch(partial(merge_fn, table)),
        table.path,
    )
