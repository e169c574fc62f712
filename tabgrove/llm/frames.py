"""Join, running total and row hashing helpers shared by the corpus operators. All are plain DataFrame operations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    isnull,
    octet_length,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from tabgrove.operators.lookups import join_large_lookup
from tabgrove.runtime import pin

MAX_BROADCAST_BYTES = 16 << 20
BLOCKS_PER_PARTITION = 8
ROWS_PER_TASK = 100_000

ROW_STRUCT_COLUMN = "row"


def digest(*columns: Column | str) -> Column:
    """Return a non-null 64-bit hash of the columns that also depends on which of them are null."""
    return xxhash64(*columns, *map(isnull, columns))


def row_digest(df: DataFrame) -> Column:
    """Return the ``digest`` of all columns. Types that Spark cannot hash, such as maps, are converted to JSON first."""
    columns = (
        (col(f"`{name}`"), "map<" in dtype or "variant" in dtype)
        for name, dtype in df.dtypes
    )
    return digest(
        *(to_json(struct(column)) if as_json else column for column, as_json in columns)
    )


def hash_uniform(*values: Column | str) -> Column:
    """Hash the values to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*values), 12) + 0.5) / 2.0**52


def pack_columns(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest all input columns in the ``ROW_STRUCT_COLUMN`` struct to avoid name collisions, and add working columns."""
    return df.select(
        struct("*").alias(ROW_STRUCT_COLUMN),
        *(column.alias(name) for name, column in working_columns.items()),
    )


def unpack_columns(df: DataFrame, result_columns: Mapping[str, Column]) -> DataFrame:
    """Restore the columns nested by ``pack_columns`` and append ``result_columns``, replacing any of the same name."""
    original_columns = [
        col(ROW_STRUCT_COLUMN)[name].alias(name)
        for name in df.schema[ROW_STRUCT_COLUMN].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *original_columns,
        *(column.alias(name) for name, column in result_columns.items()),
    )


def collect_aggregates(table: DataFrame, *aggregates: Column) -> Row:
    """Collect aggregates of a pinned table, using one task per core since small tables have mostly empty partitions."""
    return (
        table.coalesce(table.sparkSession.sparkContext.defaultParallelism)
        .agg(*aggregates)
        .first()
    )


def row_count(table: DataFrame) -> int:
    """Return the number of rows in a pinned table."""
    return collect_aggregates(table, count("*"))[0]


def coalesce_by_row_count(table: DataFrame, rows: int | None = None) -> DataFrame:
    """Coalesce a pinned table of narrow rows to only as many partitions as its row count requires."""
    return table.coalesce(
        1 + (row_count(table) if rows is None else rows) // ROWS_PER_TASK
    )


def estimate_task_count(table: DataFrame) -> int:
    """Estimate the tasks needed to scan a pinned table of narrow rows: at least one per core, growing with its size."""
    return max(
        table.sparkSession.sparkContext.defaultParallelism,
        1 + row_count(table) // ROWS_PER_TASK,
    )


def broadcast_if_small(table: DataFrame) -> DataFrame | None:
    """Return a pinned table with a broadcast hint, or None if its size as JSON exceeds ``MAX_BROADCAST_BYTES``."""
    [size_bytes] = collect_aggregates(table, F.sum(octet_length(to_json(struct("*")))))
    return (
        broadcast(table.coalesce(1))
        if (size_bytes or 0) <= MAX_BROADCAST_BYTES
        else None
    )


def join_side(table: DataFrame) -> DataFrame:
    """Pin a table for a join and add a broadcast hint if it is small enough.

    A larger table is shuffled. Because it is read from storage, adaptive query execution can split skewed join keys.
    """
    table = pin(table)
    return broadcast_if_small(table) or table


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join a pinned lookup table with unique keys. Broadcast it if small; otherwise spread hot keys over tasks."""
    broadcast_df = broadcast_if_small(lookup_df)
    return (
        rows.join(broadcast_df, list(keys), "left")
        if broadcast_df
        else join_large_lookup(rows, lookup_df, keys)
    )


def without(
    docs_df: DataFrame,
    excluded_df: DataFrame,
    content_columns: Sequence[str] = ("text",),
) -> DataFrame:
    """Anti join documents against ``excluded_df`` on ``doc_id`` and the ``digest`` of ``content_columns``."""
    return _filter_by_join(docs_df, excluded_df, content_columns, "left_anti")


def semi_join_documents(
    docs_df: DataFrame, wanted: DataFrame, content_columns: Sequence[str] = ("text",)
) -> DataFrame:
    """Return the documents whose ``doc_id`` and content ``digest`` are in ``wanted``; the complement of ``without``."""
    return _filter_by_join(docs_df, wanted, content_columns, "left_semi")


def _filter_by_join(
    docs_df: DataFrame, keys_df: DataFrame, content_columns: Sequence[str], how: str
) -> DataFrame:
    keys_df = join_side(
        keys_df.selectExpr("doc_id AS listed_id", "digest AS listed_digest")
    )
    packed_df = pack_columns(
        docs_df, doc_id=col("doc_id"), digest=digest(*content_columns)
    )
    return unpack_columns(
        packed_df.join(
            keys_df, expr("doc_id <=> listed_id AND digest = listed_digest"), how
        ),
        {},
    )


def replicate_rows(df: DataFrame, times: str) -> DataFrame:
    """Repeat each row by the count in the column named by ``times``."""
    packed_df = pack_columns(df, times=col(times))
    return unpack_columns(
        packed_df.select(
            ROW_STRUCT_COLUMN, expr("explode(array_repeat(true, int(times)))")
        ),
        {},
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_total_before(
    df: DataFrame, by: Sequence[str], block: str, order: Sequence[str], amount: Column
) -> DataFrame:
    """Add ``before``, the running total of ``amount`` within each group, excluding the current row.

    ``block`` must split each group into ascending ranges of ``order``. Rows are sorted only within a block and offset
    by the totals of preceding blocks, so a group of any size is distributed across tasks. ``df`` is scanned twice.
    """
    keys = [*by, block]
    block_totals_df = df.groupBy(*keys).agg(F.sum(amount).alias("total"))
    block_offset = F.sum("total").over(Window.partitionBy(*by).orderBy(block)) - col(
        "total"
    )
    offsets_df = pin(block_totals_df.select(*keys, block_offset.alias("before")))
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return join_lookup(df, offsets_df, keys).withColumn(
        "before", col("before") + F.sum(amount).over(running_window) - amount
    )
