"""Row numbers, ranks and runs over a global sort order, without a single-partition window.

Rows are range-partitioned into blocks of roughly equal size. Window functions run within each block, and a
per-block summary supplies the offsets from earlier blocks. Tie-breaker columns split equal values across blocks,
so even a value that accounts for a third of the table does not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    count,
    explode,
    expr,
    from_json,
    lag,
    lit,
    row_number,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

from tabgrove.functions.categories import indicator_flag
from tabgrove.operators.lookups import GROUP_ROWS_COLUMN, join_small_lookup

MAX_BLOCKS = 32_768
BLOCKS_PER_PARTITION = 4
SAMPLES_PER_BLOCK = 32

BLOCK_COLUMN = "_block"


def with_range_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a block number that is non-decreasing in ``order_by`` order.

    Boundaries come from a bounded sample and are embedded in the plan as literals, so every consumer and every
    retry sees the same blocks. An unrepresentative sample can skew block sizes but never changes a result.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = min(MAX_BLOCKS, BLOCKS_PER_PARTITION * num_partitions)
    sort_keys = df.select(struct(*order_by).alias("_key"))
    sample = sort_keys.sample(
        min(1.0, num_blocks * SAMPLES_PER_BLOCK / max(df.count(), 1)), seed=0
    )
    boundaries_expr = f"filter(sort_array(collect_list(_key)), (key, i) -> i % {SAMPLES_PER_BLOCK} = 0)"
    boundaries_json, num_boundaries = sample.selectExpr(
        f"to_json({boundaries_expr})", f"size({boundaries_expr})"
    ).first()
    boundaries = from_json(
        lit(boundaries_json), ArrayType(sort_keys.schema[0].dataType)
    )
    strides = lit(
        [1 << bit for bit in reversed(range(max(num_boundaries, 1).bit_length()))]
    )

    # Binary search as a single fold. With one projection per step, the optimiser would inline them exponentially.
    def search_step(block: Column, stride: Column) -> Column:
        candidate = block + stride
        return when(
            try_element_at(boundaries, candidate) <= col("_key"), candidate
        ).otherwise(block)

    # Without the explode, Spark evaluates the search on an in-memory table at planning time, parsing the JSON per row.
    keyed = df.withColumn("_key", explode(array(struct(*order_by))))
    return keyed.withColumn(BLOCK_COLUMN, aggregate(strides, lit(0), search_step)).drop(
        "_key"
    )


def with_row_numbers(
    df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    weight: Column | None = None,
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, and ``total``, the group's row count.

    With a ``weight``, each row counts that many times and ``position`` is the cumulative weight including the row.
    ``order_by`` must uniquely identify a row within its group, and the ``by`` columns must not be null.
    """
    keys = [*by, BLOCK_COLUMN]
    row_count = F.sum(lit(1) if weight is None else weight)
    blocked = with_range_blocks(df, [*by, *order_by])
    group_window = Window.partitionBy(*by)
    block_sizes = blocked.groupBy(*keys).agg(row_count.alias("_rows"))
    offsets = block_sizes.select(
        *keys,
        (F.sum("_rows").over(group_window.orderBy(BLOCK_COLUMN)) - col("_rows")).alias(
            "_before"
        ),
        F.sum("_rows").over(group_window).alias("total"),
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    numbered = join_small_lookup(
        blocked.withColumn("_row", row_count.over(running_window)), offsets, keys
    )
    return numbered.select(*df.columns, expr("_before + _row AS position"), "total")


def with_running_sums(
    df: DataFrame, order_by: Sequence[str], by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_so_far``, the running sum including the current row, and the group's ``<column>_total``.

    Ordering and grouping follow ``with_row_numbers``. ``df`` is read four times, so persist it if it is expensive.
    """
    keys = [*by, BLOCK_COLUMN]
    blocked = with_range_blocks(df, [*by, *order_by])
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(BLOCK_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_sums = blocked.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in columns),
        count("*").alias(GROUP_ROWS_COLUMN),
    )
    offsets = block_sums.select(
        *keys,
        GROUP_ROWS_COLUMN,
        *(
            F.sum(name).over(preceding_window).alias(f"{name}_before")
            for name in columns
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in columns),
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = blocked.withColumns(
        {f"{name}_so_far": F.sum(name).over(running_window) for name in columns}
    )
    global_sum_exprs = {
        f"{name}_so_far": expr(f"nvl(`{name}_before`, 0) + `{name}_so_far`")
        for name in columns
    }
    return (
        join_small_lookup(local_sums, offsets, keys)
        .withColumns(global_sum_exprs)
        .drop(BLOCK_COLUMN, *(f"{name}_before" for name in columns))
    )


def with_run_ids(
    df: DataFrame,
    column: str,
    tiebreakers: Sequence[str],
    is_same_run: Callable[[Column, Column], Column],
    by: Sequence[str] = (),
    start: int | None = None,
) -> DataFrame:
    """Split rows into runs in ascending order of a non-null column.

    ``is_same_run(previous, current)`` tests whether a value continues the previous value's run, and must be true
    for equal values. The first value is compared with ``start``. Adds ``position``, ``run`` (the number of runs
    started up to and including the row), ``run_size`` and ``last_run`` (the maximum ``run`` in the row's group).
    """
    keys = [*by, BLOCK_COLUMN]

    def with_local_run_ids(blocked_df: DataFrame, *order_by: str) -> DataFrame:
        block_window = Window.partitionBy(*keys).orderBy(column, *order_by)
        is_run_start = 1 - indicator_flag(
            is_same_run(lag(column).over(block_window), col(column))
        )
        run_id = F.sum("_opens").over(
            block_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return blocked_df.withColumns(
            {"_opens": is_run_start, "_row": row_number().over(block_window)}
        ).withColumn("_run", run_id)

    # The block summary needs only the distinct values, so the full rows are sorted just once.
    blocked = with_range_blocks(df, [*by, column, *tiebreakers])
    rows = with_local_run_ids(blocked, *tiebreakers)
    value_counts = with_local_run_ids(blocked.groupBy(*keys, column).count())

    previous_max = lag("_high", 1, start).over(
        Window.partitionBy(*by).orderBy(BLOCK_COLUMN)
    )
    block_stats = _summarise_blocks(value_counts, keys, column).withColumn(
        "_joins", indicator_flag(is_same_run(previous_max, col("_low")))
    )
    with_run_sizes = rows.withColumn(
        "_size", count("*").over(Window.partitionBy(*keys, "_run"))
    )
    return join_small_lookup(
        with_run_sizes, _merge_block_boundaries(block_stats, by), keys
    ).select(
        *df.columns,
        expr("_rows_before + _row AS position"),
        expr("_runs_before + _run AS run"),
        expr(
            "CASE _run WHEN 1 THEN _head WHEN _runs THEN _tail ELSE _size END AS run_size"
        ),
        "last_run",
    )


def _summarise_blocks(
    value_counts: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return each block's row and run counts, min and max values, and the sizes of its first and last runs."""
    runs = value_counts.groupBy(*keys, "_run").agg(
        F.sum("count").alias("_rows"),
        F.min(column).alias("_low"),
        F.max(column).alias("_high"),
    )
    return runs.groupBy(*keys).agg(
        expr("sum(_rows) AS _rows"),
        expr("max(_run) AS _runs"),
        expr("min(_low) AS _low"),
        expr("max(_high) AS _high"),
        expr("min_by(_rows, _run) AS _head"),
        expr("max_by(_rows, _run) AS _tail"),
    )


def _merge_block_boundaries(block_stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each block's row and run offsets, and the total sizes of its first and last runs.

    Only those two runs can span multiple blocks. ``_joins`` is 1 where a block's first run continues the last
    run of the previous block.
    """
    group_window = Window.partitionBy(*by)
    running_window = group_window.orderBy(BLOCK_COLUMN)
    runs_started = expr("sum(_runs - _joins)")
    offsets = block_stats.withColumns(
        {
            "_rows_before": F.sum("_rows").over(running_window) - col("_rows"),
            "_runs_before": runs_started.over(running_window) - col("_runs"),
            "last_run": runs_started.over(group_window),
        }
    )
    block_columns = [
        *by,
        BLOCK_COLUMN,
        "_runs",
        "_rows_before",
        "_runs_before",
        "last_run",
    ]
    boundary_runs = expr(
        "stack(2, _runs_before + 1, _head, _runs_before + _runs, if(_runs > 1, _tail, 0)) AS (_run, _part)"
    )
    return (
        offsets.select(*block_columns, boundary_runs)
        .withColumn("_whole", F.sum("_part").over(Window.partitionBy(*by, "_run")))
        .groupBy(*block_columns)
        .agg(
            expr("min_by(_whole, _run) AS _head"), expr("max_by(_whole, _run) AS _tail")
        )
    )


def group_consecutive_values(
    df: DataFrame, column: str, tiebreakers: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Group equal or consecutive integers into runs, adding ``position``, ``run`` and ``run_size``.

    The first value is compared with 0, so the first run is numbered 0 if it starts at 0 or 1, and 1 otherwise.
    """
    runs = with_run_ids(
        df,
        column,
        tiebreakers,
        lambda previous, current: (current - previous).between(0, 1),
        by,
        start=0,
    )
    return runs.drop("last_run")


def format_rank_label(rank: Column) -> Column:
    """Format a rank for display: ``#1``, ``#2`` and so on."""
    return concat(lit("#"), rank)


def reorder_levels(
    levels: DataFrame, level_column: str, score_column: str
) -> DataFrame:
    """Rank categorical levels by score, at any cardinality.

    ``level_order`` is the 1-based position by ascending score, then level. ``rank_label`` is the descending dense rank.
    """
    ranked = with_run_ids(
        levels,
        score_column,
        [level_column],
        lambda previous, current: current == previous,
    )
    return ranked.select(
        *levels.columns,
        expr("position AS level_order"),
        format_rank_label(expr("last_run - run + 1")).alias("rank_label"),
    )


def split_by_position(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Split into train and test after ``n`` rows, adding ``row_position``, ``split`` and a per-split ``split_position``."""
    return with_row_numbers(df, order_by).select(
        *df.columns,
        expr("position AS row_position"),
        expr(f"if(position <= {n:d}, 'train', 'test') AS split"),
        expr(f"if(position <= {n:d}, position, position - {n:d}) AS split_position"),
    )


def get_first_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, numbered by ``row_position``. Each task keeps only its top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("row_position", row_number().over(Window.orderBy(*order_by)))
    )
