"""Maximal runs of consecutive integers, stored as intervals from ``first_number`` to ``last_number``.

All other columns of an interval are counts, which are summed when intervals merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit

from tabgrove.functions.numbers import log_scale_bucket
from tabgrove.operators.lookups import broadcast_if_small
from tabgrove.operators.ordering import with_row_numbers
from tabgrove.runtime import pin

BOUND_COLUMNS = ("first_number", "last_number")
# The range join of points to runs is an equi-join on grid cells whose sizes are powers of 2^CELL_BITS. Each run uses
# the smallest size at which it spans at most two cells, whatever its length, so a cell holds only a few runs of its size.
CELL_BITS = 4


def _build_sum_exprs(intervals: DataFrame) -> list[Column]:
    return [
        expr(f"sum(`{name}`) AS `{name}`")
        for name in intervals.columns
        if name not in BOUND_COLUMNS
    ]


def merge_adjacent(intervals: DataFrame) -> DataFrame:
    """Merge adjacent, non-overlapping intervals.

    Uses gaps-and-islands grouping: ``last_number`` minus the cumulative interval length changes only across a gap.
    """
    numbered = with_row_numbers(
        intervals, ["first_number"], weight=expr("last_number - first_number + 1")
    )
    bound_exprs = expr("min(first_number) AS first_number"), expr(
        "max(last_number) AS last_number"
    )
    return (
        numbered.groupBy(expr("last_number - position AS _gaps"))
        .agg(*bound_exprs, *_build_sum_exprs(intervals))
        .drop("_gaps")
    )


def merge_points_into_runs(
    runs: DataFrame, points: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compute the upserts and deletes that result from adding counts per distinct ``number`` to maximal runs.

    Returns the runs to upsert, and the ``first_number`` of each run to delete because it merged into one starting
    earlier. Runs that neither contain nor are adjacent to a point appear in neither result.
    """
    count_columns = [name for name in runs.columns if name not in BOUND_COLUMNS]
    points = pin(points)
    matches = pin(_join_adjacent_runs(runs, points))

    # A point inside a run adds its counts to that run. Any other point becomes a single-value interval.
    containing_runs = matches.filter(
        "number BETWEEN first_number AND last_number"
    ).select("number", *BOUND_COLUMNS)
    increments = points.join(containing_runs, "number", "left").selectExpr(
        *(f"nvl({bound}, number) AS {bound}" for bound in BOUND_COLUMNS), *count_columns
    )
    affected_runs = matches.select(*BOUND_COLUMNS, *count_columns).distinct()
    combined = increments.selectExpr("*", "false AS _stored").union(
        affected_runs.selectExpr("*", "true")
    )
    disjoint = pin(
        combined.groupBy(*BOUND_COLUMNS).agg(
            *_build_sum_exprs(runs), expr("max(_stored) AS _stored")
        )
    )

    merged = merge_adjacent(disjoint.drop("_stored"))
    return merged, disjoint.filter("_stored").select("first_number").join(
        merged, "first_number", "left_anti"
    )


def _join_adjacent_runs(runs: DataFrame, points: DataFrame) -> DataFrame:
    """Join each ``number`` to every run that contains it or is adjacent to it.

    Only runs within the points' ranges are read. If the points are small enough to broadcast, no runs are shuffled.
    """
    point_ranges = (
        points.groupBy(log_scale_bucket("number", 1))
        .agg(F.min("number"), F.max("number"))
        .collect()
    )
    overlap_filters = (
        f"first_number <= {high + 1} AND last_number >= {low - 1}"
        for _, low, high in point_ranges
    )
    bits_expr = f"int(least(ceil(length(bin(last_number - first_number + 2)) / {CELL_BITS}) * {CELL_BITS}, 63))"
    candidate_runs = runs.filter(" OR ".join(overlap_filters) or "false").withColumn(
        "_bits", expr(bits_expr)
    )
    bit_widths = lit(
        [bits for [bits] in candidate_runs.select("_bits").distinct().collect()]
    ).cast("array<int>")

    cell_ids_expr = "array_distinct(array(shiftright(first_number - 1, _bits), shiftright(last_number + 1, _bits)))"
    run_cells = candidate_runs.withColumn("_cell", expr(f"explode({cell_ids_expr})"))
    point_cells = points.select(
        "number", explode(bit_widths).alias("_bits")
    ).selectExpr("*", "number >> _bits AS _cell")
    joined = run_cells.join(
        broadcast_if_small(point_cells) or point_cells, ["_bits", "_cell"]
    )
    return joined.filter("number BETWEEN first_number - 1 AND last_number + 1").select(
        "number", *runs.columns
    )
