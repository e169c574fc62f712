"""Fixed-effects regression for categorical features with too many levels for a design matrix.

Demeaning every column by group absorbs one high-cardinality feature and leaves the other coefficients unchanged
(Frisch and Waugh, 1933). The remaining problem is small and is solved exactly. The effects are then the group means of
the residuals, stored as DataFrames. Additional high-cardinality features are demeaned in turn until convergence.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    lit,
    stddev_pop,
)

from tabgrove.functions.categories import array_literal
from tabgrove.models.formula import Formula
from tabgrove.models.linear import LinearModel, collect_known_levels, with_level_codes
from tabgrove.operators.lookups import GROUP_ROWS_COLUMN, join_large_lookup
from tabgrove.runtime import run_concurrently, pin

# Features with up to roughly this many levels are one-hot encoded; those with more get an effects table.
MAX_DENSE_LEVELS = 200
# Eigenvectors that retain less than this fraction of their variance within groups are treated as rounding noise.
NULL_SPACE_TOLERANCE = 1e-11


@dataclass(frozen=True)
class FixedEffectsModel:
    """A linear model plus, per absorbed feature, a lookup table of ``level``, ``effect`` and training row count."""

    linear: LinearModel
    effects: Mapping[str, DataFrame]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and, per absorbed feature, the level's training row count as ``<category>_rows``.

        Effects average 0 over the training rows, so unseen levels default to 0.
        """
        scored_df = self.linear.predict(df)
        for name, effects_df in self.effects.items():
            lookup_df = effects_df.select(
                _key("level"),
                F.expr("effect AS _effect"),
                GROUP_ROWS_COLUMN,
                F.expr(f"{GROUP_ROWS_COLUMN} _rows"),
            )
            output_cols = {
                "prediction": F.expr("prediction + nvl(_effect, 0)"),
                f"{name}_rows": F.expr("nvl(_rows, 0)"),
            }
            joined_df = join_large_lookup(
                scored_df.select("*", _key(name)), lookup_df, ["_key"]
            )
            scored_df = joined_df.withColumns(output_cols).drop(
                "_key", "_effect", "_rows"
            )
        return scored_df


def effects_regression(
    train: DataFrame, formula: Formula, tolerance: float = 1e-5, max_sweeps: int = 200
) -> FixedEffectsModel:
    """Fit the same least-squares model as ``fit_linear_regression``, for categorical features of any cardinality.

    With one absorbed feature the fit is exact. With several, backfitting runs until the fitted values are estimated to
    be within ``tolerance`` label standard deviations of their limit, and raises ``ArithmeticError`` if it does not
    converge in ``max_sweeps`` iterations. Pin ``train`` if it is expensive to compute.
    """
    if not formula.categories:
        raise ValueError("There is no category to fit effects for.")
    moments = (
        array(avg(name), stddev_pop(name)).alias(name)
        for name in (formula.label, *formula.numbers)
    )
    summary = train.agg(
        *moments,
        *(approx_count_distinct(name).alias(name) for name in formula.categories),
    ).first()
    max_cardinality_col, *other_cols = sorted(
        formula.categories, key=summary.__getitem__, reverse=True
    )
    absorbed_cols = [
        max_cardinality_col,
        *(name for name in other_cols if summary[name] > MAX_DENSE_LEVELS),
    ]
    levels = collect_known_levels(
        train,
        replace(
            formula,
            categories=tuple(name for name in other_cols if name not in absorbed_cols),
        ),
    )
    fill_values = {name: summary[name][0] or 0.0 for name in formula.numbers}
    scales = {name: summary[name][1] or 1.0 for name in formula.numbers}
    *offsets, size = accumulate(
        (len(known_levels) + 2 for known_levels in levels.values()),
        initial=len(fill_values),
    )

    standardised = (
        (coalesce(name, lit(fill_values[name])) - fill_values[name]) / scales[name]
        for name in fill_values
    )
    indicators = (
        col(f"_{name}_code") + offset
        for name, offset in zip(levels, offsets, strict=True)
    )
    design_df = with_level_codes(train, levels).select(
        array(*standardised).cast("array<double>").alias("numbers"),
        array(*indicators).cast("array<int>").alias("indicators"),
        col(formula.label).cast("double").alias("residual"),
        *(_key(name).alias(f"key{i}") for i, name in enumerate(absorbed_cols)),
        *(lit(0.0).alias(f"effect{i}") for i in range(len(absorbed_cols))),
    )
    abs_tolerance = tolerance * (summary[formula.label][1] or 1.0)
    design_df, coefficients = _backfit(
        pin(design_df),
        len(fill_values),
        size,
        len(absorbed_cols),
        abs_tolerance,
        max_sweeps,
    )

    effect_means = [
        mean or 0.0
        for mean in design_df.agg(
            *(avg(f"effect{i}") for i in range(len(absorbed_cols)))
        ).first()
    ]
    slopes = {
        name: float(coefficients[i]) / scales[name]
        for i, name in enumerate(fill_values)
    }
    dense_effects = {
        name: coefs.tolist()
        for name, coefs in zip(levels, np.split(coefficients, offsets)[1:], strict=True)
    }
    linear_model = LinearModel(
        sum(effect_means)
        - sum(slopes[name] * fill_values[name] for name in fill_values),
        slopes,
        fill_values,
        levels,
        dense_effects,
    )
    return FixedEffectsModel(
        linear_model,
        {
            name: _compute_level_effects(design_df, i, effect_means[i])
            for i, name in enumerate(absorbed_cols)
        },
    )


def _key(col_name: str) -> Column:
    """Build a null-safe join key by wrapping the level in a struct."""
    return F.expr(f"named_struct('level', string(`{col_name}`)) AS _key")


def _backfit(
    df: DataFrame,
    num_numeric: int,
    size: int,
    num_absorbed: int,
    abs_tolerance: float,
    max_sweeps: int,
) -> tuple[DataFrame, np.ndarray]:
    """Backfit until convergence, and return the rows with their final residuals and effects, plus the coefficients."""
    coefficients, prev_change = np.zeros(size), 0.0
    for _ in range(max_sweeps):
        step = _solve_within_groups(df, num_numeric, size) if size else coefficients
        coefficients = coefficients + step
        step_col = array_literal(step.tolist(), "double")
        numeric_term = sum(
            (col("numbers")[i] * step[i] for i in range(num_numeric)), lit(0.0)
        )
        explained = aggregate(
            "indicators", numeric_term, partial(_add_array_element, step_col)
        )
        df = df.withColumns(
            {"before": col("residual"), "residual": col("residual") - explained}
        )
        for i in range(num_absorbed):
            group_means_df = df.groupBy(f"key{i}").agg(
                F.expr("avg(residual) AS mean"), count("*").alias(GROUP_ROWS_COLUMN)
            )
            updates = {
                f"effect{i}": F.expr(f"effect{i} + mean"),
                "residual": F.expr("residual - mean"),
            }
            df = pin(
                join_large_lookup(df, group_means_df, [f"key{i}"])
                .withColumns(updates)
                .drop("mean")
            )
        change = (
            df.selectExpr("nvl(max(abs(residual - before)), 0)").first()[0]
            if num_absorbed > 1
            else 0.0
        )
        # Changes decay geometrically, so the remaining error is the current change times a known factor.
        if change <= abs_tolerance and change**2 <= abs_tolerance * (
            prev_change - change
        ):
            return df, coefficients
        prev_change = change
    raise ArithmeticError(f"The effects have not settled after {max_sweeps} sweeps.")


def _add_array_element(entries: Column, total: Column, place: Column) -> Column:
    return total + entries[place]


def _solve_within_groups(df: DataFrame, num_numeric: int, size: int) -> np.ndarray:
    """Return the least-squares coefficients for the residuals, with a separate intercept per ``key0`` group."""
    value_exprs = [*(f"numbers[{i}]" for i in range(num_numeric)), "residual"]
    means = array(*(avg(F.expr(expr)) for expr in value_exprs)).alias("means")
    centred_sql = ", ".join(
        f"{expr} - means[{i}]" for i, expr in enumerate(value_exprs)
    )
    row_vectors_df = join_large_lookup(
        df, df.groupBy("key0").agg(means, count("*").alias(GROUP_ROWS_COLUMN)), ["key0"]
    ).select(
        concat(lit([*range(num_numeric), size]), "indicators"),
        F.expr(f"array({centred_sql}) || array_repeat(1D, size(indicators))"),
    )
    # Centring would make the indicators dense, so keep them sparse and subtract the between-group term instead.
    indicators_df = df.selectExpr(
        "key0", "size(indicators) AS per_row", "explode(indicators) AS place"
    )
    group_vectors_df = (
        indicators_df.groupBy(*indicators_df.columns)
        .count()
        .groupBy("key0")
        .agg(
            F.expr("collect_list(struct(place, count)) AS cells"),
            F.expr("sum(count) / max(per_row) AS rows"),
        )
        .selectExpr("cells.place", "transform(cells, cell -> cell.count / sqrt(rows))")
    )
    total_gram, between_gram = run_concurrently(
        df.sparkSession,
        *(
            partial(_compute_gram_matrix, vectors_df, size + 1)
            for vectors_df in (row_vectors_df, group_vectors_df)
        ),
    )
    norms = np.sqrt(
        np.where(
            np.arange(size) < num_numeric, df.count(), total_gram.diagonal()[:size]
        ).clip(min=1)
    )
    within_gram = (total_gram - between_gram)[:size] / norms[:, None]
    eigenvalues, eigenvectors = np.linalg.eigh(within_gram[:, :size] / norms)
    eigenvectors = eigenvectors[:, eigenvalues > NULL_SPACE_TOLERANCE]
    return (
        eigenvectors
        @ (
            within_gram[:, size]
            @ eigenvectors
            / eigenvalues[eigenvalues > NULL_SPACE_TOLERANCE]
        )
        / norms
    )


def _compute_gram_matrix(vectors: DataFrame, size: int) -> np.ndarray:
    """Sum the outer products of sparse vectors, given as an indices column and a values column."""

    def compute_partition_gram(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for indices, values in (batch.columns for batch in batches):
            dense = np.zeros((len(indices), size))
            dense[
                indices.value_parent_indices().to_numpy(), indices.flatten().to_numpy()
            ] = values.flatten().to_numpy()
            gram += dense.T @ dense
        yield pa.record_batch({"cell": np.flatnonzero(gram), "total": gram[gram != 0]})

    partial_sums_df = vectors.toDF("places", "values").mapInArrow(
        compute_partition_gram, "cell bigint, total double"
    )
    cell_totals = partial_sums_df.groupBy("cell").sum("total").toArrow()
    return np.bincount(
        cell_totals[0].to_numpy(), cell_totals[1].to_numpy(), size * size
    ).reshape(size, size)


def _compute_level_effects(df: DataFrame, place: int, mean: float) -> DataFrame:
    effect = (F.max(f"effect{place}") - mean).alias("effect")
    level = F.expr(f"key{place}.level AS level")
    return pin(df.groupBy(level).agg(effect, count("*").alias(GROUP_ROWS_COLUMN)))
