"""Mean baseline and least-squares linear regression using MLlib."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    stddev_pop,
)

from tabgrove.functions.categories import array_literal
from tabgrove.models.formula import Formula
from tabgrove.operators.reshaping import unpivot_columns
from tabgrove.runtime import run_concurrently
from tabgrove.sources.outputs import create_local_df

MAX_LEVELS = 100_000
# MLlib uses a direct solver for up to 4,096 features and an iterative solver beyond that.
MAX_ITERATIONS = 1000
# Collinear predictors have no unique solution. A ridge penalty this small, relative to the standardised
# problem, selects the solution with the smallest coefficients without affecting the fitted values.
TIE_BREAKING_RIDGE = 1e-11


@dataclass(frozen=True)
class LinearModel:
    """Coefficients by column, held as plain data so the model serializes to JSON and scores batch or streaming data."""

    intercept: float
    slopes: dict[str, float] = field(default_factory=dict)
    fills: dict[str, float] = field(default_factory=dict)
    levels: dict[str, list[str]] = field(default_factory=dict)
    effects: dict[str, list[float]] = field(default_factory=dict)

    def predict(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        """Add a prediction column. Numeric nulls are imputed from ``fills``, and unseen levels have no effect."""
        terms = [
            coalesce(column, lit(self.fills[column])) * slope
            for column, slope in self.slopes.items()
        ]
        terms += [
            get(array_literal(effects, "double"), f"_{category}_code")
            for category, effects in self.effects.items()
        ]
        scored_df = with_level_codes(df, self.levels).withColumn(
            name, sum(terms, lit(self.intercept))
        )
        return scored_df.drop(*(f"_{category}_code" for category in self.levels))


def with_level_codes(df: DataFrame, levels: dict[str, list[str]]) -> DataFrame:
    """Add ``_<category>_code`` columns: 0 for unseen levels, 1 to n for known levels, and n + 1 for null.

    All categories join the same lookup table, so Spark broadcasts it once. The ``MAX_LEVELS`` check bounds its size.
    """
    entries = [
        (f"{name}={level}", code)
        for name, known in levels.items()
        for code, level in enumerate(known, start=1)
    ]
    lookup_df = create_local_df(df.sparkSession, entries, "_entry string, _code int")
    for name, known in levels.items():
        joined_df = df.join(
            broadcast(lookup_df),
            concat(lit(f"{name}="), f"`{name}`") == col("_entry"),
            "left",
        )
        code = expr(f"nvl2(`{name}`, nvl(_code, 0), {len(known) + 1})")
        df = joined_df.withColumn(f"_{name}_code", code).drop("_entry", "_code")
    return df


def fit_mean_baseline(train: DataFrame, formula: Formula) -> LinearModel:
    """Fit a baseline model that predicts the mean training label for every row."""
    return LinearModel(train.agg(avg(formula.label)).first()[0] or 0.0)


def fit_linear_regression(train: DataFrame, formula: Formula) -> LinearModel:
    """Fit least squares with an intercept, a slope per numeric column and an effect per level, including null."""
    stats_df = train.agg(stddev_pop(formula.label), *map(avg, formula.numbers))
    (label_sd, *means), levels = run_concurrently(
        train.sparkSession, stats_df.first, lambda: collect_known_levels(train, formula)
    )
    if not label_sd:
        return fit_mean_baseline(train, formula)
    fill_values = {
        name: mean or 0.0 for name, mean in zip(formula.numbers, means, strict=True)
    }
    cardinalities = {name: len(known) + 2 for name, known in levels.items()}

    # Declaring each column's cardinality in its metadata saves the encoder a pass over the data.
    features_df = with_level_codes(train, levels).select(
        expr(f"double(`{formula.label}`) AS _label"),
        *(
            coalesce(name, lit(fill_value)).alias(name)
            for name, fill_value in fill_values.items()
        ),
        *(
            col(f"_{name}_code").alias(
                name, metadata={"ml_attr": {"type": "nominal", "num_vals": cardinality}}
            )
            for name, cardinality in cardinalities.items()
        ),
    )
    one_hot_cols = [f"_{name}_indicators" for name in levels]
    if levels:
        features_df = (
            OneHotEncoder(
                inputCols=list(levels), outputCols=one_hot_cols, dropLast=False
            )
            .fit(features_df)
            .transform(features_df)
        )
    features_df = VectorAssembler(
        inputCols=[*fill_values, *one_hot_cols], outputCol="_features"
    ).transform(features_df)
    estimator = LinearRegression(
        featuresCol="_features", labelCol="_label", tol=1e-12, maxIter=MAX_ITERATIONS
    )
    model = estimator.setRegParam(TIE_BREAKING_RIDGE * label_sd).fit(features_df)
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise ArithmeticError(
            "Least squares has not converged; for many levels, use effects.effects_regression."
        )

    coefficients = iter(model.coefficients.toArray().tolist())
    slopes = {name: next(coefficients) for name in fill_values}
    effects = {
        name: [next(coefficients) for _ in range(cardinality)]
        for name, cardinality in cardinalities.items()
    }
    return LinearModel(model.intercept, slopes, fill_values, levels, effects)


def collect_known_levels(train: DataFrame, formula: Formula) -> dict[str, list[str]]:
    """Collect each category's sorted non-null levels. Each becomes a coefficient, so raise above ``MAX_LEVELS``."""
    if not formula.categories:
        return {}
    pairs = (
        unpivot_columns(train, formula.categories, "string")
        .dropna()
        .distinct()
        .take(MAX_LEVELS + 1)
    )
    if len(pairs) > MAX_LEVELS:
        raise ValueError(
            f"The categories have over {MAX_LEVELS:,} levels; use effects.effects_regression."
        )
    return {
        name: sorted(level for column, level in pairs if column == name)
        for name in formula.categories
    }
