"""Per-group minimum covariance determinant (MCD) estimation using DataFrame operations.

The MCD estimate is the mean and covariance of the most tightly clustered fraction of a group's rows. It is computed
with concentration steps (Rousseeuw and Van Driessen, 1999), which refit on the rows nearest to the current estimate
and cannot increase the determinant. Each group is initialized twice, from its means and from its medians, and the
result with the lower determinant is kept.

Each step is a single aggregation over all rows. Moments are summed in narrow distance bins (shells) to avoid sorting
a group's rows; the bin that crosses the support threshold is weighted proportionally.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr, least, lit, row_number

from tabgrove.llm import frames
from tabgrove.runtime import pin

SHELLS_PER_DOUBLING = 32
# Stop iterating once no group's log determinant improves on its previous minimum by more than this. The log
# determinant is never negative, which guarantees termination.
CONVERGENCE_TOLERANCE = 0.05
# The interquartile range of the standard normal distribution.
NORMAL_IQR = 1.349

_FIT_KEYS = ["group", "start"]


def chi_square_cdf(value: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square CDF using the series expansion of the lower incomplete gamma function."""
    half, shape = value / 2, degrees_of_freedom / 2
    terms = range(int(value) + 100)
    return math.fsum(
        math.exp((shape + n) * math.log(half) - half - math.lgamma(shape + n + 1))
        for n in terms
    )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Invert ``chi_square_cdf`` at ``probability`` by bisection."""
    low, high = 0.0, 10.0 * degrees_of_freedom + 100
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if chi_square_cdf(mid, degrees_of_freedom) < probability
            else (low, mid)
        )
    return high


def fit_robust_covariance(
    points: DataFrame, dimensions: int, support_fraction: float, max_tasks: int
) -> DataFrame:
    """Fit an MCD estimate for each ``group``, regardless of size, on ``support_fraction`` of its vectors ``x``.

    Each covariance is regularized by adding the identity matrix, so it stays invertible when a feature is constant.
    Scale the features so that a difference of 1 is negligible. The pinned result contains the support size ``wanted``,
    the means ``m0, m1, ...``, the covariances ``c0_0, c1_0, ...``, the Cholesky factor ``l0_0, l1_0, ...`` and
    ``log_determinant``. ``points`` is scanned once per iteration, and no stage has more than ``max_tasks`` tasks.
    """
    if not 0.5 <= support_fraction < 1:
        raise ValueError(
            "The support must be at least half of the rows, and less than all."
        )
    points = points.coalesce(max_tasks)
    points_by_init = points.select(
        "group", "x", explode(lit(["means", "medians"])).alias("start")
    )
    initial_fits = _initial_estimates(points, dimensions, support_fraction).withColumn(
        "lowest", lit(math.inf)
    )
    fits = pin(_add_cholesky_factor(initial_fits, dimensions).coalesce(max_tasks))
    min_log_det = col("lowest")
    improving = True
    while improving:
        distances = with_squared_distance(
            frames.join_lookup(points_by_init, fits, _FIT_KEYS), dimensions
        ).withColumn("lowest", min_log_det)
        fits = pin(
            _add_cholesky_factor(
                _concentration_step(distances, dimensions, support_fraction, max_tasks),
                dimensions,
            ).coalesce(max_tasks)
        )
        [improving] = frames.collect_aggregates(
            fits, count_if(expr("lowest - log_determinant") > CONVERGENCE_TOLERANCE)
        )
        min_log_det = least("lowest", "log_determinant")
    fit_rank = row_number().over(
        Window.partitionBy("group").orderBy("log_determinant", "start")
    )
    return pin(
        fits.withColumn("rank", fit_rank)
        .filter("rank = 1")
        .drop("rank", "start", "lowest")
        .coalesce(max_tasks)
    )


def shrink_to_prior(
    fits: DataFrame, prior: Row, fit_weight: Column, dimensions: int
) -> DataFrame:
    """Shrink each fit toward ``prior``, using the mean and covariance of a mixture in which the fit has ``fit_weight``."""
    mean_diffs = [f"(m{i} - ({prior[f'm{i}']!r}D))" for i in range(dimensions)]
    shrunk_fits = fits.withColumn("own", fit_weight).selectExpr(
        "group",
        *(f"m{i} - (1 - own) * {diff} AS m{i}" for i, diff in enumerate(mean_diffs)),
        *(
            f"own * c{i}_{j} + (1 - own) * ({prior[f'c{i}_{j}']!r}D + own * {mean_diffs[i]} * {mean_diffs[j]}) AS c{i}_{j}"
            for i, j in _lower_triangle_indices(dimensions)
        ),
    )
    return _add_cholesky_factor(shrunk_fits, dimensions)


def with_squared_distance(df: DataFrame, dimensions: int) -> DataFrame:
    """Add the Mahalanobis ``squared_distance`` of ``x`` from the estimate in the same row, or null if there is none."""
    whitened = df
    for i in range(dimensions):
        substitution_terms = "".join(f" - l{i}_{j} * z{j}" for j in range(i))
        whitened = whitened.selectExpr(
            "*", f"(x[{i}] - m{i}{substitution_terms}) / l{i}_{i} AS z{i}"
        )
    sum_of_squares = " + ".join(f"z{i} * z{i}" for i in range(dimensions))
    return whitened.selectExpr("*", f"{sum_of_squares} AS squared_distance").drop(
        *(f"z{i}" for i in range(dimensions))
    )


def _lower_triangle_indices(dimensions: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(dimensions) for j in range(i + 1)]


def _initial_estimates(
    points: DataFrame, dimensions: int, support_fraction: float
) -> DataFrame:
    """Compute two initial fits (means ``m``, covariances ``c``) per group: one classical and one quartile-based."""
    axes = range(dimensions)
    cov_indices = _lower_triangle_indices(dimensions)
    group_stats = points.groupBy("group").agg(
        expr("count(*) AS rows"),
        *(expr(f"avg(x[{i}]) AS m{i}") for i in axes),
        *(expr(f"covar_pop(x[{i}], x[{j}]) AS c{i}_{j}") for i, j in cov_indices),
        *(
            expr(
                f"percentile_approx(rint(x[{i}]), array(0.25, 0.5, 0.75), 1000) AS q{i}"
            )
            for i in axes
        ),
    )
    iqr_variances = {
        (i, i): f"pow((q{i}[2] - q{i}[0]) / {NORMAL_IQR}, 2)" for i in axes
    }
    return group_stats.withColumn(
        "start", explode(lit(["means", "medians"]))
    ).selectExpr(
        *_FIT_KEYS,
        f"ceil({support_fraction}D * rows) AS wanted",
        *(f"if(start = 'means', m{i}, q{i}[1]) AS m{i}" for i in axes),
        *(
            f"if(start = 'means', c{i}_{j}, {iqr_variances.get((i, j), 0)}) AS c{i}_{j}"
            for i, j in cov_indices
        ),
    )


def _concentration_step(
    distances: DataFrame, dimensions: int, support_fraction: float, max_tasks: int
) -> DataFrame:
    """Refit the means and covariances on the nearest rows, applying the consistency correction for normal data."""
    axes = range(dimensions)
    cov_indices = _lower_triangle_indices(dimensions)
    distance_bin = expr(
        f"floor({SHELLS_PER_DOUBLING} * log2(1 + squared_distance)) AS shell"
    )
    bin_moments = distances.groupBy(*_FIT_KEYS, "wanted", distance_bin).agg(
        expr("count(*) AS rows"),
        expr("max(lowest) AS lowest"),
        *(expr(f"sum(x[{i}]) AS s{i}") for i in axes),
        *(expr(f"sum(x[{i}] * x[{j}]) AS s{i}_{j}") for i, j in cov_indices),
    )
    cumulative_window = (
        Window.partitionBy(*_FIT_KEYS)
        .orderBy("shell")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    correction = support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, dimensions), dimensions + 2
    )
    return (
        bin_moments.coalesce(max_tasks)
        .withColumn("nearer", F.sum("rows").over(cumulative_window) - col("rows"))
        .filter("nearer < wanted")
        .withColumn("weight", expr("least(rows, wanted - nearer) / rows / wanted"))
        .groupBy(*_FIT_KEYS, "wanted")
        .agg(
            expr("max(lowest) AS lowest"),
            *(expr(f"sum(weight * s{i}) AS m{i}") for i in axes),
            *(
                expr(
                    f"{correction}D * (sum(weight * s{i}_{j}) - sum(weight * s{i}) * sum(weight * s{j})) AS c{i}_{j}"
                )
                for i, j in cov_indices
            ),
        )
    )


def _add_cholesky_factor(fits: DataFrame, dimensions: int) -> DataFrame:
    """Add the Cholesky factor and ``log_determinant`` of the regularized covariance (covariance plus identity)."""

    def residual_sql(i: int, j: int) -> str:
        return f"c{i}_{j}" + "".join(f" - l{i}_{k} * l{j}_{k}" for k in range(j))

    for j in range(dimensions):
        fits = fits.selectExpr("*", f"sqrt(1 + {residual_sql(j, j)}) AS l{j}_{j}")
        fits = fits.selectExpr(
            "*",
            *(
                f"({residual_sql(i, j)}) / l{j}_{j} AS l{i}_{j}"
                for i in range(j + 1, dimensions)
            ),
        )
    log_diagonal_sum = " + ".join(f"ln(l{i}_{i})" for i in range(dimensions))
    return fits.selectExpr("*", f"2 * ({log_diagonal_sum}) AS log_determinant")
