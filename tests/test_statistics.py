"""Test quantiles, profiles and chart statistics against NumPy and hand-computed values."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tabgrove.operators import contingency, distributions, groups, profiling, quantiles
from tests.support import assert_same_rows, create_df, to_pandas


def values(spark, numbers):
    return create_df(spark, "v double", [(number,) for number in numbers])


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(0)
    samples = {
        "one": [5.0],
        "four": [1.0, 2.0, 4.0, 10.0],
        "tied": [0.0] * 900 + [-0.0] * 50 + list(rng.normal(size=60)),
        "wide": list(rng.normal(size=1001) * 10.0 ** rng.integers(-9, 9, 1001)),
        "one block": list(1e9 + rng.random(500)),
    }
    rows = [(name, value) for name, sample in samples.items() for value in sample] + [
        (None, 1.0),
        ("empty", None),
    ]
    probabilities = {"low": 0.0, "tenth": 0.1, **quantiles.QUARTILES, "high": 1.0}
    result = quantiles.exact_quantiles(
        create_df(spark, "k string, v double", rows), "v", ["k"], probabilities
    )
    assert_same_rows(
        result,
        [
            (k, len(v), *np.quantile(v, list(probabilities.values())).tolist())
            for k, v in samples.items()
        ],
    )


def test_exact_quantiles_sort_only_a_small_subset_of_dense_values(
    spark, as_on_large_data
):
    epoch_millis_df = spark.range(1_700_000_000_000, 1_700_000_050_001).toDF("v")
    assert (
        quantiles.exact_quantiles(epoch_millis_df, "v").first().median
        == 1_700_000_025_000
    )
    near_median_df = quantiles.values_near_ranks(
        quantiles.value_counts(epoch_millis_df, "v"), [], ["(n / 2)"]
    )
    assert 0 < near_median_df.count() <= 3 * quantiles.VALUES_PER_SLICE


def test_box_stats_do_not_count_value_on_tukey_fence_as_outlier(spark):
    rows = [("far", v) for v in (1, 2, 3, 4, 100)] + [
        ("fence", v) for v in (1, 2, 3, 4, 7)
    ]
    stats_df = distributions.box_stats(
        create_df(spark, "k string, v int", rows), "v", ["k"]
    )
    assert_same_rows(
        stats_df,
        [
            ("far", 5, 2.0, 3.0, 4.0, 1.0, 4.0, 1),
            ("fence", 5, 2.0, 3.0, 4.0, 1.0, 7.0, 0),
        ],
    )


def test_profiles_list_columns_of_empty_table(spark):
    empty_df = create_df(spark, "a double, b string", [])
    assert_same_rows(
        profiling.missing_and_distinct_counts(empty_df),
        [("a", 0, 0, 0), ("b", 0, 0, 0)],
    )
    assert_same_rows(
        profiling.column_profile(empty_df),
        [("a", 1, "double", 0, 0), ("b", 2, "string", 0, 0)],
    )
    assert_same_rows(
        profiling.numeric_summary(empty_df, ["a"]), [("a", 0, 0, *[None] * 7)]
    )
    assert_same_rows(
        profiling.correlation_matrix(empty_df, ["a"]), [("a", "a", 0, None)]
    )


def test_distinct_counts_include_null_and_preserve_bigint_precision(spark):
    df = create_df(
        spark, "a string, b bigint", [("a", 2**60), ("a", 2**60 + 1), (None, 2**60)]
    )
    assert_same_rows(
        profiling.missing_and_distinct_counts(df), [("a", 3, 1, 2), ("b", 3, 0, 2)]
    )
    assert_same_rows(
        profiling.value_frequencies(df.select("a"), True),
        [("a", "a", None, 2), ("a", None, None, 1)],
    )


def test_correlation_is_null_when_column_is_constant_on_pairwise_complete_rows(spark):
    df = create_df(
        spark,
        "x double, y double",
        [(0.1, float(i)) for i in range(30)] + [(5.0, None)],
    ).repartition(4)
    expected = [
        ("x", "x", 31, 1.0),
        ("x", "y", 30, None),
        ("y", "x", 30, None),
        ("y", "y", 30, 1.0),
    ]
    assert_same_rows(profiling.correlation_matrix(df, ["x", "y"]), expected)


def test_group_mode_breaks_ties_by_first_occurrence(spark):
    df = create_df(
        spark,
        "id int, k int, v string",
        [(i, 1, v) for i, v in enumerate(["c", "b", "a", "a", "b", None])],
    )
    assert_same_rows(groups.group_mode(df, "v", ["k"], ["id"]), [(1, "b", 2, 5, 2)])


def test_crosstab_zero_fills_only_observed_outcomes(spark):
    df = create_df(
        spark,
        "y int, sex string",
        [(0, "m")] * 3 + [(0, "f")] + [(1, "f")] * 2 + [(2, None)],
    )
    proportions_df = contingency.with_proportions(
        contingency.crosstab(df, "sex", "y", (0, 1, 2))
    )
    expected = [
        ("f", 0, 1, 0.25, 1 / 3),
        ("m", 0, 3, 0.75, 1.0),
        ("f", 1, 2, 1.0, 2 / 3),
        ("m", 1, 0, 0.0, 0.0),
    ]
    assert_same_rows(proportions_df, expected)


def test_density_histogram_has_unit_area_and_empty_bins(spark):
    df = create_df(
        spark,
        "v double, seen boolean",
        [(0, True), (1, True), (2, True), (6, True), (6, False)],
    )
    histogram_df = distributions.density_histogram(
        df, "v", {"seen": col("seen"), "all": lit(True)}
    )
    expected = [
        (1, 0.0, 2.0, 3, 0.375, 3, 0.3),
        (2, 2.0, 4.0, 0, 0.0, 0, 0.0),
        (3, 4.0, 6.0, 1, 0.125, 2, 0.2),
    ]
    assert_same_rows(histogram_df, expected)


@pytest.mark.parametrize("numbers", [[], [3.0, 3.0, None]])
def test_densities_are_empty_with_fewer_than_two_distinct_values(spark, numbers):
    assert (
        distributions.density_histogram(
            values(spark, numbers), "v", {"all": lit(True)}
        ).collect()
        == []
    )
    assert distributions.kernel_density(values(spark, numbers), "v").collect() == []


def assert_matches_kernel_density(curve, sample):
    curve = curve.sort_values("point")
    q1, median, q3 = np.quantile(sample, [0.25, 0.5, 0.75])
    stddev = sample.std(ddof=1)
    bandwidth = (
        0.9
        * (min(stddev, (q3 - q1) / 1.34) if q3 > q1 else stddev)
        * len(sample) ** -0.2
    )
    points = np.linspace(sample.min(), sample.max(), 512)
    expected = (
        np.exp(-0.5 * ((points[:, None] - sample) / bandwidth) ** 2).mean(axis=1)
        / bandwidth
        / np.sqrt(2 * np.pi)
    )
    assert curve.point.tolist() == list(range(512))
    np.testing.assert_allclose(curve.iloc[:, 1], points, atol=1e-9)
    np.testing.assert_allclose(
        curve.density, expected, rtol=0, atol=2e-4 * expected.max()
    )
    np.testing.assert_allclose(
        curve.iloc[:, 3:].drop_duplicates(), [[len(sample), bandwidth, median]]
    )


def test_kernel_density_bandwidth_falls_back_to_stddev_when_iqr_is_zero(spark):
    sample = np.array([1.0] * 20 + [-4.0, 9.0])
    assert_matches_kernel_density(
        to_pandas(distributions.kernel_density(values(spark, sample), "v")), sample
    )
