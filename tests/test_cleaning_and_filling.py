"""Test cleaning, imputation and encoding operators against hand-computed results."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tabgrove.operators import cleaning, groups, imputation, lookups
from tests.support import (
    NAN,
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    to_pandas,
)


@pytest.fixture
def gappy(spark):
    rows = [
        ("a", 10),
        ("a", 20),
        ("a", 60),
        ("a", 10),
        ("a", None),
        ("b", None),
        (None, 5),
        (None, None),
    ]
    return create_df(
        spark, "id int, k string, v double", [(i, *row) for i, row in enumerate(rows)]
    )


def fills(df):
    """Assert that observed values are unchanged and return the values of the three originally null rows."""
    values_by_id = dict(collect_sorted_rows(df.select("id", "v")))
    assert [values_by_id[i] for i in (0, 1, 2, 3, 6)] == [10, 20, 60, 10, 5]
    return [values_by_id[i] for i in (4, 5, 7)]


def test_group_imputation_skips_all_null_groups_and_null_keys(gappy):
    assert fills(imputation.fill_group_mean(gappy, "v", ["k"])) == [25, None, None]
    assert fills(imputation.fill_group_median(gappy, "v", ["k"])) == [15, None, None]
    assert fills(imputation.fill_group_mode(gappy, "v", ["k"], ["id"])) == [
        10,
        None,
        None,
    ]
    assert fills(imputation.fill_cohort_median(gappy, "v", col("k") == "a")) == [
        15,
        None,
        None,
    ]


def test_imputation_without_group_keys_uses_global_statistics(gappy):
    assert fills(imputation.fill_group_mean(gappy, "v")) == [21, 21, 21]
    assert fills(imputation.fill_group_median(gappy, "v")) == [10, 10, 10]


def test_imputation_can_use_statistics_from_another_table(spark, gappy):
    reference_df = create_df(spark, "k string, v double", [("b", 3.0)])
    assert fills(
        imputation.fill_group_mean(gappy, "v", ["k"], stats_from=reference_df)
    ) == [None, 3, None]


def test_random_imputation_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(300).selectExpr("id", "if(id < 100, double(id), NULL) AS v")
    baseline = collect_sorted_rows(imputation.fill_random(df, ["v"], ["id"], seed=1))
    assert baseline == collect_sorted_rows(
        imputation.fill_random(df.repartition(3), ["v"], ["id"], seed=1)
    )
    assert baseline != collect_sorted_rows(
        imputation.fill_random(df, ["v"], ["id"], seed=2)
    )


def test_random_imputation_skips_column_with_single_observed_value(spark):
    filled_df = imputation.fill_random(
        create_df(spark, "id int, v double", [(1, 4.0), (2, None)]),
        ["v"],
        ["id"],
        seed=1,
    )
    assert_same_rows(
        filled_df, [(1, 4.0, None, None, False), (2, None, None, None, False)]
    )


def test_replacement_mean_includes_sentinel_zeros(spark):
    df = create_df(
        spark, "k string, v double", [("a", 0.0), ("a", 0.25), ("a", 0.5), ("b", 0.0)]
    )
    imputed_df = (
        lookups.join_large_lookup(
            df, groups.group_mean(df, {"mean": "v"}, ["k"]), ["k"]
        )
        .transform(imputation.replace_sentinel_with_mean, "v", "mean")
        .transform(groups.ratio_to_group_mean, "v", "mean", "ratio")
    )
    assert_same_rows(
        imputed_df.drop("mean"),
        [("a", 0.25, 1.0), ("a", 0.25, 1.0), ("a", 0.5, 2.0), ("b", 0.0, None)],
    )


def test_only_nan_and_empty_strings_become_null(spark):
    df = create_df(spark, "a double, b string, c int", [(NAN, "", 0), (0.0, " ", None)])
    assert_same_rows(
        cleaning.normalise_missing(df), [(None, None, 0), (0.0, " ", None)]
    )


def test_update_where_skips_rows_with_null_condition(gappy):
    assert fills(cleaning.update_where(gappy, "v", col("k") > "a", 1)) == [
        None,
        1,
        None,
    ]


def test_invalid_casts_become_null(spark):
    cast_df = cleaning.cast_columns(
        create_df(spark, "v string", [("12",), ("LINE",)]), {"v": "bigint"}
    )
    assert_same_rows(cast_df, [(12,), (None,)])


def test_collapses_infrequent_values_and_preserves_nulls(spark):
    df = create_df(spark, "v string", [("x",)] * 3 + [("y",)] * 4 + [(None,)])
    assert_same_rows(
        groups.collapse_infrequent(df, "v", 3, "Small"),
        [("Small",)] * 3 + [("y",)] * 4 + [(None,)],
    )
