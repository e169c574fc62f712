"""Test that sketch estimates stay within their documented error bounds."""

import numpy as np

from tabgrove.operators import sketches
from tabgrove.plans.passengers.profiles import approx_frequent_values
from tests.support import create_df, to_pandas


def assert_approx_quantile(value, sample, probability):
    assert value in set(sample)
    assert (sample < value).sum() <= (probability + 0.001) * len(sample) + 1
    assert (sample <= value).sum() >= (probability - 0.001) * len(sample) - 1


def test_distinct_counts_are_independent_of_duplicates_and_partitioning(spark):
    df = spark.range(0, 50_000, numPartitions=1).selectExpr("id", "id % 3100 AS fewer")
    duplicated_df = df.union(df).union(df).repartition(5)
    estimates = to_pandas(
        sketches.approx_distinct_counts(
            {"once": df, "thrice": duplicated_df}, df.columns
        )
    )
    assert estimates.groupby("column_name").approx_distinct.nunique().tolist() == [1, 1]


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 200 = 0 THEN 'in' WHEN id % 500 = 1 THEN 'out' ELSE string(id) END AS v"
    [row] = sketches.find_frequent_values(
        spark.range(400_000).selectExpr(value_expr), ["v"], 0.005
    ).collect()
    assert row.level == "in"
    assert abs(row.approx_count - 2000) <= 200


def test_all_null_column_has_no_frequent_values(spark):
    assert (
        sketches.find_frequent_values(
            create_df(spark, "v string", [(None,)]), ["v"], 0.005
        ).collect()
        == []
    )
