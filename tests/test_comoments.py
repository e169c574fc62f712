"""Test correlation matrices of wide tables against pandas, which also uses pairwise deletion for missing values."""

import numpy as np
import pandas as pd

from tabgrove.operators import comoments
from tabgrove.operators.profiling import correlation_matrix
from tests.support import to_pandas


def assert_matrix_matches_pandas(spark, values, num_partitions, tmp_path):
    pdf = pd.DataFrame(values).add_prefix("c")
    for partition_id in range(num_partitions):
        pdf[partition_id::num_partitions].to_parquet(
            tmp_path / f"{partition_id}.parquet", index=False
        )
    result = to_pandas(correlation_matrix(spark.read.parquet(str(tmp_path)), list(pdf)))
    matrix = result.pivot(index="column_x", columns="column_y").loc[list(pdf)]
    not_null = pdf.notna().astype(float)
    np.testing.assert_array_equal(matrix.n[list(pdf)], not_null.T @ not_null)
    np.testing.assert_allclose(matrix.correlation[list(pdf)], pdf.corr(), atol=1e-9)


def test_1000_columns_with_missing_values(spark, tmp_path):
    rng = np.random.default_rng(0)
    values = rng.normal(size=(300, 5)) @ rng.normal(size=(5, 1000)) + rng.normal(
        size=(300, 1000)
    )
    assert_matrix_matches_pandas(
        spark, np.where(rng.random(values.shape) < 0.3, np.nan, values), 2, tmp_path
    )


def test_edge_case_columns_across_tiles_batches_and_merge_levels(
    spark, monkeypatch, small_batches, tmp_path
):
    monkeypatch.setattr(comoments, "TILE", 3)
    monkeypatch.setattr(comoments, "FAN_IN", 2)
    values = np.random.default_rng(1).normal(size=(400, 8))
    # Column 0 has huge values, and column 2 varies, only where column 1 is null. Columns 3-5 are sparse, all null and constant.
    values[:60, 0], values[:60, 1], values[60:, 2] = 9e18, np.nan, 0.1
    values[3:, 3], values[:, 4], values[:, 5] = np.nan, np.nan, 1 / 3
    values[:, 6] += 1e5
    assert_matrix_matches_pandas(spark, values, 4, tmp_path)
