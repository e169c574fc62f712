"""Test donor pools and sampling against hand-computed results, and passenger imputation with production settings."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tabgrove.models.deep.donors import DonorImputer, draw_donors
from tabgrove.models.deep.rules import HASH, LABEL, ROW
from tabgrove.operators import lookups
from tests.support import assert_same_rows, to_pandas

IMPUTER = DonorImputer(
    ("id",), ("x", "kind", "never"), ("x", "z", "never"), ("kind",), iterations=1
)


def leaves(spark, num_rows, observed_condition, *leaf_exprs):
    label_expr = f"if({observed_condition}, double(id), NULL) AS {LABEL}"
    df = spark.range(num_rows).selectExpr(
        f"id AS {ROW}", f"xxhash64(id) AS {HASH}", label_expr
    )
    return df.selectExpr(
        "*", f"posexplode(array({', '.join(leaf_exprs)})) AS (tree, leaf)"
    )


@pytest.mark.parametrize("broadcast_rows", [lookups.MAX_BROADCAST_ROWS, 0])
def test_donor_probability_is_proportional_to_shared_leaves_in_sparse_column(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", broadcast_rows)
    # Recipients share a leaf with donor 0 in three trees, donor 1 in two, donor 2 in one and donor 3 in none.
    leaves_df = leaves(
        spark,
        12_004,
        "id < 4",
        *(f"bigint({ROW} BETWEEN {start} AND 3)" for start in (3, 2, 1)),
    )
    draws = to_pandas(draw_donors(leaves_df, seed=1)).sort_values(ROW)
    assert draws[ROW].tolist() == list(range(4, 12_004)) and set(draws.pool_size) == {6}
    assert (draws.given == draws.donor).all()
    np.testing.assert_allclose(
        np.bincount(draws.donor) / len(draws), [3 / 6, 2 / 6, 1 / 6], atol=0.015
    )


def test_recipients_in_small_leaf_sample_donors_independently(spark):
    leaves_df = leaves(spark, 10_000, "id % 10 < 5", f"{ROW} DIV 10")
    draws, other_draws = (
        to_pandas(draw_donors(leaves_df, seed)).sort_values(ROW, ignore_index=True)
        for seed in (1, 2)
    )
    assert (draws.donor // 10 == draws[ROW] // 10).all() and set(draws.pool_size) == {5}
    assert draws.donor.nunique() / len(draws) == pytest.approx(1 - 0.8**5, abs=0.02)
    assert (draws.donor == other_draws.donor).mean() == pytest.approx(0.2, abs=0.02)


def test_imputed_values_match_reported_donor_regardless_of_partitioning(spark):
    target_exprs = (
        "if(id % 7 = 0, NULL, int(z * 100 + id % 5)) AS x",
        "if(id % 3 = 0, NULL, chr(65 + z)) AS kind",
    )
    df = spark.range(400).selectExpr(
        "id", "id % 4 AS z", *target_exprs, "double(NULL) AS never"
    )
    filled_df = IMPUTER.fill(df)
    rows_by_id = {row.id: row for row in filled_df.collect()}
    assert filled_df.dtypes[:5] == df.dtypes
    for original in df.collect():
        row = rows_by_id[original.id]
        assert (row.never, row.never_imputed, row.never_donor, row.never_pool_size) == (
            None,
            True,
            None,
            None,
        )
        for name in ("x", "kind"):
            donor = row[f"{name}_donor"]
            assert (
                row[f"{name}_imputed"]
                == (original[name] is None)
                == (donor is not None)
            )
            assert row[name] == (rows_by_id[donor.id] if donor else original)[name]
            assert not donor or not rows_by_id[donor.id][f"{name}_imputed"]
    assert (
        np.mean(
            [row.x // 100 == ord(row.kind) - 65 == row.z for row in rows_by_id.values()]
        )
        > 0.9
    )
    assert_same_rows(IMPUTER.fill(df.repartition(3)).collect(), rows_by_id.values())


def test_large_leaf_is_ranked_by_hash_range_without_global_row_numbering(
    spark, monkeypatch
):
    monkeypatch.setattr("tabgrove.models.deep.donors.RANKED_ROWS", 40, raising=False)
    monkeypatch.setattr(
        "tabgrove.operators.ordering.with_range_blocks",
        lambda *_: pytest.fail("All were numbered."),
    )
    leaves_df = leaves(spark, 600, "id % 3 > 0", "0L", f"{ROW} DIV 20")
    pdf = to_pandas(leaves_df.selectExpr("*", f"xxhash64(7L, {HASH}) AS lot"))
    expected = []
    observed = pdf.dropna().sort_values(["tree", HASH])
    for recipient_id, recipient_leaves in pdf[pdf[LABEL].isna()].groupby(ROW):
        pool = observed.merge(recipient_leaves[["tree", "leaf"]])[ROW].tolist()
        expected.append(
            (
                recipient_id,
                len(pool),
                pool[int(recipient_leaves.lot.iloc[0]) % len(pool)],
            )
        )
    assert_same_rows(
        draw_donors(leaves_df, seed=7).select(ROW, "pool_size", "donor"), expected
    )
