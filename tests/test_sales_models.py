"""Test the sales models with production settings, using exact results where possible and holdout error otherwise."""

import numpy as np
import pytest

from tabgrove.models import linear
from tabgrove.models.formula import Formula
from tabgrove.plans.retail.features import KEY, SALES_FORMULA, retail_sales_features
from tabgrove.plans.retail.features_sql import SALES_FEATURES_SQL
from tests.support import (
    assert_same_rows,
    create_df,
    get_query_plan,
    run_sql,
    to_pandas,
)


def join_features(predictions_df, data_dir):
    features_pdf = run_sql(data_dir, SALES_FEATURES_SQL).to_pandas()
    joined_pdf = features_pdf.merge(
        to_pandas(predictions_df), on=[*KEY, SALES_FORMULA.label], validate="1:1"
    )
    assert (
        len(joined_pdf) == len(features_pdf)
        and np.isfinite(joined_pdf.prediction).all()
    )
    return joined_pdf, joined_pdf[joined_pdf.split == "train"]


def relative_rmse(train):
    return np.sqrt(
        ((train.prediction - train[SALES_FORMULA.label]) ** 2).mean()
    ) / train[SALES_FORMULA.label].std(ddof=0)


@pytest.mark.parametrize("labels", [[4.0], [4.0, 4.0], [1.0, 9.0]])
def test_linear_regression_fits_underdetermined_system(spark, labels):
    df = create_df(
        spark,
        "x int, gap double, k string, y double",
        [(i, None, None, y) for i, y in enumerate(labels)],
    )
    model = linear.fit_linear_regression(df, Formula("y", ("x",), ("x", "gap"), ("k",)))
    assert_same_rows(model.predict(df).select("x", "prediction"), enumerate(labels))


def test_linear_scoring_uses_broadcast_join_for_level_lookup(spark):
    model = linear.LinearModel(
        1.0, levels={"k": ["a", "b"]}, effects={"k": [0.0, 10.0, 20.0, 30.0]}
    )
    scored_df = model.predict(
        create_df(spark, "k string", [("a",), ("b",), ("unseen",), (None,)])
    )
    assert_same_rows(
        scored_df, [("a", 11.0), ("b", 21.0), ("unseen", 1.0), (None, 31.0)]
    )
    assert "BroadcastHashJoin" in get_query_plan(
        scored_df
    ) and "array_position" not in get_query_plan(scored_df)


def test_linear_regression_rejects_too_many_levels(spark, monkeypatch):
    monkeypatch.setattr(linear, "MAX_LEVELS", 5)
    with pytest.raises(ValueError, match="levels"):
        linear.fit_linear_regression(
            spark.range(9).selectExpr("id", "id AS k"),
            Formula("id", ("id",), (), ("k",)),
        )
