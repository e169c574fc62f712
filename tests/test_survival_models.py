"""Test the passenger forests and imputers with production settings, evaluated on held-out rows."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tabgrove.models.binning import fit_binning
from tabgrove.plans.passengers import charts, columns, features, forests, profiles
from tabgrove.plans.passengers.deliveries_sql import LATEST_RECORDS_SQL
from tabgrove.plans.passengers.features_sql import (
    BINNED_FEATURES_SQL,
    CLEANED_PASSENGERS_SQL,
)
from tabgrove.sources.tables import read_table, read_train
from tabgrove.sources.tables_sql import PASSENGERS_SQL
from tests.support import assert_matches_sql, assert_same_rows, run_sql, to_pandas

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def categorical(spark, medium_dir):
    return features.categorical_survival_features(spark, medium_dir).checkpoint()


@pytest.fixture(scope="module")
def voting(categorical):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(forests, "categorical_features", lambda _: categorical)
        return forests.fit_voting_forest(None)


@pytest.fixture
def fitted_once(monkeypatch, categorical, voting):
    """Patch the categorical-feature reports to reuse the module-scoped imputed features and fitted forest."""
    monkeypatch.setattr(forests, "fit_voting_forest", lambda _: voting)
    monkeypatch.setattr(profiles, "categorical_features", lambda _: categorical)


def train_accuracy(pdf):
    return (pdf.survived == pdf.predicted)[pdf.split == "train"].mean()


def assert_categorical_features(features_df, data_dir):
    assert_matches_sql(
        features_df.drop("age", "child", "mother"), data_dir, CLEANED_PASSENGERS_SQL
    )
    source_pdf = run_sql(
        data_dir,
        f"SELECT split, passenger_id, parch, age AS known FROM ({PASSENGERS_SQL})",
    ).to_pandas()
    pdf = to_pandas(features_df).merge(source_pdf)
    assert (pdf.age == pdf.known)[pdf.known.notna()].all() and set(pdf.age) == set(
        pdf.known.dropna()
    )
    assert (
        pdf.child == np.select([pdf.age < 9, pdf.age < 18], ["Child", "Teen"], "Adult")
    ).all()
    is_mother = (
        (pdf.sex == "female") & (pdf.parch > 0) & (pdf.age >= 18) & (pdf.title == "Mrs")
    )
    assert (pdf.mother == np.where(is_mother, "Mother", "Not Mother")).all()
    return pdf


def test_imputed_ages_are_consistent_with_title_and_preserve_stddev(
    categorical, medium_dir
):
    pdf = assert_categorical_features(categorical, medium_dir)
    imputed = pdf[pdf.known.isna()]
    mean_age_by_title = imputed.groupby("title").age.mean()
    assert mean_age_by_title.Master < mean_age_by_title.Mr - 15
    assert imputed.age.std() == pytest.approx(pdf.known.std(), rel=0.2)


def test_imputation_preserves_age_distribution(spark, small_dir):
    bins = to_pandas(charts.age_density_before_after(spark, small_dir))
    ages = run_sql(small_dir, PASSENGERS_SQL)["age"].to_pandas()
    assert len(bins) == np.ceil(np.log2(ages.count())) + 1
    assert (bins.n_observed.sum(), bins.n_completed.sum()) == (ages.count(), len(ages))
    assert (
        bins.density_completed * (bins.bin_high - bins.bin_low)
    ).sum() == pytest.approx(1)
    assert (
        abs(bins.n_observed / ages.count() - bins.n_completed / len(ages)).sum() < 0.1
    )


def test_shallow_forest_is_calibrated(spark, medium_dir):
    pdf = to_pandas(forests.survival_shallow_forest(spark, medium_dir))
    assert (pdf.predicted == (pdf.probability > 0.5)).all() and train_accuracy(
        pdf
    ) > 0.75
    assert pdf.probability[pdf.split == "train"].mean() == pytest.approx(
        pdf.survived.mean(), abs=0.01
    )


def test_sex_and_title_have_higher_importance_than_embarked(spark, small_dir):
    importances = (
        to_pandas(forests.forest_feature_importance(spark, small_dir))
        .set_index("feature")
        .importance
    )
    assert set(importances.index) == set(
        forests.NUMERIC_FORMULA.features
    ) and importances.sum() == pytest.approx(1)
    assert (
        importances.sex + importances.title > 0.25
        and min(importances.sex, importances.title) > importances.embarked
    )


@pytest.mark.usefixtures("fitted_once")
def test_voting_forest_predicts_by_majority_vote(spark, medium_dir):
    pdf = to_pandas(forests.survival_voting_forest(spark, medium_dir))
    assert (
        pdf.votes.between(0, 300).all() and (pdf.predicted == (pdf.votes > 150)).all()
    )
    assert train_accuracy(pdf) > 0.75


@pytest.mark.usefixtures("fitted_once")
def test_final_oob_error_matches_confusion_matrix(spark, medium_dir):
    curve = to_pandas(forests.oob_error_curve(spark, medium_dir)).set_index("n_trees")
    last = curve.loc[300]
    assert (
        last.n_scored_0 + last.n_scored_1 == last.n_train
        and 0.1 < last.oob_error < 0.25
    )
    matrix = to_pandas(forests.oob_confusion_matrix(spark, medium_dir))
    np.testing.assert_allclose(matrix.overall_error, last.oob_error)
    np.testing.assert_allclose(
        matrix.class_error, np.where(matrix.survived, last.error_1, last.error_0)
    )


@pytest.mark.usefixtures("fitted_once")
def test_gini_importances_scale_with_row_count(spark, medium_dir, voting):
    decreases = (
        to_pandas(forests.gini_importance_ranking(spark, medium_dir))
        .set_index("feature")
        .importance
    )
    assert 0.1 < decreases.sum() / voting[0].binning.rows < 0.5
    assert min(decreases.sex, decreases.title) > decreases.mother


@pytest.mark.usefixtures("fitted_once")
def test_counts_missing_value_patterns_after_imputation(spark, medium_dir, categorical):
    patterns = (
        to_pandas(categorical)
        .iloc[:, 2:]
        .notna()
        .astype(int)
        .astype(str)
        .agg("".join, axis=1)
    )
    expected = [
        (pattern, n, pattern.count("0"))
        for pattern, n in patterns.value_counts().items()
    ]
    assert_same_rows(profiles.imputed_missing_patterns(spark, medium_dir), expected)


def test_binning_encodes_every_training_title(spark, large_dir):
    titles_df = read_train(spark, large_dir, "passenger").select(
        columns.common_title().alias("title")
    )
    encoder = fit_binning(
        titles_df,
        replace(forests.CATEGORICAL_FORMULA, numbers=(), categories=("title",)),
    ).coder("title")
    assert len(encoder.levels) == titles_df.distinct().count() > 64


def test_imputed_age_histogram_includes_all_bins_and_rows(spark, medium_dir):
    bins = (
        to_pandas(charts.imputed_age_histogram(spark, medium_dir))
        .set_index(["sex", "survived", "bin"])
        .sort_index()
    )
    pdf = run_sql(medium_dir, PASSENGERS_SQL).to_pandas()
    pdf["bin"] = np.ceil(
        30 * (pdf.age - pdf.age.min()) / (pdf.age.max() - pdf.age.min())
    ).clip(1, 30)
    facets = pdf[pdf.split == "train"].groupby(["sex", "survived"])
    assert len(bins) == 30 * facets.ngroups and bins.bin_high.max() == pytest.approx(
        pdf.age.max()
    )
    assert (
        bins.n_known[bins.n_known > 0].to_dict() == facets.bin.value_counts().to_dict()
    )
    assert (
        bins.n.groupby(["sex", "survived"]).sum().to_dict() == facets.size().to_dict()
    )
    cdf = (
        bins.groupby("bin")[["n_known", "n_imputed"]]
        .sum()
        .cumsum()
        .apply(lambda counts: counts / counts.max())
    )
    assert (cdf.n_known - cdf.n_imputed).abs().max() < 0.15
