"""Test deep forests against exhaustive-search reference trees, regardless of split location or scoring strategy."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import upper
from tabgrove.models.deep.pruning import pruned_tree
from tabgrove.models.deep.rules import HASH, TreeConfig
from tabgrove.models.formula import Formula
from tabgrove.models.sampling import draw_bootstrap_counts, derive_seeds
from tabgrove.models.settings import UNLIMITED_DEPTH, ForestSettings
from tabgrove.models.training import row_hash
from tabgrove.runtime import SHUFFLE_CLEANUP_SETTING
from tests import exact_trees
from tests.support import assert_same_rows, to_pandas

AMOUNT_FORMULA = Formula(
    "amount", ("id",), numbers=("x", "z"), categories=("kind", "shop")
)
FLAG_FORMULA = replace(AMOUNT_FORMULA, label="flag", classes=2)
GRADE_FORMULA = replace(AMOUNT_FORMULA, label="grade", classes=5)
DECK_FORMULA = replace(AMOUNT_FORMULA, label="deck")
FULL_DEPTH_SETTINGS = ForestSettings(
    trees=6, max_depth=UNLIMITED_DEPTH, features_per_split=2, seed=3
)
ROWS, LABELLED = 400, 340


@pytest.fixture(scope="module")
def table(spark):
    """Return distinct and tied numbers, low- and high-cardinality categories, nulls, and unlabelled rows with unseen levels."""
    rng = np.random.default_rng(0)
    x = rng.normal(size=ROWS)
    z = rng.integers(-5, 5, ROWS)
    kind = rng.integers(0, 5, ROWS)
    shop = rng.integers(0, 150, ROWS)
    unlabelled = np.arange(ROWS) >= LABELLED
    amount = (
        1e4
        + 2 * x
        + np.array([0, 4, 0.5, 3, 1])[kind]
        + (z > 1) * (x > 0) * 2
        + shop % 2
        + rng.normal(size=ROWS)
    )
    columns = {
        "id": np.arange(ROWS),
        "x": pa.array(x, mask=rng.random(ROWS) < 0.1),
        "z": z,
        "kind": [["a", "b", "c", "d", None][k] for k in kind],
        "shop": shop,
        "amount": pa.array(amount, mask=unlabelled),
        "flag": pa.array(
            (amount + rng.normal(size=ROWS) > 1e4 + 3).astype(int), mask=unlabelled
        ),
        "grade": pa.array(np.digitize(amount - 1e4, [-1, 2, 4, 9]), mask=unlabelled),
    }
    return spark.createDataFrame(pa.table(columns)).checkpoint()


def collect_sorted_by_id(df):
    return to_pandas(df.withColumn("hash", row_hash(AMOUNT_FORMULA))).sort_values(
        "id", ignore_index=True
    )


def build_reference_forest(pdf, formula, settings):
    """Return per-tree sample weights and reference trees. Reuses the library's feature sampling, which is tested separately."""
    counts = draw_bootstrap_counts(
        derive_seeds(settings.seed, settings.trees), pdf.hash.to_numpy()
    ).astype(float)
    counts = (counts if settings.bootstrap else np.ones_like(counts)) * pdf[
        formula.label
    ].notna().to_numpy()
    config = TreeConfig(settings, (0,) * len(formula.features))

    def make_feature_sampler(tree):
        return lambda node: [
            formula.features[f]
            for f in config.tries(config.seeds([tree], np.array([node])))[1]
        ]

    return counts, [
        exact_trees.grow_tree(
            pdf, formula, settings, weights, make_feature_sampler(tree)
        )
        for tree, weights in enumerate(counts)
    ]


FOREST_CASES = {
    "amount": (AMOUNT_FORMULA, replace(FULL_DEPTH_SETTINGS, min_split_rows=6)),
    "votes": (FLAG_FORMULA, replace(FULL_DEPTH_SETTINGS, vote=True)),
    "limits": (
        FLAG_FORMULA,
        replace(
            FULL_DEPTH_SETTINGS,
            max_depth=4,
            min_leaf_fraction=0.03,
            min_split_fraction=0.1,
        ),
    ),
    "indicators": (
        replace(FLAG_FORMULA, indicators=True),
        replace(FULL_DEPTH_SETTINGS, trees=3, features_per_split=None),
    ),
}


def test_pruned_tree_matches_brute_force_and_breaks_ties_by_feature_order(table):
    train_df = table.where("amount IS NOT NULL").withColumn("twin", upper("kind"))
    formula = replace(AMOUNT_FORMULA, categories=("kind", "twin"))
    feature_order = ("z", "twin", "x", "kind")
    settings = ForestSettings(
        1, 30, bootstrap=False, min_split_rows=20, min_leaf_rows=7, complexity=0.004
    )
    train_pdf = collect_sorted_by_id(train_df)
    tree = exact_trees.grow_tree(
        train_pdf, formula, settings, np.ones(LABELLED), order=feature_order
    )
    _, expected = exact_trees.prune_and_flatten(
        tree, 0.004 * tree.error, exact_trees.completed(train_pdf, formula)
    )
    assert 9 < len(expected) < len(list(tree.walk())) and {"twin", "x"} <= {
        row[4] for row in expected
    }
    assert_same_rows(pruned_tree(train_df, formula, settings, feature_order), expected)


@pytest.mark.parametrize("indicators", [False, True])
def test_each_node_samples_requested_number_of_features_uniformly(indicators):
    config = TreeConfig(
        replace(FULL_DEPTH_SETTINGS, features_per_split=3),
        (0, 5, 0, 1, 4),
        indicators=indicators,
    )
    num_nodes = 20_000
    seeds = config.seeds(np.zeros(num_nodes, int), np.arange(num_nodes))
    node_indices, features, sampling_cutoffs = config.tries(seeds)
    feature_mask = np.zeros((5, num_nodes), bool)
    feature_mask[features, node_indices] = True
    sampled = feature_mask
    if indicators:
        levels = [
            (feature, code)
            for feature in (1, 4)
            for code in range(1, config.widths[feature])
        ]
        level_mask = np.array(
            [
                config.offers(
                    seeds, sampling_cutoffs, *np.full((num_nodes, 2), level).T
                )
                for level in levels
            ]
        )
        assert (
            feature_mask[1] == level_mask[:4].any(axis=0)
        ).all() and not feature_mask[3].any()
        sampled = np.concatenate([feature_mask[[0, 2]], level_mask])
    assert (sampled.sum(axis=0) == 3).all()
    np.testing.assert_allclose(sampled.mean(axis=1), 3 / len(sampled), atol=0.015)
