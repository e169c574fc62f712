"""Test tree growth, out-of-bag scores and feature importances against exhaustive search on small tables."""

import json
from dataclasses import replace
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from tabgrove.models import (
    binning,
    histograms,
    importance,
    packs,
    passes,
    slabs,
    training,
)
from tabgrove.models.binning import fit_binning
from tabgrove.models.forest import Forest
from tabgrove.models.formula import Formula
from tabgrove.models.passes import FitSpec
from tabgrove.models.sampling import draw_bootstrap_counts, derive_seeds, splitmix64
from tabgrove.models.settings import ForestSettings
from tabgrove.models.training import fit_forest, row_hash, training_set
from tests.support import assert_same_rows, create_df, to_pandas

AMOUNT_FORMULA = Formula("amount", ("id",), numbers=("x", "z"), categories=("kind",))
FLAG_FORMULA = replace(AMOUNT_FORMULA, label="flag", classes=2)
BAGGING_SETTINGS = ForestSettings(trees=30, max_depth=3, features_per_split=2, seed=3)


@pytest.fixture(scope="module")
def table(spark):
    """Low-cardinality data, so binning is lossless, with nulls in one numeric and one categorical column."""
    rng, n = np.random.default_rng(0), 600
    x = rng.integers(0, 20, n)
    z = rng.integers(-5, 5, n)
    kind = rng.integers(0, 5, n)
    amount = (
        x * 0.3
        + np.array([0, 4, 0.5, 3, 1])[kind]
        + (z > 1) * (x > 9) * 2
        + rng.normal(size=n)
    )
    columns = {
        "id": np.arange(n),
        "x": pa.array(x, mask=rng.random(n) < 0.1),
        "z": z,
        "kind": [["a", "b", "c", "d", None][k] for k in kind],
        "amount": amount,
        "flag": (amount + rng.normal(size=n) > 5).astype(int),
    }
    return spark.createDataFrame(pa.table(columns))


def collect_predictions(table, **columns):
    return to_pandas(
        table.withColumns({"hash": row_hash(AMOUNT_FORMULA), **columns})
    ).sort_values("id", ignore_index=True)


def enumerate_candidate_splits(pdf, forest):
    """Yield every single-feature split as (feature name, boolean mask of the right child's rows)."""
    for name in forest.formula.numbers:
        encoder = forest.binning.coder(name)
        assert len(encoder.edges) == pdf[
            name
        ].nunique() - 1 and encoder.fill == pytest.approx(pdf[name].mean())
        yield from (
            (name, (pdf[name].fillna(encoder.fill) > threshold).to_numpy())
            for threshold in encoder.edges
        )
    kinds = pdf.kind.fillna("~")
    candidate_levels = sorted(kinds.unique())[1:]
    for size in (
        [1] if forest.formula.indicators else range(1, len(candidate_levels) + 1)
    ):
        yield from (
            ("kind", kinds.isin(levels).to_numpy())
            for levels in combinations(candidate_levels, size)
        )


def fit_exhaustive_tree(candidates, labels, counts, settings):
    """Fit a pruned greedy tree on rows weighted by ``counts``; return its predictions and (feature, gain) splits."""

    def sse(weights):
        return weights @ (labels - np.average(labels, weights=weights)) ** 2

    min_leaf = max(settings.min_leaf_rows, settings.min_leaf_fraction * counts.sum())
    min_split = max(settings.min_split_rows, settings.min_split_fraction * counts.sum())

    def grow(weights, depth):
        leaf = np.full(len(labels), np.average(labels, weights=weights)), []
        valid_splits = [
            (name, mask)
            for name, mask in candidates
            if min(weights @ mask, weights @ ~mask) >= min_leaf
        ]
        if depth == settings.max_depth or weights.sum() < min_split or not valid_splits:
            return leaf
        gains = [
            sse(weights) - sse(weights * mask) - sse(weights * ~mask)
            for _, mask in valid_splits
        ]
        name, mask = valid_splits[np.argmax(gains)]
        (right, right_splits), (left, left_splits) = grow(
            weights * mask, depth + 1
        ), grow(weights * ~mask, depth + 1)
        splits = [(name, max(gains)), *right_splits, *left_splits]
        keep_split = np.mean([gain for _, gain in splits]) >= settings.complexity * sse(
            counts
        )
        return (np.where(mask, right, left), splits) if keep_split else leaf

    return grow(counts, 0)


@pytest.mark.parametrize(
    "formula",
    [AMOUNT_FORMULA, replace(AMOUNT_FORMULA, indicators=True)],
    ids=["level sets", "indicators"],
)
def test_single_trees_match_exhaustive_search(table, formula):
    base_settings = ForestSettings(trees=1, max_depth=4, bootstrap=False)
    variants = [
        base_settings,
        replace(base_settings, min_split_fraction=0.2, min_leaf_fraction=0.07),
        replace(
            base_settings,
            max_depth=30,
            min_split_rows=20,
            min_leaf_rows=7,
            complexity=0.01,
        ),
    ]
    with training_set(table, formula) as data:
        trees = data.fit_all([FitSpec(settings) for settings in variants])
    data = collect_predictions(
        table, **{f"tree{i}": tree.prediction() for i, tree in enumerate(trees)}
    )
    for i, tree in enumerate(trees):
        candidates = list(enumerate_candidate_splits(data, tree))
        expected, _ = fit_exhaustive_tree(
            candidates, data.amount.to_numpy(), np.ones(len(data)), tree.settings
        )
        np.testing.assert_allclose(data[f"tree{i}"], expected)


def test_pruning_keeps_low_gain_split_with_high_gain_children(spark):
    df = spark.range(400).selectExpr(
        "id", "id % 2 AS x", "id DIV 2 % 2 AS z", "10D * (x ^ z) + x / 100 AS amount"
    )
    settings = ForestSettings(trees=1, max_depth=30, bootstrap=False, complexity=0.3)
    with training_set(df, replace(AMOUNT_FORMULA, categories=())) as train_set:
        unpruned, pruned = train_set.fit_all(
            [FitSpec(settings), FitSpec(replace(settings, complexity=0.34))]
        )
    leaves = to_pandas(
        df.select(
            unpruned.leaves()[0].alias("kept"), pruned.leaves()[0].alias("dropped")
        )
    )
    assert leaves.nunique().tolist() == [4, 1]


def test_importances_match_gini_decreases_on_bootstrap_samples(spark, table):
    forest = fit_forest(
        table, FLAG_FORMULA, ForestSettings(trees=4, max_depth=2, seed=1)
    )
    pdf = collect_predictions(table)
    decreases = pd.DataFrame(0.0, index=range(4), columns=list(FLAG_FORMULA.features))
    for tree, counts in enumerate(
        draw_bootstrap_counts(derive_seeds(1, 4), pdf.hash.to_numpy()).astype(float)
    ):
        _, splits = fit_exhaustive_tree(
            list(enumerate_candidate_splits(pdf, forest)),
            pdf.flag.to_numpy(),
            counts,
            forest.settings,
        )
        for name, gain in splits:
            decreases.loc[tree, name] += 2 * gain

    fractions = decreases.div(decreases.sum(axis=1), axis=0)
    normalised = [
        (name, float(fractions[name].mean()), float(fractions[name].std(ddof=0)))
        for name in fractions
    ]
    assert_same_rows(importance.compute_feature_importance(spark, forest), normalised)
    means = decreases.mean().round(2).sort_values().items()
    ranked = [
        (name, mean, f"#{4 - position}", position)
        for position, (name, mean) in enumerate(means, start=1)
    ]
    assert_same_rows(importance.compute_gini_importance(spark, forest), ranked)


def test_forest_is_independent_of_partitioning_and_histogram_merge_strategy(
    table, monkeypatch, small_batches
):
    collected = fit_forest(table, AMOUNT_FORMULA, BAGGING_SETTINGS)
    monkeypatch.setattr(passes, "MAX_COLLECTED_CELLS", 0)
    monkeypatch.setattr(passes, "MAX_HELD_CELLS", 2000)
    monkeypatch.setattr(passes, "FAN_IN", 2)
    monkeypatch.setattr(slabs, "SLAB_ROWS", 30)
    monkeypatch.setattr(slabs, "MAX_TASKS", 7)
    shuffled = fit_forest(table.repartition(3), AMOUNT_FORMULA, BAGGING_SETTINGS)
    pdf = collect_predictions(
        table, collected=collected.prediction(), shuffled=shuffled.prediction()
    )
    np.testing.assert_allclose(pdf.collected, pdf.shuffled)


@pytest.mark.parametrize(
    "formula",
    [AMOUNT_FORMULA, FLAG_FORMULA, replace(FLAG_FORMULA, indicators=True)],
    ids=["amount", "class", "flags"],
)
def test_aggregating_by_joint_bin_codes_produces_same_trees(
    table, monkeypatch, formula
):
    def fail_if_called(*_):
        raise AssertionError("Every row was tallied once for each try.")

    settings = replace(BAGGING_SETTINGS, max_depth=5, min_leaf_rows=20)
    fit_specs = [
        FitSpec(settings),
        FitSpec(settings, 1),
        FitSpec(settings, 1, hold_out=True),
    ]
    with training_set(table, formula, keep=["id"]) as train_set:
        expected = train_set.fit_all(fit_specs, F.expr("int(id % 3)"))
        monkeypatch.setattr(histograms, "MIN_JOINT_ROWS", 1)
        monkeypatch.setattr(histograms, "Placed", fail_if_called)
        actual = train_set.fit_all(fit_specs, F.expr("int(id % 3)"))
    for actual_forest, expected_forest in zip(actual, expected, strict=True):
        for actual_batch, expected_batch in zip(
            actual_forest.batches, expected_forest.batches, strict=True
        ):
            assert (
                actual_batch.nodes[["code", "rows"]].tolist()
                == expected_batch.nodes[["code", "rows"]].tolist()
            )
            assert actual_batch.bitsets.tolist() == expected_batch.bitsets.tolist()
            np.testing.assert_allclose(
                actual_batch.nodes["mean"], expected_batch.nodes["mean"], rtol=1e-10
            )


def test_cache_eviction_between_tree_levels_does_not_change_forest(
    spark, table, monkeypatch
):
    baseline = fit_forest(table, FLAG_FORMULA, BAGGING_SETTINGS)

    def clear_cache_and_find_splits(*args):
        spark.catalog.clearCache()
        return passes.find_splits(*args)

    monkeypatch.setattr(training, "find_splits", clear_cache_and_find_splits)
    assert (
        fit_forest(table, FLAG_FORMULA, BAGGING_SETTINGS).to_document()
        == baseline.to_document()
    )


def test_truncated_forest_matches_forest_trained_with_same_limits(table):
    small_settings = replace(BAGGING_SETTINGS, trees=27, min_split_fraction=0.3)
    with training_set(table, FLAG_FORMULA) as data:
        large, small, reseeded = data.fit_all(
            [
                FitSpec(replace(BAGGING_SETTINGS, trees=60, max_depth=5)),
                FitSpec(small_settings),
                FitSpec(replace(small_settings, seed=4)),
            ]
        )
    data = collect_predictions(
        table,
        limited=large.limited_to(small_settings).total(),
        small=small.total(),
        other=reseeded.total(),
    )
    np.testing.assert_allclose(data.limited, data.small)
    assert not np.allclose(data.other, data.small)


def test_json_round_trip_preserves_predictions_including_nulls_and_unseen_levels(
    spark, table
):
    forest = fit_forest(table, AMOUNT_FORMULA, BAGGING_SETTINGS)
    loaded = Forest.from_document(json.loads(json.dumps(forest.to_document())))
    assert (loaded.formula, loaded.settings, loaded.binning) == (
        AMOUNT_FORMULA,
        BAGGING_SETTINGS,
        forest.binning,
    )
    edge_cases_df = create_df(
        spark,
        "x double, z double, kind string",
        [(None, None, None), (-1e300, 1e300, "new"), (3, 3, "b")],
    )
    for before, after in edge_cases_df.select(
        forest.prediction(), loaded.prediction()
    ).collect():
        assert 0 < before == after < 12


def test_probabilities_are_close_to_mllib(table):
    complete_df = table.dropna()
    forest = fit_forest(
        complete_df,
        replace(FLAG_FORMULA, categories=()),
        ForestSettings(200, 3, features_per_split=1),
    )
    assembled_df = VectorAssembler(
        inputCols=["x", "z"], outputCol="features"
    ).transform(complete_df)
    # MLlib's classifier merges same-class leaves. Its regressor finds the same splits on a 0/1 label and keeps them.
    mllib = RandomForestRegressor(
        labelCol="flag", numTrees=200, maxDepth=3, featureSubsetStrategy="1", seed=1
    )
    predictions_df = (
        mllib.fit(assembled_df)
        .transform(assembled_df)
        .select("prediction", forest.prediction())
    )
    assert (
        np.mean(
            [abs(expected - actual) for expected, actual in predictions_df.collect()]
        )
        < 0.03
    )


@pytest.mark.parametrize(
    "labels", [[], [7.5], [0.1] * 40], ids=["no rows", "one row", "constant"]
)
def test_unsplittable_input_produces_single_leaf_trees(spark, labels):
    schema = "id int, x int, z int, kind string, amount double"
    df = create_df(
        spark, schema, [(i, i, None, None, label) for i, label in enumerate(labels)]
    )
    forest = fit_forest(df, AMOUNT_FORMULA, BAGGING_SETTINGS)
    assert sum(len(batch.nodes) for batch in forest.batches) == BAGGING_SETTINGS.trees
    assert_same_rows(
        create_df(spark, schema, [(0, 1, 1, "a", 0)]).select(forest.prediction()),
        [labels[:1] or [0.0]],
    )


def compute_bin_sizes(df, formula):
    fitted = fit_binning(df, formula)
    codes = fitted.encode(
        *df.select(fitted.arguments())
        .toArrow()
        .combine_chunks()
        .to_batches()[0]
        .columns
    )
    return {
        name: np.bincount(column).tolist()
        for name, column in zip(fitted.sources, codes.T)
    }


def test_numeric_features_are_binned_by_quantile(spark):
    numeric_exprs = {
        "even": "exp(id / 500)",
        "skewed": "if(id < 32, id + 1, 0)",
        "heavy_middle": "if(id % 2 = 0, 3200, id)",
        "dates": "20240101 + id % 28",
        "dense": "if(id = 0, 1.0001e15, 1e15 + id)",
        "neighbours": "1 + id % 3 * pow(2, -52)",
        "constant": "1",
    }
    df = spark.range(6400).selectExpr(
        "id", *(f"{expr} AS {name}" for name, expr in numeric_exprs.items())
    )
    formula = Formula("id", ("id",), tuple(numeric_exprs))
    sizes = compute_bin_sizes(df, formula)
    assert sizes["even"] == [200] * 32
    assert [
        len(sizes[name])
        for name in ("skewed", "dates", "dense", "neighbours", "constant")
    ] == [32, 28, 32, 3, 1]
    assert sorted(sizes["heavy_middle"])[-2:] == [pytest.approx(3200 / 31, abs=3), 3200]
    assert 150 <= min(sizes["dense"]) and max(sizes["dense"]) <= 250
    assert compute_bin_sizes(df.repartition(7), formula) == sizes
    assert (
        compute_bin_sizes(df, replace(formula, numbers=("even",), bins=400))["even"]
        == [16] * 400
    )


def test_high_cardinality_category_is_fitted_exactly_including_rare_null(spark):
    df = spark.range(1501).selectExpr(
        "id",
        "if(id < 1500, string(id % 300), NULL) AS kind",
        "nvl2(kind, double(pmod(hash(kind), 4)), 9) AS amount",
    )
    tree = fit_forest(
        df,
        replace(AMOUNT_FORMULA, numbers=()),
        ForestSettings(trees=1, max_depth=4, bootstrap=False),
    )
    assert tree.binning.widths.tolist() == [302]
    loaded = Forest.from_document(json.loads(json.dumps(tree.to_document())))
    assert_same_rows(df.select("id", loaded.prediction()), df.select("id", "amount"))


def test_binning_rejects_too_many_levels(spark, monkeypatch):
    monkeypatch.setattr(binning, "MAX_LEVELS", 5)
    with pytest.raises(ValueError, match="levels"):
        fit_binning(
            spark.range(9).selectExpr("id AS kind"), replace(AMOUNT_FORMULA, numbers=())
        )


@pytest.mark.parametrize(
    ("levels", "indicators"), [(64, False), (70_000, False), (1500, True)]
)
def test_splits_on_last_level_of_high_cardinality_category(spark, levels, indicators):
    kind_expr = f"lpad(id % {levels}, 5, '0') AS kind"
    df = spark.range(levels * 5).selectExpr(
        "id", kind_expr, f"double(id % {levels} = {levels - 1}) AS amount"
    )
    formula = replace(AMOUNT_FORMULA, numbers=(), indicators=indicators)
    stump = fit_forest(
        df, formula, ForestSettings(trees=1, max_depth=1, bootstrap=False)
    )
    assert stump.binning.input_counts.sum() == (levels - 1 if indicators else 1)
    assert_same_rows(df.select("id", stump.prediction()), df.select("id", "amount"))


@pytest.mark.parametrize(
    ("formula", "label"),
    [(FLAG_FORMULA, "-1"), (FLAG_FORMULA, "NULL"), (AMOUNT_FORMULA, "double('nan')")],
)
def test_fit_rejects_invalid_label(table, formula, label):
    invalid_df = table.withColumn(
        formula.label, F.expr(f"if(id = 9, {label}, {formula.label})")
    )
    with pytest.raises(Exception, match="invalid label"):
        fit_forest(invalid_df, formula, BAGGING_SETTINGS)


def test_training_in_multiple_waves_produces_same_forest_up_to_node_limit(
    table, monkeypatch
):
    with training_set(table, FLAG_FORMULA) as train_set:
        baseline = train_set.fit(BAGGING_SETTINGS)
        monkeypatch.setattr(training, "NODES_PER_WAVE", 50)
        assert train_set.fit(BAGGING_SETTINGS).to_document() == baseline.to_document()
        monkeypatch.setattr(training, "MAX_FOREST_NODES", 50)
        with pytest.raises(ValueError, match="fit_deep_forest"):
            train_set.fit(BAGGING_SETTINGS)


@pytest.mark.parametrize("label", ["amount", "if(z > 2, amount, 0)"])
def test_histogram_subtraction_produces_same_forest(table, monkeypatch, label):
    settings = replace(BAGGING_SETTINGS, max_depth=5, min_leaf_rows=5)
    with training_set(
        table.withColumn("amount", F.expr(label)), AMOUNT_FORMULA
    ) as train_set:
        baseline = train_set.fit(settings)
        monkeypatch.setattr(training, "MIN_SUBTRACTED_ROWS", 1, raising=False)
        monkeypatch.setattr(
            training,
            "find_splits",
            lambda *_: pytest.fail("Both children were tallied."),
        )
        with_subtraction = train_set.fit(settings)
    for actual_batch, expected_batch in zip(
        with_subtraction.batches, baseline.batches, strict=True
    ):
        assert actual_batch.bitsets.tolist() == expected_batch.bitsets.tolist()
        assert (
            actual_batch.nodes[["code", "rows"]].tolist()
            == expected_batch.nodes[["code", "rows"]].tolist()
        )
        np.testing.assert_allclose(
            actual_batch.nodes["mean"], expected_batch.nodes["mean"], rtol=1e-9
        )


def test_histogram_size_limit_shrinks_batches_and_raises_when_too_low(
    table, monkeypatch
):
    with training_set(table, AMOUNT_FORMULA) as train_set:
        baseline = train_set.fit(BAGGING_SETTINGS)
        monkeypatch.setattr(training, "MAX_HISTOGRAM_CELLS", 1000)
        constrained = train_set.fit(BAGGING_SETTINGS)
        monkeypatch.setattr(training, "MAX_HISTOGRAM_CELLS", 50)
        with pytest.raises(ValueError, match="fit_deep_forest"):
            train_set.fit(BAGGING_SETTINGS)
    assert len(constrained.batches) > 5 * len(baseline.batches)
    assert_same_rows(
        table.select("id", constrained.prediction()),
        table.select("id", baseline.prediction()),
    )


def test_folds_with_identical_trees_aggregate_each_node_once(table, monkeypatch):
    with training_set(table, FLAG_FORMULA) as train_set:
        [trees], encoding = (
            train_set.fit(replace(BAGGING_SETTINGS, trees=4, max_depth=2)).batches,
            train_set.coding(),
        )
        encoded = train_set.rows.toArrow()
    codes = binning.unpack_codes(encoded[training.CODES], 3)
    labels = encoded["flag"].to_numpy() * 1.0
    compressed = histograms.CompressedRows.of(
        encoded[training.HASH].to_numpy(), codes, labels
    )
    frontier = histograms.Frontier.of(
        trees, trees.nodes["depth"] == 2, BAGGING_SETTINGS, encoding
    )
    folds = [compressed.without(np.arange(fold, len(codes), 10)) for fold in range(10)]
    expected = [frontier.tally(fold).tolist() for fold in folds]
    calls = []
    original_members = histograms.JointBinnedRows.members
    monkeypatch.setattr(histograms, "MIN_JOINT_ROWS", 100)
    monkeypatch.setattr(
        histograms.JointBinnedRows,
        "members",
        lambda *args: calls.append(args) or original_members(*args),
    )
    assert [frontier.tally(fold).tolist() for fold in folds] == expected
    assert len(calls) == len(frontier.nodes)


def test_bootstrap_counts_are_independent_poisson_draws():
    counts = draw_bootstrap_counts(derive_seeds(0, 50), splitmix64(np.arange(40_000)))
    assert (counts.mean(), counts.var(), (counts == 0).mean()) == pytest.approx(
        (1, 1, 1 / np.e), abs=0.005
    )
    assert abs(np.corrcoef(counts) - np.eye(50)).max() < 0.025


def test_task_aggregates_partition_in_bounded_chunks(monkeypatch):
    chunk_sizes = []
    monkeypatch.setattr(
        passes, "_tally_slab", lambda _, chunk: chunk_sizes.append(len(chunk)) or ()
    )
    list(
        passes._build_partial_histograms(
            [], iter, [pa.record_batch({"label": np.zeros(10_000)})] * 90
        )
    )
    assert sum(chunk_sizes) == 900_000 and max(chunk_sizes) <= 250_000


def test_task_aggregates_serialized_packs_one_at_a_time(monkeypatch):
    chunk_sizes = []
    pack = packs.serialize_pack(0, pa.table({"label": np.zeros(packs.PACK_ROWS)}))
    monkeypatch.setattr(
        passes, "_tally_slab", lambda _, chunk: chunk_sizes.append(len(chunk)) or ()
    )
    list(
        passes._build_partial_histograms(
            [], lambda partition: packs.unpacked(None, partition), [pack] * 9
        )
    )
    assert chunk_sizes == [packs.PACK_ROWS] * 9


def test_bootstrap_counts_are_reused_across_folds(monkeypatch):
    draw_sizes = []
    original_counts = histograms.paired_counts
    monkeypatch.setattr(
        histograms,
        "paired_counts",
        lambda seed, rows: draw_sizes.append(len(rows)) or original_counts(seed, rows),
    )
    row_ids = np.arange(1000)
    seeds = derive_seeds(0, 1)
    hashes = splitmix64(row_ids)
    compressed = histograms.CompressedRows.of(
        hashes, row_ids[:, None] // 50, np.zeros(1000)
    )
    for fold in range(20):
        expected = np.bincount(
            row_ids // 50,
            draw_bootstrap_counts(seeds, hashes)[0] * (row_ids % 20 != fold),
        )
        assert (
            compressed.without(row_ids[fold::20]).copies(seeds[0]).tolist()
            == expected.tolist()
        )
    assert sum(draw_sizes) == 2 * 1000


def test_bootstrap_counts_are_reused_across_hyperparameter_candidates(monkeypatch):
    draw_sizes = []
    original_counts = histograms.paired_counts
    row_ids = np.arange(1000)
    monkeypatch.setattr(
        histograms,
        "paired_counts",
        lambda seed, rows: draw_sizes.append(len(rows)) or original_counts(seed, rows),
    )
    codes = binning.pack_codes((row_ids[:, None] // 250).astype(np.uint8))
    chunk = pa.table(
        {
            "codes": codes,
            "hash": splitmix64(row_ids),
            "label": row_ids // 500 * 1.0,
            "part": row_ids % 5,
        }
    )
    encoding = histograms.EncodingSpec(
        *(np.array([value]) for value in (4, 0, 1, 0)), classes=2
    )
    candidates = [
        replace(BAGGING_SETTINGS, trees=1, features_per_split=num_features)
        for num_features in (1, 2, 3)
    ]
    frontiers = [
        training._build_frontier(
            *training._init_tree_batches(settings, encoding), settings, encoding, 0
        )
        for settings in candidates
    ]
    fit_frontiers = [
        (FitSpec(frontier.settings, fold, hold_out=True), frontier)
        for frontier in frontiers
        for fold in range(5)
    ]
    [weights] = draw_bootstrap_counts(
        derive_seeds(BAGGING_SETTINGS.seed, 1), splitmix64(row_ids)
    )
    expected = [
        np.bincount(
            row_ids // 500 * 4 + row_ids // 250, weights * (row_ids % 5 != fold)
        )
        for fold in range(5)
    ]
    np.testing.assert_array_equal(
        [histogram for _, histogram in passes._tally_slab(fit_frontiers, chunk)],
        expected * 3,
    )
    assert sum(draw_sizes) == 2 * 1000
