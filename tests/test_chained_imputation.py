"""Test that chained forest imputation samples observed values from similar rows and is deterministic and resumable."""

from dataclasses import replace
from unittest.mock import Mock

import pytest

from tabgrove.models import chained_imputation, passes, slabs
from tabgrove.models.chained_imputation import DONOR_FOREST, ChainedImputer
from tabgrove.sources.outputs import CheckpointStore
from tests.support import (
    assert_same_rows,
    create_df,
    get_query_plan,
    collect_sorted_rows,
    to_pandas,
)

IMPUTER = ChainedImputer(
    key=("id",),
    targets=("size", "colour"),
    numbers=("size", "noise"),
    categories=("colour", "kind"),
    iterations=2,
    forest=replace(DONOR_FOREST, max_depth=2),
)


@pytest.fixture(scope="module")
def table(spark):
    """Return a DataFrame in which each ``kind``, including null, has a distinct colour and size range."""
    return spark.range(3000).selectExpr(
        "id",
        "nullif(string(id % 3), '2') AS kind",
        "nullif(id % 11, 0) AS noise",
        "if(id % 5 = 0, NULL, int(id % 3 * 100 + pmod(hash(id), 20))) AS size",
        "if(id % 4 = 0, NULL, concat('c', id % 3)) AS colour",
    )


@pytest.fixture(scope="module")
def filled(table):
    return IMPUTER.fill(table)


def test_imputes_observed_values_from_similar_rows_and_preserves_variance(
    table, filled
):
    original, result = (
        to_pandas(df).set_index("id").sort_index() for df in (table, filled)
    )
    assert filled.dtypes[:5] == table.dtypes
    for name in IMPUTER.targets:
        is_missing = original[name].isna()
        assert result[f"{name}_imputed"].equals(is_missing)
        assert (result[name][~is_missing] == original[name][~is_missing]).all()
        assert set(result[name][is_missing]) <= set(original[name][~is_missing])
    imputed = result[result.size_imputed]
    assert (imputed["size"] // 100 == imputed.index % 3).mean() > 0.95
    assert (imputed["size"] % 100).std() == pytest.approx(
        (original["size"] % 100).std(), rel=0.1
    )
    assert (result.colour == "c" + (result.index % 3).astype(str))[
        result.colour_imputed
    ].mean() > 0.95


def test_imputation_depends_on_seed_but_not_partitioning(
    table, filled, monkeypatch, small_batches
):
    assert collect_sorted_rows(
        replace(IMPUTER, seed=1).fill(table)
    ) != collect_sorted_rows(filled)
    monkeypatch.setattr(chained_imputation, "task_count", lambda *_: 3)
    monkeypatch.setattr(slabs, "SLAB_ROWS", 100)
    monkeypatch.setattr(passes, "MAX_COLLECTED_CELLS", 0)
    size_imputed_df = IMPUTER.fill(table.repartition(5), wanted=["size"])
    assert_same_rows(size_imputed_df.select("id", "size"), filled.select("id", "size"))
    assert_same_rows(
        size_imputed_df.select("id", "colour"), table.select("id", "colour")
    )


def test_falls_back_to_same_leaf_in_other_blocks_when_block_has_no_donor(
    table, monkeypatch
):
    monkeypatch.setattr(chained_imputation, "DONORS_PER_BLOCK", 1)
    imputed = to_pandas(
        replace(IMPUTER, iterations=1)
        .fill(table)
        .where("size_imputed OR colour_imputed")
    )
    assert (imputed["size"] // 100 == imputed.id % 3).all()
    assert (imputed.colour == "c" + (imputed.id % 3).astype(str)).all()


def test_fallback_does_not_reuse_a_single_donor(table, monkeypatch):
    monkeypatch.setattr(chained_imputation, "DONORS_PER_BLOCK", 1)
    unique_sizes_df = table.selectExpr("* EXCEPT (size)", "size + id / 1e4 AS size")
    imputed = to_pandas(
        replace(IMPUTER, iterations=1)
        .fill(unique_sizes_df, wanted=["size"])
        .where("size_imputed")
    )
    assert len(imputed) == 600 and imputed["size"].value_counts().max() < 8


def test_materializes_table_once_initially_and_once_per_iteration(table, monkeypatch):
    pin_spy = Mock(wraps=chained_imputation.pin)
    monkeypatch.setattr(chained_imputation, "pin", pin_spy)
    IMPUTER.fill(table)
    assert pin_spy.call_count == 1 + IMPUTER.iterations


def test_supports_categorical_predictor_with_more_than_256_levels(table):
    high_cardinality_df = table.withColumn("kind", (table.id % 303).cast("string"))
    incomplete_df = high_cardinality_df.selectExpr(
        "* EXCEPT (colour)", "if(id < 2400, concat('c', id % 3), NULL) AS colour"
    )
    imputed = to_pandas(
        replace(IMPUTER, iterations=1).fill(incomplete_df).where("colour_imputed")
    )
    assert len(imputed) and (imputed.colour == "c" + (imputed.id % 3).astype(str)).all()


def test_single_observed_value_fills_all_blocks_and_all_null_column_stays_null(
    spark, monkeypatch
):
    monkeypatch.setattr(chained_imputation, "SLAB_ROWS", 5)
    rows = [(i, None, None, 4.5 if i == 0 else None, None) for i in range(20)]
    sparse_df = create_df(
        spark, "id int, kind string, noise int, size double, colour string", rows
    )
    assert_same_rows(
        IMPUTER.fill(sparse_df).select("size", "colour"), [(4.5, None)] * 20
    )


def test_history_resumed_from_checkpoint_matches_uninterrupted_run(
    spark, table, filled, tmp_path, monkeypatch
):
    checkpoints = CheckpointStore(spark, str(tmp_path))
    replace(IMPUTER, iterations=1).history(table, 2, checkpoints)
    monkeypatch.setattr(chained_imputation._ImputationChain, "first_state", pytest.fail)
    history_df = IMPUTER.history(table, 2, checkpoints)

    def collect_final_rows(imputation_id):
        return collect_sorted_rows(
            history_df.where(f"iteration = 2 AND imputation = {imputation_id}").select(
                "id", *IMPUTER.targets
            )
        )

    assert history_df.count() == 4 * 3000
    assert (
        collect_final_rows(2)
        != collect_final_rows(1)
        == collect_sorted_rows(filled.select("id", *IMPUTER.targets))
    )


def test_fallback_searches_only_leaves_with_unmatched_recipients(spark, monkeypatch):
    draw_donors_spy = Mock(wraps=chained_imputation.draw_donors)
    monkeypatch.setattr(chained_imputation, "draw_donors", draw_donors_spy)
    monkeypatch.setattr(chained_imputation, "DONORS_PER_BLOCK", 50)
    df = spark.range(2000).selectExpr(
        "id", "string(id < 60) AS kind", "if(id < 30, NULL, int(id < 60)) AS size"
    )
    imputer = ChainedImputer(("id",), ("size",), ("size",), ("kind",), iterations=1)
    assert_same_rows(
        imputer.fill(df).where("size_imputed").select("id", "size"),
        [(i, 1) for i in range(30)],
    )
    assert 30 < draw_donors_spy.call_args.args[0].count() <= 60


def test_task_resamples_one_small_batch_at_a_time(
    table, filled, monkeypatch, small_batches
):
    original_redraw = chained_imputation._redraw

    def redraw_with_size_check(*args):
        if len(args[-1]) > 1000:
            raise AssertionError("A task held more than one block.")
        return original_redraw(*args)

    monkeypatch.setattr(chained_imputation, "task_count", lambda *_: 1)
    monkeypatch.setattr(chained_imputation, "_redraw", redraw_with_size_check)
    monkeypatch.setattr("tabgrove.models.packs.PACK_ROWS", 100)
    assert_same_rows(IMPUTER.fill(table), filled)


def test_batching_and_initialization_use_one_python_worker_per_task(table):
    state = chained_imputation._ImputationChain.start(
        IMPUTER, table, sets=1
    ).first_state(table)
    assert get_query_plan(state.table).split("\n\n")[0].count("MapInArrow") == 1
