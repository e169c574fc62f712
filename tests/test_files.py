"""Test CSV files, prediction files and restartable outputs. All data is synthetic, and some is deliberately corrupted."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from tabgrove import runtime
from tabgrove.sources.keyed_table import KeyedTable
from tabgrove.sources.outputs import (
    CheckpointStore,
    published,
    publishing,
    scratch_table,
    write_table,
)
from tabgrove.sources.schemas import Field, TableLayout
from tests.support import assert_same_rows, create_df

LAYOUT = TableLayout(
    (
        Field("id", "int", "Id"),
        Field("name", "string", "Name"),
        Field("age", "double", "Age"),
    )
)


def test_write_table_rejects_overwriting_its_input_files(spark, tmp_path):
    path = f"{tmp_path}/a table"
    stored_df = write_table(spark.range(3), path)
    with pytest.raises(FileExistsError, match="read from it"):
        write_table(stored_df.filter("id > 0"), path)
    assert stored_df.count() == 3


def test_outputs_are_published_atomically(spark, tmp_path):
    def run_job(version, should_fail=False):
        with publishing(spark, str(tmp_path)) as folder:
            write_table(spark.range(version), f"{folder}/first")
            write_table(
                spark.range(version).filter(f"assert_true(NOT {should_fail}) IS NULL"),
                f"{folder}/second",
            )

    def get_row_counts(folder):
        return [
            spark.read.parquet(f"{folder}/{name}").count()
            for name in ("first", "second")
        ]

    with pytest.raises(FileNotFoundError):
        published(spark, str(tmp_path))
    run_job(1)
    first_run_path = published(spark, str(tmp_path))
    with pytest.raises(Exception, match="is not true"):
        run_job(2, should_fail=True)
    write_table(spark.range(9), f"{tmp_path}/unrelated")
    assert get_row_counts(published(spark, str(tmp_path))) == [1, 1]
    run_job(3)
    assert get_row_counts(published(spark, str(tmp_path))) == [3, 3] and get_row_counts(
        first_run_path
    ) == [1, 1]


def test_shuffle_cleanup_setting_is_restored_after_last_overlapping_context_exits(
    spark,
):
    first = runtime.releasing_shuffles(spark)
    second = runtime.releasing_shuffles(spark)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(runtime.SHUFFLE_CLEANUP_SETTING) == "true"
    assert spark.conf.get(runtime.SHUFFLE_CLEANUP_SETTING) == "false"


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "k int, v string", ["k"], compact_every=3)
    assert table.read().collect() == []
    expected = {}
    batches = [
        ({1: "a", 2: "b"}, []),
        ({2: None, 3: "c"}, [1]),
        ({1: "back"}, [3]),
        ({4: "d"}, [2]),
        ({}, []),
    ]
    for version, (upserts, deleted_keys) in enumerate(batches):
        table.upsert(
            create_df(spark, table.schema, upserts.items()),
            version,
            create_df(spark, "k int", zip(deleted_keys)),
        )
        expected = {
            k: v for k, v in (expected | upserts).items() if k not in deleted_keys
        }
        assert_same_rows(table.read(), expected.items())
    assert [path.name for path in sorted(tmp_path.glob("*whole"))] == [
        "0000000000-whole",
        "0000000003-whole",
    ]
    assert_same_rows(table.read(before=2), [(2, None), (3, "c")])


def test_failed_upsert_leaves_previous_version_readable(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "k bigint, v string", ["k"])
    table.upsert(spark.range(2).selectExpr("id AS k", "'old' AS v"), 0)
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            spark.range(2).selectExpr(
                "id AS k", "if(id = 0, 'new', raise_error('stopped')) AS v"
            ),
            1,
        )
    assert_same_rows(table.read(), [(0, "old"), (1, "old")])
    assert table.next_version() == 1


def test_checkpoint_is_reused_only_for_same_input_and_settings(spark, tmp_path):
    df = spark.range(5)
    CheckpointStore.of(str(tmp_path), df, "setting").step("step", lambda: df)
    assert (
        CheckpointStore.of(str(tmp_path), df.repartition(2), "setting")
        .step("step", pytest.fail)
        .count()
        == 5
    )
    assert CheckpointStore.of(str(tmp_path), df, "other").load("step") is None
    assert (
        CheckpointStore.of(str(tmp_path), spark.range(1, 6), "setting").load("step")
        is None
    )


def test_intermediate_files_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert runtime.resolve_output_folder(spark, None, "job").startswith(
        f"{checkpoint_dir}/job-"
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_table_is_deleted_on_context_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with scratch_table(spark.range(3)) as scratch_df:
        assert (
            scratch_df.count() == 3 and len(list(checkpoint_dir.glob("scratch-*"))) == 1
        )
    assert checkpoint_dir.is_dir() and not list(checkpoint_dir.glob("scratch-*"))
