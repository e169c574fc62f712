"""Tests for rendezvous sharding: weighted distribution, rebalancing and slot assignment."""

import math

import pandas as pd
import pytest

from tabgrove.llm.sharding import (
    assign_shards,
    read_shards,
    rendezvous_shard,
    write_shards,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, to_pandas


def test_shard_sizes_follow_weights_and_rebalancing_moves_minimal_rows(spark):
    layouts = {"before": [1, 2, 3], "grown": [1, 2, 3, 2], "drained": [1, 0, 3]}
    shard_cols = {
        name: rendezvous_shard("id", weights) for name, weights in layouts.items()
    }
    shards = to_pandas(spark.range(20_000).withColumns(shard_cols))
    for name, weights in layouts.items():
        fractions = [(shards[name] == shard).mean() for shard in range(len(weights))]
        assert fractions == pytest.approx(
            [weight / sum(weights) for weight in weights], abs=0.01
        )
    assert set(shards.grown[shards.grown != shards.before]) == {3}
    assert set(shards.before[shards.drained != shards.before]) == {1}


def test_slots_are_unique_contiguous_and_independent_of_partitioning(
    spark, either_join
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((i, "same") for i in range(300)),
        *[(7, "again")] * 150,
        (None, "a"),
        (None, "b"),
    ]
    docs_df = add_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "'old' AS Shard"
    )
    sharded_rows = assign_shards(docs_df, [1] * 5).collect()
    sharded_pdf = pd.DataFrame(
        map(tuple, sharded_rows), columns=list(sharded_rows[0].asDict())
    )
    assert_same_rows([row[:2] for row in sharded_rows], rows)
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in sharded_pdf.groupby("shard").slot
    )
    assert sharded_pdf.groupby("doc_id", dropna=False).shard.nunique().max() == 1
    assert preserves_conflicting_columns(sharded_rows) and "Shard" not in sharded_pdf
    assert_same_rows(assign_shards(docs_df.repartition(3), [1] * 5), sharded_rows)


def test_rendezvous_shard_matches_reference_regardless_of_key_type(spark):
    def compute_expected_shard(key):
        return min(
            range(3),
            key=lambda shard: -math.log(
                brute_force.hash_to_unit_interval(str(key), ("i", shard))
            )
            / (1 + shard),
        )

    keys_df = spark.range(500).selectExpr(
        "id", "int(id) AS narrow", "string(id) AS text"
    )
    shards_df = keys_df.select(
        "id", *(rendezvous_shard(name, [1, 2, 3]) for name in keys_df.columns)
    )
    assert_same_rows(
        shards_df, [(key, *[compute_expected_shard(key)] * 3) for key in range(500)]
    )


def test_duplicate_records_are_assigned_distant_slots(spark):
    duplicated_df = spark.range(4000).selectExpr("id DIV 2 AS doc_id")
    slots = to_pandas(assign_shards(duplicated_df, [1, 1])).groupby("doc_id").slot
    assert (slots.max() - slots.min()).min() > 50


def test_preserves_column_that_collides_with_partition_column(spark, tmp_path):
    sharded_df = assign_shards(
        spark.range(9).selectExpr("id AS doc_id", "'own' AS Part"), [1, 1]
    )
    write_shards(sharded_df, str(tmp_path / "out"))
    assert_same_rows(
        read_shards(spark, str(tmp_path / "out"), sharded_df.schema), sharded_df
    )


def test_writes_shard_files_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(200).toDF("doc_id"), [1, 1]),
        str(tmp_path / "out"),
        rows_per_file=30,
    )
    shards = [
        pd.concat(
            map(pd.read_parquet, sorted(tmp_path.glob(f"out/shard={n}/*/*.parquet")))
        )
        for n in range(2)
    ]
    assert all(shard.slot.tolist() == list(range(len(shard))) for shard in shards)
    assert sorted(pd.concat(shards).doc_id) == list(range(200))


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        assign_shards(documents(spark, []), weights)
