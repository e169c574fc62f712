"""Tests for source mixing: per-source targets, epoch limits and weighted sampling."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tabgrove.llm import frames
from tabgrove.llm.mixing import (
    MixtureConfig,
    cyclic_weights,
    mix_documents,
    named_weights,
    plan_mixture,
    prose_weight,
)
from tabgrove.llm.text import count_words
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    add_conflicting_columns,
)
from tests.support import NAN, assert_same_rows, create_df, get_query_plan, to_pandas

SIZED_DOCUMENTS_SCHEMA = "doc_id bigint, source string, size bigint, quality double"


def collect_mixture_plan(docs_df, config):
    return to_pandas(plan_mixture(docs_df, col("size"), col("quality"), config))


def test_redistributes_budget_from_capped_sources_and_meets_targets_within_half_a_document(
    spark, either_join
):
    counts = {"B": 10, "a": 400, "b": 60, "é": 200, None: 330}
    rows = [
        (i, source, 5 + i % 2 * 10, 1.0)
        for source, count in counts.items()
        for i in range(count)
    ]
    rows += [
        (None, "a", None, None),
        (7, "a", -3, NAN),
        (8, "\N{GRINNING FACE}", 0, -1.0),
    ]
    plan = collect_mixture_plan(
        create_df(spark, SIZED_DOCUMENTS_SCHEMA, rows),
        MixtureConfig(cyclic_weights([5, 2, 1]), budget_share=1.5, max_epochs=2),
    )

    # B and é hit the epoch cap in the first round and b in the second, leaving 9,600 to split 2:1 between a and null.
    by_source = plan.assign(taken=plan["size"] * plan.copies).groupby(
        plan.source.fillna("null")
    )
    targets = {
        "B": 200,
        "a": 6400,
        "b": 1200,
        "é": 4000,
        "\N{GRINNING FACE}": 0,
        "null": 3200,
    }
    assert by_source.target.first().to_dict() == pytest.approx(targets)
    assert (by_source.taken.sum() - by_source.target.first()).abs().max() <= 15 / 2
    assert (by_source.copies.max() - by_source.copies.min()).max() == 1
    assert len(plan) == len(rows) and plan.copies.max() == 2


def test_sampling_is_weighted_by_quality_and_independent_of_partitioning(spark):
    docs_df = spark.range(8000).selectExpr(
        "id AS doc_id", "'hot' AS source", "1 AS size", "1 + id % 2 * 3 AS quality"
    )
    config = MixtureConfig(named_weights({"hot": 1}), budget_share=0.3)
    plan = collect_mixture_plan(docs_df, config)
    exclusion_rate = 1 - plan.groupby("quality").copies.mean()
    assert plan.copies.sum() == 2400
    assert np.log(exclusion_rate[4]) / np.log(exclusion_rate[1]) == pytest.approx(
        4, rel=0.15
    )
    assert_same_rows(
        collect_mixture_plan(docs_df.repartition(7), config).to_numpy(), plan.to_numpy()
    )


def test_duplicate_rows_are_sampled_individually(spark):
    docs_df = create_df(spark, SIZED_DOCUMENTS_SCHEMA, [(1, "a", 10, 1.0)] * 10)
    config = MixtureConfig(named_weights({}, default=1), 1.3)
    assert sorted(collect_mixture_plan(docs_df, config).copies) == [1] * 7 + [2] * 3
    assert mix_documents(docs_df, col("size"), col("quality"), config).count() == 13


def test_sampling_matches_reference_and_low_quality_rows_do_not_skew_blocks(
    spark, monkeypatch
):
    def record_block_sizes(df, group_by, block_col, *args):
        block_sizes.extend(row[1] for row in df.groupBy(block_col).count().collect())
        return original_with_total_before(df, group_by, block_col, *args)

    block_sizes = []
    original_with_total_before = frames.with_total_before
    monkeypatch.setattr(frames, "with_total_before", record_block_sizes)
    rows = [
        (i, "ab"[i % 4 // 3], 1 + i % 50, 1e-5 if i % 10 < 3 else 0.9)
        for i in range(6000)
    ]
    expected = []
    for source in "ab":
        source_rows = [row for row in rows if row[1] == source]
        source_rows.sort(
            key=lambda r: -np.log(
                brute_force.hash_to_unit_interval(
                    ("i", 0), ("q", r[0]), ("q", r[2]), ("d", r[3])
                )
            )
            / r[3]
        )
        epochs, remaining_budget = divmod(
            sum(row[2] for row in rows) * 1.3 / 2, sum(row[2] for row in source_rows)
        )
        for row in source_rows:
            expected += [row] * int(epochs + (row[2] / 2 < remaining_budget))
            remaining_budget -= row[2]
    config = MixtureConfig(named_weights({}, default=1), budget_share=1.3)
    mixed_df = mix_documents(
        create_df(spark, SIZED_DOCUMENTS_SCHEMA, rows),
        col("size"),
        col("quality"),
        config,
    )
    assert_same_rows(mixed_df, expected)
    assert max(block_sizes) < 3 * np.median(
        block_sizes
    ) and " Exchange" not in get_query_plan(mixed_df)


def test_sampling_distinct_rows_with_same_key_is_independent_of_partitioning(spark):
    docs_df = spark.range(40).selectExpr(
        "1 AS doc_id", "'a' AS source", "id", "map(id, id) AS unhashable"
    )
    config = MixtureConfig(named_weights({"a": 1}), budget_share=0.5)
    mixed_df, repartitioned_mixed_df = (
        mix_documents(df, lit(1), lit(1), config)
        for df in (docs_df, docs_df.repartition(3))
    )
    assert mixed_df.count() == 20
    assert_same_rows(mixed_df, repartitioned_mixed_df)


def test_upsamples_whole_rows_and_excludes_sources_without_weight(spark):
    included_rows = [
        (i, text, None, "wanted") for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs_df = add_conflicting_columns(
        documents(spark, [*included_rows, (50, "some words", None, "other")])
    )
    docs_df = docs_df.withColumns({"size": lit("own"), "copies": lit("own")})
    config = MixtureConfig(named_weights({"wanted": 1}), budget_share=5, max_epochs=2)
    mixed_df = mix_documents(docs_df, count_words("text"), prose_weight("text"), config)
    rows = mixed_df.collect()
    assert mixed_df.columns == docs_df.columns and preserves_conflicting_columns(rows)
    assert_same_rows(
        [row[:4] + row[-2:] for row in rows],
        [(*row, "own", "own") for row in included_rows * 2],
    )
