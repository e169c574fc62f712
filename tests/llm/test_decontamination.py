"""Tests for winnowing-based decontamination against a brute-force lookup of every window."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, sequence, sort_array

from tabgrove.llm import frames
from tabgrove.llm.decontamination import drop_contaminated, find_contamination, winnow
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, get_query_plan

ITEMS_SCHEMA = "item_id bigint, text string"


def assert_matches_brute_force(spark, rows, items, window=10, gram=5):
    contamination_df = find_contamination(
        documents(spark, rows), create_df(spark, ITEMS_SCHEMA, items), window, gram
    )
    expected = [
        (doc_id, *brute_force.compute_contamination(text, items, window))
        for doc_id, text in rows
    ]
    assert_same_rows(
        contamination_df.select("doc_id", "n_words", "n_hit", "items"), expected
    )
    assert {n_hit > 0 for _, _, n_hit, _ in expected} == {True, False}


def test_detects_passages_of_any_length_at_any_offset(spark, either_join):
    items = [
        (length, " ".join(f"w{length}x{position}" for position in range(length)))
        for length in (*range(1, 13), 40)
    ]
    words = items[-1][1].split()
    items += [
        (100, items[-1][1]),
        (100, "ha " * 12),
        (None, "école"),
        (200, None),
        (201, "?!"),
        items[3],
    ]
    texts = [
        f"{generate_text(i, i % 7)} {text.upper()}, {generate_text(i, i % 3)}"
        for i, (_, text) in enumerate(items[:13])
    ]
    texts += [
        "; ".join(words[start : start + length])
        for start in range(0, 30, 4)
        for length in (9, 10, 11)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        f"{EDGE_CASE_TEXTS[-1]} {texts[9]}",
        " ".join(items[8][1].split()[:-1]),
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, texts[5]),
        (None, texts[9]),
        (None, None),
        (None, None),
    ]
    assert_matches_brute_force(spark, rows, items)


@pytest.mark.parametrize(("window", "gram"), [(10, 5), (8, 1), (7, 7)])
def test_hash_ties_do_not_cause_missed_matches(spark, window, gram):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randint(6, 30))) for _ in range(200)]
    assert_matches_brute_force(
        spark, list(enumerate(texts[3:])), list(enumerate(texts[:3])), window, gram
    )


def test_winnowing_has_expected_density_and_covers_every_span(spark):
    words_df = spark.range(1).select(
        sequence(col("id"), lit(7000)).cast("array<string>").alias("words")
    )
    [positions] = (
        winnow(words_df, gram=5, span=10)
        .agg(sort_array(collect_list("position")))
        .first()
    )
    assert len(positions) == pytest.approx(2000, rel=0.05)
    assert (
        max(current - previous for previous, current in zip(positions, positions[1:]))
        <= 6
    )


@pytest.mark.parametrize(
    ("items", "kept"), [([(1, "leaked answer")], slice(2, None)), ([], slice(None))]
)
def test_only_contaminated_rows_are_dropped(spark, items, kept):
    rows = [
        (1, "a Leaked answer."),
        (None, "leaked-answer"),
        (1, "clean"),
        (1, "clean"),
        (None, None),
        (2, ""),
    ]
    clean_rows = drop_contaminated(
        add_conflicting_columns(documents(spark, rows)),
        create_df(spark, ITEMS_SCHEMA, items),
    ).collect()
    assert_same_rows([row[:2] for row in clean_rows], rows[kept])
    assert preserves_conflicting_columns(clean_rows)


def test_scans_documents_once_and_bounds_join_fanout_for_shared_templates(
    spark, small_dir, monkeypatch
):
    captured_dfs = []
    original_join_side = frames.join_side
    monkeypatch.setattr(
        frames,
        "join_side",
        lambda df: captured_dfs.append(df) or original_join_side(df),
    )
    items = [
        (i, f"which of the following is the best answer to q{i}") for i in range(2000)
    ]
    items += [(n_words, generate_text(n_words, n_words)) for n_words in (1, 3, 6, 30)]
    contamination_df = find_contamination(
        spark.read.parquet(f"{small_dir}/documents.parquet"),
        create_df(spark, ITEMS_SCHEMA, items),
    )
    assert get_query_plan(contamination_df).count("documents.parquet") == 1
    offsets_per_window = 10 - 5 + 1
    assert (
        captured_dfs[0]
        .groupBy("passage_fingerprint")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= offsets_per_window
    )


def test_plans_compile_without_codegen_fallback(spark):
    spark.conf.set("spark.sql.codegen.fallback", "false")
    try:
        assert_matches_brute_force(
            spark,
            [(1, generate_text(1, 30)), (2, generate_text(2, 30))],
            [(1, generate_text(1, 30))],
        )
    finally:
        spark.conf.unset("spark.sql.codegen.fallback")
