"""Test suffix arrays against plain sorting and substring deduplication against a brute-force reference."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabgrove.llm import substring_dedup
from tabgrove.llm.anchors import compute_anchor_runs
from tabgrove.llm.substring_dedup import deduplicate_substrings
from tabgrove.llm.suffix_array import lcp_array, suffix_array
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)

short_bytes_strategy = st.lists(
    st.sampled_from([b"\0", b"a", b"b", b"bbbbb", b"ab" * 9, b"\xff"]), max_size=40
).map(b"".join)
hypothesis_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@hypothesis_settings
@given(short_bytes_strategy, st.integers(1, 20), st.floats(0.1, 1))
def test_suffix_array_is_sorted_and_lcp_array_matches_common_prefixes(
    data, depth, fraction
):
    text = np.frombuffer(data, np.uint8)
    mask = (np.random.default_rng(0).random(len(data)) <= fraction) & (
        np.arange(len(data)) <= len(data) - depth
    )
    order = suffix_array(text, mask, depth)
    prefixes = [data[start : start + depth] for start in order]
    assert sorted(order) == np.flatnonzero(mask).tolist() and prefixes == sorted(
        prefixes
    )
    if prefixes:
        expected_lcp = [
            len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
        ]
        assert lcp_array(text, order, depth).tolist() == expected_lcp


@hypothesis_settings
@given(
    st.lists(
        short_bytes_strategy.map(lambda data: data.ljust(20)), min_size=1, max_size=3
    ),
    st.integers(8, 20),
)
def test_duplicate_windows_share_an_anchor_counted_as_repeated(texts, gram_size):
    anchors_by_window = defaultdict(list)
    occurrences = Counter()
    for text_index, start, num_windows, anchor, is_repeated in zip(
        *compute_anchor_runs(texts, 20, gram_size)
    ):
        occurrences[anchor] += 1 + is_repeated
        for offset in range(start, start + num_windows):
            anchors_by_window[texts[text_index][offset : offset + 20]].append(anchor)
    window_counts = Counter(
        text[offset : offset + 20] for text in texts for offset in range(len(text) - 19)
    )
    assert {
        window: len(anchors) for window, anchors in anchors_by_window.items()
    } == window_counts
    assert all(
        len(set(anchors)) == 1 and occurrences[anchors[0]] >= min(len(anchors), 2)
        for anchors in anchors_by_window.values()
    )


def collect_dedup_results(docs, *args):
    return {
        row.doc_id: (list(map(tuple, row.removed)), row.kept)
        for row in deduplicate_substrings(docs, *args).collect()
    }


def test_deduplication_matches_brute_force(spark):
    passage = generate_text("passage", 80)
    long_text = EDGE_CASE_TEXTS[-1]
    texts = [
        f"{passage[:99]}!",
        f"<{passage[:99]}>",
        passage,
        f"({passage[7:107]})",
        passage[:60],
        passage[60:120],
    ]
    texts += [
        f"é{passage}é",
        f"©{passage}è",
        f"{passage[300:400]}{passage[:100]}",
        generate_text(1, 30) * 3,
    ]
    texts += [*EDGE_CASE_TEXTS, long_text[65_400:65_700], long_text[-100:], long_text]
    docs = add_conflicting_columns(documents(spark, reversed(list(enumerate(texts)))))
    assert collect_dedup_results(docs) == dict(
        enumerate(brute_force.remove_duplicate_spans(texts))
    )


def test_skewed_anchor_spanning_multiple_suffix_arrays_matches_brute_force(
    spark, small_batches, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "WINDOWS_AT_ONCE", 1)
    rng = random.Random(0)
    common_line = "a line that a third of all documents have"
    texts = [
        f"{generate_text(rng.randrange(20), 4)}{common_line}{generate_text(rng.randrange(20), 4)}"
        for _ in range(150)
    ]
    actual = collect_dedup_results(documents(spark, enumerate(texts)), 30, 40)
    assert actual == dict(enumerate(brute_force.remove_duplicate_spans(texts, 30)))


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    a = generate_text("a", 40)
    b = generate_text("b", 40)
    rows = [(None, a), (4, a), (4, a), (7, f"{b}1"), (7, f"{b}2")]
    actual = (
        deduplicate_substrings(documents(spark, rows))
        .selectExpr("doc_id", "length(kept)")
        .collect()
    )
    assert Counter(map(tuple, actual)) == {
        (None, 0): 1,
        (4, len(a)): 2,
        (7, len(b) + 1): 1,
        (7, 1): 1,
    }


def test_rejects_window_shorter_than_8_bytes(spark):
    with pytest.raises(ValueError, match="at least 8 bytes"):
        deduplicate_substrings(documents(spark, []), window=7)
