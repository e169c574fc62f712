"""Tests for the Merkle manifest against an in-memory reference implementation."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql.functions import col, expr, lit, when

from tabgrove.llm import merkle
from tabgrove.llm.merkle import Manifest, build_manifest, fold_proof, leaf_hash
from tabgrove.llm.queries import manifest_audit
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, get_query_plan

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"
GROUP_SIZES = {
    "en": 77,
    None: 5,
    "": 1,
    "Z": 2,
    "é": 16,
    "\N{GRINNING FACE}": 17,
    "￮": 3,
}


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def compute_leaf_hash(row):
    return sha256_hex(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def tree(hashes):
    """Return the Merkle root and each leaf's proof path, with one (left, right) sibling pair per level."""
    paths, level = [[] for _ in hashes], 0
    while len(hashes) > 1:
        for leaf_index, path in enumerate(paths):
            index = leaf_index >> level
            path.append(
                (hashes[index - 1], "")
                if index % 2
                else ("", "".join(hashes[index + 1 : index + 2]))
            )
        hashes, level = [
            sha256_hex("".join(hashes[index : index + 2]))
            for index in range(0, len(hashes), 2)
        ], level + 1
    return hashes[0], paths


def compute_expected_audit(rows, claimed_hash_fn):
    def sort_key(row):
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            compute_leaf_hash(row),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    subtrees = [tree([compute_leaf_hash(row) for row in group]) for group in groups]
    root, upper_paths = tree([subroot for subroot, _ in subtrees])
    for group, (subroot, paths), upper_path in zip(groups, subtrees, upper_paths):
        for row, path in zip(group, paths):
            computed_root = claimed_hash_fn(row)
            for left, right in path + upper_path:
                computed_root = sha256_hex(left + computed_root + right)
            proof_digest = sha256_hex(
                "".join(left + right for left, right in path + upper_path)
            )
            yield row[0], compute_leaf_hash(
                row
            ), subroot, root, proof_digest, computed_root, computed_root == root


def make_edge_case_rows():
    langs = [lang for lang, size in GROUP_SIZES.items() for _ in range(size)]
    sources = [None, "a", "-"]
    rows = [
        (i * 37 % 101 - 9, sources[i % 3], lang, i or None, EDGE_CASE_TEXTS[i % 8])
        for i, lang in enumerate(langs)
    ]
    return [
        *rows,
        rows[4],
        rows[4],
        (None,) * 5,
        (5, "a", "en", 0, EDGE_CASE_TEXTS[-1] * 100),
    ]


def assert_audit_matches_reference(spark, rows):
    claimed_hash = when(col("doc_id") % 3 == 0, lit(sha256_hex("forged")))
    expected = compute_expected_audit(
        rows,
        lambda row: (
            sha256_hex("forged")
            if row[0] is not None and row[0] % 3 == 0
            else compute_leaf_hash(row)
        ),
    )
    assert_same_rows(
        manifest_audit(create_df(spark, SCHEMA, rows), claimed_hash), expected
    )


def test_roots_proofs_and_verification_match_reference(spark):
    assert_audit_matches_reference(spark, make_edge_case_rows())


def test_matches_reference_with_multiple_passes_bands_and_shuffle_joins(
    spark, monkeypatch, nothing_fits_a_broadcast
):
    monkeypatch.setattr(merkle, "LEVELS_PER_PASS", 2)
    monkeypatch.setattr(merkle, "LEAVES_PER_BAND", 4)
    assert_audit_matches_reference(spark, make_edge_case_rows()[:-1])


@pytest.mark.parametrize("langs", [["en"], ["en", "de"], ["en"] * 4])
def test_minimal_manifests_match_reference(spark, langs):
    assert_audit_matches_reference(
        spark, [(i, "a", lang, 1, "x") for i, lang in enumerate(langs)]
    )


def test_empty_input_returns_no_rows(spark):
    assert not manifest_audit(
        create_df(spark, SCHEMA, []), lit(None).cast("string")
    ).collect()


def test_interrupted_rebuild_preserves_previous_manifest(spark, tmp_path, monkeypatch):
    def build(size):
        records_df = spark.range(size).select(
            "id", lit("all").alias("part"), leaf_hash("id").alias("leaf")
        )
        return build_manifest(records_df, "part", ["id"], str(tmp_path))

    root = sha256_hex(sha256_hex("1:0") + sha256_hex("1:1"))
    original_write_table = merkle.write_table
    assert build(2).root() == root
    monkeypatch.setattr(
        merkle,
        "write_table",
        lambda df, path: (
            original_write_table(df, path) if path.endswith("nodes") else 1 / 0
        ),
    )
    with pytest.raises(ZeroDivisionError):
        build(3)
    manifest = Manifest.load(spark, str(tmp_path))
    assert manifest.root() == root and (
        manifest.leaves.count(),
        manifest.nodes.count(),
    ) == (2, 3)


def test_persisted_manifest_proves_selected_records_regardless_of_levels_per_step(
    spark, tmp_path
):
    records_df = spark.range(40).select(
        "id", expr("id % 3 AS part"), leaf_hash("id").alias("leaf")
    )
    build_manifest(add_conflicting_columns(records_df), "part", ["id"], str(tmp_path))
    manifest = Manifest.load(spark, str(tmp_path))
    nodes = {node.node: node for node in manifest.nodes.collect()}
    for node in nodes.values():
        children = sorted(
            (child.first_leaf, child.hash)
            for child in nodes.values()
            if child.parent == node.node
        )
        assert node.level == 0 or node.hash == sha256_hex(
            "".join(child_hash for _, child_hash in children)
        )

    claimed_hash = when(col("id") != 7, col("leaf"))
    selected_df = manifest.leaves.filter("id < 20")
    one_level_df, two_level_df = (
        manifest.prove(claimed_hash, selected_df, levels_per_step=levels)
        for levels in (1, 2)
    )
    proofs = sorted(one_level_df.collect())
    assert proofs == sorted(two_level_df.collect()) and preserves_conflicting_columns(
        proofs
    )
    assert [row.verified for row in proofs] == [i != 7 for i in range(20)]
    assert "UnionLoop" in get_query_plan(one_level_df)


def make_leaves_df(spark, rows):
    records_df = create_df(spark, SCHEMA, rows)
    return records_df.select(
        "doc_id", "lang", leaf_hash(*records_df.columns).alias("leaf")
    )


@pytest.fixture(scope="module")
def odd_manifest(spark):
    return build_manifest(
        make_leaves_df(spark, make_edge_case_rows()[:-1]), "lang", ["doc_id"]
    )


def test_proof_can_be_verified_against_root_alone(odd_manifest):
    claimed_hashes = col("leaf"), lit(sha256_hex("forged")), lit(None).cast("string")
    computed_roots_df = (
        odd_manifest.prove(col("leaf"))
        .select("leaf", *map(fold_proof, claimed_hashes))
        .toDF("leaf", *"abc")
    )
    expected = compute_expected_audit(
        make_edge_case_rows()[:-1], lambda row: sha256_hex("forged")
    )
    assert_same_rows(
        computed_roots_df, [(row[1], row[3], row[5], None) for row in expected]
    )


def test_differences_reports_added_missing_and_altered_records_and_dropped_duplicates(
    spark, odd_manifest
):
    rows = make_edge_case_rows()[:-1]
    [altered], [missing] = (
        [row for row in rows if row[0] == rows[index][0]] for index in (30, 31)
    )
    replica_rows = [row for row in rows[:-2] if row not in (altered, missing)]
    replica_rows += [(*altered[:4], "another text"), *[(500, "a", "en", 3, "new")] * 2]
    expected = [
        (altered[0], 1, 1, 0, "altered"),
        (missing[0], 1, 0, 0, "missing"),
        (rows[4][0], 4, 3, 3, "altered"),
        (None, 1, 0, 0, "missing"),
        (500, 0, 2, 0, "added"),
    ]
    assert_same_rows(
        odd_manifest.differences(
            add_conflicting_columns(make_leaves_df(spark, replica_rows)), ["doc_id"]
        ),
        expected,
    )
    assert not odd_manifest.differences(
        make_leaves_df(spark, rows), ["doc_id"]
    ).collect()
    assert {
        row.change
        for row in odd_manifest.differences(
            make_leaves_df(spark, []), ["lang"]
        ).collect()
    } == {"missing"}


def test_proof_traversal_is_not_bound_by_recursive_cte_row_limit(spark):
    spark.conf.set("spark.sql.cteRecursionRowLimit", "10")
    try:
        assert_audit_matches_reference(
            spark, [(i, "a", "en", 1, "x") for i in range(600)]
        )
    finally:
        spark.conf.unset("spark.sql.cteRecursionRowLimit")
