"""End-to-end tests for the pipeline, and tests for the production queries on realistic and empty tables."""

import hashlib
import random
import zlib

import pandas as pd
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tabgrove.llm import queries
from tests.llm import brute_force, test_url_filter
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.support import create_arrow_table, assert_same_rows, to_pandas

INPUT_SCHEMAS = {
    "documents": f"{DOCUMENTS_SCHEMA}, size string, kept int",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int",
    "pages": "page_id bigint, url string",
}
EXPECTED_COLUMNS = {
    queries.url_verdicts: "page_id host path rule verdict",
    queries.source_mixture: "doc_id size source_size target taken",
    queries.quality_verdicts: "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept",
    queries.simhash_components: "doc_id fingerprint component_id",
    queries.quality_scores: "doc_id held_out score predicted",
    queries.language_predictions: "doc_id held_out lang_pred score",
    queries.benchmark_contamination: "doc_id n_words n_hit n_items items_sha256 contaminated",
    queries.repeated_substrings: "doc_id n_bytes n_removed n_spans kept_sha256",
    queries.shard_assignments: "doc_id size text_crc32 law shard slot grown_shard",
    queries.token_alignments: "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256",
    corpus_pipeline.run: "doc_id text lang source shard slot",
}


def write_tables(data_dir, **rows_by_table):
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(
    spark, tmp_path, monkeypatch
):
    clean = {i: generate_text(i, 300 + 3 * i) for i in range(90)} | {
        None: generate_text("no id", 100),
        90: EDGE_CASE_TEXTS[-1],
    }
    low_quality = dict(
        enumerate(
            [*EDGE_CASE_TEXTS[:-1], generate_text(1, 200).replace(" ", "&&& ")],
            start=100,
        )
    )
    duplicates = {200: clean[0], 201: f"{clean[90]} indeed"}
    contaminated = {
        300: f"{generate_text(300, 100)} {generate_text('item', 12)} {generate_text(301, 100)}"
    }
    texts = [*(clean | low_quality | duplicates | contaminated).items(), (5, clean[5])]
    rows = [
        (i, text, "en", ["a", "b", None][(i or 0) % 3], "own", 1) for i, text in texts
    ]
    data_dir = write_tables(
        tmp_path,
        documents=rows,
        benchmark=[(1, generate_text("item", 40)), (None, None)],
    )
    sharded = to_pandas(corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out"))

    [run_dir] = (tmp_path / "out").iterdir()
    *filtered_tables, mixed_table = (
        pq.read_table(run_dir / name) for name, _ in corpus_pipeline.STAGES[:-1]
    )
    for table, expected_ids in zip(
        filtered_tables,
        ([*clean, *duplicates, *contaminated, 5], [*clean, *contaminated], clean),
        strict=True,
    ):
        assert_same_rows(table.select(["doc_id"]), zip(expected_ids))
    assert set(zip(*mixed_table.to_pydict().values())) <= {
        row for row in rows if row[0] in clean
    }
    sampled_words, available_words = (
        sum(len(text.split()) for text in corpus)
        for corpus in (sharded.text, clean.values())
    )
    assert sampled_words == pytest.approx(
        1.5 * available_words, abs=len(clean[90].split()) / 2 + 600
    )
    assert sharded.columns.tolist() == [*mixed_table.column_names, "shard", "slot"]
    assert len(sharded.drop_duplicates(["shard", "slot"])) == len(mixed_table)
    files = sorted(run_dir.glob("sharding/*/shards/shard=*/part=0/*.parquet"))
    assert len(files) == sharded.shard.nunique()
    assert all(
        slots.tolist() == list(range(len(slots)))
        for slots in (pd.read_parquet(file).slot for file in files)
    )

    completed_stages = [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES[:-1]]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*completed_stages, corpus_pipeline.STAGES[-1]]
    )
    assert corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out").count() == len(
        sharded
    )
    assert sorted(run_dir.glob("sharding/**/*.parquet")) == files


@pytest.mark.parametrize("query", EXPECTED_COLUMNS, ids=lambda query: query.__name__)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    result_df = query(spark, write_tables(tmp_path))
    assert (
        set(EXPECTED_COLUMNS[query].split()) <= set(result_df.columns)
        and not result_df.collect()
    )


def test_digest_columns_match_brute_force(spark, small_dir):
    docs = pd.read_parquet(f"{small_dir}/documents.parquet").sort_values("doc_id")
    items = pd.read_parquet(f"{small_dir}/benchmark.parquet").to_numpy().tolist()
    expected_repeats = []
    expected_contamination = []
    expected_shards = []
    for doc_id, text, (spans, deduplicated) in zip(
        docs.doc_id, docs.text, brute_force.remove_duplicate_spans(docs.text)
    ):
        data = text.encode()
        n_words, n_hit, item_ids = brute_force.compute_contamination(text, items)
        expected_repeats.append(
            (
                doc_id,
                len(data),
                len(data) - len(deduplicated),
                len(spans),
                hashlib.sha256(deduplicated).hexdigest(),
            )
        )
        expected_contamination.append(
            (
                doc_id,
                n_words,
                n_hit,
                len(item_ids),
                hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
                n_hit > 0,
            )
        )
        expected_shards.append((doc_id, len(data) + 16, zlib.crc32(data), True))
    assert_same_rows(queries.repeated_substrings(spark, small_dir), expected_repeats)
    assert_same_rows(
        queries.benchmark_contamination(spark, small_dir), expected_contamination
    )
    shards_df = queries.shard_assignments(spark, small_dir)
    assert_same_rows(
        shards_df.selectExpr(
            "doc_id", "size", "text_crc32", "grown_shard IN (shard, 40)"
        ),
        expected_shards,
    )


def test_url_verdicts_mixture_and_components_match_brute_force(spark, small_dir):
    pages, docs = (
        pd.read_parquet(f"{small_dir}/{name}.parquet")
        for name in ("pages", "documents")
    )
    rules = [
        ("allow", "com/"),
        ("block", "example.com/en/"),
        ("allow", "www.example.com/en/"),
    ]
    rules += [("block", "net/es/"), ("block", "net/fr/")]
    expected_verdicts = [
        (page_id, *test_url_filter.compute_expected_verdict(url, rules)[-4:])
        for page_id, url in zip(pages.page_id, pages.url)
    ]
    assert_same_rows(queries.url_verdicts(spark, small_dir), expected_verdicts)

    fingerprints = dict(zip(docs.doc_id, map(brute_force.simhash, docs.text)))
    component_ids = brute_force.find_connected_components(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    assert_same_rows(
        queries.simhash_components(spark, small_dir),
        [(i, f"{fingerprints[i]:016x}", component_ids[i]) for i in fingerprints],
    )

    mixture = to_pandas(queries.source_mixture(spark, small_dir)).merge(docs)
    assert mixture["size"].tolist() == [
        len(brute_force.split_on_whitespace(text)) for text in mixture.text
    ]
    assert set(mixture.taken / mixture["size"]) <= {0, 1, 2}
    source_stats = mixture.groupby("source").agg(
        {"size": ["sum", "max"], "target": "max", "taken": "sum"}
    )
    source_sizes, max_doc_sizes, targets, sampled_sizes = source_stats.to_numpy().T
    weights = ([5, 2, 1] * len(source_sizes))[: len(source_sizes)]
    rate = max(targets / weights)
    assert targets.tolist() == pytest.approx(
        [min(rate * weight, 2 * size) for weight, size in zip(weights, source_sizes)]
    )
    assert (
        targets.sum() == pytest.approx(1.5 * source_sizes.sum())
        and (abs(sampled_sizes - targets) <= max_doc_sizes / 2).all()
    )


@pytest.mark.slow
def test_processes_20mb_document_without_truncation(spark, tmp_path):
    vocabulary = sorted(
        set(generate_text(0, 9000).replace(",", "").replace(".", "").split())
    )
    words = [
        *random.Random(0).choices(vocabulary, k=2_500_000),
        "the",
        "leaked",
        "ending",
    ]
    rows = [
        (i, text, "en", "a", None, None)
        for i, text in enumerate(
            [" ".join(words), generate_text(1, 50), generate_text(2, 50)]
        )
    ]
    data_dir = write_tables(
        tmp_path,
        documents=rows,
        benchmark=[(1, "leaked ending")],
        labels=[(1, 1), (2, 0)],
    )
    assert len(rows[0][1]) > 20_000_000

    def get_large_doc_row(query):
        return query(spark, data_dir).where("doc_id = 0").first()

    assert (
        get_large_doc_row(queries.quality_verdicts).n_words
        == get_large_doc_row(queries.source_mixture)["size"]
        == len(words)
    )
    assert get_large_doc_row(queries.benchmark_contamination)[1:3] == (len(words), 2)
    assert (
        get_large_doc_row(queries.language_predictions).lang_pred == "en"
        and 0 <= get_large_doc_row(queries.quality_scores).score <= 1
    )
    assert get_large_doc_row(queries.simhash_components).component_id == 0
    assert get_large_doc_row(queries.token_alignments).n_groups >= len(words)


@pytest.mark.parametrize(
    ("query", "table", "is_right"),
    [
        (queries.quality_scores, "labels", "predicted == quality"),
        (queries.language_predictions, "documents", "lang_pred == lang"),
    ],
    ids=["quality", "language"],
)
def test_classifiers_are_accurate_on_held_out_documents(
    spark, medium_dir, query, table, is_right
):
    predictions = to_pandas(query(spark, medium_dir)).merge(
        pd.read_parquet(f"{medium_dir}/{table}.parquet"), on="doc_id"
    )
    assert 0.15 < predictions.held_out.mean() < 0.3
    assert predictions[predictions.held_out].eval(is_right).mean() > 0.95
