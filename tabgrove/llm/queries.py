"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, expr, length, lit

from tabgrove.llm.chat_format import format_chats, compute_chat_digests
from tabgrove.llm.decontamination import find_contamination
from tabgrove.llm.language_id import fit_language_identifier
from tabgrove.llm.merkle import build_manifest, leaf_hash
from tabgrove.llm.mixing import (
    MixtureConfig,
    cyclic_weights,
    plan_mixture,
    prose_weight,
)
from tabgrove.llm.quality_classifier import fit_quality_classifier
from tabgrove.llm.quality_rules import evaluate_quality
from tabgrove.llm.sharding import assign_shards, rendezvous_shard
from tabgrove.llm.simhash import find_near_duplicates
from tabgrove.llm.substring_dedup import deduplicate_substrings
from tabgrove.llm.tables import read_corpus_table, read_documents
from tabgrove.llm.text import count_words, encode_utf8
from tabgrove.llm.token_alignment import score_alignments
from tabgrove.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rule_table
from tabgrove.llm.vocabularies import TokenizerPair
from tabgrove.llm.warc import scan_warc
from tabgrove.llm.warc_derivatives import build_derivatives

URL_RULES = (
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
)
MIXTURE = MixtureConfig(cyclic_weights([5, 2, 1]), budget_share=1.5, max_epochs=2)
QUALITY_SCORE_THRESHOLD = 0.3
SHARD_WEIGHTS = (1.0,) * 40
RECORD_OVERHEAD_BYTES = 16
MANIFEST_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, and which of the ``URL_RULES`` matched."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, create_rule_table(spark, URL_RULES)).drop("url")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words ``MIXTURE`` samples from each document, with its source's size and target."""
    size = count_words("text").alias("size")
    quality = prose_weight("text").alias("quality")
    doc_stats = read_documents(spark, data_dir).select(
        "doc_id", "source", size, quality
    )
    plan = plan_mixture(doc_stats, col("size"), col("quality"), MIXTURE)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, robust distance within its language and source, and ``kept`` flag."""
    return evaluate_quality(read_documents(spark, data_dir)).drop("digest")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the first document in its near-duplicate cluster."""
    components = find_near_duplicates(read_documents(spark, data_dir))
    return components.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a classifier trained with 20% of the labels held out."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    scored = docs.select(
        "doc_id",
        held_out,
        fit_quality_classifier(docs, labels).score("text").alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_SCORE_THRESHOLD).cast("int")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with 25% of the documents held out."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    model = fit_language_identifier(docs.filter(~held_out))
    predictions = docs.select("doc_id", held_out, model.predict("text").alias("best"))
    return predictions.selectExpr(
        "doc_id", "held_out", "best.lang AS lang_pred", "best.score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words of each document overlap the benchmark, with a count and hash of the matched items."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(concat_ws(',', items), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def archive_derivatives(spark: SparkSession, path: str) -> DataFrame:
    """Extract metadata and plain-text records from the WARC files at ``path``, with a ``status`` to count failures."""
    return build_derivatives(scan_warc(spark, path))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier text, and a hash of the deduplicated text."""
    return deduplicate_substrings(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and the shard it would be assigned if one more shard were added."""
    size = length(encode_utf8("text")).cast("long") + RECORD_OVERHEAD_BYTES
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        size.alias("size"),
        crc32(encode_utf8("text")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = rendezvous_shard("doc_id", (*SHARD_WEIGHTS, 1.0))
    return assign_shards(records, SHARD_WEIGHTS).withColumn(
        "grown_shard", shard_after_resize
    )


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizations of each document and score how common its alignment links are in the corpus."""
    digest = expr("if(n_groups > 0, sha2(groups, 256), '') AS groups_sha256")
    return score_alignments(
        read_documents(spark, data_dir), TokenizerPair.load(tokenizer_dir), digest
    )


def manifest_audit(docs: DataFrame, claimed: Column) -> DataFrame:
    """Build a manifest of documents grouped by language and verify each ``claimed`` leaf hash against it.

    Falls back to the document's computed leaf hash where ``claimed`` is null.
    """
    leaves = docs.select(
        "doc_id",
        "lang",
        leaf_hash(*MANIFEST_FIELDS).alias("leaf"),
        claimed.alias("claimed"),
    )
    proofs = build_manifest(leaves, "lang", ["doc_id"]).prove(
        coalesce("claimed", "leaf")
    )
    digest = "sha2(array_join(proof.sibling, ''), 256) AS proof_sha256"
    return proofs.selectExpr(
        "doc_id", "leaf", "subroot", "root", digest, "folded_root", "verified"
    )


def chat_audit(turns: DataFrame) -> DataFrame:
    """Format all conversations and return the sizes and digests of each, computed from the formatted output."""
    return compute_chat_digests(format_chats(turns))


def _in_fold(fold: int, of: int) -> Column:
    """Return a ``held_out`` column that is true when ``doc_id`` hashes to ``fold``. Null IDs are never held out."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold).alias("held_out")
