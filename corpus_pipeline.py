"""Pipeline that turns raw documents into a sharded training mix.

Each stage takes ``(spark, docs, sf_dir)``: the session, the previous stage's output, and the directory of the input
tables. All stages except the last preserve the columns of ``docs``.

In every stage, empty input yields empty output, texts are evaluated without truncation, and extra columns pass through
regardless of their names. Only ``shard`` and ``slot`` are overwritten, by the last stage.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabgrove.llm.decontamination import drop_contaminated
from tabgrove.llm.frames import row_digest
from tabgrove.llm.mixing import mix_documents, prose_weight
from tabgrove.llm.quality_rules import drop_low_quality
from tabgrove.llm.queries import MIXTURE, SHARD_WEIGHTS
from tabgrove.llm.sharding import assign_shards, read_shards, write_shards
from tabgrove.llm.simhash import drop_near_duplicates
from tabgrove.llm.tables import repartition_if_small, read_corpus_table
from tabgrove.llm.text import count_words
from tabgrove.runtime import resolve_output_folder
from tabgrove.sources.outputs import (
    CheckpointStore,
    list_complete_dirs,
    published,
    publishing,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, very short and repetitive texts, as well as outliers within each language and source.

    Duplicate rows all count toward the statistics and are kept or dropped together.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each cluster of exact and near duplicates. Empty texts form one cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table. Null and empty texts never match.

    Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target. A document sampled twice yields two identical rows."""
    return mix_documents(docs, count_words("text"), prose_weight("text"), MIXTURE)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` derived from its id and a ``slot`` within it, placing duplicate rows far apart."""
    return assign_shards(docs, SHARD_WEIGHTS)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the written shards.

    Each stage is checkpointed as Parquet in ``<output>/<input fingerprint>/<stage>``. The last one writes per-shard
    files sorted by slot. A rerun with the same input and ``output`` skips completed stages.
    """
    docs, benchmark = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    digests_df = docs.select(row_digest(docs).alias("digest")).union(
        benchmark.select(row_digest(benchmark))
    )
    folder = resolve_output_folder(spark, output, "corpus")
    checkpoints = (
        CheckpointStore.of(folder, digests_df, docs.schema)
        if output
        else CheckpointStore(spark, folder)
    )
    *upstream_stages, (last_name, last_stage) = STAGES
    for name, stage in upstream_stages:
        docs = checkpoints.step(
            name, partial(stage, spark, repartition_if_small(docs), sf_dir)
        )

    sharded_df = last_stage(spark, repartition_if_small(docs), sf_dir)
    shards_path = f"{checkpoints.folder}/{last_name}"
    if not list_complete_dirs(spark, shards_path):
        with publishing(spark, shards_path) as folder:
            write_shards(sharded_df, f"{folder}/shards")
    return read_shards(
        spark, f"{published(spark, shards_path)}/shards", sharded_df.schema
    )
