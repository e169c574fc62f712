"""Readers for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_CORE = 5_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table that has too few input files to use every core; return other tables unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        len(df.inputFiles()) < num_cores and df.count() <= num_cores * ROWS_PER_CORE
    )
    return df.repartition(num_cores) if is_small else df


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if needed to parallelize expensive per-row work."""
    return repartition_if_small(read_corpus_table(spark, data_dir, "documents"))
