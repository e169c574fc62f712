"""Readers for the input tables in a data directory. All missing values are normalised to null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabgrove.operators.cleaning import normalise_missing
from tabgrove.operators.reshaping import union_by_name
from tabgrove.sources.schemas import TABLE_SCHEMAS

SPLITS = ("train", "test")
IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, where: str | None = None
) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, a file or a directory, with its declared schema.

    ``where`` filters the raw values. Predicates on string or double columns can only be pushed down to the Parquet
    scan at that point, because normalising missing values then wraps those columns in expressions.
    """
    raw_df = spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
    return normalise_missing(raw_df.filter(where) if where else raw_df)


def read_splits(
    spark: SparkSession, data_dir: str, dataset: str, where: str | None = None
) -> dict[str, DataFrame]:
    """Read the train and test tables of the ``passenger`` or ``retail`` dataset, keyed by split."""
    return {
        split: read_table(spark, data_dir, f"{dataset}_{split}", where)
        for split in SPLITS
    }


def read_combined_splits(
    spark: SparkSession, data_dir: str, dataset: str, where: str | None = None
) -> DataFrame:
    """Union the train and test tables, adding a ``split`` column and a null label for test rows."""
    return union_by_name(read_splits(spark, data_dir, dataset, where))


def read_train(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Read only the train table, with the same schema as ``read_combined_splits``."""
    return union_by_name({"train": read_table(spark, data_dir, f"{dataset}_train")})


def read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table as a file stream, including files that are added later."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The braces make the path a glob. A plain path must be a directory, but a table may be a single file.
    return normalise_missing(reader.parquet(f"{data_dir}/{{{table_name}.parquet}}"))
