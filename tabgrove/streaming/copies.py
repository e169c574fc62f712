"""Stream deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

NUM_SALT_BUCKETS = 1024


def deduplicate_by_key(df: DataFrame, key_col: str) -> DataFrame:
    """Keep one row per ``key_col`` value, however late its duplicates arrive. Select the needed columns first.

    On a stream, ``dropDuplicates`` shuffles every duplicate to the task that owns its key, so a producer that keeps
    resending one row would overload that task. To avoid this skew, rows are salted by input partition and
    deduplicated per salt first, so at most ``NUM_SALT_BUCKETS`` rows per key reach the final deduplication.
    """
    salted_df = df.withColumn("_salt", spark_partition_id() % NUM_SALT_BUCKETS)
    return (
        salted_df.dropDuplicates([key_col, "_salt"])
        .drop("_salt")
        .dropDuplicates([key_col])
    )
