"""Output helpers that make runs safe to stop and restart."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from fnmatch import fnmatchcase
from typing import Any
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabgrove.runtime import resolve_output_folder

# Matches names that do not start with "part-", "_" or ".".
_NON_SPARK_OUTPUT_GLOB = "{[^p_.],p[^a],pa[^r],par[^t],part[^-]}*"
# Matches ``publishing`` run directories: a sequence number plus a random suffix so concurrent runs do not collide.
_RUN_DIR_GLOB = f"run-{'[0-9]' * 6}-*"


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _glob_status(spark: SparkSession, pattern: str) -> list[Any]:
    """Return the ``FileStatus`` of every path that matches a glob pattern."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    return list(fs.globStatus(path) or ())


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob pattern."""
    return bool(_glob_status(spark, pattern))


def get_total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of the files and directories that match a path or glob pattern."""
    fs, _ = _resolve_hadoop_path(spark, pattern)
    return sum(
        fs.getContentSummary(status.getPath()).getLength()
        for status in _glob_status(spark, pattern)
    )


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has a ``_SUCCESS`` marker."""
    return bool(_glob_status(spark, f"{path}/_SUCCESS"))


def list_complete_dirs(spark: SparkSession, parent_dir: str) -> list[str]:
    """Return the sorted names of the subdirectories of ``parent_dir`` that have a ``_SUCCESS`` marker."""
    return sorted(
        marker.getPath().getParent().getName()
        for marker in _glob_status(spark, f"{parent_dir}/*/_SUCCESS")
    )


def get_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer after checking that ``path`` is safe to overwrite.

    Overwriting clears the directory first, so this raises ``FileExistsError`` if the path contains anything other
    than Spark output, or if ``df`` reads from it.
    """
    spark = df.sparkSession
    for status in _glob_status(spark, path):
        if status.isFile() or _glob_status(spark, f"{path}/{_NON_SPARK_OUTPUT_GLOB}"):
            raise FileExistsError(
                f"{path} holds something other than an earlier result."
            )
        dir_prefix = f"{status.getPath().toUri().getRawPath()}/"
        if any(urlsplit(file).path.startswith(dir_prefix) for file in df.inputFiles()):
            raise FileExistsError(
                f"{path} cannot be replaced by a table that is read from it."
            )
    return df.write.mode("overwrite")


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimiser can recognise as empty."""
    return spark.createDataFrame([], schema).limit(0)


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation in the query plan, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if _glob_status(spark, path)
        else empty_table(spark, schema)
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    get_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def publishing(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield a new run directory under ``output`` and commit all its results together when the block succeeds.

    The commit creates a single empty marker file, so it needs no atomic rename. ``published`` never returns an
    uncommitted run, and earlier runs are left intact so that in-flight readers can finish.
    """
    run_numbers = [
        int(run.getPath().getName().split("-")[1])
        for run in _glob_status(spark, f"{output}/{_RUN_DIR_GLOB}")
    ]
    run_dir = (
        f"{output}/run-{max(run_numbers, default=0) + 1:06d}-{uuid.uuid4().hex[:8]}"
    )
    yield run_dir
    fs, marker_path = _resolve_hadoop_path(spark, f"{run_dir}/_SUCCESS")
    fs.create(marker_path, False).close()


def published(spark: SparkSession, output: str) -> str:
    """Return the directory of the latest run that ``publishing`` committed under ``output``."""
    runs = [
        name
        for name in list_complete_dirs(spark, output)
        if fnmatchcase(name, _RUN_DIR_GLOB)
    ]
    if not runs:
        raise FileNotFoundError(f"No run has finished under {output}.")
    return f"{output}/{runs[-1]}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path in the shared directory and delete it when the ``with`` block exits."""
    scratch_dir = resolve_output_folder(spark, None, "scratch")
    try:
        yield scratch_dir
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_table(df: DataFrame) -> Iterator[DataFrame]:
    """Materialise ``df`` as a temporary Parquet table in a ``scratch_folder``.

    For a large intermediate result, this uses less storage than ``runtime.pin`` and frees it deterministically.
    """
    with scratch_folder(df.sparkSession) as scratch_dir:
        df.write.parquet(scratch_dir, compression="zstd")
        yield df.sparkSession.read.schema(df.schema).parquet(scratch_dir)


def append_new_rows(df: DataFrame, path: str, key_cols: Sequence[str]) -> DataFrame:
    """Append the rows whose unique key is not in the table yet, and read back the full table."""
    spark = df.sparkSession
    existing_df = read_or_empty(spark, path, df.schema)
    df.join(existing_df.select(*key_cols), list(key_cols), "left_anti").write.parquet(
        path, mode="append"
    )
    return spark.read.schema(df.schema).parquet(path)


def write_json_document(
    spark: SparkSession, document: dict[str, Any], path: str
) -> None:
    """Write a small JSON document, such as a fitted model."""
    get_overwrite_writer(
        spark.createDataFrame(pa.table({"value": [json.dumps(document)]})), path
    ).text(path)


def read_json_document(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a document written by ``write_json_document``."""
    return json.loads(spark.read.text(path, wholetext=True).first().value)


@dataclass(frozen=True)
class CheckpointStore:
    """Checkpoints the steps of a long computation as tables, so a restart can skip completed steps."""

    spark: SparkSession
    folder: str

    @classmethod
    def of(cls, base_dir: str, df: DataFrame, *settings: Any) -> CheckpointStore:
        """Create a store keyed by a fingerprint of ``df`` and ``settings``, so other inputs never reuse its steps."""
        count_and_checksum = df.agg(
            count("*"), F.sum(xxhash64(*df.columns).cast("decimal(38,0)"))
        ).first()
        fingerprint = hashlib.sha256(
            repr((*count_and_checksum, *settings)).encode()
        ).hexdigest()[:16]
        return cls(df.sparkSession, f"{base_dir}/{fingerprint}")

    def load(self, name: str) -> DataFrame | None:
        """Load a step's checkpoint, or return None if the step has not completed."""
        path = f"{self.folder}/{name}"
        return (
            self.spark.read.parquet(path)
            if is_write_complete(self.spark, path)
            else None
        )

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write a step's checkpoint and read it back."""
        return write_table(df, f"{self.folder}/{name}")

    def step(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Load a step's checkpoint, or compute and save it if the step has not completed."""
        return self.load(name) or self.save(name, compute())
