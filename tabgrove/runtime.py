"""SparkSession builders, the shared checkpoint directory, and helpers for running Spark jobs."""

from __future__ import annotations

import atexit
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_FOLDER_LOCK = threading.Lock()
_CLEANUP_LOCK = threading.RLock()
_CLEANUP_SETTINGS: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Random forests rerun the same few query plans; these two settings avoid recompiling the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Let Python workers reuse up to 64 MB of freed memory instead of allocating from the OS for every numpy array.
    "spark.executorEnv.MALLOC_TRIM_THRESHOLD_": str(64 << 20),
    "spark.executorEnv.MALLOC_MMAP_THRESHOLD_": str(32 << 20),
    # Streaming state never expires, so store it in RocksDB rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "tabgrove", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings, which are optional and do not affect results."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode SparkSession tuned for a single machine."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m",
        "spark.python.unix.domain.socket.enabled": "true",
        # By default, every sort, aggregation and broadcast starts by zeroing a memory page of up to 64 MB.
        "spark.buffer.pageSize": "2m",
    }
    return build_session(settings={**local_settings, **(settings or {})})


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    with _FOLDER_LOCK:
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        if not folder:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
                )
            temp_dir = tempfile.TemporaryDirectory(
                prefix="tabgrove-", ignore_cleanup_errors=True
            )
            atexit.register(temp_dir.cleanup)
            folder = temp_dir.name
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder


def resolve_output_folder(spark: SparkSession, output: str | None, prefix: str) -> str:
    """Return ``output`` if provided, otherwise a unique path under the shared directory."""
    return (
        output or f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    )


def pin(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so downstream actions and task retries do not recompute it."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete each query's shuffle files as soon as it finishes. Use for steps whose results are checkpointed."""
    # Contexts on different threads may overlap. The last one to exit restores the original setting.
    with _CLEANUP_LOCK:
        previous_values = _CLEANUP_SETTINGS.setdefault(spark, [])
        previous_values.append(spark.conf.get(SHUFFLE_CLEANUP_SETTING))
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _CLEANUP_LOCK:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_values.pop())


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Ensure a stored or checkpointed DataFrame has at least one partition per core before expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
