"""Helpers for splitting a task's texts into size-bounded batches and broadcasting objects to tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# This byte never occurs in UTF-8.
PADDING_BYTE = 0xFF


class PortableBroadcast:
    """Broadcast variable that serialises the object's class along with it, so executors do not need to import it."""

    def __init__(self, spark: SparkSession, value: object) -> None:
        self._sent = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    @property
    def value(self) -> Any:
        """The broadcast object, deserialised once per Python worker and shared by its tasks."""
        cache = self._sent.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache.pop("pickled"))
        return cache["value"]


def batch_by_size[T](
    items: Iterable[T], target_size: int, size_fn: Callable[[T], int] = len
) -> Iterator[list[T]]:
    """Yield batches of consecutive items, flushing each as soon as its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def to_byte_windows(
    texts: Sequence[bytes], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack texts into rows of ``width`` bytes, returning the matrix and the index of each text's first row.

    The last row of each text is padded with ``PADDING_BYTE``. An empty text becomes a single row of padding.
    """
    row_counts = np.array([max(-(-len(text) // width), 1) for text in texts], np.intp)
    padded = b"".join(
        text.ljust(count * width, bytes([PADDING_BYTE]))
        for text, count in zip(texts, row_counts, strict=True)
    )
    return (
        np.frombuffer(padded, np.uint8).reshape(-1, width),
        row_counts.cumsum() - row_counts,
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths`` into a single array."""
    return np.arange(lengths.sum()) + (starts - (lengths.cumsum() - lengths)).repeat(
        lengths
    )
