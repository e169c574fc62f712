"""Anchors (minimizers): position-independent keys shared by identical byte sequences.

The anchor of a window is the minimum hash of its byte n-grams. Adjacent windows usually share an anchor, so a text
splits into runs of windows that can be shuffled together.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

WORD_BYTES = 8
# Periodic text can keep the same anchor indefinitely, so runs are also split at multiples of this offset.
MAX_RUN_LENGTH = 4096

_GOLDEN_RATIO = 0x9E3779B97F4A7C15


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor. ``recurs`` flags runs in which the anchor n-gram repeats."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def compute_anchor_runs(
    texts: Sequence[bytes], window_size: int, ngram_size: int
) -> AnchorRuns:
    """Group the sliding windows of each text into anchor runs. Every text must be at least ``window_size`` bytes."""
    hashes = _ngram_hashes(b"".join(texts), ngram_size)
    anchors = _sliding_minimum(hashes, window_size - ngram_size + 1)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    text_starts = lengths.cumsum() - lengths
    text_ends = text_starts + lengths - window_size + 1

    # Windows that cross a text boundary form separate runs, which are filtered out below.
    is_run_start = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
    for start, end in zip(text_starts, text_ends, strict=True):
        is_run_start[start:end:MAX_RUN_LENGTH] = is_run_start[end] = True
    boundaries = np.flatnonzero(is_run_start)
    starts = boundaries[:-1]
    run_lengths = np.diff(boundaries)
    anchor_repeats = (hashes[: len(anchors)] == anchors) & ~is_run_start[1:]

    text_idx = text_starts.searchsorted(starts, side="right") - 1
    runs = (
        text_idx,
        starts - text_starts[text_idx],
        run_lengths,
        anchors[starts],
        np.logical_or.reduceat(anchor_repeats, starts),
    )
    return AnchorRuns(*(column[starts < text_ends[text_idx]] for column in runs))


def _ngram_hashes(data: bytes, ngram_size: int) -> np.ndarray:
    """Compute a 64-bit hash of every byte n-gram, starting from 8-byte hashes and repeatedly doubling their span."""
    hashes = np.ndarray(len(data) - WORD_BYTES + 1, "<u8", data, strides=1) * np.uint64(
        _GOLDEN_RATIO
    )
    for step in _doubling_steps(WORD_BYTES, ngram_size):
        combined = hashes[:-step] >> np.uint64(29)
        combined ^= hashes[:-step]
        combined *= np.uint64(_GOLDEN_RATIO)
        combined += hashes[step:]
        hashes = combined
    return hashes.view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    for step in _doubling_steps(1, width):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(length: int, target_length: int) -> list[int]:
    """Return the increments that grow ``length`` to ``target_length``, at most doubling it at each step."""
    steps = []
    while length < target_length:
        steps.append(min(length, target_length - length))
        length += steps[-1]
    return steps
