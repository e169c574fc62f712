"""In-memory suffix array construction within a single task, using two-stage sorting (Itoh and Tanaka, 1999).

Only S-type suffixes (those smaller than their successor) are sorted by comparison. Each L-type suffix is one byte
followed by a smaller suffix, so its position can be induced in a single scan over the first-byte buckets.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tabgrove.llm.batches import concat_ranges

LCP_BATCH_SIZE = 4096


def suffix_array(text: np.ndarray, mask: np.ndarray, depth: int) -> np.ndarray:
    """Return the positions in ``text`` selected by ``mask``, sorted by the first ``depth`` bytes of their suffixes.

    Every selected suffix must be at least ``depth`` bytes long. The order of ties is unspecified.
    """
    # Padding terminates every L-type run and allows the final suffixes to be read to the full depth.
    text = np.concatenate([text, np.tile(np.array([0, 255], np.uint8), depth)])
    mask = np.concatenate([mask, np.zeros(2 * depth, bool)])
    is_s_type = _s_type_mask(text)

    # An L-type suffix is induced from its successor, so include all positions from a selected one to the next S-type.
    is_required = mask.copy()
    l_type_boundaries = np.flatnonzero(mask[:-1] & ~mask[1:] & ~is_s_type[:-1])
    s_positions = np.flatnonzero(is_s_type)
    distances_to_s_type = (
        s_positions[s_positions.searchsorted(l_type_boundaries)] - l_type_boundaries
    )
    is_required[concat_ranges(l_type_boundaries + 1, distances_to_s_type)] = True

    s_positions = s_positions[is_required[s_positions]]
    prefixes = sliding_window_view(text, depth)[s_positions].view(f"S{depth}").ravel()
    suffixes = _induced_sort(
        text, s_positions[prefixes.argsort(kind="stable")], is_required & ~is_s_type
    )
    return suffixes[mask[suffixes]]


def lcp_array(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor, capped at ``depth``."""
    lengths = np.zeros(len(suffixes), np.int32)
    prefixes = sliding_window_view(text, depth)
    for start in range(1, len(suffixes), LCP_BATCH_SIZE):
        batch = prefixes[suffixes[start - 1 : start + LCP_BATCH_SIZE]]
        mismatches = np.ones((len(batch) - 1, depth + 1), bool)
        np.not_equal(batch[1:], batch[:-1], out=mismatches[:, :depth])
        lengths[start : start + LCP_BATCH_SIZE] = mismatches.argmax(axis=1)
    return lengths


def _s_type_mask(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type positions. All positions in a run of equal bytes are classified by the byte after it."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_type = np.zeros(len(text), bool)
    is_s_type[: run_ends[-1] + 1] = (text[:-1] < text[1:])[run_ends].repeat(
        np.diff(run_ends, prepend=-1)
    )
    return is_s_type


def _induced_sort(
    text: np.ndarray, sorted_s_positions: np.ndarray, is_l_type: np.ndarray
) -> np.ndarray:
    """Induce the full suffix order from the sorted S-type suffixes and a mask of the L-type suffixes.

    Each bucket holds its L-type suffixes followed by its S-type suffixes. Scanning a bucket appends the L-type
    predecessors of its entries to later buckets.
    """
    l_type_counts = np.bincount(text[is_l_type], minlength=256)
    bucket_sizes = l_type_counts + np.bincount(text[sorted_s_positions], minlength=256)
    bucket_starts = bucket_sizes.cumsum() - bucket_sizes
    suffixes = np.zeros(bucket_sizes.sum(), np.intp)
    suffixes[
        concat_ranges(bucket_starts + l_type_counts, bucket_sizes - l_type_counts)
    ] = sorted_s_positions

    continues_run = np.append(False, is_l_type[:-1] & (text[:-1] == text[1:]))
    run_starts = np.flatnonzero(is_l_type & ~continues_run)
    bucket_heads = bucket_starts.copy()
    for byte in np.flatnonzero(bucket_sizes):
        # Runs of this byte would be induced into their own bucket one position at a time, so vectorize those steps.
        run_ends = suffixes[bucket_starts[byte] : bucket_heads[byte]]
        run_ends = run_ends[continues_run[run_ends]]
        step_counts = run_ends - run_starts[run_starts.searchsorted(run_ends) - 1]
        steps = concat_ranges(np.ones_like(step_counts), step_counts)
        suffixes[bucket_heads[byte] : bucket_heads[byte] + len(steps)] = (
            run_ends.repeat(step_counts) - steps
        )[steps.argsort(kind="stable")]

        predecessors = (
            suffixes[bucket_starts[byte] : bucket_starts[byte] + bucket_sizes[byte]] - 1
        )
        predecessors = predecessors[
            is_l_type[predecessors] & (text[predecessors] > byte)
        ]
        induced_counts = np.bincount(text[predecessors], minlength=256)
        suffixes[concat_ranges(bucket_heads, induced_counts)] = predecessors[
            text[predecessors].argsort(kind="stable")
        ]
        bucket_heads += induced_counts
    return suffixes
