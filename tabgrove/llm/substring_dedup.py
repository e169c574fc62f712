"""Exact substring deduplication: use suffix arrays to remove long byte strings that occur earlier in the corpus.

A suffix array of the whole corpus would not fit in a single task. Identical windows share an anchor, however, so
suffixes can be partitioned by anchor and sorted independently:

1. Count anchors across the corpus. A run of windows with a unique anchor has no duplicates, so its bytes are not
   shuffled.
2. Shuffle the bytes of the remaining runs by anchor. Each task drops identical segments and builds suffix arrays of
   the rest. Adjacent suffixes whose common prefix spans a full window match, and all but the earliest are duplicates.
3. Split skewed anchors, which have too many windows for one suffix array, into several groups. The first occurrences
   from each group are compared in another round, with the anchor length doubled.

Hashes are only used for partitioning. Duplicates are always confirmed by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat_ws,
    expr,
    get,
    inline,
    length,
    lit,
    pmod,
    struct,
    substring,
    transform,
    zip_with,
)

from tabgrove.llm import frames
from tabgrove.llm.anchors import WORD_BYTES, compute_anchor_runs
from tabgrove.llm.batches import batch_by_size, concat_ranges
from tabgrove.llm.suffix_array import lcp_array, suffix_array
from tabgrove.llm.text import bind_once, encode_utf8
from tabgrove.runtime import pin, releasing_shuffles
from tabgrove.sources.outputs import scratch_table

FIRST_ANCHOR_BYTES = 32
# Adjacent runs overlap, so they compress well when stored in order but poorly once shuffled. To limit disk usage, the
# shuffle is split into passes, each of which releases its shuffle files before the next starts.
NUM_SEARCH_PASSES = 2
# Per-task batch sizes: the number of bytes hashed and the approximate number of windows sorted at a time.
BATCH_BYTES = 65_536
WINDOWS_AT_ONCE = 200_000

_DOCUMENT_KEYS = ["place", "digest"]
_PIECE_KEYS = [*_DOCUMENT_KEYS, "origin"]
_RUN_SCHEMA = "place bigint, digest bigint, origin int, start int, windows int, anchor bigint, recurs boolean"
_MATCH_SCHEMA = "place bigint, digest bigint, origin int, length int, bytes binary"


def deduplicate_substrings(
    docs: DataFrame, window: int = 100, group_windows: int = 1_000_000
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte UTF-8 substring that also starts earlier in the corpus.

    Corpus order is by ``doc_id``, then by offset within the document. Occurrences may overlap, never cross document
    boundaries, and are matched against the original input. For each row, returns ``doc_id``, ``n_bytes``, the maximal
    ``removed`` spans (zero-based start, exclusive end) and the ``kept`` bytes, which may split a multibyte character.

    Null text is treated as empty. Rows with the same ID and text count as one document and get identical results.
    Different texts with the same ID are ordered by hash, and null IDs sort last. Empty input produces empty output.
    ``group_windows`` limits the size of each suffix array and does not affect the result.
    """
    if window < WORD_BYTES or group_windows < 2:
        raise ValueError(
            f"A window needs at least {WORD_BYTES} bytes, and a group at least two windows."
        )
    texts = docs.select(
        "doc_id",
        coalesce(col("doc_id").cast("long"), lit(np.iinfo(np.int64).max)).alias(
            "place"
        ),
        frames.digest("text").alias("digest"),
        encode_utf8("text").alias("bytes"),
    )
    spans = _find_duplicate_spans(texts, window, group_windows).groupBy(*_DOCUMENT_KEYS)
    spans = pin(
        spans.agg(
            _merge_spans(
                expr(
                    "sort_array(collect_list(struct(origin AS start, origin + length AS end)))"
                )
            )
        )
    )
    removed = coalesce("removed", array())
    return texts.join(spans, _DOCUMENT_KEYS, "left").select(
        "doc_id",
        length("bytes").cast("long").alias("n_bytes"),
        removed.alias("removed"),
        bind_once(
            col("bytes"), lambda data: bind_once(removed, partial(_remove_spans, data))
        ).alias("kept"),
    )


def _find_duplicate_spans(
    texts: DataFrame, window: int, group_windows: int
) -> DataFrame:
    """Return possibly overlapping spans (``origin``, ``length``) that together cover all duplicate windows."""
    pieces = texts.filter(length("bytes") >= window).select(
        *_DOCUMENT_KEYS, lit(0).alias("origin"), "bytes"
    )
    gram = min(FIRST_ANCHOR_BYTES, max(window // 2, WORD_BYTES))
    duplicate_dfs = []
    with releasing_shuffles(texts.sparkSession):
        while not duplicate_dfs or frames.row_count(pieces):
            with (
                _find_candidate_runs(pieces, window, gram, group_windows) as runs,
                scratch_table(_extract_segments(pieces, runs, window)) as segments,
            ):
                matches = reduce(
                    DataFrame.union,
                    (
                        _run_search_pass(segments, pass_index, window)
                        for pass_index in range(NUM_SEARCH_PASSES)
                    ),
                )
            duplicate_dfs.append(matches.filter("bytes IS NULL"))
            pieces, gram = matches.filter("bytes IS NOT NULL").drop("length"), min(
                2 * gram, window
            )
            pieces = pieces.coalesce(frames.estimate_task_count(pieces))
    return reduce(DataFrame.union, duplicate_dfs)


def _run_search_pass(segments: DataFrame, pass_index: int, window: int) -> DataFrame:
    pass_segments = segments.filter(pmod("group", lit(NUM_SEARCH_PASSES)) == pass_index)
    by_group = pass_segments.repartition(
        frames.shuffle_partitions(pass_segments), "group"
    ).sortWithinPartitions("group")
    return pin(by_group.mapInArrow(partial(_search_partition, window), _MATCH_SCHEMA))


@contextmanager
def _find_candidate_runs(
    pieces: DataFrame, window: int, gram: int, group_windows: int
) -> Iterator[DataFrame]:
    """Yield a scratch table with each piece's ``runs`` whose anchor occurs more than once.

    Each run has a ``group``, and is flagged ``partial`` if its anchor is split across several groups.
    """
    group = expr(
        "xxhash64(anchor, pmod(xxhash64(place, digest, origin + start), parts)) AS group"
    )
    run = struct("start", "windows", group, expr("parts > 1 AS partial"))
    anchor_aggs = expr("sum(1 + int(recurs)) AS occurrences"), expr(
        f"ceil(sum(windows) / {group_windows:d}) AS parts"
    )
    with ExitStack() as stack:
        runs = stack.enter_context(
            scratch_table(
                pieces.mapInArrow(partial(_split_into_runs, window, gram), _RUN_SCHEMA)
            )
        )
        anchors = stack.enter_context(
            scratch_table(
                runs.groupBy("anchor").agg(*anchor_aggs).filter("occurrences > 1")
            )
        )
        runs_by_piece = (
            runs.join(anchors, "anchor")
            .groupBy(*_PIECE_KEYS)
            .agg(collect_set(run).alias("runs"))
        )
        with scratch_table(runs_by_piece) as candidate_runs:
            stack.close()
            yield candidate_runs


def _extract_segments(
    pieces: DataFrame, candidate_runs: DataFrame, window: int
) -> DataFrame:
    """Return one row per candidate run, containing the bytes it covers."""

    def build_segment(data: Column, run: Column) -> Column:
        origin = col("origin") + run.start
        run_bytes = substring(data, run.start + 1, run.windows + (window - 1))
        return struct(
            origin.alias("origin"),
            run_bytes.alias("bytes"),
            *(run[f].alias(f) for f in ("group", "partial")),
        )

    segments = bind_once(
        col("bytes"),
        lambda data: transform("runs", lambda run: build_segment(data, run)),
    )
    return (
        pieces.dropDuplicates(_PIECE_KEYS)
        .join(candidate_runs, _PIECE_KEYS)
        .select(*_DOCUMENT_KEYS, inline(segments))
    )


def _split_into_runs(
    window: int, gram: int, partition: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in partition:
        chunks = (
            (row, start, data[start : start + BATCH_BYTES + window - 1])
            for row, data in enumerate(value.as_py() for value in batch["bytes"])
            for start in range(0, len(data) - window + 1, BATCH_BYTES)
        )
        for chunk_batch in batch_by_size(
            chunks, BATCH_BYTES, lambda chunk: len(chunk[-1])
        ):
            rows, starts, texts = zip(*chunk_batch)
            runs = compute_anchor_runs(texts, window, gram)
            piece_keys = batch.select(_PIECE_KEYS).take(np.take(rows, runs.text))
            start, windows = np.array(
                [np.take(starts, runs.text) + runs.start, runs.windows], np.int32
            )
            run_columns = {
                "start": start,
                "windows": windows,
                "anchor": runs.anchor,
                "recurs": runs.recurs,
            }
            yield pa.record_batch(
                dict(zip(_PIECE_KEYS, piece_keys.columns, strict=True)) | run_columns
            )


def _search_partition(
    window: int, partition: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans with null bytes, and first occurrences in partial groups with bytes for the next round."""
    for segments in _batch_by_group(partition, window):
        # Sort in corpus order so that the first occurrence of a window has the lowest offset.
        segments = segments.sort_by(
            [(name, "ascending") for name in _PIECE_KEYS]
        ).combine_chunks()
        is_first = pc.index_in(
            segments["bytes"], segments["bytes"]
        ).to_numpy() == np.arange(len(segments))
        for duplicates in segments.filter(~is_first).to_batches():
            yield _build_match_batch(
                duplicates, 0, _segment_lengths(duplicates), [None] * len(duplicates)
            )
        segments = segments.filter(is_first)

        data = b"".join(segments["bytes"].to_pylist())
        text = np.frombuffer(data, np.uint8)
        lengths = _segment_lengths(segments)
        offsets = lengths.cumsum() - lengths
        is_window_start = np.zeros(len(text), bool)
        is_window_start[concat_ranges(offsets, lengths - window + 1)] = True

        suffixes = suffix_array(text, is_window_start, window)
        is_earliest = np.zeros(len(text), bool)
        is_earliest[
            np.minimum.reduceat(
                suffixes, np.flatnonzero(lcp_array(text, suffixes, window) < window)
            )
        ] = True

        is_unresolved = is_earliest & segments["partial"].to_numpy().repeat(lengths)
        for window_mask, include_bytes in (
            (is_window_start & ~is_earliest, False),
            (is_unresolved, True),
        ):
            starts, ends = (
                np.flatnonzero(np.diff(window_mask, prepend=False)).reshape(-1, 2).T
            )
            ends = ends + window - 1
            rows = offsets.searchsorted(starts, side="right") - 1
            spans = [
                data[start:end] if include_bytes else None
                for start, end in zip(starts, ends, strict=True)
            ]
            yield _build_match_batch(
                segments.take(rows), starts - offsets[rows], ends - starts, spans
            )


def _build_match_batch(
    segments: pa.Table, starts: np.ndarray | int, lengths: np.ndarray, spans: list
) -> pa.RecordBatch:
    doc_order, digest, origin = (segments[name].to_numpy() for name in _PIECE_KEYS)
    span_columns = np.array([origin + starts, lengths], np.int32)
    return pa.record_batch(
        [doc_order, digest, *span_columns, pa.array(spans, pa.binary())],
        [*_PIECE_KEYS, "length", "bytes"],
    )


def _batch_by_group(
    partition: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.Table]:
    """Rebatch a group-sorted partition into tables of about ``WINDOWS_AT_ONCE`` windows without splitting a group."""
    pending = []
    for batch in partition:
        table = pa.Table.from_batches([*pending, batch])
        groups = table["group"].to_numpy()
        window_counts = _segment_lengths(table) - window + 1
        group_starts = np.flatnonzero(groups[1:] != groups[:-1]) + 1
        split_points = group_starts[
            np.diff(
                window_counts.cumsum()[group_starts - 1] // WINDOWS_AT_ONCE, prepend=0
            )
            > 0
        ]
        yield from (
            table[start:end] for start, end in zip([0, *split_points], split_points)
        )
        pending = table[max(split_points, default=0) :].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _segment_lengths(segments: pa.Table) -> np.ndarray:
    return pc.binary_length(segments["bytes"]).to_numpy().astype(np.int64)


def _merge_spans(spans: Column) -> Column:
    """Merge sorted spans that overlap or are adjacent. No window belongs to two spans, so their ends are sorted too."""

    def merge(spans: Column) -> Column:
        first_spans = F.filter(
            spans,
            lambda span, i: ~(span.start <= get(spans, i - 1).end).eqNullSafe(True),
        )
        last_spans = F.filter(
            spans,
            lambda span, i: ~(get(spans, i + 1).start <= span.end).eqNullSafe(True),
        )
        return zip_with(
            first_spans,
            last_spans,
            lambda first, last: first.withField("end", last.end),
        )

    return bind_once(spans, merge).alias("removed")


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return ``data`` with the given sorted spans removed."""
    starts = array_prepend(spans.end, 0)
    ends = array_append(spans.start, length(data))
    kept_parts = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    # Casting between binary and string preserves every byte, even for invalid UTF-8.
    return concat_ws("", kept_parts).cast("binary")
