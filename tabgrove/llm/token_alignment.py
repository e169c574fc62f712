"""Align the tokens of two tokenizers by merging their overlapping byte intervals.

A *group* is a minimal byte span that starts and ends on a token boundary of both tokenizers. A *link* is a pair of an
A token and a B token whose bytes overlap. Corpus-wide link counts map the ids of one vocabulary to those of the other,
which is needed to transfer embeddings or a teacher model's predictions.

Each text is prefixed with a space before alignment, because B adds one. A text that is null or empty, or that does not
round-trip byte for byte through both tokenizers, has no tokens: its counts are 0 and its lists and ``groups`` are
empty. Very long texts are processed in chunks split at word boundaries. Each input row produces one output row and
contributes to the counts, including duplicates; empty input produces empty output. Only ``doc_id`` and ``text`` are
read, so other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, monotonically_increasing_id

from tabgrove.llm.batches import PortableBroadcast, batch_by_size
from tabgrove.llm.text import encode_utf8
from tabgrove.llm.vocabularies import (
    TokenizerPair,
    TokenBatch,
    prefix_sums,
    split_at_word_boundaries,
)
from tabgrove.runtime import pin

BATCH_BYTES = 1 << 19
# A task flushes its partial counts once it has buffered this many pairs.
MAX_BUFFERED_PAIRS = 2_000_000
# The most frequent id pairs are broadcast, at 17 bytes each. Counts for the remaining pairs are looked up with a join.
MAX_FREQUENT_PAIRS = 1_000_000

_SIZE_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_COLUMN_TYPES = {
    **dict.fromkeys((*_SIZE_COLUMNS, "n_best", "count_sum"), "bigint"),
    **dict.fromkeys(("a_ids", "b_ids", "link_a", "link_b"), "array<int>"),
    "groups": "string",
    "rare_pairs": "array<bigint>",
}
_PAIR_KEY_SQL = "shiftleft(bigint(a_id), 32) + b_id AS pair"


def align_tokens(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return both tokenizations of each document and their alignment.

    ``a_ids`` and ``b_ids`` are the token ids, and ``groups`` formats them as ``a1,a2|b1;a3|b2,b3``. ``link_a`` and
    ``link_b`` hold the zero-based token positions of each link. ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` are
    the corresponding counts.
    """
    return _compute_alignments(
        docs,
        tokenizers,
        (*_SIZE_COLUMNS, "a_ids", "b_ids", "groups", "link_a", "link_b"),
    )


def count_links(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Count ``links`` per ``a_id`` and ``b_id`` pair. ``best`` flags each B id's highest count, including ties."""
    broadcast = PortableBroadcast(docs.sparkSession, tokenizers)

    def count_partition(
        partition: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for buffered in batch_by_size(
            _count_links_by_batch(broadcast.value, partition), MAX_BUFFERED_PAIRS
        ):
            sums = (
                pa.concat_tables(buffered)
                .group_by("pair", use_threads=False)
                .aggregate([("links", "sum")])
            )
            yield from pa.table(
                {"pair": sums["pair"], "links": sums["links_sum"]}
            ).to_batches()

    totals = (
        _select_input(docs)
        .mapInArrow(count_partition, "pair bigint, links bigint")
        .groupBy("pair")
        .agg(expr("sum(links) links"))
    )
    pairs = totals.selectExpr(
        "int(shiftright(pair, 32)) AS a_id", f"int(pair & {2**32 - 1}) AS b_id", "links"
    )
    # Each window partition is bounded by the size of A's vocabulary.
    return pairs.withColumn(
        "best", col("links") == F.max("links").over(Window.partitionBy("b_id"))
    )


def score_alignments(
    docs: DataFrame, tokenizers: TokenizerPair, *derived_columns: Column
) -> DataFrame:
    """Score each document by the corpus-wide frequency of its links.

    Returns the size columns of ``align_tokens``, plus ``count_sum``, the sum of the corpus-wide counts of the
    document's links, and ``n_best``, the number of its links flagged ``best``. ``derived_columns`` are additional
    aliased columns computed from ``groups``. ``docs`` is read twice, which is cheaper than persisting its tokens.
    """
    counts = pin(
        count_links(docs, tokenizers).selectExpr(_PAIR_KEY_SQL, "links", "best")
    )
    frequent = _FrequentPairs.of(counts)
    aligned = _compute_alignments(
        docs,
        tokenizers,
        (*_SIZE_COLUMNS, "n_best", "count_sum", "rare_pairs", "groups"),
        frequent,
    )
    scores = aligned.select(
        "doc_id", *_SIZE_COLUMNS, "n_best", "count_sum", *derived_columns, "rare_pairs"
    )
    if len(frequent.pairs) < MAX_FREQUENT_PAIRS:
        return scores.drop("rare_pairs")

    # A rare pair accounts for at most 1 / ``MAX_FREQUENT_PAIRS`` of all links, so this join has no hot key.
    scores = pin(scores.withColumn("_row", monotonically_increasing_id()))
    rare_by_row = (
        scores.selectExpr("_row", "explode(rare_pairs) AS pair")
        .join(counts, "pair")
        .groupBy("_row")
    )
    joined = scores.join(
        rare_by_row.agg(expr("count_if(best) AS _best"), expr("sum(links) AS _sum")),
        "_row",
        "left",
    )
    total_columns = {
        "n_best": expr("n_best + nvl(_best, 0)"),
        "count_sum": expr("count_sum + nvl(_sum, 0)"),
    }
    return joined.withColumns(total_columns).drop("_row", "_best", "_sum", "rare_pairs")


class Alignment(NamedTuple):
    """Two tokenizations of the same bytes, with each group's start offsets and each link's token indices."""

    a: TokenBatch
    b: TokenBatch
    group_a: np.ndarray
    group_b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray

    @classmethod
    def of(cls, a: TokenBatch, b: TokenBatch) -> Alignment:
        """Sort tokens by start offset, A first on ties, and start a group at each token no earlier token overlaps."""
        ends = np.concatenate(
            [a.sizes.cumsum(dtype=np.int32), b.sizes.cumsum(dtype=np.int32)]
        )
        starts = ends - np.concatenate([a.sizes, b.sizes])
        is_b = np.arange(len(ends)) >= len(a.ids)
        order = np.lexsort((is_b, starts))
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        bounds = np.append(
            np.flatnonzero(starts >= np.append(0, max_ends)[:-1]), len(order)
        )
        b_before = prefix_sums(is_b[order])

        # Within a group, each distinct start offset adds one link, between the most recent A and B tokens.
        n_seen = np.flatnonzero(np.diff(starts, append=np.int32(-1))) + 1
        n_b_seen = b_before[n_seen]
        return cls(
            a,
            b,
            bounds - b_before[bounds],
            b_before[bounds],
            n_seen - n_b_seen - 1,
            n_b_seen - 1,
        )

    @property
    def pairs(self) -> np.ndarray:
        """The two token ids of each link, packed into one int64 key."""
        return self.a.ids[self.link_a].astype(np.int64) << 32 | self.b.ids[self.link_b]

    def notation(self, id_strings: pa.Array) -> pa.Array:
        """Format each text's groups. ``id_strings`` holds every id with each suffix: ``,``, ``|``, ``;`` and none."""
        indices = np.empty(len(self.a.ids) + len(self.b.ids), np.int32)
        indices[
            np.arange(len(self.a.ids)) + self.group_b[:-1].repeat(np.diff(self.group_a))
        ] = (4 * self.a.ids)
        indices[
            np.arange(len(self.b.ids)) + self.group_a[1:].repeat(np.diff(self.group_b))
        ] = (4 * self.b.ids)
        bounds = self.a.offsets + self.b.offsets
        indices[self.group_a[1:] + self.group_b[:-1] - 1] += 1
        indices[self.group_a[1:] + self.group_b[1:] - 1] += 2
        indices[bounds[1:][np.diff(bounds) > 0] - 1] += 1
        _, offsets, data = id_strings.take(indices).buffers()
        text_offsets = np.frombuffer(offsets, np.int32, len(indices) + 1)[bounds]
        return pa.Array.from_buffers(
            pa.string(), len(bounds) - 1, [None, pa.py_buffer(text_offsets), data]
        )


@dataclass(frozen=True)
class _FrequentPairs:
    """The top ``MAX_FREQUENT_PAIRS`` link counts. ``links`` and ``best`` end in a 0 sentinel for all other pairs."""

    pairs: np.ndarray
    links: np.ndarray
    best: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame) -> _FrequentPairs:
        top = counts.orderBy(desc("links"), "pair").limit(MAX_FREQUENT_PAIRS).toArrow()
        pairs, links, best = (column.to_numpy() for column in top.columns)
        return cls(pairs, np.append(links, 0), np.append(best, False))

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.pairs)

    def columns(self, pairs: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
        """Sum each text's frequent-pair scores and list its rare pairs. ``offsets`` marks each text's first link."""
        indices = self._index.get_indexer(pairs)
        rare_indices = np.flatnonzero(indices < 0)
        return {
            "n_best": np.diff(prefix_sums(self.best[indices])[offsets]),
            "count_sum": np.diff(prefix_sums(self.links[indices])[offsets]),
            "rare_pairs": pa.ListArray.from_arrays(
                rare_indices.searchsorted(offsets), pairs[rare_indices]
            ),
        }


def _count_links_by_batch(
    tokenizers: TokenizerPair, partition: Iterable[pa.RecordBatch]
) -> Iterator[pa.Table]:
    def count_pairs(texts: Sequence[bytes]) -> pa.Table:
        pairs, links = np.unique(
            Alignment.of(*tokenizers.encoder.encode(texts)).pairs, return_counts=True
        )
        return pa.table({"pair": pairs, "links": links})

    for _, texts, chunks in _iter_text_batches(partition):
        yield count_pairs(texts)
        chunk_counts = [count_pairs([chunk]) for chunk in chunks]
        if all(map(len, chunk_counts)):
            yield from chunk_counts


def _compute_alignments(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    columns: Sequence[str],
    frequent: _FrequentPairs | None = None,
) -> DataFrame:
    broadcast = PortableBroadcast(docs.sparkSession, (tokenizers, frequent))

    def align_partition(
        partition: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer_pair, frequent_pairs = broadcast.value
        id_strings = pa.array(
            [
                f"{i}{sep}"
                for i in range(tokenizer_pair.encoder.id_limit)
                for sep in (",", "|", ";", "")
            ]
        )

        def align_texts(texts: Sequence[bytes]) -> pa.RecordBatch:
            return _alignment_to_batch(
                Alignment.of(*tokenizer_pair.encoder.encode(texts)),
                id_strings,
                frequent_pairs,
            ).select(columns)

        for doc_ids, texts, chunks in _iter_text_batches(partition):
            long_text_batches = (
                [_merge_pieces([align_texts([chunk]) for chunk in chunks])]
                if chunks
                else []
            )
            results = pa.Table.from_batches([align_texts(texts), *long_text_batches])
            yield from results.add_column(
                0, "doc_id", pa.array(doc_ids, pa.int64())
            ).to_batches()

    return _select_input(docs).mapInArrow(
        align_partition,
        ", ".join(["doc_id bigint", *(f"{n} {_COLUMN_TYPES[n]}" for n in columns)]),
    )


def _alignment_to_batch(
    alignment: Alignment, id_strings: pa.Array, frequent: _FrequentPairs | None
) -> pa.RecordBatch:
    """Build one row per text with its sizes and groups, plus either its scores or its tokens and links."""
    link_offsets = alignment.link_a.searchsorted(alignment.a.offsets)
    offsets = (
        alignment.a.offsets,
        alignment.b.offsets,
        alignment.group_a.searchsorted(alignment.a.offsets),
        link_offsets,
    )
    columns = dict(zip(_SIZE_COLUMNS, map(np.diff, offsets), strict=True)) | {
        "groups": alignment.notation(id_strings)
    }
    if frequent:
        return pa.record_batch(
            columns | frequent.columns(alignment.pairs, link_offsets)
        )
    for side, tokens, links in (
        ("a", alignment.a, alignment.link_a),
        ("b", alignment.b, alignment.link_b),
    ):
        positions = links - tokens.offsets[:-1].repeat(columns["n_links"])
        columns[f"{side}_ids"] = pa.ListArray.from_arrays(tokens.offsets, tokens.ids)
        columns[f"link_{side}"] = pa.ListArray.from_arrays(
            link_offsets, positions.astype(np.int32)
        )
    return pa.record_batch(columns)


def _merge_pieces(chunks: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Merge a long text's per-chunk rows into one row. If any chunk has no tokens, the result has none."""
    table = pa.Table.from_batches(chunks)
    table = table if table["n_a"].to_numpy().all() else table[:0]

    def merge_column(name: str) -> pa.Array:
        if name == "groups":
            return pa.array([";".join(table[name].to_pylist())])
        if _COLUMN_TYPES[name] == "bigint":
            return pa.array([table[name].to_numpy().sum()])
        values = pc.list_flatten(table[name]).to_numpy()
        if name in ("link_a", "link_b"):
            token_offsets = prefix_sums(table[name.replace("link", "n")].to_numpy())[
                :-1
            ]
            values = values + token_offsets.astype(np.int32).repeat(
                table["n_links"].to_numpy()
            )
        return pa.ListArray.from_arrays([0, len(values)], values)

    return pa.record_batch(
        list(map(merge_column, table.column_names)), schema=table.schema
    )


def _select_input(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("bigint"), encode_utf8("text"))


def _iter_text_batches(
    partition: Iterable[pa.RecordBatch],
) -> Iterator[tuple[list[int | None], list[bytes], list[bytes]]]:
    """Yield ``(doc_ids, texts, chunks)`` per batch. An oversized last text is removed from ``texts`` and chunked."""
    rows = (
        row
        for batch in partition
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True)
    )
    for batch in batch_by_size(rows, BATCH_BYTES, lambda row: len(row[1]) + 1):
        texts = [text and b" " + text for _, text in batch]
        chunks = (
            list(split_at_word_boundaries(texts.pop(), BATCH_BYTES))
            if len(texts[-1]) > BATCH_BYTES
            else []
        )
        yield [doc_id for doc_id, _ in batch], texts, chunks
