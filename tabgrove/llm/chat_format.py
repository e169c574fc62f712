"""Format conversations for training: validate role order with a state machine and render segments with a template.

The input table has an integer ``conv_id`` plus ``turn``, ``role`` and ``text``; other columns are ignored. Turns are
sorted by ``turn`` (nulls last), with ties broken by role and text. Duplicate rows are kept as separate turns. A null
role or text is treated as empty, rows with a null id form one conversation, and empty input gives empty output. A text
is never split across segments, regardless of its length.

Turns are shuffled once and streamed. A conversation too long for one task is split into ranges, if necessary between
duplicates of the same turn. Each range is first reduced to a mapping from every start state to its end state, and
composing those mappings gives the actual start state of each range.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, pairwise, repeat
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    asc_nulls_last,
    col,
    expr,
    lit,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabgrove.llm import frames
from tabgrove.llm.batches import batch_by_size
from tabgrove.llm.chat_templates import (
    ALTERNATING_ROLES,
    CHATML,
    REJECTED,
    START,
    ChatTemplate,
    RoleStateMachine,
    unescape,
)
from tabgrove.operators.ordering import BLOCK_COLUMN, with_range_blocks
from tabgrove.runtime import pin

# Longer conversations are split into ranges of at most this many turns.
MAX_TURNS_PER_TASK = 20_000
# Target size of an output row in characters. The turn that reaches it is the last one in the row.
CHUNK_CHARS = 1 << 20
_ROW_OVERHEAD = 64

_CHUNK_SCHEMA = (
    "conv_id bigint, first_turn bigint, n_turns bigint, segments array<struct<text: string, loss: boolean>>, "
    "state string, error string, valid boolean"
)
_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, valid boolean, error string"
)

RowIterator = Iterator[dict]


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    order: RoleStateMachine = ALTERNATING_ROLES,
) -> DataFrame:
    """Format every conversation, valid or not, as ``segments`` of ``text`` with a ``loss`` flag.

    Each conversation produces one row, or several if it is very long. A row holds ``n_turns`` turns starting at the
    zero-based ``first_turn``, and the state machine's ``state`` after them. ``error`` is set on the row with the first
    role order violation. ``valid`` is null except in a conversation's last row; filter with ``filter_valid_chats``.
    """
    turns_df = turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        "nvl(role, '') AS role",
        "nvl(text, '') AS text",
    )
    range_defaults = {
        BLOCK_COLUMN: lit(0),
        "state": lit(START),
        "first_turn": lit(0).cast("bigint"),
        "is_last": lit(True),
    }
    range_defaults["copies"] = lit(1)
    long_ids_df = pin(
        turns_df.groupBy("conv_id")
        .count()
        .where(f"count > {MAX_TURNS_PER_TASK}")
        .selectExpr("conv_id AS long_id")
    )
    if frames.row_count(long_ids_df):
        long_ids_df = frames.broadcast_if_small(long_ids_df) or long_ids_df
        join_condition = expr("conv_id <=> long_id")
        ranges_df = _add_range_state(
            turns_df.join(long_ids_df, join_condition, "left_semi"), order
        )
        ranges_df = ranges_df.unionByName(
            turns_df.join(long_ids_df, join_condition, "left_anti").withColumns(
                range_defaults
            )
        )
    else:
        ranges_df = turns_df.withColumns(range_defaults)
    return _map_sorted_groups(
        ranges_df,
        ["conv_id", BLOCK_COLUMN],
        [*_turn_sort_columns(), "text"],
        partial(_format_chunks, template, order),
        _CHUNK_SCHEMA,
    )


def filter_valid_chats(chats_df: DataFrame) -> DataFrame:
    """Return all rows of the valid conversations in a stored or pinned result of ``format_chats``.

    A multi-row conversation is only marked invalid in its last row, so an anti join on id removes its earlier rows.
    """
    invalid_ids_df = frames.join_side(
        chats_df.where("first_turn > 0 AND NOT valid").selectExpr(
            "conv_id AS refused_id"
        )
    )
    candidates_df = frames.pack_columns(
        chats_df.where("valid IS NOT FALSE"), conv_id=col("conv_id")
    )
    return frames.unpack_columns(
        candidates_df.join(invalid_ids_df, expr("conv_id <=> refused_id"), "left_anti"),
        {},
    )


def formatted_text(segments: str = "segments") -> Column:
    """Concatenate the segments into the model's input text."""
    return array_join(col(segments)["text"], "")


def compute_chat_digests(
    chats_df: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Parse the output of ``format_chats`` and return one row of audit digests per conversation.

    ``turns_sha256`` covers each turn's role and text, each followed by a line feed. ``loss_sha256`` and ``loss_chars``
    cover the unescaped text of all loss segments. Text is shuffled only for multi-row conversations: partial SHA-256
    digests cannot be merged, so their rows are streamed through a single task in order.
    """
    parsed_df = _map_partition_rows(
        chats_df.select("conv_id", "first_turn", "segments", "valid", "error"),
        partial(map, partial(_parse_chunk, template)),
        f"{_DIGEST_SCHEMA}, first_turn bigint, turns string, learned string",
    )
    return _map_sorted_groups(
        parsed_df,
        ["conv_id"],
        ["first_turn"],
        lambda chunks: [_digest_conversation(chunks)],
        _DIGEST_SCHEMA,
    )


def _turn_sort_columns() -> list[Column]:
    return [asc_nulls_last("turn"), asc("role")]


def _range_partition_turns(rows: DataFrame) -> DataFrame:
    """Return one row per distinct turn and range, with its count in ``copies``. ``BLOCK_COLUMN`` orders the ranges."""
    sort_key = expr(
        "struct(turn IS NULL AS late, turn, role, left(text, 64) AS opening)"
    )
    max_turns = MAX_TURNS_PER_TASK
    distinct_df = pin(rows.groupBy(*rows.columns).agg(expr("count(*) AS copies")))
    blocked_df = with_range_blocks(
        distinct_df.withColumn("place", sort_key), ["conv_id", "place"]
    )
    running_count = F.sum("copies").over(
        Window.partitionBy("conv_id", BLOCK_COLUMN).orderBy(
            *_turn_sort_columns(), "text"
        )
    )
    part_index = expr(
        f"explode(sequence((stop - copies) DIV {max_turns}, (stop - 1) DIV {max_turns}))"
    )
    parts_df = blocked_df.withColumn("stop", running_count).withColumn(
        "part", part_index
    )
    copies_expr = f"int(least(stop, (part + 1) * {max_turns}) - greatest(stop - copies, part * {max_turns})) AS copies"
    return parts_df.selectExpr(
        *rows.columns,
        f"shiftleft(bigint({BLOCK_COLUMN}), 32) + part AS {BLOCK_COLUMN}",
        copies_expr,
    )


def _add_range_state(rows: DataFrame, order: RoleStateMachine) -> DataFrame:
    """Assign turns to ranges and add each range's initial ``state``, ``first_turn`` and ``is_last`` flag."""
    blocked_df = _range_partition_turns(rows)
    keys = ["conv_id", BLOCK_COLUMN]
    key_schema = f"conv_id bigint, {BLOCK_COLUMN} bigint"
    transitions_df = _map_sorted_groups(
        blocked_df.drop("text"),
        keys,
        _turn_sort_columns(),
        partial(_compute_range_transitions, order),
        f"{key_schema}, n bigint, ends array<string>",
    )
    schema = f"{key_schema}, state string, first_turn bigint, is_last boolean"
    range_starts_df = _map_sorted_groups(
        transitions_df,
        ["conv_id"],
        [BLOCK_COLUMN],
        partial(_compute_range_starts, order),
        schema,
    )
    lookup_df = pin(range_starts_df.withColumn("range", struct(*keys)).drop(*keys))
    return frames.join_lookup(
        blocked_df.withColumn("range", struct(*keys)), lookup_df, ["range"]
    ).drop("range")


def _expand_copies(turns: Iterable[dict]) -> RowIterator:
    return chain.from_iterable(repeat(turn, turn["copies"]) for turn in turns)


def _compute_range_transitions(
    order: RoleStateMachine, turns: RowIterator
) -> RowIterator:
    end_states, turn_count = order.states, 0
    for turn in _expand_copies(turns):
        end_states, turn_count = [
            order.after(state, turn["role"]) for state in end_states
        ], turn_count + 1
    yield turn | {"n": turn_count, "ends": end_states}


def _compute_range_starts(order: RoleStateMachine, ranges: RowIterator) -> RowIterator:
    state, first_turn = START, 0
    for current_range, next_range in pairwise(chain(ranges, [None])):
        yield current_range | {
            "state": state,
            "first_turn": first_turn,
            "is_last": next_range is None,
        }
        state = current_range["ends"][order.states.index(state)]
        first_turn = first_turn + current_range["n"]


def _format_chunks(
    template: ChatTemplate, order: RoleStateMachine, turns: RowIterator
) -> RowIterator:
    first_row = next(turns)
    state = first_row["state"]
    turn_index = first_row["first_turn"]
    chunks = batch_by_size(
        _expand_copies(chain([first_row], turns)), CHUNK_CHARS, _size
    )
    for chunk, next_chunk in pairwise(chain(chunks, [None])):
        row = {
            "conv_id": first_row["conv_id"],
            "first_turn": turn_index,
            "n_turns": len(chunk),
            "segments": [],
        }
        for turn in chunk:
            previous_state = state
            state = order.after(state, turn["role"])
            if state == REJECTED and previous_state != REJECTED:
                row["error"] = (
                    f"turn {turn_index}: {turn['role']!r} may not speak in state {previous_state!r}"
                )
            row["segments"] += template.segments(turn["role"], turn["text"])
            turn_index += 1
        if first_row["is_last"] and next_chunk is None:
            row["valid"] = state in order.accepting
            if state not in (*order.accepting, REJECTED):
                row["error"] = f"may not end in state {state!r}"
        yield row | {"state": state}


def _parse_chunk(template: ChatTemplate, chunk: dict) -> dict:
    segments = chunk.pop("segments")
    formatted = "".join(segment["text"] for segment in segments)
    turns = [f"{role}\n{text}\n" for role, text in template.turns(formatted)]
    loss_text = "".join(
        unescape(segment["text"]) for segment in segments if segment["loss"]
    )
    counts = {
        "n_turns": len(turns),
        "loss_chars": len(loss_text),
        "formatted_chars": len(formatted),
    }
    parsed = chunk | counts | {"turns": "".join(turns), "learned": loss_text}
    return (
        _digest_conversation([parsed])
        if chunk["first_turn"] == 0 and chunk["valid"] is not None
        else parsed
    )


def _digest_conversation(chunks: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    error = None
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    for chunk in chunks:
        if chunk["turns"] is None:
            return chunk
        turns_hash.update(chunk["turns"].encode())
        loss_hash.update(chunk["learned"].encode())
        counts, error = {
            name: count + chunk[name] for name, count in counts.items()
        }, error or chunk["error"]
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return (
        {"conv_id": chunk["conv_id"], "valid": chunk["valid"], "error": error}
        | counts
        | digests
    )


def _map_sorted_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    func: Callable[[RowIterator], Iterable],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to an iterator over each group's sorted rows, without loading the whole group into memory."""

    def map_groups(sorted_rows: RowIterator) -> RowIterator:
        return chain.from_iterable(
            func(group) for _, group in groupby(sorted_rows, itemgetter(*keys))
        )

    return _map_partition_rows(
        rows.repartition(*keys).sortWithinPartitions(*keys, *order), map_groups, schema
    )


def _map_partition_rows(
    rows: DataFrame, func: Callable[[RowIterator], RowIterator], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(partition: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(chain.from_iterable(batch.to_pylist() for batch in partition))
        return (
            pa.RecordBatch.from_pylist(batch_rows, arrow_schema)
            for batch_rows in batch_by_size(results, CHUNK_CHARS, _size)
        )

    return rows.mapInArrow(map_partition, schema)


def _size(row: dict) -> int:
    """Estimate the size of a row in characters."""
    texts = [value for value in row.values() if isinstance(value, str)] + [
        text for text, _ in row.get("segments", ())
    ]
    return _ROW_OVERHEAD + sum(map(len, texts))
