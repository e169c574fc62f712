"""Encode the same bytes with two tokenizers: a byte-level BPE (A) and a SentencePiece BPE with byte fallback (B).

Neither tokenizer produces tokens that extend from a word into the space before the next one. Texts can therefore be
split into words and each word's ids cached, which is several times faster than encoding full texts and gives the same
ids.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import count, repeat
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers

from tabgrove.llm.batches import concat_ranges

MAX_CACHED_TOKENS = 4_000_000
WORDS_PER_CALL = 512
SPACE = 0x20
# UTF-8 lead bytes of all whitespace: ASCII controls, U+0085 and U+00A0, U+1680, U+2000 to U+205F, U+3000.
_WHITESPACE_LEAD_BYTES = bytes([*range(SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_WORD_START_BYTE = ~np.isin(np.arange(256), list(_WHITESPACE_LEAD_BYTES))
_WORD_START_PATTERN = re.compile(
    b" (?<!  )[^" + re.escape(_WHITESPACE_LEAD_BYTES) + b"]"
)
# Pre-tokenization pattern that byte-level tokenizers apply before BPE merges.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# tiktoken is much faster on the same vocabulary, but the libraries may classify letters differently from U+0800 up.
_HIGH_CODE_POINT_PATTERN = re.compile(b"[\xe0-\xff]")
# A million consecutive whitespace characters overflow the stack of tiktoken's regex engine.
_MAX_TIKTOKEN_BYTES = 500_000


class TokenBatch(NamedTuple):
    """The concatenated tokens of several texts: ids, sizes in bytes, and the offset of each text's first token."""

    ids: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray


class _WordIds(NamedTuple):
    ids: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class TokenizerPair:
    """The contents of both tokenizer files, held in memory so that executors need no local copies."""

    byte_bpe: str
    piece_bpe: bytes

    @classmethod
    def load(
        cls,
        folder: str | None = None,
        byte_bpe: str = "byte_bpe_50k.json",
        piece_bpe: str = "piece_bpe_32k.model",
    ) -> TokenizerPair:
        """Load both files from ``folder`` (default ``$TOKENIZER_DIR``). Reject tokenizers that merge across words."""
        directory = Path(folder or os.environ["TOKENIZER_DIR"])
        config_json = (directory / byte_bpe).read_text("utf-8")
        model = (directory / piece_bpe).read_bytes()
        if not _is_plain_byte_level(json.loads(config_json)):
            raise ValueError(
                f"{byte_bpe} is not a plain byte-level tokenizer whose ids follow its merges."
            )
        if any(
            b" " in token.lstrip(b" ")
            for token in _sentencepiece_vocab(_load_sentencepiece(model))
        ):
            raise ValueError(
                f"{piece_bpe} has pieces that run from one word into the next."
            )
        return cls(config_json, model)

    @cached_property
    def encoder(self) -> Encoder:
        """The encoder for this process, created on first use."""
        return Encoder(self)


class Encoder:
    """Encodes texts with both tokenizers, using a bounded cache of token ids per word."""

    def __init__(self, tokenizer_pair: TokenizerPair) -> None:
        self._pieces = _load_sentencepiece(tokenizer_pair.piece_bpe)
        self._byte_level = tokenizers.Tokenizer.from_str(tokenizer_pair.byte_bpe)
        self._byte_level.encode_special_tokens = True
        added_tokens = self._byte_level.get_added_tokens_decoder()
        vocabs = _byte_level_vocab(self._byte_level), _sentencepiece_vocab(self._pieces)
        self._entries = [pa.array(vocab, pa.binary()) for vocab in vocabs]
        self._entry_sizes = [
            np.array(list(map(len, vocab)), np.int32) for vocab in vocabs
        ]
        ranks = {token: i for i, token in enumerate(vocabs[0]) if i not in added_tokens}
        self._by_ranks = tiktoken.Encoding(
            "A", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.id_limit = max(map(len, vocabs))
        self._forget()

    def encode(self, texts: Sequence[bytes]) -> list[TokenBatch]:
        """Return the A and B tokens of ``texts``, each of which must be empty or start with a space.

        A text has no tokens unless it round-trips byte for byte through both tokenizers.
        """
        if len(self._known[0].ids) > MAX_CACHED_TOKENS:
            self._forget()
        words, word_offsets = _split_words(texts)
        unique_words = words.dictionary.to_numpy(zero_copy_only=False)
        cache_indices = np.fromiter(
            map(self._numbers.get, unique_words, repeat(-1)), np.intp, len(unique_words)
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._numbers) + np.arange(len(misses))
        self._remember(unique_words[misses].tolist())

        cache_indices = cache_indices[words.indices.to_numpy()]
        token_batches = []
        for cache, token_sizes in zip(self._known, self._entry_sizes, strict=True):
            starts = cache.offsets[cache_indices]
            counts = cache.offsets[cache_indices + 1] - starts
            counts *= (np.diff(prefix_sums(counts == 0)[word_offsets]) == 0).repeat(
                np.diff(word_offsets)
            )
            ids = cache.ids[concat_ranges(starts, counts)]
            token_batches.append(
                TokenBatch(ids, token_sizes[ids], prefix_sums(counts)[word_offsets])
            )
        return token_batches

    def _forget(self) -> None:
        self._numbers, self._known = (
            {},
            [_WordIds(np.zeros(0, np.int32), np.zeros(1, np.intp))] * 2,
        )

    def _remember(self, words: list[bytes]) -> None:
        """Encode and cache new words, batched to amortize call overhead. Words that do not round-trip get no ids."""
        ids, lengths = ([], []), []
        pending = [
            words[start : start + WORDS_PER_CALL]
            for start in range(0, len(words), WORDS_PER_CALL)
        ][::-1]
        while pending:
            batch = pending.pop()
            if encodings := self._spelled(batch):
                lengths += map(len, batch)
                for side_ids, batch_ids in zip(ids, encodings, strict=True):
                    side_ids.append(batch_ids)
            elif len(batch) > 1:
                pending += [batch[len(batch) // 2 :], batch[: len(batch) // 2]]
            else:
                lengths.append(0)
        for side, cache in enumerate(self._known):
            all_ids = np.concatenate([cache.ids, *ids[side]])
            ends = prefix_sums(
                self._entry_sizes[side][all_ids[len(cache.ids) :]]
            ).searchsorted(np.cumsum(lengths))
            self._known[side] = _WordIds(
                all_ids, np.append(cache.offsets, len(cache.ids) + ends)
            )
        self._numbers.update(zip(words, count(len(self._numbers))))

    def _spelled(self, words: list[bytes]) -> list[np.ndarray] | None:
        """Return both tokenizers' ids for the concatenated words, or None if word boundaries or bytes would change."""
        joined = b"".join(words)
        if len(_WORD_START_PATTERN.findall(joined, 1)) != len(words) - 1:
            return None
        text = joined.decode(errors="replace")
        if len(joined) > _MAX_TIKTOKEN_BYTES or _HIGH_CODE_POINT_PATTERN.search(joined):
            byte_ids = self._byte_level.encode(text, add_special_tokens=False).ids
        else:
            byte_ids = self._by_ranks.encode_ordinary(text)
        encodings = [
            np.array(ids, np.int32) for ids in (byte_ids, self._pieces.encode(text[1:]))
        ]
        decoded_texts = (
            vocab.take(ids).buffers()[2]
            for vocab, ids in zip(self._entries, encodings, strict=True)
        )
        return (
            encodings if all(decoded == joined for decoded in decoded_texts) else None
        )


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of ``values``, followed by the total."""
    totals = np.zeros(len(values) + 1, np.intp)
    np.cumsum(values, out=totals[1:])
    return totals


def split_at_word_boundaries(text: bytes, chunk_size: int) -> Iterator[bytes]:
    """Split a text into chunks, ending each at the first word boundary after ``chunk_size`` bytes."""
    start = 0
    while boundary := _WORD_START_PATTERN.search(text, start + chunk_size):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _split_words(texts: Sequence[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the words of all texts, each with its leading space, and the offset of each text's first word."""
    joined = b"".join(texts)
    data = np.frombuffer(joined, np.uint8)
    text_starts = prefix_sums(np.array(list(map(len, texts)), np.intp))
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-2] = (
        (data[:-2] != SPACE) & (data[1:-1] == SPACE) & _IS_WORD_START_BYTE[data[2:]]
    )
    is_start[text_starts] = True
    starts = np.flatnonzero(is_start)
    buffers = [None, pa.py_buffer(starts), pa.py_buffer(joined)]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, buffers)
    return words.dictionary_encode(), starts.searchsorted(text_starts)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merge_ids == sorted(merge_ids)


def _load_sentencepiece(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def _sentencepiece_vocab(
    tokenizer: sentencepiece.SentencePieceProcessor,
) -> list[bytes]:
    """Return the bytes of each token id, decoding U+2581 as a space and ``<0xHH>`` pieces as single bytes."""
    pieces = enumerate(tokenizer.id_to_piece(list(range(len(tokenizer)))))
    return [
        bytes.fromhex(p[3:5]) if tokenizer.is_byte(i) else p.replace("▁", " ").encode()
        for i, p in pieces
    ]


def _byte_level_vocab(tokenizer: tokenizers.Tokenizer) -> list[bytes]:
    """Return the bytes of each token id. Visible Latin-1 bytes map to themselves; the rest are numbered from U+0100."""
    remapped_bytes = [
        byte for byte in range(256) if byte == SPACE or not chr(byte).isprintable()
    ]
    code_point_to_byte = dict(enumerate(remapped_bytes, start=0x100))
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return [
        token.translate(code_point_to_byte).encode("latin-1", errors="replace")
        for token in tokens
    ]
