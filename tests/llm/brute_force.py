"""Brute-force reference implementations of the corpus operators."""

import re
import struct
from collections import Counter

import xxhash


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def hash_to_unit_interval(*values):
    """Compute Spark's ``xxhash64`` scaled to (0, 1). Each value is a string or a (struct format, number) pair."""
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(
            value.encode() if isinstance(value, str) else struct.pack(*value), state
        )
    return ((state >> 12) + 0.5) / 2**52


def compute_text_statistics(text):
    """Count words, characters in words, symbols, duplicate lines, and words in repeated 5-grams."""
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def simhash(text, width=4):
    words = split_on_whitespace(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component, by checking all pairs."""
    labels = {}
    for root in sorted(nodes):
        frontier = [] if root in labels else [root]
        while frontier:
            labels.update(dict.fromkeys(frontier, root))
            frontier = [
                node
                for node in nodes
                if node not in labels and any(has_edge(node, seen) for seen in frontier)
            ]
    return labels


def compute_contamination(text, items, window=10):
    """Return the word count, the contaminated word count, and the sorted ids of the matching items."""

    def tokenise(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    words = tokenise(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenise(item)
        width = min(window, len(item))
        ngrams = {
            tuple(item[start : start + width]) for start in range(len(item) - width + 1)
        }
        for start in range(len(words) - width + 1 if item else 0):
            if tuple(words[start : start + width]) in ngrams:
                matched_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def remove_duplicate_spans(texts, window=100):
    """Return the removed spans and remaining bytes of each text. ``texts`` must be in corpus order."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        results.append(
            (
                spans,
                b"".join(
                    data[slice(*gap.span())]
                    for gap in re.finditer(b"\0+", duplicate_mask)
                ),
            )
        )
    return results
