"""Column expressions on texts and their words. A null text counts as an empty one."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    greatest,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    transform,
    translate,
)

# A word as delimited by ASCII white space, and as delimited by any ASCII character but a letter or digit. Java tests
# a class of single characters by one table lookup, but ranges one after the other.
WHITESPACE_WORD_PATTERN = r"[^ \t\n\x0B\f\r]+"
UNPUNCTUATED_WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


def null_to_empty(text: Column | str) -> Column:
    """The text, or the empty text for null."""
    return coalesce(text, lit(""))


def encode_utf8(text: Column | str) -> Column:
    """The bytes of a text."""
    return null_to_empty(text).cast("binary")


def ascii_lower(text: Column | str) -> Column:
    """The text with A to Z in lower case, and every other character as it is."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def extract_words(text: Column | str, pattern: str = WHITESPACE_WORD_PATTERN) -> Column:
    """All matches of a pattern, in order."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def count_matches(text: Column | str, pattern: str) -> Column:
    """The number of matches of a pattern."""
    return regexp_count(null_to_empty(text), lit(pattern)).cast("long")


def count_words(text: Column | str) -> Column:
    """The number of words between ASCII white space."""
    return count_matches(text, WHITESPACE_WORD_PATTERN)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once.

    A plain column that is used inside an array lambda may be inlined there, and computed again for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def map_sliding_windows(
    values: Column, width: int, each: Callable[[Column, Column], Column]
) -> Column:
    """``each(window, start)`` for every ``width`` consecutive values of a bound array. Starts count from 0."""
    heads = F.slice(values, 1, greatest(size(values) - (width - 1), lit(0)))
    return transform(
        heads, lambda _, start: each(F.slice(values, start + 1, width), start)
    )
