"""Column expressions for extracting substrings from free text. Missing or empty substrings are returned as null."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
)

# Matches a final token of at most 18 digits, which always fits in a 64-bit integer.
TRAILING_DIGITS_PATTERN = r"(?:^|\s)([0-9]{1,18})\s*\z"


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are left unchanged."""
    return nullif(text, lit(""))


def extract_pattern(text: Column | str, regex: str) -> Column:
    """Extract the first capture group of the first match."""
    return empty_to_null(regexp_extract(text, regex, 1))


def strip_pattern(text: Column | str, regex: str) -> Column:
    """Remove all matches of ``regex``."""
    return empty_to_null(regexp_replace(text, regex, ""))


def split_token(text: Column | str, delimiters: str, index: int) -> Column:
    """Split on any character in ``delimiters`` and return the token at the zero-based ``index``."""
    # Use a single anchored match because ``split`` recompiles its pattern for every row.
    escaped = re.escape(delimiters)
    return extract_pattern(
        text, f"^(?:[^{escaped}]*+[{escaped}]){{{index}}}([^{escaped}]*)"
    )


def remove_first(text: Column | str, substring: str) -> Column:
    """Remove only the first occurrence of ``substring``."""
    return empty_to_null(
        regexp_replace(text, f"(?s)^(.*?){re.escape(substring)}", "$1")
    )


def extract_trailing_number(text: Column | str, default: int = -1) -> Column:
    """Parse the last whitespace-delimited token as an integer, falling back to ``default``."""
    return coalesce(
        extract_pattern(text, TRAILING_DIGITS_PATTERN).cast("bigint"), lit(default)
    )


def prefix_category(text: Column | str, length: int) -> Column:
    """Return the first ``length`` characters of a code as its category, such as a cabin's deck."""
    return empty_to_null(F.substring(text, 1, length))


def composite_key(cols: Sequence[Column | str], separator: str = "") -> Column:
    """Concatenate the columns as strings with ``separator``, returning null if any column is null."""
    parts = [part for col in cols for part in (lit(separator), col)]
    return concat(*parts[1:])
