"""Strict field parsing and validation for individual CSV lines.

``from_csv`` silently repairs stray quotes and needs the column count up front, so it cannot report why a line is
malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

# A field is either fully quoted, with embedded quotes doubled, or contains no quotes. Possessive quantifiers
# prevent backtracking, so matching takes linear time and constant stack space on lines of any length.
FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
LINE = rf"\A(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN}))*+\z"

INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"
MISSING_MARKER = "NA"


def clean_line(raw_line: Column) -> Column:
    """Strip one trailing carriage return, returning null if the result is empty."""
    stripped = when(
        raw_line.endswith("\r"), left(raw_line, length(raw_line) - 1)
    ).otherwise(raw_line)
    return when(~raw_line.isin("", "\r"), stripped)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, returning null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        inner = substring(field, 2, length(field) - 2)
        return when(
            field.startswith('"'), replace(inner, lit('""'), lit('"'))
        ).otherwise(field)

    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({FIELD_PATTERN}),"), 1)
    return when(line.rlike(LINE), transform(fields, unquote))


def cast_field_sql(field: str, data_type: str) -> str:
    """Build SQL that casts an unquoted field to ``data_type``, yielding null if it is missing or invalid."""
    if data_type == "string":
        return f"if({field} IN ('', '{MISSING_MARKER}'), NULL, {field})"
    cast_expr = f"try_cast({field} AS {data_type})"
    if data_type == "double":
        return f"if({field} RLIKE r'{DECIMAL_PATTERN}' AND abs({cast_expr}) < double('inf'), {cast_expr}, NULL)"
    return f"if({field} RLIKE r'{INTEGER_PATTERN}', {cast_expr}, NULL)"


def infer_type_sql(n_values: str, n_integer: str, n_numeric: str) -> str:
    """Build SQL that infers a column's type name from its counts of integer and numeric values."""
    return f"""
        CASE WHEN {n_values} = 0 OR {n_numeric} < {n_values} THEN 'string'
             WHEN {n_integer} < {n_values} THEN 'double'
             ELSE 'bigint' END"""
