"""Column expressions for categorical encoding, indicator flags and labelled bins."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    from_json,
    lit,
    try_element_at,
    when,
)

from tabgrove.functions.text import prefix_category


def array_literal(values: Iterable[Any], element_type: str) -> Column:
    """Build a constant array, passing it to the JVM in one call instead of one call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def map_codes(
    col: Column | str, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up each value in ``mapping``, returning ``default`` for unmapped and null values."""
    lookup_map = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    code = try_element_at(lookup_map, col)
    return code if default is None else coalesce(code, lit(default))


def recode_values(col: Column, replacements: Mapping[Any, Any]) -> Column:
    """Replace the values listed in ``replacements`` and leave all others unchanged."""
    # Referencing the column twice in the condition makes Spark evaluate it once and reuse it in both branches.
    has_replacement = col.isNotNull() & col.isin(list(replacements))
    return when(has_replacement, map_codes(col, replacements)).otherwise(col)


def encode_first_char(
    text: Column | str, mapping: Mapping[str, int], default: int = -1
) -> Column:
    """Encode the first character of a string using ``mapping``."""
    return map_codes(prefix_category(text, 1), mapping, default)


def indicator_flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def first_matching_label(
    rules: Sequence[tuple[Column, Any]], default: Any = None
) -> Column:
    """Return the label of the first matching ``(condition, label)`` rule."""
    case_expr = when(*rules[0])
    for condition, label in rules[1:]:
        case_expr = case_expr.when(condition, label)
    return case_expr if default is None else case_expr.otherwise(default)


def bin_left_closed(col: Column, lower_bounds: Mapping[str, float]) -> Column:
    """Assign values to left-closed bins defined by their lower bounds. Values below the lowest bound yield null."""
    labels_desc = sorted(lower_bounds, key=lower_bounds.get, reverse=True)
    return first_matching_label(
        [(col >= lower_bounds[label], label) for label in labels_desc]
    )


def bin_right_closed(
    col: Column, edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Assign values to right-closed bins between ascending ``edges``. Out-of-range values yield null."""
    return first_matching_label(
        [
            (col <= edge, label)
            for edge, label in zip(edges, [None, *labels], strict=True)
        ]
    )
