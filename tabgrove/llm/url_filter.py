"""URL allowlists and blocklists, with rules indexed by their rarest literal token.

A URL can only match a rule if it contains every whole token of that rule, so each rule is indexed by whichever of its
tokens occurs in the fewest URLs. Joining a URL's tokens to this index yields candidate rules, and only the candidates'
regular expressions are evaluated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    inline,
    length,
    lit,
    raise_error,
    regexp_extract,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    when,
)

from tabgrove.llm import frames
from tabgrove.llm.text import ascii_lower, null_to_empty, extract_words
from tabgrove.operators.lookups import GROUP_ROWS_COLUMN, join_large_lookup
from tabgrove.runtime import pin

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
# Skip tokens adjacent to a wildcard, which may match only part of a URL token.
_WHOLE_TOKEN_PATTERN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?![*])"
# Added to every URL. Used as the join key for rules that have no whole token.
_CATCH_ALL_TOKEN = ""


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str]]
) -> DataFrame:
    """Create a rules DataFrame from ``(verdict, pattern)`` pairs."""
    rule_array = array(*(struct(lit(verdict), lit(rule)) for verdict, rule in rules))
    typed_array = rule_array.cast("array<struct<verdict: string, rule: string>>")
    return spark.range(1, numPartitions=1).select(inline(typed_array))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each row's ``url``, the best matching ``rule``, and the ``verdict``.

    ``rules`` has a ``verdict`` (allow or block; any other value fails the job) and a ``rule``: a host followed by a
    path, such as ``example.com/en/``, where ``*`` is a wildcard. A rule matches its host and all subdomains when its
    path is a prefix of the URL's path. Host matching is ASCII case-insensitive; path matching is case-sensitive. The
    longest rule takes precedence, with ties going to block and then to the last rule in code point order. If no rule
    matches, the verdict is ``default``.

    A URL that is null or has no ``://`` has an empty host and path. Null rules are ignored and duplicate rules are
    deduplicated. Each row of ``pages`` produces one output row, even if ``rules`` is empty.
    """
    url = null_to_empty("url")
    parsed = frames.pack_columns(
        pages,
        host=ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
        path=regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
    ).withColumn("address", concat("host", "path"))
    addresses = pin(parsed.groupBy("address").agg(count("*").alias(GROUP_ROWS_COLUMN)))
    tokens = addresses.withColumn(
        "token", _explode_tokens(col("address"), _TOKEN_PATTERN)
    )

    candidates = tokens.join(frames.join_side(index_rules(rules, tokens)), "token")
    best_matches = (
        candidates.filter(regexp_like("address", "regex"))
        .groupBy("address", GROUP_ROWS_COLUMN)
        .agg(F.max(struct(length("rule"), "verdict", "rule")).alias("winner"))
    )
    output_columns = {
        "host": col("host"),
        "path": col("path"),
        "rule": col("winner.rule"),
        "verdict": coalesce("winner.verdict", lit(default)),
    }
    return frames.unpack_columns(
        join_large_lookup(parsed, pin(best_matches), ["address"]), output_columns
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each rule with its ``regex`` and its rarest ``token`` in ``url_tokens``, taking the longest on ties."""
    verdict_error = raise_error(
        lit(f"The verdict of a rule must be {ALLOW} or {BLOCK}.")
    )
    parsed_rules = rules.filter("rule IS NOT NULL").select(
        when(col("verdict").isin(ALLOW, BLOCK), col("verdict"))
        .otherwise(verdict_error)
        .alias("verdict"),
        "rule",
        ascii_lower(regexp_extract("rule", "^[^/]*", 0)).alias("host"),
        regexp_extract("rule", "(?s)/.*", 0).alias("path"),
    )
    prefix_pattern = expr("concat(host, if(path = '', '/', path), '*')")
    parsed_rules = parsed_rules.withColumn(
        "token", _explode_tokens(prefix_pattern, _WHOLE_TOKEN_PATTERN)
    )

    rule_tokens = frames.join_side(parsed_rules.select("token").distinct())
    counts = pin(
        url_tokens.join(rule_tokens, "token", "left_semi")
        .groupBy("token")
        .agg(count("*").alias("urls"))
    )
    sort_key = struct(
        col("token") == _CATCH_ALL_TOKEN,
        coalesce("urls", lit(0)),
        -length("token"),
        "token",
    )
    regex = concat(
        lit(r"(?s)\A(?:[^/]*\.)?"),
        _wildcard_to_regex("host", "[^/]*"),
        lit("(?![^/])"),
        _wildcard_to_regex("path", ".*"),
    )
    return (
        frames.join_lookup(parsed_rules, counts, ["token"])
        .groupBy("verdict", "rule", regex.alias("regex"))
        .agg(F.min(sort_key)["token"].alias("token"))
    )


def _explode_tokens(text: Column, pattern: str) -> Column:
    return explode(
        array_union(extract_words(text, pattern), array(lit(_CATCH_ALL_TOKEN)))
    )


def _wildcard_to_regex(column: str, wildcard_regex: str) -> Column:
    """Convert a column of wildcard patterns to regular expressions, replacing ``*`` with ``wildcard_regex``."""
    escaped = regexp_replace(column, r"[\p{Punct}&&[^*]]", r"\\$0")
    return replace(escaped, lit("*"), lit(wildcard_regex))
