"""Detect benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The minimum k-gram hash in each span of words is kept as a fingerprint. Identical spans have the same fingerprint,
so joining document and benchmark fingerprints finds every shared span. Each candidate is then extended to the full
benchmark window and compared word by word, so hash collisions cannot cause false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    lit,
    lower,
    nvl2,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from tabgrove.llm import frames
from tabgrove.llm.text import (
    UNPUNCTUATED_WORD_PATTERN,
    ascii_lower,
    bind_once,
    map_sliding_windows,
    extract_words,
)
from tabgrove.runtime import pin

# Within a k-gram hash, each word's hash is rotated this many bits further than the previous word's.
HASH_ROTATION_BITS = 7


def winnow(
    df: DataFrame, gram: int, span: int, shorter_spans: Sequence[int] = ()
) -> DataFrame:
    """Return a row for each k-gram of ``words`` with the minimum case-insensitive hash in some ``span`` of words.

    ``gram`` is the k-gram length. Adds the ``fingerprint`` and its zero-based ``position``. Ties go to the leftmost
    hash, so the selection within a span does not depend on the surrounding words. Every input row also produces one
    row with a null position. Any ``shorter_spans`` are winnowed in the same pass, with k capped at the span length.
    """

    def rotate_left(word_index: int, bits: int) -> str:
        return f"(w{word_index} << {bits % 64} | w{word_index} >>> {-bits % 64})"

    # Index 0 is the word before the span, so ``w1`` hashes the span's first word and ``g5_1`` its first 5-gram.
    word_hashes = {
        f"w{index}": expr(f"nvl(get(hashes, start + {index - 1}), 0)")
        for index in range(span + 1)
    }
    gram_hashes = {}
    is_new_exprs = []
    fingerprint_cases = ""
    offset_cases = ""
    for span_index, width in enumerate([span, *shorter_spans]):
        gram_size = min(gram, width)
        gram_cols = [
            f"g{gram_size}_{gram_start}" for gram_start in range(width - gram_size + 2)
        ]
        for gram_start, name in enumerate(gram_cols):
            gram_hashes[name] = expr(
                " ^ ".join(
                    rotate_left(gram_start + step, HASH_ROTATION_BITS * step)
                    for step in range(gram_size)
                )
            )
        overlap_min = f"least({', '.join([*gram_cols[1:-1], gram_cols[1]])})"
        # The fingerprint only changes when its k-gram leaves the span or one with a smaller hash enters.
        is_new = (
            f"start = 0 OR {gram_cols[0]} <= {overlap_min} OR {gram_cols[-1]} < {overlap_min}"
            if width > gram_size
            else "true"
        )
        is_new_exprs.append(
            f"if(start < 0, {span_index == 0}, start <= size(hashes) - {width} AND ({is_new}))"
        )
        gram_cases = " ".join(
            f"WHEN {name} THEN {index}" for index, name in enumerate(gram_cols[1:])
        )
        fingerprint_cases += f" WHEN {span_index} THEN least({', '.join([*gram_cols[1:], gram_cols[1]])})"
        offset_cases += f" WHEN {span_index} THEN CASE fingerprint {gram_cases} END"
    last_start = f"greatest(size(hashes) - {min([span, *shorter_spans])}, -1)"
    return (
        df.withColumn("hashes", transform("words", lambda word: xxhash64(lower(word))))
        # With whole-stage codegen, explode passes the arrays on without copying and is much faster than a lambda.
        .withColumn("start", expr(f"explode_outer(sequence(-1, {last_start}))"))
        .withColumns(word_hashes)
        .withColumns(gram_hashes)
        # Exploding the flags also stops the optimiser from inlining every hash expression into the filter.
        .selectExpr(
            "*", f"posexplode(array({', '.join(is_new_exprs)})) AS (choice, is_new)"
        )
        .filter("is_new")
        .withColumn("fingerprint", expr(f"CASE choice {fingerprint_cases} END"))
        .selectExpr(
            *df.columns,
            "fingerprint",
            f"nullif(start, -1) + CASE choice {offset_cases} END AS position",
        )
    )


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """For each document, find where it contains ``window`` consecutive words of a benchmark item.

    Matching ignores ASCII punctuation and ASCII case. An item shorter than ``window`` is treated as a single window.
    Returns ``doc_id``, the text's ``digest``, ``n_words``, ``matches`` (zero-based start and length), ``n_hit``
    (the number of words covered by any match) and ``items`` (the sorted ``item_id`` values matched, as strings).

    A null text has no words in either input. Items sharing an id are listed once, and an item with a null id counts
    towards matches but is not listed. Duplicate documents each get an identical row. An empty benchmark matches
    nothing. Documents are scanned once, and a very long one needs a few times its size in memory.
    """
    if not 1 <= gram <= window:
        raise ValueError(
            "The k-gram must have at least one word, and no more than the window."
        )
    windows_df = pin(_benchmark_windows(benchmark_df, window))
    spans = sorted(
        (row.span for row in windows_df.select("span").distinct().collect()),
        reverse=True,
    ) or [window]
    index_df = reduce(
        DataFrame.union, (_index(windows_df, min(gram, span), span) for span in spans)
    )
    # Deduplicate so each candidate is extended once per offset and length, however many windows share its fingerprint.
    extensions_df = frames.join_side(index_df.distinct())
    passages_df = frames.join_side(
        windows_df.selectExpr(
            "concat_ws(' ', passage) passage", "size(passage) length", "items"
        )
    )

    tokenized_df = docs_df.select(
        "doc_id",
        frames.digest("text").alias("digest"),
        extract_words("text", UNPUNCTUATED_WORD_PATTERN).alias("words"),
    )
    candidate_passage = ascii_lower(
        expr("concat_ws(' ', slice(context, lead - offset + 1, length))")
    )
    match_struct = expr(
        "if(position >= 0, struct(position - offset AS start, length), NULL)"
    )
    # Rows with a null position are per-document placeholders, so clean documents need no second pass. They get
    # distinct, non-matching join keys to avoid skew if a join has to shuffle.
    matches_df = (
        _document_fingerprints(tokenized_df, gram, spans, window)
        .join(
            extensions_df,
            expr("fingerprint = passage_fingerprint AND offset <= lead"),
            "left",
        )
        .filter("length IS NOT NULL OR position IS NULL")
        .withColumn(
            "passage",
            nvl2("position", candidate_passage, col("fingerprint").cast("string")),
        )
        .join(passages_df, ["passage", "length"], "left")
        .filter("items IS NOT NULL OR position IS NULL")
        .groupBy("doc_id", "digest", "n_words")
        .agg(
            sort_array(collect_set(match_struct)).alias("matches"),
            expr("sort_array(array_distinct(flatten(collect_set(items)))) AS items"),
            expr("count_if(position IS NULL) AS rows"),
        )
    )
    hit_positions = flatten(
        transform(
            "matches",
            lambda match: sequence(match.start + 1, match.start + match.length),
        )
    )
    result_df = matches_df.withColumn(
        "n_hit", size(array_distinct(hit_positions)).cast("long")
    )
    return frames.replicate_rows(result_df, "rows").drop("rows")


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Return the documents for which ``find_contamination`` finds no matches."""
    return frames.without(
        docs_df,
        find_contamination(docs_df, benchmark_df, window, gram).filter("n_hit > 0"),
    )


def _benchmark_windows(benchmark_df: DataFrame, window: int) -> DataFrame:
    """Return each distinct benchmark window as a ``passage``, with its ``items`` and winnowing ``span``.

    Winnowing only guarantees a match for passages at least as long as the span. For short items the window is halved
    until it fits, so documents are winnowed for only a few spans regardless of how many item lengths there are.
    """

    def build_passages(words: Column) -> Column:
        is_short = size(words).between(1, window - 1)
        return when(is_short, array(words)).otherwise(
            map_sliding_windows(words, window, lambda passage, _: passage)
        )

    item_words = extract_words(ascii_lower("text"), UNPUNCTUATED_WORD_PATTERN)
    candidate_spans = lit([window >> shift for shift in range(window.bit_length())])
    return (
        benchmark_df.select(
            "item_id", explode(bind_once(item_words, build_passages)).alias("passage")
        )
        .groupBy("passage")
        .agg(expr("sort_array(collect_set(string(item_id))) AS items"))
        .withColumn(
            "span",
            array_max(F.filter(candidate_spans, lambda span: span <= size("passage"))),
        )
    )


def _index(windows_df: DataFrame, gram: int, span: int) -> DataFrame:
    """For each window with this ``span``, return its first span's fingerprint and ``offset``, and its ``length``."""
    prefixes_df = windows_df.filter(col("span") == span).withColumn(
        "words", F.slice("passage", 1, span)
    )
    # Filtering directly on position would push the predicate below the hashes and inline hundreds of copies of them.
    winnowed_df = winnow(prefixes_df, gram, span).withColumn(
        "offset", explode(array("position"))
    )
    fingerprints_df = winnowed_df.filter("offset IS NOT NULL")
    return fingerprints_df.selectExpr(
        "fingerprint AS passage_fingerprint", "offset", "size(passage) AS length"
    )


def _document_fingerprints(
    tokenized_df: DataFrame, gram: int, spans: Sequence[int], window: int
) -> DataFrame:
    """Return document fingerprints, each with the ``context`` to extend a match, starting ``lead`` words before it."""
    max_lead = max(spans[0] - gram, 0)
    lead_expr = f"if(position > {max_lead}, {max_lead}, position)"
    return winnow(tokenized_df, gram, spans[0], spans[1:]).selectExpr(
        "doc_id",
        "digest",
        "bigint(size(words)) AS n_words",
        "nvl2(position, fingerprint, xxhash64(doc_id, digest)) AS fingerprint",
        "position",
        f"{lead_expr} AS lead",
        f"slice(words, position - {lead_expr} + 1, {max_lead + window}) AS context",
    )
