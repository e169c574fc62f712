"""Filter out documents whose text statistics are outliers for their language and source.

Two fixed rules run first: a minimum word count and a maximum fraction of words in repeated n-grams. The remaining
documents are mapped to feature vectors and rejected if they have a large Mahalanobis distance from their group's
minimum covariance determinant (MCD) estimate. MCD is robust, so outliers cannot mask themselves by skewing the fit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tabgrove.llm import frames
from tabgrove.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    shrink_to_prior,
    with_squared_distance,
)
from tabgrove.llm.text import (
    WHITESPACE_WORD_PATTERN,
    bind_once,
    count_matches,
    null_to_empty,
    map_sliding_windows,
    extract_words,
)
from tabgrove.runtime import pin

SYMBOL_PATTERN = "[#*$%&|<>]"
NGRAM_WORDS = 5

STATISTIC_NAMES = "n_words word_chars n_symbols n_dup_lines n_repeat_words n_lines n_capitals n_doubled_words".split()

# (SQL expression, scale) for each feature, where the scale is the smallest meaningful difference. Log and square-root
# transforms stabilize the variance of counts and ratios.
OUTLIER_FEATURES = (
    ("ln(word_chars / n_words)", 0.1),
    ("sqrt(n_symbols / word_chars)", 0.025),
    ("sqrt(n_capitals / word_chars)", 0.05),
    ("sqrt(n_dup_lines / n_lines)", 0.15),
    ("sqrt(n_repeat_words / n_words)", 0.15),
    ("sqrt(n_doubled_words / n_words)", 0.06),
)

_GLOBAL_GROUP = 0


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and settings for the quality filter.

    Attributes:
        by: The grouping columns.
        min_words, max_repeat_percent: Thresholds for the fixed rules.
        support: The fraction of each group used for the MCD estimate. The rest may be outliers.
        tail: The probability of rejecting a document from a normally distributed group.
        half_weight_rows: The group size at which the group and corpus-wide estimates have equal weight. Small groups
            give noisy estimates, so each is shrunk towards the corpus-wide one. The ratio of group weight to corpus
            weight grows with the cube of the group size.
    """

    by: tuple[str, ...] = ("lang", "source")
    min_words: int = 10
    max_repeat_percent: int = 20
    support: float = 0.6
    tail: float = 1e-6
    half_weight_rows: float = 20


def text_statistics(text: Column | str) -> Column:
    """Return a struct of the ``STATISTIC_NAMES`` counts for a text. All counts are 0 for null.

    ``n_lines`` counts lines that contain a word, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by any n-gram of ``NGRAM_WORDS`` words that occurs more than once, and
    ``n_doubled_words`` counts words equal to the previous word.
    """

    def build_stats(words: Column, lines: Column) -> Column:
        counts = (
            size(words),
            length(concat_ws("", words)),
            count_matches(text, SYMBOL_PATTERN),
            size(lines) - size(array_distinct(lines)),
            _count_repeated_words(words),
            size(lines),
            count_matches(text, r"\p{Lu}"),
            size(F.filter(words, lambda word, i: word == get(words, i - 1))),
        )
        return struct(
            *(
                count.cast("long").alias(name)
                for name, count in zip(STATISTIC_NAMES, counts, strict=True)
            )
        )

    non_blank_lines = F.filter(
        split(null_to_empty(text), "\n"),
        lambda line: line.rlike(WHITESPACE_WORD_PATTERN),
    )
    return bind_once(
        extract_words(text),
        lambda words: bind_once(
            non_blank_lines, lambda lines: build_stats(words, lines)
        ),
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, ``STATISTIC_NAMES`` columns, ``base_failed``, ``kept`` and robust ``distance``.

    ``distance`` is null for rows that fail the fixed rules. ``digest`` is a hash of the text and grouping columns.
    Null is a valid group value, and null or empty texts fail the fixed rules. Duplicate rows each count towards the
    fit and get the same result. Texts are not truncated, so a very long text uses a few times its size in memory.
    Empty input returns no rows.
    """
    stats = pin(
        docs.select(
            "doc_id",
            frames.digest("text", *rules.by).alias("digest"),
            frames.digest(lit("group"), *rules.by).alias("group"),
            inline(array(text_statistics("text"))),
        )
    )
    too_short = col("n_words") < max(rules.min_words, 1)
    base_failed = too_short | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    feature_vector = array(
        *(expr(feature_sql) / scale for feature_sql, scale in OUTLIER_FEATURES)
    )
    featurized = stats.withColumns(
        {"base_failed": base_failed, "x": when(~base_failed, feature_vector)}
    )

    points = featurized.filter(~base_failed).select(
        "x", explode(array("group", lit(_GLOBAL_GROUP))).alias("group")
    )
    fits = fit_robust_covariance(
        points, len(OUTLIER_FEATURES), rules.support, frames.estimate_task_count(stats)
    )
    if global_fit := fits.filter(col("group") == _GLOBAL_GROUP).first():
        group_weight = 1 / (
            1 + F.pow(rules.support * rules.half_weight_rows / col("wanted"), 3)
        )
        fits = pin(
            shrink_to_prior(fits, global_fit, group_weight, len(OUTLIER_FEATURES))
        )

    is_outlier = col("squared_distance") > chi_square_quantile(
        1 - rules.tail, len(OUTLIER_FEATURES)
    )
    return with_squared_distance(
        frames.join_lookup(featurized, fits, ["group"]), len(OUTLIER_FEATURES)
    ).select(
        "doc_id",
        *STATISTIC_NAMES,
        "base_failed",
        (~col("base_failed") & ~is_outlier.eqNullSafe(True)).alias("kept"),
        sqrt("squared_distance").alias("distance"),
        "digest",
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``."""
    return frames.without(
        docs, evaluate_quality(docs, rules).filter("NOT kept"), ("text", *rules.by)
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram. Skips sorting the n-grams if all their hashes are distinct."""

    def count_covered_words(ngrams: Column) -> Column:
        def get_duplicate_starts(ngram: Column, i: Column) -> Column:
            next_ngram = get(ngrams, i + 1)
            return when(
                ngram["words"] == next_ngram["words"],
                array(ngram["start"], next_ngram["start"]),
            )

        starts = array_distinct(
            flatten(array_compact(transform(ngrams, get_duplicate_starts)))
        )
        positions = transform(
            starts, lambda start: sequence(start, start + (NGRAM_WORDS - 1))
        )
        return size(array_distinct(flatten(positions)))

    def to_ngram_struct(ngram: Column, start: Column) -> Column:
        return struct(concat_ws(" ", ngram).alias("words"), start.alias("start"))

    hashes = map_sliding_windows(words, NGRAM_WORDS, lambda ngram, _: xxhash64(ngram))
    all_distinct = size(array_distinct(hashes)) > size(words) - NGRAM_WORDS
    return when(all_distinct, 0).otherwise(
        bind_once(
            sort_array(map_sliding_windows(words, NGRAM_WORDS, to_ngram_struct)),
            count_covered_words,
        )
    )
