"""Mix data sources to target weights using Efraimidis-Spirakis sampling.

Each source first contributes as many full epochs as fit in its target. The remainder is filled by weighted sampling
without replacement: each document gets an exponentially distributed key divided by its quality weight, and documents
are selected in key order until their cumulative size reaches the budget.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    first,
    greatest,
    isnull,
    least,
    length,
    lit,
    log,
    map_from_arrays,
    monotonically_increasing_id,
    nanvl,
    struct,
    when,
)

from tabgrove.llm import frames
from tabgrove.llm.text import count_matches, null_to_empty
from tabgrove.operators.ordering import BLOCK_COLUMN, with_range_blocks
from tabgrove.runtime import pin

MIN_QUALITY = 1e-6

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightingFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for how much to sample from each source.

    The total budget is ``budget_share`` times the corpus size, split across sources by weight. Each target is capped
    at ``max_epochs`` times the source's size, and any excess is redistributed to the other sources.
    """

    weighting: WeightingFn
    budget_share: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget_share < 0 or self.max_epochs <= 0:
            raise ValueError(
                "The budget must not be negative, and the number of epochs must be positive."
            )


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightingFn:
    """Return a function that looks up weights by source name. Unlisted and null sources get ``default``."""
    names = lit(list(weights)).cast("array<string>")
    weight_map = map_from_arrays(
        names, lit([float(weight) for weight in weights.values()])
    )
    return lambda sources: sources.withColumn(
        "weight", coalesce(weight_map[col("source")], lit(default))
    )


def cyclic_weights(cycle: Sequence[float]) -> WeightingFn:
    """Return a function that assigns weights round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        sort_cols = ["unnamed", "name"]
        keyed = sources.withColumns(
            {"unnamed": isnull("source"), "name": null_to_empty("source")}
        )
        ranked = frames.with_total_before(
            with_range_blocks(keyed, sort_cols), [], BLOCK_COLUMN, sort_cols, lit(1)
        )
        weight = lit([float(weight) for weight in cycle])[
            (col("before") % len(cycle)).cast("int")
        ]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def prose_weight(text: Column | str) -> Column:
    """Return a quality weight for unscored text: 1 if only letters and whitespace, falling steeply otherwise."""
    non_letter_ratio = count_matches(text, r"[^\p{L}\p{M}\s]") / greatest(
        length(text), lit(1)
    )
    return F.pow(1 - non_letter_ratio, 8)


def plan_mixture(
    docs: DataFrame, size: Column, quality: Column, mixture: MixtureConfig
) -> DataFrame:
    """Add the number of ``copies`` to sample of each row, along with its ``size``, ``source_size`` and ``target``.

    Documents are never split, so each ``source`` is within half a document of its target. Null is treated as its own
    source, a null or negative size becomes 0, and a missing or non-positive quality becomes ``MIN_QUALITY``. Ties on
    the sampling key are broken by row hash, and duplicate rows are selected consecutively. Empty input returns no rows.
    All columns of ``docs`` are materialized and shuffled once, so select only the columns you need first.
    """
    plan = _build_sampling_plan(
        _add_sampling_key(docs, size, quality, mixture.seed), mixture
    )
    output_cols = {name: col(name) for name in ("size", "source_size", "target")}
    return frames.unpack_columns(
        plan, output_cols | {"copies": expr("epochs + int(is_drawn)")}
    )


def mix_documents(
    docs: DataFrame, size: Column, quality: Column, mixture: MixtureConfig
) -> DataFrame:
    """Return each row of ``docs``, unchanged, repeated as many times as ``plan_mixture`` specifies.

    The plan is computed on narrow rows and reduced to one cutoff key per source. A second scan compares each row with
    its cutoff, so the text is neither materialized nor shuffled. ``size`` and ``quality`` must be deterministic.
    """
    keyed = _add_sampling_key(docs, size, quality, mixture.seed)
    sort_key = struct("key", "tie")
    duplicate_groups = _build_sampling_plan(
        keyed.drop(frames.ROW_STRUCT_COLUMN), mixture
    ).groupBy("source_key", "epochs", sort_key.alias("place"))
    cutoff = expr("min(struct(place, drawn)) FILTER (WHERE drawn < rows) AS stop")
    group_counts = duplicate_groups.agg(
        expr("count(*) AS rows"), expr("count_if(is_drawn) AS drawn")
    )
    cutoffs = pin(group_counts.groupBy("source_key", "epochs").agg(cutoff))

    joined = frames.join_lookup(keyed, cutoffs, ["source_key"])
    is_sampled = isnull("stop") | (sort_key < col("stop.place"))
    with_copies = joined.select(
        frames.ROW_STRUCT_COLUMN,
        (col("epochs") + is_sampled.cast("int")).alias("copies"),
    )
    if frames.collect_aggregates(cutoffs, F.max("stop.drawn"))[0]:
        # A cutoff falls within a group of duplicate rows. Use one of them to represent all the sampled duplicates.
        at_cutoff = joined.filter(
            (col("stop.drawn") > 0) & (sort_key == col("stop.place"))
        ).groupBy("source_key")
        with_copies = with_copies.union(
            at_cutoff.agg(first(frames.ROW_STRUCT_COLUMN), first("stop.drawn")).drop(
                "source_key"
            )
        )
    return frames.unpack_columns(frames.replicate_rows(with_copies, "copies"), {})


def _add_sampling_key(
    docs: DataFrame, size: Column, quality: Column, seed: int
) -> DataFrame:
    packed = frames.pack_columns(
        docs,
        source=col("source").cast("string"),
        source_key=frames.digest("source"),
        size=greatest(size.cast("long"), lit(0)),
        quality=greatest(nanvl(quality.cast("double"), lit(0.0)), lit(MIN_QUALITY)),
        doc_id=col("doc_id"),
        tie=frames.row_digest(docs),
    )
    uniform = frames.hash_uniform(lit(seed), "doc_id", "size", "quality")
    return packed.withColumn("key", -log(uniform) / col("quality")).drop(
        "doc_id", "quality"
    )


def _build_sampling_plan(keyed: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Add each row's source budget and ``is_drawn``, which marks rows sampled in addition to the full epochs."""
    rows = pin(keyed.withColumn("copy", monotonically_increasing_id()))
    sort_cols = ["key", "tie", "copy"]
    sources = pin(
        rows.groupBy("source_key", "source").agg(expr("sum(size) AS source_size"))
    )
    budgets = _compute_source_budgets(
        pin(mixture.weighting(frames.coalesce_by_row_count(sources))),
        mixture.budget_share,
        mixture.max_epochs,
    )
    blocked = with_range_blocks(rows, ["source_key", *sort_cols])
    running_totals = frames.with_total_before(
        blocked, ["source_key"], BLOCK_COLUMN, sort_cols, col("size")
    )
    return frames.join_lookup(running_totals, budgets, ["source_key"]).selectExpr(
        "*", "before + size / 2 < remainder AS is_drawn"
    )


def _compute_source_budgets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's target size and split it into full epochs and a remainder."""
    [total_size] = frames.collect_aggregates(sources, expr("nvl(sum(source_size), 0)"))
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * float(max_epochs)

    # Water-filling: capped sources free up budget, so raise the rate per unit weight until no more sources hit their cap.
    rate, prev_num_uncapped = 0.0, None
    while True:
        is_capped = weight * rate >= cap
        is_uncapped = (weight > 0) & ~is_capped
        num_uncapped, uncapped_weight, capped_size = frames.collect_aggregates(
            sources,
            count_if(is_uncapped),
            F.sum(when(is_uncapped, weight)),
            F.sum(when(is_capped, cap)),
        )
        if num_uncapped in (0, prev_num_uncapped):
            break
        rate = max(
            rate, (budget_share * total_size - (capped_size or 0)) / uncapped_weight
        )
        prev_num_uncapped = num_uncapped

    return pin(
        sources.withColumn("target", least(weight * rate, cap))
        .withColumn("epochs", expr("int(target / greatest(source_size, 1))"))
        .withColumn("remainder", expr("target - epochs * source_size"))
        .drop("source", "weight")
    )
