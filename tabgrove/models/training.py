"""Distributed random forest training, with one Spark job per tree level.

Each task aggregates its rows into histograms, Spark sums the histograms by tree batch, and only the best splits
are collected to the driver. All trees of all requested forests are trained in the same job, so twenty folds
need no more passes over the data than one.

MLlib's forests are not used because they hide their bootstrap samples (so there is no out-of-bag error), have no
minimum split size, give results that depend on the partitioning, and need separate passes for every fold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, xxhash64

from tabgrove.models.binning import Binning, fit_binning
from tabgrove.models.forest import Forest
from tabgrove.models.formula import Formula
from tabgrove.models.histograms import EncodingSpec, Frontier
from tabgrove.models.passes import FitSpec, BatchReader, compute_histograms, find_splits
from tabgrove.models.sampling import derive_seeds
from tabgrove.models.settings import ForestSettings
from tabgrove.models.siblings import SiblingFrontier, max_cached_cells
from tabgrove.models.slabs import task_count
from tabgrove.models.trees import Trees
from tabgrove.runtime import cached

CODES, HASH = "_codes", "_hash"

TREES_PER_BATCH = 25
# A batch's histogram is dense (nodes x bins). High-cardinality features shrink the batch; exceeding this limit raises.
MAX_HISTOGRAM_CELLS = 32_000_000
# Maximum nodes trained in the same passes (a wave). Tree batches over the limit are deferred to a later wave.
NODES_PER_WAVE = 5_000_000
# A fitted forest is sent to every task, at about 60 bytes per node. Forests in ``deep`` have no such limit.
MAX_FOREST_NODES = 20_000_000
# Histogram subtraction (``siblings``) pays off from this many rows per task. The driver caches at most this many cells.
MIN_SUBTRACTED_ROWS = 50_000
MAX_KEPT_CELLS = 8_000_000


@dataclass(frozen=True)
class TrainingSet:
    """Encoded rows in ``tasks`` balanced partitions, with the label, ``CODES`` and the key's ``HASH`` as columns.

    Rows with any other schema need a ``reader`` that extracts their encoded features, hash, label and fold ID.
    """

    rows: DataFrame
    formula: Formula
    binning: Binning
    tasks: int
    reader: BatchReader | None = None

    def fit(self, settings: ForestSettings) -> Forest:
        """Train one forest on all rows."""
        return self.fit_all([FitSpec(settings)])[0]

    def fit_all(
        self, fit_specs: Sequence[FitSpec], part: Column | None = None
    ) -> list[Forest]:
        """Train several forests in the same passes. ``part`` gives the fold IDs that ``fit_specs`` refer to."""
        return [
            forest for wave in self.fit_in_waves(fit_specs, part) for _, forest in wave
        ]

    def fit_in_waves(
        self, fit_specs: Sequence[FitSpec], part: Column | None = None
    ) -> Iterator[list[tuple[FitSpec, Forest]]]:
        """Yield the forests completed by each wave, in order. A large forest spans several waves."""
        label = expr(f"double(`{self.formula.label}`)")
        rows = (
            self.rows
            if self.reader
            else self.rows.select(CODES, HASH, label, lit(0) if part is None else part)
        )
        pending = [
            (spec, batch)
            for spec in fit_specs
            for batch in _init_tree_batches(spec.settings, self.coding())
        ]
        batches, wave_size = [], len(pending)
        while pending:
            wave, finished = self._grow(rows, pending[:wave_size]), []
            for spec, batch in wave:
                batches.append(batch)
                if _count_nodes(batches) > MAX_FOREST_NODES:
                    raise ValueError(
                        f"The forest outgrew {MAX_FOREST_NODES:,} nodes; use fit_deep_forest."
                    )
                if sum(batch.count for batch in batches) == spec.settings.trees:
                    finished.append((spec, self._finish(spec.settings, batches)))
                    batches = []
            pending = pending[len(wave) :]
            wave_size = max(
                1,
                len(wave) * NODES_PER_WAVE // _count_nodes(batch for _, batch in wave),
            )
            if finished:
                yield finished

    def coding(self) -> EncodingSpec:
        """Return the feature and label encoding metadata that tasks need."""
        usable = np.flatnonzero(np.isin(self.binning.sources, self.formula.features))
        return EncodingSpec(
            self.binning.widths,
            self.binning.cuts,
            self.binning.input_counts,
            usable,
            self.formula.classes,
        )

    def _grow(
        self, rows: DataFrame, wave: list[tuple[FitSpec, Trees]]
    ) -> list[tuple[FitSpec, Trees]]:
        """Fully train and return as many leading batches of a wave as fit within ``NODES_PER_WAVE``, and at least one."""
        encoding = self.coding()
        histogram_cache = dict.fromkeys(self._subtracting(wave))
        for depth in count():
            cumulative_nodes = np.cumsum([len(batch.nodes) for _, batch in wave])
            wave = wave[
                : max(1, cumulative_nodes.searchsorted(NODES_PER_WAVE, side="right"))
            ]
            searches = [
                (batch_idx, spec, frontier)
                for batch_idx, (spec, batch) in enumerate(wave)
                if (frontier := _build_frontier(batch, spec.settings, encoding, depth))
            ]
            if not searches:
                return wave
            if direct_searches := [
                search for search in searches if search[0] not in histogram_cache
            ]:
                level = [search[1:] for search in direct_searches]
                for search_idx, splits in find_splits(
                    rows, self.tasks, level, self.reader
                ).items():
                    batch_idx, spec, frontier = direct_searches[search_idx]
                    wave[batch_idx] = spec, wave[batch_idx][1].split(
                        frontier.nodes, splits
                    )
            if subtraction_searches := [
                search for search in searches if search[0] in histogram_cache
            ]:
                level = [
                    (spec, SiblingFrontier.of(wave[batch_idx][1], frontier))
                    for batch_idx, spec, frontier in subtraction_searches
                ]
                for search_idx, partial_histograms in compute_histograms(
                    rows, self.tasks, level
                ):
                    (batch_idx, spec, frontier), siblings = (
                        subtraction_searches[search_idx],
                        level[search_idx][1],
                    )
                    histograms = siblings.completed(
                        partial_histograms, histogram_cache[batch_idx]
                    )
                    histogram_cache[batch_idx] = (
                        (frontier.nodes, histograms)
                        if depth + 1 < spec.settings.max_depth
                        else None
                    )
                    splits = frontier.best_splits(siblings.as_tried(histograms))
                    wave[batch_idx] = spec, wave[batch_idx][1].split(
                        frontier.nodes, splits
                    )

    def _subtracting(self, wave: list[tuple[FitSpec, Trees]]) -> Iterator[int]:
        """Yield the indices of the batches that use histogram subtraction."""
        if self.reader or self.binning.rows < MIN_SUBTRACTED_ROWS * self.tasks:
            return
        encoding = self.coding()
        remaining_cells = MAX_KEPT_CELLS
        for batch_idx, (spec, batch) in enumerate(wave):
            if (
                cells := max_cached_cells(spec.settings, encoding)
            ) and cells * batch.count <= remaining_cells:
                remaining_cells -= cells * batch.count
                yield batch_idx

    def _finish(self, settings: ForestSettings, batches: list[Trees]) -> Forest:
        roots = np.concatenate([batch.roots for batch in batches])
        for batch in batches:
            # On a tiny table, a tree's bootstrap sample can be empty. Such a tree predicts the other trees' mean.
            batch.roots["mean"][batch.roots["rows"] == 0] = (
                roots["mean"] @ roots["rows"] / max(roots["rows"].sum(), 1)
            )
        if settings.complexity:
            batches = [batch.pruned(settings.complexity) for batch in batches]
        return Forest(self.formula, settings, self.binning, tuple(batches))

    def predicting(self, label: str, classes: int) -> TrainingSet:
        """Return the same training set with a different label, which is removed from the features."""
        formula = replace(
            self.formula,
            label=label,
            classes=classes,
            numbers=tuple(name for name in self.formula.numbers if name != label),
            categories=tuple(name for name in self.formula.categories if name != label),
        )
        return replace(self, formula=formula)


def row_hash(formula: Formula) -> Column:
    """Return the key hash that seeds a row's bootstrap counts."""
    return xxhash64(*formula.key)


@contextmanager
def training_set(
    df: DataFrame, formula: Formula, keep: Sequence[str] = ()
) -> Iterator[TrainingSet]:
    """Encode ``df`` and cache it for the duration of the ``with`` block, retaining the extra columns in ``keep``.

    ``df`` is read twice, so materialise it with ``pin`` if it is expensive. Rows are partitioned by key hash to avoid
    skew, and sorted within each partition so that rows with identical features are aggregated together.
    """
    if formula.classes not in (0, 2):
        raise ValueError(
            "This forest predicts an amount or one of two classes; for more, see deep.voting."
        )
    binning = fit_binning(df, formula)
    num_partitions = task_count(df.sparkSession, binning.rows)
    encoded_df = (
        df.select(
            *keep,
            _validate_label(formula),
            binning.column().alias(CODES),
            row_hash(formula).alias(HASH),
        )
        .repartition(num_partitions, HASH)
        .sortWithinPartitions(CODES, formula.label)
    )
    with cached(encoded_df):
        yield TrainingSet(encoded_df, formula, binning, num_partitions)


def fit_forest(df: DataFrame, formula: Formula, settings: ForestSettings) -> Forest:
    """Train one forest, or a single tree, on a DataFrame."""
    with training_set(df, formula) as training:
        return training.fit(settings)


def _validate_label(formula: Formula) -> Column:
    """Return the label column, failing the job if a label is null, non-finite or not a valid class."""
    label = f"`{formula.label}`"
    is_valid = (
        f"{label} IN {tuple(range(formula.classes))}"
        if formula.classes
        else f"abs({label}) < double('inf')"
    )
    return expr(
        f"if({is_valid}, {label}, raise_error('A training row has a missing or invalid label.')) AS {label}"
    )


def _init_tree_batches(settings: ForestSettings, encoding: EncodingSpec) -> list[Trees]:
    largest_bin_counts = np.sort(encoding.widths[encoding.usable])[::-1][
        : settings.features_per_split
    ]
    cells_per_tree = (
        2 ** min(settings.max_depth - 1, 7)
        * int(largest_bin_counts.sum())
        * max(encoding.classes, 2)
    )
    batch_size = min(
        TREES_PER_BATCH, max(1, MAX_HISTOGRAM_CELLS // max(2 * cells_per_tree, 1))
    )
    seeds = derive_seeds(settings.seed, settings.trees)
    return [
        Trees.planted(seeds[start : start + batch_size])
        for start in range(0, len(seeds), batch_size)
    ]


def _build_frontier(
    trees: Trees, settings: ForestSettings, encoding: EncodingSpec, depth: int
) -> Frontier | None:
    """Return the splittable nodes at this depth, if any. Roots are always included so that their counts get computed."""
    is_candidate = (trees.nodes["depth"] == depth) & (
        depth == 0 or trees.may_split(settings)
    )
    frontier = Frontier.of(trees, is_candidate, settings, encoding)
    if frontier and frontier.expected_cells > MAX_HISTOGRAM_CELLS:
        raise ValueError(
            "The nodes and levels are too many for a dense histogram; use fit_deep_forest."
        )
    return frontier


def _count_nodes(batches: Iterable[Trees]) -> int:
    return sum(len(batch.nodes) for batch in batches)
