"""Imputation by chained equations with random forests (van Buuren 2011; Doove, van Buuren and Dusseldorp 2014).

Each incomplete column is predicted in turn from all the others. A missing value is copied from a random observed
row (the donor) in one of its leaves, which preserves the column's variance where a predicted mean would shrink it.

Rows are randomly partitioned into blocks once, and donors are sampled within each block. Every observed row in a
leaf is therefore equally likely to be sampled, no later step shuffles the rows, and a large leaf is not a hot key.
In the rare case that a block has no matching donor, one is sampled from the whole table. Blocks stay packed between
steps.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial, reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tabgrove.functions.numbers import seeded_hash
from tabgrove.models.binning import Binning, fit_binning, pack_codes, unpack_codes
from tabgrove.models.deep.donors import draw_donors
from tabgrove.models.deep.rules import LABEL, ROW
from tabgrove.models.forest import Forest
from tabgrove.models.formula import Formula
from tabgrove.models.packs import PACK, PackedTable, unpacked
from tabgrove.models.passes import FitSpec
from tabgrove.models.sampling import derive_seeds, splitmix64
from tabgrove.models.settings import ForestSettings
from tabgrove.models.slabs import SLAB_ROWS, task_count
from tabgrove.models.training import CODES, HASH, TrainingSet
from tabgrove.operators.cleaning import cast_columns, replace_columns_by_key
from tabgrove.operators.lookups import MAX_BROADCAST_ROWS, join_small_lookup
from tabgrove.runtime import cached, run_concurrently, pin
from tabgrove.sources.outputs import CheckpointStore

BLOCK = "_block"
LEAF = "_leaf"
STRANDED = "_stranded"
# Each leaf holds at least 1% of the observed rows, so a block averages five donors even for the smallest leaf.
DONORS_PER_BLOCK = 512
DONOR_FOREST = ForestSettings(
    trees=10, max_depth=4, features_per_split=6, min_leaf_rows=5, min_leaf_fraction=0.01
)

# Maps each target to resample to its forests, one per imputation.
DonorForests = Mapping[str, Sequence[Forest] | None]


@dataclass(frozen=True)
class ChainedImputer:
    """Imputes ``targets`` in order. Targets predict each other, so each must be in ``numbers`` or ``categories``.

    The result depends on the data and the seed, but not on partitioning or cluster size.
    """

    key: tuple[str, ...]
    targets: tuple[str, ...]
    numbers: tuple[str, ...] = ()
    categories: tuple[str, ...] = ()
    iterations: int = 5
    forest: ForestSettings = DONOR_FOREST
    seed: int = 0

    @property
    def columns(self) -> tuple[str, ...]:
        return self.numbers + self.categories

    def fill(self, df: DataFrame, wanted: Sequence[str] | None = None) -> DataFrame:
        """Impute missing values and flag them in ``<target>_imputed``. An all-null column stays null.

        Targets not listed in ``wanted`` are still used as predictors, but keep their nulls in the result.
        """
        wanted = wanted or self.targets
        input_df = pin(df)
        chain = _ImputationChain.start(self, input_df, sets=1)
        state = chain.first_state(input_df)
        targets = list(chain.known_examples)
        for iteration in range(1, self.iterations + 1):
            while (
                iteration == self.iterations and targets and targets[-1] not in wanted
            ):
                targets.pop()
            state = chain.iterate(state, targets, iteration)

        has_missing = expr(" OR ".join(f"`{name}_imputed`" for name in wanted))
        imputed_df = cast_columns(
            state.rows().filter(has_missing),
            {name: dtype for name, dtype in input_df.dtypes if name in wanted},
        )
        flagged_df = input_df.withColumns(
            {f"{name}_imputed": isnull(name) for name in wanted}
        )
        return flagged_df.filter(~has_missing).union(
            replace_columns_by_key(
                flagged_df.filter(has_missing), imputed_df, self.key, wanted
            )
        )

    def history(
        self, df: DataFrame, sets: int, checkpoint_store: CheckpointStore
    ) -> DataFrame:
        """Return the key, targets and imputed flags for each ``iteration`` and ``imputation``, both 1-based.

        The imputations are independent but share their passes over the data. A restart resumes after the last
        completed iteration. ``df`` is read several times, so pin it if it is expensive to compute.
        """
        chain = _ImputationChain.start(self, df, sets)
        checkpoints = []
        while len(checkpoints) < self.iterations and (
            result := checkpoint_store.load(f"iteration-{len(checkpoints) + 1}")
        ):
            checkpoints.append(result)
        if len(checkpoints) < self.iterations:
            state = (
                chain.dealt(checkpoints[-1]) if checkpoints else chain.first_state(df)
            )
            for iteration in range(len(checkpoints) + 1, self.iterations + 1):
                state = chain.iterate(state, list(chain.known_examples), iteration)
                checkpoints.append(
                    checkpoint_store.save(f"iteration-{iteration}", state.rows())
                )
        iteration_dfs = (
            result.withColumn("iteration", lit(number))
            for number, result in enumerate(checkpoints, start=1)
        )
        return reduce(DataFrame.union, iteration_dfs).drop(
            CODES, HASH, BLOCK, LEAF, STRANDED
        )


@dataclass(frozen=True)
class _ImputationChain:
    """A single imputer run. Its state has one row per input row and imputation; blocks never span partitions.

    ``known_examples`` maps each target that is not all null to a random observed value, in imputation order.
    """

    imputer: ChainedImputer
    formula: Formula
    binning: Binning
    known_examples: dict[str, object]
    sets: int
    blocks: int
    tasks: int

    @classmethod
    def start(
        cls, imputer: ChainedImputer, df: DataFrame, sets: int
    ) -> _ImputationChain:
        """Fit the binning and choose the number of blocks from the sparsest target's donor count."""
        formula = Formula(
            imputer.targets[0], imputer.key, imputer.numbers, imputer.categories
        )
        sort_keys = {
            name: when(isnotnull(name), seeded_hash(imputer.seed, *imputer.key))
            for name in imputer.targets
        }
        stats_df = df.agg(
            *(
                struct(F.count(name), min_by(name, sort_key))
                for name, sort_key in sort_keys.items()
            )
        )
        binning, stats = run_concurrently(
            df.sparkSession, lambda: fit_binning(df, formula), stats_df.first
        )
        examples = {
            name: value
            for name, (count, value) in zip(imputer.targets, stats, strict=True)
            if count
        }
        min_observed = min((count for count, _ in stats if count), default=0)
        num_blocks = max(
            1, min_observed // DONORS_PER_BLOCK, -(-binning.rows // SLAB_ROWS)
        )
        num_tasks = min(
            num_blocks * sets, task_count(df.sparkSession, binning.rows * sets)
        )
        return cls(imputer, formula, binning, examples, sets, num_blocks, num_tasks)

    def dealt(
        self, state: DataFrame, change: Callable[[pa.Table], pa.Table] | None = None
    ) -> PackedTable:
        """Repartition and pack the state so that each pack holds whole blocks in a deterministic row order."""
        partition_id = expr(f"int({BLOCK} % {self.tasks})")
        return PackedTable.of(
            state.repartitionById(self.tasks, partition_id).sortWithinPartitions(
                BLOCK, HASH
            ),
            BLOCK,
            change,
        )

    def first_state(self, df: DataFrame) -> PackedTable:
        """Initialize every missing value with a random observed value."""
        imputer = self.imputer
        # This fallback value is kept only when a column is so sparse that an entire block has no donor.
        initial_values = (
            coalesce(name, lit(self.known_examples.get(name))).alias(name)
            for name in imputer.targets
        )
        block_expr = (
            f"pmod(xxhash64({HASH}), {self.blocks}) * {self.sets} + imputation - 1"
        )
        state = (
            df.select(
                *imputer.key,
                *initial_values,
                *(isnull(name).alias(f"{name}_imputed") for name in imputer.targets),
                self.binning.column().alias(CODES),
            )
            .withColumn("imputation", expr(f"explode(sequence(1, {self.sets}))"))
            .withColumn(HASH, seeded_hash(imputer.seed, "imputation", *imputer.key))
            .withColumns({BLOCK: expr(block_expr), LEAF: lit(0), STRANDED: lit(False)})
        )
        unmatched_count = df.sparkSession.sparkContext.accumulator(0)
        return self.dealt(
            state,
            partial(
                _redraw,
                self.binning,
                dict.fromkeys(self.known_examples),
                0,
                unmatched_count,
            ),
        )

    def iterate(
        self, state: PackedTable, targets: Sequence[str], iteration: int
    ) -> PackedTable:
        """Resample each target's missing values in turn. Intermediate states are cached; the final one is pinned."""
        with ExitStack() as cache_stack:
            cache_stack.enter_context(cached(state.table))
            for target in targets:
                state, unmatched_count = self._redrawn(
                    state, {target: self._forests(state, target, iteration)}, iteration
                )
                if target == targets[-1]:
                    state = state._replace(table=pin(state.table))
                else:
                    cache_stack.enter_context(cached(state.table)).write.format(
                        "noop"
                    ).mode("append").save()
                if unmatched_count.value:
                    state = self._rescued(state, target, iteration)
        return state

    def _forests(self, state: PackedTable, target: str, iteration: int) -> list[Forest]:
        """Fit one forest per imputation on the rows where the target is observed."""
        [classes] = (
            self.binning.coder(target).widths
            if target in self.formula.categories
            else [0]
        )
        reader = partial(
            unpacked, partial(_training_rows, self.binning.sources, target, classes)
        )
        training_set = TrainingSet(
            state.table, self.formula, self.binning, self.tasks, reader
        ).predicting(target, classes)
        fit_specs = [
            FitSpec(
                replace(
                    self.imputer.forest,
                    seed=_derive_seed(self.imputer.seed, imputation, iteration, target),
                ),
                imputation,
            )
            for imputation in range(1, self.sets + 1)
        ]
        return training_set.fit_all(fit_specs)

    def _redrawn(
        self, state: PackedTable, forests: DonorForests, iteration: int
    ) -> tuple[PackedTable, Accumulator]:
        """Return the next state and an accumulator that, after evaluation, is positive if any row lacks a donor."""
        unmatched_count = state.table.sparkSession.sparkContext.accumulator(0)
        return (
            state.changed(
                partial(_redraw, self.binning, forests, iteration, unmatched_count)
            ),
            unmatched_count,
        )

    def _rescued(self, state: PackedTable, target: str, iteration: int) -> PackedTable:
        """For each row with no donor in its block, independently sample one from its first-tree leaf across all blocks.

        Large tables nearly always have a few such rows, so only they and their leaves' observed rows are unpacked.
        """
        common_cols = (HASH, "imputation", LEAF)
        leaf_exprs = (f"{HASH} AS {ROW}", HASH, "imputation AS tree", f"{LEAF} AS leaf")
        unmatched_df = pin(
            state.rows(
                _unmatched_missing_rows,
                f"{HASH} bigint, imputation int, {LEAF} int, {PACK} bigint",
            ).distinct()
        )
        # Safe to collect: at most one row per leaf of each forest's first tree.
        leaf_counts = (
            unmatched_df.groupBy(expr(f"shiftleft(bigint(imputation), 32) | {LEAF}"))
            .count()
            .collect()
        )
        donor_schema = StructType(
            [state.schema[name] for name in (*common_cols, target, CODES)]
        )
        observed_df = pin(
            state.rows(
                partial(
                    _observed_rows_in_leaves,
                    target,
                    [leaf for leaf, _ in leaf_counts],
                    donor_schema.names,
                ),
                donor_schema,
            )
        )

        leaves_df = observed_df.selectExpr(*leaf_exprs, f"0D AS {LABEL}").union(
            unmatched_df.selectExpr(*leaf_exprs, "NULL")
        )
        donors_df = observed_df.selectExpr(
            f"{HASH} AS donor", f"`{target}` AS value", f"{CODES} AS codes"
        )
        sampled_df = join_small_lookup(
            draw_donors(leaves_df, _derive_seed(iteration, target)),
            donors_df,
            ["donor"],
        )
        updates = sampled_df.join(
            unmatched_df.selectExpr(f"{HASH} AS {ROW}", PACK), ROW
        ).groupBy(PACK)
        updates = updates.agg(
            expr(f"sort_array(collect_list(struct({ROW}, value, codes))) AS gifts")
        )
        updates = (
            broadcast(updates)
            if sum(count for _, count in leaf_counts) <= MAX_BROADCAST_ROWS
            else updates.hint("merge")
        )
        joined_state = state._replace(table=state.table.join(updates, PACK, "left"))
        return state._replace(
            table=pin(
                joined_state.changed(
                    partial(_given, self.binning.sources, target)
                ).table
            )
        )


def _derive_seed(*parts: object) -> int:
    return crc32(repr(parts).encode())


def _training_rows(
    sources: list[str], target: str, classes: int, table: pa.Table
) -> pa.Table:
    """Select codes, hash, label and imputation where the target is observed. Categorical labels are bin indices."""
    observed = table.select([CODES, HASH, target, "imputation"]).filter(
        pc.invert(table[f"{target}_imputed"])
    )
    if not len(observed):
        return pa.table({})
    if classes:
        labels = pa.array(
            unpack_codes(observed[CODES], len(sources))[
                :, sources.index(target)
            ].astype(float)
        )
    else:
        labels = observed[target].cast(pa.float64(), safe=False)
    return observed.set_column(2, target, labels)


def _unmatched_missing_rows(table: pa.Table) -> pa.Table:
    unmatched = table.select([HASH, "imputation", LEAF]).filter(table[STRANDED])
    return unmatched.append_column(PACK, pa.repeat(table[BLOCK][0], len(unmatched)))


def _observed_rows_in_leaves(
    target: str, leaves: list[int], columns: list[str], table: pa.Table
) -> pa.Table:
    leaf_keys = (
        table["imputation"].to_numpy().astype(np.int64) << 32 | table[LEAF].to_numpy()
    )
    return table.select(columns).filter(
        np.isin(leaf_keys, leaves) & ~table[f"{target}_imputed"].to_numpy()
    )


def _given(
    sources: list[str], target: str, table: pa.Table, gifts: pa.ListScalar
) -> pa.Table:
    """Update a pack's unmatched rows with the values and codes of their fallback donors, passed in ``gifts``."""
    if not gifts.is_valid:
        return table
    (hashes, values, donor_codes), target_index = gifts.values.flatten(), sources.index(
        target
    )
    unmatched_rows = np.flatnonzero(table[STRANDED].to_numpy())
    donor_indices = hashes.to_numpy().searchsorted(
        table[HASH].to_numpy()[unmatched_rows]
    )
    codes = unpack_codes(table[CODES], len(sources)).copy()
    take_indices = np.arange(len(table))
    codes[unmatched_rows, target_index] = unpack_codes(
        pa.chunked_array([donor_codes]), len(sources)
    )[donor_indices, target_index]
    take_indices[unmatched_rows] = len(table) + donor_indices
    updates = {
        target: pa.chunked_array([*table[target].chunks, values]).take(take_indices),
        CODES: pack_codes(codes),
    }
    return pa.table(
        dict(zip(table.column_names, table.columns, strict=True)) | updates
    ).cast(table.schema)


def _redraw(
    binning: Binning,
    forests: DonorForests,
    iteration: int,
    stranded: Accumulator,
    table: pa.Table,
) -> pa.Table:
    """Resample each target's donors in a table of whole blocks. Without forests, each block is a single leaf."""
    codes = unpack_codes(table[CODES], len(binning.sources)).copy()
    hashes, block_ids, imputations = (
        table[name].to_numpy() for name in (HASH, BLOCK, "imputation")
    )
    blocks = np.split(np.arange(len(table)), np.flatnonzero(np.diff(block_ids)) + 1)
    columns = dict(zip(table.column_names, table.columns, strict=True))

    for target, target_forests in forests.items():
        is_missing = table[f"{target}_imputed"].to_numpy()
        donors, first_tree_leaves = np.zeros((2, len(table)), int)
        for rows in blocks:
            forest = target_forests and target_forests[imputations[rows[0]] - 1]
            leaves = (
                forest.leaf_matrix(codes[rows])
                if forest
                else np.zeros((1, len(rows)), int)
            )
            donors[rows] = rows[
                _sample_donors(
                    leaves,
                    is_missing[rows],
                    hashes[rows],
                    _derive_seed(iteration, target),
                )
            ]
            first_tree_leaves[rows] = leaves[0]
        target_index = binning.sources.index(target)
        codes[:, target_index] = codes[donors, target_index]
        columns |= {
            target: table[target].take(donors),
            LEAF: first_tree_leaves,
            STRANDED: is_missing[donors],
        }
        stranded.add(int(is_missing[donors].sum()))
    return pa.table(columns | {CODES: pack_codes(codes)}).cast(table.schema)


def _sample_donors(
    leaves: np.ndarray, is_missing: np.ndarray, hashes: np.ndarray, seed: int
) -> np.ndarray:
    """Return the donor index for each row of a block, given ``leaves`` with shape (trees, rows).

    A missing row samples one of its leaves with observed rows, then one such row. All other rows map to themselves.
    """
    donors = np.arange(len(is_missing))
    observed = np.flatnonzero(~is_missing)
    missing = np.flatnonzero(is_missing)
    observed_leaves = (
        leaves[:, observed].ravel().astype(np.min_scalar_type(leaves.max()))
    )
    observed_by_leaf = np.tile(observed, len(leaves))[
        observed_leaves.argsort(kind="stable")
    ]
    leaf_sizes = np.bincount(observed_leaves, minlength=leaves.max() + 1)

    random_bits = splitmix64(
        hashes[missing].view(np.uint64) ^ derive_seeds(seed, len(leaves) + 1)[:, None]
    )
    leaf = leaves[
        (random_bits[1:] * (leaf_sizes[leaves[:, missing]] > 0)).argmax(axis=0), missing
    ]
    offsets = (leaf_sizes.cumsum() - leaf_sizes)[leaf] + random_bits[0].view(
        np.int64
    ) % np.maximum(leaf_sizes[leaf], 1)
    has_donor = leaf_sizes[leaf] > 0
    donors[missing[has_donor]] = observed_by_leaf[offsets[has_donor]]
    return donors
