"""Imputation by chained equations using fully grown trees, recording the donor of each imputed value.

The donor pool for a missing value consists of all observed rows in its leaves, counted once per shared leaf. A leaf
may hold two rows or a third of the table, so pools are never materialized. Instead, observed rows are ranked within
each leaf, each missing value samples a leaf and a rank, and a join on those keys retrieves the donor.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial, reduce
from zlib import crc32

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, row_number, struct

from tabgrove.models.deep.coding import RECORD, Coding, fit_coding
from tabgrove.models.deep.rules import FOLD, HASH, LABEL, ROW, VALUES, TreeConfig
from tabgrove.models.deep.tables import grow_trees
from tabgrove.models.formula import Formula
from tabgrove.models.settings import UNLIMITED_DEPTH, ForestSettings
from tabgrove.operators.lookups import GROUP_ROWS_COLUMN, join_small_lookup
from tabgrove.runtime import run_concurrently, pin
from tabgrove.sources.outputs import scratch_folder, write_table

CLASSIFICATION_FOREST = ForestSettings(
    trees=10, max_depth=UNLIMITED_DEPTH, features_per_split=3, vote=True
)
REGRESSION_FOREST = replace(CLASSIFICATION_FOREST, min_split_rows=6, vote=False)
# Approximate maximum rows per window partition. Leaves with more observed rows are ranked in hash-range buckets.
RANKED_ROWS = 250_000

_LEAF_KEYS = ("tree", "leaf")


@dataclass(frozen=True)
class DonorImputer:
    """Imputes ``targets`` in order. Targets predict each other, so each must be in ``numbers`` or ``categories``.

    The result depends on the data and the seed, but not on partitioning or cluster size.
    """

    key: tuple[str, ...]
    targets: tuple[str, ...]
    numbers: tuple[str, ...] = ()
    categories: tuple[str, ...] = ()
    iterations: int = 5
    amount_trees: ForestSettings = REGRESSION_FOREST
    class_trees: ForestSettings = CLASSIFICATION_FOREST
    seed: int = 0

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute nulls in the target columns and add three metadata columns per target.

        ``<target>_imputed`` flags the missing values. For those rows, ``<target>_donor`` holds the donor's key and
        ``<target>_pool_size`` the donor pool size, both from the last iteration. An all-null column stays null.
        """
        input_df = pin(df)
        coding = fit_coding(
            input_df, Formula(LABEL, self.key, self.numbers, self.categories)
        )
        encoded_df = coding.encode(input_df.withColumn(LABEL, lit(0.0)))
        observed_counts = input_df.agg(
            *(count(f"`{name}`").alias(name) for name in self.targets)
        ).first()
        targets = [name for name in self.targets if observed_counts[name]]
        flag_cols = {
            f"{name}_imputed": col(RECORD)[name].isNull() for name in self.targets
        }
        donor_cols = {
            f"{name}_{suffix}": lit(None).cast("bigint")
            for name in self.targets
            for suffix in ("from", "pool")
        }
        state = encoded_df.withColumns(flag_cols | donor_cols).drop(RECORD, LABEL)
        for iteration in range(self.iterations + 1):
            for target in targets:
                state = self._redrawn(coding, state, target, iteration)

        imputed_df = encoded_df.select(ROW, RECORD).join(
            state.select(ROW, *flag_cols, *donor_cols), ROW
        )
        output_cols = {name: col(RECORD)[name] for name in input_df.columns}
        for name in self.targets:
            donor_key = struct(
                *(col(RECORD)[key_col].alias(key_col) for key_col in self.key)
            ).alias(f"{name}_donor")
            donors_df = encoded_df.select(
                col(ROW).alias(f"{name}_from"),
                donor_key,
                col(RECORD)[name].alias(f"{name}_given"),
            )
            imputed_df = join_small_lookup(imputed_df, donors_df, [f"{name}_from"])
            output_cols[name] = coalesce(output_cols[name], f"{name}_given")
            output_cols |= {
                f"{name}_{suffix}": col(f"{name}_{suffix}")
                for suffix in ("imputed", "donor")
            }
            output_cols[f"{name}_pool_size"] = col(f"{name}_pool")
        return imputed_df.select(
            *(column.alias(name) for name, column in output_cols.items())
        )

    def _redrawn(
        self, coding: Coding, state: DataFrame, target: str, iteration: int
    ) -> DataFrame:
        """Resample the donors for one target. Iteration 0 fits no trees and samples from all observed rows."""
        target_index = coding.features.index(target)
        seed = crc32(repr((self.seed, iteration, target)).encode())
        prefix_expr = f"slice({VALUES}, 1, {target_index})"
        suffix_expr = f"slice({VALUES}, {target_index + 2}, {len(coding.features)})"
        label_expr = (
            f"if(`{target}_imputed`, NULL, {VALUES}[{target_index}]) AS {LABEL}"
        )
        features_df = state.selectExpr(
            ROW, HASH, FOLD, label_expr, f"{prefix_expr} || {suffix_expr} AS {VALUES}"
        )
        updates = {
            VALUES: expr(
                f"{prefix_expr} || array(nvl(given, {VALUES}[{target_index}])) || {suffix_expr}"
            ),
            f"{target}_from": col("donor"),
            f"{target}_pool": col("pool_size"),
        }
        with scratch_folder(state.sparkSession) as temp_dir:
            if iteration:
                num_classes = (
                    max(coding.known[target], 2) if target in self.categories else 0
                )
                settings = replace(
                    self.class_trees if num_classes else self.amount_trees, seed=seed
                )
                tree_config = TreeConfig(
                    settings,
                    coding.widths[:target_index] + coding.widths[target_index + 1 :],
                    num_classes,
                )
                batches = enumerate(
                    grow_trees(features_df, tree_config, temp_dir).leaves(features_df)
                )
                leaves = reduce(
                    DataFrame.union,
                    (
                        write_table(batch, f"{temp_dir}/leaves-{index}")
                        for index, batch in batches
                    ),
                )
            else:
                leaves = features_df.selectExpr(
                    ROW, HASH, LABEL, "0 AS tree", "0L AS leaf"
                )
            return pin(
                state.join(draw_donors(leaves, seed), ROW, "left")
                .withColumns(updates)
                .select(*state.columns)
            )


def draw_donors(leaves: DataFrame, seed: int) -> DataFrame:
    """For each unlabeled row, return its ``pool_size``, a uniformly sampled ``donor`` and that donor's label (``given``).

    ``leaves`` is a materialized result of ``TreeTables.leaves``. Each row samples independently, using its key hash.
    """
    count_exprs = expr(f"count({LABEL}) AS size"), expr(
        f"count_if({LABEL} IS NULL) AS {GROUP_ROWS_COLUMN}"
    )
    sizes = pin(
        leaves.groupBy(*_LEAF_KEYS)
        .agg(*count_exprs)
        .filter(f"size > 0 AND {GROUP_ROWS_COLUMN} > 0")
    )
    sampled_df, ranked_df = run_concurrently(
        leaves.sparkSession,
        lambda: pin(
            _sample_donor_ranks(
                leaves.filter(f"{LABEL} IS NULL").select(*_LEAF_KEYS, HASH, ROW),
                sizes,
                seed,
            )
        ),
        partial(
            _rank_donors,
            leaves.filter(f"{LABEL} IS NOT NULL").select(*_LEAF_KEYS, HASH, ROW, LABEL),
            sizes,
        ),
    )
    join_keys = [*_LEAF_KEYS, "rank"]
    key_counts_df = sampled_df.groupBy(*join_keys).agg(
        expr(f"count(*) AS {GROUP_ROWS_COLUMN}")
    )
    return join_small_lookup(
        sampled_df, pin(ranked_df.join(key_counts_df, join_keys)), join_keys
    ).drop(*join_keys)


def _sample_donor_ranks(
    missing_df: DataFrame, sizes: DataFrame, seed: int
) -> DataFrame:
    """For each missing row, return its ``pool_size``, its sampled leaf and the donor's ``rank`` within that leaf."""
    running_window = Window.partitionBy(ROW).orderBy("tree")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_sums = {
        "pool_size": F.sum("size").over(full_window),
        "passed": F.sum("size").over(running_window) - col("size"),
    }
    return (
        join_small_lookup(missing_df, sizes, _LEAF_KEYS)
        .withColumns(window_sums)
        .withColumn(
            "rank", expr(f"pmod(xxhash64({seed}L, {HASH}), pool_size) - passed")
        )
        .filter("rank >= 0 AND rank < size")
        .select(ROW, "pool_size", *_LEAF_KEYS, "rank")
    )


def _rank_donors(known: DataFrame, sizes: DataFrame) -> DataFrame:
    """Return each observed row of the leaves in ``sizes`` as a ``donor``, with its 0-based ``rank`` by hash in the leaf."""
    bucket_keys = [*_LEAF_KEYS, "part"]
    bucket_bits = f"int(ceil(log2(size / {RANKED_ROWS})))"
    bucket = expr(
        f"if(size > {RANKED_ROWS}, shiftright({HASH}, 64 - {bucket_bits}), NULL)"
    )
    with_sizes_df = join_small_lookup(
        known, sizes.withColumn(GROUP_ROWS_COLUMN, col("size")), _LEAF_KEYS
    )
    bucketed_df = with_sizes_df.filter("size IS NOT NULL").withColumn("part", bucket)
    rank = (
        row_number()
        .over(Window.partitionBy(*bucket_keys).orderBy(HASH, ROW))
        .cast("bigint")
        - 1
    )
    ranked_df = bucketed_df.withColumn("rank", rank)
    if not sizes.filter(f"size > {RANKED_ROWS}").isEmpty():
        bucket_counts_df = (
            bucketed_df.filter("part IS NOT NULL")
            .groupBy(*bucket_keys)
            .agg(expr(f"count(*) AS {GROUP_ROWS_COLUMN}"))
        )
        rank_offset = F.sum(GROUP_ROWS_COLUMN).over(
            Window.partitionBy(*_LEAF_KEYS).orderBy("part")
        ) - col(GROUP_ROWS_COLUMN)
        ranked_df = join_small_lookup(
            ranked_df, bucket_counts_df.withColumn("earlier", rank_offset), bucket_keys
        )
        ranked_df = ranked_df.withColumn("rank", expr("rank + nvl(earlier, 0)"))
    return ranked_df.selectExpr(
        *_LEAF_KEYS, "rank", f"{ROW} AS donor", f"{LABEL} AS given"
    )
