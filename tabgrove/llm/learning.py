"""Training utilities shared by the text classifiers: bounded sampling and the optimiser."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, length, lit, when, xxhash64

from tabgrove.llm import frames
from tabgrove.llm.text import encode_utf8
from tabgrove.runtime import pin

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling and optimiser settings for training a classifier.

    Attributes:
        max_rows, max_bytes: Limits on the labelled sample, which is collected to the driver. Sampling is based on a
            hash of each example, so it does not depend on row order or partitioning.
        long_text_share: Texts larger than this fraction of the byte limit are sampled last, so they do not displace
            shorter ones.
        steps, batch_size, learning_rate: Settings for the Adam optimiser; the learning rate decays linearly to zero.
    """

    max_rows: int = 10_000
    max_bytes: int = 32 << 20
    long_text_share: float = 0.1
    steps: int = 1000
    batch_size: int = 64
    learning_rate: float = 0.01
    seed: int = 0

    def draw(self, *key_columns: str) -> Column:
        """Return a deterministic sampling key between 0 and 1. Rows with lower keys are sampled first."""
        return frames.hash_uniform(lit(self.seed), *key_columns)


def collect_sample(
    examples_df: DataFrame, config: TrainingConfig, by_label: bool = False
) -> tuple[list[bytes], list]:
    """Collect the full ``text`` and ``label`` of distinct examples in sampling key order, up to the row and byte limits.

    With ``by_label``, the sample is stratified and the limits are split equally among labels. The first example is
    always included, even if it alone exceeds the byte limit. Only narrow rows are sorted, after prefiltering to about
    twice the row limit.
    """
    keyed_df = examples_df.select(
        config.draw("doc_id", "text", "label").alias("draw"),
        encode_utf8("text").alias("text"),
        "label",
    )
    stratum = (xxhash64("label") if by_label else lit(0)).alias("stratum")
    sizes_df = pin(
        keyed_df.select("draw", stratum, length("text").alias("size")).distinct()
    )
    strata_df = pin(frames.coalesce_by_row_count(sizes_df).groupBy("stratum").count())
    if (num_strata := max(frames.row_count(strata_df), 1)) > config.max_rows:
        raise ValueError(
            f"A sample of {config.max_rows:,} rows cannot hold {num_strata:,} labels."
        )

    max_rows = config.max_rows // num_strata
    max_bytes = config.max_bytes // num_strata
    candidates_df = sizes_df.join(broadcast(strata_df), "stratum").filter(
        f"draw * count < {2 * max_rows + 50}"
    )
    size_penalty = when(
        col("size") > config.long_text_share * max_bytes, col("size")
    ).otherwise(0)
    running_window = (
        Window.partitionBy("stratum")
        .orderBy(size_penalty, "draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_rows = count("*").over(running_window)
    running_bytes = F.sum("size").over(running_window)
    selected_df = candidates_df.withColumn(
        "fits",
        (running_rows == 1) | (running_rows <= max_rows) & (running_bytes <= max_bytes),
    ).filter("fits")
    sample = (
        keyed_df.join(broadcast(selected_df), "draw", "left_semi")
        .distinct()
        .toArrow()
        .sort_by("draw")
    )
    return sample["text"].to_pylist(), sample["label"].to_pylist()


def minimise_adamw(
    weights: Weights,
    gradient_fn: Callable[[], Weights],
    config: TrainingConfig,
    weight_decay: float = 0.01,
) -> None:
    """Update ``weights`` in place using Adam with decoupled weight decay. ``gradient_fn`` uses a new batch per call."""
    first_moments, second_moments = (
        {name: np.zeros_like(value) for name, value in weights.items()}
        for _ in range(2)
    )
    for step in range(1, config.steps + 1):
        learning_rate = config.learning_rate * (1 - (step - 1) / config.steps)
        for name, gradient in gradient_fn().items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.001 * (gradient**2 - second_moments[name])
            direction = (
                first_moments[name]
                / (1 - 0.9**step)
                / (np.sqrt(second_moments[name] / (1 - 0.999**step)) + 1e-8)
            )
            weights[name] -= learning_rate * (direction + weight_decay * weights[name])


def init_weights(rng: np.random.Generator, scale: float, *shape: int) -> np.ndarray:
    """Return normally distributed initial weights."""
    return (scale * rng.standard_normal(shape)).astype(np.float32)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return (1 + np.tanh(values / 2)) / 2
