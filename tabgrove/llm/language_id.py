"""Language identification with a byte-level convolutional network.

Filters of several widths are convolved over a window of bytes, max pooling keeps each filter's highest activation,
and a softmax layer predicts the language. Each document is split into consecutive windows, and their probabilities
are averaged, weighted by window length.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, regexp_like, struct, when

from tabgrove.llm.batches import PADDING_BYTE, batch_by_size, to_byte_windows
from tabgrove.llm.learning import (
    TrainingConfig,
    Weights,
    collect_sample,
    minimise_adamw,
    init_weights,
)
from tabgrove.llm.text import encode_utf8

UNDETERMINED_LANGUAGE = "und"
LETTER_PATTERN = r"\p{L}"

WINDOW_BYTES = 64
FILTER_WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 16
BATCH_BYTES = 1 << 20
# Small enough for the activations of one batch of windows to fit in the CPU cache.
WINDOWS_AT_ONCE = 64


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted network. ``weights["filters{w}"]`` holds the width-``w`` filters, shaped (offsets, bytes, filters)."""

    languages: tuple[str, ...]
    weights: Weights

    def predict(self, text: Column | str) -> Column:
        """Return a struct with the most likely ``lang`` of each full text and its probability, ``score``.

        A text that is null or has no letters gets ``UNDETERMINED_LANGUAGE`` and a score of 0. Ties go to the first
        language in code point order. A very long text needs a few times its size in memory.
        """

        @arrow_udf("struct<lang: string, score: double>")
        def predict_language(texts: pa.Array) -> pa.Array:
            batches = batch_by_size((text.as_py() for text in texts), BATCH_BYTES)
            probs = np.concatenate(
                [np.zeros((0, len(self.languages))), *map(self.probabilities, batches)]
            )
            predictions = pa.array(self.languages).take(probs.argmax(axis=1))
            return pa.StructArray.from_arrays(
                [predictions, probs.max(axis=1)], ["lang", "score"]
            )

        undetermined = struct(
            lit(UNDETERMINED_LANGUAGE).alias("lang"), lit(0.0).alias("score")
        )
        if not self.languages:
            return undetermined
        return when(
            regexp_like(text, lit(LETTER_PATTERN)), predict_language(encode_utf8(text))
        ).otherwise(undetermined)

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return language probabilities with shape (texts, languages)."""
        windows, text_offsets = to_byte_windows(texts, WINDOW_BYTES)
        batches = (
            windows[start : start + WINDOWS_AT_ONCE]
            for start in range(0, len(windows), WINDOWS_AT_ONCE)
        )
        pooled = np.vstack(
            [
                np.hstack(
                    [activation.max(axis=0) for activation in self._responses(batch)]
                )
                for batch in batches
            ]
        )
        lengths = np.count_nonzero(windows != PADDING_BYTE, axis=1, keepdims=True).clip(
            min=1
        )
        weighted_sums = np.add.reduceat(
            self._softmax(pooled.astype(float)) * lengths, text_offsets
        )
        return weighted_sums / weighted_sums.sum(axis=1, keepdims=True)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> Weights:
        """Compute mean cross-entropy gradients for a batch. Each filter gets gradient only at its argmax position."""
        activations = self._responses(windows)
        pooled = np.hstack([activation.max(axis=0) for activation in activations])
        d_logits = self._softmax(pooled)
        d_logits[np.arange(len(labels)), labels] -= 1
        d_logits /= len(labels)
        grads = {
            "output": pooled.clip(min=0).T @ d_logits,
            "output_bias": d_logits.sum(axis=0),
        }

        d_pooled = np.hsplit(
            d_logits @ self.weights["output"].T * (pooled > 0), len(FILTER_WIDTHS)
        )
        for width, activation, gradient in zip(
            FILTER_WIDTHS, activations, d_pooled, strict=True
        ):
            offsets = np.arange(width)[:, None, None]
            argmax_bytes = windows[
                np.arange(len(windows))[:, None], activation.argmax(axis=0) + offsets
            ]
            grads[f"filters{width}"] = np.zeros_like(self.weights[f"filters{width}"])
            np.add.at(
                grads[f"filters{width}"],
                (offsets, argmax_bytes, np.arange(gradient.shape[1])),
                gradient[None],
            )
        return grads

    def _responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return the activations for each filter width, with shape (positions, windows, filters).

        With one-hot byte inputs, the convolution reduces to a sum of table lookups.
        """
        bytes_by_position = windows.T.astype(np.intp, order="C")
        activations = []
        for width in FILTER_WIDTHS:
            filters = self.weights[f"filters{width}"]
            num_positions = WINDOW_BYTES - width + 1
            activations.append(
                filters[0].take(bytes_by_position[:num_positions], axis=0)
            )
            for offset in range(1, width):
                activations[-1] += filters[offset].take(
                    bytes_by_position[offset : offset + num_positions], axis=0
                )
        return activations

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = (
            pooled.clip(min=0) @ self.weights["output"] + self.weights["output_bias"]
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_language_identifier(
    docs_df: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    filters_per_width: int = FILTERS_PER_WIDTH,
) -> LanguageIdentifier:
    """Fit a model to predict ``lang`` from ``text``, on a sample with equal row and byte limits for each language.

    Rows with a null language or no letters are skipped, and duplicate rows count once; ids may be null or non-unique.
    If no rows remain, the model predicts ``UNDETERMINED_LANGUAGE`` for every text.
    """
    labelled_df = docs_df.filter("lang IS NOT NULL").selectExpr(
        "doc_id", "text", "string(lang) AS label"
    )
    texts, labels = collect_sample(
        labelled_df.filter(col("text").rlike(LETTER_PATTERN)), config, by_label=True
    )
    return train_language_identifier(texts, labels, config, filters_per_width)


def train_language_identifier(
    texts: Sequence[bytes],
    labels: Sequence[str],
    config: TrainingConfig,
    filters_per_width: int = FILTERS_PER_WIDTH,
) -> LanguageIdentifier:
    """Train the network on windows cropped at random from in-memory texts."""
    if not texts:
        return LanguageIdentifier((), {})
    rng = np.random.default_rng(config.seed)
    languages, targets = np.unique(np.array(labels, object), return_inverse=True)
    weights = {
        f"filters{width}": init_weights(rng, 0.1, width, 256, filters_per_width)
        for width in FILTER_WIDTHS
    }
    weights["output"] = init_weights(
        rng, 0.1, len(FILTER_WIDTHS) * filters_per_width, len(languages)
    )
    weights["output_bias"] = np.zeros(len(languages), np.float32)
    model = LanguageIdentifier(tuple(languages), weights)
    lengths = np.array([len(text) for text in texts])
    # Sample each language in proportion to the square root of its text count to reduce class imbalance.
    cumulative_weights = np.cumsum(np.bincount(targets)[targets] ** -0.5)

    def compute_batch_gradients() -> Weights:
        batch_indices = cumulative_weights.searchsorted(
            rng.random(config.batch_size) * cumulative_weights[-1]
        )
        # Truncate about one window in four to simulate short texts and the ends of long ones.
        widths = rng.integers(1, 4 * WINDOW_BYTES, len(batch_indices)).clip(
            max=WINDOW_BYTES
        )
        starts = rng.integers(
            (lengths[batch_indices] - widths).clip(min=0), endpoint=True
        )
        crops = [
            texts[index][start : start + width]
            for index, start, width in zip(batch_indices, starts, widths, strict=True)
        ]
        return model.gradients(
            to_byte_windows(crops, WINDOW_BYTES)[0], targets[batch_indices]
        )

    minimise_adamw(weights, compute_batch_gradients, config)
    return model
