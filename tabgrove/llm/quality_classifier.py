"""Quality classifier using attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Each document is a bag of passages, labelled only at the bag level. The model encodes each passage, pools the
encodings with gated attention, and scores the pooled vector.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast

from tabgrove.llm.batches import (
    PADDING_BYTE,
    batch_by_size,
    to_byte_windows,
    concat_ranges,
)
from tabgrove.llm.learning import (
    TrainingConfig,
    Weights,
    collect_sample,
    minimise_adamw,
    init_weights,
    sigmoid,
)
from tabgrove.llm.text import encode_utf8

PASSAGE_BYTES = 512
HIDDEN, ATTENTION = 32, 16
BATCH_BYTES = 128 << 10

# Byte classes. Unlisted bytes, mostly symbols, share one additional class.
_ASCII_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    " \t",
    "\n\r",
    ".,;:'\"()-",
    "!?",
)
_BYTE_CLASSES = (
    *map(str.encode, _ASCII_CLASSES),
    range(128, PADDING_BYTE),
    [PADDING_BYTE],
)
_BYTE_TO_CLASS = np.array(
    [
        sum(i for i, members in enumerate(_BYTE_CLASSES, 1) if byte in members)
        for byte in range(256)
    ],
    np.uint8,
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1

NUM_FEATURES = PADDING_BYTE + _NUM_BYTE_CLASSES**2 + 3


def passage_features(passages: np.ndarray) -> np.ndarray:
    """Compute per-passage features: byte and byte-class bigram frequencies, 4-gram repetition, and length."""
    byte_counts = _counts_by_row(passages, 256)[:, :PADDING_BYTE]
    classes = _BYTE_TO_CLASS.take(passages)
    bigram_counts = _counts_by_row(
        classes[:, :-1] * np.uint8(_NUM_BYTE_CLASSES) + classes[:, 1:],
        _NUM_BYTE_CLASSES**2,
    )
    bigram_counts[:, -1] = 0
    length = byte_counts.sum(axis=1, keepdims=True)

    ngrams = np.sort(
        np.ndarray(
            (len(passages), PASSAGE_BYTES - 3),
            np.uint32,
            passages,
            strides=(PASSAGE_BYTES, 1),
        )
    )
    num_distinct = np.count_nonzero(
        ngrams[:, 1:] != ngrams[:, :-1], axis=1, keepdims=True
    )
    counts = np.hstack(
        [byte_counts, bigram_counts, length - num_distinct], dtype=np.float32
    )
    length_features = length / PASSAGE_BYTES, np.log1p(length) / np.log1p(PASSAGE_BYTES)
    return np.hstack(
        [np.sqrt(counts / length.clip(min=1)), *length_features], dtype=np.float32
    )


class _ForwardPass(NamedTuple):
    """Activations from a forward pass. ``pooled`` and ``scores`` are per bag; the other fields are per passage."""

    hidden: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted quality classifier. Model size is independent of the training data."""

    centre: np.ndarray
    weights: Weights

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for each text. Null is scored as empty text (a single empty passage).

        Texts are not truncated, so scoring a very long text uses about 20 times its size in memory.
        """

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            batches = batch_by_size((text.as_py() for text in texts), BATCH_BYTES)
            return pa.array(np.concatenate([np.zeros(0), *map(self.scores, batches)]))

        return quality_score(encode_utf8(text))

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text, in float64 to minimize batch-dependent rounding."""
        features, bag_offsets = _featurize_bags(texts)
        return self._forward(features.astype(float) - self.centre, bag_offsets).scores

    def attention(self, text: bytes) -> np.ndarray:
        """Return the attention weight of each ``PASSAGE_BYTES``-byte passage of a text."""
        features, bag_offsets = _featurize_bags([text])
        return self._forward(features - self.centre, bag_offsets).attention

    def gradients(
        self, features: np.ndarray, bag_offsets: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute gradients of the mean cross-entropy. ``bag_offsets`` holds each bag's first row in ``features``."""
        w, inputs = self.weights, features - self.centre
        hidden, signal, gate, attention, pooled, scores = self._forward(
            inputs, bag_offsets
        )
        bag_sizes = np.diff(bag_offsets, append=len(features))
        errors = (scores - labels) / len(labels)
        d_pooled = errors.repeat(bag_sizes)[:, None] * w["output"]
        d_logits = attention * (
            d_pooled * (hidden - pooled.repeat(bag_sizes, axis=0))
        ).sum(axis=1)
        d_gated = d_logits[:, None] * w["attention"]
        d_signal = d_gated * gate * (1 - signal**2)
        d_gate = d_gated * signal * gate * (1 - gate)
        d_hidden = (
            attention[:, None] * d_pooled
            + d_signal @ w["signal"].T
            + d_gate @ w["gate"].T
        )
        d_encoded = d_hidden * (1 - hidden**2)
        return {
            "encoder": inputs.T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "signal": hidden.T @ d_signal,
            "gate": hidden.T @ d_gate,
            "attention": d_logits @ (signal * gate),
            "output": errors @ pooled,
            "output_bias": errors.sum(keepdims=True),
        }

    def _forward(self, inputs: np.ndarray, bag_offsets: np.ndarray) -> _ForwardPass:
        w = self.weights
        bag_sizes = np.diff(bag_offsets, append=len(inputs))
        hidden = np.tanh(inputs @ w["encoder"] + w["encoder_bias"])
        signal = np.tanh(hidden @ w["signal"])
        gate = sigmoid(hidden @ w["gate"])
        logits = (signal * gate) @ w["attention"]
        exp_logits = np.exp(
            logits - np.maximum.reduceat(logits, bag_offsets).repeat(bag_sizes)
        )
        attention = exp_logits / np.add.reduceat(exp_logits, bag_offsets).repeat(
            bag_sizes
        )
        pooled = np.add.reduceat(attention[:, None] * hidden, bag_offsets)
        return _ForwardPass(
            hidden,
            signal,
            gate,
            attention,
            pooled,
            sigmoid(pooled @ w["output"] + w["output_bias"]),
        )


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityClassifier:
    """Fit a classifier on a bounded sample of the documents that have a ``label`` of 0 or 1 in ``labels``.

    Other labels and null IDs are ignored, and duplicate label rows count once. With no training examples, every text
    scores 0.5.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)").select(
        "doc_id", "label"
    )
    sampled_labels = (
        valid_labels.orderBy(config.draw("doc_id"), "label")
        .limit(config.max_rows)
        .distinct()
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return train_quality_classifier(*collect_sample(examples, config), config)


def train_quality_classifier(
    texts: Sequence[bytes], labels: Sequence[int], config: TrainingConfig
) -> QualityClassifier:
    """Train the network on in-memory texts."""
    rng = np.random.default_rng(config.seed)
    features, bag_offsets = _featurize_bags(texts or [b""])
    weights = {
        "encoder": init_weights(rng, 0.3, NUM_FEATURES, HIDDEN),
        "encoder_bias": np.zeros(HIDDEN, np.float32),
        "signal": init_weights(rng, 0.2, HIDDEN, ATTENTION),
        "gate": init_weights(rng, 0.2, HIDDEN, ATTENTION),
        "attention": init_weights(rng, 0.2, ATTENTION),
        "output": np.zeros(HIDDEN, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }
    model = QualityClassifier(features.mean(axis=0), weights)
    bag_sizes = np.diff(bag_offsets, append=len(features))
    targets = np.array(labels, np.float32)

    def compute_batch_gradients() -> Weights:
        bag_ids = rng.integers(len(texts), size=config.batch_size)
        passage_ids = concat_ranges(bag_offsets[bag_ids], bag_sizes[bag_ids])
        return model.gradients(
            features[passage_ids],
            bag_sizes[bag_ids].cumsum() - bag_sizes[bag_ids],
            targets[bag_ids],
        )

    if texts:
        minimise_adamw(weights, compute_batch_gradients, config)
    return model


def _featurize_bags(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the passage feature matrix and the row offset of each text's first passage."""
    passages, bag_offsets = to_byte_windows(texts, PASSAGE_BYTES)
    batches = np.array_split(passages, -(-passages.size // BATCH_BYTES))
    return np.concatenate([passage_features(batch) for batch in batches]), bag_offsets


def _counts_by_row(values: np.ndarray, num_bins: int) -> np.ndarray:
    flat_indices = values + np.arange(len(values))[:, None] * num_bins
    return np.bincount(flat_indices.ravel(), minlength=len(values) * num_bins).reshape(
        -1, num_bins
    )
