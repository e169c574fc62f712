"""Fitted forest model, with batch and streaming scoring and serialisation."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from tabgrove.models.binning import (
    Binning,
    Indicators,
    LevelBins,
    NumberBins,
    distinct_codes,
)
from tabgrove.models.formula import Formula
from tabgrove.models.settings import ForestSettings
from tabgrove.models.slabs import chunks
from tabgrove.models.trees import NODE_DTYPE, Trees

_ENCODERS_BY_NAME = {
    encoder.__name__: encoder for encoder in (NumberBins, LevelBins, Indicators)
}


@dataclass(frozen=True)
class Forest:
    """Fitted trees bundled with their feature encoders, so that they can score unencoded DataFrames."""

    formula: Formula
    settings: ForestSettings
    binning: Binning
    batches: tuple[Trees, ...]

    def total(self) -> Column:
        """Return the sum of the tree outputs. For a voting forest this is the number of votes for class 1."""

        @arrow_udf("double")
        def forest_total(*columns: pa.Array) -> pa.Array:
            return pa.array(self.totals(self.binning.encode(*columns)))

        return forest_total(*self.binning.arguments())

    def prediction(self) -> Column:
        """Return the mean tree output: a regression estimate, or the probability or vote share of class 1."""
        return self.total() / self.settings.trees

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the prediction as ``output_col``."""
        return df.withColumn(output_col, self.prediction())

    def classify(self, df: DataFrame) -> DataFrame:
        """Add ``votes`` (voting forests) or ``probability``, and the ``predicted`` class. Ties resolve to class 0."""
        if self.settings.vote:
            scored_df = df.withColumn("votes", self.total().cast("int"))
            is_positive = f"2 * votes > {self.settings.trees}"
        else:
            scored_df = df.withColumn("probability", self.prediction())
            is_positive = "probability > 0.5D"
        return scored_df.withColumn("predicted", expr(f"int({is_positive})"))

    def leaves(self) -> Column:
        """Return an array column with the row's leaf index in each tree."""

        @arrow_udf("array<bigint>")
        def forest_leaves(*columns: pa.Array) -> pa.Array:
            leaf_idx = self.leaf_matrix(self.binning.encode(*columns))
            return pa.FixedSizeListArray.from_arrays(
                leaf_idx.T.ravel(), len(leaf_idx)
            ).cast(pa.list_(pa.int64()))

        return forest_leaves(*self.binning.arguments())

    def leaf_matrix(self, codes: np.ndarray) -> np.ndarray:
        """Return leaf indices with shape (trees, rows), unique across the forest. Runs on executors."""
        offsets = np.cumsum([0, *(len(batch.nodes) for batch in self.batches[:-1])])
        return np.concatenate(
            [
                batch.leaves(codes) + offset
                for batch, offset in zip(self.batches, offsets, strict=True)
            ]
        )

    def outputs(self, batch: Trees, codes: np.ndarray) -> np.ndarray:
        """Return the output of each tree in ``batch`` for each row. Runs on executors."""
        return self.node_outputs(batch).take(batch.leaves(codes))

    def node_outputs(self, batch: Trees) -> np.ndarray:
        """Return the value that each node in ``batch`` predicts as a leaf."""
        means = batch.nodes["mean"]
        return (means > 0.5 if self.settings.vote else means).astype(float)

    def totals(self, codes: np.ndarray) -> np.ndarray:
        """Sum the tree outputs per row, scoring each distinct feature vector only once. Runs on executors."""
        unique_codes, inverse_idx = distinct_codes(codes)
        totals = np.zeros(len(unique_codes))
        for batch in self.batches:
            for chunk in chunks(len(unique_codes)):
                totals[chunk] += sum(self.outputs(batch, unique_codes[chunk]))
        return totals[inverse_idx]

    def limited_to(self, settings: ForestSettings) -> Forest:
        """Truncate to the forest that fewer trees, a lower depth or a larger minimum split size would produce.

        Sampling is seeded per tree and node, and splits are greedy, so that forest is a subset of this one.
        """
        batches, remaining_trees = [], settings.trees
        for batch in self.batches:
            if remaining_trees > 0:
                batches.append(
                    replace(batch, count=min(batch.count, remaining_trees)).keeping(
                        batch.may_split(settings)
                    )
                )
            remaining_trees -= batch.count
        return replace(self, settings=settings, batches=tuple(batches))

    def to_document(self) -> dict[str, Any]:
        """Serialise the forest to a dict, including its features, their fill values and bins, and every node."""
        return {
            "formula": asdict(self.formula),
            "settings": asdict(self.settings),
            "rows": self.binning.rows,
            "features": [
                [type(encoder).__name__, asdict(encoder)]
                for encoder in self.binning.coders
            ],
            "node_fields": NODE_DTYPE.names,
            "batches": [
                [batch.count, batch.nodes.tolist(), batch.bitsets.tobytes().hex()]
                for batch in self.batches
            ],
        }

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> Forest:
        """Deserialise a forest from the output of ``to_document``."""
        formula_kwargs = {
            name: tuple(v) if isinstance(v, list) else v
            for name, v in document["formula"].items()
        }
        binning = Binning(
            tuple(
                _ENCODERS_BY_NAME[class_name](**fields)
                for class_name, fields in document["features"]
            ),
            document["rows"],
        )
        batches = tuple(
            Trees(
                np.array(list(map(tuple, nodes)), NODE_DTYPE),
                count,
                np.frombuffer(bytes.fromhex(bitsets), np.uint8),
            )
            for count, nodes, bitsets in document["batches"]
        )
        return cls(
            Formula(**formula_kwargs),
            ForestSettings(**document["settings"]),
            binning,
            batches,
        )
