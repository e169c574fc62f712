"""Specification of a model's label and feature columns."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Formula:
    """The label and feature columns of a model.

    Numeric nulls are imputed with the training mean and categorical nulls form their own level, so no row is dropped.

    Attributes:
        key: Columns that identify a row. They determine how often it is drawn in each bootstrap sample.
        classes: Number of label classes, indexed from 0; or 0 for regression.
        indicators: Whether trees dummy-encode each categorical feature (dropping the first level), rather than
            treating it as a single input that can be split into any two sets of levels.
        bins: Approximate number of tree bins per numeric feature. A feature with at most this many distinct values
            gets one bin per value.
    """

    label: str
    key: tuple[str, ...]
    numbers: tuple[str, ...] = ()
    categories: tuple[str, ...] = ()
    classes: int = 0
    indicators: bool = False
    bins: int = 32

    @property
    def features(self) -> tuple[str, ...]:
        return self.numbers + self.categories
