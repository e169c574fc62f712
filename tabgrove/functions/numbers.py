"""Numeric column expressions for weighted sums, exact rounding, hashing and binning."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    expr,
    greatest,
    least,
    lit,
    pmod,
    try_divide,
    xxhash64,
)


def linear_combination(weights: Mapping[str, float], constant: float = 0) -> Column:
    """Return ``constant`` plus the weighted sum of the named columns, or null if any column is null."""
    return sum((col(name) * weight for name, weight in weights.items()), lit(constant))


def divide_half_even(dividend: Column, divisor: Column) -> Column:
    """Divide an integer by a positive integer using exact arithmetic, rounding half to even."""
    remainder = pmod(dividend, divisor)
    quotient = call_function("div", dividend - remainder, divisor)
    return quotient + (remainder * 2 + pmod(quotient, lit(2)) > divisor).cast("int")


def seeded_hash(seed: int, *key_cols: Column | str) -> Column:
    """Return a 64-bit pseudorandom value that depends only on the seed and key, so it is stable across task retries."""
    return xxhash64(lit(seed), *key_cols)


def log_scale_bucket(col_name: str, buckets_per_doubling: int) -> Column:
    """Map finite values to ascending log-scale bucket ids, with ``buckets_per_doubling`` buckets per power of two.

    The boundaries require no scan of the data, and the range of a double bounds the number of buckets.
    """
    exponent = f"coalesce(log2(abs(`{col_name}`)) + 1100, 0)"
    return expr(
        f"coalesce(bigint(signum(`{col_name}`) * {exponent} * {buckets_per_doubling}), 0)"
    )


@dataclass(frozen=True)
class EqualWidthBins:
    """``count`` equal-width, right-closed bins numbered from 1. The first bin also includes ``low``."""

    low: Column
    high: Column
    count: int

    def number(self, value: Column) -> Column:
        """Return the bin number of a non-null value. All values fall in bin 1 if the range has zero width."""
        raw_bin = ceil(
            try_divide((value - self.low) * self.count, self.high - self.low)
        )
        return least(greatest(raw_bin, lit(1)), lit(self.count)).cast("int")

    def edges(self, bin_number: Column) -> dict[str, Column]:
        """Return the ``bin_low`` and ``bin_high`` columns for a bin."""
        span = self.high - self.low
        return {
            "bin_low": self.low + span * (bin_number - 1) / self.count,
            "bin_high": self.low + span * bin_number / self.count,
        }
