"""Skew-tolerant many-to-one left joins against a lookup table with one row per key.

Adaptive query execution does not split a skewed join whose other side comes directly from an aggregation, which
is the case whenever a group statistic is joined back to its rows. These joins therefore handle skew themselves.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    count,
    desc,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from tabgrove.operators.cleaning import drop_incomplete
from tabgrove.runtime import cached, pin

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 << 20
MAX_HOT_KEYS = 1_000

GROUP_ROWS_COLUMN = "group_rows"


def broadcast_if_small(df: DataFrame) -> DataFrame | None:
    """Return a materialised copy of ``df`` with a broadcast hint, or None if it exceeds the row or byte limit."""
    arrow_table = df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if (
        arrow_table.num_rows > MAX_BROADCAST_ROWS
        or arrow_table.nbytes > MAX_BROADCAST_BYTES
    ):
        return None
    return broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))


def join_small_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast join a lookup that is expected to be small, avoiding a shuffle of ``rows``.

    The size is checked eagerly, and a lookup that is too large falls back to ``join_large_lookup``.
    With no join keys, the lookup is a single row whose values are added to every row.
    """
    lookup_values = lookup.drop(GROUP_ROWS_COLUMN)
    if not keys:
        lookup_row = lookup_values.first()
        return rows.withColumns(
            {
                f.name: lit(lookup_row and lookup_row[f.name]).cast(f.dataType)
                for f in lookup_values.schema
            }
        )
    broadcast_df = broadcast_if_small(lookup_values)
    return (
        join_large_lookup(rows, lookup, keys)
        if broadcast_df is None
        else rows.join(broadcast_df, list(keys), "left")
    )


class SkewedLookup(NamedTuple):
    """A large lookup, stored as its ``MAX_HOT_KEYS`` most frequent keys (``hot``) and the full table (``cold``)."""

    keys: list[str]
    hot: DataFrame
    cold: DataFrame

    @classmethod
    def of(
        cls, lookup: DataFrame, keys: Sequence[str], rows: DataFrame | None = None
    ) -> SkewedLookup:
        """Build from ``lookup``, using its ``GROUP_ROWS_COLUMN`` for key frequencies or else counting them in ``rows``."""
        keys = list(keys)
        value_struct = struct(
            *(name for name in lookup.columns if name not in (*keys, GROUP_ROWS_COLUMN))
        )
        lookup = drop_incomplete(lookup, keys)
        if GROUP_ROWS_COLUMN in lookup.columns:
            # This filter makes the hot and cold branches read the same columns, so Spark computes the lookup once.
            lookup = lookup.filter(f"{GROUP_ROWS_COLUMN} >= 0")
            hot = _get_hot_keys(lookup, keys)
        else:
            key_counts = rows.groupBy(*keys).agg(count("*").alias(GROUP_ROWS_COLUMN))
            hot = lookup.join(
                broadcast(_get_hot_keys(key_counts, keys)), keys, "left_semi"
            )
        cold = lookup.select(
            *keys, xxhash64(*keys).alias("_route"), value_struct.alias("_cold")
        )
        return cls(keys, hot.select(*keys, value_struct.alias("_hot")), cold)

    @contextmanager
    def held(self) -> Iterator[SkewedLookup]:
        """Yield a copy for repeated joins, with ``hot`` materialised and ``cold`` partitioned, sorted and cached."""
        num_partitions = int(
            self.cold.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        partitioned = self.cold.repartition(
            num_partitions, *self.keys, "_route"
        ).sortWithinPartitions(*self.keys, "_route")
        with cached(partitioned):
            partitioned.count()
            yield SkewedLookup(self.keys, pin(self.hot), partitioned)


def join_large_lookup(
    rows: DataFrame, lookup: DataFrame | SkewedLookup, keys: Sequence[str]
) -> DataFrame:
    """Left join a lookup whose size grows with the data.

    The ``MAX_HOT_KEYS`` most frequent keys are resolved by a broadcast join. Their rows, and rows with a null key,
    are then salted to spread them across the shuffle join for the remaining keys, none of which can account for
    more than ``1 / MAX_HOT_KEYS`` of the rows.
    """
    keys, hot, cold = (
        lookup
        if isinstance(lookup, SkewedLookup)
        else SkewedLookup.of(lookup, keys, rows)
    )
    is_hot_or_null = expr(
        " OR ".join(["_hot IS NOT NULL", *(f"`{key}` IS NULL" for key in keys)])
    )
    salt = when(is_hot_or_null, xxhash64(*rows.columns)).otherwise(xxhash64(*keys))
    value_columns = cold.schema["_cold"].dataType.names
    return (
        rows.join(broadcast(hot), keys, "left")
        .withColumn("_route", salt)
        .join(cold, [*keys, "_route"], "left")
        .select(
            *rows.columns,
            *(
                expr(f"coalesce(_hot, _cold).`{name}` AS `{name}`")
                for name in value_columns
            ),
        )
    )


def _get_hot_keys(groups: DataFrame, keys: list[str]) -> DataFrame:
    return groups.orderBy(desc(GROUP_ROWS_COLUMN), *keys).limit(MAX_HOT_KEYS)
