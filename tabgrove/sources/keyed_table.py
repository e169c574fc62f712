"""Versioned upserts on plain Parquet directories."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabgrove.operators.cleaning import get_latest_rows
from tabgrove.sources.outputs import (
    list_complete_dirs,
    empty_table,
    get_overwrite_writer,
)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as numbered versions.

    A delta version holds only the changed rows, so the cost of an upsert scales with its batch size. Every
    ``compact_every``-th version is a full snapshot, which bounds the number of deltas a reader must merge. A version
    becomes visible only once its write completes, so an interrupted write leaves the previous version readable and
    retrying it is idempotent. Cleanup of superseded versions is left to the storage retention policy.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    compact_every: int = 16

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if the table has never been written."""
        return max(self._versions(), default=-1) + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or its state prior to version ``before`` if given."""
        snapshot_path, *delta_paths = self._folders(before) or [None]
        if snapshot_path is None:
            return empty_table(self.spark, self.schema)
        snapshot_df = self.spark.read.schema(self.schema).parquet(snapshot_path)
        if not delta_paths:
            return snapshot_df
        changelog_df = self.spark.read.schema(
            f"{self.schema}, _version bigint, _deleted boolean"
        ).parquet(*delta_paths)
        return self._apply(
            snapshot_df, get_latest_rows(changelog_df, self.key, ["_version"])
        )

    def upsert(
        self, updates_df: DataFrame, version: int, deleted_keys: DataFrame | None = None
    ) -> None:
        """Write a version that upserts ``updates_df`` and deletes ``deleted_keys``. Keys must be unique across both."""
        changes_df = updates_df.withColumn("_deleted", lit(False))
        if deleted_keys is not None:
            changes_df = changes_df.unionByName(
                deleted_keys.withColumn("_deleted", lit(True)), allowMissingColumns=True
            )
        if 0 < len(self._folders(version)) < self.compact_every:
            output_df = changes_df.withColumn("_version", lit(version).cast("bigint"))
            version_type = "changes"
        else:
            output_df = self._apply(self.read(before=version), changes_df)
            version_type = "whole"
        folder = f"{self.path}/{version:010d}-{version_type}"
        get_overwrite_writer(output_df, folder).parquet(folder)

    def _apply(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        unchanged_df = base_df.join(
            changes_df.select(*self.key), list(self.key), "left_anti"
        )
        return (
            changes_df.filter("NOT _deleted")
            .select(*base_df.columns)
            .unionByName(unchanged_df)
        )

    def _versions(self) -> dict[int, str]:
        return {
            int(name.partition("-")[0]): name
            for name in list_complete_dirs(self.spark, self.path)
        }

    def _folders(self, before: int | None) -> list[str]:
        """Return the path of the latest snapshot, followed by the paths of its subsequent deltas."""
        names = [
            name
            for version, name in self._versions().items()
            if before is None or version < before
        ]
        snapshot_index = max(
            (i for i, name in enumerate(names) if name.endswith("whole")),
            default=len(names),
        )
        return [f"{self.path}/{name}" for name in names[snapshot_index:]]
