"""Tables that Python tasks read repeatedly, stored as Arrow IPC blobs (packs) that Spark moves without conversion."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tabgrove.models.slabs import iter_slabs

# Tasks process one pack at a time, so memory use is independent of partition size.
PACK_ROWS = 50_000
PACK, CONTENT = "_pack", "_content"
PACK_SCHEMA = f"{PACK} bigint, {CONTENT} binary"


class PackedTable(NamedTuple):
    """A ``table`` of packs with schema ``PACK_SCHEMA``, and the ``schema`` of the rows serialized in them."""

    table: DataFrame
    schema: StructType

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group_col: str,
        transform: Callable[[pa.Table], pa.Table] | None = None,
    ) -> PackedTable:
        """Serialize ``df`` into packs, using each pack's first ``group_col`` value as its ID.

        Partitions must contain complete groups and be sorted by ``group_col``. The optional ``transform`` is applied
        while packing, because a separate step would start a second Python worker per task.
        """

        def pack_partition(
            partition: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in iter_slabs(partition, group_col, PACK_ROWS):
                yield serialize_pack(
                    rows[group_col][0].as_py(), transform(rows) if transform else rows
                )

        return cls(df.mapInArrow(pack_partition, PACK_SCHEMA), df.schema)

    def changed(self, transform: Callable[..., pa.Table]) -> PackedTable:
        """Apply ``transform`` to each pack's rows, passing the values of any joined columns as extra arguments."""

        def transform_partition(
            partition: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in partition:
                for pack_id, content, *joined_values in zip(
                    *batch.columns, strict=True
                ):
                    yield serialize_pack(
                        pack_id.as_py(),
                        transform(_deserialize_pack(content), *joined_values),
                    )

        return self._replace(
            table=self.table.mapInArrow(transform_partition, PACK_SCHEMA)
        )

    def rows(
        self,
        select: Callable[[pa.Table], pa.Table] | None = None,
        schema: StructType | str | None = None,
    ) -> DataFrame:
        """Unpack to a DataFrame, optionally applying ``select`` to each pack with ``schema`` as the output schema."""
        return self.table.mapInArrow(
            lambda partition: unpacked(select, partition), schema or self.schema
        )


def serialize_pack(pack_id: int, table: pa.Table) -> pa.RecordBatch:
    """Serialize an Arrow table into a single LZ4-compressed pack. Runs inside a task."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return pa.record_batch({PACK: [pack_id], CONTENT: [sink.getvalue().to_pybytes()]})


def unpacked(
    select: Callable[[pa.Table], pa.Table] | None, partition: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Deserialize a partition's packs into record batches, applying ``select`` if given. Runs inside a task."""
    for table in (
        _deserialize_pack(content) for batch in partition for content in batch[CONTENT]
    ):
        yield from (select(table) if select else table).to_batches()


def _deserialize_pack(content: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(
        content.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
