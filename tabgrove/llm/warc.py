"""Read and write web archive files (WARC 1.1, ISO 28500) as DataFrames with one row per record.

A record consists of a ``header`` (the version line and named fields, as text) and a content ``block``.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    isnull,
    lit,
    raise_error,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tabgrove.llm.batches import batch_by_size

VERSION = "WARC/1.1"
BLANK_LINE = "\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"
BATCH_BYTES = 4 << 20
_DECOMPRESS_CHUNK_BYTES = 1 << 16
_SCAN_COLUMN_TYPES = {
    "file": "string",
    "offset": "int64",
    "header": "string",
    "block": "binary",
    "damage": "string",
}

_FIELD_PATTERN = re.compile(r"^([^:\s]+)[ \t]*:[ \t]*(.*)", re.MULTILINE)
_LINE_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")

HeaderFields = list[tuple[str, str]]


def parse_fields(header: str) -> HeaderFields:
    """Parse a WARC or HTTP header into name-value pairs, keeping order and duplicates and joining folded lines."""
    return [
        (name, value.strip())
        for name, value in _FIELD_PATTERN.findall(_LINE_FOLD_PATTERN.sub(" ", header))
    ]


def fields_to_dict(fields: HeaderFields) -> dict[str, str]:
    """Map each lowercased field name to its first value."""
    return {name.lower(): value for name, value in reversed(fields)}


def format_header(fields: Sequence[tuple[str, str | None]]) -> str:
    """Format a record header, omitting fields whose value is None."""
    return "\r\n".join(
        [VERSION, *(f"{name}: {value}" for name, value in fields if value is not None)]
    )


def labelled_digest(data: bytes) -> str:
    """Return the conventional WARC digest: Base32-encoded SHA-1 with a ``sha1:`` prefix."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def verify_digest(digest: str | None, data: bytes) -> bool | None:
    """Check a hex or Base32 digest against ``data``. Return None if it is missing or its algorithm is unsupported."""
    algorithm, _, expected = (digest or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    return expected == actual.hex() or expected.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


class ScannedRecord(NamedTuple):
    """A parsed record, or an error in ``damage``. ``offset`` is the file offset of the record or its gzip member."""

    offset: int
    header: str | None
    block: bytes | None
    damage: str | None = None


def scan_records(content: bytes) -> Iterator[ScannedRecord]:
    """Yield the records of a file that is uncompressed, gzipped as a whole or gzipped per record.

    After a corrupt record, scanning resumes at the next version line, or at the next gzip member if decompression
    failed.
    """
    gzip_reader = _GzipMemberReader(content) if content.startswith(GZIP_MAGIC) else None
    stream = (
        io.BufferedReader(gzip_reader, _DECOMPRESS_CHUNK_BYTES)
        if gzip_reader
        else io.BytesIO(content)
    )
    is_resyncing = False
    while True:
        try:
            if not (line := stream.readline()):
                return
            offset = gzip_reader.member if gzip_reader else stream.tell() - len(line)
            if line.startswith(b"WARC/") or line.strip() and not is_resyncing:
                record = _read_record(offset, line, stream)
                is_resyncing = bool(record.damage)
                yield record
        except zlib.error as error:
            yield ScannedRecord(
                gzip_reader.member,
                None,
                None,
                f"The compressed data is broken: {error}",
            )
            is_resyncing = True
            gzip_reader.skip_member()


def scan_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC files as ``ScannedRecord`` rows with a ``file`` column. Each task holds one file at a time."""

    def scan_partition(partition: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (
            (name.as_py(), content.as_py())
            for batch in partition
            for name, content in zip(*batch.columns)
        )
        records = (
            (name, *record)
            for name, content in files
            for record in scan_records(content)
        )
        for rows in batch_by_size(
            records, BATCH_BYTES, lambda row: sum(len(value or "") for value in row[2:])
        ):
            yield pa.record_batch(list(zip(*rows)), pa.schema(_SCAN_COLUMN_TYPES))

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(
        scan_partition, from_arrow_schema(pa.schema(_SCAN_COLUMN_TYPES))
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``header`` and ``block`` of each record at ``path``. Unlike ``scan_warc``, fail on corrupt records."""
    corruption_error = raise_error(
        format_string("%s, offset %d: %s", "file", "offset", "damage")
    )
    header = (
        when(isnull("damage"), col("header"))
        .otherwise(corruption_error)
        .alias("header")
    )
    return scan_warc(spark, path).select(header, "block")


def write_warc(
    records: DataFrame,
    path: str,
    compression: str = "gzip",
    records_per_file: int = 10_000,
) -> None:
    """Write records to a new directory of WARC files, using Spark's writer so task retries leave no partial output.

    Null blocks are written as empty, and rows with a null header are skipped.
    """
    # Casting binary to string preserves the bytes, and the text writer outputs them unchanged.
    record = concat(
        "header", lit(BLANK_LINE), coalesce(col("block").cast("string"), lit(""))
    )
    writer = (
        records.where("header IS NOT NULL")
        .select(record)
        .write.option("maxRecordsPerFile", records_per_file)
    )
    writer.text(path, compression=compression, lineSep=BLANK_LINE)


def _read_record(offset: int, first_line: bytes, stream: BinaryIO) -> ScannedRecord:
    if not first_line.startswith(b"WARC/"):
        return ScannedRecord(
            offset, None, None, f"No record begins here: {first_line[:80]!r}"
        )
    lines = [first_line]
    while (line := stream.readline()).strip():
        lines.append(line)
    header = b"".join(lines).decode(errors="replace").rstrip("\r\n")
    length = fields_to_dict(parse_fields(header)).get("content-length", "")
    if not re.fullmatch("[0-9]{1,10}", length) or int(length) >= 2**31:
        return ScannedRecord(
            offset, header, None, "The record states no usable length."
        )
    block = stream.read(int(length))
    if len(block) < int(length) or stream.readline().strip():
        return ScannedRecord(
            offset,
            header,
            None,
            "The record is cut short, or not of its stated length.",
        )
    return ScannedRecord(offset, header, block)


class _GzipMemberReader(io.RawIOBase):
    """Streams the decompressed bytes of concatenated gzip members. ``member`` is the current member's offset."""

    def __init__(self, content: bytes) -> None:
        self._content = content
        self._start(0)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while self.member < len(self._content):
            if self._inflater.eof:
                self._start(self._position - len(self._inflater.unused_data))
                continue
            if not (compressed := self._inflater.unconsumed_tail):
                compressed = self._content[
                    self._position : self._position + _DECOMPRESS_CHUNK_BYTES
                ]
                self._position += len(compressed)
            if decompressed := self._inflater.decompress(compressed, len(buffer)):
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
            if not (compressed or self._inflater.eof):
                raise zlib.error("the file is cut short")
        return 0

    def skip_member(self) -> None:
        """Skip to the next gzip member, or to the end of the file if there is none."""
        next_offset = self._content.find(
            GZIP_MAGIC + bytes([zlib.DEFLATED]), self.member + 1
        )
        self._start(next_offset if next_offset >= 0 else len(self._content))

    def _start(self, offset: int) -> None:
        self.member, self._position, self._inflater = (
            offset,
            offset,
            zlib.decompressobj(zlib.MAX_WBITS | 16),
        )
