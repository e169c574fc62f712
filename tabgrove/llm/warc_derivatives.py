"""Build metadata and plain-text conversion records from WARC response records.

Both reference their source response in ``WARC-Refers-To`` and copy its target URI and date. The metadata record also
stores all of the response's WARC and HTTP headers, including its digests, and references the conversion record.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tabgrove.llm.batches import batch_by_size
from tabgrove.llm.warc import (
    BATCH_BYTES,
    fields_to_dict,
    verify_digest,
    format_header,
    labelled_digest,
    parse_fields,
)
from tabgrove.llm.web_content import (
    MAX_TEXT_CHARS,
    UnreadableResponseError,
    parse_response,
    dechunk_body,
    read_page,
)

# Fallback date for derived records whose source response has none.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}


class Derivative(NamedTuple):
    """A derived record. ``header`` and ``block`` hold the full record; the other fields expose commonly used values."""

    record_id: str
    warc_type: str
    refers_to: str | None
    target_uri: str | None
    block_digest: str
    source_digest: str
    source_intact: bool | None
    status: str
    header: str
    block: bytes


_COLUMN_TYPES = dict.fromkeys(Derivative._fields, "string") | {
    "source_intact": "boolean",
    "block": "binary",
}


def build_derivatives(
    records: DataFrame, max_text_chars: int = MAX_TEXT_CHARS
) -> DataFrame:
    """Build a ``metadata`` record for each response in ``records``, plus a ``conversion`` record if it contains text.

    The output schema follows ``Derivative``. ``source_digest`` is the response's declared payload digest, or a computed
    one if it has none. ``source_intact`` indicates whether the declared digests match, and is null if there are none.
    ``status`` is either ``converted`` or the failure reason from ``web_content.UnreadableResponseError``. A page of any
    size is converted as long as its text, and the markup of any single line, stay within ``max_text_chars``.

    Corrupt records reported by ``warc.scan_warc`` are quarantined as metadata records with status ``damaged_record``,
    which give the file, offset and kind of corruption.

    Other record types and rows without a header are skipped. Null blocks are treated as empty, and an empty page
    converts to empty text. Record ids are derived deterministically from the response, so reruns are reproducible and
    duplicate rows produce duplicate records. Empty input produces empty output.
    """

    def convert_partition(
        partition: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sources = (record for batch in partition for record in batch.to_pylist())
        derived = (
            row
            for record in sources
            for row in derive_records(**record, max_text_chars=max_text_chars)
        )
        schema = pa.schema(
            {
                name: pa.type_for_alias(type_name)
                for name, type_name in _COLUMN_TYPES.items()
            }
        )
        for rows in batch_by_size(
            derived, BATCH_BYTES, lambda row: len(row.header) + len(row.block)
        ):
            yield pa.record_batch(list(zip(*rows)), schema)

    has_scan_columns = {"file", "offset", "damage"} <= set(records.columns)
    damage_sql = (
        "nvl2(damage, struct(file, offset, damage AS kind), NULL)"
        if has_scan_columns
        else "string(NULL)"
    )
    sources = records.selectExpr(
        "nvl(header, '') AS header",
        "nvl(block, X'') AS block",
        f"{damage_sql} AS damage",
    )
    return sources.mapInArrow(
        convert_partition, ", ".join(map(" ".join, _COLUMN_TYPES.items()))
    )


def derive_records(
    header: str,
    block: bytes,
    damage: dict | None = None,
    max_text_chars: int = MAX_TEXT_CHARS,
) -> list[Derivative]:
    """Return the metadata and conversion records, if any, derived from a single WARC record."""
    fields = parse_fields(header)
    source_fields = fields_to_dict(fields)
    if source_fields.get("warc-type", "").lower() != "response" and not damage:
        return []
    response = parse_response(block)
    try:
        page, status = (
            (None, "damaged_record")
            if damage
            else (read_page(response, max_text_chars), "converted")
        )
    except UnreadableResponseError as error:
        page, status = None, str(error)

    payload = dechunk_body(response)
    declared_digest = source_fields.get("warc-payload-digest")
    # Crawlers disagree on whether the payload of a chunked response includes the framing.
    payload_matches = verify_digest(declared_digest, payload) or verify_digest(
        declared_digest, response.body
    )
    digest_checks = {
        verify_digest(source_fields.get("warc-block-digest"), block),
        payload_matches,
    } - {None}
    is_intact = min(digest_checks, default=None)
    source_digest = declared_digest or labelled_digest(payload)
    refers_to, target_uri, date = (
        source_fields.get(name)
        for name in ("warc-record-id", "warc-target-uri", "warc-date")
    )

    def build_record(
        warc_type: str, content: bytes, concurrent_to: Derivative | None = None
    ) -> Derivative:
        record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_type} {source_digest} {damage or header}').urn}>"
        digest = labelled_digest(content)
        header_fields = (
            ("WARC-Type", warc_type),
            ("WARC-Record-ID", record_id),
            ("WARC-Date", date or UNKNOWN_DATE),
            ("WARC-Target-URI", target_uri),
            ("WARC-Refers-To", refers_to),
            ("WARC-Concurrent-To", concurrent_to and concurrent_to.record_id),
            ("WARC-Block-Digest", digest),
            ("Content-Type", CONTENT_TYPES[warc_type]),
            ("Content-Length", str(len(content))),
        )
        summary = (
            record_id,
            warc_type,
            refers_to,
            target_uri,
            digest,
            source_digest,
            is_intact,
            status,
        )
        return Derivative(*summary, format_header(header_fields), content)

    conversion = page and build_record("conversion", page.text.encode(errors="replace"))
    metadata = {
        "status": status,
        "damage": damage,
        "warc_headers": fields,
        "http_status": response.status_line,
        "http_headers": response.fields,
        "payload": {
            "length": len(payload),
            "digest": source_digest,
            "intact": is_intact,
        },
        "page": page
        and {
            "title": page.title,
            "links": page.links,
            "text_digest": conversion.block_digest,
        },
    }
    return [
        build_record("metadata", json.dumps(metadata).encode(), conversion),
        *filter(None, [conversion]),
    ]
