"""Test WARC round trips and links from derived records to their source responses. All records are synthetic."""

import base64
import gzip
import hashlib
import json
import zlib
from html.parser import HTMLParser

import pandas as pd
import pytest

from tabgrove.llm import web_content
from tabgrove.llm.queries import archive_derivatives
from tabgrove.llm.warc import (
    fields_to_dict,
    format_header,
    parse_fields,
    read_warc,
    scan_records,
    write_warc,
)
from tabgrove.llm.warc_derivatives import build_derivatives, derive_records
from tabgrove.llm.web_content import parse_html
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import assert_same_rows

RECORDS_SCHEMA = "header string, block binary"
HTML_PAGE = (
    b'<!DOCTYPE html><title>A &amp; B</title><style>p{}</style><SCRIPT>x="</p>"</script><!-- <p>no -->'
    b"<p>One <b>bo</b>ld\n line<br>1 < 2<a title='a>b' HREF=\"/x?a=1&amp;b\">link</a></p>"
)


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def response(body, *http_fields, name="1", digest=None):
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_fields, "", ""]).encode() + body
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{name}>",
        "WARC-Date": "2020-02-03T04:05:06Z",
        "WARC-Target-URI": f"http://example.test/{name}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "WARC-Payload-Digest": digest or sha1(body),
        "Content-Length": len(block),
    }
    return format_header(fields.items()), block


def test_derivatives_reference_source_response_and_preserve_headers_and_digests():
    header, block = response(
        HTML_PAGE,
        "Content-Type: text/html",
        "Set-Cookie: a",
        "Set-Cookie: b,\r\n folded",
    )
    metadata, conversion = derive_records(header, block)
    assert conversion.block == b"A & B\nOne bold line\n1 < 2link"
    for record in (metadata, conversion):
        fields = fields_to_dict(parse_fields(record.header))
        assert fields["warc-refers-to"] == record.refers_to == "<urn:test:1>"
        assert (fields["warc-date"], fields["warc-target-uri"]) == (
            "2020-02-03T04:05:06Z",
            "http://example.test/1",
        )
        assert (fields["warc-block-digest"], int(fields["content-length"])) == (
            sha1(record.block),
            len(record.block),
        )
        assert (record.source_digest, record.source_intact) == (sha1(HTML_PAGE), True)
    assert (
        fields_to_dict(parse_fields(metadata.header))["warc-concurrent-to"]
        == conversion.record_id
        != metadata.record_id
    )

    content = json.loads(metadata.block)
    assert format_header(content["warc_headers"]) == header
    assert content["http_headers"][1:] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b, folded"],
    ]
    assert content["page"] == {
        "title": "A & B",
        "links": ["/x?a=1&b"],
        "text_digest": sha1(conversion.block),
    }


@pytest.mark.parametrize(
    ("body", "http_field", "text"),
    [
        (b"caf\xe9", "Content-Type: text/html; charset=ISO-8859-1", "café"),
        (b"<meta charset='cp1252'>\x80", "Content-Type: text/html", "€"),
        (
            b"a\xff",
            "Content-Type: text/html; charset=unheard-of",
            "a\N{REPLACEMENT CHARACTER}",
        ),
        (b"<b> stays", "Content-Type: text/plain", "<b> stays"),
        (b"3\r\n<p>\r\n2;note\r\nhi\r\n0\r\n\r\n", "Transfer-Encoding: chunked", "hi"),
        (gzip.compress(b"<p>hi", mtime=0), "Content-Encoding: gzip", "hi"),
        (
            gzip.compress(b"<p>h", mtime=0) + gzip.compress(b"i", mtime=0),
            "Content-Encoding: gzip",
            "hi",
        ),
        (zlib.compress(b"<p>hi"), "Content-Encoding: deflate", "hi"),
        (zlib.compress(b"<p>hi", wbits=-15), "Content-Encoding: deflate", "hi"),
        (b"", "Content-Type: text/html", ""),
        (
            b'<script src="a.js"/><p>kept<style>p{}</style>',
            "Content-Type: application/xhtml+xml",
            "kept",
        ),
        (
            b"<?xml version='1.0' encoding='latin-1'?><script />caf\xe9",
            "Content-Type: text/html",
            "café",
        ),
        (
            "<p>wide é".encode("utf-16"),
            "Content-Type: text/html; charset=latin-1",
            "wide é",
        ),
        ("\ufeff<p>wide é".encode("utf-16-be"), "Content-Type: text/html", "wide é"),
        (
            "<p>wide".encode("utf-16-le"),
            "Content-Type: text/html; charset=UTF-16",
            "wide",
        ),
        (b"<meta charset=utf-16>narrow", "Content-Type: text/html", "narrow"),
        (b"<meta charset=hex>plain", "Content-Type: text/html", "plain"),
        pytest.param(
            b"<link>" * 900 + b"<meta charset=koi8-r>\xc4\xc1",
            "Content-Type: text/html",
            "да",
            id="late",
        ),
    ],
)
def test_decodes_response_bodies(body, http_field, text):
    metadata, conversion = derive_records(*response(body, http_field))
    assert (metadata.warc_type, metadata.status, conversion.block.decode()) == (
        "metadata",
        "converted",
        text,
    )


@pytest.mark.parametrize(
    ("body", "http_field", "status"),
    [
        (
            gzip.compress(b"<p>hi", mtime=0)[:-9],
            "Content-Encoding: gzip",
            "damaged_encoding",
        ),
        (b"\x0b\x01\x80hi\x03", "Content-Encoding: br", "unsupported_encoding"),
        (b"\x89PNG", "Content-Type: image/png", "not_text"),
        (b"<p>eleven characters", "Content-Type: text/html", "too_large"),
    ],
)
def test_unconvertible_body_yields_only_metadata_with_failure_status(
    body, http_field, status
):
    [metadata] = derive_records(*response(body, http_field), max_text_chars=10)
    assert metadata.status == json.loads(metadata.block)["status"] == status


@pytest.mark.parametrize("piece_bytes", [1, 7, 64])
def test_conversion_is_independent_of_chunk_size(monkeypatch, piece_bytes):
    record = response(
        gzip.compress((HTML_PAGE + "<pre>é</pre>".encode()) * 5),
        "Content-Encoding: gzip",
    )
    expected = derive_records(*record)
    monkeypatch.setattr(web_content, "PIECE_BYTES", piece_bytes)
    assert derive_records(*record) == expected


def test_converts_page_that_decompresses_to_hundreds_of_megabytes():
    member = gzip.compress(b"<p>line<img src='" + b"x" * (1 << 20) + b"'>")
    _, conversion = derive_records(*response(member * 300, "Content-Encoding: gzip"))
    assert conversion.block == b"\n".join([b"line"] * 300)


def test_mismatched_digest_is_preserved_and_flagged():
    assert {
        record[5:7]
        for record in derive_records(*response(HTML_PAGE, digest=sha1(b"other")))
    } == {(sha1(b"other"), False)}


@pytest.mark.parametrize("opening", ["<a ", "<!--", "<script>", '<a b="', "<"])
def test_unclosed_markup_is_parsed_in_a_single_pass(opening):
    assert parse_html("text " + opening * 200_000).text.startswith("text")


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_source_and_derived_records_round_trip(spark, tmp_path, compression):
    binary = bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n"
    records = [
        response(HTML_PAGE),
        response(binary, "Content-Type: image/png", name="2"),
        response(EDGE_CASE_TEXTS[-1].encode()),
    ]
    write_warc(
        spark.createDataFrame([*records, (None, b"")], RECORDS_SCHEMA),
        f"{tmp_path}/crawl",
        compression,
    )
    crawl_df = read_warc(spark, f"{tmp_path}/crawl")
    assert_same_rows(crawl_df, records)
    write_warc(build_derivatives(crawl_df), f"{tmp_path}/derived", compression)
    assert_same_rows(
        read_warc(spark, f"{tmp_path}/derived"),
        [row[-2:] for record in records for row in derive_records(*record)],
    )


def serialize_record(record):
    return f"{record[0]}\r\n\r\n".encode() + record[1] + b"\r\n\r\n"


def test_reads_multi_member_gzip_and_strict_reader_rejects_truncated_file(
    spark, tmp_path
):
    records = [response(HTML_PAGE), response(b"", name="2")]
    members = [gzip.compress(serialize_record(record)) for record in records]
    assert list(scan_records(b"".join(members))) == [
        (0, *records[0], None),
        (len(members[0]), *records[1], None),
    ]
    (tmp_path / "cut.warc").write_bytes(serialize_record(records[0])[:-10])
    with pytest.raises(Exception, match="cut short"):
        read_warc(spark, str(tmp_path)).collect()


def test_quarantines_corrupt_records_with_location_and_converts_valid_records(
    spark, tmp_path
):
    valid = serialize_record(response(HTML_PAGE))
    compressed = gzip.compress(serialize_record(response(HTML_PAGE)))
    files = {
        "noise.warc": (valid, b"two lines\nof noise\n", valid),
        "length.warc": (
            valid,
            valid.replace(b"Content-Length: ", b"Content-Length: x"),
            valid,
        ),
        "flipped.warc.gz": (
            compressed,
            compressed[:40] + b"\0\0\0" + compressed[43:],
            compressed,
        ),
        "cut.warc.gz": (compressed * 2, compressed[:-30], b""),
    }
    for name, parts in files.items():
        (tmp_path / name).write_bytes(b"".join(parts))
    derived = archive_derivatives(spark, str(tmp_path)).collect()
    assert sum(row.warc_type == "conversion" for row in derived) == 2 * len(files)
    locations = [
        json.loads(row.block)["damage"]
        for row in derived
        if row.status == "damaged_record"
    ]
    expected = [
        (f"file:{tmp_path}/{name}", len(parts[0])) for name, parts in files.items()
    ]
    assert_same_rows(
        [(location["file"], location["offset"]) for location in locations], expected
    )


class VisibleTextParser(HTMLParser):
    """Reference text extractor built on the standard library's HTML parser."""

    text, hidden = "", 0

    def handle_starttag(self, tag, attributes):
        self.hidden += tag in web_content.HIDDEN_ELEMENTS
        self.text += " " * (tag in web_content.LINE_ELEMENTS)

    def handle_endtag(self, tag):
        self.hidden -= tag in web_content.HIDDEN_ELEMENTS
        self.text += " " * (tag in web_content.LINE_ELEMENTS)

    def handle_data(self, data):
        self.text += "" if self.hidden else data


def test_conversion_of_gzipped_real_pages_matches_reference_parser(
    spark, small_dir, tmp_path
):
    pages = pd.read_parquet(f"{small_dir}/pages.parquet").html
    expected = []
    for index, page in enumerate(pages):
        with gzip.open(tmp_path / f"{index % 3}.warc.gz", "ab") as file:
            file.write(
                serialize_record(
                    response(
                        page.encode(),
                        "Content-Type: text/html; charset=utf-8",
                        name=index,
                    )
                )
            )
        parser = VisibleTextParser()
        parser.feed(page)
        parser.close()
        expected.append((f"<urn:test:{index}>", parser.text.split()))
    converted = (
        archive_derivatives(spark, str(tmp_path))
        .where("warc_type = 'conversion'")
        .collect()
    )
    assert_same_rows(
        [(row.refers_to, row.block.decode().split()) for row in converted], expected
    )


def test_build_derivatives_handles_edge_case_records_and_empty_input(spark):
    rows = [response(HTML_PAGE), response(HTML_PAGE)]
    rows += [
        (None, None),
        ("WARC-Type: request", b"GET /"),
        ("warc-type:response", None),
    ]
    derived = build_derivatives(
        spark.createDataFrame(rows, RECORDS_SCHEMA).selectExpr("*", "1 AS record_id")
    ).collect()
    assert len(derived) == 6 and len({row.record_id for row in derived}) == 4
    [empty_record] = [
        row
        for row in derived
        if row.refers_to is None and row.warc_type == "conversion"
    ]
    assert (
        empty_record.block,
        empty_record.source_digest,
        empty_record.source_intact,
    ) == (b"", sha1(b""), None)
    assert build_derivatives(spark.createDataFrame([], RECORDS_SCHEMA)).isEmpty()
