"""Extract the text, title and links of a page from a raw HTTP response."""

from __future__ import annotations

import codecs
import html
import re
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

from tabgrove.llm.warc import GZIP_MAGIC, HeaderFields, fields_to_dict, parse_fields

# Pages are decompressed, decoded and parsed in chunks of this many bytes, regardless of their size.
PIECE_BYTES = 8 << 20
# The extracted text is stored as a single column value, which Spark limits to 2 GB.
MAX_TEXT_CHARS = 400_000_000

# Elements that start a new line of text, and elements whose content is excluded from the text.
LINE_ELEMENTS = frozenset(
    "address article aside blockquote br dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li "
    "main nav ol option p pre section table td th title tr ul".split()
)
HIDDEN_ELEMENTS = ("script", "style", "noscript", "template")

_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")
_CHUNK_SIZE_PATTERN = re.compile(rb"\s*([0-9a-fA-F]{1,15})(?:;[^\n]*)?[ \r]*\n")
_CHARSET_PATTERN = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_DECLARED_CHARSET_PATTERN = re.compile(
    rb"""<(?:meta\s[^<>]*?charset|\?xml\s[^<>]*?encoding)\s*=\s*["']?([\w.:-]+)""",
    re.IGNORECASE,
)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16-le",
    codecs.BOM_UTF16_BE: "utf-16-be",
}
_XHTML_PATTERN = re.compile(
    r"\s*+(?:<\?xml|<!doctype[^>]*?xhtml|(?:<![^>]*+>\s*+)*+<html[^>]*?xmlns)",
    re.IGNORECASE,
)
_HREF_PATTERN = re.compile(
    r"""(?<![\w-])href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE
)
# Unclosed markup extends to the end of the input, as in a browser. This also keeps matching linear in time.
_MARKUP_PATTERN = rf"""<(?:!--.*?(?:-->|\Z)
                  |({"|".join(HIDDEN_ELEMENTS)})(?![^\s/>])%s.*?(?:</\1[^>]*+>?|\Z)
                  |(/?[a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+)>?
                  |[!?/][^>]*+>?)"""
# In XHTML, unlike HTML, a self-closing tag such as <script/> does not hide the content after it.
_HTML_MARKUP, _XHTML_MARKUP = (
    re.compile("(?aisx)" + _MARKUP_PATTERN % guard) for guard in ("", "(?![^<>]*/>)")
)


class UnreadableResponseError(Exception):
    """Raised when text extraction fails. The reason is not_text, unsupported_encoding, damaged_encoding or too_large."""


class Response(NamedTuple):
    """An HTTP response. ``body`` holds the raw bytes, before any transfer or content decoding."""

    status_line: str | None
    fields: HeaderFields
    body: bytes


class Page(NamedTuple):
    title: str | None
    links: list[str]
    text: str


def parse_response(block: bytes) -> Response:
    """Split a response into status line, headers and body. Without a status line, the whole block is the body."""
    if not block.startswith(b"HTTP/"):
        return Response(None, [], block)
    header_end = _HEADER_END_PATTERN.search(block)
    status_line, _, header = (
        block[: header_end.start()].decode("latin-1").partition("\n")
    )
    return Response(
        status_line.strip(), parse_fields(header), block[header_end.end() :]
    )


def dechunk_body(response: Response) -> bytes:
    """Decode chunked transfer encoding. A body that is not chunked is returned unchanged."""
    body, chunks, position = response.body, [], 0
    if (
        "chunked"
        in fields_to_dict(response.fields).get("transfer-encoding", "").lower()
    ):
        while size_match := _CHUNK_SIZE_PATTERN.match(body, position):
            position = size_match.end() + int(size_match[1], 16)
            chunks.append(body[size_match.end() : position])
    return b"".join(chunks) if chunks else body


def read_page(response: Response, max_text_chars: int = MAX_TEXT_CHARS) -> Page:
    """Extract the HTML or plain-text page from a response, or raise ``UnreadableResponseError``."""
    fields = fields_to_dict(response.fields)
    media_type, _, type_params = (
        fields.get("content-type", "text/html").lower().partition(";")
    )
    is_html = "html" in media_type
    if not (is_html or media_type.startswith("text/plain")):
        raise UnreadableResponseError("not_text")
    byte_chunks = _decompress_payload(
        dechunk_body(response), fields.get("content-encoding", "").lower()
    )
    head = next(byte_chunks, b"")
    text_chunks = codecs.iterdecode(
        chain([head], byte_chunks),
        _detect_charset(head, type_params, is_html),
        errors="replace",
    )
    first_chunk = next(text_chunks, "").removeprefix("\N{BYTE ORDER MARK}")
    if is_html:
        is_xhtml = "xhtml" in media_type or bool(_XHTML_PATTERN.match(first_chunk))
        parts = (
            parse_html(markup, is_xhtml)
            for markup in _split_at_block_tags(
                first_chunk, text_chunks, is_xhtml, max_text_chars
            )
        )
    else:
        parts = (Page(None, [], text) for text in chain([first_chunk], text_chunks))

    title = None
    links = []
    text_parts = []
    total_chars = 0
    for part in parts:
        if (
            total_chars := total_chars + len(part.text) + sum(map(len, part.links))
        ) > max_text_chars:
            raise UnreadableResponseError("too_large")
        title = part.title if title is None else title
        links += part.links
        text_parts.append(part.text)
    return Page(title, links, ("\n" if is_html else "").join(filter(None, text_parts)))


def parse_html(markup: str, is_xhtml: bool = False) -> Page:
    """Extract the first title, link targets and visible text, with one line per block and entities unescaped."""
    leading_text, *tokens = (_XHTML_MARKUP if is_xhtml else _HTML_MARKUP).split(markup)
    title, links, lines = None, [], [[leading_text]]
    for tag, attributes, trailing_text in zip(
        tokens[1::4], tokens[2::4], tokens[3::4], strict=True
    ):
        name = (tag or "").lower()
        if name.removeprefix("/") in LINE_ELEMENTS:
            lines.append([])
        lines[-1].append(trailing_text)
        if name == "title" and title is None:
            title = _normalize_whitespace(trailing_text)
        elif name == "a" and (href_match := _HREF_PATTERN.search(attributes)):
            links.append(_normalize_whitespace(href_match[href_match.lastindex]))
    return Page(
        title,
        links,
        "\n".join(
            filter(None, map(_normalize_whitespace, filter(None, map("".join, lines))))
        ),
    )


def _normalize_whitespace(text: str) -> str:
    try:
        text = html.unescape(text)
    except ValueError:
        # A character reference with thousands of digits exceeds Python's integer conversion limit.
        pass
    return " ".join(text.split())


def _split_at_block_tags(
    markup: str, remaining_chunks: Iterable[str], is_xhtml: bool, max_chars: int
) -> Iterator[str]:
    """Re-split markup at block tags so that each chunk starts a line of text and can be parsed independently."""
    for chunk in remaining_chunks:
        tags = (_XHTML_MARKUP if is_xhtml else _HTML_MARKUP).finditer(markup)
        block_starts = (
            tag.start()
            for tag in tags
            if tag[0][-1] == ">" and (tag[2] or "").lower() in LINE_ELEMENTS
        )
        for split_pos in deque(block_starts, maxlen=1):
            yield markup[:split_pos]
            markup = markup[split_pos:]
        if len(markup := markup + chunk) > max_chars:
            raise UnreadableResponseError("too_large")
    yield markup


def _detect_charset(head: bytes, type_params: str, is_html: bool) -> str:
    """Detect the charset from the BOM, HTTP header or in-page declaration, in that order. Defaults to UTF-8."""
    for bom, name in _BYTE_ORDER_MARKS.items():
        if head.startswith(bom):
            return name
    if header_match := _CHARSET_PATTERN.search(type_params):
        name = _lookup_codec(header_match[1])
        return f"{name}-le" if name in ("utf-16", "utf-32") else name
    page_match = is_html and _DECLARED_CHARSET_PATTERN.search(head)
    name = _lookup_codec(page_match[1].decode()) if page_match else "utf-8"
    # The declaration was readable as ASCII, so the page cannot actually be UTF-16 or UTF-32.
    return "utf-8" if name.startswith(("utf-16", "utf-32")) else name


def _lookup_codec(name: str) -> str:
    try:
        b"\xff".decode(name, errors="replace")
    except (LookupError, UnicodeError):
        return "utf-8"
    return codecs.lookup(name).name


def _decompress_payload(payload: bytes, encoding: str) -> Iterator[bytes]:
    if encoding in ("", "identity"):
        yield from (
            payload[start : start + PIECE_BYTES]
            for start in range(0, len(payload), PIECE_BYTES)
        )
        return
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise UnreadableResponseError("unsupported_encoding")
    # Check for a gzip or zlib header, since some servers send "deflate" as a raw stream without one.
    has_header = payload.startswith(GZIP_MAGIC) or int.from_bytes(payload[:2]) % 31 == 0
    while payload:
        decompressor = zlib.decompressobj(
            zlib.MAX_WBITS | 32 if has_header else -zlib.MAX_WBITS
        )
        while not decompressor.eof:
            try:
                chunk, payload = (
                    decompressor.decompress(payload, PIECE_BYTES),
                    decompressor.unconsumed_tail,
                )
            except zlib.error as error:
                raise UnreadableResponseError("damaged_encoding") from error
            if not (chunk or decompressor.eof):
                raise UnreadableResponseError("damaged_encoding")
            yield chunk
        payload = (
            decompressor.unused_data
            if decompressor.unused_data.startswith(GZIP_MAGIC)
            else b""
        )
