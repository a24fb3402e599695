"""Decode HTTP response bodies and extract their text, title and links."""

from __future__ import annotations

import codecs
import re
import zlib
from html import unescape
from typing import NamedTuple

import pyarrow as pa

# Guard against decompression bombs: a body that expands past this is reported instead of exhausting memory.
MAX_UNPACKED_BYTES = 256 * 2**20
_DECOMPRESS_CHUNK_BYTES = 2**18

# HTTP content encodings handled by zlib, and those handled by Arrow, mapped to Arrow's codec names.
_ZLIB_CODINGS = ("gzip", "x-gzip", "deflate")
_ARROW_CODINGS = {"br": "brotli", "zstd": "zstd"}

# The HTML elements that start a new line of text.
_BLOCK_ELEMENTS = frozenset(
    """address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td th tr ul""".split()
)

# These patterns never backtrack and unclosed constructs match to the end, so malformed pages parse in linear time.
_ATTRIBUTES = r"""(?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
          |(script|style|template|title)(?=[\s/>]){_ATTRIBUTES}>(.*?)(?:</\1\s*+>|\Z)
          |(/?[a-z][^\s/<>]*+)({_ATTRIBUTES})>
          |[!?][^<>]*+>)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_HREF = re.compile(
    r"""(?:^|[\s"'])href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE
)
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHUNK_HEADER = re.compile(rb"\s*+([0-9a-fA-F]++)[^\n]*+\n")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}


class Page(NamedTuple):
    """The visible content of a page. Each entry in ``links`` has an unresolved ``url`` and its anchor ``text``."""

    title: str | None
    text: str
    links: list[dict[str, str]]


def decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding. A body that the crawler has already decoded is returned unchanged."""
    chunks, offset = [], 0
    while header := _CHUNK_HEADER.match(body, offset):
        offset = min(header.end() + int(header[1], 16), len(body))
        chunks.append(body[header.end() : offset])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else body


def decompress_payload(payload: bytes, content_encoding: str) -> bytes | None:
    """Decompress a gzip, deflate, Brotli or Zstandard payload.

    ``content_encoding`` lists the encodings in the order they were applied. Return None if any layer is corrupt,
    too large or unsupported. An empty payload, such as that of a redirect, is returned unchanged.
    """
    for encoding in map(str.strip, reversed(content_encoding.split(","))):
        if not payload or encoding in ("", "identity"):
            continue
        if encoding in _ZLIB_CODINGS:
            payload = _decompress_with_zlib(payload)
        elif encoding in _ARROW_CODINGS:
            payload = _decompress_with_arrow(payload, _ARROW_CODINGS[encoding])
        else:
            return None
    return payload


def _decompress_with_arrow(payload: bytes, codec: str) -> bytes | None:
    stream = pa.CompressedInputStream(pa.BufferReader(payload), codec)
    content = bytearray()
    try:
        while len(content) <= MAX_UNPACKED_BYTES and (
            chunk := stream.read(_DECOMPRESS_CHUNK_BYTES)
        ):
            content += chunk
    except OSError:
        return None
    return bytes(content) if len(content) <= MAX_UNPACKED_BYTES else None


def _decompress_with_zlib(payload: bytes) -> bytes | None:
    for window_bits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(window_bits)
        try:
            content = decompressor.decompress(payload, MAX_UNPACKED_BYTES)
        except zlib.error:
            continue
        return content if decompressor.eof else None
    return None


def parse_page(content: bytes, content_type: str) -> Page | None:
    """Parse an HTML or plain-text payload, or return None for other media types. A missing type defaults to HTML."""
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type in ("text/html", "application/xhtml+xml", ""):
        return parse_html(_decode_text(content, content_type))
    return (
        Page(None, _decode_text(content, content_type), [])
        if media_type == "text/plain"
        else None
    )


def _decode_text(content: bytes, content_type: str) -> str:
    """Decode using, in order of precedence, the BOM, the header charset, a charset in the first 1 KiB, or UTF-8."""
    bom_charsets = [
        charset for bom, charset in _BYTE_ORDER_MARKS.items() if content.startswith(bom)
    ]
    for charset in bom_charsets or _CHARSET.findall(
        f"{content_type} {content[:1024].decode('latin-1')}"
    ):
        try:
            # A few charsets can yield lone surrogates, which UTF-8 cannot encode.
            return content.decode(charset, "replace").encode(errors="replace").decode()
        except (LookupError, UnicodeError):
            continue
    return content.decode(errors="replace")


def parse_html(html: str) -> Page:
    """Extract the title, links and text (one line per block, without scripts, styles, comments or extra whitespace)."""
    parts = _MARKUP.split(html)
    title = None
    text_parts = [_replace_newlines(parts[0])]
    links = []
    anchor_start = None
    for hidden_tag, content, tag, attributes, text in zip(
        *(parts[offset::5] for offset in range(1, 6))
    ):
        tag = (tag or "").lower()
        if tag in ("a", "/a"):
            if anchor_start is not None:
                links[-1]["text"], anchor_start = (
                    _normalize_text("".join(text_parts[anchor_start:])),
                    None,
                )
            if href_match := _HREF.search(attributes):
                links.append(
                    {
                        "url": href_match[href_match.lastindex]
                        .strip()
                        .replace("&amp;", "&"),
                        "text": "",
                    }
                )
                anchor_start = len(text_parts)
        elif tag.lstrip("/") in _BLOCK_ELEMENTS:
            text_parts.append("\n")
        elif title is None and hidden_tag and hidden_tag.lower() == "title":
            title = _normalize_text(content)
        if text:
            text_parts.append(_replace_newlines(text))
    return Page(
        title,
        "\n".join(
            filter(
                None,
                map(_normalize_text, filter(None, "".join(text_parts).split("\n"))),
            )
        ),
        links,
    )


def _replace_newlines(text: str) -> str:
    return text.replace("\n", " ")


def _normalize_text(text: str) -> str:
    return " ".join(
        (unescape(_OVERLONG_REFERENCE.sub("�", text)) if "&" in text else text).split()
    )
