"""Parse raw HTTP messages and extract text and links from HTML.

The regexes avoid catastrophic backtracking, so malformed markup is no slower to parse than valid markup.
"""

import html
import re
import zlib
from typing import NamedTuple

Fields = list[tuple[str, str]]

# Bodies that decompress beyond this size are reported instead of converted, to avoid exhausting executor memory.
MAX_BODY_BYTES = 1 << 28

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    r"|(script|style|template)(?![\w-]).*?(?:</\1\s*>|\Z)"
    rf"|/?([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_LINK_TARGET_PATTERN = re.compile(
    r"""\s(?:href|src)\s*+=\s*+(?:"([^"]*+)|'([^']*+)|(\S++))""",
    re.ASCII | re.IGNORECASE,
)
_CHARSET_PATTERN = re.compile(
    r"""charset\s*=\s*["']?([\w-]+)""", re.ASCII | re.IGNORECASE
)
# Tags that start a new line in the extracted text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote br dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr "
    "li main nav ol option p pre section table td th title tr ul".split()
)


class Page(NamedTuple):
    """The visible text, title and links extracted from a web page."""

    text: str
    title: str | None
    links: list[dict[str, str]]


def split_message(message: bytes) -> tuple[str, Fields, bytes]:
    """Split an HTTP or WARC message into its start line, header fields and body."""
    head, *body_parts = re.split(rb"\r?\n\r?\n", message, maxsplit=1)
    start_line, *lines = re.sub(
        r"\r?\n[ \t]+", " ", head.decode(errors="replace")
    ).split("\n")
    fields = [
        (name.strip(), value.strip())
        for name, colon, value in (line.partition(":") for line in lines)
        if colon
    ]
    return start_line.strip(), fields, b"".join(body_parts)


def headers_to_dict(fields: Fields) -> dict[str, str]:
    """Map each lowercased header name to its first value."""
    return {name.lower(): value for name, value in reversed(fields)}


def _decode_chunked(body: bytes) -> bytes:
    chunks, offset = [], 0
    while size := int(
        body[offset : (end := body.index(b"\r\n", offset))].partition(b";")[0], 16
    ):
        if size < 0:
            raise ValueError("negative chunk size")
        chunks.append(body[end + 2 : end + 2 + size])
        offset = end + size + 4
    return b"".join(chunks)


def decode_body(headers: dict[str, str], body: bytes) -> str:
    """Dechunk, decompress and decode a body using its declared charset, falling back to UTF-8.

    Raises ``ValueError`` if dechunking or decompression fails.
    """
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _decode_chunked(body)
    if (content_encoding := headers.get("content-encoding", "").lower()) not in (
        "",
        "identity",
    ):
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
        try:
            body = decompressor.decompress(body, MAX_BODY_BYTES)
        except zlib.error as error:
            raise ValueError(f"cannot undo {content_encoding}") from error
        if not decompressor.eof:
            raise ValueError(f"the {content_encoding} body is cut off or too large")
    charset_match = _CHARSET_PATTERN.search(
        headers.get("content-type", "")
    ) or _CHARSET_PATTERN.search(body[:1024].decode("latin-1"))
    try:
        return body.decode(
            charset_match[1] if charset_match else "utf-8", "replace"
        ).removeprefix("\ufeff")
    except (LookupError, UnicodeError):
        return body.decode(errors="replace")


def parse_html(markup: str) -> Page:
    """Extract the visible text (one line per block element), title and links."""

    def normalize_text(text: str) -> str:
        return " ".join(html.unescape(text).split())

    parts = _MARKUP_PATTERN.split(markup)
    lines, title, links = [[parts[0]]], None, []
    for tag, attributes, text in zip(parts[2::4], parts[3::4], parts[4::4]):
        tag = tag and tag.lower()
        if tag in _BLOCK_TAGS:
            lines.append([])
        if text:
            lines[-1].append(text)
        if tag == "title" and title is None:
            title = normalize_text(text)
        elif attributes and (url_match := _LINK_TARGET_PATTERN.search(attributes)):
            label = normalize_text(text) if tag == "a" else ""
            links.append(
                {
                    "element": tag,
                    "url": url_match[url_match.lastindex].replace("&amp;", "&"),
                    "text": label,
                }
            )
    return Page(
        "\n".join(
            filter(None, (normalize_text("".join(line)) for line in lines if line))
        ),
        title,
        links,
    )
