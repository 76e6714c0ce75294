"""Parse HTTP responses and extract text and links from HTML."""

from __future__ import annotations

import html
import re
import zlib
from contextlib import suppress
from typing import NamedTuple

# Payloads that decompress to more than this limit are reported as undecodable.
MAX_DECOMPRESSED_BYTES = 2**27

_HEADER_END = re.compile(rb"\r?\n\r?\n")
_LINE_FOLD = re.compile(r"\r?\n[ \t]+")
_STATUS_LINE = re.compile(r"HTTP/[0-9.]+ +([0-9]{3})")
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]{1,15})[^\n]*\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)

# Each alternative matches unclosed markup to the end of the input, so nothing is rescanned.
_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<hidden>script|style|template|title)(?=[\s/>])[^>]*>?
        (?P<content>.*?)(?:</(?P=hidden)\s*>|\Z)
      | (?P<tag>/?[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*)>?
      | [!?][^>]*>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_HREF = re.compile(r"""\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""", re.IGNORECASE)

# Elements whose opening and closing tags produce a line break in the extracted text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote br dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 "
    "h6 header hr li main nav ol option p pre section table td th tr ul".split()
)


class Header(NamedTuple):
    """The first line and the ``name: value`` fields of a WARC or HTTP header.

    ``fields`` lists all fields in order; ``by_name`` maps each lowercase name to its first value.
    """

    first_line: str
    fields: list[tuple[str, str]]
    by_name: dict[str, str]

    @classmethod
    def parse(cls, text: str) -> Header:
        first_line, *lines = _LINE_FOLD.sub(" ", text).replace("\r", "").split("\n")
        pairs = [line.split(":", 1) for line in lines if ":" in line]
        fields = [(name.strip(), value.strip()) for name, value in pairs]
        return cls(
            first_line,
            fields,
            {name.lower(): value for name, value in reversed(fields)},
        )


class Response(NamedTuple):
    """An HTTP response with its raw, undecoded body."""

    status: int
    head: Header
    body: bytes

    @classmethod
    def parse(cls, block: bytes) -> Response | None:
        """Parse a WARC block, returning None if it is not an HTTP response."""
        header_bytes, *body = _HEADER_END.split(block, maxsplit=1)
        header = Header.parse(header_bytes.decode("latin-1"))
        status_match = _STATUS_LINE.match(header.first_line)
        return (
            cls(int(status_match[1]), header, b"".join(body)) if status_match else None
        )

    def payload(self) -> bytes:
        """Return the body with any chunked transfer encoding removed."""
        is_chunked = "chunked" in self.head.by_name.get("transfer-encoding", "").lower()
        if not is_chunked or not _CHUNK_SIZE.match(self.body):
            return self.body
        chunks, position = [], 0
        while (match := _CHUNK_SIZE.match(self.body, position)) and (
            size := int(match[1], 16)
        ):
            position = match.end() + size
            chunks.append(self.body[match.end() : position])
        return b"".join(chunks)

    def text(self) -> str | None:
        """Decode the payload using the header charset, then the page charset, or else UTF-8.

        Return None if the compression is unsupported or the compressed data is corrupt.
        """
        fields = self.head.by_name
        content = _decompress(
            self.payload(), fields.get("content-encoding", "").lower()
        )
        if content is None:
            return None
        charset_hints = (
            f"{fields.get('content-type', '')} {content[:1024].decode('latin-1')}"
        )
        if charset_match := _CHARSET.search(charset_hints):
            with suppress(LookupError, UnicodeError):
                return content.decode(charset_match[1], "replace").removeprefix(
                    "\N{BOM}"
                )
        return content.decode("utf-8-sig", "replace")


def _decompress(payload: bytes, encoding: str) -> bytes | None:
    if encoding in ("", "identity"):
        return payload
    # Adding 32 to the window bits makes zlib auto-detect gzip or deflate.
    decompressor = zlib.decompressobj(32 + zlib.MAX_WBITS)
    try:
        content = decompressor.decompress(payload, MAX_DECOMPRESSED_BYTES)
    except zlib.error:
        return None
    return content if decompressor.eof else None


class Page(NamedTuple):
    """The title, visible text and link targets of a web page."""

    title: str | None
    text: str
    links: list[str]

    @classmethod
    def parse(cls, markup: str) -> Page:
        """Parse HTML leniently into one line per block, dropping scripts, styles and comments."""
        title, parts, links, position = None, [], [], 0
        markup = markup.replace("\n", " ")
        for match in _MARKUP.finditer(markup):
            parts.append(markup[position : match.start()])
            position = match.end()
            tag = (match["tag"] or match["hidden"] or "").lower()
            if tag.lstrip("/") in _BLOCK_TAGS:
                parts.append("\n")
            elif tag == "a" and (href := _HREF.search(match["attributes"])):
                links.append(href[href.lastindex].replace("&amp;", "&"))
            elif tag == "title" and title is None:
                title = _normalize_whitespace(match["content"] or "")
        lines = filter(None, "".join([*parts, markup[position:]]).split("\n"))
        return cls(
            title, "\n".join(filter(None, map(_normalize_whitespace, lines))), links
        )


def _normalize_whitespace(text: str) -> str:
    if "&" in text:
        # A character reference with thousands of digits raises ValueError; leave the text escaped.
        with suppress(ValueError):
            text = html.unescape(text)
    return " ".join(text.split())
