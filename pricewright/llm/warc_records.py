"""Serialise and parse individual WARC 1.1 (ISO 28500) records."""

import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# Values defined by the WARC standard.
_VERSION = "WARC/1.1"
_RECORD_END = b"\r\n\r\n"
_HTTP_RESPONSE = "application/http; msgtype=response"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

PAGE_ID_FIELD = "Page-ID"

_MAX_HEADER_BYTES = 64 << 20
_READ_BYTES = 8 << 20
_FOLDED_LINE = re.compile(r"\r?\n[ \t]+")
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


class CorruptArchiveError(ValueError):
    """Raised when the next record in a stream is malformed or truncated."""


class Record(NamedTuple):
    """A WARC record: raw header, header fields keyed by lowercase name, and content block."""

    header: bytes
    fields: dict[str, str]
    block: bytes

    def get(self, name: str) -> str | None:
        return self.fields.get(name.lower())

    def to_bytes(self) -> bytes:
        return b"".join([self.header, self.block, _RECORD_END])

    def payload(self) -> bytes:
        """Return the content block, stripping the HTTP header if it is an HTTP message."""
        if not (self.get("Content-Type") or "").startswith("application/http"):
            return self.block
        separator = _HTTP_HEADER_END.search(self.block)
        return self.block[separator.end() :] if separator else b""


def build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: bytes,
    original: int | None,
) -> bytes:
    """Build a response record, or a revisit if an `original` page has the same payload."""
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    block = http_header + payload if original is None else http_header
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_URI.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha256:{digest.hex()}",
        PAGE_ID_FIELD: page_id,
        "Content-Type": _HTTP_RESPONSE,
        "Content-Length": len(block),
    }
    if original is not None:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
        }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return b"".join(
        ["\r\n".join([_VERSION, *lines, "", ""]).encode(), block, _RECORD_END]
    )


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Parse records from a decompressed stream, delimiting blocks only by Content-Length."""
    while line := stream.readline(_MAX_HEADER_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError("a record does not start with a version line")
        header = bytearray(line)
        while line not in (b"\r\n", b"\n"):
            if not (line := stream.readline(_MAX_HEADER_BYTES - len(header))):
                raise CorruptArchiveError("a record's header does not end")
            header += line
        field_lines = _FOLDED_LINE.sub(" ", header.decode(errors="replace")).split(
            "\n"
        )[1:-2]
        pairs = (field_line.partition(":") for field_line in field_lines)
        fields = {
            name.strip().lower(): value.strip(" \t\r") for name, _, value in pairs
        }
        yield Record(
            bytes(header), fields, _read_block(stream, fields.get("content-length", ""))
        )


def _read_block(stream: BinaryIO, content_length: str) -> bytes:
    """Read a block in chunks, so that a corrupt length cannot cause an oversized allocation."""
    if not re.fullmatch("[0-9]{1,18}", content_length):
        raise CorruptArchiveError("a record has no valid Content-Length")
    chunks, remaining = [], int(content_length)
    while remaining:
        chunks.append(stream.read(min(remaining, _READ_BYTES)))
        if not chunks[-1]:
            raise CorruptArchiveError("a record's block is cut off")
        remaining -= len(chunks[-1])
    return b"".join(chunks)


def _record_id(page_id: int | None, digest: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest.hex()}').urn}>"
