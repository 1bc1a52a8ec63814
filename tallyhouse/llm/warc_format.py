"""Serialize and parse WARC 1.1 records (ISO 28500), uncompressed or as one gzip member each."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple
from urllib.parse import quote

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_HEADER_SIZES = (1 << 10, 1 << 15, 1 << 22)
_READ_SIZE = 1 << 14

Reader = Callable[[int, int], bytes]
"""A ``read(offset, size)`` function that returns up to ``size`` bytes starting at ``offset``."""


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, and the content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The block without its HTTP header, if it has one. Transfer encoding is not decoded."""
        if self.fields.get("content-type", "").startswith("application/http"):
            return self.block.partition(_BLANK_LINE)[2]
        return self.block


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def html_response_header(payload_bytes: int) -> bytes:
    lines = ["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8"]
    return (
        "\r\n".join([*lines, f"Content-Length: {payload_bytes}"]).encode() + _BLANK_LINE
    )


def escape_header_uri(uri: str) -> str:
    """Percent-encode spaces and control characters in a URI to prevent header injection."""
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), uri)


def serialize_record(
    fields: Mapping[str, object], block: bytes, compress: bool
) -> bytes:
    """Serialize one record, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    record = _BLANK_LINE.join([header, block, b""])
    if not compress:
        return record
    compressor = zlib.compressobj(1, wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def successor(read: Reader, offset: int, compressed: bool) -> int | None:
    """Return the next record's offset, or None if no complete record starts at ``offset``."""
    if not compressed:
        header = _parse_record_header(read, offset)
        return header and header[-1]
    member = _read_gzip_member(read, offset, keep=len(PLAIN_MAGIC))
    return member[1] if member and member[0].startswith(PLAIN_MAGIC) else None


def iter_records(
    read: Reader, start: int, end: int, compressed: bool
) -> Iterator[tuple[int, Record]]:
    """Yield ``(offset, record)`` from ``start`` to ``end``, which must be record boundaries."""
    while start < end:
        if compressed:
            content, next_offset = _read_gzip_member(read, start)
            member_records = iter_records(
                lambda pos, size: content[pos : pos + size], 0, len(content), False
            )
            yield from ((start, record) for _, record in member_records)
        elif header := _parse_record_header(read, start):
            fields, block_start, next_offset = header
            yield start, Record(
                fields, read(block_start, int(fields["content-length"]))
            )
        else:
            raise ValueError("a gzip member holds something else than whole records")
        start = next_offset


def _parse_record_header(
    read: Reader, offset: int
) -> tuple[dict[str, str], int, int] | None:
    """Return an uncompressed record's fields, block offset and end offset, or None if invalid."""
    for size in _HEADER_SIZES:
        header, separator, _ = read(offset, size).partition(_BLANK_LINE)
        if not re.match(rb"WARC/1\.[01]\r\n[\w-]+:", header):
            return None
        if separator:
            break
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    fields = {name.lower(): value.strip(" \t") for name, _, value in lines}
    if not separator or not re.fullmatch(
        r"[0-9]{1,15}", fields.get("content-length", "")
    ):
        return None
    block_start = offset + len(header) + len(separator)
    block_end = block_start + int(fields["content-length"])
    if read(block_end, len(_BLANK_LINE)) != _BLANK_LINE:
        return None
    return fields, block_start, block_end + len(_BLANK_LINE)


def _read_gzip_member(
    read: Reader, offset: int, keep: int | None = None
) -> tuple[bytes, int] | None:
    """Return a gzip member's content and end offset, or None if it is corrupt or truncated.

    If ``keep`` is set, further content is discarded once at least that many bytes are buffered.
    """
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    while not decompressor.eof:
        chunk = read(offset, _READ_SIZE)
        if not chunk:
            return None
        try:
            decompressed = decompressor.decompress(chunk)
        except zlib.error:
            return None
        if keep is None or len(content) < keep:
            content += decompressed
        offset += len(chunk)
    return bytes(content), offset - len(decompressor.unused_data)
