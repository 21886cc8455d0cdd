"""Read and write Web ARChive (WARC, ISO 28500) records, either uncompressed or gzipped per record.

The reader parses a record's headers before reading its content block. Unneeded blocks are skipped
with a seek, using ``Content-Length`` in uncompressed files and the optional skip length in each member
header in gzip files. A skipped block only has to be decompressed when the skip length is missing.
"""

from __future__ import annotations

import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from itertools import islice
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_GZIP_MAGIC = b"\x1f\x8b"
# Gzip header with a single extra field, "sl", that stores the member size and the uncompressed record size.
_MEMBER_START = _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff"
_SKIP_FIELD = b"\x0c\x00sl\x08\x00"
_HEADER_LAYOUT, _HEADER_BYTES = "<10s6sII", 24
_TRAILER_LAYOUT, _TRAILER_BYTES = "<II", 8

_MAX_LINE_BYTES = 1 << 26
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x1f\x7f]|\A | \Z")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


class CorruptArchiveError(ValueError):
    """Raised when a file contains truncated or malformed WARC records."""


class Record(NamedTuple):
    """A record's byte offset (or its gzip member's), its headers keyed by lowercase name, and a block reader.

    The block can be read only once, and only before advancing to the next record.
    """

    offset: int
    headers: dict[str, str]
    read_block: Callable[[], bytes]


def serialize_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize one WARC record.

    Control characters and a leading or trailing space are percent-encoded to keep each header value on one line.
    """
    escaped = {
        name: _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), value)
        for name, value in headers.items()
    }
    lines = [f"{name}: {value}" for name, value in escaped.items()]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return b"".join([head.encode(), block, b"\r\n\r\n"])


def gzip_member(record: bytes, level: int) -> bytes:
    compressed = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    member_size = _HEADER_BYTES + len(compressed) + _TRAILER_BYTES
    header = struct.pack(
        _HEADER_LAYOUT, _MEMBER_START, _SKIP_FIELD, member_size, len(record)
    )
    return b"".join(
        [
            header,
            compressed,
            struct.pack(_TRAILER_LAYOUT, zlib.crc32(record), len(record)),
        ]
    )


def split_block(headers: Mapping[str, str], block: bytes) -> tuple[str | None, bytes]:
    """Split a block into its HTTP head (None if it is not an HTTP message) and its raw payload."""
    if not headers.get("content-type", "").startswith("application/http"):
        return None, block
    separator = _BLANK_LINE.search(block)
    head, payload = (
        (block[: separator.start()], block[separator.end() :])
        if separator
        else (block, b"")
    )
    return head.decode(errors="replace"), payload


def read_records(file: io.BufferedReader) -> Iterator[Record]:
    """Yield the WARC records in a seekable file."""
    if not file.peek(2).startswith(_GZIP_MAGIC):
        yield from _read_uncompressed_records(file, None)
        return
    file_size, offset = file.seek(0, io.SEEK_END), 0
    while offset < file_size:
        file.seek(offset)
        _, extra_field, skip_length, _ = struct.unpack(
            _HEADER_LAYOUT, file.read(_HEADER_BYTES).ljust(_HEADER_BYTES)
        )
        file.seek(offset)
        records = _read_uncompressed_records(
            io.BufferedReader(_GzipMemberReader(file), buffer_size=1024), offset
        )
        if extra_field == _SKIP_FIELD and 0 < skip_length <= file_size - offset:
            yield from islice(records, 1)
            offset += skip_length
        else:
            yield from records
            offset = file.tell()


def _read_uncompressed_records(
    stream: BinaryIO, member_offset: int | None
) -> Iterator[Record]:
    remaining_bytes = 0

    def read_block() -> bytes:
        nonlocal remaining_bytes
        block = stream.read(remaining_bytes)
        if len(block) < remaining_bytes:
            raise CorruptArchiveError("the file ends inside a record")
        remaining_bytes = 0
        return block

    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"expected a record and found {line[:40]!r}")
        offset = stream.tell() - len(line) if member_offset is None else member_offset
        headers = _read_headers(stream)
        if not headers.get("content-length", "").isdecimal():
            raise CorruptArchiveError("a record has no Content-Length")
        remaining_bytes = int(headers["content-length"])
        yield Record(offset, headers, read_block)
        _skip(stream, remaining_bytes)


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse record headers, joining folded lines with a space and repeated headers with a comma."""
    headers, name = {}, None
    while (
        line := stream.readline(_MAX_LINE_BYTES)
        .rstrip(b"\r\n")
        .decode(errors="replace")
    ):
        if name and line[0] in " \t":
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            value = value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _skip(stream: BinaryIO, count: int) -> None:
    """Skip ``count`` bytes, always reading the last one to detect truncation."""
    if count and stream.seekable():
        stream.seek(count - 1, io.SEEK_CUR)
        count = 1
    while count:
        bytes_read = len(stream.read(min(count, 1 << 20)))
        if not bytes_read:
            raise CorruptArchiveError("the file ends inside a record")
        count -= bytes_read


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompress one gzip member. Once it is fully read, the file is positioned just after it."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(wbits=zlib.MAX_WBITS | 16)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        content = b""
        while not content and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(4096)
            if not compressed:
                raise CorruptArchiveError("the file ends inside a gzip member")
            content = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
        buffer[: len(content)] = content
        return len(content)
