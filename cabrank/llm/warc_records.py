"""Encode WARC 1.1 records, one gzip member each, and read them from a byte range."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

# The gzip signature, followed by the compression method byte for deflate.
GZIP_MAGIC = b"\x1f\x8b\x08"

_GZIP_WBITS = 31
_READ_BYTES = 16 << 10
_BLANK_LINE = b"\r\n\r\n"

# A stored (uncompressed) deflate block holds at most 65,535 bytes before the next block header.
_MAX_STORED_BLOCK_BYTES = 65_535


class CorruptArchiveError(ValueError):
    """Raised when no complete, valid record is found at an expected record boundary."""


class WarcRecord(NamedTuple):
    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


def encode(headers: Mapping[str, str], block: bytes, level: int = 3) -> bytes:
    """Encode one WARC record as a gzip member."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return zlib.compress(
        _BLANK_LINE.join(["\r\n".join(lines).encode(), block, b""]), level, _GZIP_WBITS
    )


def parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC or HTTP message into its headers, keyed by lowercase name, and its body."""
    head, _, body = message.partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split("\r\n")[1:]
    fields = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def read_records_in_range(
    archive: BinaryIO, size: int, start: int, end: int
) -> Iterator[WarcRecord]:
    """Yield the records that start in ``[start, end)``, reading past ``end`` to complete the last one.

    The gzip magic bytes can also occur inside a member. Decoding rejects nearly all such false positives,
    except for a nested archive stored uncompressed as a record's payload. A candidate is therefore accepted
    only if contiguous records follow it for more than one stored deflate block, or to the end of the file.

    Each range also validates the same distance past its end, so corruption that would make the next
    range skip valid records is always reported.
    """
    boundaries = (
        i
        for i in _find_gzip_magic_offsets(archive, start, end)
        if _is_record_boundary(archive, size, i)
    )
    first_offset = next(boundaries, end) if start else 0
    if first_offset < end:
        for record in _iter_records(archive, size, first_offset, end):
            yield record
        for _ in _iter_records(
            archive, size, record.end, record.end + _MAX_STORED_BLOCK_BYTES + 1
        ):
            pass


def _find_gzip_magic_offsets(archive: BinaryIO, start: int, end: int) -> Iterator[int]:
    for offset in range(start, end, _READ_BYTES):
        archive.seek(offset)
        chunk = archive.read(min(_READ_BYTES, end - offset) + len(GZIP_MAGIC) - 1)
        yield from (offset + match.start() for match in re.finditer(GZIP_MAGIC, chunk))


def _is_record_boundary(archive: BinaryIO, size: int, offset: int) -> bool:
    try:
        for _ in _iter_records(
            archive, size, offset, offset + _MAX_STORED_BLOCK_BYTES + 1
        ):
            pass
    except CorruptArchiveError:
        return False
    return True


def _iter_records(
    archive: BinaryIO, size: int, offset: int, limit: int
) -> Iterator[WarcRecord]:
    """Yield consecutive records from ``offset`` that start before ``limit``."""
    archive.seek(offset)
    unused_data = b""
    while offset < min(limit, size):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        end = offset
        while not decompressor.eof:
            chunk = unused_data or archive.read(_READ_BYTES)
            unused_data = b""
            try:
                content += decompressor.decompress(chunk)
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"no valid gzip member at byte {offset}"
                ) from error
            if not chunk or not b"WARC/".startswith(content[:5]):
                raise CorruptArchiveError(f"no whole WARC record at byte {offset}")
            end += len(chunk)
        unused_data = decompressor.unused_data
        headers, body = parse_message(bytes(content))
        length = headers.get("content-length", "")
        if not (
            length.isdecimal()
            and "warc-type" in headers
            and body[int(length) :] == _BLANK_LINE
        ):
            raise CorruptArchiveError(
                f"the gzip member at byte {offset} is not exactly one WARC record"
            )
        yield WarcRecord(offset, end - len(unused_data), headers, body[: int(length)])
        offset = end - len(unused_data)
