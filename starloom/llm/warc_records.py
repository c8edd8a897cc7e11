"""Encode WARC records (ISO 28500) as gzip members, and read the members that start in a byte range."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 31
COMPRESSION_LEVEL = 3
BLANK_LINE = b"\r\n\r\n"
VERSION_PREFIX = b"WARC/1."

# Deflate may store this many bytes uncompressed, so an archive nested in a payload can look like valid members.
MAX_STORED_BLOCK = 65_535

BUFFER_BYTES = 1 << 20
CHUNK_BYTES = 1 << 13


class CorruptArchiveError(ValueError):
    """Raised when the bytes at an offset are not a gzip member containing complete WARC records."""


class WarcRecord(NamedTuple):
    """A parsed record: its gzip member's offset, its headers keyed by lowercase name, and its content block."""

    offset: int
    headers: dict[str, str]
    block: bytes


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a single gzip member, omitting headers whose value is None."""
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    raw_headers = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    return zlib.compress(
        raw_headers + BLANK_LINE + block + BLANK_LINE, COMPRESSION_LEVEL, GZIP_WBITS
    )


class WarcReader:
    """Buffered reader for a ``.warc.gz`` file."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._start, self._buffer = 0, b""

    def records(self, start: int, end: int) -> Iterator[WarcRecord]:
        """Yield the records of members that start in ``[start, end)``, even if they extend past ``end``.

        Corruption raises `CorruptArchiveError` in the range containing the last valid member before it.
        That range also validates the member after its own, so a corrupt member is never silently skipped.
        """
        end = min(end, self._size)
        offset = (
            next(filter(self._is_boundary, self._candidates(start, end)), None)
            if start
            else 0
        )
        if offset is None:
            return
        while offset < end:
            records, offset = self._member(offset)
            yield from records
        self._confirm(offset)

    def _candidates(self, start: int, end: int) -> Iterator[int]:
        for base in range(start, end, CHUNK_BYTES):
            window = self._read(
                base, min(CHUNK_BYTES, end - base) + len(GZIP_MAGIC) - 1
            )
            yield from (
                base + match.start() for match in re.finditer(GZIP_MAGIC, window)
            )

    def _is_boundary(self, offset: int) -> bool:
        try:
            self._confirm(offset)
        except CorruptArchiveError:
            return False
        return True

    def _confirm(self, offset: int) -> None:
        """Validate members over more than `MAX_STORED_BLOCK` bytes, or to EOF, to rule out a nested archive."""
        lookahead_end = min(offset + MAX_STORED_BLOCK + 1, self._size)
        while offset < lookahead_end:
            offset = self._member(offset)[1]

    def _member(self, offset: int) -> tuple[list[WarcRecord], int]:
        """Return the records of the member at ``offset`` and the next offset. Decompression verifies the checksum."""
        decompressor = zlib.decompressobj(GZIP_WBITS)
        content = bytearray()
        position = offset
        while not decompressor.eof:
            chunk = self._read(position, CHUNK_BYTES)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"no gzip member at offset {offset}: {error}"
                ) from None
            if not chunk or not VERSION_PREFIX.startswith(
                content[: len(VERSION_PREFIX)]
            ):
                raise CorruptArchiveError(
                    f"the member at offset {offset} is cut short or holds no WARC record"
                )
            position += len(chunk)
        return list(_parse_records(bytes(content), offset)), position - len(
            decompressor.unused_data
        )

    def _read(self, offset: int, count: int) -> bytes:
        stop = min(offset + count, self._size)
        if offset < self._start or stop > self._start + len(self._buffer):
            self._start, self._buffer = offset, self._file.read_at(BUFFER_BYTES, offset)
        return self._buffer[offset - self._start : stop - self._start]


def _parse_records(content: bytes, offset: int) -> Iterator[WarcRecord]:
    position = 0
    while position < len(content):
        header_end = content.find(BLANK_LINE, position)
        lines = re.sub(
            r"\r\n[ \t]+", " ", content[position:header_end].decode(errors="replace")
        ).split("\r\n")
        fields = (line.partition(":") for line in lines[1:])
        headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
        length = headers.get("content-length", "")
        if (
            header_end < 0
            or not content.startswith(VERSION_PREFIX, position)
            or not length.isdecimal()
        ):
            raise CorruptArchiveError(
                f"a record at offset {offset} has no valid header"
            )
        block_start = header_end + len(BLANK_LINE)
        block_end = block_start + int(length)
        if not content.startswith(BLANK_LINE, block_end):
            raise CorruptArchiveError(
                f"a record at offset {offset} does not end where its header says"
            )
        yield WarcRecord(offset, headers, content[block_start:block_end])
        position = block_end + len(BLANK_LINE)
