"""Encode, decode and locate WARC records (ISO 28500), either uncompressed or stored as one gzip member each."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

# Maximum header size of an uncompressed record.
MAX_HEADER_BYTES = 2**20

_RECORD_END = b"\r\n\r\n"
_WARC_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_INFLATE_CHUNK_BYTES = 2**13
_HEADER_PATTERN = re.compile(
    rb"WARC/1\.[01]\r\n((?:(?:[^\s:]++:|[ \t])[^\r\n]*+\r\n)++)\r\n"
)
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})[ \t]*\r$", re.IGNORECASE | re.MULTILINE
)


class Record(NamedTuple):
    """A record's header fields, keyed by lowercase name, and payload (the content block without any HTTP header)."""

    fields: dict[str, str]
    payload: bytes


def encode_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialise a complete WARC record, omitting fields whose value is None."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    record = (
        f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _RECORD_END
    )
    return zlib.compress(record, level=1, wbits=_GZIP_WBITS) if compress else record


class FileRange:
    """Reader for records that start in the byte range [`start`, `end`) of an open archive. They may extend past it."""

    def __init__(
        self, file: pa.NativeFile, start: int, end: int, compressed: bool
    ) -> None:
        self._file = file
        self._start = start
        self._end = end
        self._compressed = compressed
        self._size = file.size()
        self._bytes = file.read_at(
            min(end + MAX_HEADER_BYTES, self._size) - start, start
        )

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield `(offset, next_offset)` wherever a well-formed record appears to start."""
        magic = _GZIP_MAGIC if self._compressed else _WARC_MAGIC
        position = -1
        while (
            0
            <= (position := self._bytes.find(magic, position + 1))
            < self._end - self._start
        ):
            offset = self._start + position
            if self._compressed:
                next_offset = self._inflate(offset, parts=None)
            else:
                frame = _parse_frame(self._bytes, position, position + MAX_HEADER_BYTES)
                next_offset = frame and self._start + frame.end
            if next_offset and next_offset <= self._size:
                yield offset, next_offset

    def records(self) -> Iterator[tuple[int, Record]]:
        """Yield `(offset, record)` pairs sequentially from `start`, which must be a valid record boundary."""
        offset = self._start
        while offset < self._end:
            parts: list[bytes] = []
            if self._compressed:
                next_offset = self._inflate(offset, parts)
            else:
                next_offset = (
                    self._start
                    + _parse_frame(
                        self._bytes, offset - self._start, len(self._bytes)
                    ).end
                )
                parts.append(self._read(offset, next_offset - offset))
            yield from ((offset, record) for record in _decode_records(b"".join(parts)))
            offset = next_offset

    def _read(self, offset: int, size: int) -> bytes:
        position = offset - self._start
        size = min(size, self._size - offset)
        is_buffered = position + size <= len(self._bytes)
        return (
            self._bytes[position : position + size]
            if is_buffered
            else self._file.read_at(size, offset)
        )

    def _inflate(self, offset: int, parts: list[bytes] | None) -> int | None:
        """Decompress the gzip member at `offset`, appending the output to `parts` if provided.

        Return the member's end offset, or None if it is corrupt or does not contain a WARC record.
        """
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        prefix = b""
        while not decompressor.eof:
            chunk = self._read(offset, _INFLATE_CHUNK_BYTES)
            try:
                part = decompressor.decompress(chunk)
            except zlib.error:
                return None
            prefix += part[: len(_WARC_MAGIC) - len(prefix)]
            if not chunk or not _WARC_MAGIC.startswith(prefix):
                return None
            offset += len(chunk)
            if parts is not None:
                parts.append(part)
        return offset - len(decompressor.unused_data)


class _Frame(NamedTuple):
    header: bytes
    block_start: int
    end: int


def _parse_frame(data: bytes, position: int, limit: int) -> _Frame | None:
    header = _HEADER_PATTERN.match(data, position, limit)
    length = header and _CONTENT_LENGTH_PATTERN.search(header[1])
    return (
        _Frame(
            header[1], header.end(), header.end() + int(length[1]) + len(_RECORD_END)
        )
        if length
        else None
    )


def _decode_records(data: bytes) -> Iterator[Record]:
    position = 0
    while position < len(data):
        frame = _parse_frame(data, position, len(data))
        if not frame or not data.startswith(_RECORD_END, frame.end - len(_RECORD_END)):
            raise ValueError(
                "A WARC record does not end where its Content-Length says."
            )
        lines = re.sub(r"\r\n[ \t]+", " ", frame.header.decode(errors="replace")).split(
            "\r\n"
        )[:-1]
        fields = {
            name.lower(): value.strip(" \t")
            for name, _, value in (line.partition(":") for line in lines)
        }
        block = data[frame.block_start : frame.end - len(_RECORD_END)]
        is_http = fields.get("content-type", "").startswith("application/http")
        yield Record(fields, block.partition(b"\r\n\r\n")[2] if is_http else block)
        position = frame.end
