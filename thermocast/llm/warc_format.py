"""Encode WARC records (ISO 28500) as gzip members, and read them starting from any byte offset."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

# A gzip member starts with two magic bytes and the compression method (deflate).
GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS

# Maximum size of a stored (uncompressed) deflate block.
_MAX_STORED_BLOCK_BYTES = 65_535

_HEADER_END = b"\r\n\r\n"
_VERSION_PREFIX = b"WARC/"
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")

_READ_BYTES = 2**20
_DECOMPRESS_CHUNK_BYTES = 2**13


class Record(NamedTuple):
    """The gzip member at bytes ``offset`` to ``end``. Header names are lowercase; ``headers`` is None if corrupt."""

    offset: int
    end: int
    headers: dict[str, str] | None
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers removed."""
        if not self.headers or not self.headers.get("content-type", "").startswith(
            "application/http"
        ):
            return self.block
        header_end = _HTTP_HEADER_END.search(self.block)
        return self.block[header_end.end() :] if header_end else b""


def encode_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Encode a record as a standalone gzip member, omitting headers whose value is None."""
    fields = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    raw_headers = "\r\n".join(
        ["WARC/1.1", *fields, f"Content-Length: {len(block)}"]
    ).encode()
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    return (
        compressor.compress(raw_headers + _HEADER_END + block + _HEADER_END)
        + compressor.flush()
    )


class ArchiveReader:
    """Reads byte ranges of a WARC file that has one gzip member per record."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._window_start, self._window = 0, b""

    def records(self, start: int, end: int) -> Iterator[Record]:
        """Yield the records that start in bytes ``[start, end)``, and any corrupt spans that follow them.

        Reading stops exactly where the next range picks up, so ranges that partition a file yield each record once.
        """
        offset = self._first_record(start, end) if start else 0
        if offset >= min(end, self._size):
            return
        stop = self._first_record(end, self._size)
        while offset < stop:
            record = self._decode(offset) or Record(
                offset, self._first_record(offset + 1, stop), None, b""
            )
            yield record
            offset = record.end

    def _read(self, offset: int, n_bytes: int) -> bytes:
        if offset < self._window_start or min(
            offset + n_bytes, self._size
        ) > self._window_start + len(self._window):
            self._window_start, self._window = offset, self._file.read_at(
                min(_READ_BYTES, self._size - offset), offset
            )
        return self._window[
            offset - self._window_start : offset - self._window_start + n_bytes
        ]

    def _first_record(self, start: int, end: int) -> int:
        """Return the offset of the first record starting in ``[start, end)``, or ``end`` if there is none."""
        end = min(end, self._size)
        while start < end:
            magic_index = self._read(
                start, _DECOMPRESS_CHUNK_BYTES + len(GZIP_MAGIC) - 1
            ).find(GZIP_MAGIC)
            if (
                magic_index >= 0
                and start + magic_index < end
                and self._is_record_start(start + magic_index)
            ):
                return start + magic_index
            start += magic_index + 1 if magic_index >= 0 else _DECOMPRESS_CHUNK_BYTES
        return end

    def _is_record_start(self, candidate: int) -> bool:
        """Return whether consecutive valid members run from ``candidate`` to EOF or past the stored block size limit.

        One valid member is not enough: a payload may itself be an archive, whose members deflate stores verbatim.
        """
        offset = candidate
        while offset < self._size and offset - candidate <= _MAX_STORED_BLOCK_BYTES:
            record = self._decode(offset)
            if record is None:
                return False
            offset = record.end
        return True

    def _decode(self, offset: int) -> Record | None:
        """Decode the record at ``offset``, or return None if its gzip data, WARC header or length is invalid."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        position = offset
        while not decompressor.eof:
            compressed = self._read(position, _DECOMPRESS_CHUNK_BYTES)
            position += len(compressed)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not _VERSION_PREFIX.startswith(
                content[: len(_VERSION_PREFIX)]
            ):
                return None
        raw_headers, _, body = bytes(content).partition(_HEADER_END)
        headers = _parse_headers(raw_headers)
        length = headers.get("content-length", "")
        if not length.isdecimal() or body[int(length) :] != _HEADER_END:
            return None
        return Record(
            offset,
            position - len(decompressor.unused_data),
            headers,
            body[: int(length)],
        )


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse WARC headers, unfolding continuation lines and joining repeated fields with commas."""
    headers: dict[str, str] = {}
    for line in (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    ):
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip()
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers
