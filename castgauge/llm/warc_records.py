"""Serialize WARC 1.1 records as gzip members, and read them starting from any offset in an archive."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_VERSION_PREFIX = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(r"[0-9]{1,20}")
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 13
# Maximum size of a DEFLATE stored block, which holds incompressible data verbatim.
_MAX_VERBATIM_BYTES = 65_535


class WarcRecord(NamedTuple):
    """A record and its byte range in an archive. Field names are lowercase; a corrupt range has no fields."""

    offset: int
    end: int
    fields: dict[str, str]
    block: bytes


def serialize_record(
    fields: Mapping[str, object], block: bytes, level: int = 6
) -> bytes:
    """Serialize a record as a standalone gzip member, omitting fields whose value is None."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(header + _BLANK_LINE + block + _BLANK_LINE, level, _GZIP_WBITS)


def _parse_headers(header: bytes) -> dict[str, str]:
    lines = (
        header.decode("utf-8", "replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    )
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


class WarcReader:
    """Streams the records that start within a byte range of a file, holding one record in memory at a time."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._buffer = b""
        self._buffer_start = 0

    def records(self, start: int, stop: int) -> Iterator[WarcRecord]:
        """Yield records that start in [start, stop), even if they end past it, and any corrupt ranges following them."""
        offset = self._known_boundary(start, stop)
        owned_by_split = start == 0
        while offset < self._size and (offset < stop or owned_by_split):
            record = self._record_at(offset)
            if record is None:
                record = WarcRecord(
                    offset, self._next_record(offset + 1, self._size), {}, b""
                )
            else:
                owned_by_split = start <= offset < stop
            if owned_by_split:
                yield record
            offset = record.end

    def _known_boundary(self, start: int, stop: int) -> int:
        """Return a verified record boundary from which a scan reaches every record in the range, or `stop` if none.

        A gzip member that decodes as a record may be part of a nested archive inside a payload. Such a verbatim copy is
        interrupted within `_MAX_VERBATIM_BYTES`, so a candidate is accepted once consecutive valid records extend
        beyond that distance or reach the end of the file. Otherwise the search restarts from an earlier offset.
        """
        probe = start
        while probe > 0:
            offset = candidate = self._next_record(probe, stop)
            if candidate == stop:
                return stop
            while offset - candidate <= _MAX_VERBATIM_BYTES and (
                record := self._record_at(offset)
            ):
                offset = record.end
            if offset == self._size or offset - candidate > _MAX_VERBATIM_BYTES:
                return candidate
            probe -= start - probe + 2 * _MAX_VERBATIM_BYTES
        return 0

    def _next_record(self, start: int, stop: int) -> int:
        """Return the first offset in the range where the gzip magic bytes begin a valid record, or `stop` if none."""
        for base in range(start, stop, _INFLATE_BYTES):
            window = self._read(
                base, min(_INFLATE_BYTES, stop - base) + len(GZIP_MAGIC) - 1
            )
            magic_pos = window.find(GZIP_MAGIC)
            while magic_pos >= 0:
                if self._record_at(base + magic_pos):
                    return base + magic_pos
                magic_pos = window.find(GZIP_MAGIC, magic_pos + 1)
        return stop

    def _record_at(self, offset: int) -> WarcRecord | None:
        """Parse the record at `offset`, or return None if its gzip member, WARC header or block length is invalid."""
        inflater = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        end = offset
        while not inflater.eof:
            chunk = self._read(end, _INFLATE_BYTES)
            try:
                content += inflater.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not _VERSION_PREFIX.startswith(
                content[: len(_VERSION_PREFIX)]
            ):
                return None
            end += len(chunk) - len(inflater.unused_data)
        header, _, body = bytes(content).partition(_BLANK_LINE)
        fields = _parse_headers(header)
        length = fields.get("content-length", "")
        if (
            "warc-type" not in fields
            or not _CONTENT_LENGTH_PATTERN.fullmatch(length)
            or body[int(length) :] != _BLANK_LINE
        ):
            return None
        return WarcRecord(offset, end, fields, body[: int(length)])

    def _read(self, offset: int, n_bytes: int) -> bytes:
        end = min(offset + n_bytes, self._size)
        if offset < self._buffer_start or end > self._buffer_start + len(self._buffer):
            self._buffer = self._file.read_at(
                min(_READ_BYTES, self._size - offset), offset
            )
            self._buffer_start = offset
        return self._buffer[offset - self._buffer_start : end - self._buffer_start]
