"""Detect WARC record boundaries in uncompressed files and in gzip members."""

import re
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

MAX_HEADER_BYTES = 1 << 20
BLANK_LINE = b"\r\n\r\n"
RECORD_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")

_HEADER_FIELDS_PATTERN = re.compile(
    rb"(?:[!-9;-~]++:[^\r\n]*+\r\n(?:[ \t][^\r\n]*+\r\n)*+)++\r\n"
)
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\nContent-Length:[ \t]*([0-9]{1,18})[ \t]*\r", re.IGNORECASE
)
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
# Deflate's maximum compression ratio is about 1000:1, so a chunk decompresses to at most 17 MB.
_CHUNK_BYTES = 16 << 10
_FETCH_BYTES = 1 << 20


class InvalidRecordError(ValueError):
    """Raised when a candidate's bytes cannot be parsed as complete records."""


class Record(NamedTuple):
    """A record's header lines, content block and total size including framing."""

    lines: bytes
    block: bytes
    size: int

    def contents(self) -> tuple[dict[str, str], bytes | None, bytes]:
        """Return the header fields by lowercase name, the HTTP head (if any) and the payload."""
        lines = _LINE_FOLD_PATTERN.sub(" ", self.lines.decode(errors="replace")).split(
            "\r\n"
        )
        pairs = (line.split(":", 1) for line in lines if line)
        fields = {name.lower(): value.strip(" \t") for name, value in pairs}
        if not fields.get("content-type", "").lower().startswith("application/http"):
            return fields, None, self.block
        http_head, _, payload = self.block.partition(BLANK_LINE)
        return fields, http_head, payload


class FileRange:
    """A byte range of a file, buffered in one read. Bytes past its end are fetched on demand."""

    def __init__(self, file: pa.NativeFile, start: int, length: int):
        self._file, self._size = file, file.size()
        self.is_compressed = bool(GZIP_MAGIC.match(self._fetch(0, 3)))
        self.start, self.data = start, self._fetch(start, length)

    def _fetch(self, offset: int, length: int) -> bytes:
        length = min(length, self._size - offset)
        return self._file.read_at(length, offset) if length > 0 else b""

    def read(self, offset: int, length: int) -> bytes:
        """Read `length` bytes at a file offset, or fewer at the end of the file."""
        buffered = self.data[offset - self.start : offset - self.start + length]
        return buffered if len(buffered) == length else self._fetch(offset, length)

    def pieces(self, offset: int) -> Iterator[memoryview]:
        """Yield the rest of the file in small chunks, starting at an offset within the range."""
        data = memoryview(self.data)[offset - self.start :]
        while data:
            yield from (
                data[pos : pos + _CHUNK_BYTES]
                for pos in range(0, len(data), _CHUNK_BYTES)
            )
            offset += len(data)
            data = memoryview(self._fetch(offset, _FETCH_BYTES))


class _Header(NamedTuple):
    """A record's header lines and the start and end offsets of its content block."""

    lines: bytes
    block_start: int
    block_end: int


class _GzipMember:
    """The decompressed chunks of one gzip member. Once they are read, `end` is its end offset."""

    def __init__(self, source: FileRange, offset: int):
        self._packed = source.pieces(offset)
        self.end = offset

    def __iter__(self) -> Iterator[bytes]:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        for chunk in self._packed:
            yield decompressor.decompress(chunk)
            self.end += len(chunk) - len(decompressor.unused_data)
            if decompressor.eof:
                return
        raise InvalidRecordError


def find_record_candidates(source: FileRange, stop: int) -> Iterator[tuple[int, int]]:
    """Yield (start, end) offsets for each candidate record or gzip member starting before `stop`."""
    magic, find_end = (
        (GZIP_MAGIC, _find_member_end)
        if source.is_compressed
        else (RECORD_MAGIC, _find_record_end)
    )
    for match in magic.finditer(source.data):
        if (offset := source.start + match.start()) >= stop:
            return
        if end := find_end(source, offset):
            yield offset, end


def records(source: FileRange) -> Iterator[tuple[int, Record]]:
    """Yield each record in a range with verified boundaries, with its record or member offset."""
    offset = source.start
    if not source.is_compressed:
        for record in _split_records([source.data]):
            yield offset, record
            offset += record.size
        return
    while offset < source.start + len(source.data):
        member = _GzipMember(source, offset)
        yield from ((offset, record) for record in _split_records(member))
        offset = member.end


def _parse_header(data: bytes | bytearray, offset: int) -> _Header | None:
    magic_match = RECORD_MAGIC.match(data, offset)
    fields_match = magic_match and _HEADER_FIELDS_PATTERN.match(
        data, magic_match.end(), offset + MAX_HEADER_BYTES
    )
    length_match = fields_match and _CONTENT_LENGTH_PATTERN.search(
        data, offset, fields_match.end()
    )
    return length_match and _Header(
        fields_match[0], fields_match.end(), fields_match.end() + int(length_match[1])
    )


def _find_record_end(source: FileRange, offset: int) -> int | None:
    header = _parse_header(source.data, offset - source.start)
    if (
        header
        and source.read(source.start + header.block_end, len(BLANK_LINE)) == BLANK_LINE
    ):
        return source.start + header.block_end + len(BLANK_LINE)
    return None


def _find_member_end(source: FileRange, offset: int) -> int | None:
    member = _GzipMember(source, offset)
    try:
        for _ in _split_records(member):
            pass
    except (InvalidRecordError, zlib.error):
        return None
    return member.end


def _split_records(chunks: Iterable[bytes]) -> Iterator[Record]:
    """Parse records from a byte stream, buffering at most one chunk and one record at a time."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        while True:
            header = _parse_header(buffer, 0)
            size = header.block_end + len(BLANK_LINE) if header else MAX_HEADER_BYTES
            if len(buffer) < size:
                break
            if not header or buffer[header.block_end : size] != BLANK_LINE:
                raise InvalidRecordError
            yield Record(
                header.lines, bytes(buffer[header.block_start : header.block_end]), size
            )
            del buffer[:size]
    if buffer:
        raise InvalidRecordError
