"""WARC record serialization (ISO 28500) and a reader that recovers from corrupt records."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

MAX_RECORD_BYTES = 1 << 30

_GZIP = 16 + zlib.MAX_WBITS
_GZIP_LEVEL = 4
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern
)
_START_BYTES = len(b"WARC/1.1\r\n")
_BLANK_LINE = b"\r\n\r\n"
_MANDATORY_FIELDS = {"warc-record-id", "warc-type", "warc-date", "content-length"}
_CHECKED_DIGESTS = ("md5", "sha1", "sha256")

_BUFFER_BYTES = 1 << 20
_STEP_BYTES = 1 << 13


class Record(NamedTuple):
    """A valid record: its byte range in the file, its header fields keyed by lowercase name, and its payload."""

    start: int
    end: int
    fields: dict[str, str]
    payload: bytes


class Gap(NamedTuple):
    """A byte range that could not be parsed as a valid record, with the first validation error in that range."""

    start: int
    end: int
    fault: str


class _CorruptRecordError(Exception):
    pass


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_compressed_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as one gzip member, adding its length and block digest and omitting fields set to None."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return zlib.compress(
        b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE]),
        _GZIP_LEVEL,
        _GZIP,
    )


def scan_archive(
    file: pa.NativeFile, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record | Gap]:
    """Yield records and gaps that together cover every byte of a compressed, uncompressed or mixed archive.

    After a validation error, each subsequent gzip header and version line is tried until one starts a valid record.
    A record whose declared or decompressed size exceeds `max_record_bytes` is also invalid. If a gzip member contains
    multiple records, each of them, and any gap between them, reports the byte range of the whole member.
    """
    return _ArchiveReader(file, max_record_bytes, may_be_compressed=True).entries()


class _ArchiveReader:
    def __init__(
        self, file: pa.NativeFile, max_record_bytes: int, may_be_compressed: bool
    ):
        self._file, self._size = file, file.size()
        self._limit = max_record_bytes
        self._may_be_compressed = may_be_compressed
        self._buffer, self._buffer_start = b"", 0

    def entries(self) -> Iterator[Record | Gap]:
        offset, gap = 0, None
        while offset < self._size:
            try:
                is_gzip = (
                    self._may_be_compressed
                    and self._read(offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC
                )
                parsed = self._member(offset) if is_gzip else [self._record(offset)]
            except _CorruptRecordError as error:
                gap = gap or Gap(offset, self._size, str(error))
                offset = self._next_start(offset + 1)
                continue
            if gap:
                yield gap._replace(end=offset)
            yield from parsed
            offset, gap = parsed[-1].end, None
        if gap:
            yield gap

    def _member(self, start: int) -> list[Record | Gap]:
        decompressor, content, end = zlib.decompressobj(_GZIP), bytearray(), start
        while not decompressor.eof:
            if not (chunk := self._read(end, _STEP_BYTES)):
                raise _CorruptRecordError("truncated member")
            try:
                content += decompressor.decompress(chunk)
            except zlib.error as error:
                raise _CorruptRecordError("corrupt member") from error
            if len(content) > self._limit:
                raise _CorruptRecordError("oversized record")
            end += len(chunk) - len(decompressor.unused_data)
        parsed = list(
            _ArchiveReader(
                pa.BufferReader(content), self._limit, may_be_compressed=False
            ).entries()
        )
        if not any(isinstance(entry, Record) for entry in parsed):
            raise _CorruptRecordError(parsed[0].fault if parsed else "empty member")
        return [entry._replace(start=start, end=end) for entry in parsed]

    def _record(self, start: int) -> Record:
        header = self._head(start)
        lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
            "\r\n"
        )[1:]
        fields = {
            name.lower(): value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        }
        is_valid = (
            all(":" in line for line in lines) and _MANDATORY_FIELDS <= fields.keys()
        )
        if not is_valid or not re.fullmatch(r"[0-9]{1,18}", fields["content-length"]):
            raise _CorruptRecordError("bad header")
        block_start = start + len(header) + len(_BLANK_LINE)
        length = int(fields["content-length"])
        if length > self._limit:
            raise _CorruptRecordError("oversized record")
        if self._read(block_start + length, len(_BLANK_LINE)) != _BLANK_LINE:
            raise _CorruptRecordError("wrong length")

        block = self._read(block_start, length)
        is_http = fields.get("content-type", "").startswith("application/http")
        payload = block.partition(_BLANK_LINE)[2] if is_http else block
        if "warc-block-digest" in fields:
            _verify_digest(fields["warc-block-digest"], block)
        elif fields["warc-type"] != "revisit":
            _verify_digest(fields.get("warc-payload-digest", ""), payload)
        return Record(start, block_start + length + len(_BLANK_LINE), fields, payload)

    def _head(self, start: int) -> bytes:
        """Read the version line and header fields. A truncated header is detected when it runs into the next one."""
        if not _VERSION_LINE.match(self._read(start, _START_BYTES)):
            raise _CorruptRecordError("no record here")
        length = _STEP_BYTES
        while True:
            header, blank_line, _ = self._read(start, length).partition(_BLANK_LINE)
            overlaps_next_header = (
                b"\nWARC/" in header or header.lower().count(b"\nwarc-type:") > 1
            )
            is_unterminated = not blank_line and (
                len(header) < length or length > self._limit
            )
            if overlaps_next_header or is_unterminated:
                raise _CorruptRecordError("bad header")
            if blank_line:
                return header
            length *= 2

    def _next_start(self, offset: int) -> int:
        for chunk_start in range(offset, self._size, _STEP_BYTES):
            match = _RECORD_START_PATTERN.search(
                self._read(chunk_start, _STEP_BYTES + _START_BYTES)
            )
            if match and match.start() < _STEP_BYTES:
                return chunk_start + match.start()
        return self._size

    def _read(self, offset: int, length: int) -> bytes:
        end = min(offset + length, self._size)
        if offset >= end:
            return b""
        if offset < self._buffer_start or end > self._buffer_start + len(self._buffer):
            read_size = min(max(length, _BUFFER_BYTES), self._size - offset)
            self._buffer, self._buffer_start = (
                self._file.read_at(read_size, offset),
                offset,
            )
        return self._buffer[offset - self._buffer_start : end - self._buffer_start]


def _verify_digest(labelled_digest: str, data: bytes) -> None:
    algorithm, _, expected = labelled_digest.lower().partition(":")
    if algorithm in _CHECKED_DIGESTS:
        digest = hashlib.new(algorithm, data).digest()
        if expected.rstrip("=") not in (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        ):
            raise _CorruptRecordError("wrong digest")
