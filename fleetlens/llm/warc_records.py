"""Encode and parse individual WARC records (ISO 28500), uncompressed or as one gzip member each."""

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_HEADER_RE = re.compile(rb"WARC/1\.\d\r\n((?:(?:[\w.-]++:|[ \t])[^\r\n]*+\r\n)++)\r\n")
_FIELD_RE = re.compile(
    r"^([\w.-]+):[ \t]*([^\r\n]*(?:\r\n[ \t][^\r\n]*)*)", re.MULTILINE
)
_CONTENT_LENGTH_RE = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})[ \t]*\r$", re.MULTILINE | re.IGNORECASE
)
_READ_BYTES = 1 << 13


class MalformedRecordError(ValueError):
    """Raised when the bytes at an offset are not a complete, valid record."""


def encode_record(fields: dict[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a WARC record, omitting ``fields`` whose value is None."""
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = (
        f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _BLANK_LINE
    )
    return zlib.compress(record, wbits=_GZIP_WBITS) if compress else record


class ArchiveRange:
    """Reader for records that begin in bytes ``[start, stop)`` of an open archive. They may end far past ``stop``."""

    def __init__(self, file: pa.NativeFile, start: int, stop: int):
        self._file = file
        self._size = file.size()
        self._start = start
        self._stop = stop
        self._compressed = file.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC
        self._data = file.read_at(stop - start + _READ_BYTES, start)
        if not self._compressed:
            self._read_last_header()

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield (offset, successor) for each candidate record, including false positives inside payloads."""
        magic = _GZIP_MAGIC if self._compressed else _WARC_MAGIC
        for match in re.compile(re.escape(magic)).finditer(
            self._data, 0, self._stop - self._start + len(magic) - 1
        ):
            offset = self._start + match.start()
            try:
                yield offset, (
                    self._inflate(offset, keep=False)[1]
                    if self._compressed
                    else self._frame(offset)[2]
                )
            except MalformedRecordError:
                continue

    def record(self, offset: int) -> tuple[dict[str, str], bytes, int]:
        """Return a record's fields keyed by lowercase name, its content block, and the offset of its successor."""
        if self._compressed:
            decompressed, successor = self._inflate(offset, keep=True)
            header, block_start, block_end = _parse_record_layout(decompressed, 0)
            if decompressed[block_end:] != _BLANK_LINE:
                raise MalformedRecordError("a gzip member must hold exactly one record")
            block = decompressed[block_start:block_end]
        else:
            header, block_start, successor = self._frame(offset)
            block = self._read(block_start, successor - len(_BLANK_LINE) - block_start)
        fields = _FIELD_RE.findall(header.decode(errors="replace"))
        return (
            {
                name.lower(): value.replace("\r\n", "").strip(" \t")
                for name, value in fields
            },
            block,
            successor,
        )

    def _read_last_header(self) -> None:
        header_pos = self._data.rfind(
            _WARC_MAGIC, 0, self._stop - self._start + len(_WARC_MAGIC)
        )
        while (
            header_pos >= 0
            and self._data.find(_BLANK_LINE, header_pos) < 0
            and self._start + len(self._data) < self._size
        ):
            self._data += self._file.read_at(
                len(self._data), self._start + len(self._data)
            )

    def _read(self, offset: int, length: int) -> bytes:
        pos = offset - self._start
        length = min(length, self._size - offset)
        if length <= 0:
            return b""
        if pos + length <= len(self._data):
            return self._data[pos : pos + length]
        return self._file.read_at(length, offset)

    def _frame(self, offset: int) -> tuple[bytes, int, int]:
        header, block_start, block_end = _parse_record_layout(
            self._data, offset - self._start
        )
        if self._read(self._start + block_end, len(_BLANK_LINE)) != _BLANK_LINE:
            raise MalformedRecordError("the block does not end where its length says")
        return (
            header,
            self._start + block_start,
            self._start + block_end + len(_BLANK_LINE),
        )

    def _inflate(self, offset: int, keep: bool) -> tuple[bytes, int]:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        while not decompressor.eof:
            if not (chunk := self._read(offset, _READ_BYTES)):
                raise MalformedRecordError("the gzip member is cut off")
            offset += len(chunk)
            try:
                part = decompressor.decompress(chunk)
            except zlib.error as error:
                raise MalformedRecordError(str(error)) from error
            if keep:
                parts.append(part)
        return b"".join(parts), offset - len(decompressor.unused_data)


def _parse_record_layout(data: bytes, pos: int) -> tuple[bytes, int, int]:
    """Return the header lines of the record at ``pos`` and the start and end offsets of its content block."""
    header_match = _HEADER_RE.match(data, pos)
    length_match = header_match and _CONTENT_LENGTH_RE.search(header_match[1])
    if not length_match:
        raise MalformedRecordError("no record header with a length")
    return (
        header_match[1],
        header_match.end(),
        header_match.end() + int(length_match[1]),
    )


def extract_payload(fields: dict[str, str], block: bytes) -> bytes:
    """Strip the leading HTTP header, if any, from ``block``. Transfer and content encodings are not decoded."""
    return (
        block.partition(_BLANK_LINE)[2]
        if fields.get("content-type", "").startswith("application/http")
        else block
    )
