"""Parse and encode WARC records (ISO 28500). Files may be uncompressed or have one gzip member per record.

Headers are parsed first, and the content block is read only on demand. Unread blocks are skipped with a seek in
uncompressed files and in gzip members that store their own length, as those written here do. Other members must be
decompressed to find their end, which is done in small chunks that are discarded.
"""

import io
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

_CHUNK_BYTES = 1 << 16
_MAX_LINE_BYTES = 1 << 24

# Gzip header with the "sl" extra field, which stores the total member size and the uncompressed content size.
_GZIP_HEADER_PREFIX = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_UINT32_PAIR = struct.Struct("<II")
_LINE_BREAK_ESCAPES = str.maketrans({"\r": "%0D", "\n": "%0A"})


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated or is not a valid WARC file."""


@dataclass(frozen=True)
class Record:
    """A WARC record with a lazily read content block.

    ``offset`` is the byte offset of the record or its gzip member. ``read_block`` is valid only until the iterator
    advances to the next record.
    """

    offset: int
    headers: dict[str, str]
    read_block: Callable[[], bytes]


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Encode a record as a single gzip member, percent-encoding any line breaks in its headers."""
    fields = [
        f"{name}: {value}".translate(_LINE_BREAK_ESCAPES)
        for name, value in headers.items()
    ]
    header_text = "\r\n".join(
        ["WARC/1.1", *fields, f"Content-Length: {len(block)}", "", ""]
    )
    content = header_text.encode() + block + b"\r\n\r\n"
    compressor = zlib.compressobj(3, wbits=-zlib.MAX_WBITS)
    compressed = compressor.compress(content) + compressor.flush()
    sizes = _UINT32_PAIR.pack(
        len(_GZIP_HEADER_PREFIX) + len(compressed) + 2 * _UINT32_PAIR.size, len(content)
    )
    return (
        _GZIP_HEADER_PREFIX
        + sizes
        + compressed
        + _UINT32_PAIR.pack(zlib.crc32(content), len(content))
    )


def scan_records(file: BinaryIO) -> Iterator[Record]:
    """Yield the records in a seekable file, with header names lowercased."""
    file_size = file.seek(0, io.SEEK_END)
    file.seek(0)
    if file.read(2) != _GZIP_HEADER_PREFIX[:2]:
        file.seek(0)
        yield from _parse_records(file)
        return
    offset = 0
    while offset < file_size:
        file.seek(offset)
        gzip_header = file.read(len(_GZIP_HEADER_PREFIX) + _UINT32_PAIR.size).ljust(
            24, b"\0"
        )
        has_size_field = (
            gzip_header[3] & 4 and gzip_header[12:16] == _GZIP_HEADER_PREFIX[12:]
        )
        member_size, content_size = (
            _UINT32_PAIR.unpack(gzip_header[16:]) if has_size_field else (0, 0)
        )
        if offset + member_size > file_size:
            raise CorruptArchiveError(f"the gzip member at {offset} is cut short")
        member = _GzipMemberReader(file, offset)
        yield from _parse_records(
            io.BufferedReader(member, 512), offset, content_size if member_size else 0
        )
        offset = offset + member_size if member_size else member.end()


def parse_http_payload(block: bytes) -> tuple[int | None, bytes]:
    """Return the status code and raw body of an HTTP message. The status is None if it is not a response."""
    header_bytes, _, body = block.partition(
        b"\r\n\r\n" if block.partition(b"\n")[0].endswith(b"\r") else b"\n\n"
    )
    tokens = header_bytes[:64].split()
    is_response = (
        len(tokens) > 1
        and tokens[0].startswith(b"HTTP/")
        and tokens[1].isdigit()
        and len(tokens[1]) == 3
    )
    return int(tokens[1]) if is_response else None, body


class _GzipMemberReader(io.RawIOBase):
    """A raw stream that decompresses a single gzip member on demand."""

    def __init__(self, file: BinaryIO, offset: int):
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        self._position = 0
        file.seek(offset)

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        content = b""
        while not content and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(
                min(max(len(buffer), 1024), _CHUNK_BYTES)
            )
            try:
                content = self._inflater.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise CorruptArchiveError(str(error)) from error
            if not compressed and not content and not self._inflater.eof:
                raise CorruptArchiveError("a gzip member is cut short")
        buffer[: len(content)] = content
        self._position += len(content)
        return len(content)

    def end(self) -> int:
        """Return the file offset of the next member. Valid only after this member has been fully read."""
        return self._file.tell() - len(self._inflater.unused_data)


def _parse_records(
    stream: BinaryIO, member_offset: int | None = None, content_size: int = 0
) -> Iterator[Record]:
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"a record begins with {line[:20]!r}")
        offset = stream.tell() - len(line) if member_offset is None else member_offset
        headers = _parse_headers(stream)
        length = int(headers["content-length"])
        block_end = stream.tell() + length
        yield Record(
            offset, headers, lambda length=length: _read_exactly(stream, length)
        )
        if stream.tell() < block_end:
            if content_size == block_end + len(b"\r\n\r\n"):
                return
            if stream.seekable():
                stream.seek(block_end - 1)
            while stream.tell() < block_end:
                _read_exactly(stream, min(block_end - stream.tell(), _CHUNK_BYTES))


def _parse_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse a record's headers, joining folded lines with a space and repeated headers' values with a comma."""
    headers: dict[str, str] = {}
    name = None
    while (line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace")) not in (
        "\r\n",
        "\n",
    ):
        if not line.endswith("\n"):
            raise CorruptArchiveError("a record's headers are cut short")
        if name and line[0] in " \t":
            headers[name] += " " + line.strip(" \t\r\n")
            continue
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t\r\n")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not headers.get("content-length", "").isdecimal():
        raise CorruptArchiveError("a record has no valid Content-Length")
    return headers


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    content = stream.read(length)
    if len(content) < length:
        raise CorruptArchiveError("a record's block is cut short")
    return content
