"""Read and write individual WARC records (ISO 28500), either uncompressed or as one gzip member per record.

Like common crawlers, this module stores each member's length in the ``sl`` extra field of its gzip header, so readers
can skip a member without decompressing it.
"""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

_LINE_END = b"\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
# Deflate, FEXTRA flag, no mtime, unknown OS; then a 12-byte extra field holding subfield "sl" with 8 bytes of data.
_GZIP_MEMBER_PREFIX = (
    _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff" + b"\x0c\x00sl\x08\x00"
)
_UINT32_PAIR = struct.Struct("<II")
_MAX_LINE_BYTES = 1 << 20


def encode_headers(first_line: str, headers: Mapping[str, object]) -> bytes:
    """Serialise headers, omitting None values. CR and LF are percent-encoded to prevent header injection."""
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    escaped_lines = (line.replace("\r", "%0D").replace("\n", "%0A") for line in lines)
    return "\r\n".join([first_line, *escaped_lines, "", ""]).encode()


def encode_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialise a record as a gzip member, or uncompressed if the compression ``level`` is 0."""
    record = (
        encode_headers("WARC/1.1", {**headers, "Content-Length": len(block)})
        + block
        + 2 * _LINE_END
    )
    if not level:
        return record
    deflated = zlib.compress(record, level, -zlib.MAX_WBITS)
    sizes = _UINT32_PAIR.pack(
        len(_GZIP_MEMBER_PREFIX) + len(deflated) + 2 * _UINT32_PAIR.size, len(record)
    )
    return (
        _GZIP_MEMBER_PREFIX
        + sizes
        + deflated
        + _UINT32_PAIR.pack(zlib.crc32(record), len(record))
    )


def read_headers(stream: BinaryIO) -> tuple[str, dict[str, str]]:
    """Read the first line and the headers up to a blank line, lower-casing names and joining folded lines."""
    first_line = stream.readline(_MAX_LINE_BYTES)
    headers = {}
    name = ""
    while line := stream.readline().rstrip(_LINE_END).decode(errors="replace"):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip(" \t")
    return first_line.decode(errors="replace").strip(), headers


def read_records(
    file: io.BufferedReader, should_read_block: Callable[[dict[str, str]], bool]
) -> Iterator[tuple[int, dict[str, str], bytes | None]]:
    """Yield each record's offset, headers and block (None if skipped). Raise ``ValueError`` on a corrupt record."""
    file_size = file.seek(0, io.SEEK_END)
    offset = file.seek(0)
    while offset < file_size:
        prefix = file.read(len(_GZIP_MEMBER_PREFIX) + _UINT32_PAIR.size)
        file.seek(offset)
        try:
            if prefix.startswith(_GZIP_MAGIC):
                headers, block = _read_member(
                    file, prefix, file_size, should_read_block
                )
            else:
                headers, length = _read_warc_headers(file)
                block = file.read(length) if should_read_block(headers) else None
                file.seek(length if block is None else 0, io.SEEK_CUR)
                _expect_record_end(file)
        except (ValueError, zlib.error) as error:
            raise ValueError(
                f"the record at byte {offset} is damaged: {error}"
            ) from error
        yield offset, headers, block
        offset = file.tell()


def _read_member(
    file: io.BufferedReader,
    prefix: bytes,
    file_size: int,
    should_read_block: Callable[[dict[str, str]], bool],
) -> tuple[dict[str, str], bytes | None]:
    declared_end = _declared_member_end(file, prefix, file_size)
    member = io.BufferedReader(_GzipMemberReader(file), 1024)
    headers, length = _read_warc_headers(member)
    if should_read_block(headers):
        block = member.read(length)
    elif declared_end:
        file.seek(declared_end)
        return headers, None
    else:
        block = None
        while length and (skipped := len(member.read(min(length, 1 << 20)))):
            length -= skipped
    _expect_record_end(member)
    if member.read(1):
        raise ValueError("its gzip member holds more than one record")
    return headers, block


def _declared_member_end(
    file: io.BufferedReader, prefix: bytes, file_size: int
) -> int | None:
    """Return the end offset from the member's ``sl`` field if it points to EOF or another member, otherwise None."""
    if (
        len(prefix) < len(_GZIP_MEMBER_PREFIX) + _UINT32_PAIR.size
        or not prefix[3] & 4
        or prefix[12:16] != _GZIP_MEMBER_PREFIX[12:16]
    ):
        return None
    offset = file.tell()
    end = offset + _UINT32_PAIR.unpack_from(prefix, len(_GZIP_MEMBER_PREFIX))[0]
    file.seek(min(end, file_size))
    is_boundary = (
        end == file_size or end > offset and file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    )
    file.seek(offset)
    return end if is_boundary else None


def _read_warc_headers(stream: BinaryIO) -> tuple[dict[str, str], int]:
    version, headers = read_headers(stream)
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise ValueError("it lacks a WARC version or a length")
    return headers, int(headers["content-length"])


def _expect_record_end(stream: BinaryIO) -> None:
    if stream.read(2 * len(_LINE_END)) != 2 * _LINE_END:
        raise ValueError("it does not end where its length says")


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompresses one gzip member. Once it is fully read, the file is positioned at the next member."""

    def __init__(self, file: io.BufferedReader) -> None:
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, target: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(4096)
            if not compressed:
                raise ValueError("it is cut short")
            data = self._inflater.decompress(compressed, len(target))
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
        target[: len(data)] = data
        return len(data)
