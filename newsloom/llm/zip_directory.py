"""Locate ZIP members from the central directory using a few range reads, without extracting the archive."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

from newsloom.llm.shared_files import read_exactly

STORED, DEFLATED = 0, 8

# Record signatures and struct layouts from the ZIP file format specification. Unused fields are skipped.
_END_RECORD = b"PK\x05\x06", "<8xIIH"
_ZIP64_LOCATOR = b"PK\x06\x07", "<4xQ4x"
_ZIP64_END_RECORD = b"PK\x06\x06", "<36xQQ"
_DIRECTORY_ENTRY = b"PK\x01\x02", "<4xHH8xIIHHH8xI"
_LOCAL_HEADER = b"PK\x03\x04", "<22xHH"
_ZIP64_EXTRA_TAG = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_ENCRYPTED_FLAG, _UTF8_FLAG = 0x1, 0x800
_MAX_COMMENT_BYTES = 0xFFFF
_CHUNK_BYTES = 2**20


class Member(NamedTuple):
    """A file in a ZIP archive. ``size`` is its compressed size in bytes."""

    name: str
    method: int
    header_start: int
    size: int

    def start(self, file: pa.NativeFile) -> int:
        """Return the member's data offset. Reads the local header, which may be longer than the directory entry."""
        lengths = _unpack(
            _LOCAL_HEADER,
            read_exactly(file, self.header_start, _record_size(_LOCAL_HEADER)),
        )
        return self.header_start + _record_size(_LOCAL_HEADER) + sum(lengths)

    def chunks(self, file: pa.NativeFile) -> Iterator[bytes]:
        """Stream the member's uncompressed content in chunks of bounded size."""
        if self.method not in (STORED, DEFLATED):
            raise ValueError(
                f"{self.name} has the unknown compression method {self.method}"
            )
        start = self.start(file)
        offsets = range(0, self.size, _CHUNK_BYTES)
        raw = (
            read_exactly(file, start + offset, min(_CHUNK_BYTES, self.size - offset))
            for offset in offsets
        )
        return raw if self.method == STORED else decompress_chunks(raw, -zlib.MAX_WBITS)


def list_members(file: pa.NativeFile) -> list[Member]:
    """Parse the central directory entries, using ZIP64 extra fields for sizes and offsets that exceed 32 bits."""
    size, start = _locate_directory(file)
    directory = read_exactly(file, start, size)
    position = 0
    members = []
    while position < size:
        flags, method, compressed_size, file_size, *lengths, offset = _unpack(
            _DIRECTORY_ENTRY, directory, position
        )
        name_start = position + _record_size(_DIRECTORY_ENTRY)
        extra_start = name_start + lengths[0]
        position = name_start + sum(lengths)
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise ValueError(f"{name} is encrypted")
        zip64 = _parse_zip64_extra(directory[extra_start : extra_start + lengths[1]])
        file_size, compressed_size, offset = (
            next(zip64, n) if n == _ZIP64_SENTINEL else n
            for n in (file_size, compressed_size, offset)
        )
        members.append(Member(name, method, offset, compressed_size))
    return members


def decompress_chunks(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams, yielding chunks of bounded size."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk, _CHUNK_BYTES)
            chunk = decompressor.unconsumed_tail
            if decompressor.eof:
                chunk = decompressor.unused_data
                decompressor = zlib.decompressobj(window_bits)
    yield decompressor.flush()


def _locate_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the size and offset of the central directory."""
    length = min(
        file.size(),
        _record_size(_ZIP64_LOCATOR) + _record_size(_END_RECORD) + _MAX_COMMENT_BYTES,
    )
    tail = read_exactly(file, file.size() - length, length)
    position = max(length - struct.calcsize(_END_RECORD[1]), 0)
    # The signature may also appear in the archive comment, so only accept a record whose comment ends at EOF.
    while (position := tail.rfind(_END_RECORD[0], 0, position)) >= 0:
        size, start, comment_length = _unpack(_END_RECORD, tail, position)
        if position + _record_size(_END_RECORD) + comment_length != length:
            continue
        locator_offset = position - _record_size(_ZIP64_LOCATOR)
        if locator_offset < 0 or not tail.startswith(_ZIP64_LOCATOR[0], locator_offset):
            return size, start
        (zip64_end_offset,) = _unpack(_ZIP64_LOCATOR, tail, locator_offset)
        return _unpack(
            _ZIP64_END_RECORD,
            read_exactly(file, zip64_end_offset, _record_size(_ZIP64_END_RECORD)),
        )
    raise ValueError("there is no ZIP directory")


def _parse_zip64_extra(extra: bytes) -> Iterator[int]:
    while len(extra) >= 4:
        tag, length = struct.unpack_from("<HH", extra)
        if tag == _ZIP64_EXTRA_TAG:
            yield from struct.unpack_from(f"<{length // 8}Q", extra, 4)
        extra = extra[4 + length :]


def _record_size(record_spec: tuple[bytes, str]) -> int:
    return len(record_spec[0]) + struct.calcsize(record_spec[1])


def _unpack(
    record_spec: tuple[bytes, str], buffer: bytes, position: int = 0
) -> tuple[int, ...]:
    signature, layout = record_spec
    if not buffer.startswith(signature, position) or position + _record_size(
        record_spec
    ) > len(buffer):
        raise ValueError(f"a ZIP record {signature!r} is missing or cut off")
    return struct.unpack_from(layout, buffer, position + len(signature))
