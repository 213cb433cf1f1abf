"""Serialization and parsing of individual WARC records (ISO 28500) and their index lines."""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

GZIP_WINDOW = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"
_INFLATE_STEP = 2**14
_INDEX_HEADER = re.compile(r"![\w-]+ | CDX ")


class Record(NamedTuple):
    """A WARC record with header ``fields`` keyed by lowercase name and a ``payload`` that excludes HTTP headers."""

    fields: dict[str, str]
    payload: bytes


class Location(NamedTuple):
    """The byte range of the record for ``url`` in the WARC file named ``member``."""

    member: str
    url: str | None
    offset: int
    length: int


def format_record(
    fields: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as a separate gzip stream to allow random access. Null fields are omitted."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    compressor = zlib.compressobj(compression_level, wbits=GZIP_WINDOW)
    return (
        compressor.compress(header + _BLANK_LINE + block + _BLANK_LINE)
        + compressor.flush()
    )


def parse_record(raw: bytes) -> Record:
    """Parse a gzipped or uncompressed record. The payload keeps its original content encoding."""
    if raw.startswith(_GZIP_MAGIC):
        raw = zlib.decompress(raw, GZIP_WINDOW)
    fields, start, end = _parse_header(raw, 0)
    if end > len(raw):
        raise ValueError("a WARC record is cut off")
    block = raw[start:end]
    is_http = fields.get("content-type", "").startswith("application/http")
    return Record(fields, block.partition(_BLANK_LINE)[2] if is_http else block)


def format_index_line(location: Location, timestamp: str, digest: str) -> str:
    """Format a CDXJ line. The SURT-style key reverses the URL's host labels so that a site's lines sort together."""
    host, path = re.match(
        r"(?:\w+://)?(?:www\.)?([^/?#]*)([^#]*)", location.url.lower()
    ).groups()
    entry = {
        "url": location.url,
        "digest": digest,
        "offset": location.offset,
        "length": location.length,
    }
    key = ",".join(reversed(host.split("."))) + ")" + (path or "/")
    return f"{key} {timestamp} {json.dumps(entry | {'filename': location.member})}\n"


def parse_index(chunks: Iterable[bytes]) -> Iterator[Location]:
    """Parse record locations from a CDXJ index or a standard 11-field CDX index."""
    for line in _iter_lines(chunks):
        if not line.strip() or _INDEX_HEADER.match(line):
            continue
        _, _, rest = line.split(" ", 2)
        if rest.startswith("{"):
            entry = json.loads(rest)
            member = entry["filename"]
            url = entry.get("url")
            offset = entry["offset"]
            length = entry["length"]
        else:
            url, *_, length, offset, member = rest.split()
        yield Location(member, url, int(offset), int(length))


def scan_records(member: str, chunks: Iterable[bytes]) -> Iterator[Location]:
    """Scan an unindexed WARC file in a single pass and yield the location of each record."""
    offset = 0
    for length in (_stream_lengths if member.endswith(".gz") else _record_lengths)(
        chunks
    ):
        yield Location(member, None, offset, length)
        offset += length


def _parse_header(content: bytes, position: int) -> tuple[dict[str, str], int, int]:
    """Return the header fields of the record at ``position`` and the start and end offsets of its content block."""
    end = content.find(_BLANK_LINE, position)
    if end < 0 or not content.startswith(b"WARC/", position):
        raise ValueError("a WARC header is missing")
    _, *lines = re.sub(
        r"\r\n[ \t]+", " ", content[position:end].decode(errors="replace")
    ).split("\r\n")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("a WARC header has no length")
    start = end + len(_BLANK_LINE)
    return fields, start, start + int(fields["content-length"])


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[str]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from (line.decode(errors="replace") for line in lines)
    yield partial_line.decode(errors="replace")


def _stream_lengths(chunks: Iterable[bytes]) -> Iterator[int]:
    decompressor = zlib.decompressobj(GZIP_WINDOW)
    length = 0
    for data in (
        chunk[i : i + _INFLATE_STEP]
        for chunk in chunks
        for i in range(0, len(chunk), _INFLATE_STEP)
    ):
        while data:
            decompressor.decompress(data)
            length = length + len(data) - len(decompressor.unused_data)
            data = decompressor.unused_data
            if decompressor.eof:
                yield length
                decompressor = zlib.decompressobj(GZIP_WINDOW)
                length = 0
    if length:
        raise ValueError("the last WARC record is cut off")


def _record_lengths(chunks: Iterable[bytes]) -> Iterator[int]:
    buffer, position = b"", 0
    for chunk in chunks:
        buffer, position = buffer[position:] + chunk, max(position - len(buffer), 0)
        while buffer.find(_BLANK_LINE, position) >= 0:
            end = _parse_header(buffer, position)[2] + len(_BLANK_LINE)
            yield end - position
            position = end
    if position != len(buffer):
        raise ValueError("the last WARC record is cut off")
