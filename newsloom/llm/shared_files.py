"""Binary file writes and byte-range reads on storage shared by all executors."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

# Ranges at most this far apart are coalesced into one request until it reaches the size limit.
_MAX_GAP_BYTES = 2**14
_MAX_REQUEST_BYTES = 2**22


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves to the same file on every executor."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, location = _resolve_filesystem(path)
    return file_system.open_input_file(location)


def create_file(path: str) -> pa.NativeFile:
    """Open a new file for writing."""
    file_system, location = _resolve_filesystem(path)
    file_system.create_dir(location.rpartition("/")[0])
    return file_system.open_output_stream(location, compression=None, buffer_size=2**20)


def write_file_atomically(path: str, content: bytes) -> None:
    """Write a temporary file and move it into place. Safe for multiple task attempts that write the same content."""
    suffix = f".{uuid.uuid4().hex}.draft"
    with create_file(path + suffix) as temp_file:
        temp_file.write(content)
    file_system, location = _resolve_filesystem(path)
    file_system.move(location + suffix, location)


def read_exactly(file: pa.NativeFile, start: int, length: int) -> bytes:
    """Read a byte range, raising ``ValueError`` if it extends past the end of the file."""
    if start + length > file.size():
        raise ValueError(f"the file ends before byte {start + length}")
    return file.read_at(length, start)


def read_ranges(
    file: pa.NativeFile, starts: Sequence[int], ends: Sequence[int]
) -> Iterator[list[bytes]]:
    """Read byte ranges, which must be in ascending order, yielding one list per coalesced request."""
    first = 0
    while first < len(starts):
        offset, read_end, stop = starts[first], ends[first], first + 1
        while (
            stop < len(starts)
            and starts[stop] - read_end <= _MAX_GAP_BYTES
            and read_end - offset < _MAX_REQUEST_BYTES
        ):
            read_end, stop = max(read_end, ends[stop]), stop + 1
        buffer = read_exactly(file, offset, read_end - offset)
        yield [
            buffer[start - offset : end - offset]
            for start, end in zip(starts[first:stop], ends[first:stop])
        ]
        first = stop


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))
