"""Read and write web archives in the WACZ format: ZIP packages that contain WARC files and their indexes.

Packages are read without being extracted. The first stage reads only each package's central directory and indexes. The
record locations are then grouped into splits of a few megabytes and fetched by byte range, so a large package is read
by many tasks in parallel, and records filtered out at the index stage are never read.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import partial
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    count,
    expr,
    lit,
    lpad,
    sha1,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from newsloom.llm import warc, zip_directory
from newsloom.llm.batches import text_slices
from newsloom.llm.documents import utf8
from newsloom.llm.shared_files import create_file, open_file, qualify_path, read_ranges
from newsloom.llm.workspace import Workspace
from newsloom.session import get_shuffle_partitions
from newsloom.sources import files

_WARC_NAME = "data.warc.gz"
_PACKAGE_LIST = "package_list"
_HTTP_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LOCATIONS_PER_BATCH = 10_000
# Maps output column names to WARC header fields.
_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "page_id": "warc-page-id",
    "refers_to": "warc-refers-to",
}
_LOCATION_SCHEMA = pa.schema(
    {"package": pa.string(), "url": pa.string(), "start": pa.int64(), "end": pa.int64()}
)
_RECORD_SCHEMA = pa.schema(
    {"package": pa.string(), "start": pa.int64()}
    | dict.fromkeys(_HEADER_FIELDS, pa.string())
    | {"payload": pa.binary()}
)


def payload_digest(payload: Column | str) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, the encoding used in WARC files."""

    def hex_to_base32(digest: Column) -> Column:
        digits = concat(
            *(
                lpad(conv(substring(digest, 10 * i + 1, 10), 16, 32), 8, "0")
                for i in range(4)
            )
        )
        return translate(
            digits,
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return transform(array(sha1(payload)), hex_to_base32)[0]


def write_packages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    package_records: int = 100_000,
    compression_level: int = 3,
) -> None:
    """Write WACZ packages to a new folder, with one WARC record per row of ``page_id``, ``url`` and ``html``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id gets the
    response record, and the others get revisit records that refer to it. A null html becomes an empty payload, a null
    url becomes ``about:blank``, and a null id sorts lowest. Duplicate rows each produce a record. Empty input produces
    no packages.

    Committed packages are listed in a manifest table in the same folder, because failed tasks may leave orphan files.
    """
    spark = pages.sparkSession
    folder = qualify_path(spark, folder)
    if files.list_dir(spark, folder):
        raise FileExistsError(folder)
    pages = pages.select("page_id", "url", utf8("html").alias("payload"))
    pages = pages.withColumns(
        {"digest": payload_digest("payload"), "size": F.length("payload")}
    )
    capture_time = (captured_at or datetime.now()).astimezone(timezone.utc)
    with Workspace(spark, "packages") as workspace:
        originals = pages.where(col("size") >= min_revisit_bytes).groupBy("digest")
        originals = originals.agg(
            F.max("page_id").alias("original"), count("*").alias("copies")
        )
        pages = pages.join(
            workspace.table(originals.where("copies > 1").drop("copies")),
            "digest",
            "left",
        )
        original_id = when(~col("original").eqNullSafe(col("page_id")), col("original"))
        payload = when(original_id.isNull(), col("payload")).otherwise(lit(b""))
        write = partial(
            _write_partition, folder, capture_time, package_records, compression_level
        )
        manifest = pages.withColumns(
            {"original": original_id, "payload": payload}
        ).mapInArrow(write, "name string")
        manifest.write.parquet(f"{folder}/{_PACKAGE_LIST}")


def list_packages(spark: SparkSession, path: str) -> DataFrame:
    """List ``package`` paths from the ``write_packages`` manifest, or else all .wacz and .zip files under ``path``."""
    if files.exists(spark, f"{path}/{_PACKAGE_LIST}"):
        manifest = spark.read.parquet(f"{path}/{_PACKAGE_LIST}")
        return manifest.select(
            concat(lit(f"{qualify_path(spark, path)}/"), "name").alias("package")
        )
    package_files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{wacz,zip}", recursiveFileLookup=True
    )
    return package_files.select(col("path").alias("package"))


def locate_records(packages: DataFrame) -> DataFrame:
    """Read each record's ``package``, ``url``, and ``start`` and ``end`` byte offsets in the package from the indexes.

    Unindexed WARC files are scanned instead, and their records have a null ``url``. Corrupt packages raise an error,
    as do WARC files compressed at the ZIP level, because they do not support range reads.
    """
    repartitioned = packages.select("package").repartition(
        get_shuffle_partitions(packages.sparkSession), "package"
    )
    return repartitioned.mapInArrow(
        _locate_partition_records, from_arrow_schema(_LOCATION_SCHEMA)
    )


def read_records(locations: DataFrame, stretch_bytes: int = 2**22) -> DataFrame:
    """Read the record at each distinct location: ``package``, ``start``, the main header fields, and ``payload``."""
    ranges = sort_array(collect_set(struct("start", "end"))).alias("ranges")
    splits = locations.withColumn("stretch", expr(f"start div {stretch_bytes}"))
    # Location rows are tiny compared with the data they point to, so their partitions must not be coalesced by size.
    splits = splits.repartition(
        get_shuffle_partitions(locations.sparkSession), "package", "stretch"
    )
    return (
        splits.groupBy("package", "stretch")
        .agg(ranges)
        .mapInArrow(_read_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return payload metadata for every response and revisit, resolving each revisit to its original response.

    The columns are ``page_id``, ``url``, ``record_type``, ``payload_bytes``, ``payload_digest`` and ``refers_to`` (the
    original page id, for revisits). The last three are null for a revisit whose response is missing from the input.
    """
    captures = records.where("record_type IN ('response', 'revisit')")
    is_revisit = col("record_type") == "revisit"
    metadata = [
        F.length("payload").cast("long").alias("bytes"),
        payload_digest("payload").alias("digest"),
        "page_id",
    ]
    with Workspace(records.sparkSession, "captures") as workspace:
        response_id = (
            when(is_revisit, col("refers_to"))
            .otherwise(col("record_id"))
            .alias("holder")
        )
        response_metadata = when(~is_revisit, struct(*metadata)).alias("own")
        captures = workspace.result(
            captures.select(
                "page_id", "url", "record_type", response_id, response_metadata
            )
        )
        responses = workspace.result(
            captures.where(~is_revisit)
            .groupBy("holder")
            .agg(F.max("own").alias("held"))
        )
    resolved = coalesce("own", "held")
    return captures.join(responses, "holder", "left").select(
        "page_id",
        "url",
        "record_type",
        resolved["bytes"].alias("payload_bytes"),
        resolved["digest"].alias("payload_digest"),
        when(is_revisit, resolved["page_id"]).alias("refers_to"),
    )


def _write_partition(
    folder: str,
    moment: datetime,
    package_records: int,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    slices = (
        batch[rows] for batch in batches for rows in text_slices(batch["payload"])
    )
    pages = chain.from_iterable(rows.to_pylist() for rows in slices)
    for first_page in pages:
        name = f"{uuid.uuid4().hex}.wacz"
        with create_file(f"{folder}/{name}") as file, zipfile.ZipFile(
            file, "w"
        ) as package:
            _write_package_contents(
                package,
                chain([first_page], islice(pages, package_records - 1)),
                moment,
                level,
            )
        yield pa.record_batch({"name": [name]})


def _write_package_contents(
    package: zipfile.ZipFile, pages: Iterator[dict], moment: datetime, level: int
) -> None:
    date = f"{moment:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{moment:%Y%m%d%H%M%S}"
    index_lines, size, checksum = [], 0, hashlib.sha256()
    with package.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as member:
        for page in pages:
            url = re.sub(
                r"[\x00-\x20\s]",
                lambda match: quote(match[0]),
                page["url"] or "about:blank",
            )
            record = _format_page_record(page, url, date, level)
            location = warc.Location(_WARC_NAME, url, size, len(record))
            index_lines.append(
                warc.format_index_line(location, timestamp, f"sha1:{page['digest']}")
            )
            size += member.write(record)
            checksum.update(record)
    index = "".join(sorted(index_lines)).encode()
    package.writestr("indexes/index.cdxj", index, zipfile.ZIP_DEFLATED, level)
    resources = [
        {
            "name": path.split("/")[1],
            "path": path,
            "bytes": n_bytes,
            "hash": f"sha256:{digest.hexdigest()}",
        }
        for path, n_bytes, digest in zip(
            package.namelist(), (size, len(index)), (checksum, hashlib.sha256(index))
        )
    ]
    descriptor = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "created": date,
        "resources": resources,
    }
    package.writestr("datapackage.json", json.dumps(descriptor))


def _format_page_record(page: dict, url: str, date: str, level: int) -> bytes:
    def make_record_id(page_id: object) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, str((page_id, page['digest']))).urn}>"

    is_revisit = page["original"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "WARC-Refers-To": make_record_id(page["original"]) if is_revisit else None,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    return warc.format_record(
        fields, _HTTP_HEADERS.format(page["size"]).encode() + page["payload"], level
    )


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    try:
        with open_file(package) as file:
            yield file
    except (ValueError, KeyError, zlib.error) as error:
        raise ValueError(f"cannot read {package}: {error}") from error


def _locate_partition_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for package in chain.from_iterable(
        batch["package"].to_pylist() for batch in batches
    ):
        with _open_package(package) as file:
            rows = ((package, *location) for location in _iter_locations(file))
            while batch_rows := list(islice(rows, _LOCATIONS_PER_BATCH)):
                yield pa.record_batch(list(zip(*batch_rows)), schema=_LOCATION_SCHEMA)


def _iter_locations(file: pa.NativeFile) -> Iterator[tuple[str | None, int, int]]:
    members = zip_directory.list_members(file)
    archives = {
        m.name.removeprefix("archive/"): m
        for m in members
        if m.name.endswith((".warc", ".warc.gz"))
    }
    if compressed := [
        member.name
        for member in archives.values()
        if member.method != zip_directory.STORED
    ]:
        raise ValueError(f"{compressed} must be stored without ZIP compression")
    data_offsets = {name: member.start(file) for name, member in archives.items()}
    unindexed = dict(archives)

    def iter_warc_locations() -> Iterator[warc.Location]:
        for index in (
            member for member in members if re.search(r"\.cdxj?(\.gz)?$", member.name)
        ):
            chunks = index.chunks(file)
            chunks = (
                zip_directory.decompress_chunks(chunks, warc.GZIP_WINDOW)
                if index.name.endswith(".gz")
                else chunks
            )
            for location in warc.parse_index(chunks):
                unindexed.pop(location.member, None)
                yield location
        for name, member in unindexed.items():
            yield from warc.scan_records(name, member.chunks(file))

    for member, url, offset, length in iter_warc_locations():
        yield url, data_offsets[member] + offset, data_offsets[member] + offset + length


def _read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for package, ranges in zip(batch["package"].to_pylist(), batch["ranges"]):
            starts, ends = (column.to_pylist() for column in ranges.values.flatten())
            offsets = iter(starts)
            with _open_package(package) as file:
                for raw_records in read_ranges(file, starts, ends):
                    rows = [
                        (
                            package,
                            start,
                            *map(record.fields.get, _HEADER_FIELDS.values()),
                            record.payload,
                        )
                        for record, start in zip(
                            map(warc.parse_record, raw_records), offsets
                        )
                    ]
                    yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)
