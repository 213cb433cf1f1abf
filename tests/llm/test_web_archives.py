from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import zipfile
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from newsloom.llm import queries, warc, web_archives, zip_directory
from newsloom.session import create_small_dataframe
from tests.llm.corpora import generate_text
from tests.tables import flaky, collect_rows

PAGE_SCHEMA = "page_id long, url string, html string, payload string"


def reference_report(pages, min_bytes=0):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    report = []
    for page_id, payload in payloads:
        original_id = max(
            (
                other_id
                for other_id, other_payload in payloads
                if other_payload == payload and other_id is not None
            ),
            default=None,
        )
        original_id = (
            original_id
            if original_id != page_id and len(payload) >= min_bytes
            else None
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        report.append(
            (
                page_id,
                len(payload),
                digest,
                "response" if original_id is None else "revisit",
                original_id,
            )
        )
    return report


def foreign_record(number):
    """Build a synthetic WARC record that mimics the output of a third-party tool."""
    block = (
        b"HTTP/1.1 200 OK\r\n\r\n"
        + f"body {number}\r\n\r\nWARC/1.0\r\n".encode() * number
    )
    header = f"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI:\r\n http://example.org/{number}\r\n"
    header += f"Content-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def locate_archive_records(spark, directory):
    return web_archives.locate_records(
        web_archives.list_packages(spark, str(directory))
    )


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_all_members_via_zip_central_directory(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    content = io.BytesIO()
    members = {"empty": b"", "dir/ü": b"stored " * 9, "packed": b"deflated " * 400_000}
    with zipfile.ZipFile(content, "w") as package:
        package.comment = b"a false end record: PK\x05\x06" + bytes(30)
        for name, data in members.items():
            package.writestr(
                name,
                data,
                zipfile.ZIP_DEFLATED if name == "packed" else zipfile.ZIP_STORED,
            )
    assert (b"PK\x06\x06" in content.getvalue()) == zip64
    file = pa.BufferReader(content.getvalue())
    assert {
        member.name: b"".join(member.chunks(file))
        for member in zip_directory.list_members(file)
    } == members
    with pytest.raises(ValueError, match="no ZIP directory"):
        zip_directory.list_members(pa.BufferReader(content.getvalue()[:-70]))


@pytest.mark.parametrize("member", ["a.warc", "a.warc.gz"])
@pytest.mark.parametrize("chunk_bytes", [1, 50, 10_000])
def test_scan_finds_records_across_chunk_boundaries(member, chunk_bytes):
    records = [
        (gzip.compress if member.endswith(".gz") else bytes)(foreign_record(n))
        for n in range(5)
    ]
    content = b"".join(records)
    chunks = [content[i : i + chunk_bytes] for i in range(0, len(content), chunk_bytes)]
    assert [
        content[location.offset :][: location.length]
        for location in warc.scan_records(member, chunks)
    ] == records
    with pytest.raises(ValueError, match="cut off"):
        list(warc.scan_records(member, [content[:-9]]))


def test_reads_third_party_packages_by_index_or_full_scan(spark, tmp_path):
    records = [gzip.compress(foreign_record(n)) for n in range(4)]
    byte_ranges = list(
        enumerate(zip(accumulate(map(len, records), initial=0), map(len, records)))
    )
    cdxj_entries = [
        {"url": f"u{n}", "offset": str(offset), "length": size, "filename": "a.warc.gz"}
        for n, (offset, size) in byte_ranges
    ]
    cdx_lines = [
        f"key 2025 v{n} text/html 200 - - - {size} {offset} b.warc.gz"
        for n, (offset, size) in byte_ranges
    ]
    with zipfile.ZipFile(tmp_path / "a crawl.wacz", "w") as package:
        package.writestr("archive/a.warc.gz", b"".join(records))
        package.writestr("archive/b.warc.gz", b"".join(records))
        package.writestr("archive/c.warc", b"".join(map(foreign_record, range(4))))
        cdxj_lines = (
            f"key 2025 {json.dumps(entry)}\n".encode() for entry in cdxj_entries * 2
        )
        package.writestr(
            "indexes/index.cdx.gz", b"".join(map(gzip.compress, cdxj_lines))
        )
        package.writestr(
            "indexes/old.cdx",
            "\n".join([" CDX N b a m s k r M S V g", *cdx_lines]),
            zipfile.ZIP_DEFLATED,
        )
    expected = [
        (f"http://example.org/{n}", f"body {n}\r\n\r\nWARC/1.0\r\n".encode() * n)
        for n in range(4)
    ]
    locations = locate_archive_records(spark, tmp_path)
    assert collect_rows(
        web_archives.read_records(locations, stretch_bytes=300), "url", "payload"
    ) == sorted(expected * 3)
    assert collect_rows(
        web_archives.read_records(locations.where("url = 'u2'")), "url", "payload"
    ) == [expected[2]]


def test_zip_compressed_warc_raises_error_with_package_name(spark, tmp_path):
    with zipfile.ZipFile(
        tmp_path / "squeezed.zip", "w", zipfile.ZIP_DEFLATED
    ) as package:
        package.writestr("a.warc", foreign_record(1))
    with pytest.raises(PythonException, match="squeezed.zip.*without ZIP compression"):
        locate_archive_records(spark, tmp_path).collect()


@pytest.mark.parametrize("min_bytes", [0, 10])
def test_pages_round_trip_through_valid_zip_files_with_deduplicated_payloads(
    spark, tmp_path, min_bytes
):
    pages = [
        (
            n,
            f"https://www.example.org/{n}",
            generate_text(n % 20, 30) if n % 3 else "hot",
        )
        for n in range(90)
    ]
    pages += [
        (100, None, None),
        (101, "a b\r\nWARC-Type: x", ""),
        (102, "ü", "\r\n\r\nWARC/1.1 🙂" * 50_000),
    ]
    pages += [
        (None, "u", "hot"),
        (None, "!meta", "no id at all"),
        *[(103, "u", "a repeated row")] * 2,
    ]
    pages_df = create_small_dataframe(
        spark, [(*page, "a clashing column") for page in pages], PAGE_SCHEMA
    )
    web_archives.write_packages(
        flaky(pages_df), str(tmp_path), min_bytes, package_records=20
    )

    for (package_uri,) in web_archives.list_packages(spark, str(tmp_path)).collect():
        with zipfile.ZipFile(package_uri.removeprefix("file:")) as zip_file:
            for resource in json.loads(zip_file.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(zip_file.read(resource['path'])).hexdigest()}"
                )
    captures = web_archives.resolve_revisits(
        web_archives.read_records(locate_archive_records(spark, tmp_path))
    )
    actual_df = captures.selectExpr(
        *"bigint(page_id) payload_bytes payload_digest record_type bigint(refers_to)".split()
    )
    assert sorted(map(tuple, actual_df.collect()), key=str) == sorted(
        reference_report(pages, min_bytes), key=str
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    web_archives.write_packages(
        create_small_dataframe(spark, [], PAGE_SCHEMA), str(tmp_path)
    )
    assert (
        web_archives.resolve_revisits(
            web_archives.read_records(locate_archive_records(spark, tmp_path))
        ).count()
        == 0
    )


def test_query_matches_reference_report(spark, tiny_data):
    pages = collect_rows(queries.load_table(spark, tiny_data, "pages"))
    assert collect_rows(
        queries.zipped_web_archives(spark, tiny_data)
    ) == reference_report(pages)
