"""Tests for reading and writing WACZ packages, using synthetic pages and deliberately corrupted files."""

import base64
import gzip
import hashlib
import json
import random
import shutil
import zipfile

import pyarrow as pa
import pytest

from fleetwake.llm.queries import web_archive_round_trip
from fleetwake.llm.warc_reading import (
    find_packages,
    list_members,
    read_index,
    read_records,
    resolve_revisits,
)
from fleetwake.llm.warc_writing import write_packages
from fleetwake.llm.zips import read_directory, read_member
from fleetwake.workspace import materialize
from tests.llm.support import pages, generate_text
from tests.support import collect_sorted_rows

MEMBERS = {
    "empty": b"",
    "archive/ä.warc": b"PK\x05\x06" * 1000,
    "large": bytes(9 << 20),
}
RECORD_TEMPLATE = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI:\r\n urn:%d\r\ncontent-length: 3\r\n\r\nabc\r\n\r\n"


def read_package_index(spark, package_dir):
    return read_index(list_members(find_packages(spark, str(package_dir))))


def write_zip(
    path, members: dict, method: int = zipfile.ZIP_STORED, comment: bytes = b""
):
    with zipfile.ZipFile(path, "w", method) as package:
        package.comment = comment
        for name, content in members.items():
            package.writestr(name, content)
    return path


def make_index_entry(filename: str, offset: int, length: int) -> bytes:
    location = {
        "url": f"at {offset}",
        "filename": filename,
        "offset": str(offset),
        "length": length,
    }
    return f"key 20240101000000 {json.dumps(location)}\n".encode()


@pytest.mark.parametrize("zip64", [False, True])
@pytest.mark.parametrize("method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED])
def test_reads_zip_files_written_by_standard_library(
    tmp_path, monkeypatch, method, zip64
):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 20)
    path = write_zip(
        tmp_path / "a.zip",
        MEMBERS,
        method,
        comment=b"PK\x05\x06 looks like the end of the file, but is not",
    )
    assert (b"PK\x06\x06" in path.read_bytes()) == zip64
    with pa.OSFile(str(path)) as file:
        assert {
            member.name: b"".join(read_member(file, member))
            for member in read_directory(file)
        } == MEMBERS


def test_corrupted_zip_raises(tmp_path):
    zip_bytes = write_zip(tmp_path / "a.zip", {"a": b"content"}).read_bytes()
    for corrupted in (
        b"",
        zip_bytes[:-1],
        zip_bytes[5:],
        zip_bytes.replace(b"content", b"contend"),
    ):
        with pytest.raises(ValueError), pa.BufferReader(corrupted) as file:
            [list(read_member(file, member)) for member in read_directory(file)]


def test_edge_case_pages_round_trip_and_payloads_are_deduplicated(spark, tmp_path):
    output_dir = tmp_path / "crawl [1] 100%"
    long_text = generate_text(1, 50_000)
    rows = [
        (5, "http://a/", long_text),
        (3, None, long_text),
        (9, "http://é/\r\nX: y", long_text),
        (9, "http://b/", long_text),
    ]
    rows += [
        (None, "", long_text),
        (1, "http://c/", None),
        (2, "http://c/", ""),
        (4, "http://d/", "\r\n\r\nWARC/1.1\0🚋"),
    ]
    manifest = write_packages(
        pages(spark, rows, True), str(output_dir), min_revisit_bytes=1, package_bytes=1
    )
    assert manifest.count() == len(rows)
    shutil.copy(
        next(output_dir.glob("*.wacz")), output_dir / "left-by-a-lost-task.wacz"
    )

    records = resolve_revisits(
        materialize(read_records(read_package_index(spark, output_dir)), "records"),
        ["page_id", "payload"],
    )
    assert collect_sorted_rows(
        records.selectExpr(
            "page_id", "url", "record_type", "original.page_id", "original.payload"
        )
    ) == [
        (None, "about:blank", "response", None, long_text.encode()),
        (1, "http://c/", "response", 1, b""),
        (2, "http://c/", "response", 2, b""),
        (3, "about:blank", "response", 3, long_text.encode()),
        (4, "http://d/", "response", 4, rows[-1][2].encode()),
        (5, "http://a/", "revisit", 3, long_text.encode()),
        (9, "http://%C3%A9/%0D%0AX:%20y", "revisit", 3, long_text.encode()),
        (9, "http://b/", "revisit", 3, long_text.encode()),
    ]
    archives = [
        zipfile.ZipFile(output_dir / name).read("archive/data.warc.gz")
        for name, _ in manifest.collect()
    ]
    assert gzip.decompress(b"".join(archives)).count(long_text.encode()) == 2
    with pytest.raises(FileExistsError):
        write_packages(pages(spark, rows), str(output_dir))


def read_records_sequentially(package_path) -> list[tuple[dict, bytes]]:
    """Read each record's headers and payload sequentially with the standard library, bypassing the index."""
    remaining = gzip.decompress(
        zipfile.ZipFile(package_path).read("archive/data.warc.gz")
    )
    records = []
    while remaining:
        header_block, _, remaining = remaining.partition(b"\r\n\r\n")
        headers = dict(
            line.split(": ", 1) for line in header_block.decode().split("\r\n")[1:]
        )
        length = int(headers["Content-Length"])
        records.append((headers, remaining[:length].partition(b"\r\n\r\n")[2]))
        remaining = remaining[length + 4 :]
    return records


def test_round_trip_matches_in_memory_deduplication_and_sequential_read(
    spark, tmp_path
):
    rng = random.Random(0)
    bodies = [
        None,
        "",
        "é🚋",
        (RECORD_TEMPLATE % 1).decode(),
        *(generate_text(n, 9 * n) for n in range(1, 40)),
    ]
    rows = sorted(
        (n, f"http://host{n % 7}.example/{n}", rng.choice(bodies))
        for n in rng.sample(range(-50, 900), 150)
    )
    pages(spark, rng.sample(rows, len(rows))).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    report = web_archive_round_trip(spark, str(tmp_path), str(tmp_path / "archives"))

    expected_report = []
    expected_records = []
    first_id_by_payload = {}
    for page_id, url, html in rows:
        payload = (html or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type, refers_to, stored_payload = (
            ("response", None, payload)
            if first_id == page_id
            else ("revisit", first_id, b"")
        )
        expected_report.append((page_id, len(payload), digest, record_type, refers_to))
        expected_records.append((page_id, url, record_type, stored_payload))
    assert collect_sorted_rows(report) == expected_report
    records = [
        record
        for package in tmp_path.glob("archives/*.wacz")
        for record in read_records_sequentially(package)
    ]
    assert (
        sorted(
            (int(h["WARC-Page-ID"]), h["WARC-Target-URI"], h["WARC-Type"], body)
            for h, body in records
        )
        == expected_records
    )


def test_reads_only_selected_records_from_third_party_package(spark, tmp_path):
    plain = RECORD_TEMPLATE % 1
    compressed = gzip.compress(RECORD_TEMPLATE % 2)
    index_lines = [
        b"!meta 0 {}\n",
        make_index_entry("a.warc", 0, 4),
        make_index_entry("a.warc", 4, len(plain)),
        make_index_entry("b.warc.gz", 1, len(compressed)),
    ]
    members = {
        "archive/a.warc": b"junk" + plain,
        "archive/b.warc.gz": b"?" + compressed,
    }
    write_zip(
        tmp_path / "a b.wacz",
        members | {"indexes/index.cdx.gz": b"".join(map(gzip.compress, index_lines))},
    )
    index = read_package_index(spark, tmp_path)
    selected = read_records(index.filter("url != 'at 0'"))
    assert collect_sorted_rows(selected.select("url", "record_type", "payload")) == [
        (f"urn:{n}", "resource", b"abc") for n in (1, 2)
    ]
    with pytest.raises(
        Exception, match="a b.wacz: an index entry points at no whole WARC record"
    ):
        read_records(index).collect()


def test_package_without_index_raises(spark, tmp_path):
    write_zip(tmp_path / "a.wacz", {"archive/a.warc": RECORD_TEMPLATE % 1})
    with pytest.raises(ValueError, match="lacks an index"):
        read_package_index(spark, tmp_path)
