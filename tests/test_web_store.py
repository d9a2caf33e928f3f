"""Tests for the web store. HTTP responses are faked inside the Spark task, so no server or open port is needed."""

import gzip
import io
from urllib.error import HTTPError, URLError
from urllib.parse import urlsplit
from urllib.response import addinfourl

import pyarrow as pa
import pytest

from fleetwake.operators.extract import STANDARD_EXTRACT
from fleetwake.operators.manifest import build_hourly_manifest
from fleetwake.plans.extract import extract_dumps
from fleetwake.plans.mirror import fetch_from_web, update_mirror
from fleetwake.plans.refresh import refresh_extract
from fleetwake.plans.selection import DumpSelection
from fleetwake.sinks.mirror import Mirror
from fleetwake.sinks.outputs import OutputFolder
from fleetwake.sources.http import HttpClient
from fleetwake.sources.stores import open_store
from fleetwake.sources.web import StoreUnavailable, WebStore
from tests.support import (
    dump_line,
    make_message,
    read_lines,
    collect_sorted_rows,
    list_visible_names,
    write_lines,
)

# Dummy access token, used only in these tests.
TOKEN = "sig=made-up"
URL = f"https://store.example.invalid/dumps/?{TOKEN}"
DAY = "2024-10-29"


def make_fake_open_url(responses_by_hour: dict[int, bytes | int | None]):
    """Return a fake ``open_url`` that serves a canned response for each hour.

    Each response is a body, an HTTP error status, or ``None`` for a connection error. Unlisted hours get a 404.
    """

    def open_url(request, timeout):
        url_parts = urlsplit(request.full_url)
        response = (
            responses_by_hour.get(int(url_parts.path[-6:-4]), 404)
            if url_parts.query == TOKEN
            else 401
        )
        if response is None:
            raise URLError("connection reset")
        if isinstance(response, int):
            raise HTTPError(request.full_url, response, "error", {}, None)
        start = int(request.get_header("Range", "bytes=0-")[6:-1])
        headers = {
            "Content-Length": str(len(response) - start),
            "Accept-Ranges": "bytes",
        }
        status = 206 if "Range" in request.headers else 200
        return addinfourl(
            io.BytesIO(response[start:]), headers, request.full_url, status
        )

    return open_url


def make_web_store(spark, responses_by_hour, **options) -> WebStore:
    return WebStore(
        spark,
        URL,
        connections=2,
        open_url=make_fake_open_url(responses_by_hour),
        first_pause_s=0,
        **options,
    )


def test_open_store_strips_token_from_web_store_url(spark):
    assert open_store(spark, URL).url == "https://store.example.invalid/dumps/"


def test_distinguishes_absent_files_from_refused_and_failed_requests(spark, target):
    content = "\ufeffa\r\n\nb".encode()
    store = make_web_store(
        spark, {0: content, 1: b"", 2: 403, 3: 503, 4: 429, 5: None, 7: b"held already"}
    )
    write_lines(target / f"vp_{DAY}-07.csv", [])
    outcomes = collect_sorted_rows(
        fetch_from_web(
            store, build_hourly_manifest(spark, DAY, store.url), Mirror(spark, target)
        )
    )
    assert [row[1:] for row in outcomes] == [
        ("fetched", 1, 1, 200, 3, 4),
        ("fetched", 1, 1, 200, 0, 0),
        ("refused", 1, 0, 403, None, None),
        ("failed", 3, 0, 503, None, None),
        ("failed", 3, 0, 429, None, None),
        ("failed", 3, 0, None, None, None),
        *[("absent", 1, 0, 404, None, None)] * 17,
    ]
    assert (
        gzip.decompress((target / f"vp_{DAY}-00.csv.gz").read_bytes()) == content
        and len(list_visible_names(target)) == 3
    )


def test_repeatedly_truncated_download_leaves_no_partial_file(spark, target):
    def open_url_truncated(request, timeout):
        return addinfourl(
            io.BytesIO(b"half"), {"Content-Length": "8"}, request.full_url, 200
        )

    store = WebStore(
        spark, URL, connections=2, open_url=open_url_truncated, first_pause_s=0
    )
    outcomes_df = fetch_from_web(
        store, build_hourly_manifest(spark, DAY, store.url), Mirror(spark, target)
    )
    assert {row[1:] for row in collect_sorted_rows(outcomes_df)} == {
        ("failed", 1, 3, 200, None, None)
    }
    assert [path for path in target.rglob("*") if path.is_file()] == []


def test_outage_raises_instead_of_being_treated_as_missing_hour(spark):
    with pytest.raises(StoreUnavailable, match="03.csv: failed") as exc_info:
        DumpSelection(spark, make_web_store(spark, {3: 500}), DAY).available()
    assert TOKEN not in str(exc_info.value)


def test_reads_large_dump_in_byte_ranges(spark, target):
    lines = [dump_line(make_message(veh=veh, headsign="Žemė")) for veh in range(40)]
    content = "".join(f"{line}\r\n" for line in lines).encode()
    dumps = DumpSelection(
        spark, make_web_store(spark, {5: content}, piece_bytes=700), DAY
    )
    assert collect_sorted_rows(dumps.rows(["veh"])) == [
        (veh, f"vp_{DAY}-05.csv") for veh in range(40)
    ]
    update_mirror(dumps, Mirror(spark, target))
    assert len(list_visible_names(target / f"vp_{DAY}-05.csv.gz")) > 3
    assert read_lines(target / f"vp_{DAY}-05.csv.gz") == [f"{line}\r" for line in lines]


@pytest.mark.parametrize("header", ["ETag", "Last-Modified"])
def test_refresh_detects_changed_dump_of_same_size(spark, target, header):
    def make_selection(veh: int) -> DumpSelection:
        base_open_url = make_fake_open_url(
            {5: dump_line(make_message(veh=veh)).encode()}
        )

        def open_url(request, timeout):
            response = base_open_url(request, timeout)
            response.headers[header] = f"version {veh}"
            return response

        return DumpSelection(
            spark, WebStore(spark, URL, connections=2, open_url=open_url), DAY
        )

    outputs = OutputFolder(spark, target)
    extract_dumps(make_selection(1), outputs)
    assert [
        len(refresh_extract(make_selection(veh), outputs).changed) for veh in (1, 2, 2)
    ] == [0, 1, 0]
    assert collect_sorted_rows(outputs.read(STANDARD_EXTRACT.schema).select("veh")) == [
        (2,)
    ]


def fetch(content: bytes, start_offsets: list[int], size: int) -> list[bytes]:
    byte_ranges = [
        {
            "csv_name": "vp",
            "blob_path": "00.csv",
            "size": size,
            "piece": start,
            "piece_end": end,
        }
        for start, end in zip(start_offsets, [*start_offsets[1:], None])
    ]
    batches = HttpClient(URL, make_fake_open_url({0: content})).fetch_all(
        [pa.RecordBatch.from_pylist(byte_ranges)]
    )
    return [line for batch in batches for line in batch["line_text"].to_pylist()]


@pytest.mark.parametrize(
    "content", [b"one\n\n\ntwo\r\na much longer line\nx\n", b"\nno final\nline end"]
)
def test_fetches_each_line_exactly_once_for_any_range_size(content):
    lines = content.removesuffix(b"\n").split(b"\n")
    for range_size in range(1, len(content) + 1):
        assert (
            fetch(content, list(range(0, len(content), range_size)), len(content))
            == lines
        )


def test_truncated_download_raises():
    with pytest.raises(OSError, match="ended after 4 of 9 bytes"):
        fetch(b"one\n", [0], size=9)


def test_retries_transient_errors():
    openers = iter(
        [
            make_fake_open_url({0: 503}),
            make_fake_open_url({0: None}),
            make_fake_open_url({0: b"x"}),
        ]
    )
    client = HttpClient(
        URL, lambda request, timeout: next(openers)(request, timeout), first_pause_s=0
    )
    (batch,) = client.probe_all([pa.record_batch({"blob_path": ["00.csv"]})])
    assert batch.select(["outcome", "tries"]).to_pylist() == [
        {"outcome": "found", "tries": 3}
    ]
