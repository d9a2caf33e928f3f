"""Archive web pages as WACZ packages: ZIP files containing WARC records and their index."""

from __future__ import annotations

import base64
import datetime
import gzip
import hashlib
import json
import re
import string
import uuid
import zipfile
from collections.abc import Iterator
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, struct

from fleetwake.files import Folder
from fleetwake.functions.values import quoted_col
from fleetwake.llm.batches import parts
from fleetwake.llm.documents import sha256
from fleetwake.llm.storage import MANIFEST, require_no_existing_output
from fleetwake.operators.joins import broadcast_if_small, join_group_aggregates
from fleetwake.sinks.tables import write_table
from fleetwake.taskfiles import make_attempt_file_name, create_file
from fleetwake.workspace import materialize

_ARCHIVE_NAME = "data.warc.gz"
_COMPRESSION_LEVEL = 3

# Each package's index is sorted in memory, so this limit bounds a task's memory usage.
_RECORDS_PER_PACKAGE = 100_000


def write_packages(
    pages: DataFrame,
    path: str,
    captured_at: datetime.datetime | None = None,
    min_revisit_bytes: int = 0,
    package_bytes: int = 1 << 30,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one WARC record per row to a new folder of packages. Return each package's ``name`` and ``records`` count.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least ``min_revisit_bytes`` are deduplicated:
    the page with the lowest id is written as a response, and the others as revisits that reference it and have no payload.
    A page with a null id is always a response and is never referenced. Rows with the same id and HTML are all
    written and share a record id. A null URL becomes ``about:blank``, and characters not allowed in a header are
    percent-encoded. Each task rolls over to a new package after ``package_bytes``.
    """
    folder = require_no_existing_output(Folder(pages.sparkSession, path))
    root = folder.create()
    capture_time = (captured_at or datetime.datetime.now(datetime.UTC)).astimezone(
        datetime.UTC
    )
    payload = coalesce(quoted_col(html_col), lit("")).cast("binary")
    payloads = pages.select(
        struct(
            quoted_col(id_col).cast("bigint").alias("id"),
            sha256(payload).alias("digest"),
        ).alias("page"),
        quoted_col(url_col).cast("string").alias("url"),
        payload.alias("payload"),
    )
    revisits = _find_revisits(
        payloads.filter(
            col("page.id").isNotNull() & (length("payload") >= min_revisit_bytes)
        )
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for chunk in parts(batches, "payload") for row in chunk.to_pylist())
        for first_row in rows:
            name = make_attempt_file_name(".wacz")
            with create_file(f"{root}/{name}") as file, zipfile.ZipFile(
                file, "w"
            ) as package:
                count = _fill_package(
                    package,
                    islice(chain([first_row], rows), _RECORDS_PER_PACKAGE),
                    capture_time,
                    package_bytes,
                )
            yield pa.record_batch({"name": [name], "records": [count]})

    with_originals = payloads.join(broadcast_if_small(revisits), "page", "left")
    return write_table(
        with_originals.mapInArrow(write_partition, "name string, records bigint"),
        folder.path(MANIFEST),
    )


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _find_revisits(payloads: DataFrame) -> DataFrame:
    """Map each duplicate ``page`` to its ``original``. Shuffles digests rather than the payloads themselves."""
    digests = materialize(payloads.select("page.*", "url"), "payloads")
    originals = (
        digests.groupBy("digest")
        .agg(F.min(struct("id", "url")).alias("original"), F.count("*").alias("pages"))
        .filter(col("pages") > 1)
    )
    duplicates = join_group_aggregates(
        digests.drop("url"), originals, ["digest"]
    ).filter(col("id") > col("original.id"))
    return materialize(
        duplicates.select(struct("id", "digest").alias("page"), "original").distinct(),
        "revisits",
    )


def _fill_package(
    package: zipfile.ZipFile,
    rows: Iterator[dict],
    captured_at: datetime.datetime,
    max_bytes: int,
) -> int:
    """Write rows until the archive reaches ``max_bytes``, and return the number of records written."""
    date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")
    cdx_timestamp = captured_at.strftime("%Y%m%d%H%M%S")
    index_lines = []
    page_lines = [
        json.dumps({"format": "json-pages-1.0", "id": "pages", "title": "All pages"})
    ]
    checksum, size = hashlib.sha256(), 0
    with package.open(f"archive/{_ARCHIVE_NAME}", "w", force_zip64=True) as archive:
        for row in rows:
            url, digest = (
                _escape_header_url(row["url"]),
                f"sha1:{base32_sha1(row['payload'])}",
            )
            record = gzip.compress(
                _serialize_record(row, url, digest, date), _COMPRESSION_LEVEL, mtime=0
            )
            mime = "warc/revisit" if row["original"] else "text/html"
            entry = {
                "url": url,
                "mime": mime,
                "status": 200,
                "digest": digest,
                "length": len(record),
                "offset": size,
            }
            index_lines.append(
                f"{_surt_key(url)} {cdx_timestamp} {json.dumps(entry | {'filename': _ARCHIVE_NAME})}"
            )
            page_lines.append(json.dumps({"url": url, "ts": date}))
            archive.write(record)
            checksum.update(record)
            if (size := size + len(record)) >= max_bytes:
                break
    resources = [
        _build_resource_entry(f"archive/{_ARCHIVE_NAME}", checksum.hexdigest(), size)
    ]
    for name, lines in (
        ("indexes/index.cdxj", sorted(index_lines)),
        ("pages/pages.jsonl", page_lines),
    ):
        content = "".join(f"{line}\n" for line in lines).encode()
        package.writestr(name, content, zipfile.ZIP_DEFLATED, _COMPRESSION_LEVEL)
        resources.append(
            _build_resource_entry(
                name, hashlib.sha256(content).hexdigest(), len(content)
            )
        )
    descriptor = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "created": date,
        "resources": resources,
    }
    package.writestr("datapackage.json", json.dumps(descriptor))
    return len(index_lines)


def _serialize_record(row: dict, url: str, digest: str, date: str) -> bytes:
    page = row["page"]
    original = row["original"]
    payload = row["payload"]
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["id"],
        "WARC-Payload-Digest": digest,
    }
    if original:
        headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(original["id"], page["digest"]),
            "WARC-Refers-To-Target-URI": _escape_header_url(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    else:
        block += payload
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + b"\r\n\r\n"


def _record_id(page_id: int | None, digest: bytes) -> str:
    """Return a deterministic record id, so a revisit can reference its original regardless of which task writes it."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest.hex()}').urn}>"


def _escape_header_url(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _surt_key(url: str) -> str:
    """Return the URL in SURT form (host reversed, as in ``com,example)/path``) so that a site's pages sort together."""
    if match := re.match(r"[a-z]+://(?:www\.)?([^/?#]*)/?([^#]*)", url.lower()):
        return f"{','.join(reversed(match[1].split('.')))})/{match[2]}"
    return url


def _build_resource_entry(path: str, checksum: str, size: int) -> dict:
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "hash": f"sha256:{checksum}",
        "bytes": size,
    }
