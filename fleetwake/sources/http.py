"""HTTP client used by executors to access a web store."""

from __future__ import annotations

import codecs
import gzip
import shutil
import sys
import time
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from http.client import HTTPException, IncompleteRead
from typing import Any
from urllib.error import HTTPError
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark import cloudpickle

from fleetwake.taskfiles import make_attempt_file_name, create_file

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FOUND = "found"
ABSENT = "absent"
REFUSED = "refused"
FAILED = "failed"

_OK = 200
_NOT_FOUND = 404
_TOO_MANY_REQUESTS = 429
_PARTIAL_CONTENT = 206
_BATCH_BYTES = 4 << 20

PROBE_SCHEMA = pa.schema(
    {"outcome": pa.string(), "http_status": pa.int32(), "tries": pa.int32()}
    | {"size": pa.int64(), "ranged": pa.bool_(), "validator": pa.string()}
)
DOWNLOAD_SCHEMA = pa.schema(
    dict.fromkeys(["csv_name", "outcome", "saved_as"], pa.string())
    | dict.fromkeys(["http_status", "tries"], pa.int32())
)
SPLIT_SCHEMA = pa.schema(
    dict.fromkeys(["csv_name", "blob_path"], pa.string())
    | dict.fromkeys(["size", "piece", "piece_end"], pa.int64())
)


@dataclass(frozen=True)
class HttpClient:
    """Client for blobs under ``root_url``. Its query string, such as an access token, is sent with every request.

    Only a complete 200 response counts as success. Incomplete responses, connection errors, 429 and 5xx are
    retried, and reported as ``failed`` after ``max_tries`` attempts. 404 is ``absent``; anything else is ``refused``.
    """

    root_url: str
    open_url: Callable[..., Any] = urllib.request.urlopen
    timeout_s: float = 60.0
    max_tries: int = 3
    first_pause_s: float = 0.5

    def probe_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send a HEAD request for each ``blob_path`` and append the ``PROBE_SCHEMA`` columns."""
        for batch in batches:
            probes = pa.RecordBatch.from_pylist(
                list(map(self._probe, batch["blob_path"].to_pylist())), PROBE_SCHEMA
            )
            yield pa.record_batch(
                batch.columns + probes.columns, batch.column_names + probes.column_names
            )

    def download_all(
        self, target_dir: str, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Stream each ``blob_path`` unmodified into a gzip file. ``saved_as`` is set only for complete downloads."""

        def save_response(response) -> dict[str, Any]:
            file_name = make_attempt_file_name(".gz")
            content_length = response.headers.get("Content-Length")
            with create_file(f"{target_dir}/{file_name}") as file, gzip.GzipFile(
                "", "wb", 6, file
            ) as gzip_file:
                shutil.copyfileobj(response, gzip_file, _BATCH_BYTES)
                if content_length is not None and gzip_file.tell() != int(
                    content_length
                ):
                    raise IncompleteRead(b"")
            return {"saved_as": file_name}

        for batch in batches:
            results = [
                dump | self._request(dump["blob_path"], "GET", save_response)
                for dump in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(results, DOWNLOAD_SCHEMA)

    def fetch_all(
        self, batches: Iterator[pa.RecordBatch], exact: bool = True
    ) -> Iterator[pa.RecordBatch]:
        """Yield, as bytes, the lines of each ``blob_path`` that start in the byte range ``[piece, piece_end)``."""
        for batch in batches:
            for split in batch.to_pylist():
                chunks = self._fetch(
                    split["blob_path"],
                    split["piece"],
                    split["piece_end"],
                    split["size"],
                )
                for chunk_index, lines in enumerate(filter(None, chunks)):
                    if not (exact or chunk_index or split["piece"]):
                        lines[0] = lines[0].removeprefix(codecs.BOM_UTF8)
                    key_columns = {
                        name: pa.repeat(split[name], len(lines))
                        for name in ("csv_name", "piece")
                    }
                    yield pa.record_batch(
                        key_columns | {"line_text": pa.array(lines, pa.binary())}
                    )

    def _probe(self, blob_path: str) -> dict[str, Any]:
        def extract_metadata(response) -> dict[str, Any]:
            response.read()
            content_length = response.headers.get("Content-Length")
            accept_ranges = response.headers.get("Accept-Ranges")
            validator = response.headers.get("ETag") or response.headers.get(
                "Last-Modified"
            )
            return {
                "size": content_length and int(content_length),
                "ranged": accept_ranges == "bytes",
                "validator": validator,
            }

        return self._request(blob_path, "HEAD", extract_metadata)

    def _request(
        self,
        blob_path: str,
        method: str,
        handle_response: Callable[[Any], dict[str, Any]],
    ) -> dict[str, Any]:
        attempts = 1
        while (result := self._try(blob_path, method, handle_response))[
            "outcome"
        ] == FAILED and attempts < self.max_tries:
            time.sleep(self.first_pause_s * 2 ** (attempts - 1))
            attempts += 1
        return result | {"tries": attempts}

    def _try(
        self,
        blob_path: str,
        method: str,
        handle_response: Callable[[Any], dict[str, Any]],
    ) -> dict[str, Any]:
        status = None
        try:
            with self._open(blob_path, method, {}) as response:
                if (status := response.status) == _OK:
                    return handle_response(response) | {
                        "outcome": FOUND,
                        "http_status": status,
                    }
        except HTTPError as error:
            error.close()
            status = error.code
        except (OSError, HTTPException):
            return {"outcome": FAILED, "http_status": status}
        is_retryable = status == _TOO_MANY_REQUESTS or 500 <= status <= 599
        return {
            "outcome": (
                FAILED if is_retryable else ABSENT if status == _NOT_FOUND else REFUSED
            ),
            "http_status": status,
        }

    def _fetch(
        self, blob_path: str, start: int, end: int | None, size: int | None
    ) -> Iterator[list[bytes]]:
        """Yield a byte range's lines in chunks. Errors propagate so that Spark retries the whole task."""
        position = max(start - 1, 0)
        with self._open(
            blob_path, "GET", {"Range": f"bytes={position}-"} if start else {}
        ) as response:
            if start:
                if response.status != _PARTIAL_CONTENT:
                    raise OSError(f"the store ignored a range request for {blob_path}")
                position += len(response.readline())
            while end is None or position < end:
                chunk = response.read(
                    _BATCH_BYTES if end is None else min(_BATCH_BYTES, end - position)
                )
                if not chunk.endswith(b"\n"):
                    chunk += response.readline()
                position += len(chunk)
                is_eof = not chunk.endswith(b"\n")
                if is_eof and size not in (None, position):
                    raise OSError(f"{blob_path} ended after {position} of {size} bytes")
                yield chunk.removesuffix(b"\n").split(b"\n") if chunk else []
                if is_eof:
                    return

    def _open(self, blob_path: str, method: str, headers: dict[str, str]):
        root = urlsplit(self.root_url)
        url = root._replace(
            path=f"{root.path.removesuffix('/')}/{quote(blob_path)}"
        ).geturl()
        return self.open_url(
            urllib.request.Request(url, headers=headers, method=method),
            timeout=self.timeout_s,
        )
