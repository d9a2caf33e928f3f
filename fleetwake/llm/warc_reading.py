"""Read WARC records from WACZ packages without extracting them.

Each step returns a DataFrame: packages, ZIP members, index entries and records. Filter the
index, for example by URL, to fetch only the byte ranges of the selected records::

    index = read_index(list_members(find_packages(spark, path)))
    records = read_records(index.filter("url LIKE 'https://example.org/%'"))

Any corruption fails the job with an error that names the package.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    any_value,
    array,
    bool_and,
    bool_or,
    col,
    concat,
    from_json,
    inline,
    lit,
    raise_error,
    regexp_extract,
    struct,
    when,
)

from fleetwake.files import Folder, literal_path
from fleetwake.llm.batches import arrow_schema
from fleetwake.llm.storage import MANIFEST, partition_by_file_split, read_ranges
from fleetwake.llm.warc_writing import base32_sha1
from fleetwake.llm.zips import (
    GZIP_STREAM,
    STORED,
    ZipMember,
    inflate,
    read_directory,
    read_member,
)
from fleetwake.operators.joins import broadcast_if_small, join_group_aggregates
from fleetwake.taskfiles import open_file
from fleetwake.workspace import materialize

_MEMBER_SCHEMA = "file string, name string, method int, position bigint, stored_size bigint, size bigint, crc32 bigint"
_INDEX_ENTRY_SCHEMA = "url string, mime string, status string, digest string, filename string, offset string, length string"
_RECORD_SCHEMA = "file string, headers map<string, string>, http_headers string, payload binary, payload_digest string"
_INDEX_NAME_PATTERN = r"^indexes/.*\.cdxj?(\.gz)?$"
_BATCH_BYTES = 8 << 20


def find_packages(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file`` URI of each package in the manifest, or of every ``.wacz`` under ``path`` if there is none."""
    folder = Folder(spark, path).require()
    if folder.exists(MANIFEST):
        manifest = spark.read.schema("name string").parquet(
            literal_path(folder.path(MANIFEST))
        )
        return manifest.select(concat(lit(f"{folder.uri}/"), "name").alias("file"))
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.wacz", recursiveFileLookup=True
    )
    return reader.load(literal_path(folder.uri)).select(col("path").alias("file"))


def list_members(packages: DataFrame) -> DataFrame:
    """List the ZIP members of every package, with each member's ``name`` and the ``position`` and size of its data."""
    schema = arrow_schema(_MEMBER_SCHEMA)

    def read_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            with _with_error_context(row["file"]), open_file(row["file"]) as file:
                yield pa.RecordBatch.from_pylist(
                    [row | member._asdict() for member in read_directory(file)], schema
                )

    partitioned = partition_by_file_split(
        packages.select("file", lit(0).alias("position"))
    )
    return materialize(
        partitioned.mapInArrow(read_directories, _MEMBER_SCHEMA), "members"
    )


def read_index(members: DataFrame) -> DataFrame:
    """Return each indexed record's ``url``, ``mime``, ``status``, ``digest`` and byte range within its ``file``.

    Indexes are plain or gzipped CDXJ. A package must have an index and store its archives without ZIP compression.
    """
    is_index = col("name").rlike(_INDEX_NAME_PATTERN)
    is_archive = col("name").rlike(r"^archive/.*\.warc(\.gz)?$")
    is_valid = (bool_or(is_index) | ~bool_or(is_archive)) & bool_and(
        ~is_archive | (col("method") == STORED)
    )
    if (
        invalid := members.groupBy("file")
        .agg(is_valid.alias("sound"))
        .filter("NOT sound")
        .first()
    ):
        raise ValueError(
            f"{invalid.file} cannot be read by ranges: it lacks an index, or compresses its archives"
        )

    def read_index_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            with _with_error_context(uri := row.pop("file")), open_file(uri) as file:
                chunks = read_member(file, ZipMember(**row))
                for lines in _lines(
                    inflate(chunks, GZIP_STREAM)
                    if row["name"].endswith(".gz")
                    else chunks
                ):
                    yield pa.record_batch(
                        {
                            "file": pa.repeat(uri, len(lines)),
                            "line": pa.array(lines, pa.binary()),
                        }
                    )

    line = col("line").cast("string")
    entries = (
        partition_by_file_split(members.filter(is_index))
        .mapInArrow(read_index_lines, "file string, line binary")
        .filter(line.rlike(r"^[^!\s]"))
        .select(
            "file",
            inline(
                array(
                    from_json(
                        regexp_extract(line, r"^\S+ \S+ (?s)(.*)", 1),
                        _INDEX_ENTRY_SCHEMA,
                    )
                )
            ),
        )
        .withColumn("name", concat(lit("archive/"), "filename"))
    )
    joined = entries.join(
        broadcast_if_small(members.filter(is_archive)), ["file", "name"], "left"
    )
    offset = col("offset").try_cast("bigint")
    length = col("length").try_cast("bigint")
    in_bounds = (offset >= 0) & (length > 0) & (offset + length <= col("size"))
    range_error = raise_error(
        concat(
            "file", lit(" has an index entry that points at no part of its archives")
        )
    )
    position = when(in_bounds, col("position") + offset).otherwise(range_error)
    return joined.select(
        "url",
        "mime",
        "status",
        "digest",
        "file",
        position.alias("position"),
        length.alias("length"),
    )


def read_records(index: DataFrame) -> DataFrame:
    """Fetch and parse the WARC record for each index row.

    ``headers`` holds the WARC headers, keyed by lowercase name. ``payload`` is the body after the HTTP headers, as
    archived, and ``payload_digest`` is its base32 SHA-1. Both are null for revisit records.
    """
    schema = arrow_schema(_RECORD_SCHEMA)

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for row, data in read_ranges(batches):
            with _with_error_context(row["file"]):
                data = (
                    b"".join(inflate([data], GZIP_STREAM))
                    if data.startswith(b"\x1f\x8b")
                    else data
                )
                records.append(row | _parse_record(data))
            if (buffered_bytes := buffered_bytes + len(data)) >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, schema)
                records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    header_by_column = {
        "record_id": "record-id",
        "record_type": "type",
        "url": "target-uri",
        "refers_to": "refers-to",
    }
    return (
        partition_by_file_split(index.select("file", "position", "length"))
        .mapInArrow(fetch_records, _RECORD_SCHEMA)
        .select(
            col("headers")["warc-page-id"].try_cast("bigint").alias("page_id"),
            *(
                col("headers")[f"warc-{header}"].alias(name)
                for name, header in header_by_column.items()
            ),
            "*",
        )
    )


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct of ``columns``, from the referenced response for a revisit, else from the record itself.

    It is null if the referenced response is missing. ``records`` is scanned more than once, so pass a materialized table.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = records.filter(~is_revisit).withColumn("original", struct(*columns))
    originals = non_revisits.groupBy(col("record_id").alias("refers_to")).agg(
        any_value("original").alias("original")
    )
    return non_revisits.unionByName(
        join_group_aggregates(
            records.filter(is_revisit), originals, ["refers_to"], "left"
        )
    )


def _parse_record(data: bytes) -> dict:
    header_block, _, body = data.partition(b"\r\n\r\n")
    version, *lines = (
        header_block.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    headers = {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not version.startswith("WARC/") or not 0 <= (
        length := int(headers.get("content-length", -1))
    ) <= len(body):
        raise ValueError("an index entry points at no whole WARC record")
    record = {"headers": headers}
    payload = body[:length]
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = payload.partition(b"\r\n\r\n")
        record["http_headers"] = http_headers.decode("latin-1")
    if headers.get("warc-type") != "revisit":
        record |= {"payload": payload, "payload_digest": base32_sha1(payload)}
    return record


def _lines(chunks: Iterable[bytes]) -> Iterator[list[bytes]]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield lines
    yield [partial_line]


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


@contextmanager
def _with_error_context(uri: str) -> Iterator[None]:
    try:
        yield
    except (ValueError, zlib.error) as error:
        raise ValueError(f"{uri}: {error}") from error
