"""A compressed file format for token ids.

Ids are replaced by their frequency rank in the corpus, most frequent first, so that most fit in one byte. Ranks are
encoded as in Lemire, Kurz and Rupp, "Stream VByte" (2018): each takes one to four data bytes, and a separate control
byte stores the lengths of four ranks. Decoding is two branch-free table lookups, which vectorizes well in numpy.

Folder layout (all numbers are little-endian):

* ``ranks.u32``: the token id for each rank.
* ``*.svb``: frames, in ascending order of doc_id. A frame has a header (magic, document count, CRC-32 of the body),
  then each document's id, validity flag and token count; then all control bytes; then all data bytes.
  Each document is padded to a multiple of four ranks.
* ``manifest``: a Parquet table with each frame's file, byte range, min and max doc_id, and starting token offset.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, xxhash64

from fleetwake.files import Folder, literal_path
from fleetwake.llm.batches import (
    pack_binary,
    counts_to_offsets,
    parts,
    segment_positions,
    unpack_binary,
)
from fleetwake.llm.offsets import with_offsets
from fleetwake.llm.storage import (
    MANIFEST,
    partition_by_file_split,
    read_ranges,
    require_no_existing_output,
)
from fleetwake.llm.tokenizing import TOKEN_ID_DTYPE
from fleetwake.sinks.tables import write_table
from fleetwake.taskfiles import make_attempt_file_name, create_file
from fleetwake.workspace import materialize

MAX_TOKEN_ID = (1 << 24) - 1

_RANKS_FILE = "ranks.u32"
_MAGIC = b"SVB1"
_HEADER_FORMAT = "<4sII"
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_FRAME_METADATA_COLUMNS = (
    "position",
    "length",
    "n_tokens",
    "first_doc_id",
    "last_doc_id",
)

# Lookup tables by control byte: a mask of the stored bytes among its four ranks' 16, and the number of stored bytes.
_DATA_BYTE_MASKS = np.array(
    [
        [byte <= control >> 2 * n & 3 for n in range(4) for byte in range(4)]
        for control in range(256)
    ]
)
_DATA_BYTES = _DATA_BYTE_MASKS.sum(axis=1)


def write_token_files(
    tokens: DataFrame, path: str, frame_bytes: int = 1 << 20
) -> DataFrame:
    """Write the ``(doc_id, ids)`` rows of :func:`~fleetwake.llm.tokenizing.tokenize`, and return the manifest.

    Documents are sorted by id, nulls first. Rows with duplicate ids are all written, ordered deterministically
    by content. Frequency ties are broken by the smaller token id. Token ids must not exceed ``MAX_TOKEN_ID``, which
    bounds the size of the rank table. Documents are encoded before sorting to minimize shuffle size.
    """
    folder = require_no_existing_output(Folder(tokens.sparkSession, path))
    root = folder.create()
    tokens = materialize(tokens.select("doc_id", "ids"), "tokens", compression="zstd")
    rank_to_id = _ids_by_frequency(tokens)
    folder.write_bytes(_RANKS_FILE, rank_to_id.tobytes())
    id_to_rank = np.zeros(rank_to_id.max(initial=0) + 1, TOKEN_ID_DTYPE)
    id_to_rank[rank_to_id] = np.arange(len(rank_to_id))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_encode_documents(chunk, id_to_rank) for chunk in parts(batches, "ids"))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = parts(batches, "data", frame_bytes)
        for first_chunk in chunks:
            file_name = make_attempt_file_name(".svb")
            with create_file(f"{root}/{file_name}") as file:
                yield from (
                    _write_frame(file, file_name, chunk)
                    for chunk in chain([first_chunk], chunks)
                )

    sort_keys = [col("doc_id"), xxhash64("n_tokens", "control", "data")]
    frames = (
        tokens.mapInArrow(
            encode_partition,
            "doc_id bigint, n_tokens bigint, control binary, data binary",
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            write_partition,
            ", ".join(
                [
                    "name string",
                    *(f"{column} bigint" for column in _FRAME_METADATA_COLUMNS),
                ]
            ),
        )
    )
    manifest = with_offsets(
        materialize(frames, "frames"), "n_tokens", order=["name", "position"]
    )
    return write_table(
        manifest.withColumnRenamed("offset", "start"), folder.path(MANIFEST)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and original ``ids``."""
    folder = Folder(spark, path).require()
    rank_to_id = np.frombuffer(folder.read_bytes(_RANKS_FILE), TOKEN_ID_DTYPE)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, frame in read_ranges(batches):
            doc_ids, ids, offsets = decode_frame(frame, rank_to_id)
            metadata = {
                "doc_id": doc_ids,
                "start": row["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
            }
            yield pa.record_batch(metadata | {"ids": pack_binary(ids, offsets)})

    manifest = spark.read.parquet(literal_path(folder.path(MANIFEST)))
    frames = manifest.select(
        concat(lit(f"{folder.uri}/"), "name").alias("file"),
        "position",
        "length",
        "start",
    )
    return partition_by_file_split(frames).mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def decode_frame(
    frame: bytes, rank_to_id: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Decode a frame into doc_ids, concatenated token ids and document offsets. Also usable from data loaders."""
    magic, n_docs, checksum = struct.unpack_from(_HEADER_FORMAT, frame)
    body = np.frombuffer(frame, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    if magic != _MAGIC or zlib.crc32(body) != checksum:
        raise ValueError("damaged frame of token ids")
    documents = np.frombuffer(body, _DOCUMENT_DTYPE, n_docs)
    counts = documents["n_tokens"].astype(np.int64)
    padding = -counts % 4
    control_offsets = counts_to_offsets((counts + 3) // 4)
    ranks = decode_stream_vbyte(
        *np.split(body[documents.nbytes :], [control_offsets[-1]])
    )
    ranks = np.delete(
        ranks,
        np.repeat(4 * control_offsets[1:] - padding, padding)
        + segment_positions(padding),
    )
    return (
        pa.array(documents["id"].copy(), mask=~documents["has_id"]),
        rank_to_id[ranks],
        counts_to_offsets(counts),
    )


def encode_stream_vbyte(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 values as control bytes and data bytes. The number of values must be a multiple of four."""
    quads = values.astype(TOKEN_ID_DTYPE, copy=False).reshape(-1, 4)
    length_codes = (
        (quads > 0xFF).astype(np.uint8) + (quads > 0xFFFF) + (quads > 0xFFFFFF)
    )
    control = (
        length_codes[:, 0]
        | length_codes[:, 1] << 2
        | length_codes[:, 2] << 4
        | length_codes[:, 3] << 6
    )
    return control, np.compress(
        _DATA_BYTE_MASKS.take(control, axis=0).ravel(), quads.view(np.uint8)
    )


def decode_stream_vbyte(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    decoded = np.zeros(16 * len(control), np.uint8)
    decoded[np.flatnonzero(_DATA_BYTE_MASKS.take(control, axis=0))] = data
    return decoded.view(TOKEN_ID_DTYPE)


def _ids_by_frequency(tokens: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in parts(batches, "ids", 8 << 20):
            ids = unpack_binary(chunk["ids"], TOKEN_ID_DTYPE)[0]
            if ids.max(initial=0) > MAX_TOKEN_ID:
                raise ValueError(f"token ids must not exceed {MAX_TOKEN_ID}")
            counts = np.bincount(ids)
            yield pa.record_batch(
                {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

    counts = tokens.select("ids").mapInArrow(count_partition, "id bigint, count bigint")
    totals = counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    return (
        totals.sort_by([("count", "descending"), ("id", "ascending")])["id"]
        .to_numpy()
        .astype(TOKEN_ID_DTYPE)
    )


def _encode_documents(batch: pa.RecordBatch, id_to_rank: np.ndarray) -> pa.RecordBatch:
    ids, offsets = unpack_binary(batch["ids"], TOKEN_ID_DTYPE)
    counts = np.diff(offsets)
    control, data = encode_stream_vbyte(
        np.insert(id_to_rank[ids], np.repeat(offsets[1:], -counts % 4), 0)
    )
    control_offsets = counts_to_offsets((counts + 3) // 4)
    data_offsets = counts_to_offsets(_DATA_BYTES[control])[control_offsets]
    encoded = {
        "control": pack_binary(control, control_offsets),
        "data": pack_binary(data, data_offsets),
    }
    return pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": counts} | encoded)


def _write_frame(
    file: pa.NativeFile, file_name: str, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Append encoded documents as one frame, and return its manifest row."""
    doc_ids = batch["doc_id"]
    counts = batch["n_tokens"].to_numpy()
    documents = np.empty(len(batch), _DOCUMENT_DTYPE)
    documents["id"], documents["n_tokens"] = doc_ids.fill_null(0).to_numpy(), counts
    documents["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    body = b"".join(
        [documents.tobytes(), *batch["control"].to_pylist(), *batch["data"].to_pylist()]
    )
    position = file.tell()
    length = file.write(
        struct.pack(_HEADER_FORMAT, _MAGIC, len(batch), zlib.crc32(body)) + body
    )
    metadata = (
        position,
        length,
        counts.sum(),
        pc.min(doc_ids).as_py(),
        pc.max(doc_ids).as_py(),
    )
    return pa.record_batch(
        [[file_name], *(pa.array([value], pa.int64()) for value in metadata)],
        ["name", *_FRAME_METADATA_COLUMNS],
    )
