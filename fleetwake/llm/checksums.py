"""Checksums of texts that may be too long for one row."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, sha2
from pyspark.sql.pandas.types import to_arrow_schema

EMPTY_SHA256 = hashlib.sha256().hexdigest()


def sha256_by_key(chunks: DataFrame, key: str, separator: str) -> DataFrame:
    """Return the hex ``sha256`` of each key's ``piece`` values, concatenated in ``piece_no`` order. Nulls are skipped.

    A chunk flagged ``is_whole`` is the only one for its key, and is hashed without a shuffle. SHA-256 cannot be
    parallelized, so the chunks of any other key are streamed through a single hasher, one at a time.
    """
    single_chunk_hashes = chunks.filter("is_whole").select(
        key, sha2(coalesce("piece", lit("")), 256).alias("sha256")
    )
    schema = single_chunk_hashes.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def compute_checksum(rows: Iterator[dict]) -> str:
        hasher = hashlib.sha256()
        for i, chunk in enumerate(
            row["piece"] for row in rows if row["piece"] is not None
        ):
            hasher.update(f"{separator if i else ''}{chunk}".encode())
        return hasher.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter(key)
        )
        for records in batched(
            ({key: value, "sha256": compute_checksum(rows)} for value, rows in groups),
            10_000,
        ):
            yield pa.RecordBatch.from_pylist(list(records), arrow_schema)

    sorted_chunks = (
        chunks.filter("NOT is_whole")
        .repartition(key)
        .sortWithinPartitions(key, "piece_no")
    )
    return single_chunk_hashes.union(
        sorted_chunks.select(key, "piece").mapInArrow(hash_partition, schema)
    )
