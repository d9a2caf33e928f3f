"""Vectorized operations on Arrow batches of texts, so that tasks never loop over words in Python.

Multiple texts share one flat array, indexed by an offsets array: text ``i`` spans the
elements from ``offsets[i]`` up to, but not including, ``offsets[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SPACE = 0x20
SLICE_BYTES = 1 << 20

# Byte translation tables that lowercase ASCII letters and map word separators to a space.
WHITESPACE_SPLIT_TABLE = bytes(
    SPACE if bytes([byte]).isspace() else byte for byte in range(256)
).lower()
PUNCTUATION_SPLIT_TABLE = bytes(
    byte if byte > 0x7F or bytes([byte]).isalnum() else SPACE for byte in range(256)
).lower()

TextArray = pa.Array | pa.ChunkedArray

_ROW_OVERHEAD = 64
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class WordBatch(NamedTuple):
    """A batch of texts tokenized into words.

    ``letters`` holds the bytes of all words, each followed by one space. ``edges`` holds the byte offset
    of each word, and ``bounds`` the word offset of each text.
    """

    letters: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray

    @property
    def letter_bounds(self) -> np.ndarray:
        return self.edges[self.bounds]

    def pieces(self, max_bytes: int) -> Iterator[WordBatch]:
        """Yield chunks of whole words. A chunk may end mid-text, and each has ``bounds`` for all texts."""
        split_points = [
            *np.flatnonzero(np.diff(self.edges[:-1] // max_bytes, prepend=0)),
            len(self.edges) - 1,
        ]
        for start, end in zip([0, *split_points], split_points):
            offsets = self.edges[start : end + 1]
            yield WordBatch(
                self.letters[offsets[0] : offsets[-1]],
                offsets - offsets[0],
                self.bounds.clip(start, end) - start,
            )

    def to_arrow(self) -> pa.BinaryArray:
        """Return a binary array with one element per word, including its trailing space."""
        return pack_binary(self.letters, self.edges)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over 8-byte blocks."""
        lengths = np.diff(self.edges) - 1
        block_counts = (lengths + 7) // 8
        block_offsets = 8 * segment_positions(block_counts)
        excess_bytes = np.maximum(
            block_offsets + 8 - np.repeat(lengths, block_counts), 0
        ).astype(np.uint64)
        blocks = sliding_uint64_windows(self.letters)[
            np.repeat(self.edges[:-1], block_counts) + block_offsets
        ] >> excess_bytes * np.uint64(8)
        block_ends = (block_offsets + 8).astype(np.uint64) - excess_bytes
        return segment_sums(
            splitmix64(blocks + splitmix64(block_ends)), counts_to_offsets(block_counts)
        )


def split_words(
    texts: TextArray, translation_table: bytes = WHITESPACE_SPLIT_TABLE
) -> WordBatch:
    """Tokenize texts into words. The texts must not be null."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(
        b" ".join([b"", *encoded, b""]).translate(translation_table), np.uint8
    )
    in_word = data != SPACE
    word_ends = np.flatnonzero(in_word[:-1] & ~in_word[1:])
    word_bytes = data[1:][in_word[:-1] | in_word[1:]]
    word_offsets = np.concatenate([[0], np.flatnonzero(word_bytes == SPACE) + 1])
    return WordBatch(
        word_bytes,
        word_offsets,
        np.searchsorted(
            word_ends, counts_to_offsets([len(text) + 1 for text in encoded])
        ),
    )


def slice_by_bytes(values: TextArray, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about ``max_bytes`` each, to bound the size of intermediate arrays. Rows are never split."""
    offsets = counts_to_offsets(pc.binary_length(values).to_numpy() + _ROW_OVERHEAD)
    split_points = [
        *np.flatnonzero(np.diff(offsets[:-1] // max_bytes, prepend=-1)).tolist(),
        len(values),
    ]
    return map(slice, split_points, split_points[1:])


def parts(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield a task's batches split by :func:`slice_by_bytes` on ``column``, then release unused Arrow memory."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in slice_by_bytes(batch[column], max_bytes)
        )
    pa.default_memory_pool().release_unused()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    Spark's default of 10,000 rows is tens of megabytes of documents, and each task holds several off-heap
    copies of its batch, which count against the executor's small memory overhead.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "4m")


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_positions(counts: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment: ``arange(count)`` for each count, concatenated."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the elements of each segment. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def sliding_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window starting at each position as a big-endian uint64, zero-padded at the end."""
    return np.ndarray(
        len(data), ">u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, which makes each output bit depend on all input bits."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack the raw bytes of each segment into one element of an Arrow binary array."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def unpack_binary(column: TextArray, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Recover the values and offsets packed by :func:`pack_binary`."""
    values = np.frombuffer(b"".join(column.to_pylist()), dtype)
    return (
        values,
        counts_to_offsets(pc.binary_length(column).to_numpy()) // values.itemsize,
    )
