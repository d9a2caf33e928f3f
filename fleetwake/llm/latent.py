"""Latent semantic analysis of passages: TF-IDF over hashed words, reduced by a distributed randomised SVD.

The SVD uses the subspace iteration of Halko, Martinsson and Tropp, "Finding Structure with Randomness" (2011).
Each task multiplies its own rows of the passage matrix, and Spark sums the partial results. Collected and
broadcast arrays have one row per hashed term, so their size is bounded regardless of the input size.

A space is fitted to search a corpus for a set of query texts. The vocabulary is restricted to the words of those
texts, so unrelated words cannot dominate the vectors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from fleetwake.files import Folder
from fleetwake.llm.batches import (
    PUNCTUATION_SPLIT_TABLE,
    TextArray,
    pack_binary,
    counts_to_offsets,
    segment_ids,
    parts,
    segment_positions,
    splitmix64,
    split_words,
    unpack_binary,
)
from fleetwake.workspace import materialize, resolve_output_folder, written_for_now

PASSAGE_WORDS = 32

# Frequencies are counted in fine-grained hash buckets. Beyond MAX_TERMS, buckets share columns (signed feature hashing).
FREQUENCY_BUCKETS = 1 << 20
MAX_TERMS = 1 << 15

# Non-ASCII punctuation and spaces: Latin-1, general, CJK and full-width.
_WIDE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}]"
# Scripts that are written without spaces: Thai, Lao, Myanmar, Khmer, kana and Han.
_UNSPACED = r"[\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{9FFF}\x{20000}-\x{323AF}]"

_OVERSAMPLING = 16
_STRIPES = 32
_PASSAGES_PER_TASK = 8_000
_SLICE_BYTES = 2 << 20
_ENTRIES_AT_ONCE = 512
_ENTRIES_PER_ROW = 16

_RowReader = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


class TokenHashes(NamedTuple):
    """Word hashes for a batch of texts, with per-text offsets in ``bounds``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def of(self, text: int) -> np.ndarray:
        return self.hashes[self.bounds[text] : self.bounds[text + 1]]

    def distinct_buckets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, frequency bucket) pairs as two parallel arrays."""
        keys = np.sort(
            segment_ids(self.bounds) * FREQUENCY_BUCKETS + _hash_to_bucket(self.hashes)
        )
        keys = keys[np.diff(keys, prepend=-1) > 0]
        return keys // FREQUENCY_BUCKETS, keys & FREQUENCY_BUCKETS - 1


class Passages(NamedTuple):
    """Texts split into fixed-length passages with 50% overlap. A text without words has no passages.

    ``halves`` holds the word hashes in zero-padded rows of half the passage length. A passage consists of
    row ``first_half`` and the next row, and begins at word offset ``start`` of its ``text``.
    """

    halves: np.ndarray
    first_half: np.ndarray
    text: np.ndarray
    start: np.ndarray

    def take(self, indices: slice | np.ndarray) -> Passages:
        return Passages(
            self.halves,
            self.first_half[indices],
            self.text[indices],
            self.start[indices],
        )

    def rows(self) -> np.ndarray:
        return np.hstack(
            [self.halves[self.first_half], self.halves[self.first_half + 1]]
        )


class DocumentFrequencies(NamedTuple):
    """The document frequency of each hash bucket (``holders``), plus the number and total byte size of the texts."""

    holders: np.ndarray
    n_texts: int = 0
    n_bytes: int = 0

    def rarity(self, unseen_texts: int = 2) -> np.ndarray:
        """Return each bucket's IDF, smoothed as if it occurred in one of ``unseen_texts`` additional texts."""
        return np.log((self.n_texts + unseen_texts) / (self.holders + 1)).astype(
            np.float32
        )


class Vocabulary(NamedTuple):
    """Maps each bucket to a passage matrix column and a signed weight, which is 0 for out-of-vocabulary buckets."""

    columns: np.ndarray
    weights: np.ndarray

    @property
    def size(self) -> int:
        return int(self.columns.max()) + 1

    def tf_idf(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the column index and value of each word. Repeated words are summed during matrix multiplication."""
        buckets = _hash_to_bucket(hashes)
        return self.columns[buckets], self.weights[buckets] * (hashes > 0)


class LatentSpace(NamedTuple):
    """A vocabulary and the latent vector of each term."""

    terms: Vocabulary
    basis: np.ndarray

    def embed(self, passages: Passages) -> np.ndarray:
        """Return an embedding per passage. ``passages`` must be non-empty and in order."""
        first_row = passages.first_half[0]
        offsets = passages.first_half - passages.first_half[0]
        half_vectors = _sparse_matmul(
            *self.terms.tf_idf(
                passages.halves[first_row : first_row + offsets[-1] + 2]
            ),
            self.basis,
        )
        return half_vectors[offsets] + half_vectors[offsets + 1]


class SparseRows(NamedTuple):
    """A ``table`` of passage ``terms``, with a ``read`` function that decodes a batch into column indices and values."""

    table: DataFrame
    read: _RowReader


def hash_words(texts: TextArray) -> TokenHashes:
    """Tokenise on punctuation and spaces and hash each word, ignoring ASCII case. Unspaced scripts split per character."""
    spaced = pc.replace_substring_regex(
        texts, f"{_WIDE_PUNCTUATION}|({_UNSPACED})", r" \1 "
    )
    words = split_words(spaced, PUNCTUATION_SPLIT_TABLE)
    return TokenHashes(words.hashes(), words.bounds)


def split_passages(tokens: TokenHashes, length: int = PASSAGE_WORDS) -> Passages:
    stride = length // 2
    n_words = np.diff(tokens.bounds)
    n_passages = np.maximum(-(-n_words // stride) - 1, n_words > 0)
    half_bounds = counts_to_offsets(n_passages + (n_words > 0))
    halves = np.zeros((half_bounds[-1], stride), np.uint64)
    halves.ravel()[
        np.repeat(stride * half_bounds[:-1], n_words) + segment_positions(n_words)
    ] = tokens.hashes
    text_ids = segment_ids(counts_to_offsets(n_passages))
    positions = segment_positions(n_passages)
    return Passages(
        halves, half_bounds[text_ids] + positions, text_ids, stride * positions
    )


def compute_document_frequencies(texts: DataFrame) -> DocumentFrequencies:
    """Compute the document frequencies of the hashed words in the ``text`` column."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last two entries hold the text count and the total byte size.
        counts = np.zeros(FREQUENCY_BUCKETS + 2, np.int64)
        for part in parts(batches, "text"):
            np.add.at(counts, hash_words(part["text"]).distinct_buckets()[1], 1)
            counts[-2:] += len(part), pc.sum(pc.binary_length(part["text"])).as_py()
        if counts[-2]:
            yield _to_stripes(counts)

    counts = _sum_stripes(
        texts.select("text").mapInArrow(
            count_partition, "stripe bigint, values binary"
        ),
        "i8",
    )
    return (
        DocumentFrequencies(counts[:-2], *counts[-2:].tolist())
        if len(counts)
        else DocumentFrequencies(np.zeros(FREQUENCY_BUCKETS))
    )


def build_vocabulary(
    query_freqs: DocumentFrequencies, corpus_freqs: DocumentFrequencies
) -> Vocabulary:
    """Build a vocabulary of the query words. Each uses the higher of its two IDFs, so frequent quoting barely lowers its weight."""
    is_term = query_freqs.holders > 0
    weights = np.maximum(query_freqs.rarity(), corpus_freqs.rarity())
    is_positive = splitmix64(np.arange(FREQUENCY_BUCKETS, dtype=np.uint64)) & np.uint64(
        1
    )
    columns = (np.cumsum(is_term) - 1) % MAX_TERMS * is_term
    return Vocabulary(
        columns.astype(np.uint16), np.where(is_positive, weights, -weights) * is_term
    )


def build_tfidf_matrix(texts: DataFrame, terms: Vocabulary) -> DataFrame:
    """Return the distinct passages that contain a vocabulary term, as L2-normalised sparse TF-IDF rows."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, "text"):
            columns, values = terms.tf_idf(
                split_passages(hash_words(part["text"])).rows()
            )
            norms = np.linalg.norm(values, axis=1)
            columns, values = (
                columns[norms > 0],
                values[norms > 0] / norms[norms > 0, None],
            )
            bounds = PASSAGE_WORDS * np.arange(len(columns) + 1)
            packed = [pack_binary(rows.ravel(), bounds) for rows in (columns, values)]
            yield pa.record_batch(packed, ["terms", "values"])

    return materialize(
        texts.select("text")
        .mapInArrow(vectorize, "terms binary, values binary")
        .distinct(),
        "passages",
    )


def randomised_svd(
    matrix: DataFrame,
    n_terms: int,
    dimensions: int,
    iterations: int = 1,
    seed: int = 0,
    more_rows: Sequence[SparseRows] = (),
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top singular values and right singular vectors of a sparse matrix.

    ``matrix`` is the output of :func:`build_tfidf_matrix` with an added ``scale`` column, and ``more_rows`` are
    stacked below it. Fewer than ``dimensions`` components are returned if the stacked matrix has a lower rank.
    """
    matrix = matrix.repartition(math.ceil((matrix.count() + 1) / _PASSAGES_PER_TASK))
    row_blocks = [SparseRows(matrix, _read_scaled_rows), *more_rows]
    basis = np.random.default_rng(seed).standard_normal(
        (n_terms, dimensions + _OVERSAMPLING), np.float32
    )
    for _ in range(iterations):
        basis = _orthonormal_basis(_gram_matmul(row_blocks, basis))
    eigenvalues, eigenvectors = np.linalg.eigh(
        basis.T @ _gram_matmul(row_blocks, basis)
    )
    top_indices = np.argsort(-eigenvalues)[:dimensions]
    return (
        np.sqrt(np.maximum(eigenvalues[top_indices], 0)),
        basis @ eigenvectors[:, top_indices],
    )


def fit_latent_space(
    queries: DataFrame,
    corpus: DataFrame,
    terms: Vocabulary,
    dimensions: int | None = None,
) -> LatentSpace:
    """Fit a latent space to the passages of ``queries``, with the passages of ``corpus`` as background.

    Corpus passages are scaled to the same total weight as the query passages, but are never scaled up. Every
    distinct passage of both inputs is used, without sampling.

    By default ``dimensions`` grows with the logarithm of the query passage count, which keeps the distance from an
    unrelated passage to its nearest query passage stable. Term vectors are L2-normalised because the SVD gives rare
    terms small norms, yet those are the terms that distinguish passages.
    """
    query_matrix = build_tfidf_matrix(queries, terms).withColumn("scale", lit(1.0))
    if not (n_query_passages := query_matrix.count()):
        return LatentSpace(terms, np.zeros((terms.size, 1), np.float32))
    dimensions = dimensions or 16 * max(n_query_passages.bit_length(), 8)
    with _background_matrix(corpus, terms, n_query_passages) as background:
        _, vectors = randomised_svd(
            query_matrix, terms.size, dimensions, more_rows=[background]
        )
    return LatentSpace(
        terms,
        vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12),
    )


@contextmanager
def _background_matrix(
    texts: DataFrame, terms: Vocabulary, weight: int
) -> Iterator[SparseRows]:
    """Yield the rows of :func:`build_tfidf_matrix` for ``texts``, scaled down to a total weight of at most ``weight``.

    The full rows would be several times the size of the corpus, so passages are shuffled and stored as term ids,
    with 0 for out-of-vocabulary words. The stored data is deleted when the context exits.
    """
    buckets = np.flatnonzero(terms.weights)
    columns, weights = (np.insert(per_bucket[buckets], 0, 0) for per_bucket in terms)
    term_ids = np.zeros(
        FREQUENCY_BUCKETS, id_dtype := np.min_scalar_type(len(buckets)).str
    )
    term_ids[buckets] = np.arange(len(buckets)) + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, "text"):
            passages = split_passages(hash_words(part["text"]))
            rows = passages._replace(
                halves=term_ids[_hash_to_bucket(passages.halves)]
                * (passages.halves > 0)
            ).rows()
            rows = rows[rows.any(axis=1)]
            yield pa.record_batch(
                {
                    "terms": pack_binary(
                        rows.ravel(), PASSAGE_WORDS * np.arange(len(rows) + 1)
                    )
                }
            )

    def unpack(scale: float, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        rows = _binary_to_matrix(batch["terms"], id_dtype).astype(np.intp)
        values = weights.take(rows)
        return (
            columns.take(rows),
            values * (scale / np.sqrt(np.vecdot(values, values)))[:, None],
        )

    spark = texts.sparkSession
    packed = texts.select("text").mapInArrow(pack, "terms binary").distinct()
    with written_for_now(packed, Folder(spark, resolve_output_folder(spark))) as stored:
        yield SparseRows(
            stored, partial(unpack, math.sqrt(weight / max(stored.count(), weight)))
        )


def _read_scaled_rows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    scales = batch["scale"].to_numpy().astype(np.float32)
    return (
        _binary_to_matrix(batch["terms"], "u2"),
        _binary_to_matrix(batch["values"], "f4") * scales[:, None],
    )


def _binary_to_matrix(column: pa.Array, dtype: str) -> np.ndarray:
    """Decode a binary column into a matrix with one row per passage and one value per word."""
    rows = column.cast(pa.binary(row_bytes := PASSAGE_WORDS * np.dtype(dtype).itemsize))
    return np.ndarray(
        (len(rows), PASSAGE_WORDS), dtype, rows.buffers()[1], rows.offset * row_bytes
    )


def _gram_matmul(row_blocks: Sequence[SparseRows], basis: np.ndarray) -> np.ndarray:
    """Compute ``A.T @ A @ basis`` in one pass over ``A``, the vertical stack of ``row_blocks``."""
    broadcast_basis = row_blocks[0].table.sparkSession.sparkContext.broadcast(basis)

    def multiply_partition(
        read: _RowReader, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros(broadcast_basis.value.shape, np.float32)
        for terms, values in map(read, parts(batches, "terms", _SLICE_BYTES)):
            _add_transposed_matmul(
                product,
                terms,
                values,
                _sparse_matmul(terms, values, broadcast_basis.value),
            )
        yield _to_stripes(product)

    partial_sums = (
        table.mapInArrow(
            partial(multiply_partition, read), "stripe bigint, values binary"
        )
        for table, read in row_blocks
    )
    product = _sum_stripes(reduce(DataFrame.union, partial_sums), "f4")
    broadcast_basis.destroy()
    return product.reshape(basis.shape)


def _orthonormal_basis(columns: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis of the column space, dropping directions that are only rounding error."""
    columns_f64 = columns.astype(np.float64)
    eigenvalues, eigenvectors = np.linalg.eigh(columns_f64.T @ columns_f64)
    is_significant = eigenvalues > 1e-10 * eigenvalues.max(initial=0)
    return (
        columns_f64
        @ (eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant]))
    ).astype(np.float32)


def _sparse_matmul(
    terms: np.ndarray, values: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Multiply sparse rows by a dense matrix, in chunks small enough to keep the gathered vectors in the CPU cache."""
    product = np.empty((len(terms), 1, basis.shape[1]), np.float32)
    chunk_size = _ENTRIES_AT_ONCE // terms.shape[1]
    terms = terms.astype(np.intp, copy=False)
    values = values[:, None, :]
    for start in range(0, len(terms), chunk_size):
        rows = slice(start, start + chunk_size)
        np.matmul(values[rows], basis.take(terms[rows], axis=0), out=product[rows])
    return product[:, 0]


def _add_transposed_matmul(
    total: np.ndarray, terms: np.ndarray, values: np.ndarray, dense: np.ndarray
) -> None:
    """Add ``sparse.T @ dense`` to ``total`` in place, packing each term's entries into rows for :func:`_sparse_matmul`."""
    entries = np.flatnonzero(values != 0)
    columns = terms.take(entries)
    entries = entries.take(np.argsort(columns, kind="stable"))
    counts = np.bincount(columns)
    n_rows = -(-counts // _ENTRIES_PER_ROW)
    bounds = counts_to_offsets(n_rows)
    positions = np.repeat(_ENTRIES_PER_ROW * bounds[:-1], counts) + segment_positions(
        counts
    )
    source_rows, coefficients = (
        np.zeros((bounds[-1], _ENTRIES_PER_ROW), dtype)
        for dtype in (np.intp, np.float32)
    )
    source_rows.ravel()[positions], coefficients.ravel()[positions] = (
        entries // terms.shape[1],
        values.take(entries),
    )
    partial_sums = _sparse_matmul(source_rows, coefficients, dense)
    for size in np.unique(n_rows[counts > 0]):
        term_indices = np.flatnonzero(n_rows == size)
        total[term_indices] += partial_sums.take(
            bounds[term_indices] + np.arange(size)[:, None], axis=0
        ).sum(axis=0)


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & FREQUENCY_BUCKETS - 1


def _to_stripes(values: np.ndarray) -> pa.RecordBatch:
    bounds = values.size * np.arange(_STRIPES + 1) // _STRIPES
    return pa.record_batch(
        {"stripe": np.arange(_STRIPES), "values": pack_binary(values.ravel(), bounds)}
    )


def _sum_stripes(stripes: DataFrame, dtype: str) -> np.ndarray:
    """Return the element-wise sum of the arrays that tasks emitted with :func:`_to_stripes`.

    Each stripe is summed as a stream, in up to two stages: first by salted key to keep every core busy, then by stripe.
    """

    def sum_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total = sum(
                (np.frombuffer(values.as_py(), dtype) for values in batch["values"]),
                total,
            )
        yield pa.record_batch(
            {"stripe": batch["stripe"][:1], "values": [total.tobytes()]}
        )

    if (
        n_salts := stripes.sparkSession.sparkContext.defaultParallelism // _STRIPES
    ) > 1:
        salt = pmod(xxhash64("values"), lit(n_salts)).alias("share")
        stripes = stripes.groupBy("stripe", salt).applyInArrow(
            sum_group, stripes.schema
        )
    sums = stripes.groupBy("stripe").applyInArrow(sum_group, stripes.schema).toArrow()
    return unpack_binary(sums.sort_by("stripe")["values"], dtype)[0]
