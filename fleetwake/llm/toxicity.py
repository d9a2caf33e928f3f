"""A bag-of-subwords toxicity classifier, based on Joulin et al., "Bag of Tricks" (2017).

A text is represented by the mean embedding of its words and their byte n-grams, which feeds a linear softmax layer.
Both are trained jointly. Unseen misspellings still share n-grams with the correctly spelled word.

Labels are scarce and toxic words are a small fraction of any text, so learning an embedding for every subword would
overfit. Only subwords whose frequency differs significantly between the classes get one; the rest stay zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    greatest,
    least,
    lit,
    ln,
    xxhash64,
    zeroifnull,
)

from fleetwake.functions.values import quoted_col
from fleetwake.llm.batches import (
    SPACE,
    TextArray,
    counts_to_offsets,
    sliding_uint64_windows,
    segment_ids,
    parts,
    slice_by_bytes,
    split_words,
    segment_sums,
)
from fleetwake.llm.documents import DocumentFields
from fleetwake.llm.offsets import with_offsets
from fleetwake.operators.ranking import first_per_key
from fleetwake.workspace import materialize

NGRAM_BYTES = range(3, 9)
BUCKET_BITS = 22

_FIBONACCI_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLICE_BYTES = 256 << 10


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling, feature selection and optimizer settings.

    At most ``examples_per_class`` labelled documents per class are sampled by hash of id, and fewer if they exceed
    ``entries_per_class`` nonzero features. Only those features are collected to the driver. To get an embedding, a
    subword needs a G statistic of at least ``min_evidence`` and a ratio between class rates of at least ``min_ratio``.
    For this test, a subword's count is capped at ``uses_per_text`` per text.
    """

    examples_per_class: int = 15_000
    entries_per_class: int = 1_000_000
    min_evidence: float = 32.0
    min_ratio: float = 4.0
    uses_per_text: int = 5
    dimensions: int = 16
    steps: int = 300
    learning_rate: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class SubwordClassifier:
    """The ``embeddings`` of the selected hash ``buckets``, and a softmax layer over the clean and toxic classes."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that a text is toxic. A text with no words is scored on the bias alone."""
        # Mean pooling commutes with the linear layer, so each subword reduces to one contribution to the toxic logit.
        bucket_logits = (self.embeddings @ np.diff(self.weights)).ravel()
        broadcast_logits = spark.sparkContext.broadcast((self.buckets, bucket_logits))
        bias = np.diff(self.bias)

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            logit_lookup = np.zeros(1 << BUCKET_BITS, np.float32)
            logit_lookup.put(*broadcast_logits.value)
            for texts in batches:
                total, count = np.zeros((2, len(texts)))
                for rows in slice_by_bytes(texts, _SLICE_BYTES):
                    for buckets, offsets in _hash_subwords(texts[rows]):
                        total[rows] += segment_sums(logit_lookup[buckets], offsets)
                        count[rows] += np.diff(offsets)
                yield pa.array(
                    np.exp(-np.logaddexp(0, -total / np.maximum(count, 1) - bias))
                )

        return toxicity(text)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    config: TrainingConfig = TrainingConfig(),
    fields: DocumentFields = DocumentFields(),
) -> SubwordClassifier:
    """Train a classifier on the documents labelled 0 or 1, using only their text as input.

    Other labels and null ids are skipped. An id with conflicting labels counts as toxic. Rows are deduplicated by id,
    keeping the text that sorts first. With no training examples, every score is 0.5.
    """
    examples = _sample_examples(docs, labels, label_col, config, fields)
    buckets = _select_discriminative_buckets(examples, config)
    return _fit(
        buckets,
        _TrainingSet(_collect_features(examples, buckets, config).sort_by("draw")),
        config,
    )


def score_toxicity(
    docs: DataFrame, model: SubwordClassifier, fields: DocumentFields = DocumentFields()
) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` from 0 to 1 for each input row."""
    return docs.select(
        fields.doc_id(),
        model.score(docs.sparkSession, fields.whole_text()).alias("score"),
    )


def drop_toxic(
    docs: DataFrame,
    model: SubwordClassifier,
    threshold: float,
    fields: DocumentFields = DocumentFields(),
) -> DataFrame:
    """Return the rows that score below the threshold, preserving the input schema."""
    return docs.filter(model.score(docs.sparkSession, fields.whole_text()) < threshold)


def _hash_subwords(texts: TextArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield subword hash buckets in bounded-size arrays, each with per-text offsets. Spaces mark word boundaries."""
    shift = np.uint64(64 - BUCKET_BITS)
    for words in split_words(texts).pieces(2 * _SLICE_BYTES):
        yield (words.hashes() >> shift).view(np.int64), words.bounds
        windows = sliding_uint64_windows(np.insert(words.letters, 0, SPACE)).astype(
            np.uint64
        )
        remaining_bytes = np.repeat(
            words.edges[1:] + 1, np.diff(words.edges)
        ) - np.arange(len(words.letters))
        for size in NGRAM_BYTES:
            starts = np.flatnonzero(remaining_bytes >= size)
            ngrams = windows[starts] >> np.uint64(8 * (8 - size))
            yield (ngrams * _FIBONACCI_HASH_MULTIPLIER >> shift).view(
                np.int64
            ), np.searchsorted(starts, words.letter_bounds)


def _count_subwords(texts: TextArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, bucket and count of each distinct subword in each text, ordered by text index."""
    key_dtype = np.min_scalar_type(len(texts) << BUCKET_BITS)
    keys = [
        (segment_ids(offsets) << BUCKET_BITS | buckets).astype(key_dtype)
        for buckets, offsets in _hash_subwords(texts)
    ]
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    keys = keys.astype(np.int64)
    return keys >> BUCKET_BITS, keys & (1 << BUCKET_BITS) - 1, counts


def _sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    config: TrainingConfig,
    fields: DocumentFields,
) -> DataFrame:
    """Sample examples with their ``text``, ``label`` and sampling hash ``draw``. The id set is small enough to broadcast."""
    valid_labels = (
        labels.select(fields.doc_id(), quoted_col(label_col).cast("int").alias("label"))
        .filter(col("label").isin(0, 1))
        .join(docs.select(fields.doc_id()), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(
            F.max("label").alias("label"),
            xxhash64(lit(config.seed), "doc_id").alias("draw"),
        )
    )
    valid_labels = materialize(valid_labels, "labels")
    class_samples = (
        valid_labels.filter(col("label") == label)
        .orderBy("draw")
        .limit(config.examples_per_class)
        for label in (0, 1)
    )
    sampled_labels = broadcast(reduce(DataFrame.union, class_samples))
    examples = materialize(
        docs.select(fields.doc_id(), fields.whole_text()).join(
            sampled_labels, "doc_id"
        ),
        "examples",
    )
    if examples.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return examples
    return materialize(first_per_key(examples, ["doc_id"], ["text"]), "examples")


def _select_discriminative_buckets(
    examples: DataFrame, config: TrainingConfig
) -> np.ndarray:
    """Return the buckets whose relative frequency differs significantly between the classes, using a G-test."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        class_counts = np.zeros(2 << BUCKET_BITS, np.int32)
        for chunk in parts(batches, "text", _SLICE_BYTES):
            text_indices, buckets, counts = _count_subwords(chunk["text"])
            capped_counts = np.minimum(counts, config.uses_per_text).astype(np.int32)
            np.add.at(
                class_counts,
                2 * buckets + chunk["label"].to_numpy()[text_indices],
                capped_counts,
            )
        clean = class_counts[0::2]
        toxic = class_counts[1::2]
        nonzero = np.flatnonzero(clean + toxic)
        yield pa.record_batch(
            {"bucket": nonzero, "clean": clean[nonzero], "toxic": toxic[nonzero]}
        )

    counts = (
        examples.mapInArrow(count_partition, "bucket bigint, clean int, toxic int")
        .groupBy("bucket")
        .sum("clean", "toxic")
    )
    counts = materialize(counts.toDF("bucket", "clean", "toxic"), "subwords")
    totals = (
        counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .first()
        .asDict()
    )
    if not all(totals.values()):
        return np.empty(0, np.int64)
    rates = {name: col(name) / total for name, total in totals.items()}
    pooled_rate = (col("clean") + col("toxic")) / sum(totals.values())
    g_statistic = 2 * sum(
        zeroifnull(col(name) * ln(rate / pooled_rate)) for name, rate in rates.items()
    )
    meets_min_ratio = greatest(*rates.values()) >= config.min_ratio * least(
        *rates.values()
    )
    selected = counts.filter((g_statistic >= config.min_evidence) & meets_min_ratio)
    return np.sort(selected.select("bucket").toArrow()["bucket"].to_numpy())


def _collect_features(
    examples: DataFrame, buckets: np.ndarray, config: TrainingConfig
) -> pa.Table:
    """Collect each example's ``label``, embedding indices (``rows``) and frequencies among all its subwords (``shares``)."""

    def featurize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bucket_to_row = np.full(1 << BUCKET_BITS, -1, np.int32)
        bucket_to_row[buckets] = np.arange(len(buckets))
        for chunk in parts(batches, "text", _SLICE_BYTES):
            text_indices, chunk_buckets, counts = _count_subwords(chunk["text"])
            selected = np.flatnonzero(bucket_to_row[chunk_buckets] >= 0)
            frequencies = (
                counts[selected]
                / np.bincount(text_indices, counts)[text_indices[selected]]
            )
            offsets = counts_to_offsets(
                np.bincount(text_indices[selected], minlength=len(chunk))
            )
            list_columns = [
                pa.ListArray.from_arrays(offsets, values)
                for values in (bucket_to_row[chunk_buckets[selected]], frequencies)
            ]
            yield pa.record_batch(
                [chunk["label"], chunk["draw"], *list_columns],
                ["label", "draw", "rows", "shares"],
            )

    features = examples.mapInArrow(
        featurize_partition,
        "label int, draw bigint, rows array<int>, shares array<double>",
    )
    n_entries = F.size("rows") + 1
    features = with_offsets(
        materialize(features, "bags"), n_entries, order=["draw"], within=["label"]
    )
    return features.filter(
        col("offset") + n_entries <= config.entries_per_class
    ).toArrow()


class _TrainingSet:
    """The collected features as a sparse matrix, with one-hot labels."""

    def __init__(self, features: pa.Table) -> None:
        row_lists = features["rows"].combine_chunks()
        frequency_lists = features["shares"].combine_chunks()
        self.rows = row_lists.flatten().to_numpy().astype(np.int64)
        self.shares = frequency_lists.flatten().to_numpy()
        self.sizes = row_lists.value_lengths().to_numpy()
        self.wanted = np.eye(2)[features["label"].to_numpy()]

    def gradients(
        self, embeddings: np.ndarray, weights: np.ndarray, bias: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the summed cross-entropy loss with respect to the embeddings, weights and bias."""
        rows = self.rows
        frequencies = self.shares
        sizes = self.sizes
        logits = np.stack(
            [
                segment_sums(class_logits[rows] * frequencies, counts_to_offsets(sizes))
                for class_logits in weights.T @ embeddings.T
            ],
            1,
        )
        logits += bias
        errors = (
            np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
            - self.wanted
        )
        row_errors = np.stack(
            [
                np.bincount(
                    rows, np.repeat(class_errors, sizes) * frequencies, len(embeddings)
                )
                for class_errors in errors.T
            ],
            1,
        )
        return [row_errors @ weights.T, embeddings.T @ row_errors, errors.sum(axis=0)]


def _fit(
    buckets: np.ndarray, training_set: _TrainingSet, config: TrainingConfig
) -> SubwordClassifier:
    """Jointly fit the embeddings, weights and bias by minimizing cross-entropy with full-batch Adam."""
    pa.default_memory_pool().release_unused()
    shape = (len(buckets), config.dimensions)
    rng = np.random.default_rng(config.seed)
    parameters = [np.zeros(shape), rng.normal(0, 1, (shape[1], 2)), np.zeros(2)]
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for step in range(1, config.steps + 1):
        for parameter, gradient, first_moment, second_moment in zip(
            parameters,
            training_set.gradients(*parameters),
            first_moments,
            second_moments,
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8
            parameter -= (
                config.learning_rate * first_moment / (1 - 0.9**step) / denominator
            )
    return SubwordClassifier(buckets, *parameters)
