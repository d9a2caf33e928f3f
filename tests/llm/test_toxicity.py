"""Tests for the toxicity classifier, using synthetic insults and labels."""

import random

import numpy as np
import pyarrow as pa
import pytest

from fleetwake.llm import toxicity
from fleetwake.llm.batches import split_words
from fleetwake.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_classifier,
)
from tests.llm.support import documents, generate_text
from tests.support import collect_sorted_rows


def text(seed: int, insults: list[str]) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 60).split()
    for _ in range(3 * bool(insults)):
        words.insert(rng.randrange(60), rng.choice(insults))
    return " ".join(words)


def train(spark, rows, labels, **config_kwargs):
    labels = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    return train_classifier(
        documents(spark, rows, True), labels, "toxic", TrainingConfig(**config_kwargs)
    )


ROWS = [
    (n, text(n, ["blockhead", "nincompoop"] if n % 5 == 0 else [])) for n in range(300)
]
LABELS = [
    *((n, int(n % 5 == 0)) for n in range(300)),
    (0, 0),
    (1, None),
    (2, 7),
    (None, 1),
    (999, 1),
]


@pytest.fixture(scope="module")
def model(spark):
    return train(spark, ROWS, LABELS, examples_per_class=200)


def test_flags_unseen_misspellings_without_false_positives(spark, model):
    rows = [
        (n, text(n, ["BLOCKHEADZ", "nincompoopp!"] if n % 2 else []))
        for n in range(1000, 1200)
    ]
    scores = collect_sorted_rows(score_toxicity(documents(spark, rows), model))
    assert [doc_id for doc_id, score in scores if score >= 0.7] == list(
        range(1001, 1200, 2)
    )


def test_scores_match_softmax_over_mean_embedding(spark, model):
    rows = [*ROWS[:20], (20, "Blockhead é"), (21, "")]
    embedding_by_bucket = dict(zip(model.buckets.tolist(), model.embeddings))
    expected = []
    for _, doc_text in rows:
        padded_words = [b" %s " % word for word in doc_text.encode().lower().split()]
        ngrams = [
            word[i : i + size]
            for word in padded_words
            for size in range(3, 9)
            for i in range(len(word) - size + 1)
        ]
        hashes = [
            int.from_bytes(ngram) * 0x9E3779B97F4A7C15 % 2**64 for ngram in ngrams
        ]
        hashes += split_words(pa.array([doc_text])).hashes().tolist()
        embedding_sum = sum(
            (embedding_by_bucket.get(value >> 42, 0) for value in hashes), np.zeros(16)
        )
        clean_logit, toxic_logit = (
            embedding_sum / max(len(hashes), 1) @ model.weights + model.bias
        )
        expected.append(1 / (1 + np.exp(clean_logit - toxic_logit)))
    scores = [
        score
        for _, score in collect_sorted_rows(
            score_toxicity(documents(spark, rows), model)
        )
    ]
    assert scores == pytest.approx(expected, rel=1e-3)


def test_gradients_match_finite_differences_of_dense_cross_entropy():
    rng = np.random.default_rng(0)
    bags = rng.random((9, 6)) * (rng.random((9, 6)) < 0.4)
    labels = rng.integers(0, 2, 9)
    parameters = [rng.normal(size=shape) for shape in ((6, 3), (3, 2), 2)]
    sparse_examples = pa.table(
        {
            "label": labels,
            "rows": [*map(np.flatnonzero, bags)],
            "shares": [bag[bag > 0] for bag in bags],
        }
    )

    def loss(parameter: np.ndarray, index: tuple, delta: float) -> float:
        parameter[index] += delta
        logits = bags @ parameters[0] @ parameters[1] + parameters[2]
        parameter[index] -= delta
        return (np.log(np.exp(logits).sum(axis=1)) - logits[np.arange(9), labels]).sum()

    for parameter, gradient in zip(
        parameters, toxicity._TrainingSet(sparse_examples).gradients(*parameters)
    ):
        numerical_gradient = [
            (loss(parameter, index, 1e-6) - loss(parameter, index, -1e-6)) / 2e-6
            for index in np.ndindex(parameter.shape)
        ]
        assert gradient.ravel() == pytest.approx(numerical_gradient, abs=1e-6)


def test_training_deduplicates_examples_by_doc_id(spark, model):
    retrained = train(
        spark,
        [*ROWS, *ROWS[:50], *[(5, "ÿ another text")] * 500],
        LABELS,
        examples_per_class=200,
    )
    assert np.array_equal(retrained.embeddings, model.embeddings)


def test_drop_toxic_scores_full_text_and_preserves_clean_edge_case_rows(spark, model):
    clean_rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, "🚋\0"),
        (3, generate_text(3, 100_000)),
    ]
    docs = documents(
        spark,
        [
            *clean_rows,
            (4, generate_text(3, 100_000) + " blockhead" * 6000),
            (None, "blockhead"),
        ],
        True,
    )
    assert collect_sorted_rows(drop_toxic(docs, model, 0.7)) == collect_sorted_rows(
        documents(spark, clean_rows, True)
    )


def test_training_is_independent_of_row_order(spark, model):
    retrained = train(spark, ROWS[::-1], LABELS[::-1], examples_per_class=200)
    assert np.array_equal(retrained.embeddings, model.embeddings) and np.array_equal(
        retrained.weights, model.weights
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 0)], 0)], ids=["no labels", "one class"]
)
def test_insufficient_labels_produce_bias_only_model(spark, labels, score):
    scores = score_toxicity(
        documents(spark, [(1, "blockhead")]), train(spark, ROWS, labels)
    )
    assert collect_sorted_rows(scores) == [(1, pytest.approx(score, abs=0.01))]
