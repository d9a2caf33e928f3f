import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import explode, expr, lit

from fleetwake.llm.ppm import code_lengths, score_documents, train_language_model
from tests.llm.support import documents, generate_text
from tests.support import collect_sorted_rows

TRAINING_TEXTS = [
    "abracadabra",
    "Abra  cadabra abra",
    None,
    generate_text(1, 300),
    generate_text(1, 300),
]


def steps(text: str | None, order: int) -> list[tuple[bytes, int]]:
    data = (
        b"\xff" * order
        + b"".join(word + b" " for word in (text or "").encode().lower().split())
        + b"\xff"
    )
    return [(data[i - order : i], data[i]) for i in range(order, len(data))]


def reference_ppm_bits(training_texts: list, text: str | None, order: int) -> float:
    """Compute the code length of ``text`` in bits, byte by byte, using PPM method C with exclusion."""
    trie = defaultdict(Counter)
    for context, byte in (
        step for training_text in training_texts for step in steps(training_text, order)
    ):
        for start in range(order + 1):
            trie[context[start:]][byte] += 1
    bits = 0.0
    for context, byte in steps(text, order):
        excluded = set()
        for start in range(order + 1):
            candidates = {
                symbol: count
                for symbol, count in trie[context[start:]].items()
                if symbol not in excluded
            }
            if candidates:
                bits += math.log2(
                    (sum(candidates.values()) + len(candidates))
                    / candidates.get(byte, len(candidates))
                )
            if byte in candidates:
                break
            excluded |= candidates.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, enumerate(TRAINING_TEXTS)), order=3)


def test_code_lengths_match_reference_for_edge_cases_across_blocks(spark, model):
    rows = [
        (1, "abracadabra"),
        (1, "abracadabra"),
        (1, "CADABRAS?"),
        (None, "🚋\0 zq"),
        (None, None),
        (2, " "),
    ]
    rows += [(3, generate_text(2, 20_000)), (4, generate_text(1, 40))]
    actual = collect_sorted_rows(
        score_documents(documents(spark, rows, True), model, block_bytes=4000).select(
            "bits", "doc_id"
        )
    )
    expected = sorted(
        (
            (reference_ppm_bits(TRAINING_TEXTS, text, 3), doc_id or 0)
            for doc_id, text in rows
        )
    )
    assert [(bits, doc_id or 0) for bits, doc_id in actual] == [
        (pytest.approx(bits), doc_id) for bits, doc_id in expected
    ]


def test_byte_probabilities_sum_to_one_in_any_context(spark, model):
    contexts = lit(
        [
            int.from_bytes(context)
            for context in (b"abr", b"zbr", b"zzz", b"\xff\xff\xff")
        ]
    )
    ngrams = (
        spark.range(256)
        .select("id", explode(contexts))
        .selectExpr("256L * col + id AS unit")
    )
    by_context = (
        code_lengths(model, ngrams).join(ngrams, "unit").groupBy(expr("unit div 256"))
    )
    assert [
        total
        for _, total in collect_sorted_rows(by_context.agg(expr("sum(pow(2, -bits))")))
    ] == pytest.approx([1] * 4)


def test_empty_model_uses_eight_bits_per_byte(spark):
    empty_model = train_language_model(documents(spark, []), order=0)
    scores = score_documents(documents(spark, [(1, "ab c")]), empty_model)
    assert collect_sorted_rows(
        scores.select("n_tokens", "n_known", "train_tokens", "base_score", "bits")
    ) == [(3, 0, 0, 0.0, 48.0)]


def test_rejects_order_too_large_for_integer_encoding(spark):
    with pytest.raises(ValueError, match="order"):
        train_language_model(documents(spark, []), order=7)
