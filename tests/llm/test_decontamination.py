"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import math
import random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from fleetwake.llm import decontamination, latent
from fleetwake.llm.decontamination import (
    SearchConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from fleetwake.llm.matching import LeakRules, ExactMatchIndex, LcsMatcher
from fleetwake.llm.vector_index import VectorIndex
from tests.llm.support import documents, generate_text, replace_random_words
from tests.support import collect_sorted_rows

WORDS = st.lists(st.integers(0, 4), max_size=20)


def benchmark(spark, rows):
    return documents(spark, rows).toDF("item_id", "text", "answer")


def tokens(texts: list[list[int]]) -> latent.TokenHashes:
    return latent.TokenHashes(
        np.array(sum(texts, []), np.uint64), np.cumsum([0, *map(len, texts)])
    )


def embed_in_random_text(passage: str, seed: int) -> str:
    return f"{generate_text(10_000 + seed, seed % 90)} {passage} {generate_text(20_000 + seed, seed % 70)}"


def every_fifth_word_changed(text: str) -> str:
    return " ".join(
        word if i % 5 != 4 else "other" for i, word in enumerate(text.split())
    )


def brute_force_leaks(
    texts: list[str], items: list[tuple[str, str | None]]
) -> set[tuple[int, int]]:
    """Return the leaked (doc_id, item_id) pairs by comparing every item with every window of every text.

    Applies the default leak rules and assumes words are separated only by spaces.
    """

    def score_windows(
        item_words: list[str], text: list[str]
    ) -> list[tuple[float, list[str]]]:
        window_size = math.ceil(1.5 * len(item_words))
        matcher = LcsMatcher(item_words)
        starts = range(0, len(text), math.ceil(len(item_words) / 4))
        return [
            (
                matcher.longest(text[i : i + window_size]) / len(item_words),
                text[i : i + window_size + 32],
            )
            for i in starts
        ]

    def has_leaked(item_words: list[str], answer: str | None, text: list[str]) -> bool:
        answer = f" {answer or ' '.join(item_words[-8:])} "
        excerpts = [item_words[i : i + 32] for i in range(len(item_words) - 31)] * (
            len(item_words) > 32
        )
        return any(
            overlap >= 0.7 or (overlap >= 0.5 and answer in f" {' '.join(context)} ")
            for overlap, context in score_windows(item_words, text)
        ) or any(
            overlap >= 0.8
            for excerpt in excerpts
            for overlap, _ in score_windows(excerpt, text)
        )

    tokenized_items = [(item.split(), answer) for item, answer in items]
    leaks = set()
    for doc_id, text in enumerate(map(str.split, texts)):
        doc_vocab = set(text)
        for item_id, (item_words, answer) in enumerate(tokenized_items):
            if sum(map(doc_vocab.__contains__, item_words)) >= min(
                len(item_words) / 2, 26
            ) and has_leaked(item_words, answer, text):
                leaks.add((doc_id, item_id))
    return leaks


def run_find_leaks(
    spark, texts: list[str], items: list[str], **search_options
) -> list[tuple[int, int]]:
    docs = documents(spark, enumerate(texts))
    config = SearchConfig(**search_options)
    return collect_sorted_rows(
        find_leaks(docs, benchmark(spark, enumerate(items)), search=config).select(
            "doc_id", "item_id"
        )
    )


@given(WORDS, WORDS)
@settings(deadline=None, database=None)
def test_lcs_length_matches_dynamic_programming(left, right):
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row = list(row)
        for i, right_word in enumerate(right):
            row[i + 1] = (
                prev_row[i] + 1
                if left_word == right_word
                else max(prev_row[i + 1], row[i])
            )
    assert LcsMatcher(left).longest(right) == row[-1]


def test_distributed_svd_matches_dense_singular_values(spark):
    docs = documents(
        spark,
        [
            (n, f"{generate_text(n % 4, 25)} {generate_text(100 + n, 7)}")
            for n in range(120)
        ],
    )
    vocab = latent.build_vocabulary(*[latent.compute_document_frequencies(docs)] * 2)
    matrix = latent.build_tfidf_matrix(docs, vocab).withColumn("scale", lit(1.0))
    dense = np.zeros((120, vocab.size))
    for row, (columns, values, _) in zip(dense, matrix.collect()):
        np.add.at(row, np.frombuffer(columns, "u2"), np.frombuffer(values, "f4"))
    values, vectors = latent.randomised_svd(matrix, vocab.size, 4, iterations=2)
    assert values == pytest.approx(np.linalg.svd(dense, compute_uv=False)[:4], rel=1e-3)
    assert np.linalg.norm(dense @ vectors, axis=0) == pytest.approx(values, rel=1e-3)


def test_latent_space_is_fitted_on_every_document_of_large_corpus(spark):
    # Each marker word occurs in exactly one document, so only that document distinguishes it from the item's other words.
    words = [f"marker{n}" for n in range(24)]
    texts = [f"{word} {'padding ' * 40_000}" for word in words]
    with mock.patch.object(
        decontamination, "_search", side_effect=decontamination._search
    ) as search_spy:
        assert run_find_leaks(spark, texts, [" ".join(words)]) == []
    basis = search_spy.call_args.args[2].basis
    assert basis @ basis.T == pytest.approx(np.eye(len(words)), abs=1e-3)


@pytest.mark.parametrize("max_terms", [latent.MAX_TERMS, 64])
def test_latent_space_matches_dense_svd_of_distinct_passages(
    spark, monkeypatch, max_terms
):
    monkeypatch.setattr(latent, "MAX_TERMS", max_terms)
    items = documents(spark, [(n, generate_text(n, 40)) for n in range(10)])
    texts = [
        embed_in_random_text(replace_random_words(generate_text(n % 10, 40), 15, n), n)
        for n in range(60)
    ]
    docs = documents(
        spark, enumerate([*texts, *[texts[7]] * 50, "", "zyx"])
    ).repartition(3)
    vocab = latent.build_vocabulary(
        latent.compute_document_frequencies(items),
        latent.compute_document_frequencies(docs),
    )

    def build_dense_tfidf(df) -> np.ndarray:
        rows = latent.build_tfidf_matrix(df, vocab).collect()
        return np.array(
            [
                np.bincount(
                    np.frombuffer(columns, "u2"),
                    np.frombuffer(values, "f4"),
                    vocab.size,
                )
                for columns, values in rows
            ]
        )

    item_matrix = build_dense_tfidf(items)
    doc_matrix = build_dense_tfidf(docs)
    stacked = np.vstack(
        [item_matrix, doc_matrix * math.sqrt(len(item_matrix) / len(doc_matrix))]
    )
    subspace = np.linalg.qr(
        stacked.T
        @ stacked
        @ np.random.default_rng(0).standard_normal((vocab.size, 24), np.float32)
    ).Q
    vectors = subspace @ np.linalg.svd(stacked @ subspace).Vh[:8].T
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    basis = latent.fit_latent_space(items, docs, vocab, 8).basis
    assert np.allclose(basis @ basis.T, vectors @ vectors.T, atol=1e-3)


def test_two_stage_aggregation_on_large_cluster_gives_same_document_frequencies(
    spark, monkeypatch
):
    docs = documents(spark, [(n, generate_text(n, 50)) for n in range(30)]).repartition(
        5
    )
    doc_freqs, *totals = latent.compute_document_frequencies(docs)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 128)
    two_stage_result = latent.compute_document_frequencies(docs)
    assert (
        np.array_equal(two_stage_result.holders, doc_freqs)
        and [30, two_stage_result.n_bytes] == totals
    )


def test_finds_quoted_and_reworded_items_with_fewer_dimensions_than_items(spark):
    items = [generate_text(n, random.Random(n).randint(8, 90)) for n in range(400)]
    quoted = [
        (n, embed_in_random_text(items[n].replace("a", "A").replace(" ", ", ", 3), n))
        for n in range(400)
    ]
    reworded = [
        (
            400 + n,
            embed_in_random_text(
                replace_random_words(items[n], len(items[n].split()) // 4, n), n
            ),
        )
        for n in range(400)
    ]
    reordered = [
        (800 + n, embed_in_random_text(" ".join(sorted(items[n].split())), n))
        for n in range(400)
        if len(items[n]) > 200
    ]
    docs = documents(
        spark,
        [
            *quoted,
            *reworded,
            *reordered,
            *((2000 + n, generate_text(-1000 - n, 200)) for n in range(300)),
        ],
    )
    leaks = find_leaks(
        docs,
        benchmark(spark, enumerate(items)),
        search=SearchConfig(block_bytes=100_000),
    )
    actual = set(collect_sorted_rows(leaks.select("doc_id", "item_id")))
    assert {(n, n) for n in range(400)} <= actual <= {(n, n % 400) for n in range(800)}
    assert len(actual) >= 400 + 0.95 * 400


def test_answer_and_excerpt_rules_flag_partial_matches_with_edge_case_rows(spark):
    question = generate_text(1, 30)
    essay = generate_text(2, 400)
    reworded_question = replace_random_words(question, 12)
    clean = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, embed_in_random_text(reworded_question, 2)),
        (3, "forty two"),
        (4, "an item so tiny"),
    ]
    leaked = [
        (None, f"{reworded_question}? Answer: Forty-two."),
        (2, " ".join(essay.split()[100:170])),
    ]
    leaked += [(5, f"{generate_text(3, 100_000)} {question}")] * 2 + [
        (4, "a tiny item")
    ]
    docs = documents(spark, clean + leaked, True)
    items = benchmark(
        spark,
        [
            (7, question, "forty two"),
            (None, essay),
            (None, essay),
            (8, "tiny item"),
            (9, None),
        ],
    )
    leaks = find_leaks(docs, items, "answer")
    flagged_df = flag_contaminated(docs, leaks)
    assert collect_sorted_rows(
        flagged_df.filter("contaminated").select("doc_id", "item_id", "answer_found")
    ) == [
        (None, 7, True),
        (2, None, False),
        (4, 8, True),
        *[(5, 7, False)] * 2,
    ]
    assert flagged_df.count() == docs.count()
    assert collect_sorted_rows(drop_contaminated(docs, leaks)) == collect_sorted_rows(
        documents(spark, clean, True)
    )


@given(st.lists(st.lists(st.integers(1, 2), max_size=20), max_size=4), st.data())
@settings(deadline=None, database=None)
def test_exact_match_candidates_cover_every_full_item_or_15_gram_match(items, data):
    texts = [
        data.draw(WORDS) + item[data.draw(st.integers(0, 3)) :] + data.draw(WORDS)
        for item in items
    ]
    candidates = {
        candidate[:3]
        for candidate in ExactMatchIndex(tokens(items)).candidates(tokens(texts))
    }
    for item_idx, item in enumerate(items):
        size = min(len(item), 15)
        ngrams = [item[i : i + size] for i in range(len(item) - size + 1)] * bool(item)
        for text_idx, words in enumerate(texts):
            for start in (
                start
                for start in range(len(words))
                if words[start : start + size] in ngrams
            ):
                assert candidates & {
                    (text_idx, item_idx, position)
                    for position in range(start, start + size)
                }


@pytest.mark.parametrize(
    "rules", [LeakRules(), LeakRules(min_overlap_with_answer=0.7, min_excerpt=0.6)]
)
def test_exact_match_finds_every_leaked_quote_when_all_seeds_are_common_phrases(rules):
    for size in (1, 8, 9, 15, 16, 30, 33, 47, 70):
        item = list(range(1, size + 1))
        spans = [item[start:end] for end in range(size + 1) for start in range(end)]
        matched = {
            candidate.text
            for candidate in ExactMatchIndex(tokens([item]), rules, 0).candidates(
                tokens([[0, *span] for span in spans])
            )
        }
        for text_idx, length in enumerate(map(len, spans)):
            is_leak = (
                length / size >= rules.min_overlap_with_answer
                or length / 32 >= rules.min_excerpt
            )
            assert text_idx in matched or not is_leak or length < min(size, 15)


def test_shared_item_prefix_yields_no_candidates_and_no_missed_leaks(spark):
    prefix = generate_text(77, 14)
    items = [
        f"{prefix} {generate_text(40_000 + n, 16 + n % 50)}" for n in range(200)
    ] + [generate_text(78, 45)] * 20
    clean = [embed_in_random_text(prefix, n) for n in range(100)]
    quotes = [
        items[3],
        items[-1],
        " ".join(items[40].split()[:27]),
        " ".join(items[-1].split()[9:36]),
    ]
    hashed = [latent.hash_words(pa.array(texts)) for texts in (items, clean)]
    assert list(ExactMatchIndex(hashed[0]).candidates(hashed[1])) == []

    texts = clean + [
        embed_in_random_text(quote, n) for n, quote in enumerate(quotes, 100)
    ]
    expected = sorted(brute_force_leaks(texts, [(item, None) for item in items]))
    assert (
        run_find_leaks(spark, texts, items, min_cosine=2) == expected
        and len(expected) == 42
    )


def test_vector_index_has_high_recall_against_exhaustive_search():
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((8000, 208), np.float32)
    queries = vectors[:1000] + 0.6 * rng.standard_normal((1000, 208), np.float32)
    index = VectorIndex(vectors)
    actual = {
        pair
        for hits in index.search(queries, 0.4, 0.3)
        for pair in zip(hits.query, hits.vector)
    }
    cosines = (
        queries
        @ vectors.T
        / np.outer(*(np.linalg.norm(rows, axis=1) for rows in (queries, vectors)))
    )
    expected = set(zip(*np.nonzero(cosines >= 0.4)))
    assert actual <= expected and len(actual) >= 0.97 * len(expected) > 0
    assert len(index.partitions) == 250 and max(map(len, index.partitions)) < 200


def test_latent_search_alone_has_high_recall_on_large_benchmark(spark):
    items = [
        (
            generate_text(30_000 + n, 4 + n % 60 if n < 600 else 40),
            f"answer{n}" if n % 2 else None,
        )
        for n in range(4000)
    ]
    quotes = [items[4][0]] * 300
    for n, (item, answer) in enumerate(items[:600]):
        words, variant = item.split(), n // 60 % 5
        reworded = replace_random_words(
            item,
            (0, len(words) // 4, len(words) // 4, len(words) * 2 // 5, 0)[variant],
            n,
        )
        quotes.append(
            " ".join(words[n % 7 :][:28])
            if variant == 4
            else f"{reworded} {answer or ''}"
        )
    texts = [embed_in_random_text(quote, n) for n, quote in enumerate(quotes)]
    benchmark_df = benchmark(spark, [(n, *item) for n, item in enumerate(items)])
    leaks = find_leaks(
        documents(spark, enumerate(texts)),
        benchmark_df,
        "answer",
        SearchConfig(exact_quotes=False),
    )
    actual = set(collect_sorted_rows(leaks.dropna().select("doc_id", "item_id")))
    expected = brute_force_leaks(texts, items)
    assert {(n, 4) for n in range(300)} <= actual <= expected and len(
        actual
    ) >= 0.97 * len(expected)


def test_reworded_items_are_found_only_by_latent_search(spark):
    items = [generate_text(n, 20 + n) for n in range(30)]
    texts = [
        embed_in_random_text(quote, n)
        for n, item in enumerate(items)
        for quote in (item, every_fifth_word_changed(item))
    ]
    assert run_find_leaks(spark, texts, items) == [(n, n // 2) for n in range(60)]
    assert run_find_leaks(spark, texts, items, min_cosine=2) == [
        (n, n // 2) for n in range(0, 60, 2)
    ]


def test_multi_block_benchmark_runs_svd_and_search_once(spark):
    items = [generate_text(n, 12) for n in range(40)]
    with (
        mock.patch.object(
            latent, "randomised_svd", side_effect=latent.randomised_svd
        ) as svd_spy,
        mock.patch.object(
            decontamination, "_search", side_effect=decontamination._search
        ) as search_spy,
    ):
        actual = run_find_leaks(
            spark, [*map(every_fifth_word_changed, items)], items, block_bytes=500
        )
    assert actual == [(n, n) for n in range(40)]
    assert (
        svd_spy.call_count == search_spy.call_count == 1
        and len(search_spy.call_args.args[1]) > 10
    )


def test_ignores_items_likely_to_match_by_chance(spark):
    texts = [
        f"{generate_text(n, 20)} of the {generate_text(-n, 20)}" for n in range(1500)
    ] + ["ask of zyx"]
    assert run_find_leaks(spark, texts, ["of the", "of zyx"]) == [(1500, 1)]
    assert (
        len(
            run_find_leaks(
                spark, texts, ["of the", "of zyx"], rules=LeakRules(max_chance=1)
            )
        )
        == 1501
    )


def test_ties_resolve_to_lowest_item_id_and_empty_benchmark_flags_nothing(spark):
    docs = documents(
        spark,
        [
            (1, f"{generate_text(1, 20)} {generate_text(2, 9)}"),
            (2, generate_text(3, 50)),
        ],
    )
    items = benchmark(
        spark,
        [
            (None, generate_text(1, 20)),
            (8, generate_text(1, 20)),
            (7, generate_text(2, 9)),
            (0, generate_text(2, 10)),
        ],
    )
    for benchmark_df, expected_first_row in (
        (items, (1, True, 7)),
        (items.limit(0), (1, False, None)),
    ):
        flagged_df = flag_contaminated(docs, find_leaks(docs, benchmark_df)).select(
            "doc_id", "contaminated", "item_id"
        )
        assert collect_sorted_rows(flagged_df) == [expected_first_row, (2, False, None)]


def test_finds_short_items_in_large_benchmark_with_skewed_matches(spark):
    items = [
        generate_text(30_000 + n, 8 + n % 15 if n < 300 else 40) for n in range(4000)
    ]
    quotes = [(0, items[0])] * 300 + [(n, items[n]) for n in range(300)]
    quotes += [
        (n, replace_random_words(items[n], len(items[n].split()) // 4, n))
        for n in range(300)
    ]
    docs = documents(
        spark,
        [(n, embed_in_random_text(quote, n)) for n, (_, quote) in enumerate(quotes)],
    )
    leaks = find_leaks(docs, benchmark(spark, enumerate(items)))
    assert sorted(collect_sorted_rows(leaks.select("doc_id", "item_id"))) == [
        (n, item_id) for n, (item_id, _) in enumerate(quotes)
    ]


def test_excerpt_detection_is_independent_of_start_offset(spark):
    words = generate_text(5, 59).split()
    spans = [
        words[start : start + size]
        for size in (25, 26, 32)
        for start in range(60 - size)
    ]
    docs = documents(
        spark,
        [(n, embed_in_random_text(" ".join(span), n)) for n, span in enumerate(spans)],
    )
    leaks = find_leaks(docs, benchmark(spark, [(0, " ".join(words))]))
    matchers = [LcsMatcher(words[start : start + 32]) for start in range(28)]

    def brute_force_excerpt_score(text: list[str]) -> float:
        return (
            max(
                matcher.longest(text[i : i + 48])
                for matcher in matchers
                for i in range(0, len(text), 8)
            )
            / 32
        )

    scores = [
        (n, brute_force_excerpt_score(embed_in_random_text(" ".join(span), n).split()))
        for n, span in enumerate(spans)
    ]
    assert all(score >= 0.8 for n, score in scores if len(spans[n]) > 25)
    assert sorted(collect_sorted_rows(leaks.select("doc_id", "excerpt"))) == [
        (n, score) for n, score in scores if score >= 0.8
    ]


@pytest.mark.parametrize("exact_quotes", [False, True])
def test_finds_very_short_items_anywhere_in_text(spark, exact_quotes):
    # The questions and the symbol sequence are synthetic test data.
    ja_question = "架空の港町で毎朝灯台に登る猫の名前は何でしょう"
    zh_question = "小明有 3 个苹果又买了 4 个一共几个"
    symbols = "+[>-<]" * 6
    items = [
        ja_question,
        ja_question,
        "tiny item",
        symbols,
        "?!",
        " ",
        zh_question,
        "Who wrote Rain, Thunder?",
        "谁写了雨和雷声？",
        "zyx",
    ]
    leaked = [
        ja_question,
        f"問題です{ja_question}答えは明日",
        "Tiny, item!",
        f"run {symbols} now",
        "?!",
        f"请问{zh_question}呢",
        zh_question,
    ]
    leaked += [
        embed_in_random_text("“Who wrote Rain, Thunder?”", 50),
        "他问谁写了雨和雷声？没人知道",
        embed_in_random_text("a tiny item", 61),
        "(Zyx)",
    ]
    clean = [
        ja_question[:9],
        ja_question[-1:],
        "an item so tiny",
        "",
        " ",
        "!?",
        "who wrote it",
        "zyxw",
        generate_text(1, 500),
    ]
    expected = [
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 6),
        (6, 6),
        (7, 7),
        (8, 8),
        (9, 2),
        (10, 9),
    ]
    assert (
        run_find_leaks(spark, leaked + clean, items, exact_quotes=exact_quotes)
        == expected
    )
