from collections import Counter
from itertools import chain
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from fleetwake.llm import crowds, jaccard, minhash
from fleetwake.llm.batches import split_words
from fleetwake.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    similarity_classes,
)
from tests.llm.support import documents, generate_text, replace_random_words
from tests.support import collect_sorted_rows


def shingles(text: str) -> set[tuple]:
    words = text.encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def brute_force_clusters(
    texts: list[str], fifths: int = 4
) -> list[tuple[int, int, int]]:
    """Return (doc_id, class_id, n_links) for each text, using exact all-pairs Jaccard similarity of shingles.

    Two texts are linked when their similarity is at least `fifths / 5`.
    """
    shingle_sets = list(map(shingles, texts))
    shared_shingles = [
        shingle for shingle, count in Counter(chain(*shingle_sets)).items() if count > 1
    ]
    incidence = np.array(
        [
            [shingle in shingle_set for shingle in shared_shingles]
            for shingle_set in shingle_sets
        ],
        "f4",
    )
    sizes = np.array([*map(len, shingle_sets)], "f4")
    intersections = incidence @ incidence.T
    np.fill_diagonal(intersections, sizes)
    adjacency = [
        np.flatnonzero(5 * overlap >= fifths * (size + sizes - overlap))
        for overlap, size in zip(intersections, sizes)
    ]
    class_ids = np.arange(len(texts))
    while (
        class_ids
        != (
            min_ids := np.array([class_ids[neighbors].min() for neighbors in adjacency])
        )
    ).any():
        class_ids = min_ids
    return [
        (n, int(class_ids[n]), len(neighbors) - 1)
        for n, neighbors in enumerate(adjacency)
    ]


def make_word_sequence(start: int, count: int) -> str:
    return " ".join(f"w{n}" for n in range(start, start + count))


def test_large_near_duplicate_cluster_spanning_many_tiles_keeps_all_links(spark):
    texts = [replace_random_words(generate_text(1, 150), n % 4, n) for n in range(200)]
    texts += texts[:30] + [
        replace_random_words(
            replace_random_words(generate_text(1, 150), 3, 7), n % 2, n
        )
        for n in range(300, 360)
    ]
    texts += [make_word_sequence(8 * n, 100) for n in range(20)]
    texts += [
        make_word_sequence(1000, 104),
        make_word_sequence(1000, 84),
        make_word_sequence(2000, 104),
        make_word_sequence(2000, 83),
    ]
    texts += [
        f"{generate_text(2, 60)} {generate_text(n, n % 40)}" for n in range(100, 160)
    ]
    classes_df = similarity_classes(
        documents(spark, enumerate(texts)), SimilarityConfig(block_texts=24)
    )
    assert collect_sorted_rows(
        classes_df.select("doc_id", "class_id", "n_links")
    ) == brute_force_clusters(texts)


def test_dense_cluster_has_exact_link_counts_without_pairwise_comparison(spark):
    texts = [
        f"{generate_text(group, 200)} serial{n % 290}"
        for group in (1, 2)
        for n in range(300)
    ]
    with mock.patch.object(jaccard, "_prune", side_effect=jaccard._prune) as prune_spy:
        classes_df = similarity_classes(
            documents(spark, enumerate(texts)), SimilarityConfig(block_texts=24)
        )
    assert collect_sorted_rows(classes_df.select("doc_id", "class_id", "n_links")) == [
        (n, n // 300 * 300, 299) for n in range(600)
    ]
    assert prune_spy.call_args.args[0].isEmpty()


def test_cluster_of_two_word_variants_fetches_each_text_once_and_compares_none(spark):
    texts = [replace_random_words(generate_text(1, 200), 2, n) for n in range(4000)]
    with (
        mock.patch.object(
            jaccard, "_with_texts", side_effect=jaccard._with_texts
        ) as with_texts_spy,
        mock.patch.object(
            crowds, "_compare", side_effect=crowds._compare
        ) as compare_spy,
    ):
        classes_df = similarity_classes(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(classes_df.select("doc_id", "class_id", "n_links")) == [
        (n, 0, 3999) for n in range(4000)
    ]
    assert sum(call.args[0].count() for call in with_texts_spy.call_args_list) == 4000
    assert compare_spy.call_args.args[0].isEmpty()


@pytest.mark.parametrize("fifths", [3, 4])
def test_loose_and_mixed_clusters_match_brute_force(spark, fifths):
    base = generate_text(1, 90)
    boilerplate = generate_text(2, 70)
    texts = [replace_random_words(base, n % 7, n) for n in range(300)]
    texts += [
        replace_random_words(replace_random_words(base, 4, 1000 + n % 5), n % 3, n)
        for n in range(100)
    ]
    texts += [" ".join(base.split()[n % 20 : 90 - n // 3]) for n in range(90)] + texts[
        :40
    ]
    texts += [
        f"{boilerplate} {replace_random_words(generate_text(100 + n // 3, 5 + n // 3), n % 2, n)}"
        for n in range(200)
    ]
    texts += [
        f"{base} {boilerplate}",
        *(f"{generate_text(3, 12)} serial{n}" for n in range(60)),
    ]
    texts += [f"{generate_text(4, 11)} serial{n}" for n in range(60)] + [
        " " * n for n in range(30)
    ]
    docs = documents(spark, enumerate(texts))
    config = SimilarityConfig(fifths / 5, block_texts=24)
    expected = brute_force_clusters(texts, fifths)
    assert (
        collect_sorted_rows(
            similarity_classes(docs, config).select("doc_id", "class_id", "n_links")
        )
        == expected
    )
    assert collect_sorted_rows(
        drop_near_duplicates(docs, config).select("doc_id")
    ) == sorted({row[1:2] for row in expected})


def test_deduplicates_loose_cluster_without_comparing_most_pairs(spark):
    texts = [
        replace_random_words(generate_text(1, 200), 3 if n % 500 else 5, n)
        for n in range(6000)
    ]
    # These texts share a profile, but each links only to the text it extends.
    texts += [f"{texts[1]} {make_word_sequence(100 * n, 45)}" for n in range(5)]
    with mock.patch.object(
        crowds, "_compare", side_effect=crowds._compare
    ) as compare_spy:
        deduped_df = drop_near_duplicates(
            documents(spark, enumerate(texts)), SimilarityConfig(block_texts=128)
        )
    assert collect_sorted_rows(deduped_df.select("doc_id")) == sorted(
        {row[1:2] for row in brute_force_clusters(texts)}
    )
    assert sum(call.args[0].count() for call in compare_spy.call_args_list) < 5 * len(
        texts
    )


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    long_text = generate_text(1, 100_000)
    expected_rows = [
        (None, "only one"),
        (1, "A b"),
        (2, None),
        (2, long_text),
        (3, "a b c"),
    ]
    duplicate_rows = [
        (None, "a\tB"),
        (None, "only one"),
        (1, "A b"),
        (4, " "),
        (5, replace_random_words(long_text, 1000)),
    ]
    deduped_df = drop_near_duplicates(
        documents(spark, duplicate_rows + expected_rows, True)
    )
    assert collect_sorted_rows(deduped_df) == collect_sorted_rows(
        documents(spark, expected_rows, True)
    )


def test_min_required_matches_agrees_with_integrated_posterior():
    grid = np.linspace(0, 1, 200_001)

    def posterior(n_matches: int, n_hashes: int) -> float:
        density = grid**n_matches * (1 - grid) ** (n_hashes - n_matches)
        return density[grid >= 0.8].sum() / density.sum()

    for n_hashes in (32, 96, 192):
        min_matches = minhash.min_required_matches(n_hashes, 0.8, 1e-6)
        assert (
            posterior(min_matches - 1, n_hashes)
            < 1e-6
            <= posterior(min_matches, n_hashes)
        )


@pytest.mark.parametrize(("shared", "survivors"), [(80, 500), (45, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shared, survivors):
    texts = [
        make_word_sequence(1000 * n, count + 4)
        for n in range(500)
        for count in (100, shared)
    ]
    signatures = minhash.signatures(split_words(pa.array(texts)), 5)
    match_rate = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    assert (
        match_rate.mean() == pytest.approx(shared / 100, abs=0.01)
        and match_rate.std() < 0.04
    )
    min_matches = [
        minhash.min_required_matches(n_hashes, 0.8, 1e-6)
        for n_hashes in range(32, 193, 32)
    ]
    assert (
        minhash.prune_pairs(
            signatures, np.arange(1000).reshape(-1, 2).T, min_matches
        ).shape[1]
        == survivors
    )


def test_rejects_threshold_too_low_for_signature_length():
    with pytest.raises(ValueError, match="cannot find"):
        minhash.hashes_per_band(0.01, 1e-6)
