"""Exact word-sequence matching to verify that an item has leaked into a text and to locate verbatim quotes."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from fleetwake.llm.batches import segment_positions
from fleetwake.llm.latent import PASSAGE_WORDS, TokenHashes

SEED_WORDS = 8

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 20


class Candidate(NamedTuple):
    """A possible match between a text passage at word ``start`` and an item passage at word ``item_start``.

    Exact-match candidates have no cosine similarity.
    """

    text: int
    item: int
    start: int
    item_start: int
    cosine: float = -math.inf


class LeakEvidence(NamedTuple):
    overlap: float
    excerpt: float
    answer_found: bool


class LcsMatcher:
    """Bit-parallel longest common subsequence (LCS) lengths against fixed ``words`` (Crochemore et al., 2001)."""

    def __init__(self, words: list[int]) -> None:
        self.size, self._places = len(words), {}
        for position, word in enumerate(words):
            self._places[word] = self._places.get(word, 0) | 1 << position

    def longest(self, other_words: list[int]) -> int:
        unmatched = full_mask = (1 << self.size) - 1
        for position_mask in filter(None, map(self._places.get, other_words)):
            matched = unmatched & position_mask
            unmatched = (unmatched + matched | unmatched - matched) & full_mask
        return self.size - unmatched.bit_count()

    def stretches(
        self, text: np.ndarray, starts: list[int]
    ) -> Iterator[tuple[float, slice]]:
        """Yield the overlap and slice of each fixed-stride window that intersects a passage at one of ``starts``."""
        length = _match_window_size(self.size)
        stride = math.ceil(self.size / 4)
        bounds = (
            (max(start - length + stride, 0), start + PASSAGE_WORDS - 1)
            for start in starts
        )
        for index in {
            index
            for low, high in bounds
            for index in range(low // stride, high // stride + 1)
        }:
            window = slice(index * stride, index * stride + length)
            yield self.longest(text[window].tolist()) / self.size, window


@dataclass(frozen=True)
class LeakRules:
    """Leak detection thresholds for items of any length.

    An item's ``overlap`` is the fraction of its words that appear, in order, in a document window 1.5 times the item's
    length. The window stride is a quarter of the item's length. An item has leaked if its overlap reaches
    ``min_overlap``; if it reaches ``min_overlap_with_answer`` and the answer appears verbatim in or just after that
    window; or if any 32-word excerpt reaches ``min_excerpt``. An item without an answer uses its last
    ``closing_words`` words instead.

    A match is not evidence if clean documents contain the item's words anyway. An item therefore counts only if the
    probability of a chance match, the product of its words' relative document frequencies in the corpus, is at most
    ``max_chance``. Set it to 1 to count every item.
    """

    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    min_excerpt: float = 0.8
    closing_words: int = 8
    max_chance: float = 0.05

    def evidence(
        self,
        text: np.ndarray,
        item: np.ndarray,
        answer: np.ndarray,
        candidates: list[Candidate],
    ) -> LeakEvidence | None:
        """Return evidence that the item leaked into the text near a candidate, or None if no threshold is met."""
        words, answer = (
            item.tolist(),
            (answer if len(answer) else item[-self.closing_words :]).tobytes(),
        )
        starts = sorted({candidate.start for candidate in candidates})
        if not any(self._may_hold(words, answer, text, start) for start in starts):
            return None

        scored_windows = list(LcsMatcher(words).stretches(text, starts))
        overlap = max(score for score, _ in scored_windows)
        answer_windows = (
            window
            for score, window in scored_windows
            if score >= self.min_overlap_with_answer
        )
        answer_found = any(
            answer in text[span.start : span.stop + PASSAGE_WORDS].tobytes()
            for span in answer_windows
        )

        leaked = overlap >= self.min_overlap or answer_found
        excerpt = _max_excerpt_overlap(
            words, text, candidates, 0 if leaked else self.min_excerpt
        )
        return (
            LeakEvidence(overlap, excerpt, answer_found)
            if leaked or excerpt >= self.min_excerpt
            else None
        )

    def shortest_quote(self, n_words: np.ndarray) -> np.ndarray:
        """Return, for each item length, a lower bound on the length of a quote that is a leak by itself."""
        min_fraction = min(self.min_overlap, self.min_overlap_with_answer)
        return np.minimum(
            min_fraction * n_words, self.min_excerpt * PASSAGE_WORDS
        ).astype(int)

    def _may_hold(
        self, words: list[int], answer: bytes, text: np.ndarray, start: int
    ) -> bool:
        """Check whether enough of an item's words appear near a passage, in any order, for some rule to match."""
        margin = _match_window_size(len(words))
        context = text[max(start - margin, 0) : start + margin + 2 * PASSAGE_WORDS]
        n_present = sum(map(set(context.tolist()).__contains__, words))
        return (
            n_present / len(words) >= self.min_overlap
            or (
                n_present / len(words) >= self.min_overlap_with_answer
                and answer in context.tobytes()
            )
            or n_present / PASSAGE_WORDS >= self.min_excerpt
        )


class ExactMatchIndex:
    """An n-gram index that finds every verbatim occurrence of an item, or of any 15 consecutive words from it.

    Items are covered by eight-word *seeds*; a shorter item is a single seed. Seeds are looked up by hash in bulk.

    A seed shared by more than ``max_items_per_seed`` items is boilerplate, such as "which of the following statements
    is true", and would make each text containing it a candidate for all of them. It is replaced by every enclosing
    n-gram long enough to be a leak under ``rules``, so quotes that rely on boilerplate are found from that length up.
    """

    def __init__(
        self,
        items: TokenHashes,
        rules: LeakRules = LeakRules(),
        max_items_per_seed: int = 16,
    ) -> None:
        n_words = np.diff(items.bounds)
        spans = _covering_spans(n_words)
        is_boilerplate = (
            _count_items_per_seed(_hash_spans(items, spans), spans[0])
            > max_items_per_seed
        )
        widths = np.minimum(
            np.maximum(rules.shortest_quote(n_words), 2 * SEED_WORDS - 1), n_words
        )
        spans = np.hstack(
            [
                spans[:, ~is_boilerplate],
                _enclosing_spans(spans[:, is_boilerplate], n_words, widths),
            ]
        )
        seeds, (item_idx, start, length) = _hash_spans(items, spans), spans
        order = np.argsort(seeds)
        self._lengths = set(length.tolist())
        self._seeds = seeds[order]
        self._item = item_idx[order]
        self._start = start[order]
        self._may_be_seed = np.zeros(1 << _FILTER_BITS, bool)
        self._may_be_seed[_filter_slot(seeds)] = True

    def candidates(self, texts: TokenHashes) -> Iterator[Candidate]:
        for _, ngrams in _ngram_hashes(texts.hashes, self._lengths):
            offsets = np.flatnonzero(self._may_be_seed[_filter_slot(ngrams)])
            low, high = (
                np.searchsorted(self._seeds, ngrams[offsets], side)
                for side in ("left", "right")
            )
            offsets, seeds = np.repeat(offsets, high - low), np.repeat(
                low, high - low
            ) + segment_positions(high - low)
            text_idx = np.searchsorted(texts.bounds, offsets, "right") - 1
            columns = (
                text_idx,
                self._item[seeds],
                offsets - texts.bounds[text_idx],
                self._start[seeds],
            )
            yield from map(Candidate, *(column.tolist() for column in columns))


def _covering_spans(n_words: np.ndarray) -> np.ndarray:
    """Return the seed spans that cover items of the given lengths, as three rows: item index, start and length."""
    n_seeds = -(-n_words // SEED_WORDS)
    item_idx = np.repeat(np.arange(len(n_words)), n_seeds)
    length = np.minimum(n_words[item_idx], SEED_WORDS)
    return np.stack(
        [
            item_idx,
            np.minimum(
                SEED_WORDS * segment_positions(n_seeds), n_words[item_idx] - length
            ),
            length,
        ]
    )


def _enclosing_spans(
    spans: np.ndarray, n_words: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Return every span that contains one of ``spans`` and has the width given for its item in ``widths``."""
    item_idx, start, length = spans
    first = np.maximum(start + length - widths[item_idx], 0)
    last = np.minimum(start, (n_words - widths)[item_idx])
    counts = last - first + 1
    item_idx = np.repeat(item_idx, counts)
    first = np.repeat(first, counts)
    return np.unique(
        [item_idx, first + segment_positions(counts), widths[item_idx]], axis=1
    )


def _hash_spans(items: TokenHashes, spans: np.ndarray) -> np.ndarray:
    item_idx, start, length = spans
    seeds = np.zeros(len(item_idx), np.uint64)
    for size, ngrams in _ngram_hashes(items.hashes, set(length.tolist())):
        seeds[length == size] = ngrams[(items.bounds[item_idx] + start)[length == size]]
    return seeds


def _count_items_per_seed(seeds: np.ndarray, item_idx: np.ndarray) -> np.ndarray:
    """Count the distinct items that contain each seed."""
    seed_ids = np.unique(seeds, return_inverse=True)[1]
    return np.bincount(np.unique([seed_ids, item_idx], axis=1)[0])[seed_ids]


def _ngram_hashes(
    hashes: np.ndarray, lengths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each requested length with the hashes of the n-grams of that length at every position."""
    ngrams = hashes
    for size in range(1, max(lengths, default=0) + 1):
        if size in lengths:
            yield size, ngrams
        ngrams = ngrams[:-1] * _HASH_MULTIPLIER + hashes[size:]


def _filter_slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FILTER_BITS)).view(np.int64)


def _max_excerpt_overlap(
    words: list[int], text: np.ndarray, candidates: list[Candidate], threshold: float
) -> float:
    """Return the maximum overlap of a passage-length item excerpt at any offset, provided it reaches ``threshold``.

    An excerpt cannot match more words than the whole item does, nor more than it shares with the surrounding text.
    These upper bounds prune most excerpts before their LCS is computed.
    """
    if len(words) <= PASSAGE_WORDS:
        return 0.0
    best = 0.0
    margin = _match_window_size(PASSAGE_WORDS)
    item_matcher = LcsMatcher(words)
    passages = defaultdict(list)
    for hit in sorted(candidates, key=lambda candidate: -candidate.cosine):
        passages[hit.start].append(
            min(max(hit.item_start - PASSAGE_WORDS // 2, 0), len(words) - PASSAGE_WORDS)
        )
    for start, item_starts in passages.items():
        context = text[max(start - margin, 0) : start + PASSAGE_WORDS + margin].tolist()
        item_bound = min(item_matcher.longest(context) / PASSAGE_WORDS, 1)
        in_context = set(context).__contains__
        for item_start in dict.fromkeys(item_starts):
            if item_bound < threshold or item_bound <= best:
                break
            segment = words[item_start : item_start + 2 * PASSAGE_WORDS]
            upper_bounds = (
                np.convolve(
                    [*map(in_context, segment)], np.ones(PASSAGE_WORDS), "valid"
                )
                / PASSAGE_WORDS
            )
            for offset in np.argsort(-upper_bounds):
                if (
                    upper_bounds[offset] < threshold
                    or min(upper_bounds[offset], item_bound) <= best
                ):
                    break
                excerpt_matcher = LcsMatcher(segment[offset : offset + PASSAGE_WORDS])
                best = max(
                    best,
                    *(score for score, _ in excerpt_matcher.stretches(text, [start])),
                )
        if best == 1:
            break
    return best


def _match_window_size(size: int) -> int:
    return (3 * size + 1) // 2
