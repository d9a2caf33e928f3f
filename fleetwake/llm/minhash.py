"""Word shingling, MinHash signatures and Jaccard similarity estimation."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from fleetwake.llm.batches import (
    WordBatch,
    pack_binary,
    counts_to_offsets,
    segment_positions,
    splitmix64,
    segment_sums,
)

NUM_HASHES = 192
HASHES_PER_STEP = 32

# Distinct minima collide in 16 bits with probability 1/65,536, which can add a candidate pair but never drop one.
HASH_DTYPE = "<u2"

_PAIR_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are near-duplicates if their sets of ``shingle_words``-word shingles reach the Jaccard ``threshold``.

    Words are split on whitespace and ASCII-lowercased. A text shorter than a shingle is a single shingle, so all texts
    without words match each other. There are no false positives. ``tolerance`` is both the posterior probability
    below which a pair is pruned and the maximum false negative rate of LSH banding for pairs at the threshold.
    ``block_texts`` and ``block_words`` bound task memory and do not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-6
    block_texts: int = 512
    block_words: int = 400_000

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.tolerance < 1
            and self.shingle_words > 0
        ):
            raise ValueError(
                "threshold and tolerance must lie between 0 and 1, and shingles must have words"
            )

    @property
    def least_weight(self) -> int:
        """The minimum weight, in words, that a text contributes to a block."""
        return -(-self.block_words // self.block_texts)


def shingle_sets(words: WordBatch, shingle_size: int) -> pa.ListArray:
    """Return the distinct 64-bit shingle hashes of each text."""
    hashes, bounds = _shingle_hashes(words, shingle_size)
    sets = [
        np.unique(text_hashes)
        for text_hashes in np.split(hashes.view(np.int64), bounds[1:-1])
    ]
    return pa.ListArray.from_arrays(
        counts_to_offsets([*map(len, sets)]), np.concatenate(sets)
    )


def signatures(words: WordBatch, shingle_size: int) -> np.ndarray:
    """Compute a MinHash signature of ``NUM_HASHES`` values per text.

    Two signatures match at each position with probability equal to the texts' Jaccard similarity.
    """
    hashes, bounds = _shingle_hashes(words, shingle_size)
    shingles = hashes.astype(np.uint32)
    permuted = np.empty_like(shingles)
    minima = [
        np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=permuted), bounds[:-1]
        )
        for multiplier in _hash_multipliers(NUM_HASHES).astype(np.uint32)
    ]
    return splitmix64(np.stack(minima, axis=1).astype(np.uint64)).astype(HASH_DTYPE)


def hashes_per_band(threshold: float, tolerance: float) -> int:
    """Return the largest LSH band width whose false negative rate at ``threshold`` is at most ``tolerance``."""
    widths = [
        width
        for width in range(1, NUM_HASHES + 1)
        if (1 - threshold**width) ** (NUM_HASHES // width) <= tolerance
    ]
    if not widths:
        raise ValueError(
            f"{NUM_HASHES} hashes cannot find pairs at a threshold of {threshold} within the tolerance"
        )
    return widths[-1]


def min_required_matches(n_compared: int, threshold: float, tolerance: float) -> int:
    """Return the fewest matching hashes for which P(similarity >= ``threshold``) is at least ``tolerance``.

    With a uniform prior, m matches out of n hashes give the posterior Beta(m + 1, n - m + 1). Its mass above
    the threshold t equals the probability of at most m successes in n + 1 trials with success probability t.
    """
    trials = n_compared + 1
    pmf = (
        math.comb(trials, m) * threshold**m * (1 - threshold) ** (trials - m)
        for m in range(trials)
    )
    return next(
        (m for m, posterior in enumerate(accumulate(pmf)) if posterior >= tolerance),
        n_compared,
    )


def prune_pairs(
    signature_matrix: np.ndarray, pairs: np.ndarray, min_matches: list[int]
) -> np.ndarray:
    """Compare signatures in steps, pruning a pair once its cumulative matches fall below the step's ``min_matches``.

    Implements BayesLSH-Lite from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
    Similarity Search" (2012). ``pairs`` and the result are 2 x N arrays of row indices into ``signature_matrix``.
    """
    steps = [
        np.ascontiguousarray(part)
        for part in np.split(signature_matrix, len(min_matches), axis=1)
    ]
    retained_pairs = []
    for batch in np.array_split(pairs, pairs.shape[1] // _PAIR_BATCH_SIZE + 1, axis=1):
        matches = np.zeros(batch.shape[1], np.uint8)
        for hashes, required in zip(steps, min_matches):
            matches += (
                hashes.take(batch[0], axis=0) == hashes.take(batch[1], axis=0)
            ).sum(axis=1, dtype=np.uint8)
            batch = batch[:, matches >= required]
            matches = matches[matches >= required]
        retained_pairs.append(batch)
    return np.concatenate(retained_pairs, axis=1)


def exact_similarities(
    words: WordBatch, shingle_size: int, pairs: np.ndarray
) -> np.ndarray:
    """Compute each pair's exact Jaccard similarity from the unhashed words. ``pairs`` must be sorted by first text."""
    word_ids = words.to_arrow().dictionary_encode().indices.to_numpy() + 1
    windows, bounds = _shingle_windows(word_ids, words.bounds, shingle_size)
    shingles = (
        pack_binary(windows.ravel(), shingle_size * np.arange(len(windows) + 1))
        .dictionary_encode()
        .indices.to_numpy()
    )
    shingles_by_text = [np.unique(part) for part in np.split(shingles, bounds[1:-1])]
    set_sizes = np.array(list(map(len, shingles_by_text)))
    sets = pa.LargeListArray.from_arrays(
        counts_to_offsets(set_sizes), np.concatenate(shingles_by_text)
    )

    in_left = np.zeros(len(shingles), np.int32)
    intersections = []
    left_ids, starts = np.unique(pairs[0], return_index=True)
    for left_id, right_ids in zip(left_ids, np.split(pairs[1], starts[1:])):
        right_sets = sets.take(right_ids)
        in_left[shingles_by_text[left_id]] = 1
        intersections.append(
            segment_sums(
                in_left.take(right_sets.values.to_numpy()),
                right_sets.offsets.to_numpy(),
            )
        )
        in_left[shingles_by_text[left_id]] = 0
    intersections = np.concatenate(intersections)
    return intersections / (set_sizes[pairs].sum(axis=0) - intersections)


def _hash_multipliers(count: int) -> np.ndarray:
    return splitmix64(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)


def _shingle_hashes(
    words: WordBatch, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    windows, bounds = _shingle_windows(words.hashes(), words.bounds, shingle_size)
    return (
        splitmix64(windows @ _hash_multipliers(NUM_HASHES + shingle_size)[NUM_HASHES:]),
        bounds,
    )


def _shingle_windows(
    values: np.ndarray, bounds: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sliding windows of ``shingle_size`` words. A shorter text gets one zero-padded window."""
    padding = np.maximum(shingle_size - np.diff(bounds), 0)
    padded_lengths = np.diff(bounds) + padding
    counts = padded_lengths - shingle_size + 1
    starts = np.repeat(
        counts_to_offsets(padded_lengths)[:-1], counts
    ) + segment_positions(counts)
    return sliding_window_view(
        np.insert(values, np.repeat(bounds[1:], padding), 0), shingle_size
    )[starts], counts_to_offsets(counts)
