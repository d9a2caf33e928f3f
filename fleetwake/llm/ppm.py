"""Score texts using prediction by partial matching (PPM), with a unigram model as the baseline.

PPM predicts each byte from the preceding bytes. If the byte has never followed the longest context, the model
escapes to the context one byte shorter, excluding the bytes that it has already ruled out. Escape probabilities
use method C from Moffat, "Implementing the PPM Data Compression Scheme" (1990): a context's escape count is
its number of distinct successors.

A text is modelled as its lowercased words, each followed by one space, and then an end-of-text marker.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    lit,
    log10,
    log2,
    posexplode,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from fleetwake.llm.batches import WordBatch, counts_to_offsets, sliding_uint64_windows
from fleetwake.llm.documents import DocumentFields
from fleetwake.llm.units import (
    BLOCK_BYTES,
    UnitLookupTable,
    count_units,
    sum_unit_values,
)
from fleetwake.workspace import materialize

ALPHABET_SIZE = 256
MAX_ORDER = 6

# This byte never occurs in UTF-8. It terminates each text and pads the context before the start of a text.
END_OF_TEXT = 0xFF


@dataclass(frozen=True)
class LanguageModel:
    """A model trained on ``n_texts`` texts. Both tables are plain DataFrames that can be saved.

    ``trie`` has one row per edge of the context trie: the context's ``depth`` in bytes, the ``gram`` that packs
    those bytes and the next one into an integer, and its ``count``. Dropping the oldest byte gives the parent.
    ``words`` has each word (``unit``) and its ``count``.
    """

    order: int
    trie: DataFrame
    words: DataFrame
    n_texts: int


def train_language_model(
    docs: DataFrame, order: int = 4, fields: DocumentFields = DocumentFields()
) -> LanguageModel:
    """Count every context of up to ``order`` bytes across all documents, without pruning or deduplication."""
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    trie = materialize(
        _merged(_ngram_trie_paths(_count_ngrams(docs, order, fields), order)), "trie"
    )
    words = materialize(count_units(docs, _extract_words, "binary", fields), "words")
    return LanguageModel(order, trie, words, docs.count())


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    fields: DocumentFields = DocumentFields(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each text's likelihood under the model. Returns one row per input row, even for null or duplicate ids.

    * ``score`` is the log10 probability under PPM, and ``bits`` is the equivalent code length.
    * ``n_tokens`` counts the words plus one end-of-text token, and ``n_known`` counts those seen in training.
    * ``base_score`` is the log10 probability of the tokens under add-one smoothed counts of ``train_tokens`` tokens.

    An empty text is scored on its end-of-text marker alone. An untrained model is uniform over all 256 bytes.
    """
    n_words, vocab_size = model.words.agg(
        zeroifnull(F.sum("count")), F.count("*")
    ).first()
    end_token_known = int(model.n_texts > 0)
    train_tokens = n_words + model.n_texts
    ngrams = materialize(
        code_lengths(model, _count_ngrams(docs, model.order, fields)), "code-lengths"
    )
    words = model.words.select(
        "unit", log10(col("count") + 1).alias("gain"), lit(1).alias("known")
    )
    tables = [
        UnitLookupTable(partial(_extract_ngrams, order=model.order), ngrams),
        UnitLookupTable(_extract_words, words),
    ]

    n_tokens = col("n_words") + 1
    log_normalizer = math.log10(train_tokens + vocab_size + end_token_known + 1)
    return sum_unit_values(docs, tables, fields, block_bytes).select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (col("known") + end_token_known).cast("bigint").alias("n_known"),
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        (col("gain") + math.log10(model.n_texts + 1) - n_tokens * log_normalizer).alias(
            "base_score"
        ),
        (col("bits") * -math.log10(2)).alias("score"),
        "bits",
    )


def code_lengths(model: LanguageModel, ngrams: DataFrame) -> DataFrame:
    """Compute the code length in ``bits`` of the last byte of each full-length n-gram (``unit``) given its context.

    Traverses the trie one level at a time. A node has at most 256 edges and 256 children, so window partitions and
    join groups stay small. N-grams not seen in training are included as edges with a count of 0.
    """
    query_edges = _ngram_trie_paths(
        ngrams.select("unit", lit(0).alias("count")), model.order
    )
    edges = materialize(_merged(model.trie.unionByName(query_edges)), "edges")
    node_window = Window.partitionBy(shiftright("gram", 8))
    is_seen = col("count") > 0
    level = None
    for depth in range(model.order + 1):
        rows = edges.filter(col("depth") == depth)
        if level is None:
            # The root's parent is the uniform order -1 context, in which every byte has a count of 1.
            uniform = {
                "count": 1,
                "total": ALPHABET_SIZE,
                "kinds": ALPHABET_SIZE,
                "escaped": 0.0,
            }
            rows = rows.withColumn(
                "parent",
                struct(*(lit(value).alias(name) for name, value in uniform.items())),
            )
        else:
            parent = struct("count", "total", "kinds", "escaped").alias("parent")
            parents = level.select(col("gram").alias("suffix"), parent)
            rows = rows.withColumn("suffix", _last_bytes("gram", depth)).join(
                parents, "suffix"
            )
        n_successors = count_if(is_seen).over(node_window)
        excluded = zeroifnull(
            F.sum(when(is_seen, col("parent.count"))).over(node_window)
        )
        escape_count = col("parent.kinds") - n_successors if depth else lit(0)
        backoff_bits = _code_length_bits(
            col("parent.count"),
            col("parent.total") - excluded,
            escape_count,
            col("parent.escaped"),
        )
        total = F.sum("count").over(node_window)
        level = rows.select(
            "gram",
            "count",
            total.alias("total"),
            n_successors.alias("kinds"),
            backoff_bits.alias("escaped"),
        )
    bits = _code_length_bits(col("count"), col("total"), col("kinds"), col("escaped"))
    return level.select(col("gram").alias("unit"), bits.alias("bits"))


def _code_length_bits(
    count: Column, total: Column, escape_count: Column, backoff_bits: Column
) -> Column:
    """Return a byte's code length in a context, given its cost after an escape. Escaping an empty context is free."""
    return (
        when(count > 0, log2((total + escape_count) / count))
        .when(
            escape_count > 0, log2((total + escape_count) / escape_count) + backoff_bits
        )
        .otherwise(backoff_bits)
    )


def _ngram_trie_paths(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode each full-length n-gram into its trie edge at every depth."""
    suffixes = array(*(_last_bytes("unit", depth + 1) for depth in range(order + 1)))
    return ngrams.select(posexplode(suffixes).alias("depth", "gram"), "count")


def _merged(edges: DataFrame) -> DataFrame:
    return edges.groupBy("depth", "gram").agg(F.sum("count").alias("count"))


def _last_bytes(ngram_col: str, n_bytes: int) -> Column:
    return col(ngram_col).bitwiseAND(ALPHABET_SIZE**n_bytes - 1)


def _count_ngrams(docs: DataFrame, order: int, fields: DocumentFields) -> DataFrame:
    return count_units(docs, partial(_extract_ngrams, order=order), "bigint", fields)


def _extract_ngrams(words: WordBatch, order: int) -> tuple[pa.Array, np.ndarray]:
    """Pack each byte and end-of-text marker into an integer with the ``order`` bytes that precede it."""
    bounds = counts_to_offsets(np.diff(words.letter_bounds) + 1)
    padded = np.insert(
        words.letters, np.repeat(words.letter_bounds, order + 1), END_OF_TEXT
    )[1:]
    ngrams = sliding_uint64_windows(padded)[: len(padded) - order] >> np.uint64(
        8 * (7 - order)
    )
    # Drop the n-grams that end in the padding between one text's end marker and the next text.
    padding_indices = (bounds[1:] + order * np.arange(len(bounds) - 1))[
        :, None
    ] + np.arange(order)
    return pa.array(np.delete(ngrams, padding_indices.ravel()).view(np.int64)), bounds


def _extract_words(words: WordBatch) -> tuple[pa.Array, np.ndarray]:
    return words.to_arrow(), words.bounds
