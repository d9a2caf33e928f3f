"""Detect benchmark contamination in a corpus, including paraphrased items.

One latent semantic space is fitted on the whole benchmark and corpus. Item passages are stored in partitioned vector
indexes, one per passage length. Documents are split into passages of the same lengths, so that short items are compared
with short passages, and each passage probes a few partitions for nearest neighbours. This only generates candidates.
They are verified by the longest common subsequence of words between the item and that part of the document, and by
whether the item's answer is present.

Each task builds the indexes for one block of items and writes them to shared storage. Fitting shuffles the term ids of
the document passages, never their text. The corpus is searched in one pass: each task checks its partition against
every block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, octet_length, struct

from fleetwake.functions.values import quoted_col, floor_div, nulls_last_sort_key
from fleetwake.llm import latent
from fleetwake.llm.batches import TextArray, arrow_schema, parts, split_words
from fleetwake.llm.documents import (
    WHITESPACE,
    DocumentFields,
    document_key,
    with_document_key,
)
from fleetwake.llm.latent import (
    PASSAGE_WORDS,
    DocumentFrequencies,
    LatentSpace,
    Vocabulary,
    TokenHashes,
    split_passages,
    hash_words,
)
from fleetwake.llm.matching import Candidate, LeakRules, ExactMatchIndex
from fleetwake.llm.offsets import with_offsets
from fleetwake.llm.vector_index import VectorIndex
from fleetwake.operators.joins import (
    broadcast_if_small,
    join_group_aggregates,
    repartition_by_keys,
)
from fleetwake.taskfiles import make_attempt_file_name, create_file, open_file
from fleetwake.workspace import collect_listing, materialize, resolve_output_folder

_LEAK = "doc_id bigint, digest binary, item_id bigint, cosine double, overlap double, excerpt double, answer_found boolean"
_PASSAGES_AT_ONCE = 8192
_ITEM_OVERHEAD_BYTES = 64
_BLOCKS_HELD = 4
# Smoothing: a word counts as common only if it would remain so after adding this many documents without it.
_UNSEEN_TEXTS = 1000


@dataclass(frozen=True)
class SearchConfig:
    """Settings for candidate retrieval, and the ``rules`` used to verify candidates.

    A passage is a candidate if its latent vector has a cosine similarity of at least ``min_cosine`` with an item
    passage's, and its projection onto that vector covers at least ``min_reach`` of the vector's length. Each lookup
    searches ``probes`` partitions. The space is fitted on all items and all documents; ``dimensions`` defaults to a
    value based on the benchmark's size. ``block_bytes`` limits the items in one index, and therefore task memory.

    The vector search is approximate. With ``exact_quotes``, verbatim quotes always become candidates,
    so only paraphrased items can be missed.
    """

    rules: LeakRules = LeakRules()
    min_cosine: float = 0.4
    min_reach: float = 0.3
    probes: int = 8
    dimensions: int | None = None
    block_bytes: int = 2 << 20
    exact_quotes: bool = True


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    answer_col: str | None = None,
    search: SearchConfig = SearchConfig(),
    fields: DocumentFields = DocumentFields(),
    item_fields: DocumentFields = DocumentFields(id="item_id"),
) -> DataFrame:
    """Return one row of evidence per document row and benchmark row leaked into it, even if ids are null or repeated.

    Documents are identified by ``doc_id`` and the ``digest`` of their text, and are searched without truncation.
    ``cosine`` is null for a quote that the vector search missed. Null and empty texts match nothing, and if either
    input is empty there are no leaks. Punctuation-only items are tokenized into runs of symbols instead of words.
    """
    texts = docs.select(fields.doc_id(), fields.digest(), fields.whole_text())
    answer = (
        coalesce(quoted_col(answer_col).cast("string"), lit(""))
        if answer_col
        else lit("")
    )
    items = benchmark.select(
        item_fields.doc_id().alias("item_id"),
        item_fields.whole_text(),
        answer.alias("answer"),
    )
    items = items.filter(col("text").rlike(f"[^{WHITESPACE}]"))
    item_bytes = octet_length(concat("text", "answer")) + _ITEM_OVERHEAD_BYTES
    # Sort by length so that most blocks need the documents split at only one passage length.
    items = with_offsets(
        items, item_bytes, order=[octet_length("text"), "item_id", "text", "answer"]
    )
    items = materialize(
        items.withColumn("block", floor_div(col("offset"), search.block_bytes)), "items"
    )

    corpus_freqs = latent.compute_document_frequencies(texts)
    vocabulary = latent.build_vocabulary(
        latent.compute_document_frequencies(items), corpus_freqs
    )
    space = latent.fit_latent_space(items, texts, vocabulary, search.dimensions)
    return _search(
        texts, _write_blocks(items, corpus_freqs, space, search), space, search
    )


def flag_contaminated(
    docs: DataFrame, leaks: DataFrame, fields: DocumentFields = DocumentFields()
) -> DataFrame:
    """Return a ``contaminated`` flag for each input row, with the evidence for its highest-overlap item, if any.

    Ties are broken by the lowest item id, nulls last.
    """
    evidence = struct("overlap", "cosine", "answer_found", "item_id").alias("evidence")
    sort_key = struct(-col("overlap"), *nulls_last_sort_key("item_id"), evidence)
    top_leaks = leaks.groupBy(document_key()).agg(
        F.min(sort_key)["evidence"].alias("worst")
    )
    flagged = join_group_aggregates(
        with_document_key(docs, fields).select("name"), top_leaks, ["name"], "left"
    )
    return flagged.select(
        "name.doc_id", col("worst").isNotNull().alias("contaminated"), "worst.*"
    )


def drop_contaminated(
    docs: DataFrame, leaks: DataFrame, fields: DocumentFields = DocumentFields()
) -> DataFrame:
    """Return the rows that have no leaks, preserving the input columns."""
    contaminated_keys = broadcast_if_small(leaks.select(document_key()))
    return (
        with_document_key(docs, fields)
        .join(contaminated_keys, "name", "left_anti")
        .select("row.*")
    )


class _BenchmarkIndex:
    """A search index over benchmark items, tokenized with ``tokenize``."""

    def __init__(
        self,
        rows: pa.Table,
        tokenize: Callable[[TextArray], TokenHashes],
        rules: LeakRules,
        exact_quotes: bool,
    ) -> None:
        self.ids = rows["item_id"].to_pylist()
        self.words = tokenize(rows["text"])
        self.answers = tokenize(rows["answer"])
        self.quotes = ExactMatchIndex(self.words, rules) if exact_quotes else None
        self.indexes = {}

    def index(self, space: LatentSpace, probes: int) -> _BenchmarkIndex:
        """Index each item at the smallest power-of-two passage length that fits it, or as several max-length passages."""
        n_words = np.diff(self.words.bounds)
        lengths = 1 << np.ceil(np.log2(n_words.clip(2, PASSAGE_WORDS))).astype(int)
        for length in np.unique(lengths).tolist():
            mask = lengths == length
            tokens = TokenHashes(
                self.words.hashes[np.repeat(mask, n_words)],
                np.append(0, np.cumsum(n_words * mask)),
            )
            passages = split_passages(tokens, length)
            self.indexes[length] = (
                passages.text,
                passages.start,
                VectorIndex(space.embed(passages), probes),
            )
        return self

    def leaks(
        self, texts: TokenHashes, space: LatentSpace, search: SearchConfig
    ) -> Iterator[tuple[int, dict]]:
        """Yield the text's index and the evidence for each verified leak."""
        all_candidates = chain(
            self._close(texts, space, search),
            self.quotes.candidates(texts) if self.quotes else (),
        )
        for (text_idx, item_idx), group in groupby(
            sorted(all_candidates), lambda candidate: candidate[:2]
        ):
            candidates = list(group)
            if evidence := search.rules.evidence(
                texts.of(text_idx),
                self.words.of(item_idx),
                self.answers.of(item_idx),
                candidates,
            ):
                cosine = max(
                    (round(c.cosine, 3) for c in candidates if math.isfinite(c.cosine)),
                    default=None,
                )
                yield text_idx, {
                    "item_id": self.ids[item_idx],
                    "cosine": cosine,
                } | evidence._asdict()

    def _close(
        self, texts: TokenHashes, space: LatentSpace, search: SearchConfig
    ) -> Iterator[Candidate]:
        for length, (item_indices, item_starts, index) in self.indexes.items():
            passages = split_passages(texts, length)
            for start in range(0, len(passages.text), _PASSAGES_AT_ONCE):
                batch = passages.take(slice(start, start + _PASSAGES_AT_ONCE))
                for query_idx, match_idx, cosine in index.search(
                    space.embed(batch), search.min_cosine, search.min_reach
                ):
                    columns = (
                        batch.text[query_idx],
                        item_indices[match_idx],
                        batch.start[query_idx],
                        item_starts[match_idx],
                        cosine,
                    )
                    yield from map(Candidate, *(column.tolist() for column in columns))


def _hash_symbols(texts: TextArray) -> TokenHashes:
    words = split_words(texts)
    return TokenHashes(words.hashes(), words.bounds)


def _write_blocks(
    items: DataFrame,
    corpus_freqs: DocumentFrequencies,
    space: LatentSpace,
    search: SearchConfig,
) -> list[str]:
    """Write one file per block, with separate indexes for items with words and symbol-only items. Return the paths."""
    folder = resolve_output_folder(items.sparkSession)
    rarity = corpus_freqs.rarity(_UNSEEN_TEXTS)
    rules = search.rules

    def write_block(rows: pa.Table) -> pa.Table:
        words = hash_words(rows["text"])
        item_indices, buckets = words.distinct_buckets()
        random_match_prob = np.exp(
            -np.bincount(item_indices, rarity[buckets], len(rows))
        )
        has_words = np.diff(words.bounds) > 0
        word_index = _BenchmarkIndex(
            rows.filter(has_words & (random_match_prob <= rules.max_chance)),
            hash_words,
            rules,
            search.exact_quotes,
        )
        symbol_index = _BenchmarkIndex(
            rows.filter(~has_words), _hash_symbols, rules, exact_quotes=True
        )
        block = word_index.index(space, search.probes), symbol_index
        with create_file(
            path := f"{folder}/{make_attempt_file_name('.index')}"
        ) as file:
            file.write(cloudpickle.dumps(block))
        return pa.table({"path": [path]})

    files = (
        repartition_by_keys(items, "block")
        .groupBy("block")
        .applyInArrow(write_block, "path string")
    )
    return [path for (path,) in collect_listing(materialize(files, "item-blocks"))]


def _read_block(path: str) -> tuple[_BenchmarkIndex, _BenchmarkIndex]:
    with open_file(path) as file:
        return cloudpickle.loads(file.read())


def _search(
    texts: DataFrame, paths: list[str], space: LatentSpace, search: SearchConfig
) -> DataFrame:
    broadcast_space = texts.sparkSession.sparkContext.broadcast(
        (*space.terms, space.basis)
    )
    schema = arrow_schema(_LEAK)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Reading a block is much faster than searching it, so only a few are cached in memory.
        *vocabulary_fields, basis = broadcast_space.value
        local_space = LatentSpace(Vocabulary(*vocabulary_fields), basis)
        cached_blocks = list(map(_read_block, paths[:_BLOCKS_HELD]))
        for batch in parts(batches, "text"):
            words, doc_keys = (
                hash_words(batch["text"]),
                batch.drop_columns("text").to_pylist(),
            )
            for word_index, symbol_index in chain(
                cached_blocks, map(_read_block, paths[_BLOCKS_HELD:])
            ):
                leaks = list(word_index.leaks(words, local_space, search))
                leaks += (
                    symbol_index.leaks(
                        _hash_symbols(batch["text"]), local_space, search
                    )
                    if symbol_index.ids
                    else ()
                )
                yield pa.RecordBatch.from_pylist(
                    [doc_keys[text_idx] | evidence for text_idx, evidence in leaks],
                    schema,
                )

    leaks = materialize(texts.mapInArrow(search_partition, _LEAK), "leaks")
    broadcast_space.destroy()
    return leaks
