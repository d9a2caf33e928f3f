"""Text tokenization using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from fleetwake.llm.batches import pack_binary, counts_to_offsets, parts, slice_by_bytes
from fleetwake.llm.documents import DocumentFields

TOKEN_ID_DTYPE = "<u4"

_SLICE_BYTES = 6 << 20
_ENCODE_BATCH_BYTES = 256 << 10
_MAX_CACHE_BYTES = 40 << 20
_WORDS_PER_CALL = 256
_WORD_DELIMITER = "\x01"
_PROBE_TEXT = "It's  two\twords,\n 12 3\r\n\u0301café ! ? " + " ".join(
    map(hex, range(_WORDS_PER_CALL))
)


def tokenize(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int | None = None,
    by_word: bool = False,
    fields: DocumentFields = DocumentFields(),
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, packed as little-endian uint32 and terminated by ``eos_id`` if set.

    No special tokens, truncation or padding are applied, so an empty text yields only the EOS id.

    Many tokenizers encode each whitespace-separated word independently. For those, ``by_word`` caches the ids of
    each distinct word per worker, which gives the same output several times faster. It raises ``ValueError`` if
    a probe text shows that the tokenizer is whitespace-sensitive.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    if by_word:
        probe = pa.array([_PROBE_TEXT])
        tokenizer = _load_tokenizer(tokenizer_json)
        if (
            not _WordTokenCache(tokenizer)
            .encode(probe)
            .equals(_encode(tokenizer, probe))
        ):
            raise ValueError(
                "this tokenizer does not treat words on their own; leave by_word off"
            )
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Avoid oversubscription: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # Store the cache on the broadcast value, which a worker reuses across tasks and releases when it runs other work.
        if "memory" not in broadcast_state.value:
            broadcast_state.value["memory"] = _WordTokenCache(
                _load_tokenizer(broadcast_state.value["definition"])
            )
        cache = broadcast_state.value["memory"]
        for chunk in parts(batches, "text", _SLICE_BYTES):
            encoded = (
                cache.encode(chunk["text"])
                if by_word
                else _encode(cache.tokenizer, chunk["text"])
            )
            ids = encoded.values.to_numpy().astype(TOKEN_ID_DTYPE)
            offsets = encoded.offsets.to_numpy()
            if eos_id is not None:
                ids = np.insert(ids, offsets[1:], eos_id)
                offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "ids": pack_binary(ids, offsets)}
            )

    return docs.select(fields.doc_id(), fields.whole_text()).mapInArrow(
        tokenize_partition, "doc_id bigint, ids binary"
    )


class _WordTokenCache:
    """Cache of token ids per word. When full, it evicts the newer half, which tends to hold the rarer words."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        while self.words.nbytes + self.ids.nbytes > _MAX_CACHE_BYTES:
            self.words, self.ids = (
                self.words[: len(self.words) // 2],
                self.ids[: len(self.words) // 2],
            )
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        n_cached = len(self.words)
        dict_encoded = pa.concat_arrays(
            [self.words, word_lists.flatten()]
        ).dictionary_encode()
        new_ids = self._encode_words(dict_encoded.dictionary[n_cached:])
        self.words, self.ids = dict_encoded.dictionary, pa.concat_arrays(
            [self.ids, new_ids]
        )
        ids_per_word = self.ids.take(dict_encoded.indices[n_cached:])
        return pa.LargeListArray.from_arrays(
            ids_per_word.offsets.take(word_lists.offsets), ids_per_word.values
        )

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode words in delimiter-separated groups to amortize the tokenizer's per-text overhead.

        If the delimiter's id does not appear exactly once per word, split the words in half and retry recursively.
        """
        delimiter_ids = self.tokenizer.encode(
            _WORD_DELIMITER, add_special_tokens=False
        ).ids
        if len(words) <= _WORDS_PER_CALL or len(delimiter_ids) != 1:
            return _encode(self.tokenizer, words)
        group_offsets = np.append(np.arange(0, len(words), _WORDS_PER_CALL), len(words))
        word_groups = pa.ListArray.from_arrays(
            group_offsets, pc.binary_join_element_wise(words, _WORD_DELIMITER, " ")
        )
        ids = _encode(
            self.tokenizer, pc.binary_join(word_groups, " ")
        ).values.to_numpy()
        word_ends = np.flatnonzero(ids == delimiter_ids[0])
        if len(word_ends) != len(words):
            middle = len(words) // 2
            return pa.concat_arrays(
                [self._encode_words(words[:middle]), self._encode_words(words[middle:])]
            )
        return pa.LargeListArray.from_arrays(
            np.append(0, word_ends - np.arange(len(word_ends))),
            np.delete(ids, word_ends),
        )


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.LargeListArray:
    counts, chunks = [], [np.empty(0, np.uint32)]
    for rows in slice_by_bytes(texts, _ENCODE_BATCH_BYTES):
        ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                texts[rows].to_pylist(), add_special_tokens=False
            )
        ]
        counts += map(len, ids)
        chunks.append(np.fromiter(chain.from_iterable(ids), np.uint32))
    return pa.LargeListArray.from_arrays(
        counts_to_offsets(counts), np.concatenate(chunks)
    )
