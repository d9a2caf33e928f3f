import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, when

from fleetwake.llm.batches import (
    PUNCTUATION_SPLIT_TABLE,
    WHITESPACE_SPLIT_TABLE,
    slice_by_bytes,
    split_words,
)
from fleetwake.llm.offsets import with_offsets
from tests.support import collect_sorted_rows

TEXTS = st.lists(st.text("aaAbZ09 \t\n\v\x1c\0-_éÉ\xa0🚋", max_size=40), max_size=6)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_split_words_matches_regex_tokenization(texts):
    for table, pattern in (
        (WHITESPACE_SPLIT_TABLE, rb"[^\x20\x09-\x0D]+"),
        (PUNCTUATION_SPLIT_TABLE, rb"[a-z0-9\x80-\xff]+"),
    ):
        words = split_words(pa.array(texts, pa.string()), table)
        tokens = [word[:-1] for word in words.to_arrow().to_pylist()]
        tokens_by_text = [
            tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])
        ]
        assert tokens_by_text == [
            re.findall(pattern, text.encode().lower()) for text in texts
        ]
        assert (
            len(set(zip(tokens, words.hashes())))
            == len(set(tokens))
            == len(set(words.hashes()))
        )


def test_slice_by_bytes_covers_each_row_exactly_once():
    texts = pa.array(["", "x" * 5000, "", *["y" * 100] * 50])
    slices = list(slice_by_bytes(texts, 1000))
    assert np.concatenate(
        [np.arange(len(texts))[row_slice] for row_slice in slices]
    ).tolist() == list(range(len(texts)))
    assert len(slices) > 5 and list(slice_by_bytes(texts[:0])) == []


def test_offsets_accumulate_across_range_partitions_of_large_group(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(900).select(
        "id", when(col("id") % 10 == 0, "few").alias("group"), expr("id % 7 AS size")
    )
    expected = []
    for ids in (range(0, 900, 10), [n for n in range(900) if n % 10]):
        expected += zip(ids, accumulate((n % 7 for n in ids), initial=0))
    assert collect_sorted_rows(
        with_offsets(df, "size", ["id"], within=["group"]).select("id", "offset")
    ) == sorted(expected)
