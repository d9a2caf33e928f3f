import os
import random
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetwake.llm.token_files import (
    decode_frame,
    decode_stream_vbyte,
    encode_stream_vbyte,
    read_token_files,
    write_token_files,
)
from fleetwake.llm.tokenizing import tokenize
from tests.llm.support import documents, generate_text
from tests.support import collect_sorted_rows


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_token_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_stream_vbyte_encoding_matches_known_bytes():
    control, data = encode_stream_vbyte(np.array([1, 0x100, 0x10000, 0x1000000]))
    assert (control.tolist(), data.tobytes().hex(" ")) == (
        [0b11_10_01_00],
        "01 00 01 00 00 01 00 00 00 01",
    )


@given(st.lists(st.tuples(*[st.integers(0, 2**32 - 1)] * 4)))
@settings(deadline=None, database=None)
def test_stream_vbyte_round_trip(quads):
    values = np.array(quads, "<u4").ravel()
    assert decode_stream_vbyte(*encode_stream_vbyte(values)).tolist() == values.tolist()


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_full_text_tokenization(spark, name, by_word):
    rng = random.Random(1)
    fragments = [
        *"aZ9'sΣİ.\u0301 \t\n\v\x1c\x85\xa0\0\1🚋",
        "<|endoftext|>",
        "'ll",
        "the",
    ]
    texts = [
        None,
        "",
        generate_text(1, 50_000),
        *("".join(rng.choices(fragments, k=30)) for _ in range(300)),
    ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokens = tokenize(
        documents(spark, enumerate(texts), True), get_tokenizer_path(name), 7, by_word
    )
    expected = [
        pack_token_ids(tokenizer.encode(text or "", add_special_tokens=False).ids + [7])
        for text in texts
    ]
    assert collect_sorted_rows(tokens) == list(enumerate(expected))


def test_by_word_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="by_word"):
        tokenize(
            documents(spark, []), get_tokenizer_path("byte_bpe_50k.json"), by_word=True
        )


def test_edge_case_rows_round_trip_in_order_across_files_and_frames(
    spark, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rows = [
        (None, pack_token_ids([5])),
        (-4, b""),
        (0, pack_token_ids([9] * 3)),
        (0, pack_token_ids([9] * 3)),
        (1, pack_token_ids(range(70_000))),
    ]
    rows += [(n, pack_token_ids([9, 8] * (n % 7) + [n])) for n in range(2, 300)]
    output_dir = tmp_path / "tokens [1] 100%"
    manifest = write_token_files(
        spark.createDataFrame(rows[::-1], "doc_id bigint, ids binary"),
        str(output_dir),
        500,
    )
    offsets = accumulate((len(ids) // 4 for _, ids in rows), initial=0)
    expected = [
        (doc_id, offset, len(ids) // 4, ids)
        for (doc_id, ids), offset in zip(rows, offsets)
    ]
    assert collect_sorted_rows(read_token_files(spark, str(output_dir))) == expected

    id_by_rank = np.fromfile(output_dir / "ranks.u32", "<u4")
    frames = sorted(manifest.collect())
    assert (
        id_by_rank[:2].tolist() == [9, 8]
        and len(frames) > len(list(output_dir.glob("*.svb"))) > 2
    )
    encoded_frames = [
        (output_dir / frame.name).read_bytes()[frame.position :][: frame.length]
        for frame in frames
    ]
    stream = np.concatenate(
        [decode_frame(frame, id_by_rank)[1] for frame in encoded_frames]
    )
    assert stream.tobytes() == b"".join(ids for _, ids in rows)
    with pytest.raises(ValueError, match="damaged"):
        decode_frame(encoded_frames[0][:-1], id_by_rank)


def test_frequency_ties_rank_smaller_token_id_first(spark, target):
    rows = [
        (1, pack_token_ids([70, 4, 9, 300])),
        (2, pack_token_ids([300, 2, 9, 9, 70])),
    ]
    write_token_files(
        spark.createDataFrame(rows, "doc_id bigint, ids binary"), str(target)
    )
    assert np.fromfile(target / "ranks.u32", "<u4").tolist() == [9, 70, 300, 2, 4]
