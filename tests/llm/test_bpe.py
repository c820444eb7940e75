"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from __future__ import annotations

import codecs
import hashlib
import unicodedata

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymart.llm import bpe
from tallymart.llm.queries import read_vocabulary, token_round_trips
from tallymart.llm.transducer import ID_TYPE, MergeTransducer, StreamDecoder, merge
from tests.llm.support import (
    collect_column,
    make_documents,
    get_physical_plan,
    random_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import make_df, sorted_rows

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks():
    return read_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(ranks):
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("multilingual", **options).encode_ordinary


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=14),
    st.text("ab", min_size=6, max_size=40),
)
def test_transducer_matches_batch_merge_for_any_vocabulary(tokens, text):
    ranks = BYTE_VOCAB | {
        token.encode(): 256 + rank for rank, token in enumerate(tokens)
    }
    packed_ids = MergeTransducer(ranks, most_steps=7).encode(text.encode())
    expected = [ranks[token] for token in merge(text.encode(), ranks)]
    assert np.frombuffer(packed_ids, ID_TYPE).tolist() == expected


@pytest.mark.parametrize(
    "piece", [b"a" * 2000, b"the" * 700, b"=" * 2000, "語".encode() * 700]
)
def test_lookahead_is_bounded_for_long_pieces(ranks, piece):
    transducer = MergeTransducer(ranks)
    state = b""
    max_lookahead = 0
    for byte in piece:
        state, _ = transducer.step(state + bytes([byte]))
        max_lookahead = max(max_lookahead, len(state))
    assert max_lookahead <= 3 * max(map(len, ranks))


@settings(deadline=None)
@given(
    st.lists(st.binary(max_size=3) | st.text(max_size=2).map(str.encode)),
    st.integers(1, 4),
)
def test_incremental_decode_matches_full_decode(parts, chunk_size):
    data = b"".join(parts)
    decoder = StreamDecoder(BYTE_VOCAB)
    chunks = (
        np.frombuffer(data[i : i + chunk_size], np.uint8)
        for i in range(0, len(data), chunk_size)
    )
    assert "".join(map(decoder.feed, chunks)) + decoder.finish() == data.decode(
        errors="replace"
    )


def test_decoder_emits_complete_characters_immediately():
    data = "aé語🙂".encode()
    decoder = StreamDecoder(BYTE_VOCAB)
    reference = codecs.getincrementaldecoder("utf-8")()
    assert [decoder.feed(np.array([b])) for b in data] == [
        reference.decode(bytes([b])) for b in data
    ]


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, ranks, expected_ids):
    characters = [c for c in map(chr, range(0x3100)) if unicodedata.category(c) != "Cn"]
    texts = [
        *[
            None,
            "",
            " ",
            "same",
            "same",
            "it's  we'LL \n\n x\t\r\n",
            "<|endoftext|>\0\x1c\x85 .",
        ],
        *[
            "\ufeff🙂 語語",
            "z" * 20_000,
            random_text(1, 250_000),
            "".join(f"a{c} {c}1" for c in characters),
        ],
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts), ["token_ids", "decoded", "_record"]
    )
    result = bpe.decode(bpe.encode(docs, ranks), ranks)
    assert result.columns == docs.columns and "Exchange" not in get_physical_plan(
        result
    )
    table = result.toArrow().sort_by("doc_id")
    assert table["token_ids"].to_pylist() == [
        expected_ids(text or "") for text in texts
    ]
    assert table["decoded"].to_pylist() == [text or "" for text in texts]


def test_invalid_token_ids_decode_to_replacement_characters(spark):
    token_id_lists = [None, [], [97, None, 98], [97, 256, -5], [0xC3], [0xC3, 0xA9]]
    df = make_df(spark, "doc_id long, token_ids array<int>", enumerate(token_id_lists))
    decoded = collect_column(bpe.decode(df, BYTE_VOCAB), "decoded")
    assert decoded == ["", "", "a\ufffdb", "a\ufffd\ufffd", "\ufffd", "é"]


def test_round_trip_handles_empty_input(spark):
    assert bpe.round_trip(make_documents(spark, []), BYTE_VOCAB).collect() == []


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError):
        bpe.encode(make_documents(spark, []), {b"a": 0})


def test_round_trip_report_matches_tiktoken_on_sample_data(
    spark, sample_dir, expected_ids
):
    docs = read_sample_table(sample_dir, "documents")
    encoded_docs = [np.array(expected_ids(text), ID_TYPE) for text in docs["text"]]
    assert sorted_rows(token_round_trips(spark, sample_dir)) == [
        (
            doc_id,
            len(token_ids),
            hashlib.sha256(token_ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text, token_ids in zip(docs["doc_id"], docs["text"], encoded_docs)
    ]
