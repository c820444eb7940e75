"""Tests for repeated-passage removal against a brute-force sliding-window count."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymart.llm import repeats
from tallymart.llm.bwt import bounded_common_prefixes, burrows_wheeler, suffix_array
from tallymart.llm.queries import repeated_passages
from tallymart.llm.repeats import remove_repeats
from tests.llm.support import (
    DOCS_SCHEMA,
    make_documents,
    make_skewed_documents,
    random_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import make_df, largest_task_share, sorted_rows


def brute_force(texts, length):
    """Yield the removed spans and remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    hashes_per_doc = [
        [hash(data[i : i + length]) for i in range(len(data) - length + 1)]
        for data in encoded_texts
    ]
    counts = Counter(window_hash for hashes in hashes_per_doc for window_hash in hashes)
    for data, hashes in zip(encoded_texts, hashes_per_doc):
        removal_mask = bytearray(len(data))
        for i, window_hash in enumerate(hashes):
            if counts[window_hash] > 1:
                removal_mask[i : i + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def assert_matches_brute_force(docs_df, length, **options):
    actual = remove_repeats(docs_df, min_length=length, **options).collect()
    assert Counter(row[:2] for row in actual) == Counter(
        row[:2] for row in docs_df.collect()
    )
    expected = brute_force([row.text for row in actual], length)
    assert [(list(map(tuple, row.removed_spans)), row.kept) for row in actual] == list(
        expected
    )
    return actual


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 255]), min_size=1, max_size=90),
    st.integers(1, 20),
)
def test_interval_expansion_computes_lcp_array_capped_at_limit(values, limit):
    text = bytes(values)
    data = np.array(values, np.uint8)
    suffixes = suffix_array(data)
    assert suffixes.tolist() == sorted(
        range(len(text) + 1), key=lambda start: text[start:]
    )
    lcp_lengths = [
        len(commonprefix([text[a:], text[b:]])) for a, b in zip(suffixes, suffixes[1:])
    ]
    actual = bounded_common_prefixes(burrows_wheeler(data, suffixes), limit)
    assert actual.tolist() == [0, *(min(length, limit) for length in lcp_lengths)]


def test_handles_edge_case_rows_and_min_length_boundary(spark):
    at_min = random_text(1, 200)[:400]
    below_min = random_text(2, 200)[:399]
    split_text = random_text(3, 200)[:600]
    rows = [
        (1, None),
        (2, ""),
        (3, f"<{at_min}>"),
        (4, f"[{at_min}]"),
        (5, f"<{below_min}>"),
        (6, f"[{below_min}]"),
        (7, split_text),
        (8, split_text[:300]),
        (9, split_text[300:]),
        (10, "a" * 400),
        (11, "b" * 401),
        (12, "é\0" * 700 + "ë"),
        (13, f"{random_text(4, 100)}é|{random_text(4, 100)}è"),
        (14, random_text(5, 100)),
        (14, random_text(5, 100)),
        (14, random_text(6, 100)),
        (None, random_text(7, 300)),
        (None, random_text(8, 200_000) + random_text(7, 100)),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, rows),
        ["kept", "_owner", "_spans", "data", "_record"],
    )
    actual = assert_matches_brute_force(docs_df, 400)
    assert {(row._owner, row._spans, row.data) for row in actual} == {
        ("_owner", "_spans", "data")
    }


def test_finer_splitting_of_frequent_passage_matches_brute_force(large):
    passage = random_text("passage", 40)
    line = random_text("line", 9)
    texts = [
        f"{random_text(n, 15, 3)} {passage if n % 3 else line} {random_text(-n, 15, 3)}"
        for n in range(120)
    ]
    texts += [passage] * 60 + [f"{n} " + "ha " * n for n in range(15, 45)]
    assert_matches_brute_force(make_documents(large, texts), 64, crowd=4)


def test_heavily_duplicated_row_avoids_skew_and_duplicate_spans(large, monkeypatch):
    span_counts = []
    original_materialize = repeats.materialize

    def spy_materialize(spans_df):
        span_counts.extend(len(spans) for _, spans in spans_df.collect())
        return original_materialize(spans_df)

    monkeypatch.setattr(repeats, "materialize", spy_materialize)
    result_df = remove_repeats(make_skewed_documents(large, 600), min_length=64)
    assert Counter(len(row.kept) for row in result_df.collect()) == {0: 540, 128: 60}
    assert max(span_counts) < 20 and largest_task_share(result_df) < 0.6


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents(spark, [])).collect() == []


def test_rejects_min_length_below_eight_bytes(spark):
    with pytest.raises(ValueError):
        remove_repeats(make_documents(spark, []), min_length=7)


def test_report_matches_brute_force(spark, sample_dir):
    docs = read_sample_table(sample_dir, "documents")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining_bytes),
            len(spans),
        )
        + (hashlib.sha256(remaining_bytes).hexdigest(),)
        for doc_id, text, (spans, remaining_bytes) in zip(
            docs["doc_id"], docs["text"], brute_force(docs["text"], 400)
        )
    ]
    assert sorted_rows(repeated_passages(spark, sample_dir)) == expected
