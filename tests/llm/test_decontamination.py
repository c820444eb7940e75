"""Tests for benchmark decontamination against a reference edit distance for every item-text pair."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymart.llm import decontamination
from tallymart.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    least_edits,
)
from tallymart.llm.queries import benchmark_leaks
from tests.llm.support import (
    collect_column,
    make_documents,
    get_physical_plan,
    random_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import make_df

ITEMS_SCHEMA = "item_id long, text string"


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for pattern_token in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (pattern_token != text_token),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def collect_leaks(docs_df, items, **options):
    result_df = find_contamination(
        docs_df, make_df(docs_df.sparkSession, ITEMS_SCHEMA, items), **options
    )
    return [
        [tuple(leak.values()) for leak in leaks]
        for leaks in collect_column(result_df, "leaks")
    ]


@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=80), st.lists(st.integers(0, 2))
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert least_edits(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize(
    "rate, block_bytes", [(0.2, 1 << 20), (0.34, 400), (0.0, 1 << 20)]
)
def test_finds_all_matches_within_error_rate(spark, rate, block_bytes):
    rng = random.Random(1)
    items = [random_text(n, 3 + 2 * n, vocabulary=6).split() for n in range(12)]
    texts = []
    for n in range(150):
        words = list(rng.choice(items))
        for _ in range(rng.randrange(8)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(2)] = ["x"] * rng.randrange(2)
        texts.append(
            random_text(-n, n % 9, 6).split()
            + words
            + random_text(n + 99, n % 7, 6).split()
        )
    expected = [
        [
            (item_id, edits)
            for item_id, item in enumerate(items)
            if (edits := reference_edit_distance(item, text)) <= len(item) * rate
        ]
        for text in texts
    ]
    docs_df = make_documents(spark, map(" ".join, texts))
    item_rows = enumerate(map(" ".join, items))
    assert (
        collect_leaks(docs_df, item_rows, error_rate=rate, block_bytes=block_bytes)
        == expected
    )


def collect_matches(texts, items, error_rate):
    items_table = pa.table({"item_id": range(len(items)), "text": items})
    matches = decontamination._matches(
        pa.array(texts), decontamination._build_index(items_table, error_rate)
    )
    return [[tuple(leak.values()) for leak in leaks] for leaks in matches.to_pylist()]


@settings(deadline=None, max_examples=20)
@given(st.integers(), st.sampled_from([0.0, 0.1, 0.2, 0.5]))
def test_uneven_splits_around_boilerplate_find_all_matches(seed, error_rate):
    rng = random.Random(seed)
    boilerplate = random_text(seed, 12).split()
    items, texts = [], []
    for n in range(24):
        item_words = random_text(n, rng.randrange(16), vocabulary=30).split()
        pos = rng.choice([0, len(item_words) // 2, len(item_words)])
        items.append(item_words[:pos] + boilerplate + item_words[pos:])
        texts.append(list(items[-1]))
        for _ in range(round(len(items[-1]) * error_rate)):
            pos = rng.randrange(len(texts[-1]))
            texts[-1][pos : pos + 1] = rng.choice([[], ["x"], ["x", texts[-1][pos]]])
    assert collect_matches(
        list(map(" ".join, texts)), list(map(" ".join, items)), error_rate
    ) == [
        [
            (item_id, edits)
            for item_id, item in enumerate(items)
            if (edits := reference_edit_distance(item, text)) <= len(item) * error_rate
        ]
        for text in texts
    ]


@pytest.mark.parametrize(
    "layout", ["{stock} {a} {b}", "{a} {stock} {b}", "{a} {b} {stock}"]
)
def test_shared_instruction_does_not_trigger_all_pairs_comparison(monkeypatch, layout):
    compared_patterns = []

    def spy_least_edits(pattern, text):
        compared_patterns.append(pattern)
        return least_edits(pattern, text)

    monkeypatch.setattr(decontamination, "least_edits", spy_least_edits)
    instruction = random_text("instruction", 14)
    items = [
        layout.format(stock=instruction, a=random_text(n, 12), b=random_text(~n, 12))
        for n in range(300)
    ]
    texts = [
        f"{random_text(f'a{n}', 30)} {instruction} {random_text(f'b{n}', 30)}"
        for n in range(300)
    ]
    assert collect_matches([*texts, items[5]], items, 0.2) == [[]] * 300 + [[(5, 0)]]
    assert len(compared_patterns) < len(texts)


def test_handles_edge_case_texts_and_items(spark):
    # The questions are synthetic test data.
    question = "Wie groß ist die Straße, wenn es regnet?"
    items = [
        (1, question),
        (1, question),
        (2, None),
        (3, "?!"),
        (None, "東京はどこですか"),
    ]
    texts = [
        None,
        "",
        "WIE GROSS—IST DIE\n„STRASSE“ WENN ES SCHNEIT",
        "さて東京はどこですか。",
    ]
    texts += [f"{random_text(1, 300_000)} {question}", "wie groß ist", "wie groß ist"]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts), ["leaks", "item_id"]
    )
    assert collect_leaks(docs_df, items) == [
        [],
        [],
        [(1, 1)],
        [(None, 0)],
        [(1, 0)],
        [],
        [],
    ]
    clean_df = drop_contaminated(docs_df, make_df(spark, ITEMS_SCHEMA, items))
    assert collect_column(clean_df, "text") == texts[:2] + texts[-2:]
    assert collect_column(clean_df, "leaks") == ["leaks"] * 4


def test_handles_empty_inputs(spark):
    assert collect_leaks(make_documents(spark, ["some text"]), []) == [[]]
    assert collect_leaks(make_documents(spark, []), [(1, "some text")]) == []


def test_report_flags_contaminated_documents_without_shuffle(spark, sample_dir):
    items = [
        item.casefold() for item in read_sample_table(sample_dir, "benchmark")["text"]
    ]
    texts = [
        text.casefold() for text in read_sample_table(sample_dir, "documents")["text"]
    ]
    expected = [any(item in text for item in items) for text in texts]
    report_df = benchmark_leaks(spark, sample_dir)
    assert any(expected) and collect_column(report_df, "contaminated") == expected
    assert "Exchange" not in get_physical_plan(report_df)
