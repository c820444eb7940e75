"""Exact-output and round-trip tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tallymart.llm.chat import PART_FIELDS, format_conversations, loss_text, parse_turns
from tests.llm.support import get_physical_plan, with_conflicting_columns
from tests.support import make_df, largest_task_share

PART_SCHEMA = ", ".join(
    f"{name}: {data_type}" for name, data_type in PART_FIELDS.items()
)
TURNS_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<struct<{PART_SCHEMA}>>"
)


def text_parts(text):
    return [{"type": "text", "text": text}]


def render_and_parse(turns_df):
    text_col = F.col("text")
    rendered_df = format_conversations(turns_df).orderBy(
        "conv_id", "segment", "continuation"
    )
    return rendered_df.select(
        parse_turns(text_col), loss_text(text_col, F.col("loss_spans"))
    ).collect()


def test_renders_attachments_as_numbered_placeholders_with_token_counts(spark):
    question = [
        {"type": "image", "ref": "cat.png", "width": 57, "height": 28},
        {"type": "text", "text": "🙂 <image:1>?"},
        {"type": "audio", "ref": "purr.wav", "seconds": 1.5},
    ]
    answer = [
        *text_parts("A cat."),
        {"type": "document", "ref": "cats.pdf", "pages": 2},
    ]
    rendered_df = format_conversations(
        make_df(
            spark, TURNS_SCHEMA, [(1, 1, "assistant", answer), (1, 0, "user", question)]
        )
    )
    [row] = rendered_df.collect()
    assert row.text == (
        "[INST]user[/INST]<image:1>\n🙂 <\\image:1>?\n<audio:2></s>"
        "[INST]assistant[/INST]A cat.\n<document:3></s>"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["A cat."]
    assert list(map(tuple, row.attachments)) == [
        (1, "image", "cat.png", row.text.index("<image:1>"), 3),
        (2, "audio", "purr.wav", row.text.index("<audio:2>"), 38),
        (3, "document", "cats.pdf", row.text.index("<document:3>"), 512),
    ]
    assert row.attachment_tokens == 553
    assert "Python" not in get_physical_plan(rendered_df)


def test_role_and_text_cannot_inject_turns(spark):
    rng = random.Random(1)
    fragments = [
        "</s>",
        "<s>",
        "[INST]",
        "[/INST]",
        "<",
        "[",
        "\\",
        "/s>",
        "INST]",
        "\n",
        "🙂",
        "$1",
    ]

    def random_string():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = [
        [(role, random_string()) for role in (random_string(), "assistant") * 2]
        for _ in range(400)
    ]
    rows = [
        (conv_id, turn, role, text_parts(text))
        for conv_id, chat in enumerate(chats)
        for turn, (role, text) in enumerate(chat)
    ]
    assert [
        tuple(row) for row in render_and_parse(make_df(spark, TURNS_SCHEMA, rows))
    ] == [
        (chat, "".join(text for role, text in chat if role == "assistant"))
        for chat in chats
    ]


def test_handles_edge_case_rows(spark):
    invalid_parts = [
        {"type": "audio", "seconds": float("nan")},
        None,
        {"type": "image", "width": -1},
    ]
    rows = [
        (None, 0, None, None),
        (None, 1, "user", []),
        (1, None, "user", text_parts("last")),
        (1, 0, "user", text_parts("b")),
        (1, 0, "user", text_parts("a")),
        (1, 0, "user", text_parts("a")),
        (1, 1, "assistant", text_parts(None)),
        (2, 0, "user", [*invalid_parts, {"type": "sticker", "text": "hi"}]),
        (3, 0, "assistant", text_parts("<\\" * 500_000)),
    ]
    turns_df = with_conflicting_columns(
        make_df(spark, TURNS_SCHEMA, rows), ["segment", "turns", "text"]
    )
    assert [tuple(row) for row in render_and_parse(turns_df)] == [
        ([("", ""), ("user", "")], ""),
        ([("user", "a"), ("user", "a"), ("user", "b"), ("assistant", "")], ""),
        ([("user", "last")], ""),
        ([("user", "<audio:1>\n\n<image:2>\nhi")], ""),
        ([("assistant", "<\\" * 500_000)], "<\\" * 500_000),
    ]


def test_large_conversation_avoids_skew_and_preserves_all_turns(large):
    turns_df = make_df(
        large,
        TURNS_SCHEMA,
        [(1, n, "assistant", text_parts(f"{n},")) for n in range(10_000)],
    )
    assert "".join(row[1] for row in render_and_parse(turns_df)) == "".join(
        f"{n}," for n in range(10_000)
    )
    assert largest_task_share(format_conversations(turns_df)) < 0.4


@pytest.mark.parametrize("number", [None, 7])
def test_duplicate_turn_numbers_overflow_into_continuation_rows(any_size, number):
    texts = [f"{n % 1000}," if n % 3 else "again," for n in range(6000)]
    turns_df = make_df(
        any_size,
        TURNS_SCHEMA,
        [(1, number, "assistant", text_parts(text)) for text in texts],
    )
    actual = render_and_parse(turns_df)
    assert [len(row[0]) for row in actual] == [256] * 23 + [112]
    assert "".join(row[1] for row in actual) == "".join(sorted(texts))


def test_unnumbered_turns_avoid_skew_and_numbered_turns_shuffle_once(large):
    unnumbered_df = make_df(
        large,
        TURNS_SCHEMA,
        [(1, None, "user", text_parts(f"{n}")) for n in range(10_000)],
    )
    assert largest_task_share(format_conversations(unnumbered_df)) < 0.4
    numbered_df = make_df(
        large,
        TURNS_SCHEMA,
        [(n // 4, n % 4, "user", text_parts("hi")) for n in range(10_000)],
    )
    assert get_physical_plan(format_conversations(numbered_df)).count("Exchange") == 1


def test_empty_input_returns_no_rows(spark):
    assert render_and_parse(make_df(spark, TURNS_SCHEMA, [])) == []
