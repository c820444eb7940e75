"""Tests for PII masking and for detection against reference regexes. All PII is synthetic."""

from __future__ import annotations

import hashlib
import random
import re

from tallymart.llm.pii import (
    HIGH_CONFIDENCE_RECOGNIZERS,
    find_personal_data,
    mask_personal_data,
)
from tallymart.llm.queries import personal_data
from tests.llm.support import (
    collect_column,
    make_documents,
    get_physical_plan,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import sorted_rows


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    luhn_terms = [
        digit * (1 + i % 2) for i, digit in enumerate(extract_digits(match)[::-1])
    ]
    return (
        12 <= len(luhn_terms) <= 19
        and sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def brute_force(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(spark, texts, **options):
    spans_per_doc = collect_column(
        find_personal_data(make_documents(spark, texts), **options), "spans"
    )
    return [[tuple(span.values()) for span in spans] for spans in spans_per_doc]


def test_high_confidence_recognizers_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "@",
        "_",
        ".",
        " ",
        "-",
        "+1",
        "(",
        "0",
        "25",
        "256",
        "1.2.3",
        "🙂",
        "\x01",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "000000",
        "+49 30 1234567",
        "\n",
        "x.y",
        "٣",
        "$0\\",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    actual = collect_spans(spark, texts, recognizers=HIGH_CONFIDENCE_RECOGNIZERS)
    assert [[span[:3] for span in spans] for spans in actual] == list(
        map(brute_force, texts)
    )


def test_validates_checksums_and_scores_by_context(spark):
    texts = [
        "pay GB82 WEST 1234 5698 7654 32 or GB82 WEST 1234 5698 7654 33",
        "Call 030 123 4567",
        "sold 030 123 4567",
        "card 4111111111111111",
        "order 4111111111111111 and 4111111111111112",
        "SSN 123-45-6789, not 666-45-6789",
        "invoice 123-45-6789",
        "call +1 (555) 555-0100",
    ]
    assert collect_spans(spark, texts) == [
        [("iban", 4, 31, 0.7)],
        [("local_phone", 5, 17, 0.6)],
        [],
        [("card", 5, 21, 1.0)],
        [("card", 6, 22, 0.6)],
        [("ssn", 4, 15, 0.8)],
        [],
        [("phone", 5, 22, 0.9)],
    ]


def test_long_texts_run_in_linear_time_without_stack_overflow(spark):
    long_runs = [
        "a" * 300_000 + "@",
        "7" * 300_000,
        "1 " * 150_000,
        "a@b" + ".c" * 100_000,
    ]
    texts = [*long_runs, "é a@b.c" * 20_000]
    *long_run_spans, email_spans = collect_spans(spark, texts)
    assert [[span[:3] for span in spans] for spans in long_run_spans] == [
        [],
        [],
        [],
        [("email", 0, 200_003)],
    ]
    assert [span[1] for span in email_spans] == list(range(2, 140_000, 7))
    assert collect_column(
        mask_personal_data(make_documents(spark, texts[-1:])), "text"
    ) == ["é [EMAIL]" * 20_000]


def test_masking_merges_overlapping_spans_and_preserves_other_data(spark):
    texts = [
        None,
        "",
        "clean",
        "🙂 a@b.c\x01 1.2.3.4!",
        "a@1.2.3.4.org, +1 555 555 0100",
        "a@b.c",
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, [*texts, "a@b.c"]), ["spans", "start"]
    )
    masked_df = mask_personal_data(docs_df)
    assert masked_df.columns == docs_df.columns
    assert collect_column(masked_df, "text") == [
        *[
            None,
            "",
            "clean",
            "🙂 [EMAIL]\x01 [IP]!",
            "[EMAIL], [PHONE]",
            "[EMAIL]",
            "[EMAIL]",
        ]
    ]
    assert collect_column(find_personal_data(docs_df), "spans")[:3] == [[], [], []]


def test_empty_input_returns_no_rows(spark):
    assert collect_spans(spark, []) == []


def test_report_matches_brute_force_without_python_udfs_or_shuffle(spark, sample_dir):
    docs = read_sample_table(sample_dir, "documents")
    expected = []
    for doc_id, spans in zip(docs["doc_id"], map(brute_force, docs["text"])):
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == pii_type for span in spans)
            for pii_type in REFERENCE_DETECTORS
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    report_df = personal_data(spark, sample_dir)
    assert sorted_rows(report_df) == expected
    assert not re.search("Python|Exchange", get_physical_plan(report_df))
