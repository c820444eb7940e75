"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tallymart.llm import jaccard, shingles
from tallymart.llm.components import connected_components
from tallymart.llm.jaccard import (
    drop_near_duplicates,
    near_duplicate_groups,
    similarity_join,
)
from tallymart.llm.queries import near_duplicates
from tallymart.llm.workspace import Workspace
from tests.llm.support import (
    DOCS_SCHEMA,
    make_documents,
    make_skewed_documents,
    random_text,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df, largest_task_share, sorted_rows


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def find_similar_pairs(shingle_sets, threshold):
    return {
        (a, b): len(set_a & set_b) / len(set_a | set_b)
        for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2)
        if set_a and len(set_a & set_b) >= Fraction(str(threshold)) * len(set_a | set_b)
    }


def reference_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def apply_random_edits(text, seed, num_edits, vocabulary=10**6):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [f"w{rng.randrange(vocabulary):x}"]
    return " ".join(words)


def make_near_duplicate_chains():
    """Build chains of edited texts from a small vocabulary so many pairs are near the threshold."""
    texts = []
    for chain_id in range(12):
        texts.append(random_text(chain_id, 10 + 8 * chain_id, vocabulary=9))
        for step in range(14):
            texts.append(
                apply_random_edits(
                    texts[-1 - step % 2], f"{chain_id} {step}", step % 3, vocabulary=9
                )
            )
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("session", "width", "threshold", "fan_out"),
    [("large", 3, 0.9, 64), ("spark", 2, 0.6, 2)],
)
def test_groups_match_brute_force(
    request, monkeypatch, session, width, threshold, fan_out
):
    monkeypatch.setattr(shingles, "FAN_OUT", fan_out)
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 5000)
    texts = make_near_duplicate_chains()
    shingle_sets = [shingle_set(text, width) for text in texts]
    labels = reference_connected_components(
        len(texts), find_similar_pairs(shingle_sets, threshold)
    )
    docs_df = make_documents(request.getfixturevalue(session), texts)
    assert sorted_rows(
        near_duplicate_groups(docs_df, width=width, threshold=threshold)
    ) == [
        (doc_id, len(shingle_sets[doc_id]), label, labels.count(label))
        for doc_id, label in enumerate(labels)
    ]


def test_join_returns_each_edge_between_distinct_shingle_sets_once(spark):
    texts = [*make_near_duplicate_chains(), None]
    shingle_sets = [shingle_set(text, 5) for text in texts]
    members_df, edges_df = similarity_join(make_documents(spark, texts))
    assert sorted_rows(members_df) == [
        (doc_id, len(s), shingle_sets.index(s)) for doc_id, s in enumerate(shingle_sets)
    ]
    assert sorted_rows(edges_df) == [
        (a, b, pytest.approx(similarity))
        for (a, b), similarity in find_similar_pairs(shingle_sets, 0.8).items()
        if (shingle_sets.index(shingle_sets[a]), shingle_sets.index(shingle_sets[b]))
        == (a, b)
    ]


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "Two\vWORDS"),
    (5, " two words "),
    (6, "twÖ words"),
    (7, "twö words"),
    (8, random_text(1, 14)),
    (9, random_text(1, 12)),
    (10, random_text(2, 30)),
    (10, random_text(2, 30)),
    (None, random_text(2, 30)),
    (None, random_text(3, 30)),
    (11, random_text(4, 150_000)),
    (12, apply_random_edits(random_text(4, 150_000), 0, 500)),
]


def test_handles_edge_case_rows_and_similarity_at_threshold(spark):
    docs_df = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, EDGE_CASE_ROWS),
        ["id", "key", "size", "component_id"],
    )
    groups = [(row[0], row[2]) for row in sorted_rows(near_duplicate_groups(docs_df))]
    assert groups == [
        *[
            (None, None),
            (None, 10),
            (1, 1),
            (2, 2),
            (3, 3),
            (4, 4),
            (5, 4),
            (6, 6),
            (7, 7),
        ],
        *[(8, 8), (9, 8), (10, 10), (10, 10), (11, 11), (12, 11)],
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, EDGE_CASE_ROWS[:-2]), ["_key", "_goes", "label"]
    )
    expected = [EDGE_CASE_ROWS[i] for i in (0, 1, 2, 3, 5, 6, 7, 9, 12)]
    assert sorted_rows(drop_near_duplicates(docs_df)) == sorted_rows(
        (*row, "_key", "_goes", "label") for row in expected
    )


def test_deduplicates_hot_key_without_skew(large, monkeypatch):
    task_shares, original_by_key = [], jaccard._by_key

    def spy_by_key(rows, keys, how, like):
        matched_df = original_by_key(rows, keys, how, like)
        task_shares.append(largest_task_share(matched_df))
        return matched_df

    monkeypatch.setattr(jaccard, "_by_key", spy_by_key)
    deduped_rows = drop_near_duplicates(make_skewed_documents(large, 600)).collect()
    assert sorted(row.doc_id for row in deduped_rows) == [0, *range(1, 600, 10)]
    assert (
        all(row[2:] == ({"origin": "web"}, "own") for row in deduped_rows)
        and max(task_shares) < 0.6
    )


def test_large_near_duplicate_group_avoids_all_pairs_verification(spark, monkeypatch):
    candidate_pairs = []
    original_verified = jaccard._SimilarityIndex._verified

    def spy_verified(index, pairs):
        candidate_pairs.extend(sorted_rows(pairs))
        return original_verified(index, pairs)

    monkeypatch.setattr(jaccard._SimilarityIndex, "_verified", spy_verified)
    texts = [apply_random_edits(random_text(0, 200), seed, 1) for seed in range(1500)]
    groups_df = near_duplicate_groups(make_documents(spark, texts))
    assert sorted_rows(
        groups_df.select("component_id", "component_size").distinct()
    ) == [(0, 1500)]
    assert len(set(candidate_pairs)) == len(candidate_pairs) < 5 * len(texts)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_connected_components_match_reference_on_chain_and_random_edges(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(12)]
    edges += [(rng.randrange(20, 200), rng.randrange(20, 200)) for _ in range(120)]
    with Workspace(spark) as workspace:
        actual = sorted_rows(
            connected_components(
                make_df(spark, "left long, right long", edges), workspace
            )
        )
    assert actual == [
        pair
        for pair in enumerate(reference_connected_components(200, edges))
        if pair[0] != pair[1]
    ]


def test_report_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(sample_dir, "documents", "near_duplicates")
    assert_rows_equal(near_duplicates(spark, sample_dir), expected)
