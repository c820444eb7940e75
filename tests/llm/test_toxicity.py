"""Tests for the toxicity model's accuracy on held-out labels."""

from __future__ import annotations

import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallymart.llm import toxicity
from tallymart.llm.queries import toxicity_scores
from tests.llm.support import (
    DOCS_SCHEMA,
    collect_column,
    make_documents,
    get_physical_plan,
    random_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import make_df, sorted_rows

LABELS_SCHEMA = "doc_id long, toxic int"


def labelled_text(number):
    """Generate synthetic text where "zorp" and the skip-gram "blick <word> snarf" count as toxic."""
    phrases = [
        "zorp",
        f"blick w{number} snarf",
        f"snarf w{number} blick",
        "blick",
        "snarf",
        "",
    ]
    return f"{random_text(number, 30, 300)} {phrases[number % 6]} {random_text(-number, 5, 300)}"


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        *((n, labelled_text(n)) for n in range(900)),
        (0, labelled_text(0)),
        (None, "a"),
    ]
    labels = [*((n, int(n % 6 < 2)) for n in range(901)), (0, 0), (2, None), (None, 1)]
    conflicting_cols = ["id", "label", "features"]
    return toxicity.train(
        with_conflicting_columns(
            make_df(spark, DOCS_SCHEMA, [*docs, (900, None)]),
            [*conflicting_cols, "toxic"],
        ),
        with_conflicting_columns(
            make_df(spark, LABELS_SCHEMA, labels), [*conflicting_cols, "text"]
        ),
    )


def test_learns_sparse_model_from_unigrams_and_skip_grams(spark, model):
    held_out_df = make_documents(spark, map(labelled_text, range(1200, 1500)))
    assert sorted(row.doc_id for row in model.drop_toxic(held_out_df).collect()) == [
        doc_id for doc_id in range(300) if doc_id % 6 >= 2
    ]
    assert len(model.features) < 50


def test_scores_edge_case_texts_without_truncation(spark, model):
    texts = [None, "", "...", "ZORP!", "ZORP!", "filler " * 400_000 + "zorp"]
    scored_df = model.score(
        with_conflicting_columns(make_documents(spark, texts), ["score"])
    )
    scores = collect_column(scored_df, "score")
    assert 0 <= scores[0] == scores[1] == scores[2] < 0.5
    assert scores[3] == scores[4] and min(scores[3:]) >= toxicity.THRESHOLD
    assert "Exchange" not in get_physical_plan(scored_df)


def test_handles_empty_labels_or_documents(spark):
    docs_df = make_documents(spark, ["a b", None])
    empty_df = make_documents(spark, [])
    assert collect_column(
        toxicity.train(docs_df, make_df(spark, LABELS_SCHEMA, [])).score(docs_df),
        "score",
    ) == [0.5, 0.5]
    assert (
        toxicity.train(empty_df, make_df(spark, LABELS_SCHEMA, [(1, 1)]))
        .score(empty_df)
        .collect()
        == []
    )


def test_report_is_accurate_on_held_out_labels(spark, big_sample_dir):
    labels_df = spark.read.parquet(f"{big_sample_dir}/labels.parquet")
    held_out_df = (
        toxicity_scores(spark, big_sample_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    toxic, score, predicted = np.array(
        held_out_df.select("toxic", "score", "predicted").collect()
    ).T
    assert (score[toxic == 1][:, None] > score[toxic == 0]).mean() > 0.98
    assert predicted[toxic == 1].mean() > 0.85 and predicted[toxic == 0].mean() < 0.005


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    labels = read_sample_table(sample_dir, "labels")
    labels["toxic"] = [
        toxic ^ (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, toxic in zip(labels["doc_id"], labels["toxic"])
    ]
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    shutil.copyfile(f"{sample_dir}/documents.parquet", tmp_path / "documents.parquet")
    rescored_df = toxicity_scores(spark, str(tmp_path))
    assert sorted_rows(rescored_df) == sorted_rows(toxicity_scores(spark, sample_dir))
