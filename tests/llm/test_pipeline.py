"""End-to-end tests for the five-stage pipeline on a synthetic corpus with one case per stage."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallymart.llm import bpe
from tallymart.llm.queries import read_vocabulary
from tallymart.llm.workspace import Workspace
from tallymart.session import get_shared_folder
from tallymart.sources.files import Folder
from tests.llm.support import random_text

NUMBER, TEXT = pa.int64(), pa.string()


def write_corpus(corpus_dir, texts, toxic_labels, benchmark_items):
    def write_table(name, **columns):
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")

    ids = pa.array(range(len(texts)), NUMBER)
    lengths = pa.array([None if text is None else len(text) for text in texts], NUMBER)
    write_table(
        "documents", doc_id=ids, text=pa.array(texts, TEXT), score=ids, n_chars=lengths
    )
    write_table(
        "labels", doc_id=ids[: len(toxic_labels)], toxic=pa.array(toxic_labels, NUMBER)
    )
    write_table(
        "benchmark",
        item_id=ids[: len(benchmark_items)],
        text=pa.array(benchmark_items, TEXT),
    )
    return str(corpus_dir)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    # "zorp" is a placeholder for a toxic word, and the email address is synthetic.
    texts = [random_text(n, 120) + " zorp" * (n % 4 == 0) for n in range(200)]
    benchmark_item = random_text("question", 30)
    texts += [texts[1], texts[2] + " more", f"Intro. {benchmark_item.upper()}"]
    texts += ["Write to a@b.example", None, ""]
    corpus_dir = write_corpus(
        tmp_path, texts, [int(n % 4 == 0) for n in range(160)], [benchmark_item]
    )

    rows = bpe.decode(
        corpus_pipeline.run(spark, corpus_dir), read_vocabulary()
    ).collect()
    expected = {n: texts[n] for n in range(200) if n % 4}
    expected |= {203: "Write to [EMAIL]", 204: "", 205: ""}
    assert (
        len(rows) == len(expected)
        and {row.doc_id: row.decoded for row in rows} == expected
    )
    assert all(
        row.score == row.doc_id and (row.n_chars or 0) == len(row.decoded)
        for row in rows
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], [])).collect() == []
    )


def test_workspace_cleans_up_its_tables_on_failure(spark):
    shared_folder = Folder(spark, get_shared_folder(spark))
    names_before = shared_folder.names("workspace")
    with pytest.raises(RuntimeError), Workspace(spark) as workspace:
        assert workspace.store(spark.range(3)).count() == 3
        raise RuntimeError
    assert shared_folder.names("workspace") == names_before
