"""Five-stage pipeline that converts raw documents into token IDs for training.

`sf_dir` is a corpus directory with the Parquet tables `documents`, `labels` and `benchmark`. Each
stage consumes the previous stage's output, and all but the last preserve the document schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.llm import bpe, toxicity
from tallymart.llm.decontamination import drop_contaminated
from tallymart.llm.jaccard import drop_near_duplicates
from tallymart.llm.pii import mask_personal_data
from tallymart.llm.queries import read_table, read_vocabulary
from tallymart.llm.workspace import Workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags."""
    return toxicity.train(docs, read_table(spark, sf_dir, "labels")).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or near match of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII with placeholders and recompute `n_chars`."""
    text_length = F.coalesce(F.length("text").cast("long"), "n_chars")
    return mask_personal_data(docs).withColumn("n_chars", text_length)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with BPE `token_ids`. The encoding is reversible with `bpe.decode`."""
    encoded_df = bpe.encode(docs, read_vocabulary()).drop("text")
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", mask_personal),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents.

    Each intermediate result is written to the shared directory and deleted once the next one is
    written. The last stage's input is retained because the returned DataFrame reads from it.
    """
    docs = read_table(spark, sf_dir, "documents")
    workspace = Workspace(spark)
    for _, stage in STAGES[:-1]:
        previous_workspace = workspace
        workspace = Workspace(spark)
        docs = workspace.store(stage(spark, docs, sf_dir))
        previous_workspace.clear()
    return STAGES[-1][1](spark, docs, sf_dir)
