"""Reports that apply each operator to a full table in a corpus directory.

The directory holds the Parquet tables `documents`, `labels`, `benchmark`, `embeddings` and
`pages`. Long outputs are returned as digests, so that two runs are cheap to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.llm import bpe, pii, toxicity
from tallymart.llm.decontamination import find_contamination
from tallymart.llm.expressions import null_to_empty
from tallymart.llm.html_text import extract_main_text
from tallymart.llm.jaccard import near_duplicate_groups
from tallymart.llm.repeats import remove_repeats
from tallymart.llm.sharding import assign_shards
from tallymart.llm.vector_search import top_k

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
RECORD_OVERHEAD_BYTES = 16


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def read_vocabulary(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Read the multilingual BPE ranks from `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return bpe.read_ranks(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report per-document statistics after removing repeated passages of 400 bytes or more."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    n_bytes = F.octet_length(null_to_empty("text")).cast("long")
    return remove_repeats(docs, min_length=400).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document for toxicity, with a third of the labels held out from training."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = toxicity.train(
        docs, read_table(spark, corpus_dir, "labels").where(~held_out)
    )
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def token_round_trips(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(docs, read_vocabulary(tokenizer_dir)).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the high-confidence kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    high_confidence_kinds = [
        recognizer.kind for recognizer in pii.HIGH_CONFIDENCE_RECOGNIZERS
    ]
    return pii.find_personal_data(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top 5 embeddings by inner product for each vector whose id is a multiple of 50."""
    vectors = read_table(spark, corpus_dir, "embeddings")
    return top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5, scale=256)


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched benchmark items and minimum edit distance."""
    docs, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias(
            "matched_items"
        ),
        F.array_min("leaks.edits").alias("least_edits"),
    )


def document_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign documents to 40 shards of nearly equal byte size, keeping identical texts adjacent."""
    text = null_to_empty("text")
    records = read_table(spark, corpus_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    assigned = assign_shards(
        records, 40, size="size", group=F.struct("text_crc32", "size")
    )
    return assigned.select(
        *records.columns,
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, corpus_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group near duplicates, linking documents with a word trigram Jaccard similarity >= 0.9."""
    return near_duplicate_groups(
        read_table(spark, corpus_dir, "documents"), width=3, threshold=0.9
    )
