"""Build each document's set of word shingles, sorted by ascending document frequency.

Shingles are 64-bit hashes. Documents are hash-partitioned into blocks. Each block counts its own
shingles and packs these partial counts into one row per hash range for aggregation; the totals are
returned in the same layout. Even a shingle in every document therefore costs only one count per
block, and nothing is broadcast. With very many blocks, groups of blocks (the `team` column) are
pre-aggregated, as in a tree aggregation, so the packed rows stay large.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallymart.llm.arrays import (
    chunks,
    to_list_array,
    counts_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_start_mask,
)
from tallymart.llm.words import tokenize_whitespace
from tallymart.llm.workspace import Workspace
from tallymart.operators.joins import salted_join

BLOCK_BYTES = 6 << 20
# Maximum number of packed count rows that a single task emits or aggregates.
FAN_OUT = 8192

_HALF_WORD_BITS = np.uint64(32)
_FREQUENCIES_SCHEMA = "bucket long, origin long, levels array<tinyint>"


def prefix_lengths(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return prefix filter lengths: how many of a set's rarest shingles are needed to overlap any similar set."""
    return sizes + (-sizes * threshold.numerator // threshold.denominator) + 1


def _extract_shingles(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted distinct shingles and its unique (text index, shingle index) pairs."""
    shingles, counts = [], []
    for chunk in chunks(texts.chunks):
        words = tokenize_whitespace(chunk)
        word_counts = np.diff(words.offsets)
        counts.append(np.maximum(word_counts - width + 1, word_counts > 0))
        shingles.append(
            words.grams(range(width))[concat_ranges(words.offsets[:-1], counts[-1])]
        )
    distinct, shingle_indices = np.unique(np.concatenate(shingles), return_inverse=True)
    pairs = np.sort(
        offsets_to_parent_indices(counts_to_offsets(np.concatenate(counts))) << 32
        | shingle_indices
    )
    pairs = pairs[run_start_mask(pairs)]
    return distinct, pairs >> 32, pairs & 0xFFFFFFFF


def _pack_shingle_counts(
    shingles: np.ndarray, counts: np.ndarray, origin: int, num_buckets: int, kind: type
) -> pa.Table:
    """Pack sorted shingles, truncated to dtype `kind`, and their counts into one row per hash range."""
    bucket_ids = (shingles >> _HALF_WORD_BITS) * np.uint64(
        num_buckets
    ) >> _HALF_WORD_BITS
    offsets = np.append(np.flatnonzero(run_start_mask(bucket_ids)), len(bucket_ids))
    return pa.table(
        {
            "bucket": bucket_ids[offsets[:-1]].astype(np.int64),
            "origin": np.full(len(offsets) - 1, origin),
            "shingles": to_list_array(shingles.astype(kind), offsets),
            "counts": to_list_array(
                np.minimum(counts, 2**31 - 1).astype(np.int32), offsets
            ),
        }
    )


def _flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()


def _sum_shingle_counts(
    partial_counts: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles, their total counts, and each entry's index into them."""
    entries = _flatten_lists(partial_counts["shingles"])
    distinct, shingle_indices = np.unique(
        entries.view(f"u{entries.itemsize}"), return_inverse=True
    )
    return (
        distinct,
        np.bincount(shingle_indices, _flatten_lists(partial_counts["counts"])),
        shingle_indices,
    )


def _build_frequency_table(partial_counts: pa.Table, levels: np.ndarray) -> pa.Table:
    offsets = counts_to_offsets(
        partial_counts["shingles"].combine_chunks().value_lengths().to_numpy()
    )
    return partial_counts.select(["bucket", "origin"]).append_column(
        "levels", to_list_array(levels, offsets)
    )


def _compute_frequencies(
    partial_counts: DataFrame, num_origins: int, num_buckets: int
) -> DataFrame:
    """Return each row's global shingle frequencies, quantized as 4 * log2(n); 0 means one document."""

    def aggregate_bucket(bucket_counts: pa.Table) -> pa.Table:
        _, totals, shingle_indices = _sum_shingle_counts(bucket_counts)
        return _build_frequency_table(
            bucket_counts,
            np.minimum(4 * np.log2(totals), 127).astype(np.int8)[shingle_indices],
        )

    if num_origins <= FAN_OUT:
        return partial_counts.groupBy("bucket").applyInArrow(
            aggregate_bucket, _FREQUENCIES_SCHEMA
        )

    def pre_aggregate_group(group_counts: pa.Table) -> pa.Table:
        distinct, totals, _ = _sum_shingle_counts(group_counts)
        return _pack_shingle_counts(
            distinct,
            totals,
            group_counts["team"][0].as_py(),
            num_buckets * num_splits,
            np.int64,
        )

    def propagate_frequencies(
        group_counts: pa.Table, frequencies: pa.Table
    ) -> pa.Table:
        return _build_frequency_table(
            group_counts,
            _flatten_lists(frequencies.sort_by("bucket")["levels"])[
                _sum_shingle_counts(group_counts)[2]
            ],
        )

    num_groups = math.ceil(num_origins / FAN_OUT)
    num_splits = min(num_groups, FAN_OUT)
    by_group = partial_counts.withColumn("team", F.col("origin") % num_groups).groupBy(
        "bucket", "team"
    )
    group_frequencies = _compute_frequencies(
        by_group.applyInArrow(pre_aggregate_group, partial_counts.schema),
        num_groups,
        num_buckets * num_splits,
    )
    by_parent_bucket = group_frequencies.withColumn(
        "whole", F.expr(f"bucket div {num_splits}")
    ).groupBy("whole", "origin")
    return by_group.cogroup(by_parent_bucket).applyInArrow(
        propagate_frequencies, _FREQUENCIES_SCHEMA
    )


def _order_block(
    docs: pa.Table, frequencies: pa.Table, width: int, threshold: Fraction
) -> pa.Table:
    distinct, text_indices, shingle_indices = _extract_shingles(docs["text"], width)
    levels = _flatten_lists(frequencies.sort_by("bucket")["levels"])
    sizes = np.bincount(text_indices, minlength=len(docs))

    is_shared = levels[shingle_indices] > 0
    shared_counts = np.bincount(text_indices[is_shared], minlength=len(docs))
    shared_counts[sizes - shared_counts >= prefix_lengths(sizes, threshold)] = 0
    is_candidate = is_shared & (shared_counts[text_indices] > 0)
    text_indices = text_indices[is_candidate]
    shingle_indices = shingle_indices[is_candidate]
    sorted_keys = np.sort(
        text_indices << 39
        | levels[shingle_indices].astype(np.int64) << 32
        | shingle_indices
    )
    shingles = distinct[sorted_keys & 0xFFFFFFFF].view(np.int64)
    offsets = counts_to_offsets(shared_counts)

    # A set containing a unique shingle has no exact duplicate, so its row key can be its digest.
    digests = [
        key if count else None
        for key, count in zip(docs["key"].to_pylist(), shared_counts)
    ]
    for row in np.flatnonzero((shared_counts == sizes) & (sizes > 0)):
        digests[row] = xxh3_128_digest(shingles[offsets[row] : offsets[row + 1]])
    return pa.table(
        {
            "id": docs["id"],
            "key": docs["key"],
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "shingles": to_list_array(shingles, offsets),
        }
    )


def _order_shingles(
    docs: DataFrame, num_blocks: int, width: int, threshold: Fraction
) -> DataFrame:
    # Unless buckets are split again, shingles with the same bucket and low 32 bits can share a count.
    # Collisions inflate a few frequencies equally in every block, so the ordering stays consistent.
    num_buckets = min(num_blocks, FAN_OUT)
    dtype, sql_type = (np.int32, "int") if num_blocks <= FAN_OUT else (np.int64, "long")

    def count_shingles(block: pa.Table) -> pa.Table:
        distinct, _, shingle_indices = _extract_shingles(block["text"], width)
        return _pack_shingle_counts(
            distinct,
            np.bincount(shingle_indices),
            block["block"][0].as_py(),
            num_buckets,
            dtype,
        )

    by_block = docs.withColumn(
        "block", F.pmod(F.xxhash64("key"), F.lit(num_blocks))
    ).groupBy("block")
    counts_schema = (
        f"bucket long, origin long, shingles array<{sql_type}>, counts array<int>"
    )
    frequencies = _compute_frequencies(
        by_block.applyInArrow(count_shingles, counts_schema), num_blocks, num_buckets
    )
    id_type = docs.schema["id"].dataType.simpleString()
    return by_block.cogroup(frequencies.groupBy("origin")).applyInArrow(
        lambda block, block_frequencies: _order_block(
            block, block_frequencies, width, threshold
        ),
        f"id {id_type}, key binary, size long, digest binary, shingles array<long>",
    )


def build_shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction, workspace: Workspace
) -> DataFrame:
    """Convert (id, key, text) rows to shingle sets with columns (id, key, size, digest, shingles).

    Shingles unique to one row sort first and cannot match, so they count towards `size` but are
    omitted from `shingles`. A set whose prefix contains only such shingles cannot be similar to any
    other, so its `shingles` is empty and its `digest` is null.
    """
    estimated_size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)
    total_bytes, has_unique_ids = docs.agg(
        estimated_size, F.count("*") == F.count_distinct("id")
    ).first()
    # Every block writes to every hash range, so more blocks than memory requires would fragment the counts.
    num_blocks = math.ceil((total_bytes or 1) / BLOCK_BYTES)
    if has_unique_ids:
        return workspace.store(_order_shingles(docs, num_blocks, width, threshold))

    # Duplicates of a row would all skew one block. Two copies suffice to mark its shingles as shared.
    copy_numbers = F.explode(F.sequence(F.lit(1), F.least("count", F.lit(2))))
    capped_docs = (
        docs.groupBy(docs.columns)
        .count()
        .withColumn("count", copy_numbers)
        .drop("count")
    )
    shingle_sets = workspace.store(
        _order_shingles(capped_docs, num_blocks, width, threshold).dropDuplicates(
            ["key"]
        )
    )
    return workspace.store(
        salted_join(workspace.store(docs.select("key")), shingle_sets, "key")
    )
