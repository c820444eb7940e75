"""Detect benchmark contamination in training documents by word-level approximate matching.

An item that allows k edits is split into k + 1 segments. By the pigeonhole principle, any match
contains at least one segment unchanged. Documents are scanned for these segments, and each hit is
verified with the bit-parallel edit distance of Myers, "A Fast Bit-Vector Algorithm for Approximate
String Matching Based on Dynamic Programming" (1999). The corpus is never shuffled.

Any split into k + 1 segments is valid, so boundaries are chosen to distribute non-boilerplate words
evenly. A segment consisting only of boilerplate, such as a shared instruction, would make every
document containing it a candidate for all the items that share it.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tallymart.llm.arrays import (
    chunks,
    to_list_array,
    counts_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from tallymart.llm.expressions import null_to_empty
from tallymart.llm.words import HashedWords, normalise_texts, tokenize_alphanumeric
from tallymart.session import materialize

# Longer segments are indexed by a seed n-gram of this size, which any exact match also contains.
_SEED_WORDS = 8
# Minimum segment length for uneven splits, since shorter segments match by chance.
_MIN_PIECE_WORDS = 3
# An n-gram of this size is boilerplate if it occurs more than this many times in the benchmark.
_PHRASE_WORDS, _STOCK_COUNT = 4, 16
_FILTER_SHIFT = np.uint64(40)


def least_edits(pattern: Sequence[int], text: Iterable[int]) -> int:
    """Return the minimum Levenshtein distance between `pattern` and any substring of `text`."""
    symbol_masks: dict[int, int] = {}
    for pos, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << pos
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos, vert_neg = full_mask, 0
    distance = min_distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos) & full_mask
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit) - (horiz_neg >> last_bit)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return min_distance


def _stock_phrase_mask(words: HashedWords) -> np.ndarray:
    """Return a mask of the words that belong to a boilerplate n-gram."""
    ngrams = words.grams(range(_PHRASE_WORDS))
    _, inverse, counts = np.unique(ngrams, return_inverse=True, return_counts=True)
    is_phrase_start = (counts[inverse] > _STOCK_COUNT) & (
        words.remaining() >= _PHRASE_WORDS
    )
    return np.any(
        [np.roll(is_phrase_start, shift) for shift in range(_PHRASE_WORDS)], axis=0
    )


def _select_seeds(
    words: HashedWords, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split item i into `counts[i]` segments and return each seed's offset in `words` and width."""
    item_idx = offsets_to_parent_indices(counts_to_offsets(counts))
    segment_idx = concat_ranges(0, counts)
    low = words.offsets[item_idx]
    high = words.offsets[item_idx + 1]
    n_segments = counts[item_idx]
    is_boilerplate = _stock_phrase_mask(words)
    # Boilerplate has negligible weight, so it only drives the split if an item has no other words.
    cum_weights = counts_to_offsets(np.where(is_boilerplate, 1, 1024))
    targets = (
        cum_weights[low]
        + (cum_weights[high] - cum_weights[low]) * segment_idx // n_segments
    )
    ideal_starts = np.searchsorted(cum_weights, targets, "right") - 1

    min_length = np.minimum((high - low) // n_segments, _MIN_PIECE_WORDS)
    base_starts = (ideal_starts - segment_idx * min_length).clip(
        low, high - n_segments * min_length
    )
    starts = np.maximum.accumulate(base_starts) + segment_idx * min_length
    ends = np.where(segment_idx + 1 == n_segments, high, np.roll(starts, -1))

    widths = np.minimum(ends - starts, _SEED_WORDS)
    content_pos = np.append(np.flatnonzero(~is_boilerplate), len(is_boilerplate))
    return (
        np.minimum(content_pos[np.searchsorted(content_pos, starts)], ends - widths),
        widths,
    )


def _build_index(items: pa.Table, error_rate: float) -> dict:
    """Build an index of the items' word hashes and edit budgets, with seeds sorted by hash."""
    words = tokenize_alphanumeric(normalise_texts(items["text"].combine_chunks()))
    word_counts = np.diff(words.offsets)
    max_edits = np.floor(word_counts * error_rate + 1e-9).astype(np.int64)
    segment_counts = np.minimum(max_edits + 1, word_counts)
    item_idx = offsets_to_parent_indices(counts_to_offsets(segment_counts))
    starts, widths = _select_seeds(words, segment_counts)
    seeds = np.zeros(len(item_idx), np.uint64)
    for width in np.unique(widths):
        width_mask = widths == width
        seeds[width_mask] = words.grams(range(width))[starts[width_mask]]
    seed_filter = np.zeros(1 << 64 - int(_FILTER_SHIFT), bool)
    seed_filter[seeds >> _FILTER_SHIFT] = True
    order = np.argsort(seeds)
    return {
        "ids": items["item_id"].combine_chunks(),
        "words": words.hashes,
        "offsets": words.offsets,
        "budgets": max_edits,
        "widths": np.unique(widths),
        "may_be_seed": seed_filter,
        "seeds": seeds[order],
        "seed_items": item_idx[order],
        "seed_starts": (starts - words.offsets[item_idx])[order],
    }


def _find_candidate_starts(
    words: HashedWords, index: dict
) -> dict[tuple[int, int], set[int]]:
    """Map each (document, item) pair sharing a seed to its candidate starts, assuming no edits."""
    candidates = defaultdict(set)
    for width in index["widths"]:
        ngrams = words.grams(range(width))
        pos = np.flatnonzero(
            index["may_be_seed"][(ngrams >> _FILTER_SHIFT).view(np.int64)]
        )
        low, high = (
            np.searchsorted(index["seeds"], ngrams[pos], side)
            for side in ("left", "right")
        )
        pos, seed_indices = np.repeat(pos, high - low), concat_ranges(low, high - low)
        doc_indices = np.searchsorted(words.offsets, pos, "right") - 1
        hits = (
            doc_indices,
            index["seed_items"][seed_indices],
            pos - index["seed_starts"][seed_indices],
        )
        for doc_idx, item_idx, start in zip(*(column.tolist() for column in hits)):
            candidates[doc_idx, item_idx].add(start)
    return candidates


def _merge_candidate_windows(
    starts: Iterable[int], size: int, max_edits: int
) -> list[list[int]]:
    """Build a search window around each candidate start and merge overlapping windows."""
    windows: list[list[int]] = []
    for start in sorted(starts):
        if not windows or start - max_edits > windows[-1][1]:
            windows.append([max(start - max_edits, 0), 0])
        windows[-1][1] = start + size + max_edits
    return windows


def _matches(texts: pa.Array, index: dict) -> pa.Array:
    words = tokenize_alphanumeric(normalise_texts(texts))
    matches = []
    for (doc_idx, item_idx), starts in sorted(
        _find_candidate_starts(words, index).items()
    ):
        doc_start, max_edits = words.offsets[doc_idx], index["budgets"][item_idx]
        doc_words = words.hashes[doc_start : words.offsets[doc_idx + 1]]
        pattern = index["words"][
            index["offsets"][item_idx] : index["offsets"][item_idx + 1]
        ].tolist()
        windows = _merge_candidate_windows(
            (start - doc_start for start in starts), len(pattern), max_edits
        )
        edits = min(
            least_edits(pattern, doc_words[low:high].tolist()) for low, high in windows
        )
        if edits <= max_edits:
            matches.append((doc_idx, item_idx, edits))
    rows, items, edits = np.array(matches, np.int64).reshape(-1, 3).T
    leaks = pa.record_batch(
        {"item_id": index["ids"].take(items), "edits": edits.astype(np.int32)}
    )
    return to_list_array(
        leaks.to_struct_array(), np.searchsorted(rows, np.arange(len(texts) + 1))
    )


def _find_leaks(text: Column, items: DataFrame, error_rate: float) -> Column:
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    index_bc = items.sparkSession.sparkContext.broadcast(
        _build_index(items.toArrow(), error_rate)
    )
    leak_schema = (
        StructType()
        .add("item_id", items.schema["item_id"].dataType)
        .add("edits", "integer")
    )

    @F.arrow_udf(ArrayType(leak_schema))
    def find_leaks_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (_matches(texts, index_bc.value) for texts in chunks(batches))

    return find_leaks_udf(text)


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    items = benchmark.select("item_id", null_to_empty("text").alias("text")).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    return [items.where(block_id == i) for i in range(n_blocks)]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    error_rate: float = 0.2,
    text_column: str = "text",
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Add `leaks`, a sorted array of (item_id, edits) for the benchmark items found in each text.

    `benchmark` must have `item_id` and `text` columns. An item matches if its word-level edit
    distance to some span of the text is at most `error_rate` times its word count, rounded down.
    Case, punctuation and whitespace are ignored. The benchmark's size is checked before its index
    is broadcast. If it exceeds `block_bytes`, it is split into blocks, each requiring a separate
    pass over the documents.

    Texts and items that are null or contain no words never match. Short items have an edit budget
    of zero and must match exactly. Texts are never truncated. Benchmark items are deduplicated,
    while duplicate documents each get their own result. An empty benchmark produces empty arrays.
    An existing `leaks` column is replaced; all other columns are preserved.
    """
    first_block, *remaining_blocks = _split_benchmark(benchmark, block_bytes)
    docs = docs.withColumn(
        "leaks", _find_leaks(F.col(text_column), first_block, error_rate)
    )
    for items in remaining_blocks:
        block_leaks = _find_leaks(F.col(text_column), items, error_rate)
        docs = materialize(docs).withColumn("leaks", F.concat("leaks", block_leaks))
    return docs.withColumn("leaks", F.sort_array("leaks"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    error_rate: float = 0.2,
    text_column: str = "text",
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Drop the documents that `find_contamination` would flag, leaving other rows unchanged."""
    for block_idx, items in enumerate(_split_benchmark(benchmark, block_bytes)):
        is_clean = F.size(_find_leaks(F.col(text_column), items, error_rate)) == 0
        docs = (materialize(docs) if block_idx else docs).where(is_clean)
    return docs
