"""Minimizer-based text segmentation that always gives identical windows the same key.

A window is any `length` consecutive bytes. Its anchor (minimizer) is the position in it whose next
eight bytes have the lowest hash, and its key is a hash of the bytes around the anchor, so both
depend only on the window's content. Adjacent windows usually share a key, and each such run forms a
segment. Every window belongs to exactly one segment, so partitioning by key never loses a match.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tallymart.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    flatten_bytes,
    concat_ranges,
    run_start_mask,
    chunk_slices,
)

_SEGMENTS_SCHEMA = """
    owner binary, start int, size int, key long, digest binary, copies long, anchors int,
    is_surplus boolean
"""
_CHUNK_BYTES = 1 << 17
# In periodic text a run of one key is unbounded, so split it after about this many windows.
_MAX_RUN_LENGTH = 2048
_MAX_SEEN_SEGMENTS = 500_000


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _merge_surplus_segments(
    segments: pa.RecordBatch, digest_counts: Counter[bytes]
) -> pa.RecordBatch:
    """Flag segments already seen twice as surplus, and merge adjacent surplus segments."""
    if len(digest_counts) > _MAX_SEEN_SEGMENTS:
        digest_counts.clear()
    is_surplus = np.zeros(len(segments), bool)
    for row, digest in enumerate(segments["digest"].to_pylist()):
        digest_counts[digest] += 1
        is_surplus[row] = digest_counts[digest] > 2
    starts = segments["start"].to_numpy()
    is_run_start = (starts == 0) | ~is_surplus | run_start_mask(is_surplus)
    ends = (starts + segments["size"].to_numpy())[np.roll(is_run_start, -1)]
    columns = dict(zip(segments.column_names, segments.filter(is_run_start).columns))
    updated_columns = {
        "size": ends - starts[is_run_start],
        "is_surplus": is_surplus[is_run_start],
    }
    return pa.record_batch(columns | updated_columns)


@dataclass(frozen=True)
class Segmenter:
    """Splits texts into segments made of `length`-byte windows.

    Without a `stride`, texts are split by anchor. With one, segments are subdivided into runs of at
    most that many windows, which share more bytes and therefore have more selective keys. At
    stride 1 the key is a hash of the whole window.
    """

    length: int
    stride: int | None = None

    @property
    def _anchor_places(self) -> int:
        """Number of candidate anchor positions, leaving about a sixth of the window for the key."""
        return self.length - max(self.length // 6, 8) + 1

    def finer(self) -> Segmenter | None:
        """Return a finer-grained segmenter for skewed keys, or None if the stride is already 1."""
        if self.stride == 1:
            return None
        return Segmenter(
            self.length, 1 if self.stride else math.isqrt(self._anchor_places)
        )

    def cut(self, texts: DataFrame) -> DataFrame:
        """Return segment metadata for (owner, data, copies) rows, without the segment bytes.

        A segment's `digest` identifies its key and bytes. Only a segment with multiple `anchors`
        can contain an internal repeat. Every text must be at least one window long.

        Subdividing the boundaries of a common passage produces many identical segments, so a task
        emits only two of each. The rest are already known to be duplicates, and are merged into one
        row per run with `is_surplus` set.
        """
        return texts.select("owner", "data", "copies").mapInArrow(
            self._cut, _SEGMENTS_SCHEMA
        )

    def _cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest_counts: Counter[bytes] = Counter()
        for batch in batches:
            for chunk in chunk_slices(flatten_bytes(batch["data"])[1], _CHUNK_BYTES):
                segments = self._segments(batch[chunk])
                yield (
                    _merge_surplus_segments(segments, digest_counts)
                    if self.stride
                    else segments
                )

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Return the anchor of the window starting at each offset, taking the leftmost on ties."""
        position_mask = np.uint64(0xFFFFFFFF)
        hashes = (
            sliding_uint64(data) + GOLDEN_RATIO_64
        ) * GOLDEN_RATIO_64 & ~position_mask
        hashes |= np.arange(len(data), dtype=np.uint64)
        return (_sliding_minimum(hashes, self._anchor_places) & position_mask).view(
            np.int64
        )

    def _segments(self, texts: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = flatten_bytes(texts["data"])
        windows = concat_ranges(offsets[:-1], np.diff(offsets) - self.length + 1)
        anchors = self._anchors(data)[windows]
        stride = self.stride or self._anchor_places
        is_run_start = run_start_mask(anchors)
        if self.stride:
            is_run_start |= run_start_mask((anchors - windows) // stride)
        run_starts = np.flatnonzero(is_run_start)
        starts, anchors = windows[run_starts], anchors[run_starts]

        # The key hashes the bytes shared by all windows whose anchor offset is in the same stride.
        lookbacks = (anchors - starts) // stride * stride
        key_length = self.length - stride + 1
        view = memoryview(data)
        starts_and_seeds = zip((anchors - lookbacks).tolist(), lookbacks.tolist())
        hashes = (
            xxh3_64_intdigest(view[pos : pos + key_length], seed)
            for pos, seed in starts_and_seeds
        )
        keys = np.fromiter(hashes, np.uint64)

        text_indices = np.searchsorted(offsets, starts, "right") - 1
        offset_buckets = (starts - offsets[text_indices]) // _MAX_RUN_LENGTH
        is_segment_start = (
            run_start_mask(keys)
            | run_start_mask(text_indices)
            | run_start_mask(offset_buckets)
        )
        starts, keys, text_indices = (
            starts[is_segment_start],
            keys[is_segment_start],
            text_indices[is_segment_start],
        )
        sizes = (
            np.diff(run_starts[is_segment_start], append=len(windows)) + self.length - 1
        )
        digests = [
            xxh3_128_digest(view[start : start + size], key)
            for start, size, key in zip(starts.tolist(), sizes.tolist(), keys.tolist())
        ]
        return pa.record_batch(
            {
                "owner": texts["owner"].take(text_indices),
                "start": (starts - offsets[text_indices]).astype(np.int32),
                "size": sizes.astype(np.int32),
                "key": keys.view(np.int64),
                "digest": pa.array(digests, pa.binary()),
                "copies": texts["copies"].take(text_indices),
                "anchors": np.diff(
                    np.flatnonzero(is_segment_start), append=len(is_segment_start)
                ).astype(np.int32),
                "is_surplus": np.zeros(len(text_indices), bool),
            }
        )
