"""NumPy and Arrow helpers for working on many texts or lists at once inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where lists of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element of lists laid end to end, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """`counts[i]` consecutive numbers from `starts[i]` on, for every i, end to end."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it. The first always does."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def sliding_uint64(data: np.ndarray, order: str = "<") -> np.ndarray:
    """The eight bytes from each position on as one number. Zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{order}u8", padded, strides=(1,))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries end to end, and their offsets. Null is empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """An Arrow column of lists, cut from `values` at `offsets`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def chunk_slices(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut lists into runs of at most `size` elements. A longer list is a run of its own."""
    first = 0
    while first < len(offsets) - 1:
        last = max(
            first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        )
        yield slice(first, last)
        first = last


def chunks(batches: Iterable[pa.Array], size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """The same texts in runs of about `size` bytes, which bounds a task's working memory."""
    for texts in batches:
        for run in chunk_slices(flatten_bytes(texts)[1], size):
            yield texts[run]
