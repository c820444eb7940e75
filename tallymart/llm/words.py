"""Vectorised tokenization of texts into 64-bit word hashes, without a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymart.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    flatten_bytes,
    mix64,
    counts_to_offsets,
    concat_ranges,
)

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_IS_NOT_SPACE = np.array([byte not in b" \t\n\v\f\r" for byte in range(256)])
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_NON_ASCII_SEPARATOR = r"[^\x00-\x7f\p{L}\p{M}\p{N}]"
_UNSPACED_LETTER = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"


class HashedWords(NamedTuple):
    """Word hashes for a batch of texts. Those of text i are `hashes[offsets[i]:offsets[i + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            len(self.hashes)
        )

    def grams(self, shifts: range | tuple[int, ...]) -> np.ndarray:
        """Hash the n-gram at offsets `shifts` from each word, truncated at the end of its text."""
        remaining = self.remaining()
        ngram_hashes = np.zeros_like(self.hashes)
        for shift in shifts:
            ngram_hashes = ngram_hashes * GOLDEN_RATIO_64 + np.roll(
                self.hashes, -shift
            ) * (remaining > shift)
        return mix64(ngram_hashes)


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    chunks = sliding_uint64(data)

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (chunks[positions] & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_chunk_counts = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, tail_chunk_counts)
    byte_offsets = 8 * concat_ranges(1, tail_chunk_counts)
    tail_hashes = hash_chunks(
        starts[span_indices] + byte_offsets, lengths[span_indices] - byte_offsets
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, counts_to_offsets(tail_chunk_counts)[:-1]
    )
    return hashes


def _split(
    texts: pa.Array, is_word_byte: np.ndarray, max_word_bytes: int | None = None
) -> HashedWords:
    data, offsets = flatten_bytes(texts)
    in_word = is_word_byte[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    lengths = np.minimum(ends + 1 - starts, max_word_bytes or len(data))
    return HashedWords(
        _hash_spans(data, starts, lengths), np.searchsorted(starts, offsets)
    )


def tokenize_whitespace(texts: pa.Array) -> HashedWords:
    """Lowercase ASCII letters, split on ASCII whitespace and hash the tokens."""
    return _split(pc.ascii_lower(texts), _IS_NOT_SPACE)


def normalise_texts(texts: pa.Array) -> pa.Array:
    """Case-fold, replace non-ASCII punctuation with spaces and split unspaced scripts by letter."""
    raw = texts.cast(pa.large_binary()).to_pylist()
    casefolded = [(text or b"").decode(errors="replace").casefold() for text in raw]
    cleaned = pc.replace_substring_regex(
        pa.array(casefolded, pa.large_string()), _NON_ASCII_SEPARATOR, " "
    )
    return pc.replace_substring_regex(cleaned, _UNSPACED_LETTER, r" \0 ")


def tokenize_alphanumeric(
    normalised_texts: pa.Array, max_word_bytes: int | None = None
) -> HashedWords:
    """Hash the alphanumeric runs in normalised texts, optionally truncated to `max_word_bytes`."""
    return _split(normalised_texts, _IS_WORD_BYTE, max_word_bytes)
