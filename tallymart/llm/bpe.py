"""Byte-level BPE encoding and decoding with a ranked vocabulary. Requires no shuffle.

Only the vocabulary is broadcast. Each Python worker lazily compiles it into a transducer, which is
bounded in size and cached across tasks.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.llm.arrays import chunks, to_list_array, counts_to_offsets
from tallymart.llm.expressions import with_struct_fields
from tallymart.llm.transducer import ID_TYPE, MergeTransducer, StreamDecoder

# Pre-tokenization pattern: splits text into contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CACHED_PIECES = 300_000
_MAX_CACHED_PIECE_LENGTH = 64
_IDS_PER_CHUNK = 4096


def read_ranks(path: str) -> dict[bytes, int]:
    """Load a vocabulary from a `.tiktoken` file with one Base64 token and its rank per line."""
    with open(path, "rb") as vocab_file:
        pairs = (line.split() for line in vocab_file if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in pairs}


class _PieceCache(dict):
    """Bounded cache of encoded pieces. Most words recur, so this avoids re-encoding them."""

    def __init__(self, transducer: MergeTransducer):
        super().__init__()
        self._transducer = transducer

    def __missing__(self, piece: str) -> bytes:
        packed = self._transducer.encode(piece.encode())
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = packed
        return packed


class _Codec:
    """Encodes and decodes one text at a time."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str):
        self._split = regex.compile(pattern).findall
        self._pieces = _PieceCache(MergeTransducer(ranks))
        self._decoder = StreamDecoder(ranks)

    def encode(self, text: bytes | None) -> bytes:
        pieces = self._split((text or b"").decode(errors="replace"))
        return b"".join(map(self._pieces.__getitem__, pieces))

    def decode(self, ids: np.ndarray) -> str:
        id_chunks = (
            ids[i : i + _IDS_PER_CHUNK] for i in range(0, len(ids), _IDS_PER_CHUNK)
        )
        return "".join(map(self._decoder.feed, id_chunks)) + self._decoder.finish()


def _broadcast_vocabulary(
    df: DataFrame, ranks: Mapping[bytes, int], pattern: str
) -> Broadcast:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    if regex.compile(pattern).groups:
        raise ValueError("the split pattern must not have capturing groups")
    return df.sparkSession.sparkContext.broadcast(
        {"ranks": dict(ranks), "pattern": pattern}
    )


def _get_codec(vocab_bc: Broadcast) -> _Codec:
    """Return this worker's codec, cached in the broadcast value so they share a lifetime."""
    state = vocab_bc.value
    if "codec" not in state:
        state["codec"] = _Codec(state["ranks"], state["pattern"])
    return state["codec"]


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    *,
    text_column: str = "text",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add a `token_ids` integer array column, encoding each match of `pattern` independently.

    Special tokens are treated as ordinary text. Null and empty texts produce empty arrays, and
    neither texts nor pieces are truncated. Merges of equal rank are applied leftmost first.
    Duplicate rows are preserved. An existing `token_ids` column is replaced.
    """
    vocab_bc = _broadcast_vocabulary(docs, ranks, pattern)

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in chunks(batches):
            packed = list(map(_get_codec(vocab_bc).encode, texts.to_pylist()))
            offsets = counts_to_offsets(
                [len(ids) // ID_TYPE.itemsize for ids in packed]
            )
            yield to_list_array(
                np.frombuffer(b"".join(packed), ID_TYPE).astype(np.int32), offsets
            )

    return docs.withColumn("token_ids", encode_udf(F.col(text_column).cast("binary")))


def decode(
    df: DataFrame, ranks: Mapping[bytes, int], *, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ID arrays into a `decoded` column, replacing it if it already exists.

    Null and empty arrays decode to the empty string. Null or unknown IDs and invalid UTF-8 bytes
    are replaced with U+FFFD.
    """
    vocab_bc = _broadcast_vocabulary(df, ranks, SPLIT_PATTERN)

    @F.arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        texts = (
            _get_codec(vocab_bc).decode(ids[start:end])
            for start, end in zip(offsets, offsets[1:])
        )
        return pa.array(texts, pa.string())

    return df.withColumn(
        "decoded", decode_udf(F.col(ids_column).try_cast("array<int>"))
    )


def round_trip(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    *,
    text_column: str = "text",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Encode and decode in a single pass so callers can verify that a vocabulary is lossless.

    Adds or replaces `n_tokens`, `packed_ids` (little-endian uint32, as stored in training files)
    and `decoded`. Edge cases are handled as in `encode`.
    """
    vocab_bc = _broadcast_vocabulary(docs, ranks, pattern)

    @F.arrow_udf("n_tokens long, packed_ids binary, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _get_codec(vocab_bc)
        for texts in chunks(batches):
            packed = list(map(codec.encode, texts.to_pylist()))
            ids = [np.frombuffer(buffer, ID_TYPE) for buffer in packed]
            yield pa.record_batch(
                {
                    "n_tokens": pa.array(map(len, ids), pa.int64()),
                    "packed_ids": pa.array(packed, pa.binary()),
                    "decoded": pa.array(map(codec.decode, ids), pa.string()),
                }
            ).to_struct_array()

    return with_struct_fields(docs, round_trip_udf(F.col(text_column).cast("binary")))
