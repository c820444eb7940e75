"""State machines for byte-level BPE: encoding bytes to token ids and decoding token ids to text."""

from __future__ import annotations

import struct
from collections.abc import Mapping
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from tallymart.llm.arrays import flatten_bytes

ID_TYPE = np.dtype("<u4")

_NO_RANK = 1 << 32
_REPLACEMENT = "\ufffd".encode()


def merge(piece: bytes, ranks: Mapping[bytes, int]) -> tuple[bytes, ...]:
    """Tokenize `piece` by merging adjacent pairs, lowest rank first and leftmost on ties."""
    parts = [piece[pos : pos + 1] for pos in range(len(piece))]
    pair_ranks = [
        ranks.get(piece[pos : pos + 2], _NO_RANK) for pos in range(len(piece) - 1)
    ]
    while pair_ranks and (min_rank := min(pair_ranks)) != _NO_RANK:
        pos = pair_ranks.index(min_rank)
        parts[pos] += parts.pop(pos + 1)
        del pair_ranks[pos]
        if pos:
            pair_ranks[pos - 1] = ranks.get(parts[pos - 1] + parts[pos], _NO_RANK)
        if pos < len(pair_ranks):
            pair_ranks[pos] = ranks.get(parts[pos] + parts[pos + 1], _NO_RANK)
    return tuple(parts)


class MergeTransducer:
    """A deterministic transducer from bytes to token ids, with lazily built states.

    A state is the bytes read but not yet emitted. The current token may start at any offset where
    the remaining bytes are a token prefix. No merge crosses a token boundary, so each candidate
    start determines the tokens before it, and a transition emits the leading tokens common to all
    candidates. The lookahead is therefore bounded by the vocabulary, not by the input.

    To bound memory, the caches are cleared and rebuilt once they hold `most_steps` transitions.
    """

    def __init__(self, ranks: Mapping[bytes, int], most_steps: int = 400_000):
        self._ranks = ranks
        self._sizes = {rank: len(token) for token, rank in ranks.items()}
        self._most_steps = most_steps
        self._unfinished = {
            token[:size] for token in ranks for size in range(len(token))
        }
        self._steps: dict[bytes, tuple[bytes, bytes]] = {}
        self._endings: dict[bytes, bytes] = {}

    def encode(self, piece: bytes) -> bytes:
        """Encode `piece` as packed token ids. A piece in the vocabulary encodes as that one token."""
        if piece in self._ranks:
            return struct.pack("<I", self._ranks[piece])
        get_cached_transition = self._steps.get
        state = b""
        output = []
        for pos in range(len(piece)):
            buffer = state + piece[pos : pos + 1]
            state, emitted = get_cached_transition(buffer) or self.step(buffer)
            output.append(emitted)
        return b"".join(output) + self._ending(state)

    def step(self, buffer: bytes) -> tuple[bytes, bytes]:
        """Return the next state and the packed ids to emit, given a state plus one input byte."""
        if len(self._steps) >= self._most_steps:
            self._steps.clear()
            self._endings.clear()
        candidate_starts = (
            pos for pos in range(len(buffer) + 1) if buffer[pos:] in self._unfinished
        )
        shared_prefix = commonprefix(
            [self._ending(buffer[:pos]) for pos in candidate_starts]
        )
        num_tokens = len(shared_prefix) // ID_TYPE.itemsize
        consumed = sum(
            self._sizes[token_id]
            for token_id in struct.unpack_from(f"<{num_tokens}I", shared_prefix)
        )
        self._steps[buffer] = transition = (
            buffer[consumed:],
            shared_prefix[: num_tokens * ID_TYPE.itemsize],
        )
        return transition

    def _ending(self, state: bytes) -> bytes:
        """Return the packed ids that `state` emits if it ends on a token boundary."""
        if (packed := self._endings.get(state)) is None:
            ids = [self._ranks[token] for token in merge(state, self._ranks)]
            self._endings[state] = packed = struct.pack(f"<{len(ids)}I", *ids)
        return packed


def _remaining_utf8_bytes(remaining: int, byte: int) -> int:
    """Return the number of UTF-8 continuation bytes still expected after `byte`."""
    if byte < 0x80 or byte > 0xF4:
        return 0
    if byte < 0xC0:
        return max(remaining - 1, 0)
    return 1 if byte < 0xE0 else 2 if byte < 0xF0 else 3


class StreamDecoder:
    """Incrementally decodes token ids to text, buffering characters that are split across tokens.

    Unknown ids and invalid UTF-8 are replaced with U+FFFD.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens = [_REPLACEMENT] * (max(ranks.values()) + 2)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._tokens = pa.array(tokens, pa.large_binary())
        self._held = b""

    def feed(self, ids: np.ndarray) -> str:
        """Decode the next token ids and return the characters they complete."""
        clamped_ids = np.minimum(ids.astype(ID_TYPE, copy=False), len(self._tokens) - 1)
        data = self._held + flatten_bytes(self._tokens.take(clamped_ids))[0].tobytes()
        # A UTF-8 character is at most four bytes, so the last three determine the state.
        remaining, char_start = 0, len(data)
        for pos in range(max(len(data) - 3, 0), len(data)):
            remaining = _remaining_utf8_bytes(remaining, data[pos])
            char_start = pos if data[pos] >= 0xC0 else char_start
        complete_length = char_start if remaining else len(data)
        self._held = data[complete_length:]
        return data[:complete_length].decode(errors="replace")

    def finish(self) -> str:
        """Flush any buffered bytes and reset the decoder for the next stream."""
        pending, self._held = self._held, b""
        return pending.decode(errors="replace")
