"""A static range asymmetric numeral system for token ids, many lanes at a time.

All blocks share one frequency table. A block's ids are dealt in turn to LANES
interleaved coders, which numpy steps together. Every CHECKPOINT steps the
block records all coder states and the place in its words, so that a reader
may start there, and each stretch has its own checksum.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np

LANES = 1024
CHECKPOINT = 256
SCALE = 18  # frequencies sum to 2**SCALE
_LOW = np.uint64(1 << 31)
_HEAD = struct.Struct("<4sQI")  # mark, number of ids, number of checkpoints
_POINT = struct.Struct("<QI")  # words before the stretch, checksum of its ids


class FrequencyTable:
    """Frequencies of all ids, scaled so that every id that occurs keeps a share."""

    def __init__(self, counts: np.ndarray):
        total, used = 1 << SCALE, counts > 0
        share = np.where(used, np.maximum(1, counts / max(1, counts.sum()) * total), 0).astype(np.int64)
        while (excess := int(share.sum()) - total) > 0:  # taken from the largest shares, in proportion
            spare = np.maximum(share - 1, 0)
            cut = np.minimum(spare, np.ceil(spare * (excess / spare.sum())).astype(np.int64))
            over = np.cumsum(cut)
            share -= np.where(over <= excess, cut, np.maximum(0, cut - (over - excess)))
        share[np.argmax(share)] += total - int(share.sum())
        self.frequency = share.astype(np.uint64)
        self.before = (np.cumsum(share) - share).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(share), dtype=np.uint32), share)


def encode_block(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """The ids as one block that can be decoded by itself."""
    steps = -(-len(ids) // LANES)
    states, words, points, n_words = np.full(LANES, _LOW, np.uint64), [], [], 0
    scale, high = np.uint64(SCALE), np.uint64(63 - SCALE)
    for step in range(steps - 1, -1, -1):  # coders run backwards, so that decoding runs forwards
        own = ids[step * LANES:(step + 1) * LANES]
        state, frequency = states[:len(own)], table.frequency[own]
        full = state >= frequency << high
        words.append(state[full].astype(np.uint32)[::-1])
        n_words += len(words[-1])
        state = np.where(full, state >> np.uint64(32), state)
        whole = state // frequency
        states[:len(own)] = (whole << scale) + (state - whole * frequency) + table.before[own]
        if step % CHECKPOINT == 0:
            stretch = ids[step * LANES:(step + CHECKPOINT) * LANES]
            points.append((n_words, zlib.crc32(stretch.astype("<u4").tobytes()), states.tobytes()))
    head = _HEAD.pack(b"RANS", len(ids), len(points))
    marks = b"".join(_POINT.pack(n_words - behind, check) + held for behind, check, held in reversed(points))
    body = np.concatenate(words or [np.zeros(0, np.uint32)])[::-1]
    return head + marks + body.astype("<u4").tobytes()


def stretches(block: bytes, table: FrequencyTable, first: int = 0) -> Iterator[np.ndarray]:
    """The ids of a block from its checkpoint ``first`` on, stretch by stretch; raises ValueError if damaged."""
    mark, n_ids, n_points = _HEAD.unpack_from(block)
    if mark != b"RANS":
        raise ValueError("not a block of token ids")
    size = _POINT.size + 8 * LANES
    words = np.frombuffer(block, "<u4", offset=_HEAD.size + n_points * size).astype(np.uint64)
    mask, scale = np.uint64((1 << SCALE) - 1), np.uint64(SCALE)
    for point in range(first, n_points):
        offset = _HEAD.size + point * size
        at, check = _POINT.unpack_from(block, offset)
        states = np.frombuffer(block, "<u8", LANES, offset + _POINT.size).copy()
        begin, end = point * CHECKPOINT * LANES, min(n_ids, (point + 1) * CHECKPOINT * LANES)
        ids = np.empty(end - begin, np.uint32)
        for start in range(0, end - begin, LANES):
            own = ids[start:start + LANES]
            state = states[:len(own)]
            slot = state & mask
            own[:] = symbol = table.symbol[slot]
            state = table.frequency[symbol] * (state >> scale) + slot - table.before[symbol]
            low = np.flatnonzero(state < _LOW)
            state[low] = state[low] << np.uint64(32) | words[at:at + len(low)]
            at += len(low)
            states[:len(own)] = state
        if zlib.crc32(ids.tobytes()) != check:
            raise ValueError(f"checksum of stretch {point} differs")
        yield ids


def decode_block(block: bytes, table: FrequencyTable) -> np.ndarray:
    """All ids of a block."""
    return np.concatenate([np.zeros(0, np.uint32), *stretches(block, table)])
