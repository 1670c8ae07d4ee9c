"""A context-mixing range coder for token ids.

Ids are coded in blocks.  Each block starts with an empty model and carries a
checksum, so it can be decoded alone.  For every id three models make a
prediction: the id that last followed the two ids before it, the one that last
followed the id before it, and the frequencies of single ids in the segment.
How far the first two are trusted is learned on the way; together they cut the
coder's range.

All blocks of a segment advance together, one id at a time, as NumPy vectors.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Sequence

import numpy as np

MAGIC = b"TIDS2"
BLOCK = 4096

_SCALE = 20  # bits of the frequencies of single ids, and of the contexts' parts
_SLOTS = 12  # bits of a context's place in a block's tables
_U = np.uint64
_WORD, _ALL = _U(32), _U(0xFFFFFFFFFFFFFFFF)
_SHORT = _U(1 << 32)  # a range below this takes in another word
#: A context's part of the range, of 2^20, and how fast it follows hits and misses.
_MOST, _LEAST, _PACE = np.int64(7 << 16), np.int64(1 << 10), 4


class _Contexts:
    """The id last seen after each context, by block, and the trust in such
    predictions.  Row 0 is for the two ids before, row 1 for the one before."""

    def __init__(self, blocks: int):
        self.seen = np.zeros(2 * blocks << _SLOTS, np.int32)
        self.trust = np.full((2, blocks), _MOST >> 2)
        self.slots = (np.arange(2 * blocks) << _SLOTS).reshape(2, -1)
        self.at, self.older = self.slots.copy(), np.zeros(blocks, np.int64)

    def cut(self, span: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The predicted ids, and where the range's part for the first and for
        both of them ends."""
        guess = self.seen.take(self.at)
        parts = self.trust.view(_U) * (span >> _U(_SCALE))
        return guess, parts[0], parts[0] + parts[1]

    def learn(self, ids: np.ndarray, hit: np.ndarray) -> None:
        self.trust += (hit * _MOST + _LEAST - self.trust) >> _PACE
        self.seen[self.at[0]] = ids
        self.seen[self.at[1]] = ids
        own = ids * np.int64(0x9E3779B1)
        np.add(own, self.older, out=self.at[0])
        self.at[1] = own
        self.at >>= 15
        self.at &= (1 << _SLOTS) - 1
        self.at += self.slots
        self.older = own * 5


def _frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids, frequencies over 0 that add up to 2^20, and the place
    of each id among the distinct ones."""
    counts = np.bincount(ids)
    names = np.flatnonzero(counts)
    place = np.zeros(len(counts), np.int32)
    place[names] = np.arange(len(names))
    counts = counts[names]
    parts = 1 + counts * ((1 << _SCALE) - len(names)) // len(ids)
    parts[np.argmax(counts)] += (1 << _SCALE) - parts.sum()
    return names, parts, place


def _carry(words: np.ndarray, used: np.ndarray, rows: np.ndarray) -> None:
    """Add one to the number that the words of these blocks make up."""
    at = used[rows]
    while len(rows):
        at = at - 1
        words[rows, at] += np.uint32(1)
        full = words[rows, at] == 0
        rows, at = rows[full], at[full]


def encode(ids: np.ndarray) -> bytes:
    """One segment of ids (0 to 2^20 - 1)."""
    ids = np.asarray(ids, np.int32)
    if not len(ids):
        return MAGIC + struct.pack("<QIII", 0, 0, 0, 0)
    if ids.min() < 0 or ids.max() >= 1 << _SCALE:
        raise ValueError("ids must be from 0 to 2^20 - 1")
    steps = min(BLOCK, len(ids))
    blocks = -(-len(ids) // steps)
    names, parts, place = _frequencies(ids)
    table = zlib.compress(np.concatenate([np.diff(names, prepend=0), parts]).astype("<u4").tobytes(), 6)
    padded = np.full(blocks * steps, ids[-1], np.int32)
    padded[: len(ids)] = ids
    lines = np.ascontiguousarray(place.take(padded).reshape(blocks, steps).T)

    before, parts = (np.cumsum(parts) - parts).astype(_U), parts.astype(_U)
    contexts = _Contexts(blocks)
    low, span = np.zeros(blocks, _U), np.full(blocks, _ALL)
    words, used = np.zeros((blocks, steps + 2), "<u4"), np.zeros(blocks, np.int64)
    for line in lines:
        guess, first, both = contexts.cut(span)
        unit = (span - both) >> _U(_SCALE)
        start, size = both + before.take(line) * unit, parts.take(line) * unit
        two, one = hit = guess == line
        start, size = np.where(one, first, start), np.where(one, both - first, size)
        start, span = np.where(two, _U(0), start), np.where(two, first, size)
        low += start
        _carry(words, used, np.flatnonzero(low < start))
        rows = np.flatnonzero(span < _SHORT)
        words[rows, used[rows]] = low[rows] >> _WORD
        used[rows] += 1
        low[rows] <<= _WORD
        span[rows] <<= _WORD
        contexts.learn(line, hit)
    for _ in range(2):
        words[np.arange(blocks), used] = low >> _WORD
        used += 1
        low <<= _WORD
    sums = [zlib.crc32(padded[k : k + steps].astype("<u4").tobytes()) for k in range(0, len(padded), steps)]
    head = MAGIC + struct.pack("<QIII", len(ids), steps, blocks, len(table))
    index = np.stack([used, sums]).astype("<u4").tobytes()
    return b"".join([head, table, index, *(w[:n].tobytes() for w, n in zip(words, used))])


def decode(segment: bytes, chosen: Sequence[int] | None = None) -> np.ndarray:
    """The ids of a segment, or of the ``chosen`` blocks alone.  Raises
    ValueError if it isn't a segment or a block's checksum is wrong."""
    if segment[:5] != MAGIC:
        raise ValueError("not a segment of token ids")
    n, steps, blocks, size = struct.unpack_from("<QIII", segment, 5)
    if not n:
        return np.zeros(0, np.int32)
    at = 25 + size
    names, parts = np.frombuffer(zlib.decompress(segment[25:at]), "<u4").astype(np.int64).reshape(2, -1)
    names = np.cumsum(names).astype(np.int32)
    used, sums = np.frombuffer(segment, "<u4", 2 * blocks, at).astype(np.int64).reshape(2, -1)
    data = np.frombuffer(segment, "<u4", used.sum(), at + 8 * blocks).astype(_U)
    chosen = np.arange(blocks) if chosen is None else np.asarray(chosen)
    cursor = (np.cumsum(used) - used)[chosen]

    owner = np.repeat(np.arange(len(names), dtype=np.int32), parts)
    before, parts = (np.cumsum(parts) - parts).astype(_U), parts.astype(_U)
    contexts = _Contexts(len(chosen))
    span = np.full(len(chosen), _ALL)
    code = (data[cursor] << _WORD) | data[cursor + 1]  # as seen from the range's start
    cursor += 2
    lines = np.zeros((steps, len(chosen)), np.int32)
    for line in lines:
        guess, first, both = contexts.cut(span)
        unit = (span - both) >> _U(_SCALE)
        two, either = code < first, code < both
        single = owner.take(np.minimum((code - both) // unit, _U((1 << _SCALE) - 1)).astype(np.int64))
        start, size = both + before.take(single) * unit, parts.take(single) * unit
        start, size = np.where(either, first, start), np.where(either, both - first, size)
        code -= np.where(two, _U(0), start)
        span = np.where(two, first, size)
        line[:] = np.where(two, guess[0], np.where(either, guess[1], single))
        rows = np.flatnonzero(span < _SHORT)
        # Only a damaged block can ask for words beyond the last.
        code[rows] = (code[rows] << _WORD) | data.take(cursor[rows], mode="clip")
        cursor[rows] += 1
        span[rows] <<= _WORD
        contexts.learn(line, guess == line)
    ids = names.take(lines.T)
    for block, own in zip(chosen, ids):
        if zlib.crc32(own.astype("<u4").tobytes()) != sums[block]:
            raise ValueError(f"wrong checksum in block {block}")
    return np.concatenate([own[: n - block * steps] for block, own in zip(chosen, ids)])
