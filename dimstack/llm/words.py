"""Whole columns of text as arrays of 64-bit word and shingle hashes.

A word is a run of bytes other than the six ASCII white-space characters,
by default with A-Z lower-cased.  Work is done on the Arrow buffer of a batch, without a
Python object for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed at once; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20

_BYTES = np.arange(256, dtype=np.uint8)
_SPACE = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)


def scramble(x: np.ndarray) -> np.ndarray:
    """A fixed bijection of unsigned 64-bit integers whose values look random."""
    x = np.asarray(x, np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTER = scramble(_BYTES.astype(np.uint64) + np.uint64(1 << 40))


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a text column without nulls into blocks of about `BLOCK_BYTES`:
    the first row, the bytes, and each row's start in them plus the end."""
    column = column.cast(pa.large_string())
    _, starts, data = column.buffers()
    starts = np.frombuffer(starts, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(starts, starts[row] + BLOCK_BYTES, "right")) - 1)
        yield row, data[starts[row] : starts[end]], starts[row : end + 1] - starts[row]
        row = end


def word_hashes(data: np.ndarray, starts: np.ndarray, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of one block, in order, and for each row the index
    of its first word, plus the number of words.  Each row must end in white
    space, so that no word runs on into the next row.  Without ``fold`` upper
    case stays as it is."""
    solid = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(solid, prepend=False, append=False))
    begin, size = edges[::2], edges[1::2] - edges[::2]
    rows = np.searchsorted(begin, starts)
    if not len(begin):
        return np.zeros(0, np.uint64), rows
    first = np.cumsum(size) - size
    place = np.arange(first[-1] + size[-1]) - np.repeat(first, size)
    keys = scramble(np.arange(size.max())) | np.uint64(1)
    chars = data[solid]
    return scramble(np.add.reduceat(_LETTER[_LOWER[chars] if fold else chars] * keys[place], first)), rows


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all windows of `width` words in a row; fewer words are one
    window, and no words are none."""
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total = scramble(total + words[k : len(words) - width + 1 + k])
    return total


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """The distinct windows, sorted."""
    return np.unique(windows(words, width))
