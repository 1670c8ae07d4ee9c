"""Byte-level BPE, encoding and decoding, from a vocabulary file alone.

A piece of text is a doubly linked list of symbols.  A priority queue holds the
merges that are possible now, lowest rank first; an entry whose symbols have
changed since is stale and skipped.  Pieces repeat, so each Python worker
remembers what they became.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimstack.llm.tables import small_batches
from dimstack.llm.tokens import PIECES, byte_of_symbol, is_plain, plain_pieces

#: Pieces that a worker remembers at most; then it starts anew.
REMEMBERED = 1_000_000


class Vocabulary(dict):
    """Ids of pieces, found by merging when first asked for."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            stored = json.load(f)
        ids = stored["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
        self.ranks = {ids[a] << 32 | ids[b]: k for k, (a, b) in enumerate(merges)}
        self.merged = [ids[a + b] for a, b in merges]
        byte = byte_of_symbol()
        self.of_byte = {b: ids[s] for s, b in byte.items()}
        self.special = {x["content"]: x["id"] for x in stored["added_tokens"]}
        self.strings = {k: bytes(map(byte.__getitem__, word)) for word, k in ids.items() if word not in self.special}
        self.strings |= {k: word.encode() for word, k in self.special.items()}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.split = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if longest_first else None
        self.pieces, self.plain_pieces = regex.compile(PIECES), plain_pieces()

    def merge(self, symbols: list[int]) -> list[int]:
        """Merge the ids of single bytes.  A queue entry holds a merge's rank
        above the place of its left symbol; a pair's key has the left id above
        the right one.  Merged-away symbols become -1."""
        rank_of, n = self.ranks.get, len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = [
            rank << 32 | i for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if (rank := rank_of(a << 32 | b)) is not None
        ]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            rank, i = entry >> 32, entry & 0xFFFFFFFF
            j = after[i]
            if j == n or symbols[i] < 0 or rank_of(symbols[i] << 32 | symbols[j]) != rank:
                continue
            symbols[i] = new = self.merged[rank]
            symbols[j] = -1
            after[i] = j = after[j]
            if j < n:
                before[j] = i
                if (rank := rank_of(new << 32 | symbols[j])) is not None:
                    heappush(queue, rank << 32 | i)
            h = before[i]
            if h >= 0 and (rank := rank_of(symbols[h] << 32 | new)) is not None:
                heappush(queue, rank << 32 | h)
        return [s for s in symbols if s >= 0]

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED:
            self.clear()
        self[piece] = found = tuple(self.merge([self.of_byte[b] for b in piece.encode("utf-8")]))
        return found

    def encode(self, text: str) -> np.ndarray:
        parts = self.split.split(text) if self.split else [text]
        pieces = (self.plain_pieces if is_plain(text) else self.pieces).findall
        ids = (
            (self.special[part],) if part in self.special else chain.from_iterable(map(self.__getitem__, pieces(part)))
            for part in parts
        )
        return np.fromiter(chain.from_iterable(ids), np.int32)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of every text: ``doc_id``, ``ids`` (array of int).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    or empty text has no ids; an empty table gives no rows.  The string of a
    special token in a text becomes that token."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(tokenizer)
        for batch in batches:
            ids = [vocabulary.encode(t) for t in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))], ["doc_id", "ids"])

    texts = small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add to ``doc_id`` and ``ids`` the ``text`` that they stand for.  Null
    ids count as none and give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(tokenizer)
        for batch in batches:
            ids = batch.column("ids")
            ends, flat = ids.offsets.to_pylist(), ids.values.to_numpy()
            texts = [vocabulary.decode(flat[a:b].tolist()) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    known = small_batches(encoded).select("doc_id", F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))
    return known.mapInArrow(run, "doc_id long, ids array<int>, text string")
