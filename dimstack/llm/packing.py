"""Best-fit packing of documents into sequences, planned on length counts.

How many pieces there are of each length decides the plan, not which documents
they are: at most ``capacity`` numbers reach the driver, whatever the corpus.
The plan hands out slots per length, and the n-th piece of a length takes the
n-th slot.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimstack.llm.tables import small_batches, stored
from dimstack.llm.tokens import encoder

CAPACITY, END = 2048, 0

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long"


def best_fit_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing for ``counts[length]`` pieces of each length.

    Each row gives slots to a run of pieces of one length: length, first piece,
    first sequence, pieces in a sequence, offset of the first.  Equal pieces
    fill the fullest sequence that takes them until it takes no more, so whole
    runs of equally full sequences are planned at once."""
    free: dict[int, list[tuple[int, int]]] = {}  # room left: runs of sequences (first, how many)
    plan, opened = [], 0
    for length in sorted(counts, reverse=True):
        done, left = 0, counts[length]
        while left:
            room = min((r for r in free if r >= length), default=None)
            if room is None:
                room, (first, many) = capacity, (opened, -(-left // (capacity // length)))
                opened += many
            else:
                first, many = free[room].pop()
            each = min(room // length, left)
            used = min(many, left // each)
            plan.append((length, done, first, each, capacity - room))
            for start, n, rest in ((first, used, room - each * length), (first + used, many - used, room)):
                if n and rest:
                    free.setdefault(rest, []).append((start, n))
            if not free.get(room, True):
                del free[room]
            done, left = done + used * each, left - used * each
    return np.array(plan, np.int64).reshape(-1, 5)


def _cut(path: str, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path)
        met = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for doc_id, text, task in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "task"))):
                ids = np.array([*encode(text), END], "<u4")
                ends = range(len(ids) - (len(ids) - 1) // capacity * capacity, len(ids) + 1, capacity)
                start = 0
                for piece, end in enumerate(ends):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes()), task, int(met[end - start])))
                    met[end - start] += 1
                    start = end
            names = [x.split()[0] for x in _PIECES.split(", ")]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            columns = list(zip(*rows)) or [()] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return run


def _place(plan: np.ndarray):
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    length, first, sequence, each, offset = plan.T
    keys = (length << 48) + first

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.searchsorted(keys, (size << 48) + rank, "right") - 1
            step = rank - first[at]
            columns = {c: batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")}
            columns["sequence_id"] = pa.array(sequence[at] + step // each[at])
            columns["offset"] = pa.array(offset[at] + step % each[at] * size)
            yield pa.RecordBatch.from_pydict(columns)

    return run


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack whole documents into few sequences of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored and a
    null text counts as empty.  A document is its token ids under the
    vocabulary file ``tokenizer``, then the id 0.  Only longer ones are cut, and
    then only the first piece may be short.  Returns one row per piece:
    ``doc_id``, ``piece``, ``start`` (its document's ids before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    integers), ``sequence_id`` and ``offset``.  An empty table gives no rows."""
    texts = small_batches(docs).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), F.spark_partition_id().alias("task")
    )
    pieces = stored(texts.mapInArrow(_cut(tokenizer, capacity), _PIECES), "pieces")
    met = pieces.groupBy("length", "task").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("task")) - F.col("count")
    ranked = pieces.join(met.select("length", "task", before.alias("before")), ["length", "task"]).withColumn("rank", F.col("before") + F.col("place"))
    counts = {row["length"]: row["n"] for row in met.groupBy("length").agg(F.sum("count").alias("n")).collect()}  # `capacity` rows at most
    if not counts:
        return ranked.selectExpr("doc_id", "piece", "start", "length", "ids_crc32", "rank AS sequence_id", "rank AS offset")
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return ranked.drop("task", "place", "before").mapInArrow(_place(best_fit_plan(counts, capacity)), schema)
