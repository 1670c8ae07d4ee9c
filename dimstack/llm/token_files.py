"""Tokenized documents as compressed binary files, in order of ``doc_id``.

A token file is Parquet, so Spark commits, lists, splits and reads it on any
store.  Each row is a segment: whole documents in a row, their ids coded by
:mod:`dimstack.llm.range_coder`, with the documents' ids and lengths beside.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimstack.llm import range_coder
from dimstack.llm.tables import small_batches
from dimstack.llm.tokens import encoder

#: Ids from which a segment is full; it ends with a whole document.  The last
#: one of a task takes in a remainder of up to half as many: short segments
#: take nearly as long to code as full ones.
SEGMENT_IDS = 1 << 22
SCHEMA = "part int, segment int, n_ids long, doc_ids array<long>, lengths array<long>, coded binary"


def _segment(part: int, number: int, doc_ids: list[int], ids: list[np.ndarray]) -> pa.RecordBatch:
    flat = np.concatenate(ids)
    values = [part, number, len(flat), doc_ids, [len(x) for x in ids], range_coder.encode(flat)]
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], [x.split()[0] for x in SCHEMA.split(", ")])


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 2) -> None:
    """Write every document's token ids, then ``end_id``, to the new folder
    ``path``.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``; other columns
    are ignored and a null text counts as empty.  An empty table gives files
    without rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        number, size, doc_ids, ids, part = 0, 0, [], [], 0
        for batch in batches:
            for doc_id, text, part in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "part"))):
                doc_ids.append(doc_id)
                ids.append(np.array([*encode(text), end_id], np.int32))
                size += len(ids[-1])
                if size >= SEGMENT_IDS * 3 // 2:
                    ends = np.cumsum([len(x) for x in ids])
                    full = int(np.searchsorted(ends, SEGMENT_IDS)) + 1
                    yield _segment(part, number, doc_ids[:full], ids[:full])
                    number, size, doc_ids, ids = number + 1, size - int(ends[full - 1]), doc_ids[full:], ids[full:]
        if ids:
            yield _segment(part, number, doc_ids, ids)

    texts = small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    in_order = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id())
    in_order.mapInArrow(run, SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode token files: ``part``, ``segment``, ``doc_id``, ``start`` (ids
    before the document in its segment), ``ids``.  Damaged blocks fail the
    read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = pa.array(range_coder.decode(row["coded"]))
                ends = np.cumsum([0, *row["lengths"]])
                for k in range(0, len(row["doc_ids"]), 1000):
                    cut = ends[k : k + 1001]
                    own = pa.ListArray.from_arrays(pa.array((cut - cut[0]).astype(np.int32)), ids[cut[0] : cut[-1]])
                    n = len(own)
                    columns = [pa.array([row[c]] * n, pa.int32()) for c in ("part", "segment")]
                    columns += [pa.array(row["doc_ids"][k : k + n], pa.int64()), pa.array(cut[:-1]), own]
                    yield pa.RecordBatch.from_arrays(columns, ["part", "segment", "doc_id", "start", "ids"])

    files = small_batches(spark.read.schema(SCHEMA).parquet(path))
    return files.mapInArrow(run, "part int, segment int, doc_id long, start long, ids array<int>")


def token_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Per ``part`` and ``segment`` the ids in all files before it.  Parts are
    as many as the tasks that wrote the files; only their totals are put in one
    order."""
    segments = spark.read.schema(SCHEMA).parquet(path).select("part", "segment", "n_ids")
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("total"))
    before = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("segment")) - F.col("n_ids")
    offsets = segments.withColumn("within", within).join(parts.select("part", before.alias("before")), "part")
    return offsets.select("part", "segment", (F.col("before") + F.col("within")).alias("offset"))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """What the files hold, decoded: per document ``doc_id``, ``start`` (ids of
    all documents before it), ``n_tokens``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit integers)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            ends, flat = ids.offsets.to_numpy(), ids.values.to_numpy()
            sums = [zlib.crc32(flat[a:b].astype("<u4").tobytes()) for a, b in zip(ends[:-1], ends[1:])]
            columns = [batch.column(c) for c in ("part", "segment", "doc_id", "start")]
            columns += [pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["part", "segment", "doc_id", "start", "n_tokens", "ids_crc32"])

    schema = "part int, segment int, doc_id long, start long, n_tokens long, ids_crc32 long"
    found = read_token_files(spark, path).mapInArrow(run, schema).join(token_offsets(spark, path), ["part", "segment"])
    return found.select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
