"""Near-duplicate documents: MinHash banding proposes, signatures and full
shingle sets confirm, star contraction groups.

1. Each text becomes its set of distinct word shingles.  Texts with equal sets
   are one class, so a group of plain copies costs one row from here on.
2. A class gets ``BANDS * BAND_ROWS`` minima under universal hash functions.
   Classes that agree on all minima of a band meet in a bucket.  At a
   similarity of 0.8 a pair misses every band once in 20,000 times, at 0.85
   once in two million.
3. Buckets with the same members are one.  In each, pairs are compared by
   signature, then by full set; only links that join two groups of the bucket
   leave the task, fewer than it has members.  Buckets of more than
   ``BLOCK`` members are compared block by block, in separate tasks.
4. Links become components by alternating large-star and small-star steps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimstack.llm.components import connected_components
from dimstack.llm.tables import key_filter, mark_possible, row_key, small_batches, stored, text_digest
from dimstack.llm.words import scramble, shingles, text_blocks, word_hashes

BANDS, BAND_ROWS = 25, 5
BLOCK = 1000

_N = np.arange(BANDS * BAND_ROWS)
_FACTORS, _OFFSETS = scramble(_N) | np.uint64(1), scramble(_N + 1000)
#: Pairs whose signatures agree this much less than the threshold asks are
#: dropped unseen; it is over five standard deviations of the estimate.
MARGIN = 0.2


def signature(shingle_set: np.ndarray) -> np.ndarray:
    """The minima of a set under each hash function ``a * x + b`` modulo 2^64
    (upper halves, which are the well-mixed ones)."""
    least = np.full(len(_N), np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(shingle_set), 256):
        part = shingle_set[None, k : k + 256]
        np.minimum(least, (_FACTORS[:, None] * part + _OFFSETS[:, None]).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def _sets(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    for _, data, starts in text_blocks(batch.column("text")):
        words, rows = word_hashes(data, starts)
        for a, b in zip(rows[:-1], rows[1:]):
            yield shingles(words[a:b], width)


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    flat = np.concatenate(values) if values else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat, kind))


def _describe(width: int) -> Callable:
    """Per document: size and digest of its set, and the hash of each band."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, bands = [], [], []
            for s in _sets(batch, width):
                # Two sums over the set under different hashes: 128 bits.
                digests.append(np.array([scramble(s).sum(), scramble(~s).sum()], np.uint64).tobytes())
                sizes.append(len(s))
                keys = np.zeros(BANDS, np.uint64)
                for column in signature(s).reshape(BANDS, BAND_ROWS).T:
                    keys = scramble(keys + column)
                bands.append(keys.view(np.int64) if len(s) else keys.view(np.int64)[:0])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_key"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), _lists(bands, pa.int64())],
                ["doc_id", "row_key", "n_shingles", "digest", "bands"],
            )

    return run


def _expand(width: int) -> Callable:
    """Per bucket member: its full set and signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(_sets(batch, width))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"),
                    batch.column("cells"),
                    _lists([s.view(np.int64) for s in sets], pa.int64()),
                    # A byte of each minimum is enough to compare signatures.
                    pa.array([signature(s).astype(np.uint8).tobytes() for s in sets], pa.binary()),
                ],
                ["row", "cells", "shingles", "signature"],
            )

    return run


def bucket_links(ids: np.ndarray, sets: list[np.ndarray], signatures: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join the members of a bucket into the groups that all its
    pairs with ``100 * intersection >= percent * union`` would make."""
    group = np.arange(len(ids))
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    names, flat = np.unique(np.concatenate(sets), return_inverse=True)
    links = []
    for i in range(len(ids) - 1):
        near = (signatures == signatures[i]).mean(axis=1) >= percent / 100 - MARGIN
        if not (near & (group != group[i])).any():
            continue
        held = np.zeros(len(names), np.int64)
        held[flat[starts[i] : starts[i] + sizes[i]]] = 1
        shared = np.add.reduceat(held[flat], starts)
        for j in np.flatnonzero(near & (100 * shared >= percent * (sizes + sizes[i] - shared))):
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                links.append((int(ids[i]), int(ids[j])))
    return links


def _link(percent: int) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sets = [x.values.to_numpy(zero_copy_only=False) for x in table["shingles"]]
        signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(len(sets), -1)
        links = bucket_links(table["row"].to_numpy(), sets, signatures, percent)
        return pa.table({"u": pa.array([a for a, _ in links], pa.int64()), "v": pa.array([b for _, b in links], pa.int64())})

    return run


def shared_buckets(classes: DataFrame) -> DataFrame:
    """Buckets that hold two classes or more, once for each different set of
    members: ``row`` and the ``cells`` in which it is to be compared."""
    members = classes.select("row", F.posexplode("bands").alias("band", "key"))
    buckets = (
        members.groupBy("band", "key")
        .agg(F.count("*").alias("size"), F.sum(F.xxhash64("row").cast("decimal(38,0)")).alias("content"), F.min("row").alias("first"))
        .where("size > 1")
        .groupBy("size", "content", "first")
        .agg(F.min(F.struct("band", "key")).alias("bucket"))
        .select("bucket.*", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"))
    )
    own = F.pmod(F.xxhash64(F.lit(1), "row"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    cells = members.join(buckets, ["band", "key"]).select("row", "band", "key", own.alias("own"), other)
    cell = F.struct("band", "key", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
    return cells.groupBy("row").agg(F.collect_list(cell).alias("cells"))


def near_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """:func:`near_duplicates` with the ``row_key`` of each row."""
    text = F.concat(F.coalesce("text", F.lit("")), F.lit("\n")).alias("text")
    texts = small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), row_key(text_digest()).alias("row_key"), text)
    found = texts.mapInArrow(_describe(width), "doc_id long, row_key string, n_shingles long, digest binary, bands array<long>")
    # A text without shingles is only like its own repeated rows.
    own = F.when(F.col("n_shingles") > 0, F.col("digest")).otherwise(F.col("row_key").cast("binary"))
    # The row numbers are fixed once they are written.
    found = stored(found.withColumn("digest", own).withColumn("row", F.monotonically_increasing_id()), "near-sets")

    # Smallest doc_id first, null last.
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    classes = found.groupBy("digest").agg(F.min(order).alias("first"))
    first = found.where("n_shingles > 0").join(classes.select(F.col("first.row").alias("row")), "row", "left_semi")
    cells = shared_buckets(first).join(first.select("row", "row_key"), "row")
    cells = stored(cells, "bucket-members")
    members = mark_possible(texts.select("row_key", "text"), "row_key", key_filter(cells, "row_key")).where("possible").drop("possible")
    cell_type = cells.schema["cells"].dataType.simpleString()
    compared = (
        members.join(cells, "row_key").dropDuplicates(["row_key"])
        .mapInArrow(_expand(width), f"row long, cells {cell_type}, shingles array<long>, signature binary")
        .select("row", "shingles", "signature", F.explode("cells").alias("cell"))
    )
    links = compared.groupBy("cell").applyInArrow(_link(percent), "u long, v long")
    groups = connected_components(links)
    groups = groups.union(groups.select("component", "component")).distinct()  # with the smallest node of each
    linked = classes.join(groups, F.col("first.row") == F.col("node")).select("digest", "first", "component")
    chosen = linked.groupBy("component").agg(F.min("first").alias("chosen"))
    chosen = linked.select("digest", "component").join(chosen, "component").select("digest", "chosen")
    labelled = classes.join(chosen, "digest", "left").select("digest", F.coalesce("chosen", "first").alias("first"))
    return found.join(labelled, "digest").select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), (F.col("row") == F.col("first.row")).alias("kept"), "row_key"
    )


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles overlap by at
    least ``percent`` of their union, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per row, also where a ``doc_id`` is null or repeated: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest ``doc_id`` of the group), ``kept`` (true for one
    row of it).  A text with fewer words than ``width`` is one shingle; a null, empty
    or blank text has none and stays on its own.  An empty table gives no rows."""
    return near_groups(docs, width, percent).drop("row_key")
