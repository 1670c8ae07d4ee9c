"""Latest-row-per-key selection.

``row_number() == 1`` over a key window is planned by Catalyst as a
``WindowGroupLimit`` before and after the shuffle, so a key with a huge
group of copies is cut to one row per map task before it is shuffled.  Where
most keys have one row, :func:`dedup_mostly_unique` moves only the others."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"
#: Bits of a map of keys, in words of 64: at most 2^20 rows to broadcast.
MAP_BITS = 1 << 26


def dedup_latest(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``key``: the first row by ``order``.  NULL keys form
    their own group, as in SQL ``PARTITION BY``."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def mark_possible(df: DataFrame, key: str, keys: DataFrame, out: str) -> DataFrame:
    """``df`` with ``out``: true for every row whose ``key`` is in ``keys``, so that
    a join with them need not shuffle the others.

    The keys are marked in a bitmap of their hashes, which has a fixed size and is
    broadcast.  A few other rows are true as well: more of them, the more keys
    there are."""

    def bit() -> Column:
        return F.pmod(F.xxhash64(key), F.lit(MAP_BITS))

    words = keys.select(bit().alias("bit")).groupBy(F.shiftright("bit", 6).alias("__word"))
    words = words.agg(F.bit_or(F.expr("shiftleft(1L, CAST(bit % 64 AS INT))")).alias("__bits"))
    found = df.withColumn("__word", F.shiftright(bit(), 6)).join(F.broadcast(words), "__word", "left")
    is_set = F.getbit(F.coalesce("__bits", F.lit(0).cast("long")), (bit() % 64).cast("int")) == 1
    return found.withColumn(out, is_set).select(*df.columns, out)


def mark_repeated(df: DataFrame, key: str, out: str) -> DataFrame:
    """``df`` with ``out``: true for every row whose ``key`` another row has too,
    and for a few others.  Only keys are shuffled to find them."""
    return mark_possible(df, key, df.groupBy(key).agg(F.count("*").alias("n")).where("n > 1"), out)


def dedup_mostly_unique(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """:func:`dedup_latest` for a wide table in which most keys have one row:
    those rows stay where they are, and only the others are shuffled and
    sorted.  ``df`` is read more than once, so it should be cheap to read."""
    marked = mark_repeated(df, key, "__repeated")
    latest = dedup_latest(marked.where("__repeated"), key, order)
    return marked.where("NOT __repeated").unionByName(latest).drop("__repeated")


def text_desc_nulls_last(cols: Sequence[Column]) -> list[Column]:
    """Tie-breakers: each value read as text, greatest first, NULL lowest."""
    return [c.cast("string").desc_nulls_last() for c in cols]
