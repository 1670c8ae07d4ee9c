"""Joins: as-of, point-in-time, keyed lookups and join audits."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def asof_intervals(right: DataFrame, by: Sequence[str], right_time: str, next_name: str = "__next_time") -> DataFrame:
    """Turn point-in-time rows into half-open intervals
    ``[right_time, next right_time)`` per ``by`` group; the last is open."""
    w = Window.partitionBy(*by).orderBy(F.col(right_time))
    return right.withColumn(next_name, F.lead(right_time).over(w))


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_time: str,
    right_time: str,
) -> DataFrame:
    """Backward, inclusive, left as-of join on dates: each left row gets the
    right row of equal ``by`` with the greatest ``right_time <= left_time``; no
    tolerance, and the last right row applies forever.  Unmatched rows (and
    NULL keys or dates) get NULLs.  ``right`` must be unique per
    ``(by, right_time)``.

    The right side becomes one row per day up to its last row, and that row.  Both
    join by equality, so no left row is tested against a range of intervals, and
    where the right side is small none is shuffled."""
    nxt = "__next_time"
    values = [c for c in right.columns if c not in by]
    iv = asof_intervals(right, by, right_time, nxt)

    def side(rows: DataFrame, name: str, *more: Column) -> DataFrame:
        return rows.select(*[F.col(c).alias(f"__{name}_{c}") for c in by], F.struct(*values).alias(f"__{name}"), *more)

    each_day = F.explode(F.sequence(right_time, F.date_sub(nxt, 1))).alias("__day")
    days = side(iv.where(F.col(nxt).isNotNull()), "on_day", each_day)
    last = side(iv.where(F.col(nxt).isNull()), "last")

    def same(name: str) -> Column:
        return reduce(and_, [F.col(c) == F.col(f"__{name}_{c}") for c in by], F.lit(True))

    found = left.join(days, same("on_day") & (F.col(left_time) == F.col("__day")), "left").join(last, same("last"), "left")
    is_last = F.col(left_time) >= F.col(f"__last.{right_time}")
    return found.select(
        *left.columns, *[F.when(is_last, F.col(f"__last.{c}")).otherwise(F.col(f"__on_day.{c}")).alias(c) for c in values]
    )


def disjoint_versions(
    dim: DataFrame,
    key: str,
    valid_from: str,
    valid_to: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Rewrite possibly overlapping versions as disjoint segments.

    The timeline of each key is cut at every ``valid_from`` and
    ``valid_to``; each elementary segment takes the covering version with
    the greatest ``valid_from``.  Work is proportional to the dimension,
    and afterwards a fact row matches at most one segment, so the fact side
    needs no ranking shuffle after its join."""
    b = "__seg_start"
    bounds = (
        dim.select(F.col(key), F.col(valid_from).alias(b))
        .unionByName(dim.where(F.col(valid_to).isNotNull()).select(F.col(key), F.col(valid_to).alias(b)))
        .where(F.col(b).isNotNull())
        .distinct()
    )
    w = Window.partitionBy(key).orderBy(b)
    segs = bounds.withColumn("__seg_end", F.lead(b).over(w))
    d = dim.select(
        F.col(key).alias("__dkey"), F.col(valid_from).alias("__vf"), F.col(valid_to).alias("__vt"), *value_cols
    )
    cov = segs.join(
        d,
        (segs[key] == d["__dkey"])
        & (d["__vf"] <= segs[b])
        & (d["__vt"].isNull() | (d["__vt"] > segs[b])),
        "inner",
    )
    rank_order = [F.col("__vf").desc()] + [F.col(c).desc_nulls_last() for c in value_cols]
    wr = Window.partitionBy(key, b).orderBy(*rank_order)
    return (
        cov.withColumn("__r", F.row_number().over(wr))
        .where("__r = 1")
        .select(key, F.col(b).alias("seg_start"), F.col("__seg_end").alias("seg_end"), *value_cols)
    )


def point_in_time_join(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    ts: str,
    valid_from: str,
    valid_to: str,
    value_cols: Sequence[str],
    defaults: dict[str, object] | None = None,
) -> DataFrame:
    """Left interval join of ``facts`` to the version valid at ``ts``:
    ``valid_from <= ts < valid_to`` (a NULL end is open); among overlapping
    versions the greatest ``valid_from`` wins; a miss gets ``defaults``.

    The join is by key, and Spark broadcasts the versions or splits a key with
    a large share of the facts by the sizes it measures at run time."""
    segs = disjoint_versions(dim, key, valid_from, valid_to, value_cols)
    s = segs.select(
        F.col(key).alias("__pkey"), "seg_start", "seg_end", *[F.col(c).alias(f"__v_{c}") for c in value_cols]
    )
    j = facts.join(
        s,
        (facts[key] == s["__pkey"])
        & (s["seg_start"] <= facts[ts])
        & (s["seg_end"].isNull() | (facts[ts] < s["seg_end"])),
        "left",
    )
    defaults = defaults or {}
    outs = []
    for c in value_cols:
        v = F.col(f"__v_{c}")
        if c in defaults:
            v = F.coalesce(v, F.lit(defaults[c]))
        outs.append(v.alias(c))
    return j.select(*[facts[c] for c in facts.columns], *outs)


def lookup_key(
    facts: DataFrame,
    dim: DataFrame,
    on: str,
    sk: str,
    default: int = -1,
    dim_on: str | None = None,
) -> DataFrame:
    """Left equi-join that fetches ``sk`` and sends misses (and NULL keys)
    to the unknown member ``default``."""
    dim_on = dim_on or on
    d = dim.select(F.col(dim_on).alias("__lk"), F.col(sk).alias("__sk")).where(F.col("__lk").isNotNull())
    j = facts.join(d, facts[on] == d["__lk"], "left")
    return j.select(*[facts[c] for c in facts.columns], F.coalesce(F.col("__sk"), F.lit(default)).cast("long").alias(sk))


def orphan_rows(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-NULL ``key`` is absent from the parent: the rows
    an inner join would silently drop.  (Unlike ``NOT IN``, a NULL parent
    key does not hide every orphan.)"""
    parent_key = parent_key or key
    p = parent.select(F.col(parent_key).alias("__pk")).where(F.col("__pk").isNotNull()).distinct()
    return child.where(F.col(key).isNotNull()).join(p, F.col(key) == p["__pk"], "left_anti")


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Attach one-row results to ``frames[0]`` (which may be large): an
    equi-join on a constant key with every later frame broadcast.  Callers
    pass only global aggregates after the first frame, so each broadcast
    side is exactly one row."""
    out = frames[0].withColumn("__one", F.lit(1))
    for f in frames[1:]:
        out = out.join(F.broadcast(f.withColumn("__one", F.lit(1))), "__one", "inner")
    return out.drop("__one")


def join_fanout_audit(facts: DataFrame, dims: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Size of the naive inner join of ``facts`` to each dimension on its
    key, without materialising it.  The facts are first counted per
    combination of join keys and each dimension per key (partial
    aggregates, so a key holding a large share of the rows shrinks to one
    row per task before any shuffle); the key combinations are then
    left-joined to the dimension counts and the products of the counts (0
    for a miss) are summed.  Returns ``raw_transactions``,
    ``after_inner_join`` and ``net_delta``."""
    keys = [key for _, key in dims]
    j = facts.groupBy(*keys).agg(F.count(F.lit(1)).alias("__facts"))
    mult = F.col("__facts")
    for i, (dim, key) in enumerate(dims):
        cnt = dim.groupBy(F.col(key).alias(f"__k{i}")).agg(F.count(F.lit(1)).alias(f"__n{i}"))
        j = j.join(cnt, j[key] == cnt[f"__k{i}"], "left")
        mult = mult * F.coalesce(F.col(f"__n{i}"), F.lit(0))
    return j.agg(
        F.coalesce(F.sum("__facts"), F.lit(0)).cast("long").alias("raw_transactions"),
        F.coalesce(F.sum(mult), F.lit(0)).cast("long").alias("after_inner_join"),
    ).select(
        "raw_transactions", "after_inner_join", (F.col("after_inner_join") - F.col("raw_transactions")).alias("net_delta")
    )


def join_ambiguity(
    facts: DataFrame,
    dim: DataFrame,
    fact_id: str,
    key: str,
    attrs: Sequence[tuple[str, str]],
    order_by: str,
    limit: int = 20,
) -> DataFrame:
    """Per ``(fact_id, key)`` of the naive inner join, the number of
    distinct non-NULL values of each attribute reached; keeps groups where
    any exceeds one.  ``attrs`` is ``[(column, output_name), ...]``.

    The dimension is first reduced to its distinct ``(key, attribute)``
    values, so the join never multiplies fact rows by repeated dimension
    rows; with unique fact ids the counts are then per-key properties."""
    d = dim.select(key, *[a for a, _ in attrs])
    per_key = d.groupBy(key).agg(*[F.count_distinct(a).alias(o) for a, o in attrs])
    cond = F.lit(False)
    for _, o in attrs:
        cond = cond | (F.col(o) > 1)
    # Only ambiguous keys survive, so this side is small; repeated fact ids
    # collapse to one (id, key) group after the join.
    j = facts.select(fact_id, key).where(F.col(key).isNotNull()).join(per_key.where(cond), key, "inner").distinct()
    return j.select(fact_id, key, *[o for _, o in attrs]).orderBy(
        F.col(order_by).desc(), F.col(fact_id).asc(), F.col(key).asc()
    ).limit(limit)


def unknown_member_audit(raw: DataFrame, fact: DataFrame, key: str = "transaction_id",
                         sks: Sequence[str] = ("customer_sk", "branch_sk", "date_sk", "rate_sk"), unknown: int = -1) -> DataFrame:
    """Distinct source keys beside fact rows and, per dimension key, the
    fact rows that resolved to the unknown member."""
    src = raw.agg(F.count_distinct(key).alias("source_unique_tx"))
    f = fact.agg(
        F.count(F.lit(1)).alias("fixed_row_count"),
        *[F.count_if(F.col(sk) == unknown).alias(f"unknown_{sk.removesuffix('_sk')}") for sk in sks],
    )
    return side_by_side(src, f)
