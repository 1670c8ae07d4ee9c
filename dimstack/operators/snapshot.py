"""Type-2 snapshots: version history of a keyed feed.

A version holds the feed columns, ``valid_from`` (the run that opened it),
``valid_to`` (the run that closed it, NULL while open) and ``scd_id``, the
hex MD5 of ``key | run_ts``.  Only a change in a *check* column opens a new
version; other columns stay as they were when the version opened."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimstack.functions.columns import TS_TEXT_FORMAT, ts_literal

CUSTOMER_CHECK_COLS = ["email", "phone_number", "birth_date", "occupation", "income_band", "kyc_status"]
VERSION_COLS = ["scd_id", "valid_from", "valid_to"]


def scd_id(key: Column, run_ts: Column) -> Column:
    return F.md5(F.concat(key.cast("string"), F.lit("|"), F.date_format(run_ts, TS_TEXT_FORMAT)))


def _changed(a: str, b: str, check_cols: Sequence[str]) -> Column:
    diff = F.lit(False)
    for c in check_cols:
        diff = diff | ~F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return diff


def latest_run(history: DataFrame) -> object:
    """Greatest ``valid_from`` or ``valid_to`` in the history (NULL when
    empty): the time of the last run applied."""
    r = history.agg(F.greatest(F.max("valid_from"), F.max("valid_to")).alias("m")).collect()[0]["m"]
    return r


def main_run(history: DataFrame) -> str | None:
    """The run that opened most versions (None for an empty history)."""
    runs = history.groupBy(F.date_format("valid_from", TS_TEXT_FORMAT).alias("run")).count()
    row = runs.where(F.col("run").isNotNull()).orderBy(F.desc("count"), "run").first()
    return row["run"] if row else None


def scd2_snapshot(
    history: DataFrame,
    current: DataFrame,
    key: str,
    check_cols: Sequence[str],
    run_ts: str,
    hard_deletes: bool = True,
    cols: Sequence[str] | None = None,
    check_order: bool = True,
) -> DataFrame:
    """Apply one snapshot run at ``run_ts`` (``yyyy-MM-dd HH:mm:ss``).

    * a new key opens a version;
    * a NULL-safe difference in a check column closes the open version at
      ``run_ts`` and opens a new one;
    * with ``hard_deletes``, a key missing from ``current`` has its open
      version closed with no successor (a returning key opens a new one).

    Closed versions pass through untouched.  The open versions and the
    current feed meet in one full outer join on the key; each joined row
    yields at most two versions through a single ``explode``.  Run times
    must increase: a run at the time of the last applied run returns the
    history unchanged, an earlier one is an error (``check_order=False``
    skips that check for a history known to be older)."""
    cols = list(cols or [c for c in current.columns])
    last = latest_run(history) if check_order else None
    if last is not None:
        import datetime as _dt

        rt = _dt.datetime.fromisoformat(run_ts)
        if rt == last:
            return history
        if rt < last:
            raise ValueError(f"snapshot run {run_ts} is older than the last applied run {last}")
    run = ts_literal(run_ts)
    hist = history.select(*cols, *VERSION_COLS)
    closed = hist.where(F.col("valid_to").isNotNull())
    open_ = hist.where(F.col("valid_to").isNull()).alias("o")
    cur = current.select(*cols).alias("c")
    j = open_.join(cur, F.col(f"o.{key}") == F.col(f"c.{key}"), "full_outer")

    o_present = F.col(f"o.{key}").isNotNull()
    c_present = F.col(f"c.{key}").isNotNull()
    changed = o_present & c_present & _changed("o", "c", check_cols)
    close_o = changed | (o_present & ~c_present & F.lit(hard_deletes))
    open_new = (c_present & ~o_present) | changed

    old_v = F.when(
        o_present,
        F.struct(
            *[F.col(f"o.{c}").alias(c) for c in cols],
            F.col("o.scd_id").alias("scd_id"),
            F.col("o.valid_from").alias("valid_from"),
            F.when(close_o, run).otherwise(F.col("o.valid_to")).alias("valid_to"),
        ),
    )
    new_v = F.when(
        open_new,
        F.struct(
            *[F.col(f"c.{c}").alias(c) for c in cols],
            scd_id(F.col(f"c.{key}"), run).alias("scd_id"),
            run.alias("valid_from"),
            F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        ),
    )
    touched = j.select(F.explode(F.array(old_v, new_v)).alias("v")).where(F.col("v").isNotNull()).select("v.*")
    return closed.unionByName(touched)


def empty_history(current: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """A history with the feed's columns and no versions."""
    cols = list(cols or current.columns)
    return current.select(
        *cols,
        F.lit(None).cast("string").alias("scd_id"),
        F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    ).where(F.lit(False))


def replay_snapshots(
    typed: DataFrame,
    key: str,
    check_cols: Sequence[str],
    cols: Sequence[str],
    rank_cols: Sequence[Column],
    run_of: str = "ingestion_ts",
) -> DataFrame:
    """Replay one snapshot run per distinct day of ``run_of``, in day order,
    as one set-based job.

    ``typed`` is the feed typed row by row (not deduplicated).  Run *d*
    stages every row loaded on or before day *d*, keeping per key the row
    whose ``rank_cols`` are lexicographically greatest (NULL lowest), with
    ``run_ts`` = the latest load time of day *d*.

    Because each run re-stages the cumulative feed, a key never disappears
    once seen, and its staged row can change only on a day it receives rows.
    So the loop over runs becomes:

    1. per (key, day) the greatest row of that day (a partial aggregate);
    2. a running maximum over each key's days: the staged row as of each day
       the key received rows;
    3. a version opens on the key's first day and wherever a check column
       differs NULL-safely from the previous day's staged row (the open
       version always holds the check values of the last change);
       ``valid_to`` is the next version's ``valid_from``.

    Work is linear in the rows of each key.  The result equals applying
    :func:`scd2_snapshot` run by run and persisting after each: the history
    after run *r* is the versions with ``valid_from <= r`` whose later
    ``valid_to`` reads NULL."""
    day = "__run_day"
    t = typed.withColumn(day, F.to_date(F.col(run_of)))
    run_times = t.groupBy(day).agg(F.max(run_of).alias("__run_ts"))
    rank = F.struct(
        *[c.alias(f"r{i}") for i, c in enumerate(rank_cols)],
        F.struct(*[F.col(c) for c in cols]).alias("row"),
    )
    per_day = t.groupBy(key, day).agg(F.max(rank).alias("__best"))
    running = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = per_day.select(day, F.max("__best").over(running).alias("__s")).select(day, "__s.row.*")
    staged = staged.join(run_times, day, "inner")
    w = Window.partitionBy(key).orderBy(F.col("__run_ts"))
    changed = F.lit(False)
    for c in check_cols:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    first = F.lag(F.col("__run_ts")).over(w).isNull()
    opens = staged.withColumn("__opens", first | changed).where("__opens")
    return opens.select(
        *cols,
        scd_id(F.col(key), F.col("__run_ts")).alias("scd_id"),
        F.col("__run_ts").cast("timestamp_ntz").alias("valid_from"),
        F.lead("__run_ts").over(w).cast("timestamp_ntz").alias("valid_to"),
    )
