import datetime as dt
from unittest import mock

from pyspark.sql import functions as F

from dimstack.operators.dedup import mark_repeated
from dimstack.operators.dimensions import floor_first_version
from dimstack.operators.snapshot import empty_history, main_run, replay_snapshots, scd2_snapshot

COLS = ["k", "email", "city"]
SCHEMA = "k string, email string, city string"


def nsorted(rows):
    return sorted(rows, key=lambda t: [(x is None, x) for x in t])


def feed(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def run(h, cur, ts, **kw):
    return scd2_snapshot(h, cur, "k", ["email"], ts, cols=COLS, **kw)


def test_new_change_and_stale_columns(spark):
    h0 = empty_history(feed(spark, []), COLS)
    h1 = run(h0, feed(spark, [("A", None, "X"), ("B", "b@", "Y")]), "2026-01-01 00:00:00")
    h2 = run(h1, feed(spark, [("A", "a@", "X"), ("B", "b@", "Z")]), "2026-02-01 00:00:00")
    rows = nsorted((r.k, r.email, r.city, r.valid_from, r.valid_to) for r in h2.collect())
    jan, feb = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    assert rows == nsorted([("A", None, "X", jan, feb), ("A", "a@", "X", feb, None), ("B", "b@", "Y", jan, None)])


def test_hard_delete_then_return(spark):
    h0 = empty_history(feed(spark, []), COLS)
    h1 = run(h0, feed(spark, [("A", "a@", "X")]), "2026-01-01 00:00:00")
    h2 = run(h1, feed(spark, []).where(F.lit(False)), "2026-02-01 00:00:00")
    h3 = run(h2, feed(spark, [("A", "a@", "X")]), "2026-03-01 00:00:00")
    rows = nsorted((r.valid_from.month, r.valid_to.month if r.valid_to else None) for r in h3.collect())
    assert rows == [(1, 2), (3, None)]


def test_same_run_twice_adds_nothing_and_older_run_fails(spark):
    import pytest

    h0 = empty_history(feed(spark, []), COLS)
    h1 = run(h0, feed(spark, [("A", "a@", "X")]), "2026-01-01 00:00:00")
    assert run(h1, feed(spark, [("A", "z@", "X")]), "2026-01-01 00:00:00").count() == 1
    with pytest.raises(ValueError):
        run(h1, feed(spark, [("A", "a@", "X")]), "2025-12-01 00:00:00")


def test_versions_never_overlap_on_real_feed(spark, sf001):
    from dimstack.plans.warehouse import Warehouse

    hist = Warehouse(spark, sf001).customer_history()
    v = hist.alias("a").join(hist.alias("b"), (F.col("a.customer_id") == F.col("b.customer_id")) & (F.col("a.scd_id") != F.col("b.scd_id")))
    overlap = v.where((F.col("a.valid_from") < F.coalesce("b.valid_to", F.lit(dt.datetime(9999, 1, 1))))
                      & (F.col("b.valid_from") < F.coalesce("a.valid_to", F.lit(dt.datetime(9999, 1, 1)))))
    assert overlap.count() == 0
    assert hist.where("valid_to IS NULL").groupBy("customer_id").count().where("count > 1").count() == 0


def test_replay_equals_run_by_run(spark):
    """The set-based replay equals one snapshot run per load day."""
    rows = []
    def day(d, h=1):
        return dt.datetime(2026, 1, d, h)

    # A made-up feed with repeats and changes.
    rows += [("A", "a1", "X", day(1)), ("B", None, "Y", day(1)), ("A", "a1", "X2", day(2)), ("C", "c", "Z", day(2, 5)),
             ("B", "b", "Y", day(3)), ("A", "a2", "X", day(3)), ("A", "a0", "X", day(3, 2)), ("B", "b", "Y", day(5))]
    raw = spark.createDataFrame(rows, "k string, email string, city string, ingestion_ts timestamp_ntz")
    rank = [F.col("ingestion_ts"), F.col("email").cast("string"), F.col("city").cast("string")]
    got = replay_snapshots(raw, "k", ["email"], COLS, rank)

    from dimstack.operators.dedup import dedup_latest

    days = sorted({r[3].date() for r in rows})
    hist = empty_history(feed(spark, []), COLS)
    for d in days:
        upto = raw.where(F.to_date("ingestion_ts") <= F.lit(d))
        staged = dedup_latest(upto, "k", [F.col("ingestion_ts").desc(), F.col("email").desc_nulls_last(), F.col("city").desc_nulls_last()])
        run_ts = max(r[3] for r in rows if r[3].date() == d).strftime("%Y-%m-%d %H:%M:%S")
        hist = spark.createDataFrame(run(hist, staged.select(*COLS), run_ts).collect(), hist.schema)
    a = nsorted(((r.k, r.email, r.city, r.scd_id, r.valid_from, r.valid_to) for r in got.collect()))
    b = nsorted(((r.k, r.email, r.city, r.scd_id, r.valid_from, r.valid_to) for r in hist.collect()))
    assert a == b


def test_only_keys_with_several_versions_are_compared(spark):
    """The earliest version of each key opens at the floor, and most keys take no part
    in the search for it."""
    day = [f"2026-01-0{i} 00:00:00" for i in range(1, 4)]
    rows = [(f"C{i}", day[0]) for i in range(2000)] + [("twice", day[1]), ("twice", day[2]), ("tied", day[1]), ("tied", day[1]), ("open", None)]
    history = spark.createDataFrame(rows, "customer_id string, f string").select("customer_id", F.to_timestamp_ntz("f").alias("valid_from"))
    seen = []

    def marked(*args):
        out = mark_repeated(*args)
        seen.append(out.where(args[2]).count())
        return out

    with mock.patch("dimstack.operators.dimensions.mark_repeated", marked):
        got = floor_first_version(history).select("customer_id", F.col("valid_from").cast("string").alias("f")).collect()
    floor = "1900-01-01 00:00:00"
    others = [("open", None), ("tied", floor), ("tied", floor), ("twice", floor), ("twice", day[2])]
    assert sorted((tuple(r) for r in got), key=str) == sorted([(f"C{i}", floor) for i in range(2000)] + others, key=str)
    assert 4 <= seen[0] < 50


def test_main_run_opened_most_versions(spark):
    history = spark.sql("SELECT explode(array(1, 2, 2, 3, NULL, NULL, NULL)) AS d").select(F.expr("make_timestamp_ntz(2026, 1, d, 12, 0, 0)").alias("valid_from"))
    assert main_run(history) == "2026-01-02 12:00:00"
    assert main_run(history.where("false")) is None
