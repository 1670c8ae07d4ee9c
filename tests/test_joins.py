import datetime as dt
import random
from unittest import mock

from pyspark.sql import functions as F

from dimstack.operators import joins as J
from dimstack.operators.dimensions import customer_keys, dim_customer
from dimstack.operators.joins import point_in_time_join
from dimstack.operators.snapshot import scd_id
from dimstack.operators.staging import CUSTOMER_COLUMNS


def test_asof_matches_brute_force(spark):
    left = spark.createDataFrame(
        [(i, random.Random(i).choice(["A", "B", None]), dt.date(2025, 1, 1) + dt.timedelta(days=random.Random(i + 7).randint(-20, 400)))
         for i in range(300)] + [(999, "A", None)],
        "id int, k string, d date",
    )
    right = spark.createDataFrame(
        [(k, dt.date(2025, m, 1), m * 10 + (k == "B")) for k in ["A", "B"] for m in range(1, 13)], "k string, rd date, v int"
    )
    small = J.asof_join(left, right, ["k"], "d", "rd")
    a = sorted((r.id, r.rd, r.v) for r in small.collect())
    assert len(a) == 301
    # brute force
    rr = right.collect()
    for r in small.collect():
        cands = [x for x in rr if r.k is not None and r.d is not None and x.k == r.k and x.rd <= r.d]
        best = max(cands, key=lambda x: x.rd) if cands else None
        assert (r.rd, r.v) == ((best.rd, best.v) if best else (None, None))


def test_point_in_time_boundaries_and_overlaps(spark):
    def t(d, h=0):
        return dt.datetime(2026, 1, d, h)

    dim = spark.createDataFrame(
        [("C1", 1, t(1), t(5)), ("C1", 2, t(5), None), ("C2", 3, t(1), t(10)), ("C2", 4, t(3), t(4))],
        "k string, sk long, vf timestamp_ntz, vt timestamp_ntz",
    )
    facts = spark.createDataFrame(
        [("f1", "C1", t(5)), ("f2", "C1", t(4, 23)), ("f3", "C1", dt.datetime(2025, 1, 1)), ("f4", "C2", t(3, 12)),
         ("f5", "C2", t(4, 1)), ("f6", None, t(5)), ("f7", "C1", None), ("f8", "C9", t(5))],
        "id string, k string, ts timestamp_ntz",
    )
    out = {r.id: r.sk for r in J.point_in_time_join(facts, dim, "k", "ts", "vf", "vt", ["sk"], {"sk": -1}).collect()}
    assert out == {"f1": 2, "f2": 1, "f3": -1, "f4": 4, "f5": 3, "f6": -1, "f7": -1, "f8": -1}


def test_point_in_time_matches_brute_force(spark):
    rnd = random.Random(3)
    base = dt.datetime(2026, 1, 1)
    dims = []
    for k in range(5):
        for v in range(rnd.randint(1, 5)):
            a = rnd.randint(0, 50)
            b = None if rnd.random() < 0.3 else a + rnd.randint(1, 20)
            dims.append((f"K{k}", k * 100 + v, base + dt.timedelta(days=a), None if b is None else base + dt.timedelta(days=b)))
    facts = [(i, f"K{rnd.randint(0, 5)}", base + dt.timedelta(days=rnd.randint(-5, 80), hours=rnd.randint(0, 23))) for i in range(400)]
    d = spark.createDataFrame(dims, "k string, sk long, vf timestamp_ntz, vt timestamp_ntz")
    f = spark.createDataFrame(facts, "id int, k string, ts timestamp_ntz")
    got = {r.id: r.sk for r in J.point_in_time_join(f, d, "k", "ts", "vf", "vt", ["sk"], {"sk": -1}).collect()}
    for i, k, ts in facts:
        cands = [x for x in dims if x[0] == k and x[2] <= ts and (x[3] is None or ts < x[3])]
        want = max(cands, key=lambda x: (x[2], x[1]))[1] if cands else -1
        assert got[i] == want, (i, k, ts)


def test_orphans_ignore_null_parent_keys(spark):
    child = spark.createDataFrame([("t1", "C1"), ("t2", "C2"), ("t3", None)], "id string, k string")
    parent = spark.createDataFrame([("C1",), (None,)], "k string")
    assert [r.id for r in J.orphan_rows(child, parent, "k").collect()] == ["t2"]


def test_fanout_audit_counts_products(spark):
    facts = spark.createDataFrame([("t1", "C1", "B1"), ("t2", "C1", "B2"), ("t3", "C3", "B1")], "id string, customer_id string, branch_id string")
    cust = spark.createDataFrame([("C1",), ("C1",), ("C3",)], "customer_id string")
    br = spark.createDataFrame([("B1",), ("B1",), ("B1",)], "branch_id string")
    r = J.join_fanout_audit(facts, [(cust, "customer_id"), (br, "branch_id")]).collect()[0]
    assert (r.raw_transactions, r.after_inner_join, r.net_delta) == (3, 2 * 3 + 1 * 3, 6)


def test_customer_keys_of_plain_customers_are_not_looked_up(spark):
    """Given the run that opened most versions, keys are as without it, and only
    transactions of customers with another history reach the join."""
    run, later = "2026-01-01 00:00:00", "2026-03-01 00:00:00"
    ids = [f"C{i:03d}" for i in range(200)]
    versions = [(c, run, None) for c in ids] + [("changed", run, later), ("changed", later, None), ("new", later, None), ("gone", run, later)]
    history = spark.createDataFrame(versions, "customer_id string, f string, t string").select(
        "customer_id", *[F.lit(None).cast("string").alias(c) for c in CUSTOMER_COLUMNS[1:]],
        F.to_timestamp_ntz("f").alias("valid_from"), F.to_timestamp_ntz("t").alias("valid_to"),
    ).withColumn("scd_id", scd_id(F.col("customer_id"), F.col("valid_from")))
    dim = dim_customer(history).localCheckpoint()
    times = ["1899-12-31 00:00:00", "2025-05-01 00:00:00", "2026-03-01 00:00:00", None]
    rows = [(c, t) for c in [*ids, "changed", "new", "gone", "unknown", None] for t in times]
    stg = spark.createDataFrame(rows, "customer_id string, t string").select("customer_id", F.to_timestamp_ntz("t").alias("transaction_ts"))
    got, want = customer_keys(stg, dim, run), customer_keys(stg, dim)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert got.where("customer_sk != -1").count() == 2 * 200 + 2 + 2 + 1

    reached = []

    def look_up(facts, *args):
        reached.extend(r.customer_id for r in facts.select("customer_id").distinct().collect())
        return point_in_time_join(facts, *args)

    with mock.patch("dimstack.operators.dimensions.point_in_time_join", look_up):
        customer_keys(stg, dim, run)
    assert {"changed", "new", "gone", "unknown", None} <= set(reached) and len(reached) < 20
