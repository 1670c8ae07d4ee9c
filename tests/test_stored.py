"""Builds that continue a stored warehouse, and audits of its tables."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dimstack.operators.reconciliation import load_gap
from dimstack.plans import operations, reports
from dimstack.plans.stored import StoredWarehouse
from dimstack.plans.warehouse import AS_OF, Warehouse

DAY = dt.date(2026, 1, 1)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_builds_continue_stop_and_repeat(spark, sf001, monkeypatch):
    store = operations.first_build(Warehouse(spark, sf001))
    names = ("fact_transactions", "transactions_rejected", "dim_customer", "snap_customers")
    first = {name: rows_of(store.table(name)) for name in names}

    def stop(self, tables, run_ts):
        raise RuntimeError("stopped before the record was written")

    with monkeypatch.context() as patched:
        patched.setattr(StoredWarehouse, "commit", stop)
        with pytest.raises(RuntimeError):
            operations.load_and_build(store)
    assert {name: rows_of(store.table(name)) for name in names} == first

    operations.load_and_build(store)
    fact = store.table("fact_transactions")
    for key, dim in (("customer_sk", "dim_customer"), ("branch_sk", "dim_branch"), ("date_sk", "dim_date"), ("rate_sk", "dim_exchange_rate")):
        assert fact.join(store.table(dim), key, "left_anti").count() == 0
    second = {name: rows_of(store.table(name)) for name in names}
    kept = [r for r in second["fact_transactions"] if r[-1] == dt.datetime(2026, 4, 1)]
    assert kept and set(kept) < set(first["fact_transactions"]) and len(second["fact_transactions"]) > len(first["fact_transactions"])
    results = store.table("test_results").collect()
    assert len(results) == 71 and {r.run_ts for r in results} == {dt.datetime.fromisoformat(AS_OF)}

    operations.load_and_build(store)
    assert {name: rows_of(store.table(name)) for name in names} == second


def test_load_gap_finds_missing_outdated_and_moved_rows(spark):
    def at(day, hour=0):
        return dt.datetime(2026, 1, day, hour)

    staged = [("same", at(1), at(1), at(2)), ("missing", at(1), at(1), at(3)), ("outdated", at(5), at(4), at(3)), ("moved", at(6), at(7), at(3))]
    staged += [("no time", None, None, at(4)), ("no time now", None, None, at(4))]
    fact = [("same", at(1), at(1)), ("outdated", at(4), at(4)), ("moved", at(5), at(2)), ("no time", None, None), ("no time now", at(1), None), ("extra", at(1), at(9))]
    staged = spark.createDataFrame(staged, "transaction_id string, updated_at timestamp_ntz, transaction_ts timestamp_ntz, ingestion_ts timestamp_ntz")
    fact = spark.createDataFrame(fact, "transaction_id string, updated_at timestamp_ntz, transaction_ts timestamp_ntz")
    found = {r.load_day.day: tuple(r)[1:] for r in load_gap(staged, fact).collect()}
    assert found == {2: (1, 0, 0), 3: (3, 1, 2), 4: (2, 0, 1)}
    assert {tuple(r)[1:] for r in load_gap(staged, staged).collect()} == {(1, 0, 0), (3, 0, 0), (2, 0, 0)}


def rates(spark, *rows):
    return spark.createDataFrame([(c, d, Decimal(r)) for c, d, r in rows], "currency string, rate_date date, rate_to_idr decimal(18,4)")


def test_audits_see_damage_in_the_stored_fact(spark, sf001, monkeypatch):
    fact = Warehouse(spark, sf001).stored_fact()
    lost = fact.where("updated_at >= '2026-06-02'").agg(F.max("transaction_id")).first()[0]
    flagged = fact.where("is_quarantined").agg(F.min("transaction_id")).first()[0]
    assert lost != flagged
    damaged = fact.where(F.col("transaction_id") != lost).withColumn("is_quarantined", F.col("is_quarantined") & (F.col("transaction_id") != flagged))
    gap = reports.recent_load_gap(spark, sf001).first()
    monkeypatch.setattr(Warehouse, "stored_fact", lambda self: damaged)
    assert reports.reconcile_counts(spark, sf001).first().missing_rows == 1
    layers = {r.layer: r.row_count for r in reports.layer_row_audit(spark, sf001).collect()}
    assert layers["staging"] - layers["fact"] == 1 and layers["quarantine"] - layers["fact_quarantined"] >= 1
    assert reports.recent_load_gap(spark, sf001).first().mart_recent_tx == gap.mart_recent_tx - 1
    assert [r.transaction_id for r in reports.check_quarantine_consistency(spark, sf001).collect()] == [flagged]
