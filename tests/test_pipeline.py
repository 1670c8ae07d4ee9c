"""Whole-warehouse laws on the small tables."""

from pyspark.sql import functions as F

from dimstack.plans import reports as R
from dimstack.plans.warehouse import Warehouse


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_has_one_row_per_distinct_raw_id(spark, sf001):
    w = Warehouse(spark, sf001)
    fact = w.fact()
    ids = w.raw_transactions.select("transaction_id").distinct()
    assert fact.count() == ids.count() == fact.select("transaction_id").distinct().count()
    assert fact.join(ids, "transaction_id", "left_anti").count() == 0


def test_quarantine_equals_flagged_fact_rows(spark, sf001):
    w = Warehouse(spark, sf001)
    stg = w.staged_transactions()
    q = {r.transaction_id for r in w.quarantine(stg).collect()}
    f = {r.transaction_id for r in w.fact(stg).where("is_quarantined").collect()}
    assert q == f and len(q) > 0


def test_every_fact_key_has_a_parent(spark, sf001):
    assert R.check_relationships(spark, sf001).count() == 0
    assert R.check_unique_keys(spark, sf001).count() == 0


def test_plans_stay_native(spark, sf001):
    """No Python UDF and no nested-loop or cartesian join in the build."""
    w = Warehouse(spark, sf001)
    for df in [w.staged_transactions(), w.fact()]:
        p = plan_text(df)
        for bad in ["BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"]:
            assert bad not in p, bad


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    w = Warehouse(spark, sf001)
    df = w.raw_transactions.where(F.col("customer_id") == "C99999").select("transaction_id")
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(customer_id), EqualTo(customer_id,C99999)]" in p
    assert "ReadSchema: struct<transaction_id:string,customer_id:string>" in p


def test_daily_build_is_repeatable(spark, sf001, tmp_path):
    from dimstack.plans.ingest import daily_build

    w = Warehouse(spark, sf001)
    first = daily_build(w, str(tmp_path / "a"))
    again = daily_build(w, str(tmp_path / "a2"))
    cols = [c for c in first["fact"].columns if c != "loaded_at"]
    a = first["fact"].select(*cols).exceptAll(again["fact"].select(*cols)).count()
    assert a == 0 and first["fact"].count() == again["fact"].count()
    raw_ids = w.raw_after_ingest("transactions").select("transaction_id").distinct().count()
    assert first["fact"].count() == raw_ids
    assert first["test_results"].count() == 71


def test_ingest_twice_appends_nothing(spark, sf001, tmp_path):
    from dimstack.plans.ingest import ingest_landing

    w = Warehouse(spark, sf001)
    root = str(tmp_path / "raw")
    first = ingest_landing(w, root)
    assert first["transactions"].count() > 0
    again = ingest_landing(w, root)
    assert all(df.count() == 0 for df in again.values())
    # the re-delivered day is already loaded, so only the new drop appends
    paths = {r.source_file for r in first["transactions"].select("source_file").distinct().collect()}
    loaded = {r.source_file for r in w.raw_transactions.select("source_file").distinct().collect()}
    assert not (paths & loaded)


def test_incremental_merge_equals_full_build_for_changed_rows(spark, sf001):
    """Rows the lookback re-loads are identical to a full build of them."""
    merged = R.merge_fact_incremental(spark, sf001)
    w = Warehouse(spark, sf001)
    full = w.fact(w.staged_transactions(w.raw_after_ingest("transactions")))
    cols = [c for c in merged.columns if c != "loaded_at"]
    fresh = merged.where(F.col("loaded_at") == F.lit("2026-06-03 12:00:00").cast("timestamp_ntz")).select(*cols)
    assert fresh.count() > 0
    assert fresh.exceptAll(full.select(*cols)).count() == 0
    assert merged.count() == merged.select("transaction_id").distinct().count()


def test_day_bounded_reads_prune_partitions(spark, sf001, tmp_path):
    from dimstack.sources.sinks import publish

    w = Warehouse(spark, sf001)
    path = publish(w.fact(), str(tmp_path / "fact"), "tx_day", F.to_date("transaction_ts"), ["customer_sk", "branch_sk"])
    day = spark.read.parquet(path).where(F.col("tx_day") == F.lit("2026-06-01").cast("date"))
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(tx_day" in plan
    want = w.fact().where(F.to_date("transaction_ts") == F.lit("2026-06-01").cast("date")).count()
    assert day.count() == want > 0
    # rows inside a day folder are sorted by the cluster keys
    keys = [(r.customer_sk, r.branch_sk) for r in day.select("customer_sk", "branch_sk").collect()]
    assert keys == sorted(keys)


def test_replayed_days_change_nothing_already_loaded(spark, sf001):
    rows = R.replay_daily_builds(spark, sf001).collect()
    by_day = {r.replay_day: r for r in rows}
    repeat = by_day[None]
    assert repeat.files_loaded == 0 and repeat.rows_appended == 0
    days = [r for r in rows if r.replay_day is not None]
    # the re-delivered day was already loaded; only the new drop appends
    assert [r.files_loaded > 0 for r in sorted(days, key=lambda r: r.replay_day)] == [False, True]
    assert len({r.fact_rows for r in rows if r.replay_day is None or r.files_loaded > 0}) == 1
