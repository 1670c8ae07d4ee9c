import datetime as dt

from pyspark.sql import functions as F

from dimstack.operators import diagnostics as D
from dimstack.operators import monitoring as M

AS_OF = "2026-06-03 12:00:00"
FACT = "transaction_id string, transaction_ts timestamp_ntz, updated_at timestamp_ntz, is_quarantined boolean, loaded_at timestamp_ntz"


def fact(spark, upd):
    return spark.createDataFrame([("t", upd, upd, False, dt.datetime(2026, 6, 3, 12))], FACT)


def status(spark, s):
    return spark.createDataFrame([(s,)], "run_status string")


def test_freshness_scales(spark):
    f = fact(spark, dt.datetime(2026, 6, 2, 11, 30))  # 24.5 hours before as_of
    assert M.freshness_status(f, AS_OF).collect()[0].freshness_status == "WARN"
    a = M.freshness_alert(f, AS_OF, status(spark, "success")).collect()[0]
    assert (a.status, a.signal, a.alert_team, a.severity, a.lag_hours) == ("WARNING", "source_delay", "operations", 1, 24.5)
    empty = f.where(F.lit(False))
    assert M.freshness_status(empty, AS_OF).collect()[0].freshness_status == "OK"
    e = M.freshness_alert(empty, AS_OF, status(spark, "success")).collect()[0]
    assert (e.status, e.signal) == ("CRITICAL", "no_data")
    failed = M.freshness_alert(f, AS_OF, status(spark, "failed")).collect()[0]
    assert (failed.signal, failed.alert_team) == ("pipeline_failure", "data_engineering")


def test_run_status(spark):
    df = spark.createDataFrame(
        [("a", [("m", "success", 1.0), ("t", "fail", 1.0)]), ("b", []), ("c", None), ("d", [("m", None, 1.0), ("t", "pass", 1.0)]),
         ("e", [("m", "ERROR", 1.0)])],
        "invocation_id string, results array<struct<unique_id:string,status:string,execution_time:double>>",
    )
    got = {r.invocation_id: (r.run_status, r.entries) for r in M.run_status(df).collect()}
    assert got == {"a": ("failed", 2), "b": ("unknown", 0), "c": ("unknown", 0), "d": ("success", 2), "e": ("success", 1)}


def test_volume_baseline_always_one_row(spark):
    f = fact(spark, dt.datetime(2026, 6, 1, 10))
    r = M.volume_baseline(f, AS_OF).collect()
    assert len(r) == 1 and (r[0].status, r[0].today_count, r[0].trailing_7d_avg) == ("NO_DATA_TODAY", 0, 1.0)


def test_late_and_lookback_truncation(spark):
    stg = spark.createDataFrame(
        [("t1", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2, 0, 30)),
         ("t2", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2, 1, 0)),
         ("t3", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 4, 21, 36)),
         ("t4", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 5, 0, 0))],
        "transaction_id string, transaction_ts timestamp_ntz, updated_at timestamp_ntz",
    )
    late = D.late_arrivals(stg).collect()[0]
    assert late.late_rows == 3  # 24.5 h is not late; 25 h is
    assert [r.transaction_id for r in D.lookback_violations(stg, 3).collect()] == ["t4"]  # 3.9 days is not


def test_dq_summary_shares(spark):
    rej = spark.createDataFrame(
        [("a|b", dt.datetime(2026, 6, 1)), ("a", dt.datetime(2026, 6, 2)), ("a||", dt.datetime(2026, 6, 2))],
        "dq_reason string, rejected_at timestamp_ntz",
    )
    got = {r.reason: (r.occurrences, r.days_seen, round(r.pct_of_total, 4)) for r in M.dq_summary(rej).collect()}
    assert got == {"a": (3, 2, 0.75), "b": (1, 1, 0.25)}


def test_run_results_files(spark, tmp_path):
    import json

    # Made-up build result documents for the test.
    docs = {
        "a.json": {"invocation_id": "a", "generated_at": "2026-06-02T01:00:00", "results": [{"unique_id": "m", "status": "error", "execution_time": 1.0}]},
        "b.json": {"invocation_id": "b", "generated_at": "2026-06-03T01:00:00", "results": [{"unique_id": "m", "status": "success", "execution_time": 2.0}]},
    }
    for name, doc in docs.items():
        (tmp_path / name).write_text(json.dumps(doc))
    df = M.read_run_results(spark, str(tmp_path))
    got = {r.invocation_id: r.run_status for r in M.run_status(df).collect()}
    assert got == {"a": "failed", "b": "success"}
    assert M.latest_run_status(df).collect()[0].run_status == "success"
