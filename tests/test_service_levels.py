"""Service levels, failing nodes and table alerts, on rows made up here."""

import datetime as dt
import random

from dimstack.operators.service_levels import failing_nodes, slo_attainment, table_freshness

T0 = dt.datetime(2026, 3, 1)


def test_failing_nodes_by_brute_force(spark):
    rnd = random.Random(7)
    builds = []
    for k in range(40):
        entries = [(rnd.choice(["a", "b", "c", None]), rnd.choice(["pass", "success", "error", "fail", "skipped", "Error", None]), 1.0) for _ in range(rnd.randint(0, 6))]
        # Several builds share a time, and some have no list.
        builds.append((f"i{rnd.random()}", T0 + dt.timedelta(days=k // 3), None if k % 13 == 0 else [*entries, None]))
    schema = "invocation_id string, generated_at timestamp_ntz, results array<struct<unique_id: string, status: string, execution_time: double>>"
    found = {r.unique_id: tuple(r)[1:] for r in failing_nodes(spark.createDataFrame(builds, schema)).collect()}
    expected = {}
    for node in "abc":
        history = []
        for _, at, entries in sorted(builds, key=lambda b: (b[1], b[0])):
            states = [e[1] for e in entries or [] if e and e[0] == node and e[1]]
            if set(states) - {"skipped"}:
                history.append((at, bool({"error", "fail"} & set(states))))
        series = []
        for at, failed in history:
            series = [*series, at] if failed else []
        expected[node] = (len(history), sum(f for _, f in history), bool(series), series[0] if series else None)
    assert found == expected


def test_service_levels_by_day(spark):
    def at(day, hour, minute=0):
        return T0 + dt.timedelta(days=day, hours=hour, minutes=minute)

    runs = [
        ("r0", "build", "SUCCESS", at(0, 3), at(0, 4)),  # in time; the mart holds nothing yet
        ("r1", "build", "FAILED", at(1, 3), at(1, 3, 10)), ("r2", "build", "SUCCESS", at(1, 5), at(1, 6)),
        ("r2", "build", "SUCCESS", at(1, 5), at(1, 6)),  # repeated; no runs on day 2
        ("r3", "build", "RUNNING", at(3, 3), None), ("r4", "other", "SUCCESS", at(4, 1), at(4, 2)),
    ]
    runs = spark.createDataFrame(runs, "run_id string, job_name string, status string, started_at timestamp_ntz, finished_at timestamp_ntz")
    raw = [(at(1, 5), "2026-03-01 12:00:00"), (at(1, 5), "not a time"), (at(1, 6), "2026-03-09 00:00:00"), (at(9, 0), None)]
    raw = spark.createDataFrame(raw, "ingestion_ts timestamp_ntz, updated_at string")
    found = {r.slo: tuple(r)[1:] for r in slo_attainment(runs, raw, "build", "2026-03-05").collect()}
    assert found == {"freshness": (5, 1, 0.2, 0.99, False), "run_success": (5, 1, 0.2, 0.99, False), "latency": (5, 1, 0.2, 1.0, False)}
    assert {tuple(r)[1:4] for r in slo_attainment(runs, raw, "unknown", "2026-03-05").collect()} == {(0, 0, None)}


def test_an_unreadable_table_has_its_own_alert(spark, tmp_path):
    def table(name, rows, schema="updated_at timestamp_ntz"):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    paths = {"missing": str(tmp_path / "missing"), "no column": table("no column", [(1,)], "n int"), "damaged": table("damaged", [(T0,)])}
    for file in (tmp_path / "damaged").glob("*.parquet"):
        file.write_bytes(b"PAR1 made up for the test PAR1")
    for file in (tmp_path / "damaged").glob(".*.crc"):
        file.unlink()
    hours = {"future": -3, "fresh": 24, "late": 24.5, "stale": 49}
    paths |= {name: table(name, [(T0 - dt.timedelta(hours=h),), (None,)]) for name, h in hours.items()} | {"empty": table("empty", [])}
    found = {r.table_name: r for r in table_freshness(spark, paths, "2026-03-01 00:00:00").collect()}
    assert {n: (r.status, r.signal, r.severity) for n, r in found.items()} == {
        **dict.fromkeys(["missing", "no column", "damaged"], ("CRITICAL", "check_error", 2)), "empty": ("CRITICAL", "no_data", 2),
        "future": ("OK", "healthy", 0), "fresh": ("OK", "healthy", 0), "late": ("WARNING", "source_delay", 1), "stale": ("CRITICAL", "source_delay", 2),
    }
    assert all((r.error is not None) == (r.signal == "check_error") and (not r.error or r.error.strip()) for r in found.values())
    assert found["late"].lag_hours == 24.5 and found["missing"].lag_hours is found["empty"].last_updated_at is None
