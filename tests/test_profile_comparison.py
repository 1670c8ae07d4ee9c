"""Defect profiles are compared by shares, and only real moves stand out."""

from dimstack.operators.profiling import compare_profiles
from dimstack.plans import reports

PROFILE = "metric string, computed double, rows long"


def test_moves_stand_out_and_growth_does_not(spark):
    before = [
        ("grown", 50.0, 1000), ("moved", 5000.0, 10000), ("by_chance", 3.0, 1000), ("appeared", 0.0, 100000),
        ("mean", 2.0, None), ("steady_mean", 2.0, None), ("no_value", None, None), ("lost", 1.0, None), ("gone", 1.0, 10), ("empty", 0.0, 0),
    ]
    now = [
        ("grown", 500.0, 10000), ("moved", 5400.0, 10000), ("by_chance", 5.0, 1000), ("appeared", 40.0, 100000),
        ("mean", 2.2, None), ("steady_mean", 2.05, None), ("no_value", None, None), ("lost", None, None), ("new", 1.0, 10), ("empty", 0.0, 0),
    ]
    got = compare_profiles(spark.createDataFrame(now, PROFILE), spark.createDataFrame(before, PROFILE))
    match = {r.metric: r.match for r in got.collect()}
    assert {m for m, same in match.items() if same} == {"grown", "by_chance", "steady_mean", "no_value", "empty"}
    assert {m for m, same in match.items() if same is False} == {"moved", "appeared", "mean", "lost", "gone", "new"}


def test_profile_of_the_feeds(spark, sf001):
    rows = reports.compare_profile_metrics(spark, sf001).collect()
    by_name = {r.metric: r for r in rows}
    assert len(by_name) == len(rows) > 40
    total = by_name["transactions.total_rows"]
    assert total.computed > total.expected and total.match
    assert by_name["transactions.min_amount"].computed_share is None
    assert all(r.match is not None for r in rows)
