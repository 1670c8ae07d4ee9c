import datetime as dt

from dimstack.operators import checks as K


def test_each_check_catches_a_planted_fault(spark):
    df = spark.createDataFrame([("a", "USD", 1), ("a", "usd", None), (None, None, 2)], "id string, cur string, n int")
    assert [(r.key_value, r.occurrences) for r in K.check_unique(df, "id").collect()] == [("a", 2)]
    assert sorted((r.column_name, r.id) for r in K.check_not_null(df, ["n", "cur"], "id").collect() if r.id) == [("n", "a")]
    assert [(r.value, r.rows) for r in K.check_accepted_values(df, "cur", ["USD", "IDR"]).collect()] == [("usd", 1)]
    parent = spark.createDataFrame([(1,)], "n int")
    assert [(r.key_value, r.rows) for r in K.check_relationships(df, "n", parent, "n").collect()] == [(2, 1)]


def fact(spark, rows):
    return spark.createDataFrame(
        rows, "transaction_id string, amount_original decimal(18,4), is_quarantined boolean, dq_reason string, transaction_ts timestamp_ntz"
    )


def test_invariants(spark):
    from decimal import Decimal

    f = fact(spark, [
        ("t1", Decimal(-1), False, None, dt.datetime(2026, 6, 1)),
        ("t2", Decimal(1), True, None, dt.datetime(2026, 6, 3, 23)),
        ("t3", Decimal(1), False, "x", dt.datetime(2026, 6, 5)),
        ("t4", Decimal(1), False, None, dt.datetime(2026, 6, 4)),
    ])
    assert [r.transaction_id for r in K.check_amount_non_negative(f).collect()] == ["t1"]
    assert sorted(r.transaction_id for r in K.check_quarantine_consistency(f).collect()) == ["t2", "t3"]
    got = sorted((r.transaction_id, r.days_in_future) for r in K.check_no_future_dates(f, "2026-06-03 12:00:00").collect())
    assert got == [("t3", 2), ("t4", 1)]


def test_row_count_in_range(spark):
    from decimal import Decimal

    def rows(counts):
        out = []
        for day, n in counts.items():
            out += [(f"{day}-{i}", Decimal(1), False, None, dt.datetime(2026, 6, day, 1)) for i in range(n)]
        return fact(spark, out)

    half = K.check_row_count_in_range(rows({1: 4, 2: 4, 3: 2}), "2026-06-03 12:00:00").collect()[0]
    assert (half.today_rows, half.mean7, half.passed) == (2, 4.0, True)
    low = K.check_row_count_in_range(rows({1: 4, 2: 4, 3: 1}), "2026-06-03 12:00:00").collect()[0]
    assert low.passed is False
    none_today = K.check_row_count_in_range(rows({1: 4}), "2026-06-03 12:00:00").collect()[0]
    assert none_today.today_rows is None and none_today.passed is True


def test_declared_suite_has_71_tests():
    suite = K.declared_suite()
    assert len(suite) == 71 and len({t.name for t in suite}) == 71


def test_uniqueness_is_tested_on_few_rows(spark):
    df = spark.range(3000).selectExpr("IF(id < 20, 'twice' || id % 10, IF(id < 30, NULL, 'k' || id)) AS id")
    left = K.possibly_repeated(df, "id").localCheckpoint()
    assert left.count() < 100
    assert sorted(map(tuple, K.check_unique(left, "id").collect())) == [(f"twice{i}", 2) for i in range(10)]
    suite = [K.Test("t", "id", "unique")]
    assert K.run_checks({"t": df}, suite, "2026-06-03 12:00:00").first()["failures"] == 10
