import datetime as dt

from pyspark.sql import functions as F

from dimstack.functions import columns as C


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).collect()[0]["r"]


def test_parse_ts_is_strict(spark):
    for bad in ["2025-03-04", "2025-02-30 05:06:07", "2025-03-04 05:06:07.5", "2025-03-04T05:06:07", "04/03/2025 05:06", None]:
        assert one(spark, C.parse_ts("s"), bad) is None, bad
    assert one(spark, C.parse_ts("s"), "  2025-03-04 05:06:07 ") == dt.datetime(2025, 3, 4, 5, 6, 7)


def test_parse_date_is_strict(spark):
    assert one(spark, C.parse_date("s"), "2025-03-04") == dt.date(2025, 3, 4)
    assert one(spark, C.parse_date("s"), "04/03/2025") is None
    assert one(spark, C.parse_date("s"), "2025-02-30") is None


def test_parse_ts_lenient_forms(spark):
    cases = {
        "2025-03-04": dt.datetime(2025, 3, 4),
        "2025-03-04T05:06:07": dt.datetime(2025, 3, 4, 5, 6, 7),
        "2025-03-04 05:06:07.5": dt.datetime(2025, 3, 4, 5, 6, 7, 500000),
        "04/03/2025 05:06": dt.datetime(2025, 3, 4, 5, 6),
        "2025-02-30 01:00:00": None,
        "garbage": None,
    }
    for text, want in cases.items():
        assert one(spark, C.parse_ts_lenient("s"), text) == want, text


def test_surrogate_int_matches_known_key(spark):
    assert one(spark, C.surrogate_int("s"), "B001") == 690073563130151186


def test_surrogate_key_marks_nulls(spark):
    got = one(spark, C.surrogate_key([F.col("s"), F.lit(None).cast("string")]), "T1")
    want = one(spark, F.md5(F.lit("T1-_dbt_utils_surrogate_key_null_")), "x")
    assert got == want


def test_yn_to_bool(spark):
    assert [one(spark, C.yn_to_bool("s"), v) for v in ["Y", "n", "x", None]] == [True, False, None, None]


def test_calendar_parts_sunday_is_one(spark):
    parts = C.calendar_parts(F.col("d"))
    row = spark.createDataFrame([(dt.date(2026, 6, 7),)], "d date").select(
        C.date_key("d").alias("k"), parts["day_of_week"].alias("w"), parts["is_weekend"].alias("we")
    ).collect()[0]
    assert (row.k, row.w, row.we) == (20260607, 1, True)


def test_elapsed_truncates_toward_zero(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 6, 2, 11, 30), dt.datetime(2026, 6, 3, 12, 0))], "a timestamp_ntz, b timestamp_ntz"
    )
    r = df.select(C.elapsed("HOUR", "a", "b").alias("h"), C.elapsed("HOUR", "b", "a").alias("neg"),
                  C.fractional_hours("a", "b").alias("f")).collect()[0]
    assert (r.h, r.neg, r.f) == (24, -24, 24.5)


def test_like_contains_wildcards(spark):
    df = spark.createDataFrame(
        [("cabang kota lama", "kota_lama"), ("x%y", "%"), ("abc", "a\\c"), ("a\\c", "a\\c"), ("abc", None)],
        "n string, c string",
    )
    got = [r.m for r in df.select(C.like_contains("n", "c").alias("m")).collect()]
    assert got == [True, True, False, True, None]
