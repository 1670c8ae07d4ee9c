import datetime as dt
import random

from pyspark.sql import functions as F

from dimstack.operators import staging as S

RAW_T = (
    "transaction_id string, customer_id string, branch_id string, transaction_date string, amount decimal(18,4), "
    "payment_method string, transaction_status string, channel string, updated_at string, merchant_category string, "
    "device_type string, currency string, fraud_flag string, promo_code string, ingestion_ts timestamp_ntz, "
    "source_file string"
)
RATES = "currency string, rate_date date, rate_to_idr decimal(18,4)"
AS_OF = "2026-06-03 12:00:00"


def tx(tid, amount="10.0", status="SUCCESS", cust="C1", branch="B001", date="2026-01-10 10:00:00",
       upd="2026-01-10 11:00:00", cur="USD", ing=dt.datetime(2026, 1, 11), fraud="N"):
    from decimal import Decimal

    return (tid, cust, branch, date, None if amount is None else Decimal(amount), "Cash", status, "WEB", upd,
            "FOOD", "IOS", cur, fraud, None, ing, "landing/x.csv")


def rates(spark):
    return spark.createDataFrame(
        [("USD", dt.date(2025, 1, 1), 15000), ("USD", dt.date(2026, 1, 1), 16000), ("IDR", dt.date(2025, 1, 1), 1)],
        "currency string, rate_date date, rate_to_idr int",
    ).select("currency", "rate_date", F.col("rate_to_idr").cast("decimal(18,4)"))


def test_valid_change_time_beats_unparsable(spark):
    raw = spark.createDataFrame(
        [tx("T1", amount="1", upd="2026-01-10 11:00:00", ing=dt.datetime(2026, 1, 1)),
         tx("T1", amount="2", upd="2026-01-10", ing=dt.datetime(2026, 2, 1))], RAW_T)
    out = S.dedup_latest_transactions(raw).collect()
    assert len(out) == 1 and float(out[0].amount) == 1.0


def test_customer_dedup_is_order_independent(spark):
    cols = "customer_id string, customer_name string, city string, registration_date string, customer_status string, " \
           "customer_segment string, email string, phone_number string, birth_date string, occupation string, " \
           "income_band string, kyc_status string, ingestion_ts timestamp_ntz, source_file string"
    base = ["C1", "Ana", "Kota", "2025-01-01 10:00:00", "ACTIVE", "GOLD", None, "081", "1990-01-01", "Doctor", "<5M", "VERIFIED",
            dt.datetime(2025, 1, 2), "f.csv"]
    rows = []
    for email in ["a@x", "b@x", None, "c@x"]:
        r = list(base)
        r[6] = email
        rows.append(tuple(r))
    survivors = set()
    for seed in range(4):
        random.Random(seed).shuffle(rows)
        df = spark.createDataFrame(rows, cols).repartition(3)
        survivors.add(S.stage_customers(df).collect()[0].email)
        survivors.add(("raw", S.dedup_customers(df).collect()[0].email))
    assert survivors == {"c@x", ("raw", "c@x")}


def test_reason_order_and_three_valued_flags(spark):
    raw = spark.createDataFrame(
        [tx("T1", amount="-5", branch="B999"), tx("T2", amount=None), tx("T3", amount="5", date="2026-06-03 23:00:00"),
         tx("T4", amount="-1", status="success")], RAW_T)
    out = {r.transaction_id: r for r in S.stage_transactions(raw, rates(spark), AS_OF).collect()}
    assert out["T1"].dq_reason == "negative_amount|broken_fk_branch|status_amount_conflict"
    assert out["T2"].dq_reason == "null_amount" and out["T2"].is_negative_amount is None
    assert out["T3"].dq_reason is None  # later today is not a future date
    assert out["T4"].dq_reason == "negative_amount"  # lower-case status escapes the conflict rule


def test_rates_before_first_on_date_and_after_last(spark):
    raw = spark.createDataFrame(
        [tx("T1", date="2024-12-31 10:00:00"), tx("T2", date="2026-01-01 00:00:00"), tx("T3", date="2030-01-01 00:00:00"),
         tx("T4", cur="idr", date="2024-06-01 00:00:00"), tx("T5", date="2026-01-0")], RAW_T)
    out = {r.transaction_id: r for r in S.stage_transactions(raw, rates(spark), AS_OF).collect()}
    assert out["T1"].rate_date is None and out["T1"].amount_idr is None
    assert out["T2"].rate_date == dt.date(2026, 1, 1) and float(out["T2"].amount_idr) == 160000.0
    assert out["T3"].rate_date == dt.date(2026, 1, 1)
    assert out["T4"].currency == "IDR" and out["T4"].amount_idr is None
    assert out["T5"].transaction_ts is None and out["T5"].rate_to_idr is None


def test_changed_since_before_dedup_equals_filter_after(spark, sf001):
    from dimstack.plans.warehouse import Warehouse
    from dimstack.functions.columns import ts_literal

    w = Warehouse(spark, sf001)
    bound = ts_literal("2026-05-25 00:00:00")
    early = S.stage_transactions(w.raw_transactions, w.rates, AS_OF, changed_since=bound)
    late = w.staged_transactions().where(F.col("updated_at") >= bound)
    assert sorted(map(tuple, early.collect())) == sorted(map(tuple, late.collect()))


def test_branch_latest_delivery_wins(spark):
    cols = "branch_id string, branch_name string, region string, branch_status string, branch_type string, " \
           "opening_date string, manager_name string, city string, ingestion_ts timestamp_ntz, source_file string"
    rows = [("B001", "Cabang Kota", "west", "ACTIVE", "REGULAR", "2010-01-01", "Old", "Kota", dt.datetime(2025, 1, 1), "a"),
            ("B001", "Cabang Kota", "West", "inactive", "REGULAR", "2010/01/01", "New", "Kota", dt.datetime(2026, 1, 1), "b")]
    out = S.stage_branches(spark.createDataFrame(rows, cols)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.manager_name, r.branch_status, r.region, r.opening_date, r.branch_name_city_mismatch) == ("New", "INACTIVE", "WEST", None, False)


def test_rules_match_a_python_restatement_on_random_rows(spark):
    from decimal import Decimal

    rnd = random.Random(11)
    amounts = [None, "-5", "0", "12.5", "-0.0001"]
    statuses = ["SUCCESS", "success", "FAILED", None]
    custs = ["C99999", "C1", None, " C99999"]
    branches = ["B999", "b999", "B001", None]
    dates = ["2026-06-03 23:59:59", "2026-06-04 00:00:00", "2026-02-30 00:00:00", "2026-06-04", None, "2025-01-01 00:00:00"]
    rows = [tx(f"T{i}", amount=rnd.choice(amounts), status=rnd.choice(statuses), cust=rnd.choice(custs),
               branch=rnd.choice(branches), date=rnd.choice(dates)) for i in range(300)]
    out = {r.transaction_id: r.dq_reason for r in S.stage_transactions(spark.createDataFrame(rows, RAW_T), rates(spark), AS_OF).collect()}

    def parse(s):
        try:
            return dt.datetime.strptime(s.strip(), "%Y-%m-%d %H:%M:%S")
        except (AttributeError, ValueError):
            return None

    for r in rows:
        tid, cust, branch, date, amount, status = r[0], r[1], r[2], r[3], r[4], r[6]
        ts = parse(date)
        tags = []
        if amount is None:
            tags.append("null_amount")
        if amount is not None and amount < 0:
            tags.append("negative_amount")
        if ts is not None and ts.date() > dt.date(2026, 6, 3):
            tags.append("future_date")
        if cust == "C99999":
            tags.append("broken_fk_customer")
        if branch == "B999":
            tags.append("broken_fk_branch")
        if status == "SUCCESS" and amount is not None and amount < Decimal(0):
            tags.append("status_amount_conflict")
        assert out[tid] == ("|".join(tags) or None), r


def test_only_repeated_keys_are_shuffled_whole(spark):
    """Keys with one row keep it in place, and the result is that of a full dedup."""
    from dimstack.operators.dedup import dedup_latest, dedup_mostly_unique, mark_repeated

    rows = [(f"T{i}", v, f"text {i} {v}") for i in range(3000) for v in range(1 + (i % 30 == 0) * 2)] + [(None, 1, "a"), (None, 2, "b")]
    df = spark.createDataFrame(rows, "k string, v int, t string")
    order = [F.col("v").desc()]
    assert sorted(map(str, dedup_mostly_unique(df, "k", order).collect())) == sorted(map(str, dedup_latest(df, "k", order).collect()))
    marked = mark_repeated(df, "k", "repeated").where("repeated").count()
    assert 302 <= marked < 330
    assert dedup_mostly_unique(df.where("v < 0"), "k", order).count() == 0


def test_staged_rows_are_not_shuffled_for_their_rate(spark, tmp_path):
    from dimstack.operators.joins import asof_join

    rates = spark.createDataFrame([("USD", dt.date(2026, 1, 1), 1), ("USD", dt.date(2026, 2, 1), 2)], "currency string, rate_date date, rate int")
    rates.write.parquet(f"{tmp_path}/rates")
    rates = spark.read.parquet(f"{tmp_path}/rates")
    paid = spark.range(1000).selectExpr("id", "'USD' AS currency", "date_add(DATE '2025-12-30', CAST(id AS INT)) AS day")
    joined = asof_join(paid, rates, ["currency"], "day", "rate_date")
    assert [r["rate"] for r in joined.orderBy("id").collect()] == [None] * 2 + [1] * 31 + [2] * 967
    assert "SortMergeJoin" not in joined._jdf.queryExecution().executedPlan().toString()
