"""Reports without a SQL restatement, checked by brute force in Python on
the small tables."""

import csv
import io
import math

from pyspark.sql import functions as F

from dimstack.plans import reports as R
from dimstack.plans.warehouse import Warehouse


def landing_records(spark, folder, entity="transactions"):
    out = []
    for r in spark.read.parquet(f"{folder}/landing_files.parquet").collect():
        name = r.path.rsplit("/", 1)[-1]
        if not name.startswith(entity):
            continue
        rows = list(csv.reader(io.StringIO(r.content, newline="")))
        header, recs = rows[0], [x for x in rows[1:] if x]
        out += [(r.path, dict(zip(header, [v or None for v in rec]))) for rec in recs]
    return out


def test_read_landing_transactions_matches_csv_module(spark, sf01):
    got = R.read_landing_transactions(spark, sf01)
    want = landing_records(spark, sf01)
    assert got.count() == len(want)
    def key(t):
        return [(x is None, x or "") for x in t]

    pairs = sorted(((p, d["transaction_id"], d.get("loyalty_tier")) for p, d in want), key=key)
    assert sorted(((r.source_file, r.transaction_id, r.loyalty_tier) for r in got.collect()), key=key) == pairs


def test_conform_keeps_contract_order(spark, sf01):
    df = R.conform_to_contract(spark, sf01)
    assert df.columns == R.TRANSACTION_CONTRACT
    assert df.count() == len(landing_records(spark, sf01))


def test_skip_loaded_and_evolve(spark, sf01):
    w = Warehouse(spark, sf01)
    loaded = {r.source_file for r in w.raw_transactions.select("source_file").distinct().collect()}
    loaded |= {r.source_file for r in w.raw_customers.select("source_file").distinct().collect()}
    loaded |= {r.source_file for r in w.raw_branches.select("source_file").distinct().collect()}
    paths = {r.path for r in w.landing_files.collect()}
    assert {r.path for r in R.skip_loaded_files(spark, sf01).collect()} == paths - loaded
    schema = R.evolve_raw_schema(spark, sf01).orderBy("position").collect()
    raw_cols = w.raw_transactions.columns
    assert [r.column_name for r in schema[: len(raw_cols)]] == raw_cols
    assert all(not r.is_new for r in schema[: len(raw_cols)])
    assert [(r.column_name, r.data_type, r.is_new) for r in schema[len(raw_cols):]] == [("loyalty_tier", "string", True)]


def test_missing_columns_are_empty_and_contract_violations_too(spark, sf01):
    assert R.missing_columns(spark, sf01).count() == 0
    assert R.contract_violations(spark, sf01).count() == 0


def test_backfill_is_bounded_and_repeatable(spark, sf01):
    rows = R.backfill_landing_days(spark, sf01).collect()
    assert rows and {r.source_file.split("/")[3] for r in rows} == {"03"}
    assert {str(r.ingestion_ts) for r in rows} == {"2026-06-03 12:00:00"}


def test_approximations_within_their_bounds(spark, sf01):
    w = Warehouse(spark, sf01)
    stg = w.staged_transactions()
    exact = {r.d: r.n for r in stg.where("customer_id IS NOT NULL AND transaction_date IS NOT NULL")
             .groupBy(F.col("transaction_date").alias("d")).agg(F.count_distinct("customer_id").alias("n")).collect()}
    for r in R.approx_distinct_customers_daily(spark, sf01).collect():
        assert abs(r.approx_customers - exact[r.tx_date]) <= 0.05 * exact[r.tx_date]
    lags = {}
    for r in stg.where("transaction_ts IS NOT NULL AND updated_at IS NOT NULL").select("channel", "transaction_ts", "updated_at").collect():
        lags.setdefault(r.channel, []).append((r.updated_at - r.transaction_ts).total_seconds() / 3600)
    for r in R.approx_lag_quantiles(spark, sf01).collect():
        vals = sorted(lags[r.channel])
        n = len(vals)
        assert r.rows == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            lo, hi = vals.index(v), n - 1 - vals[::-1].index(v)
            assert min(abs(lo - q * n), abs(hi - q * n), 0 if lo <= q * n <= hi else n) <= 0.01 * n + 1


def test_lag_histogram_partitions_all_measured_rows(spark, sf01):
    hist = R.lag_histogram(spark, sf01).orderBy("bin").collect()
    prof = R.profile_lag(spark, sf01).collect()[0]
    assert [r.bin for r in hist] == list(range(1, 41))
    assert sum(r.rows for r in hist) == prof.rows_measured
    assert math.isclose(hist[0].lower_days, prof.min_lag_days) and math.isclose(hist[-1].upper_days, prof.max_lag_days)


def test_quarantine_rate_and_slo(spark, sf001):
    rates = R.quarantine_rate(spark, sf001).collect()
    assert all(r.rate is None or 0 <= r.rate <= 1 for r in rates)
    slo = {r.slo: r for r in R.slo_summary(spark, sf001).collect()}
    assert set(slo) == {"freshness", "quarantine_rate"}
    assert len({r.overall_status for r in slo.values()}) == 1


def test_write_landing_csv_counts_every_raw_row(spark, sf001):
    counts = R.write_landing_csv(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/raw_transactions.parquet")
    assert counts.agg(F.sum("records")).collect()[0][0] == raw.count()


def lenient(s):
    """Python reading of the lenient time forms the profiler accepts."""
    import datetime as dt

    if s is None:
        return None
    s = s.strip()
    forms = ["%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%dT%H:%M:%S.%f",
             "%Y-%m-%d", "%d/%m/%Y %H:%M", "%d/%m/%Y"]
    for f in forms:
        try:
            return dt.datetime.strptime(s, f)
        except ValueError:
            continue
    return None


def test_profile_lag_and_future_dates_match_python(spark, data_dir):
    import datetime as dt

    folder = f"{data_dir}/odd"
    raw = spark.read.parquet(f"{folder}/raw_transactions.parquet").select("transaction_date", "updated_at").collect()
    lags = []
    for r in raw:
        a, b = lenient(r.transaction_date), lenient(r.updated_at)
        if a is not None and b is not None:
            lags.append((b - a).total_seconds() / 86400)
    p = R.profile_lag(spark, folder).collect()[0]
    assert p.rows_measured == len(lags) and p.rows_over_1_day == sum(x > 1 for x in lags)
    assert math.isclose(p.mean_lag_days, sum(lags) / len(lags), rel_tol=1e-9)
    assert math.isclose(p.min_lag_days, min(lags)) and math.isclose(p.max_lag_days, max(lags))
    ref = dt.datetime(2026, 6, 3, 12)
    fut = {r.column_name: r for r in R.profile_future_dates(spark, folder).collect()}
    for col in ["transaction_date", "updated_at"]:
        vals = [lenient(getattr(r, col)) for r in raw]
        vals = [v for v in vals if v is not None]
        assert fut[col].future_rows == sum(v > ref for v in vals)
        assert fut[col].max_value == max(vals)


def test_defect_profile_counts_broken_and_inactive_references(spark):
    transactions = spark.createDataFrame(
        [("T1", "C1", "B1", "usd"), ("T1", "C99999", "B999", "IDR"), ("T2", "C2", "B2", "USD"), ("T3", "C2", None, None)],
        "transaction_id string, customer_id string, branch_id string, currency string",
    )
    for c in ("transaction_date", "updated_at", "transaction_status", "promo_code"):
        transactions = transactions.withColumn(c, F.lit(None).cast("string"))
    transactions = transactions.withColumn("amount", F.lit(1).cast("decimal(18,4)"))
    loaded = F.lit("2026-01-01").cast("timestamp_ntz")

    def feed(columns, rows):
        given = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns[0]))
        return given.select("*", *[F.lit("x").alias(c) for c in columns[1] if c not in columns[0]], loaded.alias("ingestion_ts"), F.lit("f").alias("source_file"))

    customers = feed((["customer_id", "customer_status", "occupation"], R.CUSTOMER_COLUMNS), [("C1", "ACTIVE", "Doctor"), ("C1", "ACTIVE", "Teacher"), ("C2", "inactive", "Doctor")])
    branch_columns = ["branch_id", "branch_name", "region", "branch_status", "branch_type", "opening_date", "manager_name", "city"]
    branches = feed((["branch_id", "branch_status"], branch_columns), [("B1", "INACTIVE"), ("B1", "INACTIVE"), ("B2", "ACTIVE")])
    found = {r.metric: r.computed for r in R.defect_profile(transactions, customers, branches).collect()}
    expected = {
        "transactions.total_rows": 4, "branches.rows_involved": 2, "customers.conflicting_occupation": 1,
        "transactions.customer_id.sentinel_rows": 1, "transactions.branch_id.sentinel_rows": 1,
        "transactions.currency.USD": 2, "transactions.currency.IDR": 1,
        "transactions.inactive_customer.rows": 2, "transactions.inactive_branch.rows": 1,
    }
    assert {k: found.get(k) for k in expected} == expected
