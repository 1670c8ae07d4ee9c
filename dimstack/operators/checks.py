"""Data tests.  Each check returns the violating rows; an empty result
passes.  :func:`run_checks` evaluates a whole declared suite and reports one
row per test."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimstack.functions.columns import ts_literal
from dimstack.operators.dedup import mark_repeated


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values occurring more than once: ``(key_value,
    occurrences)``.  The count is a partial (map-side) aggregate, so a hot
    value costs one row per task in the shuffle."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).cast("string").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where("occurrences > 1")
    )


def possibly_repeated(df: DataFrame, col: str) -> DataFrame:
    """``col`` of every row whose value another row has too, and of a few others.

    Values are compared by 40 bits of a hash, which is all that is shuffled of a long
    key.  ``df`` is read twice, so it should be stored."""
    hashed = df.where(F.col(col).isNotNull()).select(col, F.shiftrightunsigned(F.xxhash64(F.col(col)), 24).alias("__hash"))
    return mark_repeated(hashed, "__hash", "__met").where("__met").select(col)


def check_not_null(df: DataFrame, cols: Sequence[str], id_col: str) -> DataFrame:
    """``(column_name, id)`` for every row and required column that is NULL
    (one pass: each row yields the names of its NULL columns)."""
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    return df.select(F.explode(F.array_compact(names)).alias("column_name"), F.col(id_col))


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Values outside a case-sensitive list, with their row counts; NULL
    passes."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(F.col(col).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Non-NULL child keys missing from the parent: ``(key_value, rows)``.
    Child keys are counted per value first, so the anti join sees one row
    per distinct key."""
    counts = child.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
    p = parent.select(F.col(field).alias("__pk")).where(F.col("__pk").isNotNull()).distinct()
    return counts.join(p, counts["key_value"] == p["__pk"], "left_anti")


def check_amount_non_negative(fact: DataFrame) -> DataFrame:
    """Negative amounts that are not quarantined."""
    return fact.where((F.col("amount_original") < 0) & ~F.coalesce(F.col("is_quarantined"), F.lit(False))).select(
        "transaction_id", "amount_original", "is_quarantined", "dq_reason"
    )


def check_quarantine_consistency(fact: DataFrame) -> DataFrame:
    """Rows whose quarantine flag and reason disagree, in either direction."""
    bad = (F.col("is_quarantined") & F.col("dq_reason").isNull()) | (
        ~F.col("is_quarantined") & F.col("dq_reason").isNotNull()
    )
    return fact.where(bad).select("transaction_id", "is_quarantined", "dq_reason")


def check_no_future_dates(fact: DataFrame, as_of: str) -> DataFrame:
    """Unquarantined rows dated after today, at *date* grain (later times on
    today itself are not reported), with ``days_in_future``."""
    today = F.to_date(ts_literal(as_of))
    d = F.to_date("transaction_ts")
    return fact.where((d > today) & ~F.coalesce(F.col("is_quarantined"), F.lit(False))).select(
        "transaction_id", "transaction_ts", F.datediff(d, today).cast("int").alias("days_in_future")
    )


def daily_counts(fact: DataFrame, ts_col: str = "transaction_ts") -> DataFrame:
    return fact.groupBy(F.to_date(ts_col).alias("day")).agg(F.count(F.lit(1)).alias("n"))


def volume_window(fact: DataFrame, as_of: str, days: int = 7, ts_col: str = "transaction_ts") -> DataFrame:
    """One row: today's count (NULL when no rows today) and the mean daily
    count over the previous ``days`` days that have rows (NULL if none).
    Only the days in the window are aggregated; the filter on the date
    reaches the scan."""
    today = F.to_date(ts_literal(as_of))
    d = F.to_date(ts_col)
    win = fact.where((d >= F.date_sub(today, days)) & (d <= today))
    per_day = win.groupBy(d.alias("day")).agg(F.count(F.lit(1)).alias("n"))
    return per_day.agg(
        F.sum(F.when(F.col("day") == today, F.col("n"))).cast("long").alias("today_rows"),
        F.avg(F.when(F.col("day") < today, F.col("n").cast("double"))).alias("mean7"),
    )


def check_row_count_in_range(fact: DataFrame, as_of: str, low: float = 0.5, high: float = 2.0) -> DataFrame:
    """Today's row count against the trailing mean: fails below ``low`` x or
    above ``high`` x the mean; passes when either is missing.  One row
    ``(today_rows, mean7, passed)``; the severity is a warning."""
    v = volume_window(fact, as_of)
    passed = F.when(
        F.col("today_rows").isNull() | F.col("mean7").isNull(), F.lit(True)
    ).otherwise(~((F.col("today_rows") < F.lit(low) * F.col("mean7")) | (F.col("today_rows") > F.lit(high) * F.col("mean7"))))
    return v.select("today_rows", "mean7", passed.alias("passed"))


# -------------------------------------------------------------- declared suite


@dataclass(frozen=True)
class Test:
    model: str
    column: str | None
    kind: str  # unique, not_null, accepted_values, relationships, invariant
    arg: object = None
    severity: str = "error"

    @property
    def name(self) -> str:
        base = f"{self.kind}_{self.model}"
        return f"{base}_{self.column}" if self.column else f"{base}_{self.arg}"


PAYMENT_METHODS = ["Cash", "Credit Card", "Debit Card", "QRIS", "Transfer"]
STATUSES = ["SUCCESS", "PENDING", "FAILED"]
CHANNELS = ["BRANCH", "MOBILE", "PARTNER", "WEB"]
CATEGORIES = ["ELECTRONICS", "FASHION", "FOOD", "GROCERY", "TRAVEL"]
DEVICES = ["ANDROID", "IOS", "WEB"]
CURRENCIES = ["USD", "IDR"]
ACTIVE_INACTIVE = ["ACTIVE", "INACTIVE"]
SEGMENTS = ["GOLD", "PLATINUM", "SILVER"]
KYC = ["PENDING", "REJECTED", "VERIFIED"]
INCOME_BANDS = ["<5M", "5M-10M", "10M-20M", ">20M"]
REGIONS = ["CENTRAL", "EAST", "WEST"]
BRANCH_TYPES = ["FLAGSHIP", "PARTNER", "REGULAR"]


def declared_suite() -> list[Test]:
    """The warehouse's declared tests: column tests on staging, marts and
    quarantine, and the four invariants on the fact."""
    u, nn, av, rel = "unique", "not_null", "accepted_values", "relationships"
    t: list[Test] = []
    add = t.append
    # staging
    add(Test("stg_transactions", "transaction_id", u)); add(Test("stg_transactions", "transaction_id", nn))
    for c in ["transaction_ts", "transaction_date", "currency", "transaction_status", "updated_at"]:
        add(Test("stg_transactions", c, nn))
    for c, vals in [("currency", CURRENCIES), ("payment_method", PAYMENT_METHODS), ("transaction_status", STATUSES),
                    ("channel", CHANNELS), ("merchant_category", CATEGORIES), ("device_type", DEVICES)]:
        add(Test("stg_transactions", c, av, vals))
    add(Test("stg_customers", "customer_id", u)); add(Test("stg_customers", "customer_id", nn))
    add(Test("stg_customers", "customer_status", nn))
    for c, vals in [("customer_status", ACTIVE_INACTIVE), ("customer_segment", SEGMENTS), ("kyc_status", KYC)]:
        add(Test("stg_customers", c, av, vals))
    add(Test("stg_branches", "branch_id", u)); add(Test("stg_branches", "branch_id", nn))
    add(Test("stg_branches", "branch_status", nn))
    for c, vals in [("branch_status", ACTIVE_INACTIVE), ("region", REGIONS), ("branch_type", BRANCH_TYPES)]:
        add(Test("stg_branches", c, av, vals))
    # marts
    for c in ["transaction_pk", "transaction_id"]:
        add(Test("fact_transactions", c, u)); add(Test("fact_transactions", c, nn))
    for c, parent in [("customer_sk", "dim_customer"), ("branch_sk", "dim_branch"), ("date_sk", "dim_date"), ("rate_sk", "dim_exchange_rate")]:
        add(Test("fact_transactions", c, nn)); add(Test("fact_transactions", c, rel, parent))
    add(Test("fact_transactions", "currency", nn))
    add(Test("fact_transactions", "currency", av, CURRENCIES))
    add(Test("fact_transactions", "transaction_status", av, STATUSES))
    for c in ["transaction_ts", "updated_at", "is_quarantined", "loaded_at"]:
        add(Test("fact_transactions", c, nn))
    add(Test("dim_customer", "customer_sk", u)); add(Test("dim_customer", "customer_sk", nn))
    add(Test("dim_customer", "customer_id", nn))
    for c, vals in [("customer_status", ACTIVE_INACTIVE), ("kyc_status", KYC), ("customer_segment", SEGMENTS)]:
        add(Test("dim_customer", c, av, vals))
    add(Test("dim_customer", "valid_from", nn)); add(Test("dim_customer", "is_current", nn))
    for c in ["branch_sk", "branch_id"]:
        add(Test("dim_branch", c, u)); add(Test("dim_branch", c, nn))
    for c, vals in [("branch_status", ACTIVE_INACTIVE), ("branch_type", BRANCH_TYPES)]:
        add(Test("dim_branch", c, av, vals))
    add(Test("dim_date", "date_sk", u)); add(Test("dim_date", "date_sk", nn))
    add(Test("dim_exchange_rate", "rate_sk", u)); add(Test("dim_exchange_rate", "rate_sk", nn))
    add(Test("dim_exchange_rate", "currency", nn))
    # quarantine
    add(Test("transactions_rejected", "transaction_id", u))
    for c in ["transaction_id", "dq_reason", "rejected_at"]:
        add(Test("transactions_rejected", c, nn))
    # invariants
    for inv in ["amount_non_negative", "fact_quarantine_consistency", "no_future_transaction_date"]:
        add(Test("fact_transactions", None, "invariant", inv))
    add(Test("fact_transactions", None, "invariant", "fact_row_count_in_range", severity="warn"))
    return t


def run_checks(tables: dict[str, DataFrame], suite: Sequence[Test], as_of: str) -> DataFrame:
    """Evaluate ``suite`` over ``tables`` (model name to DataFrame).  One row
    per test: ``test_name, model, column_name, kind, failures, status``.

    Row-level rules (not-null, accepted values) of one model are folded into
    a single aggregate pass over that model; uniqueness and relationships
    are one grouped count each; invariants are counted from their checks."""
    spark = next(iter(tables.values())).sparkSession
    parts: list[DataFrame] = []
    by_model: dict[str, list[Test]] = {}
    for t in suite:
        by_model.setdefault(t.model, []).append(t)
    for model, tests in by_model.items():
        df = tables[model]
        row_rules = [t for t in tests if t.kind in ("not_null", "accepted_values")]
        if row_rules:
            aggs = []
            for t in row_rules:
                bad = F.col(t.column).isNull() if t.kind == "not_null" else (
                    F.col(t.column).isNotNull() & ~F.col(t.column).isin(list(t.arg))
                )
                aggs.append(F.count_if(bad).alias(t.name))
            wide = df.agg(*aggs)
            stack = F.explode(F.array(*[F.struct(F.lit(t.name).alias("test_name"), F.col(t.name).cast("long").alias("failures")) for t in row_rules]))
            parts.append(wide.select(stack.alias("s")).select("s.*"))
        for t in tests:
            if t.kind == "unique":
                f = check_unique(possibly_repeated(df, t.column), t.column).agg(F.count(F.lit(1)).alias("failures"))
            elif t.kind == "relationships":
                f = check_relationships(df, t.column, tables[t.arg], t.column).agg(F.count(F.lit(1)).alias("failures"))
            elif t.kind == "invariant":
                if t.arg == "amount_non_negative":
                    f = check_amount_non_negative(df).agg(F.count(F.lit(1)).alias("failures"))
                elif t.arg == "fact_quarantine_consistency":
                    f = check_quarantine_consistency(df).agg(F.count(F.lit(1)).alias("failures"))
                elif t.arg == "no_future_transaction_date":
                    f = check_no_future_dates(df, as_of).agg(F.count(F.lit(1)).alias("failures"))
                else:
                    f = check_row_count_in_range(df, as_of).select(F.when(F.col("passed"), 0).otherwise(1).cast("long").alias("failures"))
            else:
                continue
            parts.append(f.select(F.lit(t.name).alias("test_name"), F.col("failures").cast("long")))
    results = parts[0]
    for p in parts[1:]:
        results = results.unionByName(p)
    meta = spark.createDataFrame(
        [(t.name, t.model, t.column, t.kind, t.severity, i) for i, t in enumerate(suite)],
        "test_name string, model string, column_name string, kind string, severity string, ord int",
    )
    out = meta.join(results, "test_name", "left")
    status = F.when(F.col("failures") == 0, F.lit("pass")).when(F.col("severity") == "warn", F.lit("warn")).otherwise(F.lit("fail"))
    return out.select("test_name", "model", "column_name", "kind", F.coalesce("failures", F.lit(0)).alias("failures"), status.alias("status"), "ord").orderBy("ord").drop("ord")
