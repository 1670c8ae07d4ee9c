"""Named reports over a folder of warehouse inputs.

Every function takes ``(spark, folder)`` and returns a DataFrame with a
fixed column list.  The reference clock is :data:`AS_OF`; snapshot and
incremental scenarios use the fixed run times below.  Reports that must
persist state (snapshot history, merged tables, partitioned writes) write
under the session's shared checkpoint folder and read their result back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstack.functions.columns import parse_ts, ts_literal
from dimstack.operators import checks, diagnostics, monitoring, profiling
from dimstack.operators.dimensions import FACT_COLUMNS
from dimstack.operators.incremental import (
    lookback_bound,
    merge_upsert,
    newer_rows,
    watermark,
)
from dimstack.operators.joins import join_ambiguity as _join_ambiguity
from dimstack.operators.joins import join_fanout_audit as _join_fanout_audit
from dimstack.operators.joins import orphan_rows
from dimstack.operators.snapshot import CUSTOMER_CHECK_COLS, replay_snapshots
from dimstack.operators.staging import (
    CUSTOMER_COLUMNS,
    STAGED_CUSTOMER_COLUMNS,
    TRANSACTION_CONTRACT,
    dedup_customers as _dedup_customers,
    dedup_latest_transactions as _dedup_latest,
    dq_reason,
    flag_name_mismatch,
    flag_rules,
    stage_branches as _stage_branches,
    stage_customers as _stage_customers,
    stage_transactions as _stage,
    transaction_rules,
    type_customers,
    type_transactions,
)
from dimstack.plans.warehouse import AS_OF, HISTORY_RUN, Warehouse
from dimstack.session import configure, scratch_path
from dimstack.sources import landing
from dimstack.sources.parts import PartedTable, merge_parts
from dimstack.sources.sinks import apply_retention, publish_table

# Cut-off of the stand-in target for incremental loads: raw rows loaded
# before it form the target, which was loaded at that time.
TARGET_CUTOFF = "2026-05-20 00:00:00"
LOOKBACK_DAYS = 3
# Days of the backfill report.
BACKFILL_FIRST, BACKFILL_LAST = "2026-06-02", "2026-06-03"


def _wh(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse(configure(spark), folder, AS_OF)


# ================================================================== staging


def stage_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).staged_transactions()


def stage_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).staged_customers()


def stage_branches(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).staged_branches()


def dedup_latest_transactions(spark: SparkSession, folder: str) -> DataFrame:
    raw = _wh(spark, folder).raw_transactions
    return _dedup_latest(raw).select(*TRANSACTION_CONTRACT, "terminal_id", "ingestion_ts", "source_file")


def dedup_customers(spark: SparkSession, folder: str) -> DataFrame:
    raw = _wh(spark, folder).raw_customers
    return _dedup_customers(raw).select(*STAGED_CUSTOMER_COLUMNS)


def flag_branch_name_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    raw = _wh(spark, folder).raw_branches
    return flag_name_mismatch(raw, out="mismatch").select("branch_id", "branch_name", "city", "ingestion_ts", "mismatch")


def dq_reason_tags(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    typed = type_transactions(_dedup_latest(w.raw_transactions))
    rules = transaction_rules(AS_OF)
    out = dq_reason(flag_rules(typed, rules), rules)
    return out.select("transaction_id", *[r.flag for r in rules], "dq_reason")


def asof_rate_join(spark: SparkSession, folder: str) -> DataFrame:
    return stage_transactions(spark, folder).select("transaction_id", "currency", "transaction_date", "rate_date", "rate_to_idr")


def convert_currency(spark: SparkSession, folder: str) -> DataFrame:
    return stage_transactions(spark, folder).select("transaction_id", "currency", "amount_original", "rate_to_idr", "amount_idr")


def quarantine_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).quarantine()


# ============================================================== dimensions


def snapshot_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Two snapshot runs; the history is persisted after each run and the
    second run reads the persisted first."""
    from dimstack.operators.snapshot import empty_history, scd2_snapshot

    w = _wh(spark, folder)
    root = scratch_path(spark, "snap_customers")
    first = w.staged_customers(w.raw_before(w.raw_customers, HISTORY_RUN))
    h1 = scd2_snapshot(empty_history(first, CUSTOMER_COLUMNS), first, "customer_id", CUSTOMER_CHECK_COLS, HISTORY_RUN,
                       cols=CUSTOMER_COLUMNS, check_order=False)
    h1 = publish_table(h1, root)
    h2 = scd2_snapshot(h1, w.staged_customers(), "customer_id", CUSTOMER_CHECK_COLS, AS_OF, cols=CUSTOMER_COLUMNS)
    return publish_table(h2, root).select(*CUSTOMER_COLUMNS, "scd_id", "valid_from", "valid_to")


def replay_customer_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """One snapshot run per load day, computed as one set-based replay and
    persisted as the history table."""
    w = _wh(spark, folder)
    typed = type_customers(w.raw_customers)
    rest = [c for c in STAGED_CUSTOMER_COLUMNS if c != "customer_id"]
    rank = [F.col("registration_date"), F.col("ingestion_ts"), *[F.col(c).cast("string") for c in rest]]
    hist = replay_snapshots(typed, "customer_id", CUSTOMER_CHECK_COLS, CUSTOMER_COLUMNS, rank)
    root = scratch_path(spark, "snap_customers_replay")
    return publish_table(hist, root).select(*CUSTOMER_COLUMNS, "scd_id", "valid_from", "valid_to")


def build_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    root = scratch_path(spark, "dim_customer")
    dim = w.dim_customer()
    path = _publish_clustered(dim, root, ["customer_id", "is_current"])
    return spark.read.parquet(path).select(*dim.columns)


def _publish_clustered(df: DataFrame, root: str, cluster_by: list[str]) -> str:
    """A fully replaced table, range-partitioned and sorted by the cluster
    keys so row groups skip on them."""
    from dimstack.sources.sinks import new_version_path

    path = new_version_path(root)
    df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by).write.mode("errorifexists").parquet(path)
    return path


def build_dim_branch(spark: SparkSession, folder: str) -> DataFrame:
    dim = _wh(spark, folder).dim_branch()
    return publish_table(dim, scratch_path(spark, "dim_branch")).select(*dim.columns)


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    dim = _wh(spark, folder).dim_date()
    return publish_table(dim, scratch_path(spark, "dim_date")).select(*dim.columns)


def build_dim_exchange_rate(spark: SparkSession, folder: str) -> DataFrame:
    dim = _wh(spark, folder).dim_exchange_rate()
    return publish_table(dim, scratch_path(spark, "dim_exchange_rate")).select(*dim.columns)


def point_in_time_customer_join(spark: SparkSession, folder: str) -> DataFrame:
    from dimstack.operators.dimensions import customer_keys

    w = _wh(spark, folder)
    return customer_keys(w.staged_transactions(), w.dim_customer()).select(
        "transaction_id", "customer_id", "transaction_ts", "customer_sk"
    )


# ==================================================================== fact


def _fact(w: Warehouse) -> DataFrame:
    return w.fact()


def build_fact_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Full build, stored by event day and read back."""
    return _wh(spark, folder).build_fact().select(*FACT_COLUMNS)


def build_quarantine_table(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    q = apply_retention(w.quarantine().withColumn("rejected_day", F.to_date("rejected_at")), "rejected_day", AS_OF, 365)
    return publish_table(q, scratch_path(spark, "transactions_rejected"), "rejected_day").drop("rejected_day")


def write_partitioned_fact(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    root = scratch_path(spark, "fact_partitioned")
    back = publish_table(w.fact(day="partition_date"), root, "partition_date", cluster_by=["customer_sk", "branch_sk"], spread=False)
    return back.groupBy("partition_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("customer_sk").alias("distinct_customers"),
        F.sum("amount_idr").cast("decimal(38,8)").alias("amount_idr_total"),
    )


def expire_quarantine_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """A stand-in quarantine history (rejected at each row's change time) is
    written by day; then the days beyond a year are dropped from it."""
    w = _wh(spark, folder)
    stg = w.staged_transactions().where(F.col("updated_at").isNotNull())
    q = w.quarantine(stg).withColumn("rejected_at", F.col("updated_at")).withColumn("partition_date", F.to_date("rejected_at"))
    table = PartedTable(spark, scratch_path(spark, "quarantine_retention"), "partition_date")
    table.replace(q)
    oldest = str(dt.date.fromisoformat(AS_OF[:10]) - dt.timedelta(days=365))
    table.drop([day for day in table.parts() if day < oldest])
    return table.read().groupBy("partition_date").agg(F.count(F.lit(1)).alias("rows"))


# ============================================================ incremental


def _ingested_raw(w: Warehouse) -> DataFrame:
    """raw_transactions after appending the not-yet-loaded landing files."""
    return w.raw_after_ingest("transactions")


def _target_rows(w: Warehouse) -> DataFrame:
    """Staged rows of the stand-in target."""
    return w.staged_transactions(w.raw_before(w.raw_transactions, TARGET_CUTOFF))


def _target_fact(spark: SparkSession, w: Warehouse) -> PartedTable:
    table = PartedTable(spark, scratch_path(spark, "fact_target"), "tx_day")
    table.replace(w.fact(_target_rows(w), loaded_at=TARGET_CUTOFF, day="tx_day"), spread=False)
    return table


def _changed_rows(w: Warehouse, target: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Staged rows that changed since shortly before the target's latest."""
    bound = lookback_bound(watermark(target), LOOKBACK_DAYS)
    return _stage(_ingested_raw(w), w.rates, AS_OF, changed_since=bound, carry=carry)


def _merged_fact(spark: SparkSession, w: Warehouse, carry: tuple[str, ...] = ()) -> DataFrame:
    target = _target_fact(spark, w)
    # The delta is stored once: the merge reads it for its keys, days and rows.
    delta = w.materialize(w.fact(_changed_rows(w, target.read(), carry), carry=carry), "fact_delta")
    return merge_parts(target, delta, "transaction_id", F.to_date("transaction_ts")).select(*FACT_COLUMNS, *carry)


def merge_fact_incremental(spark: SparkSession, folder: str) -> DataFrame:
    return _merged_fact(spark, _wh(spark, folder))


def merge_new_columns(spark: SparkSession, folder: str) -> DataFrame:
    return _merged_fact(spark, _wh(spark, folder), ("terminal_id",))


def merge_if_newer_recovery(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    target = _target_fact(spark, w)
    # Only rows that are newer need their dimension keys.
    newer = newer_rows(target.read(), w.staged_transactions(_ingested_raw(w)), "transaction_id")
    newer = w.materialize(w.fact(newer), "fact_newer")
    return merge_parts(target, newer, "transaction_id", F.to_date("transaction_ts")).select(*FACT_COLUMNS)


QUARANTINE_OUT = ["transaction_id", "updated_at", "dq_reason", "rejected_at"]


def _merged_quarantine(spark: SparkSession, w: Warehouse) -> DataFrame:
    day = F.to_date("rejected_at")
    target = PartedTable(spark, scratch_path(spark, "quarantine_target"), "rejected_day")
    target.replace(w.quarantine(_target_rows(w), TARGET_CUTOFF).withColumn("rejected_day", day))
    delta = w.materialize(w.quarantine(_changed_rows(w, target.read())), "quarantine_delta")
    return merge_parts(target, delta, "transaction_id", day).drop("rejected_day")


def merge_quarantine_incremental(spark: SparkSession, folder: str) -> DataFrame:
    return _merged_quarantine(spark, _wh(spark, folder)).select(*QUARANTINE_OUT)


def lookback_filter(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    target = w.staged_transactions(w.raw_before(w.raw_transactions, TARGET_CUTOFF))
    wm = watermark(target)
    stg = w.staged_transactions()
    out = stg if wm is None else stg.where(F.col("updated_at") >= lookback_bound(wm, LOOKBACK_DAYS))
    wm_col = F.lit(wm).cast("timestamp_ntz") if wm is not None else F.lit(None).cast("timestamp_ntz")
    return out.select("transaction_id", "updated_at", wm_col.alias("watermark"))


# ================================================================== checks


def _built(spark: SparkSession, folder: str):
    """The warehouse, and its fact as it is stored."""
    w = _wh(spark, folder)
    return w, w.stored_fact()


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    parts = [
        ("stage_transactions", w.staged_transactions(), "transaction_id"),
        ("stage_customers", w.staged_customers(), "customer_id"),
        ("stage_branches", w.staged_branches(), "branch_id"),
        ("build_fact_transactions", _fact(w), "transaction_id"),
        ("build_dim_customer", w.dim_customer(), "customer_sk"),
    ]
    out = None
    for name, df, col in parts:
        r = checks.check_unique(df, col).select(F.lit(name).alias("table_name"), "key_value", "occurrences")
        out = r if out is None else out.unionByName(r)
    return out


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    stg = _wh(spark, folder).staged_transactions()
    req = ["transaction_id", "transaction_ts", "updated_at", "customer_id", "branch_id", "currency", "ingestion_ts", "source_file"]
    return checks.check_not_null(stg, req, "transaction_id")


ACCEPTED = {
    "stage_transactions": [
        ("payment_method", checks.PAYMENT_METHODS), ("transaction_status", checks.STATUSES), ("channel", checks.CHANNELS),
        ("merchant_category", checks.CATEGORIES), ("device_type", checks.DEVICES), ("currency", checks.CURRENCIES),
    ],
    "stage_customers": [
        ("customer_status", checks.ACTIVE_INACTIVE), ("customer_segment", checks.SEGMENTS), ("kyc_status", checks.KYC),
        ("income_band", checks.INCOME_BANDS),
    ],
}


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    tables = {"stage_transactions": w.staged_transactions(), "stage_customers": w.staged_customers()}
    out = None
    for t, rules in ACCEPTED.items():
        df = tables[t]
        # One pass per table: each row yields its offending (column, value)
        # pairs, then one grouped count.
        bad = F.array(*[
            F.when(F.col(c).isNotNull() & ~F.col(c).isin(vals), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
            for c, vals in rules
        ])
        r = (
            df.select(F.explode(F.array_compact(bad)).alias("b"))
            .groupBy("b.column_name", "b.value")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(t).alias("table_name"), "column_name", "value", "rows")
        )
        out = r if out is None else out.unionByName(r)
    return out


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    fact = _fact(w)
    parents = [
        ("customer_sk", w.dim_customer()), ("branch_sk", w.dim_branch()),
        ("date_sk", w.dim_date()), ("rate_sk", w.dim_exchange_rate()),
    ]
    out = None
    for col, dim in parents:
        r = checks.check_relationships(fact, col, dim, col).select(
            F.lit(col).alias("column_name"), F.col("key_value").cast("long"), "rows"
        )
        out = r if out is None else out.unionByName(r)
    return out


def check_amount_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_amount_non_negative(_built(spark, folder)[1])


def check_quarantine_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_quarantine_consistency(_built(spark, folder)[1])


def check_no_future_dates(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_no_future_dates(_built(spark, folder)[1], AS_OF)


def check_row_count_in_range(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_row_count_in_range(_built(spark, folder)[1], AS_OF)


def _model_tables(w: Warehouse) -> dict[str, DataFrame]:
    """Every built model, each stored once so the suite scans stored
    columns instead of recomputing a model for every test."""
    stg = w.materialize(w.staged_transactions(), "stg_transactions")
    dim_c = w.dim_customer()
    dim_b = w.dim_branch()
    return {
        "stg_transactions": stg,
        "stg_customers": w.materialize(w.staged_customers(), "stg_customers"),
        "stg_branches": w.materialize(w.staged_branches(), "stg_branches"),
        "fact_transactions": w.materialize(w.fact(stg, dim_customer=dim_c, dim_branch=dim_b), "fact_transactions"),
        "dim_customer": dim_c,
        "dim_branch": dim_b,
        "dim_date": w.materialize(w.dim_date(), "dim_date"),
        "dim_exchange_rate": w.materialize(w.dim_exchange_rate(), "dim_exchange_rate"),
        "transactions_rejected": w.materialize(w.quarantine(stg), "transactions_rejected"),
    }


def run_data_tests(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return checks.run_checks(_model_tables(w), checks.declared_suite(), AS_OF)


# ================================================================ monitors


def freshness_status(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.freshness_status(_built(spark, folder)[1], AS_OF)


def summarize_run_status(spark: SparkSession, folder: str) -> DataFrame:
    br = _wh(spark, folder).tables.build_results
    return monitoring.run_status(br).select("invocation_id", "generated_at", "run_status", "entries")


def freshness_alert(spark: SparkSession, folder: str) -> DataFrame:
    w, fact = _built(spark, folder)
    return monitoring.freshness_alert(fact, AS_OF, monitoring.latest_run_status(w.tables.build_results))


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return monitoring.source_freshness(
        {"raw_transactions": w.raw_transactions, "raw_customers": w.raw_customers, "raw_branches": w.raw_branches}, AS_OF
    )


def staleness_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    w, fact = _built(spark, folder)
    return monitoring.staleness_diagnosis(fact, w.tables.run_log, "warehouse-build-daily", AS_OF)


def volume_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.volume_baseline(_built(spark, folder)[1], AS_OF)


def dq_summary(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.dq_summary(_merged_quarantine(spark, _wh(spark, folder)))


def layer_row_audit(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    stg = w.staged_transactions()
    fact = w.stored_fact()
    return monitoring.layer_row_audit([
        ("raw", w.raw_transactions), ("staging", stg), ("fact", fact),
        ("fact_quarantined", fact.where("is_quarantined")), ("quarantine", w.quarantine(stg)),
    ])


def future_rows_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.future_rows_by_date(_built(spark, folder)[1], AS_OF)


def _quarantine_rate(spark: SparkSession, w: Warehouse) -> DataFrame:
    loaded = ["transaction_id", "updated_at", "loaded_at"]
    target = w.materialize(w.fact_measures(_target_rows(w), TARGET_CUTOFF).select(*loaded), "loads_target")
    merged = merge_upsert(target, w.fact_measures(_changed_rows(w, target)).select(*loaded), "transaction_id")
    return monitoring.quarantine_rate(merged, _merged_quarantine(spark, w))


def quarantine_rate(spark: SparkSession, folder: str) -> DataFrame:
    return _quarantine_rate(spark, _wh(spark, folder))


def slo_summary(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    fresh = monitoring.freshness_status(w.stored_fact(), AS_OF)
    return monitoring.slo_summary(fresh, _quarantine_rate(spark, w))


def daily_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.daily_arrivals(_built(spark, folder)[1], AS_OF)


def recent_load_gap(spark: SparkSession, folder: str) -> DataFrame:
    w, fact = _built(spark, folder)
    raw = w.raw_transactions.select("transaction_id", parse_ts("updated_at").alias("updated_at"))
    return monitoring.recent_load_gap(raw, fact, AS_OF)


# ============================================================= diagnostics


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.late_arrivals(_wh(spark, folder).staged_transactions())


def lookback_violations(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.lookback_violations(_wh(spark, folder).staged_transactions(), LOOKBACK_DAYS)


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.duplicate_keys(_wh(spark, folder).raw_transactions, "transaction_id", "updated_at", 50)


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    w, fact = _built(spark, folder)
    return diagnostics.reconcile_counts(w.raw_transactions, fact)


def sample_new_column(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.sample_new_column(_wh(spark, folder).raw_transactions, "terminal_id")


EXPECTED_COLUMNS = TRANSACTION_CONTRACT


def unexpected_columns(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.unexpected_columns(_wh(spark, folder).raw_transactions, EXPECTED_COLUMNS)


def _missing_columns(w: Warehouse) -> DataFrame:
    raw_missing = diagnostics.missing_columns(w.raw_transactions, EXPECTED_COLUMNS, "raw_transactions")
    files = w.landing_files.where(F.element_at(F.split("path", "/"), -1).startswith("transactions"))
    return raw_missing.unionByName(landing.missing_header_columns(files, EXPECTED_COLUMNS))


def missing_columns(spark: SparkSession, folder: str) -> DataFrame:
    return _missing_columns(_wh(spark, folder))


def contract_violations(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.contract_violations(_missing_columns(_wh(spark, folder)))


def orphan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    stg = w.staged_transactions()
    c = orphan_rows(stg, w.raw_customers, "customer_id").select(
        F.lit("customer").alias("kind"), "transaction_id", F.col("customer_id").alias("key_value")
    )
    b = orphan_rows(stg, w.raw_branches, "branch_id").select(
        F.lit("branch").alias("kind"), "transaction_id", F.col("branch_id").alias("key_value")
    )
    return c.unionByName(b)


def join_fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return _join_fanout_audit(w.raw_transactions, [(w.raw_customers, "customer_id"), (w.raw_branches, "branch_id")])


def join_ambiguity(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return _join_ambiguity(
        w.raw_transactions, w.raw_customers, "transaction_id", "customer_id",
        [("email", "distinct_emails"), ("income_band", "distinct_income_bands"), ("kyc_status", "distinct_kyc")],
        "distinct_kyc", 20,
    )


def unknown_member_audit(spark: SparkSession, folder: str) -> DataFrame:
    from dimstack.operators.joins import unknown_member_audit as _audit

    w = _wh(spark, folder)
    fact = _fact(w)
    return _audit(w.raw_transactions, fact)


# =============================================================== profiling


def profile_shape(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return profiling.profile_shape(
        [("raw_transactions", w.raw_transactions), ("raw_customers", w.raw_customers), ("raw_branches", w.raw_branches)]
    )


def profile_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return profiling.profile_duplicates(w.raw_transactions, "transaction_id", "updated_at", "raw_transactions").unionByName(
        profiling.profile_duplicates(w.raw_customers, "customer_id", "registration_date", "raw_customers")
    )


def profile_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_conflicts(_wh(spark, folder).raw_customers, "customer_id", CUSTOMER_COLUMNS[1:])


def profile_invalid_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_invalid_values(_wh(spark, folder).raw_transactions)


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    raw = _wh(spark, folder).raw_transactions
    return profiling.value_counts(raw, "fraud_flag", F.col("fraud_flag")).unionByName(
        profiling.value_counts(raw, "currency", F.upper("currency"))
    )


def profile_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return profiling.profile_foreign_keys(w.raw_transactions, w.raw_customers, "customer_id", "C99999").unionByName(
        profiling.profile_foreign_keys(w.raw_transactions, w.raw_branches, "branch_id", "B999")
    )


def profile_lag(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_lag(_wh(spark, folder).raw_transactions)


def lag_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.lag_histogram(_wh(spark, folder).raw_transactions, 40)


def profile_future_dates(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_future_dates(_wh(spark, folder).raw_transactions, ["transaction_date", "updated_at"], AS_OF)


def profile_status_share(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return profiling.profile_status_share(w.raw_customers, "customer_status", "raw_customers").unionByName(
        profiling.profile_status_share(w.raw_branches, "branch_status", "raw_branches")
    )


def profile_inactive_references(spark: SparkSession, folder: str) -> DataFrame:
    from dimstack.operators.joins import side_by_side

    w = _wh(spark, folder)
    raw = w.raw_transactions
    c = profiling.count_references(raw, w.staged_customers(), "customer_id", F.col("customer_status") == "INACTIVE")
    b = profiling.count_references(raw, w.staged_branches(), "branch_id", F.col("branch_status") == "INACTIVE")
    return side_by_side(c.withColumnRenamed("rows", "to_inactive_customer"), b.withColumnRenamed("rows", "to_inactive_branch"))


def profile_name_consistency(spark: SparkSession, folder: str) -> DataFrame:
    raw = _wh(spark, folder).raw_branches
    return profiling.profile_name_consistency(raw).select("branch_id", "branch_name", "city", "ingestion_ts")


#: Columns of the defect profile that don't count rows or keys.
NOT_COUNTS = ["min_amount", "min_lag_days", "mean_lag_days", "max_lag_days", "share", "parent_has_sentinel"]


def defect_profile(transactions: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    """All defect counts of the raw feeds as ``(metric, computed, rows)``; a
    metric is named after its feed and the column of the profile that it is
    from.  ``rows`` is the size of the feed, or NULL where nothing is counted."""
    conflicts = profiling.profile_conflicts(customers, "customer_id", ["email", "phone_number", "birth_date", "occupation", "income_band", "kyc_status"])
    currencies = profiling.value_counts(transactions, "currency", F.upper("currency"))
    inactive_customers = _stage_customers(customers).where("customer_status = 'INACTIVE'")
    inactive_branches = _stage_branches(branches).where("branch_status = 'INACTIVE'")
    profiles = [
        ("transactions", transactions.agg(F.count(F.lit(1)).alias("total_rows"))),
        ("transactions", profiling.profile_duplicates(transactions, "transaction_id", "updated_at", "")),
        ("transactions", profiling.profile_invalid_values(transactions)),
        ("transactions", profiling.profile_lag(transactions)),
        ("customers", profiling.profile_duplicates(customers, "customer_id", "registration_date", "")),
        ("customers", profiling.profile_status_share(customers, "customer_status", "")),
        ("transactions.customer_id", profiling.profile_foreign_keys(transactions, customers, "customer_id", "C99999")),
        ("transactions.branch_id", profiling.profile_foreign_keys(transactions, branches, "branch_id", "B999")),
        ("transactions.currency", currencies.agg(*[F.coalesce(F.sum(F.when(F.col("value") == c, F.col("rows"))), F.lit(0)).alias(c) for c in ("USD", "IDR")])),
        ("transactions.inactive_customer", profiling.count_references(transactions, inactive_customers, "customer_id", F.lit(True))),
        ("transactions.inactive_branch", profiling.count_references(transactions, inactive_branches, "branch_id", F.lit(True))),
        ("branches", profiling.profile_duplicates(branches, "branch_id", "branch_status", "")),
        ("branches", profiling.profile_status_share(branches, "branch_status", "")),
        ("branches", profiling.profile_name_consistency(branches).agg(F.count(F.lit(1)).alias("names_without_city"))),
    ]
    out = conflicts.select(F.concat(F.lit("customers.conflicting_"), "attribute").alias("metric"), F.col("conflicting_ids").cast("double").alias("computed"))
    for feed, profile in profiles:
        names = [f.name for f in profile.schema if f.name not in ("table_name", "key_column")]
        pairs = F.array(*[F.struct(F.lit(f"{feed}.{n}").alias("metric"), F.col(n).cast("double").alias("computed")) for n in names])
        out = out.unionByName(profile.select(F.explode(pairs).alias("m")).select("m.*"))
    sizes = profiling.profile_shape([("transactions", transactions), ("customers", customers), ("branches", branches)])
    counts = ~F.substring_index("metric", ".", -1).isin(NOT_COUNTS)
    return out.join(sizes, F.substring_index("metric", ".", 1) == F.col("table_name")).select("metric", "computed", F.when(counts, F.col("row_count")).alias("rows"))


def compare_profile_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The defect profile of the raw feeds beside that of the same feeds as
    they stood at :data:`TARGET_CUTOFF`, so that a metric that moved since
    stands out.  Counts are compared by their share of the feed."""
    w = _wh(spark, folder)
    feeds = [w.raw_transactions, w.raw_customers, w.raw_branches]
    earlier = defect_profile(*(w.raw_before(f, TARGET_CUTOFF) for f in feeds))
    return profiling.compare_profiles(defect_profile(*feeds), earlier)


# ================================================================ ingestion


INGEST_COLUMNS = TRANSACTION_CONTRACT + ["terminal_id", "loyalty_tier", "ingestion_ts", "source_file"]


def _with_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*[(F.col(c) if c in df.columns else F.lit(None).cast("string")).alias(c) for c in cols])


def ingest_landing_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Load every not-yet-loaded landing file into its raw table (appended
    under a raw root of this run), then report the appended transaction
    rows."""
    from dimstack.plans.ingest import ingest_landing

    w = _wh(spark, folder)
    appended = ingest_landing(w, scratch_path(spark, "raw"))
    return _with_columns(appended["transactions"], INGEST_COLUMNS)


def skip_loaded_files(spark: SparkSession, folder: str) -> DataFrame:
    from dimstack.sources.raw import skip_loaded_files as _skip

    w = _wh(spark, folder)
    raws = {e: w.raw_table(e) for e in landing.ENTITY_TABLES}
    return _skip(w.landing_files, raws).select("path", "entity", "modified_at")


def read_landing_transactions(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    files = landing.files_of(w.landing_files, "transactions")
    df = landing.read_landing(files, type_overrides=landing.TYPE_OVERRIDES["transactions"])
    return _with_columns(df, TRANSACTION_CONTRACT + ["terminal_id", "loyalty_tier", "source_file"])


def conform_to_contract(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    files = landing.files_of(w.landing_files, "transactions")
    return landing.conform_to_contract(files, TRANSACTION_CONTRACT, landing.TYPE_OVERRIDES["transactions"])


def evolve_raw_schema(spark: SparkSession, folder: str) -> DataFrame:
    from dimstack.sources.raw import evolved_schema

    w = _wh(spark, folder)
    new = w.new_landing_files("transactions")
    cols = landing.header_columns(new)
    rows = evolved_schema(w.raw_transactions.schema, cols)
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, is_new boolean")


def backfill_landing_days(spark: SparkSession, folder: str) -> DataFrame:
    from dimstack.plans.ingest import backfill

    w = _wh(spark, folder)
    appended = backfill(w, scratch_path(spark, "raw_backfill"), BACKFILL_FIRST, BACKFILL_LAST)
    return _with_columns(appended, INGEST_COLUMNS)


def write_landing_csv(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    root = scratch_path(spark, "landing_out")
    counts = landing.write_landing(
        w.raw_transactions, root, "transactions", F.to_date("ingestion_ts"), TRANSACTION_CONTRACT + ["terminal_id"]
    )
    return counts.select("landing_day", F.col("records").cast("long"))


def daily_warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    from dimstack.plans.ingest import daily_build

    w = _wh(spark, folder)
    return daily_build(w, scratch_path(spark, "daily_build"))["fact"].select(*FACT_COLUMNS)


def replay_daily_builds(spark: SparkSession, folder: str) -> DataFrame:
    from dimstack.plans.stored import replay_builds

    w = _wh(spark, folder)
    return replay_builds(w, scratch_path(spark, "replay_builds"), BACKFILL_FIRST, BACKFILL_LAST)


# ============================================================ sketch reports


def approx_distinct_customers_daily(spark: SparkSession, folder: str) -> DataFrame:
    stg = _wh(spark, folder).staged_transactions().where(F.col("transaction_date").isNotNull() & F.col("customer_id").isNotNull())
    return stg.groupBy(F.col("transaction_date").alias("tx_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("customer_id", 0.01).alias("approx_customers")
    )


def approx_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    from dimstack.functions.columns import fractional_hours

    stg = _wh(spark, folder).staged_transactions().where(F.col("transaction_ts").isNotNull() & F.col("updated_at").isNotNull())
    lag = fractional_hours("transaction_ts", "updated_at")
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], 10000)
    return stg.groupBy("channel").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "channel", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


# ================================================================ streaming


#: Files that the waiting landing files are laid out in for a stream.
LANDING_FEED_FILES = 8


def _landing_feed(spark: SparkSession, w: Warehouse) -> str:
    from dimstack.streaming.feeds import write_feed

    feed = scratch_path(spark, "landing_feed")
    write_feed(w.landing_files.select("path", "modified_at", "content"), feed, "modified_at", files=LANDING_FEED_FILES)
    return feed


def _raw_feed(spark: SparkSession, w: Warehouse, files: int = 8) -> str:
    from dimstack.streaming.feeds import write_feed

    feed = scratch_path(spark, "raw_feed")
    write_feed(w.raw_transactions, feed, "ingestion_ts", files=files)
    return feed


def stream_ingest_landing(spark: SparkSession, folder: str) -> DataFrame:
    from dimstack.streaming.jobs import ingested_rows, landing_ingest

    w = _wh(spark, folder)
    feed = _landing_feed(spark, w)
    out = scratch_path(spark, "stream_raw")
    landing_ingest(w, feed, scratch_path(spark, "ckpt_ingest"), out)
    return _with_columns(ingested_rows(w, out), INGEST_COLUMNS)


def restart_ingest_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """The streaming ingest run one batch at a time, alternately failing
    after a batch's write (replayed on restart) and stopping cleanly after a
    committed batch, each run restarting from the same checkpoint."""
    from dimstack.streaming.jobs import ingested_rows, landing_ingest

    w = _wh(spark, folder)
    feed = _landing_feed(spark, w)
    out = scratch_path(spark, "restart_raw")
    ckpt = scratch_path(spark, "ckpt_restart")
    limit = LANDING_FEED_FILES * 2 + 4
    for i in range(limit):
        if landing_ingest(w, feed, ckpt, out, stop_after=1, fail_after_write=(i % 2 == 0)):
            break
    else:
        raise RuntimeError(f"the feed was not exhausted after {limit} restarts")
    return _with_columns(ingested_rows(w, out), INGEST_COLUMNS)


def stream_fact_upsert(spark: SparkSession, folder: str) -> DataFrame:
    from dimstack.streaming.jobs import fact_upsert

    w = _wh(spark, folder)
    dim_c = publish_table(w.dim_customer(), scratch_path(spark, "stream_dim_customer"))
    dim_b = publish_table(w.dim_branch(), scratch_path(spark, "stream_dim_branch"))
    feed = _raw_feed(spark, w, files=4)
    table = fact_upsert(w, feed, scratch_path(spark, "ckpt_fact"), scratch_path(spark, "stream_fact"), dim_c, dim_b, w.raw_transactions.schema)
    return table.read().select(*FACT_COLUMNS)


def stream_daily_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    from dimstack.streaming.jobs import daily_arrivals

    w = _wh(spark, folder)
    feed = _raw_feed(spark, w)
    return daily_arrivals(w, feed, scratch_path(spark, "ckpt_arrivals"), scratch_path(spark, "arrivals"), w.raw_transactions.schema)


def stream_rule_failures(spark: SparkSession, folder: str) -> DataFrame:
    from dimstack.streaming.jobs import rule_failures

    w = _wh(spark, folder)
    feed = _raw_feed(spark, w)
    return rule_failures(w, feed, scratch_path(spark, "ckpt_rules"), scratch_path(spark, "rule_failures"), w.raw_transactions.schema)


# ========================================================= further reports


AGE_BANDS = [(1, "0-1d"), (7, "2-7d"), (30, "8-30d"), (90, "31-90d")]


def quarantine_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined fact rows per reason tag and age band (days from the
    event date to today), with the oldest event: which rule failures stay
    unresolved longest."""
    from dimstack.functions.columns import explode_tags

    fact = _wh(spark, folder).stored_fact().where("is_quarantined")
    age = F.datediff(F.to_date(ts_literal(AS_OF)), F.to_date("transaction_ts"))
    band = F.when(age.isNull(), "unknown")
    for upper, name in AGE_BANDS:
        band = band.when(age <= upper, name)
    band = band.otherwise(">90d")
    tagged = fact.select(explode_tags("dq_reason").alias("reason"), band.alias("age_band"), "transaction_ts")
    return tagged.where(F.col("reason") != "").groupBy("reason", "age_band").agg(
        F.count(F.lit(1)).alias("rows"), F.min("transaction_ts").alias("oldest_transaction_ts")
    )


def snapshot_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer snapshot run of the replayed history: versions opened,
    versions closed, customers seen for the first time and customers whose
    checked attributes changed."""
    from pyspark.sql import Window

    hist = replay_customer_snapshots(spark, folder)
    first = F.min("valid_from").over(Window.partitionBy("customer_id"))
    opened = hist.withColumn("__new", F.col("valid_from") == first).groupBy(F.col("valid_from").alias("run_ts")).agg(
        F.count(F.lit(1)).alias("versions_opened"),
        F.count_if("__new").alias("new_customers"),
        F.count_if(~F.col("__new")).alias("changed_customers"),
    )
    closed = hist.where(F.col("valid_to").isNotNull()).groupBy(F.col("valid_to").alias("run_ts")).agg(
        F.count(F.lit(1)).alias("versions_closed")
    )
    j = opened.join(closed, "run_ts", "full")
    return j.select(
        "run_ts",
        F.coalesce("versions_opened", F.lit(0)).alias("versions_opened"),
        F.coalesce("versions_closed", F.lit(0)).alias("versions_closed"),
        F.coalesce("new_customers", F.lit(0)).alias("new_customers"),
        F.coalesce("changed_customers", F.lit(0)).alias("changed_customers"),
    )
