"""Monitors: freshness, volume, quality-rule summaries and SLOs.

Each monitor is one small aggregate over the mart; the reference time is an
explicit ``as_of`` instead of the wall clock, so a monitor is reproducible."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimstack.functions.columns import elapsed, explode_tags, fractional_hours, safe_divide, ts_literal
from dimstack.operators.checks import volume_window
from dimstack.operators.joins import side_by_side


def freshness_status(fact: DataFrame, as_of: str, warn: int = 18, slo: int = 24) -> DataFrame:
    """Latest change and event times, *whole* hours since each, and
    ``BREACH`` above ``slo``, ``WARN`` above ``warn``, else ``OK`` (also OK
    for an empty mart)."""
    now = ts_literal(as_of)
    m = fact.agg(F.max("updated_at").alias("max_updated_at"), F.max("transaction_ts").alias("max_transaction_ts"))
    h_upd = elapsed("HOUR", F.col("max_updated_at"), now)
    return m.select(
        "max_updated_at",
        "max_transaction_ts",
        h_upd.alias("hours_since_updated"),
        elapsed("HOUR", F.col("max_transaction_ts"), now).alias("hours_since_transaction"),
        F.when(h_upd > slo, "BREACH").when(h_upd > warn, "WARN").otherwise("OK").alias("freshness_status"),
    )


def run_status(results: DataFrame, results_col: str = "results") -> DataFrame:
    """Per build: ``failed`` if any entry's status is exactly ``error`` or
    ``fail``; else ``unknown`` for a NULL or empty list; else ``success``.
    Adds ``entries`` (0 for NULL or empty).  Array functions only, no
    explode, so each build stays one row."""
    arr = F.col(results_col)
    failed = F.exists(arr, lambda e: e["status"].isin("error", "fail"))
    n = F.coalesce(F.size(arr), F.lit(0))
    n = F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))
    status = (
        F.when(F.coalesce(failed, F.lit(False)), "failed")
        .when(arr.isNull() | (F.size(arr) == 0), "unknown")
        .otherwise("success")
    )
    return results.withColumn("run_status", status).withColumn("entries", n.cast("int"))


def latest_run_status(results: DataFrame, ts_col: str = "generated_at") -> DataFrame:
    """``run_status`` of the build with the latest ``ts_col`` (one row)."""
    s = run_status(results)
    return s.agg(F.max_by("run_status", ts_col).alias("run_status"))


def freshness_alert(fact: DataFrame, as_of: str, status: DataFrame, warn: float = 24, critical: float = 48) -> DataFrame:
    """Fractional mart lag combined with the latest build status; the first
    matching rule wins: failed build, no data, lag above ``critical``, lag
    above ``warn``, else healthy.  One row."""
    now = ts_literal(as_of)
    m = fact.agg(F.max("updated_at").alias("max_updated_at"), F.count(F.lit(1)).alias("__n"))
    j = side_by_side(m, status)
    lag = fractional_hours(F.col("max_updated_at"), now)
    rs = F.col("run_status")
    rules = [
        (rs == "failed", "CRITICAL", "pipeline_failure", "data_engineering", 2),
        (F.col("__n") == 0, "CRITICAL", "no_data", "data_engineering", 2),
        (lag > critical, "CRITICAL", "source_delay", "operations", 2),
        (lag > warn, "WARNING", "source_delay", "operations", 1),
    ]

    def pick(i: int, default):
        e = None
        for r in rules:
            cond = F.coalesce(r[0], F.lit(False))
            e = F.when(cond, F.lit(r[i])) if e is None else e.when(cond, F.lit(r[i]))
        return e.otherwise(F.lit(default))

    return j.select(
        "max_updated_at",
        lag.alias("lag_hours"),
        rs.alias("run_status"),
        pick(1, "OK").alias("status"),
        pick(2, "healthy").alias("signal"),
        pick(3, "none").alias("alert_team"),
        pick(4, 0).cast("int").alias("severity"),
    )


def source_freshness(raw_tables: dict[str, DataFrame], as_of: str, warn: float = 26, error: float = 48) -> DataFrame:
    """Age of the latest load of each raw table: pass, warn or error."""
    now = ts_literal(as_of)
    parts = [
        df.agg(F.max("ingestion_ts").alias("max_loaded_at")).select(F.lit(name).alias("table_name"), "max_loaded_at")
        for name, df in raw_tables.items()
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    age = fractional_hours(F.col("max_loaded_at"), now)
    return u.select(
        "table_name", "max_loaded_at", age.alias("age_hours"),
        F.when(age > error, "error").when(age > warn, "warn").otherwise("pass").alias("status"),
    )


def staleness_diagnosis(fact: DataFrame, runs: DataFrame, job: str, as_of: str, limit_hours: int = 24) -> DataFrame:
    """Mart lag versus lag of the job's last successful run, in whole hours:
    only the mart stale is ``source_delay``; both, ``pipeline_failure``;
    only the run, ``orchestrator_broken_but_data_current``; else (also with
    any NULL) ``healthy``."""
    now = ts_literal(as_of)
    m = fact.agg(F.max("updated_at").alias("max_updated_at"))
    r = runs.where((F.col("status") == "SUCCESS") & (F.col("job_name") == job)).agg(F.max("finished_at").alias("last_success_at"))
    j = side_by_side(m, r)
    ml = elapsed("HOUR", F.col("max_updated_at"), now)
    rl = elapsed("HOUR", F.col("last_success_at"), now)
    diag = (
        F.when((ml > limit_hours) & (rl <= limit_hours), "source_delay")
        .when((ml > limit_hours) & (rl > limit_hours), "pipeline_failure")
        .when((ml <= limit_hours) & (rl > limit_hours), "orchestrator_broken_but_data_current")
        .otherwise("healthy")
    )
    return j.select("max_updated_at", ml.alias("mart_lag_hours"), "last_success_at", rl.alias("run_lag_hours"), diag.alias("diagnosis"))


def volume_baseline(fact: DataFrame, as_of: str, low: float = 0.5, high: float = 2.0) -> DataFrame:
    """Today's count against the mean of the previous seven days with rows;
    always one row.  ``NO_DATA_TODAY``, ``LOW_VOLUME``, ``HIGH_VOLUME`` or
    ``OK`` (a missing mean gives OK)."""
    v = volume_window(fact, as_of)
    today = F.coalesce(F.col("today_rows"), F.lit(0)).cast("long")
    mean = F.col("mean7")
    status = (
        F.when(today == 0, "NO_DATA_TODAY")
        .when(mean.isNotNull() & (today < F.lit(low) * mean), "LOW_VOLUME")
        .when(mean.isNotNull() & (today > F.lit(high) * mean), "HIGH_VOLUME")
        .otherwise("OK")
    )
    return v.select(
        F.to_date(ts_literal(as_of)).alias("check_date"),
        today.alias("today_count"),
        mean.alias("trailing_7d_avg"),
        safe_divide(today, mean).alias("ratio_to_baseline"),
        status.alias("status"),
    )


def dq_summary(rejected: DataFrame, reason_col: str = "dq_reason", ts_col: str = "rejected_at") -> DataFrame:
    """Per reason tag: occurrences, first and last rejection day, days seen
    and share of all tag occurrences (a share of occurrences, not rows)."""
    tags = rejected.select(explode_tags(reason_col).alias("reason"), F.to_date(ts_col).alias("d")).where(F.col("reason") != "")
    agg = tags.groupBy("reason").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.min("d").alias("first_seen"),
        F.max("d").alias("last_seen"),
        F.count_distinct("d").alias("days_seen"),
    )
    return share_of_total(agg, "occurrences", "pct_of_total").orderBy(F.col("occurrences").desc(), "reason")


def layer_row_audit(layers: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Row count of each layer, largest first."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("layer"), "row_count") for n, df in layers]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.orderBy(F.col("row_count").desc(), "layer")


def future_rows_by_date(fact: DataFrame, as_of: str) -> DataFrame:
    """Rows with ``transaction_ts > as_of`` (timestamp grain) per event date,
    with how many are quarantined."""
    return (
        fact.where(F.col("transaction_ts") > ts_literal(as_of))
        .groupBy(F.to_date("transaction_ts").alias("tx_date"))
        .agg(F.count(F.lit(1)).alias("future_rows"), F.count_if(F.col("is_quarantined")).alias("quarantined_rows"))
        .orderBy("tx_date")
    )


def quarantine_rate(fact: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rejected over loaded rows per build day (full outer join of the two
    daily counts; missing counts are 0; the rate is NULL with nothing
    loaded)."""
    loaded = fact.groupBy(F.to_date("loaded_at").alias("build_date")).agg(F.count(F.lit(1)).alias("loaded"))
    rej = rejected.groupBy(F.to_date("rejected_at").alias("build_date")).agg(F.count(F.lit(1)).alias("rejected"))
    j = loaded.join(rej, "build_date", "full")
    lo = F.coalesce("loaded", F.lit(0)).cast("long")
    re_ = F.coalesce("rejected", F.lit(0)).cast("long")
    return j.select("build_date", lo.alias("loaded"), re_.alias("rejected"), safe_divide(re_, lo).alias("rate")).orderBy("build_date")


def slo_summary(freshness: DataFrame, rates: DataFrame, threshold: float = 0.05, freshness_slo: float = 24) -> DataFrame:
    """Two rows, freshness and the latest non-NULL quarantine rate (0 if
    none, rounded half-even to 4 places, breached above ``threshold``);
    overall ``BREACH`` if either breaches (a freshness WARN does not)."""
    f = freshness.select(
        F.lit("freshness").alias("slo"),
        F.col("hours_since_updated").cast("double").alias("value"),
        F.lit(float(freshness_slo)).alias("threshold"),
        (F.col("freshness_status") == "BREACH").alias("breached"),
    )
    latest = rates.where(F.col("rate").isNotNull()).agg(F.max_by("rate", "build_date").alias("r"))
    q = latest.select(
        F.lit("quarantine_rate").alias("slo"),
        F.bround(F.coalesce(F.col("r"), F.lit(0.0)), 4).alias("value"),
        F.lit(float(threshold)).alias("threshold"),
    ).withColumn("breached", F.col("value") > F.lit(threshold))
    u = f.unionByName(q)
    overall = F.when(F.max(F.col("breached").cast("int")).over(Window.partitionBy()) == 1, "BREACH").otherwise("OK")
    return u.withColumn("overall_status", overall)


def daily_arrivals(fact: DataFrame, as_of: str, days: int = 14) -> DataFrame:
    """Per change day in the window (no upper bound): rows, first and last
    change time; newest first."""
    since = ts_literal(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    return (
        fact.where(F.col("updated_at") >= since)
        .groupBy(F.to_date("updated_at").alias("load_day"))
        .agg(F.count(F.lit(1)).alias("rows_loaded"), F.min("updated_at").alias("first_updated_at"), F.max("updated_at").alias("last_updated_at"))
        .orderBy(F.col("load_day").desc())
    )


def recent_load_gap(raw_ids: DataFrame, fact: DataFrame, as_of: str, hours: int = 48) -> DataFrame:
    """Distinct recent raw ids (``raw_ids`` has ``transaction_id`` and a
    parsed ``updated_at``) beside recent fact rows."""
    cutoff = ts_literal(as_of) - F.expr(f"INTERVAL {int(hours)} HOURS")
    r = raw_ids.where(F.col("updated_at") >= cutoff).agg(F.count_distinct("transaction_id").alias("raw_recent_tx"))
    m = fact.where(F.col("updated_at") >= cutoff).agg(F.count(F.lit(1)).alias("mart_recent_tx"))
    return side_by_side(r, m)


def share_of_total(df: DataFrame, measure: str, out: str = "share") -> DataFrame:
    """Each row's fraction of the column total (0 to 1) over an already
    aggregated, small result; NULL when the total is 0."""
    total = F.sum(measure).over(Window.partitionBy())
    return df.withColumn(out, F.try_divide(F.col(measure).cast("double"), total.cast("double")))


RUN_RESULTS_SCHEMA = (
    "invocation_id string, generated_at timestamp_ntz, "
    "results array<struct<unique_id:string,status:string,execution_time:double>>"
)


def read_run_results(spark, paths) -> DataFrame:
    """Build result files (one JSON document per build, as written by the
    build tool) as a table for :func:`run_status`; a file that cannot be
    read as that schema yields a NULL result list, i.e. ``unknown``."""
    return spark.read.schema(RUN_RESULTS_SCHEMA).option("multiLine", "true").option("mode", "PERMISSIVE").json(paths)
