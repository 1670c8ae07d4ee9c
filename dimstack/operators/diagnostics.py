"""Incident diagnostics: late arrivals, duplicate keys, reconciliation and
schema drift against a column contract."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstack.functions.columns import elapsed
from dimstack.operators.joins import side_by_side


def late_arrivals(stg: DataFrame) -> DataFrame:
    """Rows whose whole-hour lag from event to change, divided by 24,
    exceeds 1 (so 25 hours or more): count, mean and maximum lag in days."""
    lag_days = elapsed("HOUR", F.col("transaction_ts"), F.col("updated_at")) / F.lit(24.0)
    late = stg.select(lag_days.alias("lag_days")).where(F.col("lag_days") > 1)
    return late.agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.avg("lag_days").alias("avg_lag_days"),
        F.max("lag_days").alias("max_lag_days"),
    )


def lookback_violations(stg: DataFrame, days: int = 3) -> DataFrame:
    """Rows whose whole-day lag exceeds the lookback (so ``days + 1`` or
    more), which an incremental load with that lookback could miss."""
    lag = elapsed("DAY", F.col("transaction_ts"), F.col("updated_at"))
    return stg.select("transaction_id", "transaction_ts", "updated_at", lag.alias("lag_days")).where(F.col("lag_days") > days)


def duplicate_keys(df: DataFrame, key: str, version: str | None = None, limit: int = 50) -> DataFrame:
    """Keys with several rows (and their distinct non-NULL versions), most
    rows first, then by key; the first ``limit``.  A top-k, not a sort."""
    aggs = [F.count(F.lit(1)).alias("row_count")]
    if version:
        aggs.append(F.count_distinct(version).alias("distinct_versions"))
    g = df.groupBy(key).agg(*aggs).where("row_count > 1")
    return g.orderBy(F.col("row_count").desc(), F.col(key).asc()).limit(limit)


def reconcile_counts(raw: DataFrame, fact: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Distinct raw keys, fact rows, and the difference."""
    r = raw.agg(F.count_distinct(key).alias("raw_distinct"))
    f = fact.agg(F.count(F.lit(1)).alias("fact_rows"))
    return side_by_side(r, f).withColumn("missing_rows", F.col("raw_distinct") - F.col("fact_rows"))


def sample_new_column(raw: DataFrame, col: str, key: str = "transaction_id", limit: int = 100) -> DataFrame:
    """The newest non-NULL values of a drifted column with lineage."""
    return (
        raw.where(F.col(col).isNotNull())
        .select(key, col, "ingestion_ts", "source_file")
        .orderBy(F.col("ingestion_ts").desc(), F.col(key).asc(), F.col("source_file").asc(), F.col(col).asc())
        .limit(limit)
    )


def _names(spark: SparkSession, names: Sequence[str], col: str) -> DataFrame:
    return spark.createDataFrame([(n,) for n in names], f"{col} string")


def unexpected_columns(df: DataFrame, contract: Sequence[str], lineage: Sequence[str] = ("ingestion_ts", "source_file")) -> DataFrame:
    """Columns present but not in the contract (lineage columns count as
    expected).  Schema metadata only; no data is read."""
    expected = set(contract) | set(lineage)
    return _names(df.sparkSession, [c for c in df.columns if c not in expected], "new_or_unexpected_column")


def missing_columns(df: DataFrame, contract: Sequence[str], source: str) -> DataFrame:
    """Contract columns absent from ``df``: ``(source, missing_expected_column)``."""
    spark = df.sparkSession
    miss = [c for c in contract if c not in df.columns]
    return spark.createDataFrame([(source, c) for c in miss], "source string, missing_expected_column string")


def contract_violations(missing: DataFrame) -> DataFrame:
    """One row per source missing at least one contract column, with the
    count and the sorted names; nothing for a healthy source."""
    return missing.groupBy("source").agg(
        F.count(F.lit(1)).alias("missing_count"),
        F.array_sort(F.collect_list("missing_expected_column")).alias("missing_columns"),
    )
