"""Dimensions, the unknown member and the transaction fact."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimstack.functions.columns import (
    calendar_parts,
    date_key,
    surrogate_int,
    surrogate_key,
    ts_literal,
)
from dimstack.operators.dedup import mark_possible, mark_repeated
from dimstack.operators.joins import lookup_key, point_in_time_join
from dimstack.operators.snapshot import scd_id
from dimstack.operators.staging import BRANCH_COLUMNS, CUSTOMER_COLUMNS

UNKNOWN_SK = -1
FLOOR_TS = "1900-01-01 00:00:00"


def add_unknown_member(dim: DataFrame, sk: str, natural_key: str | None = None, overrides: dict | None = None) -> DataFrame:
    """Append one row with key ``-1``, natural key ``UNKNOWN`` and typed
    NULLs elsewhere (``overrides`` sets other columns)."""
    values = {sk: F.lit(UNKNOWN_SK)}
    if natural_key:
        values[natural_key] = F.lit("UNKNOWN")
    for k, v in (overrides or {}).items():
        values[k] = F.lit(v) if not hasattr(v, "_jc") else v
    schema: StructType = dim.schema
    row = dim.sparkSession.range(1).select(
        *[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]
    )
    return dim.unionByName(row)


def dim_date(spark: SparkSession, start: str = "2020-01-01", end: str = "2030-12-31") -> DataFrame:
    """Inclusive daily calendar with ``date_sk = YYYYMMDD`` plus the unknown
    row.  The spine is generated on the executors from a range, one row per
    day, so it never passes through the driver."""
    d0 = _dt.date.fromisoformat(start)
    n = (_dt.date.fromisoformat(end) - d0).days + 1
    days = spark.range(n).select(F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("full_date"))
    parts = calendar_parts("full_date")
    dim = days.select(
        date_key("full_date").alias("date_sk"),
        "full_date",
        *[parts[k].alias(k) for k in ("year", "quarter", "month", "day", "day_of_week", "is_weekend")],
    )
    return add_unknown_member(dim, "date_sk")


def date_sk_of(d, start: str = "2020-01-01", end: str = "2030-12-31"):
    """The :func:`dim_date` key of a date without joining the dimension:
    the calendar is a total function of the date on its range, so the key is
    ``YYYYMMDD`` inside it and ``-1`` outside (or for NULL)."""
    c = F.col(d) if isinstance(d, str) else d
    inside = c.between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    return F.when(inside, date_key(c)).otherwise(F.lit(UNKNOWN_SK)).cast("long")


def dim_branch(stg_branches: DataFrame) -> DataFrame:
    """Type-1 branch dimension: a full rebuild from the latest staged row per
    branch, inactive branches kept, with ``branch_sk`` hashed from the id."""
    dim = stg_branches.select(
        surrogate_int("branch_id").alias("branch_sk"), *BRANCH_COLUMNS, "branch_name_city_mismatch"
    )
    return add_unknown_member(dim, "branch_sk", "branch_id", {"branch_name": "Unknown Branch"})


def rate_sk_of(currency, rate_date):
    """``rate_sk``: hash of the currency, a pipe and the ISO rate date."""
    cur = F.col(currency) if isinstance(currency, str) else currency
    rd = F.col(rate_date) if isinstance(rate_date, str) else rate_date
    return surrogate_int(F.concat(cur, F.lit("|"), F.date_format(rd, "yyyy-MM-dd")))


def dim_exchange_rate(seed: DataFrame) -> DataFrame:
    """Rate dimension from the seed: upper-cased currency and a hashed key;
    exact copies in the seed collapse to one row."""
    d = seed.select(
        F.upper("currency").alias("currency"), "rate_date", F.col("rate_to_idr").cast("decimal(18,4)").alias("rate_to_idr")
    ).dropDuplicates(["currency", "rate_date"])
    dim = d.select(rate_sk_of("currency", "rate_date").alias("rate_sk"), "currency", "rate_date", "rate_to_idr")
    return add_unknown_member(dim, "rate_sk", "currency")


def floor_first_version(history: DataFrame, key: str = "customer_id", valid_from: str = "valid_from", floor: str = FLOOR_TS) -> DataFrame:
    """Open each key's earliest version back to ``floor`` so that facts
    older than the first snapshot still find a version.

    Only versions of keys that have several are shuffled.  ``history`` is read
    twice, so it should be stored."""
    marked = mark_repeated(history, key, "__several")
    start = F.col(valid_from)
    only = marked.where("NOT __several").withColumn(valid_from, F.when(start.isNotNull(), ts_literal(floor)))
    first = F.min(valid_from).over(Window.partitionBy(key))
    several = marked.where("__several").withColumn(valid_from, F.when(start == first, ts_literal(floor)).otherwise(start))
    return only.unionByName(several).drop("__several")


DIM_CUSTOMER_COLUMNS = ["customer_sk", *CUSTOMER_COLUMNS, "valid_from", "valid_to", "is_current", "scd_id"]


def dim_customer(snapshot: DataFrame) -> DataFrame:
    """Type-2 customer dimension from the snapshot history: one row per
    version, ``customer_sk`` hashed from the version id (before the first
    version is floored), and an unknown member that is always current."""
    d = snapshot.select(
        surrogate_int("scd_id").alias("customer_sk"),
        *CUSTOMER_COLUMNS,
        F.col("valid_from").cast("timestamp_ntz").alias("valid_from"),
        F.col("valid_to").cast("timestamp_ntz").alias("valid_to"),
        F.col("valid_to").isNull().alias("is_current"),
        "scd_id",
    )
    d = floor_first_version(d)
    return add_unknown_member(
        d,
        "customer_sk",
        "customer_id",
        {"customer_name": "Unknown Customer", "valid_from": ts_literal(FLOOR_TS), "is_current": True},
    ).select(*DIM_CUSTOMER_COLUMNS)


FACT_COLUMNS = [
    "transaction_pk", "transaction_id", "customer_sk", "branch_sk", "date_sk", "rate_sk",
    "amount_original", "currency", "amount_idr", "payment_method", "transaction_status",
    "channel", "merchant_category", "device_type", "fraud_flag", "promo_code",
    "transaction_ts", "updated_at", "is_quarantined", "dq_reason", "loaded_at",
]


def customer_keys(stg: DataFrame, dim_cust: DataFrame, opened_at: str | None = None) -> DataFrame:
    """``customer_sk`` of the version valid at each transaction's event time
    (``-1`` for no match, NULL time or key, sentinels and orphans).

    ``opened_at`` names the snapshot run that opened most versions.  The key of a
    customer's only version follows from the id and that run, so transactions of
    customers that the dimension holds with just this key stay where they are, and
    only the others are shuffled to look theirs up.  ``stg`` is then read more than
    once."""
    versions = dim_cust.where(F.col("customer_sk") != UNKNOWN_SK)

    def look_up(rows: DataFrame) -> DataFrame:
        return point_in_time_join(
            rows, versions, "customer_id", "transaction_ts", "valid_from", "valid_to", ["customer_sk"], {"customer_sk": UNKNOWN_SK}
        )

    if opened_at is None:
        return look_up(stg)
    key = surrogate_int(scd_id(F.col("customer_id"), ts_literal(opened_at)))
    always = (F.col("valid_from") == ts_literal(FLOOR_TS)) & F.col("valid_to").isNull() & (F.col("customer_sk") == key)
    plain = versions.groupBy("customer_id").agg(F.count("*").alias("n"), F.count_if(always).alias("plain")).where("n = 1 AND plain = 1")
    others = stg.select("customer_id").distinct().join(plain, "customer_id", "left_anti")
    marked = mark_possible(stg, "customer_id", others, "__other")
    known = F.when(F.col("transaction_ts") >= ts_literal(FLOOR_TS), key).otherwise(F.lit(UNKNOWN_SK))
    kept = marked.where("NOT __other").withColumn("customer_sk", known)
    return kept.unionByName(look_up(marked.where("__other"))).drop("__other")


def fact_transactions(stg: DataFrame, dim_cust: DataFrame, dim_br: DataFrame, as_of: str,
                      date_start: str = "2020-01-01", date_end: str = "2030-12-31",
                      carry: Sequence[str] = (), day: str | None = None, opened_at: str | None = None) -> DataFrame:
    """One fact row per staged transaction, never dropping one.

    Keys: ``customer_sk`` by :func:`customer_keys`, which takes ``opened_at``;
    ``branch_sk`` by exact lookup (broadcast after a size check); ``date_sk`` and ``rate_sk``
    computed from the date and the as-of rate already attached in staging,
    which is the same key the date and rate dimensions hold, without a
    join.  ``transaction_pk`` hashes the id with the change time.  Staged
    ``carry`` columns are appended at the end.

    With ``day``, a last column of that name holds the event day, and the rows are
    dealt out by it for a table kept by day.  Columns that follow from others are
    computed after that, so they are not shuffled."""
    with_c = customer_keys(stg, dim_cust, opened_at)
    with_b = lookup_key(with_c, dim_br.where(F.col("branch_sk") != UNKNOWN_SK), "branch_id", "branch_sk")
    if day is not None:
        with_b = with_b.withColumn(day, F.to_date("transaction_ts")).hint("rebalance", day)
        carry = (*carry, day)
    return with_b.select(
        surrogate_key([F.col("transaction_id"), F.date_format("updated_at", "yyyy-MM-dd HH:mm:ss")]).alias("transaction_pk"),
        "transaction_id",
        F.col("customer_sk").cast("long"),
        F.col("branch_sk").cast("long"),
        date_sk_of("transaction_date", date_start, date_end).alias("date_sk"),
        F.when(F.col("rate_date").isNotNull(), rate_sk_of("currency", "rate_date")).otherwise(F.lit(UNKNOWN_SK)).cast("long").alias("rate_sk"),
        "amount_original",
        "currency",
        "amount_idr",
        "payment_method",
        "transaction_status",
        "channel",
        "merchant_category",
        "device_type",
        "fraud_flag",
        "promo_code",
        "transaction_ts",
        "updated_at",
        F.col("dq_reason").isNotNull().alias("is_quarantined"),
        "dq_reason",
        ts_literal(as_of).alias("loaded_at"),
        *carry,
    )
