"""Reports on the star schema and on the versions behind it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimstack.functions.columns import parse_ts
from dimstack.operators.dimensions import UNKNOWN_SK


def revenue_by_region_segment(fact: DataFrame, dim_branch: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Successful payments per month, branch region and customer segment, with
    totals over either and over both.

    ``all_regions`` and ``all_segments`` tell a total from a region or segment that
    is NULL.  Customers are counted exactly, the unknown member not at all.  The
    fact is read once: it is first reduced to one row per customer and group, and
    only these are added up for each level."""
    paid = fact.where((F.col("transaction_status") == "SUCCESS") & ~F.col("is_quarantined"))
    paid = paid.groupBy(F.trunc("transaction_ts", "MONTH").alias("month"), "branch_sk", "customer_sk").agg(
        F.count("*").alias("n"), F.sum("amount_idr").alias("amount")
    )
    known = F.when(F.col("customer_sk") != UNKNOWN_SK, F.col("customer_id"))
    customers = dim_customer.select("customer_sk", known.alias("customer"), "customer_segment")
    joined = paid.join(dim_branch.select("branch_sk", "region"), "branch_sk", "left").join(customers, "customer_sk", "left")
    groups = ["month", "region", "customer_segment"]
    per_customer = joined.groupBy(*groups, "customer").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    levels = [["month", "region", "customer_segment"], ["month", "customer_segment"], ["month", "region"], ["month"]]
    totals = per_customer.groupingSets(levels, *groups).agg(
        F.grouping("region").cast("boolean").alias("all_regions"),
        F.grouping("customer_segment").cast("boolean").alias("all_segments"),
        F.sum("n").alias("transactions"),
        F.count_distinct("customer").alias("customers"),
        F.sum("amount").cast("decimal(38,8)").alias("revenue_idr"),
    )
    return totals.select("month", "all_regions", "region", "all_segments", "customer_segment", "transactions", "customers", "revenue_idr")


def customer_retention_cohorts(staged: DataFrame) -> DataFrame:
    """Customers by the month of their first payment, and how many of them paid
    in each month after it.

    Each customer becomes the set of months with a payment, which partial
    aggregation keeps small however many payments there are."""
    good = (F.col("transaction_status") == "SUCCESS") & F.col("dq_reason").isNull() & F.col("transaction_ts").isNotNull()
    month = F.year("transaction_ts") * 12 + F.month("transaction_ts") - 1
    months = staged.where(good & F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.collect_set(month).alias("months"))
    first = F.array_min("months")
    active = months.select(first.alias("first"), F.explode(F.transform("months", lambda m: m - first)).alias("months_since"))
    active = active.groupBy("first", "months_since").agg(F.count("*").alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("first"))
    return active.select(
        F.make_date(F.floor(F.col("first") / 12).cast("int"), (F.col("first") % 12 + 1).cast("int"), F.lit(1)).alias("cohort_month"),
        "months_since", size.alias("cohort_size"), "active_customers", (F.col("active_customers") / size).alias("retention"),
    )


def transaction_correction_log(raw: DataFrame) -> DataFrame:
    """Each time a later version of a transaction changed its status or amount,
    with the values before and after.

    A version is a distinct parsed ``updated_at``; of several rows with one, the
    latest loaded counts, then the greatest amount and status.  Rows are reduced
    to one per version before versions are put in order."""
    latest = F.max(F.struct("ingestion_ts", "amount", "transaction_status")).alias("row")
    versions = raw.withColumn("corrected_at", parse_ts("updated_at")).where("corrected_at IS NOT NULL")
    versions = versions.groupBy("transaction_id", "corrected_at").agg(latest)
    by_time = Window.partitionBy("transaction_id").orderBy("corrected_at")
    chained = versions.withColumn("previous_at", F.lag("corrected_at").over(by_time)).withColumn("old", F.lag("row").over(by_time))
    same = F.col("row.transaction_status").eqNullSafe(F.col("old.transaction_status")) & F.col("row.amount").eqNullSafe(F.col("old.amount"))
    return chained.where(F.col("previous_at").isNotNull() & ~same).select(
        "transaction_id", "corrected_at", "previous_at",
        F.col("old.transaction_status").alias("old_status"), F.col("row.transaction_status").alias("new_status"),
        F.col("old.amount").alias("old_amount"), F.col("row.amount").alias("new_amount"),
    )

