"""Reports on running the warehouse, and on what it holds.

Like those in :mod:`dimstack.plans.reports`, each takes ``(spark, folder)`` and
returns a DataFrame with fixed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimstack.operators import service_levels, star
from dimstack.operators.dimensions import FACT_COLUMNS
from dimstack.operators.reconciliation import load_gap
from dimstack.plans.ingest import RawStore, ingest_landing
from dimstack.plans.reports import merge_fact_incremental
from dimstack.plans.stored import StoredWarehouse
from dimstack.plans.warehouse import AS_OF, Warehouse
from dimstack.session import configure, scratch_path

#: When the first of two builds ran.  It knows what was loaded before.
FIRST_BUILD = "2026-04-01 00:00:00"
BUILD_JOB = "warehouse-build-daily"
#: The last whole day of the run history.
LAST_DAY = "2026-06-02"


def _wh(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse(configure(spark), folder, AS_OF)


def first_build(w: Warehouse) -> StoredWarehouse:
    """A warehouse as it stood after the build at :data:`FIRST_BUILD`."""
    store = StoredWarehouse(w, scratch_path(w.spark, "warehouse"))
    store.build(*(w.raw_before(raw, FIRST_BUILD) for raw in (w.raw_transactions, w.raw_customers, w.raw_branches)), FIRST_BUILD)
    return store


def load_and_build(store: StoredWarehouse) -> None:
    """Load the landing files that wait, then continue the warehouse."""
    w = store.w
    ingest_landing(w, f"{store.root}/raw")
    raw = RawStore(w, f"{store.root}/raw")
    store.build(raw.table("transactions"), raw.table("customers"), raw.table("branches"), w.as_of)


def continue_daily_build(spark: SparkSession, folder: str) -> DataFrame:
    """The fact after a build that goes on from the stored history, fact and
    quarantine of one two months before, and so catches up."""
    store = first_build(_wh(spark, folder))
    load_and_build(store)
    return store.table("fact_transactions").select(*FACT_COLUMNS)


def incremental_load_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions that the incremental fact load missed or left outdated, per
    load day, to decide on a recovery merge."""
    w = _wh(spark, folder)
    staged = w.staged_transactions(w.raw_after_ingest("transactions")).select("transaction_id", "updated_at", "transaction_ts", "ingestion_ts")
    return load_gap(w.materialize(staged, "staged_keys"), merge_fact_incremental(spark, folder))


def slo_attainment(spark: SparkSession, folder: str) -> DataFrame:
    """How often the daily build met its service levels for freshness, run success
    and latency."""
    w = _wh(spark, folder)
    return service_levels.slo_attainment(w.tables.run_log, w.raw_transactions, BUILD_JOB, LAST_DAY)


def failing_build_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and test of the daily build: how often it failed, and since when
    it fails now."""
    return service_levels.failing_nodes(_wh(spark, folder).tables.build_results)


def transaction_correction_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every correction of a transaction's status or amount."""
    return star.transaction_correction_log(_wh(spark, folder).raw_transactions)


def customer_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers who first paid in a month paid again in later ones."""
    return star.customer_retention_cohorts(_wh(spark, folder).staged_transactions())


def revenue_by_region_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue by branch region and customer segment, with totals."""
    w = _wh(spark, folder)
    return star.revenue_by_region_segment(w.fact(), w.dim_branch(), w.dim_customer())
