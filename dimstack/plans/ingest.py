"""Loads and the daily chain.

The raw inputs of a :class:`~dimstack.plans.warehouse.Warehouse` are
read-only; a load appends its batches under a raw folder of its own, and the
raw table of an entity is the input table together with those batches
(read with ``mergeSchema``, so columns added by later files appear, NULL in
older rows).  A file is loaded at most once: its path is checked against
every ``source_file`` already in that raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimstack.operators import checks
from dimstack.operators import dimensions as dims
from dimstack.operators.snapshot import CUSTOMER_CHECK_COLS, empty_history, scd2_snapshot
from dimstack.operators.staging import CUSTOMER_COLUMNS, quarantine_rows, stage_branches, stage_customers, stage_transactions
from dimstack.plans.warehouse import DATE_END, DATE_START, Warehouse
from dimstack.sources import landing
from dimstack.sources.fs import FileSystem
from dimstack.sources.raw import evolve_schema, skip_loaded_files, stamp_lineage
from dimstack.session import cut_lineage
from dimstack.sources.sinks import publish_table


class RawStore:
    """Input raw tables plus the batches appended under ``root``."""

    def __init__(self, w: Warehouse, root: str):
        self.w = w
        self.root = root.rstrip("/")
        self.fs = FileSystem(w.spark, self.root)

    def batches_path(self, entity: str) -> str:
        return f"{self.root}/{landing.ENTITY_TABLES[entity]}"

    def appended(self, entity: str) -> DataFrame | None:
        p = self.batches_path(entity)
        if not self.fs.exists(p):
            return None
        return self.w.spark.read.option("mergeSchema", "true").parquet(p)

    def table(self, entity: str) -> DataFrame:
        base = self.w.raw_table(entity)
        extra = self.appended(entity)
        return base if extra is None else evolve_schema(base, extra)

    def append(self, entity: str, batch: DataFrame) -> None:
        batch.write.mode("append").parquet(self.batches_path(entity))


def load_files(store: RawStore, entity: str, files: DataFrame) -> DataFrame:
    """Append the not-yet-loaded ``files`` of ``entity`` and return the rows
    this load appended (read back from storage)."""
    w = store.w
    new = skip_loaded_files(landing.files_of(files, entity), {entity: store.table(entity)}).drop("entity")
    new = cut_lineage(new.select("path", "content"))
    if new.isEmpty():
        return _empty_like(store, entity)
    parsed = landing.read_landing(new, type_overrides=landing.TYPE_OVERRIDES.get(entity, {}))
    store.append(entity, stamp_lineage(parsed, w.as_of))
    back = store.appended(entity)
    paths = new.select(F.col("path").alias("__p"))
    return back.join(paths, back["source_file"] == paths["__p"], "left_semi")


def _empty_like(store: RawStore, entity: str) -> DataFrame:
    t = store.table(entity)
    return t.where(F.lit(False))


def ingest_landing(w: Warehouse, raw_root: str, files: DataFrame | None = None) -> dict[str, DataFrame]:
    """Load every not-yet-loaded landing file of every entity.  Returns the
    appended rows per entity; running it again appends nothing."""
    store = RawStore(w, raw_root)
    files = w.landing_files if files is None else files
    return {e: load_files(store, e, files) for e in landing.ENTITY_TABLES}


def backfill(w: Warehouse, raw_root: str, first_day: str, last_day: str, entity: str = "transactions") -> DataFrame:
    """Date-bounded, repeatable reload: landing files of ``entity`` whose
    path day lies in ``[first_day, last_day]`` and whose path is not yet
    loaded.  Files outside the range are untouched."""
    store = RawStore(w, raw_root)
    d = landing.day_of(F.col("path"))
    files = w.landing_files.where((d >= F.lit(first_day).cast("date")) & (d <= F.lit(last_day).cast("date")))
    return load_files(store, entity, files)


def daily_build(w: Warehouse, root: str, files: DataFrame | None = None) -> dict[str, DataFrame]:
    """The daily chain: ingest, stage, snapshot, dimensions, fact and
    quarantine, then the declared data tests.  Each layer is written under
    ``root`` and the next reads it back, so every step starts from stored
    data.  Returns the stored layers."""
    spark = w.spark
    root = root.rstrip("/")
    ingest_landing(w, f"{root}/raw", files)
    store = RawStore(w, f"{root}/raw")
    raw_t, raw_c, raw_b = store.table("transactions"), store.table("customers"), store.table("branches")

    stg_t = stage_transactions(raw_t, w.rates, w.as_of)
    stg_c = stage_customers(raw_c)
    stg_b = stage_branches(raw_b)
    for name, df in [("stg_transactions", stg_t), ("stg_customers", stg_c), ("stg_branches", stg_b)]:
        df.createOrReplaceTempView(name)

    snap = scd2_snapshot(empty_history(stg_c, CUSTOMER_COLUMNS), stg_c, "customer_id", CUSTOMER_CHECK_COLS, w.as_of,
                         cols=CUSTOMER_COLUMNS, check_order=False)
    snap = publish_table(snap, f"{root}/snap_customers")
    out: dict[str, DataFrame] = {"snap_customers": snap}
    built = {
        "dim_customer": dims.dim_customer(snap),
        "dim_branch": dims.dim_branch(stg_b),
        "dim_date": dims.dim_date(spark, DATE_START, DATE_END),
        "dim_exchange_rate": dims.dim_exchange_rate(w.rates),
    }
    for name, df in built.items():
        out[name] = publish_table(df, f"{root}/{name}")
    stg_stored = publish_table(stg_t, f"{root}/stg_transactions")
    fact = dims.fact_transactions(stg_stored, out["dim_customer"], out["dim_branch"], w.as_of, DATE_START, DATE_END,
                                  day="tx_day", opened_at=w.as_of)
    out["fact"] = publish_table(fact, f"{root}/fact_transactions", "tx_day", cluster_by=["customer_sk", "branch_sk"], spread=False).drop("tx_day")
    q = quarantine_rows(stg_stored, w.as_of)
    out["quarantine"] = publish_table(q, f"{root}/transactions_rejected", "rejected_day",
                                                   F.to_date("rejected_at")).drop("rejected_day")
    models = {
        "stg_transactions": stg_stored, "stg_customers": stg_c, "stg_branches": stg_b,
        "fact_transactions": out["fact"], "dim_customer": out["dim_customer"], "dim_branch": out["dim_branch"],
        "dim_date": out["dim_date"], "dim_exchange_rate": out["dim_exchange_rate"],
        "transactions_rejected": out["quarantine"],
    }
    results = checks.run_checks(models, checks.declared_suite(), w.as_of)
    out["test_results"] = publish_table(results, f"{root}/test_results")
    return out
