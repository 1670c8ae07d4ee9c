"""A warehouse that daily builds continue.

History, dimensions, fact, quarantine and test results are stored between
builds.  A build writes new versions of them beside the old ones and ends with one
record that names them all.  Only that record makes them current, so a build that
stops half-way changes nothing and can be repeated."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimstack.functions.columns import ts_literal
from dimstack.operators import checks
from dimstack.operators import dimensions as dims
from dimstack.operators.incremental import lookback_bound, watermark
from dimstack.operators.restatement import changed_rate_ranges, restate_amounts
from dimstack.operators.snapshot import CUSTOMER_CHECK_COLS, empty_history, main_run, scd2_snapshot
from dimstack.operators.staging import CUSTOMER_COLUMNS, quarantine_rows, stage_branches, stage_customers, stage_transactions
from dimstack.plans.ingest import RawStore, load_files
from dimstack.plans.warehouse import DATE_END, DATE_START, Warehouse
from dimstack.sources import landing
from dimstack.sources.parts import PartedTable, merge_parts
from dimstack.sources.raw import load_seed
from dimstack.sources.sinks import latest_version, publish, publish_table

LOOKBACK_DAYS = 3
#: Tables kept by day, and the column that the day is from.
BY_DAY = {"fact_transactions": ("tx_day", "transaction_ts"), "transactions_rejected": ("rejected_day", "rejected_at")}


class StoredWarehouse:
    """The tables under ``root`` as the last complete build left them.  ``w``
    gives the rates, and the day that quality rules take for today."""

    def __init__(self, w: Warehouse, root: str):
        self.w, self.spark, self.root = w, w.spark, root.rstrip("/")

    def current(self) -> dict[str, str]:
        """Where each table lies, by name; empty before the first build."""
        record = latest_version(self.spark, f"{self.root}/builds")
        return dict(self.spark.read.parquet(record).first()["tables"]) if record else {}

    def commit(self, tables: dict[str, str], run_ts: str) -> None:
        record = self.spark.createDataFrame([(run_ts, tables)], "run_ts string, tables map<string, string>")
        publish(record.coalesce(1), f"{self.root}/builds")

    def by_day(self, name: str, version: str | None) -> PartedTable:
        return PartedTable(self.spark, f"{self.root}/{name}", BY_DAY[name][0], version)

    def table(self, name: str) -> DataFrame:
        """A table of the last complete build."""
        path = self.current()[name]
        if name in BY_DAY:
            return self.by_day(name, path).read().drop(BY_DAY[name][0])
        return self.spark.read.parquet(path)

    def _merge(self, name: str, version: str | None, rows: DataFrame) -> PartedTable:
        """Merge ``rows`` into a stored table.  A new table takes them as they are;
        if they hold its day already, they are dealt out by it."""
        table, (day, from_col) = self.by_day(name, version), BY_DAY[name]
        if table.exists():
            merge_parts(table, self.w.materialize(rows, f"{name}_delta"), "transaction_id", F.to_date(from_col))
        elif day in rows.columns:
            table.replace(rows, spread=False)
        else:
            table.replace(rows.withColumn(day, F.to_date(from_col)))
        return table

    def build(self, transactions: DataFrame, customers: DataFrame, branches: DataFrame, run_ts: str) -> None:
        """One daily build over the whole raw feeds, stamped ``run_ts``.

        The customer history goes on from the stored one, dimensions are rebuilt,
        and fact and quarantine take the transactions that changed since shortly
        before the latest that each of them holds; other rows stay as they are.  A
        repeated build changes no row."""
        old, new = self.current(), {}

        def store(name: str, df: DataFrame) -> DataFrame:
            new[name] = publish(df, f"{self.root}/{name}")
            return self.spark.read.schema(df.schema).parquet(new[name])

        stg_customers, stg_branches = stage_customers(customers), stage_branches(branches)
        history = self.spark.read.parquet(old["snap_customers"]) if old else empty_history(stg_customers, CUSTOMER_COLUMNS)
        history = store("snap_customers", scd2_snapshot(history, stg_customers, "customer_id", CUSTOMER_CHECK_COLS, run_ts, cols=CUSTOMER_COLUMNS))
        models = {
            "dim_customer": store("dim_customer", dims.dim_customer(history)),
            "dim_branch": store("dim_branch", dims.dim_branch(stg_branches)),
            "dim_date": store("dim_date", dims.dim_date(self.spark, DATE_START, DATE_END)),
            "dim_exchange_rate": store("dim_exchange_rate", dims.dim_exchange_rate(self.w.rates)),
        }

        # Each table has its own watermark; what either needs is staged once.
        marks = {name: watermark(self.table(name)) if old else None for name in BY_DAY}
        bounds = {name: lookback_bound(mark, LOOKBACK_DAYS) for name, mark in marks.items()}
        first = None if None in marks.values() else lookback_bound(min(marks.values()), LOOKBACK_DAYS)
        staged = self.w.materialize(stage_transactions(transactions, self.w.rates, self.w.as_of, changed_since=first), "staged")

        def changed(name: str) -> DataFrame:
            return staged if bounds[name] is None else staged.where(F.col("updated_at") >= bounds[name])

        fact = dims.fact_transactions(
            changed("fact_transactions"), models["dim_customer"], models["dim_branch"], run_ts, DATE_START, DATE_END,
            day=None if old else BY_DAY["fact_transactions"][0], opened_at=main_run(history),
        )
        for name, rows in (("fact_transactions", fact), ("transactions_rejected", quarantine_rows(changed("transactions_rejected"), run_ts))):
            table = self._merge(name, old.get(name), rows)
            new[name] = table.version
            models[name] = table.read().drop(BY_DAY[name][0])
        # Staged rows of earlier builds were tested by them.
        models |= {"stg_transactions": staged, "stg_customers": stg_customers, "stg_branches": stg_branches}
        results = checks.run_checks(models, checks.declared_suite(), self.w.as_of)
        store("test_results", results.withColumn("run_ts", ts_literal(run_ts)))
        self.commit(new, run_ts)


def restate_rates(w: Warehouse, fact: PartedTable, old: DataFrame, seed: str, root: str) -> DataFrame:
    """Load a corrected rate seed (CSV with a header), replace the rate table and
    its dimension under ``root``, and restate the stored ``fact`` where the rates
    ``old`` gave it other values.  Returns its changed rows as
    :func:`~dimstack.operators.restatement.restate_amounts` does; the same seed
    again changes none."""
    new = publish_table(load_seed(w.spark, seed, "currency string, rate_date date, rate_to_idr decimal(18,4)"), f"{root}/exchange_rates")
    publish(dims.dim_exchange_rate(new), f"{root}/dim_exchange_rate")
    return restate_amounts(fact, changed_rate_ranges(old, new), w.as_of)


def replay_builds(w: Warehouse, root: str, first_day: str, last_day: str) -> DataFrame:
    """Run the daily build for each day of ``[first_day, last_day]`` with that
    day's landing drops, then the last one again with all of them.

    The first build starts from the raw feeds.  Files already loaded are skipped, so
    the repeat changes nothing.  One row per build: the day (NULL for the repeat),
    files in its drops, files loaded, raw rows appended, fact rows after it, rows it
    loaded or loaded anew, and whether the fact is another one than before."""
    d0, d1 = dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day)
    days = [d0 + dt.timedelta(days=i) for i in range((d1 - d0).days + 1)]
    store, raw = StoredWarehouse(w, root), RawStore(w, f"{root}/raw")
    rows, before = [], None
    for day in [*days, None]:
        path_day = landing.day_of(F.col("path"))
        files = w.landing_files.where(path_day.between(F.lit(d0), F.lit(d1)) if day is None else path_day == F.lit(day))
        appended = [load_files(raw, entity, files).groupBy("source_file").count() for entity in landing.ENTITY_TABLES]
        loaded = [a.agg(F.count("*"), F.coalesce(F.sum("count"), F.lit(0))).first() for a in appended]
        run_ts = f"{day or d1} {w.as_of[11:]}"
        store.build(raw.table("transactions"), raw.table("customers"), raw.table("branches"), run_ts)
        fact = store.table("fact_transactions")
        content = F.sum(F.xxhash64(*fact.columns).cast("decimal(38,0)"))
        n, fresh, now = fact.agg(F.count("*"), F.count_if(F.col("loaded_at") == ts_literal(run_ts)), content).first()
        rows.append((day, files.count(), sum(x[0] for x in loaded), sum(x[1] for x in loaded), n, fresh, now != before))
        before = now
    return w.spark.createDataFrame(
        rows, "replay_day date, files_in_drop long, files_loaded long, rows_appended long, fact_rows long, rows_merged long, fact_changed boolean"
    )
