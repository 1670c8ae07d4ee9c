"""The warehouse build, composed from the operators.

``Warehouse`` reads the raw feeds from one folder and exposes each layer as
a lazy DataFrame: staging, the customer snapshot, the four dimensions, the
fact and the quarantine.  Nothing is computed until a result is written or
collected, so Catalyst sees each report as one plan from the Parquet scans
up (column pruning and filter pushdown reach the files, and identical
sub-plans such as the staged transactions are shuffled once and reused).

The clock is explicit: ``as_of`` stamps loads and decides what is
"future", so a build is reproducible."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstack.functions.columns import ts_literal
from dimstack.operators import dimensions as dims
from dimstack.operators.snapshot import CUSTOMER_CHECK_COLS, empty_history, scd2_snapshot
from dimstack.operators.staging import (
    CUSTOMER_COLUMNS,
    quarantine_rows,
    stage_branches,
    stage_customers,
    stage_transactions,
)
from dimstack.session import scratch_path
from dimstack.sources import landing
from dimstack.sources.fs import FileSystem
from dimstack.sources.raw import evolve_schema, skip_loaded_files, stamp_lineage
from dimstack.sources.sinks import publish_table
from dimstack.sources.tables import EXCHANGE_RATES, RAW_BRANCHES, RAW_CUSTOMERS, RAW_TRANSACTIONS, Tables

AS_OF = "2026-06-03 12:00:00"
# First snapshot run of the customer history.
HISTORY_RUN = "2026-01-01 00:00:00"
DATE_START, DATE_END = "2020-01-01", "2030-12-31"


#: Facts that full builds of this process stored, by session, inputs and clock.
_STORED_FACTS: dict[tuple, DataFrame] = {}


class Warehouse:
    def __init__(self, spark: SparkSession, folder: str, as_of: str = AS_OF):
        self.spark = spark
        self.tables = Tables(spark, folder)
        self.as_of = as_of

    # ------------------------------------------------------------- inputs
    @property
    def raw_transactions(self) -> DataFrame:
        return self.tables.raw_transactions

    @property
    def raw_customers(self) -> DataFrame:
        return self.tables.raw_customers

    @property
    def raw_branches(self) -> DataFrame:
        return self.tables.raw_branches

    @property
    def rates(self) -> DataFrame:
        return self.tables.exchange_rates

    def raw_before(self, raw: DataFrame, ts: str) -> DataFrame:
        return raw.where(F.col("ingestion_ts") < ts_literal(ts))

    # ------------------------------------------------------------ staging
    def staged_transactions(self, raw: DataFrame | None = None) -> DataFrame:
        return stage_transactions(self.raw_transactions if raw is None else raw, self.rates, self.as_of)

    def staged_customers(self, raw: DataFrame | None = None) -> DataFrame:
        return stage_customers(self.raw_customers if raw is None else raw)

    def staged_branches(self, raw: DataFrame | None = None) -> DataFrame:
        return stage_branches(self.raw_branches if raw is None else raw)

    # ----------------------------------------------------------- snapshot
    def customer_history(self, raw: DataFrame | None = None, first_run: str | None = HISTORY_RUN) -> DataFrame:
        """Customer snapshot: a first run at ``first_run`` over the rows
        loaded before it, then a run at ``as_of`` over all rows (with
        ``first_run=None`` only the latter, on an empty history)."""
        raw = self.raw_customers if raw is None else raw
        cols = CUSTOMER_COLUMNS
        hist = empty_history(self.staged_customers(raw), cols)
        if first_run is not None:
            if first_run >= self.as_of:
                raise ValueError("snapshot runs must be in increasing time order")
            first = self.staged_customers(self.raw_before(raw, first_run))
            hist = scd2_snapshot(hist, first, "customer_id", CUSTOMER_CHECK_COLS, first_run, cols=cols, check_order=False)
        # Both run times are known here, so their order is checked above
        # rather than by reading the history back.
        return scd2_snapshot(
            hist, self.staged_customers(raw), "customer_id", CUSTOMER_CHECK_COLS, self.as_of, cols=cols,
            check_order=False,
        )

    # --------------------------------------------------------- dimensions
    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once under the shared checkpoint folder and read it
        back: later plans scan the stored columns instead of recomputing
        its lineage (and lose nothing if an executor goes away)."""
        return publish_table(df, scratch_path(self.spark, name))

    def dim_customer(self, history: DataFrame | None = None) -> DataFrame:
        """The customer dimension, computed once per warehouse and stored
        (a fact plan refers to it several times)."""
        if history is not None:
            return dims.dim_customer(history)
        if "_dim_customer" not in self.__dict__:
            history = self.materialize(self.customer_history(), "customer_history")
            self._dim_customer = self.materialize(dims.dim_customer(history), "dim_customer")
        return self._dim_customer

    def dim_branch(self, raw: DataFrame | None = None) -> DataFrame:
        if raw is not None:
            return dims.dim_branch(self.staged_branches(raw))
        if "_dim_branch" not in self.__dict__:
            self._dim_branch = self.materialize(dims.dim_branch(self.staged_branches()), "dim_branch")
        return self._dim_branch

    def dim_date(self) -> DataFrame:
        return dims.dim_date(self.spark, DATE_START, DATE_END)

    def dim_exchange_rate(self) -> DataFrame:
        return dims.dim_exchange_rate(self.rates)

    # --------------------------------------------------------------- fact
    def fact(
        self,
        stg: DataFrame | None = None,
        loaded_at: str | None = None,
        dim_customer: DataFrame | None = None,
        dim_branch: DataFrame | None = None,
        carry: tuple[str, ...] = (),
        day: str | None = None,
    ) -> DataFrame:
        stg = self.staged_transactions() if stg is None else stg
        return dims.fact_transactions(
            stg,
            self.dim_customer() if dim_customer is None else dim_customer,
            self.dim_branch() if dim_branch is None else dim_branch,
            loaded_at or self.as_of,
            DATE_START,
            DATE_END,
            carry,
            day,
            HISTORY_RUN,
        )

    def _build_key(self) -> tuple:
        fs = FileSystem(self.spark, self.tables.folder)
        inputs = (RAW_TRANSACTIONS, RAW_CUSTOMERS, RAW_BRANCHES, EXCHANGE_RATES)
        state = tuple(fs.state(f"{self.tables.folder}/{name}.parquet") for name in inputs)
        return self.spark.sparkContext.applicationId, self.tables.folder, self.as_of, state

    def build_fact(self) -> DataFrame:
        """Full build, stored by event day and sorted by the customer and branch
        keys, then read back."""
        root = scratch_path(self.spark, "fact_transactions")
        fact = publish_table(self.fact(day="tx_day"), root, "tx_day", cluster_by=["customer_sk", "branch_sk"], spread=False)
        _STORED_FACTS[self._build_key()] = fact
        return fact

    def stored_fact(self) -> DataFrame:
        """The fact as the latest full build of this session stored it; built first
        if there is none of these inputs."""
        return _STORED_FACTS.get(self._build_key()) or self.build_fact()

    def fact_measures(self, stg: DataFrame | None = None, loaded_at: str | None = None) -> DataFrame:
        """The fact without its dimension keys, for what only counts or dates
        its rows: the same rows, and no join with a dimension."""
        stg = self.staged_transactions() if stg is None else stg
        return stg.withColumn("is_quarantined", F.col("dq_reason").isNotNull()).withColumn("loaded_at", ts_literal(loaded_at or self.as_of))

    def quarantine(self, stg: DataFrame | None = None, rejected_at: str | None = None) -> DataFrame:
        stg = self.staged_transactions() if stg is None else stg
        return quarantine_rows(stg, rejected_at or self.as_of)

    # ------------------------------------------------------------- ingest
    @cached_property
    def landing_files(self) -> DataFrame:
        return self.tables.landing_files

    def raw_table(self, entity: str) -> DataFrame:
        return self.tables[landing.ENTITY_TABLES[entity]]

    def new_landing_files(self, entity: str, files: DataFrame | None = None) -> DataFrame:
        """Landing files of ``entity`` whose path is not yet loaded."""
        files = self.landing_files if files is None else files
        new = skip_loaded_files(landing.files_of(files, entity), {entity: self.raw_table(entity)})
        return new.drop("entity")

    def appended_rows(self, entity: str, files: DataFrame | None = None) -> DataFrame:
        """Rows a load of the new landing files of ``entity`` appends:
        header-driven columns, typed overrides, lineage stamped with
        ``as_of``."""
        new = self.new_landing_files(entity, files)
        parsed = landing.read_landing(new, type_overrides=landing.TYPE_OVERRIDES.get(entity, {}))
        return stamp_lineage(parsed, self.as_of)

    def raw_after_ingest(self, entity: str, files: DataFrame | None = None) -> DataFrame:
        """The raw table of ``entity`` after appending its new landing files
        (additive schema: new columns appended as strings)."""
        return evolve_schema(self.raw_table(entity), self.appended_rows(entity, files))
