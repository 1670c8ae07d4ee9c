"""Named Parquet tables in a folder (one ``<name>.parquet`` per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimstack.session import configure

RAW_TRANSACTIONS = "raw_transactions"
RAW_CUSTOMERS = "raw_customers"
RAW_BRANCHES = "raw_branches"
EXCHANGE_RATES = "exchange_rates"
RUN_LOG = "run_log"
BUILD_RESULTS = "build_results"
LANDING_FILES = "landing_files"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``folder/name.parquet``.  Column pruning and filters reach the
    Parquet scan because the plan stays declarative."""
    configure(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor for the warehouse inputs stored in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = folder.rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def raw_transactions(self) -> DataFrame:
        return self[RAW_TRANSACTIONS]

    @property
    def raw_customers(self) -> DataFrame:
        return self[RAW_CUSTOMERS]

    @property
    def raw_branches(self) -> DataFrame:
        return self[RAW_BRANCHES]

    @property
    def exchange_rates(self) -> DataFrame:
        return self[EXCHANGE_RATES]

    @property
    def run_log(self) -> DataFrame:
        return self[RUN_LOG]

    @property
    def build_results(self) -> DataFrame:
        return self[BUILD_RESULTS]

    @property
    def landing_files(self) -> DataFrame:
        return self[LANDING_FILES]
