"""Streaming jobs: landing ingest, fact upsert and daily counts.

Each job reads a file feed with ``trigger(availableNow=True)`` and keeps its
progress in a checkpoint folder, so it can be stopped and restarted at any
batch.  Output is exactly-once: batch outputs are keyed by batch id (ingest,
daily counts), merged idempotently (fact upsert), or kept in Spark's
checkpointed state store and rewritten whole each batch (rule failures)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from dimstack.operators import dimensions as dims
from dimstack.operators.incremental import newer_rows
from dimstack.operators.staging import (
    flag_rules,
    stage_transactions,
    transaction_rules,
    type_transactions,
)
from dimstack.plans.warehouse import DATE_END, DATE_START, Warehouse
from dimstack.session import cut_lineage
from dimstack.sources import landing
from dimstack.sources.fs import FileSystem
from dimstack.sources.parts import PartedTable, merge_parts
from dimstack.sources.raw import loaded_paths, stamp_lineage
from dimstack.streaming.feeds import (
    LANDING_FEED_SCHEMA,
    read_batches,
    read_feed,
    run_available,
    write_batch,
)


# ------------------------------------------------------------ landing ingest


LOADED_SCHEMA = StructType([StructField("__loaded", StringType()), StructField("batch", LongType())])

def landing_ingest(
    w: Warehouse,
    feed: str,
    checkpoint: str,
    out_root: str,
    entity: str = "transactions",
    stop_after: int | None = None,
    fail_after_write: bool = False,
    files_per_batch: int = 2,
) -> bool:
    """Stream landing files (one feed row per file, any number of them in a feed
    file) into the raw table of ``entity``.  Each batch skips paths already in the input raw table or in
    an earlier batch, parses the rest by header, stamps lineage and writes
    ``out_root/batch_id=<id>``.  Returns True once the feed is exhausted.

    The paths of each batch are also written to the folder ``out_root``-paths,
    one row per file, so that no batch reads loaded rows to find them."""
    spark = w.spark
    loaded_root = f"{out_root.rstrip('/')}-paths"
    FileSystem(spark, loaded_root).mkdirs(loaded_root)
    stream = read_feed(spark, feed, LANDING_FEED_SCHEMA, files_per_batch)
    before = cut_lineage(loaded_paths(w.raw_table(entity)))

    def process(batch: DataFrame, batch_id: int) -> None:
        files = landing.files_of(batch, entity)
        streamed = read_batches(spark, loaded_root, LOADED_SCHEMA).where(F.col("batch") < batch_id)
        loaded = before.unionByName(streamed.select("__loaded"))
        new = files.join(loaded, files["path"] == loaded["__loaded"], "left_anti").dropDuplicates(["path"])
        new = cut_lineage(new)
        write_batch(new.select(F.col("path").alias("__loaded"), F.lit(batch_id).cast("long").alias("batch")), loaded_root, batch_id)
        parsed = landing.read_landing(new, type_overrides=landing.TYPE_OVERRIDES.get(entity, {}))
        write_batch(stamp_lineage(parsed, w.as_of), out_root, batch_id)

    return run_available(stream, process, checkpoint, stop_after=stop_after, fail_after_write=fail_after_write)


def ingested_rows(w: Warehouse, out_root: str) -> DataFrame:
    return read_batches(w.spark, out_root).drop("batch_id")


# --------------------------------------------------------------- fact upsert

def fact_upsert(
    w: Warehouse,
    feed: str,
    checkpoint: str,
    state: str,
    dim_customer: DataFrame,
    dim_branch: DataFrame,
    raw_schema: StructType,
    files_per_batch: int = 2,
) -> PartedTable:
    """Stream raw transaction rows; each batch is staged, resolved to fact
    rows and merged into the stored fact by ``transaction_id``: a row
    replaces the stored one only when it ranks later by parsed
    ``updated_at`` (NULL lowest), then ``ingestion_ts``; of rows equal in
    both, the stored one stays.

    The stored fact, which is returned, lies under ``state`` by day of the
    transaction.  A batch rewrites only days that its later rows belong to or
    leave; of the others it reads ids and versions.  One that fails leaves the
    table as it was, and its replay finds nothing later to merge."""
    spark = w.spark
    table = PartedTable(spark, state, "tx_day")
    day = F.to_date("transaction_ts")

    def fact_rows(raw: DataFrame) -> DataFrame:
        stg = stage_transactions(raw, w.rates, w.as_of)
        return dims.fact_transactions(stg, dim_customer, dim_branch, w.as_of, DATE_START, DATE_END, carry=("ingestion_ts",))

    def versioned(rows: DataFrame) -> DataFrame:
        return rows.withColumn("version", F.struct("updated_at", "ingestion_ts"))

    if not table.exists():
        table.replace(fact_rows(spark.createDataFrame([], raw_schema)).withColumn("tx_day", day))

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = cut_lineage(fact_rows(batch))  # they are read more than once
        later = newer_rows(versioned(table.read()), versioned(rows), "transaction_id", "version")
        merge_parts(table, cut_lineage(later.drop("version")), "transaction_id", day)

    run_available(read_feed(spark, feed, raw_schema, files_per_batch), process, checkpoint)
    return table


# -------------------------------------------------------------------- counts


def daily_arrivals(w: Warehouse, feed: str, checkpoint: str, out: str, raw_schema: StructType, files_per_batch: int = 2) -> DataFrame:
    """Per day of ``ingestion_ts``: all rows, rows with a NULL amount, and
    distinct ids.

    Streaming state holds each id of a day once, without expiry, so no row is
    too late.  A batch writes what it adds to each day's counts, and the counts
    are the sums of that: no batch reads the rows of another.  A replayed batch
    replaces its own counts.  Rows without a load time belong to no day."""
    spark = w.spark
    rows = read_feed(spark, feed, raw_schema, files_per_batch).where(F.col("ingestion_ts").isNotNull())
    rows = rows.select(F.to_date("ingestion_ts").alias("load_day"), "transaction_id", F.col("amount").isNull().cast("long").alias("no_amount"))
    first_seen = rows.where(F.col("transaction_id").isNotNull()).select("load_day", "transaction_id").dropDuplicates()
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    added = rows.select("load_day", one.alias("row_count"), none.alias("distinct_ids"), F.col("no_amount").alias("null_amount_rows")).unionByName(
        first_seen.select("load_day", none.alias("row_count"), one.alias("distinct_ids"), none.alias("null_amount_rows"))
    )

    def by_day(counts: DataFrame) -> DataFrame:
        return counts.groupBy("load_day").agg(*[F.sum(c).alias(c) for c in ("row_count", "distinct_ids", "null_amount_rows")])

    FileSystem(spark, out).mkdirs(out)
    run_available(added, lambda batch, batch_id: write_batch(by_day(batch), out, batch_id), checkpoint)
    start = F.col("load_day").cast("timestamp_ntz")
    return by_day(read_batches(spark, out, added.schema)).select(
        start.alias("window_start"), (start + F.expr("INTERVAL 1 DAY")).alias("window_end"), "row_count", "distinct_ids", "null_amount_rows"
    )


def rule_failures(w: Warehouse, feed: str, checkpoint: str, out: str, raw_schema, files_per_batch: int = 2) -> DataFrame:
    """Per load day and rule, raw rows failing the rule as they arrive
    (before dedup); a NULL test is a pass.  State is one count per
    (day, rule)."""
    spark = w.spark
    s = read_feed(spark, feed, raw_schema, files_per_batch)
    rules = transaction_rules(w.as_of)
    flagged = flag_rules(type_transactions(s), rules)
    tags = F.array_compact(F.array(*[F.when(F.col(r.flag), F.lit(r.tag)) for r in rules]))
    counts = flagged.select(F.to_date("ingestion_ts").alias("load_day"), F.explode(tags).alias("reason")).groupBy(
        "load_day", "reason"
    ).agg(F.count(F.lit(1)).alias("rows"))

    def sink(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(out)

    run_available(counts, sink, checkpoint, output_mode="complete")
    return spark.read.parquet(out)


__all__ = ["landing_ingest", "ingested_rows", "fact_upsert", "daily_arrivals", "rule_failures"]
