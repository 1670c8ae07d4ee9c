"""Structured Streaming sources and restartable runs.

A stream reads a folder of Parquet files with a fixed schema; every run has
a checkpoint folder, so a stopped or failed query resumes where it left off.
``foreachBatch`` sinks write each micro-batch under a folder named by its
batch id with overwrite, which makes a replayed batch (after a failure
between writing and committing) replace its own output instead of adding to
it: together with the checkpoint this gives exactly-once results."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: State lies on the executors' disks, with a bounded cache in memory.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

LANDING_FEED_SCHEMA = "path string, modified_at timestamp_ntz, content string"


class StopAfterBatch(RuntimeError):
    """Raised inside a batch to stop a run after that batch's output was
    written but before it was committed (a simulated failure)."""


def write_feed(df: DataFrame, path: str, order_by: str, files: int | None = None) -> None:
    """Lay a table out as a stream feed: files cut along ``order_by`` so a
    stream reading them file by file sees rows roughly in that order."""
    w = df.repartitionByRange(files, order_by) if files else df.repartitionByRange(order_by)
    w.sortWithinPartitions(order_by).write.mode("errorifexists").parquet(path)


def read_feed(spark: SparkSession, path: str, schema: StructType | str, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def run_available(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    stop_after: int | None = None,
    fail_after_write: bool = False,
) -> bool:
    """Process everything available now, batch by batch, with
    ``process(batch_df, batch_id)``.

    ``stop_after`` stops the run after that many batches of this run: with
    ``fail_after_write`` the last batch fails after its output is written
    (so it is replayed on restart), otherwise the query is stopped after it
    commits.  Returns True when the run ended because the input was
    exhausted."""
    done = {"n": 0, "stopped": False}
    stop_now = threading.Event()

    def wrapped(df: DataFrame, batch_id: int) -> None:
        process(df, batch_id)
        done["n"] += 1
        done["last"] = batch_id
        if stop_after is not None and done["n"] >= stop_after:
            done["stopped"] = True
            if fail_after_write:
                raise StopAfterBatch(f"stopped after batch {batch_id}")
            stop_now.set()

    def committed(q) -> bool:
        p = q.lastProgress
        return p is not None and p.get("batchId", -1) >= done["last"]

    spark = stream.sparkSession
    old = {key: spark.conf.get(key, None) for key in STATE_CONF}
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)
    q = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(wrapped)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        while q.isActive:
            if stop_now.wait(0.2):
                # Stop only once the batch is committed, so a clean stop
                # never replays it.
                while q.isActive and not committed(q):
                    stop_now.wait(0.1)
                q.stop()
                break
        q.awaitTermination()
    except Exception as e:  # the simulated failure surfaces as a query exception
        if not (fail_after_write and done["stopped"]) or "StopAfterBatch" not in str(e):
            raise
    finally:
        for key, value in old.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    return not done["stopped"]


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Idempotent batch output: a replayed batch replaces its own folder."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    r = spark.read.option("mergeSchema", "true")
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(root)


def earlier_batches(df: DataFrame, batch_id: int) -> DataFrame:
    return df.where(F.col("batch_id") < batch_id)
