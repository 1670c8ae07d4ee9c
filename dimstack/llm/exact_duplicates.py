"""Exact duplicates by a keyed streaming state that is never expired.

Every text is reduced to a digest.  A streaming aggregation keeps, per digest,
the largest ``doc_id``, the row and file that hold that document, and the number
of texts seen.  The state lives in RocksDB on the executors' disks and in the
stream's checkpoint, so it can outgrow memory, survives lost executors and is
extended, not rebuilt, when more documents arrive.  Texts whose digests meet
are compared in full before any of them counts as a copy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstack.llm.tables import ascii_lower, key_filter, mark_possible, session_settings, stored
from dimstack.session import scratch_path

STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # All state partitions of an executor share one bounded cache.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Don't reserve disk for the logs of each partition: most stay small.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def extend_state(spark: SparkSession, feed: str, checkpoint: str) -> DataFrame:
    """Add the feed files that ``checkpoint`` hasn't seen to its state.

    ``feed`` is a folder of Parquet files with ``digest``, ``doc_id``,
    ``row`` (a number of its own for each) and ``file``.  Returns the whole
    state: ``digest``, ``keep_id``, ``keep_row`` and ``file`` of that document,
    ``group_size``."""
    rows = spark.readStream.schema("digest string, doc_id long, row long, file string").parquet(feed)
    seen = rows.groupBy("digest").agg(F.max(F.struct("doc_id", "row", "file")).alias("last"), F.count("*").alias("n"))
    with session_settings(spark, STATE_CONF):
        seen.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    state = spark.read.format("statestore").load(checkpoint)
    last, count = state.schema["value"].dataType.names
    last, count = F.col("value")[last], F.col("value")[count]
    return state.select("key.digest", last["doc_id"].alias("keep_id"), last["row"].alias("keep_row"), last["file"].alias("file"), count.alias("group_size"))


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Find texts that are identical after lower-casing A-Z.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored and a null
    text counts as empty.  Returns one row per row, also where a ``doc_id`` is
    null or repeated:
    ``doc_id``, ``keep_id`` (largest ``doc_id`` of the equal texts),
    ``group_size``, ``kept`` (true for one row of the group), ``digest``.  Different texts that share a digest
    stay apart.  An empty table gives no rows."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), ascii_lower(F.coalesce("text", F.lit(""))).alias("text"))
    texts = texts.withColumn("digest", digest(F.col("text")))
    # The row numbers are fixed once they are written.
    feed = stored(texts.select("digest", "doc_id", F.monotonically_increasing_id().alias("row"), F.input_file_name().alias("file")), "digests")
    if feed.isEmpty():
        return feed.selectExpr("doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "digest")
    state = stored(extend_state(spark, feed.inputFiles()[0].rsplit("/", 1)[0], scratch_path(spark, "digest-state")), "digest-groups")
    columns = ["doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "digest"]
    found = feed.drop("file").join(state.drop("file"), "digest").select(*columns)

    # Only texts that met another one move.  A few more may, which changes nothing.
    compared = mark_possible(texts, "digest", key_filter(state.where("group_size > 1"), "digest")).where("possible").drop("possible")
    mixed = stored(compared.groupBy("digest").agg(F.min("text").alias("a"), F.max("text").alias("b")).where("a <> b").select("digest"), "mixed-digests")
    if not mixed.isEmpty():
        apart = compared.join(mixed, "digest", "left_semi").withColumn("row", F.monotonically_increasing_id())
        apart = stored(apart, "mixed-texts")
        groups = apart.groupBy("digest", "text").agg(F.max(F.struct("doc_id", "row")).alias("last"), F.count("*").alias("group_size"))
        groups = groups.select("digest", "text", "group_size", F.col("last.doc_id").alias("keep_id"), F.col("last.row").alias("keep_row"))
        found = found.join(mixed, "digest", "left_anti").select(found.columns).unionByName(apart.join(groups, ["digest", "text"]).select(*columns))
    return found
