"""Reading corpus tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstack.session import scratch_path
from dimstack.sources.tables import read_table

#: Rows that a Python task gets at once.  Texts can be long, so batches are
#: far smaller than Spark's default of 10,000 rows.
BATCH_ROWS = 500


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def small_batches(df: DataFrame) -> DataFrame:
    """Bound the rows in memory of the Python tasks that read ``df``."""
    spark = df.sparkSession
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(key)) > BATCH_ROWS or int(spark.conf.get(key)) <= 0:
        spark.conf.set(key, str(BATCH_ROWS))
    return df


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Settings for what runs inside the ``with`` block; the old ones return
    after it."""
    old = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in old.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and read it back:
    later stages don't repeat its work, nor does the loss of an executor."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text):
    """Lower-case A-Z only; null stays null.  Pure ASCII text takes Spark's
    fast path, in which no other letter can change."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def text_digest() -> Column:
    return F.sha2(ascii_lower(F.coalesce("text", F.lit(""))), 256)


def row_key(digest: Column) -> Column:
    """Names a row by its ``doc_id``, which may be null or repeated, and the
    digest of its text.  Only repeated rows share a key."""
    return F.concat(F.coalesce(F.col("doc_id").cast("long").cast("string"), F.lit("-")), F.lit(" "), digest)


#: Bits of a :func:`key_filter`, and of each of its rows: 8 MB in all.
FILTER_BITS, ROW_BITS = 1 << 26, 1 << 15


def _bit(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))


def key_filter(keys: DataFrame, key: str) -> DataFrame:
    """A bitmap of the hashes of a key.  Its size is fixed, whatever the number of
    keys: with very many of them it lets more rows pass, but never loses one."""
    bit = _bit(F.col(key))
    bits = keys.select(F.floor(bit / ROW_BITS).alias("filter_row"), (bit % ROW_BITS).alias("bit"))
    return stored(bits.groupBy("filter_row").agg(F.bitmap_construct_agg("bit").alias("bitmap")), "key-filter")


def mark_possible(rows: DataFrame, key: str, known: DataFrame) -> DataFrame:
    """``rows`` with ``possible``: false where the filter ``known`` can't hold the
    key.  So a join with the keys need not shuffle these rows, texts and all."""
    bit = _bit(F.col(key))
    found = rows.withColumn("filter_row", F.floor(bit / ROW_BITS)).join(F.broadcast(known), "filter_row", "left")
    byte = F.conv(F.hex(F.substring("bitmap", (F.floor(bit % ROW_BITS / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1
    return found.withColumn("possible", F.coalesce(is_set, F.lit(False))).drop("filter_row", "bitmap")


def kept_rows(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judged`` (``row_key``, ``kept``) keeps; one
    of those that share a key."""
    keys = judged.groupBy("row_key").agg(F.count("*").alias("n"), F.max("kept").alias("kept")).where("n > 1 OR NOT kept")
    keys = stored(keys, "settled-rows")
    columns = F.struct(*docs.columns).alias("document")
    keyed = mark_possible(docs.select(columns, row_key(text_digest()).alias("row_key")), "row_key", key_filter(keys, "row_key"))
    judged_rows = keyed.where("possible")
    out = keyed.where("NOT possible").unionByName(judged_rows.join(keys, "row_key", "left_anti"))
    repeated = keys.where("kept")
    if not repeated.isEmpty():
        out = out.unionByName(judged_rows.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"]))
    return out.select("document.*")


def rewrite_texts(docs: DataFrame, rewrite: Callable[[pa.Array], list[str | None]]) -> DataFrame:
    """Replace ``text`` by what ``rewrite`` makes of each batch of texts (null
    as empty), and drop the rows for which that is None.  All other columns
    stay; ``n_chars``, if there is one, follows a changed text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old = batch.column("text").fill_null("")
            new = pa.array(rewrite(old), pa.string())
            changed = pc.fill_null(pc.not_equal(new, old), False)
            columns = dict(zip(batch.schema.names, batch.columns))
            columns["text"] = pc.if_else(changed, new, columns["text"])
            if "n_chars" in columns:
                size = pc.utf8_length(new).cast(columns["n_chars"].type)
                columns["n_chars"] = pc.if_else(changed, size, columns["n_chars"])
            yield pa.RecordBatch.from_pydict(columns).filter(new.is_valid())

    return small_batches(docs).mapInArrow(run, docs.schema)
