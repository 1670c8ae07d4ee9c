"""WARC files: write pages, read records, and audit replicas by Merkle trees.

Records are hashed, then ordered ranges of offsets, up to one root per file.
Two replicas are compared from the roots down, and only branches that differ
are followed: sound files cost one comparison each, and damage is located
without comparing every record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimstack.llm.tables import stored

VERSION = "WARC/1.1\r\n"
BREAK = "\r\n\r\n"
#: Bits of an offset that lie within one range, from the leaves up.  Above the
#: last level is the root of the file.
LEVELS = (16, 24, 32)


def write_warc(pages: DataFrame, path: str, compression: str = "none") -> None:
    """Write pages as WARC ``resource`` records to the new folder ``path``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored, and a null counts as empty.  The bytes of a page stay as they are.
    An empty table gives files without records.

    With ``compression="gzip"`` each file is one gzip stream, which takes less
    disk but is read from its start, by one task."""
    html = F.coalesce("html", F.lit(""))
    parts = [
        F.lit(VERSION + "WARC-Type: resource\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20"),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(html).cast("string"),
        F.lit(BREAK),
        html,
        F.lit(BREAK[:-1]),  # the writer ends each row with a line feed
    ]
    pages.select(F.concat(*parts).alias("value")).write.text(path, compression=compression)


def _parts(spark: SparkSession, path: str) -> DataFrame:
    """The text between record boundaries, read in parallel also within a
    file that isn't compressed.  Names of files lose what differs between two
    writes: an id, and the ending of compressed ones."""
    name = F.regexp_replace(F.element_at(F.split("_metadata.file_path", "/"), -1), r"-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}-c\d+|\.gz$", "")
    place = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    return spark.read.option("lineSep", BREAK + VERSION).text(path).select(name.alias("file"), place.alias("place"), "value")


def _header(name: str) -> Column:
    return F.regexp_extract(F.substring_index("value", BREAK, 1), rf"(?im)^{name}: *([^\r\n]*)", 1)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC 1.1 files in ``path``, as they are or as gzip: ``file``,
    ``record_id``, ``url``, ``payload`` (bytes), ``complete``.

    A record is complete if its payload is as long as its header says.  One
    whose payload holds a record boundary itself, as an archive within an
    archive does, comes in several parts, none of them complete."""
    head, data = F.octet_length(F.substring_index("value", BREAK, 1)), F.col("value").cast("binary")
    told = F.expr("try_cast(told AS int)")
    parts = _parts(spark, path).withColumn("told", _header("Content-Length")).withColumn("body", F.substring(data, head + len(BREAK) + 1, F.octet_length("value")))
    payload = F.substring(F.col("body"), F.lit(1), F.coalesce(told, F.octet_length("body")))
    complete = F.coalesce(F.octet_length("body") >= told, F.lit(False))
    return parts.select("file", _header("WARC-Record-ID").alias("record_id"), _header("WARC-Target-URI").alias("url"), payload.alias("payload"), complete.alias("complete"))


def hash_records(spark: SparkSession, path: str) -> DataFrame:
    """Per record ``file``, ``offset``, ``record_id``, ``hash``.
    Only these few bytes of a record are put in order, file by file."""
    size = F.octet_length("value").cast("long") + len(BREAK)
    hashed = _parts(spark, path).select("file", "place", size.alias("size"), _header("WARC-Record-ID").alias("record_id"), F.sha2("value", 256).alias("hash"))
    along = Window.partitionBy("file").orderBy("place")
    # A file's first part begins with the version line; later ones lost it.
    length = F.col("size") + F.when(F.row_number().over(along) == 1, 0).otherwise(len(VERSION))
    return hashed.withColumn("length", length).select(
        "file", (F.sum("length").over(along) - F.col("length")).alias("offset"), "record_id", "hash"
    )


def _parent(nodes: DataFrame, node: Column) -> DataFrame:
    """One node for the ordered children that share ``node``."""
    children = F.array_sort(F.collect_list(F.struct("at", "hash")))
    text = F.array_join(F.transform(children, lambda c: F.concat_ws(":", c["at"].cast("string"), c["hash"])), ",")
    return nodes.groupBy("file", node.alias("node")).agg(F.sha2(text, 256).alias("hash")).select("file", F.col("node").alias("at"), "hash")


def merkle_tree(records: DataFrame) -> list[DataFrame]:
    """The levels above hashed records, leaves first, root last: ``file``,
    ``at`` (number of the offset range), ``hash``.  A range has at most 256
    children, or the records that start within 64 KiB."""
    levels, below, bits = [], records.select("file", F.col("offset").alias("at"), "hash"), 0
    for upper in LEVELS:
        below = stored(_parent(below, F.shiftright("at", upper - bits)), "merkle-level")
        levels.append(below)
        bits = upper
    return [*levels, _parent(below, F.lit(0).cast("long"))]


def audit_replicas(spark: SparkSession, original: str, replica: str) -> DataFrame:
    """Locate the records in which two copies of a WARC archive differ.

    Returns ``file``, ``offset``, ``record_id``, ``damage`` (``changed``,
    ``missing`` in the replica or ``extra`` there), ``original_hash`` and
    ``replica_hash``.  After lost or added bytes the rest of the file has other
    offsets, and is listed too.  Equal or empty archives give no rows."""
    sides = [stored(hash_records(spark, p), "record-hashes") for p in (original, replica)]
    suspects = None
    trees = [merkle_tree(s) for s in sides]
    for level in reversed(range(len(LEVELS) + 1)):
        a, b = (t[level] for t in trees)
        if suspects is not None:
            shift = LEVELS[level + 1] - LEVELS[level] if level + 1 < len(LEVELS) else 63
            a, b = (x.withColumn("up", F.shiftright("at", shift)).join(suspects, ["file", "up"], "left_semi") for x in (a, b))
        b = b.select("file", "at", F.col("hash").alias("other"))
        suspects = a.select("file", "at", "hash").join(b, ["file", "at"], "full").where("NOT hash <=> other").select("file", F.col("at").alias("up"))
        suspects = stored(suspects, "suspect-ranges")
    a, b = (s.withColumn("up", F.shiftright("offset", LEVELS[0])).join(suspects, ["file", "up"], "left_semi") for s in sides)
    b = b.select("file", "offset", F.col("record_id").alias("other_id"), F.col("hash").alias("replica_hash"))
    damage = F.when(F.col("replica_hash").isNull(), "missing").when(F.col("original_hash").isNull(), "extra").otherwise("changed")
    return (
        a.select("file", "offset", "record_id", F.col("hash").alias("original_hash"))
        .join(b, ["file", "offset"], "full")
        .where("NOT original_hash <=> replica_hash")
        .select("file", "offset", F.coalesce("record_id", "other_id").alias("record_id"), damage.alias("damage"), "original_hash", "replica_hash")
    )
