"""Landing zone: header-driven CSV drops.

A landing file is ``landing/YYYY/MM/DD/<entity>[-<shard>-<chunk>].csv``.
The first line names the columns (their order may differ between files and
new columns may appear); a blank field is NULL; double-quoted fields may
hold commas, doubled quotes and line breaks.

Files are handled as a DataFrame of ``(path, modified_at, content)``, one row
per file, whether they come from a directory (:func:`read_landing_dir`) or a
table of file contents.  Each file is parsed inside one task by Python's
``csv`` module through ``mapInPandas`` (Arrow batches): a record may span
lines, so a file cannot be cut at arbitrary newlines, and different headers
rule out one fixed-schema CSV read.  Spark spreads the files over tasks;
everything after the split into fields is native Spark."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimstack.sources import csv_split
from dimstack.sources.csv_split import MalformedFileError

cloudpickle.register_pickle_by_value(csv_split)

# Column types other than text, per entity (only amounts are typed).
TYPE_OVERRIDES = {"transactions": {"amount": "decimal(18,4)"}}

ENTITY_TABLES = {
    "transactions": "raw_transactions",
    "customers": "raw_customers",
    "branches": "raw_branches",
}

_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("fields", T.ArrayType(T.StringType())),
    ]
)
_HEADER_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("header", T.ArrayType(T.StringType()))]
)


def entity_of(path: Column) -> Column:
    """The entity of a landing path: its file name up to the first ``-`` or
    ``.``."""
    name = F.element_at(F.split(path, "/"), -1)
    return F.regexp_extract(name, r"^([^-.]*)", 1)


def day_of(path: Column) -> Column:
    """The drop date encoded as ``YYYY/MM/DD`` in a landing path."""
    return F.try_to_date(F.regexp_extract(path, r"(?:^|/)(\d{4}/\d{2}/\d{2})/", 1), "yyyy/MM/dd")


def files_of(files: DataFrame, entity: str) -> DataFrame:
    return files.where(entity_of(F.col("path")) == F.lit(entity))


def read_landing_dir(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` as ``(path, modified_at, content)``; the
    path is made relative to ``root`` so it matches the stored lineage."""
    df = spark.read.text(root, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.csv")
    full = F.col("_metadata.file_path")
    base = root.rstrip("/") + "/"
    rel = F.regexp_replace(full, r"^.*?" + _re_escape(base.split("://")[-1].lstrip("/")), "")
    return df.select(
        rel.alias("path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
        F.col("value").alias("content"),
    )


def _re_escape(s: str) -> str:
    import re

    return re.escape(s)


def landing_headers(files: DataFrame) -> DataFrame:
    """``(path, header)`` of each file."""
    return files.select("path", "content").mapInPandas(csv_split.split_headers, _HEADER_SCHEMA)


def header_columns(files: DataFrame) -> list[str]:
    """Union of header names in order of first appearance (files by path,
    then header order).  Only distinct names reach the driver."""
    h = landing_headers(files).select("path", F.posexplode("header").alias("pos", "name"))
    first = h.groupBy("name").agg(F.min(F.struct("path", "pos")).alias("at")).orderBy("at")
    return [r["name"] for r in first.collect()]


def landing_records(files: DataFrame) -> DataFrame:
    """One row per CSV record: ``(path, record_no, header, fields)``."""
    return files.select("path", "content").mapInPandas(csv_split.split_records, _RECORDS_SCHEMA)


def field(name: str) -> Column:
    """The value of header column ``name`` in a record (NULL if the file
    lacks that column)."""
    pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
    return F.when(pos > 0, F.element_at(F.col("fields"), pos))


def read_landing(
    files: DataFrame,
    columns: Sequence[str] | None = None,
    type_overrides: dict[str, str] | None = None,
) -> DataFrame:
    """Parse landing files into rows whose columns are the union of their
    headers (or ``columns``); values stay text except ``type_overrides``,
    cast in ANSI mode, so an unparsable value fails the job.  Adds
    ``source_file``."""
    cols = list(columns) if columns is not None else header_columns(files)
    type_overrides = type_overrides or {}
    recs = landing_records(files)
    out = []
    for c in cols:
        v = field(c)
        if c in type_overrides:
            v = v.cast(type_overrides[c])
        out.append(v.alias(c))
    return recs.select(*out, F.col("path").alias("source_file"))


def conform_to_contract(files: DataFrame, contract: Sequence[str], type_overrides: dict[str, str]) -> DataFrame:
    """Fixed-schema load: exactly the contract columns, by name, in contract
    order; extra columns are ignored.  A file whose header lacks a contract
    column, or a value that does not cast, fails the job."""
    lacking = missing_header_columns(files, contract).first()
    if lacking:
        raise ValueError(f"landing file lacks a contract column: {lacking['source']}, {lacking['missing_expected_column']}")
    recs = landing_records(files)
    out = []
    for c in contract:
        v = field(c)
        if c in type_overrides:
            v = v.cast(type_overrides[c])
        out.append(v.alias(c))
    return recs.select(*out)


def missing_header_columns(files: DataFrame, contract: Sequence[str]) -> DataFrame:
    """``(source, missing_expected_column)`` per file header lacking a
    contract column."""
    h = landing_headers(files)
    expected = F.array(*[F.lit(c) for c in contract])
    return h.select(
        F.col("path").alias("source"),
        F.explode(F.array_except(expected, F.col("header"))).alias("missing_expected_column"),
    )


def write_landing(
    df: DataFrame,
    root: str,
    entity: str,
    day_col: Column,
    columns: Sequence[str],
    overwrite: bool = False,
) -> DataFrame:
    """Write rows as CSV drops ``root/landing/YYYY/MM/DD/<entity>/`` (files
    ``<entity>-<shard>-0000.csv``) by the
    day of ``day_col``: header line, NULL as an empty field, quotes doubled,
    quoting where needed.  Existing day folders are refused unless
    ``overwrite``.  Returns ``(landing_day, records)`` per folder.

    All days are written by one partitioned write into a staging folder of
    this run; each day folder is then moved into place by a file-system
    rename (metadata only on HDFS-like stores)."""
    from dimstack.sources.fs import FileSystem

    spark = df.sparkSession
    data = df.select(day_col.alias("__day"), *[F.col(c).cast("string").alias(c) for c in columns])
    counts = data.groupBy(F.col("__day").alias("landing_day")).agg(F.count(F.lit(1)).alias("records"))
    days = [r["landing_day"] for r in counts.select("landing_day").collect()]
    fs = FileSystem(spark, root)
    targets = {d: f"{root.rstrip('/')}/landing/{d:%Y/%m/%d}/{entity}" for d in days}
    existing = [t for t in targets.values() if fs.exists(t)]
    if existing and not overwrite:
        raise FileExistsError(f"landing folders already exist: {existing[:3]}")
    stage = f"{root.rstrip('/')}/_staging_{entity}_{uuid.uuid4().hex[:10]}"
    (
        data.hint("rebalance", "__day")
        .write.partitionBy("__day")
        .option("header", "true")
        .option("escape", '"')
        .option("quote", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(stage)
    )
    for d, t in targets.items():
        if overwrite and fs.exists(t):
            # Keep the replaced drop, but where no landing read finds it.
            old = f"{root.rstrip('/')}/_replaced/{uuid.uuid4().hex[:10]}"
            fs.mkdirs(old)
            fs.rename(t, f"{old}/{entity}")
        fs.mkdirs(t.rsplit("/", 1)[0])
        fs.rename(f"{stage}/__day={d:%Y-%m-%d}", t)
        # Name the part files as landing files of the entity.
        parts = sorted(f for f in fs.list_files(t) if f.endswith(".csv"))
        for i, f in enumerate(parts):
            fs.rename(f"{t}/{f}", f"{t}/{entity}-{i:03d}-0000.csv")
    fs.delete(stage)
    return counts


__all__ = [
    "MalformedFileError", "TYPE_OVERRIDES", "ENTITY_TABLES", "entity_of", "day_of", "files_of", "read_landing_dir",
    "landing_headers", "header_columns", "landing_records", "field", "read_landing", "conform_to_contract",
    "missing_header_columns", "write_landing",
]
