"""Sinks: partitioned Parquet tables published as immutable versions.

Without a table format that supports row-level MERGE, an upsert computes the
merged rows and writes them as a *new version* folder of the table.  The
version being read is never overwritten, a failed write leaves the previous
version intact, and readers always pick the newest complete version (one
with Spark's ``_SUCCESS`` marker at its root)."""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstack.sources.fs import FileSystem


def write_partitioned(
    df: DataFrame,
    path: str,
    part_col: str,
    part_expr: Column | None = None,
    cluster_by: Sequence[str] = (),
    mode: str = "errorifexists",
    spread: bool = True,
) -> None:
    """Write ``df`` as one folder per value of ``part_col`` (computed from
    ``part_expr`` when given; NULL gets its own folder), rows sorted within
    each folder by ``cluster_by`` so Parquet statistics skip row groups.

    The rows are rebalanced by ``part_col`` (a hash shuffle that adaptive
    execution splits where one value is large and merges where values are
    small), so a heavy day is written by several tasks and light days share
    one, without a sampling pass over the input.  With ``spread`` false they are
    written as they lie, for a ``df`` that is dealt out by ``part_col`` already."""
    if part_expr is not None:
        df = df.withColumn(part_col, part_expr)
    keys = [part_col, *cluster_by]
    (
        (df.hint("rebalance", part_col) if spread else df)
        .sortWithinPartitions(*keys)
        .write.mode(mode)
        .option("compression", "zstd")
        .partitionBy(part_col)
        .parquet(path)
    )


def new_version_path(table_root: str) -> str:
    """A fresh version folder under ``table_root``; names sort by time."""
    return f"{table_root.rstrip('/')}/v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, table_root: str) -> str | None:
    fs = FileSystem(spark, table_root)
    versions = sorted(
        d for d in fs.list_dirs(table_root) if d.startswith("v") and fs.exists(f"{table_root.rstrip('/')}/{d}/_SUCCESS")
    )
    return f"{table_root.rstrip('/')}/{versions[-1]}" if versions else None


def publish(
    df: DataFrame,
    table_root: str,
    part_col: str | None = None,
    part_expr: Column | None = None,
    cluster_by: Sequence[str] = (),
    spread: bool = True,
) -> str:
    """Write ``df`` as the next version of the table and return its path."""
    path = new_version_path(table_root)
    if part_col is None:
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    else:
        write_partitioned(df, path, part_col, part_expr, cluster_by, spread=spread)
    return path


def publish_table(
    df: DataFrame,
    table_root: str,
    part_col: str | None = None,
    part_expr: Column | None = None,
    cluster_by: Sequence[str] = (),
    spread: bool = True,
) -> DataFrame:
    """:func:`publish`, then read the new version with the schema it was
    written with: a partitioned table without rows has no file to tell it."""
    path = publish(df, table_root, part_col, part_expr, cluster_by, spread)
    schema = (df if part_expr is None else df.withColumn(part_col, part_expr)).schema
    return df.sparkSession.read.schema(schema).parquet(path)


def read_latest(spark: SparkSession, table_root: str, columns: Sequence[str] | None = None) -> DataFrame:
    path = latest_version(spark, table_root)
    if path is None:
        raise FileNotFoundError(f"no published version under {table_root}")
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def apply_retention(df: DataFrame, part_col: str, as_of: str, days: int = 365) -> DataFrame:
    """Keep partitions whose date is at or after ``to_date(as_of) - days``.
    Applied when a table is rewritten, so expired partitions are simply not
    part of the new version (a filter on the partition column, which
    Parquet partition pruning turns into skipped folders)."""
    bound = F.date_sub(F.to_date(F.to_timestamp_ntz(F.lit(as_of))), days)
    return df.where(F.col(part_col) >= bound)


def materialize(df: DataFrame, name: str, kind: str = "view", path: str | None = None) -> DataFrame:
    """Publish a result as a temporary view, or as a fully replaced Parquet
    table at a fresh ``path`` (then read back, cutting the lineage)."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if path is None:
        raise ValueError("a table needs a path")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
