"""Raw layer: idempotent, additive, lineage-stamped appends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimstack.functions.columns import ts_literal
from dimstack.sources.landing import entity_of


def loaded_paths(raw: DataFrame) -> DataFrame:
    """Distinct ``source_file`` values of a raw table (one per loaded file,
    so small whatever the row count)."""
    return raw.select(F.col("source_file").alias("__loaded")).where(F.col("__loaded").isNotNull()).distinct()


def skip_loaded_files(files: DataFrame, raws: dict[str, DataFrame]) -> DataFrame:
    """Landing files whose path appears in no ``source_file`` of the raw
    table of their entity (exact, case-sensitive).  Content is not
    compared, so an overwritten file with a loaded path stays skipped.
    ``raws`` maps entity name to its raw table."""
    f = files.withColumn("entity", entity_of(F.col("path")))
    loaded = None
    for entity, raw in raws.items():
        part = loaded_paths(raw).withColumn("__entity", F.lit(entity))
        loaded = part if loaded is None else loaded.unionByName(part)
    return f.join(loaded, (f["path"] == loaded["__loaded"]) & (f["entity"] == loaded["__entity"]), "left_anti")


def stamp_lineage(batch: DataFrame, as_of: str, source_col: str = "source_file") -> DataFrame:
    """Every new row gets ``ingestion_ts`` (one load time for the batch) and
    keeps its file path as ``source_file``."""
    return batch.withColumn("ingestion_ts", ts_literal(as_of)).withColumn("source_file", F.col(source_col))


def evolved_schema(raw_schema: T.StructType, batch_columns: Sequence[str]) -> list[tuple[int, str, str, bool]]:
    """Additive schema evolution: existing columns keep position and type;
    batch columns the table lacks are appended as nullable strings in
    their order of first appearance.  Returns
    ``(position, name, type, is_new)``."""
    out = [(i + 1, f.name, f.dataType.simpleString(), False) for i, f in enumerate(raw_schema.fields)]
    names = {f.name for f in raw_schema.fields}
    for c in batch_columns:
        if c not in names:
            names.add(c)
            out.append((len(out) + 1, c, "string", True))
    return out


def evolve_schema(raw: DataFrame, batch: DataFrame) -> DataFrame:
    """Append ``batch`` to ``raw`` by column name: unseen columns are added
    as strings and older rows read NULL; nothing is dropped or retyped."""
    order = list(raw.columns) + [c for c in batch.columns if c not in raw.columns]
    casted = batch.select(
        *[
            (F.col(c).cast(raw.schema[c].dataType) if c in raw.columns else F.col(c).cast("string")).alias(c)
            for c in batch.columns
        ]
    )
    return raw.unionByName(casted, allowMissingColumns=True).select(*order)


def append_raw(batch: DataFrame, target_path: str) -> None:
    """Append a stamped batch to a raw Parquet table by column name; new
    columns are merged into the table schema on read (``mergeSchema``)."""
    batch.write.mode("append").parquet(target_path)


def load_seed(spark, path: str, schema: str | T.StructType) -> DataFrame:
    """A typed reference table from a CSV seed with a header (declared
    schema, never inferred)."""
    return spark.read.schema(schema).option("header", "true").option("mode", "FAILFAST").csv(path)
