"""Finding rows in which two stored tables differ."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def differing_buckets(a: DataFrame, b: DataFrame, bucket: str, columns: Sequence[str]) -> DataFrame:
    """Values of ``bucket`` for which the tables hold different rows in
    ``columns``.

    Each side is reduced to a row count and a sum of row hashes per bucket, in
    which order doesn't matter, so no row is shuffled to find equal buckets."""

    def prints(df: DataFrame, side: int) -> DataFrame:
        marked = df.select(bucket, F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\x00")) for c in columns]).cast("decimal(38,0)").alias("h"))
        return marked.groupBy(bucket).agg(F.count("*").alias("n"), F.sum("h").alias("h")).withColumn("side", F.lit(side))

    both = prints(a, 0).union(prints(b, 1)).groupBy(bucket).agg(F.count("*").alias("sides"), F.count_distinct("n", "h").alias("kinds"))
    return both.where("sides < 2 OR kinds > 1").select(bucket)


def load_gap(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Per load day: staged transactions, those that the fact lacks (``missing``),
    and those that it holds with another ``updated_at`` (``outdated``).

    Rows are compared only for event days on which the tables differ; a row that
    moved to another day is found there from both sides."""
    columns = ["transaction_id", "updated_at"]
    staged = staged.select(*columns, F.to_date("transaction_ts").alias("event_day"), F.to_date("ingestion_ts").alias("load_day"))
    fact = fact.select(*columns, F.to_date("transaction_ts").alias("event_day"))
    days = differing_buckets(staged, fact, "event_day", columns).select(F.col("event_day").alias("day"))

    def open_rows(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(days), df["event_day"].eqNullSafe(F.col("day")), "left_semi")  # one row for a day

    held = open_rows(fact).select(F.col("transaction_id").alias("held_id"), F.col("updated_at").alias("held_at"))
    compared = open_rows(staged).join(held, F.col("transaction_id") == F.col("held_id"), "left")
    missing = F.col("held_id").isNull()
    gaps = compared.groupBy("load_day").agg(
        F.count_if(missing).alias("missing"), F.count_if(~missing & ~F.col("updated_at").eqNullSafe(F.col("held_at"))).alias("outdated")
    )
    every = staged.groupBy("load_day").agg(F.count("*").alias("staged"))
    return every.join(gaps, "load_day", "left").select("load_day", "staged", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("missing", "outdated")])
