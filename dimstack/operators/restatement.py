"""Restating stored facts after a correction of the exchange rates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimstack.functions.columns import ts_literal
from dimstack.operators.dimensions import UNKNOWN_SK, rate_sk_of
from dimstack.operators.staging import normalise_rates
from dimstack.sources.parts import PartedTable


def changed_rate_ranges(old: DataFrame, new: DataFrame) -> DataFrame:
    """Dates for which the latest rate on or before them is another one in ``new``
    than in ``old``: ``currency``, ``from_date``, ``to_date`` (not included; NULL if
    open), and the new ``rate_date`` and ``rate_to_idr`` (NULL if there is none)."""
    sides = [normalise_rates(rates).select("currency", F.col("rate_date").alias("from_date"), F.struct("rate_date", "rate_to_idr").alias(name))
             for name, rates in (("old", old), ("new", new))]
    timeline = Window.partitionBy("currency").orderBy("from_date")
    both = sides[0].join(sides[1], ["currency", "from_date"], "full")
    both = both.select("currency", "from_date", F.lead("from_date").over(timeline).alias("to_date"),
                       *[F.last(name, ignorenulls=True).over(timeline).alias(name) for name in ("old", "new")])
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select("currency", "from_date", "to_date", "new.*")


def restate_amounts(fact: PartedTable, ranges: DataFrame, loaded_at: str) -> DataFrame:
    """Give the stored ``fact``, kept by event day, the rates of
    :func:`changed_rate_ranges`.

    Only days inside a range are read and rewritten.  Returns one row per fact row
    whose key or amount changed: ``transaction_id``, ``rate_sk`` and ``amount_idr``
    before and after.  Other rows keep all their values, and these keep all but
    ``loaded_at``."""
    spark, day = fact.spark, fact.part_col
    days = {}
    for row in ranges.collect():  # a few for each currency
        for part in fact.parts():
            if part[:1].isdigit():  # rows without a date have no rate
                date = dt.date.fromisoformat(part)
                if row["from_date"] <= date and (row["to_date"] is None or date < row["to_date"]):
                    days[row["currency"], date] = (row["rate_date"], row["rate_to_idr"])
    rates = spark.createDataFrame([(*k, *v) for k, v in days.items()], f"currency string, {day} date, new_date date, new_rate decimal(18,4)")
    parts = {date.isoformat() for _, date in days}
    rows = fact.read(parts)
    columns = rows.columns
    rows = rows.join(F.broadcast(rates.withColumn("corrected", F.lit(True))), ["currency", day], "left")  # one row for a day
    rate_sk = F.coalesce(rate_sk_of("currency", "new_date"), F.lit(UNKNOWN_SK)).cast("long")
    amount = (F.col("amount_original") * F.col("new_rate")).cast("decimal(37,8)")
    for name, value in (("rate_sk", rate_sk), ("amount_idr", amount)):
        rows = rows.withColumn(f"{name}_before", F.col(name)).withColumn(name, F.when(F.col("corrected"), value).otherwise(F.col(name)))
    same = F.col("rate_sk").eqNullSafe(F.col("rate_sk_before")) & F.col("amount_idr").eqNullSafe(F.col("amount_idr_before"))
    rows = rows.withColumn("changed", ~same).withColumn("loaded_at", F.when(same, F.col("loaded_at")).otherwise(ts_literal(loaded_at)))
    changes = rows.where("changed").select(
        "transaction_id", "rate_sk_before", F.col("rate_sk").alias("rate_sk_after"), "amount_idr_before", F.col("amount_idr").alias("amount_idr_after")
    )
    if parts:
        # The files of the old version stay, so both plans still read it.
        fact.replace(rows.select(*columns), parts)
    return changes
