"""Profiling of raw, pre-dedup feeds as distributed aggregates.

Every profile is a grouped or global aggregate with map-side partial
aggregation; nothing is collected to the driver except one-row results.
Where a profile compares values within a key (conflicts, versions), it uses
``min <> max`` per key, which is exactly "more than one distinct value" and
needs no distinct-set per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimstack.functions.columns import fractional_days, parse_ts_lenient, safe_divide, ts_literal
from dimstack.operators.joins import side_by_side


def _blank(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def profile_shape(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Row count, column count and column names per table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count"),
            F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
        )
        for name, df in tables
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u


def profile_duplicates(df: DataFrame, key: str, version: str, table_name: str) -> DataFrame:
    """Duplicated keys, rows involved, distinct keys, and duplicated keys
    whose rows hold more than one version value (NULL read as blank)."""
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        (F.min(_blank(version)) != F.max(_blank(version))).alias("conflict"),
    )
    dup = F.col("n") > 1
    return per_key.agg(
        F.count_if(dup).alias("duplicated_ids"),
        F.coalesce(F.sum(F.when(dup, F.col("n"))), F.lit(0)).cast("long").alias("rows_involved"),
        F.count(F.lit(1)).alias("unique_ids"),
        F.count_if(dup & F.col("conflict")).alias("version_conflicts"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def profile_conflicts(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Per attribute, how many duplicated keys hold more than one value
    (NULL read as blank, compared as text exactly); descending."""
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("__n"),
        *[(F.min(_blank(c)) != F.max(_blank(c))).alias(c) for c in cols],
    ).where("__n > 1")
    wide = per_key.agg(*[F.count_if(F.col(c)).alias(c) for c in cols])
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("conflicting_ids")) for c in cols]))
    return wide.select(stack.alias("s")).select("s.*").orderBy(F.col("conflicting_ids").desc(), "attribute")


def profile_invalid_values(df: DataFrame) -> DataFrame:
    """Amount defects over all rows: NULL, negative, zero, the minimum,
    negative with status exactly ``SUCCESS``, and NULL promo codes."""
    a = F.col("amount")
    return df.agg(
        F.count_if(a.isNull()).alias("null_amount"),
        F.count_if(a < 0).alias("negative_amount"),
        F.count_if(a == 0).alias("zero_amount"),
        F.min(a).alias("min_amount"),
        F.count_if((a < 0) & (F.col("transaction_status") == "SUCCESS")).alias("negative_success"),
        F.count_if(F.col("promo_code").isNull()).alias("null_promo_code"),
    )


def value_counts(df: DataFrame, column_name: str, value: Column) -> DataFrame:
    """Frequency table of ``value``, NULL being its own value."""
    return df.groupBy(value.cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(column_name).alias("column_name"), "value", "rows"
    )


def profile_foreign_keys(child: DataFrame, parent: DataFrame, key: str, sentinel: str, parent_key: str | None = None) -> DataFrame:
    """Sentinel rows, whether the parent holds the sentinel, and rows whose
    key (NULL read as blank) is not among the parent's keys (same reading).

    The child is reduced to a count per key before the join, so a key that
    holds a large share of the rows costs one row in the shuffle."""
    parent_key = parent_key or key
    per_key = child.groupBy(_blank(key).alias("__k")).agg(F.count(F.lit(1)).alias("__n"))
    pk = parent.select(_blank(parent_key).alias("__pk")).distinct()
    j = per_key.join(pk, per_key["__k"] == pk["__pk"], "left")
    counts = j.agg(
        F.coalesce(F.sum(F.when(F.col("__k") == sentinel, F.col("__n"))), F.lit(0)).cast("long").alias("sentinel_rows"),
        F.coalesce(F.sum(F.when(F.col("__pk").isNull(), F.col("__n"))), F.lit(0)).cast("long").alias("unmatched_rows"),
    )
    has = parent.agg(F.coalesce(F.max(F.col(parent_key) == sentinel), F.lit(False)).alias("parent_has_sentinel"))
    return side_by_side(counts, has).select(
        F.lit(key).alias("key_column"), "sentinel_rows", "parent_has_sentinel", "unmatched_rows"
    )


def lag_days(df: DataFrame, start: str = "transaction_date", end: str = "updated_at") -> DataFrame:
    """Fractional days from ``start`` to ``end``, both parsed leniently;
    rows where either does not parse are dropped."""
    lag = fractional_days(parse_ts_lenient(start), parse_ts_lenient(end))
    return df.select(lag.alias("lag")).where(F.col("lag").isNotNull())


def profile_lag(df: DataFrame, start: str = "transaction_date", end: str = "updated_at") -> DataFrame:
    """Minimum, mean and maximum lag in days, rows above one day, rows
    measured."""
    return lag_days(df, start, end).agg(
        F.min("lag").alias("min_lag_days"),
        F.avg("lag").alias("mean_lag_days"),
        F.max("lag").alias("max_lag_days"),
        F.count_if(F.col("lag") > 1).alias("rows_over_1_day"),
        F.count(F.lit(1)).alias("rows_measured"),
    )


def lag_histogram(df: DataFrame, bins: int = 40, start: str = "transaction_date", end: str = "updated_at") -> DataFrame:
    """Equal-width bins between the minimum and maximum lag; a value goes to
    ``floor((lag - min) / width) + 1`` and the maximum into the last bin.
    Every bin is reported, empty ones with 0; if min = max all rows are in
    bin 1."""
    lags = lag_days(df, start, end)
    stats = lags.agg(F.min("lag").alias("lo"), F.max("lag").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    j = side_by_side(lags, stats)
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("lag") - F.col("lo")) / width).cast("int") + 1, F.lit(bins))
    )
    counts = j.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    spark = df.sparkSession
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    grid = side_by_side(all_bins, stats)
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    grid = grid.select(
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * w).alias("lower_days"),
        (F.col("lo") + F.col("bin") * w).alias("upper_days"),
    )
    return grid.join(counts, "bin", "left").select(
        "bin", "lower_days", "upper_days", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    ).orderBy("bin")


def profile_future_dates(df: DataFrame, cols: Sequence[str], as_of: str) -> DataFrame:
    """Per time column (parsed leniently): rows after the reference time and
    the latest value."""
    ref = ts_literal(as_of)
    aggs = []
    for c in cols:
        p = parse_ts_lenient(c)
        aggs += [F.count_if(p > ref).alias(f"{c}__n"), F.max(p).alias(f"{c}__m")]
    wide = df.agg(*aggs)
    stack = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("future_rows"), F.col(f"{c}__m").alias("max_value")) for c in cols])
    )
    return wide.select(stack.alias("s")).select("s.*")


def profile_status_share(df: DataFrame, col: str, table_name: str, value: str = "INACTIVE") -> DataFrame:
    """Count and share of rows equal to ``value`` ignoring case (not
    trimmed)."""
    a = df.agg(F.count_if(F.upper(F.col(col)) == value.upper()).alias("inactive_rows"), F.count(F.lit(1)).alias("total_rows"))
    return a.select(F.lit(table_name).alias("table_name"), "inactive_rows", "total_rows", safe_divide("inactive_rows", "total_rows").alias("share"))


def count_references(facts: DataFrame, dim: DataFrame, key: str, predicate: Column) -> DataFrame:
    """Fact rows whose ``key`` names a dimension row satisfying
    ``predicate`` (a semi join on per-key fact counts)."""
    per_key = facts.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    keys = dim.where(predicate).select(key).distinct()
    return per_key.join(keys, key, "left_semi").agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("rows"))


def profile_name_consistency(df: DataFrame, name: str = "branch_name", part: str = "city") -> DataFrame:
    """Rows whose upper-cased name lacks the upper-cased trimmed city as a
    literal substring; a NULL or blank city, or a NULL name, is a mismatch."""
    city = F.upper(F.trim(F.col(part)))
    ok = F.col(name).isNotNull() & city.isNotNull() & (city != "") & F.contains(F.upper(F.col(name)), city)
    return df.where(~F.coalesce(ok, F.lit(False)))


def compare_profiles(now: DataFrame, before: DataFrame, tolerance: float = 0.05, errors: float = 3.0) -> DataFrame:
    """Metrics of two profiles, ``(metric, computed, rows)``, side by side.

    A count has the ``rows`` of its table and is compared by its share of them,
    so growth of the table alone moves nothing.  Metrics without ``rows`` are
    compared by value.  One matches if it moved by at most ``tolerance`` times
    the earlier figure, or if it is a share and moved by at most ``errors``
    standard errors, as small counts do by chance.  A metric that is missing or
    NULL on one side only does not match."""
    def figures(profile: DataFrame, value: str) -> DataFrame:
        share = safe_divide("computed", "rows")
        return profile.select("metric", F.col("computed").alias(value), share.alias(f"{value}_share"), F.col("rows").alias(f"{value}_rows"))

    both = figures(before, "expected").join(figures(now, "computed"), "metric", "full")
    new, old = F.coalesce("computed_share", "computed"), F.coalesce("expected_share", "expected")
    n, m = F.col("computed_rows"), F.col("expected_rows")
    pooled = safe_divide(F.col("computed") + F.col("expected"), n + m)
    error = F.sqrt(F.greatest(pooled * (1 - pooled), F.lit(0.0)) * (safe_divide(F.lit(1.0), n) + safe_divide(F.lit(1.0), m)))
    allowed = F.greatest(tolerance * F.abs(old), errors * error)
    match = F.when(new.isNull() | old.isNull(), new.isNull() & old.isNull()).otherwise(F.abs(new - old) <= allowed)
    return both.select("metric", "computed", "expected", "computed_share", "expected_share", match.alias("match"))
