"""Column helpers.  Every function returns a native Spark ``Column``, so the
expressions stay inside whole-stage code generation; none is a Python UDF."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written for a NULL field inside a surrogate key (the dbt_utils convention).
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"

# Text form of timestamps inside hashed keys.
TS_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ts(c: ColumnOrName) -> Column:
    """Strict timestamp parse: trimmed ``year-month-day hour:minute:second``
    with valid calendar values; anything else (date only, ``T`` separator,
    fractions, day-first, impossible dates) is NULL.  Returns
    ``timestamp_ntz``: raw text carries no zone."""
    return F.try_to_timestamp(F.trim(_col(c)), F.lit("yyyy-M-d H:m:s")).cast("timestamp_ntz")


def parse_date(c: ColumnOrName) -> Column:
    """Strict date parse: trimmed ``year-month-day`` only, else NULL."""
    return F.try_to_date(F.trim(_col(c)), "yyyy-M-d")


def parse_ts_lenient(c: ColumnOrName) -> Column:
    """Lenient parse used by the profiler: year-month-day with an optional
    time (``T`` or space separator, optional fraction), or day/month/year
    with an optional hour:minute.  Impossible dates are NULL."""
    t = F.trim(_col(c))
    fmts = [
        "yyyy-M-d H:m:s",
        "yyyy-M-d'T'H:m:s",
        "yyyy-M-d H:m:s.SSSSSSSSS",
        "yyyy-M-d'T'H:m:s.SSSSSSSSS",
        "yyyy-M-d",
        "d/M/yyyy H:m",
        "d/M/yyyy",
    ]
    return F.coalesce(*[F.try_to_timestamp(t, F.lit(f)) for f in fmts]).cast("timestamp_ntz")


def yn_to_bool(c: ColumnOrName) -> Column:
    """``Y``/``N`` in any case to true/false; anything else NULL."""
    u = F.upper(_col(c))
    return F.when(u == "Y", F.lit(True)).when(u == "N", F.lit(False)).otherwise(F.lit(None).cast("boolean"))


def surrogate_int(c: ColumnOrName) -> Column:
    """Non-negative 60-bit key: the first 15 hex digits of the lower-case hex
    MD5 of the text, read as an integer."""
    return F.conv(F.substring(F.md5(_col(c).cast("string")), 1, 15), 16, 10).cast("long")


def key_text(c: ColumnOrName, data_type: str | None = None) -> Column:
    """Canonical text of a value inside a hashed key: timestamps as
    ``yyyy-MM-dd HH:mm:ss``, everything else cast to string."""
    col = _col(c)
    if data_type is not None and data_type.startswith("timestamp"):
        return F.date_format(col, TS_TEXT_FORMAT)
    return col.cast("string")


def surrogate_key(cols: Sequence[Column]) -> Column:
    """Hex MD5 of the fields as text joined by ``-``; a NULL field is written
    as :data:`NULL_KEY_TEXT`."""
    return F.md5(F.concat_ws("-", *[F.coalesce(c.cast("string"), F.lit(NULL_KEY_TEXT)) for c in cols]))


def row_fingerprint(cols: Sequence[Column]) -> Column:
    """Whole-row hash for deterministic tie-breaking: :func:`surrogate_int`
    over the NULL-marked ``-``-joined text of the columns."""
    return surrogate_int(F.concat_ws("-", *[F.coalesce(c.cast("string"), F.lit(NULL_KEY_TEXT)) for c in cols]))


def date_key(d: ColumnOrName) -> Column:
    """``YYYYMMDD`` as a long."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")


def calendar_parts(d: ColumnOrName) -> dict[str, Column]:
    """Year, quarter, month, day, weekday (Sunday = 1) and weekend flag."""
    d = _col(d)
    dow = F.dayofweek(d).cast("long")
    return {
        "year": F.year(d).cast("long"),
        "quarter": F.quarter(d).cast("long"),
        "month": F.month(d).cast("long"),
        "day": F.dayofmonth(d).cast("long"),
        "day_of_week": dow,
        "is_weekend": dow.isin(1, 7),
    }


def elapsed(unit: str, start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole units (``HOUR``, ``DAY``, ...) from ``start`` to ``end``,
    truncated toward zero (negative when ``end`` is earlier)."""
    return F.timestamp_diff(unit.upper(), _col(start), _col(end)).cast("long")


def fractional_hours(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Exact elapsed hours as a double (microsecond resolution)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(3.6e9)


def fractional_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Exact elapsed days as a double (microsecond resolution)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(8.64e10)


def ts_literal(value: str) -> Column:
    """A ``timestamp_ntz`` literal from ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.to_timestamp_ntz(F.lit(value))


def date_literal(value: str) -> Column:
    return F.to_date(F.lit(value))


def explode_tags(c: ColumnOrName, sep: str = "|") -> Column:
    """One row per tag of a separator-joined string (the separator is
    matched literally)."""
    import re

    return F.explode(F.split(_col(c), re.escape(sep)))


def join_non_null(sep: str, items: Iterable[Column]) -> Column:
    """Join with ``sep``, skipping NULLs; empty string when all are NULL."""
    return F.concat_ws(sep, *items)


def safe_divide(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Division that gives NULL on a zero or NULL divisor."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def like_contains(haystack: ColumnOrName, needle: ColumnOrName) -> Column:
    """``haystack LIKE '%' || needle || '%'`` where ``%`` and ``_`` in the
    needle stay wildcards and no other character is special (a backslash in
    the needle is doubled so Spark does not read it as an escape)."""
    n = F.regexp_replace(_col(needle), r"\\", r"\\\\")
    return F.like(_col(haystack), F.concat(F.lit("%"), n, F.lit("%")))
