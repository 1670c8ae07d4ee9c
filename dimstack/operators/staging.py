"""Staging: deduplicate, type, convert and flag the raw feeds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimstack.functions.columns import (
    like_contains,
    parse_date,
    parse_ts,
    ts_literal,
    yn_to_bool,
)
from dimstack.operators.dedup import dedup_latest, dedup_mostly_unique, text_desc_nulls_last
from dimstack.operators.joins import asof_join

# The fourteen columns of the transaction feed contract, in file order.
TRANSACTION_CONTRACT = [
    "transaction_id", "customer_id", "branch_id", "transaction_date", "amount",
    "payment_method", "transaction_status", "channel", "updated_at",
    "merchant_category", "device_type", "currency", "fraud_flag", "promo_code",
]
LINEAGE = ["ingestion_ts", "source_file"]

CUSTOMER_COLUMNS = [
    "customer_id", "customer_name", "city", "registration_date", "customer_status",
    "customer_segment", "email", "phone_number", "birth_date", "occupation",
    "income_band", "kyc_status",
]
BRANCH_COLUMNS = [
    "branch_id", "branch_name", "region", "branch_status", "branch_type",
    "opening_date", "manager_name", "city",
]


@dataclass(frozen=True)
class Rule:
    """A quality rule: a tag, the flag column it fills and its predicate."""

    tag: str
    flag: str
    predicate: Column


def transaction_rules(as_of: str, customer_sentinel: str = "C99999", branch_sentinel: str = "B999") -> list[Rule]:
    """The six transaction rules, in reason order.  Sentinel keys are
    compared as literals and status case-sensitively, so ``success`` escapes
    the conflict rule."""
    today = F.to_date(ts_literal(as_of))
    amt = F.col("amount_original")
    return [
        Rule("null_amount", "is_null_amount", amt.isNull()),
        Rule("negative_amount", "is_negative_amount", amt < 0),
        Rule("future_date", "is_future_dated", F.col("transaction_date") > today),
        Rule("broken_fk_customer", "is_broken_cust_fk", F.col("customer_id") == F.lit(customer_sentinel)),
        Rule("broken_fk_branch", "is_broken_branch_fk", F.col("branch_id") == F.lit(branch_sentinel)),
        Rule("status_amount_conflict", "is_status_amount_conflict", (F.col("transaction_status") == F.lit("SUCCESS")) & (amt < 0)),
    ]


def flag_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One three-valued boolean column per rule."""
    return df.withColumns({r.flag: r.predicate for r in rules})


def dq_reason(df: DataFrame, rules: Sequence[Rule], sep: str = "|", out: str = "dq_reason") -> DataFrame:
    """Pipe-join the tags of rules whose flag is true, in rule order; NULL
    when none is.  A NULL predicate is a pass."""
    joined = F.concat_ws(sep, *[F.when(F.col(r.flag), F.lit(r.tag)) for r in rules])
    return df.withColumn(out, F.nullif(joined, F.lit("")))


# ---------------------------------------------------------------- transactions


def dedup_latest_transactions(raw: DataFrame) -> DataFrame:
    """One row per ``transaction_id``: greatest parsed ``updated_at`` (an
    unparsable or NULL time ranks last), then greatest ``ingestion_ts``;
    remaining ties keep the row whose contract columns, as text with NULL
    lowest, are greatest in file order, so the survivor never depends on
    row order.  Raw columns are returned unchanged."""
    rest = [c for c in TRANSACTION_CONTRACT if c != "transaction_id"] + ["source_file"]
    return dedup_mostly_unique(
        raw,
        "transaction_id",
        [
            parse_ts("updated_at").desc_nulls_last(),
            F.col("ingestion_ts").desc_nulls_last(),
            *text_desc_nulls_last([F.col(c) for c in rest]),
        ],
    )


def type_transactions(df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Select and type the contract columns: parsed event and change times,
    the event date, the amount as ``amount_original``, upper-cased currency
    and a boolean fraud flag.  Other text is kept as delivered."""
    ts = parse_ts("transaction_date")
    return df.select(
        "transaction_id",
        "customer_id",
        "branch_id",
        ts.alias("transaction_ts"),
        F.to_date(ts).alias("transaction_date"),
        F.col("amount").cast("decimal(18,4)").alias("amount_original"),
        F.upper("currency").alias("currency"),
        "payment_method",
        "transaction_status",
        "channel",
        parse_ts("updated_at").alias("updated_at"),
        "merchant_category",
        "device_type",
        yn_to_bool("fraud_flag").alias("fraud_flag"),
        "promo_code",
        "ingestion_ts",
        "source_file",
        *carry,
    )


def normalise_rates(rates: DataFrame) -> DataFrame:
    """The rate seed with exact copies removed, one row per
    ``(currency, rate_date)``."""
    return rates.select("currency", "rate_date", F.col("rate_to_idr").cast("decimal(18,4)").alias("rate_to_idr")).dropDuplicates(
        ["currency", "rate_date"]
    )


def attach_rates(typed: DataFrame, rates: DataFrame) -> DataFrame:
    """As-of rate per transaction: the rate of the same currency with the
    latest ``rate_date <= transaction_date``.  Before the first rate the
    rate is NULL; after the last, the last applies."""
    return asof_join(typed, normalise_rates(rates), ["currency"], "transaction_date", "rate_date")


def convert_currency(df: DataFrame) -> DataFrame:
    """``amount_idr = amount_original * rate_to_idr`` as an exact
    ``decimal(37,8)``; NULL when either factor is NULL.  No rounding."""
    return df.withColumn(
        "amount_idr", (F.col("amount_original") * F.col("rate_to_idr")).cast("decimal(37,8)")
    )


STAGED_TRANSACTION_COLUMNS = [
    "transaction_id", "customer_id", "branch_id", "transaction_ts", "transaction_date",
    "amount_original", "currency", "amount_idr", "rate_date", "rate_to_idr",
    "payment_method", "transaction_status", "channel", "updated_at",
    "merchant_category", "device_type", "fraud_flag", "promo_code", "ingestion_ts",
    "source_file", "is_null_amount", "is_negative_amount", "is_future_dated",
    "is_broken_cust_fk", "is_broken_branch_fk", "is_status_amount_conflict", "dq_reason",
]


def stage_transactions(
    raw: DataFrame,
    rates: DataFrame,
    as_of: str,
    changed_since: Column | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """The staged transaction view: dedup, typing, as-of rate, conversion,
    six rule flags and the reason, 27 columns.

    ``changed_since`` (a ``timestamp_ntz`` literal) keeps only keys whose
    latest parsed ``updated_at`` is at or after it.  It is applied to the raw
    rows *before* the dedup shuffle; this is exact because the survivor of a
    key always carries the key's greatest parsed ``updated_at``."""
    src = raw.select(*TRANSACTION_CONTRACT, *LINEAGE, *carry)
    if changed_since is not None:
        src = src.where(parse_ts("updated_at") >= changed_since)
    typed = type_transactions(dedup_latest_transactions(src), carry)
    rated = convert_currency(attach_rates(typed, rates))
    rules = transaction_rules(as_of)
    out = dq_reason(flag_rules(rated, rules), rules)
    return out.select(*STAGED_TRANSACTION_COLUMNS, *carry)


def quarantine_rows(stg: DataFrame, as_of: str) -> DataFrame:
    """Staged rows failing any rule, in quarantine layout, stamped with
    ``rejected_at``.  The rows stay in the fact too; this only selects."""
    return stg.where(F.col("dq_reason").isNotNull()).select(
        "transaction_id",
        "customer_id",
        "branch_id",
        "transaction_date",
        F.col("amount_original").alias("amount"),
        "payment_method",
        "transaction_status",
        "channel",
        "updated_at",
        "merchant_category",
        "device_type",
        "currency",
        "fraud_flag",
        "promo_code",
        "ingestion_ts",
        "source_file",
        "dq_reason",
        ts_literal(as_of).alias("rejected_at"),
    )


# ------------------------------------------------------------------- customers


def dedup_customers(raw: DataFrame) -> DataFrame:
    """One raw row per ``customer_id``: latest parsed registration date
    (NULL last), then latest load, then the row whose remaining columns, as
    text with NULL lowest, are greatest in raw column order.  The survivor
    does not depend on row order."""
    rest = [c for c in raw.columns if c != "customer_id"]
    order = [
        F.to_date(parse_ts("registration_date")).desc_nulls_last(),
        F.col("ingestion_ts").desc_nulls_last(),
        *text_desc_nulls_last([F.col(c) for c in rest]),
    ]
    return dedup_mostly_unique(raw, "customer_id", order)


def type_customers(raw: DataFrame) -> DataFrame:
    """Registration date is parsed as a timestamp and cut to a date; birth
    date is parsed as a date; status, segment and KYC are upper-cased."""
    return raw.select(
        "customer_id",
        "customer_name",
        "city",
        F.to_date(parse_ts("registration_date")).alias("registration_date"),
        F.upper("customer_status").alias("customer_status"),
        F.upper("customer_segment").alias("customer_segment"),
        "email",
        "phone_number",
        parse_date("birth_date").alias("birth_date"),
        "occupation",
        "income_band",
        F.upper("kyc_status").alias("kyc_status"),
        "ingestion_ts",
        "source_file",
    )


STAGED_CUSTOMER_COLUMNS = CUSTOMER_COLUMNS + LINEAGE


def stage_customers(raw: DataFrame) -> DataFrame:
    """One typed row per ``customer_id``: latest registration date (NULL
    last), then latest load, then the greatest remaining values as text
    (NULL lowest) in output order."""
    typed = type_customers(raw)
    rest = [c for c in STAGED_CUSTOMER_COLUMNS if c != "customer_id"]
    order = [
        F.col("registration_date").desc_nulls_last(),
        F.col("ingestion_ts").desc_nulls_last(),
        *text_desc_nulls_last([F.col(c) for c in rest]),
    ]
    return dedup_mostly_unique(typed, "customer_id", order)


# -------------------------------------------------------------------- branches


def flag_name_mismatch(df: DataFrame, name: str = "branch_name", part: str = "city", out: str = "branch_name_city_mismatch") -> DataFrame:
    """True when the lower-cased name does not match ``%city%`` (``%`` and
    ``_`` in the city act as wildcards); NULL when either is NULL."""
    return df.withColumn(out, ~like_contains(F.lower(F.col(name)), F.lower(F.col(part))))


STAGED_BRANCH_COLUMNS = BRANCH_COLUMNS + ["branch_name_city_mismatch"] + LINEAGE


def stage_branches(raw: DataFrame) -> DataFrame:
    """One row per ``branch_id``, from its latest delivery (the full list
    is re-delivered in every drop).  Region, status and type upper-cased,
    opening date parsed, and the name/city mismatch flag."""
    rest = [c for c in raw.columns if c not in ("branch_id", "ingestion_ts")]
    latest = dedup_latest(
        raw, "branch_id", [F.col("ingestion_ts").desc_nulls_last(), *text_desc_nulls_last([F.col(c) for c in rest])]
    )
    typed = latest.select(
        "branch_id",
        "branch_name",
        F.upper("region").alias("region"),
        F.upper("branch_status").alias("branch_status"),
        F.upper("branch_type").alias("branch_type"),
        parse_date("opening_date").alias("opening_date"),
        "manager_name",
        "city",
        "ingestion_ts",
        "source_file",
    )
    return flag_name_mismatch(typed).select(*STAGED_BRANCH_COLUMNS)


def today_of(as_of: str) -> Column:
    return F.to_date(ts_literal(as_of))


__all__ = [
    "Rule", "transaction_rules", "flag_rules", "dq_reason", "dedup_latest_transactions",
    "type_transactions", "attach_rates", "convert_currency", "stage_transactions",
    "quarantine_rows", "dedup_customers", "type_customers", "stage_customers",
    "flag_name_mismatch", "stage_branches",
]
