"""Reconcile bank credits against the company register.

A bank credit is usually followed, one second later, by a debit of the same
amount that carries the bank's fee. The fee is moved onto the credit, the
credits are kept, and each is matched to the register on client, bank,
currency, amount and time. The window that finds "the next movement" is split
into time buckets (``neighbour_values``) so that one very active client does
not land in a single task; joins spread rows with NULL keys so that they do
not pile up in one shuffle partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.parsing import strip_account_suffix
from ledgerflow.operators.windows import neighbour_values, numbered_rows

GROUP_KEYS = ("client_name", "provider_name", "currency")
ORDER_NAMES = ("datetime", "member", "record_no")

FULLNESS_COLUMNS = (
    "member",
    "record_no",
    "register_row_no",
    "account_name_banks",
    "datetime",
    "transaction_id_banks",
    "provider_name",
    "client_name",
    "currency",
    "commission_banks",
    "description",
    "transaction_id_register",
    "provider_id",
    "operation_type",
    "amount",
    "is_present_in_register",
)


def _movement_order() -> list[Column]:
    return [F.col("datetime").asc_nulls_last(), F.col("member").asc(), F.col("record_no").asc()]


def movement_buckets(bucket: str) -> list[Column]:
    # Rows of one group are cut into time slices (and, for rows without a
    # time, into files); the slices follow the row order exactly.
    return [
        F.col("datetime").isNull(),
        F.date_trunc(bucket, F.col("datetime")),
        F.when(F.col("datetime").isNull(), F.col("member")),
    ]


def next_movement(statements: DataFrame, bucket: str = "hour") -> DataFrame:
    """For each movement, the debit and commission of the next one in its group."""
    n = neighbour_values(
        statements,
        GROUP_KEYS,
        _movement_order(),
        ORDER_NAMES,
        movement_buckets(bucket),
        following={"next_debit": "debit", "next_commission": "commission"},
    )
    return n.select("member", "record_no", "next_debit", "next_commission")


def carry_commission(df: DataFrame) -> DataFrame:
    """Where a credit equals the next debit, take that debit's fee as the credit's commission."""
    carried = F.coalesce(F.col("credit") == F.col("next_debit"), F.lit(False))
    return df.withColumn("carried", carried).withColumn(
        "commission", F.when(F.col("carried"), F.col("next_commission")).otherwise(F.col("commission"))
    )


def carried_commissions(statements: DataFrame, bucket: str = "hour") -> DataFrame:
    """Every statement row with its (possibly carried) commission and a ``carried`` flag."""
    n = neighbour_values(
        statements,
        GROUP_KEYS,
        _movement_order(),
        ORDER_NAMES,
        movement_buckets(bucket),
        following={"next_debit": "debit", "next_commission": "commission"},
    )
    return carry_commission(n).select("member", "record_no", "credit", "debit", "commission", "carried")


def credits_only(df: DataFrame) -> DataFrame:
    """Keep movements with a credit greater than 0."""
    return df.filter(F.col("credit") > 0)


def bank_credits(statements: DataFrame, bucket: str = "hour") -> DataFrame:
    """Statement credits, each with the fee carried onto it (carried before selecting)."""
    n = neighbour_values(
        statements,
        GROUP_KEYS,
        _movement_order(),
        ORDER_NAMES,
        movement_buckets(bucket),
        following={"next_debit": "debit", "next_commission": "commission"},
    )
    return credits_only(carry_commission(n)).select(*statements.columns)


def uncarried_debit_fees(statements: DataFrame, bucket: str = "hour") -> DataFrame:
    """Debits whose fee no credit took: the row before is absent, has no credit, or another amount."""
    n = neighbour_values(
        statements,
        GROUP_KEYS,
        _movement_order(),
        ORDER_NAMES,
        movement_buckets(bucket),
        preceding={"previous_credit": "credit"},
    )
    taken = F.coalesce(F.col("previous_credit") == F.col("debit"), F.lit(False))
    return n.filter((F.col("debit") > 0) & ~taken).select(
        "member", "record_no", "provider_name", "currency", "debit", "commission"
    )


def _spread_nulls(df: DataFrame, keys: list[str], salt: Column) -> Column:
    """A join key part that is 0 for complete keys and a per-row salt otherwise.

    Rows with a NULL key never match, but they all hash to the same shuffle
    partition; the salt scatters them while the equality on the real keys
    keeps them unmatched.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return F.when(any_null, salt).otherwise(F.lit(0).cast("bigint"))


def register_match_keys(typed: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Register rows with the five match keys and the ``extra`` columns; rows with a NULL key can never match."""
    return typed.select(
        *extra,
        F.col("row_no").alias("register_row_no"),
        strip_account_suffix("account_name").alias("__client"),
        F.col("provider_name").alias("__provider"),
        F.col("currency").alias("__currency"),
        F.col("amount"),
        F.col("datetime").alias("__datetime"),
        F.col("transaction_id").alias("transaction_id_register"),
        "provider_id",
        "operation_type",
        F.lit(0).cast("bigint").alias("__salt"),
    ).dropna(subset=["__client", "__provider", "__currency", "amount", "__datetime"])


def _credit_salt() -> Column:
    return F.xxhash64(F.col("member"), F.col("record_no"))


def _match_condition(c: DataFrame, r: DataFrame) -> Column:
    return (
        (c["client_name"] == r["__client"])
        & (c["provider_name"] == r["__provider"])
        & (c["currency"] == r["__currency"])
        & (c["credit"] == r["amount"])
        & (c["datetime"] == r["__datetime"])
        & (c["__salt"] == r["__salt"])
    )


def _with_credit_salt(credits: DataFrame) -> DataFrame:
    keys = ["client_name", "provider_name", "currency", "credit", "datetime"]
    return credits.withColumn("__salt", _spread_nulls(credits, keys, _credit_salt()))


def matched_credits(credits: DataFrame, typed: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Each pair of a bank credit and a matching register entry; ``extra`` names further columns of the entry."""
    c, r = _with_credit_salt(credits), register_match_keys(typed, extra)
    return c.join(r, _match_condition(c, r))


def register_fullness(credits: DataFrame, typed: DataFrame, keep_credit: bool = False) -> DataFrame:
    """Each bank credit with its matching register entries, or one unmatched row.

    Left join on client (register account less its four-character suffix),
    bank, currency, amount and time; text compared exactly, NULLs never match,
    repeated keys multiply rows. ``is_present_in_register`` tells whether the
    matched entry has a transaction id.
    """
    c = _with_credit_salt(credits)
    r = register_match_keys(typed)
    joined = c.join(r, _match_condition(c, r), "left")
    extra = [c["credit"]] if keep_credit else []
    return joined.select(
        c["member"],
        c["record_no"],
        r["register_row_no"],
        c["account_name"].alias("account_name_banks"),
        c["datetime"],
        c["transaction_id"].alias("transaction_id_banks"),
        c["provider_name"],
        c["client_name"],
        c["currency"],
        c["commission"].alias("commission_banks"),
        c["description"],
        r["transaction_id_register"],
        r["provider_id"],
        r["operation_type"],
        r["amount"],
        r["transaction_id_register"].isNotNull().alias("is_present_in_register"),
        *extra,
    )


def unbooked_credits(credits: DataFrame, typed: DataFrame) -> DataFrame:
    """Credits that match no register entry."""
    c, r = _with_credit_salt(credits), register_match_keys(typed)
    return c.join(r, _match_condition(c, r), "left_anti").drop("__salt")


def overdue_credits(credits: DataFrame, typed: DataFrame, wait_days: int = 3) -> DataFrame:
    """Credits for which no matching register entry was booked within ``wait_days`` of their delivery.

    ``credits`` needs ``received_at``. ``typed`` needs ``booked_at``, NULL for entries that
    were there from the start. Adds the ``deadline`` and ``booked_at``, the first booking
    after it. Entries are reduced to their first booking before the join, so repeats
    multiply nothing.
    """
    c = _with_credit_salt(credits).withColumn("deadline", F.col("received_at") + F.make_dt_interval(F.lit(wait_days)))
    from_start = F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")
    booked = F.min(F.coalesce("booked_at", from_start)).alias("booked_at")
    r = register_match_keys(typed, ["booked_at"]).groupBy("__client", "__provider", "__currency", "amount", "__datetime", "__salt").agg(booked)
    return c.join(r, _match_condition(c, r), "left").filter(r["booked_at"].isNull() | (r["booked_at"] > c["deadline"])).select(
        *credits.columns, "deadline", "booked_at")


def credit_match_counts(credits: DataFrame, typed: DataFrame) -> DataFrame:
    """How many register entries match each credit (0 when none)."""
    c = _with_credit_salt(credits)
    r = register_match_keys(typed)
    joined = c.join(r, _match_condition(c, r), "left")
    return joined.groupBy(c["member"], c["record_no"]).agg(
        F.count(r["register_row_no"]).alias("matches")
    )


def register_income_without_credit(credits: DataFrame, typed: DataFrame) -> DataFrame:
    """Register income entries that no bank credit matches; entries with a NULL key are listed."""
    income = typed.filter(F.col("operation_type") == "income")
    keyed = income.select(
        "row_no",
        "account_name",
        "datetime",
        "transaction_id",
        "provider_name",
        "currency",
        "amount",
        strip_account_suffix("account_name").alias("__client"),
    )
    keys = ["__client", "provider_name", "currency", "amount", "datetime"]
    keyed = keyed.withColumn("__salt", _spread_nulls(keyed, keys, F.xxhash64("row_no")))
    c = credits.select(
        F.col("client_name").alias("__c_client"),
        F.col("provider_name").alias("__c_provider"),
        F.col("currency").alias("__c_currency"),
        F.col("credit").alias("__c_credit"),
        F.col("datetime").alias("__c_datetime"),
        F.lit(0).cast("bigint").alias("__c_salt"),
    ).dropna()
    cond = (
        (keyed["__client"] == c["__c_client"])
        & (keyed["provider_name"] == c["__c_provider"])
        & (keyed["currency"] == c["__c_currency"])
        & (keyed["amount"] == c["__c_credit"])
        & (keyed["datetime"] == c["__c_datetime"])
        & (keyed["__salt"] == c["__c_salt"])
    )
    return keyed.join(c, cond, "left_anti").select(
        "row_no", "account_name", "datetime", "transaction_id", "provider_name", "currency", "amount"
    )


def _per_credit(fullness: DataFrame) -> DataFrame:
    """One row per credit: its time, bank and currency, and whether the register has it."""
    return fullness.groupBy("member", "record_no", "datetime", "provider_name", "currency").agg(
        F.bool_or("is_present_in_register").alias("__present")
    )


def fullness_verdict(fullness: DataFrame) -> DataFrame:
    """One row: credits, credits not present in the register, and whether all are present."""
    return _per_credit(fullness).agg(
        F.count(F.lit(1)).alias("credits"),
        F.count_if(~F.col("__present")).alias("missing"),
    ).select("credits", "missing", (F.col("missing") == 0).alias("all_present"))


def monthly_match_rates(fullness: DataFrame) -> DataFrame:
    """Share of bank credits booked in the register per month, bank and currency."""
    dated = _per_credit(fullness.filter(F.col("datetime").isNotNull()))
    return (
        dated.groupBy(F.date_format("datetime", "yyyy-MM").alias("year_month"), "provider_name", "currency")
        .agg(F.count(F.lit(1)).alias("credits"), F.count_if("__present").alias("matched"))
        .withColumn("match_rate", F.col("matched").cast("double") / F.col("credits").cast("double"))
    )


def unbooked_credit_totals(fullness_with_amount: DataFrame) -> DataFrame:
    """Per month, bank and currency: the credits not present in the register and their money.

    A credit counts as unbooked when none of its fullness rows is present in
    the register; it is counted once, with its own amount, however many
    register rows it was paired with. Credits without a valid time are kept
    under a NULL month.
    """
    per_credit = fullness_with_amount.groupBy("member", "record_no").agg(
        F.bool_or("is_present_in_register").alias("__present"),
        F.first("datetime").alias("datetime"),
        F.first("provider_name").alias("provider_name"),
        F.first("currency").alias("currency"),
        F.first("credit").alias("credit"),
    )
    unbooked = per_credit.filter(~F.col("__present"))
    return unbooked.groupBy(
        F.date_format("datetime", "yyyy-MM").alias("year_month"), "provider_name", "currency"
    ).agg(
        F.count(F.lit(1)).alias("unbooked_credits"),
        F.sum("credit").cast("decimal(38,4)").alias("unbooked_amount"),
    )


def near_miss_credits(
    fullness_with_amount: DataFrame, typed: DataFrame, max_seconds: int = 1, max_amount: str = "0.01"
) -> DataFrame:
    """Unbooked credits paired with income entries at most a second and a cent away.

    A band join made exact and skew-free: each candidate is expanded to the
    ``2 * max_seconds + 1`` whole-second times it may match, and joined on
    client, bank, currency and that exact time; the amount band is a filter
    after the join.
    """
    cand = fullness_with_amount.filter(~F.col("is_present_in_register")).select(
        "member", "record_no", "client_name", "provider_name", "currency", "datetime", "credit"
    ).dropna(subset=["client_name", "provider_name", "currency", "datetime", "credit"])
    shifts = F.array(*[F.lit(s) for s in range(-max_seconds, max_seconds + 1)])
    cand = cand.withColumn("__shift", F.explode(shifts)).withColumn(
        "__at", F.col("datetime") + F.make_dt_interval(secs=F.col("__shift"))
    )
    reg = typed.filter(F.col("operation_type") == "income").select(
        F.col("row_no").alias("register_row_no"),
        strip_account_suffix("account_name").alias("__client"),
        F.col("provider_name").alias("__provider"),
        F.col("currency").alias("__currency"),
        F.col("datetime").alias("__rdt"),
        "amount",
    ).dropna(subset=["__client", "__provider", "__currency", "__rdt", "amount"])
    cond = (
        (cand["client_name"] == reg["__client"])
        & (cand["provider_name"] == reg["__provider"])
        & (cand["currency"] == reg["__currency"])
        & (cand["__at"] == reg["__rdt"])
    )
    j = cand.join(reg, cond, "inner")
    amount_off = (F.col("amount") - F.col("credit")).cast("decimal(18,4)")
    j = j.select(
        "member",
        "record_no",
        "register_row_no",
        F.col("__shift").cast("bigint").alias("seconds_off"),
        amount_off.alias("amount_off"),
    )
    return j.filter(
        (F.abs(F.col("amount_off")) <= F.lit(max_amount).cast("decimal(18,4)"))
        & ~((F.col("seconds_off") == 0) & (F.col("amount_off") == 0))
    )


PUBLISHED_ORDER = ("client_name", "provider_name", "currency", "datetime", "member", "record_no", "register_row_no")


def ordered_statement_export(fullness: DataFrame, folder: str) -> DataFrame:
    """Fullness rows numbered in their published order (client, bank, currency, time, member, record).

    The ordered rows are stored below ``folder``.
    """
    numbered = numbered_rows(fullness.select(*PUBLISHED_ORDER), PUBLISHED_ORDER, folder, "position")
    return numbered.select("position", "member", "record_no", "register_row_no")
