"""Which bank credits and register entries belong together, and why some do not."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.parsing import strip_account_suffix
from ledgerflow.operators.reconcile import unbooked_credits

MATCH_KEYS = ("client", "provider_name", "currency", "amount", "datetime")


def two_sided_reconciliation(credits: DataFrame, typed: DataFrame) -> DataFrame:
    """Pairs bank credits and register income one to one; what has no partner is left over.

    Among rows equal in client, bank, currency, amount and time, the first credit takes
    the first entry, the second the second, and so on. Both sides are dealt out together
    by those columns, so pairing them needs no join. Rows with a NULL in one of them can
    have no partner and stay alone.
    """
    no_entry, no_credit = F.lit(None).cast("bigint"), F.lit(None)
    c = credits.select(
        "member", "record_no", no_entry.alias("register_row_no"),
        F.col("client_name").alias("client"), "provider_name", "currency", F.col("credit").alias("amount"), "datetime",
    )
    e = typed.filter(F.col("operation_type") == "income").select(
        no_credit.cast("string").alias("member"), no_credit.cast("int").alias("record_no"), F.col("row_no").alias("register_row_no"),
        strip_account_suffix("account_name").alias("client"), "provider_name", "currency", "amount", "datetime",
    )
    rows = c.unionByName(e).withColumn("complete", F.lit(True))
    for key in MATCH_KEYS:
        rows = rows.withColumn("complete", F.col("complete") & F.col(key).isNotNull())
    is_entry = F.col("register_row_no").isNotNull()
    place = ["member", "record_no", "register_row_no"]
    # A row without a partner is a group of its own, so such rows spread over all tasks.
    rows = rows.select(*place, *MATCH_KEYS, F.when(~F.col("complete"), F.struct(*place)).alias("alone"))
    keys = [*MATCH_KEYS, "alone"]
    turn = Window.partitionBy(*keys, is_entry).orderBy(*place)
    paired = (
        rows.repartition(*keys).withColumn("turn", F.row_number().over(turn))
        .groupBy(*keys, "turn")
        .agg(*[F.max(x).alias(x) for x in place])
    )
    status = F.when(F.col("register_row_no").isNull(), "credit_only").when(F.col("record_no").isNull(), "entry_only").otherwise("paired")
    return paired.select(*place, status.alias("status"), "provider_name", "currency", "datetime", "amount")


def _plain(text: Column) -> Column:
    return F.lower(F.trim(text))


def unbooked_credit_causes(credits: DataFrame, typed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Why a bank credit has no register entry: the nearest income entry of its client tells.

    Clients, banks and currencies are compared without case and outer spaces. The cause is
    the first that applies: ``unreadable`` (no valid time), ``spelling`` (an entry with the
    same amount and time), ``amount`` (one at the same time), ``time`` (one with the same
    amount within 24 hours) or ``missing``. Entries are reduced to one row per lookup key
    first, so a client with many entries multiplies nothing. ``keep`` names further columns
    of the credits to return.
    """
    party = ["__client", "__bank", "__currency"]
    entries = typed.filter(F.col("operation_type") == "income").select(
        _plain(strip_account_suffix(F.trim("account_name"))).alias("__client"),
        _plain(F.col("provider_name")).alias("__bank"), _plain(F.col("currency")).alias("__currency"), "amount", "datetime",
    ).dropna(subset=[*party, "datetime"])
    at_time = entries.groupBy(*party, "datetime").agg(F.lit(True).alias("__at_time"))
    exact = entries.dropna().groupBy(*party, "datetime", F.col("amount").alias("credit")).agg(F.lit(True).alias("__exact"))
    # An entry of the same day is near; of the day before only the last one can be, of the day after the first.
    days = entries.dropna().groupBy(*party, F.col("amount").alias("credit"), F.to_date("datetime").alias("__day")).agg(
        F.min("datetime").alias("__first"), F.max("datetime").alias("__last"))
    shift = F.col("__shift")
    near = days.withColumn("__shift", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1)))).groupBy(
        *party, "credit", F.date_add("__day", shift).alias("__day")
    ).agg(
        F.max(F.when(shift == 1, F.col("__last"))).alias("__before"),
        F.max(shift == 0).alias("__same_day"),
        F.max(F.when(shift == -1, F.col("__first"))).alias("__after"),
    )

    c = unbooked_credits(credits, typed).select(
        "member", "record_no", "credit", "datetime", F.to_date("datetime").alias("__day"),
        _plain(F.col("client_name")).alias("__client"), _plain(F.col("provider_name")).alias("__bank"), _plain(F.col("currency")).alias("__currency"),
        *keep,
    )
    found = c.join(exact, [*party, "datetime", "credit"], "left").join(at_time, [*party, "datetime"], "left").join(near, [*party, "credit", "__day"], "left")
    day = F.expr("INTERVAL 24 HOURS")
    is_near = F.col("__same_day") | (F.col("__before") >= F.col("datetime") - day) | (F.col("__after") <= F.col("datetime") + day)
    cause = (
        F.when(F.col("datetime").isNull(), "unreadable").when(F.col("__exact"), "spelling")
        .when(F.col("__at_time"), "amount").when(is_near, "time").otherwise("missing")
    )
    extra = ["datetime", *keep] if keep else []
    return found.select("member", "record_no", "credit", cause.alias("cause"), *extra)
