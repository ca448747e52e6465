"""How far Report 1 of each closed month has moved since the month closed.

A month closes some days after its end, and what arrives later restates it: a register
entry booked late, a bank credit delivered late, or a late movement that changes which fee
an earlier credit carries. No month is run again for this. Every row gets the first month
at whose close it was known, one window finds each movement's successor at all closes at
once, and every register entry is then counted twice: as of its own month's close, and now.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators import reports
from ledgerflow.operators.reconcile import GROUP_KEYS, ORDER_NAMES, credits_only, matched_credits, movement_buckets
from ledgerflow.operators.windows import next_known

#: Stands for a close after all others: everything is known then.
NOW = (1 << 31) - 1


def month_number(time: Column | str) -> Column:
    """Months since year 0."""
    return F.year(time) * 12 + F.month(time) - 1


def known_from(received: Column | str, grace_days: int) -> Column:
    """The first month at whose close a row received then was known; without a time it always was."""
    received = F.col(received) if isinstance(received, str) else received
    # A month closes grace_days after its last instant, and what arrives at the close still counts.
    before = received - F.make_dt_interval(F.lit(grace_days), secs=F.lit("0.000001").cast("decimal(18,6)"))
    return F.coalesce(month_number(before), F.lit(0))


def commission_history(statements: DataFrame, closes: list[int], bucket: str = "hour") -> DataFrame:
    """Bank credits with the fee that each carried at every close, as ``history``.

    ``statements`` needs ``known``, the first close at which a row was known. The history
    is a list of ``since`` and ``commission``, with an entry only where the fee changed.
    """
    rows = next_known(statements, GROUP_KEYS, ORDER_NAMES, movement_buckets(bucket), F.col("known"), closes, F.struct("debit", "commission"))
    carried = lambda n: F.when(F.col("credit") == n["debit"], n["commission"]).otherwise(F.col("commission"))
    fees = [F.struct(F.lit(close).alias("since"), carried(F.col("next_known")[i]).alias("commission")) for i, close in enumerate(closes)]
    rows = credits_only(rows).withColumn("__fees", F.array(*fees))
    changed = lambda fee, i: (i == 0) | ~fee["commission"].eqNullSafe(F.get("__fees", i - 1)["commission"])
    return rows.withColumn("history", F.filter("__fees", changed)).drop("next_known", "__fees")


def month_restatements(
    statements: DataFrame, typed: DataFrame, bookings: DataFrame, tariffs: DataFrame, providers: DataFrame, grace_days: int = 5
) -> DataFrame:
    """Report 1 of every month and currency at its close and now, and the change.

    ``statements`` needs ``received_at``; ``bookings`` tells when each register entry was
    booked, and an entry without one was always known.
    """
    reported = F.col("datetime").isNotNull() & F.col("currency").isNotNull()
    months = typed.filter(reported).select(month_number("datetime")).distinct().collect()
    closes = [*sorted(month for month, in months), NOW]

    booked = bookings.select("row_no", known_from("booked_at", grace_days).alias("booked"))
    register = typed.join(booked, "row_no", "left").fillna(0, ["booked"])
    credits = commission_history(statements.withColumn("known", known_from("received_at", grace_days)), closes)
    pairs = matched_credits(credits, register, ["booked"]).select(
        "transaction_id_register", "history", F.greatest("known", "booked").alias("pair_known"))

    as_of = F.explode(F.array(month_number("datetime"), F.lit(NOW))).alias("as_of")
    entries = register.filter(reported).select("*", as_of).filter("booked <= as_of")
    entries = reports.attach_by_transaction(entries, pairs, F.col("pair_known") <= F.col("as_of"))
    fee = F.element_at(F.filter("history", lambda fee: fee["since"] <= F.col("as_of")), -1)["commission"]
    entries = entries.withColumn("commission_banks", fee).withColumn("is_now", F.col("as_of") == NOW)

    ledger = reports.measures(entries, tariffs, providers, ["is_now"])
    report = reports.turnover_report(reports.monthly_base(ledger, by=["is_now"]), by=["is_now"])
    value = lambda column, now: F.coalesce(F.sum(F.when(F.col("is_now") == now, F.col(column))), F.lit(0)).cast(reports.SUM)
    both = report.groupBy("year_month", "currency").agg(
        *[value(c, now).alias(name) for now, suffix in ((False, "_at_close"), (True, "")) for c in ("income", "outcome") for name in [c + suffix]]
    )
    change = lambda c: (F.col(c) - F.col(f"{c}_at_close")).cast(reports.SUM).alias(f"{c}_change")
    return both.select("*", change("income"), change("outcome"))
