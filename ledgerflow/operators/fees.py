"""Fees: credits that compete for one, and charges of banks and of the company against the terms in force."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.reconcile import GROUP_KEYS, ORDER_NAMES, movement_buckets
from ledgerflow.operators.register import counted_entries
from ledgerflow.operators.windows import next_marked


def fee_carry_conflicts(statements: DataFrame, bucket: str = "hour") -> DataFrame:
    """Credits that could each take the fee of the same debit, where there are two or more.

    A debit's claimants are the movements since the group's previous debit whose credit
    equals it. Only a claimant directly before the debit takes the fee.
    """
    debit = F.struct(F.col("member").alias("debit_member"), F.col("record_no").alias("debit_record_no"), F.col("debit").alias("amount"), F.col("commission").alias("fee"))
    is_debit = F.coalesce(F.col("debit") > 0, F.lit(False))
    rows = next_marked(statements, GROUP_KEYS, ORDER_NAMES, movement_buckets(bucket), F.when(is_debit, debit))
    claims = rows.filter(~is_debit & (F.col("credit") == F.col("marked.amount")))
    rivals = Window.partitionBy("debit_member", "debit_record_no")
    claims = claims.select("member", "record_no", "marked.*", F.col("is_next").alias("takes_fee"))
    return claims.withColumn("claimants", F.count(F.lit(1)).over(rivals)).filter("claimants > 1").select(
        "member", "record_no", "debit_member", "debit_record_no", "amount", "fee", "claimants", "takes_fee")


def tariff_terms(tariffs: DataFrame, revisions: DataFrame) -> DataFrame:
    """All terms per bank and currency with the day they begin; they end when the next ones begin.

    Standing tariffs hold from the start (NULL). Of revisions for the same day, the one
    issued last counts.
    """
    prices = F.struct("payout_price", "price_per_month")
    latest = revisions.groupBy("bank", "currency", "valid_from").agg(F.max_by(prices, "revision_id").alias("prices"))
    standing = tariffs.select("bank", "currency", F.lit(None).cast("date").alias("valid_from"), prices.alias("prices"))
    return standing.unionByName(latest).select("bank", "currency", "valid_from", "prices.*")


def with_terms(rows: DataFrame, terms: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """``rows`` with the ``terms`` (a struct) in force at ``time``, NULL where there are none.

    All terms of a key travel as one sorted list, so a row is never joined to terms of other times.
    """
    fields = ["valid_from", "payout_price", "price_per_month"]
    lists = terms.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("__terms"))
    begun = F.filter("__terms", lambda t: t["valid_from"].isNull() | (t["valid_from"] <= F.col(time)))
    return rows.join(lists, list(keys), "left").withColumn("terms", F.get(begun, F.size(begun) - 1)).drop("__terms")


def bank_charges_by_tariff_period(credits: DataFrame, tariffs: DataFrame, revisions: DataFrame) -> DataFrame:
    """What each bank charged on credits under each of its terms, against what those terms say."""
    terms = tariff_terms(tariffs, revisions)
    dated = credits.filter(F.col("datetime").isNotNull() & F.col("commission").isNotNull()).select(
        F.col("provider_name").alias("bank"), "currency", "datetime", "credit", "commission")
    charged = with_terms(dated, terms, ["bank", "currency"], "datetime").filter("terms is not null").select("*", "terms.valid_from", "terms.payout_price")
    charged = charged.withColumn("due", F.col("credit") * F.col("payout_price")).withColumn("over", F.col("commission") - F.col("due"))
    # The terms themselves take part as rows without a credit, so terms that no credit falls under stay.
    columns = ["bank", "currency", "valid_from", "payout_price"]
    both = charged.select(*columns, "commission", "due", "over").unionByName(terms.select(*columns), allowMissingColumns=True)
    zero = F.lit(0)
    return both.groupBy(*columns).agg(
        F.count("due").alias("credits"),
        F.coalesce(F.sum("commission"), zero).cast("decimal(38,4)").alias("charged"),
        F.coalesce(F.sum("due"), zero).cast("decimal(38,10)").alias("expected"),
        F.coalesce(F.sum(F.greatest("over", zero)), zero).cast("decimal(38,10)").alias("overcharged"),
        F.coalesce(F.sum(F.greatest(-F.col("over"), zero)), zero).cast("decimal(38,10)").alias("undercharged"),
    )


def account_fee_arrears(typed: DataFrame, providers: DataFrame, terms: DataFrame) -> DataFrame:
    """What client accounts still owe in monthly fees, per month in which they had income.

    Only accounts that were ever charged a fee owe one. A month's fee is the company's price
    in force on its last day; months in which at least that much was charged are left out.
    """
    company = providers.filter(F.col("kind") == "company").select(F.col("provider_name").alias("bank"))
    entries = counted_entries(typed).join(company, F.col("provider_name") == F.col("bank"), "left")
    is_fee = (F.col("operation_type") == "outcome") & F.col("bank").isNotNull()
    months = entries.groupBy("account_name", "currency", F.last_day("datetime").alias("last_day")).agg(
        F.bool_or(F.col("operation_type") == "income").alias("has_income"),
        F.count_if(is_fee).alias("fees"),
        F.coalesce(F.sum(F.when(is_fee, F.col("amount"))), F.lit(0)).cast("decimal(38,4)").alias("charged"),
    )
    ever = F.sum("fees").over(Window.partitionBy("account_name", "currency"))
    months = months.withColumn("ever", ever).filter("ever > 0 and has_income")
    due = with_terms(months, terms.join(company, "bank", "left_semi"), ["currency"], "last_day").withColumn("due", F.col("terms.price_per_month"))
    return due.filter("due > charged").select(
        "account_name", "currency", F.date_format("last_day", "yyyy-MM").alias("year_month"), "due", "charged",
        (F.col("due") - F.col("charged")).cast("decimal(38,4)").alias("arrears"))
