"""Drafts of the register entries that bookkeeping still owes for bank credits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.matching import unbooked_credit_causes
from ledgerflow.operators.reconcile import bank_credits
from ledgerflow.operators.statements import BUSINESS_COLUMNS

_MONEY = "decimal(18,4)"


def never_booked_credits(statements: DataFrame, typed: DataFrame, bucket: str = "hour") -> DataFrame:
    """Credits that the register knows nothing of, each movement once.

    Of movements delivered several times, the first by file and record stays. They are
    compared as delivered, before a fee is carried onto them.
    """
    as_delivered = [c for c in BUSINESS_COLUMNS if c != "commission"] + ["stated_commission"]
    credits = bank_credits(statements.withColumn("stated_commission", F.col("commission")), bucket)
    others = [c for c in as_delivered if c not in ("credit", "datetime")]
    missing = unbooked_credit_causes(credits, typed, keep=others).filter(F.col("cause") == "missing")
    first = F.min(F.struct("member", "record_no")).alias("first")
    return missing.groupBy(*as_delivered).agg(first).select("first.*", *as_delivered)


def judged_drafts(credits: DataFrame, typed: DataFrame, providers: DataFrame, currency_codes: DataFrame) -> DataFrame:
    """A drafted register entry per credit, and ``set_aside``: why there can be none, or NULL.

    A draft needs a client, a known currency and a known bank, all compared exactly. Its id
    follows from the credit, so a later run drafts it alike. Where the register already holds
    that id, since an earlier draft was entered with changes, the number at its end goes on.
    """
    banks = providers.filter(F.col("kind") == "bank").groupBy("provider_name").agg(F.min("provider_id").cast("string").alias("provider_id"))
    codes = currency_codes.select(F.col("code").alias("currency"), F.lit(True).alias("known")).distinct()
    taken = typed.filter(F.col("transaction_id").startswith("draft-")).select(
        F.regexp_extract("transaction_id", r"^(draft-[0-9a-f]{64})-[0-9]{1,18}$", 1).alias("draft"),
        F.expr("try_cast(substring_index(transaction_id, '-', -1) as bigint)").alias("number"),
    ).filter("draft != ''").groupBy("draft").agg(F.max("number").alias("last"))

    named = credits.withColumn("draft", F.concat(F.lit("draft-"), F.sha2(F.to_json(F.struct(*credits.columns)), 256)))
    found = named.join(banks, "provider_name", "left").join(codes, "currency", "left").join(taken, "draft", "left")
    set_aside = (
        F.when(F.coalesce(F.col("client_name"), F.lit("")) == "", "no client")
        .when(F.col("known").isNull(), "unknown currency").when(F.col("provider_id").isNull(), "unknown bank")
    )
    return found.select(
        "member", "record_no",
        F.concat("client_name", F.lit("_"), "currency").alias("account_name"),
        "datetime",
        F.concat("draft", F.lit("-"), F.coalesce(F.col("last"), F.lit(0)) + 1).alias("transaction_id"),
        "provider_id", "provider_name",
        F.lit("income").alias("operation_type"),
        "currency",
        F.col("credit").cast(_MONEY).alias("amount"),
        F.lit(0).cast(_MONEY).alias("commission"),
        F.concat(F.lit("drafted from "), "member", F.lit(", record "), "record_no").alias("commentary"),
        set_aside.alias("set_aside"),
    )
