"""Audit bank commissions against the fee schedule.

The schedule (``tariffs``) is a small fixed table: one row per bank and
currency. Spark's planner broadcasts it by its measured size, and falls back
to a shuffle join if a schedule were ever larger than the broadcast limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.parsing import effective_rate

DEFAULT_TOLERANCE = "0.005"


def attach_tariff(df: DataFrame, tariffs: DataFrame, provider_col: str = "provider_name") -> DataFrame:
    """Left join the schedule on bank = provider and currency."""
    t = tariffs.select(
        F.col("bank").alias("__bank"),
        F.col("currency").alias("__t_currency"),
        "price_per_month",
        "min_deposit",
        "payout_price",
        "payin_price",
    )
    cond = (df[provider_col] == t["__bank"]) & (df["currency"] == t["__t_currency"])
    return df.join(t, cond, "left").drop("__bank", "__t_currency")


def commission_audit(fullness: DataFrame, tariffs: DataFrame, tolerance: str = DEFAULT_TOLERANCE) -> DataFrame:
    """Effective fee rate of each credit against the tariff rate.

    ``is_correct_commission`` compares the rates as doubles, exactly, so
    1.3 / 100 against 0.013 is false. ``commission_variance`` is the exact
    decimal difference between the fee and amount times rate, and
    ``is_within_tolerance`` accepts an absolute variance up to ``tolerance``.
    """
    j = attach_tariff(fullness, tariffs)
    fact = effective_rate("commission_banks", "amount")
    rate = F.col("payout_price").cast("double")
    variance = (F.col("commission_banks") - F.col("amount") * F.col("payout_price")).cast("decimal(38,10)")
    return j.select(
        *fullness.columns,
        fact.alias("bank_fact_commission"),
        rate.alias("dict_commissions"),
        F.coalesce(fact == rate, F.lit(False)).alias("is_correct_commission"),
        variance.alias("commission_variance"),
        F.coalesce(F.abs(variance) <= F.lit(tolerance).cast("decimal(10,6)"), F.lit(False)).alias(
            "is_within_tolerance"
        ),
    )


def commission_discrepancies(audit: DataFrame) -> DataFrame:
    """Per bank and currency: wrong commissions and the size of the variance."""
    return audit.groupBy("provider_name", "currency").agg(
        F.count(F.lit(1)).alias("audited"),
        F.count_if(~F.col("is_correct_commission")).alias("incorrect"),
        F.count_if(~F.col("is_within_tolerance")).alias("outside_tolerance"),
        F.coalesce(F.sum("commission_variance"), F.lit(0)).cast("decimal(38,10)").alias("total_variance"),
        F.max(F.abs("commission_variance")).cast("decimal(38,10)").alias("max_abs_variance"),
    )


def tariff_coverage(credits: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Bank and currency pairs that carry credits but have no tariff row."""
    per_pair = credits.groupBy("provider_name", "currency").agg(
        F.count(F.lit(1)).alias("credits"), F.sum("credit").cast("decimal(38,4)").alias("credit_total")
    )
    t = tariffs.select(F.col("bank").alias("__bank"), F.col("currency").alias("__t_currency"))
    cond = (per_pair["provider_name"] == t["__bank"]) & (per_pair["currency"] == t["__t_currency"])
    return per_pair.join(t, cond, "left_anti")


def approx_commission_variance_quantiles(audit: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 99th percentile of commission variance per bank and currency.

    ``percentile_approx`` keeps a bounded sketch per group, merged across
    partitions; its rank error is at most ``n / accuracy``.
    """
    s = audit.filter(F.col("commission_variance").isNotNull())
    v = F.col("commission_variance").cast("double")
    q = F.percentile_approx(v, [0.5, 0.99], accuracy)
    return s.groupBy("provider_name", "currency").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "provider_name", "currency", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p99")
    )
