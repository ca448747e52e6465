"""Cheap estimates for large volumes: sketches instead of exact distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_active_clients(credits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Credits and an estimate of distinct topping-up clients per month and currency.

    HyperLogLog++ keeps a fixed-size sketch per group and merges sketches
    across partitions, so a month with a huge client base costs no more
    memory than a small one. ``rsd`` is the target relative standard error.
    """
    s = credits.filter(F.col("datetime").isNotNull() & F.col("currency").isNotNull())
    return s.groupBy(F.date_format("datetime", "yyyy-MM").alias("year_month"), "currency").agg(
        F.count(F.lit(1)).alias("credits"),
        F.approx_count_distinct("client_name", rsd).cast("double").alias("clients_estimate"),
    )
