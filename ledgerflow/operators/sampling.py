"""The auditors' monetary-unit sample: every unit of money has the same chance to be drawn."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def audit_money_sample(typed: DataFrame, n: int = 500, start: float = 0.5, block_rows: int = 1 << 16) -> DataFrame:
    """Register entries that hold one of ``n`` evenly spaced points of their currency's money.

    Per currency the amounts above 0 lie end to end in ``row_no`` order, and point k lies at
    ``(k + start) * total / n``. An entry holds the points from its beginning, included, to
    its end, excluded; ``hits`` is their number. All places are whole numbers of the smallest
    unit, so none is rounded. Amounts are added up in blocks of ``row_no`` first, so no
    currency has to pass through one task.
    """
    units = (F.col("amount") * 10_000).cast(_WHOLE)
    money = typed.filter(F.col("currency").isNotNull() & (F.col("amount") > 0)).select(
        "row_no", "currency", "amount", units.alias("units"), F.floor(F.col("row_no") / block_rows).alias("block"))
    currency = Window.partitionBy("currency")
    earlier = currency.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = money.groupBy("currency", "block").agg(F.sum("units").alias("held"))
    blocks = blocks.select(
        "currency", "block", F.sum("held").over(currency).alias("total"), F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    upto = Window.partitionBy("currency", "block").orderBy("row_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = money.join(blocks, ["currency", "block"]).withColumn("end", (F.col("before") + F.sum("units").over(upto)).cast(_WHOLE))

    part, scale = Decimal(str(start)).as_integer_ratio()
    whole = lambda value: F.lit(Decimal(value)).cast("decimal(19,0)")
    space = (F.col("total").cast("decimal(28,0)") * whole(scale)).cast(_WHOLE)

    def points_before(place: Column) -> Column:
        """Points before ``place``: place * n / total - start, rounded up."""
        ahead = (place.cast("decimal(28,0)") * whole(n * scale)).cast(_WHOLE) - (F.col("total").cast("decimal(28,0)") * whole(part)).cast(_WHOLE)
        return F.call_function("div", ahead + space - 1, space)

    hits = points_before(F.col("end")) - points_before(F.col("end") - F.col("units"))
    return placed.withColumn("hits", hits.cast("bigint")).filter("hits > 0").select("row_no", "currency", "amount", "hits")
