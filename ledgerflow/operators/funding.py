"""Where the money of each payout came from: first in, first out, per client account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.register import counted_entries
from ledgerflow.operators.windows import numbered_rows

ACCOUNT = ("account_name", "currency")
_MONEY = "decimal(38,4)"


def _ends(typed: DataFrame) -> DataFrame:
    """Every entry that moved money, and how much its side of the account had moved by its end.

    The days of a side are added up first, so a busy account is no single task's work.
    """
    is_in = F.col("operation_type") == "income"
    amount, commission = (F.coalesce(c, F.lit(0)) for c in ("amount", "commission"))
    money = F.when(is_in, amount).otherwise(amount + commission).cast(_MONEY)
    moved = counted_entries(typed).select(*ACCOUNT, is_in.alias("is_in"), "datetime", "row_no", "provider_name", money.alias("money"))
    moved = moved.filter("money > 0").withColumn("day", F.to_date("datetime"))

    side = [*ACCOUNT, "is_in"]
    earlier = Window.partitionBy(*side).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moved.groupBy(*side, "day").agg(F.sum("money").alias("held"))
    days = days.select(*side, "day", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    upto = Window.partitionBy(*side, "day").orderBy("datetime", "row_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = (F.col("before") + F.sum("money").over(upto)).cast(_MONEY)
    return moved.join(days, [*side, "day"]).select(*side, "row_no", "provider_name", end.alias("end"))


def payout_funding_trace(typed: DataFrame, folder: str, block_rows: int = 1 << 16) -> DataFrame:
    """Which income entries paid for which outgoing ones, and with how much.

    On either side of an account the entries lie end to end in time order, as on two rulers
    side by side. Between two neighbouring marks, whichever ruler they are on, all money came
    from one entry and went to one entry: those whose ends are the next ones. Money out
    beyond all money in has no source (NULL).

    All marks are numbered below ``folder`` and cut into blocks of ``block_rows``, so the
    search for the next ends stays within a block; only what a block's edges need crosses them.
    """
    marks = numbered_rows(_ends(typed), [*ACCOUNT, "end", "is_in"], folder, "n").withColumn("block", F.floor(F.col("n") / block_rows))
    entry = F.struct("row_no", "provider_name")
    marks = marks.withColumn("source", F.when(F.col("is_in"), entry)).withColumn("use", F.when(~F.col("is_in"), entry))

    first = lambda c: F.min_by(c, F.when(F.col(c).isNotNull(), F.col("n"))).alias(c)
    blocks = marks.groupBy(*ACCOUNT, "block").agg(first("source"), first("use"), F.max("end").alias("end"))
    # Later rows come first in these windows, so each frame only grows.
    later_blocks = Window.partitionBy(*ACCOUNT).orderBy(F.desc("block"))
    later = later_blocks.rowsBetween(Window.unboundedPreceding, -1)
    edges = blocks.select(
        *ACCOUNT, "block", F.last("source", ignorenulls=True).over(later).alias("later_source"),
        F.last("use", ignorenulls=True).over(later).alias("later_use"), F.lead("end").over(later_blocks).alias("begin"))

    within = Window.partitionBy(*ACCOUNT, "block").orderBy(F.desc("n"))
    from_here = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def next_one(side: str) -> Column:
        return F.coalesce(F.last(side, ignorenulls=True).over(from_here), F.col(f"later_{side}")).alias(side)

    begin = F.coalesce(F.lead("end").over(within), F.col("begin"), F.lit(0))
    shared = marks.join(edges, [*ACCOUNT, "block"]).select(*ACCOUNT, next_one("source"), next_one("use"), (F.col("end") - begin).cast(_MONEY).alias("amount"))
    return shared.filter("use is not null and amount > 0").select(
        *ACCOUNT, F.col("use.row_no").alias("out_row_no"), F.col("source.row_no").alias("in_row_no"), "source.provider_name", "amount")
