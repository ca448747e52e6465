"""Ordered computations that stay parallel when one group is huge.

A plain ``Window.partitionBy(keys)`` sends every row of a group to one task.
One client, bank and currency may hold a large share of all statement rows,
and one delivered file may be very long, so the helpers here split each group
into ordered buckets, solve each bucket with an ordinary window, and carry the
little information that crosses bucket edges through a small per-bucket
summary. The summary is folded back in as sentinel rows placed at the bucket's
edges, so the big side is shuffled exactly once, like a plain window.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROLE = "__role"


def neighbour_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    order_names: Sequence[str],
    bucket: Sequence[Column],
    following: dict[str, str] | None = None,
    preceding: dict[str, str] | None = None,
) -> DataFrame:
    """Values of the next and the previous row of each group, in a total order.

    ``keys`` name the group (NULLs equal each other); ``order`` sorts rows inside
    a group and must be a total order (``order_names`` are the plain column names
    it reads). ``bucket`` is a coarsening of ``order``: rows of equal bucket are
    contiguous in the order, and sorting buckets by the bucket columns ascending
    gives the same sequence. ``following`` maps output column to source column
    for the next row, ``preceding`` the same for the previous row. Both are NULL
    where the group has no such row.
    """
    following = following or {}
    preceding = preceding or {}
    keys = list(keys)
    bcols = [f"__b{i}" for i in range(len(bucket))]
    rows = df.select("*", *[b.alias(n) for b, n in zip(bucket, bcols)])

    order_struct = F.struct(*[F.col(n) for n in order_names])
    aggs = []
    if following:
        aggs.append(F.min_by(F.struct(*[F.col(c) for c in following.values()]), order_struct).alias("__first"))
    if preceding:
        aggs.append(F.max_by(F.struct(*[F.col(c) for c in preceding.values()]), order_struct).alias("__last"))
    summary = rows.groupBy(*keys, *bcols).agg(*aggs)
    across = Window.partitionBy(*keys).orderBy(*[F.col(b).asc_nulls_last() for b in bcols])

    sentinels = []
    if following:
        tail = summary.select(
            *keys, *bcols, F.lead("__first").over(across).alias("__v"), F.lit(2).alias(_ROLE)
        )
        sentinels.append(
            tail.select(*keys, *bcols, _ROLE, *[F.col("__v")[c].alias(c) for c in following.values()])
        )
    if preceding:
        head = summary.select(
            *keys, *bcols, F.lag("__last").over(across).alias("__v"), F.lit(0).alias(_ROLE)
        )
        sentinels.append(
            head.select(*keys, *bcols, _ROLE, *[F.col("__v")[c].alias(c) for c in preceding.values()])
        )

    both = rows.withColumn(_ROLE, F.lit(1))
    for s in sentinels:
        both = both.unionByName(s, allowMissingColumns=True)
    within = Window.partitionBy(*keys, *bcols).orderBy(F.col(_ROLE), *order)
    out = both.select(
        "*",
        *[F.lead(F.col(src)).over(within).alias(name) for name, src in following.items()],
        *[F.lag(F.col(src)).over(within).alias(name) for name, src in preceding.items()],
    )
    return out.filter(F.col(_ROLE) == 1).drop(_ROLE, *bcols)


def next_marked(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Sequence[Column], mark: Column
) -> DataFrame:
    """The next marked row after each row of a group, however far away.

    ``mark`` is what to tell of a marked row, and NULL for the others. Adds ``marked``,
    the mark of the first marked row after this one, and ``is_next``, whether that row
    follows directly. ``order`` is ascending with NULLs last; ``keys`` and ``bucket``
    are as in ``neighbour_values``.
    """
    keys, bcols = list(keys), [f"__b{i}" for i in range(len(bucket))]
    rows = df.select("*", *[b.alias(n) for b, n in zip(bucket, bcols)], mark.alias("__mark"))
    rows = rows.withColumn("__marks", F.col("__mark").isNotNull())
    place = F.struct(*order)
    summary = rows.groupBy(*keys, *bcols).agg(
        F.min_by("__mark", F.when(F.col("__marks"), place)).alias("__first_mark"),
        F.min_by("__marks", place).alias("__first_marks"),
    )
    # Later rows come first in these windows, so each frame only grows.
    later = Window.partitionBy(*keys).orderBy(*[F.col(b).desc_nulls_first() for b in bcols])
    nearest = F.last("__first_mark", ignorenulls=True).over(later.rowsBetween(Window.unboundedPreceding, -1))
    edges = summary.select(
        *keys, *bcols, nearest.alias("__mark"), F.lag("__first_marks").over(later).alias("__marks"), F.lit(0).alias(_ROLE)
    )
    both = rows.withColumn(_ROLE, F.lit(1)).unionByName(edges, allowMissingColumns=True)
    within = Window.partitionBy(*keys, *bcols).orderBy(_ROLE, *[F.col(c).desc_nulls_first() for c in order])
    found = both.select(
        "*",
        F.last("__mark", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, -1)).alias("marked"),
        F.coalesce(F.lag("__marks").over(within), F.lit(False)).alias("is_next"),
    )
    return found.filter(F.col(_ROLE) == 1).drop(_ROLE, "__mark", "__marks", *bcols)


def next_known(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Sequence[Column], known: Column, moments: Sequence[int], value: Column
) -> DataFrame:
    """The next row of each group among the rows known at each of ``moments``.

    ``known`` is the first moment at which a row is known. Adds ``next_known``, an array with
    ``value`` of that next row for every moment, NULL where there is none. One window serves
    all moments, so keep their number small. ``order`` is ascending with NULLs last; ``keys``
    and ``bucket`` are as in ``neighbour_values``.
    """
    keys, bcols = list(keys), [f"__b{i}" for i in range(len(bucket))]
    values = [f"__v{i}" for i in range(len(moments))]
    rows = df.select("*", *[b.alias(n) for b, n in zip(bucket, bcols)], *[F.when(known <= m, value).alias(v) for m, v in zip(moments, values)])
    place = F.struct(*order)
    summary = rows.groupBy(*keys, *bcols).agg(*[F.min_by(v, F.when(F.col(v).isNotNull(), place)).alias(v) for v in values])
    # Later rows come first in these windows, so each frame only grows.
    later = Window.partitionBy(*keys).orderBy(*[F.col(b).desc_nulls_first() for b in bcols]).rowsBetween(Window.unboundedPreceding, -1)
    edges = summary.select(*keys, *bcols, *[F.last(v, ignorenulls=True).over(later).alias(v) for v in values], F.lit(0).alias(_ROLE))
    both = rows.withColumn(_ROLE, F.lit(1)).unionByName(edges, allowMissingColumns=True)
    within = Window.partitionBy(*keys, *bcols).orderBy(_ROLE, *[F.col(c).desc_nulls_first() for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    found = both.select("*", F.array(*[F.last(v, ignorenulls=True).over(within) for v in values]).alias("next_known"))
    return found.filter(F.col(_ROLE) == 1).drop(_ROLE, *bcols, *values)


def numbered_rows(df: DataFrame, order: Sequence[str], folder: str, out_col: str) -> DataFrame:
    """Number rows 1..n in a total ``order`` (ascending, NULLs last) without moving them to one task.

    The rows are stored below ``folder`` and then stored again in ranges of the order, so
    that counting and numbering see the same ranges even if a task runs twice. Only one
    count per range comes to the driver.
    """
    spark, target = df.sparkSession, f"{folder.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.parquet(f"{target}/rows")
    by = [F.col(c).asc_nulls_last() for c in order]
    ranges = spark.read.parquet(f"{target}/rows").repartitionByRange(*by).sortWithinPartitions(*by)
    # An id holds its task's number above 33 bits for the row's place in that task.
    ranges.withColumn("__place", F.monotonically_increasing_id()).write.parquet(f"{target}/ordered")
    placed = spark.read.parquet(f"{target}/ordered").withColumn("__range", F.shiftright("__place", 33))
    counts = sorted(placed.groupBy("__range").count().collect())
    before = accumulate((n for _, n in counts), initial=0)
    offsets = spark.createDataFrame([(r, b) for (r, _), b in zip(counts, before)], "__range bigint, __before bigint")
    place = F.col("__place") - F.shiftleft("__range", 33) + F.col("__before") + 1
    return placed.join(offsets, "__range").withColumn(out_col, place).drop("__range", "__place", "__before")
