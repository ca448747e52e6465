"""Exact duplicates by deterministic block naming.

Texts are compared without white space. Each is cut into blocks of fixed size.
The distinct blocks are sorted and take integers as names, then pairs of adjacent
names are named in the same way, again and again, until one integer is left of
every text. Equal integers mean equal texts: no step relies on a hash being free of
collisions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import cut, identified, join_results, keep_rows, row_key

#: Bytes of a block.
BLOCK_BYTES = 4096


def without_white_space(text: str = "text") -> Column:
    """The text without its ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), " \t\n\x0b\x0c\r", "")


def _named(parts: DataFrame) -> DataFrame:
    """``parts`` with ``name``, an integer for its ``part``, in place of it.

    The distinct parts are dealt out by hash and sorted, so a name is a partition
    together with a rank. It is written at once, since later runs may deal them
    out to other partitions.
    """
    names = (
        parts.select("part").distinct().sortWithinPartitions("part")
        .select("part", F.monotonically_increasing_id().alias("name"))
    )
    return cut(parts.join(names, "part").drop("part"))


def text_identities(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id``, ``row_key``, ``n_chars`` and an ``identity``, equal exactly for texts equal without white space.

    Repeats of a row have one row here.
    """
    block = F.lit(block_bytes)
    content = F.encode(without_white_space(), "utf-8")
    last = F.greatest(F.lit(0), F.floor((F.length("content") - 1) / block)).cast("int")
    parts = (
        identified(documents)
        .select("doc_id", "row_key", F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("n_chars"), content.alias("content"))
        .select("doc_id", "row_key", "n_chars", last.alias("last"), F.posexplode(
            F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(F.col("content"), i * block + 1, block))
        ).alias("place", "part"))
    )
    done, level = [], 0
    while True:
        named = _named(parts)
        done.append(named.where("last = 0").select("doc_id", "row_key", "n_chars", F.struct(F.lit(level).alias("level"), "name").alias("identity")))
        rest = named.where("last > 0")
        if rest.isEmpty():
            return reduce(DataFrame.union, done).distinct()
        level += 1
        parts = (
            rest.groupBy("doc_id", "row_key", "n_chars", "last", F.floor(F.col("place") / 2).cast("int").alias("place"))
            .agg(
                F.struct(
                    F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("first"),
                    F.max(F.when(F.col("place") % 2 == 1, F.col("name"))).alias("second"),
                ).alias("part")
            )
            .withColumn("last", F.floor(F.col("last") / 2).cast("int"))
        )


def exact_duplicates(documents: DataFrame, further: dict[str, Column] | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The group of every document and the row that stays of it.

    Takes ``doc_id`` and ``text``. Returns a row per input row: ``doc_id``,
    ``row_key``, ``keep_id`` (id of the row that stays: the longest original text,
    then the smallest id, nulls last), ``group_size`` (rows), ``kept``, and the
    columns of ``further``, computed from the input row. Empty, blank and null texts
    are equal to each other. Of rows repeated whole one is kept. Other columns are
    ignored; an empty table gives no rows.
    """
    repeats = Window.partitionBy("row_key", "doc_id").orderBy("row_key")
    rows = documents.select("doc_id", row_key(), *(c.alias(n) for n, c in (further or {}).items()))
    rows = join_results(rows, text_identities(documents, block_bytes)).withColumn("repeat", F.row_number().over(repeats))
    order = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "row_key")
    groups = rows.groupBy("identity").agg(F.min(order).alias("keep"), F.count("*").alias("group_size"))
    stays = F.col("doc_id").eqNullSafe(F.col("keep.doc_id")) & (F.col("row_key") == F.col("keep.row_key")) & (F.col("repeat") == 1)
    return rows.join(groups, "identity").select(
        "doc_id", "row_key", F.col("keep.doc_id").alias("keep_id"), "group_size", stays.alias("kept"), *(further or {})
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """The given rows, all columns as they were, with one row of each group of equal texts."""
    return keep_rows(documents, exact_duplicates(documents).where("kept"))
