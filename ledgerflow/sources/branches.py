"""Register exports of branch offices: CSV files, delivered one physical line per row.

The files are always comma-separated and name their columns in a header, in any order.
Records are rebuilt like those of statement files, so a very long file is read by many
tasks; all values stay text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.parsing import csv_fields
from ledgerflow.sources.archives import loose_lines
from ledgerflow.sources.records import file_records
from ledgerflow.sources.tables import REGISTER_TEXT_COLUMNS


def branch_entries(exports: DataFrame) -> DataFrame:
    """Register entries of every export: ``file_id``, ``record_no`` and the register's text columns.

    Blank records are skipped and the first other one is the header. An empty cell and a
    column that the header lacks are NULL.
    """
    lines = exports.select(
        "file_id", F.col("file_name").alias("member_name"), F.lit(None).alias("received_at"), "line_no", "text"
    )
    records = file_records(loose_lines(lines), separators=",").filter(F.col("text").rlike(r"\S"))
    records = records.select(F.col("source_id").alias("file_id"), "record_no", "text")
    headers = records.groupBy("file_id").agg(
        F.min("record_no").alias("__header_no"), csv_fields(F.min_by("text", "record_no"), F.lit(",")).alias("__header")
    )
    entries = records.join(headers, "file_id").filter(F.col("record_no") > F.col("__header_no"))
    entries = entries.withColumn("__fields", csv_fields("text", F.lit(",")))

    def cell(name: str):
        place = F.array_position("__header", name).cast("int")
        value = F.get("__fields", F.when(place > 0, place - 1))
        return F.when(value != "", value).alias(name)

    return entries.select("file_id", "record_no", *[cell(name) for name in REGISTER_TEXT_COLUMNS])
