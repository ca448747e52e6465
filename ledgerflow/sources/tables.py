"""Readers for the input tables.

The inputs are Parquet tables in one folder, one file or directory per table:
``statement_archives`` (zipped deliveries), ``statement_lines`` (loose files,
one physical line per row), ``register_entries`` (the raw company register,
all text), and the fixed ``tariffs``, ``providers`` and ``currency_codes``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_NAMES = (
    "statement_archives",
    "statement_lines",
    "register_entries",
    "tariffs",
    "providers",
    "currency_codes",
)

REGISTER_TEXT_COLUMNS = (
    "account_name",
    "datetime",
    "transaction_id",
    "provider_id",
    "provider_name",
    "operation_type",
    "currency",
    "amount",
    "commission",
    "commentary",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class Inputs:
    """The six input tables of one month-end run."""

    archives: DataFrame
    lines: DataFrame
    register: DataFrame
    tariffs: DataFrame
    providers: DataFrame
    currency_codes: DataFrame


def spread(df: DataFrame, *keys: str, min_partitions: int | None = None) -> DataFrame:
    """Spread a table over at least ``min_partitions`` tasks when its scan gives fewer.

    A table stored as one file with one row group is read by a single task,
    and everything up to the first shuffle (unzipping, parsing, validation)
    would run there. Large tables arrive as many files and are left alone, so
    this adds a shuffle only where the input is too coarse to use the cluster.
    Rows are hashed on ``keys`` (a row identity), which needs no sort, unlike
    round-robin partitioning.
    """
    spark = df.sparkSession
    want = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want, *keys) if keys else df.repartition(want)


def load_inputs(spark: SparkSession, folder: str) -> Inputs:
    """Open every input table in ``folder`` (lazy: only footers are read)."""
    t = {name: read_table(spark, folder, name) for name in TABLE_NAMES}
    return Inputs(
        archives=spread(t["statement_archives"], "archive_id"),
        lines=spread(t["statement_lines"], "file_id", "line_no"),
        register=spread(t["register_entries"], "row_no"),
        tariffs=tariff_table(t["tariffs"]),
        providers=t["providers"],
        currency_codes=t["currency_codes"],
    )


def tariff_table(tariffs: DataFrame) -> DataFrame:
    """One fee schedule row per (bank, currency).

    Rows equal in (bank, currency) are promised to be copies, so keeping one
    of each is exact and makes every tariff lookup a many-to-one join.
    """
    return tariffs.select(
        "bank", "currency", "price_per_month", "min_deposit", "payout_price", "payin_price"
    ).dropDuplicates(["bank", "currency"])


def union_tariffs(*schedules: DataFrame) -> DataFrame:
    """Append several fee schedules into one table (duplicates are kept)."""
    out = schedules[0]
    for s in schedules[1:]:
        out = out.unionByName(s)
    return out
