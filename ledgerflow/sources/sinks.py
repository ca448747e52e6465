"""Writers for outputs: tables, CSV exports and published reports.

A table is a folder of versions. Every write makes a new version and, only once it is
complete, appends its name to the small ``current`` list beside the versions. A write
that fails or stops leaves the version before it in force, and readers never see half
a table. Old versions stay until the folder's owner removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "nullValue": "",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "mode": "FAILFAST",
}


def new_version(path: str) -> str:
    """An unused folder for the next version of the table at ``path``."""
    return f"{path.rstrip('/')}/{uuid.uuid4().hex}"


def save(df: DataFrame, folder: str, format: str = "parquet", partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to an unused folder; Parquet is returned read back."""
    w = df.write.format(format)
    if format == "csv":
        w = w.options(**CSV_WRITE_OPTIONS)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(folder)
    return df.sparkSession.read.parquet(folder) if format == "parquet" else df


def make_current(spark: SparkSession, path: str, version: str) -> None:
    """Put a complete version in force."""
    named = spark.range(1, numPartitions=1).select(F.lit(version).alias("version"), F.current_timestamp().alias("published_at"))
    named.write.mode("append").parquet(f"{path.rstrip('/')}/current")


def current_version(spark: SparkSession, path: str) -> str:
    """Folder of the version in force."""
    return spark.read.parquet(f"{path.rstrip('/')}/current").agg(F.max_by("version", "published_at")).first()[0]


def write_table(df: DataFrame, path: str, format: str = "parquet", partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as the new version of the table at ``path``; returns the version's folder."""
    version = new_version(path)
    save(df, version, format, partition_by)
    make_current(df.sparkSession, path, version)
    return version


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the new version of the table at ``path`` and return it read back."""
    return df.sparkSession.read.parquet(write_table(df, path))


def read_csv_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a CSV dataset written by ``write_table(format='csv')`` with its declared types."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def publish_reports(spark: SparkSession, reports: Sequence[tuple[str, str, DataFrame]], folder: str) -> DataFrame:
    """Write each (name, title, report) to ``folder/<name>`` with a ``title`` column.

    Returns one row per dataset written: its name, the rows it holds (read
    back from the written files) and its column names in order.
    """
    out = None
    for name, title, report in reports:
        written = save(report.withColumn("title", F.lit(title)), f"{folder}/{name}")
        row = written.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"),
            "rows",
            F.array(*[F.lit(c) for c in written.columns]).alias("columns"),
        )
        out = row if out is None else out.unionByName(row)
    return out
