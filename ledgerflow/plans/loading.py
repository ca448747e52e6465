"""Idempotent, resumable loading of statement sources into the statements table.

A source is one archive or one loose file. Each load writes the rows of all its
sources into one new partition of the table. A manifest beside the table then names
the load that each of those sources is now read from, so loading a source again
replaces its rows, even by none. A load that stops before its manifest entry was never
made: nothing reads its rows, and a resumed run loads its sources again. A source that
is re-delivered under a new id is a new source and keeps its own rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.statements import STATEMENT_COLUMNS
from ledgerflow.plans.pipeline import MonthEnd
from ledgerflow.sources.tables import Inputs

SOURCE_KEY = ("source", "source_id")


def manifest_path(table_path: str) -> str:
    return table_path.rstrip("/") + "_manifest"


def loaded_sources(m: MonthEnd, table_path: str) -> DataFrame:
    """The load that each loaded source is read from: (source, source_id, load, load_no)."""
    try:
        loads = m.spark.read.parquet(manifest_path(table_path))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return m.spark.createDataFrame([], "source string, source_id bigint, load string, load_no bigint")
    return loads.groupBy(*SOURCE_KEY).agg(F.max_by("load", "load_no").alias("load"), F.max("load_no").alias("load_no"))


def loaded_statements(m: MonthEnd, table_path: str) -> DataFrame:
    """The statements table: every loaded source's rows, once."""
    rows = m.spark.read.option("basePath", table_path).parquet(f"{table_path}/load=*")
    return rows.join(loaded_sources(m, table_path), [*SOURCE_KEY, "load"], "left_semi").select(*STATEMENT_COLUMNS)


def all_sources(m: MonthEnd) -> DataFrame:
    archives = m.inputs.archives.select(F.lit("archive").alias("source"), F.col("archive_id").alias("source_id"))
    loose = m.inputs.lines.select(F.lit("loose").alias("source"), F.col("file_id").alias("source_id")).distinct()
    return archives.unionByName(loose)


def _restricted(m: MonthEnd, sources: DataFrame) -> MonthEnd:
    """A pipeline over only the given sources (semi-joins on the source ids)."""
    a_ids = sources.filter(F.col("source") == "archive").select(F.col("source_id").alias("archive_id"))
    l_ids = sources.filter(F.col("source") == "loose").select(F.col("source_id").alias("file_id"))
    inputs = Inputs(
        archives=m.inputs.archives.join(a_ids, "archive_id", "left_semi"),
        lines=m.inputs.lines.join(l_ids, "file_id", "left_semi"),
        register=m.inputs.register,
        tariffs=m.inputs.tariffs,
        providers=m.inputs.providers,
        currency_codes=m.inputs.currency_codes,
    )
    return MonthEnd(m.spark, m.folder, m.bucket, inputs)


def load_statement_sources(
    m: MonthEnd,
    table_path: str,
    sources: Iterable[tuple[str, int]] | DataFrame | None = None,
    resume: bool = False,
) -> DataFrame:
    """Load ``sources`` (default: all) into the table at ``table_path``; return the table.

    With ``resume`` only sources missing from the manifest are loaded.
    """
    spark = m.spark
    if sources is None:
        chosen = all_sources(m)
    elif isinstance(sources, DataFrame):
        chosen = sources.select(*SOURCE_KEY)
    else:
        chosen = spark.createDataFrame(list(sources), "source string, source_id bigint")
    if resume:
        chosen = chosen.join(loaded_sources(m, table_path), list(SOURCE_KEY), "left_anti")
    chosen = chosen.distinct()

    number = (loaded_sources(m, table_path).agg(F.max("load_no")).first()[0] or 0) + 1
    load = f"load-{uuid.uuid4().hex}"
    part = _restricted(m, chosen)
    part.statements_with_source.select(*SOURCE_KEY, *STATEMENT_COLUMNS).write.parquet(f"{table_path}/load={load}")
    part.release()
    entries = chosen.select(*SOURCE_KEY, F.lit(load).alias("load"), F.lit(number).cast("bigint").alias("load_no"))
    entries.write.mode("append").parquet(manifest_path(table_path))
    return loaded_statements(m, table_path)
