"""The month-end pipeline as one lazily built chain of DataFrames.

``MonthEnd`` opens the input tables of one folder and exposes every
intermediate table as a property: statement lines, records, per-file
dialects, harmonised statements, the typed register, credits, fullness,
audit, ledger and monthly base. Nothing runs until an action is called on a
result; each property is built once per instance, so jobs that need several
tables share one plan.
"""

from __future__ import annotations

import hashlib
import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.materialize import reuse
from ledgerflow.operators import audit as audit_ops
from ledgerflow.operators import reconcile
from ledgerflow.operators import register as register_ops
from ledgerflow.operators import reports
from ledgerflow.operators import statements as st
from ledgerflow.operators import validation
from ledgerflow.sources.archives import archive_lines, loose_lines
from ledgerflow.sources.records import records_of, windowed_lines
from ledgerflow.sources.tables import Inputs, load_inputs


def output_root(spark: SparkSession) -> str:
    """The shared folder outputs go to: ``ledgerflow.output.dir``, else under ``spark.checkpoint.dir``."""
    conf = spark.conf
    explicit = conf.get("ledgerflow.output.dir", None)
    if explicit:
        return explicit.rstrip("/")
    ckpt = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not ckpt:
        jsc = spark.sparkContext._jsc
        opt = jsc.sc().getCheckpointDir()
        ckpt = opt.get() if opt.isDefined() else None
    if not ckpt:
        raise ValueError(
            "no output folder: set 'ledgerflow.output.dir' or 'spark.checkpoint.dir' to a shared folder"
        )
    return f"{ckpt.rstrip('/')}/ledgerflow-output"


def output_path(spark: SparkSession, folder: str, name: str) -> str:
    """``<root>/<input tag>/<name>``; the tag keeps runs over different inputs apart."""
    tag = hashlib.sha1(os.path.abspath(folder).encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{tag}/{name}"


class MonthEnd:
    """All intermediate tables of one month-end run over the inputs in ``folder``."""

    def __init__(
        self, spark: SparkSession, folder: str | None, bucket: str = "hour", inputs: Inputs | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.bucket = bucket
        self.inputs = inputs or load_inputs(spark, folder)
        self._cached: list[DataFrame] = []

    def path(self, name: str) -> str:
        if self.folder is None:
            raise ValueError("this pipeline has no input folder to name its outputs after")
        return output_path(self.spark, self.folder, name)

    def _keep(self, df: DataFrame) -> DataFrame:
        cached = reuse(df)
        self._cached.append(cached)
        return cached

    def release(self) -> None:
        """Drop the caches this pipeline took (a later use recomputes them)."""
        for df in self._cached:
            df.unpersist()
        self._cached.clear()

    # statement files -------------------------------------------------------
    @cached_property
    def archive_lines(self) -> DataFrame:
        return archive_lines(self.inputs.archives)

    @cached_property
    def loose_lines(self) -> DataFrame:
        return loose_lines(self.inputs.lines)

    @cached_property
    def lines(self) -> DataFrame:
        return self.archive_lines.unionByName(self.loose_lines)

    @cached_property
    def windowed_lines(self) -> DataFrame:
        # Read for records, for their blocks and for delimiters: unzipped once.
        return self._keep(windowed_lines(self.lines))

    @cached_property
    def records(self) -> DataFrame:
        # Read twice: once for each file's header, once for its data records.
        return self._keep(records_of(self.windowed_lines))

    @cached_property
    def delimiters(self) -> DataFrame:
        return st.file_delimiters(self.lines)

    @cached_property
    def headers(self) -> DataFrame:
        return st.file_headers(self.records, st.file_delimiters(self.windowed_lines))

    @cached_property
    def raw_statements(self) -> DataFrame:
        # Read by validation, typing and every statement query: computed once.
        # Parsing needs no count of data records, so only header records are grouped.
        first = self.records.filter(F.col("record_no") == st.HEADER_RECORD)
        return self._keep(st.raw_statements(self.records, st.file_headers(first, st.file_delimiters(self.windowed_lines))))

    @cached_property
    def statements_with_source(self) -> DataFrame:
        return st.cast_statements(self.raw_statements, keep_source=True)

    @cached_property
    def statements(self) -> DataFrame:
        return st.cast_statements(self.raw_statements)

    # validation ------------------------------------------------------------
    @cached_property
    def statement_errors(self) -> DataFrame:
        # Counted before the month-end may run, then written: checked once.
        return self._keep(validation.statement_validation_errors(self.raw_statements, self.inputs.currency_codes))

    @cached_property
    def register_errors(self) -> DataFrame:
        return self._keep(validation.register_validation_errors(self.inputs.register, self.inputs.currency_codes))

    # register --------------------------------------------------------------
    @cached_property
    def typed_register(self) -> DataFrame:
        # Lazy, so a query that needs a few columns scans only those.
        return register_ops.typed_register(self.inputs.register)

    @cached_property
    def shared_register(self) -> DataFrame:
        # Read by the credit match and again by the ledger: parsed once.
        return self._keep(self.typed_register)

    # reconciliation ----------------------------------------------------------
    @cached_property
    def credits(self) -> DataFrame:
        return reconcile.bank_credits(self.statements, self.bucket)

    @cached_property
    def fullness(self) -> DataFrame:
        return reconcile.register_fullness(self.credits, self.shared_register)

    @cached_property
    def fullness_with_amount(self) -> DataFrame:
        return reconcile.register_fullness(self.credits, self.shared_register, keep_credit=True)

    @cached_property
    def audit(self) -> DataFrame:
        return audit_ops.commission_audit(self.fullness, self.inputs.tariffs)

    # reports -------------------------------------------------------------------
    @cached_property
    def ledger(self) -> DataFrame:
        return reports.ledger_measures(self.shared_register, self.audit, self.inputs.tariffs, self.inputs.providers)

    @cached_property
    def base(self) -> DataFrame:
        totals = reports.entry_totals(self.shared_register, self.audit, self.inputs.tariffs, self.inputs.providers)
        return reports.monthly_base(totals)
