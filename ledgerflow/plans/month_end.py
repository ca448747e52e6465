"""The month-end close: raw deliveries and register to written audit tables and reports.

Each stage writes its output and the next stage reads that written table, so
lineage is cut at every step: a lost executor recomputes at most one stage,
and the expensive statement parsing runs once however many outputs use it.
A run writes all its outputs into a folder of its own, which becomes the current
one when the last of them is complete. A run that fails or stops midway leaves the
outputs of the run before it in force.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import audit as audit_ops
from ledgerflow.operators import reconcile, reports, validation
from ledgerflow.operators.register import typed_register
from ledgerflow.operators.statements import cast_statements
from ledgerflow.plans.pipeline import MonthEnd
from ledgerflow.sources.sinks import make_current, new_version, publish_reports, save

def publish(spark: SparkSession, base: DataFrame, path: str) -> DataFrame:
    """Publish Report 1 and Report 2 from a monthly base under ``path``."""
    return publish_reports(
        spark,
        [
            ("Report 1", reports.REPORT1_TITLE, reports.turnover_report(base)),
            ("Report 2", reports.REPORT2_TITLE, reports.turnover_by_type_report(base)),
        ],
        path,
    )


def run_month_end(spark: SparkSession, folder: str, m: MonthEnd | None = None) -> DataFrame:
    """Run every stage, writing each output; returns Report 1 as published."""
    m = m or MonthEnd(spark, folder)
    run = new_version(m.path("month_end"))
    tariffs, providers = m.inputs.tariffs, m.inputs.providers

    statement_errors = save(m.statement_errors, f"{run}/statement_validation_errors")
    statements = save(cast_statements(m.raw_statements), f"{run}/statements")
    register_errors = save(m.register_errors, f"{run}/register_validation_errors")
    m.release()
    register = save(typed_register(m.inputs.register), f"{run}/register")
    # The written tables hold a row per row and per error, so the verdict needs no further checks.
    save(validation.counted_summary(spark, statements, statement_errors, register, register_errors), f"{run}/validation_summary")

    fullness = save(reconcile.register_fullness(reconcile.bank_credits(statements, m.bucket), register), f"{run}/register_fullness")
    audit = save(audit_ops.commission_audit(fullness, tariffs), f"{run}/commissions")
    base = save(reports.monthly_base(reports.entry_totals(register, audit, tariffs, providers)), f"{run}/monthly_base")
    publish(spark, base, f"{run}/reports")
    make_current(spark, m.path("month_end"), run)
    return spark.read.parquet(f"{run}/reports/Report 1").drop("title")


def run_month_end_strict(spark: SparkSession, folder: str, max_error_share: float = 0.05) -> DataFrame:
    """Validate first; raise ``ValidationError`` before any write if a table has too many errors.

    A table is accepted if its errors are at most ``max_error_share`` of its rows. The two
    verdict rows are the only data brought to the driver.
    """
    m = MonthEnd(spark, folder)
    rows = validation.counted_summary(spark, m.raw_statements, m.statement_errors, m.inputs.register, m.register_errors).collect()
    validation.require_accepted(rows, max_error_share)
    run_month_end(spark, folder, m)
    return spark.createDataFrame([(*r, True) for r in rows], f"{validation.SUMMARY_SCHEMA}, is_accepted boolean")
