"""Physical plan checks: Python only in the unzip, small tables broadcast, scans pruned."""

from __future__ import annotations

import re

from ledgerflow.operators import statements
from ledgerflow.plans.pipeline import MonthEnd
from ledgerflow.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_the_unzip_runs_python(spark, sf001):
    m = MonthEnd(spark, sf001)
    plan = _plan(jobs.turnover_report(spark, sf001)) + _plan(m.raw_statements) + _plan(m.records)
    assert "BatchEvalPython" not in plan
    assert "ArrowEvalPython" not in plan
    assert "MapInArrow" in _plan(m.archive_lines)


def test_fee_schedule_is_broadcast(spark, sf001):
    plan = _plan(MonthEnd(spark, sf001).audit)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_register_scan_is_pruned(spark, sf001):
    # Cached data is matched by plan; without a cache the scan itself must be pruned.
    spark.catalog.clearCache()
    plan = _plan(jobs.account_suffix_mismatch(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "register_entries" in line][0]
    assert "commentary" not in scan and "amount" not in scan


def test_fee_carry_uses_one_bucketed_window(spark, sf001):
    # One window over the movements themselves, one over the small per-bucket summary.
    plan = _plan(jobs.next_movement(spark, sf001))
    assert plan.count("Window [lead(debit") == 1
    assert plan.count("Window [lead(__first") == 1


def test_rows_that_pass_get_no_list_of_failures(spark, sf001):
    # Passing rows are filtered out first; the few others need no interpreted function over their list.
    plan = _plan(MonthEnd(spark, sf001).register_errors)
    assert "Generate explode" in plan and "lambdafunction" not in plan


def test_pairing_reads_the_register_once(spark, sf001):
    spark.catalog.clearCache()
    plan = _plan(jobs.two_sided_reconciliation(spark, sf001)).split("== Initial Plan ==")[-1]
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "register_entries" in line]
    assert len(scans) == 1


def test_record_parsing_is_small_enough_to_be_compiled(spark, sf001):
    """The JVM only interprets methods of more than 8000 bytes, which is many times slower."""
    m = MonthEnd(spark, sf001)
    records = spark.createDataFrame(m.records.limit(5).collect(), m.records.schema)
    headers = spark.createDataFrame([], m.headers.schema)
    raw = statements.raw_statements(records, headers.hint("broadcast"))
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        code = spark._jvm.PythonSQLUtils.explainString(raw._jdf.queryExecution(), "codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) < 8000
