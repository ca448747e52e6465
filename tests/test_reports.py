"""Report laws and the whole-run jobs: writes, round trips, the strict gate, reloads."""

from __future__ import annotations

from dataclasses import replace
import os
import tempfile
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import reports, validation
from ledgerflow.operators.audit import commission_audit
from ledgerflow.operators.reconcile import register_fullness
from ledgerflow.plans import jobs
from ledgerflow.plans import loading
from ledgerflow.plans.loading import load_statement_sources
from ledgerflow.sources.sinks import current_version, write_table
from ledgerflow.plans.pipeline import MonthEnd


@pytest.fixture(scope="module")
def m(spark, sf001):
    return MonthEnd(spark, sf001)


def _by(df, keys, value):
    return {tuple(r[k] for k in keys): r[value] for r in df.collect()}


def test_ledger_measure_identities(m):
    bad = m.ledger.filter(
        ~F.coalesce(F.col("income") == F.col("income_operations") + F.col("income_commissions"), F.col("income").isNull())
        | ~F.coalesce(F.col("outcome") == F.col("outcome_operations") + F.col("outcome_commissions"), F.col("outcome").isNull())
    )
    assert bad.count() == 0
    assert m.ledger.select("row_no").distinct().count() == m.typed_register.count()


def test_corrected_report_two_reconciles_with_report_one(m):
    r1 = reports.turnover_report(m.base).collect()
    r2 = defaultdict(dict)
    for r in reports.corrected_turnover_by_type(m.base).collect():
        r2[(r.year_month, r.currency)][r.type] = r.amount
    assert len(r2) == len(r1)
    for r in r1:
        t = r2[(r.year_month, r.currency)]
        assert t["income_operations"] + t["income_commissions"] + t["income_service_customers"] == r.income
        assert t["outcome_operations"] + t["outcome_commissions"] + t["outcome_service_banks"] == r.outcome
        assert r.balance == r.income - r.outcome


def test_report_two_and_gaps(m):
    r2 = reports.turnover_by_type_report(m.base)
    assert r2.groupBy("year_month", "currency").count().filter("count != 5").count() == 0
    sums = defaultdict(Decimal)
    for r in r2.collect():
        side = "in" if r.type.startswith("income") else "out"
        sums[(r.year_month, r.currency, side)] += r.amount
    gaps = {(r.year_month, r.currency): r for r in reports.report_reconciliation(m.base).collect()}
    for r in reports.turnover_report(m.base).collect():
        g = gaps[(r.year_month, r.currency)]
        assert g.income_gap == r.income - sums[(r.year_month, r.currency, "in")]
        assert g.outcome_gap == r.outcome - sums[(r.year_month, r.currency, "out")]


def test_numbered_report_order(spark, sf001):
    got = jobs.numbered_turnover_by_type(spark, sf001).orderBy("row_number").collect()
    keys = [(r.year_month, r.currency, r.type) for r in got]
    assert [r.row_number for r in got] == list(range(1, len(got) + 1))
    assert keys == sorted(keys)


def test_missing_service_fees(spark, sf001, m):
    company = m.inputs.providers.filter("kind = 'company'").first().provider_name
    base = m.base.collect()
    pairs = {(r.year_month, r.currency) for r in base}
    charged = {(r.year_month, r.currency) for r in base if r.provider_name == company}
    got = {(r.year_month, r.currency) for r in jobs.missing_service_fees(spark, sf001).collect()}
    assert got == pairs - charged


def test_client_turnover_sums_ledger(spark, sf001, m):
    exp = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for r in m.ledger.collect():
        if r.year_month is None or r.currency is None:
            continue
        e = exp[(r.client, r.year_month, r.currency)]
        e[0] += r.income or 0
        e[1] += r.outcome or 0
    got = {(r.client, r.year_month, r.currency): [r.income, r.outcome] for r in jobs.client_turnover(spark, sf001).collect()}
    assert got == dict(exp)


def test_quantiles_rank_error(spark, sf001, m):
    values = defaultdict(list)
    for r in m.audit.filter(F.col("commission_variance").isNotNull()).collect():
        values[(r.provider_name, r.currency)].append(float(r.commission_variance))
    for r in jobs.approx_commission_variance_quantiles(spark, sf001).collect():
        v = sorted(values[(r.provider_name, r.currency)])
        assert r.n == len(v)
        for q, got in ((0.5, r.p50), (0.99, r.p99)):
            lo = sum(1 for x in v if x < got)
            hi = sum(1 for x in v if x <= got)
            target = q * len(v)
            assert lo - 0.01 * len(v) - 1 <= target <= hi + 0.01 * len(v) + 1


def test_statement_csv_round_trip(spark, sf001, m):
    got = jobs.statement_csv_export(spark, sf001)
    cols = got.columns
    def text_as_null(df):
        # '' and NULL text may read back alike, so both sides map '' to NULL.
        return df.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if dict(df.dtypes)[c] == "string" else F.col(c) for c in cols])
    assert Counter(tuple(r) for r in text_as_null(got).collect()) == Counter(tuple(r) for r in text_as_null(m.statements.select(*cols)).collect())


def test_publish_reports(spark, sf001, m):
    got = {r.report: (r.rows, list(r.columns)) for r in jobs.publish_reports(spark, sf001).collect()}
    assert got["Report 1"] == (reports.turnover_report(m.base).count(), ["year_month", "currency", "income", "outcome", "balance", "title"])
    assert got["Report 2"] == (reports.turnover_by_type_report(m.base).count(), ["year_month", "currency", "type", "amount", "title"])


def test_month_end_close_rerun_is_stable(spark, sf001, m):
    first = Counter(tuple(r) for r in jobs.month_end_close(spark, sf001).collect())
    again = Counter(tuple(r) for r in jobs.month_end_close(spark, sf001).collect())
    expected = Counter(tuple(r) for r in reports.turnover_report(m.base).collect())
    assert first == again == expected
    run = current_version(spark, m.path("month_end"))
    for name, table in (("statements", m.statements), ("register", m.typed_register), ("register_fullness", m.fullness),
                        ("commissions", m.audit), ("monthly_base", m.base), ("reports/Report 1", reports.turnover_report(m.base))):
        assert spark.read.parquet(f"{run}/{name}").count() == table.count()


def test_month_end_close_that_stops_leaves_the_run_before_it(spark, sf001, m, monkeypatch):
    jobs.month_end_close(spark, sf001)
    before = current_version(spark, m.path("month_end"))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(reports, "monthly_base", stop)
        with pytest.raises(KeyboardInterrupt):
            jobs.month_end_close(spark, sf001)
    assert current_version(spark, m.path("month_end")) == before
    assert spark.read.parquet(f"{before}/reports/Report 1").count() > 0
    assert jobs.month_end_close(spark, sf001).count() > 0
    assert current_version(spark, m.path("month_end")) != before


def test_failed_write_keeps_the_table_before_it(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "table")
    write_table(spark.range(3), path)
    with pytest.raises(Exception, match="made to fail"):
        write_table(spark.range(5).select(F.when(F.col("id") > 3, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).alias("id")), path)
    assert spark.read.parquet(current_version(spark, path)).count() == 3


def test_strict_gate_refuses_invalid_input_and_writes_nothing(spark, sf001, m):
    before = {path for path, *_ in os.walk(m.path("month_end"))}
    with pytest.raises(validation.ValidationError, match="Merging and Validating Banks' Records: [0-9]+ errors; Register Validation: [0-9]+ errors"):
        jobs.strict_validation_gate(spark, sf001, max_error_share=0)
    assert before == {path for path, *_ in os.walk(m.path("month_end"))}


def test_strict_gate_runs_the_month_end_on_accepted_input(spark, sf001, m):
    expected = validation.validation_summary(m.raw_statements, m.inputs.register, m.inputs.currency_codes).collect()
    before = current_version(spark, m.path("month_end")) if os.path.exists(m.path("month_end")) else None
    found = jobs.strict_validation_gate(spark, sf001, max_error_share=1).collect()
    assert [tuple(r) for r in found] == [(*r, True) for r in expected]
    run = current_version(spark, m.path("month_end"))
    assert run != before and spark.read.parquet(f"{run}/reports/Report 1").count() > 0
    # The verdict from the written tables is that of a pass of its own.
    assert sorted(spark.read.parquet(f"{run}/validation_summary").collect()) == sorted(expected)


def test_strict_gate_checks_each_table_once(spark, sf001, monkeypatch):
    """The verdict, the error tables and the written summary come from one pass of checks."""
    checked = []
    for name in ("statement_checks", "register_checks"):
        checks = getattr(validation, name)
        monkeypatch.setattr(validation, name, lambda df, name=name, checks=checks: checked.append(name) or checks(df))
    jobs.strict_validation_gate(spark, sf001, max_error_share=1)
    assert sorted(checked) == ["register_checks", "statement_checks"]


def test_one_id_on_a_third_of_the_register(spark, sf001, m):
    """Made-up register in which every third entry has the same transaction id."""
    same = F.when(F.col("row_no") % 3 == 0, "T").otherwise(F.col("transaction_id"))
    register = m.typed_register.withColumn("transaction_id", same).cache()
    audit = commission_audit(register_fullness(m.credits, register), m.inputs.tariffs).cache()
    assert audit.filter("transaction_id_register = 'T'").count() > 20
    tables = register, audit, m.inputs.tariffs, m.inputs.providers
    expected = reports.monthly_base(reports.ledger_measures(*tables)).collect()
    totals = reports.entry_totals(*tables)
    assert Counter(reports.monthly_base(totals).collect()) == Counter(expected)
    assert totals.count() == register.count()


def test_idempotent_load_subset_then_all(spark, sf001, m):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "statements")
    some = [("archive", r.archive_id) for r in m.inputs.archives.select("archive_id").limit(2).collect()]
    load_statement_sources(m, path, some)
    load_statement_sources(m, path, some)
    load_statement_sources(m, path, resume=True)
    got = load_statement_sources(m, path, resume=True)
    cols = got.columns
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in m.statements.select(*cols).collect())


def test_reload_without_rows_replaces_and_a_stopped_load_counts_for_nothing(spark, sf001, m, monkeypatch):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "statements")
    one, other = (r.file_id for r in m.inputs.lines.filter("line_no = 8").select("file_id").distinct().orderBy("file_id").limit(2).collect())
    all_rows = load_statement_sources(m, path, [("loose", one), ("loose", other)]).count()
    # The same delivery again, now with its preamble and header only.
    emptied = MonthEnd(spark, sf001, inputs=replace(m.inputs, lines=m.inputs.lines.filter("line_no <= 6")))
    left = load_statement_sources(emptied, path, [("loose", one)]).count()
    assert 0 < left < all_rows

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(loading, "manifest_path", lambda table: stop() if os.path.exists(table + "_stop") else table + "_manifest")
        open(path + "_stop", "w").close()
        with pytest.raises(KeyboardInterrupt):
            load_statement_sources(m, path, [("loose", one)])
    assert loading.loaded_statements(m, path).count() == left
    assert load_statement_sources(m, path, [("loose", one)]).count() == all_rows
