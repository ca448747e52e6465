"""One job per published query: ``job(spark, folder) -> DataFrame``.

``folder`` holds the input tables. Jobs whose purpose includes writing an
output write it under ``output_path(spark, folder, name)`` (a shared folder
taken from the session) and return the written table read back, so what a
caller sees is what was stored. The other jobs are lazy: they return a
DataFrame and run nothing until an action is called on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import audit as audit_ops
from ledgerflow.operators import drafts, estimates, fees, funding, matching, reconcile, reports, restatements, sampling, validation
from ledgerflow.operators import register as register_ops
from ledgerflow.operators import statements as st
from ledgerflow.operators.windows import numbered_rows
from ledgerflow.plans.pipeline import MonthEnd
from ledgerflow.sources.branches import branch_entries
from ledgerflow.sources.sinks import make_current, new_version, replace_table, save, write_table
from ledgerflow.sources.tables import read_table

# Files and records ---------------------------------------------------------


def archive_file_records(spark: SparkSession, folder: str) -> DataFrame:
    """CSV records of every member of every statement archive."""
    m = MonthEnd(spark, folder)
    from ledgerflow.sources.records import file_records

    return file_records(m.archive_lines).select(
        F.col("source_id").alias("archive_id"), "member", "record_no", "text"
    )


def loose_file_records(spark: SparkSession, folder: str) -> DataFrame:
    """CSV records of every loose statement file, rebuilt from its lines."""
    m = MonthEnd(spark, folder)
    from ledgerflow.sources.records import file_records

    return file_records(m.loose_lines).select(
        F.col("source_id").alias("file_id"),
        F.col("member").alias("member_name"),
        "record_no",
        "first_line_no",
        "text",
    )


def file_delimiters(spark: SparkSession, folder: str) -> DataFrame:
    """Each statement file's delimiter from its comma and semicolon counts."""
    return MonthEnd(spark, folder).delimiters.select(
        "source", "source_id", "member", "commas", "semicolons", "delimiter"
    )


def file_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Each statement file's header, amount layout and description column."""
    return MonthEnd(spark, folder).headers


def unreadable_files(spark: SparkSession, folder: str) -> DataFrame:
    """Statement files that cannot be consolidated, with the reason."""
    return st.unreadable_files(MonthEnd(spark, folder).headers)


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Statement files delivered again with identical text."""
    return st.redelivered_files(MonthEnd(spark, folder).lines)


# Statements ------------------------------------------------------------------


def _write_statements(m: MonthEnd) -> DataFrame:
    errors = validation.statement_validation_errors(m.raw_statements, m.inputs.currency_codes)
    write_table(errors, m.path("statement_validation_errors"))
    return replace_table(m.statements, m.path("statements"))


def consolidate_statements(spark: SparkSession, folder: str) -> DataFrame:
    """All delivered statements typed into one table; errors and table written."""
    return _write_statements(MonthEnd(spark, folder))


def statement_validation_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Every failed field check of the consolidated statements."""
    m = MonthEnd(spark, folder)
    return validation.statement_validation_errors(m.raw_statements, m.inputs.currency_codes)


def repeated_statement_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Statement movements that occur more than once."""
    return st.repeated_statement_rows(MonthEnd(spark, folder).statements)


def client_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Client names spelled differently by case or blanks."""
    return st.client_name_variants(MonthEnd(spark, folder).statements)


def late_statement_rows(spark: SparkSession, folder: str, grace_days: int = 5) -> DataFrame:
    """Movements delivered after their month was due to close."""
    return st.late_statement_rows(MonthEnd(spark, folder).statements_with_source, grace_days)


def statement_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Statements written as one CSV dataset, read back with their types."""
    from ledgerflow.plans.exports import export_statements_csv

    m = MonthEnd(spark, folder)
    return export_statements_csv(spark, m.statements, m.path("statements_csv"))


# Register --------------------------------------------------------------------


def _write_register(m: MonthEnd) -> DataFrame:
    errors = validation.register_validation_errors(m.inputs.register, m.inputs.currency_codes)
    write_table(errors, m.path("register_validation_errors"))
    return replace_table(m.typed_register, m.path("register"))


def typed_register(spark: SparkSession, folder: str) -> DataFrame:
    """The typed register; errors and table written."""
    return _write_register(MonthEnd(spark, folder))


def register_validation_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Every failed field check of the raw register."""
    m = MonthEnd(spark, folder)
    return validation.register_validation_errors(m.inputs.register, m.inputs.currency_codes)


def account_suffix_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Register entries whose account does not end in their currency."""
    return register_ops.account_suffix_mismatch(MonthEnd(spark, folder).typed_register)


def duplicate_register_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Register transaction ids held by more than one entry."""
    return register_ops.duplicate_register_ids(MonthEnd(spark, folder).typed_register)


def client_commission_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Commission charged on client payouts against the company's own rate."""
    m = MonthEnd(spark, folder)
    return register_ops.client_commission_audit(m.typed_register, m.inputs.tariffs, m.inputs.providers)


def client_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Money owed to each client account at the end of every active month."""
    return register_ops.client_balances(MonthEnd(spark, folder).typed_register)


def branch_register_load(spark: SparkSession, folder: str) -> DataFrame:
    """The branch offices' register exports as one typed register in source order; errors and table written."""
    m = MonthEnd(spark, folder)
    entries = branch_entries(read_table(spark, folder, "register_exports"))
    raw = numbered_rows(entries, ("file_id", "record_no"), m.path("branch_entries"), "row_no")
    write_table(validation.register_validation_errors(raw, m.inputs.currency_codes), m.path("branch_validation_errors"))
    typed = register_ops.typed_register(raw, extra=["file_id"])
    return replace_table(typed.select("row_no", "file_id", *register_ops.TYPED_REGISTER_COLUMNS[1:]), m.path("branch_register"))


def audit_money_sample(spark: SparkSession, folder: str, n: int = 500, start: float = 0.5) -> DataFrame:
    """The auditors' monetary-unit sample of the register."""
    return sampling.audit_money_sample(MonthEnd(spark, folder).typed_register, n, start)


def payout_funding_trace(spark: SparkSession, folder: str) -> DataFrame:
    """The top-ups that paid for every payout and fee, first in, first out."""
    m = MonthEnd(spark, folder)
    return funding.payout_funding_trace(m.typed_register, m.path("payout_funding"))


def account_fee_arrears(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly account fees that clients still owe."""
    m = MonthEnd(spark, folder)
    terms = fees.tariff_terms(m.inputs.tariffs, read_table(spark, folder, "tariff_revisions"))
    return fees.account_fee_arrears(m.typed_register, m.inputs.providers, terms)


def register_without_statement_files(spark: SparkSession, folder: str) -> DataFrame:
    """Banks and months with register income but no delivered statement file."""
    m = MonthEnd(spark, folder)
    branches = branch_entries(read_table(spark, folder, "register_exports")).withColumnRenamed("record_no", "row_no")
    columns = ["provider_name", "datetime", "operation_type"]
    income = m.typed_register.select(*columns).unionByName(register_ops.typed_register(branches).select(*columns))
    return register_ops.income_without_statements(income, m.statements, m.inputs.providers)


# Validation ------------------------------------------------------------------


def validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One verdict per validated table."""
    m = MonthEnd(spark, folder)
    return validation.validation_summary(m.raw_statements, m.inputs.register, m.inputs.currency_codes)


def validation_error_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Validation failures per table and field."""
    m = MonthEnd(spark, folder)
    return validation.validation_error_counts(
        validation.statement_validation_errors(m.raw_statements, m.inputs.currency_codes),
        validation.register_validation_errors(m.inputs.register, m.inputs.currency_codes),
    )


# Fee carry and credits ---------------------------------------------------------


def next_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Next debit and commission in each movement's group."""
    m = MonthEnd(spark, folder)
    return reconcile.next_movement(m.statements, m.bucket)


def carried_commissions(spark: SparkSession, folder: str) -> DataFrame:
    """Statement rows with the transfer fee carried onto the credit before it."""
    m = MonthEnd(spark, folder)
    return reconcile.carried_commissions(m.statements, m.bucket)


def bank_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Statement credits with their carried fees."""
    return MonthEnd(spark, folder).credits


def uncarried_debit_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Bank debits whose fee was never carried onto a credit."""
    m = MonthEnd(spark, folder)
    return reconcile.uncarried_debit_fees(m.statements, m.bucket)


def fee_carry_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Credits that compete for one debit's fee."""
    m = MonthEnd(spark, folder)
    return fees.fee_carry_conflicts(m.statements, m.bucket)


def bank_charges_by_tariff_period(spark: SparkSession, folder: str) -> DataFrame:
    """Bank charges on credits under each of the banks' terms."""
    m = MonthEnd(spark, folder)
    return fees.bank_charges_by_tariff_period(m.credits, m.inputs.tariffs, read_table(spark, folder, "tariff_revisions"))


# Reconciliation ------------------------------------------------------------------


def two_sided_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Bank credits and register income paired one to one, with what is left over on either side."""
    m = MonthEnd(spark, folder)
    return matching.two_sided_reconciliation(m.credits, m.typed_register)


def unbooked_credit_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Why each unbooked bank credit found no register entry."""
    m = MonthEnd(spark, folder)
    return matching.unbooked_credit_causes(m.credits, m.typed_register)


def draft_register_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Drafted register entries for credits that were never booked; they and the credits set aside are written."""
    m = MonthEnd(spark, folder)
    credits = drafts.never_booked_credits(m.statements, m.typed_register, m.bucket)
    judged = save(drafts.judged_drafts(credits, m.typed_register, m.inputs.providers, m.inputs.currency_codes), new_version(m.path("judged_drafts")))
    left_out = judged.filter("set_aside is not null").select("member", "record_no", "datetime", "provider_name", "currency", "amount", "set_aside")
    write_table(left_out, m.path("credits_set_aside"))
    return replace_table(judged.filter("set_aside is null").drop("set_aside"), m.path("draft_register_entries"))


def register_fullness(spark: SparkSession, folder: str) -> DataFrame:
    """Each bank credit with its register matches; table written."""
    m = MonthEnd(spark, folder)
    return replace_table(m.fullness, m.path("register_fullness"))


def register_fullness_with_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Register fullness keeping each credit's amount."""
    return MonthEnd(spark, folder).fullness_with_amount.select(
        "member", "record_no", "register_row_no", "credit", "is_present_in_register"
    )


def credit_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many register entries match each bank credit."""
    m = MonthEnd(spark, folder)
    return reconcile.credit_match_counts(m.credits, m.typed_register)


def fullness_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every bank credit is in the register, and how many are not."""
    return reconcile.fullness_verdict(MonthEnd(spark, folder).fullness)


def monthly_match_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of bank credits booked, per month, bank and currency."""
    return reconcile.monthly_match_rates(MonthEnd(spark, folder).fullness)


def near_miss_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Unbooked credits next to income entries one second or one cent away."""
    m = MonthEnd(spark, folder)
    return reconcile.near_miss_credits(m.fullness_with_amount, m.typed_register)


def unbooked_credit_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Credits missing from the register and their amount, per month, bank and currency."""
    return reconcile.unbooked_credit_totals(MonthEnd(spark, folder).fullness_with_amount)


def register_income_without_credit(spark: SparkSession, folder: str) -> DataFrame:
    """Register income entries no bank credit supports."""
    m = MonthEnd(spark, folder)
    return reconcile.register_income_without_credit(m.credits, m.typed_register)


def ordered_statement_export(spark: SparkSession, folder: str) -> DataFrame:
    """Register fullness rows with their published positions."""
    m = MonthEnd(spark, folder)
    return reconcile.ordered_statement_export(m.fullness, m.path("ordered_statements"))


# Audit -------------------------------------------------------------------------


def commission_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Bank commissions against tariff rates; table written."""
    m = MonthEnd(spark, folder)
    return replace_table(m.audit, m.path("commissions"))


def commission_discrepancies(spark: SparkSession, folder: str) -> DataFrame:
    """Wrong commissions and their variance per bank and currency."""
    return audit_ops.commission_discrepancies(MonthEnd(spark, folder).audit)


def tariff_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Bank and currency pairs with credits but no tariff."""
    m = MonthEnd(spark, folder)
    return audit_ops.tariff_coverage(m.credits, m.inputs.tariffs)


def approx_commission_variance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 99th percentile of commission variance."""
    return audit_ops.approx_commission_variance_quantiles(MonthEnd(spark, folder).audit)


def approx_active_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct clients topping up per month and currency."""
    return estimates.approx_active_clients(MonthEnd(spark, folder).credits)


# Reports -------------------------------------------------------------------------


def ledger_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Every register entry with its bank commission, fee, month, client and measures."""
    return MonthEnd(spark, folder).ledger


def monthly_base(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly base per month, provider and currency; table written."""
    m = MonthEnd(spark, folder)
    return replace_table(m.base, m.path("monthly_base"))


def turnover_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report 1: income, outcome and balance per month and currency."""
    return reports.turnover_report(MonthEnd(spark, folder).base)


def turnover_by_type_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report 2: five components per month and currency."""
    return reports.turnover_by_type_report(MonthEnd(spark, folder).base)


def corrected_turnover_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Report 2 corrected to reconcile with Report 1."""
    return reports.corrected_turnover_by_type(MonthEnd(spark, folder).base)


def report_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps between Report 2's components and Report 1."""
    return reports.report_reconciliation(MonthEnd(spark, folder).base)


def numbered_turnover_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Report 2 with 1-based row numbers in display order."""
    return reports.number_report_rows(reports.turnover_by_type_report(MonthEnd(spark, folder).base))


def missing_service_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Active months and currencies without a customer account fee."""
    m = MonthEnd(spark, folder)
    return reports.missing_service_fees(m.base, m.inputs.providers)


def client_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Income and outcome per client, month and currency."""
    return reports.client_turnover(MonthEnd(spark, folder).ledger)


def month_restatements(spark: SparkSession, folder: str, grace_days: int = 5) -> DataFrame:
    """How far Report 1 of each closed month has moved since its close."""
    m = MonthEnd(spark, folder)
    bookings = read_table(spark, folder, "register_bookings")
    return restatements.month_restatements(
        m.statements_with_source, m.shared_register, bookings, m.inputs.tariffs, m.inputs.providers, grace_days)


def publish_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Report 1 and Report 2 written as named datasets with their titles."""
    from ledgerflow.plans.month_end import publish

    m = MonthEnd(spark, folder)
    version = new_version(m.path("reports"))
    published = publish(spark, replace_table(m.base, m.path("monthly_base")), version)
    make_current(spark, m.path("reports"), version)
    return published


# Whole runs ------------------------------------------------------------------------


def month_end_close(spark: SparkSession, folder: str) -> DataFrame:
    """The whole month-end: every output written, Report 1 returned."""
    from ledgerflow.plans.month_end import run_month_end

    return run_month_end(spark, folder)


def strict_validation_gate(spark: SparkSession, folder: str, max_error_share: float = 0.05) -> DataFrame:
    """The month-end, stopped before any write when an input table has too many errors."""
    from ledgerflow.plans.month_end import run_month_end_strict

    return run_month_end_strict(spark, folder, max_error_share)


def idempotent_statement_load(spark: SparkSession, folder: str) -> DataFrame:
    """Statement sources loaded into the statements table, each exactly once."""
    from ledgerflow.plans.loading import load_statement_sources

    m = MonthEnd(spark, folder)
    return load_statement_sources(m, m.path("statement_loads"))


# Streams -----------------------------------------------------------------------------


# Files that one micro-batch takes at most, so that a backlog is worked off in pieces.
FILES_PER_BATCH = 1000


def _stream_setup(spark: SparkSession, folder: str, name: str):
    from ledgerflow.streaming.continuous import StreamSources, StreamTables

    m = MonthEnd(spark, folder)
    base = folder.rstrip("/")
    src = StreamSources(
        archives=f"{base}/statement_archives.parquet*",
        lines=f"{base}/statement_lines.parquet*",
        register=f"{base}/register_entries.parquet*",
        bookings=f"{base}/register_bookings.parquet*",
        tariffs=m.inputs.tariffs,
        providers=m.inputs.providers,
        currency_codes=m.inputs.currency_codes,
        max_files_per_trigger=FILES_PER_BATCH,
    )
    return src, StreamTables(m.path(name))


def streaming_statement_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Statements consolidated by a stream over the delivered files (run until caught up)."""
    from ledgerflow.streaming import continuous as c

    src, out = _stream_setup(spark, folder, "stream_statement_ingest")
    c.start_statement_ingest(spark, src, out).awaitTermination()
    return c.statements_table(spark, out)


def streaming_register_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The typed register built by a stream over the register export (run until caught up)."""
    from ledgerflow.streaming import continuous as c

    src, out = _stream_setup(spark, folder, "stream_register_ingest")
    c.start_register_ingest(spark, src, out).awaitTermination()
    return c.register_table(spark, out)


def streaming_register_fullness(spark: SparkSession, folder: str) -> DataFrame:
    """Register fullness kept current by a stream over statements and register."""
    from ledgerflow.streaming import continuous as c

    src, out = _stream_setup(spark, folder, "stream_month_end")
    c.start_month_end_refresh(spark, src, out).awaitTermination()
    return c.fullness_table(spark, out)


def streaming_turnover_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report 1 kept current by a stream over statements and register."""
    from ledgerflow.streaming import continuous as c

    src, out = _stream_setup(spark, folder, "stream_month_end")
    c.start_month_end_refresh(spark, src, out).awaitTermination()
    return c.turnover_table(spark, out)


def streaming_unbooked_alerts(spark: SparkSession, folder: str, wait_days: int = 3) -> DataFrame:
    """Alerts for credits that stayed unbooked for days after their delivery, kept by a stream."""
    from ledgerflow.streaming import continuous as c

    src, out = _stream_setup(spark, folder, "stream_unbooked_alerts")
    c.start_unbooked_alerts(spark, src, out, wait_days).awaitTermination()
    return c.alerts_table(spark, out)
