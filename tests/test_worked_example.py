"""A hand-worked month through a real ZIP: both dialects, both layouts, both reports.

Bank names and tariffs follow a published example; the rest is made up. The archive holds a
semicolon file with the flag layout and decimal-comma fees and a comma file
with debit/credit columns and a quoted description containing the delimiter.
"""

from __future__ import annotations

import io
import zipfile
from datetime import datetime
from decimal import Decimal

import pytest

from ledgerflow.operators import audit as audit_ops
from ledgerflow.operators import reconcile, reports, validation
from ledgerflow.plans.pipeline import MonthEnd
from ledgerflow.sources.tables import Inputs, tariff_table

GOLD = """Account statement
Bank: Gold Fix
Period: 2023-01
Owner: Best Company

account_name;datetime;transaction_id;provider_name;client_name;currency;Debi/Credit;amount;commission;payment info
main_USD;2023-01-05 10:00:00;G1;Gold Fix;Acme_Ltd;USD;C;1000;0;top-up
main_USD;2023-01-05 10:00:01;G2;Gold Fix;Acme_Ltd;USD;D;1000;16,0;transfer
main_USD;2023-01-09 12:00:00;G3;Gold Fix;Bolt_Inc;USD;C;500;0;not booked
"""

GREEN = """Account statement
Bank: Green Field
Period: 2023-01
Owner: Best Company

account_name,datetime,transaction_id,provider_name,client_name,currency,debit,credit,commission,description
main_EUR,2023-01-06 09:00:00,N1,Green Field,Acme_Ltd,EUR,0,100,0,top-up
main_EUR,2023-01-06 09:00:01,N2,Green Field,Acme_Ltd,EUR,100,0,1.3,transfer
main_USD,2023-01-07 09:00:00,N3,Green Field,Bolt_Inc,USD,0,2000,0,top-up
main_USD,2023-01-07 09:00:01,N4,Green Field,Bolt_Inc,USD,2000,0,31,"transfer, overcharged"
"""

REGISTER = [
    (1, "Acme_Ltd_USD", "2023-01-05 10:00:00", "T1", "1", "Gold Fix", "income", "USD", "1000", "0", "top-up"),
    (2, "Acme_Ltd_EUR", "2023-01-06 09:00:00", "T2", "2", "Green Field", "income", "EUR", "100", "0", "top-up"),
    (3, "Bolt_Inc_USD", "2023-01-07 09:00:00", "T3", "2", "Green Field", "income", "USD", "2000", "0", "top-up"),
    (4, "Acme_Ltd_USD", "2023-01-10 08:00:00", "T4", None, None, "outcome", "USD", "400", "10", "payout"),
    (5, "Acme_Ltd_USD", "2023-01-31 00:00:00", "T5", "3", "Best Company", "outcome", "USD", "250", "0", "monthly fee"),
]

TARIFFS = [
    ("Green Field", "USD", "100", "200", "0.015", "0"),
    ("Green Field", "EUR", "80", "0", "0.013", "0"),
    ("Gold Fix", "USD", "110", "220", "0.016", "0"),
    ("Gold Fix", "EUR", "87", "0", "0.014", "0"),
    ("Best Company", "USD", "250", "500", "0.025", "0"),
    ("Best Company", "EUR", "230", "460", "0.022", "0"),
]


@pytest.fixture(scope="module")
def m(spark):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("statements/", "")
        zf.writestr("statements/gold.csv", GOLD)
        zf.writestr("green.csv", GREEN)
    archives = spark.createDataFrame(
        [(1, "example.zip", datetime(2023, 2, 1), bytearray(buf.getvalue()))],
        "archive_id bigint, archive_name string, received_at timestamp_ntz, content binary",
    )
    lines = spark.createDataFrame([], "file_id bigint, member_name string, line_no int, received_at timestamp_ntz, text string")
    register = spark.createDataFrame(
        REGISTER,
        "row_no bigint, account_name string, datetime string, transaction_id string, provider_id string, "
        "provider_name string, operation_type string, currency string, amount string, commission string, commentary string",
    )
    tariffs = spark.createDataFrame(TARIFFS, "bank string, currency string, p string, d string, o string, i string").selectExpr(
        "bank", "currency", "cast(p as decimal(18,4)) price_per_month", "cast(d as decimal(18,4)) min_deposit",
        "cast(o as decimal(9,6)) payout_price", "cast(i as decimal(9,6)) payin_price")
    providers = spark.createDataFrame(
        [(1, "Gold Fix", "bank"), (2, "Green Field", "bank"), (3, "Best Company", "company")],
        "provider_id bigint, provider_name string, kind string")
    codes = spark.createDataFrame([("USD", 2), ("EUR", 2)], "code string, minor_units int")
    return MonthEnd(spark, None, inputs=Inputs(archives, lines, register, tariff_table(tariffs), providers, codes))


def test_statements_and_no_errors(m):
    assert m.statements.count() == 7
    assert validation.statement_validation_errors(m.raw_statements, m.inputs.currency_codes).count() == 0
    n2 = m.statements.filter("transaction_id = 'N4'").first()
    assert n2.description == "transfer, overcharged"
    g2 = m.statements.filter("transaction_id = 'G2'").first()
    assert (g2.debit, g2.credit, g2.commission) == (Decimal("1000.0000"), Decimal("0.0000"), Decimal("16.0000"))


def test_commission_audit(m):
    audit = audit_ops.commission_audit(m.fullness, m.inputs.tariffs)
    got = {r.transaction_id_banks: (r.transaction_id_register, r.commission_banks, r.is_correct_commission,
                                    r.commission_variance, r.is_within_tolerance) for r in audit.collect()}
    assert got == {
        "G1": ("T1", Decimal("16.0000"), True, Decimal("0E-10"), True),
        "G3": (None, Decimal("0.0000"), False, None, False),
        "N1": ("T2", Decimal("1.3000"), False, Decimal("0E-10"), True),
        "N3": ("T3", Decimal("31.0000"), False, Decimal("1.0000000000"), False),
    }
    assert reconcile.fullness_verdict(m.fullness).first().missing == 1


def test_reports(m):
    assert m.base.count() == 5
    r1 = {r.currency: (r.income, r.outcome, r.balance) for r in reports.turnover_report(m.base).collect()}
    assert r1 == {"EUR": (Decimal(100), Decimal("81.3"), Decimal("18.7")), "USD": (Decimal(3260), Decimal(657), Decimal(2603))}
    r2 = {(r.currency, r.type): r.amount for r in reports.turnover_by_type_report(m.base).collect()}
    assert r2 == {
        ("EUR", "income_commissions"): 0, ("EUR", "income_operations"): 100, ("EUR", "outcome_commissions"): Decimal("1.3"),
        ("EUR", "outcome_operations"): 0, ("EUR", "outcome_service_banks"): 80,
        ("USD", "income_commissions"): 10, ("USD", "income_operations"): 3000, ("USD", "outcome_commissions"): 47,
        ("USD", "outcome_operations"): 400, ("USD", "outcome_service_banks"): 110,
    }
