"""Three months of books rebuilt from known volumes, through loose statement files.

Monthly volumes and rates follow a published example; the rest is made up. For each bank inflow there is
a credit, a debit one second later carrying the tariff fee, and the matching
register income; each payout total is a register outcome without provider
charged at the company's rate; January has three customer fee rows per
currency. The monthly base and both reports follow from these volumes alone.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from ledgerflow.operators import reports
from ledgerflow.plans.pipeline import MonthEnd
from ledgerflow.sources.tables import Inputs, tariff_table

RATES = {("Green Field", "USD"): "0.015", ("Green Field", "EUR"): "0.013", ("Gold Fix", "USD"): "0.016",
         ("Gold Fix", "EUR"): "0.014", ("Best Company", "USD"): "0.025", ("Best Company", "EUR"): "0.022"}
FEES = {("Green Field", "USD"): "100", ("Green Field", "EUR"): "80", ("Gold Fix", "USD"): "110",
        ("Gold Fix", "EUR"): "87", ("Best Company", "USD"): "250", ("Best Company", "EUR"): "230"}

# month, currency, Gold Fix inflow, Green Field inflow, payouts, customer fee rows
VOLUMES = [
    ("2023-01", "EUR", 154400, 127700, 270700, 3),
    ("2023-01", "USD", 140100, 122500, 256600, 3),
    ("2023-02", "EUR", 113400, 138100, 256900, 0),
    ("2023-02", "USD", 130400, 132800, 257400, 0),
    ("2023-03", "EUR", 175700, 119200, 291300, 0),
    ("2023-03", "USD", 153300, 126100, 279200, 0),
]

# month, currency, income, outcome, balance
REPORT1 = [
    ("2023-01", "EUR", "288745.4", "274688.7", "14056.7"),
    ("2023-01", "USD", "269765.0", "260889.1", "8875.9"),
    ("2023-02", "EUR", "257151.8", "260449.9", "-3298.1"),
    ("2023-02", "USD", "269635.0", "261688.4", "7946.6"),
    ("2023-03", "EUR", "301308.6", "295476.4", "5832.2"),
    ("2023-03", "USD", "286380.0", "283754.3", "2625.7"),
]

# month, currency, income_commissions, income_operations, outcome_commissions, outcome_operations, outcome_service_banks
REPORT2 = [
    ("2023-01", "EUR", "5955.4", "282100", "3821.7", "270700", "87"),
    ("2023-01", "USD", "6415.0", "262600", "4079.1", "256600", "110"),
    ("2023-02", "EUR", "5651.8", "251500", "3382.9", "256900", "87"),
    ("2023-02", "USD", "6435.0", "263200", "4078.4", "257400", "110"),
    ("2023-03", "EUR", "6408.6", "294900", "4009.4", "291300", "87"),
    ("2023-03", "USD", "6980.0", "279400", "4344.3", "279200", "110"),
]


def _inputs(spark):
    lines, register = [], []
    files = {}
    row_no = 0
    for month, cur, gold, green, payouts, fee_rows in VOLUMES:
        start = datetime.strptime(month + "-10 09:00:00", "%Y-%m-%d %H:%M:%S")
        for i, (bank, inflow) in enumerate((("Gold Fix", gold), ("Green Field", green))):
            t = start + timedelta(hours=i) + timedelta(days=1 if cur == "USD" else 0)
            fee = Decimal(inflow) * Decimal(RATES[(bank, cur)])
            rows = files.setdefault(bank, [])
            rows.append(f"main_{cur},{t:%Y-%m-%d %H:%M:%S},{bank[:2]}{len(rows)},{bank},Acme_Ltd,{cur},0,{inflow},0,top-up")
            t2 = t + timedelta(seconds=1)
            rows.append(f"main_{cur},{t2:%Y-%m-%d %H:%M:%S},{bank[:2]}{len(rows)},{bank},Acme_Ltd,{cur},{inflow},0,{fee},transfer")
            row_no += 1
            register.append((row_no, f"Acme_Ltd_{cur}", f"{t:%Y-%m-%d %H:%M:%S}", f"RI{row_no}", "1", bank, "income",
                             cur, str(inflow), "0", "top-up"))
        row_no += 1
        commission = Decimal(payouts) * Decimal(RATES[("Best Company", cur)])
        register.append((row_no, f"Acme_Ltd_{cur}", f"{month}-20 12:00:00", f"RO{row_no}", None, None, "outcome", cur,
                         str(payouts), str(commission), "payout"))
        for _ in range(fee_rows):
            row_no += 1
            register.append((row_no, f"Client{row_no}_{cur}", f"{month}-28 00:00:00", f"RS{row_no}", "3", "Best Company",
                             "outcome", cur, FEES[("Best Company", cur)], "0", "monthly fee"))
    header = "account_name,datetime,transaction_id,provider_name,client_name,currency,debit,credit,commission,description"
    for file_id, (bank, rows) in enumerate(files.items(), 1):
        text = ["Account statement", f"Bank: {bank}", "Period: 2023-Q1", "Owner: Best Company", "", header, *rows]
        lines += [(file_id, f"{bank}.csv", n, datetime(2023, 4, 1), t) for n, t in enumerate(text, 1)]
    archives = spark.createDataFrame([], "archive_id bigint, archive_name string, received_at timestamp_ntz, content binary")
    loose = spark.createDataFrame(lines, "file_id bigint, member_name string, line_no int, received_at timestamp_ntz, text string")
    reg = spark.createDataFrame(register, "row_no bigint, account_name string, datetime string, transaction_id string, "
                                "provider_id string, provider_name string, operation_type string, currency string, "
                                "amount string, commission string, commentary string")
    tariffs = spark.createDataFrame(
        [(b, c, FEES[(b, c)], "0", RATES[(b, c)], "0") for b, c in RATES],
        "bank string, currency string, p string, d string, o string, i string",
    ).selectExpr("bank", "currency", "cast(p as decimal(18,4)) price_per_month", "cast(d as decimal(18,4)) min_deposit",
                 "cast(o as decimal(9,6)) payout_price", "cast(i as decimal(9,6)) payin_price")
    providers = spark.createDataFrame(
        [(1, "Gold Fix", "bank"), (2, "Green Field", "bank"), (3, "Best Company", "company")],
        "provider_id bigint, provider_name string, kind string")
    codes = spark.createDataFrame([("USD", 2), ("EUR", 2)], "code string, minor_units int")
    return Inputs(archives, loose, reg, tariff_table(tariffs), providers, codes)


@pytest.fixture(scope="module")
def m(spark):
    return MonthEnd(spark, None, inputs=_inputs(spark))


def test_monthly_base_has_twenty_rows(m):
    base = m.base.collect()
    assert len(base) == 20
    gold_feb_eur = [r for r in base if (r.year_month, r.provider_name, r.currency) == ("2023-02", "Gold Fix", "EUR")][0]
    assert (gold_feb_eur.outcome_commissions, gold_feb_eur.outcome) == (Decimal("1587.6"), Decimal("1674.6"))


def test_report_one(m):
    got = {(r.year_month, r.currency): (r.income, r.outcome, r.balance) for r in reports.turnover_report(m.base).collect()}
    assert got == {(ym, c): (Decimal(i), Decimal(o), Decimal(b)) for ym, c, i, o, b in REPORT1}


def test_report_two(m):
    got = {(r.year_month, r.currency, r.type): r.amount for r in reports.turnover_by_type_report(m.base).collect()}
    types = ("income_commissions", "income_operations", "outcome_commissions", "outcome_operations", "outcome_service_banks")
    exp = {(ym, c, t): Decimal(v) for ym, c, *vals in REPORT2 for t, v in zip(types, vals)}
    assert got == exp


def test_months_without_customer_fees(m):
    got = {(r.year_month, r.currency) for r in reports.missing_service_fees(m.base, m.inputs.providers).collect()}
    assert got == {("2023-02", "EUR"), ("2023-02", "USD"), ("2023-03", "EUR"), ("2023-03", "USD")}
