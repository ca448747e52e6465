"""Matching, fee and balance queries against plain-Python versions, on whole tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import bruteforce as bf
import pytest

from ledgerflow.plans import jobs


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request):
    folder = request.getfixturevalue(request.param)
    statements = bf.consolidate(folder)
    return dict(folder=folder, statements=statements, credits=bf.credits(statements), register=bf.typed_register(folder))


def found(spark, name, case):
    return Counter(tuple(r) for r in getattr(jobs, name)(spark, case["folder"]).collect())


def test_two_sided_reconciliation(spark, case):
    sides = defaultdict(lambda: ([], []))
    expected = Counter()

    def deal(side, key, ident):
        if None in key:
            place = (*ident, None, "credit_only") if side == 0 else (None, None, *ident, "entry_only")
            expected[(*place, key[1], key[2], key[4], key[3])] += 1
        else:
            sides[key][side].append(ident)

    for c in case["credits"]:
        deal(0, (c["client_name"], c["provider_name"], c["currency"], c["credit"], c["datetime"]), (c["member"], c["record_no"]))
    for r in case["register"]:
        if r["operation_type"] == "income":
            deal(1, (bf.strip4(r["account_name"]), r["provider_name"], r["currency"], r["amount"], r["datetime"]), (r["row_no"],))
    for key, (left, right) in sides.items():
        left.sort(), right.sort()
        for n in range(max(len(left), len(right))):
            credit = left[n] if n < len(left) else (None, None)
            entry = right[n] if n < len(right) else (None,)
            status = "entry_only" if n >= len(left) else "credit_only" if n >= len(right) else "paired"
            expected[(*credit, *entry, status, key[1], key[2], key[4], key[3])] += 1
    assert found(spark, "two_sided_reconciliation", case) == expected


def test_unbooked_credit_causes(spark, case):
    index = bf.register_index(case["register"])
    income = defaultdict(list)
    for r in case["register"]:
        if r["operation_type"] == "income" and None not in (r["account_name"], r["currency"], r["datetime"]):
            party = (bf.strip4(r["account_name"].strip(" ")), r["provider_name"], r["currency"])
            income[tuple(x.strip(" ").lower() for x in party)].append((r["datetime"], r["amount"]))
    expected = Counter()
    for c in case["credits"]:
        key = (c["client_name"], c["provider_name"], c["currency"], c["credit"], c["datetime"])
        if None not in key and key in index:
            continue
        near = income.get(tuple(x.strip(" ").lower() for x in key[:3]), []) if None not in key[:3] else []
        at, amount = c["datetime"], c["credit"]
        cause = (
            "unreadable" if at is None else "spelling" if (at, amount) in near
            else "amount" if any(t == at for t, _ in near)
            else "time" if any(a == amount and abs(t - at) <= timedelta(hours=24) for t, a in near) else "missing"
        )
        expected[(c["member"], c["record_no"], amount, cause)] += 1
    assert found(spark, "unbooked_credit_causes", case) == expected


def test_fee_carry_conflicts(spark, case):
    groups = defaultdict(list)
    for s in case["statements"]:
        groups[(s["client_name"], s["provider_name"], s["currency"])].append(s)
    expected = Counter()
    for rows in groups.values():
        rows.sort(key=lambda s: (s["datetime"] is None, s["datetime"] or datetime.min, s["member"], s["record_no"]))
        since = []
        for s in rows:
            if s["debit"] is not None and s["debit"] > 0:
                claims = [c for c in since if c["credit"] == s["debit"]]
                for c in claims if len(claims) > 1 else []:
                    expected[(c["member"], c["record_no"], s["member"], s["record_no"], s["debit"], s["commission"], len(claims), c is since[-1])] += 1
                since = []
            else:
                since.append(s)
    assert found(spark, "fee_carry_conflicts", case) == expected


def test_bank_charges_by_tariff_period(spark, case):
    terms = {(t["bank"], t["currency"], None): t["payout_price"] for t in bf.table(case["folder"], "tariffs")}
    for r in sorted(bf.table(case["folder"], "tariff_revisions"), key=lambda r: r["revision_id"]):
        terms[(r["bank"], r["currency"], r["valid_from"])] = r["payout_price"]
    sums = {k: [0, Decimal(0), Decimal(0), Decimal(0), Decimal(0)] for k in terms}
    for c in case["credits"]:
        if c["datetime"] is None or c["commission"] is None:
            continue
        begun = [k for k in terms if k[:2] == (c["provider_name"], c["currency"]) and (k[2] is None or k[2] <= c["datetime"].date())]
        if begun:
            key = max(begun, key=lambda k: (k[2] is not None, k[2]) if k[2] else (False,))
            due = c["credit"] * terms[key]
            s, over = sums[key], c["commission"] - due
            s[0] += 1
            for i, x in enumerate((c["commission"], due, max(over, 0), max(-over, 0)), 1):
                s[i] += x
    assert found(spark, "bank_charges_by_tariff_period", case) == Counter((*k, terms[k], *s) for k, s in sums.items())


def test_client_balances(spark, case):
    months = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for entry in {tuple(v for k, v in r.items() if k != "row_no") for r in case["register"]}:
        account, at, _, _, _, kind, currency, amount, commission, _ = entry
        if None not in (account, at, currency) and kind in ("income", "outcome"):
            month = months[(account, currency, f"{at:%Y-%m}")]
            month[kind == "outcome"] += (amount or 0) + ((commission or 0) if kind == "outcome" else 0)
    expected, balance = Counter(), defaultdict(Decimal)
    for (account, currency, month), (paid_in, paid_out) in sorted(months.items()):
        balance[(account, currency)] += paid_in - paid_out
        now = balance[(account, currency)]
        expected[(account, currency, month, paid_in, paid_out, now, now < 0)] += 1
    assert found(spark, "client_balances", case) == expected


def test_branch_register_and_missing_statements(spark, case):
    files = defaultdict(list)
    for r in bf.table(case["folder"], "register_exports"):
        files[r["file_id"]].append(r)
    expected, income = [], Counter()
    for file_id, lines in sorted(files.items()):
        text = "\n".join(r["text"].removesuffix("\r") for r in sorted(lines, key=lambda r: r["line_no"])).removeprefix("﻿")
        records = [r for r in bf.csv.reader(bf.io.StringIO(text, newline=""), strict=False) if any(x.strip() for x in r)]
        for record in records[1:]:
            row = {k: v or None for k, v in zip(records[0], record)}
            bank = row.get("provider_name") or "nan"
            expected.append((len(expected) + 1, file_id, row.get("account_name"), bf.stamp(row.get("datetime")), row.get("transaction_id"), row.get("provider_id"), bank,
                             row.get("operation_type"), row.get("currency"), bf.money(row.get("amount")), bf.money(row.get("commission")), row.get("commentary")))
    assert found(spark, "branch_register_load", case) == Counter(expected)

    entries = [(r[6], r[3], r[7]) for r in expected] + [(r["provider_name"], r["datetime"], r["operation_type"]) for r in case["register"]]
    banks = {p["provider_name"].strip(" ").lower(): p["provider_name"] for p in bf.table(case["folder"], "providers") if p["kind"] == "bank"}
    covered = {(s["provider_name"].strip(" ").lower(), f"{s['datetime']:%Y-%m}") for s in case["statements"] if s["datetime"]}
    for bank, at, kind in entries:
        key = bank.strip(" ").lower()
        if kind == "income" and at and key in banks and (key, f"{at:%Y-%m}") not in covered:
            income[(banks[key], f"{at:%Y-%m}")] += 1
    assert found(spark, "register_without_statement_files", case) == Counter((*k, n) for k, n in income.items())


def test_account_fee_arrears(spark, case):
    folder = case["folder"]
    company = next(p["provider_name"] for p in bf.table(folder, "providers") if p["kind"] == "company")
    terms = {(t["currency"], date.min): t["price_per_month"] for t in bf.table(folder, "tariffs") if t["bank"] == company}
    for r in sorted(bf.table(folder, "tariff_revisions"), key=lambda r: r["revision_id"]):
        if r["bank"] == company:
            terms[r["currency"], r["valid_from"]] = r["price_per_month"]
    entries = {tuple(r[k] for k in sorted(r) if k != "row_no"): r for r in case["register"]}
    income, charged = set(), defaultdict(Decimal)
    for r in entries.values():
        if None in (r["account_name"], r["currency"], r["datetime"]):
            continue
        month = r["account_name"], r["currency"], r["datetime"].strftime("%Y-%m")
        if r["operation_type"] == "income":
            income.add(month)
        elif r["operation_type"] == "outcome" and r["provider_name"] == company:
            charged[month] += r["amount"] or 0
    expected = set()
    for account, currency, month in income:
        year, number = map(int, month.split("-"))
        following = date(year + number // 12, number % 12 + 1, 1)
        prices = [price for (c, start), price in sorted(terms.items()) if c == currency and start < following]
        paid = charged.get((account, currency, month), Decimal(0))
        if prices and prices[-1] > paid and any(key[:2] == (account, currency) for key in charged):
            expected.add((account, currency, month, prices[-1], paid, prices[-1] - paid))
    assert expected and found(spark, "account_fee_arrears", case) == Counter(expected)
