"""Alerts and drafts for credits without a register entry, and what paid for payouts, against plain Python on whole tables."""

from __future__ import annotations

import os
import tempfile
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import bruteforce as bf
import pytest
from test_streaming import _land

from ledgerflow.operators import drafts, validation
from ledgerflow.operators.funding import payout_funding_trace
from ledgerflow.plans import jobs
from ledgerflow.plans.pipeline import MonthEnd
from ledgerflow.streaming import continuous as c


def match_key(credit):
    return credit["client_name"], credit["provider_name"], credit["currency"], credit["credit"], credit["datetime"]


def plain_alerts(folder: str, wait_days: int) -> Counter:
    booked_at = {b["row_no"]: b["booked_at"] for b in bf.table(folder, "register_bookings")}
    booked, alerts = defaultdict(list), Counter()
    for r in bf.typed_register(folder):
        if None not in (r["account_name"], r["currency"], r["amount"], r["datetime"]):
            booked[bf.strip4(r["account_name"]), r["provider_name"], r["currency"], r["amount"], r["datetime"]].append(booked_at.get(r["row_no"]) or datetime.min)
    for credit in bf.credits(bf.consolidate(folder)):
        deadline = credit["received_at"] + timedelta(days=wait_days)
        found = min(booked.get(match_key(credit), []), default=None)
        if found is None or found > deadline:
            alerts[credit["member"], credit["record_no"], credit["received_at"], deadline, found] += 1
    return alerts


@pytest.mark.parametrize("folder_name, wait_days", [("sf001", 3), ("odd", 0)])
def test_streamed_alerts(spark, request, folder_name, wait_days):
    folder, landing = request.getfixturevalue(folder_name), tempfile.mkdtemp(prefix="run-")
    m, out = MonthEnd(spark, folder), c.StreamTables(os.path.join(landing, "out"))
    for wave in (0, 1):
        _land(folder, landing, wave, True)
        paths = {name: f"{landing}/{name}" for name in ("archives", "lines", "register", "bookings")}
        src = c.StreamSources(**paths, tariffs=m.inputs.tariffs, providers=m.inputs.providers, currency_codes=m.inputs.currency_codes, max_files_per_trigger=3)
        c.start_unbooked_alerts(spark, src, out, wait_days).awaitTermination()
    expected = plain_alerts(folder, wait_days)
    assert expected and Counter(map(tuple, c.alerts_table(spark, out).collect())) == expected
    at = sorted(deadline for *_, deadline, _ in expected)[len(expected) // 2]
    raised = Counter({(*a[:4], a[4] if a[4] and a[4] <= at else None): n for a, n in expected.items() if a[3] < at})
    assert Counter(map(tuple, c.alerts_table(spark, out, at).collect())) == raised


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_drafts_complete_the_register(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    m = MonthEnd(spark, folder)
    causes = {(r["member"], r["record_no"]) for r in jobs.unbooked_credit_causes(spark, folder).collect() if r["cause"] == "missing"}
    banks = defaultdict(list)
    for p in bf.table(folder, "providers"):
        if p["kind"] == "bank":
            banks[p["provider_name"]].append(p["provider_id"])
    codes, expected, seen = {r["code"] for r in bf.table(folder, "currency_codes")}, {}, set()
    for s in sorted(bf.consolidate(folder), key=lambda s: (s["member"].encode(), s["record_no"])):
        movement = tuple(s[name] for name in drafts.BUSINESS_COLUMNS)
        if (s["member"], s["record_no"]) in causes and movement not in seen:
            seen.add(movement)
            if s["client_name"] and s["currency"] in codes and s["provider_name"] in banks:
                bank = str(min(banks[s["provider_name"]]))
                expected[s["member"], s["record_no"]] = (f"{s['client_name']}_{s['currency']}", s["datetime"], bank, s["provider_name"], "income", s["currency"], s["credit"], 0)
    found = jobs.draft_register_entries(spark, folder)
    rows = {(r["member"], r["record_no"]): r for r in found.collect()}
    plain = lambda r: tuple(r[k] for k in ("account_name", "datetime", "provider_id", "provider_name", "operation_type", "currency", "amount", "commission"))
    assert expected and {k: plain(r) for k, r in rows.items()} == expected
    assert sorted(r["transaction_id"] for r in jobs.draft_register_entries(spark, folder).collect()) == sorted(r["transaction_id"] for r in rows.values())
    ids = [r["transaction_id"] for r in rows.values()]
    assert len(set(ids)) == len(ids) and not set(ids) & {r["transaction_id"] for r in bf.typed_register(folder)}

    # Entered in the register, the drafts are valid and leave none of their credits unbooked.
    text = found.selectExpr("record_no + 1000000000 row_no", "account_name", "date_format(datetime, 'yyyy-MM-dd HH:mm:ss') datetime", "transaction_id", "provider_id",
                            "provider_name", "operation_type", "currency", "string(amount) amount", "string(commission) commission", "commentary")
    assert validation.register_validation_errors(text, m.inputs.currency_codes).count() == 0
    full = m.typed_register.unionByName(found.drop("member", "record_no").selectExpr("0L row_no", "*"))
    assert not {(r["member"], r["record_no"]) for r in jobs.matching.unbooked_credit_causes(m.credits, full).collect()} & set(rows)
    # A draft entered with a changed amount keeps its id; the next draft takes another.
    changed = m.typed_register.unionByName(found.drop("member", "record_no").selectExpr("0L row_no", "* except (amount)", "cast(1 as decimal(18,4)) amount"))
    credits = drafts.never_booked_credits(m.statements, m.typed_register)
    again = {r[0] for r in drafts.judged_drafts(credits, changed, m.inputs.providers, m.inputs.currency_codes).select("transaction_id").collect()}
    assert not again & set(ids)


def plain_trace(folder: str) -> Counter:
    once, accounts, trace = {}, defaultdict(lambda: ([], [])), Counter()
    for r in sorted(bf.typed_register(folder), key=lambda r: r["row_no"]):
        once.setdefault(tuple(v for k, v in r.items() if k != "row_no"), r)
    for r in once.values():
        if None not in (r["account_name"], r["currency"], r["datetime"]) and r["operation_type"] in ("income", "outcome"):
            is_out = r["operation_type"] == "outcome"
            money = (r["amount"] or 0) + ((r["commission"] or 0) if is_out else 0)
            if money > 0:
                accounts[r["account_name"], r["currency"]][is_out].append([r["datetime"], r["row_no"], r["provider_name"], money])
    for account, (paid_in, paid_out) in accounts.items():
        sources = sorted(paid_in)
        for _, out_row, _, money in sorted(paid_out):
            while money > 0:
                source = sources[0] if sources else [None, None, None, money]
                part = min(money, source[3])
                trace[(*account, out_row, source[1], source[2], part)] += 1
                money, source[3] = money - part, source[3] - part
                if sources and not source[3]:
                    sources.pop(0)
    return trace


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_payouts_are_traced_to_top_ups(spark, request, folder_name):
    folder, scratch = request.getfixturevalue(folder_name), tempfile.mkdtemp(prefix="run-")
    expected = plain_trace(folder)
    assert expected and Counter(map(tuple, jobs.payout_funding_trace(spark, folder).collect())) == expected
    assert Counter(map(tuple, payout_funding_trace(MonthEnd(spark, folder).typed_register, scratch, block_rows=7).collect())) == expected
