"""Every statement-derived query against a plain-Python version, on whole tables.

Run over the smallest folder and over the ``odd`` folder (nulls, repeated
rows, repeated keys).
"""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import bruteforce as bf
import pytest

from ledgerflow.plans import jobs


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request):
    folder = request.getfixturevalue(request.param)
    statements = bf.consolidate(folder)
    credits = bf.credits(statements)
    register = bf.typed_register(folder)
    full = bf.fullness(credits, register)
    return dict(
        folder=folder, statements=statements, credits=credits, register=register, full=full,
        facts=bf.file_facts(folder), codes={r["code"] for r in bf.table(folder, "currency_codes")},
        tariffs=bf.table(folder, "tariffs"), providers=bf.table(folder, "providers"),
    )


def rows(spark, name, folder, cols=None):
    df = getattr(jobs, name)(spark, folder)
    return Counter(tuple(r) for r in df.select(*(cols or df.columns)).collect())


def test_archive_file_records(spark, case):
    exp = Counter()
    for f in case["facts"]:
        if f["source"] == "archive":
            for i, r in enumerate(f["records"], 1):
                exp[(f["source_id"], f["member"], i, r)] += 1
    assert rows(spark, "archive_file_records", case["folder"]) == exp


def test_loose_file_records(spark, case):
    exp = Counter()
    for f in case["facts"]:
        if f["source"] == "loose":
            for i, r in enumerate(f["records"], 1):
                exp[(f["source_id"], f["member"], i, r)] += 1
    got = rows(spark, "loose_file_records", case["folder"], ["file_id", "member_name", "record_no", "text"])
    assert got == exp


def test_file_delimiters_and_headers(spark, case):
    exp = Counter(
        (f["source"], f["source_id"], f["member"], f["delimiter"], f["header"] and tuple(f["header"]), f["layout"],
         f["description_column"], f["data_records"]) for f in case["facts"]
    )
    df = jobs.file_headers(spark, case["folder"])
    got = Counter(
        (r.source, r.source_id, r.member, r.delimiter, r.header and tuple(r.header), r.layout,
         r.description_column, r.data_records) for r in df.collect()
    )
    assert got == exp
    counts = Counter((f["source"], f["source_id"], f["member"], f["commas"], f["semicolons"]) for f in case["facts"])
    assert rows(spark, "file_delimiters", case["folder"], ["source", "source_id", "member", "commas", "semicolons"]) == counts


def test_unreadable_files(spark, case):
    common = ["account_name", "datetime", "transaction_id", "provider_name", "client_name", "currency", "commission"]
    exp = Counter()
    for f in case["facts"]:
        h = f["header"]
        reason = (
            "no_header" if h is None
            else "missing_columns" if any(c not in h for c in common)
            else "no_amount_layout" if f["layout"] == "unknown"
            else "no_description" if f["description_column"] is None else None
        )
        if reason:
            exp[(f["source"], f["source_id"], f["member"], reason)] += 1
    assert rows(spark, "unreadable_files", case["folder"]) == exp


def test_redelivered_files(spark, case):
    order = sorted(case["facts"], key=lambda f: (f["received_at"], f["source"], f["source_id"], f["member"]))
    first, exp = {}, Counter()
    for f in order:
        if f["text"] in first:
            o = first[f["text"]]
            exp[(f["source"], f["source_id"], f["member"], o["source"], o["source_id"], o["member"])] += 1
        else:
            first[f["text"]] = f
    assert rows(spark, "redelivered_files", case["folder"]) == exp


def test_statement_validation_errors(spark, case):
    exp = Counter(bf.statement_errors(case["statements"], case["codes"]))
    assert rows(spark, "statement_validation_errors", case["folder"], ["label", "row_key", "field", "value", "message"]) == exp


def test_validation_summary(spark, case):
    n_err = len(bf.statement_errors(case["statements"], case["codes"]))
    got = {r.label: (r.n_rows, r.n_errors, r.is_valid) for r in jobs.validation_summary(spark, case["folder"]).collect()}
    assert got["Merging and Validating Banks' Records"] == (len(case["statements"]), n_err, n_err == 0)
    reg_errors = jobs.register_validation_errors(spark, case["folder"]).count()
    assert got["Register Validation"] == (len(case["register"]), reg_errors, reg_errors == 0)


def test_next_movement_and_uncarried_debits(spark, case):
    nb = bf.neighbours(case["statements"])
    exp_next = Counter()
    exp_uncarried = Counter()
    for s in case["statements"]:
        prev, nxt = nb[(s["member"], s["record_no"])]
        exp_next[(s["member"], s["record_no"], nxt and nxt["debit"], nxt and nxt["commission"])] += 1
        taken = prev is not None and prev["credit"] is not None and prev["credit"] == s["debit"]
        if s["debit"] is not None and s["debit"] > 0 and not taken:
            exp_uncarried[(s["member"], s["record_no"], s["provider_name"], s["currency"], s["debit"], s["commission"])] += 1
    assert rows(spark, "next_movement", case["folder"]) == exp_next
    assert rows(spark, "uncarried_debit_fees", case["folder"]) == exp_uncarried


def test_credit_match_counts_and_verdict(spark, case):
    index = bf.register_index(case["register"])
    exp = Counter()
    for c in case["credits"]:
        key = (c["client_name"], c["provider_name"], c["currency"], c["credit"], c["datetime"])
        exp[(c["member"], c["record_no"], 0 if None in key else len(index.get(key, [])))] += 1
    assert rows(spark, "credit_match_counts", case["folder"]) == exp
    present = defaultdict(bool)
    for f in case["full"]:
        present[(f["member"], f["record_no"])] |= f["is_present_in_register"]
    missing = sum(1 for c in case["credits"] if not present[(c["member"], c["record_no"])])
    got = jobs.fullness_verdict(spark, case["folder"]).collect()[0]
    assert (got.credits, got.missing, got.all_present) == (len(case["credits"]), missing, missing == 0)


def test_register_income_without_credit(spark, case):
    keys = {(c["client_name"], c["provider_name"], c["currency"], c["credit"], c["datetime"]) for c in case["credits"]}
    exp = Counter()
    for r in case["register"]:
        key = (bf.strip4(r["account_name"]), r["provider_name"], r["currency"], r["amount"], r["datetime"])
        if r["operation_type"] == "income" and (None in key or key not in keys):
            exp[(r["row_no"], r["account_name"], r["datetime"], r["transaction_id"], r["provider_name"], r["currency"], r["amount"])] += 1
    assert rows(spark, "register_income_without_credit", case["folder"]) == exp


def test_near_miss_credits(spark, case):
    credit_of = {(c["member"], c["record_no"]): c for c in case["credits"]}
    exp = Counter()
    for f in case["full"]:
        if f["is_present_in_register"]:
            continue
        c = credit_of[(f["member"], f["record_no"])]
        if None in (c["datetime"], c["credit"]):
            continue
        for r in case["register"]:
            if r["operation_type"] != "income" or None in (r["datetime"], r["amount"], r["account_name"]):
                continue
            if (bf.strip4(r["account_name"]), r["provider_name"], r["currency"]) != (c["client_name"], c["provider_name"], c["currency"]):
                continue
            secs = int((r["datetime"] - c["datetime"]).total_seconds())
            off = r["amount"] - c["credit"]
            if abs(secs) <= 1 and abs(off) <= Decimal("0.01") and not (secs == 0 and off == 0):
                exp[(c["member"], c["record_no"], r["row_no"], secs, off)] += 1
    assert rows(spark, "near_miss_credits", case["folder"]) == exp


def test_repeated_rows_and_name_variants(spark, case):
    cols = ["account_name", "datetime", "transaction_id", "provider_name", "client_name", "currency", "credit", "debit",
            "commission", "description"]
    groups = defaultdict(list)
    for s in case["statements"]:
        groups[tuple(s[c] for c in cols)].append(s["member"])
    exp = Counter(k + (len(v), len(set(v))) for k, v in groups.items() if len(v) > 1)
    assert rows(spark, "repeated_statement_rows", case["folder"]) == exp
    spell = defaultdict(Counter)
    for s in case["statements"]:
        spell[s["client_name"].strip(" \t\n\x0b\f\r").lower()][s["client_name"]] += 1
    exp_v = Counter((k, len(v), sum(v.values())) for k, v in spell.items() if len(v) > 1)
    assert rows(spark, "client_name_variants", case["folder"]) == exp_v


def test_late_statement_rows(spark, case):
    exp = Counter()
    for s in case["statements"]:
        if s["datetime"] is None:
            continue
        d = s["datetime"]
        end = datetime(d.year + (d.month == 12), d.month % 12 + 1, 1)
        if s["received_at"] > end + timedelta(days=5):
            exp[(s["member"], s["record_no"], d.strftime("%Y-%m"), s["received_at"], (s["received_at"] - end).days)] += 1
    assert rows(spark, "late_statement_rows", case["folder"]) == exp


def test_tariff_coverage(spark, case):
    have = {(t["bank"], t["currency"]) for t in case["tariffs"]}
    groups = defaultdict(lambda: [0, Decimal(0)])
    for c in case["credits"]:
        g = groups[(c["provider_name"], c["currency"])]
        g[0] += 1
        g[1] += c["credit"]
    exp = Counter(k + (n, t) for k, (n, t) in groups.items() if k not in have)
    assert rows(spark, "tariff_coverage", case["folder"]) == exp


def test_approx_active_clients_within_five_percent(spark, case):
    exact = defaultdict(set)
    counts = Counter()
    for c in case["credits"]:
        if c["datetime"] is None:
            continue
        k = (c["datetime"].strftime("%Y-%m"), c["currency"])
        exact[k].add(c["client_name"])
        counts[k] += 1
    got = {(r.year_month, r.currency): r for r in jobs.approx_active_clients(spark, case["folder"]).collect()}
    assert set(got) == set(exact)
    for k, names in exact.items():
        assert got[k].credits == counts[k]
        assert abs(got[k].clients_estimate - len(names)) <= 0.05 * len(names)


def test_ordered_statement_export(spark, case):
    def key(f):
        s = f["_s"]
        return tuple((v is None, v if v is not None else "") for v in (
            s["client_name"], s["provider_name"], s["currency"])) + (
            (s["datetime"] is None, s["datetime"] or datetime.min), (False, f["member"]), (False, f["record_no"]),
            (f["register_row_no"] is None, f["register_row_no"] or 0))
    by_credit = {(c["member"], c["record_no"]): c for c in case["credits"]}
    full = [dict(f, _s=by_credit[(f["member"], f["record_no"])]) for f in case["full"]]
    full.sort(key=key)
    exp = Counter((i, f["member"], f["record_no"], f["register_row_no"]) for i, f in enumerate(full, 1))
    assert rows(spark, "ordered_statement_export", case["folder"]) == exp


def test_unbooked_credit_totals(spark, case):
    present = defaultdict(bool)
    for f in case["full"]:
        present[(f["member"], f["record_no"])] |= f["is_present_in_register"]
    groups = defaultdict(lambda: [0, Decimal(0)])
    for c in case["credits"]:
        if present[(c["member"], c["record_no"])]:
            continue
        ym = c["datetime"].strftime("%Y-%m") if c["datetime"] else None
        g = groups[(ym, c["provider_name"], c["currency"])]
        g[0] += 1
        g[1] += c["credit"]
    exp = Counter(k + (n, t) for k, (n, t) in groups.items())
    assert rows(spark, "unbooked_credit_totals", case["folder"]) == exp


def test_carried_commissions(spark, case):
    nb = bf.neighbours(case["statements"])
    exp = Counter()
    for s in case["statements"]:
        _, nxt = nb[(s["member"], s["record_no"])]
        carried = s["credit"] is not None and nxt is not None and nxt["debit"] is not None and s["credit"] == nxt["debit"]
        exp[(s["member"], s["record_no"], s["credit"], s["debit"], nxt["commission"] if carried else s["commission"], carried)] += 1
    assert rows(spark, "carried_commissions", case["folder"]) == exp


def test_monthly_match_rates(spark, case):
    present = defaultdict(bool)
    for f in case["full"]:
        present[(f["member"], f["record_no"])] |= f["is_present_in_register"]
    groups = defaultdict(lambda: [0, 0])
    for c in case["credits"]:
        if c["datetime"] is None:
            continue
        g = groups[(c["datetime"].strftime("%Y-%m"), c["provider_name"], c["currency"])]
        g[0] += 1
        g[1] += present[(c["member"], c["record_no"])]
    exp = Counter(k + (n, m, m / n) for k, (n, m) in groups.items())
    assert rows(spark, "monthly_match_rates", case["folder"]) == exp


def test_commission_discrepancies(spark, case):
    audit = bf.audit(case["full"], case["tariffs"])
    groups = defaultdict(list)
    for a in audit:
        groups[(a["provider_name"], a["currency"])].append(a)
    exp = Counter()
    for k, rs in groups.items():
        var = [a["commission_variance"] for a in rs if a["commission_variance"] is not None]
        exp[k + (
            len(rs),
            sum(1 for a in rs if not a["is_correct_commission"]),
            sum(1 for a in rs if not a["is_within_tolerance"]),
            sum(var, Decimal(0)),
            max((abs(v) for v in var), default=None),
        )] += 1
    assert rows(spark, "commission_discrepancies", case["folder"]) == exp


def test_validation_error_counts(spark, case):
    errors = bf.statement_errors(case["statements"], case["codes"])
    errors += [tuple(r) for r in jobs.register_validation_errors(spark, case["folder"]).collect()]
    groups = defaultdict(list)
    for label, _key, field, value, _msg in errors:
        groups[(label, field)].append(value)
    exp = Counter(k + (len(v), len(set(v))) for k, v in groups.items())
    assert rows(spark, "validation_error_counts", case["folder"]) == exp
