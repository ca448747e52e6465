"""Plain-Python versions of the month-end jobs, for comparison with the Spark jobs.

Written independently of the library: files are split into records by a
character scan, fields are parsed with the standard ``csv`` module, and
every join is a dictionary lookup. Only usable on small inputs.
"""

from __future__ import annotations

import csv
import io
import re
import zipfile
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

_WS = "[ \t\n\x0b\f\r]*"
_MONEY = re.compile(_WS + r"[+-]?[0-9]+(\.[0-9]+)?" + _WS)
_DT = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})")
_Q = Decimal("0.0001")


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def money(v):
    if v is None or not _MONEY.fullmatch(v):
        return None
    d = Decimal(v.strip(" \t\n\x0b\f\r")).quantize(_Q, rounding=ROUND_HALF_UP)
    return d if abs(d) < Decimal(10) ** 14 else None


def stamp(v):
    if v is None:
        return None
    m = _DT.fullmatch(v)
    if not m:
        return None
    try:
        return datetime(*[int(x) for x in m.groups()])
    except ValueError:
        return None


def files(folder: str) -> list[dict]:
    """Every statement file: source, source_id, member, received_at, text."""
    out = []
    for a in table(folder, "statement_archives"):
        with zipfile.ZipFile(io.BytesIO(a["content"])) as zf:
            for info in zf.infolist():
                if info.is_dir():
                    continue
                out.append(
                    dict(
                        source="archive",
                        source_id=a["archive_id"],
                        member=info.filename,
                        received_at=a["received_at"],
                        text=zf.read(info).decode("utf-8", errors="replace"),
                    )
                )
    by_file = defaultdict(list)
    for r in table(folder, "statement_lines"):
        by_file[(r["file_id"], r["member_name"])].append(r)
    for (fid, name), rows in by_file.items():
        rows.sort(key=lambda r: r["line_no"])
        out.append(
            dict(
                source="loose",
                source_id=fid,
                member=name,
                received_at=max(r["received_at"] for r in rows),
                text="\n".join(r["text"] for r in rows),
                lines=[r["text"] for r in rows],
            )
        )
    return out


def records(f: dict) -> list[str]:
    """Records of one file by a character scan: a line end outside quotes ends a record."""
    if f["source"] == "loose":
        lines = [ln[:-1] if ln.endswith("\r") else ln for ln in f["lines"]]
        if lines and lines[0].startswith("\ufeff"):
            lines[0] = lines[0][1:]
        text = "\n".join(lines)
        if not lines:
            return []
    else:
        text = f["text"]
        if text.startswith("\ufeff"):
            text = text[1:]
        if text == "":
            return []
    out, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
        if ch == "\n" and not quoted:
            rec = "".join(cur)
            if f["source"] == "archive" and rec.endswith("\r"):
                rec = rec[:-1]
            out.append(rec)
            cur = []
        else:
            cur.append(ch)
    ends_with_break = text.endswith("\n") and f["source"] == "archive"
    if not ends_with_break or cur:
        rec = "".join(cur)
        if f["source"] == "archive" and rec.endswith("\r"):
            rec = rec[:-1]
        out.append(rec)
    return out


def delimiter(f: dict) -> str:
    return "," if f["text"].count(",") > f["text"].count(";") else ";"


def fields(record: str, delim: str) -> list[str]:
    rows = list(csv.reader(io.StringIO(record, newline=""), delimiter=delim))
    return rows[0] if rows else []


def consolidate(folder: str) -> list[dict]:
    """Typed statements with member, record_no and received_at."""
    out = []
    for f in files(folder):
        recs = records(f)
        if len(recs) < 6:
            continue
        d = delimiter(f)
        header = fields(recs[5], d)
        flag_layout = "Debi/Credit" in header and "amount" in header
        for no, rec in enumerate(recs[6:], start=7):
            if rec == "":
                continue
            row = dict(zip(header, fields(rec, d)))

            def get(name):
                return row.get(name, "")

            if flag_layout:
                flag, amount = get("Debi/Credit"), get("amount")
                credit = amount if flag == "C" else ("0" if flag == "D" else None)
                debit = amount if flag == "D" else ("0" if flag == "C" else None)
            else:
                credit, debit = get("credit"), get("debit")
            desc = get("payment info") if "payment info" in header else get("description")
            out.append(
                dict(
                    raw=dict(
                        account_name=get("account_name"), datetime=get("datetime"),
                        transaction_id=get("transaction_id"), provider_name=get("provider_name"),
                        client_name=get("client_name"), currency=get("currency"), credit=credit,
                        debit=debit, commission=get("commission").replace(",", "."), description=desc,
                    ),
                    member=f["member"].split("/")[-1],
                    record_no=no,
                    received_at=f["received_at"],
                    account_name=get("account_name"),
                    datetime=stamp(get("datetime")),
                    transaction_id=get("transaction_id"),
                    provider_name=get("provider_name"),
                    client_name=get("client_name"),
                    currency=get("currency"),
                    credit=money(credit),
                    debit=money(debit),
                    commission=money(get("commission").replace(",", ".")),
                    description=desc,
                )
            )
    return out


def next_movement(statements: list[dict]) -> dict:
    """(member, record_no) -> (next_debit, next_commission)."""
    groups = defaultdict(list)
    for s in statements:
        groups[(s["client_name"], s["provider_name"], s["currency"])].append(s)
    out = {}
    for rows in groups.values():
        rows.sort(key=lambda s: (s["datetime"] is None, s["datetime"] or datetime.min, s["member"], s["record_no"]))
        for i, s in enumerate(rows):
            nxt = rows[i + 1] if i + 1 < len(rows) else None
            out[(s["member"], s["record_no"])] = (nxt["debit"], nxt["commission"]) if nxt else (None, None)
    return out


def credits(statements: list[dict]) -> list[dict]:
    nm = next_movement(statements)
    out = []
    for s in statements:
        nd, nc = nm[(s["member"], s["record_no"])]
        carried = s["credit"] is not None and nd is not None and s["credit"] == nd
        c = dict(s, commission=nc if carried else s["commission"])
        if c["credit"] is not None and c["credit"] > 0:
            out.append(c)
    return out


def typed_register(folder: str) -> list[dict]:
    out = []
    for r in table(folder, "register_entries"):
        out.append(
            dict(
                row_no=r["row_no"],
                account_name=r["account_name"],
                datetime=stamp(r["datetime"]),
                transaction_id=r["transaction_id"],
                provider_id=r["provider_id"],
                provider_name=r["provider_name"] if r["provider_name"] is not None else "nan",
                operation_type=r["operation_type"],
                currency=r["currency"],
                amount=money(r["amount"]),
                commission=money(r["commission"]),
                commentary=r["commentary"],
            )
        )
    return out


def strip4(a):
    if a is None:
        return None
    return a[:-4] if len(a) > 4 else ""


def fullness(creds: list[dict], register: list[dict]) -> list[dict]:
    index = defaultdict(list)
    for r in register:
        key = (strip4(r["account_name"]), r["provider_name"], r["currency"], r["amount"], r["datetime"])
        if None not in key:
            index[key].append(r)
    out = []
    for c in creds:
        key = (c["client_name"], c["provider_name"], c["currency"], c["credit"], c["datetime"])
        matches = index.get(key, []) if None not in key else []
        for r in matches or [None]:
            out.append(
                dict(
                    member=c["member"],
                    record_no=c["record_no"],
                    register_row_no=r["row_no"] if r else None,
                    commission_banks=c["commission"],
                    provider_name=c["provider_name"],
                    currency=c["currency"],
                    credit=c["credit"],
                    transaction_id_register=r["transaction_id"] if r else None,
                    amount=r["amount"] if r else None,
                    is_present_in_register=bool(r and r["transaction_id"] is not None),
                )
            )
    return out


def audit(full: list[dict], tariffs: list[dict]) -> list[dict]:
    t = {(x["bank"], x["currency"]): x for x in tariffs}
    out = []
    for f in full:
        tr = t.get((f["provider_name"], f["currency"]))
        rate = tr["payout_price"] if tr else None
        fee, amount = f["commission_banks"], f["amount"]
        fact = float(fee) / float(amount) if fee is not None and amount is not None and amount != 0 else None
        dict_rate = float(rate) if rate is not None else None
        var = fee - amount * rate if None not in (fee, amount, rate) else None
        out.append(
            dict(
                f,
                bank_fact_commission=fact,
                dict_commissions=dict_rate,
                is_correct_commission=fact is not None and dict_rate is not None and fact == dict_rate,
                commission_variance=var,
                is_within_tolerance=var is not None and abs(var) <= Decimal("0.005"),
            )
        )
    return out


def base(register: list[dict], aud: list[dict], tariffs: list[dict], providers: list[dict]) -> dict:
    """(year_month, provider, currency) -> component totals, as in the monthly base."""
    by_tx = defaultdict(list)
    for a in aud:
        if a["transaction_id_register"] is not None:
            by_tx[a["transaction_id_register"]].append(a)
    t = {(x["bank"], x["currency"]): x["price_per_month"] for x in tariffs}
    kind = {p["provider_name"]: p["kind"] for p in providers}
    zero = Decimal(0)
    groups: dict = {}
    for r in register:
        for a in by_tx.get(r["transaction_id"], [None]) if r["transaction_id"] is not None else [None]:
            if r["datetime"] is None or r["currency"] is None:
                continue
            price = t.get((r["provider_name"], r["currency"]), zero)
            inc, out_ = r["operation_type"] == "income", r["operation_type"] == "outcome"
            company = kind.get(r["provider_name"]) == "company"
            bank = kind.get(r["provider_name"]) == "bank"
            cb = a["commission_banks"] if a else None
            m = dict(
                io=r["amount"] if inc else zero,
                ic=r["commission"] if out_ else zero,
                oo=r["amount"] if out_ and not company else zero,
                oc=cb if inc else zero,
                osb=price if bank else zero,
                isc=price if company else zero,
            )
            inc_total = None if m["io"] is None or m["ic"] is None else m["io"] + m["ic"]
            out_total = None if m["oc"] is None or m["oo"] is None else m["oc"] + m["oo"]
            key = (r["datetime"].strftime("%Y-%m"), r["provider_name"], r["currency"])
            g = groups.setdefault(key, dict(io=zero, ic=zero, oo=zero, oc=zero, osb=None, isc=zero, inc=zero, out=zero))
            for k in ("io", "ic", "oo", "oc", "isc"):
                if m[k] is not None:
                    g[k] += m[k]
            if m["osb"] is not None:
                g["osb"] = m["osb"] if g["osb"] is None else max(g["osb"], m["osb"])
            if inc_total is not None:
                g["inc"] += inc_total
            if out_total is not None:
                g["out"] += out_total
    for g in groups.values():
        g["osb"] = g["osb"] if g["osb"] is not None else zero
        g["outcome"] = g["out"] + g["osb"]
        g["income"] = g["inc"] + g["isc"]
    return groups


def turnover(groups: dict) -> dict:
    out = {}
    for (ym, _p, cur), g in groups.items():
        o = out.setdefault((ym, cur), [Decimal(0), Decimal(0)])
        o[0] += g["income"]
        o[1] += g["outcome"]
    return {k: (i, o, i - o) for k, (i, o) in out.items()}


def file_facts(folder: str) -> list[dict]:
    """Per file: delimiter counts, header, layout, description column and data records."""
    out = []
    for f in files(folder):
        recs = records(f)
        d = delimiter(f)
        header = fields(recs[5], d) if len(recs) >= 6 else None
        if header is None:
            layout, desc, data = "unknown", None, 0
        else:
            layout = (
                "flag" if "Debi/Credit" in header and "amount" in header
                else "two_column" if "debit" in header and "credit" in header else "unknown"
            )
            desc = "payment info" if "payment info" in header else "description" if "description" in header else None
            data = sum(1 for r in recs[6:] if r != "")
        out.append(dict(
            source=f["source"], source_id=f["source_id"], member=f["member"],
            commas=f["text"].count(","), semicolons=f["text"].count(";"), delimiter=d,
            header=header, layout=layout, description_column=desc, data_records=data,
            received_at=f["received_at"], text=f["text"], records=recs,
        ))
    return out


def statement_errors(statements: list[dict], codes: set) -> list[tuple]:
    label = "Merging and Validating Banks' Records"
    out = []
    for s in statements:
        raw = s["raw"]
        key = f"{s['member']}:{s['record_no']}"
        bad = []
        if raw["account_name"] == "":
            bad.append("account_name")
        if stamp(raw["datetime"]) is None:
            bad.append("datetime")
        if raw["transaction_id"] == "":
            bad.append("transaction_id")
        if raw["currency"] not in codes:
            bad.append("currency")
        for f in ("debit", "credit", "commission"):
            if raw[f] is None or not _MONEY.fullmatch(raw[f]):
                bad.append(f)
        for f in bad:
            v = raw[f]
            shown = "null" if v is None else v
            out.append((label, key, f, v, f"{label} Row {key}: Invalid {f} '{shown}'"))
    return out


def neighbours(statements: list[dict]) -> dict:
    """(member, record_no) -> (previous row, next row) in the fee-carry order."""
    groups = defaultdict(list)
    for s in statements:
        groups[(s["client_name"], s["provider_name"], s["currency"])].append(s)
    out = {}
    for rows in groups.values():
        rows.sort(key=lambda s: (s["datetime"] is None, s["datetime"] or datetime.min, s["member"], s["record_no"]))
        for i, s in enumerate(rows):
            out[(s["member"], s["record_no"])] = (rows[i - 1] if i else None, rows[i + 1] if i + 1 < len(rows) else None)
    return out


def register_index(register: list[dict]) -> dict:
    index = defaultdict(list)
    for r in register:
        key = (strip4(r["account_name"]), r["provider_name"], r["currency"], r["amount"], r["datetime"])
        if None not in key:
            index[key].append(r)
    return index
