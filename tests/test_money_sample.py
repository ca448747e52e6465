"""The monetary-unit sample against fractions in plain Python, on whole tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from fractions import Fraction

import bruteforce as bf
import pytest

from ledgerflow.operators.sampling import audit_money_sample
from ledgerflow.plans import jobs
from ledgerflow.plans.pipeline import MonthEnd


def plain_sample(folder: str, n: int, start: Fraction) -> Counter:
    amounts, sample = defaultdict(list), Counter()
    for r in sorted(bf.typed_register(folder), key=lambda r: r["row_no"]):
        if r["currency"] is not None and r["amount"] is not None and r["amount"] > 0:
            amounts[r["currency"]].append(r)
    for rows in amounts.values():
        total, end = sum(Fraction(r["amount"]) for r in rows), Fraction(0)
        for r in rows:
            begin, end = end, end + Fraction(r["amount"])
            hits = math.ceil(end * n / total - start) - math.ceil(begin * n / total - start)
            if hits:
                sample[r["row_no"], r["currency"], r["amount"], hits] += 1
    return sample


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_sample_equals_a_plain_one(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    assert Counter(map(tuple, jobs.audit_money_sample(spark, folder).collect())) == plain_sample(folder, 500, Fraction(1, 2))
    typed = MonthEnd(spark, folder).typed_register
    for n, start in ((7, 0.0), (3000, 0.25)):
        found = audit_money_sample(typed, n, start, block_rows=100).collect()
        assert Counter(map(tuple, found)) == plain_sample(folder, n, Fraction(start))
        hits = Counter()
        for r in found:
            hits[r["currency"]] += r["hits"]
        assert set(hits.values()) == {n}
