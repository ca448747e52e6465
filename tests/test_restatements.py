"""Report 1 as it stood at each month's close, against one plain run per month over what was known then."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import bruteforce as bf
import pytest

from ledgerflow.plans import jobs


def plain_report(folder: str, close: datetime | None) -> dict:
    """Report 1 from the files and register entries received up to ``close``."""
    booked = {r["row_no"]: r["booked_at"] for r in bf.table(folder, "register_bookings")}
    in_time = lambda at: close is None or at is None or at <= close
    statements = [s for s in bf.consolidate(folder) if in_time(s["received_at"])]
    register = [r for r in bf.typed_register(folder) if in_time(booked.get(r["row_no"]))]
    tariffs, providers = bf.table(folder, "tariffs"), bf.table(folder, "providers")
    audit = bf.audit(bf.fullness(bf.credits(statements), register), tariffs)
    return bf.turnover(bf.base(register, audit, tariffs, providers))


@pytest.mark.parametrize("folder_name, grace_days", [("sf0.001", 5), ("odd", 5), ("sf0.001", 0)])
def test_restatements_equal_a_run_per_month(spark, folder_name, grace_days):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    expected, closed = {}, {}
    for (month, currency), now in plain_report(folder, None).items():
        if month not in closed:
            year, number = map(int, month.split("-"))
            closed[month] = plain_report(folder, datetime(year + number // 12, number % 12 + 1, 1) + timedelta(days=grace_days))
        then = closed[month].get((month, currency), (0, 0))
        expected[month, currency] = (*then[:2], *now[:2], now[0] - then[0], now[1] - then[1])
    found = {tuple(r[:2]): tuple(r[2:]) for r in jobs.month_restatements(spark, folder, grace_days).collect()}
    assert found == expected
    assert any(row[-1] for row in found.values())
