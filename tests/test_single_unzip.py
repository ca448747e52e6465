"""Each archive member is unzipped once, however many branches of a job read it."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest

from ledgerflow.plans import jobs
from ledgerflow.sources import archives


@pytest.mark.parametrize("job", [jobs.turnover_report, jobs.redelivered_files, jobs.file_headers])
def test_members_are_unzipped_once(spark, sf001, monkeypatch, job):
    spark.catalog.clearCache()
    seen = tempfile.mkdtemp(prefix="run-")
    members = archives._members

    def counted(batches):
        for member in members(batches):
            with open(os.path.join(seen, str(os.getpid())), "a") as log:
                log.write(f"{member[0]} {member[2]}\n")
            yield member

    monkeypatch.setattr(archives, "_members", counted)
    job(spark, sf001).collect()
    opened = Counter(line for name in os.listdir(seen) for line in open(os.path.join(seen, name)))
    assert opened and set(opened.values()) == {1}


def test_a_member_with_one_long_line_and_without_a_last_line_break():
    long = "x" * 3_000_000
    assert list(archives._pieces([long + "\n", "end"])) == [(long, False), ("end", False)]
    assert list(archives._pieces(["\n"])) == [("", False), ("", True)]
    assert list(archives._pieces([])) == [("", True)]
