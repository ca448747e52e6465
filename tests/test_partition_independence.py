"""Results must not depend on how groups are cut into blocks and buckets.

Tiny line blocks force quoted records to cross block edges; coarse and fine
time buckets change which rows find their neighbour through the per-bucket
summary. Each variant must give the same rows as the default.
"""

from __future__ import annotations

import tempfile
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import reconcile
from ledgerflow.operators.fees import fee_carry_conflicts
from ledgerflow.operators.windows import numbered_rows
from ledgerflow.plans.pipeline import MonthEnd
from ledgerflow.sources.archives import LINE_SCHEMA
from ledgerflow.sources.records import file_records


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


# Made-up file: quoted fields that span two and three lines, an unquoted line,
# a doubled quote, and a blank record.
SYNTHETIC = [
    'a,"one',
    'two",b',
    "plain,line",
    '"x""y",z',
    "",
    '"first',
    "middle",
    'last",end',
    "tail",
]


@pytest.fixture(scope="module")
def lines(spark, sf001):
    m = MonthEnd(spark, sf001)
    extra = spark.createDataFrame(
        [("loose", -1, "made_up.csv", datetime(2024, 1, 1), i, t, False) for i, t in enumerate(SYNTHETIC, 1)],
        LINE_SCHEMA,
    )
    return m.lines.unionByName(extra)


@pytest.mark.parametrize("block", [1, 2, 3, 5])
def test_records_do_not_depend_on_block_size(lines, block):
    assert _rows(file_records(lines, block_size=block)) == _rows(file_records(lines))


def test_synthetic_records(lines):
    got = file_records(lines, block_size=2).filter(F.col("source_id") == -1).orderBy("record_no")
    assert [(r.record_no, r.first_line_no, r.text) for r in got.collect()] == [
        (1, 1, 'a,"one\ntwo",b'),
        (2, 3, "plain,line"),
        (3, 4, '"x""y",z'),
        (4, 5, ""),
        (5, 6, '"first\nmiddle\nlast",end'),
        (6, 9, "tail"),
    ]


@pytest.mark.parametrize("bucket", ["second", "minute", "day", "year"])
def test_neighbours_do_not_depend_on_bucket(spark, sf001, bucket):
    m = MonthEnd(spark, sf001)
    assert _rows(reconcile.next_movement(m.statements, bucket)) == _rows(reconcile.next_movement(m.statements))
    assert _rows(reconcile.uncarried_debit_fees(m.statements, bucket)) == _rows(reconcile.uncarried_debit_fees(m.statements))


@pytest.mark.parametrize("bucket", ["second", "year"])
def test_fee_conflicts_do_not_depend_on_bucket(spark, odd, bucket):
    m = MonthEnd(spark, odd)
    assert _rows(fee_carry_conflicts(m.statements, bucket)) == _rows(fee_carry_conflicts(m.statements))


def test_numbers_follow_the_order(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    names = spark.range(1000).select((F.col("id") % 7).alias("a"), F.when(F.col("id") % 5 > 0, F.col("id")).alias("b"), "id")
    got = numbered_rows(names, ("a", "b", "id"), folder, "position").orderBy("position").collect()
    order = sorted(((i % 7, i % 5 == 0, i) for i in range(1000)))
    assert [(r.position, r.id) for r in got] == [(n, i) for n, (_, _, i) in enumerate(order, 1)]
    assert numbered_rows(names.filter("id < 0"), ("a", "b", "id"), folder, "position").count() == 0
