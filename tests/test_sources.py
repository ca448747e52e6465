"""Readers: branch register exports and the fee schedule helpers."""

from __future__ import annotations

import os

from ledgerflow.operators.register import typed_register
from ledgerflow.sources.branches import branch_entries
from ledgerflow.sources.tables import REGISTER_TEXT_COLUMNS, tariff_table, union_tariffs

# Made-up export: a byte order mark, a blank record before the header, reordered and unknown
# columns, a quoted commentary with a comma, a quote and a line break, a quote after ';', and
# a record without its last field.
EXPORT = [
    "\ufeff\r",
    "transaction_id,branch,currency,provider_name,datetime,amount,commentary\r",
    'T1,North,USD,Gold Fix,2023-01-05 10:00:00,1000,"top-up, ""first""\r',
    'second line"\r',
    "  \r",
    'T4,a;"b,usd,,2023-1-10 8:0:0,400\r',
]


def test_branch_entries(spark):
    exports = spark.createDataFrame([(7, "made_up.csv", n, t) for n, t in enumerate(EXPORT, 1)], "file_id bigint, file_name string, line_no int, text string")
    df = branch_entries(exports)
    assert df.columns == ["file_id", "record_no", *REGISTER_TEXT_COLUMNS]
    rows = {r.transaction_id: r for r in df.collect()}
    assert set(rows) == {"T1", "T4"}
    assert rows["T1"].commentary == 'top-up, "first"\nsecond line' and rows["T1"].account_name is None
    assert rows["T4"].provider_name is None and rows["T4"].commentary is None and rows["T4"].currency == "usd"
    typed = {r.transaction_id: r for r in typed_register(df.withColumnRenamed("record_no", "row_no")).collect()}
    assert typed["T4"].provider_name == "nan" and str(typed["T4"].datetime) == "2023-01-10 08:00:00"


def test_tariff_helpers(spark, sf001):
    t = spark.read.parquet(os.path.join(sf001, "tariffs.parquet"))
    doubled = union_tariffs(t, t)
    assert doubled.count() == 2 * t.count()
    one = tariff_table(doubled)
    assert one.count() == t.select("bank", "currency").distinct().count()
