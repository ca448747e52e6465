"""Streams over inputs that arrive in pieces, with a stop and restart in between.

The inputs of the smallest folder and of the odd folder are cut into many Parquet files (whole
archives per piece, register entries in row ranges, and loose files either whole or with their
lines dealt over all pieces) and delivered to landing folders in two waves; a stream runs to completion after
each wave with the same checkpoint. The final tables must equal the batch jobs.
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ledgerflow.operators import reconcile, reports
from ledgerflow.operators.statements import STATEMENT_COLUMNS
from ledgerflow.plans.pipeline import MonthEnd
from ledgerflow.streaming import continuous as c


def _pieces(table, key, n):
    ids = sorted(set(table.column(key).to_pylist()))
    for i in range(n):
        chosen = ids[i::n]
        yield table.filter(pc.is_in(table.column(key), value_set=pa.array(chosen, table.schema.field(key).type)))


def _land(folder, landing, wave, split_files):
    archives = pq.read_table(f"{folder}/statement_archives.parquet")
    lines = pq.read_table(f"{folder}/statement_lines.parquet")
    register = pq.read_table(f"{folder}/register_entries.parquet")
    if split_files:
        lines = lines.append_column("__part", pc.bit_wise_and(lines.column("line_no"), 3))
    register = register.append_column("__part", pc.divide(register.column("row_no"), 200))
    bookings = pq.read_table(f"{folder}/register_bookings.parquet")
    bookings = bookings.append_column("__part", pc.bit_wise_and(bookings.column("row_no"), 3))
    for name, tbl, key, n in (
        ("archives", archives, "archive_id", 4),
        ("lines", lines, "__part" if split_files else "file_id", 4 if split_files else 6),
        ("register", register, "__part", 7),
        ("bookings", bookings, "__part", 4),
    ):
        os.makedirs(f"{landing}/{name}", exist_ok=True)
        for i, piece in enumerate(_pieces(tbl, key, n)):
            if i % 2 != wave:
                continue
            if "__part" in piece.column_names:
                piece = piece.drop_columns(["__part"])
            pq.write_table(piece, f"{landing}/{name}/part-{i:03d}.parquet")


@pytest.fixture(scope="module", params=["sf001", "sf001 in scattered lines", "odd"])
def streamed(request, spark):
    name, *split_files = request.param.split(" ", 1)
    folder = request.getfixturevalue(name)
    landing = tempfile.mkdtemp(prefix="run-")
    m = MonthEnd(spark, folder)
    out = c.StreamTables(os.path.join(landing, "out"))
    for wave in (0, 1):
        _land(folder, landing, wave, split_files)
        src = c.StreamSources(
            archives=f"{landing}/archives",
            lines=f"{landing}/lines",
            register=f"{landing}/register",
            tariffs=m.inputs.tariffs,
            providers=m.inputs.providers,
            currency_codes=m.inputs.currency_codes,
            max_files_per_trigger=2,
        )
        c.start_month_end_refresh(spark, src, out).awaitTermination()
    return m, out


def _multiset(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_streamed_statements_equal_batch(streamed, spark):
    m, out = streamed
    assert _multiset(c.statements_table(spark, out), STATEMENT_COLUMNS) == _multiset(m.statements, STATEMENT_COLUMNS)


def test_streamed_register_equal_batch(streamed, spark):
    m, out = streamed
    got = c.register_table(spark, out)
    assert _multiset(got, got.columns) == _multiset(m.typed_register, got.columns)


def test_streamed_fullness_equal_batch(streamed, spark):
    m, out = streamed
    cols = list(reconcile.FULLNESS_COLUMNS)
    assert _multiset(c.fullness_table(spark, out), cols) == _multiset(m.fullness, cols)


def test_streamed_turnover_equal_batch(streamed, spark):
    m, out = streamed
    cols = ["year_month", "currency", "income", "outcome", "balance"]
    assert _multiset(c.turnover_table(spark, out), cols) == _multiset(reports.turnover_report(m.base), cols)


def test_streamed_errors_equal_batch(streamed, spark):
    from ledgerflow.operators import validation

    m, out = streamed
    cols = ["label", "row_key", "field", "value", "message"]
    s_err = c.statement_errors_table(spark, out)
    r_err = spark.read.parquet(out.register_validation_errors)
    assert _multiset(s_err, cols) == _multiset(
        validation.statement_validation_errors(m.raw_statements, m.inputs.currency_codes), cols)
    assert _multiset(r_err, cols) == _multiset(
        validation.register_validation_errors(m.inputs.register, m.inputs.currency_codes), cols)


def test_rows_of_the_newest_batch_are_read_without_a_shuffle(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    rows = spark.createDataFrame([("a", 1, 0), ("b", 2, 0), (None, 3, 0), ("a", 4, 1), ("c", 5, 1)], "key string, n int, batch_id bigint")
    marks = spark.createDataFrame([("a", 0), ("b", 0), ("a", 1), ("c", 1)], "key string, batch_id bigint")
    rows.write.partitionBy("batch_id").parquet(f"{folder}/rows")
    marks.write.partitionBy("batch_id").parquet(f"{folder}/marks")
    rows, marks = spark.read.parquet(f"{folder}/rows"), spark.read.parquet(f"{folder}/marks")
    assert sorted(r["n"] for r in c._latest(rows, marks, ["key"]).collect()) == [2, 3, 4, 5]
    assert sorted(r["n"] for r in c._latest(rows, marks, ["key"], 0).collect()) == [1, 2, 3]
    assert sorted(r["n"] for r in c._latest(rows, marks.limit(0), ["key"]).collect()) == [1, 2, 3, 4, 5]
    first = c._latest(rows.filter("batch_id = 1"), marks, ["key"])
    first.collect()
    final = first._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "Exchange" not in final and "Join" not in final
