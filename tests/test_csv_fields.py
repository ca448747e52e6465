"""The quote-aware field splitter against Python's csv module on generated records."""

from __future__ import annotations

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow.functions.parsing import csv_fields

# Made-up field text mixing both delimiters, quotes, line breaks and Unicode.
FIELD = st.text(alphabet=st.sampled_from(list('ab ,;"\n\r1é送')), max_size=12)
RECORD = st.lists(FIELD, min_size=1, max_size=6)


def _write(fields: list[str], delimiter: str) -> str:
    buf = io.StringIO()
    csv.writer(buf, delimiter=delimiter, lineterminator="").writerow(fields)
    return buf.getvalue()


@settings(max_examples=40, deadline=None)
@given(st.lists(RECORD, min_size=1, max_size=25), st.sampled_from([",", ";"]))
def test_split_matches_csv_module(spark, records, delimiter):
    texts = [_write(r, delimiter) for r in records]
    expected = [next(csv.reader(io.StringIO(t, newline=""), delimiter=delimiter), []) for t in texts]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = df.select("i", csv_fields(F.col("text"), F.lit(delimiter)).alias("f")).orderBy("i").collect()
    assert [list(r.f) for r in got] == expected
