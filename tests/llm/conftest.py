"""Small tables for the corpus operators; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

WHITE = [" ", " ", " ", "\n", "\t", "  ", "\r\n"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents with repeats, near copies, shared passages, nulls, odd white space and columns with clashing names."""
    draw = random.Random(5)
    words = [a + b for a in ["ka", "Lo", "mi", "é", "ß", "日本", "<b>", "#"] for b in ["ra", "n", "", "ti.", "s,"]]
    text = lambda n: "".join(draw.choice(words) + draw.choice(WHITE) for _ in range(n))
    passage = text(60)
    texts = [text(draw.choice([0, 1, 3, 10, 40, 80, 200])) for _ in range(60)]
    texts += [text(20) + passage + text(20) for _ in range(6)] + [passage, passage.replace(" ", "\n"), passage + " x"]
    texts += [None, None, "", " \n ", "a", "A", "ka " * 300, "!!! ###", text(6000)]
    rows = [(i, t, ["b", "a", None, "c"][i % 4], i, 1, 2) for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (4, "another text", "a", 4, 1, 2), (None, texts[7], "a", 1, 1, 2), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, row_key long, component long").repartition(5).cache()
