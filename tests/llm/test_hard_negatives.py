"""Hard negatives against a plain search; all vectors are made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id long, anchors string"


def made_vectors(seed: int) -> list[tuple]:
    """Vectors with ties, copies, unequal lengths, and entries or labels that rule a row out."""
    draw = random.Random(seed)
    rows = []
    for i in range(260):
        vector = [draw.choice([-0.5, 0.0, 0.25, 0.3, 0.9]) for _ in range(draw.choice([34, 34, 34, 40]))]
        rows.append((i, vector, draw.randrange(3), 7, "x"))
    rows += [(500, None, 1, 1, "x"), (510, [0.1] * 34, None, 1, "x"), (520, [0.1, None] * 17, 1, 1, "x"), (None, [0.9] * 34, 1, 1, "x")]
    rows += [(530, [math.inf] * 34, 1, 1, "x"), (540, [math.nan] * 34, 1, 1, "x"), (550, [], 2, 1, "x"), (560, [0.9] * 34, 9, 1, "x")]
    return rows + rows[:3]


def plain(rows: list[tuple]) -> list[tuple]:
    usable = {}
    for i, vector, label, *_ in rows:
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            usable[i] = ([math.floor(256 * float(np.float32(x))) for x in vector], label)
    found = []
    for anchor, (vector, label) in usable.items():
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, own) for i, (v, own) in usable.items() if i != anchor)
        for positive, i, own in [s for s in scored if s[2] == label][:5]:
            window = [s for s in scored if s[2] != label and -80 * positive <= -100 * s[0] <= -100 * positive][:5]
            found += [(anchor, i, rank, n, -positive, -score) for rank, (score, n, _) in enumerate(window, 1)]
    return sorted(found)


@pytest.mark.parametrize("blocks", [(16, 40), (1024, 4096)])
def test_negatives_equal_a_plain_search(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", blocks[0])
    monkeypatch.setattr(hard_negatives, "CANDIDATE_ROWS", blocks[1])
    rows = made_vectors(3)
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain(rows)


def test_strassen_is_exact():
    draw = np.random.default_rng(1)
    for shape in [(1, 1, 1), (40, 33, 71), (100, 65, 130), (64, 0, 40)]:
        for top in (1 << 9, 1 << 28):
            a, b = draw.integers(-top, top, shape[:2]), draw.integers(-top, top, shape[1:])
            assert (hard_negatives.strassen(a, b) == a @ b).all()


def test_an_empty_table_gives_no_rows(spark):
    vectors = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).count() == 0
