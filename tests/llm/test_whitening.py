"""Whitening against Python integers and a plain eigendecomposition; all vectors are made up for the tests."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from ledgerflow.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n int, component string"


@pytest.mark.parametrize("top", [1, 900, 1 << 40])
def test_counted_digits_give_exact_sums(top):
    draw = np.random.default_rng(4)
    for rows in (1, 63, 64, 300):
        x = draw.integers(-top, top + 1, (rows, 5))
        expected = [[sum(int(a) * int(b) for a, b in zip(x[:, i], x[:, j])) for j in range(5)] for i in range(5)]
        assert whitening.scatter(x).tolist() == expected


def made_vectors() -> list[tuple]:
    draw = random.Random(8)
    rows = [(i if i % 9 else None, [draw.gauss(0, 1 + k) + 50 for k in range(6)], 1, "x") for i in range(400)]
    rows += rows[:3] + [(900, [51.0] * 4, 1, "x")]
    return rows + [(901, None, 1, "x"), (902, [1.0, None], 1, "x"), (903, [math.nan] * 6, 1, "x"), (904, [-math.inf] * 6, 1, "x")]


def test_components_equal_a_plain_version(spark):
    rows = made_vectors()
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(3), 4).collect()
    x = [[math.floor(1024 * float(np.float32(c))) for c in v] + [0] * (6 - len(v)) for _, v, *_ in rows[:-4]]
    n, sums = len(x), [sum(column) for column in zip(*x)]
    offset = [[n * c - s for c, s in zip(row, sums)] for row in x]
    covariance = np.array([[float(Fraction(sum(o[i] * o[j] for o in offset), n**3)) for j in range(6)] for i in range(6)])
    variances, axes = np.linalg.eigh(covariance)
    values = np.array(offset) / n @ axes[:, ::-1] / np.sqrt(variances[::-1])
    for component in range(1, 5):
        rows_of = [r for r in found if r["component"] == component]
        got = sorted((str(r["vec_id"]), int(r["deviation"]), r["whitened"]) for r in rows_of)
        both = []
        for sign in (1, -1):
            both.append(sorted((str(r[0]), sum(c * c for c in o), sign * v[component - 1]) for r, o, v in zip(rows, offset, values)))
        assert any(
            [g[:2] for g in got] == [e[:2] for e in expected] and np.allclose([g[2] for g in got], [e[2] for e in expected], atol=1e-8)
            for expected in both
        )
        assert {r["n"] for r in rows_of} == {n}
        assert np.allclose([r["explained"] for r in rows_of], variances[-component] / variances.sum())
    assert max(r["identity_error"] for r in found) < 1e-9


def test_vectors_without_variance_give_no_rows(spark):
    equal = spark.createDataFrame([(1, [0.5, 0.5], 1, "x")] * 3, SCHEMA)
    assert whitening.whiten(equal, 2).count() == 0
    assert whitening.whiten(equal.limit(0), 2).count() == 0
