"""Whitened embeddings: principal components with mean zero and variance one.

The covariance comes from exact integer sums. Entries become integers, shifted to begin at
zero, and the binary digits of each dimension are packed over the rows into 64-bit words,
one plane per digit. The number of ones in two planes' common words, weighted by the
digits' values, adds up to the sum of the dimensions' products. A constant dimension of
ones gives the number of rows and the sums of the others by the same rule. These sums are
centred as integers, whatever their size, before any of them becomes a double.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows whose digits are counted at once.
ROWS = 4096


def integer_rows(vectors: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """``floor(scale * x)`` of all usable vectors as a matrix, and which vectors these are.

    Null vectors and those with null or non-finite entries are not usable; shorter ones end in zeros.
    """
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    entries = np.zeros((len(lengths), lengths.max(initial=0)))
    entries[np.arange(entries.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    usable = np.isfinite(entries).all(axis=1) & vectors.is_valid().to_numpy(zero_copy_only=False)
    return np.floor(entries[usable] * scale).astype(np.int64), usable


def scatter(x: np.ndarray) -> np.ndarray:
    """The exact sums of products of all pairs of columns, as Python integers."""
    least = x.min(axis=0)
    shifted = (x - least).view(np.uint64)
    rows, width = x.shape
    digits = max(1, int(shifted.max()).bit_length())
    ones = (shifted.T[:, None, :] >> np.arange(digits, dtype=np.uint64)[None, :, None] & np.uint64(1)).astype(np.uint8)
    planes = np.packbits(np.pad(ones, ((0, 0), (0, 0), (0, -rows % 64))), axis=2).reshape(width * digits, -1).view(np.uint64)
    common = np.stack([np.bitwise_count(planes & plane).sum(axis=1, dtype=np.int64) for plane in planes])
    # Digits that are worth more than 64 bits can hold are summed as Python integers.
    worth = 1 << np.arange(digits).astype(np.int64 if 2 * digits + rows.bit_length() < 63 else object)
    products = np.einsum("ipjq,p,q->ij", common.reshape(width, digits, width, digits).astype(worth.dtype), worth, worth)
    products, sums, least = products.astype(object), shifted.sum(axis=0).astype(object), least.astype(object)
    return products + np.outer(least, sums) + np.outer(sums, least) + rows * np.outer(least, least)


def _sums(vectors: DataFrame, scale: int) -> np.ndarray:
    """Sums of products over all rows; row and column 0 are those of the constant dimension."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1, 1), object)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                x, _ = integer_rows(batch.column("embedding").slice(start, ROWS), scale)
                if len(x):
                    added = scatter(np.hstack([np.ones((len(x), 1), np.int64), x]))
                    wider = max(len(total), len(added))
                    total = sum(np.pad(part, (0, wider - len(part)), constant_values=0) for part in (total, added))
        row, column = np.triu_indices(len(total))
        value = pa.array([Decimal(int(v)) for v in total[row, column]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_pydict({"row": row, "column": column, "value": value})

    found = vectors.select("embedding").mapInArrow(partial, "row long, column long, value decimal(38,0)")
    found = found.groupBy("row", "column").agg(F.sum("value").alias("value")).collect()
    sums = np.zeros((max((r["column"] for r in found), default=0) + 1,) * 2, object)
    for row, column, value in found:
        sums[row, column] = sums[column, row] = int(value)
    return sums


def whiten(vectors: DataFrame, components: int, scale: int = 1024) -> DataFrame:
    """The first ``components`` whitened components of every vector.

    Takes ``vec_id`` and ``embedding``, whose entries x count as the integers
    ``floor(scale * x)``. Returns a row per vector and component: ``vec_id``, ``component``
    (from 1, by falling variance), ``n``, the number of vectors, ``deviation``, the squared
    distance from the mean times n squared, exact, ``whitened``, ``explained``, the
    component's share of all variance, and ``identity_error``, by how much the covariance of
    the whitened components misses the identity at most.

    Rows with a null vector or a null or non-finite entry are left out. Null ids stay, and
    repeated rows each count. Shorter vectors end in zeros. Components without variance are
    left out, so equal vectors or an empty table give no rows. Other columns are ignored.
    """
    sums = _sums(vectors, scale)
    n, totals = sums[0, 0], sums[0, 1:]
    centred = n * sums[1:, 1:] - np.outer(totals, totals)
    covariance = (centred / (n * n or 1)).astype(np.float64)
    variances, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > 1e-12 * variances.sum()]
    axes = axes[:, order] / np.sqrt(variances[order])
    explained = variances[order] / variances.sum()
    error = float(np.abs(axes.T @ covariance @ axes - np.eye(len(order))).max(initial=0))
    largest = int(max(np.diag(centred), default=0)) * n * len(totals)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, usable = integer_rows(batch.column("embedding"), scale)
            x = np.pad(x, ((0, 0), (0, len(totals) - x.shape[1])))
            # No squared distance exceeds the sum of them all.
            offset = x * n - totals.astype(np.int64) if largest < 1 << 63 else x.astype(object) * n - totals
            deviation = np.repeat((offset * offset).sum(axis=1), len(order))
            rows = np.repeat(np.flatnonzero(usable), len(order))
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id").take(pa.array(rows)),
                "component": np.tile(np.arange(1, len(order) + 1, dtype=np.int32), len(x)),
                "n": np.full(len(rows), n, np.int64),
                "deviation": pa.array([Decimal(int(d)) for d in deviation], pa.decimal128(38, 0)),
                "whitened": ((offset / n).astype(np.float64) @ axes).ravel(),
                "explained": np.tile(explained, len(x)),
                "identity_error": np.full(len(rows), error),
            })

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    columns = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    return vectors.select("vec_id", "embedding").mapInArrow(project, f"vec_id {id_type}, {columns}")
