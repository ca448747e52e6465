"""Hard negatives for contrastive training: rows of other labels that score almost like an anchor's positives.

Anchors meet all rows in blocks. The scores of a block of anchors with a block of rows
are one matrix product of integers, which Strassen's recursion takes apart into seven
smaller products and exact additions. Two runs over the rows follow each other: the first
keeps each anchor's best rows of its own label, its positives, and the second the best
rows of other labels in the window below each positive. What is kept for an anchor is a
short list that merges with the lists of other blocks in any order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import cut

#: Matrices with a side of at most this many entries are multiplied directly.
DIRECT_SIDE = 32
#: Rows of the two kinds of blocks, and anchors whose lists one task keeps.
ANCHOR_ROWS, CANDIDATE_ROWS, ANCHORS_PER_TASK = 1024, 4096, 1 << 16


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices, exact wherever its entries fit in 64 bits."""
    (n, k), m = a.shape, b.shape[1]
    if min(n, k, m) <= DIRECT_SIDE:
        return _direct(a, b)
    a = np.pad(a, ((0, n % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, m % 2)))
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    p1 = strassen(a11 + a22, b11 + b22)
    p2 = strassen(a21 + a22, b11)
    p3 = strassen(a11, b12 - b22)
    p4 = strassen(a22, b21 - b11)
    p5 = strassen(a11 + a12, b22)
    p6 = strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:n, :m]


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 1 << 53:  # Doubles hold all these integers exactly and multiply faster.
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def best(rows: dict[str, np.ndarray], keys: list[str], limit: int) -> dict[str, np.ndarray]:
    """The first ``limit`` rows under equal ``keys``: higher ``score`` first, then smaller ``id``."""
    order = np.lexsort([rows["id"], ~rows["score"], *[rows[k] for k in keys]])
    rows = {name: column[order] for name, column in rows.items()}
    new = np.arange(len(order)) == 0
    for key in keys:
        new[1:] |= rows[key][1:] != rows[key][:-1]
    starts = np.flatnonzero(new)
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return {name: column[place < limit] for name, column in rows.items()}


def _packed(frame: DataFrame, rows: int) -> DataFrame:
    """``frame`` in blocks of about ``rows`` rows, each as the bytes of an Arrow stream."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, waiting[0].schema) as stream:
                stream.write_table(pa.Table.from_batches(waiting).combine_chunks())
            return pa.RecordBatch.from_pydict({"block": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                waiting.append(batch.slice(start, rows))
                if sum(b.num_rows for b in waiting) >= rows:
                    yield packed()
                    waiting.clear()
        if waiting:
            yield packed()

    return frame.mapInArrow(pack, "block binary")


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Lists of integers as the rows of a matrix; shorter ones end in zeros."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _scores(anchors: pa.Table, candidates: pa.Table) -> np.ndarray:
    a, b = _matrix(anchors["vector"]), _matrix(candidates["vector"])
    width = min(a.shape[1], b.shape[1])  # A longer vector only meets zeros from here on.
    return strassen(a[:, :width], b[:, :width].T)


def _kept(pairs: DataFrame, find: Callable[[pa.Table, pa.Table], dict[str, np.ndarray]], keys: list[str], limit: int) -> DataFrame:
    """The best ``limit`` rows under ``keys`` of what ``find`` gives for each pair of blocks."""
    columns = [*keys, "id", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, waiting, least = [], 0, 1 << 18

        def merged() -> dict[str, np.ndarray]:
            return best({c: np.concatenate([f[c] for f in found]) for c in columns}, keys, limit)

        for batch in batches:
            for anchors, candidates in zip(batch.column("anchors"), batch.column("candidates")):
                found.append(find(*(pa.ipc.open_stream(block.as_buffer()).read_all() for block in (anchors, candidates))))
                waiting += len(found[-1]["id"])
                if waiting > least:
                    found = [merged()]
                    waiting = len(found[0]["id"])
                    least = max(1 << 18, 2 * waiting)
        if found:
            yield pa.RecordBatch.from_pydict(merged())

    lists = pairs.mapInArrow(run, ", ".join(f"{c} long" for c in columns))
    first = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return lists.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= limit)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, scale: int = 256, margin: int = 80
) -> DataFrame:
    """Each anchor's positives with the hardest negatives just below them.

    Takes ``vec_id``, ``embedding`` and ``label``. Entries become ``floor(scale * x)``; a
    score is the exact inner product of these integers, and higher scores come first, then
    smaller ids. An anchor's positives are its first ``positives`` other rows of the same
    label. Its negatives for a positive are the first ``negatives`` rows of other labels that
    score at most as high as the positive and at least ``margin`` percent of it. Returns
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Scores up to a hundredth of the 64-bit range are exact.

    Rows with a null id, label or vector, or a null or non-finite entry take no part. Of rows
    that repeat an id, the one with the least label and vector counts. Shorter vectors end in
    zeros. Other columns are ignored; without anchors, positives or rows in a window there
    are no rows.
    """
    entry = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", entry))
    quantised = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")
    rows = usable.select(F.col("vec_id").cast("long").alias("id"), F.struct(F.col("label").cast("long").alias("label"), quantised, is_anchor.alias("is_anchor")).alias("row"))
    rows = cut(rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))
    candidates = cut(_packed(rows.select("id", "label", "vector"), CANDIDATE_ROWS)).withColumnRenamed("block", "candidates")
    anchors = rows.where("is_anchor").select("id", "label", "vector")

    def of_own_label(anchors: pa.Table, candidates: pa.Table) -> dict[str, np.ndarray]:
        scores = _scores(anchors, candidates)
        ids, others = anchors["id"].to_numpy(), candidates["id"].to_numpy()
        same = anchors["label"].to_numpy()[:, None] == candidates["label"].to_numpy()
        row, column = np.nonzero(same & (ids[:, None] != others))
        return best({"anchor_id": ids[row], "id": others[column], "score": scores[row, column]}, ["anchor_id"], positives)

    def in_windows(anchors: pa.Table, candidates: pa.Table) -> dict[str, np.ndarray]:
        scores = _scores(anchors, candidates)
        ids, others = anchors["id"].to_numpy(), candidates["id"].to_numpy()
        differs = anchors["label"].to_numpy()[:, None] != candidates["label"].to_numpy()
        found = []
        for place in range(positives):
            # Every anchor's positive of this place; a window without one is empty.
            held = [(p[place]["id"], p[place]["score"], 1) if place < len(p) else (0, 0, 0) for p in anchors["positives"].to_pylist()]
            positive, top, exists = np.array(held, np.int64).T[:, :, None]
            row, column = np.nonzero(differs & (exists > 0) & (scores <= top) & (100 * scores >= margin * top))
            rows = {"anchor_id": ids[row], "positive_id": positive[row, 0], "positive_score": top[row, 0], "id": others[column], "score": scores[row, column]}
            found.append(best(rows, ["anchor_id", "positive_id", "positive_score"], negatives))
        return {name: np.concatenate([f[name] for f in found]) for name in found[0]}

    def met(anchors: DataFrame) -> DataFrame:
        """Each block of anchors with each block of rows."""
        tasks = anchors.count() // ANCHORS_PER_TASK + 1
        return _packed(anchors.coalesce(tasks), ANCHOR_ROWS).withColumnRenamed("block", "anchors").crossJoin(candidates)

    nearest = _kept(met(anchors), of_own_label, ["anchor_id"], positives)
    nearest = nearest.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("positives"))
    led = cut(anchors.join(nearest, F.col("id") == F.col("anchor_id")).drop("anchor_id"))
    return _kept(met(led), in_windows, ["anchor_id", "positive_id", "positive_score"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
