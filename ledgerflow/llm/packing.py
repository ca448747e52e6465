"""Packing documents into training sequences by multiway differencing.

Documents longer than a window fill whole windows first. What is left of them is
dealt to windows by the Karmarkar-Karp method: partial partitions are merged two at
a time, the fullest windows of one with the emptiest of the other, so that their
imbalances cancel out and all windows come out nearly equal. The last few ids are
levelled by cutting a piece in two. The number of windows follows the number of ids;
what exceeds the capacity of the full ones opens more windows, whose lengths are
powers of two and which thus need no padding either.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import identified, slices
from ledgerflow.llm.tokens import encoder

WINDOW = 2048
#: Ids that are packed together. More would hardly make windows more equal.
TOGETHER = 1 << 18

#: Of a document: its number, first id and number of ids.
Piece = tuple[int, int, int]


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal items to ``windows`` lists of nearly equal total size; returns each list's item numbers."""
    tie = count()
    # A partition: total and items of its windows that hold any, fullest first. The largest imbalance is merged first.
    heap = [(-size, next(tie), [(size, [i])]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        one, other = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        # Fullest to emptiest: only windows beyond the number there are have to share.
        alone = len(one) - max(0, len(one) + len(other) - windows)
        apart = len(other) - (len(one) - alone)
        shared = [(a + b, items + more) for (a, items), (b, more) in zip(one[alone:], reversed(other[apart:]))]
        merged = sorted(one[:alone] + shared + other[:apart], key=lambda w: -w[0])
        least = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (least - merged[0][0], next(tie), merged))
    dealt = [items for _, items in heap[0][2]] if heap else []
    return dealt + [[] for _ in range(windows - len(dealt))]


def _take(pieces: list[Piece], size: int) -> list[Piece]:
    """Remove ``size`` ids from the end of ``pieces``, cutting one piece if need be."""
    taken = []
    while size:
        number, start, length = pieces.pop()
        if length > size:
            pieces.append((number, start, length - size))
            start, length = start + length - size, size
        taken.append((number, start, length))
        size -= length
    return taken


def fill(pieces: list[Piece], window: int = WINDOW) -> tuple[list[list[Piece]], list[Piece]]:
    """Sequences of exactly ``window`` ids, and pieces with the few ids that are left over."""
    full = [[(i, start + at, window)] for i, start, length in pieces for at in range(0, length - window + 1, window)]
    rest = [(i, start + length - length % window, length % window) for i, start, length in pieces if length % window]
    rest.sort(key=lambda p: p[2])
    windows, excess = divmod(sum(p[2] for p in rest), window)
    # The excess comes from the longest pieces, where cuts matter least.
    left = _take(rest, excess)
    if not windows:
        return full, left
    dealt = [[rest[i] for i in items] for items in difference([p[2] for p in rest], windows)]
    spare: list[Piece] = []
    for held in dealt:
        held.sort(key=lambda p: p[2])
        spare += _take(held, max(0, sum(p[2] for p in held) - window))
    for held in dealt:
        held += _take(spare, window - sum(p[2] for p in held))
    return full + dealt, left


def close(left: list[Piece]) -> list[list[Piece]]:
    """Sequences for the last ids, whose lengths are falling powers of two."""
    ids = sum(p[2] for p in left)
    return [_take(left, 1 << bit) for bit in reversed(range(ids.bit_length())) if ids >> bit & 1]


def pack(sizes: list[int], window: int = WINDOW) -> list[list[Piece]]:
    """Sequences of at most ``window`` ids that hold every id of all documents once."""
    sequences, left = fill([(i, 0, size) for i, size in enumerate(sizes)], window)
    return sequences + close(left)


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 1, window: int = WINDOW) -> DataFrame:
    """Training sequences that hold every id of whole documents once, without padding.

    ``tokenizer`` is the content of a tokenizer file; ``end_id`` follows each document,
    and a null or empty text has that id alone. Returns a row per piece of a document:
    ``doc_id``, ``start`` and ``length`` (in the document's ids), ``doc_tokens``,
    ``sequence_id``, ``offset`` (in the sequence) and ``ids`` (little-endian unsigned
    32-bit). Only the last sequences of a task are shorter than ``window``. Very long texts are
    cut into many pieces. Repeated rows and rows with null ids are packed like others. Other
    columns are ignored; an empty table gives no rows. Each task packs what it reads: nothing is
    shuffled, and a task that runs again yields whole sequences again.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def rows_of(sequences: list[list[Piece]], documents: dict[int, tuple], first: int) -> pa.RecordBatch:
        rows = []
        for sequence, held in enumerate(sequences, first):
            offset = 0
            for number, start, length in held:
                doc_id, ids = documents[number]
                rows.append((doc_id, start, length, len(ids), sequence, offset, ids[start : start + length].tobytes()))
                offset += length
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        types = [id_type, *[pa.int64()] * 5, pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nonlocal id_type
        following, numbers = TaskContext.get().partitionId() << 36, count()
        documents: dict[int, tuple] = {}
        pieces, waiting = [], 0
        for batch in slices(batches):
            id_type = batch.schema.field("doc_id").type
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder(shared.value).encode(batch.column("text"), end_id)):
                number = next(numbers)
                documents[number] = doc_id, ids
                pieces.append((number, 0, len(ids)))
                waiting += len(ids)
                if waiting >= TOGETHER:
                    sequences, pieces = fill(pieces, window)
                    yield rows_of(sequences, documents, following)
                    following += len(sequences)
                    # What is left over goes into the next sequences.
                    documents = {number: documents[number] for number, _, _ in pieces}
                    waiting = sum(p[2] for p in pieces)
        if pieces:
            sequences, left = fill(pieces, window)
            yield rows_of(sequences + close(left), documents, following)

    id_type = pa.int64()
    rows = identified(documents).select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(packed, f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """Whole sequences of ``pack_documents``: ``sequence_id``, ``length`` and ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("parts")).select(
        "sequence_id", "length", F.aggregate("parts", F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"])).alias("ids")
    )
