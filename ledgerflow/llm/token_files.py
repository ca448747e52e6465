"""Token ids in Arrow files that give any training sequence without reading the rest.

A file holds the ids of a range of documents in a row, cut into sequences of equal
length: record batches with the fixed-size lists ``input_ids`` and ``mask`` (false
where the last sequence is padded). Fixed-size lists lie in memory as plain arrays,
so a memory-mapped file yields sequence ``i`` as a view, without copying. A second
Arrow file beside it says where each document begins.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import SLICE_BYTES, identified, slices
from ledgerflow.llm.tokens import encoder

#: Ids in a sequence, and sequences in a record batch.
SEQUENCE = 2048
BATCH = 512
INDEX = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file:///") else uri)


class _Writer:
    """Writes ids as they come, a record batch at a time."""

    def __init__(self, store: fs.FileSystem, path: str, id_type: pa.DataType):
        self.schema = pa.schema([("input_ids", pa.list_(id_type, SEQUENCE)), ("mask", pa.list_(pa.bool_(), SEQUENCE))])
        self.ids = store.open_output_stream(path + ".arrow")
        self.index = store.open_output_stream(path + ".index.arrow")
        self.sequences, self.documents = pa.ipc.new_file(self.ids, self.schema), pa.ipc.new_file(self.index, INDEX)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_ids = 0

    def add(self, doc_ids: list, ids: list[np.ndarray]) -> None:
        sizes = np.array([len(x) for x in ids], np.int64)
        starts = self.n_ids + np.cumsum(sizes) - sizes
        self.documents.write_batch(pa.record_batch([pa.array(doc_ids, pa.int64()), pa.array(starts), pa.array(sizes)], schema=INDEX))
        self.waiting += ids
        self.n_waiting += int(sizes.sum())
        self.n_ids += int(sizes.sum())
        if self.n_waiting >= BATCH * SEQUENCE:
            self._flush(self.n_waiting // (BATCH * SEQUENCE) * BATCH * SEQUENCE)

    def _flush(self, upto: int) -> None:
        ids = np.concatenate([*self.waiting, np.zeros(0, "<u4")])
        self.waiting, self.n_waiting = [ids[upto:]], max(0, self.n_waiting - upto)
        ids = ids[:upto]
        padded = np.zeros(-(-len(ids) // SEQUENCE) * SEQUENCE, self.schema.field("input_ids").type.value_type.to_pandas_dtype())
        padded[: len(ids)] = ids
        mask = pa.array(np.arange(len(padded)) < len(ids))
        lists = [pa.FixedSizeListArray.from_arrays(x, SEQUENCE) for x in (pa.array(padded), mask)]
        for at in range(0, len(lists[0]), BATCH):
            self.sequences.write_batch(pa.record_batch([x.slice(at, BATCH) for x in lists], schema=self.schema))

    def close(self) -> None:
        if self.n_waiting:
            self._flush(self.n_waiting)
        for x in (self.sequences, self.documents, self.ids, self.index):
            x.close()


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Encode whole texts, write them in ascending ``doc_id`` order, and return the list of files.

    ``tokenizer`` is the content of a tokenizer file. ``end_id`` follows each document;
    a null text is empty and so has that id alone. Rows with null ids come first, rows
    with one id lie together. Other columns are ignored. The list has a row per file:
    ``part`` (its place in the order), ``path`` (without ``.arrow``), ``n_ids`` and
    ``first`` (ids in all files before it). It is also kept in ``folder``, and it names
    only files of tasks that ended well; a task that ran twice leaves a file that no
    list names. An empty table gives an empty list.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)
    small_ids = encoder(tokenizer).size <= 1 << 16

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        writer = None
        for batch in slices(batches, limit=4 * SLICE_BYTES):
            if writer is None:
                store, root = _open(folder)
                store.create_dir(root)
                name = f"part-{part:05d}-{uuid.uuid4().hex}"
                writer = _Writer(store, f"{root}/{name}", pa.uint16() if small_ids else pa.uint32())
            writer.add(batch.column("doc_id").to_pylist(), encoder(shared.value).encode(batch.column("text"), end_id))
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pylist([{"part": part, "path": f"{folder}/{name}", "n_ids": writer.n_ids}])

    ordered = identified(documents).repartitionByRange("doc_id", "row_key").sortWithinPartitions("doc_id", "row_key")
    ordered.select("doc_id", "text").mapInArrow(write, "part long, path string, n_ids long").write.parquet(f"{folder}/files")
    return listed_files(spark, folder)


def read_documents(files: DataFrame) -> DataFrame:
    """Every document of the listed files: ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids`` (little-endian unsigned 32-bit)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            store, path = _open(row["path"])
            with store.open_input_file(path + ".arrow") as ids, store.open_input_file(path + ".index.arrow") as index:
                sequences, documents = pa.ipc.open_file(ids), pa.ipc.open_file(index)
                held, held_from, at = np.zeros(0, "<u4"), 0, 0
                for i in range(documents.num_record_batches):
                    part = documents.get_batch(i)
                    starts, sizes = part.column("start").to_numpy(), part.column("n_tokens").to_numpy()
                    held, held_from = held[starts[0] - held_from :], int(starts[0])
                    more = [held]
                    while held_from + sum(map(len, more)) < starts[-1] + sizes[-1]:
                        more.append(sequences.get_batch(at).column("input_ids").flatten().to_numpy().astype("<u4"))
                        at += 1
                    held = np.concatenate(more)
                    found = [held[s : s + n].tobytes() for s, n in zip(starts - held_from, sizes)]
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id"), pa.array(starts + row["first"]), part.column("n_tokens"), pa.array(found, pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )

    return files.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def read_sequence(path: str, number: int) -> tuple[np.ndarray, pa.Array]:
    """Ids and mask of one sequence of a local file (``path`` without ``.arrow``), as views of the mapped file."""
    file = pa.ipc.open_file(pa.memory_map(path + ".arrow"))
    batch = file.get_batch(number // BATCH)
    ids, mask = (batch.column(name)[number % BATCH].values for name in ("input_ids", "mask"))
    return ids.to_numpy(zero_copy_only=True), mask


def listed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The list of files written to ``folder``."""
    # One row per file: a list that one task orders with ease.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(f"{folder}/files").withColumn("first", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
