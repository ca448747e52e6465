"""Helpers that the corpus operators share: row identity, shared storage and word arrays."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Texts go through numpy in slices of about this size, so a task's memory does not follow its input.
SLICE_BYTES = 4 << 20


def identified(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``row_key``, a hash of both.

    Rows with equal ``(doc_id, row_key)`` are repeats of one row. Every operator
    treats them alike, so results can be joined back on these two columns even
    where ids repeat or are null, and however often the rows are read again.
    """
    return documents.select("doc_id", "text", row_key())


def row_key() -> Column:
    return F.xxhash64(F.isnull("doc_id"), "doc_id", "text").alias("row_key")


def _keyed(frame: DataFrame) -> DataFrame:
    """With ``id_key`` for joins, which nulls would take no part in; ``row_key`` keeps null ids apart from this value."""
    kind = frame.schema["doc_id"].dataType
    return frame.withColumn("id_key", F.coalesce("doc_id", F.lit("0").cast(kind)))


def _matched(left: DataFrame, results: DataFrame, how: str) -> DataFrame:
    right = _keyed(results).drop("doc_id").withColumnsRenamed({"id_key": "result_id_key", "row_key": "result_row_key"})
    same = (F.col("id_key") == F.col("result_id_key")) & (F.col("row_key") == F.col("result_row_key"))
    return _keyed(left).join(right, same, how).drop("result_id_key", "result_row_key")


def join_results(left: DataFrame, results: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``(doc_id, row_key)``, where null ids equal each other."""
    return _matched(left, results, how).drop("id_key")


def whole_rows(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Each input row that has a result, once: all its columns as the struct ``row``, beside those of ``results``.

    ``results`` has a row for each ``(doc_id, row_key)`` at most. Of rows repeated
    with equal id and text, one stays.
    """
    rows = documents.select("doc_id", row_key(), F.struct("*").alias("row"))
    repeats = Window.partitionBy("id_key", "row_key").orderBy("row_key")
    return _matched(rows, results, "inner").withColumn("repeat", F.row_number().over(repeats)).where("repeat = 1").drop("id_key", "repeat")


def keep_rows(documents: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows of ``documents`` listed in ``kept`` by ``(doc_id, row_key)``, all columns as they were."""
    return whole_rows(documents, kept.select("doc_id", "row_key")).select("row.*")


def shared_root(spark: SparkSession) -> str:
    """The checkpoint folder, which all executors share.

    It comes from ``spark.checkpoint.dir``. Only a session inside one process may
    go without that setting; it then gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if context.master.split("[")[0] != "local":
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="checkpoints-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new folder below the shared one."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"


def cut(frame: DataFrame) -> DataFrame:
    """The same rows, computed once and read from the shared folder from now on."""
    shared_root(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The same rows, computed once and read from Parquet files in the shared folder, so unused columns are skipped."""
    folder = new_folder(frame.sparkSession, name)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at least one row and about ``limit`` bytes of ``column``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // limit
        edges = np.flatnonzero(np.diff(group)) + 1
        for start, end in zip([0, *edges], [*edges, batch.num_rows]):
            yield batch.slice(start, end - start)
    # Python workers live on between tasks: hand back what Arrow holds in reserve.
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words between ASCII white space, all texts in a row, and where each text's words begin (with the end).

    A null text has no words.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    offsets = lists.offsets.to_numpy()
    words = lists.flatten()
    full = pc.not_equal(words, "")
    before = np.concatenate(([0], np.cumsum(full.to_numpy(zero_copy_only=False), dtype=np.int64)))
    return words.filter(full), before[offsets - offsets[0]]


def word_ids(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """An integer for each word, equal for equal words, and the distinct words by that integer."""
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word; each distinct word is hashed once."""
    ids, distinct = word_ids(words)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, distinct.cast(pa.binary()).to_pylist()), np.uint64, len(distinct))
    return hashes[ids] if len(ids) else np.zeros(0, np.uint64)


def name_runs(ids: np.ndarray, length: int) -> np.ndarray:
    """A name for each run of ``length`` consecutive ids, by sorting: names are equal exactly if the runs are.

    Names of runs of n ids make pairs, whose sorted order names the runs of up to
    2n ids. The result is shorter than ``ids`` by ``length - 1``.
    """
    names, span = ids, 1
    if len(ids) < length:
        return np.zeros(0, np.int64)
    while span < length:
        step = min(span, length - span)
        first, second = names[:-step], names[step:]
        names = np.unique(first * (int(second.max()) + 1) + second, return_inverse=True)[1].astype(np.int64)
        span += step
    return names


def inside(starts: np.ndarray, length: int) -> np.ndarray:
    """For each run of ``length`` words over all texts: whether it lies within one text. ``starts`` as in split_words."""
    total = int(starts[-1])
    if total < length:
        return np.zeros(0, bool)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    return text[: total - length + 1] == text[length - 1 :]

