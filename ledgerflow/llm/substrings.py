"""Removal of passages that occur more than once, by super-k-mer partitioning.

A window is a run of consecutive words. Its minimiser is the run of a few words
inside it whose hash is least, so equal windows have equal minimisers. Consecutive
windows that share one travel together, as one packed string, to the minimiser's
bucket, where sorting finds the windows that occur more than once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import hash_words, identified, inside, join_results, name_runs, slices, split_words, word_ids

#: Words of a window, and of a minimiser.
WINDOW = 35
GRAM = 8
#: Super-k-mers that one bucket holds at most. The windows of larger ones are counted one by one.
BUCKET_LIMIT = 2000
#: Super-k-mers of whole buckets that are sorted at once.
SORTED_TOGETHER = 20_000
#: Bits of a minimiser's sort key that hold its place, so that the first of equal ones wins.
_PLACE = 28


def _least(values: np.ndarray, length: int) -> np.ndarray:
    """The least value in each run of ``length`` values."""
    span = 1
    while span < length:
        step = min(span, length - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def super_k_mers(words: pa.Array, starts: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows within one text that share the place of their minimiser.

    ``words`` and ``starts`` as from ``split_words``. Returns each run's minimiser,
    first window (a place in ``words``) and number of windows.
    """
    whole = np.flatnonzero(inside(starts, window))
    if not len(whole):
        return np.zeros(0, np.int64), whole, whole
    hashes = hash_words(words)
    grams = np.zeros(len(hashes) - gram + 1, np.uint64)
    for i in range(gram):
        grams = (grams ^ hashes[i : i + len(grams)]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(32)
    places = np.arange(len(grams), dtype=np.uint64)
    keys = (grams >> np.uint64(_PLACE) << np.uint64(_PLACE)) | places
    least = (_least(keys, window - gram + 1)[whole] & np.uint64((1 << _PLACE) - 1)).astype(np.int64)
    text = np.searchsorted(starts, whole, side="right")
    new = np.flatnonzero(np.concatenate(([True], (least[1:] != least[:-1]) | (text[1:] != text[:-1]))))
    return grams[least[new]].view(np.int64), whole[new], np.diff([*new, len(whole)])


def covered_spans(bucket: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Word numbers covered by windows that occur more than once in the packed strings of ``bucket``."""
    words, starts = split_words(bucket.column("words").cast(pa.string()))
    names, whole = name_runs(word_ids(words)[0], window), inside(starts, window)
    again = np.flatnonzero(whole & (np.bincount(names[whole], minlength=int(names.max()) + 1)[names] > 1))
    row = np.searchsorted(starts, again, side="right") - 1
    new = np.flatnonzero(np.concatenate(([True], (np.diff(again) > 1) | (np.diff(row) > 0)))) if len(again) else again
    ends = np.concatenate((again[new[1:] - 1], again[-1:]))
    row, first = row[new], bucket.column("first").to_numpy()
    shift = first[row] - starts[row]
    columns = [bucket.column(c).take(pa.array(row)) for c in ("doc_id", "row_key")]
    return pa.RecordBatch.from_arrays(
        [*columns, pa.array((again[new] + shift).astype(np.int32)), pa.array((ends + window + shift).astype(np.int32))], ["doc_id", "row_key", "first", "last"]
    )


def remove_repeated(documents: DataFrame, window: int = WINDOW, gram: int = GRAM, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Every text without the words covered by a window that also starts anywhere else.

    Takes ``doc_id`` and ``text``. Returns a row per input row: ``doc_id``,
    ``row_key``, ``n_words``, ``n_removed`` and ``text``, the words left, joined by
    single spaces. All occurrences of a repeated window go, the first one too, and
    windows are judged on the input, not on what is left of it. Null and empty texts
    have no words. Repeated rows are repeats of each other's windows. Other columns
    are ignored; an empty table gives no rows.

    Texts are read once for minimisers alone. Only runs whose minimiser occurs
    elsewhere travel as text, since no other window can occur twice. A bucket with
    over ``bucket_limit`` runs is not gathered: equal runs are counted there first, and
    then the windows of different ones, by a 128-bit hash.
    """
    rows = identified(documents)
    kind = rows.schema["doc_id"].dataType.simpleString()
    keys = f"doc_id {kind}, row_key long"
    spans = f"{keys}, first int, last int"

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, starts = split_words(batch.column("text"))
            minimiser, first, n = super_k_mers(words, starts, window, gram)
            text = np.searchsorted(starts, first, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(text)) for c in ("doc_id", "row_key")), pa.array(minimiser), pa.array((first - starts[text]).astype(np.int32)), pa.array(n.astype(np.int32))],
                ["doc_id", "row_key", "minimiser", "first", "n"],
            )

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The packed string of each listed run."""
        for batch in slices(batches):
            found = {name: [] for name in ("doc_id", "row_key", "minimiser", "first", "words")}
            for row in batch.to_pylist():
                words = row["text"].split()
                for run in row["runs"]:
                    text = b" ".join(words[run["first"] : run["first"] + run["n"] + window - 1])
                    for name, value in zip(found, (row["doc_id"], row["row_key"], run["minimiser"], run["first"], text)):
                        found[name].append(value)
            types = [batch.schema.field("doc_id").type, pa.int64(), pa.int64(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(found.values(), types)], list(found))

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Spans of whole buckets; rows come ordered by minimiser."""
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= SORTED_TOGETHER:
                rows = pa.concat_batches(held)
                minimisers = rows.column("minimiser").to_numpy()
                whole = int(np.searchsorted(minimisers, minimisers[-1]))
                if whole:
                    yield covered_spans(rows.slice(0, whole), window)
                held = [rows.slice(whole)]
        if held and (rows := pa.concat_batches(held)).num_rows:
            yield covered_spans(rows, window)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each window of the packed strings on its own, as a 128-bit hash."""
        for batch in slices(batches, "words"):
            texts = [words.split(b" ") for words in batch.column("words").to_pylist()]
            sizes = np.array([len(words) - window + 1 for words in texts])
            hashes = [xxhash.xxh3_128_digest(b" ".join(words[i : i + window])) for words, n in zip(texts, sizes) for i in range(n)]
            row = np.repeat(np.arange(len(texts)), sizes)
            place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            first = (batch.column("first").to_numpy()[row] + place).astype(np.int32)
            doc_id, key, copies = (batch.column(c).take(pa.array(row)) for c in ("doc_id", "row_key", "copies"))
            yield pa.RecordBatch.from_arrays([doc_id, key, pa.array(first), copies, pa.array(hashes, pa.binary())], ["doc_id", "row_key", "first", "copies", "window"])

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n_words, n_removed, texts = [], [], []
            for text, covered in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                words = (text or b"").split()
                kept = np.ones(len(words), bool)
                for span in covered or ():
                    kept[span["first"] : span["last"]] = False
                left = words if kept.all() else [words[i] for i in np.flatnonzero(kept)]
                n_words.append(len(words))
                n_removed.append(len(words) - len(left))
                texts.append(b" ".join(left))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_key"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "row_key", "n_words", "n_removed", "text"],
            )

    runs = rows.mapInArrow(places, f"{keys}, minimiser long, first int, n int")
    shared = runs.groupBy("minimiser").count().where("count > 1").select(F.col("minimiser").alias("shared"), (F.col("count") > bucket_limit).alias("large"))
    listed = (
        runs.join(shared, F.col("minimiser") == F.col("shared"))
        .groupBy("doc_id", "row_key")
        .agg(F.collect_set(F.struct("minimiser", "first", "n", "large")).alias("runs"))
    )
    texts = rows.withColumn("text", F.col("text").cast("binary"))

    def travelling(large: bool) -> DataFrame:
        chosen = listed.withColumn("runs", F.filter("runs", lambda run: run["large"] == large)).where(F.size("runs") > 0)
        return join_results(texts, chosen).mapInArrow(packed, f"{keys}, minimiser long, first int, words binary")

    small = travelling(False).repartition("minimiser").sortWithinPartitions("minimiser").mapInArrow(buckets, spans)

    # Of a large bucket, equal strings are counted first: all their windows occur again. Only the others need their windows looked up.
    many = travelling(True).select("doc_id", "row_key", "first", "words")
    strings = many.groupBy("words").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "row_key", "first")).alias("place"))
    copied = many.join(strings.where("copies > 1").select(F.col("words").alias("copied")), F.col("words") == F.col("copied"))
    n_words = F.size(F.split(F.col("words").cast("string"), " "))
    single = strings.select("place.*", "copies", "words").mapInArrow(windows, f"{keys}, first int, copies long, window binary")
    again = single.groupBy("window").count().where("count > 1").select(F.col("window").alias("repeated"))
    found = single.where("copies = 1").join(again, F.col("window") == F.col("repeated"))
    large = copied.select("doc_id", "row_key", "first", (F.col("first") + n_words).alias("last")).union(
        found.select("doc_id", "row_key", "first", (F.col("first") + window).alias("last"))
    )
    covered = small.union(large).groupBy("doc_id", "row_key").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    return join_results(texts, covered, "left").mapInArrow(cleaned, f"{keys}, n_words long, n_removed long, text string")
