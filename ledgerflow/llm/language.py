"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import row_key, slices

#: Buckets for n-grams, and the longest n-gram.
BUCKETS = 1 << 16
LONGEST = 3
#: Rows of each language that the model learns from at most, about; chosen by a hash of id and text, so copies of a text are chosen one by one.
TRAINING_ROWS = 20_000
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")


@dataclass(frozen=True)
class LanguageModel:
    """``weights``: log-probability of each bucket (rows) in each language; ``prior``: that of the languages."""

    languages: list[str]
    weights: np.ndarray
    prior: np.ndarray


def hashed_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams that begin at each character (rows), and each text's first row.

    Texts are set apart by more spaces than an n-gram holds, so none spans two of them.
    """
    gap, texts = " " * LONGEST, [text.lower() for text in texts]
    joined = gap + gap.join(texts) + gap
    sizes = np.array([len(text) for text in texts], np.int64)
    starts = np.cumsum(sizes + LONGEST) - sizes - LONGEST
    code = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    n = len(code) - LONGEST
    grams, mixed = np.empty((n, LONGEST), np.int64), np.zeros(n, np.uint64)
    for i in range(LONGEST):
        mixed = (mixed + code[i : i + n] + np.uint64(i + 1)) * np.uint64(0x9E3779B97F4A7C15)
        grams[:, i] = (mixed >> np.uint64(32)) % np.uint64(BUCKETS)
        mixed ^= mixed >> np.uint64(31)
    return grams, starts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each bucket occurs in each language, a row for each that does; bucket -1 counts the texts."""
    counts: dict[str, np.ndarray] = {}
    for batch in slices(batches, limit=1 << 20):
        languages = np.array(batch.column("lang").to_pylist())
        texts = np.array(batch.column("text").to_pylist(), object)
        for language in np.unique(languages):
            own = texts[languages == language].tolist()
            found = counts.setdefault(str(language), np.zeros(BUCKETS + 1, np.int64))
            found[:-1] += np.bincount(hashed_grams(own)[0].ravel(), minlength=BUCKETS)
            found[-1] += len(own)
    for language, found in counts.items():
        buckets = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(buckets)), pa.array(np.where(buckets == BUCKETS, -1, buckets)), pa.array(found[buckets])], ["lang", "bucket", "n"])


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows without either are passed over. ``doc_id`` tells copies apart.

    Of a language with many rows, about ``TRAINING_ROWS`` are used. What reaches the
    driver is a count for each language and bucket.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    parts = 1 << 20
    limits = {r["lang"]: min(parts, -(-TRAINING_ROWS * parts // r["count"])) for r in rows.groupBy("lang").count().collect()}
    if not limits:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0, np.float32))
    limit = F.create_map(*(F.lit(x) for pair in limits.items() for x in pair))[F.col("lang")]
    sample = rows.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)) < limit).select("lang", "text")
    counts = sample.mapInArrow(_count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = counts.pivot(index="bucket", columns="lang", values="n").reindex(index=range(-1, BUCKETS), columns=languages).fillna(0).to_numpy()
    texts, smoothed = table[0], table[1:] + 0.5
    return LanguageModel(languages, np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32), np.log(texts / texts.sum()).astype(np.float32))


def _predict(texts: list[str], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    grams, starts = hashed_grams(texts)
    total = np.tile(model.prior.astype(np.float64), (len(texts), 1))
    for i in range(LONGEST):
        total += np.add.reduceat(model.weights[grams[:, i]], starts, axis=0, dtype=np.float64)
    odds = np.exp(total - total.max(axis=1, keepdims=True))
    lettered = [bool(_LETTER.search(text)) for text in texts]
    languages = [model.languages[best] if letter else UNKNOWN for best, letter in zip(odds.argmax(axis=1), lettered)]
    return languages, np.where(lettered, 1 / odds.sum(axis=1), 0.0)


def _predictor(spark: SparkSession, model: LanguageModel) -> Callable[[str], Column]:
    """A function of a text column that gives a struct of ``lang_pred`` and ``score``."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [_predict([text or "" for text in batch.column("text").to_pylist()], shared.value) for batch in slices([pa.record_batch([texts], ["text"])], limit=1 << 20)]
        languages, scores = [x for part, _ in found for x in part], np.concatenate([np.zeros(0), *(part for _, part in found)])
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    return predict


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The most likely language of each whole text.

    Takes ``doc_id`` and ``text``. Returns a row per input row: ``doc_id``,
    ``row_key``, ``lang_pred`` and ``score``, its probability by the model. A text that
    is null or has no letter gets ``und`` and 0, as do all if the model knows no
    language. Of equally likely languages the first by name is taken. Other columns
    are ignored; an empty table gives no rows.
    """
    predict = _predictor(documents.sparkSession, model)
    return documents.select("doc_id", row_key(), predict("text").alias("found")).select("doc_id", "row_key", "found.*")


def keep_identified(documents: DataFrame, model: LanguageModel, least_score: float = 0.5) -> DataFrame:
    """The given rows, all columns as they were, whose language is known with at least ``least_score``."""
    return documents.where(_predictor(documents.sparkSession, model)("text")["score"] >= least_score)
