"""Quality rules in a short-circuit cascade.

Every document gets a few counts. Then rules reject documents one after the other,
each looking only at those that are left. Their order comes from a sample, on which
each rule's cost and the share it rejects are measured: the most rejections for the
time come first. The order changes how much work is done, never a verdict.
"""

from __future__ import annotations

import re
import time
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import inside, name_runs, row_key, slices, split_words, word_ids

#: Rows of the sample on which the rules are measured, about.
SAMPLE_ROWS = 2000
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def count_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of each text; a null text has no words."""
    texts = pc.fill_null(texts, "")
    words, starts = split_words(texts)
    n = len(texts)
    text = np.repeat(np.arange(n), np.diff(starts))
    ids, distinct = word_ids(words)
    chars = pc.utf8_length(distinct).to_numpy(zero_copy_only=False)
    covered = np.zeros(len(words) + 1, np.int64)
    if len(words) >= REPEAT_WINDOW:
        own = np.flatnonzero(inside(starts, REPEAT_WINDOW))
        runs = name_runs(ids, REPEAT_WINDOW)[own] * n + text[own]
        _, place, times = np.unique(runs, return_inverse=True, return_counts=True)
        again = own[times[place] > 1]
        covered[again] += 1
        np.subtract.at(covered, again + REPEAT_WINDOW, 1)
    raw = texts.to_pylist()
    return {
        "n_words": np.diff(starts),
        "word_chars": np.bincount(text, chars[ids] if len(ids) else None, n).astype(np.int64),
        "n_symbols": np.array([sum(map(t.count, SYMBOLS)) for t in raw], np.int64),
        "n_dup_lines": np.array([_repeated_lines(t) for t in raw], np.int64),
        "n_same_as_last": np.bincount(text[1:][(ids[1:] == ids[:-1]) & (text[1:] == text[:-1])], minlength=n),
        "n_repeat_words": np.bincount(text[np.cumsum(covered[:-1]) > 0], minlength=n).astype(np.int64),
    }


def _repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier one."""
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    return len(lines) - len(set(lines))


def base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Too short, or mostly the same few phrases."""
    return (counts["n_words"] < 20) | (100 * counts["n_repeat_words"] > 30 * counts["n_words"])


def _shouted(text: str) -> bool:
    """More upper-case than lower-case letters, where a script has both."""
    upper = sum(map(str.isupper, text))
    return upper > sum(map(str.islower, text))


#: Letters of scripts that put no spaces between words: Thai to Burmese, Khmer, Chinese and Japanese.
_UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3000-\u30ff\u3400-\u9fff\uf900-\ufaff\uff00-\uffef\U00020000-\U0003ffff]+")


def _odd_word_length(texts: list[str], counts: dict[str, np.ndarray]) -> np.ndarray:
    """Words far shorter or longer than any language's, unless most of the text is written without spaces."""
    chars, words = counts["word_chars"], counts["n_words"]
    odd = (chars < 2 * words) | (chars > 15 * words)
    for i in np.flatnonzero(odd):
        odd[i] = 2 * sum(map(len, _UNSPACED.findall(texts[i]))) < chars[i]
    return odd


def _monotonous(text: str) -> bool:
    """Compression leaves less than a twentieth: the text says the same over and over, if never in equal lines or runs."""
    raw = text.encode("utf-8", "replace")
    return 20 * len(zlib.compress(raw, 1)) < len(raw)


#: A rule takes texts and their counts and says which to reject.
Rule = Callable[[list[str], dict[str, np.ndarray]], np.ndarray]
RULES: dict[str, Rule] = {
    # Ten characters count as a word where a word runs on for longer, as without spaces.
    "symbols": lambda texts, n: 10 * n["n_symbols"] > np.maximum(n["n_words"], n["word_chars"] // 10),
    "word length": _odd_word_length,
    "monotony": lambda texts, n: np.array([_monotonous(t) for t in texts], bool),
    "repeated lines": lambda texts, n: np.array([2 * d > t.count("\n") + 1 for t, d in zip(texts, n["n_dup_lines"].tolist())], bool),
    "stuttering": lambda texts, n: 5 * n["n_same_as_last"] > n["n_words"],
    "upper case": lambda texts, n: np.array([_shouted(t) for t in texts], bool),
    "no letters": lambda texts, n: np.array([2 * sum(map(str.isalpha, t)) < w for t, w in zip(texts, n["word_chars"].tolist())], bool),
}


def _chosen(counts: dict[str, np.ndarray], rows: np.ndarray) -> dict[str, np.ndarray]:
    return {name: values[rows] for name, values in counts.items()}


def rule_order(documents: DataFrame, rules: dict[str, Rule] | None = None) -> list[str]:
    """Names of the rules, the most rejections for the time first, as measured on a sample of about ``SAMPLE_ROWS`` rows."""
    rules = rules or RULES
    parts = 1 << 20
    share = min(parts, -(-SAMPLE_ROWS * parts // max(1, documents.count())))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, counts = [t or "" for t in batch.column("text").to_pylist()], count_features(batch.column("text"))
            for name, rule in rules.items():
                began = time.perf_counter()
                rejected = int(rule(texts, counts).sum())
                yield pa.RecordBatch.from_pylist([{"rule": name, "seconds": time.perf_counter() - began, "rejected": rejected}])

    sample = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) < share).select("text")
    found = sample.mapInArrow(measure, "rule string, seconds double, rejected long").groupBy("rule").agg(F.sum("rejected") / F.sum("seconds")).collect()
    worth = {name: value for name, value in found}
    return sorted(rules, key=lambda name: -worth.get(name, 0))


def judge_quality(documents: DataFrame, rules: dict[str, Rule] | None = None) -> DataFrame:
    """Counts and verdict of every whole text.

    Takes ``doc_id`` and ``text``. Returns a row per input row: ``doc_id``,
    ``row_key``, the counts ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (words in eight-word runs found
    at least twice in the text), ``base_failed`` and ``kept``. Null and empty texts have
    no words and fail. Other columns are ignored; an empty table gives no rows.
    """
    rules = rules or RULES
    order = rule_order(documents, rules)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts = count_features(batch.column("text"))
            failed = base_failed(counts)
            left = np.flatnonzero(~failed)
            for name in order:
                texts = batch.column("text").take(pa.array(left)).to_pylist()
                left = left[~rules[name](texts, _chosen(counts, left))] if len(left) else left
            kept = np.zeros(batch.num_rows, bool)
            kept[left] = True
            columns = [batch.column("doc_id"), batch.column("row_key"), *(pa.array(counts[c]) for c in COUNTS), pa.array(failed), pa.array(kept)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row_key", *COUNTS, "base_failed", "kept"])

    rows = documents.select("doc_id", row_key(), "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(judge, f"doc_id {kind}, row_key long, {', '.join(f'{c} long' for c in COUNTS)}, base_failed boolean, kept boolean")
