"""Mixing sources to target weights, block by block.

The words of each source's documents, one after the other, are cut into blocks of
fixed length. Every output shard draws how many blocks it takes from each source by a
multinomial draw. A source's slots, over all shards in a row, are mapped to its blocks
by pseudorandom permutations: each pass over the source takes every block once, in a
new order. Blocks are then joined by their index.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.common import cut, row_key, slices, whole_rows

#: Weights by a source's place in the order of names, repeating.
WEIGHTS = (5, 2, 1)
#: Size of the mix against all sources together, and of a target against its source.
TOTAL, MOST = 1.5, 2.0
#: Words in a block, and blocks in a shard.
BLOCK_WORDS = 512
SHARD_BLOCKS = 65_536
#: Tasks that draw shards, at most; with more shards each takes several.
MOST_TASKS = 10_000
WORD = r"[^\x20\x09-\x0D]+"
#: Documents whose places in their source are counted by one task at a time, about.
DOCUMENTS_TOGETHER = 20_000


def target_words(sizes: list[int], weights: list[float], total: float = TOTAL, most: float = MOST) -> list[float]:
    """Share ``total`` times all sizes by weight; what a source can't take, at ``most`` times its size, goes to the others."""
    caps = [most * size for size in sizes]
    targets, open_ones, left = [0.0] * len(sizes), set(range(len(sizes))), min(total * sum(sizes), sum(caps))
    while open_ones:
        weight = sum(weights[i] for i in open_ones)
        share = {i: left * weights[i] / weight for i in open_ones}
        over = {i for i in open_ones if share[i] >= caps[i]}
        for i in over or open_ones:
            targets[i] = caps[i] if over else share[i]
            left -= targets[i]
        open_ones -= over or set(open_ones)
    return targets


def _drawn(left: np.ndarray, size: int, random: np.random.Generator) -> np.ndarray:
    """``size`` slots drawn from the sources, none of which gives more than it has left."""
    counts = np.zeros_like(left)
    while open_slots := size - int(counts.sum()):
        rest = left - counts
        counts += np.minimum(random.multinomial(open_slots, rest / rest.sum()), rest)
    return counts


def shard_counts(slots: np.ndarray, shard: int, shard_slots: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """How many slots of each source fall to ``shard``, and how many to all shards before it.

    The shards are halved again and again, and at each halving a multinomial draw deals
    out the slots of that part. Its seed is the part's place, so a task finds its own
    shard's draw in a few steps, knowing no other, and all slots are used.
    """
    left, before = np.array(slots, np.int64), np.zeros(len(slots), np.int64)
    low, high = 0, -(-int(left.sum()) // shard_slots)
    while high - low > 1:
        middle = (low + high) // 2
        first = _drawn(left, (middle - low) * shard_slots, np.random.default_rng([seed, low, high]))
        if shard < middle:
            left, high = first, middle
        else:
            left, before, low = left - first, before + first, middle
    return left, before


def permute(index: np.ndarray, n: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Map each ``index`` below ``n`` to its place in a pseudorandom permutation of ``n`` that ``seed`` chooses.

    A Feistel network permutes the next power of four; places beyond ``n`` are permuted
    again until they fall below it.
    """
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(n, 2))).astype(np.uint64) + np.uint64(1)) // np.uint64(2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, seed = index.astype(np.uint64), seed.astype(np.uint64)
    open_ones = np.arange(len(out))
    while len(open_ones):
        h, m, s = half[open_ones], mask[open_ones], seed[open_ones]
        left, right = out[open_ones] >> h, out[open_ones] & m
        for turn in range(4):
            mixed = (right + s + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(32) & m)
        out[open_ones] = left << h | right
        open_ones = open_ones[out[open_ones] >= n[open_ones].astype(np.uint64)]
    return out.astype(np.int64)


def _placed(documents: DataFrame) -> DataFrame:
    """Every document's number of words, and the place of its first word in its source.

    A large source is counted in parts: a document comes after the words of earlier
    parts and of the documents before it in its own part.
    """
    parts = max(1, documents.count() // DOCUMENTS_TOGETHER)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = documents.select("doc_id", row_key(), "source", size.alias("size")).withColumn("part", F.pmod("row_key", F.lit(parts)))
    rows = cut(rows)
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("source", "part").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("of"), F.col("part").alias("of_part"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before")
    )
    within = Window.partitionBy("source", "part").orderBy("row_key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(before, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
        .select("doc_id", "row_key", "source", "size", (F.col("before") + F.col("within")).alias("place"))
    )


def source_blocks(slot: np.ndarray, source_size: int, target: int, seed: int) -> dict[str, np.ndarray]:
    """The pass, the block and the words of it behind each slot of a source."""
    full, last = divmod(source_size, BLOCK_WORDS)
    turn, index = np.divmod(slot, full + (last > 0))
    block, inner = index.copy(), index < full
    block[inner] = permute(index[inner], np.full(inner.sum(), full), seed + turn[inner])
    # The short last block closes each pass, and the target may end within a pass.
    words = np.where(inner, BLOCK_WORDS, last)
    return {"turn": turn, "block": block, "words": np.minimum(words, target - turn * source_size - index * BLOCK_WORDS)}


def _slots(spark: SparkSession, sizes: list[int], targets: list[int], seed: int) -> DataFrame:
    """Every shard's slots: ``shard``, ``number`` (of the source), ``turn``, ``block`` and ``words``."""
    slots = np.array([
        target // max(size, 1) * -(-size // BLOCK_WORDS) + -(-(target % max(size, 1)) // BLOCK_WORDS) for size, target in zip(sizes, targets)
    ], np.int64)
    shards = -(-int(slots.sum()) // SHARD_BLOCKS)

    def of_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                counts, before = shard_counts(slots, shard, SHARD_BLOCKS, seed)
                for number in np.flatnonzero(counts):
                    slot = np.arange(before[number], before[number] + counts[number])
                    found = source_blocks(slot, sizes[number], targets[number], (seed * 1_000_003 + int(number)) << 20)
                    yield pd.DataFrame({"shard": shard, "number": number, **found})

    numbers = spark.range(0, shards, 1, max(1, min(shards, MOST_TASKS)))
    return numbers.mapInPandas(of_shards, "shard long, number long, turn long, block long, words long")


class Mix:
    """A mix of ``documents`` (``doc_id``, ``text``, ``source``) by weights.

    ``weights`` belong to the sources in order of their names by code point, null last,
    and repeat. The mix has ``total`` times the words of all sources; a source gives
    ``most`` times its own words at most, and the others make up for it by weight.
    ``documents`` gets ``size``, ``source_size``, ``target`` and ``place``; ``pieces`` has a
    row for each run of words taken from one document: ``shard``, ``number`` (of the
    source), ``place`` (of the document), ``turn`` (pass over the source), and word numbers
    ``first`` and ``last`` (not included). Null texts and texts without words give none.
    An empty table gives an empty mix. The same input and ``seed`` give the same mix.

    One row per source reaches the driver, since each needs a weight.
    """

    def __init__(self, documents: DataFrame, weights: tuple = WEIGHTS, total: float = TOTAL, most: float = MOST, seed: int = 7):
        spark = documents.sparkSession
        placed = cut(_placed(documents))
        found = sorted(placed.groupBy("source").agg(F.sum("size")).collect(), key=lambda r: (r[0] is None, r[0] or ""))
        sizes = [size for _, size in found]
        targets = target_words(sizes, [weights[i % len(weights)] for i in range(len(sizes))], total, most)
        slots = _slots(spark, sizes, [round(t) for t in targets], seed)

        sources = spark.createDataFrame(
            [(name, i, size, float(target)) for i, ((name, size), target) in enumerate(zip(found, targets))], "name string, number int, source_size long, target double"
        )
        self.documents = placed.join(sources, F.col("source").eqNullSafe(F.col("name"))).drop("name")
        width = F.lit(BLOCK_WORDS)
        end = F.col("place") + F.col("size")
        blocks = F.sequence(F.floor(F.col("place") / width), F.floor((end - 1) / width))
        parts = self.documents.where("size > 0").select("doc_id", "row_key", "number", "place", "size", F.explode(blocks).alias("block"))
        first = F.greatest(F.lit(0), F.col("block") * width - F.col("place"))
        last = F.least("size", F.col("block") * width + F.col("words") - F.col("place"))
        # Slots grow with the corpus, which the planner can't see from the few shards: never broadcast them.
        self.pieces = (
            slots.hint("merge").join(parts, ["number", "block"])
            .select("shard", "number", "turn", "doc_id", "row_key", "place", first.alias("first"), last.alias("last"))
            .where("last > first")
        )

    def amounts(self) -> DataFrame:
        """A row per document: ``doc_id``, ``size``, ``source_size``, ``target`` (of its source) and ``taken`` (words)."""
        taken = self.pieces.groupBy(F.col("number").alias("of"), F.col("place").alias("at")).agg(F.sum(F.col("last") - F.col("first")).alias("words"))
        same = (F.col("number") == F.col("of")) & (F.col("place") == F.col("at")) & (F.col("size") > 0)
        return self.documents.join(taken, same, "left").select("doc_id", "size", "source_size", "target", F.coalesce("words", F.lit(0)).alias("taken"))


@F.arrow_udf(T.ArrayType(T.StringType()))
def _cut_text(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """The parts of each text from a run's first word to its last one, with the white space between them."""

    def parts(text: str, spans) -> list[str]:
        words = [m.span() for m in re.finditer(WORD, text)]
        return [text[words[s["first"]][0] : words[s["last"] - 1][1]] for s in spans]

    kind = pa.list_(pa.string())
    found = [pa.array([], kind)]
    for batch in slices([pa.RecordBatch.from_arrays([texts, runs], ["text", "runs"])]):
        found.append(pa.array(map(parts, *(column.to_pylist() for column in batch.columns)), kind))
    return pa.concat_arrays(found)


@F.pandas_udf(T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("turn", "first", "last")])))
def _joined(runs: pd.Series) -> pd.Series:
    """Runs of one pass that follow each other, joined."""

    def joined(spans) -> list[dict]:
        out: list[dict] = []
        for span in sorted(spans, key=lambda s: (s["turn"], s["first"])):
            if out and (out[-1]["turn"], out[-1]["last"]) == (span["turn"], span["first"]):
                out[-1]["last"] = span["last"]
            else:
                out.append(dict(span))
        return out

    return runs.map(joined)


def mixed_documents(documents: DataFrame, **settings) -> DataFrame:
    """The mix as rows like those of ``documents``, with the text that the mix takes.

    A document taken whole comes whole, one taken twice comes twice, and one taken in
    part comes as the parts between the gaps. ``n_chars``, if there, counts the new
    text; all other columns are as they were. ``settings`` as for ``Mix``.
    """
    pieces = Mix(documents, **settings).pieces
    runs = pieces.groupBy("doc_id", "row_key").agg(F.collect_list(F.struct("turn", "first", "last")).alias("runs"))
    runs = runs.withColumn("runs", _joined("runs"))
    found = whole_rows(documents, runs).select("row", F.explode(_cut_text("row.text", "runs")).alias("part"))
    row = F.col("row").withField("text", F.col("part"))
    if "n_chars" in documents.columns:
        row = row.withField("n_chars", F.char_length("part").cast(documents.schema["n_chars"].dataType))
    return found.select(row.alias("row")).select("row.*")
