"""Near-duplicate documents by SimHash fingerprints, found through Golay-code keys.

A fingerprint is cut into three segments of at most 23 bits. If two fingerprints
differ in at most two bits, some segment is equal in both and the next one (in a
ring) differs in at most one bit. The perfect binary Golay code turns "differs in
at most one bit" into equal keys: every 23-bit value lies within three bits of
exactly one codeword. A value within two bits of it takes that codeword's index as
its only key. A value at three bits also takes the five codewords at four bits.
Two values that differ in one bit then always share a key.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import cut, identified, keep_rows
from ledgerflow.llm.components import connected_components

BITS = 64
MAX_DISTANCE = 2
#: First bit and width of each segment of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the binary Golay code of length 23.
GENERATOR = 0b110001110101
#: Fingerprints under one key up to which they are compared pair by pair.
PAIRWISE_LIMIT = 64


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a text: a bit is set if it is set in over half of the shingles' hashes; no words: zero."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    columns = [words[i:] for i in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*columns))
    n, ones = 0, np.zeros(BITS, np.int64)
    while len(part := np.fromiter((xxhash.xxh64_intdigest(s, 42) for _, s in zip(range(65536), shingles)), "<u8")):
        n += len(part)
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def _syndrome(values: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit polynomials by the generator; zero for codewords."""
    rest = values.copy()
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << (bit - 11)), rest)
    return rest


def _error_patterns() -> np.ndarray:
    """For each syndrome the bit flips that lead to the codewords to use as keys; unused places hold -1."""
    table = np.full((2048, 6), -1, np.int64)
    for weight in range(5):
        flips = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)], np.int64)
        for flip, syndrome in zip(flips, _syndrome(flips)):
            table[syndrome, np.argmax(table[syndrome] < 0)] = flip
    return table


def golay_keys(values: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """Up to six codeword indices (12 bits each) for every 23-bit value; unused places hold -1."""
    flips = patterns[_syndrome(values)]
    return np.where(flips < 0, -1, (values[:, None] ^ flips) >> 11)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of each fingerprint: an exact segment together with a Golay key of the next."""
    patterns = _error_patterns()
    for batch in batches:
        prints = batch.column("fingerprint").to_numpy().view(np.uint64)
        parts = [(prints >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
        for i, exact in enumerate(parts):
            near = golay_keys(parts[(i + 1) % len(parts)], patterns)
            row, place = np.nonzero(near >= 0)
            key = (exact[row] << 12 | near[row, place]) << 2 | i
            yield pa.RecordBatch.from_arrays([pa.array(key), batch.column("fingerprint").take(pa.array(row))], ["key", "fingerprint"])


def near_links(fingerprints: DataFrame) -> DataFrame:
    """Links that connect all distinct ``fingerprint`` values (long) within two bits of each other.

    Under most keys there are few fingerprints, which are compared pair by pair.
    Under the others each fingerprint meets its near ones at the values one bit
    away from it: fingerprints within two bits share such a value, and at most 65
    fingerprints can. So no key needs all its pairs.
    """
    keys = fingerprints.mapInArrow(_keys, "key long, fingerprint long")
    sizes = keys.groupBy("key").count()
    few = sizes.where(F.col("count").between(2, PAIRWISE_LIMIT)).select("key")
    many = sizes.where(F.col("count") > PAIRWISE_LIMIT).select("key")
    together = keys.join(few, "key")
    a, b = F.col("a.fingerprint"), F.col("b.fingerprint")
    pairs = (
        together.alias("a")
        .join(together.alias("b"), F.col("a.key") == F.col("b.key"))
        .where((a < b) & (F.bit_count(a.bitwiseXOR(b)) <= MAX_DISTANCE))
        .select(a.alias("one"), b.alias("other"))
    )
    flipped = F.transform(F.sequence(F.lit(0), F.lit(BITS - 1)), lambda i: F.col("fingerprint").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), i)))
    meeting = (
        keys.join(many, "key", "left_semi").select("fingerprint").distinct()
        .select("fingerprint", F.explode(F.concat(F.array("fingerprint"), flipped)).alias("value"))
        .groupBy("value").agg(F.min("fingerprint").alias("one"), F.collect_set("fingerprint").alias("others"))
        .where(F.size("others") > 1)
        .select("one", F.explode("others").alias("other"))
        .where(F.col("one") != F.col("other"))
    )
    return pairs.union(meeting)


def near_duplicates(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Fingerprint and group of every document; fingerprints that differ in up to two bits are linked.

    Takes ``doc_id`` and ``text``. Returns a row per input row: ``doc_id``,
    ``row_key``, ``fingerprint`` (long), ``component_id``, the smallest id that can
    be reached over links, itself included, and ``first_key``, the ``row_key`` of the
    row with that id. Texts without words, empty and null ones have fingerprint zero
    and are linked like others. Null ids are passed over for ``component_id`` unless
    the group has no other. Other columns are ignored; an empty table gives no rows.
    """

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column("text")), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row_key"), pa.array(values.view(np.int64))], ["doc_id", "row_key", "fingerprint"])

    rows = identified(documents).withColumn("text", F.col("text").cast("binary"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    printed = cut(rows.mapInArrow(prints, f"doc_id {id_type}, row_key long, fingerprint long"))
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "row_key")))
    null_key = F.min("row_key")
    distinct = cut(printed.groupBy("fingerprint").agg(first.alias("first"), null_key.alias("null_key")))
    groups = connected_components(near_links(distinct.select("fingerprint")))
    labelled = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", "null_key", F.coalesce("component", "fingerprint").alias("component")
    )
    firsts = labelled.groupBy("component").agg(F.min("first").alias("first"), F.min("null_key").alias("null_key"))
    named = labelled.select("fingerprint", "component").join(firsts, "component").select(
        "fingerprint", F.col("first.doc_id").alias("component_id"), F.coalesce("first.row_key", "null_key").alias("first_key")
    )
    return printed.join(named, "fingerprint").select("doc_id", "row_key", "fingerprint", "component_id", "first_key")


def fingerprint_hex(fingerprint: str = "fingerprint"):
    """A fingerprint column as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """The given rows, all columns as they were, with one row of each group of near-duplicates.

    The row with the smallest id stays; of rows repeated whole, one stays.
    """
    kept = (
        near_duplicates(documents, shingle_words)
        .where(F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("row_key") == F.col("first_key")))
        .select("doc_id", "row_key").distinct()
    )
    return keep_rows(documents, kept)
