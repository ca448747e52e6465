"""Documents that share most of their word n-grams, joined through prefix trees.

Two sets of n-grams with a Jaccard similarity of ``percent`` or more differ in few
n-grams, so if the range of hashes is cut into more parts than that, one part holds the
same n-grams in both. A hash of each part is a key, and sets connected through equal
keys form a block. Two similar sets are always in one block, and few others are.

In each block the sets, ordered from rare to common n-grams, are stored in a prefix
tree. A new set is compared with all stored ones in one walk: sets that begin alike share
the count of n-grams found so far, and a branch is left as soon as what remains of the new
set or of the branch is too short to reach the similarity. It is also left if all its
sets already belong to the new one's group, so large groups of near copies need no
comparison of all pairs. A block of more than ``tree_sets`` sets is dealt into parts, and
each tree takes two of them, so every two parts meet and no task holds more sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import cut, hash_words, identified, join_results, slices, split_words
from ledgerflow.llm.components import connected_components

#: Parts beyond those that the differences can reach, for sets without n-grams in some part.
SPARE_PARTS = 2
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over their whole range; distinct values stay distinct."""
    values = (values ^ values >> np.uint64(31)) * _ODD
    return values ^ values >> np.uint64(29)


def ngram_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct n-grams, A-Z lower-cased.

    A text with fewer than ``words`` words has one n-gram of them all, one without any has none.
    """
    found, starts = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    hashes = hash_words(found)
    runs = [hashes]
    for n in range(1, words):
        runs.append(_mix(runs[-1][:-1]) + hashes[n:] if len(runs[-1]) else hashes[:0])
    runs = [_mix(run + np.uint64(n)) for n, run in enumerate(runs)]
    for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
        n = min(words, end - start)
        yield np.unique(runs[n - 1][start : end - n + 1]) if n else hashes[:0]


@lru_cache
def _size_classes() -> np.ndarray:
    """Sizes at which classes of sets begin, each half as large again as the one before."""
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(bounds[-1] * 3 // 2 + 1)
    return np.array(bounds)


@lru_cache(4096)
def _part_edges(parts: int) -> np.ndarray:
    return np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)


def block_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which any two different sets with a similarity of ``percent`` or more share one.

    A set gives its keys for each class of sizes in which a similar set, no smaller than
    itself, can be. Sets of one class differ in a bounded number of n-grams, each of which
    spoils one part's key. Parts without n-grams give no key, unless there are more of
    them than spare parts.
    """
    bounds, size, keys = _size_classes(), len(grams), []
    if not size:
        return grams
    sums = np.cumsum(np.concatenate((np.zeros(1, np.uint64), _mix(grams))), dtype=np.uint64)
    first, last = np.searchsorted(bounds, [size, size * 100 // percent], "right") - 1
    for kind in range(first, last + 1):
        differing = 2 * (int(bounds[kind + 1]) - 1) * (100 - percent) // (100 + percent)
        if not differing:
            continue
        parts = differing + 1 + SPARE_PARTS
        edges = np.concatenate(([0], np.searchsorted(grams, _part_edges(parts)), [size]))
        named = _mix(sums[edges[1:]] - sums[edges[:-1]] + _mix(np.arange(parts, dtype=np.uint64) + np.uint64(kind << 40)))
        filled = np.diff(edges) > 0
        keys.append(named[filled] if parts - np.count_nonzero(filled) <= SPARE_PARTS else named)
    return np.concatenate(keys) if keys else grams[:0]


class _Node:
    """A branch of the tree: n-grams shared by all sets below, after those of the branches above."""

    __slots__ = ("grams", "children", "sets", "shortest", "longest", "group")

    def __init__(self, grams: np.ndarray, shortest: int, longest: int, group: int | None):
        self.grams, self.shortest, self.longest, self.group = grams, shortest, longest, group
        self.children: dict[int, _Node] = {}
        self.sets: list[int] = []


class PrefixTree:
    """Sets in groups connected by links between similar sets.

    ``sizes`` are those of the whole sets; what is stored may leave out n-grams of one
    set only. The groups are kept as a forest in ``above``.
    """

    def __init__(self, sizes: np.ndarray, universe: int, percent: int):
        self.sizes, self.percent = sizes.tolist(), percent
        self.above = list(range(len(sizes)))
        self.held = np.zeros(universe, bool)
        self.root = _Node(np.zeros(0, np.int64), 0, 0, None)

    def group(self, one: int) -> int:
        while self.above[one] != one:
            self.above[one] = one = self.above[self.above[one]]
        return one

    def _reaches(self, shared: int, size: int, other: int) -> bool:
        """Whether ``shared`` n-grams are enough for sets of these sizes."""
        return (100 + self.percent) * shared >= self.percent * (size + other)

    def _known(self, node: _Node, new: int) -> bool:
        return node.group is not None and self.group(node.group) == self.group(new)

    def link(self, new: int, grams: np.ndarray) -> None:
        """Joins the groups of all stored sets similar to the ``new`` one."""
        self.held[grams] = True
        size, stack = self.sizes[new], [(self.root, 0, 0)]
        while stack:
            node, shared, depth = stack.pop()
            if self._known(node, new):
                continue
            for other in node.sets:
                if self._reaches(shared, size, self.sizes[other]):
                    self.above[self.group(other)] = self.group(new)
            ahead = []
            for child in node.children.values():
                if self._known(child, new):
                    continue
                found = shared + int(np.count_nonzero(self.held[child.grams]))
                below = depth + len(child.grams)
                left = len(grams) - int(np.searchsorted(grams, child.grams[-1], "right"))
                if self._reaches(found + min(left, child.longest - below), size, child.shortest):
                    ahead.append((found - below, id(child), (child, found, below)))
            # The branch with the fewest missing n-grams comes first.
            stack.extend(entry for *_, entry in sorted(ahead))
        self.held[grams] = False

    def store(self, new: int, grams: np.ndarray) -> None:
        node, rest, size = self.root, grams, self.sizes[new]
        while len(rest):
            child = node.children.get(int(rest[0]))
            if child is None:
                child = node.children[int(rest[0])] = _Node(rest, size, len(grams), new)
            common = min(len(rest), len(child.grams))
            differs = rest[:common] != child.grams[:common]
            if differs.any():
                common = int(np.argmax(differs))
            if common < len(child.grams):
                upper = _Node(child.grams[:common], child.shortest, child.longest, child.group)
                child.grams = child.grams[common:]
                upper.children[int(child.grams[0])] = child
                child = node.children[int(rest[0])] = upper
            child.shortest, child.longest = min(child.shortest, size), max(child.longest, len(grams))
            if not self._known(child, new):
                child.group = None
            node, rest = child, rest[common:]
        node.sets.append(new)


def similar_groups(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set the number of one set of its group, the same for all of the group."""
    sizes = np.array([len(s) for s in sets])
    _, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    single = int(np.count_nonzero(counts == 1))
    tree = PrefixTree(sizes, len(counts), percent)
    ends = np.cumsum(sizes)
    for new, (start, end) in enumerate(zip(ends - sizes, ends)):
        grams = np.sort(rank[place[start:end]])
        grams = grams[np.searchsorted(grams, single) :]
        # Without enough n-grams that others have, a set is similar to none.
        if len(grams) and 100 * len(grams) >= percent * (end - start):
            tree.link(new, grams)
            tree.store(new, grams)
    return [tree.group(i) for i in range(len(sets))]


def ngram_groups(documents: DataFrame, words: int = 5, percent: int = 80, tree_sets: int = 20_000) -> DataFrame:
    """Group of every document with those that share most of its distinct word n-grams.

    Two documents are linked if the n-grams in both are at least ``percent`` of those in
    either. Takes ``doc_id`` and ``text``. Returns a row per input row: ``doc_id``,
    ``row_key``, ``n_shingles``, how many distinct n-grams of ``words`` words it has, and
    ``component_id``, the smallest id that can be reached over links, itself included.

    Texts without words, empty and null ones are linked with nothing. Texts with fewer
    than ``words`` words have one n-gram. Null ids are passed over for ``component_id``
    unless the group has no other. Very long texts are taken whole. Repeated rows are in
    one group. Other columns are ignored; an empty table gives no rows.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = list(ngram_sets(batch.column("text"), words))
            names = np.array([[xxhash.xxh64_intdigest(s.tobytes(), seed) for seed in (0, 1)] for s in found], np.uint64).view(np.int64)
            keys = [block_keys(s, percent) for s in found]
            offsets = np.cumsum([0] + [len(k) for k in keys])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "row_key": batch.column("row_key"),
                "n_shingles": pa.array([len(s) for s in found], pa.int64()),
                "name": pa.array(names[:, 0]),
                "check": pa.array(names[:, 1]),
                "keys": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(keys).view(np.int64))),
            })

    rows = identified(documents)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    read = cut(rows.mapInArrow(sets, f"doc_id {id_type}, row_key long, n_shingles long, name long, check long, keys array<long>"))
    empty = read.where("n_shingles = 0").select("doc_id", "row_key", "n_shingles", F.col("doc_id").alias("component_id"))
    full = read.where("n_shingles > 0")

    # One row per distinct set, however many copies a text has.
    name = F.struct("name", "check")
    distinct = cut(full.groupBy("name", "check").agg(F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row_key")).alias("first")))
    groups = connected_components(_similar(rows, full, distinct, words, percent, tree_sets)).select("node.*", F.col("component").alias("group"))
    grouped = distinct.join(groups, ["name", "check"], "left").select("name", "check", "first", F.coalesce("group", name).alias("group"))
    least = grouped.groupBy("group").agg(F.min("first").alias("least"))
    named = grouped.join(least, "group").select("name", "check", F.col("least.doc_id").alias("component_id"))
    return full.join(named, ["name", "check"]).select(*empty.columns).union(empty)


def _similar(rows: DataFrame, full: DataFrame, distinct: DataFrame, words: int, percent: int, tree_sets: int) -> DataFrame:
    """Links that connect the sets of each group, each set being a struct of ``name`` and ``check``."""
    name_type = pa.struct([("name", pa.int64()), ("check", pa.int64())])

    def groups(block: pa.Table) -> pa.Table:
        found = list(ngram_sets(block.column("text").combine_chunks(), words))
        names = [dict(name=n, check=c) for n, c in zip(block.column("name").to_pylist(), block.column("check").to_pylist())]
        links = [(name, names[g]) for name, g in zip(names, similar_groups(found, percent)) if name != names[g]]
        return pa.table({side: pa.array([link[i] for link in links], name_type) for i, side in enumerate(("one", "other"))})

    keys = full.select(F.explode("keys").alias("key"), "name")
    shared = keys.groupBy("key").agg(F.min("name").alias("least"), F.max("name").alias("greatest")).where("least < greatest")
    links = keys.join(shared, "key").where("name > least").select("name", "least").distinct()
    blocks = connected_components(links).withColumnsRenamed({"node": "name", "component": "block"})
    parts = F.ceil(F.col("count") / (tree_sets / 2))
    parts = blocks.groupBy("block").count().select("block", F.when(F.col("count") > tree_sets, parts).otherwise(1).alias("parts"))
    members = distinct.join(blocks, "name").join(parts, "block").withColumn("part", F.pmod(F.xxhash64("check", "name"), "parts"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).where("parts = 1 or part != other")
    tree = ["block", F.least("part", "other").alias("part"), F.greatest("part", "other").alias("other")]
    members = members.select(*tree, "name", "check", "first.doc_id", "first.row_key")
    texts = join_results(rows.dropDuplicates(["doc_id", "row_key"]), members).select("block", "part", "other", "name", "check", "text")
    name = "struct<name: long, check: long>"
    return texts.groupBy("block", "part", "other").applyInArrow(groups, f"one {name}, other {name}")
