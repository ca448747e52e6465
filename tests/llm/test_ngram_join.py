"""The n-gram join against a comparison of all pairs; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ledgerflow.llm import ngram_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_set(text: str | None, words: int) -> frozenset:
    found = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    n = min(words, len(found))
    return frozenset(tuple(found[i : i + n]) for i in range(len(found) - n + 1)) if n else frozenset()


def plain_groups(sets: list[frozenset], percent: int) -> list[int]:
    group = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            group = [group[a] if g == group[b] else g for g in group]
    return group


def near_copies(seed: int, texts: int, copies: int) -> list[str]:
    """Texts with chains of copies, each with a few words changed, left out or added."""
    draw = random.Random(seed)
    made = []
    for _ in range(texts):
        text = [f"w{draw.randrange(400)}" for _ in range(draw.choice([3, 9, 12, 25, 60, 150, 400]))]
        for _ in range(draw.randrange(1, copies)):
            made.append(" ".join(text))
            text = list(text)
            for _ in range(draw.randrange(0, max(2, len(text) // 40))):
                at = draw.randrange(len(text))
                text[at : at + draw.randrange(2)] = [f"w{draw.randrange(400)}"][: draw.randrange(2)]
    return made


def same_partition(a: list, b: list) -> bool:
    return len(set(zip(a, b))) == len(set(a)) == len(set(b))


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80), (1, 60)])
def test_trees_and_keys_find_the_groups_of_all_pairs(words, percent):
    for seed in range(12):
        texts = near_copies(seed, 25, 9)
        sets = list(ngram_join.ngram_sets(pa.array(texts), words))
        expected = plain_groups([plain_set(t, words) for t in texts], percent)
        assert same_partition(ngram_join.similar_groups(sets, percent), expected)
        keys = [set(ngram_join.block_keys(s, percent).tolist()) for s in sets]
        for a, b in combinations(range(len(sets)), 2):
            shared = len(np.intersect1d(sets[a], sets[b]))
            if 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared) and shared < max(len(sets[a]), len(sets[b])):
                assert keys[a] & keys[b]


@pytest.mark.parametrize("tree_sets", [4, 20_000])
def test_groups_of_odd_documents(spark, odd_documents, tree_sets):
    more = [(1000 + i, t, "a", 0, 0, 0) for i, t in enumerate(near_copies(99, 20, 6))]
    documents = odd_documents.union(spark.createDataFrame(more, odd_documents.schema))
    rows = documents.collect()
    sets = [plain_set(r["text"], 3) for r in rows]
    groups = plain_groups(sets, 90)
    expected = []
    for row, found, group in zip(rows, sets, groups):
        ids = [r["doc_id"] for r, g in zip(rows, groups) if g == group and r["doc_id"] is not None]
        expected.append((str(row["doc_id"]), len(found), str(min(ids, default=None) if found else row["doc_id"])))
    found = ngram_join.ngram_groups(documents, 3, 90, tree_sets).collect()
    assert sorted((str(r["doc_id"]), r["n_shingles"], str(r["component_id"])) for r in found) == sorted(expected)


def test_an_empty_table_gives_no_rows(odd_documents):
    assert ngram_join.ngram_groups(odd_documents.limit(0)).count() == 0
