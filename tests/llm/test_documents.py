"""Each document operator against a plain version on small odd tables."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from ledgerflow.llm import exact_dedup, mixing, quality, simhash, substrings

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rows_of(frame):
    return [r.asDict() for r in frame.collect()]


def key(row):
    return (row["doc_id"] is None, row["doc_id"] or 0, row["text"] or "")


@pytest.fixture(scope="module")
def rows(odd_documents):
    return rows_of(odd_documents)


@pytest.mark.parametrize("bucket_limit", [0, 3, 2000])
def test_repeated_passages(odd_documents, rows, bucket_limit):
    window, texts = 35, [WORD.findall(r["text"] or "") for r in rows]
    seen = Counter(tuple(t[i : i + window]) for t in texts for i in range(len(t) - window + 1))
    expected = []
    for row, text in zip(rows, texts):
        covered = set()
        for i in range(len(text) - window + 1):
            if seen[tuple(text[i : i + window])] > 1:
                covered |= set(range(i, i + window))
        expected.append((str(row["doc_id"]), len(text), len(covered), " ".join(w for i, w in enumerate(text) if i not in covered)))
    found = substrings.remove_repeated(odd_documents, bucket_limit=bucket_limit)
    assert sorted((str(r["doc_id"]), r["n_words"], r["n_removed"], r["text"]) for r in rows_of(found)) == sorted(expected)


def test_exact_duplicates(odd_documents, rows):
    groups = defaultdict(list)
    for row in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", row["text"] or "")].append(row)
    expected = []
    for members in groups.values():
        keep = min(members, key=lambda r: (-len(r["text"] or ""), r["doc_id"] is None, r["doc_id"] or 0))
        expected += [(str(r["doc_id"]), str(keep["doc_id"]), len(members)) for r in members]
    for size in (3, 64, 4096):
        found = rows_of(exact_dedup.exact_duplicates(odd_documents, block_bytes=size))
        assert sorted((str(r["doc_id"]), str(r["keep_id"]), r["group_size"]) for r in found) == sorted(expected)
        assert sum(r["kept"] for r in found) == len(groups)
    kept = exact_dedup.drop_exact_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns and kept.count() == len(groups)


def plain_fingerprint(text, k=3):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i : i + k]) for i in range(len(words) - k + 1)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values):
    """Smallest member of each value's component, for links at two bits or fewer."""
    values, group = sorted(set(values)), {}
    for value in values:
        if value not in group:
            todo, group[value] = [value], value
            while todo:
                one = todo.pop()
                near = [v for v in values if v not in group and (v ^ one).bit_count() <= 2]
                group.update(dict.fromkeys(near, value))
                todo += near
    return group


def test_near_duplicates(odd_documents, rows):
    prints = [plain_fingerprint(r["text"]) for r in rows]
    group, least = components(prints), {}
    for row, value in zip(rows, prints):
        if row["doc_id"] is not None:
            least[group[value]] = min(least.get(group[value], 10**9), row["doc_id"])
    expected = sorted((str(r["doc_id"]), f"{v:016x}", str(least.get(group[v]))) for r, v in zip(rows, prints))
    found = simhash.near_duplicates(odd_documents).withColumn("hex", simhash.fingerprint_hex())
    assert sorted((str(r["doc_id"]), r["hex"], str(r["component_id"])) for r in rows_of(found)) == expected
    kept = simhash.drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns and kept.count() == len(set(group.values()))


def test_every_shingle_of_a_long_text_counts():
    """One word leads by one, so each word that is left out changes the fingerprint."""
    text = "a b " * 65536 + "a"
    assert simhash.fingerprint(text.encode(), 1) == plain_fingerprint(text, 1)


@pytest.mark.parametrize("limit", [1, 64])
def test_links_connect_all_near_fingerprints(spark, monkeypatch, limit):
    monkeypatch.setattr(simhash, "PAIRWISE_LIMIT", limit)
    draw = np.random.default_rng(3)
    values = set()
    for centre in draw.integers(0, 1 << 64, 40, np.uint64).tolist() + [0, (1 << 64) - 1]:
        for _ in range(25):
            flips = draw.choice(64, draw.integers(0, 4), replace=False)
            values.add(centre ^ sum(1 << int(b) for b in flips))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    assert all(((a ^ b) & ((1 << 64) - 1)).bit_count() <= 2 for a, b in links)
    from ledgerflow.llm.components import connected_components

    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    group = components(values)
    expected = Counter(group.values())
    sizes = Counter(found.values())
    assert sorted(n for n in expected.values() if n > 1) == sorted(sizes.values())


def test_quality_counts(odd_documents, rows):
    expected = []
    for row in rows:
        text, n = row["text"] or "", 8
        words, covered, seen, again = WORD.findall(text), set(), set(), 0
        runs = Counter(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
        for i in range(len(words) - n + 1):
            if runs[tuple(words[i : i + n])] > 1:
                covered |= set(range(i, i + n))
        for line in text.split("\n"):
            if WORD.search(line):
                again += line in seen
                seen.add(line)
        failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
        expected.append((str(row["doc_id"]), len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), again, len(covered), failed))
    found = rows_of(quality.judge_quality(odd_documents))
    assert sorted((str(r["doc_id"]), *(r[c] for c in quality.COUNTS), r["base_failed"]) for r in found) == sorted(expected)
    assert not any(r["base_failed"] and r["kept"] for r in found)


def test_quality_keeps_prose_and_drops_junk(spark):
    prose = "\n".join(f"Crew{i} rowed past tower{i} and counted gulls{i} before noon." for i in range(9))
    junk = ["| ".join(f"cell{i}" for i in range(60)), prose.upper(), " ".join(f"w{i} w{i}" for i in range(50))]
    found = quality.judge_quality(spark.createDataFrame(list(enumerate([prose, *junk])), "doc_id long, text string"))
    assert {r["doc_id"] for r in found.where("kept").collect()} == {0}


def test_scripts_without_spaces_are_judged_fairly(spark):
    clauses = ["春天来了我们一起去河边看花和老朋友见面", "他说今年的雨水比往年多了许多田里很好", "กรุงเทพเป็นเมืองใหญ่ที่มีผู้คนมากมาย"]
    texts = ["。\n".join(f"{clauses[i % 3]}第{i}句" for i in range(40)), "。\n".join(f"{clauses[0]}{i}{'' if i % 8 else '%'}" for i in range(30)), " ".join(f"{i:x}" * 20 for i in range(40))]
    found = quality.judge_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"] for r in found.where("kept").collect()} == {0, 1}


def test_cascade_keeps_what_every_rule_keeps(odd_documents, rows):
    draw = random.Random(3)
    prose = " ".join(draw.choice(["sea", "wind", "Gulls", "row", "tower", "noon"]) for _ in range(150))
    texts = [r["text"] or "" for r in rows] + [prose, prose.upper(), "|".join(prose.split(" ")), prose.replace(" ", " % ")]
    counts = quality.count_features(pa.array(texts, pa.string()))
    bad = quality.base_failed(counts)
    for rule in quality.RULES.values():
        bad = bad | rule(texts, counts)
    frame = odd_documents.sparkSession.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["kept"] for r in quality.judge_quality(frame).collect()}
    assert found == {i: not b for i, b in enumerate(bad.tolist())} and len(set(found.values())) == 2


def test_shards_take_every_slot_once():
    for slots in ([700, 0, 41, 3000], [5], [64], [65, 1]):
        before = np.zeros(len(slots), np.int64)
        for shard in range(-(-sum(slots) // 64)):
            counts, earlier = mixing.shard_counts(np.array(slots), shard, 64, seed=7)
            assert (earlier == before).all() and (counts >= 0).all() and counts.sum() == min(64, sum(slots) - before.sum())
            before = before + counts
        assert before.tolist() == slots


def test_mix(odd_documents, rows):
    mix = mixing.Mix(odd_documents)
    found = rows_of(mix.amounts())
    assert sorted((str(r["doc_id"]), r["size"]) for r in found) == sorted((str(r["doc_id"]), len(WORD.findall(r["text"] or ""))) for r in rows)
    assert all(r["taken"] <= 2 * r["size"] for r in found)
    taken = rows_of(mix.amounts().groupBy("target").sum("taken"))
    assert all(abs(r["target"] - r["sum(taken)"]) <= 1 for r in taken)
    assert sorted(map(str, mix.amounts().collect())) == sorted(map(str, mixing.Mix(odd_documents).amounts().collect()))
    texts = mixing.mixed_documents(odd_documents)
    assert texts.columns == odd_documents.columns
    assert sum(len(WORD.findall(r["text"])) for r in rows_of(texts)) == sum(r["sum(taken)"] for r in taken)


def test_targets_share_what_small_sources_cannot_take():
    assert mixing.target_words([100, 100, 1000], [5, 2, 1]) == [200, 200, 1400]
    assert mixing.target_words([0, 10], [5, 2]) == [0, 15]
    assert mixing.target_words([], []) == []


def test_permutation_takes_every_index_once():
    for n in (1, 2, 5, 64, 1000):
        found = mixing.permute(np.arange(n), np.full(n, n), np.full(n, 9))
        assert sorted(found) == list(range(n))


def test_empty_tables(odd_documents):
    none = odd_documents.where("false")
    assert substrings.remove_repeated(none).count() == 0
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert quality.judge_quality(none).count() == 0
    assert mixing.Mix(none).amounts().count() == 0
    assert mixing.mixed_documents(none).count() == 0


def test_texts_are_cut_in_slices():
    """Made-up texts, larger together than one slice."""
    texts = [f"{i} first  " + "x" * 1_500_000 + f"\tlast{i}" for i in range(7)]
    runs = [[{"turn": 0, "first": 0, "last": 2}, {"turn": 1, "first": 3, "last": 4}] for _ in texts]
    found = mixing._cut_text.func(pa.array(texts), pa.array(runs))
    assert found.to_pylist() == [[f"{i} first", f"last{i}"] for i in range(7)]
