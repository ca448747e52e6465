"""Token files, packing and language identification."""

from __future__ import annotations

import random
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ledgerflow.llm import language, packing, token_files
from ledgerflow.llm.common import new_folder
from ledgerflow.llm.tokens import encoder, tokenizer_json

TOKENIZERS = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def plain_ids(name, texts, end_id):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(tokenizer_json(name))
    return [[*plain.encode(text or "", add_special_tokens=False).ids, end_id] for text in texts]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_ids_equal_those_of_whole_texts(name):
    draw = random.Random(2)
    parts = ["a", "É", "é", "́", " ", "  ", "\n", "\xa0", " ", "'s", "don't", "1", "½", "²", ".", "—", "#", "<|endoftext|>", "ΟΔΟΣ", "日本", "İ", "\x1c", "=", "̸", "", "The"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 30))) for _ in range(5000)] + [None, ""]
    assert [ids.tolist() for ids in encoder(tokenizer_json(name)).encode(pa.array(texts), 1)] == plain_ids(name, texts, 1)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_strings_of_added_tokens_have_their_ids(name):
    texts = ["a b", "a <|endoftext|> b", None, "x<|endoftext|>", "<|startoftext|>A"]
    found = [ids.tolist() for ids in encoder(tokenizer_json(name)).encode(pa.array(texts), 1)]
    assert found == plain_ids(name, texts, 1) and encoder(tokenizer_json(name)).size - 1 in found[1]


def test_token_files(spark, odd_documents, tmp_path):
    documents = odd_documents.where("doc_id is not null").dropDuplicates(["doc_id"])
    rows = sorted(documents.collect(), key=lambda r: r["doc_id"])
    files = token_files.write_token_files(documents, f"file://{tmp_path}/tokens", tokenizer_json(TOKENIZERS[0]))
    found = sorted(token_files.read_documents(files).collect(), key=lambda r: r["doc_id"])
    start = 0
    for row, ids in zip(found, plain_ids(TOKENIZERS[0], [r["text"] for r in rows], 0), strict=True):
        assert (row["start"], row["n_tokens"], np.frombuffer(row["ids"], "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    first = files.orderBy("part").first()
    ids, mask = token_files.read_sequence(first["path"].removeprefix("file://"), 0)
    assert len(ids) == len(mask) == token_files.SEQUENCE and mask.to_pylist() == [i < first["n_ids"] for i in range(len(ids))]
    none = token_files.write_token_files(documents.where("false"), new_folder(spark, "none"), tokenizer_json(TOKENIZERS[0]))
    assert token_files.read_documents(none).count() == 0


@pytest.mark.parametrize("sizes", [[], [1], [2048], [2049, 1], [5000, 3, 70, 2047, 2047, 900], list(range(1, 400)), [1500] * 50])
def test_packing_takes_every_id_once_without_padding(sizes):
    packed = packing.pack(sizes)
    lengths = [sum(piece[2] for piece in pieces) for pieces in packed]
    assert all(n <= 2048 and n & (n - 1) == 0 for n in lengths)
    pieces = sorted(piece for sequence in packed for piece in sequence)
    for number, size in enumerate(sizes):
        at = 0
        for _, start, length in (p for p in pieces if p[0] == number):
            assert start == at
            at += length
        assert at == size


def test_differencing_levels_windows():
    sizes = random.Random(1).choices(range(1, 500), k=200)
    dealt = packing.difference(sizes, 20)
    totals = [sum(sizes[i] for i in items) for items in dealt]
    assert sorted(i for items in dealt for i in items) == list(range(200)) and max(totals) - min(totals) <= 20
    assert [len(items) for items in packing.difference([5], 3)] == [1, 0, 0]


def documents_of(pieces) -> Counter:
    """How often each document comes with which ids; pieces of repeated rows belong together by their order."""
    found, parts = Counter(), defaultdict(list)
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        parts[str(r["doc_id"]), r["doc_tokens"], r["start"]].append(r)
    for (doc_id, tokens, start), first in parts.items():
        for r in first if start == 0 else []:
            ids = b""
            while len(ids) < 4 * tokens:
                same = parts[doc_id, tokens, len(ids) // 4]
                ids += (r if not ids else same[0])["ids"]
            found[doc_id, tuple(np.frombuffer(ids, "<u4").tolist())] += 1
    return found


def test_short_sequences_come_at_the_end_of_a_task_only(spark, monkeypatch):
    monkeypatch.setattr(packing, "TOGETHER", 5000)
    texts = [(i, "word " * draw) for i, draw in enumerate(random.Random(7).choices(range(1, 900), k=150))]
    pieces = packing.pack_documents(spark.createDataFrame(texts, "doc_id long, text string").coalesce(1), tokenizer_json(TOKENIZERS[1]))
    lengths = [r["length"] for r in packing.packed_sequences(pieces).orderBy("sequence_id").collect()]
    short = [n for n in lengths if n < 2048]
    assert lengths[: -len(short)] == [2048] * (len(lengths) - len(short)) and short == sorted(set(short), reverse=True)


def test_packed_documents(odd_documents):
    rows = odd_documents.collect()
    pieces = packing.pack_documents(odd_documents, tokenizer_json(TOKENIZERS[1]))
    assert pieces.agg({"length": "sum"}).first()[0] == sum(map(len, plain_ids(TOKENIZERS[1], [r["text"] for r in rows], 1)))
    sequences = packing.packed_sequences(pieces).collect()
    assert all(len(r["ids"]) == 4 * r["length"] for r in sequences)
    assert documents_of(pieces.collect()) == Counter(zip(map(str, (r["doc_id"] for r in rows)), map(tuple, plain_ids(TOKENIZERS[1], [r["text"] for r in rows], 1))))
    assert packing.pack_documents(odd_documents.where("false"), tokenizer_json(TOKENIZERS[1])).count() == 0


def test_language_of_held_out_texts(spark):
    """Two made-up languages that differ in the letters they prefer."""
    draw = random.Random(4)
    letters = {"aa": string.ascii_lowercase[:16], "bb": string.ascii_lowercase[10:]}
    word = lambda lang: "".join(draw.choices(letters[lang], k=5))
    rows = [(i, " ".join(word(lang) for _ in range(12)), lang) for i, lang in enumerate(["aa", "bb"] * 100)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(documents.where("doc_id < 100"))
    found = language.identify_language(documents, model).join(documents, "doc_id").where("doc_id >= 100")
    assert found.where("lang_pred = lang").count() >= 98
    odd = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "12 !", 0), (None, "abc abc", 0)], "doc_id long, text string, lang_pred int")
    assert [r["lang_pred"] for r in language.identify_language(odd, model).orderBy("doc_id").collect()] == ["aa", "und", "und", "und"]
    assert [r["text"] for r in language.keep_identified(odd, model).collect()] == ["abc abc"]
    unknown = language.train(documents.where("false"))
    assert language.identify_language(odd, unknown).where("lang_pred = 'und' and score = 0").count() == 4


def test_copies_of_a_text_are_sampled_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAINING_ROWS", 100)
    rows = [(i, "one text" if i % 2 else f"text {i}", "aa" if i % 2 else "bb") for i in range(1200)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ["aa", "bb"] and 0.3 < np.exp(model.prior[0]) < 0.7


def test_a_text_is_judged_alike_beside_any_other():
    texts = ["abc", "", "zebra crossing"]
    together, starts = language.hashed_grams(texts)
    for i, text in enumerate(texts):
        alone = language.hashed_grams([text])[0]
        assert (together[starts[i] : starts[i] + len(alone)] == alone).all()
