"""Token ids of whole texts by a tokenizer file, fast enough for large tables."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space, by the Unicode property of that name, and a letter before an ASCII sign. (U+0130 ends in a mark once in lower case.)
_SPACE = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
_WORD_END = r"([^\PL\x{130}])([!-/:-@\[-`{-~])"
#: New chunks after which a Python worker forgets those it has not met since the last time.
REMEMBERED = 150_000


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Encodes texts chunk by chunk and remembers the ids of each chunk.

    Chunks begin at white space and at a sign after a letter. The tokenizers used here
    split a text there anyway, so the ids of a text are those of its chunks in a row.
    Words repeat, so most chunks are only looked up. A text that holds the string of an
    added token, such as ``<|endoftext|>``, is encoded whole: it has that token's id there.
    """

    def __init__(self, json: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(json)
        self._added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self.size = self._tokenizer.get_vocab_size(with_added_tokens=True)
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def encode(self, texts: pa.Array, end_id: int) -> list[np.ndarray]:
        """Ids (unsigned 32-bit) of each text with ``end_id`` after them; a null text is an empty one."""
        texts = pc.fill_null(texts, "")
        whole = np.zeros(len(texts), bool)
        for token in self._added:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        if not whole.any():
            return self._encode_chunks(texts, end_id)
        found = self._encode_chunks(pc.if_else(pa.array(whole), "", texts), end_id)
        for i in np.flatnonzero(whole):
            found[i] = np.array([*self._tokenizer.encode(texts[int(i)].as_py(), add_special_tokens=False).ids, end_id], "<u4")
        return found

    def _encode_chunks(self, texts: pa.Array, end_id: int) -> list[np.ndarray]:
        mark = next(c for c in map(chr, range(0xE000, 0xF900)) if not pc.any(pc.match_substring(texts, c)).as_py())
        marked = pc.replace_substring_regex(texts, _SPACE, mark + r"\0")
        lists = pc.split_pattern(pc.replace_substring_regex(marked, _WORD_END, rf"\1{mark}\2"), mark)
        coded = lists.flatten().dictionary_encode()
        parts = self._ids(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, parts), np.int32, len(parts)) // 4
        distinct, starts = np.frombuffer(b"".join(parts), "<u4"), np.cumsum(sizes, dtype=np.int32) - sizes
        chunk = coded.indices.to_numpy()
        own = sizes[chunk]
        ends = np.cumsum(own, dtype=np.int32)
        places = np.arange(ends[-1] if len(ends) else 0, dtype=np.int32)
        places += np.repeat(starts[chunk] - ends + own, own)
        ids = distinct[places]
        offsets = lists.offsets.to_numpy()
        upto = np.concatenate(([0], ends))[offsets - offsets[0]]
        return np.split(np.insert(ids, upto[1:], end_id), upto[1:-1] + np.arange(1, len(texts)))

    def _ids(self, chunks: list[str]) -> list[bytes]:
        if len(self._known) > REMEMBERED:
            self._known, self._older = {}, self._known
        known, older = self._known, self._older
        found = list(map(known.get, chunks))
        for i in [i for i, ids in enumerate(found) if ids is None and chunks[i] in older]:
            found[i] = known[chunks[i]] = older[chunks[i]]
        new = [i for i, ids in enumerate(found) if ids is None]
        for i, coded in zip(new, self._tokenizer.encode_batch_fast([chunks[i] for i in new], add_special_tokens=False)):
            found[i] = known[chunks[i]] = np.array(coded.ids, "<u4").tobytes()
        return found


@lru_cache(maxsize=2)
def encoder(json: str) -> Encoder:
    """One encoder for each Python worker and tokenizer."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(json)
