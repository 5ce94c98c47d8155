"""Byte-pair encoding by a pair occurrence index, and decoding.

The distinct words of a piece of the corpus are encoded together. Every pair of neighbouring
symbols is mapped to all its positions; the pair with the lowest merge rank is merged at
all of them at once, which changes the lists of the pairs around them only.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from nutriscope.llm.texts import chunks, lower_ascii, texts_of

_MOST_WORDS = 500_000
_NUL = "\u0100"  # how byte-level strings write the character U+0000
_NO_RANK = np.iinfo(np.int64).max


class PairEncoder:
    """Merges, vocabulary and special tokens of a ``tokenizers`` file whose words drop their white space."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        model = model["model"]
        vocabulary: dict[str, int] = model["vocab"]
        symbols = {i: s for s, i in (vocabulary | self.special).items()}
        self.alone = re.compile("|".join(map(re.escape, ["\0", *self.special])).encode())
        self.gap = max(symbols) + 1  # stands between units; no pair reaches over it
        self.decimals = {i: str(i).encode() for i in symbols} | {self.gap: b"\n"}
        self.strings = {i: s.encode() for i, s in symbols.items()} | {self.gap: b"\n"}
        suffix = model["end_of_word_suffix"] or ""
        self.inner, self.last = np.full((2, 0x200), self.gap)
        for s, i in vocabulary.items():
            if len(s) == 1:
                self.inner[ord(s)] = i
            if s.endswith(suffix) and len(s) == len(suffix) + 1:
                self.last[ord(s[0])] = i
        pairs = dict.fromkeys(tuple(p.split(" ") if isinstance(p, str) else p) for p in model["merges"])
        self.merges = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs])
        keys = self.merges[:, 0] * (self.gap + 1) + self.merges[:, 1]
        self.rank_of = np.argsort(keys)
        self.keys = keys[self.rank_of]
        self.ids: dict[bytes, bytes] = {}
        self.decoded: dict[bytes, bytes] = {}
        self.blank: set[bytes] = set()  # words of white space beyond ASCII, which give no token

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of symbols."""
        keys = left * (self.gap + 1) + right
        at = np.minimum(self.keys.searchsorted(keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rank_of[at], _NO_RANK)

    def merge(self, units: list[str]) -> np.ndarray:
        """The ids of all units in a row, with a gap after each unit."""
        codes = np.frombuffer("\0".join(["", *units, ""]).encode("utf-32-le"), "<u4")
        symbols = np.where(np.append(codes[1:], 0) == 0, self.last[codes], self.inner[codes])
        symbols[codes == 0] = self.gap
        after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def note(at: np.ndarray, ranks: np.ndarray) -> None:
            """Add positions to the lists of the pairs that start there."""
            found = ranks < _NO_RANK
            at, ranks = at[found], ranks[found]
            if not len(at):
                return
            order = ranks.argsort(kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(at)]
            for start, end in pairwise(cuts):
                rank = int(ranks[start])
                if rank not in places:
                    places[rank] = []
                    heappush(active, rank)
                places[rank].append(at[start:end])

        note(np.arange(len(symbols) - 1), self.ranks(symbols[:-1], symbols[1:]))
        while active:
            rank = heappop(active)
            left, right, new = self.merges[rank].tolist()
            at = np.sort(np.concatenate(places.pop(rank)))
            # A merge before this one may have taken one of the two.
            at = at[symbols[at] == left]
            at = at[symbols[after[at]] == right]
            if left == right:
                at = _apart(at, after)
            taken = after[at]
            behind = after[taken]  # each unit ends with a gap, so there is a next symbol
            symbols[at], symbols[taken] = new, -1
            after[at], before[behind] = behind, at
            near = np.concatenate([before[at], at])
            note(near, self.ranks(symbols[near], symbols[after[near]]))
        return symbols[symbols >= 0][1:]

    def units(self, word: str) -> list[str | int]:
        """The word's parts: byte-level strings to merge within, and ids of special tokens."""
        for text, token in self.special.items():
            if text in word:
                before, after = word.split(text, 1)
                return [*self.units(before), token, *self.units(after)]
        word = self.tokenizer.normalizer.normalize_str(word)
        return [unit for unit, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(word)]

    def cut(self, words: list[bytes]) -> Iterator[tuple[bytes, list[str | int]]]:
        """Each word with its units; most words are cut many at a time, with U+0000 between them."""
        others = []
        for word in words:
            if word.isalpha():  # ASCII letters only
                yield word, [word.decode().lower()]
            elif self.alone.search(word):
                yield word, self.units(word.decode())
            else:
                others.append(word)
        for start in range(0, len(others), 1000):
            some = others[start : start + 1000]
            parts: list[list[str | int]] = [[]]
            for unit in self.units(b" \0 ".join(some).decode()):
                if unit == _NUL:
                    parts.append([])
                else:
                    parts[-1].append(unit)
            yield from zip(some, parts, strict=True)

    def learn(self, words: list[bytes]) -> None:
        """Encode distinct words; keep their ids in decimals and their decoded text."""
        cut = list(self.cut(words))
        units = list({unit for _, parts in cut for unit in parts if isinstance(unit, str)})
        merged = self.merge(units).tolist()
        for known, shown in ((self.ids, self.decimals), (self.decoded, self.strings)):
            lines = b" ".join(map(shown.__getitem__, merged)).split(b" \n")
            found = {unit: line.lstrip() for unit, line in zip(units, lines, strict=False)}
            found |= {token: shown[token] for token in self.special.values()}
            for word, parts in cut:
                known[word] = found[parts[0]] if len(parts) == 1 else b" ".join([found[part] for part in parts])
        self.blank.update(word for word, parts in cut if not parts)

    def encode(self, texts: list[bytes]) -> Iterator[tuple[bytes, bytes, int]]:
        """For each text: its ids in decimals, its decoded text, both joined by spaces, and the number of ids."""
        if len(self.ids) > _MOST_WORDS:
            self.ids.clear()
            self.decoded.clear()
            self.blank.clear()
        texts = [lower_ascii(text, self.special) for text in texts]
        missing: set[bytes] = set()
        for text in texts:
            missing.update(text.split())
        missing.difference_update(self.ids)
        if missing:
            self.learn(list(missing))
        for text in texts:
            words = text.split()
            ids = b" ".join(map(self.ids.__getitem__, words))
            decoded = b" ".join(map(self.decoded.__getitem__, words))
            if not self.blank.isdisjoint(words):
                ids, decoded = b" ".join(ids.split()), b" ".join(decoded.split())
            yield ids, decoded, ids.count(b" ") + 1 if ids else 0


def _apart(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of overlapping pairs of one symbol, as in a run of three, the first, third and so on."""
    kept, taken = [], -1
    for i, j in zip(at.tolist(), after[at].tolist(), strict=True):
        if i != taken:
            kept.append(i)
            taken = j
    return np.array(kept, dtype=np.int64)


@lru_cache(maxsize=2)
def _encoder(path: str) -> PairEncoder:
    return PairEncoder(path)


def encode_and_decode(documents: DataFrame, tokenizer_file: str, digests: bool = False) -> DataFrame:
    """(doc_id, n_tokens, ids, decoded) of every whole text, special tokens included.

    ``ids`` are joined by one space in ``ids``, and so are the tokens' strings in ``decoded``,
    as a vocabulary without a decoder joins them. With ``digests`` both are SHA-256 sums in
    hexadecimals, made where the text is, so that only those travel. A NULL text is empty and
    gives 0 and two empty strings. Rows come back as often as they are there.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _encoder(tokenizer_file)
        shown = (lambda b: sha256(b).hexdigest()) if digests else bytes.decode
        for ids, texts in chunks(batches, 8 << 20):  # long lists of positions make few, large steps
            found = [(shown(x), shown(y), n) for x, y, n in own.encode(texts)]
            yield pa.RecordBatch.from_arrays(
                [
                    ids,
                    pa.array(np.array([n for _, _, n in found], dtype=np.int64)),
                    pa.array([x for x, _, _ in found], pa.string()),
                    pa.array([x for _, x, _ in found], pa.string()),
                ],
                names=["doc_id", "n_tokens", "ids", "decoded"],
            )

    return texts_of(documents).mapInArrow(encode, "doc_id long, n_tokens long, ids string, decoded string")
