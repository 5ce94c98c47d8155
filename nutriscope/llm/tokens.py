"""Token ids of whole texts, with one call of the tokenizer per distinct piece and worker.

The supported tokenizers never form a token across the border between a character and
the white space after it. A text is therefore cut there, each distinct piece is encoded
once, and the text's ids are those of its pieces in a row.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from nutriscope.llm.texts import lower_ascii

# White space beyond the ASCII set: next to that it may form one token with it.
_OTHER_SPACE = re.compile(
    "[" + "".join(map(chr, (*range(0x1C, 0x20), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))) + "]"
)
_SPACED_WORD = re.compile(rb"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+$")
_MARKS = ".,!?;:#$%&*"  # a run of these after a letter is a unit of its own
_BEYOND_LATIN = "[\u0130\u0250-\U0010ffff]"
_MOST_PIECES = 500_000
_WORDS_EACH = 512


class PieceEncoder:
    """Encodes texts through a memory of pieces.

    ``spaces`` tells whether white space counts (byte-level vocabularies) or is dropped
    by the tokenizer. Where it is dropped, the marks at the end of a word are a piece of their own.
    The memory has two halves of a quarter of a million pieces. When one is full, the older one
    goes, without the pieces that were asked for since.
    """

    def __init__(self, path: str, spaces: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        # For lists of plain words: the same model behind a cheaper split.
        self.words = Tokenizer.from_file(path)
        self.words.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(" ", "merged_with_next") if spaces else pre_tokenizers.WhitespaceSplit(),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        if not spaces:
            self.words.normalizer = normalizers.Sequence([])  # its words come in lower case
        self.spaces = spaces
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.nul = np.frombuffer(self._whole("\0"), self.dtype)[-1]
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def pieces(self, text: bytes) -> list[bytes]:
        """The pieces of a text whose white space counts."""
        return _SPACED_WORD.findall(text)

    def learn(self, pieces: set[bytes]) -> None:
        """Encode pieces that are not known yet.

        Pieces of letters alone are one unit to the tokenizer, so many go into one call.
        A last punctuation mark after a letter is a unit of its own.
        """
        plain = set() if self.spaces else {piece for piece in pieces if piece.isalpha()}  # ASCII letters alone, as most
        marked, others = [], []
        for piece in pieces - plain:
            stem = piece[:-1]
            if piece[-1:] in b".,!?;:" and self._is_word(stem):
                marked.append(piece)
                plain.add(stem)
            elif self._is_word(piece):
                plain.add(piece)
            else:
                others.append(piece)
        todo = [p for p in plain if p not in self.known]
        for low in range(0, len(todo), _WORDS_EACH):  # the tokenizer's results take far more room than the ids
            self._learn_words(todo[low : low + _WORDS_EACH])
        self._learn_others(others)
        for piece in marked:
            mark = piece[-1:]
            if mark not in self.known:
                self.known[mark] = self._whole(mark.decode())
            self.known[piece] = self.known[piece[:-1]] + self.known[mark]

    def _learn_words(self, pieces: list[bytes]) -> None:
        """Encode pieces of letters alone in one call."""
        joined = b"".join(pieces).decode() if self.spaces else b" ".join(pieces).decode().lower()
        found = self.words.encode(joined, add_special_tokens=False)
        units = np.array(found.word_ids, dtype=np.int64)
        ends = np.searchsorted(units, np.arange(len(pieces)), side="right") * self.dtype.itemsize
        ids, start = np.array(found.ids, self.dtype).tobytes(), 0
        for piece, end in zip(pieces, ends.tolist(), strict=True):
            self.known[piece] = ids[start:end]
            start = end

    def _learn_others(self, pieces: list[bytes]) -> None:
        """Encode any pieces: where white space is dropped, many in one call with U+0000 between them."""
        alone = [piece for piece in pieces if self.spaces or b"\0" in piece]
        for piece in alone:
            self.known[piece] = self._whole(piece.decode())
        together = [piece for piece in pieces if b"\0" not in piece] if not self.spaces else []
        width = self.dtype.itemsize
        for low in range(0, len(together), 1000):
            some = together[low : low + 1000]
            ids = self._whole(b" \0 ".join([*some, b""]).decode())
            start = 0
            for piece, mark in zip(some, np.flatnonzero(np.frombuffer(ids, self.dtype) == self.nul).tolist(), strict=True):
                self.known[piece] = ids[start : mark * width]
                start = (mark + 1) * width

    def _is_word(self, piece: bytes) -> bool:
        """Latin letters only, after one space where spaces count.

        The capital I with a dot is left out: in lower case it has a separate mark.
        """
        if self.spaces:
            if piece[:1] != b" ":
                return False
            piece = piece[1:]
        if piece.isascii():
            return piece.isalpha()
        text = piece.decode()
        return text.isalpha() and max(text) < "\u0250" and "\u0130" not in text

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Each text's ids as little-endian unsigned integers of ``dtype``, where white space is dropped."""
        words = pc.ascii_split_whitespace(pa.array([lower_ascii(text, self.special) for text in texts], pa.string()))
        places = words.flatten().dictionary_encode()
        distinct = places.dictionary
        stems = pc.ascii_rtrim(distinct, characters=_MARKS)
        latin = pc.and_(pc.utf8_is_alpha(stems), pc.invert(pc.match_substring_regex(stems, _BEYOND_LATIN)))
        distinct, stems = (
            column.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
            for column in (distinct, pc.if_else(latin, stems, distinct))
        )
        marks = [word[len(stem) :] for word, stem in zip(distinct, stems, strict=True)]
        self._recall({*stems, *marks})
        known = self.known
        ids = pa.array([known[stem] + known[mark] for stem, mark in zip(stems, marks, strict=True)], pa.large_binary())
        _, starts, data = ids.take(places.indices).buffers()
        ends = np.frombuffer(starts, np.int64)[np.asarray(words.offsets)] if len(places) else np.zeros(len(texts) + 1, int)
        data = memoryview(data or b"")
        return [bytes(data[start:end]) for start, end in pairwise(ends.tolist())]

    def _recall(self, wanted: set[bytes]) -> None:
        """Have all ``wanted`` pieces in ``known``; only those in neither half of the memory are encoded."""
        if len(self.known) > _MOST_PIECES // 2:
            self.known, self.older = {}, self.known
        wanted = wanted.difference(self.known)
        missing = wanted.difference(self.older)
        self.known.update((piece, self.older[piece]) for piece in wanted - missing)
        if missing:
            self.learn(missing)

    def whole_if_odd(self, text: bytes) -> bytes | None:
        """The ids of a text whose white space cannot be cut into pieces, else None."""
        decoded = text.decode()
        return self._whole(decoded) if _OTHER_SPACE.search(decoded) else None


@lru_cache(maxsize=4)
def encoder(path: str, spaces: bool) -> PieceEncoder:
    """The worker's encoder for a tokenizer file; it outlives the task."""
    return PieceEncoder(path, spaces)
