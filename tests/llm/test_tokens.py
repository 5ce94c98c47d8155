"""Token operators against the tokenizer library itself."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from nutriscope.llm import packing, pair_bpe, token_counts, token_files, tokens
from nutriscope.llm.jobs import BYTE_VOCABULARY, WORD_VOCABULARY, tokenizer_file
from nutriscope.llm.storage import shared_folder


def _ids(name: str, texts: list[str | None]) -> list[list[int]]:
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [library.encode(text or "", add_special_tokens=False).ids for text in texts]


def _crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_counts_equal_the_library(documents, rows, no_documents):
    path = tokenizer_file(BYTE_VOCABULARY)
    want = Counter(
        (i, len((t or "").encode()), len(ids))
        for (i, t), ids in zip(rows, _ids(BYTE_VOCABULARY, [t for _, t in rows]), strict=True)
    )
    assert Counter(map(tuple, token_counts.count_tokens(documents, path).collect())) == want
    assert token_counts.count_tokens(no_documents, path).count() == 0


def test_pair_index_encodes_and_decodes_like_the_library(documents, rows, no_documents):
    library = Tokenizer.from_file(tokenizer_file(WORD_VOCABULARY))
    want = Counter()
    for (i, _), ids in zip(rows, _ids(WORD_VOCABULARY, [t for _, t in rows]), strict=True):
        want[(i, len(ids), " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))] += 1
    got = pair_bpe.encode_and_decode(documents, tokenizer_file(WORD_VOCABULARY))
    assert Counter(map(tuple, got.collect())) == want
    assert pair_bpe.encode_and_decode(no_documents, tokenizer_file(WORD_VOCABULARY)).count() == 0


def test_token_files_give_back_what_was_written(spark, documents, rows, no_documents):
    folder = shared_folder(spark, "test-token-files")
    parts = token_files.write_token_files(documents, tokenizer_file(WORD_VOCABULARY), folder, end_id=1)
    got = sorted(map(tuple, token_files.read_token_files(spark, parts, folder).collect()), key=lambda r: r[1])
    ids = _ids(WORD_VOCABULARY, [t for _, t in rows])
    assert Counter((r[0], r[2], r[3]) for r in got) == Counter(
        (i, len(x) + 1, _crc([*x, 1])) for (i, _), x in zip(rows, ids, strict=True)
    )
    names = [r[0] for r in got]
    assert names == sorted(names, key=lambda n: (n is not None, n or 0))
    assert [r[1] for r in got] == [sum(r[2] for r in got[:k]) for k in range(len(got))]
    empty = token_files.write_token_files(no_documents, tokenizer_file(WORD_VOCABULARY), folder, end_id=1)
    assert token_files.read_token_files(spark, empty, folder).count() == 0


@pytest.mark.parametrize("length", [64, 4096])
def test_packing_keeps_every_id_once_and_pads_nothing(documents, rows, no_documents, length):
    got = packing.pack(documents, tokenizer_file(WORD_VOCABULARY), end_id=2, length=length).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in got:
        assert r.length == len(r.ids) and r.ids_crc32 == _crc(r.ids)
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, r.length, r.doc_tokens, tuple(r.ids)))
    for parts in sequences.values():
        end = 0
        for offset, size in sorted(parts):
            assert offset == end
            end += size
        assert end == length or end < length and end & (end - 1) == 0
    ids = _ids(WORD_VOCABULARY, [t for _, t in rows])
    held = Counter(i for i, _ in rows)
    for (i, _), x in zip(rows, ids, strict=True):
        if held[i] == 1:
            assert [k for p in sorted(pieces[i]) for k in p[3]] == [*x, 2]
    assert sum(r.length for r in got) == sum(len(x) + 1 for x in ids)
    assert packing.pack(no_documents, tokenizer_file(WORD_VOCABULARY), end_id=2).count() == 0


def test_a_full_memory_keeps_the_pieces_of_the_latest_texts(monkeypatch):
    monkeypatch.setattr(tokens, "_MOST_PIECES", 10)
    own = tokens.PieceEncoder(tokenizer_file(WORD_VOCABULARY), False)
    learned = Counter()
    learn = own.learn
    monkeypatch.setattr(own, "learn", lambda pieces: learned.update(pieces) or learn(pieces))
    texts = [f"the cat, {' '.join(chr(97 + i) * n for n in range(1, 9))}" for i in range(20)]
    for text, ids in zip(texts, _ids(WORD_VOCABULARY, texts), strict=True):
        assert np.frombuffer(own.encode([text.encode()])[0], own.dtype).tolist() == ids
        assert len(own.known) < 30
    assert learned[b"the"] == 1


def test_a_word_is_encoded_once_whatever_marks_follow_it(monkeypatch):
    own = tokens.PieceEncoder(tokenizer_file(WORD_VOCABULARY), False)
    learned = Counter()
    learn = own.learn
    monkeypatch.setattr(own, "learn", lambda pieces: learned.update(pieces) or learn(pieces))
    texts = [" Caf\u00e9 caf\u00e9. caf\u00e9, CAF\u00c9!! caf\u00e9?\n", "", "caf\u00e9&&& it's caf\u00e9's <|endoftext|>. 12."]
    found = own.encode([text.encode() for text in texts])
    assert [np.frombuffer(ids, own.dtype).tolist() for ids in found] == _ids(WORD_VOCABULARY, texts)
    assert sum(n for piece, n in learned.items() if piece.startswith("caf\u00e9".encode())) == 2  # alone and with 's
