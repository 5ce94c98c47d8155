"""Packing of documents into training sequences, with related documents side by side.

Each shard of the corpus has an inverted index with BM25 weights. A sequence starts with a
seed document; the index returns its nearest unused neighbours, which fill the sequence in
that order. What does not fit of the last one starts the next sequence. Document
frequencies are those of the whole corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriscope.llm.storage import materialize
from nutriscope.llm.texts import chunks, hand_back_memory, mix, texts_of
from nutriscope.llm.tokens import encoder

_K1, _B = 1.2, 0.75
_QUERY_TERMS = 24
_SHARD_DOCUMENTS = 4096
_SHARD_TOKENS = 4_000_000

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def tokenized(documents: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """(doc_id, ids, place): ids as little-endian bytes with ``end_id`` last; ``place`` is near for like texts.

    The place is the smallest hash among pairs of neighbouring ids, which copies and near
    copies mostly share.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer_file, False)
        end = np.array([end_id], own.dtype).tobytes()
        for ids, texts in chunks(batches, 8 << 20):  # the more text at once, the fewer words are looked up again
            found = [blob + end for blob in own.encode(texts)]
            places = _places(found, own.dtype)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(found, pa.binary()), pa.array(places, pa.int64())], names=["doc_id", "ids", "place"]
            )

    return texts_of(documents).mapInArrow(encode, "doc_id long, ids binary, place long")


def _places(docs: list[bytes], dtype: np.dtype) -> np.ndarray:
    """Each document's smallest hash among pairs of neighbouring ids; 0 for a single id."""
    sizes = np.array([len(blob) for blob in docs]) // dtype.itemsize
    ids = np.frombuffer(b"".join(docs), dtype).astype(np.uint64)
    hashes = mix((ids << np.uint64(32)) + np.append(ids[1:], np.uint64(0)))
    ends = np.cumsum(sizes)
    hashes[ends - 1] = np.iinfo(np.uint64).max  # no pair reaches into the next document
    places = np.minimum.reduceat(hashes, ends - sizes) >> np.uint64(1)
    return np.where(sizes > 1, places, 0).astype(np.int64)


def document_frequencies(tokens: DataFrame, dtype: np.dtype, size: int) -> tuple[int, np.ndarray]:
    """Number of documents, and for each of the vocabulary's ``size`` ids how many hold it."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = np.zeros(size + 1, dtype=np.int64), np.zeros(size, dtype=np.int64)
        for batch in batches:
            for blob in batch.column(0).to_pylist():
                ids = np.frombuffer(blob, dtype)
                places = np.arange(len(ids))
                last[ids] = places
                held[ids[last[ids] == places]] += 1  # each id once, at its last place
            held[size] += batch.num_rows
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(held[at])], names=["id", "n"])

    out = np.zeros(size + 1, dtype=np.int64)
    for row in tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        out[row.id] = row.n
    return int(out[size]), out[:size]


class _Shard:
    """BM25 index over the documents of one shard."""

    def __init__(self, docs: list[np.ndarray], rarity: np.ndarray):
        terms, counts = zip(*(np.unique(d, return_counts=True) for d in docs), strict=True)
        lengths = np.array([len(d) for d in docs], dtype=np.float64)
        sizes = [len(t) for t in terms]
        owner, flat = np.repeat(np.arange(len(docs), dtype=np.int32), sizes), np.concatenate(terms)
        tf = np.concatenate(counts).astype(np.float32)
        norm = (_K1 * (1 - _B + _B * lengths / lengths.mean())).astype(np.float32)
        weight = rarity[flat] * tf * np.float32(_K1 + 1) / (tf + norm[owner])
        starts = np.append(0, np.cumsum(sizes))
        self.queries = []
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            best = np.argpartition(-weight[a:b], _QUERY_TERMS)[:_QUERY_TERMS] if b - a > _QUERY_TERMS else slice(None)
            self.queries.append(flat[a:b][best].astype(np.int64))
        order = np.argsort(flat, kind="stable")
        self.owner, self.weight = owner[order], weight[order]
        self.first = np.append(0, np.cumsum(np.bincount(flat, minlength=len(rarity))))
        self.size = len(docs)

    def neighbours(self, seed: int, unused: np.ndarray) -> Iterator[int]:
        """Unused documents that share a query term with the seed, best first."""
        scores = np.zeros(self.size, dtype=np.float32)
        for term in self.queries[seed]:
            a, b = self.first[term], self.first[term + 1]
            scores[self.owner[a:b]] += self.weight[a:b]
        scores[~unused] = 0
        found = np.flatnonzero(scores)
        yield from found[np.argsort(-scores[found], kind="stable")].tolist()


def _order(docs: list[np.ndarray], rarity: np.ndarray, length: int, room: int) -> Iterator[int]:
    """The shard's documents in packing order; ``room`` is what is left of the open sequence."""
    shard, unused, first, seed = _Shard(docs, rarity), np.ones(len(docs), dtype=bool), 0, None
    while True:
        if seed is None:
            while first < len(docs) and not unused[first]:
                first += 1
            if first == len(docs):
                return
            following: Iterable[int] = (first,)
        else:
            following = shard.neighbours(seed, unused)
        last, seed = seed, None
        for at in following:
            unused[at] = False
            yield at
            room -= len(docs[at])
            if room <= 0 or last is None:  # a document cut at a sequence's end is the next one's seed
                seed = at
                room = room if room > 0 else length - (-room) % length
                break


def pack(documents: DataFrame, tokenizer_file: str, end_id: int, length: int = 4096) -> DataFrame:
    """One row per piece of a document: where it lies in the document, and in which sequence.

    Columns: doc_id, start, length, ids_crc32 (checksum of the ids as little-endian unsigned
    32-bit integers), doc_tokens, sequence_id, offset, and ids, the piece's own ids. Each
    document's ids are followed by ``end_id``; each id lies in exactly one piece. Sequences are
    full; what is left at the end of a task's share is cut at powers of two, which need no
    padding either. A NULL or empty text is its end id alone. Repeated rows are packed each;
    other columns are ignored.
    """
    own = encoder(tokenizer_file, False)
    dtype, size = own.dtype, max(own.tokenizer.get_vocab_size(), end_id + 1)
    tokens = materialize(tokenized(documents, tokenizer_file, end_id), "tokens")
    count, held = document_frequencies(tokens, dtype, size)
    rarity = np.log(1 + (count - held + 0.5) / (held + 0.5)).astype(np.float32)
    shared = documents.sparkSession.sparkContext.broadcast(rarity)

    def lay(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = _Sequences(TaskContext.get().partitionId() << 32, length)
        for names, docs in _shards(batches, dtype):
            for at in _order(docs, shared.value, length, length - writer.used):
                writer.add(names[at], docs[at])
            yield writer.rows()
        writer.finish()
        yield writer.rows()
        hand_back_memory()

    # Like texts meet in one shard; the id splits large groups of copies.
    dealt = tokens.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id")
    return dealt.select("doc_id", "ids").mapInArrow(lay, PIECES + ", ids array<int>")


def _shards(batches: Iterable[pa.RecordBatch], dtype: np.dtype) -> Iterator[tuple[list, list[np.ndarray]]]:
    names, docs, total = [], [], 0
    for batch in batches:
        for name, blob in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            names.append(name)
            docs.append(np.frombuffer(blob, dtype))
            total += len(docs[-1])
            if len(docs) == _SHARD_DOCUMENTS or total >= _SHARD_TOKENS:
                yield names, docs
                names, docs, total = [], [], 0
    if docs:
        yield names, docs


class _Sequences:
    """Lays documents one after the other into sequences, cutting them at the ends."""

    def __init__(self, first_id: int, length: int):
        self.next_id, self.length, self.used = first_id, length, 0
        self.open: list[tuple] = []  # (doc_id, ids of the document, start, length)
        self.done: list[tuple] = []

    def add(self, name: int | None, ids: np.ndarray) -> None:
        start = 0
        while start < len(ids):
            take = min(len(ids) - start, self.length - self.used)
            self.open.append((name, ids, start, take))
            self.used += take
            start += take
            if self.used == self.length:
                self._close()

    def _close(self) -> None:
        offset = 0
        for name, ids, start, take in self.open:
            piece = ids[start : start + take]
            crc = zlib.crc32(piece.astype("<u4").tobytes())
            self.done.append((name, start, take, crc, len(ids), self.next_id, offset, piece))
            offset += take
        self.next_id += 1
        self.open, self.used = [], 0

    def finish(self) -> None:
        """Cut the open sequence into ones of 2048, 1024 ... ids."""
        rest, full = self.open, self.length
        left = self.used
        self.open, self.used = [], 0
        for name, ids, start, take in rest:
            while take:
                self.length = 1 << (left.bit_length() - 1)
                part = min(take, self.length - self.used)
                self.open.append((name, ids, start, part))
                self.used += part
                start, take = start + part, take - part
                if self.used == self.length:
                    left -= self.length
                    self._close()
        self.length = full

    def rows(self) -> pa.RecordBatch:
        columns = list(zip(*self.done, strict=True)) or [()] * 8
        self.done = []
        ids = pa.array([p.astype(np.int32) for p in columns[7]], pa.list_(pa.int32()))
        names = [c.split()[0] for c in PIECES.split(", ")]
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:7]), ids], names=[*names, "ids"])
