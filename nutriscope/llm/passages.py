"""Passages that a document repeats from earlier ones, found by exact matching of word windows.

Each window of words is looked up by its hash among those of the earlier documents. The index is
cut into blocks, one per range of hash values. Windows found that overlap or touch form one
duplicate span, also if they come from different documents: no text is parsed into factors of a
single reference document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriscope.llm.repeats import bucket_count, shared_hashes, slices
from nutriscope.llm.texts import chunks, gram_hashes, long_lists, texts_of, word_hashes

_ANCHOR = 5
_WINDOWS_EACH = 500_000


def anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of one text: the smallest hash among its short runs of words.

    Equal windows have equal anchors, so a window whose anchor is in one document only is too.
    Returns the hashes of the anchors, and each window's place among them.
    """
    size = min(_ANCHOR, window)
    runs = gram_hashes(words, size)
    if len(words) < window:
        return runs[:0], np.zeros(0, dtype=np.int64)
    smallest = sliding_window_view(runs, window - size + 1).min(axis=1)
    new = np.append(True, smallest[1:] != smallest[:-1])
    return smallest[new], np.cumsum(new) - 1


def duplicate_spans(documents: DataFrame, window: int = 13) -> DataFrame:
    """(doc_id, starts, ends): word ranges [start, end) that repeat from documents with smaller ids.

    Only documents with such ranges are returned. Ranges cover every window of ``window`` words
    whose sequence also starts in a document with a smaller id. Documents with a NULL id are
    neither reference nor parsed; rows that share an id count as one document's.
    """
    texts = texts_of(documents).where("doc_id IS NOT NULL")
    buckets = bucket_count(texts)

    def anchor_sets(found: list[bytes]) -> Iterator[np.ndarray]:
        words, starts = word_hashes(found)
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            yield np.unique(anchors(words[a:b], window)[0])

    shared = documents.sparkSession.sparkContext.broadcast(shared_hashes(texts, anchor_sets, buckets))

    def by_block(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        hashes, docs, places = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.argsort(hashes, kind="stable")
        cut = slices(hashes[order], buckets)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.arange(buckets)),
                long_lists(hashes[order], cut),
                long_lists(docs[order], cut),
                pa.ListArray.from_arrays(pa.array(cut, pa.int32()), pa.array(places[order], pa.int32())),
            ],
            names=["bucket", "hashes", "docs", "places"],
        ).filter(pa.array(np.diff(cut) > 0))

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each block of the reference that windows fall into: the windows, their documents and places."""
        parts, total = [], 0
        for ids, found in chunks(batches):
            words, starts = word_hashes(found)
            for doc, a, b in zip(np.asarray(ids).tolist(), starts[:-1].tolist(), starts[1:].tolist(), strict=True):
                kinds, which = anchors(words[a:b], window)
                if len(kinds) and (may := shared.value.has(kinds)).any():
                    at = np.flatnonzero(may[which])
                    parts.append((gram_hashes(words[a:b], window)[at], np.full(len(at), doc), at))
                    total += len(at)
            if total >= _WINDOWS_EACH:
                yield by_block(parts)
                parts, total = [], 0
        if parts:
            yield by_block(parts)

    def answer(rows: pa.Table) -> pa.Table:
        """The windows that an earlier document has, per document."""
        hashes, docs, places = (
            np.concatenate([np.asarray(c.flatten()) for c in rows.column(name).chunks])
            for name in ("hashes", "docs", "places")
        )
        order = np.lexsort((docs, hashes))
        hashes, docs, places = hashes[order], docs[order], places[order]
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
        earliest = np.repeat(docs[first], np.diff(np.append(first, len(hashes))))
        found = docs > earliest
        docs, places = docs[found], places[found]
        order = np.argsort(docs, kind="stable")
        docs, places = docs[order], places[order]
        first = np.flatnonzero(np.append(True, docs[1:] != docs[:-1])[: len(docs)])
        cut = pa.array(np.append(first, len(docs)), pa.int32())
        return pa.table({"doc_id": pa.array(docs[first]), "places": pa.ListArray.from_arrays(cut, pa.array(places, pa.int32()))})

    found = (
        texts.mapInArrow(ask, "bucket long, hashes array<bigint>, docs array<bigint>, places array<int>")
        .groupBy("bucket")
        .applyInArrow(answer, "doc_id long, places array<int>")
        .groupBy("doc_id")
        .agg(F.array_sort(F.flatten(F.collect_list("places"))).alias("places"))
    )

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, ends = [], []
            for places in batch.column(1):
                at = np.asarray(places.values)
                breaks = np.flatnonzero(np.diff(at) > window)  # the next span does not touch this one
                starts.append(at[np.append(0, breaks + 1)])
                ends.append(at[np.append(breaks, len(at) - 1)] + window)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(starts, pa.list_(pa.int32())), pa.array(ends, pa.list_(pa.int32()))],
                names=["doc_id", "starts", "ends"],
            )

    return found.mapInArrow(parse, "doc_id long, starts array<int>, ends array<int>")


def remove_duplicate_spans(documents: DataFrame, window: int = 13) -> DataFrame:
    """Documents with ``text`` cut down to the words outside duplicate spans, joined by one space.

    Adds n_words (before) and n_removed. A text without spans stays as it is, white space
    included; NULL stays NULL. Other columns are kept; existing ones of these names are replaced.
    """
    spans = duplicate_spans(documents, window).select(F.col("doc_id").alias("__id"), "starts", "ends")
    rows = documents.drop("n_words", "n_removed", "starts", "ends")
    joined = rows.join(spans, F.col("doc_id").cast("long") == F.col("__id"), "left")

    @F.pandas_udf("text string, n_words long, n_removed long")
    def cut(texts, starts, ends):
        import pandas as pd

        out = []
        for text, lows, highs in zip(texts, starts, ends, strict=True):
            words = (text or "").encode().split()
            count = len(words)
            if lows is not None:
                for low, high in zip(reversed(lows), reversed(highs), strict=True):
                    del words[low:high]
                text = b" ".join(words).decode()
            out.append((text, count, count - len(words)))
        return pd.DataFrame(out, columns=["text", "n_words", "n_removed"])

    # Not deterministic for the planner: a filter on the result then doesn't cut the texts again.
    cut = cut.asNondeterministic()
    kept = joined.withColumn("__cut", cut(F.col("text").cast("string"), "starts", "ends"))
    return kept.select(
        *(F.col("__cut.text").alias("text") if c == "text" else F.col(f"`{c}`") for c in rows.columns),
        "__cut.n_words",
        "__cut.n_removed",
    )


def kept_digest(text: str | None) -> str:
    """Checksum of a text's words joined by one space."""
    return hashlib.sha256(b" ".join((text or "").encode().split())).hexdigest()
