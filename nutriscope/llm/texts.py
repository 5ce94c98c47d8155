"""Words of texts and their hashes, for functions that work on Arrow batches.

A word is a maximal run of characters other than space and the control characters
U+0009 to U+000D, which is how ``bytes.split`` cuts UTF-8.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD2 = np.uint64(0xC2B2AE3D27D4EB4F)


def texts_of(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Only the id (as long) and the UTF-8 bytes of the text (NULL: empty), under fixed names."""
    return df.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).cast("binary").alias("text"),
    )


def chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 2 << 20
) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """(ids, texts) in pieces of about ``max_bytes``, so that memory does not follow the batch size.

    One text may be longer than that; it then forms a piece of its own. At the end, the worker hands
    back what it no longer uses, as it stays for later tasks of any kind.
    """
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        ends = np.cumsum(np.asarray(pa.compute.binary_length(texts), dtype=np.int64))
        start = 0
        while start < len(texts):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield ids.slice(start, stop - start), texts.slice(start, stop - start).to_pylist()
            start = stop
    hand_back_memory()


def hand_back_memory() -> None:
    """Return freed memory to the system, where the C library can (glibc)."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def lower_ascii(text: bytes, special: Iterable[str]) -> bytes:
    """The text with ASCII letters in lower case, for tokenizers that lower the case anyway.

    It stays as it is where lowering first would change its tokens: if it then holds a
    special string, or has combining marks (U+0300 to U+036F, bytes CC and CD), which may
    join with a small letter but not with the capital one.
    """
    low = text.lower()
    if b"\xcc" in text or b"\xcd" in text or any(s.encode() in low for s in special):
        return text
    return low


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts in a row, and where each text's words start."""
    words = [text.split() for text in texts]
    starts = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(w) for w in words], out=starts[1:])
    flat = np.empty(starts[-1], dtype=object)
    flat[:] = [w for ws in words for w in ws]
    if not len(flat):
        return np.zeros(0, dtype=np.uint64), starts
    return pd.util.hash_array(flat, categorize=False), starts


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * _ODD2
    values = (values ^ (values >> np.uint64(29))) * _ODD
    return values ^ (values >> np.uint64(32))


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words; the run at position i starts with word i."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = words[:count].copy()
    for i in range(1, size):
        out = (out ^ (out >> np.uint64(31))) * _ODD + words[i : i + count]
    return mix(out + np.uint64(size))


def long_lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """One list of 64-bit values per row: row i holds values[offsets[i]:offsets[i + 1]]."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(np.ascontiguousarray(values).view(np.int64))
    )


def lower_letters(text: Column) -> Column:
    """The text with A-Z in lower case and all other characters as they are."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
