"""Which hashes of a corpus occur in more than one document, as a filter of fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriscope.llm.texts import chunks

FILTER_BITS = 27
OFTEN_BITS = 24
OFTEN = 8
_HASHES_EACH = 1_000_000


def bucket_count(texts: DataFrame, bytes_each: int = 16 << 20) -> int:
    """A power of two of buckets, each with the hashes of about ``bytes_each`` of text."""
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return 1 << max(6, int(total // bytes_each).bit_length())


def top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def _lists(hashes: np.ndarray, buckets: int) -> pa.ListArray:
    """The sorted hashes of each bucket, as the 32 bits that follow those of the bucket.

    A bucket holds a few million hashes, so few different ones become equal, whatever the corpus.
    """
    values = (hashes << np.uint64(buckets.bit_length() - 1)) >> np.uint64(32)
    return pa.ListArray.from_arrays(
        pa.array(slices(hashes, buckets), pa.int32()), pa.array(values.astype(np.uint32).view(np.int32))
    )


def _whole(values: np.ndarray, bucket: int, buckets: int) -> np.ndarray:
    """Hashes from what ``_lists`` keeps of them; the bits after that are 0."""
    bits = buckets.bit_length() - 1
    return (values.view(np.uint32).astype(np.uint64) << np.uint64(32 - bits)) | np.uint64(bucket << (64 - bits))


def slices(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket starts in sorted hashes: buckets are equal ranges of the hash."""
    bits = buckets.bit_length() - 1
    return np.searchsorted(top_bits(hashes, bits), np.arange(buckets + 1))


class SharedHashes:
    """One bit per range of hash values: set if the range holds a hash found in two documents.

    A hash outside the filter occurs in one document only. One inside may do so too, the more
    often the larger the corpus; callers verify. The size is fixed, whatever the corpus.

    A second, coarser filter tells which hashes are found in ``OFTEN`` documents or more.
    """

    def __init__(self, bits: np.ndarray, often_bits: np.ndarray):
        self.bits, self.often_bits = bits, often_bits

    def has(self, hashes: np.ndarray) -> np.ndarray:
        return _is_set(self.bits, hashes, FILTER_BITS)

    def often(self, hashes: np.ndarray) -> np.ndarray:
        return _is_set(self.often_bits, hashes, OFTEN_BITS)


def _is_set(filter_bits: np.ndarray, hashes: np.ndarray, size: int) -> np.ndarray:
    at = hashes >> np.uint64(64 - size)
    return (filter_bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _places(hashes: np.ndarray) -> np.ndarray:
    """How many equal hashes stand before each one; ``hashes`` are sorted."""
    new = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
    return np.arange(len(hashes)) - np.repeat(new, np.diff(np.append(new, len(hashes))))


def shared_hashes(
    texts: DataFrame, hashes_of: Callable[[list[bytes]], Iterable[np.ndarray]], buckets: int
) -> SharedHashes:
    """The filter over all ``texts`` (doc_id, text); ``hashes_of`` gives distinct hashes per text.

    Each task first merges what its documents share, about a million hashes at a time, then sends
    a row for each bucket that holds any: every hash once, and again for each further document up
    to ``OFTEN``.
    """

    def merged(parts: list[np.ndarray]) -> pa.RecordBatch:
        hashes = np.concatenate([np.zeros(0, np.uint64), *parts])
        hashes.sort()
        place = _places(hashes)
        once = hashes[place == 0]
        many = hashes[(place > 0) & (place < OFTEN)]
        filled = pa.array(np.diff(slices(once, buckets)) > 0)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.arange(buckets)), _lists(once, buckets), _lists(many, buckets)],
            names=["bucket", "once", "many"],
        ).filter(filled)

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, total = [], 0
        for _, found in chunks(batches):
            for hashes in hashes_of(found):
                parts.append(hashes)
                total += len(hashes)
            if total >= _HASHES_EACH:
                yield merged(parts)
                parts, total = [], 0
        yield merged(parts)

    def marked(hashes: np.ndarray, bucket: int, size: int) -> tuple[int, bytes]:
        """The bucket's part of a filter, and at which byte it starts."""
        share = 1 << size
        start = bucket * share // buckets // 8 * 8
        bits = np.zeros(max(8, share // buckets), dtype=np.uint8)
        bits[top_bits(hashes, size) - start] = 1
        return start // 8, np.packbits(bits, bitorder="little").tobytes()

    def mark(rows: pa.Table) -> pa.Table:
        lists = [np.asarray(c.flatten()) for name in ("once", "many") for c in rows.column(name).chunks]
        bucket = int(rows.column("bucket")[0].as_py())
        hashes = _whole(np.concatenate([np.zeros(0, np.int32), *lists]), bucket, buckets)
        hashes.sort()
        place = _places(hashes)
        start, bits = marked(hashes[place == 1], bucket, FILTER_BITS)
        often_start, often_bits = marked(hashes[place == OFTEN - 1], bucket, OFTEN_BITS)
        return pa.table({"start": [start], "bits": [bits], "often_start": [often_start], "often_bits": [often_bits]})

    rows = (
        texts.mapInArrow(merge, "bucket long, once array<int>, many array<int>")
        .groupBy("bucket")
        .applyInArrow(mark, "start long, bits binary, often_start long, often_bits binary")
        .collect()  # all bits of both filters, whatever the corpus
    )
    filters = []
    for size, start, bits in ((FILTER_BITS, "start", "bits"), (OFTEN_BITS, "often_start", "often_bits")):
        out = np.zeros((1 << size) // 8, dtype=np.uint8)
        for row in rows:
            part = np.frombuffer(row[bits], dtype=np.uint8)
            out[row[start] : row[start] + len(part)] |= part
        filters.append(out)
    return SharedHashes(*filters)
