"""Corpora as flat files of token ids, readable through memory maps.

Each part has three files: ``<name>.tokens`` with the ids as little-endian unsigned
integers (16 bits if the vocabulary allows, else 32), ``<name>.offsets`` with 64-bit
offsets of the documents in it (one more than documents), and ``<name>.docs`` with their
64-bit ids. Parts follow each other in ascending document id. Where a part starts in the
whole corpus comes from prefix sums over the parts.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from nutriscope.llm.texts import chunks, texts_of
from nutriscope.llm.tokens import encoder

_NO_ID = np.iinfo(np.int64).min


def _store(folder: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def write_token_files(documents: DataFrame, tokenizer_file: str, folder: str, end_id: int) -> DataFrame:
    """Write every document's ids, followed by ``end_id``, to ``folder`` (shared by all machines).

    Returns the parts: (part, name, dtype, documents, tokens, base), base being the number of
    ids in earlier parts. A NULL text is empty: its document holds the end id alone. NULL ids
    come first. Each attempt of a task writes files of its own name, and only those of the
    attempts that ended well are listed, so lost executors leave no gap and no double.
    """
    spark = documents.sparkSession

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer_file, False)
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        end, width, total, count = np.array([end_id], own.dtype).tobytes(), own.dtype.itemsize, 0, 0
        with (
            store.open_output_stream(f"{root}/{name}.tokens") as tokens,
            store.open_output_stream(f"{root}/{name}.offsets") as offsets,
            store.open_output_stream(f"{root}/{name}.docs") as docs,
        ):
            offsets.write(np.zeros(1, "<i8").tobytes())
            for ids, texts in chunks(batches, 8 << 20):  # the more text at once, the fewer words are looked up again
                found = own.encode(texts)
                for blob in found:
                    tokens.write(blob)
                    tokens.write(end)
                ends = total + np.cumsum([len(blob) // width + 1 for blob in found])
                offsets.write(ends.astype("<i8").tobytes())
                docs.write(np.asarray(ids.fill_null(_NO_ID), dtype="<i8").tobytes())
                total, count = int(ends[-1]), count + len(found)
        yield pa.RecordBatch.from_pydict(
            {"part": [TaskContext.get().partitionId()], "name": [name], "dtype": [own.dtype.str], "documents": [count], "tokens": [total]}
        )

    parts = (
        texts_of(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(write, "part long, name string, dtype string, documents long, tokens long")
        .collect()  # one row per part
    )
    parts = sorted((tuple(row) for row in parts if row.documents), key=lambda row: row[0])
    bases = accumulate((row[4] for row in parts), initial=0)
    return spark.createDataFrame(
        [(*row, base) for row, base in zip(parts, bases, strict=False)],
        "part long, name string, dtype string, documents long, tokens long, base long",
    )


def _map(store: pafs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """A file's numbers: a memory map on a file system, else its bytes."""
    if isinstance(store, pafs.LocalFileSystem):
        return np.memmap(path, dtype=dtype, mode="r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), dtype=dtype)


def read_token_files(spark: SparkSession, parts: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, from the files.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the checksum of its
    ids as little-endian unsigned 32-bit integers. Each task maps the parts it is given.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        for batch in batches:
            for part in batch.to_pylist():
                path = f"{root}/{part['name']}"
                tokens = _map(store, f"{path}.tokens", part["dtype"])
                offsets = _map(store, f"{path}.offsets", "<i8")
                docs = _map(store, f"{path}.docs", "<i8")
                for low in range(0, len(docs), 10_000):
                    ends = offsets[low : low + 10_001].tolist()
                    sums = [zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in zip(ends, ends[1:], strict=False)]
                    names = np.array(docs[low : low + 10_000])
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(names, mask=names == _NO_ID),
                            pa.array(np.array(ends[:-1], np.int64) + part["base"]),
                            pa.array(np.diff(ends)),
                            pa.array(sums, pa.int64()),
                        ],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    count = max(1, parts.count())
    return parts.repartition(count, "part").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
