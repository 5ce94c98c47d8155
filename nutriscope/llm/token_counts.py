"""Token counts of documents from a two-tier table of piece lengths.

Tier one is a compact table of the corpus's frequent pieces (a word with the white space
before it), made from bounded summaries and broadcast. Tier two is each worker's memory
of the pieces it has met besides. Occurrences of pieces are never shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriscope.llm.texts import chunks, texts_of
from nutriscope.llm.tokens import PieceEncoder, encoder

_WORKER_LENGTHS: dict[str, dict[bytes, int]] = {}


def frequent_lengths(documents: DataFrame, tokenizer_file: str, size: int = 32_768) -> dict[bytes, int]:
    """Token counts of the (at most ``size``) most frequent pieces of the whole corpus.

    Every text is counted. A task hands on its ``size`` most frequent pieces, so the
    summaries are bounded; which pieces are in the table affects speed, not results.
    """

    def summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces_of, counts = encoder(tokenizer_file, True).pieces, Counter()
        for _, texts in chunks(batches):
            for text in texts:
                counts.update(pieces_of(text))
            if len(counts) > 16 * size:
                counts = Counter(dict(counts.most_common(4 * size)))
        top = [(p, n) for p, n in counts.most_common(size) if n > 1 and len(p) <= 64]
        yield pa.RecordBatch.from_arrays(
            [pa.array([p for p, _ in top], pa.binary()), pa.array([n for _, n in top], pa.int64())],
            names=["piece", "n"],
        )

    top = (
        texts_of(documents)
        .mapInArrow(summaries, "piece binary, n long")
        .groupBy("piece")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "piece")
        .limit(size)
        .collect()
    )
    own = PieceEncoder(tokenizer_file, True)
    pieces = [bytes(row.piece) for row in top]
    own.learn(set(pieces))
    return {piece: len(own.known[piece]) // own.dtype.itemsize for piece in pieces}


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every document's whole text, as its tokenizer counts them.

    ``tokenizer_file`` is a byte-level vocabulary of the ``tokenizers`` library. A NULL text
    counts as empty and gives 0 and 0. Repeated rows and NULL ids are returned as they come;
    other columns are ignored.
    """
    table = documents.sparkSession.sparkContext.broadcast(frequent_lengths(documents, tokenizer_file))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer_file, True)
        lengths = _WORKER_LENGTHS.setdefault(tokenizer_file, {})
        lengths.update(table.value)
        for ids, texts in chunks(batches):
            cut = [own.pieces(text) for text in texts]
            misses = {piece for piece in set().union(*cut) if piece not in lengths}
            if len(lengths) > 1_500_000:
                lengths.clear()
                lengths.update(table.value)
                misses = {piece for piece in set().union(*cut) if piece not in lengths}
            own.known.clear()
            own.learn(misses)
            for piece in misses:
                lengths[piece] = len(own.known[piece]) // own.dtype.itemsize
            totals = [sum(map(lengths.__getitem__, pieces)) for pieces in cut]
            for i, text in enumerate(texts):
                whole = own.whole_if_odd(text)
                if whole is not None:
                    totals[i] = len(whole) // own.dtype.itemsize
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(np.fromiter(map(len, texts), np.int64, len(texts))), pa.array(totals, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    return texts_of(documents).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
