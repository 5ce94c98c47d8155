"""Exact top-k search by inner product, through global histograms of the scores.

All scores are computed, several times, and never stored. Each pass counts them in bins,
per query; the bin with the k-th highest score is then divided further, until it is one
score wide. A last pass keeps the scores above that limit and, at the limit, the smallest
ids.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS = 256
_ROWS = 1024


def scaled_vectors(vectors: DataFrame, id_column: str, vector_column: str, scale: float) -> DataFrame:
    """(vec_id, v): components as floor(scale * x), for vectors without NULL or non-finite ones."""
    x = F.col(vector_column).cast("array<double>")
    finite = ~F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return vectors.where(F.col(id_column).isNotNull() & x.isNotNull() & finite).select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.transform(x, lambda c: F.floor(F.lit(float(scale)) * c).cast("double")).alias("v"),
    )


def _matrices(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors, a bounded number at a time. Vectors of another width take no part."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            part = batch.slice(start, _ROWS)
            ids, lists = np.asarray(part.column(0)), part.column(1)
            fits = np.asarray(pa.compute.list_value_length(lists)) == width
            flat = np.asarray(lists.filter(pa.array(fits)).flatten())
            if fits.any():
                yield ids[fits], flat.reshape(-1, width)


def top_k(vectors: DataFrame, queries: Column, k: int, block: int = 2048) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best other rows for each row where ``queries`` holds.

    ``vectors`` has vec_id (long) and v (doubles with whole values, so that scores are exact
    up to 2^53). Ties go to the smaller id; queries with fewer candidates return them all.
    Queries are taken in blocks of ``block``, whose size alone bounds what is broadcast and
    what the driver sees. Repeated rows are candidates each; a query id found twice is asked once.
    """
    spark = vectors.sparkSession
    asked = vectors.where(queries).dropDuplicates(["vec_id"])
    schema = "query_id long, rank int, vec_id long, score long"
    out = spark.createDataFrame([], schema)
    low = None
    while True:
        rows = (asked if low is None else asked.where(F.col("vec_id") > low)).orderBy("vec_id").limit(block).collect()
        if not rows:
            return out
        for width in sorted({len(row.v) for row in rows if row.v}):
            same = [row for row in rows if len(row.v) == width]
            out = out.unionByName(_search(vectors, same, width, k))
        low = rows[-1].vec_id


def _search(vectors: DataFrame, rows: list, width: int, k: int) -> DataFrame:
    spark = vectors.sparkSession
    ids = np.array([row.vec_id for row in rows])
    matrix = np.array([row.v for row in rows], dtype=np.float64)
    norm = vectors.agg(F.max(F.aggregate("v", F.lit(0.0), lambda a, c: a + c * c))).first()[0] or 0.0
    reach = np.floor(np.sqrt((matrix**2).sum(1) * norm)) + 1
    # No partial sum of a score is beyond its reach, so single precision is exact below 2^24.
    exact = np.float32 if reach.max() < 1 << 23 else np.float64
    shared = spark.sparkContext.broadcast((ids, matrix.astype(exact)))

    def scores(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        names, asked = shared.value
        for found, candidates in _matrices(batches, width):
            s = asked @ candidates.T.astype(exact)
            own = np.minimum(names.searchsorted(found), len(names) - 1)
            same = np.flatnonzero(names[own] == found)
            s[own[same], same] = -np.inf
            yield found, s

    low, step = -reach, np.maximum(1.0, np.ceil((2 * reach + 1) / BINS))
    top = np.full(len(ids), np.inf)  # the bins of a pass cover [low, top)
    wanted = np.full(len(ids), k, dtype=np.int64)
    while True:
        limits = spark.sparkContext.broadcast((low, top, step, wanted))

        def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            low, top, step, wanted = limits.value
            counts = np.zeros((len(low), BINS), dtype=np.int64)
            least = low
            for _, s in scores(batches):
                q, c = np.nonzero(s >= least.astype(exact)[:, None])
                score = s[q, c].astype(np.float64)
                inside = score < top[q]
                q, score = q[inside], score[inside]
                bins = ((score - low[q]) // step[q]).astype(np.int64)
                counts += np.bincount(q * BINS + bins, minlength=counts.size).reshape(counts.shape)
                # Below the bin where this task alone has enough scores, nothing can matter.
                enough = (counts[:, ::-1].cumsum(1) >= wanted[:, None]).sum(1)
                least = low + step * np.maximum(enough - 1, 0)
            above = counts[:, ::-1].cumsum(1)[:, ::-1] - counts
            q, b = np.nonzero((counts > 0) & (above < wanted[:, None]))
            yield pa.RecordBatch.from_arrays([pa.array(q), pa.array(b), pa.array(counts[q, b])], names=["q", "b", "n"])

        totals = vectors.mapInArrow(count, "q long, b long, n long").groupBy("q", "b").agg(F.sum("n").alias("n"))
        downwards = Window.partitionBy("q").orderBy(F.desc("b"))
        kth = (
            totals.withColumn("upto", F.sum("n").over(downwards))
            .join(F.broadcast(spark.createDataFrame(list(enumerate(wanted.tolist())), "q long, wanted long")), "q")
            .where((F.col("upto") >= F.col("wanted")) & (F.col("upto") - F.col("n") < F.col("wanted")))
            .select("q", "b", F.col("upto") - F.col("n"))
            .collect()  # at most one row per query of the block
        )
        found = {q: (b, above) for q, b, above in kth}
        for q in range(len(ids)):
            if q in found:
                low[q] += found[q][0] * step[q]
                top[q] = low[q] + step[q]
                wanted[q] -= found[q][1]
            else:  # fewer candidates than k: all are kept, and nothing is counted any more
                low[q], top[q], wanted[q] = -np.inf, -np.inf, 0
        if (step == 1).all():
            break
        step = np.maximum(1.0, np.ceil(step / BINS))
    limit = spark.sparkContext.broadcast((low, wanted))

    def select(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, wanted = limit.value
        names, _ = shared.value
        ties = [np.zeros(0, dtype=np.int64)] * len(low)
        for found, s in scores(batches):
            q, c = np.nonzero(s >= low.astype(exact)[:, None])
            score = s[q, c]
            above = (score > low[q]) & np.isfinite(score)
            yield _rows(names[q[above]], found[c[above]], score[above])
            tied = (score == low[q]) & (wanted[q] > 0)
            q, c = q[tied], c[tied]
            for i in np.unique(q):
                ties[i] = np.sort(np.concatenate([ties[i], found[c[q == i]]]))[: wanted[i]]
        counts = [len(t) for t in ties]
        yield _rows(np.repeat(names, counts), np.concatenate(ties), np.repeat(low, counts))

    best = vectors.mapInArrow(select, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        best.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _rows(queries: np.ndarray, found: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    scores = np.where(np.isfinite(scores), scores, 0).astype(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(queries), pa.array(found), pa.array(scores)], names=["query_id", "vec_id", "score"]
    )
