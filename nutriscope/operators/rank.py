"""Ranking, top-k and both-ends selection over a whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nutriscope.sources.files import checkpoint_root


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; at most ``k`` rows even with ties.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: every task keeps its own k
    best rows and only those are merged, so no full sort or shuffle of the table.
    Pass tie-breakers at the end of ``order`` to make the cut deterministic.
    """
    return df.orderBy(*order).limit(k)


def both_ends(
    df: DataFrame,
    k: int,
    high: Sequence[Column],
    low: Sequence[Column],
    labels: tuple[str, str],
    tag: str = "Category",
) -> DataFrame:
    """``UNION ALL`` of the k first rows in ``high`` order and in ``low`` order, tagged.

    With fewer than 2k rows some rows appear in both lists; nothing is deduplicated.
    """
    top = top_k(df, high, k).withColumn(tag, F.lit(labels[0]))
    bottom = top_k(df, low, k).withColumn(tag, F.lit(labels[1]))
    return top.unionByName(bottom)


def global_rank(df: DataFrame, by: str, name: str, buckets: int | None = None) -> DataFrame:
    """Add ``rank()`` of ``by`` ascending over the whole frame: NULL lowest, ties sharing a
    rank, gaps after."""
    return rank_sum(df, [by], name, buckets)


def value_ranks(
    df: DataFrame, by: str, name: str, buckets: int | None = None, bounds: list | None = None
) -> DataFrame:
    """``rank()`` of each distinct value of ``by``, ascending, NULL lowest, ties sharing a rank.

    Returns one row per distinct value: ``_v`` (the value) and ``name`` (its rank).
    ``rank().over(Window.orderBy(by))`` has no partition clause and moves every row
    to one task. Here the rank of a value is one plus the number of rows with a
    smaller value, computed in parallel:

    1. count rows per distinct value (a map-side combined aggregation, so a value
       repeated on a third of the rows becomes one row);
    2. cut the values into ranges at approximate quantiles (``bounds``, a short
       sorted list; computed by ``range_bounds`` when not given) with NULL in a
       range of its own before all others; equal values share a range;
    3. rank within each range with a partitioned running sum, and add the row
       count of all earlier ranges (a table of one row per range, broadcast);
    4. the caller joins the ranks back to its rows on the value, NULL matching NULL.
    """
    v = F.col(by)
    if bounds is None:
        bounds = range_bounds(df, [by], buckets)[by]
    counts = df.groupBy(by).agg(F.count(F.lit(1)).alias("_n"))
    bucket = F.when(v.isNull(), F.lit(-1)).otherwise(_bucket_of(v, bounds))
    bucketed = counts.withColumn("_b", bucket)

    within = Window.partitionBy("_b").orderBy(v.asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranked = bucketed.withColumn("_before", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    offsets = bucketed.groupBy("_b").agg(F.sum("_n").alias("_tot"))
    prior = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = offsets.select("_b", F.coalesce(F.sum("_tot").over(prior), F.lit(0)).alias("_off"))
    return ranked.join(F.broadcast(offsets), "_b").select(
        F.col(by).alias("_v"), (F.col("_off") + F.col("_before") + 1).cast("long").alias(name)
    )


def range_bounds(df: DataFrame, columns: Sequence[str], buckets: int | None = None) -> dict[str, list]:
    """Approximate quantile cut points of each column's non-NULL values, in one pass.

    ``buckets`` ranges per column (default: the session's shuffle partitions); the
    cut points (at most ``buckets - 1`` per column) are the only thing collected.
    """
    if buckets is None:
        buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if buckets <= 1:
        return {c: [] for c in columns}
    probs = [i / buckets for i in range(1, buckets)]
    row = df.agg(*[F.percentile_approx(F.col(c), probs, 10000).alias(c) for c in columns]).first()
    return {c: sorted(set(row[c] or [])) if row is not None else [] for c in columns}


def _bucket_of(v: Column, bounds: list[float]) -> Column:
    """Index of the range of ``bounds`` holding ``v``: the number of boundaries below it."""
    if not bounds:
        return F.lit(0)
    below = F.filter(F.lit(bounds), lambda b: b < v)
    return F.size(below)


def rank_sum(df: DataFrame, measures: Sequence[str], name: str, buckets: int | None = None) -> DataFrame:
    """Add the sum of the global ascending ranks of several measures, as a bigint.

    The rows are written to the checkpoint folder first. Cut points, ranks and the join back
    then all see the same values; a mean that is computed again may differ in its last bit.
    One aggregation finds the cut points of all measures, and each measure is ranked by
    ranges in parallel (``value_ranks``).
    """
    checkpoint_root(df.sparkSession)
    df = df.checkpoint()
    bounds = range_bounds(df, measures, buckets)
    names = [f"_rank{i}" for i in range(len(measures))]
    out = df
    for m, rank_name in zip(measures, names):
        ranks = value_ranks(df, m, rank_name, bounds=bounds[m]).withColumnRenamed("_v", f"_v{rank_name}")
        out = out.join(ranks, F.col(m).eqNullSafe(F.col(f"_v{rank_name}")), "left").drop(f"_v{rank_name}")
    total = F.col(names[0]).cast("long")
    for n in names[1:]:
        total = total + F.col(n)
    return out.withColumn(name, total.cast("long")).drop(*names)
