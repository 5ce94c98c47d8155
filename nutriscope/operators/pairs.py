"""Joins that pair rows: many-to-many pairings, cohort gaps and lookups."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of copies one generated array holds when rows are repeated.
_CHUNK = 4096


def repeat_rows(df: DataFrame, times: str) -> DataFrame:
    """Repeat every row ``times`` times (a bigint column, dropped from the output).

    Copies are generated in two levels: each row first becomes one row per chunk of
    at most 4096 copies, then each chunk expands, so no generated array grows with
    the count.
    """
    n = F.col(times)
    chunks = F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / _CHUNK).cast("long"))
    out = df.where(n > 0).withColumn("_chunk", F.explode(chunks))
    in_chunk = F.least(F.lit(_CHUNK).cast("long"), n - F.col("_chunk") * _CHUNK)
    out = out.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), in_chunk)))
    return out.drop("_chunk", "_copy", times)


def _collapse(df: DataFrame, on: Sequence[str], cols: dict[str, Column | str], count: str) -> DataFrame:
    """Distinct (keys, columns) combinations of ``df`` with their row count; NULL keys dropped."""
    projected = df.select(
        *[F.col(k) for k in on],
        *[(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in cols.items()],
    )
    for k in on:
        projected = projected.where(F.col(k).isNotNull())
    return projected.groupBy(*on, *cols).agg(F.count(F.lit(1)).alias(count))


def _shares(lhs: DataFrame, rhs: DataFrame, on: Sequence[str], pairs_per_task: int) -> DataFrame:
    """Per key found on both sides: its right rows ``_R``, and in how many shares its pairs are built.

    A key's pairs are its left rows times its right rows; a share holds about
    ``pairs_per_task`` of them.
    """
    left = lhs.groupBy(*on).agg(F.sum("_nl").alias("_L"))
    right = rhs.groupBy(*on).agg(F.sum("_nr").alias("_R"))
    shares = F.ceil(F.col("_L").cast("double") * F.col("_R") / F.lit(pairs_per_task)).cast("int")
    return left.join(right, list(on)).select(*on, "_R", shares.alias("_s"))


def pair_rows(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_cols: dict[str, Column | str],
    right_cols: dict[str, Column | str],
    condition: Column | None = None,
    partitions: int | None = None,
    pairs_per_task: int = 20_000_000,
) -> DataFrame:
    """Every pair of a left and a right row with equal ``on`` keys (inner, NULL keys never match).

    Output columns are ``on`` followed by the named left and right columns; repeated
    rows give repeated pairs. The output can be quadratic in a key's rows, so:

    - each side is collapsed to its distinct (keys, columns) combinations with a
      count (map-side combined), and the join compares combinations only;
    - the collapsed sides are hash-partitioned on the keys over ``partitions``
      tasks (default: the session's shuffle partitions), so the pairs are produced
      in parallel even though the inputs are small;
    - every key's pairs are dealt into shares of about ``pairs_per_task``: its left
      combinations are spread over the shares and its right ones repeated in each. A left
      combination that stands for many rows is itself split, its count divided, so that
      no single one is expanded by one task;
    - each surviving combination is repeated left count x right count times.

    An optional ``condition`` over the output names filters the pairs.

    Adaptive execution's own skew handling splits join partitions that are large in
    input bytes; a key with modest input on both sides can still produce a
    quadratic number of pairs, which is why hot keys are measured in pairs here.
    """
    spark = left.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lhs = _collapse(left, on, left_cols, "_nl")
    rhs = _collapse(right, on, right_cols, "_nr")
    shares = _shares(lhs, rhs, on, pairs_per_task)
    n, pairs = F.col("_nl"), F.col("_nl").cast("double") * F.col("_R")
    parts = F.least(n, F.greatest(F.lit(1), F.ceil(pairs / F.lit(pairs_per_task))))
    lhs = (
        lhs.join(shares, list(on))
        .withColumn("_parts", parts.cast("int"))
        .withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
        .withColumn("_nl", F.floor(n / F.col("_parts")) + F.when(F.col("_part") < n % F.col("_parts"), 1).otherwise(0))
        .withColumn("_salt", F.pmod(F.xxhash64(*left_cols) + F.col("_part"), F.col("_s")).cast("int"))
        .drop("_R", "_s", "_parts", "_part")
    )
    rhs = (
        rhs.join(shares, list(on))
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_s") - 1)))
        .drop("_R", "_s")
    )
    keys = [*on, "_salt"]
    lhs = lhs.repartition(partitions, *keys)
    rhs = rhs.repartition(partitions, *keys)
    joined = lhs.join(rhs, keys, "inner").drop("_salt")
    if condition is not None:
        joined = joined.where(condition)
    joined = joined.withColumn("_times", F.col("_nl") * F.col("_nr")).drop("_nl", "_nr")
    return repeat_rows(joined, "_times")


def cohort_gap(
    df: DataFrame,
    cohort: str,
    first: str,
    second: str,
    on: Sequence[str],
    value: str,
    names: tuple[str, str, str],
    margin: float,
    bands: int = 64,
) -> DataFrame:
    """Pairs of a ``first``-cohort row and a ``second``-cohort row with equal ``on`` keys
    whose value difference (first minus second) is at least ``margin``.

    Cohort labels compare exactly. Rows with a NULL or NaN value form no pair. Output
    columns are ``on`` and ``names`` = (first value, second value, difference).

    With a positive margin this is a band join, so non-matching pairs are mostly
    never compared. Second-cohort values fall into bands of width
    max(margin, value range / ``bands``); a first-cohort row with value f can only
    pair with values up to f - margin, so it is repeated over the bands from the
    lowest up to the band of f - margin (one band more, against rounding at band
    edges, and no higher than the highest band present), and the band joins as a
    key. Every pair still passes the exact condition. The value range of the
    second cohort (two numbers) is found first.
    """
    a_name, b_name, diff = names
    v = F.col(value)
    number = v.isNotNull() & ~F.isnan(v)
    a = df.where((F.col(cohort) == F.lit(first)) & number)
    b = df.where((F.col(cohort) == F.lit(second)) & number)
    keys = list(on)
    if margin > 0:
        bounds = b.agg(F.min(v).alias("lo"), F.max(v).alias("hi")).first()
        if bounds is not None and bounds.lo is not None:
            width = max(float(margin), (float(bounds.hi) - float(bounds.lo)) / bands)
            low_band = math.floor(float(bounds.lo) / width)
            high_band = math.floor(float(bounds.hi) / width)
            b = b.withColumn("_band", F.floor(v / F.lit(width)).cast("long"))
            top = F.least(
                F.floor((v - F.lit(float(margin))) / F.lit(width)).cast("long") + 1,
                F.lit(high_band).cast("long"),
            )
            reach = F.when(top >= F.lit(low_band), F.sequence(F.lit(low_band).cast("long"), top))
            a = a.withColumn("_band", F.explode(reach))
            keys.append("_band")
    pairs = pair_rows(
        a,
        b,
        keys,
        {a_name: value},
        {b_name: value},
        condition=(F.col(a_name) - F.col(b_name)) >= F.lit(margin),
    )
    return pairs.select(*on, a_name, b_name).withColumn(diff, F.col(a_name) - F.col(b_name))


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows, else leave it.

    The row count is measured (for a plain Parquet scan, from the file footers), so
    the broadcast side has a checked size; beyond the bound the planner keeps its
    shuffle join and adaptive execution may still pick a broadcast from the
    measured sizes at run time. Meant for lookup tables read from storage.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df
