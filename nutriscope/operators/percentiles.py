"""Exact percentiles per group, without holding a group's values anywhere."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ACCURACY = 10_000
_MOST_GROUPS = 1_000_000


def join_groups(df: DataFrame, groups: DataFrame, keys: Sequence[str], few: bool, how: str = "inner") -> DataFrame:
    """``df`` with the columns that ``groups`` has for each of its keys, NULL matching NULL.

    ``groups`` has one row per key. With ``few`` of them (see ``few_groups``) it is broadcast, so
    that ``df`` is not shuffled.
    """
    named = groups.select(*(F.col(k).alias(f"_key_{k}") for k in keys), *(c for c in groups.columns if c not in keys))
    same = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys]
    return df.join(F.broadcast(named) if few else named, same, how).drop(*(f"_key_{k}" for k in keys))


def few_groups(df: DataFrame, keys: Sequence[str]) -> bool:
    """Whether ``df`` has at most a million different keys; counted over the key columns alone."""
    return df.select(*keys).distinct().count() <= _MOST_GROUPS


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column | str,
    probabilities: dict[str, float],
    few: bool | None = None,
) -> DataFrame:
    """Exact interpolated percentiles of non-NULL ``value`` per key with any.

    The p-th percentile sits at position (m - 1) * p of the m sorted values, with linear
    interpolation between neighbours.

    Quantile sketches of bounded size first give a narrow range that holds each position. Values
    below a range are only counted. Those inside, about a thousandth of a large group, are put in
    order with their counts; a group of up to 10,000 values is one range. So the memory
    needed does not follow the number of different values. ``few`` may pass on what
    ``few_groups`` found for the same keys.
    """
    keys = list(keys)
    few = few_groups(df, keys) if few is None else few
    rows = df.select(*keys, (F.col(value) if isinstance(value, str) else value).alias("_v")).where("_v IS NOT NULL")
    spread = 3 / _ACCURACY  # a sketch is off by one part in _ACCURACY
    cuts = [min(max(p + side * spread, 0.0), 1.0) for p in probabilities.values() for side in (-1, 1)]
    sketches = rows.groupBy(*keys).agg(
        F.count("*").alias("_n"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
        F.percentile_approx("_v", cuts, _ACCURACY).alias("_cuts"),
    )
    whole = F.col("_n") <= _ACCURACY
    ranges = [
        F.struct(
            F.lit(i).alias("_p"),
            ((F.col("_n") - 1) * F.lit(p)).alias("_at"),
            F.when(whole, F.col("_min")).otherwise(F.get("_cuts", F.lit(2 * i))).alias("_low"),
            F.when(whole, F.col("_max")).otherwise(F.get("_cuts", F.lit(2 * i + 1))).alias("_high"),
        )
        for i, p in enumerate(probabilities.values())
    ]
    inside = join_groups(rows, sketches.select(*keys, F.array(*ranges).alias("_ranges")), keys, few)
    inside = inside.select(*keys, "_v", F.inline("_ranges")).where("_v <= _high")
    counts = inside.groupBy(*keys, "_p", "_at", F.when(F.col("_v") >= F.col("_low"), F.col("_v")).alias("_v")).agg(
        F.count("*").alias("_n")
    )
    so_far = Window.partitionBy(*keys, "_p").orderBy(F.col("_v").asc_nulls_first())
    placed = counts.withColumn("_end", F.sum("_n").over(so_far)).withColumn("_start", F.col("_end") - F.col("_n"))
    lower, at = F.floor("_at"), F.col("_at")

    def value_at(position: Column) -> Column:
        return F.max(F.when((F.col("_start") <= position) & (position < F.col("_end")), F.col("_v")))

    found = placed.groupBy(*keys, "_p", "_at").agg(value_at(lower).alias("_a"), value_at(F.ceil("_at")).alias("_b"))
    a, b = F.col("_a"), F.col("_b")
    mixed = F.when(a == b, a).otherwise((lower + 1 - at) * a + (at - lower) * b)
    return found.groupBy(*keys).agg(*(F.max(F.when(F.col("_p") == i, mixed)).alias(name) for i, name in enumerate(probabilities)))
