"""Grouped aggregations.

All of these are single ``groupBy().agg()`` plans, so Spark aggregates partially on
the map side and shuffles one small row per key and task. That is what keeps a hot
key (one location holding a large share of the rows) from landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutriscope.operators.percentiles import exact_percentiles, few_groups, join_groups


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mean_by(df: DataFrame, keys: Sequence[str], measures: dict[str, Column | str]) -> DataFrame:
    """Unweighted mean of each measure per key; NULL values are skipped and a NULL key is a group.

    ``measures`` maps an output name to the column to average.
    """
    return df.groupBy(*keys).agg(*[F.avg(_col(c)).alias(name) for name, c in measures.items()])


def distinct_by(df: DataFrame, keys: Sequence[str], column: str, name: str) -> DataFrame:
    """Exact number of distinct non-NULL values of ``column`` per key, as a bigint."""
    return df.groupBy(*keys).agg(F.count_distinct(F.col(column)).cast("long").alias(name))


def approx_distinct_by(
    df: DataFrame, keys: Sequence[str], column: str, name: str, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-NULL values per key.

    Unlike the exact count, this shuffles one fixed-size sketch per key and task
    instead of every distinct (key, value) pair.
    """
    return df.groupBy(*keys).agg(
        F.approx_count_distinct(F.col(column), rsd).cast("long").alias(name)
    )


def spread_by(
    df: DataFrame, keys: Sequence[str], value: str, names: tuple[str, str, str]
) -> DataFrame:
    """Minimum, maximum and their difference per key, named by ``names``."""
    lo, hi, rng = names
    v = F.col(value)
    return df.groupBy(*keys).agg(
        F.min(v).alias(lo), F.max(v).alias(hi), (F.max(v) - F.min(v)).alias(rng)
    )


def period_bounds(df: DataFrame, period: str = "Year") -> tuple[object, object]:
    """Smallest and largest period of the whole table, as two values on the driver.

    One aggregation over the period column alone (two numbers come back). Passed
    on as literals, they become a filter Spark pushes into the Parquet scan and
    uses to prune period partitions, so later steps read only those two periods.
    An empty table gives (None, None).
    """
    row = df.agg(F.min(period).alias("lo"), F.max(period).alias("hi")).first()
    return (row.lo, row.hi) if row is not None else (None, None)


def endpoint_means(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    first: object,
    last: object,
    names: tuple[str, str],
    period: str = "Year",
) -> DataFrame:
    """Per key, the mean of ``value`` over rows at the first and at the last period.

    A key with no row (or only NULL values) at a period gets NULL there. Only rows
    of the two periods are read: the IN filter on literals reaches the scan.
    """
    p, v = F.col(period), F.col(value)
    early, late = names
    return (
        df.where(p.isin(first, last))
        .groupBy(*keys)
        .agg(
            F.avg(F.when(p == F.lit(first), v)).alias(early),
            F.avg(F.when(p == F.lit(last), v)).alias(late),
        )
    )


def joined_means(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    by: Sequence[str],
    left_value: Column | str,
    right_value: Column | str,
    names: tuple[str, str],
) -> DataFrame:
    """Means of a left and a right measure over the pairs of a many-to-many inner join.

    Pairs are rows of ``left`` and ``right`` with equal ``on`` keys; each row counts
    once per partner. ``by`` must be a subset of ``on``. Instead of building the
    pairs, each side is first reduced per join key to the sum and count of its
    measure and its row count (eager aggregation), the reduced sides are joined one
    to one, and the pair means are recovered as weighted sums::

        mean_left = sum(s_l * n_r) / sum(c_l * n_r)

    The join never fans out, so its cost is linear in the input however many rows
    share a key. A group whose pairs carry no value gets NULL.
    """
    if not set(by) <= set(on):
        raise ValueError("the grouping keys must be join keys")
    lv, rv = _col(left_value), _col(right_value)
    lhs = left.groupBy(*on).agg(
        F.sum(lv).alias("_ls"), F.count(lv).alias("_lc"), F.count(F.lit(1)).alias("_ln")
    )
    rhs = right.groupBy(*on).agg(
        F.sum(rv).alias("_rs"), F.count(rv).alias("_rc"), F.count(F.lit(1)).alias("_rn")
    )
    joined = lhs.join(rhs, list(on), "inner")
    ln, rn = names

    def weighted(col: str, weight: str) -> Column:
        # Products in double: no overflow under ANSI arithmetic, exact for integers below 2**53.
        return F.sum(F.col(col).cast("double") * F.col(weight))

    return joined.groupBy(*by).agg(
        F.try_divide(weighted("_ls", "_rn"), weighted("_lc", "_rn")).alias(ln),
        F.try_divide(weighted("_rs", "_ln"), weighted("_rc", "_ln")).alias(rn),
    )


def flagged_mean(flagged: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Mean of ``value`` per non-NULL ``key`` over already flagged rows, widest first."""
    return (
        flagged.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.avg(value).alias(name))
        .orderBy(F.col(name).desc_nulls_last(), F.col(key).asc())
    )


def latest_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str],
) -> DataFrame:
    """The row with the largest ``order`` tuple per key, e.g. the latest revision of a cell.

    Implemented as ``max(struct(order..., payload...))``: the maximum is associative,
    so every map task keeps one candidate per key before the shuffle. A key revised a
    million times costs the same shuffle as a key revised once, which a
    ``row_number()`` window (one task sorting all revisions of the key) does not.
    Exact duplicates collapse because they are equal structs.
    """
    fields = list(order) + [c for c in payload if c not in order]
    best = df.groupBy(*keys).agg(F.max(F.struct(*[F.col(c) for c in fields])).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in fields])


def distribution_summary(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """n, mean, sample stddev, min, exact median and max of non-NULL ``value`` per key.

    The median comes from ``percentiles.exact_percentiles``; a key without values has a NULL one.
    """
    v, few = F.col(value), few_groups(df, keys)
    summary = df.groupBy(*keys).agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    medians = exact_percentiles(df, keys, value, {"median": 0.5}, few)
    return join_groups(summary, medians, keys, few, "left").select(*keys, "n", "mean", "stddev", "min", "median", "max")


def approx_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column | str,
    probabilities: dict[str, float],
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate percentiles per key from mergeable quantile sketches.

    Each result is a stored value whose rank is within n / accuracy of the exact
    rank; the sketch stays bounded in size whatever the group holds.
    """
    v = _col(value)
    names = list(probabilities)
    qs = F.percentile_approx(v, [probabilities[n] for n in names], accuracy)
    out = df.groupBy(*keys).agg(qs.alias("_q"))
    return out.select(*keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
