"""Reshaping between long and wide forms.

Pivots always take their column values explicitly, so the output schema does not
depend on the data and Spark runs no extra job to discover the values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _valid_pivot_values(values: Sequence[str]) -> list[str]:
    if not values:
        raise ValueError("pivot values must be given")
    return list(values)


def pivot_strict(
    df: DataFrame, index: Sequence[str], column: str, value: str, values: Sequence[str]
) -> DataFrame:
    """Long to wide with no aggregation: one cell per (index, column value).

    A missing cell is NULL; two rows for the same cell raise an error at run time
    (``raise_error`` inside the plan). Every non-NULL index present gets a row, even
    when none of its column values is listed.
    """
    vals = _valid_pivot_values(values)
    base = df
    for k in index:
        base = base.where(F.col(k).isNotNull())
    agg = []
    for val in vals:
        cell = F.col(column) == F.lit(val)
        n = F.count(F.when(cell, F.lit(1)))
        agg.append(
            F.when(n > 1, F.raise_error(F.lit(f"duplicate cell for {column}={val}")))
            .otherwise(F.max(F.when(cell, F.col(value))))
            .alias(val)
        )
    return base.groupBy(*index).agg(*agg)


def pivot_fill(
    df: DataFrame,
    index: Sequence[str],
    column: str,
    value: str,
    values: Sequence[str],
    how: str = "sum",
    fill: object = None,
) -> DataFrame:
    """Long to wide, combining the values of a cell with ``how`` (sum or avg).

    Empty cells become ``fill`` (NULL when not given). Every non-NULL index present
    gets a row; unlisted column values feed no cell.
    """
    vals = _valid_pivot_values(values)
    combine = {"sum": F.sum, "avg": F.avg}[how]
    base = df
    for k in index:
        base = base.where(F.col(k).isNotNull())
    cells = []
    for val in vals:
        c = combine(F.when(F.col(column) == F.lit(val), F.col(value)))
        if fill is not None:
            c = F.coalesce(c, F.lit(fill))
        cells.append(c.alias(val))
    return base.groupBy(*index).agg(*cells)


def to_long(
    df: DataFrame, ids: Sequence[str], measures: Sequence[str], name: str = "Measure", value: str = "Value"
) -> DataFrame:
    """Wide to long: one row per input row and measure; NULL values are kept."""
    return df.unpivot(list(ids), list(measures), name, value)


def stack_segments(
    df: DataFrame, key: str, measures: Sequence[str], name: str = "Measure", value: str = "Value"
) -> DataFrame:
    """Stacked bar segments: per key, each measure starts where the previous one ends.

    Output: key, Measure, Value, base and top. ``base`` is the running sum of the
    earlier measures' values of the key (a NULL counts as 0) and ``top`` is
    ``base + Value`` (NULL when the value is NULL). The window is partitioned by
    the key and only spans the measures of one key.
    """
    long = to_long(df, [key], measures, name, value)
    position = F.create_map(*[x for i, m in enumerate(measures) for x in (F.lit(m), F.lit(i))])
    long = long.withColumn("_pos", position[F.col(name)])
    earlier = Window.partitionBy(key).orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    base = F.coalesce(F.sum(F.coalesce(F.col(value), F.lit(0.0))).over(earlier), F.lit(0.0))
    return (
        long.withColumn("base", base.cast("double"))
        .withColumn("top", F.col("base") + F.col(value))
        .drop("_pos")
    )


def hierarchy_totals(
    df: DataFrame, path: Sequence[str], value: str, flag: str = "is_parent"
) -> DataFrame:
    """Leaves and one parent level of a two-level hierarchy, without a grand total.

    Leaves are the rows of ``df`` (one per full path); each parent is the sum of
    its leaves' non-NULL values (NULL if none), with the leaf level set to NULL and
    ``flag`` true. Built with ``rollup`` and ``grouping_id``.
    """
    if len(path) != 2:
        raise ValueError("the hierarchy has exactly two levels")
    parent, leaf = path
    rolled = df.rollup(parent, leaf).agg(
        F.sum(value).alias(value), F.grouping_id().alias("_level")
    )
    return rolled.where(F.col("_level") < 3).select(
        parent, leaf, value, (F.col("_level") == 1).alias(flag)
    )

