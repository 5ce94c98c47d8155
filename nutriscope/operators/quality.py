"""Data-quality operators: missing values, unusual values, repairs and grain checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutriscope.operators.aggregate import approx_percentiles
from nutriscope.operators.percentiles import exact_percentiles, few_groups, join_groups


def missing_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: table_name, column_name, rows (table row count) and missing (NULLs).

    A single aggregation pass counts every column at once; only NULL counts as
    missing, never an empty string or placeholder text.
    """
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(cols)],
    )
    stacked = counts.select(
        F.col("_rows"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("missing"))
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("_c"),
    )
    return stacked.select(
        F.lit(table_name).alias("table_name"),
        F.col("_c.column_name").alias("column_name"),
        F.col("_rows").cast("long").alias("rows"),
        F.col("_c.missing").cast("long").alias("missing"),
    )


def in_range(value: Column, valid: tuple[float, float]) -> Column:
    """True when ``value`` lies within the closed range ``valid``."""
    return (value >= F.lit(valid[0])) & (value <= F.lit(valid[1]))


def iqr_fences(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    valid: tuple[float, float] = (0.0, 100.0),
    approximate: bool = False,
    accuracy: int = 10000,
    few: bool | None = None,
) -> DataFrame:
    """Per group, the quartiles of the in-range values and the 1.5 x IQR fences.

    Output: ``by``, q1, q3, lower, upper. Exact quartiles interpolate at position
    (m - 1) * p; approximate ones come from mergeable sketches of bounded size.
    """
    v = F.col(value)
    in_rng = df.where(v.isNotNull() & in_range(v, valid))
    probs = {"q1": 0.25, "q3": 0.75}
    if approximate:
        q = approx_percentiles(in_rng, by, value, probs, accuracy)
    else:
        q = exact_percentiles(in_rng, by, value, probs, few)
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        *by,
        "q1",
        "q3",
        (F.col("q1") - F.lit(1.5) * iqr).alias("lower"),
        (F.col("q3") + F.lit(1.5) * iqr).alias("upper"),
    )


def unusual_reasons(
    df: DataFrame,
    by: Sequence[str],
    value: str = "Mean_Estimate",
    width: str = "CI_Width",
    valid: tuple[float, float] = (0.0, 100.0),
    approximate: bool = False,
) -> DataFrame:
    """One row per stored row and rule it breaks, with the rule in ``reason``.

    Rules: out_of_range (value outside ``valid``), width_negative (width below 0) and
    iqr_outlier (an in-range value beyond its group's 1.5 x IQR fences). NULL values
    break no rule. The fences are one row per group; where the groups are few enough,
    they are broadcast, so the table itself is not shuffled.
    """
    v, w = F.col(value), F.col(width)
    few = few_groups(df, by)
    fences = iqr_fences(df, by, value, valid, approximate, few=few).select(*by, "lower", "upper")
    joined = join_groups(df, fences, by, few, "left")
    reasons = F.array(
        F.when(v.isNotNull() & ~in_range(v, valid), F.lit("out_of_range")),
        F.when(w < F.lit(0), F.lit("width_negative")),
        F.when(
            v.isNotNull() & in_range(v, valid) & ((v < F.col("lower")) | (v > F.col("upper"))),
            F.lit("iqr_outlier"),
        ),
    )
    return (
        joined.withColumn("reason", F.explode(reasons))
        .where(F.col("reason").isNotNull())
        .drop("lower", "upper")
    )


def with_group_medians(df: DataFrame, by: Sequence[str], measures: dict[str, Column]) -> DataFrame:
    """Add ``_median_<measure>``: the exact median of a measure in the row's group, over the values
    that meet the measure's condition (for example, being in range); NULL if none does."""
    few, out = few_groups(df, by), df
    for measure, ok in measures.items():
        medians = exact_percentiles(df, by, F.when(ok, F.col(measure)), {f"_median_{measure}": 0.5}, few)
        out = join_groups(out, medians, by, few, "left")
    return out


def grain_duplicates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys holding more than one row, with row_count and distinct_rows (NULLs equal).

    Rows are first counted per full row (grouping treats NULLs as equal), then per
    key: both steps are map-side combined aggregations.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy(*key)
        .agg(F.sum("_n").cast("long").alias("row_count"), F.count(F.lit(1)).cast("long").alias("distinct_rows"))
        .where(F.col("row_count") > 1)
    )


def trend_slopes(df: DataFrame, keys: Sequence[str], value: str, period: str) -> DataFrame:
    """Per key over rows with a non-NULL value: n, mean and the least-squares slope on ``period``.

    The slope is NULL when every row has the same period.
    """
    v = F.col(value)
    rows = df.where(v.isNotNull())
    return rows.groupBy(*keys).agg(
        F.count(v).cast("long").alias("n"),
        F.avg(v).alias("mean"),
        F.regr_slope(v, F.col(period).cast("double")).alias("slope"),
    )
