"""Estimates for locations, years and groups that lack a published one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutriscope.operators.percentiles import exact_percentiles
from nutriscope.plans.series import SERIES
from nutriscope.sources.files import checkpoint_root

GENDERS = ("Female", "Male", "Both")
AGE_GROUPS = ("Adult", "Child")


def _all_cells(cells: DataFrame) -> DataFrame:
    """A row per indicator, location, gender, age group and year, with the series' known estimates.

    Sums and counts of the location, of the gender and age group, and of the whole indicator come along.
    """
    checkpoint_root(cells.sparkSession)
    found = (
        cells.where("Mean_Estimate IS NOT NULL")
        .groupBy(*SERIES)
        .agg(  # valid years span two centuries, so the lists are short
            F.max("Country").alias("Country"),
            F.collect_list(F.struct("Year", F.col("Mean_Estimate").alias("value"))).alias("known"),
            F.sum("Mean_Estimate").alias("sum"),
            F.count("*").alias("n"),
        )
        .checkpoint()
    )

    def totals(name: str, *keys: str) -> DataFrame:
        return found.groupBy(*keys).agg(F.sum("sum").alias(f"{name}_sum"), F.sum("n").alias(f"{name}_n"))

    years = (
        found.select("indicator", F.explode("known.Year").alias("Year"))
        .groupBy("indicator")
        .agg(F.sort_array(F.collect_set("Year")).alias("years"))
    )
    names = found.groupBy("indicator", "code").agg(F.max("Country").alias("Country"))
    return (
        totals("place", "indicator", "code")
        .join(names, ["indicator", "code"])
        .withColumn("Gender", F.explode(F.array(*map(F.lit, GENDERS))))
        .withColumn("age_group", F.explode(F.array(*map(F.lit, AGE_GROUPS))))
        .join(found.select(*SERIES, "known"), SERIES, "left")
        # One row per indicator, or per indicator, gender and age group.
        .join(F.broadcast(totals("all", "indicator").join(years, "indicator")), "indicator")
        .join(F.broadcast(totals("group", "indicator", "Gender", "age_group")), ["indicator", "Gender", "age_group"], "left")
        .withColumn("Year", F.explode("years"))
        .withColumn("actual", F.get(F.filter("known", lambda one: one["Year"] == F.col("Year")), F.lit(0))["value"])
    )


def _from_near_years() -> Column:
    """Mean of the two nearest known years on either side, weighted by 1 / distance; NULL without any."""
    before = F.sort_array(F.filter("known", lambda one: one["Year"] < F.col("Year")), asc=False)
    after = F.sort_array(F.filter("known", lambda one: one["Year"] > F.col("Year")))
    near = F.concat(F.slice(before, 1, 2), F.slice(after, 1, 2))

    def add(so_far: Column, one: Column) -> Column:
        weight = 1 / F.abs(one["Year"] - F.col("Year"))
        return F.struct((so_far["sum"] + weight * one["value"]).alias("sum"), (so_far["weight"] + weight).alias("weight"))

    nothing = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("weight"))
    return F.aggregate(near, nothing, add, lambda all_: F.try_divide(all_["sum"], all_["weight"]))


def _from_other_groups() -> Column:
    """The location's mean, moved by what sets the gender and age group apart; the cell itself left out."""

    def mean(name: str) -> Column:
        others = F.col(f"{name}_n") - F.col("actual").isNotNull().cast("int")
        return F.when(others > 0, (F.col(f"{name}_sum") - F.coalesce("actual", F.lit(0.0))) / others)

    moved = F.coalesce(mean("place"), mean("all")) + F.coalesce(mean("group") - mean("all"), F.lit(0.0))
    return F.least(F.greatest(F.coalesce(moved, F.lit(50.0)), F.lit(0.0)), F.lit(100.0))


def estimate_missing_groups(cells: DataFrame, covered: float = 0.9) -> DataFrame:
    """An estimate with an interval for every location, year, gender and age group, published or not.

    ``cells`` are published cells (see ``prepare.published_cells``). Years and locations without any
    estimate of an indicator have no rows for it. ``predicted`` never uses the cell's own estimate, so it
    can be held against ``actual``. It comes from the nearest known years of the same series; if there are
    none, from the location's other groups; and it is 50 if the indicator has no other estimate at all.

    The intervals hold the share ``covered`` of an indicator's published estimates. Their width is in
    proportion to the mean error of the way the prediction was made.
    """
    rows = _all_cells(cells).withColumns({"near": _from_near_years(), "other": _from_other_groups()})
    rows = rows.select("indicator", "code", "Country", "Year", "Gender", "age_group", "actual", "near", "other").checkpoint()
    rows = rows.withColumn("predicted", F.coalesce("near", "other"))
    errors = rows.groupBy("indicator").agg(
        *(F.coalesce(F.avg(F.abs(F.col("actual") - F.col(way))), F.lit(0.0)).alias(f"{way}_error") for way in ("near", "other"))
    )
    rows = rows.join(F.broadcast(errors), "indicator").withColumn(
        "error", F.greatest(F.when(F.col("near").isNotNull(), F.col("near_error")).otherwise(F.col("other_error")), F.lit(1e-9))
    )
    distance = F.abs(F.col("actual") - F.col("predicted")) / F.col("error")
    widths = exact_percentiles(rows, ["indicator"], distance, {"width": covered}, few=True)
    half = F.col("width") * F.col("error")
    return rows.join(F.broadcast(widths), "indicator").select(
        "indicator",
        "code",
        "Country",
        "Year",
        "Gender",
        "age_group",
        "actual",
        "predicted",
        F.greatest(F.col("predicted") - half, F.lit(0.0)).alias("low"),
        F.least(F.col("predicted") + half, F.lit(100.0)).alias("high"),
    )
