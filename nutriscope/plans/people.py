"""How many people obesity and malnutrition affect, from estimates and counts of persons.

The analyses here take published cells (see ``prepare.published_cells``), so each location, year,
gender and age group has one estimate. Counts of persons join them one to one; what is shuffled is
one row per cell, and sums per group are combined on the map side.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nutriscope.operators.aggregate import latest_by
from nutriscope.operators.pairs import broadcast_if_small
from nutriscope.plans.prepare import PUBLISHED_CELLS_SQL
from nutriscope.plans.series import COMPLETE_YEARLY_SERIES_SQL

PERSON_CELL = ["code", "Year", "Gender", "age_group"]
_GROUP = ["indicator", "Year", "Gender", "age_group"]


def latest_persons(population: DataFrame) -> DataFrame:
    """(code, Year, Gender, age_group, Persons): the latest count above 0 of each cell."""
    return latest_by(population.where("Persons > 0"), PERSON_CELL, ["population_id"], ["Persons"]).drop("population_id")


def weighted_cells(cells: DataFrame, regions: DataFrame, population: DataFrame) -> DataFrame:
    """Cells with an estimate and a count of ``Persons``; a NULL Region becomes that of the code."""
    lookup = broadcast_if_small(regions.select("code", "region").withColumnRenamed("region", "_region"))
    return (
        cells.where("Mean_Estimate IS NOT NULL")
        .join(latest_persons(population), PERSON_CELL)
        .join(lookup, "code", "left")
        .withColumn("Region", F.coalesce("Region", "_region"))
        .drop("_region")
    )


def affected_people(cells: DataFrame, regions: DataFrame, population: DataFrame) -> DataFrame:
    """Per indicator, region, year, gender and age group: the people covered by estimates, how many of
    them are affected, and the mean estimate weighted by persons.

    Cells without an estimate or a count of persons are left out. A NULL region is a group, and so
    is the gender 'Both'; no totals are added.
    """
    share = F.col("Persons") * F.col("Mean_Estimate") / 100
    return (
        weighted_cells(cells, regions, population)
        .groupBy("indicator", "Region", "Year", "Gender", "age_group")
        .agg(F.count("*").alias("estimates"), F.sum("Persons").alias("people"), F.sum(share).alias("affected"))
        .withColumn("weighted_mean", 100 * F.col("affected") / F.col("people"))
    )


_WEIGHTED_SQL = f"""
n AS (SELECT code, Year, Gender, age_group, arg_max(Persons, population_id) AS w
      FROM population WHERE Persons > 0 GROUP BY ALL),
weighted AS (
  SELECT p.indicator, p.Year, p.Gender, p.age_group, COALESCE(p.Region, r.region) AS Region, n.w, p.Mean_Estimate AS x
  FROM ({PUBLISHED_CELLS_SQL}) p
  JOIN n ON n.code = p.code AND n.Year = p.Year AND n.Gender = p.Gender AND n.age_group = p.age_group
  LEFT JOIN location_regions r ON r.code = p.code
  WHERE p.Mean_Estimate IS NOT NULL)
"""

AFFECTED_PEOPLE_SQL = f"""
WITH {_WEIGHTED_SQL}
SELECT indicator, Region, Year, Gender, age_group, COUNT(*) AS estimates, CAST(SUM(w) AS BIGINT) AS people,
       SUM(w * x / 100) AS affected, SUM(w * x) / SUM(w) AS weighted_mean
FROM weighted GROUP BY indicator, Region, Year, Gender, age_group
"""


def yearly_inequality(cells: DataFrame, regions: DataFrame, population: DataFrame) -> DataFrame:
    """Theil index of the estimates, weighted by persons, and its share between and within regions.

    One row per indicator, year, gender and age group. 0 means that all people face the same
    prevalence. The index follows from sums per region, so a group is never gathered:
    with weights w and mean m, sum((w/W) (x/m) ln(x/m)) = sum(w x ln x) / (W m) - ln m.
    """
    x, w = F.col("Mean_Estimate"), F.col("Persons").cast("double")
    per_region = (
        weighted_cells(cells, regions, population)
        .groupBy(*_GROUP, "Region")
        .agg(
            F.count("*").alias("n"),
            F.sum(w).alias("w"),
            F.sum(w * x).alias("wx"),
            F.sum(F.when(x > 0, w * x * F.ln(x)).otherwise(0.0)).alias("wxlnx"),
            F.min(x).alias("low"),
            F.max(x).alias("high"),
        )
        .withColumn("mean", F.col("wx") / F.col("w"))
    )
    means = F.sum(F.when(F.col("wx") > 0, F.col("wx") * F.ln("mean")).otherwise(0.0))
    sums = per_region.groupBy(*_GROUP).agg(
        F.sum("n").alias("estimates"),
        F.sum("w").alias("w"),
        F.sum("wx").alias("wx"),
        F.sum("wxlnx").alias("wxlnx"),
        means.alias("between"),
        (F.min("low") == F.max("high")).alias("equal"),
    )

    def index(total: str) -> Column:
        value = F.col(total) / F.col("wx") - F.ln(F.col("wx") / F.col("w"))
        return F.when(F.col("equal") | (F.col("wx") <= 0), 0.0).otherwise(F.greatest(value, F.lit(0.0)))

    total, between = index("wxlnx"), F.least(index("between"), index("wxlnx"))
    return sums.select(
        *_GROUP,
        "estimates",
        F.round(total, 9).alias("total"),
        F.round(between, 9).alias("between"),
        F.round(total - between, 9).alias("within"),
    )


YEARLY_INEQUALITY_SQL = f"""
WITH {_WEIGHTED_SQL},
r AS (SELECT *, SUM(w * x) OVER g / SUM(w) OVER g AS m, SUM(w * x) OVER h / SUM(w) OVER h AS y, SUM(w) OVER g AS total_w
      FROM weighted
      WINDOW g AS (PARTITION BY indicator, Year, Gender, age_group),
             h AS (PARTITION BY indicator, Year, Gender, age_group, Region)),
t AS (SELECT indicator, Year, Gender, age_group, COUNT(*) AS estimates,
             SUM(CASE WHEN x > 0 THEN w / total_w * (x / m) * ln(x / m) ELSE 0 END) AS total,
             SUM(CASE WHEN y > 0 THEN w / total_w * (y / m) * ln(y / m) ELSE 0 END) AS between_regions
      FROM r GROUP BY indicator, Year, Gender, age_group)
SELECT indicator, Year, Gender, age_group, estimates, round(total, 9) AS total,
       round(between_regions, 9) AS between, round(total - between_regions, 9) AS within
FROM t
"""


def affected_change_drivers(series: DataFrame, regions: DataFrame, population: DataFrame) -> DataFrame:
    """What changed the number of people affected from one year to the next, per region and group.

    ``series`` has an estimate for every year of each series (see ``series.complete_yearly_series``).
    ``change`` is the sum over locations with estimates and persons in both years. ``by_population``
    is the part that more or fewer people explain at the mean prevalence of both years,
    ``by_prevalence`` the part that prevalence explains at the mean number of people. Estimates count to
    12 decimals and all sums are exact, so that neither the order of the rows nor a product's last
    binary digit decides how a half is rounded.
    """
    one = ["indicator", "code", "Gender", "age_group"]
    known = series.select(*one, "Year", F.col("Mean_Estimate").alias("p1")).join(
        latest_persons(population).withColumnRenamed("Persons", "n1"), PERSON_CELL
    )
    before = Window.partitionBy(*one).orderBy("Year")
    lookup = broadcast_if_small(regions.select("code", F.col("region").alias("Region")))
    steps = (
        known.withColumns({"p0": F.lag("p1").over(before), "n0": F.lag("n1").over(before), "y0": F.lag("Year").over(before)})
        .where("y0 = Year - 1")
        .join(lookup, "code", "left")
    )
    p0, p1 = (F.col(c).cast("decimal(20,12)") for c in ("p0", "p1"))
    n0, n1 = (F.col(c).cast("decimal(15,0)") for c in ("n0", "n1"))

    def total(part: Column, share: str) -> Column:
        return F.round(F.sum(part) * F.lit(Decimal(share)), 6).cast("double")

    return steps.groupBy("indicator", "Region", "Gender", "age_group", "Year").agg(
        F.count("*").alias("locations"),
        total(n1 * p1 - n0 * p0, "0.01").alias("change"),
        total((n1 - n0) * (p0 + p1), "0.005").alias("by_population"),
        total((p1 - p0) * (n0 + n1), "0.005").alias("by_prevalence"),
    )


AFFECTED_CHANGE_DRIVERS_SQL = f"""
WITH n AS (SELECT code, Year, Gender, age_group, arg_max(Persons, population_id) AS n
           FROM population WHERE Persons > 0 GROUP BY ALL),
k AS (SELECT s.indicator, s.code, s.Gender, s.age_group, s.Year,
             CAST(s.Mean_Estimate AS DECIMAL(20, 12)) AS p, CAST(n.n AS DECIMAL(15, 0)) AS n
      FROM ({COMPLETE_YEARLY_SERIES_SQL}) s
      JOIN n ON n.code = s.code AND n.Year = s.Year AND n.Gender = s.Gender AND n.age_group = s.age_group)
SELECT b.indicator, r.region AS Region, b.Gender, b.age_group, b.Year, COUNT(*) AS locations,
       round(SUM(b.n * b.p - a.n * a.p) * 0.01, 6)::DOUBLE AS change,
       round(SUM((b.n - a.n) * (a.p + b.p)) * 0.005, 6)::DOUBLE AS by_population,
       round(SUM((b.p - a.p) * (a.n + b.n)) * 0.005, 6)::DOUBLE AS by_prevalence
FROM k a JOIN k b ON b.indicator = a.indicator AND b.code = a.code AND b.Gender = a.Gender
                 AND b.age_group = a.age_group AND b.Year = a.Year + 1
LEFT JOIN location_regions r ON r.code = b.code
GROUP BY b.indicator, r.region, b.Gender, b.age_group, b.Year
"""
