"""Trend and disparity analyses over both indicators.

These follow the questions the indicator tables are kept for: where obesity and
malnutrition are high together, how each country's estimate moves from year to
year and how often its level band changes, how far apart women and men are per
region over time, how children compare with adults, whether estimates get more
precise, and the means at several reporting levels. Each reads the tables once per indicator, aggregates on
the map side, and only joins or windows already aggregated rows (one per
country-year or region-year). Impossible estimates count as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nutriscope.functions.codes import strip_space
from nutriscope.functions.labels import MALNUTRITION_CUTS, OBESITY_CUTS, level_band
from nutriscope.operators.aggregate import mean_by
from nutriscope.plans.profile import stack_indicators


def _possible(df: DataFrame) -> DataFrame:
    """``df`` with estimates outside 0 to 100 percent read as missing."""
    value = F.col("Mean_Estimate")
    return df.withColumn("Mean_Estimate", F.when(value.between(0, 100), value))


def double_burden_countries(
    ob: DataFrame,
    mal: DataFrame,
    obesity_from: float = OBESITY_CUTS[0],
    malnutrition_from: float = MALNUTRITION_CUTS[0],
) -> DataFrame:
    """Country-years where the mean obesity estimate is at least ``obesity_from`` and the
    mean malnutrition estimate at least ``malnutrition_from`` (by default: neither is in
    its Low band), with both bands. Ordered by country and year.

    Each table is reduced to one mean per (Country, Year) before the one-to-one join.
    """
    o = mean_by(_possible(ob), ["Country", "Year"], {"avg_obesity": "Mean_Estimate"})
    m = mean_by(_possible(mal), ["Country", "Year"], {"avg_malnutrition": "Mean_Estimate"})
    both = o.join(m, ["Country", "Year"], "inner").where(
        (F.col("avg_obesity") >= F.lit(obesity_from)) & (F.col("avg_malnutrition") >= F.lit(malnutrition_from))
    )
    return both.select(
        "Country",
        "Year",
        "avg_obesity",
        "avg_malnutrition",
        level_band("avg_obesity", OBESITY_CUTS).alias("obesity_band"),
        level_band("avg_malnutrition", MALNUTRITION_CUTS).alias("malnutrition_band"),
    ).orderBy("Country", "Year")


DOUBLE_BURDEN_COUNTRIES_SQL = """
WITH o AS (SELECT Country, Year, AVG(Mean_Estimate) FILTER (WHERE Mean_Estimate BETWEEN 0 AND 100) AS avg_obesity FROM obesity GROUP BY Country, Year),
m AS (SELECT Country, Year, AVG(Mean_Estimate) FILTER (WHERE Mean_Estimate BETWEEN 0 AND 100) AS avg_malnutrition FROM malnutrition GROUP BY Country, Year)
SELECT o.Country, o.Year, avg_obesity, avg_malnutrition,
       CASE WHEN avg_obesity < 25 THEN 'Low' WHEN avg_obesity < 30 THEN 'Moderate' ELSE 'High' END AS obesity_band,
       CASE WHEN avg_malnutrition < 10 THEN 'Low' WHEN avg_malnutrition < 20 THEN 'Moderate' ELSE 'High' END
         AS malnutrition_band
FROM o JOIN m ON o.Country = m.Country AND o.Year = m.Year
WHERE avg_obesity >= 25 AND avg_malnutrition >= 10
ORDER BY o.Country, o.Year
"""


def yearly_change_by_country(ob: DataFrame, mal: DataFrame) -> DataFrame:
    """Per indicator, country and year with an estimate: the mean estimate, the previous
    year present for the country and the change since then (NULL for its first year).

    The window is partitioned by indicator and country and runs over one row per
    year, so even a country holding a large share of the rows sorts only its years.
    """
    per_year = mean_by(
        _possible(stack_indicators(ob, mal)).where(F.col("Mean_Estimate").isNotNull()),
        ["indicator", "Country", "Year"],
        {"mean": "Mean_Estimate"},
    )
    w = Window.partitionBy("indicator", "Country").orderBy("Year")
    return per_year.select(
        "indicator",
        "Country",
        "Year",
        "mean",
        F.lag("Year").over(w).alias("previous_year"),
        (F.col("mean") - F.lag("mean").over(w)).alias("change"),
    )


YEARLY_CHANGE_BY_COUNTRY_SQL = """
WITH s AS (
  SELECT 'obesity' AS indicator, Country, Year, CASE WHEN Mean_Estimate BETWEEN 0 AND 100 THEN Mean_Estimate END AS Mean_Estimate FROM obesity
  UNION ALL
  SELECT 'malnutrition', Country, Year, CASE WHEN Mean_Estimate BETWEEN 0 AND 100 THEN Mean_Estimate END FROM malnutrition),
y AS (SELECT indicator, Country, Year, AVG(Mean_Estimate) AS mean
      FROM s WHERE Mean_Estimate IS NOT NULL GROUP BY indicator, Country, Year)
SELECT indicator, Country, Year, mean,
       LAG(Year) OVER (PARTITION BY indicator, Country ORDER BY Year) AS previous_year,
       mean - LAG(mean) OVER (PARTITION BY indicator, Country ORDER BY Year) AS change
FROM y
"""


def gender_gap_by_region_year(ob: DataFrame, mal: DataFrame) -> DataFrame:
    """Per indicator, Region and Year: the mean estimate of 'Female' rows, of 'Male' rows
    and their difference (female minus male; NULL when either is missing).

    Gender labels compare exactly; one conditional aggregation, no join.
    """
    g, v = F.col("Gender"), F.col("Mean_Estimate")
    out = _possible(stack_indicators(ob, mal)).groupBy("indicator", "Region", "Year").agg(
        F.avg(F.when(g == F.lit("Female"), v)).alias("female_mean"),
        F.avg(F.when(g == F.lit("Male"), v)).alias("male_mean"),
    )
    return out.withColumn("gap", F.col("female_mean") - F.col("male_mean"))


GENDER_GAP_BY_REGION_YEAR_SQL = """
WITH s AS (
  SELECT 'obesity' AS indicator, Region, Year, Gender, CASE WHEN Mean_Estimate BETWEEN 0 AND 100 THEN Mean_Estimate END AS Mean_Estimate FROM obesity
  UNION ALL
  SELECT 'malnutrition', Region, Year, Gender, CASE WHEN Mean_Estimate BETWEEN 0 AND 100 THEN Mean_Estimate END FROM malnutrition)
SELECT indicator, Region, Year,
       AVG(CASE WHEN Gender = 'Female' THEN Mean_Estimate END) AS female_mean,
       AVG(CASE WHEN Gender = 'Male' THEN Mean_Estimate END) AS male_mean,
       AVG(CASE WHEN Gender = 'Female' THEN Mean_Estimate END)
         - AVG(CASE WHEN Gender = 'Male' THEN Mean_Estimate END) AS gap
FROM s GROUP BY indicator, Region, Year
"""


def region_year_rollup(ob: DataFrame, mal: DataFrame) -> DataFrame:
    """Per indicator, n and mean of the non-NULL estimates by Region, Year and Gender with
    rollup subtotals: (Region, Year, Gender), (Region, Year), (Region) and the indicator
    total. ``level`` names the grouping ('region_year_gender', 'region_year', 'region',
    'total'); a rolled-up column is NULL there, while a NULL Region or Gender in the
    data stays a group of its own at the finer levels.

    One ``rollup`` aggregation: Spark expands each row once per level before the
    partial aggregation, so the shuffle carries one row per group and level.
    """
    stacked = _possible(stack_indicators(ob, mal)).where(F.col("Mean_Estimate").isNotNull())
    rolled = stacked.rollup("indicator", "Region", "Year", "Gender").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg("Mean_Estimate").alias("mean"),
        F.grouping_id().alias("_g"),
    )
    levels = {0: "region_year_gender", 1: "region_year", 3: "region", 7: "total"}
    level = F.lit(None).cast("string")
    for gid, label in levels.items():
        level = F.when(F.col("_g") == gid, F.lit(label)).otherwise(level)
    return rolled.where(F.col("_g") < 15).select(
        "indicator", "Region", "Year", "Gender", level.alias("level"), "n", "mean"
    )


REGION_YEAR_ROLLUP_SQL = """
WITH s AS (
  SELECT 'obesity' AS indicator, Region, Year, Gender, CASE WHEN Mean_Estimate BETWEEN 0 AND 100 THEN Mean_Estimate END AS Mean_Estimate FROM obesity
  UNION ALL
  SELECT 'malnutrition', Region, Year, Gender, CASE WHEN Mean_Estimate BETWEEN 0 AND 100 THEN Mean_Estimate END FROM malnutrition)
SELECT indicator, Region, Year, Gender,
       CASE GROUPING(Region, Year, Gender) WHEN 0 THEN 'region_year_gender' WHEN 1 THEN 'region_year'
            WHEN 3 THEN 'region' WHEN 7 THEN 'total' END AS level,
       CAST(COUNT(*) AS BIGINT) AS n, AVG(Mean_Estimate) AS mean
FROM s WHERE Mean_Estimate IS NOT NULL
GROUP BY ROLLUP (indicator, Region, Year, Gender)
HAVING GROUPING(indicator) = 0
"""


def level_transitions(ob: DataFrame, mal: DataFrame) -> DataFrame:
    """Per indicator and country: how often the level band of the country's yearly mean
    estimate moves up or down between consecutive years present, over how many steps.

    Bands use each indicator's cuts (Low < Moderate < High). The yearly means are one
    row per country-year, so the window partitioned by indicator and country sorts
    only a country's years.
    """
    per_year = mean_by(
        _possible(stack_indicators(ob, mal)).where(F.col("Mean_Estimate").isNotNull()),
        ["indicator", "Country", "Year"],
        {"mean": "Mean_Estimate"},
    )
    rank = F.when(F.col("indicator") == F.lit("obesity"), _band_rank(OBESITY_CUTS)).otherwise(
        _band_rank(MALNUTRITION_CUTS)
    )
    w = Window.partitionBy("indicator", "Country").orderBy("Year")
    steps = per_year.withColumn("_r", rank).withColumn("_d", F.col("_r") - F.lag("_r").over(w))
    return steps.groupBy("indicator", "Country").agg(
        F.count("_d").cast("long").alias("steps"),
        F.count_if(F.col("_d") > 0).cast("long").alias("moves_up"),
        F.count_if(F.col("_d") < 0).cast("long").alias("moves_down"),
    )


def _band_rank(cuts: tuple[float, float]):
    m = F.col("mean")
    return F.when(m < F.lit(cuts[0]), F.lit(1)).when(m < F.lit(cuts[1]), F.lit(2)).otherwise(F.lit(3))


LEVEL_TRANSITIONS_SQL = """
WITH s AS (
  SELECT 'obesity' AS indicator, Country, Year, CASE WHEN Mean_Estimate BETWEEN 0 AND 100 THEN Mean_Estimate END AS Mean_Estimate FROM obesity
  UNION ALL
  SELECT 'malnutrition', Country, Year, CASE WHEN Mean_Estimate BETWEEN 0 AND 100 THEN Mean_Estimate END FROM malnutrition),
y AS (SELECT indicator, Country, Year, AVG(Mean_Estimate) AS mean
      FROM s WHERE Mean_Estimate IS NOT NULL GROUP BY indicator, Country, Year),
r AS (SELECT *, CASE WHEN indicator = 'obesity'
                     THEN (CASE WHEN mean < 25 THEN 1 WHEN mean < 30 THEN 2 ELSE 3 END)
                     ELSE (CASE WHEN mean < 10 THEN 1 WHEN mean < 20 THEN 2 ELSE 3 END) END AS band
      FROM y),
d AS (SELECT indicator, Country, band - LAG(band) OVER (PARTITION BY indicator, Country ORDER BY Year) AS diff
      FROM r)
SELECT indicator, Country, CAST(COUNT(diff) AS BIGINT) AS steps,
       CAST(COUNT(*) FILTER (WHERE diff > 0) AS BIGINT) AS moves_up,
       CAST(COUNT(*) FILTER (WHERE diff < 0) AS BIGINT) AS moves_down
FROM d GROUP BY indicator, Country
"""


def reliability_trend(ob: DataFrame, mal: DataFrame) -> DataFrame:
    """Per indicator and year: the number of non-NULL interval widths and their mean, to
    show whether estimates get more precise over time. Ordered by indicator and year."""
    w = F.col("CI_Width")
    return (
        stack_indicators(ob, mal)
        .groupBy("indicator", "Year")
        .agg(F.count(w).cast("long").alias("n"), F.avg(w).alias("mean_ci_width"))
        .orderBy("indicator", "Year")
    )


RELIABILITY_TREND_SQL = """
WITH s AS (
  SELECT 'obesity' AS indicator, Year, CI_Width FROM obesity
  UNION ALL
  SELECT 'malnutrition', Year, CI_Width FROM malnutrition)
SELECT indicator, Year, CAST(COUNT(CI_Width) AS BIGINT) AS n, AVG(CI_Width) AS mean_ci_width
FROM s GROUP BY indicator, Year ORDER BY indicator, Year
"""


def adult_child_ratio(ob: DataFrame, mal: DataFrame) -> DataFrame:
    """Per indicator, country and year: the mean estimate of 'Child' rows, of 'Adult' rows
    and their ratio (child over adult; NULL when either mean is missing or the adult
    mean is 0). One conditional aggregation, no join."""
    a, v = F.col("age_group"), F.col("Mean_Estimate")
    out = _possible(stack_indicators(ob, mal)).groupBy("indicator", "Country", "Year").agg(
        F.avg(F.when(a == F.lit("Child"), v)).alias("child_mean"),
        F.avg(F.when(a == F.lit("Adult"), v)).alias("adult_mean"),
    )
    return out.withColumn("ratio", F.try_divide(F.col("child_mean"), F.col("adult_mean")))


ADULT_CHILD_RATIO_SQL = """
WITH s AS (
  SELECT 'obesity' AS indicator, Country, Year, age_group, CASE WHEN Mean_Estimate BETWEEN 0 AND 100 THEN Mean_Estimate END AS Mean_Estimate FROM obesity
  UNION ALL
  SELECT 'malnutrition', Country, Year, age_group, CASE WHEN Mean_Estimate BETWEEN 0 AND 100 THEN Mean_Estimate END FROM malnutrition),
g AS (
  SELECT indicator, Country, Year,
         AVG(CASE WHEN age_group = 'Child' THEN Mean_Estimate END) AS child_mean,
         AVG(CASE WHEN age_group = 'Adult' THEN Mean_Estimate END) AS adult_mean
  FROM s GROUP BY indicator, Country, Year)
SELECT indicator, Country, Year, child_mean, adult_mean, child_mean / NULLIF(adult_mean, 0) AS ratio FROM g
"""


def region_rank_changes(ob: DataFrame, mal: DataFrame) -> DataFrame:
    """Per indicator, year and non-NULL region: the mean estimate, the region's rank
    within the year (1 = highest mean, ties sharing a rank) and the change of rank
    since the region's previous year present (positive = moved up; NULL at first).

    Both windows run over the per-year region means (a handful of rows per year),
    partitioned by indicator and year, then by indicator and region.
    """
    means = mean_by(
        _possible(stack_indicators(ob, mal)).where(F.col("Region").isNotNull() & F.col("Mean_Estimate").isNotNull()),
        ["indicator", "Year", "Region"],
        {"mean": "Mean_Estimate"},
    )
    by_year = Window.partitionBy("indicator", "Year").orderBy(F.col("mean").desc())
    ranked = means.withColumn("rank", F.rank().over(by_year).cast("long"))
    by_region = Window.partitionBy("indicator", "Region").orderBy("Year")
    return ranked.withColumn("rank_change", F.lag("rank").over(by_region) - F.col("rank"))


REGION_RANK_CHANGES_SQL = """
WITH s AS (
  SELECT 'obesity' AS indicator, Region, Year, CASE WHEN Mean_Estimate BETWEEN 0 AND 100 THEN Mean_Estimate END AS Mean_Estimate FROM obesity
  UNION ALL
  SELECT 'malnutrition', Region, Year, CASE WHEN Mean_Estimate BETWEEN 0 AND 100 THEN Mean_Estimate END FROM malnutrition),
m AS (SELECT indicator, Year, Region, AVG(Mean_Estimate) AS mean
      FROM s WHERE Region IS NOT NULL AND Mean_Estimate IS NOT NULL GROUP BY indicator, Year, Region),
r AS (SELECT *, CAST(RANK() OVER (PARTITION BY indicator, Year ORDER BY mean DESC) AS BIGINT) AS rank FROM m)
SELECT indicator, Year, Region, mean, rank,
       LAG(rank) OVER (PARTITION BY indicator, Region ORDER BY Year) - rank AS rank_change
FROM r
"""


def country_rank_volatility(ob: DataFrame, mal: DataFrame) -> DataFrame:
    """Per indicator and country: in how many years it is ranked among all countries, and
    the mean and largest move of its rank between consecutive ranked years.

    Rank 1 is the lowest mean estimate of the year; means equal to 6 decimals share a
    rank. Both moves are NULL for a country ranked once. The windows run over one row
    per country-year.
    """
    means = mean_by(
        _possible(stack_indicators(ob, mal))
        .withColumn("Country", strip_space("Country"))
        .where(F.col("Country").isNotNull() & F.col("Mean_Estimate").isNotNull()),
        ["indicator", "Year", "Country"],
        {"mean": "Mean_Estimate"},
    )
    by_year = Window.partitionBy("indicator", "Year").orderBy(F.round("mean", 6))
    by_country = Window.partitionBy("indicator", "Country").orderBy("Year")
    ranked = means.withColumn("rank", F.rank().over(by_year).cast("long"))
    moves = ranked.withColumn("move", F.abs(F.col("rank") - F.lag("rank").over(by_country)))
    return moves.groupBy("indicator", "Country").agg(
        F.count(F.lit(1)).alias("ranked_years"), F.avg("move").alias("mean_move"), F.max("move").alias("max_move")
    )
