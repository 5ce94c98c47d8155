"""Analyses of the malnutrition table.

Conventions are those of ``plans.obesity``: lazy DataFrames, exact text
comparison, output names kept as published, SQL statements of the same results
beside the functions for testing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriscope.operators.aggregate import endpoint_means, flagged_mean, mean_by, period_bounds, spread_by
from nutriscope.operators.rank import top_k
from nutriscope.operators.reshape import pivot_strict

LEVELS = ("High", "Low", "Moderate")


def malnutrition_by_age_group(mal: DataFrame) -> DataFrame:
    """Mean estimate per age group, ordered by age group (NULL first)."""
    means = mean_by(mal, ["age_group"], {"AVG_Malnutrition": "Mean_Estimate"})
    return means.orderBy(F.col("age_group").asc_nulls_first())


MALNUTRITION_BY_AGE_GROUP_SQL = """
SELECT age_group, AVG(Mean_Estimate) AS AVG_Malnutrition
FROM malnutrition GROUP BY age_group
ORDER BY age_group ASC NULLS FIRST
"""


def top_malnutrition_countries(mal: DataFrame, k: int = 5) -> DataFrame:
    """The k countries with the highest mean estimate."""
    means = mean_by(mal, ["Country"], {"AVG_malnutrition": "Mean_Estimate"})
    return top_k(means, [F.col("AVG_malnutrition").desc_nulls_last(), F.col("Country").asc_nulls_first()], k)


TOP_MALNUTRITION_COUNTRIES_SQL = """
SELECT Country, AVG(Mean_Estimate) AS AVG_malnutrition
FROM malnutrition GROUP BY Country
ORDER BY AVG_malnutrition DESC NULLS LAST, Country ASC NULLS FIRST
LIMIT 5
"""


def region_malnutrition_trend(mal: DataFrame, region: str = "Africa") -> DataFrame:
    """One region's yearly mean estimate, ordered by year."""
    means = mean_by(mal.where(F.col("Region") == F.lit(region)), ["Year"], {"AVG_Malnutrition": "Mean_Estimate"})
    return means.orderBy("Year")


REGION_MALNUTRITION_TREND_SQL = """
SELECT Year, AVG(Mean_Estimate) AS AVG_Malnutrition
FROM malnutrition WHERE Region = 'Africa'
GROUP BY Year ORDER BY Year
"""


def malnutrition_by_gender(mal: DataFrame) -> DataFrame:
    """Mean estimate per distinct Gender label, ordered by the mean (NULL first)."""
    means = mean_by(mal, ["Gender"], {"AVG_malnutrition": "Mean_Estimate"})
    return means.orderBy(F.col("AVG_malnutrition").asc_nulls_first(), F.col("Gender").asc_nulls_first())


MALNUTRITION_BY_GENDER_SQL = """
SELECT Gender, AVG(Mean_Estimate) AS AVG_malnutrition
FROM malnutrition GROUP BY Gender
ORDER BY AVG_malnutrition ASC NULLS FIRST, Gender ASC NULLS FIRST
"""


def malnutrition_width_by_level(mal: DataFrame) -> DataFrame:
    """Mean interval width per (malnutrition_level, age_group).

    Ordered by level as text (High, Low, Moderate), NULL first, then age group.
    """
    means = mean_by(mal, ["malnutrition_level", "age_group"], {"AVG_CI_Width": "CI_Width"})
    return means.orderBy(F.col("malnutrition_level").asc_nulls_first(), F.col("age_group").asc_nulls_first())


MALNUTRITION_WIDTH_BY_LEVEL_SQL = """
SELECT malnutrition_level, age_group, AVG(CI_Width) AS AVG_CI_Width
FROM malnutrition GROUP BY malnutrition_level, age_group
ORDER BY malnutrition_level ASC NULLS FIRST, age_group ASC NULLS FIRST
"""


def width_level_matrix(mal: DataFrame) -> DataFrame:
    """Mean interval width as an age_group x level matrix (High, Low, Moderate).

    One row per non-NULL age group; a cell is NULL when the group has no row of
    that exact label. Other labels are left out.
    """
    means = mean_by(mal, ["malnutrition_level", "age_group"], {"w": "CI_Width"})
    return pivot_strict(means, ["age_group"], "malnutrition_level", "w", LEVELS)


WIDTH_LEVEL_MATRIX_SQL = """
SELECT age_group,
       AVG(CASE WHEN malnutrition_level = 'High' THEN CI_Width END) AS High,
       AVG(CASE WHEN malnutrition_level = 'Low' THEN CI_Width END) AS Low,
       AVG(CASE WHEN malnutrition_level = 'Moderate' THEN CI_Width END) AS Moderate
FROM malnutrition WHERE age_group IS NOT NULL
GROUP BY age_group
"""


def selected_countries_malnutrition(
    mal: DataFrame, countries: Sequence[str] = ("Kenya", "Nigeria", "Sierra Leone")
) -> DataFrame:
    """Yearly mean estimate of each listed country, ordered by country then year."""
    rows = mal.where(F.col("Country").isin(*countries))
    means = mean_by(rows, ["Year", "Country"], {"AVG_malnutrition": "Mean_Estimate"})
    return means.orderBy("Country", "Year")


SELECTED_COUNTRIES_MALNUTRITION_SQL = """
SELECT Year, Country, AVG(Mean_Estimate) AS AVG_malnutrition
FROM malnutrition WHERE Country IN ('Kenya', 'Nigeria', 'Sierra Leone')
GROUP BY Year, Country ORDER BY Country, Year
"""


def selected_countries_matrix(
    mal: DataFrame, countries: Sequence[str] = ("Kenya", "Nigeria", "Sierra Leone")
) -> DataFrame:
    """Yearly mean estimate as a Year x country matrix, one column per listed country.

    A cell is NULL where the country has no estimate in that year; ordered by year.
    """
    means = selected_countries_malnutrition(mal, countries)
    return pivot_strict(means, ["Year"], "Country", "AVG_malnutrition", countries).orderBy("Year")


def low_malnutrition_regions(mal: DataFrame, below: float = 10.0) -> DataFrame:
    """Regions whose mean estimate is strictly below ``below`` (a NULL mean is dropped)."""
    means = mean_by(mal, ["Region"], {"AVG_malnutrition": "Mean_Estimate"})
    return means.where(F.col("AVG_malnutrition") < F.lit(below)).orderBy(
        F.col("AVG_malnutrition").asc(), F.col("Region").asc_nulls_first()
    )


LOW_MALNUTRITION_REGIONS_SQL = """
SELECT Region, AVG(Mean_Estimate) AS AVG_malnutrition
FROM malnutrition GROUP BY Region
HAVING AVG(Mean_Estimate) < 10
ORDER BY AVG_malnutrition ASC, Region ASC NULLS FIRST
"""


def malnutrition_country_spread(mal: DataFrame) -> DataFrame:
    """Each country's lowest and highest estimate and their range, where the range is positive.

    The column names 'Earliest' and 'Latest' are historical: they hold the minimum
    and maximum whatever the years, so a steadily falling country is kept too.
    ``malnutrition_increase_by_country`` compares the first and last years instead.
    """
    spread = spread_by(
        mal, ["Country"], "Mean_Estimate", ("Earliest_Malnutrition", "Latest_Malnutrition", "Result")
    )
    return spread.where(F.col("Result") > 0).orderBy(F.col("Result").desc(), F.col("Country").asc_nulls_first())


MALNUTRITION_COUNTRY_SPREAD_SQL = """
SELECT Country, MIN(Mean_Estimate) AS Earliest_Malnutrition, MAX(Mean_Estimate) AS Latest_Malnutrition,
       MAX(Mean_Estimate) - MIN(Mean_Estimate) AS Result
FROM malnutrition GROUP BY Country
HAVING MAX(Mean_Estimate) - MIN(Mean_Estimate) > 0
ORDER BY Result DESC, Country ASC NULLS FIRST
"""


def yearly_malnutrition_extremes(mal: DataFrame) -> DataFrame:
    """Lowest and highest estimate per year, values as stored; ordered by year."""
    spread = mal.groupBy("Year").agg(
        F.min("Mean_Estimate").alias("Min_Malnutrition"), F.max("Mean_Estimate").alias("Max_Malnutrition")
    )
    return spread.orderBy("Year")


YEARLY_MALNUTRITION_EXTREMES_SQL = """
SELECT Year, MIN(Mean_Estimate) AS Min_Malnutrition, MAX(Mean_Estimate) AS Max_Malnutrition
FROM malnutrition GROUP BY Year ORDER BY Year
"""


def wide_malnutrition_intervals(mal: DataFrame, above: float = 5.0) -> DataFrame:
    """Rows whose interval width is strictly above ``above``, widest first.

    Gender is left out, so rows can look equal; repeated rows are kept. Ties in the
    width are ordered by country, year and age group, which also keeps the sort's
    range partitions balanced when many rows share a width.
    """
    rows = mal.where(F.col("CI_Width") > F.lit(above)).select("CI_Width", "Country", "Year", "age_group")
    return rows.orderBy(F.col("CI_Width").desc(), "Country", "Year", "age_group")


WIDE_MALNUTRITION_INTERVALS_SQL = """
SELECT CI_Width, Country, Year, age_group
FROM malnutrition WHERE CI_Width > 5
ORDER BY CI_Width DESC
"""


def flagged_width_by_country(mal: DataFrame, above: float = 5.0) -> DataFrame:
    """Mean width per non-NULL country over the rows flagged as wide (width above ``above``)."""
    flagged = mal.where(F.col("CI_Width") > F.lit(above))
    return flagged_mean(flagged, "Country", "CI_Width", "CI_Width")


FLAGGED_WIDTH_BY_COUNTRY_SQL = """
SELECT Country, AVG(CI_Width) AS CI_Width
FROM malnutrition WHERE CI_Width > 5 AND Country IS NOT NULL
GROUP BY Country ORDER BY CI_Width DESC, Country ASC
"""


def malnutrition_increase_by_country(mal: DataFrame) -> DataFrame:
    """Countries whose mean estimate is higher in the table's last year than in its first.

    Only rows of those two years are read: the bounds are found first and pushed
    into the scan as literals.
    """
    first, last = period_bounds(mal)
    ends = endpoint_means(mal, ["Country"], "Mean_Estimate", first, last, ("earliest", "latest"))
    return (
        ends.withColumn("change", F.col("latest") - F.col("earliest"))
        .where(F.col("change") > 0)
        .orderBy(F.col("change").desc(), F.col("Country").asc_nulls_first())
    )


MALNUTRITION_INCREASE_BY_COUNTRY_SQL = """
WITH b AS (SELECT MIN(Year) AS first, MAX(Year) AS last FROM malnutrition),
e AS (
  SELECT Country,
         AVG(CASE WHEN Year = b.first THEN Mean_Estimate END) AS earliest,
         AVG(CASE WHEN Year = b.last THEN Mean_Estimate END) AS latest
  FROM malnutrition, b GROUP BY Country)
SELECT Country, earliest, latest, latest - earliest AS change
FROM e WHERE latest - earliest > 0
ORDER BY change DESC, Country ASC NULLS FIRST
"""
