"""Analyses of the obesity table.

Each function takes the prepared obesity DataFrame and the analysis parameters
and returns a lazy DataFrame. Output column names are part of each analysis's
interface and are kept as they are, including their mixed case. Text compares
exactly everywhere (case and white space matter). Sorts that would otherwise
leave ties in an arbitrary order name their tie-breakers.

Each analysis with a closed-form answer has a SQL constant beside it stating the
same result over tables registered under their names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriscope.functions.text import period_label
from nutriscope.operators.aggregate import approx_distinct_by, distinct_by, mean_by
from nutriscope.operators.pairs import cohort_gap
from nutriscope.operators.rank import both_ends, rank_sum, top_k
from nutriscope.operators.reshape import pivot_fill


def top_obesity_regions(ob: DataFrame, year: int = 2022, k: int = 5) -> DataFrame:
    """The k regions with the highest mean estimate in ``year`` (NULL region is a group).

    The year filter reaches the Parquet scan (and prunes Year partitions).
    """
    means = mean_by(ob.where(F.col("Year") == F.lit(year)), ["Region"], {"Avg_obesity": "Mean_Estimate"})
    best = top_k(means, [F.col("Avg_obesity").desc_nulls_last(), F.col("Region").asc_nulls_first()], k)
    return best.select(F.lit(year).cast("int").alias("Year"), "Region", "Avg_obesity")


TOP_OBESITY_REGIONS_SQL = """
SELECT CAST(2022 AS INTEGER) AS Year, Region, AVG(Mean_Estimate) AS Avg_obesity
FROM obesity WHERE Year = 2022
GROUP BY Region
ORDER BY Avg_obesity DESC NULLS LAST, Region ASC NULLS FIRST
LIMIT 5
"""


def top_obesity_countries(ob: DataFrame, k: int = 5) -> DataFrame:
    """The k countries with the highest mean estimate over all years."""
    means = mean_by(ob, ["Country"], {"Avg_obesity": "Mean_Estimate"})
    return top_k(means, [F.col("Avg_obesity").desc_nulls_last(), F.col("Country").asc_nulls_first()], k)


TOP_OBESITY_COUNTRIES_SQL = """
SELECT Country, AVG(Mean_Estimate) AS Avg_obesity
FROM obesity GROUP BY Country
ORDER BY Avg_obesity DESC NULLS LAST, Country ASC NULLS FIRST
LIMIT 5
"""


def country_obesity_trend(ob: DataFrame, country: str = "India") -> DataFrame:
    """One country's yearly mean estimate, ordered by the mean (NULL first), then year.

    The output column keeps its historical name ``Avg_obesity_india`` whatever the
    country, so that reports reading it keep working.
    """
    means = mean_by(ob.where(F.col("Country") == F.lit(country)), ["Year"], {"Avg_obesity_india": "Mean_Estimate"})
    return means.orderBy(F.col("Avg_obesity_india").asc_nulls_first(), F.col("Year").asc())


COUNTRY_OBESITY_TREND_SQL = """
SELECT Year, AVG(Mean_Estimate) AS Avg_obesity_india
FROM obesity WHERE Country = 'India'
GROUP BY Year
ORDER BY Avg_obesity_india ASC NULLS FIRST, Year ASC
"""


def obesity_by_gender(ob: DataFrame) -> DataFrame:
    """Mean estimate per distinct Gender label, ordered by the mean (NULL first)."""
    means = mean_by(ob, ["Gender"], {"AVG_obesity": "Mean_Estimate"})
    return means.orderBy(F.col("AVG_obesity").asc_nulls_first(), F.col("Gender").asc_nulls_first())


OBESITY_BY_GENDER_SQL = """
SELECT Gender, AVG(Mean_Estimate) AS AVG_obesity
FROM obesity GROUP BY Gender
ORDER BY AVG_obesity ASC NULLS FIRST, Gender ASC NULLS FIRST
"""


def countries_by_obesity_level(ob: DataFrame) -> DataFrame:
    """Distinct countries per (obesity_level, age_group); a country can count under several levels."""
    counts = distinct_by(ob, ["obesity_level", "age_group"], "Country", "Total_country")
    return counts.orderBy(F.col("age_group").asc_nulls_first(), F.col("obesity_level").asc_nulls_first())


COUNTRIES_BY_OBESITY_LEVEL_SQL = """
SELECT obesity_level, age_group, CAST(COUNT(DISTINCT Country) AS BIGINT) AS Total_country
FROM obesity GROUP BY obesity_level, age_group
ORDER BY age_group ASC NULLS FIRST, obesity_level ASC NULLS FIRST
"""


def approx_countries_by_level(ob: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Like ``countries_by_obesity_level`` with HyperLogLog++ distinct counts.

    Each task ships one fixed-size sketch per group instead of every distinct
    (group, country) pair, which matters when locations number in the millions.
    """
    counts = approx_distinct_by(ob, ["obesity_level", "age_group"], "Country", "Total_country", rsd)
    return counts.orderBy(F.col("age_group").asc_nulls_first(), F.col("obesity_level").asc_nulls_first())


def level_age_heatmap(ob: DataFrame) -> DataFrame:
    """Distinct-country counts as an obesity_level x age_group matrix, empty cells 0.

    One row per non-NULL level; columns Adult and Child. Other age groups are left out.
    """
    counts = distinct_by(
        ob.where(F.col("obesity_level").isNotNull()), ["obesity_level", "age_group"], "Country", "n"
    )
    return pivot_fill(counts, ["obesity_level"], "age_group", "n", ["Adult", "Child"], how="sum", fill=0).select(
        "obesity_level", F.col("Adult").cast("long").alias("Adult"), F.col("Child").cast("long").alias("Child")
    )


LEVEL_AGE_HEATMAP_SQL = """
SELECT obesity_level,
       CAST(COUNT(DISTINCT CASE WHEN age_group = 'Adult' THEN Country END) AS BIGINT) AS Adult,
       CAST(COUNT(DISTINCT CASE WHEN age_group = 'Child' THEN Country END) AS BIGINT) AS Child
FROM obesity
WHERE obesity_level IS NOT NULL
GROUP BY obesity_level
"""


def ci_reliability_extremes(ob: DataFrame, k: int = 5) -> DataFrame:
    """The k countries with the widest mean interval ('Least Reliable') and the k
    narrowest ('Most Consistent'), returned together without an outer order."""
    widths = mean_by(ob, ["Country"], {"Avg_CI_Width": "CI_Width"})
    both = both_ends(
        widths,
        k,
        high=[F.col("Avg_CI_Width").desc_nulls_last(), F.col("Country").asc_nulls_first()],
        low=[F.col("Avg_CI_Width").asc_nulls_first(), F.col("Country").asc_nulls_first()],
        labels=("Least Reliable", "Most Consistent"),
    )
    return both.select("Category", "Country", "Avg_CI_Width")


CI_RELIABILITY_EXTREMES_SQL = """
WITH w AS (SELECT Country, AVG(CI_Width) AS Avg_CI_Width FROM obesity GROUP BY Country)
(SELECT 'Least Reliable' AS Category, Country, Avg_CI_Width FROM w
 ORDER BY Avg_CI_Width DESC NULLS LAST, Country ASC NULLS FIRST LIMIT 5)
UNION ALL
(SELECT 'Most Consistent' AS Category, Country, Avg_CI_Width FROM w
 ORDER BY Avg_CI_Width ASC NULLS FIRST, Country ASC NULLS FIRST LIMIT 5)
"""


def obesity_by_age_group(ob: DataFrame) -> DataFrame:
    """Mean estimate per age group, ordered by the mean (NULL first)."""
    means = mean_by(ob, ["age_group"], {"AVG_obesity": "Mean_Estimate"})
    return means.orderBy(F.col("AVG_obesity").asc_nulls_first(), F.col("age_group").asc_nulls_first())


OBESITY_BY_AGE_GROUP_SQL = """
SELECT age_group, AVG(Mean_Estimate) AS AVG_obesity
FROM obesity GROUP BY age_group
ORDER BY AVG_obesity ASC NULLS FIRST, age_group ASC NULLS FIRST
"""


def combined_rank_all_country_years(ob: DataFrame) -> DataFrame:
    """Every country-year with its mean estimate, mean width and the sum of their ranks.

    Ranks are ascending over all country-years, NULL lowest, ties sharing a rank
    with gaps after. Up to a million country-years (bounded by the table's row
    count) they are plain windows; beyond, they are computed by value ranges in
    parallel (``operators.rank.rank_sum``).
    """
    cy = mean_by(ob, ["Country", "Year"], {"AVG_obesity": "Mean_Estimate", "AVG_CI_Width": "CI_Width"})
    return rank_sum(cy, ["AVG_obesity", "AVG_CI_Width"], "combined_score").select(
        "Country", "Year", "AVG_obesity", "AVG_CI_Width", "combined_score"
    )


COMBINED_RANK_ALL_COUNTRY_YEARS_SQL = """
WITH cy AS (
  SELECT Country, Year, AVG(Mean_Estimate) AS AVG_obesity, AVG(CI_Width) AS AVG_CI_Width
  FROM obesity GROUP BY Country, Year)
SELECT Country, Year, AVG_obesity, AVG_CI_Width,
       CAST(RANK() OVER (ORDER BY AVG_obesity ASC NULLS FIRST)
          + RANK() OVER (ORDER BY AVG_CI_Width ASC NULLS FIRST) AS BIGINT) AS combined_score
FROM cy
"""


def consistently_low_obesity(ob: DataFrame, k: int = 10) -> DataFrame:
    """The k country-years with the lowest combined rank score, ties by Country then Year.

    A country can take several places: the ranking is over country-years.
    """
    ranked = combined_rank_all_country_years(ob)
    return top_k(
        ranked,
        [F.col("combined_score").asc(), F.col("Country").asc_nulls_first(), F.col("Year").asc()],
        k,
    )


CONSISTENTLY_LOW_OBESITY_SQL = f"""
SELECT * FROM ({COMBINED_RANK_ALL_COUNTRY_YEARS_SQL})
ORDER BY combined_score ASC, Country ASC NULLS FIRST, Year ASC
LIMIT 10
"""


def female_male_obesity_gap(ob: DataFrame, margin: float = 30.0) -> DataFrame:
    """Female and male rows of the same country and year whose estimates differ by at
    least ``margin`` (female minus male), largest difference first.

    Age groups need not match, so an adult row pairs with a child row; repeated rows
    give repeated pairs. Ties in the difference are ordered by country and year so
    that the sort's range partitions stay balanced.
    """
    pairs = cohort_gap(
        ob,
        cohort="Gender",
        first="Female",
        second="Male",
        on=["Country", "Year"],
        value="Mean_Estimate",
        names=("female_obesity", "male_obesity", "difference"),
        margin=margin,
    )
    return pairs.select("Country", "Year", "female_obesity", "male_obesity", "difference").orderBy(
        F.col("difference").desc(), "Country", "Year", "female_obesity"
    )


FEMALE_MALE_OBESITY_GAP_SQL = """
SELECT f.Country, f.Year, f.Mean_Estimate AS female_obesity, m.Mean_Estimate AS male_obesity,
       f.Mean_Estimate - m.Mean_Estimate AS difference
FROM obesity f JOIN obesity m ON f.Country = m.Country AND f.Year = m.Year
WHERE f.Gender = 'Female' AND m.Gender = 'Male'
  AND f.Mean_Estimate - m.Mean_Estimate >= 30
ORDER BY difference DESC
"""


def gender_gap_labels(ob: DataFrame, margin: float = 30.0) -> DataFrame:
    """The female-male gap pairs with a 'Country (Year)' label."""
    gaps = female_male_obesity_gap(ob, margin)
    return gaps.withColumn("Country_Year", period_label("Country", "Year"))


GENDER_GAP_LABELS_SQL = """
SELECT f.Country, f.Year, f.Mean_Estimate AS female_obesity, m.Mean_Estimate AS male_obesity,
       f.Mean_Estimate - m.Mean_Estimate AS difference,
       f.Country || ' (' || CAST(f.Year AS VARCHAR) || ')' AS Country_Year
FROM obesity f JOIN obesity m ON f.Country = m.Country AND f.Year = m.Year
WHERE f.Gender = 'Female' AND m.Gender = 'Male'
  AND f.Mean_Estimate - m.Mean_Estimate >= 30
ORDER BY difference DESC
"""


def global_yearly_obesity(ob: DataFrame, scale: float = 100.0) -> DataFrame:
    """Mean estimate per year over all locations and groups, times ``scale``.

    The scale multiplies the mean (after averaging). Ordered by the scaled mean,
    NULL first, then year.
    """
    means = ob.groupBy("Year").agg((F.avg("Mean_Estimate") * F.lit(scale)).alias("AVG_obesity"))
    return means.orderBy(F.col("AVG_obesity").asc_nulls_first(), F.col("Year").asc())


GLOBAL_YEARLY_OBESITY_SQL = """
SELECT Year, AVG(Mean_Estimate) * 100 AS AVG_obesity
FROM obesity GROUP BY Year
ORDER BY AVG_obesity ASC NULLS FIRST, Year ASC
"""
