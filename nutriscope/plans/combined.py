"""Analyses that compare the obesity and malnutrition tables.

Several of these pair rows of the two tables on fewer keys than the tables' grain,
so one row meets many partners. That fan-out is part of their meaning and is kept:

- level pairings match on country and year only (every gender and age combination);
- severity scores match on country, year and gender (any age groups);
- regional pairs match on country and region (every year, gender and age group);
- age-group trends match on country, year and age group (any genders).

Means over such pairings are computed with eager aggregation (no pairs are built);
pairings that are returned as rows collapse repeated rows before the join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriscope.functions.codes import strip_space
from nutriscope.functions.labels import level_score
from nutriscope.functions.text import split_last
from nutriscope.operators.aggregate import endpoint_means, joined_means, period_bounds
from nutriscope.operators.pairs import pair_rows
from nutriscope.operators.reshape import hierarchy_totals, pivot_fill, stack_segments, to_long

LEVEL_COUNTRIES = ("Uganda", "Central African Republic", "South Africa", "Nigeria", "Algeria")
PAIR_REGIONS = ("Africa", "Americas")


def obesity_malnutrition_levels(
    ob: DataFrame, mal: DataFrame, countries: Sequence[str] = LEVEL_COUNTRIES
) -> DataFrame:
    """Every pairing of an obesity row of a listed country with a malnutrition row of the
    same country and year, as their two level labels (NULL labels kept).

    Ordered by country and year; within a country-year by the labels, which also
    spreads a large country-year over several sort partitions.
    """
    a = ob.where(F.col("Country").isin(*countries))
    b = mal.where(F.col("Country").isin(*countries))
    pairs = pair_rows(a, b, ["Country", "Year"], {"obesity_level": "obesity_level"},
                      {"malnutrition_Level": "malnutrition_level"})
    return pairs.select("Country", "Year", "obesity_level", "malnutrition_Level").orderBy(
        "Country", "Year", "obesity_level", "malnutrition_Level"
    )


OBESITY_MALNUTRITION_LEVELS_SQL = """
SELECT a.Country, a.Year, a.obesity_level, b.malnutrition_level AS malnutrition_Level
FROM obesity a JOIN malnutrition b ON a.Country = b.Country AND a.Year = b.Year
WHERE a.Country IN ('Uganda', 'Central African Republic', 'South Africa', 'Nigeria', 'Algeria')
ORDER BY a.Country, a.Year
"""


def level_comparison_long(
    ob: DataFrame, mal: DataFrame, countries: Sequence[str] = LEVEL_COUNTRIES
) -> DataFrame:
    """The level pairings in long form: one (Measure, Value) row per label, NULLs kept."""
    pairs = obesity_malnutrition_levels(ob, mal, countries)
    return to_long(pairs, ["Country", "Year"], ["obesity_level", "malnutrition_Level"])


LEVEL_COMPARISON_LONG_SQL = """
WITH p AS (
  SELECT a.Country, a.Year, a.obesity_level, b.malnutrition_level AS malnutrition_Level
  FROM obesity a JOIN malnutrition b ON a.Country = b.Country AND a.Year = b.Year
  WHERE a.Country IN ('Uganda', 'Central African Republic', 'South Africa', 'Nigeria', 'Algeria'))
SELECT Country, Year, 'obesity_level' AS Measure, obesity_level AS Value FROM p
UNION ALL
SELECT Country, Year, 'malnutrition_Level' AS Measure, malnutrition_Level AS Value FROM p
"""


def gender_severity_scores(ob: DataFrame, mal: DataFrame) -> DataFrame:
    """Per gender, the mean 1-3 severity score of each indicator over rows matched on
    country, year and gender (a row counts once per partner; unknown labels have no score).

    Computed by eager aggregation: each table is reduced per (Country, Year, Gender)
    before a one-to-one join, so no pairs are materialised.
    """
    means = joined_means(
        ob,
        mal,
        on=["Country", "Year", "Gender"],
        by=["Gender"],
        left_value=level_score("obesity_level"),
        right_value=level_score("malnutrition_level"),
        names=("Avg_Obesity_Score", "Avg_Malnutrition_Score"),
    )
    return means.orderBy("Gender")


_SCORES_SQL = """
SELECT a.Gender,
       AVG(CASE a.obesity_level WHEN 'Low' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'High' THEN 3 END) AS Avg_Obesity_Score,
       AVG(CASE b.malnutrition_level WHEN 'Low' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'High' THEN 3 END)
         AS Avg_Malnutrition_Score
FROM obesity a JOIN malnutrition b ON a.Country = b.Country AND a.Year = b.Year AND a.Gender = b.Gender
GROUP BY a.Gender
"""

GENDER_SEVERITY_SCORES_SQL = _SCORES_SQL + "ORDER BY a.Gender\n"


def severity_stacked_segments(ob: DataFrame, mal: DataFrame) -> DataFrame:
    """Per gender, the two severity scores as stacked segments: malnutrition's segment
    starts where obesity's ends (at 0 when the obesity score is NULL)."""
    scores = gender_severity_scores(ob, mal)
    return stack_segments(scores, "Gender", ["Avg_Obesity_Score", "Avg_Malnutrition_Score"])


SEVERITY_STACKED_SEGMENTS_SQL = f"""
WITH s AS ({_SCORES_SQL})
SELECT Gender, 'Avg_Obesity_Score' AS Measure, Avg_Obesity_Score AS Value,
       0.0 AS base, Avg_Obesity_Score AS top FROM s
UNION ALL
SELECT Gender, 'Avg_Malnutrition_Score' AS Measure, Avg_Malnutrition_Score AS Value,
       COALESCE(Avg_Obesity_Score, 0.0) AS base,
       COALESCE(Avg_Obesity_Score, 0.0) + Avg_Malnutrition_Score AS top FROM s
"""


def regional_estimate_pairs(
    ob: DataFrame, mal: DataFrame, regions: Sequence[str] = PAIR_REGIONS, ordered: bool = True
) -> DataFrame:
    """Every pairing of an obesity row of a listed region with a malnutrition row of the
    same country and region, as their two estimates; no averaging, NULLs kept.

    The result grows with the square of each country's rows: write it from the
    executors (``jobs.regional_estimate_pairs`` does) rather than collecting it.
    With ``ordered`` it is sorted by region: each region is paired on its own, one after the
    other, so that no pairs are moved or held for sorting.
    """
    if ordered and regions:
        return reduce(DataFrame.unionAll, [regional_estimate_pairs(ob, mal, (r,), False) for r in sorted(set(regions))])
    a = ob.where(F.col("Region").isin(*regions))
    b = mal.where(F.col("Region").isin(*regions))
    pairs = pair_rows(a, b, ["Country", "Region"], {"obesity_estimate": "Mean_Estimate"},
                      {"malnutrition_estimate": "Mean_Estimate"})
    return pairs.select("Region", "obesity_estimate", "malnutrition_estimate")


def order_pairs(pairs: DataFrame, regions: Sequence[str] = ()) -> DataFrame:
    """Sort stored regional pairs by region.

    If all ``regions`` of the pairs are given, one region is read after the other, and no pairs are
    moved or held for sorting. Files that hold other regions only are skipped.

    Otherwise ranges of the estimates divide a region among tasks, which stay balanced although there
    are only a few regions. Within a task only regions are compared: nearly all rows are equal there,
    so one pass puts them in order.
    """
    if regions:
        return reduce(DataFrame.unionAll, [pairs.where(F.col("Region") == r) for r in sorted(set(regions))])
    dealt = pairs.repartitionByRange("Region", "obesity_estimate", "malnutrition_estimate")
    return dealt.sortWithinPartitions("Region")


REGIONAL_ESTIMATE_PAIRS_SQL = """
SELECT a.Region, a.Mean_Estimate AS obesity_estimate, b.Mean_Estimate AS malnutrition_estimate
FROM obesity a JOIN malnutrition b ON a.Country = b.Country AND a.Region = b.Region
WHERE a.Region IN ('Africa', 'Americas')
ORDER BY a.Region
"""


def diverging_countries(ob: DataFrame, mal: DataFrame) -> DataFrame:
    """Countries whose mean obesity rose and mean malnutrition fell between the first and
    last year of the obesity table (used for both tables); largest rise first.

    The two years are found first (one small aggregation over Year) and pushed into
    both scans as literals, so only those years are read. A country missing a year,
    or with a NULL mean there, fails the test.
    """
    first, last = period_bounds(ob)
    obe = endpoint_means(ob, ["Country"], "Mean_Estimate", first, last,
                         ("avg_obesity_earliest", "avg_obesity_latest"))
    mae = endpoint_means(mal, ["Country"], "Mean_Estimate", first, last,
                         ("avg_malnutrition_earliest", "avg_malnutrition_latest"))
    both = obe.join(mae, "Country", "inner")
    kept = both.where(
        (F.col("avg_obesity_latest") > F.col("avg_obesity_earliest"))
        & (F.col("avg_malnutrition_latest") < F.col("avg_malnutrition_earliest"))
    )
    return kept.orderBy(
        (F.col("avg_obesity_latest") - F.col("avg_obesity_earliest")).desc(), F.col("Country").asc()
    ).select(
        "Country", "avg_obesity_earliest", "avg_obesity_latest",
        "avg_malnutrition_earliest", "avg_malnutrition_latest",
    )


_DIVERGING_SQL = """
WITH b AS (SELECT MIN(Year) AS first, MAX(Year) AS last FROM obesity),
o AS (SELECT Country,
             AVG(CASE WHEN Year = b.first THEN Mean_Estimate END) AS avg_obesity_earliest,
             AVG(CASE WHEN Year = b.last THEN Mean_Estimate END) AS avg_obesity_latest
      FROM obesity, b GROUP BY Country),
m AS (SELECT Country,
             AVG(CASE WHEN Year = b.first THEN Mean_Estimate END) AS avg_malnutrition_earliest,
             AVG(CASE WHEN Year = b.last THEN Mean_Estimate END) AS avg_malnutrition_latest
      FROM malnutrition, b GROUP BY Country)
SELECT o.Country, avg_obesity_earliest, avg_obesity_latest, avg_malnutrition_earliest, avg_malnutrition_latest
FROM o JOIN m ON o.Country = m.Country
WHERE avg_obesity_latest > avg_obesity_earliest AND avg_malnutrition_latest < avg_malnutrition_earliest
"""

DIVERGING_COUNTRIES_SQL = _DIVERGING_SQL + "ORDER BY avg_obesity_latest - avg_obesity_earliest DESC, o.Country\n"


def diverging_countries_by_time(ob: DataFrame, mal: DataFrame) -> DataFrame:
    """The diverging countries' four means as two rows per country: Time 'earliest' and 'latest'."""
    d = diverging_countries(ob, mal)
    times = F.array(
        F.struct(F.lit("earliest").alias("Time"),
                 F.col("avg_malnutrition_earliest").alias("avg_malnutrition"),
                 F.col("avg_obesity_earliest").alias("avg_obesity")),
        F.struct(F.lit("latest").alias("Time"),
                 F.col("avg_malnutrition_latest").alias("avg_malnutrition"),
                 F.col("avg_obesity_latest").alias("avg_obesity")),
    )
    return d.select("Country", F.explode(times).alias("_t")).select(
        "Country", "_t.Time", "_t.avg_malnutrition", "_t.avg_obesity"
    )


DIVERGING_COUNTRIES_BY_TIME_SQL = f"""
WITH d AS ({_DIVERGING_SQL})
SELECT Country, 'earliest' AS Time, avg_malnutrition_earliest AS avg_malnutrition,
       avg_obesity_earliest AS avg_obesity FROM d
UNION ALL
SELECT Country, 'latest' AS Time, avg_malnutrition_latest AS avg_malnutrition,
       avg_obesity_latest AS avg_obesity FROM d
"""


def age_group_trends(ob: DataFrame, mal: DataFrame) -> DataFrame:
    """Per age group and year, the mean obesity and malnutrition estimates over rows
    matched on country, year and age group (a row counts once per partner).

    Eager aggregation: each table is reduced per (Country, Year, age_group) and the
    reductions are joined one to one, so genders never fan out into pairs.
    """
    means = joined_means(
        ob,
        mal,
        on=["Country", "Year", "age_group"],
        by=["age_group", "Year"],
        left_value="Mean_Estimate",
        right_value="Mean_Estimate",
        names=("Avg_Obesity", "Avg_Malnutrition"),
    )
    return means.select(
        F.col("age_group").alias("Age_Group"), "Year", "Avg_Obesity", "Avg_Malnutrition"
    ).orderBy("Age_Group", "Year")


_AGE_TRENDS_SQL = """
SELECT a.age_group AS Age_Group, a.Year, AVG(a.Mean_Estimate) AS Avg_Obesity,
       AVG(b.Mean_Estimate) AS Avg_Malnutrition
FROM obesity a JOIN malnutrition b
  ON a.Country = b.Country AND a.Year = b.Year AND a.age_group = b.age_group
GROUP BY a.age_group, a.Year
"""

AGE_GROUP_TRENDS_SQL = _AGE_TRENDS_SQL + "ORDER BY Age_Group, a.Year\n"


def age_trend_hierarchy(ob: DataFrame, mal: DataFrame) -> DataFrame:
    """Age-group trend means as a two-level hierarchy: yearly leaves, and per age group a
    parent (Year NULL, is_parent true) holding the sum of its leaves' Avg_Obesity."""
    trends = age_group_trends(ob, mal).select("Age_Group", "Year", "Avg_Obesity")
    return hierarchy_totals(trends, ["Age_Group", "Year"], "Avg_Obesity")


AGE_TREND_HIERARCHY_SQL = f"""
WITH t AS ({_AGE_TRENDS_SQL})
SELECT Age_Group, Year, Avg_Obesity, false AS is_parent FROM t
UNION ALL
SELECT Age_Group, CAST(NULL AS INTEGER) AS Year, SUM(Avg_Obesity) AS Avg_Obesity, true AS is_parent
FROM t GROUP BY Age_Group
"""


def endpoint_means_long(ob: DataFrame, mal: DataFrame) -> DataFrame:
    """(Region, Country, Measure, Type, Time, Value): each country's means in the first and last year.

    The years are those of the obesity table. Measure is a mean's name, such as
    'avg_obesity_latest'; Type and Time are its parts. Estimates outside 0 to 100 and rows without
    a region are left out; Value is NULL where a country has no estimate in that year.
    """
    first, last = period_bounds(ob)
    frames = []
    for name, df in (("obesity", ob), ("malnutrition", mal)):
        names = (f"avg_{name}_earliest", f"avg_{name}_latest")
        rows = df.where(F.col("Region").isNotNull() & F.col("Mean_Estimate").between(0, 100))
        means = endpoint_means(
            rows.withColumn("Country", strip_space("Country")), ["Region", "Country"], "Mean_Estimate", first, last, names
        )
        frames.append(to_long(means, ["Region", "Country"], names))
    kind, time = split_last("Measure")
    return frames[0].union(frames[1]).select("Region", "Country", "Measure", kind.alias("Type"), time.alias("Time"), "Value")


def regional_means_by_time(long: DataFrame) -> DataFrame:
    """Mean obesity and malnutrition per region in the first and last year, every country counting once.

    ``long`` is the result of ``endpoint_means_long``. A country missing from one table still counts in
    the other; a region and time without any mean has no row.
    """
    wide = pivot_fill(long, ["Region", "Time"], "Type", "Value", ["avg_malnutrition", "avg_obesity"], how="avg")
    return wide.where("avg_malnutrition IS NOT NULL OR avg_obesity IS NOT NULL")


REGIONAL_MEANS_BY_TIME_SQL = """
WITH b AS (SELECT MIN(Year) AS first, MAX(Year) AS last FROM obesity),
s AS (SELECT 'o' AS t, * EXCLUDE (obesity_level) FROM obesity UNION ALL SELECT 'm', * EXCLUDE (malnutrition_level) FROM malnutrition),
c AS (SELECT t, Region, trim(Country) AS Country, Year, AVG(Mean_Estimate) AS v FROM s, b
      WHERE Region IS NOT NULL AND Mean_Estimate BETWEEN 0 AND 100 AND Year IN (b.first, b.last)
      GROUP BY ALL),
e AS (SELECT c.*, unnest(CASE WHEN b.first = b.last THEN ['earliest', 'latest'] WHEN Year = b.first THEN ['earliest']
                         ELSE ['latest'] END) AS Time FROM c, b)
SELECT Region, Time, AVG(v) FILTER (WHERE t = 'm') AS avg_malnutrition, AVG(v) FILTER (WHERE t = 'o') AS avg_obesity
FROM e GROUP BY Region, Time
"""
