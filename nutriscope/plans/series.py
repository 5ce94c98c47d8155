"""Yearly series of published estimates: one per indicator, location, gender and age group.

A series has at most one estimate a year, and valid years span two centuries, so the windows here
run over small groups however large the tables are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nutriscope.plans.prepare import PUBLISHED_CELLS_SQL

SERIES = ["indicator", "code", "Gender", "age_group"]


def complete_yearly_series(cells: DataFrame) -> DataFrame:
    """Every year of each series from its first estimate to its last, so that trends compare alike.

    ``cells`` are published cells (see ``prepare.published_cells``). A year without an estimate gets
    a value on the straight line between the nearest ones before and after, and ``filled`` is true.
    Nothing is added outside the known years, and a series without any estimate gives no rows.
    """
    known = cells.where("Mean_Estimate IS NOT NULL").select(
        *SERIES,
        "Country",
        F.col("Year").alias("from_year"),
        F.col("Mean_Estimate").alias("from_value"),
    )
    later = Window.partitionBy(*SERIES).orderBy("from_year")
    gaps = known.withColumns(
        {"to_year": F.lead("from_year").over(later), "to_value": F.lead("from_value").over(later)}
    )
    last = F.coalesce(F.col("to_year") - 1, F.col("from_year"))
    slope = (F.col("to_value") - F.col("from_value")) / (F.col("to_year") - F.col("from_year"))
    filled = F.col("Year") > F.col("from_year")
    line = F.col("from_value") + slope * (F.col("Year") - F.col("from_year"))
    return gaps.withColumn("Year", F.explode(F.sequence("from_year", last))).select(
        "indicator",
        "code",
        "Country",
        "Gender",
        "age_group",
        "Year",
        F.when(filled, line).otherwise(F.col("from_value")).alias("Mean_Estimate"),
        filled.alias("filled"),
    )


COMPLETE_YEARLY_SERIES_SQL = f"""
WITH k AS (SELECT * FROM ({PUBLISHED_CELLS_SQL}) WHERE Mean_Estimate IS NOT NULL),
s AS (SELECT indicator, code, Country, Gender, age_group, unnest(generate_series(min(Year), max(Year)))::INT AS Year
      FROM k GROUP BY indicator, code, Country, Gender, age_group),
n AS (SELECT s.*,
             (SELECT struct_pack(y := k.Year, v := k.Mean_Estimate) FROM k
              WHERE k.indicator = s.indicator AND k.code = s.code AND k.Gender = s.Gender AND k.age_group = s.age_group
                AND k.Year <= s.Year ORDER BY k.Year DESC LIMIT 1) AS a,
             (SELECT struct_pack(y := k.Year, v := k.Mean_Estimate) FROM k
              WHERE k.indicator = s.indicator AND k.code = s.code AND k.Gender = s.Gender AND k.age_group = s.age_group
                AND k.Year >= s.Year ORDER BY k.Year LIMIT 1) AS b
      FROM s)
SELECT indicator, code, Country, Gender, age_group, Year,
       CASE WHEN a.y = Year THEN a.v ELSE a.v + (b.v - a.v) * (Year - a.y) / (b.y - a.y) END AS Mean_Estimate,
       a.y < Year AS filled
FROM n
"""


def trend_breaks(cells: DataFrame) -> DataFrame:
    """The year in which each series of five estimates or more changed course, and its slopes.

    A line that bends once is fitted by least squares for every year with two estimates or more on
    either side; the year with the smallest squared error wins (rounded to 6 decimals, ties to the
    earliest). ``gain`` is the share of the best straight line's error that the bend removes. If that
    error rounds to 0, there is no break and both slopes are the line's.

    All fits follow from running sums over a series, taken from its first year to keep them small.
    With t the time, x the estimate and b = max(t - bend, 0), the sums that b needs come from those
    over the years after the bend.

    All windows share one order, which also serves the grouping: each task sorts its rows once, while
    they have few columns.
    """
    by_year = Window.partitionBy(*SERIES, "Country").orderBy("Year")  # a code has one Country
    series = by_year.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = by_year.rowsBetween(1, Window.unboundedFollowing)
    rows = cells.where("Mean_Estimate IS NOT NULL").select(*SERIES, "Country", "Year", "Mean_Estimate")
    rows = rows.withColumn("n", F.count("*").over(series)).where("n >= 5")
    # Time and estimates from the series' own means: squares then lose no digits.
    rows = rows.withColumns(
        {"t": F.col("Year") - F.avg("Year").over(series), "x": F.col("Mean_Estimate") - F.avg("Mean_Estimate").over(series)}
    )
    t, x = F.col("t"), F.col("x")
    sums = {"tt": t * t, "tx": t * x, "xx": x * x}
    rows = rows.withColumns(
        {name: F.sum(value).over(series) for name, value in sums.items()}
        | {
            "k": F.count("*").over(after),
            "place": F.row_number().over(by_year),
            **{
                f"after_{name}": F.coalesce(F.sum(value).over(after), F.lit(0.0))
                for name, value in (sums | {"t": t, "x": x}).items()
            },
        }
    )
    k, s = F.col("k"), F.col
    b = s("after_t") - k * t  # sum of b over the series
    bb = s("after_tt") - 2 * t * s("after_t") + k * t * t - b * b / s("n")
    bt = s("after_tt") - t * s("after_t")
    bx = s("after_tx") - t * s("after_x")
    line_error = s("xx") - s("tx") * s("tx") / s("tt")
    rows = rows.withColumns({"bb": bb, "bt": bt, "bx": bx, "line_error": line_error})
    determinant = s("tt") * s("bb") - s("bt") * s("bt")
    slope = (s("tx") * s("bb") - s("bx") * s("bt")) / determinant
    bend = (s("bx") * s("tt") - s("tx") * s("bt")) / determinant
    fits = rows.withColumns(
        {
            "inner": (s("place") > 2) & (k >= 2),
            "slope": F.when((s("place") > 2) & (k >= 2), slope),
            "bend": F.when((s("place") > 2) & (k >= 2), bend),
        }
    ).withColumn("error", F.greatest(s("xx") - s("slope") * s("tx") - s("bend") * s("bx"), F.lit(0.0)))
    best = F.min(F.when(s("inner"), F.struct(F.round("error", 6).alias("rounded"), "Year", "error", "slope", "bend")))
    found = fits.groupBy(*SERIES, "Country").agg(
        best.alias("best"), F.first("line_error").alias("line_error"), F.first(s("tx") / s("tt")).alias("line")
    )
    straight = F.round("line_error", 6) <= 0
    return found.select(
        "indicator",
        "code",
        "Country",
        "Gender",
        "age_group",
        F.when(~straight, F.col("best.Year")).alias("break_year"),
        F.round(F.when(straight, F.col("line")).otherwise(F.col("best.slope")), 6).alias("slope_before"),
        F.round(F.when(straight, F.col("line")).otherwise(F.col("best.slope") + F.col("best.bend")), 6).alias("slope_after"),
        F.round(F.when(straight, 0.0).otherwise(1 - F.col("best.error") / F.col("line_error")), 6).alias("gain"),
    )
