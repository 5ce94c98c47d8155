"""People affected, yearly series and trend breaks on small made-up tables worked out by hand."""

from __future__ import annotations

import math

import numpy as np
import pytest

from support import assert_same_rows, rows_of
from nutriscope.plans import people, series
from nutriscope.sources import schemas

CELLS = "indicator string, code string, Country string, Region string, Year int, Gender string, age_group string, Mean_Estimate double"


def _cells(spark, rows):
    return spark.createDataFrame(rows, CELLS)


@pytest.fixture(scope="module")
def regions(spark):
    return spark.createDataFrame([("A", "North"), ("B", "North")], schemas.LOCATION_REGIONS)


@pytest.fixture(scope="module")
def population(spark):
    rows = [
        (1, "A", 2020, "Both", "Adult", 100),
        (5, "A", 2020, "Both", "Adult", 200),  # counted again
        (9, "A", 2020, "Both", "Adult", None),  # no count
        (2, "B", 2020, "Both", "Adult", 600),
        (3, "C", 2020, "Both", "Adult", 0),
        (4, "D", 2020, "Both", "Adult", 50),
        (6, "A", 2021, "Both", "Adult", 300),
        (7, "B", 2022, "Both", "Adult", 600),
    ]
    return spark.createDataFrame(rows, schemas.POPULATION)


def test_affected_people_takes_the_latest_valid_count(spark, regions, population):
    cells = _cells(spark, [
        ("obesity", "A", "Aland", None, 2020, "Both", "Adult", 10.0),
        ("obesity", "B", "Bland", "North", 2020, "Both", "Adult", 30.0),
        ("obesity", "C", "Cland", "North", 2020, "Both", "Adult", 99.0),
        ("obesity", "D", "Dland", None, 2020, "Both", "Adult", 0.0),
        ("obesity", "A", "Aland", None, 2021, "Both", "Adult", None),
    ])
    assert_same_rows(rows_of(people.affected_people(cells, regions, population)), [
        ("obesity", "North", 2020, "Both", "Adult", 2, 800, 200.0, 25.0),
        ("obesity", None, 2020, "Both", "Adult", 1, 50, 0.0, 0.0),
    ])


def test_inequality_lies_between_and_within_regions(spark, population):
    regions = spark.createDataFrame([("A", "North"), ("B", "South")], schemas.LOCATION_REGIONS)
    pair = [("obesity", "A", "A", None, 2020, "Both", "Adult", 10.0), ("obesity", "B", "B", None, 2020, "Both", "Adult", 30.0)]
    total = 0.25 * (10 / 25) * math.log(10 / 25) + 0.75 * (30 / 25) * math.log(30 / 25)
    apart = people.yearly_inequality(_cells(spark, pair), regions, population)
    assert_same_rows(rows_of(apart), [("obesity", 2020, "Both", "Adult", 2, round(total, 9), round(total, 9), 0.0)])
    together = people.yearly_inequality(_cells(spark, pair), regions.withColumn("region", regions.code.substr(9, 1)), population)
    assert_same_rows(rows_of(together), [("obesity", 2020, "Both", "Adult", 2, round(total, 9), 0.0, round(total, 9))])
    same = [row[:-1] + (value,) for value in (0.0, 7.3) for row in pair]
    cells = _cells(spark, [(f"i{i // 2}", *row[1:]) for i, row in enumerate(same)])
    assert {tuple(r)[5:] for r in people.yearly_inequality(cells, regions, population).collect()} == {(0.0, 0.0, 0.0)}


def test_change_drivers_add_up(spark, regions, population):
    cells = _cells(spark, [
        ("obesity", "A", "A", None, 2020, "Both", "Adult", 10.0),
        ("obesity", "A", "A", None, 2021, "Both", "Adult", 20.0),
        ("obesity", "B", "B", None, 2020, "Both", "Adult", 10.0),  # persons of 2021 are not known
        ("obesity", "B", "B", None, 2022, "Both", "Adult", 20.0),
    ])
    got = people.affected_change_drivers(series.complete_yearly_series(cells), regions, population)
    # 200 people at 10 % became 300 at 20 %.
    assert_same_rows(rows_of(got), [("obesity", "North", "Both", "Adult", 2021, 1, 40.0, 15.0, 25.0)])


def test_gaps_are_filled_from_both_sides(spark):
    def row(year, value, code="A"):
        return ("obesity", code, code.lower(), None, year, "Both", "Adult", value)

    cells = _cells(spark, [row(2000, None), row(2001, 4.0), row(2002, None), row(2005, 12.0), row(2006, 5.0), row(2008, None), row(2001, None, "B"), row(1999, 3.0, "C")])
    got = [(r.code, r.Country, r.Year, r.Mean_Estimate, r.filled) for r in series.complete_yearly_series(cells).collect()]
    assert_same_rows(got, [
        ("A", "a", 2001, 4.0, False), ("A", "a", 2002, 6.0, True), ("A", "a", 2003, 8.0, True), ("A", "a", 2004, 10.0, True),
        ("A", "a", 2005, 12.0, False), ("A", "a", 2006, 5.0, False), ("C", "c", 1999, 3.0, False),
    ])


def _bent(years: np.ndarray, values: np.ndarray) -> tuple:
    """Break year, slopes and gain from a least-squares fit for every possible year."""
    t = years - years.mean()

    def error(columns):
        design = np.column_stack([np.ones(len(t)), t, *columns])
        fit = np.linalg.lstsq(design, values, rcond=None)[0]
        return ((values - design @ fit) ** 2).sum(), fit

    straight, fit = error([])
    if round(straight, 6) == 0:
        return None, round(fit[1], 6), round(fit[1], 6), 0.0
    best = min((round(error([np.maximum(years - y, 0)])[0], 6), y) for y in years[2:-2])[1]
    squares, fit = error([np.maximum(years - best, 0)])
    return int(best), fit[1], fit[1] + fit[2], 1 - squares / straight


def test_trend_breaks_equal_direct_fits(spark):
    rng = np.random.default_rng(2)
    rows, expected = [], []
    for i in range(60):
        years = np.sort(rng.choice(np.arange(1990, 2023), rng.integers(3, 30), replace=False))
        bend = np.maximum(years - 2005, 0)
        values = np.round(20 + 0.5 * (years - 1990) - bend + (i % 4) * rng.normal(size=len(years)), 2)
        if i % 5 == 0:
            values = 20 + 0.5 * (years - 1990)
        rows += [("obesity", f"c{i}", f"C{i}", None, int(y), "Both", "Adult", float(v)) for y, v in zip(years, values)]
        if len(years) >= 5:
            expected.append(("obesity", f"c{i}", f"C{i}", "Both", "Adult", *_bent(years.astype(float), values)))
    got = rows_of(series.trend_breaks(_cells(spark, rows)).select(
        "indicator", "code", "Country", "Gender", "age_group", "break_year", "slope_before", "slope_after", "gain"))
    assert len(got) == len(expected)
    for row, other in zip(sorted(got), sorted(expected), strict=True):
        assert row[:6] == other[:6]
        assert row[6:] == pytest.approx(other[6:], abs=2e-6)


def test_trend_breaks_sort_once(spark):
    rows = [("obesity", "a", "A", None, 2000, "Both", "Adult", 1.0)]
    cells = spark.createDataFrame(_cells(spark, rows).collect(), _cells(spark, rows).schema)
    plan = series.trend_breaks(cells)._jdf.queryExecution().executedPlan().toString()
    assert len([line for line in plan.splitlines() if "Sort [" in line]) == 1
