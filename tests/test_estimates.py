"""Estimates for missing groups against a plain computation; all values are made up for the test."""

from __future__ import annotations

import random

import pytest

from nutriscope.plans.estimates import AGE_GROUPS, GENDERS, estimate_missing_groups

CELLS = "indicator string, code string, Country string, Year int, Gender string, age_group string, Mean_Estimate double"


def _estimates(spark, known: dict) -> dict:
    rows = [(i, c, c.lower(), y, g, a, v) for (i, c, y, g, a), v in known.items()]
    got = estimate_missing_groups(spark.createDataFrame(rows, CELLS)).collect()
    out = {(r.indicator, r.code, r.Year, r.Gender, r.age_group): r for r in got}
    assert len(out) == len(got)
    return out


def _expected(known: dict, key: tuple) -> float:
    indicator, code, year, *group = key
    rest = {k: v for k, v in known.items() if v is not None and k != key and k[0] == indicator}
    series = sorted((k[2], v) for k, v in rest.items() if k[1] == code and list(k[3:]) == group)
    near = [x for x in series if x[0] < year][-2:] + [x for x in series if x[0] > year][:2]
    if near:
        return sum(v / abs(y - year) for y, v in near) / sum(1 / abs(y - year) for y, _ in near)
    if not rest:
        return 50.0

    def mean(values):
        values = list(values)
        return sum(values) / len(values) if values else None

    everywhere = mean(rest.values())
    place = mean(v for k, v in rest.items() if k[1] == code)
    alike = mean(v for k, v in rest.items() if list(k[3:]) == group)
    moved = (everywhere if place is None else place) + (0 if alike is None else alike - everywhere)
    return min(max(moved, 0.0), 100.0)


@pytest.fixture(scope="module")
def known():
    rng = random.Random(4)
    out = {
        ("obesity", f"C{c}", year, gender, age): round(min(max(4 * c + 0.4 * (year - 2000) + rng.gauss(0, 1), 0.0), 100.0), 2)
        for c in range(8) for year in range(2000, 2015) for gender in GENDERS for age in AGE_GROUPS
        if rng.random() < 0.7 and (c, gender) != (3, "Male") and (c != 5 or year == 2007)
    }
    return out | {
        ("obesity", "C9", 2003, "Both", "Adult"): None,
        ("obesity", "C1", 1990, "Both", "Adult"): None,
        ("malnutrition", "C1", 2001, "Both", "Adult"): 7.0,
    }


def test_every_group_gets_an_estimate_made_without_its_own_value(spark, known):
    got = _estimates(spark, known)
    places = [f"C{c}" for c in range(8)]
    assert set(got) == {("obesity", c, y, g, a) for c in places for y in range(2000, 2015) for g in GENDERS for a in AGE_GROUPS} | {
        ("malnutrition", "C1", 2001, g, a) for g in GENDERS for a in AGE_GROUPS
    }
    for key, row in got.items():
        assert row.actual == known.get(key)
        assert row.predicted == pytest.approx(_expected(known, key), abs=1e-9)
        assert 0 <= row.low <= row.predicted <= row.high <= 100
        assert row.Country == row.code.lower()
    published = [r for r in got.values() if r.indicator == "obesity" and r.actual is not None]
    assert 0.88 <= sum(r.low <= r.actual <= r.high for r in published) / len(published) <= 0.92
    # Where a series is not known at all, less is certain.
    assert got["obesity", "C4", 2005, "Male", "Adult"].high - got["obesity", "C4", 2005, "Male", "Adult"].low < (
        got["obesity", "C3", 2005, "Male", "Adult"].high - got["obesity", "C3", 2005, "Male", "Adult"].low
    )


def test_predictions_beat_repeating_the_nearest_year(spark, known):
    errors = []
    for key, row in _estimates(spark, known).items():
        series = [(abs(k[2] - key[2]), k[2], v) for k, v in known.items() if k[:2] + k[3:] == key[:2] + key[3:] and k != key and v is not None]
        if row.actual is not None and series:
            errors.append((abs(row.predicted - row.actual), abs(min(series)[2] - row.actual)))
    assert sum(a for a, _ in errors) < sum(b for _, b in errors)
