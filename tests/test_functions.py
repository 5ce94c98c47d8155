"""Column expressions and the reshaping path through long form."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, data_root, rows_of
from nutriscope.functions import (
    age_group_label,
    gender_label,
    level_band,
    level_score,
    normalize_age,
    normalize_code,
    period_label,
    split_last,
)
from nutriscope.functions.labels import MALNUTRITION_CUTS, OBESITY_CUTS
from nutriscope.operators.reshape import pivot_fill, to_long
from nutriscope.plans import combined
from nutriscope.sources import files


def test_level_bands_and_scores(spark):
    df = spark.createDataFrame([(v,) for v in [None, 0.0, 24.99, 25.0, 29.99, 30.0, 150.0]], "v double")
    got = [r[0] for r in rows_of(df.select(level_band("v", OBESITY_CUTS)))]
    assert got == [None, "Low", "Low", "Moderate", "Moderate", "High", "High"]
    got = [r[0] for r in rows_of(df.select(level_band("v", MALNUTRITION_CUTS)))]
    assert got == [None, "Low", "High", "High", "High", "High", "High"]
    labels = spark.createDataFrame([(x,) for x in ["Low", "Moderate", "High", "high", "Other", None]], "l string")
    assert [r[0] for r in rows_of(labels.select(level_score("l")))] == [1, 2, 3, None, None, None]


def test_label_normalisation(spark):
    # Spellings made up for the test, in the ways raw extracts vary.
    rows = [(" ind", "Female ", "18 +"), ("IND", " MALE", "5–19"), ("x", "both sexes", " 5-19"), ("y", None, "20+")]
    df = spark.createDataFrame(rows, "c string, s string, a string")
    got = rows_of(df.select(normalize_code("c"), gender_label("s"), normalize_age("a"), age_group_label("a")))
    assert got == [
        ("IND", "Female", "18+", "Adult"),
        ("IND", "Male", "5-19", "Child"),
        ("X", "Both", "5-19", "Child"),
        ("Y", None, "20+", None),
    ]


def test_period_label_and_split_last(spark):
    df = spark.createDataFrame([("Kenya", 2020), (None, 2021), ("Chad", None)], "c string, y int")
    assert [r[0] for r in rows_of(df.select(period_label("c", "y")))] == ["Kenya (2020)", None, None]
    names = spark.createDataFrame([("avg_obesity_latest",), ("avg_malnutrition_earliest",)], "n string")
    kind, time = split_last("n")
    assert rows_of(names.select(kind, time)) == [("avg_obesity", "latest"), ("avg_malnutrition", "earliest")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_diverging_by_time_through_long_form(spark, folder):
    ob, mal = files.read_indicators(spark, str(data_root() / folder))
    wide = combined.diverging_countries(ob, mal)
    measures = [c for c in wide.columns if c != "Country"]
    long = to_long(wide, ["Country"], measures)
    kind, time = split_last("Measure")
    long = long.select("Country", kind.alias("Type"), time.alias("Time"), "Value")
    pivoted = pivot_fill(long, ["Country", "Time"], "Type", "Value", ["avg_malnutrition", "avg_obesity"], how="avg")
    direct = combined.diverging_countries_by_time(ob, mal)
    assert_same_rows(rows_of(pivoted), rows_of(direct))


def test_extracts_delivered_per_age_group_stack_to_the_same_table(spark):
    from nutriscope.plans import prepare

    d = str(data_root() / "odd")
    raw = files.read_raw(spark, d, "obesity_raw")
    codes = files.read_codes(spark, d)
    adults = raw.where(F.col("age_code") == "18+").drop("age_code")
    children = raw.where(F.col("age_code") == "5-19").drop("age_code")
    stacked = prepare.stack_extracts({"18+": adults, "5-19": children})
    whole = raw.where(F.col("age_code").isin("18+", "5-19"))
    assert_same_rows(
        rows_of(prepare.prepare_indicator(stacked, codes, "obesity")),
        rows_of(prepare.prepare_indicator(whole, codes, "obesity")),
    )


def test_hierarchy_totals_and_segments_with_nulls(spark):
    from nutriscope.operators.reshape import hierarchy_totals, stack_segments

    leaves = spark.createDataFrame(
        [("a", 1, 1.5), ("a", 2, None), ("b", 1, None), ("c", 3, 2.0)], "p string, y int, v double"
    )
    got = {(r[0], r[1], r[3]): r[2] for r in rows_of(hierarchy_totals(leaves, ["p", "y"], "v"))}
    assert got[("a", None, True)] == 1.5
    assert got[("b", None, True)] is None
    assert got[("c", None, True)] == 2.0
    assert got[("a", 2, False)] is None and len(got) == 7
    wide = spark.createDataFrame([("g", None, 2.0), ("h", 1.0, None)], "k string, m1 double, m2 double")
    seg = {(r[0], r[1]): r[2:] for r in rows_of(stack_segments(wide, "k", ["m1", "m2"]))}
    assert seg[("g", "m1")] == (None, 0.0, None)
    assert seg[("g", "m2")] == (2.0, 0.0, 2.0)
    assert seg[("h", "m2")] == (None, 1.0, None)


def test_white_space_of_every_kind_is_removed_from_codes(spark):
    from nutriscope.functions.codes import age_group_label, strip_space

    df = spark.createDataFrame([("18 +", "\t Africa "), ("5  – 19", " North  Africa ")], "age string, region string")
    got = df.select(age_group_label("age"), strip_space("region")).collect()
    assert [tuple(r) for r in got] == [("Adult", "Africa"), ("Child", "North  Africa")]
