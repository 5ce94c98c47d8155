"""Hand-computed results on two tiny tables built here: NULL keys and values, ties at a
cut, a gap of exactly the margin, ragged fan-out and an extra malnutrition year."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, rows_of
from nutriscope.plans import combined, malnutrition, obesity, trends
from nutriscope.sources import schemas

# Both tables are made up for the test: countries A, B, C and round estimates.
OB = [
    ("A", "Africa", 2020, "Female", "Adult", 40.0, 6.0, "High"),
    ("A", "Africa", 2020, "Male", "Adult", 10.0, 2.0, "Low"),
    ("A", "Africa", 2020, "Male", "Child", 4.0, 2.0, "Low"),
    ("A", "Africa", 2022, "Female", "Adult", 44.0, 6.0, "High"),
    ("B", "Americas", 2020, "Female", "Adult", 26.0, 4.0, "Moderate"),
    ("B", "Americas", 2022, "Female", "Adult", 26.0, 4.0, "Moderate"),
    ("C", None, 2022, "Male", "Adult", None, None, None),
]
MAL = [
    ("A", "Africa", 2020, "Female", "Adult", 20.0, 5.0, "High"),
    ("A", "Africa", 2020, "Male", "Child", 12.0, 8.0, "Moderate"),
    ("A", "Africa", 2022, "Female", "Adult", 8.0, 6.0, "Low"),
    ("A", "Africa", 2023, "Female", "Adult", 30.0, 1.0, "High"),
    ("B", "Americas", 2020, "Female", "Adult", 12.0, 2.0, "Moderate"),
    ("B", "Americas", 2022, "Female", "Adult", 8.0, 2.0, "Other"),
    ("C", None, 2022, "Male", "Adult", 3.0, 1.0, "Low"),
]


@pytest.fixture(scope="module")
def ob(spark):
    return spark.createDataFrame(OB, schemas.OBESITY)


@pytest.fixture(scope="module")
def mal(spark):
    return spark.createDataFrame(MAL, schemas.MALNUTRITION)


def test_top_regions_null_group_last(ob):
    got = rows_of(obesity.top_obesity_regions(ob))
    assert got == [(2022, "Africa", 44.0), (2022, "Americas", 26.0), (2022, None, None)]


def test_reliability_extremes_tie_and_null(ob):
    got = rows_of(obesity.ci_reliability_extremes(ob, k=1))
    assert sorted(got, key=str) == sorted(
        [("Least Reliable", "A", 4.0), ("Most Consistent", "C", None)], key=str
    )


def test_consistently_low_shares_ranks(ob):
    got = rows_of(obesity.consistently_low_obesity(ob, k=10))
    expected = [
        ("C", 2022, None, None, 2),
        ("A", 2020, 18.0, 10.0 / 3.0, 4),
        ("B", 2020, 26.0, 4.0, 6),
        ("B", 2022, 26.0, 4.0, 6),
        ("A", 2022, 44.0, 6.0, 10),
    ]
    assert_same_rows(got, expected, ordered=True)


def test_gender_gap_crosses_age_groups_and_keeps_exact_margin(ob):
    got = rows_of(obesity.female_male_obesity_gap(ob, margin=30))
    assert got == [("A", 2020, 40.0, 4.0, 36.0), ("A", 2020, 40.0, 10.0, 30.0)]


def test_gender_gap_label(ob):
    got = rows_of(obesity.gender_gap_labels(ob))
    assert [r[-1] for r in got] == ["A (2020)", "A (2020)"]


def test_low_regions_drop_exact_threshold(mal):
    assert rows_of(malnutrition.low_malnutrition_regions(mal)) == [(None, 3.0)]


def test_country_spread_keeps_falling_drops_constant(mal):
    got = rows_of(malnutrition.malnutrition_country_spread(mal))
    assert got == [("A", 8.0, 30.0, 22.0), ("B", 8.0, 12.0, 4.0)]


def test_wide_intervals_drop_exact_threshold(mal):
    got = rows_of(malnutrition.wide_malnutrition_intervals(mal))
    assert got == [(8.0, "A", 2020, "Child"), (6.0, "A", 2022, "Adult")]


def test_flagged_width_averages_flagged_rows_only(mal):
    assert rows_of(malnutrition.flagged_width_by_country(mal)) == [("A", 7.0)]


def test_severity_scores_weight_by_partners(ob, mal):
    got = rows_of(combined.gender_severity_scores(ob, mal))
    assert_same_rows(got, [("Female", 2.5, 2.0), ("Male", 1.0, 5.0 / 3.0)], ordered=True)


def test_regional_pairs_ignore_year(ob, mal):
    got = rows_of(combined.regional_estimate_pairs(ob, mal))
    assert len(got) == 20
    assert [r[0] for r in got] == ["Africa"] * 16 + ["Americas"] * 4


def test_regional_pairs_compare_regions_only(ob, mal):
    plan = combined.order_pairs(combined.regional_estimate_pairs(ob, mal, ordered=False))
    top = next(line for line in plan._jdf.queryExecution().executedPlan().toString().splitlines() if "Sort [" in line)
    assert "Region" in top and "estimate" not in top


def test_regional_pairs_are_ordered_without_sorting(spark, ob, mal, scratch):
    regions = ("Americas", "Africa", "Africa")
    path = str(scratch / "pairs")
    combined.regional_estimate_pairs(ob, mal, regions).write.parquet(path)
    stored = spark.read.parquet(path)
    per_file = stored.groupBy(F.input_file_name()).agg(F.count_distinct("Region"))
    assert {regions_in_file for _, regions_in_file in per_file.collect()} == {1}
    ordered = combined.order_pairs(stored, regions)
    assert [r[0] for r in rows_of(ordered)] == ["Africa"] * 16 + ["Americas"] * 4
    assert "Exchange" not in ordered._jdf.queryExecution().executedPlan().toString()


def test_regional_pairs_of_no_region(ob, mal):
    assert rows_of(combined.regional_estimate_pairs(ob, mal, ())) == []


def test_diverging_ignores_later_malnutrition_year(ob, mal):
    got = rows_of(combined.diverging_countries(ob, mal))
    assert got == [("A", 18.0, 44.0, 16.0, 8.0)]


def test_age_trends_join_weighting(ob, mal):
    got = rows_of(combined.age_group_trends(ob, mal))
    expected = [
        ("Adult", 2020, 76.0 / 3.0, 52.0 / 3.0),
        ("Adult", 2022, 35.0, 19.0 / 3.0),
        ("Child", 2020, 4.0, 12.0),
    ]
    assert_same_rows(got, expected, ordered=True)


def test_age_trend_hierarchy_parents_sum_leaves(ob, mal):
    got = rows_of(combined.age_trend_hierarchy(ob, mal))
    parents = {r[0]: r[2] for r in got if r[3]}
    assert parents["Adult"] == pytest.approx(76.0 / 3.0 + 35.0)
    assert parents["Child"] == pytest.approx(4.0)
    assert sum(1 for r in got if not r[3]) == 3
    assert all(r[1] is None for r in got if r[3])


def test_stacked_segments(ob, mal):
    got = {(r[0], r[1]): r[2:] for r in rows_of(combined.severity_stacked_segments(ob, mal))}
    assert got[("Female", "Avg_Obesity_Score")] == (2.5, 0.0, 2.5)
    assert got[("Female", "Avg_Malnutrition_Score")] == (2.0, 2.5, 4.5)


def test_level_pairings_keep_null_labels(spark, ob, mal):
    got = rows_of(combined.obesity_malnutrition_levels(ob, mal, countries=("A", "B", "C")))
    assert ("C", 2022, None, "Low") in got
    # A 2020: three obesity rows x two malnutrition rows.
    assert sum(1 for r in got if r[:2] == ("A", 2020)) == 6
    long = rows_of(combined.level_comparison_long(ob, mal, countries=("A", "B", "C")))
    assert len(long) == 2 * len(got)
    assert ("C", 2022, "obesity_level", None) in long


def test_width_matrix_and_heatmap(ob, mal):
    matrix = {r[0]: r[1:] for r in rows_of(malnutrition.width_level_matrix(mal))}
    assert matrix["Adult"] == (3.0, 3.5, 2.0)
    assert matrix["Child"] == (None, None, 8.0)
    heat = {r[0]: r[1:] for r in rows_of(obesity.level_age_heatmap(ob))}
    assert heat == {"High": (1, 0), "Low": (1, 1), "Moderate": (1, 0)}


def test_selected_countries_matrix(mal):
    got = rows_of(malnutrition.selected_countries_matrix(mal, ("A", "B", "C")))
    assert got == [(2020, 16.0, 12.0, None), (2022, 8.0, 8.0, 3.0), (2023, 30.0, None, None)]


def test_rank_volatility_shares_ranks_and_skips_missing_years(ob, mal):
    got = rows_of(trends.country_rank_volatility(ob, mal))
    assert sorted(got) == [
        ("malnutrition", "A", 3, 0.5, 1),
        ("malnutrition", "B", 2, 1.0, 1),
        ("malnutrition", "C", 1, None, None),
        ("obesity", "A", 2, 1.0, 1),
        ("obesity", "B", 2, 1.0, 1),
    ]
