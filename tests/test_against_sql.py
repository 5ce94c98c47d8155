"""Every job with a closed-form answer against its SQL statement run by DuckDB.

Runs over the sf0.01 tables and over the small odd tables (nulls, repeated rows
and keys). Where a job defines an order, the sequence of its sort keys must
match too.
"""

from __future__ import annotations

import pytest

from support import assert_same_order, assert_same_rows, data_root, duck, duck_rows, rows_of
from nutriscope import jobs
from nutriscope.plans import combined, history, malnutrition, obesity, people, prepare, profile, series, trends

# job name -> (statement, positions of the columns the job's order is defined on)
CASES = {
    "top_obesity_regions": (obesity.TOP_OBESITY_REGIONS_SQL, [1, 2]),
    "top_obesity_countries": (obesity.TOP_OBESITY_COUNTRIES_SQL, [0, 1]),
    "country_obesity_trend": (obesity.COUNTRY_OBESITY_TREND_SQL, [0, 1]),
    "obesity_by_gender": (obesity.OBESITY_BY_GENDER_SQL, [0, 1]),
    "countries_by_obesity_level": (obesity.COUNTRIES_BY_OBESITY_LEVEL_SQL, [1]),
    "level_age_heatmap": (obesity.LEVEL_AGE_HEATMAP_SQL, []),
    "ci_reliability_extremes": (obesity.CI_RELIABILITY_EXTREMES_SQL, []),
    "obesity_by_age_group": (obesity.OBESITY_BY_AGE_GROUP_SQL, [0, 1]),
    "combined_rank_all_country_years": (obesity.COMBINED_RANK_ALL_COUNTRY_YEARS_SQL, []),
    "consistently_low_obesity": (obesity.CONSISTENTLY_LOW_OBESITY_SQL, [0, 1, 4]),
    "female_male_obesity_gap": (obesity.FEMALE_MALE_OBESITY_GAP_SQL, [4]),
    "gender_gap_labels": (obesity.GENDER_GAP_LABELS_SQL, [4]),
    "global_yearly_obesity": (obesity.GLOBAL_YEARLY_OBESITY_SQL, [0, 1]),
    "malnutrition_by_age_group": (malnutrition.MALNUTRITION_BY_AGE_GROUP_SQL, [0, 1]),
    "top_malnutrition_countries": (malnutrition.TOP_MALNUTRITION_COUNTRIES_SQL, [0, 1]),
    "region_malnutrition_trend": (malnutrition.REGION_MALNUTRITION_TREND_SQL, [0, 1]),
    "malnutrition_by_gender": (malnutrition.MALNUTRITION_BY_GENDER_SQL, [0, 1]),
    "malnutrition_width_by_level": (malnutrition.MALNUTRITION_WIDTH_BY_LEVEL_SQL, [0, 1, 2]),
    "width_level_matrix": (malnutrition.WIDTH_LEVEL_MATRIX_SQL, []),
    "selected_countries_malnutrition": (malnutrition.SELECTED_COUNTRIES_MALNUTRITION_SQL, [0, 1, 2]),
    "low_malnutrition_regions": (malnutrition.LOW_MALNUTRITION_REGIONS_SQL, [0, 1]),
    "malnutrition_country_spread": (malnutrition.MALNUTRITION_COUNTRY_SPREAD_SQL, [0, 3]),
    "yearly_malnutrition_extremes": (malnutrition.YEARLY_MALNUTRITION_EXTREMES_SQL, [0, 1, 2]),
    "wide_malnutrition_intervals": (malnutrition.WIDE_MALNUTRITION_INTERVALS_SQL, [0]),
    "flagged_width_by_country": (malnutrition.FLAGGED_WIDTH_BY_COUNTRY_SQL, [0, 1]),
    "malnutrition_increase_by_country": (malnutrition.MALNUTRITION_INCREASE_BY_COUNTRY_SQL, [0, 3]),
    "obesity_malnutrition_levels": (combined.OBESITY_MALNUTRITION_LEVELS_SQL, [0, 1]),
    "level_comparison_long": (combined.LEVEL_COMPARISON_LONG_SQL, []),
    "gender_severity_scores": (combined.GENDER_SEVERITY_SCORES_SQL, [0, 1, 2]),
    "severity_stacked_segments": (combined.SEVERITY_STACKED_SEGMENTS_SQL, []),
    "diverging_countries": (combined.DIVERGING_COUNTRIES_SQL, [0, 1, 2]),
    "diverging_countries_by_time": (combined.DIVERGING_COUNTRIES_BY_TIME_SQL, []),
    "age_group_trends": (combined.AGE_GROUP_TRENDS_SQL, [0, 1, 2, 3]),
    "age_trend_hierarchy": (combined.AGE_TREND_HIERARCHY_SQL, []),
    "missing_value_profile": (profile.MISSING_VALUE_PROFILE_SQL, []),
    "flag_unusual_estimates": (profile.FLAG_UNUSUAL_ESTIMATES_SQL, []),
    "repair_obesity_estimates": (profile.REPAIR_OBESITY_ESTIMATES_SQL, []),
    "compare_distributions_by_year": (profile.COMPARE_DISTRIBUTIONS_BY_YEAR_SQL, []),
    "compare_distributions_by_region": (profile.COMPARE_DISTRIBUTIONS_BY_REGION_SQL, []),
    "compare_distributions_by_demographic": (profile.COMPARE_DISTRIBUTIONS_BY_DEMOGRAPHIC_SQL, []),
    "country_trend_slopes": (profile.COUNTRY_TREND_SLOPES_SQL, []),
    "stored_level_mismatches": (profile.STORED_LEVEL_MISMATCHES_SQL, []),
    "grain_duplicates": (profile.GRAIN_DUPLICATES_SQL, []),
    "decode_location_codes": (profile.DECODE_LOCATION_CODES_SQL, []),
    "quarantine_raw_rows": (profile.QUARANTINE_RAW_ROWS_SQL, []),
    "revision_counts": (profile.REVISION_COUNTS_SQL, []),
    "out_of_order_revisions": (profile.OUT_OF_ORDER_REVISIONS_SQL, []),
    "affected_people": (people.AFFECTED_PEOPLE_SQL, []),
    "complete_yearly_series": (series.COMPLETE_YEARLY_SERIES_SQL, []),
    "preview_revisions": (history.PREVIEW_REVISIONS_SQL, []),
    "regional_means_by_time": (combined.REGIONAL_MEANS_BY_TIME_SQL, []),
    "affected_change_drivers": (people.AFFECTED_CHANGE_DRIVERS_SQL, []),
    "yearly_inequality": (people.YEARLY_INEQUALITY_SQL, []),
    "prepare_obesity": (prepare.PREPARE_OBESITY_SQL, []),
    "prepare_malnutrition": (prepare.PREPARE_MALNUTRITION_SQL, []),
    "upsert_obesity_revisions": (prepare.UPSERT_OBESITY_REVISIONS_SQL, []),
    "upsert_malnutrition_revisions": (prepare.UPSERT_MALNUTRITION_REVISIONS_SQL, []),
    "double_burden_countries": (trends.DOUBLE_BURDEN_COUNTRIES_SQL, [0, 1]),
    "yearly_change_by_country": (trends.YEARLY_CHANGE_BY_COUNTRY_SQL, []),
    "gender_gap_by_region_year": (trends.GENDER_GAP_BY_REGION_YEAR_SQL, []),
    "region_year_rollup": (trends.REGION_YEAR_ROLLUP_SQL, []),
    "level_transitions": (trends.LEVEL_TRANSITIONS_SQL, []),
    "reliability_trend": (trends.RELIABILITY_TREND_SQL, [0, 1, 2, 3]),
    "adult_child_ratio": (trends.ADULT_CHILD_RATIO_SQL, []),
    "region_rank_changes": (trends.REGION_RANK_CHANGES_SQL, []),
}

# The quadratic pairing is checked on the small folders only.
LARGE = {"regional_estimate_pairs": (combined.REGIONAL_ESTIMATE_PAIRS_SQL, [0])}


def _check(spark, folder: str, name: str, sql: str, order: list[int]) -> None:
    data_dir = str(data_root() / folder)
    df = getattr(jobs, name)(spark, data_dir)
    got = rows_of(df)
    expected = duck_rows(duck(data_dir), sql)
    assert_same_rows(got, expected)
    if order:
        assert_same_order(got, expected, order)


@pytest.mark.parametrize("name", sorted(CASES))
def test_sf001(spark, name):
    sql, order = CASES[name]
    _check(spark, "sf0.01", name, sql, order)


@pytest.mark.parametrize("name", sorted(CASES) + sorted(LARGE))
def test_odd_tables(spark, name):
    sql, order = {**CASES, **LARGE}[name]
    _check(spark, "odd", name, sql, order)


def test_regional_pairs_small(spark):
    sql, order = LARGE["regional_estimate_pairs"]
    _check(spark, "sf0.001", "regional_estimate_pairs", sql, order)
