"""Physical plans: filters and column pruning reach the scan, no Python in the plan,
no cartesian products, top-k without a full sort, partition pruning on prepared tables."""

from __future__ import annotations

import contextlib
import io
import uuid

import pytest
from pyspark.sql import functions as F

from support import data_root
from nutriscope import jobs
from nutriscope.plans import prepare
from nutriscope.sources import files

ANALYSES = [
    "top_obesity_regions", "top_obesity_countries", "country_obesity_trend", "obesity_by_gender",
    "countries_by_obesity_level", "ci_reliability_extremes", "obesity_by_age_group",
    "consistently_low_obesity", "female_male_obesity_gap", "global_yearly_obesity",
    "malnutrition_by_age_group", "top_malnutrition_countries", "region_malnutrition_trend",
    "malnutrition_by_gender", "malnutrition_width_by_level", "selected_countries_malnutrition",
    "low_malnutrition_regions", "malnutrition_country_spread", "yearly_malnutrition_extremes",
    "wide_malnutrition_intervals", "obesity_malnutrition_levels", "gender_severity_scores",
    "diverging_countries", "age_group_trends", "level_comparison_long", "severity_stacked_segments",
    "age_trend_hierarchy", "width_level_matrix", "level_age_heatmap", "flagged_width_by_country",
    "flag_unusual_estimates", "repair_obesity_estimates", "revision_counts", "out_of_order_revisions",
    "decode_location_codes", "quarantine_raw_rows", "grain_duplicates", "compare_distributions_by_region",
]


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def sf(spark):
    return str(data_root() / "sf0.01")


@pytest.mark.parametrize("name", ANALYSES)
def test_no_python_and_no_cartesian_product(spark, sf, name):
    text = plan(getattr(jobs, name)(spark, sf))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plans {bad}"


def test_year_filter_and_columns_reach_the_scan(spark, sf):
    text = plan(jobs.top_obesity_regions(spark, sf))
    assert "EqualTo(Year,2022)" in text
    assert "ReadSchema: struct<Region:string,Year:int,Mean_Estimate:double>" in text
    assert "TakeOrderedAndProject" in text


def test_period_bounds_reach_both_scans(spark, sf):
    text = plan(jobs.diverging_countries(spark, sf))
    assert text.count("In(Year, [1990,2022])") == 2


def test_severity_scores_join_reduced_sides(spark, sf):
    text = plan(jobs.gender_severity_scores(spark, sf))
    join = text.index("Join")
    assert text.count("HashAggregate") >= 4
    assert join > 0


def test_prepared_table_prunes_year_partitions(spark, sf, scratch):
    base = str(scratch / f"prepared-{uuid.uuid4().hex[:8]}")
    table = prepare.write_prepared(
        spark,
        files.read_raw(spark, sf, "obesity_raw"),
        files.read_codes(spark, sf),
        "obesity",
        f"{base}/table",
        f"{base}/quarantine",
    )
    text = plan(table.where(F.col("Year") == 2022).select("Country", "Mean_Estimate"))
    assert "PartitionFilters: [isnotnull(Year" in text and "(Year" in text and "= 2022)" in text
