"""Run named analyses, singly or by group, and write each result with its column names.

Groups: ``obesity`` (10 analyses), ``malnutrition`` (10), ``combined`` (5) and
``trends`` (8). Every analysis is written from the executors to its own folder
under one report folder; the driver only receives the manifest (one short row per
analysis).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from nutriscope.plans import combined, malnutrition, obesity, trends
from nutriscope.sources import files

Analysis = Callable[[DataFrame, DataFrame], DataFrame]

# Each analysis: its group and how it is computed from (obesity, malnutrition).
ANALYSES: dict[str, tuple[str, Analysis]] = {
    "top_obesity_regions": ("obesity", lambda ob, mal: obesity.top_obesity_regions(ob)),
    "top_obesity_countries": ("obesity", lambda ob, mal: obesity.top_obesity_countries(ob)),
    "country_obesity_trend": ("obesity", lambda ob, mal: obesity.country_obesity_trend(ob)),
    "obesity_by_gender": ("obesity", lambda ob, mal: obesity.obesity_by_gender(ob)),
    "countries_by_obesity_level": ("obesity", lambda ob, mal: obesity.countries_by_obesity_level(ob)),
    "ci_reliability_extremes": ("obesity", lambda ob, mal: obesity.ci_reliability_extremes(ob)),
    "obesity_by_age_group": ("obesity", lambda ob, mal: obesity.obesity_by_age_group(ob)),
    "consistently_low_obesity": ("obesity", lambda ob, mal: obesity.consistently_low_obesity(ob)),
    "female_male_obesity_gap": ("obesity", lambda ob, mal: obesity.female_male_obesity_gap(ob)),
    "global_yearly_obesity": ("obesity", lambda ob, mal: obesity.global_yearly_obesity(ob)),
    "malnutrition_by_age_group": ("malnutrition", lambda ob, mal: malnutrition.malnutrition_by_age_group(mal)),
    "top_malnutrition_countries": ("malnutrition", lambda ob, mal: malnutrition.top_malnutrition_countries(mal)),
    "region_malnutrition_trend": ("malnutrition", lambda ob, mal: malnutrition.region_malnutrition_trend(mal)),
    "malnutrition_by_gender": ("malnutrition", lambda ob, mal: malnutrition.malnutrition_by_gender(mal)),
    "malnutrition_width_by_level": ("malnutrition", lambda ob, mal: malnutrition.malnutrition_width_by_level(mal)),
    "selected_countries_malnutrition": (
        "malnutrition",
        lambda ob, mal: malnutrition.selected_countries_malnutrition(mal),
    ),
    "low_malnutrition_regions": ("malnutrition", lambda ob, mal: malnutrition.low_malnutrition_regions(mal)),
    "malnutrition_country_spread": ("malnutrition", lambda ob, mal: malnutrition.malnutrition_country_spread(mal)),
    "yearly_malnutrition_extremes": ("malnutrition", lambda ob, mal: malnutrition.yearly_malnutrition_extremes(mal)),
    "wide_malnutrition_intervals": ("malnutrition", lambda ob, mal: malnutrition.wide_malnutrition_intervals(mal)),
    "obesity_malnutrition_levels": ("combined", combined.obesity_malnutrition_levels),
    "gender_severity_scores": ("combined", combined.gender_severity_scores),
    # Written as produced: order within files is not kept anyway, and sorting the
    # quadratic pairing before the write would compute it twice.
    "regional_estimate_pairs": (
        "combined",
        lambda ob, mal: combined.regional_estimate_pairs(ob, mal, ordered=False),
    ),
    "diverging_countries": ("combined", combined.diverging_countries),
    "age_group_trends": ("combined", combined.age_group_trends),
    "double_burden_countries": ("trends", trends.double_burden_countries),
    "yearly_change_by_country": ("trends", trends.yearly_change_by_country),
    "gender_gap_by_region_year": ("trends", trends.gender_gap_by_region_year),
    "region_year_rollup": ("trends", trends.region_year_rollup),
    "level_transitions": ("trends", trends.level_transitions),
    "reliability_trend": ("trends", trends.reliability_trend),
    "adult_child_ratio": ("trends", trends.adult_child_ratio),
    "region_rank_changes": ("trends", trends.region_rank_changes),
}

GROUPS = ("obesity", "malnutrition", "combined", "trends")

MANIFEST = StructType(
    [
        StructField("analysis", StringType()),
        StructField("group", StringType()),
        StructField("path", StringType()),
        StructField("columns", StringType()),
        StructField("rows", LongType()),
    ]
)


def resolve(selection: Iterable[str]) -> list[str]:
    """Analysis names of a selection of analysis names and group names, in catalogue order."""
    wanted = set()
    for item in selection:
        if item in GROUPS:
            wanted.update(n for n, (g, _) in ANALYSES.items() if g == item)
        elif item in ANALYSES:
            wanted.add(item)
        else:
            raise KeyError(f"unknown analysis or group {item!r}")
    return [n for n in ANALYSES if n in wanted]


def run_report(
    spark: SparkSession,
    ob: DataFrame,
    mal: DataFrame,
    selection: Iterable[str],
    out_dir: str,
    fmt: str = "parquet",
    concurrency: int = 4,
) -> DataFrame:
    """Compute and write each selected analysis to ``out_dir/<analysis>``; return the manifest.

    ``out_dir`` must not exist yet. CSV output carries a header line with the
    column names; Parquet carries them in its schema. The row count of each
    result is read back from the written files. Up to ``concurrency`` analyses
    are submitted at once (Spark runs jobs from several threads side by side), so
    small analyses do not leave the cluster idle; the manifest keeps catalogue
    order.
    """

    def write_one(name: str) -> tuple:
        group, fn = ANALYSES[name]
        result = fn(ob, mal)
        path = files.write_result(result, f"{out_dir.rstrip('/')}/{name}", fmt)
        count = files.read_extract(spark, path, result.schema, fmt).count()
        return (name, group, path, ",".join(result.columns), count)

    names = resolve(selection)
    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        rows = list(pool.map(write_one, names))
    return spark.createDataFrame(rows, MANIFEST)
