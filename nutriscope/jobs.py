"""Job entry points: each takes a SparkSession and a data folder and returns a DataFrame.

A data folder holds the tables as ``<table>.parquet`` (see ``sources.files``).
Jobs that must persist their result (prepared tables, merges, quarantines, large
pairings, reports) write under ``output_dir`` when given, else under the
session's warehouse folder, in a sub-folder per job and input folder, and return
the committed result read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nutriscope.plans import (
    combined,
    estimates,
    history,
    malnutrition,
    obesity,
    outlook,
    people,
    prepare,
    profile,
    report,
    series,
    trends,
)
from nutriscope.sources import files, jdbc, schemas, versioned


def _ob(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.read_indicator(spark, data_dir, "obesity")


def _mal(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.read_indicator(spark, data_dir, "malnutrition")


def _raws(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: files.read_raw(spark, data_dir, t) for t in ("obesity_raw", "malnutrition_raw")}


def job_dir(spark: SparkSession, job: str, data_dir: str, output_dir: str | None = None) -> str:
    """Output folder of ``job`` for the input ``data_dir``."""
    root = (output_dir or files.output_root(spark)).rstrip("/")
    return f"{root}/{job}/{files.source_tag(data_dir)}"


# Obesity analyses


def top_obesity_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return obesity.top_obesity_regions(_ob(spark, data_dir))


def top_obesity_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return obesity.top_obesity_countries(_ob(spark, data_dir))


def country_obesity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return obesity.country_obesity_trend(_ob(spark, data_dir))


def obesity_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return obesity.obesity_by_gender(_ob(spark, data_dir))


def countries_by_obesity_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return obesity.countries_by_obesity_level(_ob(spark, data_dir))


def approx_countries_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return obesity.approx_countries_by_level(_ob(spark, data_dir))


def level_age_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return obesity.level_age_heatmap(_ob(spark, data_dir))


def ci_reliability_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return obesity.ci_reliability_extremes(_ob(spark, data_dir))


def obesity_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return obesity.obesity_by_age_group(_ob(spark, data_dir))


def consistently_low_obesity(spark: SparkSession, data_dir: str) -> DataFrame:
    return obesity.consistently_low_obesity(_ob(spark, data_dir))


def combined_rank_all_country_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return obesity.combined_rank_all_country_years(_ob(spark, data_dir))


def female_male_obesity_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return obesity.female_male_obesity_gap(_ob(spark, data_dir))


def gender_gap_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return obesity.gender_gap_labels(_ob(spark, data_dir))


def global_yearly_obesity(spark: SparkSession, data_dir: str) -> DataFrame:
    return obesity.global_yearly_obesity(_ob(spark, data_dir))


# Malnutrition analyses


def malnutrition_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return malnutrition.malnutrition_by_age_group(_mal(spark, data_dir))


def top_malnutrition_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return malnutrition.top_malnutrition_countries(_mal(spark, data_dir))


def region_malnutrition_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return malnutrition.region_malnutrition_trend(_mal(spark, data_dir))


def malnutrition_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return malnutrition.malnutrition_by_gender(_mal(spark, data_dir))


def malnutrition_width_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return malnutrition.malnutrition_width_by_level(_mal(spark, data_dir))


def width_level_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return malnutrition.width_level_matrix(_mal(spark, data_dir))


def selected_countries_malnutrition(spark: SparkSession, data_dir: str) -> DataFrame:
    return malnutrition.selected_countries_malnutrition(_mal(spark, data_dir))


def selected_countries_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return malnutrition.selected_countries_matrix(_mal(spark, data_dir))


def low_malnutrition_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return malnutrition.low_malnutrition_regions(_mal(spark, data_dir))


def malnutrition_country_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return malnutrition.malnutrition_country_spread(_mal(spark, data_dir))


def yearly_malnutrition_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return malnutrition.yearly_malnutrition_extremes(_mal(spark, data_dir))


def wide_malnutrition_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return malnutrition.wide_malnutrition_intervals(_mal(spark, data_dir))


def flagged_width_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return malnutrition.flagged_width_by_country(_mal(spark, data_dir))


def malnutrition_increase_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return malnutrition.malnutrition_increase_by_country(_mal(spark, data_dir))


# Analyses of both indicators


def obesity_malnutrition_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return combined.obesity_malnutrition_levels(_ob(spark, data_dir), _mal(spark, data_dir))


def level_comparison_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return combined.level_comparison_long(_ob(spark, data_dir), _mal(spark, data_dir))


def gender_severity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return combined.gender_severity_scores(_ob(spark, data_dir), _mal(spark, data_dir))


def severity_stacked_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return combined.severity_stacked_segments(_ob(spark, data_dir), _mal(spark, data_dir))


def regional_estimate_pairs(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes the (quadratic) pairing from the executors and returns it read back, in order.

    The pairs are written as they are produced, one region after the other, so that
    a file holds pairs of one region only. The result reads the files in the same
    order: the pairs are made once, and never moved or sorted.
    """
    pairs = combined.regional_estimate_pairs(_ob(spark, data_dir), _mal(spark, data_dir))
    path = versioned.commit(pairs, job_dir(spark, "regional_estimate_pairs", data_dir, output_dir))
    return combined.order_pairs(spark.read.schema(pairs.schema).parquet(path), combined.PAIR_REGIONS)


def diverging_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return combined.diverging_countries(_ob(spark, data_dir), _mal(spark, data_dir))


def diverging_countries_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return combined.diverging_countries_by_time(_ob(spark, data_dir), _mal(spark, data_dir))


def age_group_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return combined.age_group_trends(_ob(spark, data_dir), _mal(spark, data_dir))


def age_trend_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    return combined.age_trend_hierarchy(_ob(spark, data_dir), _mal(spark, data_dir))


# Preparation, merges and quarantine


def _prepare(spark: SparkSession, data_dir: str, indicator: str, output_dir: str | None) -> DataFrame:
    raw = files.read_raw(spark, data_dir, f"{indicator}_raw")
    codes = files.read_codes(spark, data_dir)
    base = job_dir(spark, f"prepare_{indicator}", data_dir, output_dir)
    return prepare.write_prepared(spark, raw, codes, indicator, f"{base}/table", f"{base}/quarantine")


def prepare_obesity(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Prepare ``obesity_raw`` into the obesity table: commits the invalid rows with their
    reasons and the prepared table (partitioned by Year) as new versions, and returns
    the committed table."""
    return _prepare(spark, data_dir, "obesity", output_dir)


def prepare_malnutrition(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Prepare ``malnutrition_raw`` into the malnutrition table, as ``prepare_obesity`` does."""
    return _prepare(spark, data_dir, "malnutrition", output_dir)


def _upsert(spark: SparkSession, data_dir: str, indicator: str, output_dir: str | None) -> DataFrame:
    base = job_dir(spark, f"upsert_{indicator}", data_dir, output_dir)
    table = f"{base}/table"
    if not versioned.exists(spark, table):
        versioned.register(spark, table, files.table_path(data_dir, indicator))
    raw = files.read_raw(spark, data_dir, f"{indicator}_raw")
    codes = files.read_codes(spark, data_dir)
    return prepare.merge_extract(spark, table, raw, codes, indicator, f"{base}/quarantine")


def upsert_obesity_revisions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge the prepared ``obesity_raw`` extract into the stored obesity table.

    The first run registers the data folder's table as the stored version (no copy);
    each run commits the merged table as a new version and returns it. Running it
    again with the same extract gives the same table.
    """
    return _upsert(spark, data_dir, "obesity", output_dir)


def upsert_malnutrition_revisions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge the prepared ``malnutrition_raw`` extract into the stored malnutrition table."""
    return _upsert(spark, data_dir, "malnutrition", output_dir)


def quarantine_raw_rows(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes every rule-breaking raw row with all its columns and reasons; returns the
    distinct (source, record_id, reason) list."""
    raws = _raws(spark, data_dir)
    detail = None
    for name, raw in raws.items():
        part = prepare.quarantine_rows(raw, name, prepare.VALIDITY_RULES + prepare.VALUE_RULES)
        detail = part if detail is None else detail.unionByName(part)
    versioned.commit(detail, job_dir(spark, "quarantine_raw_rows", data_dir, output_dir))
    return profile.quarantine_raw_rows(raws)


def decode_location_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.decode_location_codes(list(_raws(spark, data_dir).values()), files.read_codes(spark, data_dir))


# Profiling and repair


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = {"obesity": _ob(spark, data_dir), "malnutrition": _mal(spark, data_dir), **_raws(spark, data_dir)}
    return profile.missing_value_profile(tables)


def flag_unusual_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.flag_unusual_estimates(_ob(spark, data_dir), _mal(spark, data_dir))


def approx_unusual_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.flag_unusual_estimates(_ob(spark, data_dir), _mal(spark, data_dir), approximate=True)


def repair_obesity_estimates(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes the repaired table with its replacement flags (the record of what changed)
    and returns the repaired rows."""
    repaired = profile.repair_estimates(_ob(spark, data_dir), "obesity")
    path = versioned.commit(repaired, job_dir(spark, "repair_obesity_estimates", data_dir, output_dir),
                            partition_by=("Year",))
    cols = [f.name for f in schemas.OBESITY.fields]
    return spark.read.schema(repaired.schema).parquet(path).select(*cols)


def compare_distributions_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.compare_distributions(_ob(spark, data_dir), _mal(spark, data_dir), ["Year"])


def compare_distributions_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.compare_distributions(_ob(spark, data_dir), _mal(spark, data_dir), ["Region"])


def compare_distributions_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.compare_distributions(_ob(spark, data_dir), _mal(spark, data_dir), ["Gender", "age_group"])


def approx_estimate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_estimate_quantiles(_ob(spark, data_dir), _mal(spark, data_dir))


def country_trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.country_trend_slopes(_ob(spark, data_dir), _mal(spark, data_dir))


def stored_level_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.stored_level_mismatches(_ob(spark, data_dir), _mal(spark, data_dir))


def grain_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.grain_duplicates(_ob(spark, data_dir), _mal(spark, data_dir))


def revision_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.revision_counts(_raws(spark, data_dir))


def out_of_order_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.out_of_order_revisions(_raws(spark, data_dir))


# Report and export


def analysis_report(
    spark: SparkSession,
    data_dir: str,
    selection: tuple[str, ...] = report.GROUPS,
    output_dir: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Run the selected analyses (names or groups; all groups by default), write each
    result under a new report folder and return the manifest."""
    out = f"{job_dir(spark, 'analysis_report', data_dir, output_dir)}/{versioned.new_version()}"
    return report.run_report(spark, _ob(spark, data_dir), _mal(spark, data_dir), selection, out, fmt)


def export_indicator_tables(
    spark: SparkSession,
    url: str,
    target: str,
    tables: dict[str, str] | None = None,
    properties: dict[str, str] | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Copy the obesity and malnutrition tables out of a relational database into
    Parquet folders partitioned by Year, and return both as one stacked DataFrame
    (``indicator`` names the table, ``level`` holds its own level column).

    ``tables`` maps each indicator to its table name in the database. Each table is
    read in ``num_partitions`` parallel Year ranges with an explicit schema and
    committed as a new version of ``target/<indicator>``; row counts and schemas
    pass unchanged, and a copy becomes current only after its row count was found
    equal to the database's own count.
    """
    names = tables or {"obesity": "obesity", "malnutrition": "malnutrition"}
    frames = []
    for indicator, table in names.items():
        schema = schemas.indicator_schema(schemas.LEVEL_COLUMN[indicator])
        df = jdbc.read_table(spark, url, table, schema, "Year", num_partitions, properties)
        expected = jdbc.row_count(spark, url, table, properties)

        def same_count(path: str, table: str = table, schema: StructType = schema, expected: int = expected) -> None:
            copied = spark.read.schema(schema).parquet(path).count()
            if copied != expected:
                raise RuntimeError(f"{table}: {copied} rows written, the database holds {expected}")

        path = versioned.commit(df, f"{target.rstrip('/')}/{indicator}", partition_by=("Year",), check=same_count)
        written = spark.read.schema(schema).parquet(path)
        frames.append(
            written.select(
                F.lit(indicator).alias("indicator"),
                *[c for c in schema.fieldNames() if c != schemas.LEVEL_COLUMN[indicator]],
                F.col(schemas.LEVEL_COLUMN[indicator]).alias("level"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Trends and disparities


def double_burden_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.double_burden_countries(_ob(spark, data_dir), _mal(spark, data_dir))


def yearly_change_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.yearly_change_by_country(_ob(spark, data_dir), _mal(spark, data_dir))


def gender_gap_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.gender_gap_by_region_year(_ob(spark, data_dir), _mal(spark, data_dir))


def region_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.region_year_rollup(_ob(spark, data_dir), _mal(spark, data_dir))


def level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.level_transitions(_ob(spark, data_dir), _mal(spark, data_dir))


def reliability_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.reliability_trend(_ob(spark, data_dir), _mal(spark, data_dir))


def adult_child_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.adult_child_ratio(_ob(spark, data_dir), _mal(spark, data_dir))


def region_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.region_rank_changes(_ob(spark, data_dir), _mal(spark, data_dir))


def country_rank_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.country_rank_volatility(_ob(spark, data_dir), _mal(spark, data_dir))


def regional_means_by_time(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes the countries' means in long form, and returns the regions' means of them."""
    long = combined.endpoint_means_long(_ob(spark, data_dir), _mal(spark, data_dir))
    path = versioned.commit(long, job_dir(spark, "regional_means_by_time", data_dir, output_dir))
    return combined.regional_means_by_time(spark.read.schema(long.schema).parquet(path))


def certain_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlook.certain_changes(_ob(spark, data_dir), _mal(spark, data_dir))


def country_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlook.country_profile_clusters(_ob(spark, data_dir), _mal(spark, data_dir))


def forecast_country_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlook.forecast_country_estimates(_ob(spark, data_dir), _mal(spark, data_dir))


# People affected and yearly series, from the published extracts


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    raws = {name: files.read_raw(spark, data_dir, f"{name}_raw") for name in ("obesity", "malnutrition")}
    return prepare.published_cells(raws, files.read_codes(spark, data_dir))


def affected_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return people.affected_people(
        _cells(spark, data_dir), files.read_regions(spark, data_dir), files.read_population(spark, data_dir)
    )


def yearly_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    return people.yearly_inequality(
        _cells(spark, data_dir), files.read_regions(spark, data_dir), files.read_population(spark, data_dir)
    )


def affected_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return people.affected_change_drivers(
        series.complete_yearly_series(_cells(spark, data_dir)),
        files.read_regions(spark, data_dir),
        files.read_population(spark, data_dir),
    )


def complete_yearly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.complete_yearly_series(_cells(spark, data_dir))


def estimate_missing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.estimate_missing_groups(_cells(spark, data_dir))


def trend_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.trend_breaks(_cells(spark, data_dir))


# Changes that published extracts make


def preview_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What merging the published extracts would change in the stored tables, which stay as they are."""
    codes = files.read_codes(spark, data_dir)
    frames = []
    for indicator, stored in (("obesity", _ob(spark, data_dir)), ("malnutrition", _mal(spark, data_dir))):
        raw = files.read_raw(spark, data_dir, f"{indicator}_raw")
        frames.append(history.preview_merge(stored, prepare.prepare_indicator(raw, codes, indicator), indicator))
    return frames[0].unionByName(frames[1])


def estimate_history(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes the history of every estimate, and the invalid rows with their reasons; returns the history.

    A task makes versions of one indicator only. They are written where they are made, so each file
    holds one indicator, and reading one skips the files of the other.
    """
    base = job_dir(spark, "estimate_history", data_dir, output_dir)
    codes = files.read_codes(spark, data_dir)
    invalid, versions = None, None
    for indicator in ("obesity", "malnutrition"):
        raw = files.read_raw(spark, data_dir, f"{indicator}_raw")
        bad = prepare.quarantine_rows(raw, f"{indicator}_raw")
        known = history.estimate_history(raw, codes, indicator)
        invalid = bad if invalid is None else invalid.unionByName(bad)
        versions = known if versions is None else versions.unionByName(known)
    versioned.commit(invalid, f"{base}/quarantine")
    path = versioned.commit(versions, f"{base}/table")
    return spark.read.schema(versions.schema).parquet(path)
