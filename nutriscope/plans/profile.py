"""Profiling, validation and repair of the indicator tables and raw extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriscope.functions.labels import level_band
from nutriscope.operators.aggregate import approx_percentiles, distribution_summary
from nutriscope.operators.pairs import broadcast_if_small
from nutriscope.operators.quality import (
    grain_duplicates as _grain_duplicates,
    in_range,
    missing_profile,
    trend_slopes,
    unusual_reasons,
    with_group_medians,
)
from nutriscope.operators.revisions import out_of_order, revision_counts as _revision_counts
from nutriscope.operators.validate import VALUE_RANGE, with_raw_cell
from nutriscope.plans.prepare import CUTS, rule_violations
from nutriscope.functions.codes import normalize_code
from nutriscope.sources import schemas

INDICATOR_COLUMNS = ["Country", "Region", "Year", "Gender", "age_group", "Mean_Estimate", "CI_Width"]


def stack_indicators(ob: DataFrame, mal: DataFrame) -> DataFrame:
    """Both indicator tables as one, with ``indicator`` naming the table and ``level``
    holding that table's own level column."""
    return ob.select(
        F.lit("obesity").alias("indicator"), *INDICATOR_COLUMNS, F.col("obesity_level").alias("level")
    ).unionByName(
        mal.select(
            F.lit("malnutrition").alias("indicator"), *INDICATOR_COLUMNS, F.col("malnutrition_level").alias("level")
        )
    )


def missing_value_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and NULL count of every column of every named table (one scan per table)."""
    frames = [missing_profile(df, name) for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _missing_sql() -> str:
    tables = {
        "obesity": schemas.OBESITY,
        "malnutrition": schemas.MALNUTRITION,
        "obesity_raw": schemas.RAW_EXTRACT,
        "malnutrition_raw": schemas.RAW_EXTRACT,
    }
    parts = [
        f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, "
        f'CAST(COUNT(*) - COUNT("{f.name}") AS BIGINT) AS missing FROM {t}'
        for t, schema in tables.items()
        for f in schema.fields
    ]
    return "\nUNION ALL\n".join(parts)


MISSING_VALUE_PROFILE_SQL = _missing_sql()


def flag_unusual_estimates(ob: DataFrame, mal: DataFrame, approximate: bool = False) -> DataFrame:
    """One row per stored row and broken rule: out_of_range, width_negative or iqr_outlier.

    Outliers are judged against the quartiles of the in-range estimates of the same
    indicator, Year and age_group; ``approximate`` takes them from quantile sketches.
    """
    stacked = stack_indicators(ob, mal).drop("level", "Region")
    flagged = unusual_reasons(stacked, ["indicator", "Year", "age_group"], approximate=approximate)
    return flagged.select(
        "indicator", "Country", "Year", "Gender", "age_group", "Mean_Estimate", "CI_Width", "reason"
    )


FLAG_UNUSUAL_ESTIMATES_SQL = """
WITH s AS (
  SELECT 'obesity' AS indicator, Country, Year, Gender, age_group, Mean_Estimate, CI_Width FROM obesity
  UNION ALL
  SELECT 'malnutrition', Country, Year, Gender, age_group, Mean_Estimate, CI_Width FROM malnutrition),
q AS (
  SELECT indicator, Year, age_group,
         quantile_cont(Mean_Estimate, 0.25) AS q1, quantile_cont(Mean_Estimate, 0.75) AS q3
  FROM s WHERE Mean_Estimate BETWEEN 0 AND 100 GROUP BY indicator, Year, age_group),
r AS (
  SELECT s.*, 'out_of_range' AS reason FROM s WHERE Mean_Estimate < 0 OR Mean_Estimate > 100
  UNION ALL
  SELECT s.*, 'width_negative' FROM s WHERE CI_Width < 0
  UNION ALL
  SELECT s.*, 'iqr_outlier' FROM s JOIN q
    ON s.indicator = q.indicator AND s.Year = q.Year AND s.age_group IS NOT DISTINCT FROM q.age_group
  WHERE s.Mean_Estimate BETWEEN 0 AND 100
    AND (s.Mean_Estimate < q1 - 1.5 * (q3 - q1) OR s.Mean_Estimate > q3 + 1.5 * (q3 - q1)))
SELECT * FROM r
"""


def repair_estimates(ob: DataFrame, indicator: str = "obesity") -> DataFrame:
    """Replace missing or impossible values with meaningful ones; one row per input row.

    - Region NULL becomes 'Unknown';
    - a NULL or out-of-range Mean_Estimate becomes the median of the in-range
      estimates of the same Year and age_group (NULL if none), and the level is
      recomputed from it;
    - a NULL or negative CI_Width becomes the median of the group's non-negative widths.

    Adds ``estimate_replaced`` and ``width_replaced`` so the caller can keep a record
    of what changed. Medians are one row per group, joined back on the group keys.
    """
    level = schemas.LEVEL_COLUMN[indicator]
    v, w = F.col("Mean_Estimate"), F.col("CI_Width")
    joined = with_group_medians(
        ob, ["Year", "age_group"], {"Mean_Estimate": in_range(v, VALUE_RANGE), "CI_Width": w >= 0}
    )
    bad_v = v.isNull() | ~in_range(v, VALUE_RANGE)
    bad_w = w.isNull() | (w < 0)
    repaired = joined.select(
        "Country",
        F.coalesce(F.col("Region"), F.lit("Unknown")).alias("Region"),
        "Year",
        "Gender",
        "age_group",
        F.when(bad_v, F.col("_median_Mean_Estimate")).otherwise(v).alias("Mean_Estimate"),
        F.when(bad_w, F.col("_median_CI_Width")).otherwise(w).alias("CI_Width"),
        F.col(level).alias("_stored_level"),
        bad_v.alias("estimate_replaced"),
        bad_w.alias("width_replaced"),
    )
    return repaired.withColumn(
        level,
        F.when(F.col("estimate_replaced"), level_band("Mean_Estimate", CUTS[indicator])).otherwise(
            F.col("_stored_level")
        ),
    ).select(*INDICATOR_COLUMNS, level, "estimate_replaced", "width_replaced")


REPAIR_OBESITY_ESTIMATES_SQL = """
WITH m AS (
  SELECT Year, age_group,
         quantile_cont(CASE WHEN Mean_Estimate BETWEEN 0 AND 100 THEN Mean_Estimate END, 0.5) AS me,
         quantile_cont(CASE WHEN CI_Width >= 0 THEN CI_Width END, 0.5) AS mw
  FROM obesity GROUP BY Year, age_group),
r AS (
  SELECT o.Country, COALESCE(o.Region, 'Unknown') AS Region, o.Year, o.Gender, o.age_group,
         CASE WHEN o.Mean_Estimate IS NULL OR o.Mean_Estimate < 0 OR o.Mean_Estimate > 100
              THEN m.me ELSE o.Mean_Estimate END AS Mean_Estimate,
         CASE WHEN o.CI_Width IS NULL OR o.CI_Width < 0 THEN m.mw ELSE o.CI_Width END AS CI_Width,
         o.obesity_level,
         (o.Mean_Estimate IS NULL OR o.Mean_Estimate < 0 OR o.Mean_Estimate > 100) AS replaced
  FROM obesity o LEFT JOIN m ON o.Year = m.Year AND o.age_group IS NOT DISTINCT FROM m.age_group)
SELECT Country, Region, Year, Gender, age_group, Mean_Estimate, CI_Width,
       CASE WHEN NOT replaced THEN obesity_level
            WHEN Mean_Estimate < 25 THEN 'Low' WHEN Mean_Estimate < 30 THEN 'Moderate'
            WHEN Mean_Estimate IS NOT NULL THEN 'High' END AS obesity_level
FROM r
"""


def compare_distributions(ob: DataFrame, mal: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per indicator and ``by`` group: n, mean, sample stddev, min, exact median and max
    of the non-NULL estimates (values as stored)."""
    stacked = stack_indicators(ob, mal)
    return distribution_summary(stacked, ["indicator", *by], "Mean_Estimate")


def compare_distributions_sql(by: Sequence[str]) -> str:
    keys = ", ".join(by)
    return f"""
WITH s AS (
  SELECT 'obesity' AS indicator, {keys}, Mean_Estimate FROM obesity
  UNION ALL
  SELECT 'malnutrition' AS indicator, {keys}, Mean_Estimate FROM malnutrition)
SELECT indicator, {keys}, CAST(COUNT(Mean_Estimate) AS BIGINT) AS n, AVG(Mean_Estimate) AS mean,
       STDDEV_SAMP(Mean_Estimate) AS stddev, MIN(Mean_Estimate) AS min,
       quantile_cont(Mean_Estimate, 0.5) AS median, MAX(Mean_Estimate) AS max
FROM s GROUP BY indicator, {keys}
"""


COMPARE_DISTRIBUTIONS_BY_YEAR_SQL = compare_distributions_sql(["Year"])
COMPARE_DISTRIBUTIONS_BY_REGION_SQL = compare_distributions_sql(["Region"])
COMPARE_DISTRIBUTIONS_BY_DEMOGRAPHIC_SQL = compare_distributions_sql(["Gender", "age_group"])


def approx_estimate_quantiles(ob: DataFrame, mal: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p25, p50 and p75 of the non-NULL estimates per indicator and year.

    Each is a stored value whose rank is within n / ``accuracy`` of the exact rank,
    from sketches of bounded size merged across tasks.
    """
    stacked = stack_indicators(ob, mal).where(F.col("Mean_Estimate").isNotNull())
    return approx_percentiles(
        stacked, ["indicator", "Year"], "Mean_Estimate", {"p25": 0.25, "p50": 0.5, "p75": 0.75}, accuracy
    )


def country_trend_slopes(ob: DataFrame, mal: DataFrame) -> DataFrame:
    """Per indicator and country: n, mean and least-squares slope per year of the estimate."""
    return trend_slopes(stack_indicators(ob, mal), ["indicator", "Country"], "Mean_Estimate", "Year")


COUNTRY_TREND_SLOPES_SQL = """
WITH s AS (
  SELECT 'obesity' AS indicator, Country, Year, Mean_Estimate FROM obesity
  UNION ALL
  SELECT 'malnutrition', Country, Year, Mean_Estimate FROM malnutrition)
SELECT indicator, Country, CAST(COUNT(*) AS BIGINT) AS n, AVG(Mean_Estimate) AS mean,
       REGR_SLOPE(Mean_Estimate, CAST(Year AS DOUBLE)) AS slope
FROM s WHERE Mean_Estimate IS NOT NULL GROUP BY indicator, Country
"""


def stored_level_mismatches(ob: DataFrame, mal: DataFrame) -> DataFrame:
    """Stored rows whose level label differs from the band of their estimate.

    Labels compare exactly and NULL equals only NULL.
    """
    frames = []
    for indicator, df in (("obesity", ob), ("malnutrition", mal)):
        level = schemas.LEVEL_COLUMN[indicator]
        frames.append(
            df.select(
                F.lit(indicator).alias("indicator"),
                "Country", "Year", "Gender", "age_group", "Mean_Estimate",
                F.col(level).alias("stored_level"),
                level_band("Mean_Estimate", CUTS[indicator]).alias("expected_level"),
            )
        )
    stacked = frames[0].unionByName(frames[1])
    return stacked.where(~F.col("stored_level").eqNullSafe(F.col("expected_level")))


STORED_LEVEL_MISMATCHES_SQL = """
WITH s AS (
  SELECT 'obesity' AS indicator, Country, Year, Gender, age_group, Mean_Estimate,
         obesity_level AS stored_level,
         CASE WHEN Mean_Estimate < 25 THEN 'Low' WHEN Mean_Estimate < 30 THEN 'Moderate'
              WHEN Mean_Estimate IS NOT NULL THEN 'High' END AS expected_level
  FROM obesity
  UNION ALL
  SELECT 'malnutrition', Country, Year, Gender, age_group, Mean_Estimate, malnutrition_level,
         CASE WHEN Mean_Estimate < 10 THEN 'Low' WHEN Mean_Estimate < 20 THEN 'Moderate'
              WHEN Mean_Estimate IS NOT NULL THEN 'High' END
  FROM malnutrition)
SELECT * FROM s WHERE stored_level IS DISTINCT FROM expected_level
"""


def grain_duplicates(ob: DataFrame, mal: DataFrame) -> DataFrame:
    """Keys (Country, Year, Gender, age_group) holding more than one row, per indicator,
    with their row count and number of distinct rows."""
    return _grain_duplicates(stack_indicators(ob, mal), ["indicator", *schemas.INDICATOR_KEY])


GRAIN_DUPLICATES_SQL = """
WITH s AS (
  SELECT 'obesity' AS indicator, Country, Region, Year, Gender, age_group, Mean_Estimate, CI_Width,
         obesity_level AS level FROM obesity
  UNION ALL
  SELECT 'malnutrition', Country, Region, Year, Gender, age_group, Mean_Estimate, CI_Width,
         malnutrition_level FROM malnutrition),
k AS (SELECT indicator, Country, Year, Gender, age_group, COUNT(*) AS row_count
      FROM s GROUP BY indicator, Country, Year, Gender, age_group HAVING COUNT(*) > 1),
d AS (SELECT DISTINCT * FROM s)
SELECT k.indicator, k.Country, k.Year, k.Gender, k.age_group, CAST(k.row_count AS BIGINT) AS row_count,
       CAST(COUNT(*) AS BIGINT) AS distinct_rows
FROM k JOIN d ON k.indicator = d.indicator AND k.Country = d.Country AND k.Year = d.Year
             AND k.Gender = d.Gender AND k.age_group = d.age_group
GROUP BY k.indicator, k.Country, k.Year, k.Gender, k.age_group, k.row_count
"""


def decode_location_codes(raws: Sequence[DataFrame], codes: DataFrame) -> DataFrame:
    """Every location code used in the raw extracts (trimmed, upper-cased), with its name
    or itself when unknown, and whether the lookup knew it."""
    used = None
    for raw in raws:
        part = raw.select(normalize_code("loc_code").alias("loc_code"))
        used = part if used is None else used.unionByName(part)
    used = used.where(F.col("loc_code").isNotNull()).distinct()
    lookup = broadcast_if_small(codes.select(F.col("code"), F.col("name")))
    joined = used.join(lookup, used["loc_code"] == lookup["code"], "left")
    return joined.select(
        "loc_code",
        F.coalesce(F.col("name"), F.col("loc_code")).alias("Country"),
        F.col("name").isNotNull().alias("in_lookup"),
    )


DECODE_LOCATION_CODES_SQL = """
WITH u AS (
  SELECT DISTINCT upper(trim(loc_code)) AS loc_code FROM (
    SELECT loc_code FROM obesity_raw UNION ALL SELECT loc_code FROM malnutrition_raw))
SELECT u.loc_code, COALESCE(c.name, u.loc_code) AS Country, c.name IS NOT NULL AS in_lookup
FROM u LEFT JOIN country_codes c ON u.loc_code = c.code
"""


def quarantine_raw_rows(raws: dict[str, DataFrame]) -> DataFrame:
    """Every rule each raw row breaks: one row per distinct (source, record_id, reason)."""
    frames = [rule_violations(df, name) for name, df in raws.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _quarantine_sql(t: str) -> str:
    return f"""
SELECT DISTINCT '{t}' AS source, record_id, reason FROM (
  SELECT record_id, 'sex_unknown' AS reason FROM {t}
    WHERE sex IS NULL OR lower(trim(sex)) NOT IN ('female', 'male', 'both sexes')
  UNION ALL SELECT record_id, 'age_unknown' FROM {t}
    WHERE replace(regexp_replace(age_code, '\\s+', '', 'g'), '–', '-') NOT IN ('18+', '5-19')
  UNION ALL SELECT record_id, 'period_invalid' FROM {t} WHERE period < 1900 OR period > 2100
  UNION ALL SELECT record_id, 'value_missing' FROM {t} WHERE value IS NULL
  UNION ALL SELECT record_id, 'value_out_of_range' FROM {t} WHERE value < 0 OR value > 100
  UNION ALL SELECT record_id, 'bounds_missing' FROM {t}
    WHERE value IS NOT NULL AND (low IS NULL OR high IS NULL)
  UNION ALL SELECT record_id, 'bounds_reversed' FROM {t} WHERE low > high)
"""


QUARANTINE_RAW_ROWS_SQL = _quarantine_sql("obesity_raw") + " UNION ALL " + _quarantine_sql("malnutrition_raw")


def _raw_cells(raws: dict[str, DataFrame]) -> DataFrame:
    frames = [
        with_raw_cell(df.select("record_id", "loc_code", "period", "sex", "age_code", "published_at", "loaded_at"), name)
        for name, df in raws.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def revision_counts(raws: dict[str, DataFrame]) -> DataFrame:
    """Per raw cell, valid or not: distinct revisions, first and last publication, last load."""
    counts = _revision_counts(_raw_cells(raws))
    return counts.select(
        "source",
        F.col("cell_code").alias("loc_code"),
        "period",
        F.col("cell_sex").alias("sex"),
        F.col("cell_age").alias("age_code"),
        "revisions",
        "first_published",
        "last_published",
        "last_loaded",
    )


def _cell_sql(t: str) -> str:
    return (
        f"SELECT '{t}' AS source, upper(trim(loc_code)) AS loc_code, period, lower(trim(sex)) AS sex, "
        f"replace(regexp_replace(age_code, '\\s+', '', 'g'), '–', '-') AS age_code, record_id, "
        f"published_at, loaded_at FROM {t}"
    )


_CELLS_SQL = f"({_cell_sql('obesity_raw')} UNION ALL {_cell_sql('malnutrition_raw')})"

REVISION_COUNTS_SQL = f"""
SELECT source, loc_code, period, sex, age_code, CAST(COUNT(DISTINCT record_id) AS BIGINT) AS revisions,
       MIN(published_at) AS first_published, MAX(published_at) AS last_published, MAX(loaded_at) AS last_loaded
FROM {_CELLS_SQL} GROUP BY source, loc_code, period, sex, age_code
"""


def out_of_order_revisions(raws: dict[str, DataFrame], bucket: str = "month") -> DataFrame:
    """Raw rows that arrived after a newer revision of the same cell had arrived."""
    return out_of_order(_raw_cells(raws), bucket)


OUT_OF_ORDER_REVISIONS_SQL = f"""
WITH c AS {_CELLS_SQL}
SELECT DISTINCT r.source, r.record_id, r.published_at, r.loaded_at
FROM c r
WHERE EXISTS (
  SELECT 1 FROM c s
  WHERE s.source = r.source AND s.loc_code = r.loc_code AND s.period = r.period
    AND s.sex IS NOT DISTINCT FROM r.sex AND s.age_code = r.age_code
    AND s.published_at > r.published_at AND s.loaded_at < r.loaded_at)
"""
