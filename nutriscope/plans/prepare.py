"""Preparation of raw estimate extracts into indicator tables, and merges of new extracts.

Steps, all on executors:

1. validate each raw row; rows that cannot be placed in a cell go to quarantine
   with every rule they break;
2. per cell (code, period, Gender, age_group) keep the valid row with the latest
   published_at, ties by the larger record_id (map-side combined, see
   ``operators.aggregate.latest_by``); re-delivered rows collapse;
3. decode the location code through the lookup (unknown codes stay as they are);
4. derive Region, Year, Mean_Estimate (in range 0-100, else NULL), CI_Width
   (|high - low|) and the level band.

Prepared tables are stored with two revision columns, published_at and
record_id, so later extracts and stream batches can be merged into them.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriscope.functions.codes import strip_space
from nutriscope.functions.labels import MALNUTRITION_CUTS, OBESITY_CUTS, level_band
from nutriscope.operators.aggregate import latest_by
from nutriscope.operators.pairs import broadcast_if_small
from nutriscope.operators.validate import (
    PERIOD_RANGE,
    VALIDITY_RULES,
    VALUE_RANGE,
    VALUE_RULES,
    breaks_any,
    rule_reasons,
    with_cell,
)
from nutriscope.sources import schemas, versioned

CUTS = {"obesity": OBESITY_CUTS, "malnutrition": MALNUTRITION_CUTS}
CELL = ("code", "period", "Gender", "age_group")
REVISION = ("published_at", "record_id")
STORED_CELL = ("code", "Year", "Gender", "age_group")
PAYLOAD = ("parent_loc", "value", "low", "high")


def indicator_columns(indicator: str) -> list[str]:
    return [f.name for f in schemas.indicator_schema(schemas.LEVEL_COLUMN[indicator]).fields]


def stack_extracts(extracts: dict[str, DataFrame], column: str = "age_code") -> DataFrame:
    """One raw extract from several delivered one per group: each is tagged with its
    group code in ``column`` (for example '18+' and '5-19' for age) and all are stacked.

    Extracts that already carry the column keep their own values.
    """
    frames = []
    for code, df in extracts.items():
        tagged = df if column in df.columns else df.withColumn(column, F.lit(code))
        frames.append(tagged.select(*schemas.RAW_EXTRACT.fieldNames()))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def quarantine_rows(raw: DataFrame, source: str, rules: tuple[str, ...] = VALIDITY_RULES) -> DataFrame:
    """Raw rows breaking any of ``rules``: all raw columns, ``source`` and one row per ``reason``.

    Rows are first kept by a plain boolean test; only those expand into reasons.
    """
    return (
        raw.where(breaks_any(rules))
        .withColumn("source", F.lit(source))
        .withColumn("reason", F.explode(rule_reasons(rules)))
        .where(F.col("reason").isNotNull())
    )


def rule_violations(raw: DataFrame, source: str) -> DataFrame:
    """One row per distinct (source, record_id, reason) over all validity and value rules.

    Re-delivered rows repeat their record_id and appear once.
    """
    rows = quarantine_rows(raw, source, VALIDITY_RULES + VALUE_RULES)
    return rows.select("source", "record_id", "reason").distinct()


def latest_revisions(raw: DataFrame) -> DataFrame:
    """Valid raw rows reduced to the latest revision per cell (with its revision columns).

    A row is valid exactly when its Gender and age_group are recognised and its
    period is plausible, so the cell columns double as the validity test.
    """
    period = F.col("period")
    cells = with_cell(raw).where(
        F.col("Gender").isNotNull()
        & F.col("age_group").isNotNull()
        & period.between(PERIOD_RANGE[0], PERIOD_RANGE[1])
    )
    return latest_by(cells, CELL, REVISION, PAYLOAD)


def derive(
    latest: DataFrame, codes: DataFrame, indicator: str, keep_revision: bool = False, also: tuple[str, ...] = ()
) -> DataFrame:
    """Prepared rows from revisions of cells: decode, rename and derive.

    ``codes`` (code, name) is broadcast when its row count is within bound,
    otherwise joined by shuffle. Columns in ``also`` are kept as they are.
    """
    level = schemas.LEVEL_COLUMN[indicator]
    lookup = broadcast_if_small(codes.select(F.col("code").alias("_code"), F.col("name").alias("_name")))
    decoded = latest.join(lookup, F.col("code") == F.col("_code"), "left")
    value = F.col("value")
    estimate = F.when((value >= VALUE_RANGE[0]) & (value <= VALUE_RANGE[1]), value)
    out = decoded.select(
        F.coalesce(F.col("_name"), F.col("code")).alias("Country"),
        strip_space("parent_loc").alias("Region"),
        F.col("period").cast("int").alias("Year"),
        F.col("Gender"),
        F.col("age_group"),
        estimate.alias("Mean_Estimate"),
        F.abs(F.col("high") - F.col("low")).alias("CI_Width"),
        "code",
        *REVISION,
        *also,
    ).withColumn(level, level_band("Mean_Estimate", CUTS[indicator]))
    cols = indicator_columns(indicator) + (["code", *REVISION] if keep_revision else [])
    return out.select(*cols, *also)


def prepare_indicator(raw: DataFrame, codes: DataFrame, indicator: str, keep_revision: bool = False) -> DataFrame:
    """The prepared indicator table of a raw extract (one row per cell)."""
    return derive(latest_revisions(raw), codes, indicator, keep_revision)


def published_cells(raws: dict[str, DataFrame], codes: DataFrame) -> DataFrame:
    """The prepared rows of several raw extracts (by indicator) as one table.

    Adds ``indicator`` and the cell's location ``code``; ``level`` is the indicator's own level.
    """
    lookup = broadcast_if_small(codes.select("code", "name"))
    out = None
    for indicator, raw in raws.items():
        rows = prepare_indicator(raw, lookup, indicator, keep_revision=True).select(
            F.lit(indicator).alias("indicator"),
            "code",
            *(c for c in indicator_columns(indicator) if c != schemas.LEVEL_COLUMN[indicator]),
            F.col(schemas.LEVEL_COLUMN[indicator]).alias("level"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def stored_schema(indicator: str):
    """Schema of a stored prepared table: the indicator columns, the code and the revision columns."""
    base = schemas.indicator_schema(schemas.LEVEL_COLUMN[indicator])
    return schemas.StructType(list(base.fields) + list(schemas.REVISION_FIELDS.fields))


def write_prepared(
    spark: SparkSession,
    raw: DataFrame,
    codes: DataFrame,
    indicator: str,
    table: str,
    quarantine: str,
) -> DataFrame:
    """Prepare ``raw`` and commit it as the new version of ``table``, partitioned by Year.

    Invalid rows are committed to ``quarantine`` first. The previous version of the
    table stays current until the new one is completely written. Returns the
    committed table (indicator columns only).
    """
    source = f"{indicator}_raw"
    prepared = prepare_indicator(raw, codes, indicator, keep_revision=True)
    _commit_together(
        lambda: versioned.commit(quarantine_rows(raw, source), quarantine),
        lambda: versioned.commit(prepared, table, partition_by=("Year",)),
    )
    return read_prepared(spark, table, indicator)


def _commit_together(*commits: Callable[[], object]) -> None:
    """Run independent commits as concurrent jobs.

    Each commit is atomic on its own; the call returns once all have succeeded and
    raises the first failure otherwise.
    """
    with ThreadPoolExecutor(max_workers=len(commits)) as pool:
        futures = [pool.submit(commit) for commit in commits]
        for future in futures:
            future.result()


def read_prepared(spark: SparkSession, table: str, indicator: str) -> DataFrame:
    """Current prepared table: the latest base merged with later incremental deltas.

    Deltas (from streaming batches) hold candidate rows per cell; the merge keeps
    the latest revision per cell, so re-applied batches change nothing. The log is read
    once, so a compaction that ends meanwhile does not mix two states.
    """
    state = versioned.current_state(spark, table)
    if not state.folders and not state.deltas:
        raise FileNotFoundError(f"table {table} has no committed version")
    rows = versioned.read_state(spark, state, stored_schema(indicator))
    if state.deltas:
        rows = latest_stored(rows, indicator)
    return rows.select(*indicator_columns(indicator))


def latest_stored(rows: DataFrame, indicator: str) -> DataFrame:
    """The latest revision of each cell among stored rows, with the stored columns."""
    payload = [c for c in indicator_columns(indicator) if c not in STORED_CELL]
    return latest_by(rows, STORED_CELL, REVISION, payload)


def upsert(stored: DataFrame, prepared: DataFrame, indicator: str) -> DataFrame:
    """Stored rows whose (Country, Year, Gender, age_group) the prepared rows do not carry,
    plus every prepared row once.

    Keys compare exactly; stored rows with a NULL key part never match and stay.
    Rerunning with the same extract gives the same table.
    """
    cols = indicator_columns(indicator)
    key = list(schemas.INDICATOR_KEY)
    kept = stored.join(prepared.select(*key).distinct(), key, "left_anti")
    return kept.select(*cols).unionByName(prepared.select(*cols))


def merge_extract(
    spark: SparkSession,
    table: str,
    raw: DataFrame,
    codes: DataFrame,
    indicator: str,
    quarantine: str,
) -> DataFrame:
    """Prepare a new extract and merge it into the versioned stored ``table``.

    Only the years that the extract has are written again; the others keep their files. The
    merge is committed once it is fully written; until then, and if it fails, the stored version
    stays current.
    """
    schema = schemas.indicator_schema(schemas.LEVEL_COLUMN[indicator])
    stored = versioned.read_current(spark, table, schema)
    years = versioned.years_of(raw.where(F.col("period").between(*PERIOD_RANGE)).select(F.col("period").alias("Year")))
    merged = upsert(stored.where(F.col("Year").isin(years)), prepare_indicator(raw, codes, indicator), indicator)
    _commit_together(
        lambda: versioned.commit(quarantine_rows(raw, f"{indicator}_raw"), quarantine),
        lambda: versioned.commit_years(merged, table, years, versioned.years_of(stored)),
    )
    return versioned.read_current(spark, table, schema).select(*indicator_columns(indicator))


def prepare_sql(indicator: str, with_code: bool = False) -> str:
    """The prepared table of ``<indicator>_raw`` as DuckDB SQL, in direct window form."""
    level = schemas.LEVEL_COLUMN[indicator]
    low, high = CUTS[indicator]
    return f"""
WITH v AS (
  SELECT *, upper(trim(loc_code)) AS code,
         CASE lower(trim(sex)) WHEN 'female' THEN 'Female' WHEN 'male' THEN 'Male'
              WHEN 'both sexes' THEN 'Both' END AS Gender,
         CASE replace(regexp_replace(age_code, '\\s+', '', 'g'), '–', '-')
              WHEN '18+' THEN 'Adult' WHEN '5-19' THEN 'Child' END AS age_group
  FROM {indicator}_raw),
l AS (
  SELECT *, row_number() OVER (PARTITION BY code, period, Gender, age_group
                               ORDER BY published_at DESC, record_id DESC) AS rn
  FROM v WHERE Gender IS NOT NULL AND age_group IS NOT NULL AND period BETWEEN 1900 AND 2100)
SELECT {"l.code," if with_code else ""} COALESCE(c.name, l.code) AS Country, trim(l.parent_loc) AS Region, l.period AS Year,
       l.Gender, l.age_group,
       CASE WHEN l.value BETWEEN 0 AND 100 THEN l.value END AS Mean_Estimate,
       abs(l.high - l.low) AS CI_Width,
       CASE WHEN NOT (l.value BETWEEN 0 AND 100) OR l.value IS NULL THEN NULL
            WHEN l.value < {low} THEN 'Low' WHEN l.value < {high} THEN 'Moderate'
            ELSE 'High' END AS {level}
FROM l LEFT JOIN country_codes c ON l.code = c.code
WHERE l.rn = 1
"""


def upsert_sql(indicator: str) -> str:
    """The stored ``indicator`` table after merging its prepared raw extract, as DuckDB SQL."""
    return f"""
WITH p AS ({prepare_sql(indicator)})
SELECT * FROM {indicator} o
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.Country = o.Country AND p.Year = o.Year
                  AND p.Gender = o.Gender AND p.age_group = o.age_group)
UNION ALL
SELECT * FROM p
"""


PREPARE_OBESITY_SQL = prepare_sql("obesity")
PREPARE_MALNUTRITION_SQL = prepare_sql("malnutrition")
UPSERT_OBESITY_REVISIONS_SQL = upsert_sql("obesity")
UPSERT_MALNUTRITION_REVISIONS_SQL = upsert_sql("malnutrition")

# The prepared rows of both extracts with their location codes.
PUBLISHED_CELLS_SQL = " UNION ALL ".join(
    f"SELECT '{indicator}' AS indicator, * RENAME ({schemas.LEVEL_COLUMN[indicator]} AS level) "
    f"FROM ({prepare_sql(indicator, with_code=True)})"
    for indicator in ("obesity", "malnutrition")
)
