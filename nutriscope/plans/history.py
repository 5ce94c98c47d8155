"""What published extracts change: a preview before a merge, and the history of every estimate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nutriscope.operators.validate import PERIOD_RANGE, with_cell
from nutriscope.plans.prepare import CELL, PAYLOAD, REVISION, derive, indicator_columns, prepare_sql
from nutriscope.sources import schemas

_COMPARED = ["Region", "Mean_Estimate", "CI_Width", "level"]


def preview_merge(stored: DataFrame, prepared: DataFrame, indicator: str) -> DataFrame:
    """What merging the ``prepared`` rows would change in the ``stored`` table, one row per key.

    A key is ``added`` if the table does not have it, and ``revised`` if its distinct old and new rows
    differ in region, estimate, width or level. Numbers are compared to 6 decimals, and NULL equals
    NULL. Keys that stay as they are give no row. Both tables are reduced to distinct rows first, so a
    key repeated on many rows costs one row per task.
    """
    level, key = schemas.LEVEL_COLUMN[indicator], list(schemas.INDICATOR_KEY)
    new = F.col("new")
    sides = [
        df.withColumnRenamed(level, "level").select(*key, *_COMPARED, F.lit(is_new).alias("new"))
        for df, is_new in ((stored, False), (prepared, True))
    ]
    rows = (
        sides[0]
        .unionByName(sides[1])
        .withColumns({c: F.round(c, 6) for c in ("Mean_Estimate", "CI_Width")})
        .groupBy(*key, *_COMPARED)
        .agg(F.bool_or(new).alias("new"), F.bool_or(~new).alias("old"))
    )
    changed = rows.groupBy(*key).agg(
        F.bool_or("new").alias("has_new"),
        F.bool_or("old").alias("has_old"),
        F.bool_or(F.col("new") != F.col("old")).alias("differs"),
        F.avg(F.when(F.col("old"), F.col("Mean_Estimate"))).alias("old_estimate"),
        F.avg(F.when(new, F.col("Mean_Estimate"))).alias("new_estimate"),
    )
    return changed.where("has_new AND differs").select(
        F.lit(indicator).alias("indicator"),
        *key,
        F.when(F.col("has_old"), "revised").otherwise("added").alias("change"),
        "old_estimate",
        "new_estimate",
    )


def _preview_sql(indicator: str) -> str:
    level = schemas.LEVEL_COLUMN[indicator]
    key, same = "Country, Year, Gender, age_group", "USING (Country, Year, Gender, age_group)"
    row = f"SELECT DISTINCT {key}, Region, round(Mean_Estimate, 6) AS e, round(CI_Width, 6) AS w, {level} AS l"
    return f"""
SELECT '{indicator}' AS indicator, {key}, CASE WHEN o.n IS NULL THEN 'added' ELSE 'revised' END AS change,
       o.e AS old_estimate, p.e AS new_estimate
FROM (SELECT {key}, avg(e) AS e, list(struct_pack(Region, e, w, l) ORDER BY Region, e, w, l) AS n
      FROM ({row} FROM ({prepare_sql(indicator)})) GROUP BY {key}) p
LEFT JOIN (SELECT {key}, avg(e) AS e, list(struct_pack(Region, e, w, l) ORDER BY Region, e, w, l) AS n
           FROM ({row} FROM {indicator}) GROUP BY {key}) o {same}
WHERE p.n IS DISTINCT FROM o.n
"""


PREVIEW_REVISIONS_SQL = _preview_sql("obesity") + " UNION ALL " + _preview_sql("malnutrition")


def estimate_history(
    raw: DataFrame, codes: DataFrame, indicator: str, bucket: str = "month", ends: bool = True
) -> DataFrame:
    """Every published version of each estimate, with the time from which and up to which it was in force.

    Of the records loaded up to some time, a cell's latest revision is in force. So a record counts
    from when it was loaded, unless a newer revision of its cell was loaded before or with it, up to
    when the next such record was loaded (``valid_to`` is NULL if none was). Re-delivered rows change
    nothing.

    A cell may be revised without end. Its records are therefore cut into time buckets: windows run
    within a bucket, and over one row per bucket. Records are sent to their bucket's task once; finding
    copies and all windows within a bucket happen there.

    Without ``ends`` there is no ``valid_to``, which takes about half of the work.
    """
    period, cell, part = F.col("period"), list(CELL), [*CELL, "bucket"]
    records = (
        with_cell(raw)
        .where(F.col("Gender").isNotNull() & F.col("age_group").isNotNull() & period.between(*PERIOD_RANGE))
        .select(*CELL, *REVISION, *PAYLOAD, "loaded_at")
        .withColumn("bucket", F.date_trunc(bucket, "loaded_at"))
        .repartition(*part)
        .distinct()
    )
    revision = F.struct(*REVISION)

    over_buckets = Window.partitionBy(*cell).orderBy("bucket")
    newest = (
        records.groupBy(*part)
        .agg(F.max(revision).alias("newest"))
        .withColumn("newest", F.max("newest").over(over_buckets.rowsBetween(Window.unboundedPreceding, -1)))
    )
    so_far = Window.partitionBy(*part).orderBy("loaded_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    in_force = (
        records.withColumn("here", F.max(revision).over(so_far))
        .where(F.col("here") == revision)
        .join(newest, part)
        .where(F.col("newest").isNull() | (revision > F.col("newest")))
        .drop("here", "newest")
    )
    versions, times = in_force, ["loaded_at"]
    if ends:
        following = (
            in_force.groupBy(*part)
            .agg(F.min("loaded_at").alias("first"))
            .withColumn("later", F.lead("first").over(over_buckets))
            .drop("first")
        )
        versions = in_force.withColumn(
            "next", F.lead("loaded_at").over(Window.partitionBy(*part).orderBy("loaded_at"))
        ).join(following, part)
        versions = versions.withColumn("valid_to", F.coalesce("next", "later"))
        times.append("valid_to")
    level = schemas.LEVEL_COLUMN[indicator]
    derived = derive(versions, codes, indicator, keep_revision=True, also=tuple(times))
    return derived.select(
        F.lit(indicator).alias("indicator"),
        "record_id",
        "code",
        *(c for c in indicator_columns(indicator) if c != level),
        F.col(level).alias("level"),
        F.col("loaded_at").alias("valid_from"),
        *times[1:],
    )


def as_of(history: DataFrame, time: str) -> DataFrame:
    """The estimates that were in force at a time, such as '2021-06-30 12:00:00'."""
    moment = F.lit(time).cast("timestamp")
    return history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


def level_changes(history: DataFrame) -> DataFrame:
    """Every revision that moved an estimate into another level band than the one in force before.

    Versions without a level are passed over, and a cell's first one changes nothing.
    """
    order = Window.partitionBy("indicator", "code", "Year", "Gender", "age_group").orderBy("valid_from")
    known = history.where("level IS NOT NULL").withColumns(
        {"old_level": F.lag("level").over(order), "old_estimate": F.lag("Mean_Estimate").over(order)}
    )
    return known.where("old_level != level").select(
        "indicator", "record_id", "code", "Country", "Year", "Gender", "age_group",
        "old_level", F.col("level").alias("new_level"),
        "old_estimate", F.col("Mean_Estimate").alias("new_estimate"),
        F.col("valid_from").alias("changed_at"),
    )
