"""Revision history of published cells in the raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL = ("source", "cell_code", "period", "cell_sex", "cell_age")


def revision_counts(cells: DataFrame) -> DataFrame:
    """Per raw cell: distinct revisions and the first / last publication and last load.

    ``cells`` carries the raw cell columns (see ``validate.with_raw_cell``).
    Re-delivered rows repeat a record_id and count once.
    """
    return cells.groupBy(*CELL).agg(
        F.count_distinct("record_id").cast("long").alias("revisions"),
        F.min("published_at").alias("first_published"),
        F.max("published_at").alias("last_published"),
        F.max("loaded_at").alias("last_loaded"),
    )


def out_of_order(cells: DataFrame, bucket: str = "month") -> DataFrame:
    """Rows loaded after some newer revision (later published_at) of their cell had loaded.

    A row r qualifies when the earliest load among rows of its cell published
    strictly later than r is before r's own load. That earliest load is a suffix
    minimum over the cell's publications in time order, computed in two levels so
    that a cell with a huge history is not sorted in one task:

    - publications are reduced to one row per (cell, published_at) with its earliest
      load, and grouped into time buckets of ``bucket`` (month by default);
    - the suffix minimum across buckets runs over one summary row per bucket;
    - the suffix minimum within a bucket runs over that bucket's publications only;
    - the two are combined and joined back to the rows on (cell, published_at).

    Output: source, record_id, published_at, loaded_at, one row per distinct pair.
    """
    per_pub = (
        cells.groupBy(*CELL, "published_at")
        .agg(F.min("loaded_at").alias("_first_load"))
        .withColumn("_bucket", F.date_trunc(bucket, F.col("published_at")))
    )
    per_bucket = per_pub.groupBy(*CELL, "_bucket").agg(F.min("_first_load").alias("_bucket_min"))
    later_buckets = Window.partitionBy(*CELL).orderBy(F.col("_bucket").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_bucket = per_bucket.withColumn("_later_buckets", F.min("_bucket_min").over(later_buckets)).drop(
        "_bucket_min"
    )
    later_in_bucket = Window.partitionBy(*CELL, "_bucket").orderBy(F.col("published_at").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_pub = per_pub.withColumn("_later_here", F.min("_first_load").over(later_in_bucket))
    keys = list(CELL) + ["_bucket"]
    suffix = per_pub.alias("p").join(
        per_bucket.alias("b"),
        [F.col(f"p.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys],
        "inner",
    ).select(
        *[F.col(f"p.{k}").alias(k) for k in CELL],
        F.col("p.published_at").alias("published_at"),
        F.least(F.col("p._later_here"), F.col("b._later_buckets")).alias("_later_min"),
    )
    join_keys = list(CELL) + ["published_at"]
    flagged = cells.alias("r").join(
        suffix.alias("s"),
        [F.col(f"r.{k}").eqNullSafe(F.col(f"s.{k}")) for k in join_keys],
        "inner",
    ).where(F.col("s._later_min") < F.col("r.loaded_at"))
    return flagged.select(
        F.col("r.source").alias("source"),
        F.col("r.record_id").alias("record_id"),
        F.col("r.published_at").alias("published_at"),
        F.col("r.loaded_at").alias("loaded_at"),
    ).distinct()
