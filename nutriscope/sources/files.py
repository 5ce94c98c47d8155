"""File readers and writers with explicit schemas.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``
(obesity, malnutrition, obesity_raw, malnutrition_raw, country_codes).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nutriscope.sources import schemas


# Text formats keep timestamps to the microsecond, with their offset.
TEXT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# CSV keeps a header line and every space: in raw extracts ' IND' and 'Female ' are data.
_CSV = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def table_path(data_dir: str, table: str) -> str:
    """Location of one table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_extract(
    spark: SparkSession,
    path: str,
    schema: StructType = schemas.RAW_EXTRACT,
    fmt: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read a raw extract (Parquet, CSV or JSON) with an explicit schema, never inferring one.

    CSV files whose texts hold line breaks need ``multiLine="true"``; one task then reads a
    whole file.
    """
    reader = spark.read.schema(schema).format(fmt)
    if fmt in ("csv", "json"):
        reader = reader.option("timestampFormat", TEXT_TIMESTAMP_FORMAT)
    if fmt == "csv":
        reader = reader.options(**_CSV)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Raw estimate extract ``obesity_raw`` or ``malnutrition_raw`` of a data folder."""
    return read_extract(spark, table_path(data_dir, table))


def read_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location code lookup of a data folder."""
    return read_extract(spark, table_path(data_dir, "country_codes"), schemas.COUNTRY_CODES)


def read_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region of each location of a data folder."""
    return read_extract(spark, table_path(data_dir, "location_regions"), schemas.LOCATION_REGIONS)


def read_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of persons of a data folder."""
    return read_extract(spark, table_path(data_dir, "population"), schemas.POPULATION)


def read_indicator(spark: SparkSession, data_dir: str, indicator: str) -> DataFrame:
    """Prepared indicator table ``obesity`` or ``malnutrition`` of a data folder."""
    schema = schemas.indicator_schema(schemas.LEVEL_COLUMN[indicator])
    return read_extract(spark, table_path(data_dir, indicator), schema)


def read_indicators(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Both prepared indicator tables: (obesity, malnutrition)."""
    return read_indicator(spark, data_dir, "obesity"), read_indicator(spark, data_dir, "malnutrition")


def write_result(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: tuple[str, ...] = (),
    mode: str = "errorifexists",
) -> str:
    """Write a result from the executors, keeping its column names; returns the path.

    CSV output carries a header line so that the column names travel with the rows.
    """
    writer = df.write.mode(mode).format(fmt)
    if fmt in ("csv", "json"):
        writer = writer.option("timestampFormat", TEXT_TIMESTAMP_FORMAT)
    if fmt == "csv":
        writer = writer.options(**_CSV)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables when the caller names none.

    This is the session's warehouse folder, which a cluster points at shared storage.
    """
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Where the session leaves it unset (a local run), a folder under the warehouse is
    set for it, so that jobs never fall back to a machine-local temporary folder.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    try:
        context = spark.sparkContext
    except Exception:
        # A remote (Connect) session exposes no SparkContext; use the warehouse folder.
        return f"{output_root(spark)}/_checkpoints"
    current = context.getCheckpointDir()
    if not current:
        current = f"{output_root(spark)}/_checkpoints"
        context.setCheckpointDir(current)
    return current.rstrip("/")


def source_tag(path: str) -> str:
    """Short stable tag of an input folder, used to keep outputs of different inputs apart."""
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]
