"""Round trips of the readers and writers, and commit safety of versioned tables."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, data_root, rows_of
from nutriscope.sources import files, schemas


def fresh(scratch, name: str) -> str:
    return str(scratch / f"{name}-{uuid.uuid4().hex[:8]}")


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet"])
def test_extract_round_trip_keeps_schema_and_rows(spark, scratch, fmt):
    raw = files.read_raw(spark, str(data_root() / "odd"), "obesity_raw").limit(500)
    path = fresh(scratch, f"extract-{fmt}")
    files.write_result(raw, path, fmt)
    back = files.read_extract(spark, path, schemas.RAW_EXTRACT, fmt)
    assert back.schema == schemas.RAW_EXTRACT
    assert_same_rows(rows_of(back), rows_of(raw))


def test_csv_result_carries_column_names(spark, scratch):
    df = spark.createDataFrame([(2022, "Africa", 1.5)], "Year int, Region string, Avg_obesity double")
    path = files.write_result(df, fresh(scratch, "csv"), "csv")
    header = spark.read.text(path).where(F.col("value").startswith("Year")).first()
    assert header.value == "Year,Region,Avg_obesity"


def test_checkpoint_root_reads_session_setting(spark):
    root = files.checkpoint_root(spark)
    assert root
    assert files.checkpoint_root(spark) == root


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_text_round_trip_keeps_non_ascii_names_and_spaces(spark, scratch, fmt):
    ob = files.read_indicator(spark, str(data_root() / "odd"), "obesity")
    path = files.write_result(ob, fresh(scratch, f"ob-{fmt}"), fmt)
    back = files.read_extract(spark, path, schemas.OBESITY, fmt)
    assert_same_rows(rows_of(back), rows_of(ob))
    names = [r[0] for r in rows_of(back.select("Country").distinct())]
    assert any(n != n.strip() for n in names) and any(not n.isascii() for n in names)
