"""Preview of a merge, and the history of published estimates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, data_root, rows_of
from nutriscope import jobs
from nutriscope.plans import history, prepare
from nutriscope.sources import files, schemas


def test_preview_lists_added_and_revised_keys(spark):
    # Made-up rows: one key as before, one revised, one new, one with two old rows.
    old = [
        ("A", "North", 2020, "Both", "Adult", 10.0, 1.0, "Low"), ("A", "North", 2020, "Both", "Adult", 10.0000001, 1.0, "Low"),
        ("B", None, 2020, "Both", "Adult", 10.0, None, "Low"), ("C", "North", 2020, "Both", "Adult", None, None, None),
        ("C", "North", 2020, "Both", "Adult", 4.0, None, "Low"), ("D", "North", 2020, "Both", "Adult", 4.0, 1.0, "Low"),
    ]
    new = [
        ("A", "North", 2020, "Both", "Adult", 10.0, 1.0, "Low"), ("B", None, 2020, "Both", "Adult", 10.0, 2.0, "Low"),
        ("C", "North", 2020, "Both", "Adult", None, None, None), ("E", "North", 2020, "Both", "Adult", 7.0, None, "Low"),
    ]
    got = history.preview_merge(*(spark.createDataFrame(rows, schemas.OBESITY) for rows in (old, new)), "obesity")
    assert_same_rows(rows_of(got), [
        ("obesity", "B", 2020, "Both", "Adult", "revised", 10.0, 10.0),
        ("obesity", "C", 2020, "Both", "Adult", "revised", 4.0, None),
        ("obesity", "E", 2020, "Both", "Adult", "added", None, 7.0),
    ])


def test_preview_is_empty_after_the_merge(spark, scratch):
    data_dir, codes = str(data_root() / "odd"), files.read_codes(spark, str(data_root() / "odd"))
    merged = jobs.upsert_obesity_revisions(spark, data_dir, str(scratch / "preview"))
    prepared = prepare.prepare_indicator(files.read_raw(spark, data_dir, "obesity_raw"), codes, "obesity")
    assert history.preview_merge(files.read_indicator(spark, data_dir, "obesity"), prepared, "obesity").count() > 0
    assert history.preview_merge(merged, prepared, "obesity").count() == 0


@pytest.mark.parametrize("bucket", ["month", "year"])
def test_history_reproduces_every_past_table(spark, bucket):
    data_dir = str(data_root() / "odd")
    raw, codes = files.read_raw(spark, data_dir, "obesity_raw"), files.read_codes(spark, data_dir)
    versions = history.estimate_history(raw, codes, "obesity", bucket).cache()
    assert versions.count() == versions.select("record_id").distinct().count()
    for time in ("2019-06-01 00:00:00", "2021-03-15 12:30:00", "2030-01-01 00:00:00"):
        loaded = raw.where(F.col("loaded_at") <= F.lit(time).cast("timestamp"))
        expected = prepare.prepare_indicator(loaded, codes, "obesity")
        columns = [c for c in expected.columns if c != "obesity_level"]
        then = history.as_of(versions, time).select(*columns, F.col("level").alias("obesity_level"))
        assert_same_rows(rows_of(then), rows_of(expected))


def test_late_and_equal_revisions(spark):
    # Made-up publications of one cell: (id, estimate, published, loaded).
    times = [(1, 10.0, 1, 1), (3, 40.0, 3, 4), (2, 26.0, 2, 6), (4, 41.0, 4, 7), (5, 10.0, 5, 9), (6, 27.0, 6, 9), (7, None, 7, 11), (8, 20.0, 8, 40)]
    rows = [(i, "AAA", None, 2020, "Male", "18+", v, 1.0, 2.0, f"{v}", None, f"2020-01-{p:02}", f"2020-{1 + l // 30:02}-{1 + l % 30:02}") for i, v, p, l in times]
    columns = [f.name for f in schemas.RAW_EXTRACT.fields]
    raw = spark.createDataFrame(rows, ", ".join(f"{f.name} {'string' if '_at' in f.name else f.dataType.simpleString()}" for f in schemas.RAW_EXTRACT.fields))
    raw = raw.withColumns({c: F.col(c).cast("timestamp") for c in ("published_at", "loaded_at")}).select(columns)
    codes = spark.createDataFrame([], schemas.COUNTRY_CODES)
    versions = history.estimate_history(raw.union(raw), codes, "obesity")
    got = {r.record_id: (r.valid_from.day, r.valid_to and (r.valid_to.month, r.valid_to.day)) for r in versions.collect()}
    assert got == {1: (2, (1, 5)), 3: (5, (1, 8)), 4: (8, (1, 10)), 6: (10, (1, 12)), 7: (12, (2, 11)), 8: (11, None)}
    changes = [(r.record_id, r.old_level, r.new_level, r.old_estimate) for r in history.level_changes(versions).collect()]
    assert sorted(changes) == [(3, "Low", "High", 10.0), (6, "High", "Moderate", 41.0), (8, "Moderate", "Low", 27.0)]


def test_records_are_sent_to_their_time_bucket_once(spark):
    raw = spark.createDataFrame([], schemas.RAW_EXTRACT)
    codes = spark.createDataFrame([], schemas.COUNTRY_CODES)
    plan = history.estimate_history(raw, codes, "obesity")._jdf.queryExecution().executedPlan().toString()
    # Only these exchanges carry the whole records: their estimates have not been taken away yet.
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert exchanges and not [line for line in exchanges if "low#" in line.split("ENSURE")[0]]


def test_history_without_ends_has_the_same_versions(spark):
    data_dir = str(data_root() / "odd")
    raw, codes = files.read_raw(spark, data_dir, "obesity_raw"), files.read_codes(spark, data_dir)
    whole, begun = (history.estimate_history(raw, codes, "obesity", ends=ends) for ends in (True, False))
    assert begun.columns == [c for c in whole.columns if c != "valid_to"]
    assert_same_rows(rows_of(begun), rows_of(whole.drop("valid_to")))
