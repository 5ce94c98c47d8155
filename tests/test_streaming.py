"""Streaming preparation ends equal to the batch preparation, across restarts and failures."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from support import assert_same_rows, data_root, rows_of
from nutriscope.plans import prepare
from nutriscope.sources import files, schemas
from nutriscope.streaming import read_quarantine, run_prepare_stream, start_prepare_stream

T0 = dt.datetime(2020, 1, 1)


def raw_row(rid, code, period, sex, age, value, pub_days, load_days, low=1.0, high=2.0):
    return (
        rid, code, "Africa", period, sex, age, value, low, high,
        "x" if value is not None else "No data", None,
        T0 + dt.timedelta(days=pub_days), T0 + dt.timedelta(days=load_days),
    )


# Invented rows: revisions arriving out of order, copies, and rule breakers.
ARRIVALS = [
    [
        raw_row(1, "KEN", 2000, "Female", "18+", 10.0, 0, 0),
        raw_row(2, " ken", 2000, "female ", "18 +", 12.0, 5, 6),  # newer revision of the same cell
        raw_row(3, "NGA", 2001, None, "18+", 5.0, 1, 1),  # sex missing: quarantined
    ],
    [
        raw_row(4, "KEN", 2000, "Female", "18+", 11.0, 3, 40),  # older revision arriving late
        raw_row(2, " ken", 2000, "female ", "18 +", 12.0, 5, 6),  # re-delivered copy
        raw_row(5, "XYZ", 2002, "Both sexes", "5–19", 150.0, 2, 2),  # out of range, unknown code
    ],
    [
        raw_row(6, "NGA", 9999, "Male", "18+", 7.0, 1, 1),  # impossible period: quarantined
        raw_row(7, "NGA", 2001, "MALE", "5-19", 7.5, 4, 50, low=9.0, high=6.0),
        raw_row(8, "NGA", 2001, "Male", "5-19", 7.0, 4, 49),  # same publication time, smaller id
    ],
    [
        raw_row(9, "KEN", 2000, "Female", "18+", 9.0, 5, 70),  # ties the newest time, larger id
    ],
]

CODES = [("KEN", "Kenya"), ("NGA", "Nigeria")]


@pytest.fixture()
def run_dirs(scratch):
    run = scratch / f"stream-{uuid.uuid4().hex[:8]}"
    return {k: str(run / k) for k in ("source", "table", "quarantine", "checkpoint")}


def arrive(spark, batch, source):
    spark.createDataFrame(batch, schemas.RAW_EXTRACT).coalesce(1).write.mode("append").parquet(source)


def batch_result(spark, rows):
    raw = spark.createDataFrame(rows, schemas.RAW_EXTRACT)
    codes = spark.createDataFrame(CODES, schemas.COUNTRY_CODES)
    return rows_of(prepare.prepare_indicator(raw, codes, "obesity"))


def test_stream_with_restart_equals_batch(spark, run_dirs):
    codes = spark.createDataFrame(CODES, schemas.COUNTRY_CODES)
    args = (spark, run_dirs["source"], codes, "obesity", run_dirs["table"], run_dirs["quarantine"],
            run_dirs["checkpoint"])
    for batch in ARRIVALS[:2]:
        arrive(spark, batch, run_dirs["source"])
    run_prepare_stream(*args, max_files_per_trigger=1)
    for batch in ARRIVALS[2:]:
        arrive(spark, batch, run_dirs["source"])
    got = rows_of(run_prepare_stream(*args, max_files_per_trigger=1))
    expected = batch_result(spark, [r for b in ARRIVALS for r in b])
    assert_same_rows(got, expected)
    kenya = [r for r in got if r[0] == "Kenya"]
    assert [r[5] for r in kenya] == [9.0]
    reasons = {(r.record_id, r.reason) for r in read_quarantine(spark, run_dirs["quarantine"]).collect()}
    assert reasons == {(3, "sex_unknown"), (6, "period_invalid")}


def test_failure_after_commit_is_replayed_once(spark, run_dirs):
    codes = spark.createDataFrame(CODES, schemas.COUNTRY_CODES)
    for batch in ARRIVALS:
        arrive(spark, batch, run_dirs["source"])
    args = (spark, run_dirs["source"], codes, "obesity", run_dirs["table"], run_dirs["quarantine"],
            run_dirs["checkpoint"])

    def fail_on_second(batch_id):
        if batch_id == 1:
            raise RuntimeError("executor lost after the commit")

    query = start_prepare_stream(*args, max_files_per_trigger=1, after_batch=fail_on_second)
    with pytest.raises(Exception):
        query.awaitTermination()
    got = rows_of(run_prepare_stream(*args, max_files_per_trigger=1, compact_every=2))
    expected = batch_result(spark, [r for b in ARRIVALS for r in b])
    assert_same_rows(got, expected)


def test_stream_over_raw_extract_equals_batch(spark, run_dirs):
    odd = str(data_root() / "odd")
    raw = files.read_raw(spark, odd, "malnutrition_raw")
    codes = files.read_codes(spark, odd)
    years = sorted(r[0] for r in raw.selectExpr("year(loaded_at)").distinct().collect())
    for year in years:  # one arrival file per load year, in load order
        raw.where(f"year(loaded_at) = {year}").coalesce(1).write.mode("append").parquet(run_dirs["source"])
    got = run_prepare_stream(spark, run_dirs["source"], codes, "malnutrition", run_dirs["table"],
                             run_dirs["quarantine"], run_dirs["checkpoint"], max_files_per_trigger=1)
    expected = prepare.prepare_indicator(raw, codes, "malnutrition")
    assert_same_rows(rows_of(got), rows_of(expected))


def test_codes_that_share_a_name_stay_apart(spark, run_dirs):
    # Made-up lookup: two codes with one name.
    codes = spark.createDataFrame([("KEN", "Kenya"), ("KEX", "Kenya")], schemas.COUNTRY_CODES)
    rows = [raw_row(i, code, 2000, "Female", "18+", 10.0 + i, i, i) for i, code in enumerate(("KEN", "KEX"))]
    arrive(spark, rows, run_dirs["source"])
    got = run_prepare_stream(spark, run_dirs["source"], codes, "obesity", run_dirs["table"],
                             run_dirs["quarantine"], run_dirs["checkpoint"], compact_every=1)
    assert sorted((r.Country, r.Mean_Estimate) for r in got.collect()) == [("Kenya", 10.0), ("Kenya", 11.0)]


def test_alerts_do_not_depend_on_the_batches(spark, run_dirs):
    from nutriscope.plans import history
    from nutriscope.streaming.alert_stream import run_alert_stream

    raw = files.read_raw(spark, str(data_root() / "odd"), "obesity_raw")
    codes = files.read_codes(spark, str(data_root() / "odd"))
    args = (spark, run_dirs["source"], codes, "obesity", run_dirs["table"], run_dirs["checkpoint"])
    halves = raw.randomSplit([0.5, 0.5], seed=1)  # in no order at all
    for half in halves:
        half.repartition(2).write.mode("append").parquet(run_dirs["source"])
        alerts = run_alert_stream(*args, max_files_per_trigger=1)
    halves[0].write.mode("append").parquet(run_dirs["source"])  # delivered once more
    expected = rows_of(history.level_changes(history.estimate_history(raw, codes, "obesity")))
    assert_same_rows(rows_of(alerts), expected)
    assert_same_rows(rows_of(run_alert_stream(*args)), expected)
    assert len(expected) > 100
