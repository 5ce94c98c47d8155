"""Every job over a data folder whose tables exist but hold no rows."""

from __future__ import annotations

import inspect
import uuid

import pytest

from nutriscope import jobs
from nutriscope.sources import schemas

TABLE_SCHEMAS = {
    "obesity": schemas.OBESITY,
    "malnutrition": schemas.MALNUTRITION,
    "obesity_raw": schemas.RAW_EXTRACT,
    "malnutrition_raw": schemas.RAW_EXTRACT,
    "country_codes": schemas.COUNTRY_CODES,
    "location_regions": schemas.LOCATION_REGIONS,
    "population": schemas.POPULATION,
}

JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__
    and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
)


@pytest.fixture(scope="module")
def empty_folder(spark, scratch):
    folder = scratch / f"empty-{uuid.uuid4().hex[:8]}"
    for table, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(str(folder / f"{table}.parquet"))
    return str(folder)


def test_every_job_is_covered():
    assert len(JOBS) >= 60


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(spark, empty_folder, name):
    rows = getattr(jobs, name)(spark, empty_folder).collect()
    if name == "missing_value_profile":
        assert rows and all(r.rows == 0 and r.missing == 0 for r in rows)
    elif name == "analysis_report":
        assert rows and all(r.rows == 0 for r in rows)
    else:
        assert rows == []
