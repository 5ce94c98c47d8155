"""The report job writes each selected analysis with its column names."""

from __future__ import annotations

import uuid

import pytest

from support import data_root
from nutriscope.plans import report
from nutriscope.sources import files


def test_groups_resolve_in_catalogue_order():
    assert len(report.resolve(["obesity"])) == 10
    assert len(report.resolve(["malnutrition"])) == 10
    assert len(report.resolve(["combined"])) == 5
    assert len(report.resolve(["trends"])) == 8
    assert len(report.resolve(report.GROUPS)) == len(report.ANALYSES) == 33
    names = report.resolve(["global_yearly_obesity", "malnutrition"])
    assert names[0] == "global_yearly_obesity" and len(names) == 11
    with pytest.raises(KeyError):
        report.resolve(["no_such_analysis"])


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_report_writes_results_with_column_names(spark, scratch, fmt):
    ob, mal = files.read_indicators(spark, str(data_root() / "sf0.001"))
    out = str(scratch / f"report-{uuid.uuid4().hex[:8]}")
    manifest = report.run_report(spark, ob, mal, ["top_obesity_regions", "age_group_trends"], out, fmt).collect()
    assert [m.analysis for m in manifest] == ["top_obesity_regions", "age_group_trends"]
    first = manifest[0]
    assert first.columns == "Year,Region,Avg_obesity"
    back = spark.read.format(fmt).option("header", "true").load(first.path)
    assert back.columns == ["Year", "Region", "Avg_obesity"]
    assert back.count() == first.rows > 0
