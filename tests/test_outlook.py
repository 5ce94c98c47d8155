"""Country groups, forecasts and certain changes on made-up tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from nutriscope.plans import combined
from nutriscope.sources import schemas


def _row(country, year, value, width=1.0, gender="Both", region="North"):
    return (country, region, year, gender, "Adult", value, width, None)


def test_every_country_counts_once_in_its_region(spark):
    ob = [_row("A", 2000, 10.0), _row("A", 2000, 20.0), _row("A ", 2000, 30.0), _row("B", 2000, 50.0), _row("B", 2010, 60.0)]
    mal = [_row("C", 2010, 8.0), _row("C", 2005, 9.0), _row("B", 2010, 101.0), _row("D", 2010, 7.0, region=None)]
    long = combined.endpoint_means_long(spark.createDataFrame(ob, schemas.OBESITY), spark.createDataFrame(mal, schemas.MALNUTRITION))
    assert long.where(F.concat_ws("_", "Type", "Time") != F.col("Measure")).count() == 0
    got = {tuple(r) for r in combined.regional_means_by_time(long).collect()}
    assert got == {("North", "earliest", None, 35.0), ("North", "latest", 8.0, 60.0)}
