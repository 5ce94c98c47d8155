"""Exact percentiles against numpy, for groups larger than the sketches that narrow them down."""

from __future__ import annotations

import numpy as np
import pytest

from nutriscope.operators.percentiles import exact_percentiles, few_groups, join_groups

PROBABILITIES = {"low": 0.0, "q1": 0.25, "median": 0.5, "most": 0.999, "high": 1.0}


@pytest.fixture(scope="module")
def values():
    rng = np.random.default_rng(5)
    return {
        "distinct": rng.normal(size=60_001),
        "hot": np.where(rng.random(30_000) < 0.6, 7.0, rng.normal(scale=20, size=30_000)),
        None: rng.integers(0, 5, 12_000).astype(float),
        "small": np.array([3.0, 1.0, 2.0, 10.0]),
        "one": np.array([4.0]),
    }


@pytest.mark.parametrize("few", [True, False])
def test_percentiles_equal_numpy(spark, values, few):
    rows = [(name, float(v)) for name, found in values.items() for v in found] + [("none", None), ("small", None)]
    df = spark.createDataFrame(rows, "name string, v double").repartition(6)
    got = {r.name: r for r in exact_percentiles(df, ["name"], "v", PROBABILITIES, few).collect()}
    assert set(got) == set(values)
    for name, found in values.items():
        assert [got[name][p] for p in PROBABILITIES] == pytest.approx(np.quantile(found, list(PROBABILITIES.values())), abs=1e-12)


def test_groups_are_joined_without_moving_the_table(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, "d")], "k int, v string")
    groups = spark.createDataFrame([(1, 10), (None, 20)], "k int, g int")
    joined = join_groups(df, groups, ["k"], few_groups(df, ["k"]), "left")
    assert {(r.v, r.g) for r in joined.collect()} == {("a", 10), ("b", 10), ("c", 20), ("d", None)}
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
