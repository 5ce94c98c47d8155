"""Each distributed rewrite equals its direct form on random ragged data with NULLs and ties."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from support import assert_same_rows, data_root, rows_of
from nutriscope.operators.aggregate import joined_means, latest_by
from nutriscope.functions.codes import gender_label, normalize_code
from nutriscope.operators.pairs import cohort_gap, pair_rows, repeat_rows
from nutriscope.operators.rank import global_rank, rank_sum
from nutriscope.plans.trends import double_burden_countries
from nutriscope.operators.reshape import pivot_strict, to_long
from nutriscope.operators.revisions import out_of_order
from nutriscope.sources import files

SEEDS = [1, 7, 42]

KV = StructType(
    [
        StructField("k1", StringType()),
        StructField("k2", IntegerType()),
        StructField("g", StringType()),
        StructField("v", DoubleType()),
    ]
)


def random_rows(seed: int, n: int, null_rate: float = 0.1):
    """Random rows made up for the test, with NULL keys and values, ties and repeats."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        k1 = rng.choice(["a", "b", "c", "d", None if rng.random() < null_rate else "e"])
        k2 = rng.choice([1, 2, 3])
        g = rng.choice(["x", "y"])
        v = None if rng.random() < null_rate else float(rng.randint(0, 12)) / 4
        rows.append((k1, k2, g, v))
    # Repeated rows.
    rows += rows[: n // 10]
    return rows


@pytest.mark.parametrize("seed", SEEDS)
@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_global_rank_equals_window_rank(spark, seed, buckets):
    df = spark.createDataFrame(random_rows(seed, 300), KV)
    got = global_rank(df, "v", "r", buckets=buckets)
    got = got.select("k1", "k2", "g", "v", "r")
    direct = df.withColumn("r", F.rank().over(Window.orderBy(F.col("v").asc_nulls_first())).cast("long"))
    assert_same_rows(rows_of(got), rows_of(direct))


def test_rank_sum_equals_two_window_ranks(spark):
    df = spark.createDataFrame(random_rows(3, 200), KV).withColumn("w", F.col("k2") * 1.5)
    got = rank_sum(df, ["v", "w"], "s")
    got = got.select("k1", "k2", "g", "v", "w", "s")
    r1 = F.rank().over(Window.orderBy(F.col("v").asc_nulls_first()))
    r2 = F.rank().over(Window.orderBy(F.col("w").asc_nulls_first()))
    direct = df.withColumn("s", (r1 + r2).cast("long"))
    assert_same_rows(rows_of(got), rows_of(direct))


@pytest.mark.parametrize("seed", SEEDS)
def test_joined_means_equal_direct_join(spark, seed):
    left = spark.createDataFrame(random_rows(seed, 200), KV)
    right = spark.createDataFrame(random_rows(seed + 100, 150), KV)
    got = joined_means(left, right, ["k1", "k2", "g"], ["k1"], "v", "v", ("lm", "rm"))
    pairs = left.alias("l").join(
        right.alias("r"),
        (F.col("l.k1") == F.col("r.k1")) & (F.col("l.k2") == F.col("r.k2")) & (F.col("l.g") == F.col("r.g")),
    )
    direct = pairs.groupBy(F.col("l.k1").alias("k1")).agg(
        F.avg("l.v").alias("lm"), F.avg("r.v").alias("rm")
    )
    assert_same_rows(rows_of(got.select("k1", "lm", "rm")), rows_of(direct))


@pytest.mark.parametrize("seed", SEEDS)
def test_pair_rows_equal_plain_join(spark, seed):
    left = spark.createDataFrame(random_rows(seed, 120), KV)
    right = spark.createDataFrame(random_rows(seed + 1, 90), KV)
    cond = (F.col("lv") - F.col("rv")) >= 0.5
    got = pair_rows(left, right, ["k1", "k2"], {"lv": "v", "lg": "g"}, {"rv": "v"}, condition=cond)
    direct = (
        left.alias("l")
        .join(right.alias("r"), (F.col("l.k1") == F.col("r.k1")) & (F.col("l.k2") == F.col("r.k2")))
        .select(F.col("l.k1").alias("k1"), F.col("l.k2").alias("k2"), F.col("l.v").alias("lv"),
                F.col("l.g").alias("lg"), F.col("r.v").alias("rv"))
        .where(cond)
    )
    assert_same_rows(rows_of(got.select("k1", "k2", "lv", "lg", "rv")), rows_of(direct))


def test_repeat_rows_counts_beyond_one_chunk(spark):
    df = spark.createDataFrame([("a", 1), ("b", 0), ("c", 10_000), ("d", 4097)], "k string, n long")
    counts = dict(rows_of(repeat_rows(df, "n").groupBy("k").count()))
    assert counts == {"a": 1, "c": 10_000, "d": 4097}


def test_latest_by_equals_row_number(spark):
    rng = random.Random(5)
    base = dt.datetime(2020, 1, 1)
    rows = []
    for i in range(400):
        cell = rng.choice(["p", "q", "r"])
        pub = base + dt.timedelta(days=rng.randint(0, 20))
        rows.append((cell, pub, i % 37, float(i)))
    rows += rows[:30]
    schema = "cell string, pub timestamp, rid long, val double"
    df = spark.createDataFrame(rows, schema)
    got = latest_by(df, ["cell"], ["pub", "rid"], ["val"])
    w = Window.partitionBy("cell").orderBy(F.col("pub").desc(), F.col("rid").desc())
    direct = df.withColumn("n", F.row_number().over(w)).where("n = 1").drop("n")
    assert_same_rows(rows_of(got.select("cell", "pub", "rid", "val")), rows_of(direct))


def test_pivot_strict_round_trip_and_duplicate_error(spark):
    wide = spark.createDataFrame([("a", 1.0, None), ("b", 2.0, 3.0)], "id string, x double, y double")
    long = to_long(wide, ["id"], ["x", "y"])
    assert len(rows_of(long)) == 4
    back = pivot_strict(long, ["id"], "Measure", "Value", ["x", "y"])
    assert_same_rows(rows_of(back), rows_of(wide))
    dup = long.unionByName(long.where("id = 'b'"))
    with pytest.raises(Exception, match="duplicate cell"):
        pivot_strict(dup, ["id"], "Measure", "Value", ["x", "y"]).collect()


RAW_CELLS = StructType(
    [
        StructField("source", StringType()),
        StructField("cell_code", StringType()),
        StructField("period", IntegerType()),
        StructField("cell_sex", StringType()),
        StructField("cell_age", StringType()),
        StructField("record_id", LongType()),
        StructField("published_at", TimestampType()),
        StructField("loaded_at", TimestampType()),
    ]
)


@pytest.mark.parametrize("seed", SEEDS)
@pytest.mark.parametrize("bucket", ["month", "year"])
def test_out_of_order_equals_brute_force(spark, seed, bucket):
    rng = random.Random(seed)
    base = dt.datetime(2019, 1, 1)
    rows = []
    for i in range(250):
        pub = base + dt.timedelta(days=rng.randint(0, 800))
        load = pub + dt.timedelta(days=rng.choice([0, 0, 0, 1, 30, 300]))
        sex = rng.choice(["female", "male", None])
        rows.append(("t", rng.choice(["A", "B"]), 2000, sex, "18+", i, pub, load))
    rows += rows[:20]
    df = spark.createDataFrame(rows, RAW_CELLS)
    got = rows_of(out_of_order(df, bucket))
    expected = set()
    for r in rows:
        for s in rows:
            if r[:5] == s[:5] and s[6] > r[6] and s[7] < r[7]:
                expected.add((r[0], r[5], r[6], r[7]))
    assert sorted(got) == sorted(expected)


def test_approx_quantile_ranks_within_bound(spark):
    from nutriscope.plans.profile import approx_estimate_quantiles, stack_indicators

    d = str(data_root() / "sf0.01")
    ob, mal = files.read_indicators(spark, d)
    got = rows_of(approx_estimate_quantiles(ob, mal))
    values = {}
    for ind, year, v in rows_of(stack_indicators(ob, mal).select("indicator", "Year", "Mean_Estimate")):
        if v is not None:
            values.setdefault((ind, year), []).append(v)
    assert len(got) == len(values)
    for ind, year, *qs in got:
        vals = sorted(values[(ind, year)])
        n = len(vals)
        for p, q in zip((0.25, 0.5, 0.75), qs):
            assert q in vals
            lo = vals.index(q) + 1
            hi = n - vals[::-1].index(q)
            target = -(-p * n // 1)
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n or lo <= target <= hi


def test_approx_distinct_within_bound(spark):
    from nutriscope.plans.obesity import approx_countries_by_level, countries_by_obesity_level

    ob = files.read_indicator(spark, str(data_root() / "sf0.1"), "obesity")
    exact = {(r[0], r[1]): r[2] for r in rows_of(countries_by_obesity_level(ob))}
    approx = {(r[0], r[1]): r[2] for r in rows_of(approx_countries_by_level(ob))}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        assert abs(approx[k] - e) <= max(0.05 * e, 2)



@pytest.mark.parametrize("seed", SEEDS)
def test_pair_rows_with_salted_hot_keys_equal_plain_join(spark, seed):
    # One key holds most rows, many of them identical: salting and spreading both apply.
    rows = random_rows(seed, 150) + [("a", 1, "x", 1.0)] * 300 + [("a", 1, "y", 2.0)] * 50
    left = spark.createDataFrame(rows, KV)
    right = spark.createDataFrame(random_rows(seed + 2, 100) + [("a", 1, "x", 0.5)] * 40, KV)
    got = pair_rows(left, right, ["k1", "k2"], {"lv": "v", "lg": "g"}, {"rv": "v"}, pairs_per_task=500)
    direct = (
        left.alias("l")
        .join(right.alias("r"), (F.col("l.k1") == F.col("r.k1")) & (F.col("l.k2") == F.col("r.k2")))
        .select(F.col("l.k1").alias("k1"), F.col("l.k2").alias("k2"), F.col("l.v").alias("lv"),
                F.col("l.g").alias("lg"), F.col("r.v").alias("rv"))
    )
    assert_same_rows(rows_of(got.select("k1", "k2", "lv", "lg", "rv")), rows_of(direct))


def test_approx_unusual_flags_agree_with_exact(spark):
    from nutriscope.plans.profile import flag_unusual_estimates

    ob, mal = files.read_indicators(spark, str(data_root() / "sf0.1"))
    exact = rows_of(flag_unusual_estimates(ob, mal))
    approx = rows_of(flag_unusual_estimates(ob, mal, approximate=True))
    for rule in ("out_of_range", "width_negative"):
        assert sorted(r for r in exact if r[-1] == rule) == sorted(r for r in approx if r[-1] == rule)
    e = {r for r in exact if r[-1] == "iqr_outlier"}
    a = {r for r in approx if r[-1] == "iqr_outlier"}
    assert e and len(e ^ a) <= 0.02 * len(e)


@pytest.mark.parametrize("parts", [1, 7, 23])
def test_results_do_not_depend_on_input_partitioning(spark, parts):
    from nutriscope.plans import combined, malnutrition, obesity, profile

    ob, mal = files.read_indicators(spark, str(data_root() / "odd"))
    analyses = [
        lambda o, m: obesity.consistently_low_obesity(o),
        lambda o, m: obesity.female_male_obesity_gap(o),
        lambda o, m: malnutrition.malnutrition_country_spread(m),
        lambda o, m: combined.gender_severity_scores(o, m),
        lambda o, m: combined.age_group_trends(o, m),
        lambda o, m: combined.obesity_malnutrition_levels(o, m),
        lambda o, m: profile.flag_unusual_estimates(o, m),
        lambda o, m: profile.grain_duplicates(o, m),
    ]
    for fn in analyses:
        base = rows_of(fn(ob, mal))
        moved = rows_of(fn(ob.repartition(parts), mal.repartition(parts)))
        assert_same_rows(moved, base)


@pytest.mark.parametrize("margin", [-1.0, 0.0, 0.25, 1.0, 2.5, 30.0])
@pytest.mark.parametrize("bands", [1, 4, 64])
def test_cohort_gap_band_join_equals_plain_join(spark, margin, bands):
    from nutriscope.operators.pairs import cohort_gap

    rows = random_rows(11, 300) + [("a", 1, "x", 2.75)] * 5 + [("a", 1, "y", 0.0)] * 3 + [("b", 2, "y", 12.5)]
    df = spark.createDataFrame(rows, KV)
    got = cohort_gap(df, "g", "x", "y", ["k1", "k2"], "v", ("fx", "fy", "d"), margin, bands=bands)
    x = df.where("g = 'x' and v is not null").alias("x")
    y = df.where("g = 'y' and v is not null").alias("y")
    direct = (
        x.join(y, (F.col("x.k1") == F.col("y.k1")) & (F.col("x.k2") == F.col("y.k2")))
        .where(F.col("x.v") - F.col("y.v") >= margin)
        .select(F.col("x.k1"), F.col("x.k2"), F.col("x.v"), F.col("y.v"), F.col("x.v") - F.col("y.v"))
    )
    assert_same_rows(rows_of(got), rows_of(direct))


def test_global_rank_with_thousands_of_ranges(spark):
    df = spark.range(5000).select((F.col("id") * 7 % 5000).cast("double").alias("v"))
    got = global_rank(df, "v", "r", buckets=2000)
    assert got.where(F.col("r") != F.col("v") + 1).count() == 0
    assert got.count() == 5000


def test_pairs_of_one_key_are_spread_over_tasks(spark):
    left = spark.range(1000).select(F.lit("k").alias("k"), F.lit(1).alias("v"))
    pairs = pair_rows(left, left, ["k"], {"a": "v"}, {"b": "v"}, partitions=8, pairs_per_task=20_000)
    shares = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(shares) == 1_000_000
    assert max(shares) < 400_000


def test_gap_ignores_nan(spark):
    rows = [("a", "F", 9.0), ("a", "F", float("nan")), ("a", "M", 1.0), ("a", "M", float("nan"))]
    df = spark.createDataFrame(rows, "k string, g string, v double")
    got = cohort_gap(df, "g", "F", "M", ["k"], "v", ("f", "m", "d"), 5.0)
    assert [tuple(r) for r in got.collect()] == [("a", 9.0, 1.0, 8.0)]


def test_codes_lose_white_space_of_any_kind(spark):
    df = spark.createDataFrame([("\tind\u00a0\n", " Female\t")], "c string, s string")
    assert tuple(df.select(normalize_code("c"), gender_label("s")).first()) == ("IND", "Female")


def test_impossible_estimates_do_not_make_a_burden(spark):
    schema = "Country string, Year int, Mean_Estimate double"
    ob = spark.createDataFrame([("A", 2000, 999.0), ("A", 2000, 10.0), ("B", 2000, 31.0)], schema)
    mal = spark.createDataFrame([("A", 2000, 15.0), ("B", 2000, 21.0), ("B", 2000, -1.0)], schema)
    got = [tuple(r) for r in double_burden_countries(ob, mal).collect()]
    assert got == [("B", 2000, 31.0, 21.0, "High", "High")]
