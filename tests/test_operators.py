"""Operators against brute force: exact quantiles, consecutive ids, top-k."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorloom.operators.quantiles import exact_quantiles
from sensorloom.operators.ranking import top_k_per_group, with_consecutive_ids


def _rows(seed=3, n=4000):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # one hot group holding a third of the rows, a NULL group, near-unique values
        g = "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"g{rnd.randint(0, 20)}")
        v = None if i % 29 == 0 else (rnd.choice([20.0, 20.5, 21.0]) if i % 5 == 0
                                     else rnd.uniform(-40, 150))
        rows.append((g, v))
    return rows


def _brute(values, p):
    v = np.sort(np.array(values))
    pos = (len(v) - 1) * p
    k = int(np.floor(pos))
    f = pos - k
    return v[k] if f == 0 or k + 1 >= len(v) else v[k] + f * (v[k + 1] - v[k])


@pytest.mark.parametrize("partitions", [1, 7])
def test_exact_quantiles_match_brute_force(spark, partitions):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v double").repartition(partitions)
    probs = [0.0, 0.05, 0.25, 0.5, 0.95, 1.0]
    got = {r["g"]: r for r in exact_quantiles(df, "v", probs, ["g"], buckets=16).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        assert got[g]["n_values"] == len(vals)
        for p in probs:
            name = f"q{int(round(p * 100)):02d}"
            assert got[g][name] == pytest.approx(_brute(vals, p), rel=1e-12, abs=1e-9)


def test_exact_quantiles_of_a_hot_group_with_a_long_tail(spark):
    rng = np.random.default_rng(5)
    hot = np.concatenate([rng.lognormal(8, 3, 30_000), -rng.lognormal(1, 4, 3_000), [0.0, -0.0, 1e300, -1e300],
                          1e6 + np.arange(5_000) / 1e4, np.repeat(7.25, 4_000)])
    rows = [("hot", float(v)) for v in hot] + [(None, 1.0), (None, 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.001, 0.07, 0.5, 0.9, 0.999, 1.0]
    names = [f"p{i}" for i in range(len(probs))]
    got = {r.g: r for r in exact_quantiles(df, "v", probs, ["g"], names=names).collect()}
    assert [got["hot"][n] for n in names] == pytest.approx([_brute(hot, p) for p in probs], rel=1e-12)
    assert (got[None].p3, got[None].n_values) == (1.5, 2)


def test_exact_quantiles_read_their_input_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    df = spark.createDataFrame(_rows(), "g string, v double").mapInPandas(counted, "g string, v double")
    exact_quantiles(df, "v", [0.05, 0.5], ["g"]).collect()
    assert read.value == len(_rows())


def test_exact_quantiles_single_value_and_empty(spark):
    df = spark.createDataFrame([("a", 5.0), ("b", None)], "g string, v double")
    got = {r["g"]: r for r in exact_quantiles(df, "v", [0.05, 0.95], ["g"]).collect()}
    assert set(got) == {"a"} and got["a"]["q05"] == 5.0 and got["a"]["q95"] == 5.0
    none = spark.createDataFrame([], "g string, v double")
    assert exact_quantiles(none, "v", [0.5], ["g"]).count() == 0


@pytest.mark.parametrize("partitions", [1, 5])
def test_consecutive_ids_follow_order(spark, partitions):
    rnd = random.Random(1)
    rows = [(i, rnd.choice([None, "a", "b", "c"]), rnd.randint(0, 9)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, k string, d int")
    order = [F.col("d").asc_nulls_last(), F.col("k").asc_nulls_last(), F.col("id")]
    got = with_consecutive_ids(df, order, "new", start=1000, partitions=partitions).collect()
    expected = sorted(rows, key=lambda r: (r[2], r[1] is None, r[1] or "", r[0]))
    by_id = {r["id"]: r["new"] for r in got}
    assert [by_id[r[0]] for r in expected] == list(range(1000, 1500))


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ids_of_many_rows_are_gapless(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        df = spark.range(0, 3_000_000, numPartitions=12).select(F.pmod(F.hash("id"), F.lit(1000)).alias("k"), "id")
        ids = with_consecutive_ids(df, [F.col("k"), F.col("id")], "new")
        assert ids.agg(F.min("new"), F.max("new"), F.count_distinct("new")).first()[:] == (0, 2_999_999, 3_000_000)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_top_k_per_group_breaks_ties_by_date(spark):
    df = spark.createDataFrame([("r", 1, 10.0), ("r", 2, 10.0), ("r", 3, 9.0), ("s", 1, 1.0)],
                               "g string, d int, v double")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("d")], 2).orderBy("g", "rank").collect()
    assert [(r.g, r.d, r.rank) for r in got] == [("r", 1, 1), ("r", 2, 2), ("s", 1, 1)]


def test_percentile_trim_per_group_matches_brute_force(spark):
    from sensorloom.operators.trimming import percentile_trim
    rows = _rows(seed=11, n=3000)
    df = spark.createDataFrame(rows, "g string, v double")
    got = sorted((r.g or "", r.v) for r in percentile_trim(df, "v", 0.05, 0.95, ["g"]).collect())
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    bands = {g: (_brute(vals, 0.05), _brute(vals, 0.95)) for g, vals in groups.items()}
    expected = sorted((g or "", v) for g, v in rows
                      if v is not None and bands[g][0] <= v <= bands[g][1])
    assert got == expected


def test_filter_recent_keeps_bound_and_future(spark):
    import datetime as dt

    from sensorloom.operators.trimming import filter_recent
    days = [dt.date(2026, 11, 22), dt.date(2026, 11, 23), dt.date(2026, 11, 30),
            dt.date(2026, 12, 31), None]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    kept = sorted(r.d for r in filter_recent(df, "d", 7, "2026-11-30").collect())
    assert kept == [dt.date(2026, 11, 23), dt.date(2026, 11, 30), dt.date(2026, 12, 31)]
