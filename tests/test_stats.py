import random

import numpy as np
import pytest

from dealscope.operators import stats


def test_describe_worked_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,)], "x double")
    r = stats.describe(df, ["x"]).first()
    assert r.median == 3.0 and r.qdev == 1.875 and r.min == 1.0 and r.max == 10.0
    one = stats.describe(spark.createDataFrame([(1.0,)], "x double"), ["x"]).first()
    assert one.std is None and one.var is None


def test_histogram_matches_numpy(spark):
    rng = random.Random(2)
    vals = [rng.uniform(-5, 5) for _ in range(500)] + [0.0, 1.0, -5.0]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "x double")
    got = stats.histogram(df, "x").orderBy("bin").collect()
    counts, edges = np.histogram(vals, bins=10)
    assert [r["count"] for r in got] == list(counts)
    assert [r.lo for r in got] == pytest.approx(list(edges[:-1]))
    const = stats.histogram(spark.createDataFrame([(2.0,), (2.0,)], "x double"), "x").orderBy("bin").collect()
    assert [r["count"] for r in const] == [2] + [0] * 9


def test_box_stats_match_numpy(spark):
    rng = random.Random(4)
    rows = [("p", rng.gauss(0, 1)) for _ in range(200)] + [("p", 25.0), ("p", -30.0), ("q", 1.0)]
    got = {r["product"]: r for r in stats.box_stats(spark.createDataFrame(rows, "product string, v double"),
                                                    "v", "product").collect()}
    v = np.array([x for g, x in rows if g == "p"])
    q1, med, q3 = np.percentile(v, [25, 50, 75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert got["p"].q1 == pytest.approx(q1) and got["p"].median == pytest.approx(med)
    assert got["p"].whisker_lo == pytest.approx(v[v >= lo].min()) and got["p"].whisker_hi == pytest.approx(v[v <= hi].max())
    assert got["p"].outliers == int(((v < lo) | (v > hi)).sum())
    assert got["q"].outliers == 0


def test_class_summary_includes_empty_classes(spark):
    df = spark.createDataFrame([(0,), (0,), (3,), (None,)], "cluster_class int")
    out = {r.cluster_class: (r.rows, r.total) for r in stats.class_summary(df).collect()}
    assert out == {0: (2, 4), 1: (0, 4), 2: (0, 4), 3: (1, 4), 4: (0, 4)}
