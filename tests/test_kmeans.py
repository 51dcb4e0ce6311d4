import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealscope.operators.classify import classify
from dealscope.operators.kmeans import assign_to_ranked, fit_kmeans, rank_centers


@pytest.fixture(params=[0, 2_000_000], ids=["over many tasks", "in one task"], autouse=True)
def task_values(request, monkeypatch):
    """Both ways to fit a group must give such results."""
    monkeypatch.setattr("dealscope.operators.kmeans.TASK_VALUES", request.param)


def blobs(spark, groups=(1,), per=40, seed=3):
    rng = random.Random(seed)
    centres = [(0.0, 0.0), (10.0, 0.0), (0.0, 10.0), (10.0, 10.0), (20.0, 20.0)]
    rows, i = [], 0
    for g in groups:
        for cx, cy in centres:
            for _ in range(per):
                i += 1
                rows.append((i, g, cx + rng.gauss(0, 0.3), cy + rng.gauss(0, 0.3)))
    return spark.createDataFrame(rows, "id long, g int, x double, y double")


def test_separated_blobs_are_recovered_and_centres_are_means(spark):
    df = blobs(spark)
    fit = fit_kmeans(df, ["x", "y"], k=5, restarts=4)
    centers = np.array([[r.x, r.y] for r in fit.centers.collect()])
    pts = np.array([[r.x, r.y] for r in df.collect()])
    nearest = np.argmin(((pts[:, None, :] - centers[None, :, :]) ** 2).sum(-1), axis=1)
    for j in range(5):
        members = pts[nearest == j]
        assert len(members) == 40
        assert np.abs(members.mean(axis=0) - centers[j]).max() < 1e-4
    assert abs(fit.costs[0] - ((pts - centers[nearest]) ** 2).sum()) < 1e-6


def test_groups_fit_independently_and_small_groups_shrink_k(spark):
    df = blobs(spark, groups=(1, 2), per=10).unionByName(
        spark.createDataFrame([(9001, 3, 1.0, 1.0), (9002, 3, 1.0, 1.0), (9003, 3, 5.0, 5.0)],
                              "id long, g int, x double, y double"))
    fit = fit_kmeans(df, ["x", "y"], k=5, group_col="g", restarts=2)
    counts = {r.g: r["count"] for r in fit.centers.groupBy("g").count().collect()}
    assert counts == {1: 5, 2: 5, 3: 2}


def test_ranking_and_assignment(spark):
    centers = spark.createDataFrame([(0, 5.0), (1, 1.0), (2, 3.0)], "label int, x double")
    ideal = spark.createDataFrame([(0.0,)], "x double")
    ranked = {r.label: r.cluster_class for r in rank_centers(centers, ideal, ["x"]).collect()}
    assert ranked == {1: 0, 2: 1, 0: 2}
    rows = spark.createDataFrame([(1, 2.0), (2, 4.9), (3, 0.0)], "id long, x double")
    got = {r.id: r.cluster_class for r in assign_to_ranked(rows, rank_centers(centers, ideal, ["x"]), ["x"]).collect()}
    assert got == {1: 0, 2: 2, 3: 0}


def test_classify_keeps_every_row(spark):
    df = blobs(spark, groups=(1, 2), per=8).withColumnRenamed("g", "stage")
    df = df.unionByName(spark.createDataFrame([(7001, None, 1.0, 2.0), (7002, 9, 1.0, 2.0)],
                                              "id long, stage int, x double, y double"))
    res = classify(df, ["x", "y"], None, group_col="stage", k=5, restarts=2)
    out = {r.id: r for r in res.classes.collect()}
    assert len(out) == df.count()
    assert out[7001].cluster_class is None and out[7002].cluster_class is None
    assert {r.cluster_class for r in res.classes.filter(F.col("stage") == 1).collect()} == {0, 1, 2, 3, 4}
    overall = classify(df, ["x", "y"], None, k=5, restarts=2)
    assert overall.classes.filter("cluster_class IS NULL").count() == 0
