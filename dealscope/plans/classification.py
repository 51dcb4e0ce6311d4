"""Opportunity classification jobs and reports.

Opportunities of the latest CRM snapshot are prepared, clustered into five
classes with k-means and the classes ranked by how close their centre lies to
an ideal opportunity (the average one).  The same is repeated within every
sales stage with that stage's own statistics.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..errors import DataError
from ..functions.classes import class_name
from ..operators import prepare
from ..operators.classify import classify, with_run_date
from ..operators.kmeans import assign_to_ranked, fit_kmeans, rank_centers
from ..operators.opportunities import OPPORTUNITY_FEATURES, opportunity_rows, to_long
from ..session import run_folder, shared_dir
from ..sources.store import read_stored, write_table
from ..sources.tables import read_table

FEATURES = list(OPPORTUNITY_FEATURES)
STAGE_PREFIX = "num_days_ss"


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return opportunity_rows(read_table(spark, root, "crm_records"))


def _scaled(rows: DataFrame, zscore: bool) -> DataFrame:
    df = prepare.impute(rows, FEATURES, "mean")
    df = prepare.minmax_scale(df, FEATURES)
    return prepare.zscore_scale(df, FEATURES) if zscore else df


def kmeans_fit(spark: SparkSession, root: str, k: int = 5, restarts: int = 10, max_iter: int = 300,
               seed: int = 1) -> DataFrame:
    """Centres of k-means on mean-filled, min-max scaled, z-scored
    opportunity features; the best of ``restarts`` k-means++ starts."""
    prepared = _scaled(_rows(spark, root), zscore=True)
    fit = fit_kmeans(prepared, FEATURES, k=k, restarts=restarts, max_iter=max_iter, seed=seed)
    return fit.centers.select("label", *FEATURES)


def _factors(spark: SparkSession, root: str) -> dict[str, float]:
    return prepare.weight_factors(read_table(spark, root, "predictor_catalog"), FEATURES)


def classify_by_stage(spark: SparkSession, root: str, k: int = 5, restarts: int = 10) -> DataFrame:
    """Classes within each sales stage; stages with fewer than k rows and rows
    without a stage get NULL."""
    rows = opportunity_rows(read_table(spark, root, "crm_records"), same_day=True)
    result = classify(rows, FEATURES, _factors(spark, root), group_col="stage",
                      stage_prefix=STAGE_PREFIX, k=k, restarts=restarts)
    return result.classes.select("id", F.col("stage").cast("int"),
                                 F.col("cluster_class").alias("cluster_class_by_stage"),
                                 F.col("cluster_class_name").alias("cluster_class_name_by_stage"))


def classify_opportunities(spark: SparkSession, root: str, run_date, grouping: bool = True, k: int = 5,
                           restarts: int = 10) -> DataFrame:
    """Overall class and name, and the class within the stage (NULL when
    ``grouping`` is off), dated ``run_date``.  Empty input gives no rows."""
    full, _ = _classify_all(spark, root, run_date, grouping, k, restarts)
    return full.select("id", "cluster_class", "cluster_class_name", "cluster_class_by_stage", "pred_run_date")


def _classify_all(spark, root, run_date, grouping, k, restarts):
    rows = _rows(spark, root)
    factors = _factors(spark, root)
    if rows.limit(1).count() == 0:
        return _empty_classes(spark), None
    overall = classify(rows, FEATURES, factors, k=k, restarts=restarts)
    out = overall.classes.select("id", "cluster_class", "cluster_class_name")
    if grouping:
        staged = classify(rows, FEATURES, factors, group_col="stage", stage_prefix=STAGE_PREFIX,
                          k=k, restarts=restarts)
        out = out.join(staged.classes.select("id", F.col("cluster_class").alias("cluster_class_by_stage"),
                                             F.col("cluster_class_name").alias("cluster_class_name_by_stage")),
                       "id", "left")
    else:
        out = (out.withColumn("cluster_class_by_stage", F.lit(None).cast("int"))
               .withColumn("cluster_class_name_by_stage", F.lit(None).cast("string")))
    return with_run_date(out, run_date), overall


def _empty_classes(spark):
    return spark.createDataFrame([], "id long, cluster_class int, cluster_class_name string, "
                                     "cluster_class_by_stage int, cluster_class_name_by_stage string, "
                                     "pred_run_date date")


def classify_opportunities_job(spark: SparkSession, root: str, run_date, out: str | None = None,
                               grouping: bool = True, k: int = 5, restarts: int = 10) -> DataFrame:
    """Classify the latest opportunities and store the run under ``out``:
    ``classes``, ``normalized`` (features rescaled to 1..100, long form) and
    ``centroids``, each partitioned by ``pred_run_date``.  Writing the same
    run date again replaces only that date.  Raises on empty input."""
    rows = _rows(spark, root)
    if rows.limit(1).count() == 0:
        raise DataError("no opportunity rows to classify")
    classes, overall = _classify_all(spark, root, run_date, grouping, k, restarts)
    out = out or run_folder(spark, "classification")
    write_table(classes, f"{out}/classes", partition_by=["pred_run_date"])
    normalized = normalized_rows(rows, classes.select("id", "cluster_class"), run_date)
    write_table(normalized, f"{out}/normalized", partition_by=["pred_run_date"])
    centers = with_run_date(overall.centers.select(
        F.col("cluster_class"), class_name(F.col("cluster_class")).alias("cluster_class_name"),
        "distance_to_ideal", *FEATURES), run_date)
    write_table(centers, f"{out}/centroids", partition_by=["pred_run_date"])
    stored = read_stored(spark, f"{out}/classes").filter(F.col("pred_run_date") == F.lit(run_date).cast("date"))
    return stored.select("id", "cluster_class", "cluster_class_name", "cluster_class_by_stage",
                         "cluster_class_name_by_stage", "pred_run_date")


def normalized_rows(rows: DataFrame, classes: DataFrame, run_date, low: float = 1.0,
                    high: float = 100.0) -> DataFrame:
    """Features rescaled to [low, high] before any weights (constant columns
    NULL), every feature column kept, long form, with class and run date."""
    scaled = prepare.range_normalize(rows.select("id", *FEATURES), FEATURES, low, high)
    long = to_long(scaled, ["id"], FEATURES)
    return with_run_date(long.join(classes, "id", "left"), run_date).select(
        "id", "column_name", "value", F.col("cluster_class").cast("int"), "pred_run_date")


def compare_init(spark: SparkSession, root: str, k: int = 5, restarts: int = 10, seed: int = 1) -> DataFrame:
    """Inertia and fit time of k-means++ and random starts on min-max scaled
    features (no z-scoring)."""
    prepared = _scaled(_rows(spark, root), zscore=False)
    shared_dir(spark)
    prepared = prepared.checkpoint(eager=True)
    rows = []
    for mode in ("k-means++", "random"):
        fit = fit_kmeans(prepared, FEATURES, k=k, restarts=restarts, seed=seed, init=mode)
        rows.append((mode, float(sum(fit.costs.values())), float(fit.seconds)))
    return spark.createDataFrame(rows, "init_mode string, inertia double, seconds double")


def principal_axes(df: DataFrame, features) -> tuple[np.ndarray, np.ndarray]:
    """Column means and the two leading principal axes (eigenvectors of the
    covariance matrix), each signed so its largest-magnitude loading is
    positive.  One aggregate of sums and cross products; only the d x d
    matrix reaches the driver."""
    d = len(features)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(c).alias(f"s{i}") for i, c in enumerate(features)]
    for i in range(d):
        for j in range(i, d):
            aggs.append(F.sum(F.col(features[i]) * F.col(features[j])).alias(f"p{i}_{j}"))
    r = df.agg(*aggs).first()
    n = r["n"]
    if not n:
        raise DataError("no rows for principal components")
    mean = np.array([r[f"s{i}"] / n for i in range(d)])
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = r[f"p{i}_{j}"] / n - mean[i] * mean[j]
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:2]
    axes = vecs[:, order].T
    for a in axes:
        if a[np.argmax(np.abs(a))] < 0:
            a *= -1
    return mean, axes


def pca_clusters(spark: SparkSession, root: str, k: int = 5, restarts: int = 10, seed: int = 1) -> DataFrame:
    """Prepared features projected onto the two leading principal axes and
    clustered in that plane; classes ranked by distance to the projected
    ideal (the column means, i.e. the origin)."""
    prepared = _scaled(_rows(spark, root), zscore=False).fillna(0.0, subset=FEATURES)
    mean, axes = principal_axes(prepared, FEATURES)

    def project(a):
        total = F.lit(0.0)
        for j, c in enumerate(FEATURES):
            total = total + (F.col(c) - F.lit(float(mean[j]))) * F.lit(float(a[j]))
        return total

    plane = prepared.select("id", project(axes[0]).alias("pc1"), project(axes[1]).alias("pc2"))
    shared_dir(spark)
    plane = plane.checkpoint(eager=True)
    fit = fit_kmeans(plane, ["pc1", "pc2"], k=k, restarts=restarts, seed=seed)
    ideal = spark.createDataFrame([(0.0, 0.0)], "pc1 double, pc2 double")
    ranked = rank_centers(fit.centers, ideal, ["pc1", "pc2"])
    return assign_to_ranked(plane, ranked, ["pc1", "pc2"]).select("id", "pc1", "pc2", "cluster_class")
