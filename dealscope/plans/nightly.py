"""The nightly refresh: every job in order for one run date.

Each step writes its tables under the run folder; later steps read
them instead of landing visits again, and the last one fills in the scores of the feature table.  A step whose tables are
all stored is not run again, so after a failure the same call resumes
at the first unfinished step.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.opportunities import OPPORTUNITY_FEATURES, opportunity_rows
from ..sources.tables import read_table
from . import classification, crm, indexes, web


def _done(spark: SparkSession, paths: list[str]) -> bool:
    """Whether every table of a step is stored; a write that was cut off leaves
    none to read."""
    try:
        for path in paths:
            spark.read.parquet(path)
        return True
    except AnalysisException:
        return False


def nightly_refresh_job(spark: SparkSession, root: str, run_date, out: str) -> DataFrame:
    """Run landing, web features, CRM landing, master table, feature table,
    classification and quality index for ``run_date`` under ``out``.
    Returns one row per step with its table and row count."""
    features = list(OPPORTUNITY_FEATURES)

    feature_table = f"{out}/feature_table/features"

    def landed():
        return spark.read.parquet(f"{out}/visit_landing/landing")

    def master_step(path):
        features = spark.read.parquet(f"{out}/web_features").drop("record_set_id")
        return crm.master_table_job(spark, root, path, (landed(), features))

    def classify_step(path):
        return classification.classify_opportunities_job(spark, root, run_date, path)

    def index_step(_):
        classes = spark.read.parquet(f"{out}/classification/classes").filter(
            F.col("pred_run_date") == F.lit(run_date).cast("date")).select("id", "cluster_class")
        rows = opportunity_rows(read_table(spark, root, "crm_records")).join(classes, "id")
        return indexes.quality_index_job(spark, rows, features, {"crm": features}, run_date, feature_table)

    steps = [
        ("visit_landing", lambda p: web.visit_landing_job(spark, root, p), ["visit_landing/landing", "visit_landing/quarantine"]),
        ("web_features", lambda p: web.web_activity_feature_job(spark, root, p, landed()), ["web_features"]),
        ("crm_landing", lambda p: crm.crm_landing_job(spark, root, p), ["crm_landing"]),
        ("master", master_step, ["master"]),
        ("feature_table", lambda p: crm.feature_table_job(spark, root, p), ["feature_table/features", "feature_table/rejects"]),
        ("classification", classify_step, [f"classification/{t}" for t in ("classes", "normalized", "centroids")]),
        ("quality_index", index_step, [f"feature_table/features/pred_run_date={run_date}"]),
    ]
    report = []
    for name, run, tables in steps:
        paths = [f"{out}/{table}" for table in tables]
        if not _done(spark, paths):
            run(f"{out}/{name}")
        stored = paths[0]
        report.append((name, stored, spark.read.parquet(stored).count()))
    return spark.createDataFrame(report, "step string, path string, rows long")
