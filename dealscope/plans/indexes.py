"""Quality index of classified opportunities: 1..100 by distance to the
class centroid, scaled within each class, written back for the run date."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.indexes import SCORE_COLUMNS, quality_index
from ..sources.store import read_stored, write_table


def quality_index_job(spark: SparkSession, classified: DataFrame, features: Sequence[str],
                      categories: Mapping[str, Sequence[str]], run_date, feature_table: str) -> DataFrame:
    """Score classified rows (``id``, ``cluster_class``, features) and write the
    scores back to the feature table at ``feature_table``.

    Its unscored rows with a score become the rows of ``run_date``; a rerun replaces
    that date only.  The unscored rows stay for a rerun to start from, until the next
    CRM landing replaces them.  Returns the scores of ``run_date`` as stored.
    """
    scores = quality_index(classified, features, categories).select("id", *SCORE_COLUMNS).dropDuplicates(["id"])
    unscored = read_stored(spark, feature_table).filter(F.col("pred_run_date").isNull())
    scored = (unscored.drop("pred_run_date", *SCORE_COLUMNS).join(scores.withColumnRenamed("id", "vs_id"), "vs_id")
              .withColumn("pred_run_date", F.lit(run_date).cast("date")))
    # Only the partition of the run date is replaced, never the one being read.
    write_table(scored, feature_table, partition_by=["pred_run_date"])
    stored = read_stored(spark, feature_table).filter(F.col("pred_run_date") == F.lit(run_date).cast("date"))
    return stored.select(F.col("vs_id").alias("id"), *SCORE_COLUMNS, F.col("pred_run_date").cast("date")).distinct()


def export_run(classes: DataFrame, run_date, path: str) -> DataFrame:
    """Store a classification run under its run date, replacing an earlier
    write of the same date and leaving other dates untouched."""
    dated = classes.withColumn("pred_run_date", F.lit(run_date).cast("date"))
    write_table(dated, path, partition_by=["pred_run_date"])
    return read_stored(classes.sparkSession, path)
