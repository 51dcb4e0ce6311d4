"""Won and lost deals, and a model of what tells them apart.

The model is a logistic regression.  Amounts and durations enter as signed
logarithms, because a few deals are a thousand times larger than most; a
missing value enters as 0 beside a flag that says so, so no row is left out.
Its intercept is not penalised, which keeps the mean probability at the share won.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import nan_to_null

WON, LOST = "09 Closed Won", "10 Closed Lost"
PENALTY = 1e-3


def deal_outcomes(stages: DataFrame) -> DataFrame:
    """``opportunity_id``, ``outcome`` (1 won, 0 lost) and ``closed_on`` of every
    closed deal: its latest closing stage, on one date that with the highest key."""
    closed = stages.filter(F.col("stage_name").isin(WON, LOST))
    return (closed.groupBy("opportunity_id")
            .agg(F.max_by(F.struct("stage_name", "stage_start_date"), F.struct("stage_start_date", "stage_fact_pk")).alias("last"))
            .select("opportunity_id", (F.col("last.stage_name") == WON).cast("int").alias("outcome"),
                    F.col("last.stage_start_date").alias("closed_on")))


def last_open_snapshots(crm: DataFrame, outcomes: DataFrame, features: Sequence[str]) -> DataFrame:
    """The latest snapshot of every opportunity, before it closed if it did, with
    its outcome.  Later snapshots would give the outcome away."""
    rows = crm.join(outcomes, "opportunity_id", "left").filter(
        F.col("closed_on").isNull() | (F.col("last_refreshed_date") < F.col("closed_on")))
    values = F.struct("vs_id", "outcome", *[nan_to_null(c).alias(c) for c in features])
    return (rows.groupBy("opportunity_id").agg(F.max_by(values, F.struct("last_refreshed_date", "vs_id")).alias("last"))
            .select("opportunity_id", "last.*"))


@dataclass
class WinModel:
    """A fitted model, and how well a fit without a fifth of the deals did on them."""

    pipeline: PipelineModel
    held_out: int
    log_loss: float | None
    base_log_loss: float | None  # of always giving the share won


def _fit(rows: DataFrame, features: Sequence[str]) -> PipelineModel:
    values = [f"coalesce(signum({c}) * log1p(abs({c})), 0D) AS __x_{c}, CAST({c} IS NULL AS DOUBLE) AS __no_{c}" for c in features]
    inputs = [f"{kind}{c}" for c in features for kind in ("__x_", "__no_")]
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {', '.join(values)} FROM __THIS__"),
        VectorAssembler(inputCols=inputs, outputCol="__features"),
        LogisticRegression(featuresCol="__features", labelCol="outcome", probabilityCol="__p", predictionCol="__class",
                           rawPredictionCol="__raw", regParam=PENALTY, maxIter=200, tol=1e-9),
    ]).fit(rows)


def win_probability(rows: DataFrame, pipeline: PipelineModel) -> DataFrame:
    """``rows`` with ``win_probability``."""
    return pipeline.transform(rows).select(*rows.columns, vector_to_array("__p")[1].alias("win_probability"))


def mean_log_loss(probability: F.Column) -> F.Column:
    p = F.least(F.greatest(probability, F.lit(1e-15)), F.lit(1 - 1e-15))
    return F.avg(-F.when(F.col("outcome") == 1, F.log(p)).otherwise(F.log(1 - p)))


def learn_outcomes(rows: DataFrame, features: Sequence[str]) -> WinModel | None:
    """Fit on all rows with an outcome (None if there is none).  A first fit leaves
    a fifth of the opportunities out, chosen by their ids, and is measured on them."""
    known = rows.filter(F.col("outcome").isNotNull())
    apart = F.pmod(F.xxhash64("opportunity_id"), F.lit(5)) == 0
    kept, left = known.filter(~apart), known.filter(apart)
    n, share = kept.agg(F.count(F.lit(1)), F.avg("outcome")).first()
    held_out = left.count()
    if not n and not held_out:
        return None
    losses = (None, None)
    if n and held_out:
        losses = win_probability(left, _fit(kept, features)).agg(
            mean_log_loss(F.col("win_probability")), mean_log_loss(F.lit(share))).first()
    return WinModel(_fit(known, features), held_out, *losses)
