"""Jobs that follow opportunities through time."""

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from dealscope.operators import outcomes
from dealscope.plans import opportunities

from .conftest import duck, rows_equal


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.1", "odd"])
@pytest.mark.parametrize("job, sql", [(opportunities.opportunity_history_job, opportunities.OPPORTUNITY_HISTORY_SQL),
                                      (opportunities.stage_activity_job, opportunities.STAGE_ACTIVITY_SQL)], ids=["history", "activity"])
def test_job_matches_sql(spark, job, sql, folder, sf0001, sf01, odd_dir):
    root = {"sf0.001": sf0001, "sf0.1": sf01, "odd": odd_dir}[folder]
    rows_equal(job(spark, root), duck(root).execute(sql).fetchall())


def test_history_is_the_same_in_any_order_of_loading(spark, sf0001, tmp_path):
    crm = spark.read.parquet(f"{sf0001}/crm_records.parquet")
    want = sorted(map(str, opportunities.extend_history(spark, crm, str(tmp_path / "once")).collect()))
    late = F.dayofyear("last_refreshed_date") % 3
    for part in (2, 0, 1, 0):  # the last one is sent again
        got = opportunities.extend_history(spark, crm.filter(late == part), str(tmp_path / "parts"))
    assert sorted(map(str, got.collect())) == want


def test_win_probabilities_are_calibrated_and_stored(spark, sf01, tmp_path):
    rows = opportunities.win_probability_job(spark, sf01, str(tmp_path)).collect()
    assert len({r.opportunity_id for r in rows}) == len(rows) and all(0 <= r.win_probability <= 1 for r in rows)
    known = [r for r in rows if r.outcome is not None]
    share = sum(r.outcome for r in known) / len(known)
    loss = -sum(math.log(r.win_probability if r.outcome else 1 - r.win_probability) for r in known) / len(known)
    assert abs(sum(r.win_probability for r in known) / len(known) - share) < 0.02
    assert loss <= -(share * math.log(share) + (1 - share) * math.log(1 - share)) + 0.001
    fit, = spark.read.parquet(str(tmp_path / "fits")).collect()
    assert fit.held_out > 0 and fit.log_loss > 0
    PipelineModel.load(str(tmp_path / "models" / fit.model))


def test_outcomes_are_learned_from_what_tells_them_apart(spark):
    rng = np.random.default_rng(2)
    rows = [(f"o{i}", i, None if i % 10 == 0 else int(price > 50 or i % 7 == 0), float(price) if i % 5 else None)
            for i, price in enumerate(rng.integers(1, 100, 2000))]
    df = spark.createDataFrame(rows, "opportunity_id string, vs_id long, outcome int, price double")
    model = outcomes.learn_outcomes(df, ["price"])
    assert model.log_loss < 0.75 * model.base_log_loss
    scores = {r.price: r.win_probability for r in outcomes.win_probability(df, model.pipeline).collect()}
    assert scores[99.0] > 0.8 > scores[None] > 0.2 > scores[2.0]
    assert outcomes.learn_outcomes(df.filter("outcome IS NULL"), ["price"]) is None


def test_a_closed_deal_is_seen_as_it_was_before_it_closed(spark):
    stages = spark.createDataFrame([(1, "a", "10 Closed Lost", "2026-02-01"), (2, "a", "09 Closed Won", "2026-03-01"),
                                    (3, "a", "10 Closed Lost", "2026-03-01"), (4, "b", "07 Proposal", "2026-03-01")],
                                   "stage_fact_pk long, opportunity_id string, stage_name string, stage_start_date string")
    crm = spark.createDataFrame([(1, "a", "2026-02-27"), (2, "a", "2026-02-28"), (3, "a", "2026-03-01"), (5, "b", "2026-04-01"),
                                 (4, "b", "2026-04-01")], "vs_id long, opportunity_id string, last_refreshed_date string")
    closed = outcomes.deal_outcomes(stages.withColumn("stage_start_date", F.to_date("stage_start_date")))
    got = outcomes.last_open_snapshots(crm.withColumn("last_refreshed_date", F.to_timestamp("last_refreshed_date")), closed, [])
    assert {tuple(r) for r in got.collect()} == {("a", 2, 0), ("b", 5, None)}


def test_weekly_classes(spark, sf0001, tmp_path):
    out = str(tmp_path)
    rows = {r.vs_id: r for r in opportunities.weekly_class_history_job(spark, sf0001, out=out, restarts=3).collect()}
    crm = spark.read.parquet(f"{sf0001}/crm_records.parquet").toPandas().set_index("vs_id").sort_index()
    assert set(rows) == set(crm.index)
    crm["week"] = crm.last_refreshed_date.dt.date
    crm["cls"] = [rows[i].cluster_class for i in crm.index]
    for week, part in crm.groupby("week"):
        x = part[opportunities.FEATURES].astype(float)
        x = x.fillna(x.mean()).fillna(0)
        x = ((x - x.mean()) / x.std(ddof=0).replace(0, np.nan)).fillna(0).to_numpy()
        means = np.array([x[part.cls == c].mean(0) for c in range(part.cls.max() + 1)])
        away = np.linalg.norm(x[:, None] - means, axis=2)
        assert (away[range(len(x)), part.cls] <= away.min(1) + 1e-4).all()
        assert (np.diff(np.linalg.norm(means, axis=1)) >= -1e-9).all()
        assert len(means) == min(5, len(np.unique(x.round(9), axis=0)))
    for vs_id, r in rows.items():
        own = crm.loc[vs_id]
        before = crm[(crm.customer_id == own.customer_id) & (crm.opportunity_id == own.opportunity_id) & (crm.week < own.week)]
        assert r.previous_class == (None if before.empty else before.sort_values("week", kind="stable").cls.iloc[-1])
    week = max(r.week for r in rows.values())
    again = opportunities.weekly_class_history_job(spark, sf0001, [week], out, restarts=3).collect()
    assert {r.vs_id: r for r in again} == rows
