"""Jobs that follow opportunities through time: their history, what visitors did
before each stage, their classes from week to week, and their chance to be won."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.ip import ipv4_is_valid
from ..functions.numeric import nan_to_null
from ..operators import outcomes, prepare
from ..operators.history import versions
from ..operators.kmeans import assign_to_ranked, fit_kmeans, rank_centers
from ..operators.opportunities import OPPORTUNITY_FEATURES
from ..operators.web import ACTIVITIES, matched, one_copy_per_visit
from ..session import run_folder
from ..sources.store import append_table, read_stored, write_table
from ..sources.tables import read_table

FEATURES = list(OPPORTUNITY_FEATURES)
OPPORTUNITY_KEY = ("customer_id", "opportunity_id")
TRACKED = ("product", "current_ss", "matching_key", "matched_status")
HISTORY_BUCKETS = 64


def win_probability_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Probability of every opportunity to be won, learned from the closed ones.

    Under ``out``: ``scores``, each fitted ``models/<id>``, and ``fits``, one row per
    run with the log loss on opportunities that were held out of learning."""
    out = out or run_folder(spark, "win_probability")
    closed = outcomes.deal_outcomes(read_table(spark, root, "stage_facts"))
    features = ["current_ss", *FEATURES]
    rows = outcomes.last_open_snapshots(read_table(spark, root, "crm_records"), closed, features)
    run = uuid.uuid4().hex
    write_table(rows, f"{out}/snapshots/{run}")  # learning passes over them many times
    rows = read_stored(spark, f"{out}/snapshots/{run}")
    model = outcomes.learn_outcomes(rows, features)
    if model is None:
        scored = rows.withColumn("win_probability", F.lit(None).cast("double"))
    else:
        model.pipeline.save(f"{out}/models/{run}")
        fit = [(run, model.held_out, model.log_loss, model.base_log_loss)]
        append_table(spark.createDataFrame(fit, "model string, held_out long, log_loss double, base_log_loss double"), f"{out}/fits")
        scored = outcomes.win_probability(rows, model.pipeline)
    write_table(scored.select("opportunity_id", "vs_id", "outcome", "win_probability"), f"{out}/scores")
    return read_stored(spark, f"{out}/scores")


def extend_history(spark: SparkSession, snapshots: DataFrame, out: str) -> DataFrame:
    """Add CRM snapshots to the history stored under ``out`` and return all of it.

    Snapshots may come late, twice or in any order.  Opportunities are dealt to
    buckets; only buckets with new snapshots are computed again."""
    bucket = F.pmod(F.xxhash64(*OPPORTUNITY_KEY), F.lit(HISTORY_BUCKETS)).cast("int")
    new = snapshots.select(*OPPORTUNITY_KEY, "last_refreshed_date", "vs_id", *TRACKED, bucket.alias("bucket"))
    write_table(new, f"{out}/snapshots", mode="append", partition_by=["bucket"])
    touched = [r.bucket for r in new.select("bucket").distinct().collect()]
    again = read_stored(spark, f"{out}/snapshots").filter(F.col("bucket").isin(touched))
    history = versions(again, [*OPPORTUNITY_KEY, "bucket"], TRACKED, "last_refreshed_date", "vs_id")
    write_table(history, f"{out}/history", partition_by=["bucket"])
    return read_stored(spark, f"{out}/history").select(
        *OPPORTUNITY_KEY, "version", *TRACKED, "valid_from", "valid_to", "snapshots")


def opportunity_history_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """History of every opportunity: one row per period in which its product, stage
    and web link stayed the same."""
    return extend_history(spark, read_table(spark, root, "crm_records"), out or run_folder(spark, "opportunity_history"))


def stage_activity_job(spark: SparkSession, root: str, days: int = 30, out: str | None = None) -> DataFrame:
    """Visits and actions of linked visitors in the ``days`` days before each stage.

    Visits are first summed by matching key and date.  Each stage then meets the
    dates of its window by an equi-join on periods of that length, so neither
    busy visitors nor long histories are paired with whole opportunities."""
    titles = (read_table(spark, root, "action_log").join(read_table(spark, root, "activity_config"), F.col("type") == F.col("action_type_id"))
              .groupBy(F.col("name").alias("page_title"))
              .agg(*[F.count_if(F.col("web_activity_type_id") == a).alias(f"act{a}") for a in ACTIVITIES]))
    acts = [f"act{a}" for a in ACTIVITIES]
    visits = one_copy_per_visit(read_table(spark, root, "web_visits").filter(F.col("matching_key").isNotNull()))
    visits = visits.filter(ipv4_is_valid(F.col("visit_ip"))).select("matching_key", "server_date", "actions")
    done = (visits.select("matching_key", "server_date", F.explode("actions.page_title").alias("page_title"))
            .groupBy("matching_key", "server_date", "page_title").agg(F.count(F.lit(1)).alias("__times"))
            .join(titles, "page_title")
            .groupBy("matching_key", "server_date").agg(*[F.sum(F.col(a) * F.col("__times")).alias(a) for a in acts]))
    daily = (visits.groupBy("matching_key", "server_date").agg(F.count(F.lit(1)).alias("visits"))
             .join(done, ["matching_key", "server_date"], "left")
             .withColumn("__period", F.floor(F.unix_date("server_date") / days)))

    stages = read_table(spark, root, "stage_facts").select("stage_fact_pk", "opportunity_id", "stage_start_date")
    links = (matched(read_table(spark, root, "crm_records")).filter(F.col("matching_key").isNotNull())
             .select("opportunity_id", "matching_key").distinct())
    start = F.unix_date("stage_start_date")
    wanted = stages.join(links, "opportunity_id").withColumn(
        "__period", F.explode(F.sequence(F.floor((start - days) / days), F.floor((start - 1) / days))))
    before = F.datediff("stage_start_date", "server_date")
    found = (wanted.join(daily, ["matching_key", "__period"]).filter(before.between(1, days))
             .groupBy("stage_fact_pk").agg(*[F.sum(c).alias(c) for c in ("visits", *acts)], F.max("server_date").alias("last_visit_date")))
    result = stages.join(found, "stage_fact_pk", "left").select(
        "stage_fact_pk", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("visits", *acts)], "last_visit_date")
    out = out or run_folder(spark, "stage_activity")
    write_table(result, out)
    return read_stored(spark, out)


def weekly_class_history_job(spark: SparkSession, root: str, weeks: Sequence | None = None, out: str | None = None,
                             k: int = 5, restarts: int = 10) -> DataFrame:
    """Classes of the opportunities of every CRM refresh, each with the one that the
    opportunity had before.

    Every refresh date is clustered on its own.  With ``weeks`` (dates) only those are
    classified again, and the others stored under ``out`` stay as they are."""
    crm = read_table(spark, root, "crm_records").withColumn("week", F.to_date("last_refreshed_date"))
    if weeks is not None:
        crm = crm.filter(F.col("week").isin(list(weeks)))
    rows = crm.select("vs_id", *OPPORTUNITY_KEY, F.unix_date("week").alias("__day"), *[nan_to_null(c).alias(c) for c in FEATURES])
    scaled = prepare.impute(rows, FEATURES, "mean", ["__day"]).fillna(0.0, subset=FEATURES)
    out = out or run_folder(spark, "weekly_classes")
    run = f"{out}/scaled/{uuid.uuid4().hex}"
    write_table(prepare.zscore_scale(scaled, FEATURES, ["__day"]), run)
    scaled = read_stored(spark, run)
    fit = fit_kmeans(scaled, FEATURES, k=k, group_col="__day", id_col="vs_id", restarts=restarts)
    # The ideal opportunity is the average one: the origin, once columns are centred.
    ideal = scaled.select("__day").distinct().select("__day", *[F.lit(0.0).alias(c) for c in FEATURES])
    ranked = rank_centers(fit.centers, ideal, FEATURES, "__day")
    classes = assign_to_ranked(scaled, ranked, FEATURES, "__day").select(
        "vs_id", *OPPORTUNITY_KEY, "cluster_class", F.date_from_unix_date("__day").alias("week"))
    write_table(classes, f"{out}/classes", partition_by=["week"])

    stored = read_stored(spark, f"{out}/classes")
    by_week = stored.groupBy(*OPPORTUNITY_KEY, "week").agg(F.max_by("cluster_class", "vs_id").alias("last"))
    before = F.lag("last").over(Window.partitionBy(*OPPORTUNITY_KEY).orderBy("week"))
    return stored.join(by_week.withColumn("previous_class", before), [*OPPORTUNITY_KEY, "week"], "left").select(
        "vs_id", "week", "cluster_class", "previous_class")


# --- What the jobs compute, as SQL over the same tables (DuckDB). ---

OPPORTUNITY_HISTORY_SQL = """
WITH s AS (
  SELECT customer_id, opportunity_id, last_refreshed_date AS t,
         {'product': product, 'current_ss': current_ss, 'matching_key': matching_key, 'matched_status': matched_status} AS v
  FROM crm_records
  QUALIFY row_number() OVER (PARTITION BY customer_id, opportunity_id, last_refreshed_date ORDER BY vs_id DESC) = 1
), m AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w THEN 1 ELSE 0 END AS new
  FROM s WINDOW w AS (PARTITION BY customer_id, opportunity_id ORDER BY t)
), n AS (
  SELECT *, CAST(sum(new) OVER (PARTITION BY customer_id, opportunity_id ORDER BY t) AS INTEGER) AS version FROM m
), g AS (
  SELECT customer_id, opportunity_id, version, any_value(v) AS v, min(t) AS valid_from, count(*) AS snapshots
  FROM n GROUP BY ALL
)
SELECT customer_id, opportunity_id, version, v.product, v.current_ss, v.matching_key, v.matched_status, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id, opportunity_id ORDER BY version) AS valid_to, snapshots
FROM g
"""

STAGE_ACTIVITY_SQL = r"""
WITH links AS (
  SELECT DISTINCT opportunity_id, matching_key FROM crm_records
  WHERE matching_key IS NOT NULL AND matched_status IN ('Match', 'MATCH', 'MATCHED')
), v AS (
  SELECT * FROM web_visits
  WHERE regexp_full_match(visit_ip, '(25[0-5]|2[0-4]\d|1?\d?\d)(\.(25[0-5]|2[0-4]\d|1?\d?\d)){3}')
  QUALIFY row_number() OVER (PARTITION BY idvisit) = 1
), a AS (
  SELECT idvisit, c.web_activity_type_id AS t FROM (SELECT idvisit, unnest(actions).page_title AS title FROM v) x
  JOIN action_log l ON l.name = x.title JOIN activity_config c ON c.action_type_id = l.type
), n AS (
  SELECT v.idvisit, matching_key, server_date, count(*) FILTER (t = 1) AS a1, count(*) FILTER (t = 2) AS a2,
         count(*) FILTER (t = 3) AS a3
  FROM v LEFT JOIN a USING (idvisit) GROUP BY ALL
)
SELECT s.stage_fact_pk, count(n.idvisit) AS visits, CAST(coalesce(sum(a1), 0) AS BIGINT) AS act1,
       CAST(coalesce(sum(a2), 0) AS BIGINT) AS act2, CAST(coalesce(sum(a3), 0) AS BIGINT) AS act3,
       max(server_date) AS last_visit_date
FROM stage_facts s LEFT JOIN links USING (opportunity_id)
LEFT JOIN n ON n.matching_key = links.matching_key AND server_date BETWEEN stage_start_date - 30 AND stage_start_date - 1
GROUP BY s.stage_fact_pk
"""
