"""Web visit jobs: landing, IP screening and geography, action tagging,
recency buckets and the per-visitor web feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ..functions.ids import hex_to_decimal
from ..functions.ip import ipv4_number
from ..operators import web
from ..operators.identity import assign_record_sets, materialize
from ..session import run_folder
from ..sources.store import read_stored, write_table
from ..sources.tables import read_table


def _visits(spark, root):
    return read_table(spark, root, "web_visits")


def screen_ips(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Every visit with its IP verdict; rejected visits are also written to a
    quarantine table."""
    screened = web.screen_ips(_visits(spark, root))
    quarantine = quarantine or run_folder(spark, "ip_quarantine")
    write_table(screened.filter(~F.col("valid")).select("idvisit", "visit_ip"), quarantine)
    return screened


def ip_geo_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Geography of every distinct visit IP from the IP range table."""
    ips = _visits(spark, root).select("visit_ip").distinct().withColumn("ip_number", ipv4_number(F.col("visit_ip")))
    return web.ip_geo_lookup(ips, read_table(spark, root, "ip_ranges"))


def flatten_nested(spark: SparkSession, root: str) -> DataFrame:
    """Visits flattened one level (list elements to rows, struct fields to
    ``parent_child`` columns); copies are flattened too."""
    return web.flatten_nested(_visits(spark, root))


def conform_landing(spark: SparkSession, root: str) -> DataFrame:
    """Flattened visits with IP geography, shaped to the landing schema."""
    visits = _visits(spark, root).withColumn("ip_number", ipv4_number(F.col("visit_ip")))
    flat = web.flatten_actions(visits, ["idvisit", "visitor_id", "visit_ip", "server_date", "visit_count",
                                        "ip_number"])
    geo = web.ip_geo_lookup(flat, read_table(spark, root, "ip_ranges"), "ip_number", web.LANDING_GEO)
    return web.conform_landing(geo)


def visitor_id_decimal(spark: SparkSession, root: str) -> DataFrame:
    """Decimal text of every distinct (exact) visitor id."""
    return web.visitor_id_decimal(_visits(spark, root))


def web_action_join(spark: SparkSession, root: str) -> DataFrame:
    """Visit actions joined to the action log by exact page title."""
    actions = web.action_rows(_visits(spark, root))
    joined = web.join_actions(actions, read_table(spark, root, "action_log"))
    return joined.select("idvisit", "action_pos", "action_id", F.col("action_type").cast("int"),
                         hex_to_decimal(F.col("visitor_id")).alias("visitor_id_dec"))


def web_segment_tag(spark: SparkSession, root: str) -> DataFrame:
    """Joined visit actions tagged with segment and web activity type."""
    actions = web.action_rows(_visits(spark, root))
    joined = web.join_actions(actions, read_table(spark, root, "action_log"))
    tagged = web.tag_segments(joined, read_table(spark, root, "activity_config"))
    return tagged.select("idvisit", "action_pos", "action_id", "segment_id", "web_activity_type_id")


def recency_bucket_table(visits: DataFrame, horizon_days: int = web.DEFAULT_HORIZON_DAYS,
                         percents=web.DEFAULT_BUCKET_PERCENTS) -> DataFrame:
    """The five bucket date ranges counted back from the latest visit date."""
    anchor = visits.agg(F.max("server_date").alias("anchor"))
    buckets = web.recency_buckets(F.col("anchor"), horizon_days, percents)
    return anchor.select(F.explode(F.array(*[
        F.struct(F.lit(b).alias("bucket"), start.alias("start_date"), end.alias("end_date"))
        for b, start, end in buckets])).alias("b")).select("b.*")


def _activity_actions(spark, root, visits=None):
    visits = visits if visits is not None else _visits(spark, root)
    actions = web.action_rows(visits).withColumn("visitor_id", F.lower("visitor_id"))
    joined = web.join_actions(web.matched(actions), read_table(spark, root, "action_log"))
    tagged = web.tag_segments(joined, read_table(spark, root, "activity_config"))
    return tagged.filter(F.col("web_activity_type_id").isNotNull()).withColumn(
        "activity", F.col("web_activity_type_id"))


def bucket_visit_counts(spark: SparkSession, root: str, horizon_days: int = web.DEFAULT_HORIZON_DAYS,
                        percents=web.DEFAULT_BUCKET_PERCENTS) -> DataFrame:
    """Matched visit counts per activity, bucket, visitor and date."""
    visits = _visits(spark, root)
    anchor = visits.select(F.max("server_date")).scalar()
    counts = web.bucket_visit_counts(_activity_actions(spark, root, visits), anchor, horizon_days, percents)
    return counts.select("activity", "bucket", "visitor_id", "server_date", "visits")


def visitor_features(spark: SparkSession, root: str, visits: DataFrame | None = None,
                     horizon_days: int = web.DEFAULT_HORIZON_DAYS, percents=web.DEFAULT_BUCKET_PERCENTS) -> DataFrame:
    """One row per lower-cased visitor with the fifteen activity-by-bucket
    features, dated by the latest visit date."""
    visits = visits if visits is not None else _visits(spark, root)
    anchor = visits.select(F.max("server_date")).scalar()
    counts = web.bucket_visit_counts(_activity_actions(spark, root, visits), anchor, horizon_days, percents)
    features = web.pivot_features(counts, ["visitor_id"])
    return features.select("visitor_id", anchor.alias("date_processed"), *web.feature_columns())


def web_activity_features(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Visitor features upserted into the stored visitor feature table:
    a stored row with the same visitor and date is replaced, others kept."""
    new = visitor_features(spark, root)
    store = store or run_folder(spark, "visitor_features")
    return upsert_stored(spark, new, store, ["visitor_id", "date_processed"])


def upsert_stored(spark: SparkSession, new: DataFrame, store: str, keys, partition_by=None) -> DataFrame:
    """Upsert ``new`` into the table at ``store`` (created if absent) and
    return the stored table.  The merged rows are checkpointed to the shared
    folder first, so overwriting the path they were read from is safe."""
    existing = try_read(spark, store)
    merged = web.upsert(existing, new, keys) if existing is not None else new
    merged = materialize(merged)
    write_table(merged, store, partition_by=partition_by)
    return read_stored(spark, store)


def try_read(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table at ``path``, or None when nothing is stored there."""
    try:
        return read_stored(spark, path)
    except AnalysisException:
        return None


def visit_landing_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land visits: validate IPs, flatten actions, add IP geography.  Writes
    ``landing`` (partitioned by server_date, rewritten per date so a rerun adds
    nothing) and ``quarantine``; returns the landed rows as stored."""
    landed, quarantine = web.land_visits(_visits(spark, root), read_table(spark, root, "ip_ranges"))
    out = out or run_folder(spark, "visit_landing")
    write_table(landed, f"{out}/landing", partition_by=["server_date"], rebalance=False)
    write_table(quarantine, f"{out}/quarantine")
    return read_stored(spark, f"{out}/landing").select(*web.LANDING_COLUMNS)


def geo_visitor_features(landed: DataFrame, action_log: DataFrame, activity_config: DataFrame,
                         anchor, horizon_days: int = web.DEFAULT_HORIZON_DAYS,
                         percents=web.DEFAULT_BUCKET_PERCENTS, known: DataFrame | None = None) -> DataFrame:
    """Web features per (geo key, visitor) from landed rows, with a
    record-set id per geo key and date_processed = anchor.  Geo keys in
    ``known`` keep their ids."""
    rows = web.activity_rows(landed, action_log, activity_config)
    keys = list(web.GEO_KEY) + ["visitor_id"]
    counts = web.bucket_visit_counts(rows, anchor, horizon_days, percents, group_cols=keys)
    features = web.pivot_features(counts, keys)
    with_sets = assign_record_sets(features, list(web.GEO_KEY), known)
    return with_sets.select(*web.GEO_KEY, "visitor_id", "record_set_id", anchor.alias("date_processed"),
                            *web.feature_columns())


def web_activity_feature_job(spark: SparkSession, root: str, store: str | None = None,
                             landed: DataFrame | None = None) -> DataFrame:
    """Landed visits (those stored by an earlier landing, if given) to the web feature table.

    A run covers all visits up to its date, so it replaces the rows of that
    date and leaves other dates alone.  Record-set ids are kept from run to run.
    """
    visits = _visits(spark, root)
    if landed is None:
        landed, _ = web.land_visits(visits, read_table(spark, root, "ip_ranges"))
    anchor = visits.select(F.max("server_date")).scalar()
    store = store or run_folder(spark, "web_features")
    stored = try_read(spark, store)
    known = None if stored is None else stored.select(*web.GEO_KEY, "record_set_id").distinct()
    features = geo_visitor_features(landed, read_table(spark, root, "action_log"),
                                    read_table(spark, root, "activity_config"), anchor, known=known)
    write_table(features, store, partition_by=["date_processed"])
    return read_stored(spark, store).select(*features.columns)


def recount_visitor_features(spark: SparkSession, root: str, visits: DataFrame, store: str) -> DataFrame:
    """Recompute visitor features over every visit received so far and put
    them in place of the stored ones, so buckets reflect late visits whatever
    their arrival time and visitors without a recent visit leave the table."""
    write_table(visitor_features(spark, root, visits), store)
    return read_stored(spark, store)


# --- What the web queries compute, as SQL over the same tables (DuckDB). ---

# A visit's IP parts and its validity: exactly four parts of 1-3 ASCII digits, each <= 255.
_IP_PARTS_SQL = """
SELECT *, coalesce(len(parts) = 4 AND list_bool_and(list_transform(parts,
         lambda x: regexp_full_match(x, '[0-9]{1,3}') AND TRY_CAST(x AS INTEGER) <= 255)), false) AS valid
FROM (SELECT *, string_split(visit_ip, '.') AS parts FROM SOURCE)
"""
_IP_NUMBER_SQL = ("CASE WHEN valid THEN CAST(parts[1] AS BIGINT) * 16777216 + CAST(parts[2] AS BIGINT) * 65536 "
                  "+ CAST(parts[3] AS BIGINT) * 256 + CAST(parts[4] AS BIGINT) END")

SCREEN_IPS_SQL = f"""
SELECT idvisit, visit_ip, valid, {_IP_NUMBER_SQL} AS ip_number
FROM ({_IP_PARTS_SQL.replace("SOURCE", "(SELECT DISTINCT idvisit, visit_ip FROM web_visits)")})
"""

IP_GEO_ENRICH_SQL = f"""
WITH ips AS (
  SELECT visit_ip, {_IP_NUMBER_SQL} AS ip_number
  FROM ({_IP_PARTS_SQL.replace("SOURCE", "(SELECT DISTINCT visit_ip FROM web_visits)")})
)
SELECT i.visit_ip, i.ip_number, r.domain, r.isp, r.city, r.country, r.latitude, r.longitude
FROM ips i LEFT JOIN ip_ranges r ON i.ip_number BETWEEN r.ip_from AND r.ip_to
"""

_ONE_COPY_SQL = "(SELECT * FROM web_visits QUALIFY row_number() OVER (PARTITION BY idvisit) = 1)"

WEB_ACTION_JOIN_SQL = f"""
WITH a AS (
  SELECT idvisit, visitor_id, generate_subscripts(actions, 1) AS action_pos, unnest(actions) AS act
  FROM {_ONE_COPY_SQL}
)
SELECT a.idvisit, CAST(a.action_pos AS INTEGER) AS action_pos, l.action_id, l.type AS action_type,
       CASE WHEN regexp_full_match(a.visitor_id, '[0-9a-fA-F]{{1,16}}')
            THEN CAST(CAST('0x' || a.visitor_id AS UBIGINT) AS VARCHAR) END AS visitor_id_dec
FROM a JOIN action_log l ON a.act.page_title = l.name
"""

WEB_SEGMENT_TAG_SQL = f"""
WITH a AS (
  SELECT idvisit, generate_subscripts(actions, 1) AS action_pos, unnest(actions) AS act
  FROM {_ONE_COPY_SQL}
)
SELECT a.idvisit, CAST(a.action_pos AS INTEGER) AS action_pos, l.action_id, c.segment_id, c.web_activity_type_id
FROM a JOIN action_log l ON a.act.page_title = l.name
LEFT JOIN activity_config c ON l.type = c.action_type_id
"""

# Matched actions tagged with their activity, and the recency buckets of a
# 180-day horizon split 10/15/20/25/30 percent: day offsets 0, 18, 45, 81, 126, 180.
_COUNTS_SQL = f"""
WITH anchor AS (SELECT max(server_date) AS a FROM web_visits),
acts AS (
  SELECT lower(visitor_id) AS visitor_id, server_date, visit_count, matched_status,
         unnest(actions).page_title AS page_title
  FROM {_ONE_COPY_SQL}
),
t AS (
  SELECT a.*, c.web_activity_type_id AS activity
  FROM acts a JOIN action_log l ON a.page_title = l.name
  JOIN activity_config c ON l.type = c.action_type_id
  WHERE a.matched_status IN ('Match', 'MATCH', 'MATCHED')
),
b AS (SELECT * FROM (VALUES (1, 0, 18), (2, 18, 45), (3, 45, 81), (4, 81, 126), (5, 126, 180)) b(bucket, lo, hi))
SELECT activity, bucket, visitor_id, server_date, CAST(sum(visit_count) AS BIGINT) AS visits, any_value(anchor.a) AS anchor
FROM t, b, anchor
WHERE date_diff('day', server_date, anchor.a) BETWEEN b.lo AND b.hi
GROUP BY activity, bucket, visitor_id, server_date
"""

BUCKET_VISIT_COUNTS_SQL = f"SELECT activity, bucket, visitor_id, server_date, visits FROM ({_COUNTS_SQL})"

WEB_ACTIVITY_FEATURES_SQL = (
    f"SELECT visitor_id, any_value(anchor) AS date_processed, "
    + ", ".join(f"CAST(sum(CASE WHEN activity = {a} AND bucket = {b} THEN visits END) AS DOUBLE) "
                f"AS web_act{a}_time_bckt{b}" for a in (1, 2, 3) for b in (1, 2, 3, 4, 5))
    + f" FROM ({_COUNTS_SQL}) GROUP BY visitor_id"
)

VISITOR_ID_DECIMAL_SQL = """
SELECT visitor_id, CASE WHEN regexp_full_match(visitor_id, '[0-9a-fA-F]{1,16}')
                        THEN CAST(CAST('0x' || visitor_id AS UBIGINT) AS VARCHAR) END AS visitor_id_dec
FROM (SELECT DISTINCT visitor_id FROM web_visits)
"""
