"""Web visits: validation, flattening, IP geography, action tagging, recency
buckets and per-visitor activity features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..errors import ConfigError
from ..functions.ids import hex_to_decimal
from ..functions.ip import ipv4_is_valid, ipv4_number
from .columns import flatten

# Link statuses that count as a match (compared exactly).
MATCHED_STATUSES = ("Match", "MATCH", "MATCHED")
# Recency-bucket settings of the web source: horizon in days and the share of
# it (percent) covered by buckets 1..5, newest first.
DEFAULT_HORIZON_DAYS = 180
DEFAULT_BUCKET_PERCENTS = (10, 15, 20, 25, 30)
ACTIVITIES = (1, 2, 3)
BUCKETS = (1, 2, 3, 4, 5)
GEO_KEY = ("domain", "isp", "latitude_derived", "longitude_derived")
# IP range join: ranges are copied into every /16 block they cover.
IP_BIN_SHIFT = 16


def one_copy_per_visit(visits: DataFrame) -> DataFrame:
    """Resent copies share an idvisit and are equal; keep one.  Copies are brought
    together first, as sorting whole visits before that removes next to none."""
    return visits.repartition("idvisit").dropDuplicates(["idvisit"])


def screen_ips(visits: DataFrame) -> DataFrame:
    """One row per visit with ``valid`` and ``ip_number`` (NULL if invalid)."""
    return one_copy_per_visit(visits).select(
        "idvisit", "visit_ip", ipv4_is_valid(F.col("visit_ip")).alias("valid"),
        ipv4_number(F.col("visit_ip")).alias("ip_number"))


def flatten_actions(visits: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """One row per action (``action_pos`` 1-based); an empty or NULL list
    gives one row with ``action_pos`` 0 and NULL action fields."""
    keep = list(keep) if keep is not None else [c for c in visits.columns if c != "actions"]
    exploded = visits.select(*keep, F.posexplode_outer("actions").alias("__pos", "__a"))
    return exploded.select(
        *keep,
        F.when(F.col("__a").isNull() & F.col("__pos").isNull(), F.lit(0))
        .otherwise(F.col("__pos") + 1).cast("int").alias("action_pos"),
        F.col("__a.type").alias("action_type"), F.col("__a.url").alias("action_url"),
        F.col("__a.page_title").alias("action_details_page_title"),
        F.col("__a.time_spent").cast("int").alias("time_spent"))


def flatten_nested(visits: DataFrame, id_cols: Sequence[str] = ("idvisit", "visitor_id")) -> DataFrame:
    """Flatten one level: list elements to rows, struct fields to
    ``parent_child`` columns.  Every input row is flattened (copies too)."""
    return flatten(visits.select(*id_cols, "actions", "custom"))


def ip_range_table(ranges: DataFrame) -> DataFrame:
    """Ranges keyed by the /16 blocks they cover.  Ranges never overlap, so
    the table has at most (ranges + 65536) rows."""
    return ranges.select(
        F.explode(F.sequence(F.shiftright("ip_from", IP_BIN_SHIFT), F.shiftright("ip_to", IP_BIN_SHIFT)))
        .alias("__bin"), "*")


def ip_geo_lookup(df: DataFrame, ranges: DataFrame, ip_number_col: str = "ip_number",
                  columns: dict | None = None) -> DataFrame:
    """Left range join: each row gets the columns of the range with
    ip_from <= ip_number <= ip_to (NULL when none).  An equi-join on the /16
    block plus the range condition.  The range table is broadcast when its
    row count is checked to be small; otherwise both sides shuffle on the
    block (adaptive execution splits a block that holds many visits)."""
    columns = columns or {"domain": "domain", "isp": "isp", "city": "city", "country": "country",
                          "latitude": "latitude", "longitude": "longitude"}
    table = ip_range_table(ranges).select(
        "__bin", F.col("ip_from").alias("__from"), F.col("ip_to").alias("__to"),
        *[F.col(src).alias(f"__r_{dst}") for src, dst in columns.items()])
    left = df.withColumn("__lbin", F.shiftright(F.col(ip_number_col), IP_BIN_SHIFT))
    cond = ((left["__lbin"] == table["__bin"]) & (left[ip_number_col] >= table["__from"])
            & (left[ip_number_col] <= table["__to"]))
    joined = left.join(table, cond, "left")
    return joined.select(*df.columns, *[F.col(f"__r_{dst}").alias(dst) for dst in columns.values()])


LANDING_GEO = {"domain": "domain", "isp": "isp", "city": "web_city", "country": "web_country",
               "latitude": "latitude_derived", "longitude": "longitude_derived"}

LANDING_COLUMNS = ("idvisit", "action_pos", "visitor_id", "visitor_type", "visit_ip", "server_date",
                   "server_timestamp", "visit_count", "matching_key", "matched_status", "action_type",
                   "action_url", "action_details_page_title", "time_spent", "domain", "isp", "web_city",
                   "web_country", "latitude_derived", "longitude_derived")


VISITS_PER_PART = 100_000  # a date with more visits is shared among tasks


def land_visits(visits: DataFrame, ranges: DataFrame, seen: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(landed rows, quarantine).  Landed: one row per (visit, action) of
    visits with a valid IP, visitor id lower-cased, IP geography attached.
    Quarantine: one row per visit with an invalid IP, with its ``visit_ip``.

    Visits with the idvisit and server_date of a row of ``seen`` aren't landed.
    Landed rows come together by date, ready to be written in such partitions.
    Visits take one shuffle for that and for dropping copies, which share their
    date, and are flattened after it.  Their places are looked up by IP alone and sent
    along, so that a range table too large to broadcast doesn't shuffle visits again."""
    valid = ipv4_is_valid(F.col("visit_ip"))
    quarantine = one_copy_per_visit(visits.filter(~valid).select("idvisit", "visit_ip"))
    good = (visits.filter(valid).drop("custom", "loaded_at").withColumn("visitor_id", F.lower("visitor_id"))
            .withColumn("ip_number", ipv4_number(F.col("visit_ip"))))
    arrived = good.withColumn("__seen", F.lit(False))
    if seen is not None:
        arrived = arrived.unionByName(seen.select("idvisit", "server_date", F.lit(True).alias("__seen")), allowMissingColumns=True)
    # One row per date: a calendar-bounded table.
    dates = visits.groupBy("server_date").agg(F.ceil(F.count(F.lit(1)) / VISITS_PER_PART).alias("__parts"))
    arrived = (arrived.join(F.broadcast(dates), "server_date", "left")
               .withColumn("__part", F.pmod(F.xxhash64("idvisit"), F.coalesce("__parts", F.lit(1)))).drop("__parts"))
    where = ["server_date", "__part", "ip_number"]
    places = ip_geo_lookup(arrived.filter("NOT __seen").select(*where), ranges, "ip_number", LANDING_GEO)
    places = places.select(*where, F.struct(*LANDING_GEO.values()).alias("__place"))
    together = (arrived.unionByName(places, allowMissingColumns=True).repartition("server_date", "__part")
                .withColumn("__place", F.max("__place").over(Window.partitionBy(*where))).filter("__seen IS NOT NULL"))
    copies = Window.partitionBy("server_date", "__part", "idvisit").orderBy(F.desc("__seen"))
    one = together.withColumn("__copy", F.row_number().over(copies)).filter("__copy = 1 AND NOT __seen").select("*", "__place.*")
    return flatten_actions(one).select(*LANDING_COLUMNS), quarantine


def conform_landing(flat: DataFrame) -> DataFrame:
    """Landing columns only, cast to their types, NaN as NULL."""
    types = {"idvisit": "long", "visitor_id": "string", "visit_ip": "string",
             "action_details_page_title": "string", "server_date": "date", "visit_count": "long",
             "domain": "string", "isp": "string", "web_city": "string", "web_country": "string",
             "latitude_derived": "double", "longitude_derived": "double"}
    cols = []
    for c, t in types.items():
        v = F.col(c).cast(t)
        if t == "double":
            v = F.nanvl(v, F.lit(None).cast("double"))
        cols.append(v.alias(c))
    return flat.select(*cols)


def visitor_id_decimal(visits: DataFrame) -> DataFrame:
    return visits.select("visitor_id").distinct().select(
        "visitor_id", hex_to_decimal(F.col("visitor_id")).alias("visitor_id_dec"))


def action_rows(visits: DataFrame) -> DataFrame:
    """(visit, action) rows of one copy per visit, with 1-based positions."""
    one = one_copy_per_visit(visits)
    return one.select("*", F.posexplode("actions").alias("__pos", "__a")).select(
        *[c for c in one.columns if c not in ("actions",)],
        (F.col("__pos") + 1).cast("int").alias("action_pos"),
        F.col("__a.page_title").alias("page_title"))


def join_actions(actions: DataFrame, action_log: DataFrame, title_col: str = "page_title") -> DataFrame:
    """Inner join of actions to the (small, fixed) action log on exact page
    title; a name listed twice gives two rows."""
    log = action_log.select(F.col("action_id"), F.col("name").alias("__name"), F.col("type").alias("action_type"))
    return actions.join(log, actions[title_col] == log["__name"], "inner").drop("__name")


def tag_segments(tagged: DataFrame, activity_config: DataFrame) -> DataFrame:
    """Left join of action types to the client's settings: segment and web
    activity type; types without settings keep NULLs.  Setting keys must be
    unique."""
    cfg = activity_config.select(F.col("action_type_id"), "segment_id", "web_activity_type_id")
    return tagged.join(cfg, tagged["action_type"] == cfg["action_type_id"], "left").drop("action_type_id")


def bucket_offsets(horizon_days: int, percents: Sequence[int | None]) -> list[int]:
    """off[0] = 0, off[i] = floor((p1 + ... + pi) * horizon / 100) in integer
    arithmetic; a NULL or 0 percent counts as 20."""
    if len(percents) != 5:
        raise ConfigError("five bucket percents are needed")
    total = 0
    offs = [0]
    for p in percents:
        total += p if p else 20
        offs.append(total * horizon_days // 100)
    return offs


def recency_buckets(anchor: Column, horizon_days: int = DEFAULT_HORIZON_DAYS,
                    percents: Sequence[int | None] = DEFAULT_BUCKET_PERCENTS) -> list[tuple[int, Column, Column]]:
    """(bucket, start_date, end_date) expressions for buckets 1..5 counted back
    from ``anchor``; both ends are included."""
    offs = bucket_offsets(horizon_days, percents)
    return [(b, F.date_sub(anchor, offs[b]), F.date_sub(anchor, offs[b - 1])) for b in BUCKETS]


def bucket_membership(date_col: Column, anchor: Column, horizon_days: int, percents,
                      edges: str = "closed") -> Column:
    """Array holding, for buckets 1..5, the bucket number when the date falls
    in it and NULL otherwise.  With closed edges a date on an edge is in both
    neighbouring buckets; with ``half_open`` the newer bucket wins."""
    offs = bucket_offsets(horizon_days, percents)
    age = F.datediff(anchor, date_col)
    members = []
    for b in BUCKETS:
        lo, hi = offs[b - 1], offs[b]
        if edges == "closed":
            cond = (age >= lo) & (age <= hi)
        elif edges == "half_open":
            cond = ((age > lo) | (F.lit(b == 1) & (age == lo))) & (age <= hi)
        else:
            raise ConfigError(f"unknown bucket edges {edges!r}")
        members.append(F.when(cond, F.lit(b)))
    return F.array(*members)


def matched(df: DataFrame, status_col: str = "matched_status") -> DataFrame:
    return df.filter(F.col(status_col).isin(*MATCHED_STATUSES))


def bucket_visit_counts(activity_rows: DataFrame, anchor: Column, horizon_days: int = DEFAULT_HORIZON_DAYS,
                        percents=DEFAULT_BUCKET_PERCENTS, group_cols: Sequence[str] = ("visitor_id",),
                        edges: str = "closed") -> DataFrame:
    """Sum of visit_count per (activity, bucket, group columns, server_date).

    ``activity_rows`` hold ``activity``, ``server_date``, ``visit_count`` and
    the group columns.  Partial aggregation keeps a hot visitor cheap.
    """
    rows = (activity_rows.select(
        "activity", *group_cols, "server_date", "visit_count",
        F.explode(bucket_membership(F.col("server_date"), anchor, horizon_days, percents, edges)).alias("bucket"))
        .filter(F.col("bucket").isNotNull()))
    return rows.groupBy("activity", "bucket", *group_cols, "server_date").agg(
        F.sum("visit_count").cast("long").alias("visits"))


def feature_columns() -> list[str]:
    return [f"web_act{a}_time_bckt{b}" for a in ACTIVITIES for b in BUCKETS]


def pivot_features(counts: DataFrame, group_cols: Sequence[str], value_col: str = "visits") -> DataFrame:
    """One row per group with web_act{a}_time_bckt{b} = sum of visits of
    activity a in bucket b (NULL when none).  A fixed value list, so a
    single aggregate with conditional sums."""
    return counts.groupBy(*group_cols).agg(*[
        F.sum(F.when((F.col("activity") == a) & (F.col("bucket") == b), F.col(value_col))).cast("double")
        .alias(f"web_act{a}_time_bckt{b}") for a in ACTIVITIES for b in BUCKETS])


def upsert(existing: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``new`` replace rows of ``existing`` with the same keys
    (NULL-safe); other existing rows are kept."""
    keys = list(keys)
    cond = None
    for k in keys:
        c = existing[k].eqNullSafe(new[k])
        cond = c if cond is None else cond & c
    kept = existing.join(new.select(*keys), cond, "left_anti")
    return kept.unionByName(new.select(*existing.columns))


def activity_rows(landed: DataFrame, action_log: DataFrame, activity_config: DataFrame,
                  title_col: str = "action_details_page_title") -> DataFrame:
    """Matched (visit, action) rows joined exactly to the action log by page
    title and tagged with their web activity type (1..3); unmatched titles
    and types without settings drop."""
    rows = matched(landed)
    if "action_type" in rows.columns:
        rows = rows.drop("action_type")
    joined = join_actions(rows, action_log, title_col)
    tagged = tag_segments(joined, activity_config)
    return tagged.filter(F.col("web_activity_type_id").isNotNull()).withColumn(
        "activity", F.col("web_activity_type_id"))
