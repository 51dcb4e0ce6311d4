"""Report tables: predictor statistics, table profiles, distributions,
class counts and settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..errors import ConfigError
from ..operators import stats
from ..operators.columns import numeric_columns
from ..operators.opportunities import OPPORTUNITY_FEATURES, nan_as_null, opportunity_rows
from ..session import run_folder
from ..sources.store import write_table
from ..sources.tables import read_table

FEATURES = list(OPPORTUNITY_FEATURES)

# --- What the reports compute, as SQL over the same tables (DuckDB). ---

# The numeric columns of crm_records, in table order.
CRM_NUMERIC_COLUMNS = (["vs_id", "qty", "earliest_year", "latest_year", "current_ss", "price", "revenue",
                        "opportunity_value"] + [f"num_days_ss{i}" for i in range(1, 11)] + ["days_in_curr_ss"])


def _no_nan_sql(c: str) -> str:
    """NaN as NULL, NaN recognised by its text (DuckDB may fold isnan() to
    false from Parquet statistics)."""
    return f"CASE WHEN lower(CAST({c} AS VARCHAR)) = 'nan' THEN NULL ELSE CAST({c} AS DOUBLE) END"


TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, "
    f"quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, "
    f"max(v) AS max FROM (SELECT {_no_nan_sql(c)} AS v FROM crm_records)"
    for c in CRM_NUMERIC_COLUMNS)


def _predictor_stats_sql() -> str:
    from .preparation import OPPORTUNITY_ROWS_CTE
    parts = [f"SELECT '{c}' AS column_name, min({c}) AS min, max({c}) AS max, avg({c}) AS mean, "
             f"quantile_cont({c}, 0.5) AS median, stddev_samp({c}) AS std, var_samp({c}) AS var, "
             f"(quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) / 2 AS qdev FROM opp" for c in FEATURES]
    return f"WITH {OPPORTUNITY_ROWS_CTE}\n" + "\nUNION ALL\n".join(parts)


PREDICTOR_STATS_SQL = _predictor_stats_sql()


def _group_stats_sql() -> str:
    from .preparation import OPPORTUNITY_ROWS_CTE
    stacked = "\nUNION ALL\n".join(f"SELECT id, '{c}' AS column_name, {c} AS v FROM opp" for c in FEATURES)
    return f"""WITH {OPPORTUNITY_ROWS_CTE},
long AS ({stacked}),
groups AS (SELECT DISTINCT feature_sub_type AS group_name, feature_name FROM predictor_catalog
           WHERE feature_sub_type IS NOT NULL),
totals AS (
  SELECT long.id, groups.group_name, coalesce(sum(long.v), 0.0) AS t
  FROM long JOIN groups ON long.column_name = groups.feature_name
  GROUP BY long.id, groups.group_name
)
SELECT group_name, min(t) AS min, max(t) AS max, avg(t) AS mean, quantile_cont(t, 0.5) AS median,
       stddev_samp(t) AS std, var_samp(t) AS var,
       (quantile_cont(t, 0.75) - quantile_cont(t, 0.25)) / 2 AS qdev
FROM totals GROUP BY group_name"""


GROUP_STATS_SQL = _group_stats_sql()

BOX_STATS_SQL = f"""
WITH v AS (SELECT product, {_no_nan_sql("price")} AS x FROM crm_records),
q AS (SELECT product, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3
      FROM v WHERE x IS NOT NULL GROUP BY product)
SELECT q.product, q1, median, q3,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_hi,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM v JOIN q ON v.product = q.product
WHERE x IS NOT NULL
GROUP BY q.product, q1, median, q3
"""

HISTOGRAM_SQL = f"""
WITH v AS (SELECT {_no_nan_sql("price")} AS x FROM crm_records),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
bins AS (
  SELECT i AS bin,
         CASE WHEN i - 1 >= 10 THEN hi ELSE lo + (i - 1) * ((hi - lo) / 10) END AS blo,
         CASE WHEN i >= 10 THEN hi ELSE lo + i * ((hi - lo) / 10) END AS bhi,
         lo, hi
  FROM b, range(1, 11) t(i))
SELECT CAST(bin AS INTEGER) AS bin, blo AS lo, bhi AS hi,
       (SELECT count(*) FROM v
        WHERE v.x IS NOT NULL AND ((v.x >= blo AND v.x < bhi)
                                   OR (bin = 10 AND lo < hi AND v.x = bhi)
                                   OR (bin = 1 AND lo = hi))) AS count
FROM bins
"""

SEGMENT_SETTINGS_SQL = """
SELECT segment_id, web_activity_type_id, min(segment_name) AS segment_name,
       min(web_activity_bucket_name) AS web_activity_bucket_name,
       count(DISTINCT action_type_id) AS action_types
FROM activity_config GROUP BY segment_id, web_activity_type_id
"""

SETTINGS_TABLES_SQL = "SELECT feature_id, feature_name, data_source_cat, final_wt FROM predictor_catalog"


def predictor_stats(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every predictor of the latest opportunity rows."""
    return stats.describe(opportunity_rows(read_table(spark, root, "crm_records")), FEATURES)


def catalog_groups(catalog: DataFrame, features, group_col: str = "feature_sub_type") -> dict[str, list[str]]:
    """Feature group -> features, from catalog rows whose name equals a
    column exactly.  The catalog is a small fixed lookup table."""
    rows = (catalog.filter(F.col("feature_name").isin(list(features)) & F.col(group_col).isNotNull())
            .select(group_col, "feature_name").distinct().collect())
    groups: dict[str, list[str]] = {}
    for r in rows:
        groups.setdefault(r[group_col], []).append(r["feature_name"])
    return {g: [f for f in features if f in cols] for g, cols in sorted(groups.items())}


def selected_groups(groups: dict[str, list[str]], include=None, ignore=None) -> dict[str, list[str]]:
    """The groups named in ``include``, or all but those in ``ignore``; unknown
    names have no effect, and without a list all groups are taken."""
    if include is not None and ignore is not None:
        raise ConfigError("give either the groups to include or those to ignore")
    if include is not None:
        return {g: c for g, c in groups.items() if g in include}
    return {g: c for g, c in groups.items() if g not in (ignore or ())}


def interaction_group_stats(interactions: DataFrame, include=None, ignore=None) -> DataFrame:
    """Statistics of every count column of the selected families of interactions,
    and of each family's total per row (named like the family)."""
    families: dict[str, list[str]] = {}
    for c in interactions.columns:
        if "_time_bckt" in c:
            families.setdefault(c.split("_time_bckt")[0], []).append(c)
    groups = selected_groups(families, include, ignore)
    columns = [c for group in groups.values() for c in group]
    rows = nan_as_null(interactions).select(*columns)
    totals = [sum((F.coalesce(F.col(c), F.lit(0.0)) for c in group), F.lit(0.0)).alias(g) for g, group in groups.items()]
    found = stats.describe(rows.select("*", *totals), columns + list(groups))
    return found.select(F.regexp_extract("column_name", "^(.*?)(_time_bckt.*)?$", 1).alias("group_name"), "*")


def selected_group_stats(spark: SparkSession, root: str, include=("num_pos_chat", "num_neg_chat", "no_such_group"),
                         ignore=("opentasks", "Num_Pos_Chat")) -> DataFrame:
    """Interaction statistics for a list of families, and for all but another list."""
    interactions = read_table(spark, root, "interactions")
    chosen = interaction_group_stats(interactions, include=include).withColumn("mode", F.lit("include"))
    others = interaction_group_stats(interactions, ignore=ignore).withColumn("mode", F.lit("ignore"))
    return chosen.unionByName(others).select(
        "mode", "group_name", "column_name", "min", "max", "mean", "median", "std", "var", "qdev")


def group_stats(spark: SparkSession, root: str, group_col: str = "feature_sub_type") -> DataFrame:
    """Statistics of per-row group totals for each catalog group of predictors."""
    groups = catalog_groups(read_table(spark, root, "predictor_catalog"), FEATURES, group_col)
    return stats.describe_groups(opportunity_rows(read_table(spark, root, "crm_records")), groups)


def table_profile(spark: SparkSession, root: str, table: str = "crm_records") -> DataFrame:
    """Profile of every numeric column of a table (all rows, NaN as NULL)."""
    df = nan_as_null(read_table(spark, root, table))
    return stats.profile(df, numeric_columns(df))


def histogram(spark: SparkSession, root: str, column: str = "price") -> DataFrame:
    """Ten equal-width bins of a CRM column."""
    return stats.histogram(nan_as_null(read_table(spark, root, "crm_records")), column)


def box_stats(spark: SparkSession, root: str, column: str = "price", group: str = "product") -> DataFrame:
    """Box-plot numbers of a CRM column per group."""
    return stats.box_stats(nan_as_null(read_table(spark, root, "crm_records")), column, group)


def settings_tables(spark: SparkSession, root: str) -> DataFrame:
    """Predictor weights by data-source category."""
    return read_table(spark, root, "predictor_catalog").select("feature_id", "feature_name", "data_source_cat",
                                                               "final_wt")


def segment_settings(spark: SparkSession, root: str) -> DataFrame:
    """Web activity segments with their action-type counts."""
    cfg = read_table(spark, root, "activity_config")
    return cfg.groupBy("segment_id", "web_activity_type_id").agg(
        F.min("segment_name").alias("segment_name"), F.min("web_activity_bucket_name").alias("web_activity_bucket_name"),
        F.count_distinct("action_type_id").alias("action_types"))


def opportunity_report_job(spark: SparkSession, root: str, classes: DataFrame, out: str | None = None) -> DataFrame:
    """Report tables of one classification run, written under ``out``:
    class counts, input summary, predictor statistics, weights and
    segments.  Returns the class counts."""
    from .preparation import input_summary
    out = out or run_folder(spark, "opportunity_report")
    counts = stats.class_summary(classes)
    write_table(counts, f"{out}/class_summary")
    write_table(input_summary(spark, root), f"{out}/input_summary")
    write_table(predictor_stats(spark, root), f"{out}/predictor_stats")
    write_table(settings_tables(spark, root), f"{out}/weights")
    write_table(segment_settings(spark, root), f"{out}/segments")
    return spark.read.parquet(f"{out}/class_summary")
