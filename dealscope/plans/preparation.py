"""Feature preparation reports over the latest opportunity rows.

Each report returns long form - one row per (id, feature column) - so that
tables of any width compare and store the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..errors import DataError
from ..operators import prepare
from ..operators.columns import (column_positions, constant_columns, drop_named_columns,
                                 keep_numeric_columns, numeric_columns, stage_feature_columns)
from ..operators.opportunities import OPPORTUNITY_FEATURES, latest_snapshot, nan_as_null, opportunity_rows, to_long
from ..sources.tables import read_table

FEATURES = list(OPPORTUNITY_FEATURES)


# --- What the preparation reports compute, as SQL over the same tables
# (DuckDB).  ``opp`` is the latest opportunity rows; each report projects
# every feature with one expression and stacks the results into long form.
# NaN is recognised by its text: DuckDB may fold isnan() to false from the
# Parquet column statistics, which do not record NaN.

OPPORTUNITY_ROWS_CTE = (
    "opp AS (SELECT vs_id AS id, current_ss AS stage, "
    + ", ".join(f"CASE WHEN lower(CAST({c} AS VARCHAR)) = 'nan' THEN NULL ELSE CAST({c} AS DOUBLE) END AS {c}"
                for c in FEATURES)
    + " FROM crm_records WHERE last_refreshed_date = (SELECT max(last_refreshed_date) FROM crm_records))")

_MEAN_FILLED_SQL = (
    "filled AS (SELECT id, " + ", ".join(f"coalesce({c}, avg({c}) OVER ()) AS {c}" for c in FEATURES)
    + " FROM opp)")


def _stacked_sql(value: str, source: str = "opp", ctes: str = OPPORTUNITY_ROWS_CTE) -> str:
    """Long form of ``value`` (SQL over ``{c}``, the feature) for every feature."""
    parts = [f"SELECT id, '{c}' AS column_name, CAST({value.format(c=c)} AS DOUBLE) AS value FROM {source}"
             for c in FEATURES]
    return f"WITH {ctes}\n" + "\nUNION ALL\n".join(parts)


IMPUTE_MISSING_SQL = _stacked_sql("coalesce({c}, avg({c}) OVER ())")

MINMAX_SCALE_SQL = _stacked_sql(
    "CASE WHEN {c} IS NULL THEN NULL WHEN max({c}) OVER () = min({c}) OVER () THEN 0 "
    "ELSE ({c} - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ()) END")

RANGE_NORMALIZE_SQL = _stacked_sql(
    "CASE WHEN max({c}) OVER () = min({c}) OVER () THEN NULL "
    "ELSE ({c} - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ()) * 99.0 + 1.0 END")

APPLY_WEIGHTS_SQL = _stacked_sql(
    "{c} * coalesce((SELECT product(final_wt) FROM predictor_catalog "
    "WHERE feature_name = '{c}' AND final_wt IS NOT NULL), 1.0)")

ZSCORE_SCALE_SQL = _stacked_sql(
    "CASE WHEN {c} IS NULL THEN NULL WHEN stddev_pop({c}) OVER () = 0 THEN 0 "
    "ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END",
    "filled", f"{OPPORTUNITY_ROWS_CTE}, {_MEAN_FILLED_SQL}")

DENORMALIZE_SQL = _stacked_sql(
    "CASE WHEN {c} IS NULL THEN NULL WHEN max({c}) OVER () = min({c}) OVER () THEN min({c}) OVER () "
    "ELSE ({c} - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ()) "
    "* (max({c}) OVER () - min({c}) OVER ()) + min({c}) OVER () END")

IDEAL_POINT_SQL = (
    f"WITH {OPPORTUNITY_ROWS_CTE}, {_MEAN_FILLED_SQL}\n"
    + "\nUNION ALL\n".join(
        f"SELECT id, '{c}' AS column_name, {c} AS value, false AS is_ideal FROM filled\n"
        f"UNION ALL SELECT NULL, '{c}', avg({c}), true FROM filled"
        for c in FEATURES))

# The columns of crm_records, in table order.
CRM_COLUMNS = ("vs_id", "customer_id", "opportunity_id", "customer_name", "opportunity_name", "product",
               "product_id", "customer_billing_address", "domain", "contact_email", "matching_key",
               "matched_status", "qty", "earliest_year", "latest_year", "current_ss", "price", "revenue",
               "opportunity_value", *[f"num_days_ss{i}" for i in range(1, 11)], "days_in_curr_ss",
               "last_refreshed_date")


def _distinct_values_sql(c: str) -> str:
    """Distinct non-NULL values of a column, NaN counted as NULL."""
    return (f"count(DISTINCT CASE WHEN lower(CAST({c} AS VARCHAR)) = 'nan' THEN NULL ELSE {c} END)")


DROP_CONSTANT_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position FROM crm_records HAVING {_distinct_values_sql(c)} > 1"
    for i, c in enumerate(CRM_COLUMNS))

KEEP_NUMERIC_COLUMNS_SQL = """
SELECT column_name, CAST(ordinal_position AS INTEGER) AS position
FROM information_schema.columns
WHERE table_name = 'crm_records'
  AND (data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'HUGEINT', 'FLOAT', 'DOUBLE')
       OR data_type LIKE 'DECIMAL%')
"""

_NUMERIC_SQL = ", ".join(f"{_distinct_values_sql(c)} >= 2" for c in
                         ("vs_id", "qty", "earliest_year", "latest_year", "current_ss", "price", "revenue",
                          "opportunity_value", *[f"num_days_ss{i}" for i in range(1, 11)], "days_in_curr_ss"))

INPUT_SUMMARY_SQL = f"""
WITH latest AS (
  SELECT * FROM crm_records WHERE last_refreshed_date = (SELECT max(last_refreshed_date) FROM crm_records)
),
flags AS (SELECT count(*) AS n, list_value({_NUMERIC_SQL}) AS f FROM latest),
cols AS (SELECT count(*) AS c FROM information_schema.columns WHERE table_name = 'crm_records')
SELECT n AS rows, CAST(c AS INTEGER) AS columns,
       CAST(len(list_filter(f, lambda x: x)) AS INTEGER) AS predictors,
       CAST(c - len(list_filter(f, lambda x: x)) AS INTEGER) AS attributes
FROM flags, cols
"""

def _rows(spark: SparkSession, root: str) -> DataFrame:
    return opportunity_rows(read_table(spark, root, "crm_records"))


def impute_missing(spark: SparkSession, root: str, method: str = "mean") -> DataFrame:
    """Feature values with NULLs filled by zeros, the column mean or median."""
    filled = prepare.impute(_rows(spark, root), FEATURES, method)
    return to_long(filled, ["id"], FEATURES)


def ideal_point(spark: SparkSession, root: str, method: str = "mean") -> DataFrame:
    """Mean-filled rows plus the ideal row (column means, NULL id)."""
    filled = prepare.impute(_rows(spark, root).drop("stage"), FEATURES, "mean")
    with_ideal = prepare.append_ideal(filled, FEATURES, method)
    return to_long(with_ideal, ["id", "is_ideal"], FEATURES).select("id", "column_name", "value", "is_ideal")


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    """Features scaled to [0, 1] by min and max; constant columns give 0."""
    return to_long(prepare.minmax_scale(_rows(spark, root), FEATURES), ["id"], FEATURES)


def range_normalize(spark: SparkSession, root: str, low: float = 1.0, high: float = 100.0) -> DataFrame:
    """Features rescaled to [low, high]; constant columns become NULL."""
    return to_long(prepare.range_normalize(_rows(spark, root), FEATURES, low, high), ["id"], FEATURES)


def apply_weights(spark: SparkSession, root: str) -> DataFrame:
    """Features multiplied by their catalog weights."""
    factors = prepare.weight_factors(read_table(spark, root, "predictor_catalog"), FEATURES)
    return to_long(prepare.apply_weights(_rows(spark, root), FEATURES, factors), ["id"], FEATURES)


def zscore_scale(spark: SparkSession, root: str) -> DataFrame:
    """Mean-filled features centred and divided by the population deviation."""
    filled = prepare.impute(_rows(spark, root), FEATURES, "mean")
    return to_long(prepare.zscore_scale(filled, FEATURES), ["id"], FEATURES)


def denormalize(spark: SparkSession, root: str) -> DataFrame:
    """Round trip: scale to [0, 1], then map back to original units."""
    rows = _rows(spark, root)
    bounds = prepare.minmax_bounds(rows, FEATURES)
    scaled = prepare.minmax_scale(rows, FEATURES)
    return to_long(prepare.denormalize(scaled, bounds, FEATURES), ["id"], FEATURES)


def prepare_features(spark: SparkSession, root: str, drop: Sequence[str] = ("vs_id", "current_ss"),
                     ideal_method: str = "mean") -> DataFrame:
    """The configured preparation over every column of the latest CRM rows:
    drop constant columns, drop named columns, keep numeric columns, fill
    NULLs with the mean, append the ideal row, scale to [0, 1] and apply the
    catalog weights.  Raises when no column or row is left or a NULL
    survives."""
    crm = read_table(spark, root, "crm_records")
    latest = nan_as_null(latest_snapshot(crm, same_day=True)).withColumn("id", F.col("vs_id"))
    constant = set(constant_columns(latest, [c for c in latest.columns if c != "id"]))
    df = latest.select(*[c for c in latest.columns if c not in constant])
    df = drop_named_columns(df, list(drop))
    df = keep_numeric_columns(df)
    features = [c for c in df.columns if c != "id"]
    if not features:
        raise DataError("preparation left no feature column")
    df = df.select("id", *[F.col(c).cast("double").alias(c) for c in features])
    df = prepare.impute(df, features, "mean")
    df = prepare.append_ideal(df, features, ideal_method)
    df = prepare.minmax_scale(df, features)
    factors = prepare.weight_factors(read_table(spark, root, "predictor_catalog"), features)
    df = prepare.apply_weights(df, features, factors)
    prepare.check_prepared(df, features)
    return to_long(df, ["id", "is_ideal"], features).select("id", "column_name", "value", "is_ideal")


def drop_constant_columns(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the CRM table kept by the constant-column filter, with
    their 1-based positions."""
    crm = read_table(spark, root, "crm_records")
    drop = set(constant_columns(crm))
    kept = [(c, i + 1) for i, c in enumerate(crm.columns) if c not in drop]
    return spark.createDataFrame(kept, "column_name string, position int")


def drop_named_columns_report(spark: SparkSession, root: str, names: Sequence[str]) -> DataFrame:
    """Columns left after dropping ``names`` (case-sensitive, unknown ignored)."""
    crm = read_table(spark, root, "crm_records")
    return spark.createDataFrame(column_positions(drop_named_columns(crm, names), crm),
                                 "column_name string, position int")


def keep_numeric_columns_report(spark: SparkSession, root: str) -> DataFrame:
    """Numeric (non-boolean) columns of the CRM table with their positions."""
    crm = read_table(spark, root, "crm_records")
    return spark.createDataFrame(column_positions(keep_numeric_columns(crm), crm),
                                 "column_name string, position int")


def stage_features(spark: SparkSession, root: str, prefix: str = "num_days_ss") -> DataFrame:
    """For each stage with rows: the feature columns kept for it and the
    number of rows in that stage."""
    rows = _rows(spark, root)
    counts = rows.filter(F.col("stage").isNotNull()).groupBy("stage").count()
    cols = ["stage"] + FEATURES
    kept = [(s, c) for s in range(1, 11) for c in stage_feature_columns(cols, s, prefix, "stage")]
    layout = spark.createDataFrame(kept, "stage int, column_name string")
    return (layout.join(F.broadcast(counts), "stage")
            .select("stage", "column_name", F.col("count").cast("long").alias("rows")))


def input_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows and columns of the clustering input; predictors are numeric
    columns with at least two distinct values, attributes the rest."""
    crm = nan_as_null(latest_snapshot(read_table(spark, root, "crm_records")))
    numeric = numeric_columns(crm)
    constant = set(constant_columns(crm, numeric))
    predictors = [c for c in numeric if c not in constant]
    n = crm.count()
    return spark.createDataFrame([(n, len(crm.columns), len(predictors), len(crm.columns) - len(predictors))],
                                 "rows long, columns int, predictors int, attributes int")
