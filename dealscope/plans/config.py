"""Classification driven by a user's configuration file (YAML or JSON).

A trial run takes a CSV file and the default settings and classifies
overall only; a registered user's file may name a CSV file, a Parquet
table or a database table, switch preparation steps, and classify within
each sales stage too.  Reports are written next to the classes.
"""

from __future__ import annotations

import copy

import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..errors import ConfigError
from ..operators import prepare
from ..operators.classify import classify, with_run_date
from ..operators.columns import constant_columns, drop_named_columns, numeric_columns
from ..operators.opportunities import nan_as_null
from ..operators.stats import class_summary, describe
from ..session import run_folder
from ..sources.files import read_jdbc_table
from ..sources.store import read_stored, write_table

DEFAULTS = {
    "records": {"source": "csv", "path": None, "table": None, "url": None, "latest_by": None},
    "id_column": "id",
    "grouping_column": None,
    "sales_stage_prefix": "num_days_ss",
    "preprocessing": {"constant_filter": True, "drop_columns": [], "missing": "mean", "ideal": "mean",
                      "weights": None},
    "clustering": {"k": 5, "restarts": 10, "max_iter": 300, "seed": 1},
    "reporting": {"output": None},
}


def deep_merge(base: dict, override: dict) -> dict:
    out = copy.deepcopy(base)
    for k, v in (override or {}).items():
        if isinstance(v, dict) and isinstance(out.get(k), dict):
            out[k] = deep_merge(out[k], v)
        else:
            out[k] = v
    return out


def load_config(spark: SparkSession, path: str) -> dict:
    """Read a YAML or JSON configuration (JSON is YAML) and merge it over the
    defaults.  Unknown top-level keys are a configuration error."""
    text = "\n".join(r.value for r in spark.read.text(path).collect())
    user = yaml.safe_load(text) or {}
    unknown = set(user) - set(DEFAULTS)
    if unknown:
        raise ConfigError(f"unknown settings {sorted(unknown)}")
    return deep_merge(DEFAULTS, user)


def read_records(spark: SparkSession, records: dict) -> DataFrame:
    source = records.get("source")
    if source == "csv":
        df = spark.read.option("header", "true").option("inferSchema", "true").csv(records["path"])
    elif source == "parquet":
        df = spark.read.parquet(records["path"])
    elif source == "database":
        df = read_jdbc_table(spark, records["url"], records["table"], properties=records.get("properties"))
    else:
        raise ConfigError(f"unknown records source {source!r}; use csv, parquet or database")
    latest_by = records.get("latest_by")
    if latest_by:
        df = df.filter(F.col(latest_by) == df.select(F.max(latest_by)).scalar())
    return nan_as_null(df)


def classify_from_config(spark: SparkSession, config_path: str, run_date, trial: bool = False) -> DataFrame:
    """Run classification as configured; write classes and reports under
    ``reporting.output`` and return the classes."""
    cfg = load_config(spark, config_path)
    if trial:
        cfg["grouping_column"] = None
    df = read_records(spark, cfg["records"])
    id_col, group_col = cfg["id_column"], cfg["grouping_column"]
    if id_col not in df.columns:
        raise ConfigError(f"id column {id_col!r} is not in the records")
    pre = cfg["preprocessing"]
    candidates = [c for c in numeric_columns(df) if c not in (id_col, group_col)]
    candidates = drop_named_columns(df.select(*candidates), pre.get("drop_columns") or []).columns
    if pre.get("constant_filter", True):
        drop = set(constant_columns(df, candidates))
        candidates = [c for c in candidates if c not in drop]
    rows = df.select(F.col(id_col).alias("id"),
                     *([F.col(group_col).alias("stage")] if group_col else []),
                     *[F.col(c).cast("double").alias(c) for c in candidates])
    settings = {"missing": pre["missing"], "ideal_method": pre["ideal"]}
    factors = None
    if pre.get("weights"):
        catalog = spark.read.parquet(pre["weights"])
        factors = prepare.weight_factors(catalog, candidates)
    c = cfg["clustering"]
    overall = classify(rows, candidates, factors, k=c["k"], restarts=c["restarts"], max_iter=c["max_iter"],
                       seed=c["seed"], **settings)
    classes = overall.classes.select("id", "cluster_class", "cluster_class_name")
    if group_col:
        staged = classify(rows, candidates, factors, group_col="stage", stage_prefix=cfg["sales_stage_prefix"],
                          k=c["k"], restarts=c["restarts"], max_iter=c["max_iter"], seed=c["seed"], **settings)
        classes = classes.join(staged.classes.select(
            "id", F.col("cluster_class").alias("cluster_class_by_stage"),
            F.col("cluster_class_name").alias("cluster_class_name_by_stage")), "id", "left")
    classes = with_run_date(classes, run_date)
    out = cfg["reporting"].get("output") or run_folder(spark, "config_run")
    write_table(classes, f"{out}/classes", partition_by=["pred_run_date"])
    write_table(class_summary(classes), f"{out}/class_summary")
    write_table(describe(rows, candidates), f"{out}/predictor_stats")
    return read_stored(spark, f"{out}/classes").filter(F.col("pred_run_date") == F.lit(run_date).cast("date"))
