"""Reading the domain tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..errors import SourceError

DOMAIN_TABLES = (
    "web_visits", "crm_records", "crm_links", "interactions", "stage_facts", "opinion_texts",
    "ip_ranges", "gazetteer", "action_log", "activity_config", "predictor_catalog", "lexicon_entries",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table stored as ``<root>/<name>.parquet``.  Column pruning and filters
    reach the Parquet scan because the plan stays declarative."""
    try:
        return spark.read.parquet(table_path(root, name))
    except Exception as exc:  # AnalysisException for a missing path
        raise SourceError(f"cannot read table {name!r} under {root!r}: {exc}") from exc
