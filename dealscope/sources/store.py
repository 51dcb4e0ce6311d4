"""Writing tables: append, overwrite, and overwrite of single partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: Sequence[str] | None = None, fmt: str = "parquet", rebalance: bool = True) -> str:
    """Write ``df`` to ``path``.  With ``partition_by`` and mode overwrite only
    the partitions present in ``df`` are replaced (dynamic partition
    overwrite), so re-running one run date leaves other dates untouched.
    Rows that already come together by partition need no ``rebalance``."""
    if partition_by and rebalance:
        # Let adaptive execution size the write tasks by partition key: hot
        # keys are split, small ones merged, instead of every task writing a
        # file for every key it holds.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.save(path)
    return path


def read_stored(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Append rows; existing files are not touched."""
    df.write.mode("append").format(fmt).save(path)
    return path
