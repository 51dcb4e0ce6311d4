"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df as Parquet under the session's checkpoint folder and read it back.

    Later steps then start from files every executor can read: nothing is
    computed twice, and a lost executor costs only its running tasks.
    """
    path = run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
