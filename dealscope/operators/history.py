"""Snapshots of records turned into periods during which nothing changed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def versions(snapshots: DataFrame, keys: Sequence[str], tracked: Sequence[str], time_col: str,
             order_col: str) -> DataFrame:
    """One row per key and version with the tracked values, ``valid_from``,
    ``valid_to`` (NULL for the last) and the number of ``snapshots`` in it.

    A version starts where a tracked value differs from the snapshot before;
    NULLs are equal.  Of several snapshots at one time the one with the highest
    ``order_col`` counts, so the order of loading doesn't matter.
    """
    values = F.struct(*tracked)
    counted = snapshots.groupBy(*keys, time_col).agg(F.max_by(values, order_col).alias("__now"))
    in_time = Window.partitionBy(*keys).orderBy(time_col)
    before = F.lag("__now").over(in_time)
    marked = counted.withColumn("__new", (before.isNull() | ~F.col("__now").eqNullSafe(before)).cast("int"))
    numbered = marked.withColumn("version", F.sum("__new").over(in_time).cast("int"))
    periods = numbered.groupBy(*keys, "version").agg(
        F.first("__now").alias("__now"), F.min(time_col).alias("valid_from"), F.count(F.lit(1)).alias("snapshots"))
    ends = F.lead("valid_from").over(Window.partitionBy(*keys).orderBy("version"))
    return periods.select(*keys, "version", "__now.*", "valid_from", ends.alias("valid_to"), "snapshots")
