"""Exact quantiles that never gather a group into one task.

``percentile`` / ``median`` keep every distinct value of a group in one
aggregation buffer; for a whole-table column, or a group holding a large
share of the rows, that buffer is the whole input in one task.  Here the
values are instead sorted with a range-partitioned sort (which splits even a
single hot group over many tasks), numbered in that order, and the two order
statistics around each quantile position are picked by their number with an
equi-join on a unique key.  Quantiles interpolate linearly between order
statistics at position p * (n - 1), as ``percentile`` does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .identity import dense_numbering


def exact_quantiles(df: DataFrame, value_col: str, probs: Sequence[float],
                    group_cols: Sequence[str] = (), names: Sequence[str] | None = None) -> DataFrame:
    """One row per group that has a non-NULL value: the group columns, ``n``
    (non-NULL values) and one column per probability (``names``, default
    ``q0, q1, ...``) holding the exact quantile."""
    keys = list(group_cols)
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    vals = df.select(*keys, F.col(value_col).cast("double").alias("__x")).filter(F.col("__x").isNotNull())
    # Global order (group, value); numbering follows the partitions of the sort.
    indexed = dense_numbering(vals.orderBy(*keys, "__x"), 0, "__gi")
    counts = indexed.groupBy(*keys).agg(F.min("__gi").alias("__start"), F.count(F.lit(1)).alias("n"))
    wanted = F.array(*[F.struct(F.lit(i).alias("q"), F.lit(float(p)).alias("p")) for i, p in enumerate(probs)])
    targets = counts.select(*keys, "n", "__start", F.explode(wanted).alias("__w"))
    pos = F.col("__w.p") * (F.col("n") - 1)
    targets = targets.select(*keys, "n", F.col("__w.q").alias("__q"), (pos - F.floor(pos)).alias("__frac"),
                             (F.col("__start") + F.floor(pos)).cast("long").alias("__lo_i"),
                             (F.col("__start") + F.ceil(pos)).cast("long").alias("__hi_i"))
    lo = indexed.select(F.col("__gi").alias("__lo_i"), F.col("__x").alias("__lo"))
    hi = indexed.select(F.col("__gi").alias("__hi_i"), F.col("__x").alias("__hi"))
    picked = targets.join(lo, "__lo_i").join(hi, "__hi_i")
    value = F.col("__lo") + F.col("__frac") * (F.col("__hi") - F.col("__lo"))
    return picked.groupBy(*keys, "n").agg(
        *[F.max(F.when(F.col("__q") == i, value)).alias(name) for i, name in enumerate(names)])
