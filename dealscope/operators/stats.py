"""Summary statistics as tables: every number of the reports is a DataFrame.

Statistics of many columns come from a single aggregate whose result is
turned into one row per column with ``inline``.  Quartiles and medians are
exact (linear interpolation between order statistics), computed by a sort
spread over many tasks (see ``quantiles``) over the columns stacked into
long form, so no column or group is ever held by one task;
``approximate=True`` swaps in ``percentile_approx`` instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.classes import CLASS_NAMES
from .quantiles import exact_quantiles


def _pct(col: Column, p: float, approximate: bool) -> Column:
    return (F.percentile_approx(col, p, 100000) if approximate else F.percentile(col, p)).cast("double")


def _moments(name: str, c: Column, label: str) -> Column:
    return F.struct(
        F.lit(name).alias(label), F.min(c).cast("double").alias("min"), F.max(c).cast("double").alias("max"),
        F.avg(c).cast("double").alias("mean"), F.stddev_samp(c).cast("double").alias("std"),
        F.var_samp(c).cast("double").alias("var"))


def _column_quartiles(df: DataFrame, columns: Sequence[str], label: str, approximate: bool) -> DataFrame:
    """Per column: q1, median and q3 of its non-NULL values."""
    if approximate:
        structs = [F.struct(F.lit(c).alias(label), _pct(F.col(c), 0.25, True).alias("q1"),
                            _pct(F.col(c), 0.5, True).alias("median"), _pct(F.col(c), 0.75, True).alias("q3"))
                   for c in columns]
        return df.agg(F.array(*structs).alias("__s")).select(F.inline("__s"))
    stacked = df.unpivot([], [F.col(c).cast("double").alias(c) for c in columns], label, "__v")
    return exact_quantiles(stacked, "__v", [0.25, 0.5, 0.75], [label], ["q1", "median", "q3"]).drop("n")


def _describe(df: DataFrame, columns: Sequence[str], label: str, approximate: bool) -> DataFrame:
    moments = df.agg(F.array(*[_moments(c, F.col(c), label) for c in columns]).alias("__s")).select(F.inline("__s"))
    quart = _column_quartiles(df, columns, label, approximate)
    return moments.join(quart, label, "left").select(
        label, "min", "max", "mean", "median", "std", "var", ((F.col("q3") - F.col("q1")) / 2).alias("qdev"))


def describe(df: DataFrame, columns: Sequence[str], approximate: bool = False) -> DataFrame:
    """Per column: min, max, mean, median, sample deviation and variance and
    quartile deviation (Q3 - Q1) / 2; NULLs skipped."""
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, min double, max double, mean double, "
                                                   "median double, std double, var double, qdev double")
    return _describe(df, columns, "column_name", approximate)


def group_totals(df: DataFrame, groups: Mapping[str, Sequence[str]]) -> DataFrame:
    """Per row and group: the sum of the row's non-NULL values in the group
    (0 when all are NULL)."""
    exprs = []
    for name, cols in groups.items():
        total = F.lit(0.0)
        for c in cols:
            total = total + F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        exprs.append(total.alias(name))
    return df.select(*exprs)


def describe_groups(df: DataFrame, groups: Mapping[str, Sequence[str]], approximate: bool = False) -> DataFrame:
    return _describe(group_totals(df, groups), list(groups), "group_name", approximate)


def profile(df: DataFrame, columns: Sequence[str], approximate: bool = False) -> DataFrame:
    """Per column: count, mean, sample deviation, min, quartiles, median, max."""
    structs = [F.struct(F.lit(c).alias("column_name"), F.count(F.col(c)).alias("count"),
                        F.avg(c).cast("double").alias("mean"), F.stddev_samp(c).cast("double").alias("std"),
                        F.min(c).cast("double").alias("min"), F.max(c).cast("double").alias("max"))
               for c in columns]
    moments = df.agg(F.array(*structs).alias("__s")).select(F.inline("__s"))
    quart = _column_quartiles(df, columns, "column_name", approximate)
    return moments.join(quart, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "q1", "median", "q3", "max")


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Counts in ``bins`` equal-width bins between the column's min and max.
    Bin i covers [lo_i, hi_i); the last also holds the max.  Edges are
    min + i * (max - min) / bins, the last exactly max; a value is placed by
    its edges, so rounding never moves it to a neighbour.  With min = max
    every value is in bin 1."""
    x = F.col(column).cast("double")
    vals = df.select(x.alias("x")).filter(F.col("x").isNotNull())
    bounds = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    step = (F.col("hi") - F.col("lo")) / bins

    def edge(k):
        return F.when(k >= bins, F.col("hi")).otherwise(F.col("lo") + k * step)
    table = bounds.select("*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    table = table.select("bin", edge(F.col("bin") - 1).alias("lo"), edge(F.col("bin")).alias("hi"),
                         F.col("lo").alias("__min"), F.col("hi").alias("__max"))
    first = F.least(F.greatest(F.floor((F.col("x") - F.col("lo")) / step).cast("int"), F.lit(0)), F.lit(bins - 1))
    placed = vals.withColumn("__k", F.lit(0)).join(F.broadcast(bounds.withColumn("__k", F.lit(0))), "__k")
    placed = placed.withColumn("__i", F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(first))
    spread = F.col("hi") > F.col("lo")
    placed = placed.withColumn("__i", F.when(spread & (F.col("__i") < bins - 1) & (F.col("x") >= edge(F.col("__i") + 1)),
                                             F.col("__i") + 1).otherwise(F.col("__i")))
    placed = placed.withColumn("__i", F.when(spread & (F.col("__i") > 0) & (F.col("x") < edge(F.col("__i"))),
                                             F.col("__i") - 1).otherwise(F.col("__i")))
    counts = placed.groupBy((F.col("__i") + 1).alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    return (table.join(counts, "bin", "left")
            .select(F.col("bin").cast("int"), "lo", "hi", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def box_stats(df: DataFrame, value: str, group: str, approximate: bool = False) -> DataFrame:
    """Per group: quartiles, whiskers within 1.5 interquartile ranges of the
    box, and the number of values outside the whiskers."""
    x = F.col(value).cast("double")
    vals = df.select(F.col(group), x.alias("x")).filter(F.col("x").isNotNull())
    if approximate:
        quart = vals.groupBy(group).agg(_pct(F.col("x"), 0.25, True).alias("q1"),
                                        _pct(F.col("x"), 0.5, True).alias("median"),
                                        _pct(F.col("x"), 0.75, True).alias("q3"))
    else:
        quart = exact_quantiles(vals, "x", [0.25, 0.5, 0.75], [group], ["q1", "median", "q3"]).drop("n")
    # One row per group, computed: adaptive execution broadcasts it when small
    # or splits a hot group of the shuffled join; the aggregate below is partial.
    fenced = vals.join(quart, group)
    iqr = F.col("q3") - F.col("q1")
    low, high = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    return fenced.groupBy(group, "q1", "median", "q3").agg(
        F.min(F.when(F.col("x") >= low, F.col("x"))).alias("whisker_lo"),
        F.max(F.when(F.col("x") <= high, F.col("x"))).alias("whisker_hi"),
        F.count_if((F.col("x") < low) | (F.col("x") > high)).alias("outliers"))


def class_summary(classes: DataFrame, class_col: str = "cluster_class", k: int = 5) -> DataFrame:
    """Rows per class 0..k-1 (0 for empty classes) and the total of all rows,
    NULL-class rows included."""
    spark = classes.sparkSession
    names = spark.createDataFrame([(c, CLASS_NAMES[c]) for c in range(k)],
                                  "cluster_class int, cluster_class_name string")
    counts = classes.groupBy(F.col(class_col).cast("int").alias("cluster_class")).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("total"))
    return (names.withColumn("__k", F.lit(0)).join(counts, "cluster_class", "left")
            .join(F.broadcast(total.withColumn("__k", F.lit(0))), "__k")
            .select("cluster_class", "cluster_class_name", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("rows"),
                    F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("total")))
