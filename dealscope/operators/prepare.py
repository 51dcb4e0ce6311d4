"""Feature preparation: imputation, ideal point, scaling, weights.

Each step learns its statistics with one aggregate (per group when
``group_cols`` is given, e.g. per sales stage) and applies them with a
projection.  The statistics table has one row per group and is broadcast, so
the rows themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..errors import ConfigError, DataError

_G = "__group"


def _grouped(df: DataFrame, group_cols: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if group_cols:
        return df, list(group_cols)
    return df.withColumn(_G, F.lit(0)), [_G]


def _finish(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return df if group_cols else df.drop(_G)


def fit_stats(df: DataFrame, features: Sequence[str], stats: dict[str, callable],
              group_cols: Sequence[str] = ()) -> DataFrame:
    """One aggregate: for each feature f and named statistic s (a function
    of a Column), ``s__f``."""
    df, keys = _grouped(df, group_cols)
    aggs = [fn(F.col(f)).alias(f"{name}__{f}") for f in features for name, fn in stats.items()]
    return df.groupBy(*keys).agg(*aggs)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _apply(df: DataFrame, features: Sequence[str], stats: dict[str, str], group_cols: Sequence[str],
           template: str) -> DataFrame:
    """Fit ``stats`` (name -> SQL aggregate over ``{x}``) per group, broadcast
    them, and rewrite each feature with ``template`` (SQL over ``{x}`` and
    the fitted ``{name}`` values).  Expressions are SQL text, so building a
    step over many columns costs a few calls, not thousands."""
    df2, keys = _grouped(df, group_cols)
    aggs = [F.expr(fn.format(x=_q(f))).alias(f"{name}__{f}") for f in features for name, fn in stats.items()]
    table = df2.groupBy(*keys).agg(*aggs)
    joined = df2.join(F.broadcast(table), keys, "left")
    feats = set(features)
    out = []
    for c in df2.columns:
        if c in feats:
            values = {name: _q(f"{name}__{c}") for name in stats}
            out.append(f"{template.format(x=_q(c), **values)} AS {_q(c)}")
        else:
            out.append(_q(c))
    return _finish(joined.selectExpr(*out), group_cols)


IMPUTE_METHODS = {
    "mean": "avg",
    "median": "median",
}


def impute(df: DataFrame, features: Sequence[str], method: str = "mean",
           group_cols: Sequence[str] = ()) -> DataFrame:
    """Fill NULLs with ``zeros``, the column ``mean`` or the exact column
    ``median``.  A column with no values stays NULL (except for zeros)."""
    if method == "zeros":
        return df.select(*[F.coalesce(F.col(c), F.lit(0.0)).alias(c) if c in features else F.col(c)
                           for c in df.columns])
    if method not in IMPUTE_METHODS:
        raise ConfigError(f"unknown imputation method {method!r}; use zeros, mean or median")
    fn = IMPUTE_METHODS[method]
    return _apply(df, features, {"fill": f"CAST({fn}({{x}}) AS DOUBLE)"}, group_cols,
                  "coalesce(CAST({x} AS DOUBLE), {fill})")


def minmax_scale(df: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """(x - min) / (max - min); a constant column gives 0; NULL stays NULL."""
    return _apply(df, features, {"lo": "min({x})", "hi": "max({x})"}, group_cols,
                  "CASE WHEN {x} IS NULL THEN CAST(NULL AS DOUBLE) WHEN {hi} = {lo} THEN 0D "
                  "ELSE CAST(({x} - {lo}) / ({hi} - {lo}) AS DOUBLE) END")


def range_normalize(df: DataFrame, features: Sequence[str], low: float = 1.0, high: float = 100.0,
                    group_cols: Sequence[str] = ()) -> DataFrame:
    """Rescale to [low, high]; a constant column becomes NULL."""
    return _apply(df, features, {"lo": "min({x})", "hi": "max({x})"}, group_cols,
                  f"CAST(try_divide({{x}} - {{lo}}, {{hi}} - {{lo}}) AS DOUBLE) * {float(high - low)!r}D "
                  f"+ {float(low)!r}D")


def zscore_scale(df: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """(x - mean) / population deviation; zero deviation gives 0."""
    return _apply(df, features, {"mu": "avg({x})", "sd": "stddev_pop({x})"}, group_cols,
                  "CASE WHEN {x} IS NULL THEN CAST(NULL AS DOUBLE) WHEN {sd} = 0 THEN 0D "
                  "ELSE ({x} - {mu}) / {sd} END")


def minmax_bounds(df: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """The fitted min and max (``lo__f``, ``hi__f``) of each feature."""
    return fit_stats(df, features, {"lo": F.min, "hi": F.max}, group_cols)


def denormalize(scaled: DataFrame, bounds: DataFrame, features: Sequence[str],
                group_cols: Sequence[str] = ()) -> DataFrame:
    """Map min-max scaled values back: scaled * (max - min) + min."""
    df2, keys = _grouped(scaled, group_cols)
    if not group_cols:
        bounds = bounds.withColumn(_G, F.lit(0)) if _G not in bounds.columns else bounds
    joined = df2.join(F.broadcast(bounds), keys, "left")
    feats = set(features)
    out = [(F.col(c) * (F.col(f"hi__{c}") - F.col(f"lo__{c}")) + F.col(f"lo__{c}")).alias(c) if c in feats
           else F.col(c) for c in df2.columns]
    return _finish(joined.select(*out), group_cols)


def append_ideal(df: DataFrame, features: Sequence[str], method: str = "mean", id_col: str = "id",
                 group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``is_ideal`` and one ideal row per group holding the column means
    (or medians), with a NULL id."""
    if method not in IMPUTE_METHODS:
        raise ConfigError(f"unknown ideal-point method {method!r}; use mean or median")
    fn = IMPUTE_METHODS[method]
    df2, keys = _grouped(df, group_cols)
    ideal = df2.groupBy(*keys).agg(*[F.expr(f"CAST({fn}({_q(c)}) AS DOUBLE)").alias(c) for c in features])
    ideal = ideal.withColumn("is_ideal", F.lit(True))
    rows = df2.withColumn("is_ideal", F.lit(False))
    out = rows.unionByName(ideal, allowMissingColumns=True)
    return _finish(out, group_cols)


def weight_factors(catalog: DataFrame, features: Sequence[str], name_col: str = "feature_name",
                   weight_col: str = "final_wt") -> dict[str, float]:
    """Factor of each feature: product of the catalog weights of rows with the
    exact same name (NULL weights skipped); 1 when there is none.  The catalog
    is a small fixed lookup table; the product is computed by Spark and only
    one number per matched feature reaches the driver."""
    rows = (catalog.filter(F.col(name_col).isin(list(features)) & F.col(weight_col).isNotNull())
            .groupBy(name_col).agg(F.product(weight_col).alias("factor")).collect())
    found = {r[name_col]: float(r["factor"]) for r in rows}
    return {f: found.get(f, 1.0) for f in features}


def apply_weights(df: DataFrame, features: Sequence[str], factors: dict[str, float]) -> DataFrame:
    """Multiply each feature by its factor; NULL stays NULL."""
    return df.select(*[(F.col(c) * F.lit(factors.get(c, 1.0))).alias(c) if c in features else F.col(c)
                       for c in df.columns])


def check_prepared(df: DataFrame, features: Sequence[str]) -> None:
    """Raise when no feature or no row is left, or a NULL survived."""
    if not features:
        raise DataError("preparation left no feature column")
    checks = df.agg(F.count(F.lit(1)).alias("n"),
                    *[F.count_if(F.col(c).isNull()).alias(f"null_{i}") for i, c in enumerate(features)]).first()
    if checks["n"] == 0:
        raise DataError("preparation left no rows")
    bad = [c for i, c in enumerate(features) if checks[f"null_{i}"]]
    if bad:
        raise DataError(f"missing values remain after preparation in {bad}")
