"""Opportunity classes: prepare features, fit k-means, rank clusters by
closeness to an ideal point, assign each row the rank of its nearest centre.

With ``group_col`` (the sales stage) every stage is prepared with its own
statistics and ideal and clustered separately - all stages in the same Spark
jobs.  A dropped column (constant within the group, or a stage feature past
the row's stage) is set to 0 for the whole group, which leaves every distance
exactly as if the column had been removed.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..errors import ConfigError
from ..functions.classes import class_name
from ..functions.numeric import nan_to_null
from ..session import shared_dir
from . import prepare
from .kmeans import RANKING_SPACES, assign_to_ranked, fit_kmeans, rank_centers

_G = "__group"


@dataclass
class ClassifyResult:
    classes: DataFrame      # id, [group], cluster_class, cluster_class_name, distance_to_centroid
    centers: DataFrame      # [group], label, cluster_class, distance_to_ideal, features (fit space)
    prepared: DataFrame     # id, [group], is_ideal, features (fit space)
    costs: dict


def _stage_limit(feature: str, prefix: str) -> int | None:
    m = re.match(rf"^{re.escape(prefix)}(\d+)$", feature)
    return int(m.group(1)) if m else None


def drop_to_zero(df: DataFrame, features: Sequence[str], group_col: str | None,
                 stage_prefix: str | None = None) -> DataFrame:
    """Set to 0 every feature that is constant within its group (at most one
    distinct non-NULL value) and, with ``stage_prefix``, every
    ``<prefix>N`` with N greater than the row's stage."""
    keys = [group_col] if group_col else [_G]
    base = df if group_col else df.withColumn(_G, F.lit(0))
    flags = base.groupBy(*keys).agg(*[
        ((F.count(c) > 0) & (F.min(c) < F.max(c))).alias(f"__keep_{c}") for c in features])
    joined = base.join(flags, keys, "left")
    out = []
    for c in base.columns:
        if c in features:
            keep = F.col(f"__keep_{c}")
            n = _stage_limit(c, stage_prefix) if stage_prefix and group_col else None
            if n is not None:
                keep = keep & (F.col(group_col) >= n)
            out.append(F.when(keep, F.col(c)).otherwise(F.lit(0.0)).alias(c))
        else:
            out.append(F.col(c))
    res = joined.select(*out)
    return res if group_col else res.drop(_G)


def prepare_for_fit(rows: DataFrame, features: Sequence[str], factors: dict[str, float] | None = None,
                    group_col: str | None = None, stage_prefix: str | None = None,
                    zscore: bool = True, ideal_method: str = "mean", missing: str = "mean",
                    space: str = "mixed") -> DataFrame:
    """Drop (zero) constant columns, fill NULLs by the method ``missing``, append the
    ideal row, scale to [0, 1], apply weights and z-score - per group.  In the
    ``mixed`` space the ideal row isn't z-scored."""
    if space not in RANKING_SPACES:
        raise ConfigError(f"unknown ranking space {space!r}; use one of {RANKING_SPACES}")
    groups = [group_col] if group_col else []
    df = rows.select("id", *groups, *[nan_to_null(c).alias(c) for c in features])
    df = drop_to_zero(df, features, group_col, stage_prefix)
    df = prepare.impute(df, features, missing, groups)
    df = prepare.append_ideal(df, features, ideal_method, "id", groups)
    df = prepare.minmax_scale(df, features, groups)
    if factors:
        df = prepare.apply_weights(df, features, factors)
    if zscore:
        scored = prepare.zscore_scale(df, features, groups)
        ideal = F.col("is_ideal")
        df = scored if space == "consistent" else scored.filter(~ideal).unionByName(df.filter(ideal))
    return df


def classify(rows: DataFrame, features: Sequence[str], factors: dict[str, float] | None = None,
             group_col: str | None = None, stage_prefix: str | None = None, k: int = 5,
             restarts: int = 10, max_iter: int = 300, seed: int = 1, min_group_rows: int | None = None,
             zscore: bool = True, missing: str = "mean", ideal_method: str = "mean",
             space: str = "mixed") -> ClassifyResult:
    """Classify ``rows`` (``id``, optional group column, features).

    Z-scores cancel positive weights, so these don't change which rows form a
    cluster.  In the ``mixed`` space they move the ideal point, and with it the
    ranking of the clusters; in the ``consistent`` space they have no effect.

    Groups with fewer than ``min_group_rows`` rows (default: k when grouping)
    and rows with a NULL group get a NULL class; no row is lost.
    """
    groups = [group_col] if group_col else []
    min_rows = min_group_rows if min_group_rows is not None else (k if group_col else 1)
    if not features:
        # Nothing tells rows apart: every row of a large enough group is one cluster.
        base = rows.select("id", *groups)
        ok = F.lit(True)
        if group_col:
            counts = rows.filter(F.col(group_col).isNotNull()).groupBy(group_col).count()
            base = base.join(counts, group_col, "left")
            ok = F.coalesce(F.col("count") >= min_rows, F.lit(False))
        classes = (base.withColumn("cluster_class", F.when(ok, F.lit(0)).cast("int"))
                   .withColumn("distance_to_centroid", F.when(ok, F.lit(0.0)))
                   .withColumn("cluster_class_name", class_name(F.col("cluster_class")))
                   .select("id", *groups, "cluster_class", "distance_to_centroid", "cluster_class_name"))
        return ClassifyResult(classes=classes, centers=None, prepared=rows, costs={})
    prepared = prepare_for_fit(rows, features, factors, group_col, stage_prefix, zscore, ideal_method, missing, space)
    # The fit reads the prepared rows many times: cut the lineage once, in the
    # session's shared checkpoint folder.
    shared_dir(prepared.sparkSession)
    prepared = prepared.checkpoint(eager=True)
    eligible = prepared
    if group_col:
        counts = rows.filter(F.col(group_col).isNotNull()).groupBy(group_col).count()
        big = counts.filter(F.col("count") >= min_rows).select(group_col)
        eligible = prepared.join(big, group_col, "left_semi")
    members = eligible.filter(~F.col("is_ideal"))
    base = rows.select("id", *groups)
    if members.limit(1).count() == 0:
        classes = (base.withColumn("cluster_class", F.lit(None).cast("int"))
                   .withColumn("distance_to_centroid", F.lit(None).cast("double"))
                   .withColumn("cluster_class_name", F.lit(None).cast("string")))
        return ClassifyResult(classes=classes, centers=None, prepared=prepared, costs={})
    fit = fit_kmeans(members, features, k=k, group_col=group_col, restarts=restarts,
                     max_iter=max_iter, seed=seed)
    ideal = eligible.filter(F.col("is_ideal")).select(*groups, *features)
    ranked = rank_centers(fit.centers, ideal.fillna(0.0, subset=list(features)), features, group_col)
    assigned = assign_to_ranked(members.fillna(0.0, subset=list(features)), ranked, features, group_col)
    classes = base.join(assigned.select("id", "cluster_class", "distance_to_centroid"), "id", "left")
    classes = classes.withColumn("cluster_class_name", class_name(F.col("cluster_class")))
    return ClassifyResult(classes=classes, centers=ranked, prepared=prepared, costs=fit.costs)


def with_run_date(df: DataFrame, run_date) -> DataFrame:
    """Stamp rows with the run date."""
    return df.withColumn("pred_run_date", F.lit(run_date).cast("date"))


def relative_coordinates(rows: DataFrame, centroids: DataFrame, ideal: DataFrame, features: Sequence[str],
                         class_col: str = "cluster_class") -> DataFrame:
    """Plot coordinates: dx = distance to the row's class centroid, dy =
    distance to the ideal point, each scaled to [0, 1] by its min and max over
    all rows (constant gives 0), then shifted into the class's quadrant."""
    from ..functions.classes import CLASS_OFFSETS
    cent = centroids.select(F.col(class_col), *[F.col(c).alias(f"__c_{c}") for c in features])
    ide = ideal.select(*[F.col(c).alias(f"__i_{c}") for c in features]).withColumn("__one", F.lit(0))
    joined = (rows.filter(F.col(class_col).isNotNull()).join(F.broadcast(cent), class_col)
              .withColumn("__one", F.lit(0)).join(F.broadcast(ide), "__one"))

    def dist(prefix):
        total = F.lit(0.0)
        for c in features:
            total = total + F.pow(F.col(c) - F.col(f"{prefix}{c}"), 2)
        return F.sqrt(total)
    d = joined.select("id", F.col(class_col), dist("__c_").alias("dx"), dist("__i_").alias("dy"))
    bounds = d.agg(F.min("dx").alias("lx"), F.max("dx").alias("hx"), F.min("dy").alias("ly"),
                   F.max("dy").alias("hy")).withColumn("__one", F.lit(0))
    scaled = d.withColumn("__one", F.lit(0)).join(F.broadcast(bounds), "__one")

    def unit(v, lo, hi):
        return F.when(F.col(hi) == F.col(lo), F.lit(0.0)).otherwise((F.col(v) - F.col(lo)) / (F.col(hi) - F.col(lo)))
    ox = F.lit(None).cast("double")
    oy = F.lit(None).cast("double")
    for k, (x, y) in CLASS_OFFSETS.items():
        ox = F.when(F.col(class_col) == k, F.lit(x)).otherwise(ox)
        oy = F.when(F.col(class_col) == k, F.lit(y)).otherwise(oy)
    return scaled.select("id", F.col(class_col).cast("int").alias(class_col),
                         (unit("dx", "lx", "hx") + ox).alias("x"), (unit("dy", "ly", "hy") + oy).alias("y"))
