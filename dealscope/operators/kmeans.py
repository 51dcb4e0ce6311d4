"""K-means over DataFrames, many fits at once.

Groups of a bounded size (``TASK_VALUES``) are fitted whole, each in one task.  For
larger ones every group (e.g. a sales stage) and every restart is fitted in the same
pass: one Lloyd iteration is one Spark job that joins the rows to a tiny,
broadcast table of current centres, finds each row's nearest centre with
array expressions, and aggregates per-cluster sums and counts.  Only the
centres (groups x restarts x k vectors) come back to the driver.  Starting
centres follow k-means++ (D^2 sampling) or uniform sampling, drawn with
deterministic hash keys so a re-run on the same rows gives the same fit.

Iterations continue until no centre moves (a fixed point), so every centre is
the mean of the rows nearest to it, or until ``max_iter``.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from ..errors import ConfigError, DataError
from .prepare import zscore_scale

_GID = "__gid"
_X = "__x"
_MASK52 = (1 << 52) - 1
TASK_VALUES = 2_000_000  # rows times features of a group that one task fits, 16 MB


@dataclass
class KMeansFit:
    """Fitted centres per group, with the cost of the kept restart."""

    centers: DataFrame      # group column (if any), label, one column per feature
    costs: dict             # group value -> within-cluster sum of squares
    iterations: dict        # group value -> Lloyd iterations of the kept restart
    seconds: float


def _vector(features: Sequence[str]) -> Column:
    return F.array(*[F.col(c).cast("double") for c in features])


def _sq_dist(x: Column, c: Column) -> Column:
    return F.aggregate(F.zip_with(x, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v)


def _nearest(x: Column, centers: Column) -> Column:
    """struct(d, i): squared distance to and index of the nearest centre; on a
    tie the lower index wins."""
    return F.array_min(F.transform(centers, lambda c, i: F.struct(_sq_dist(x, c).alias("d"), i.alias("i"))))


def _uniform(seed: int, id_col: str, *salts) -> Column:
    """Deterministic uniform draw in (0, 1) from the row id and salts."""
    h = F.xxhash64(F.col(id_col), F.lit(seed), *[s if isinstance(s, Column) else F.lit(s) for s in salts])
    return (h.bitwiseAND(F.lit(_MASK52)).cast("double") + 1.0) / float(_MASK52 + 2)


def _nearest_flat(xs: Sequence[Column], k: int, dim: int) -> Column:
    """struct(d, i) of the nearest of up to ``k`` centres held in flat columns
    ``__c{j}_{i}``; a missing centre (NULL) is skipped; ties go to the lower
    index.  Plain arithmetic, so it stays inside generated code; written as
    one SQL expression so building it costs a single call."""
    cands = []
    for j in range(k):
        d = " + ".join(f"(__f{i} - __c{j}_{i}) * (__f{i} - __c{j}_{i})" for i in range(dim)) or "0D"
        cands.append(f"CASE WHEN ({d}) IS NOT NULL THEN named_struct('d', {d}, 'i', {j}) END")
    return F.expr(f"least({', '.join(cands)})" if len(cands) > 1 else cands[0])


def fit_rows(x: np.ndarray, k: int, restarts: int, max_iter: int, seed: int, init: str,
             tol: float) -> tuple[np.ndarray, float, int]:
    """Centres, cost and iterations of the best of several starts on rows in memory.
    Equal rows count as one with a weight, so their order doesn't matter."""
    points, weight = np.unique(x, axis=0, return_counts=True)
    k, best = min(k, len(points)), None

    def away(centers: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centers) ** 2).sum(axis=2)

    for start in range(restarts):
        rng = np.random.default_rng([seed, start])
        centers = points[rng.choice(len(points), 1, p=weight / weight.sum())]
        while len(centers) < k:
            chance = away(centers).min(axis=1)
            chance = weight * (chance if init == "k-means++" else chance > 0)
            centers = np.concatenate([centers, points[rng.choice(len(points), 1, p=chance / chance.sum())]])
        for turn in range(1, max_iter + 1):
            distance = away(centers)
            label, before = distance.argmin(axis=1), centers
            rows = np.bincount(label, weight, k)
            centers = np.stack([np.bincount(label, weight * c, k) for c in points.T], axis=1) / np.maximum(rows, 1)[:, None]
            if not rows.all():  # a centre without rows moves to the row farthest from its own
                centers[rows == 0] = before[rows == 0]
                centers[rows.argmin()] = points[distance.min(axis=1).argmax()]
            if ((centers - before) ** 2).sum(axis=1).max() <= tol:
                break
        cost = float(weight @ away(centers).min(axis=1))
        if best is None or cost < best[1]:
            best = centers, cost, turn
    return best


def _fit_in_tasks(data: DataFrame, dim: int, *settings) -> dict:
    """Centres, cost and iterations of every group, each fitted in one task."""
    def fit(group: pa.Table) -> pa.Table:
        x = np.stack([group[f"__f{i}"].to_numpy() for i in range(dim)], axis=1)
        centers, cost, turns = fit_rows(x, *settings)
        return pa.table({_GID: group[_GID].slice(0, 1), "centers": [centers.tolist()], "cost": [cost], "turns": [turns]})

    rows = data.select(_GID, *[f"__f{i}" for i in range(dim)]).groupBy(_GID).applyInArrow(
        fit, f"{_GID} long, centers array<array<double>>, cost double, turns long")
    return {r[_GID]: (r.centers, r.cost, r.turns) for r in rows.collect()}


def fit_kmeans(df: DataFrame, features: Sequence[str], k: int = 5, group_col: str | None = None,
               id_col: str = "id", restarts: int = 10, max_iter: int = 300, seed: int = 1,
               init: str = "k-means++", tol: float = 1e-12) -> KMeansFit:
    """Fit k-means in every group of ``group_col`` (or once over all rows).

    ``restarts`` independent starts are fitted per group and the one with the
    lowest within-cluster sum of squares is kept (ties: the earlier start).
    A group with fewer than ``k`` distinct rows is fitted with that many
    clusters.  A run stops when no centre moves by more than ``sqrt(tol)``.
    NULL features count as 0.
    """
    if init not in ("k-means++", "random"):
        raise ConfigError(f"unknown k-means start {init!r}; use k-means++ or random")
    if k < 1 or restarts < 1 or max_iter < 1:
        raise ConfigError("k, restarts and max_iter must be positive")
    spark = df.sparkSession
    started = time.perf_counter()
    dim = len(features)
    text_group = group_col is not None and isinstance(df.schema[group_col].dataType, StringType)
    if text_group:
        gid = F.when(F.col(group_col).isNotNull(), F.xxhash64(group_col))
    else:
        gid = F.col(group_col).cast("long") if group_col else F.lit(0).cast("long")
    data = (df.select(gid.alias(_GID), F.col(id_col),
                      *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"__f{i}")
                        for i, c in enumerate(features)])
            .filter(F.col(_GID).isNotNull())
            .persist(StorageLevel.MEMORY_AND_DISK))
    xs = [F.col(f"__f{i}") for i in range(dim)]
    try:
        sizes = {r[_GID]: r["count"] for r in data.groupBy(_GID).count().collect()}
        if not sizes:
            raise DataError("no rows to cluster")
        small = [g for g, n in sizes.items() if 0 < n * dim <= TASK_VALUES]
        fitted = _fit_in_tasks(data.filter(F.col(_GID).isin(small)), dim, k, restarts, max_iter, seed, init, tol) if small else {}
        keys = [(g, r) for g in sorted(sizes.keys() - fitted.keys()) for r in range(restarts)]
        index = {key: i for i, key in enumerate(keys)}
        runs: dict = {key: [] for key in keys}

        def expand(todo):
            """Rows repeated once per run of their group that is in ``todo``."""
            by_group: dict = {}
            for (g, r) in todo:
                by_group.setdefault(g, []).append(index[(g, r)])
            lookup = F.create_map(*[x for g in sorted(by_group)
                                    for x in (F.lit(g).cast("long"), F.array(*[F.lit(i) for i in by_group[g]]))])
            return data.select("*", F.explode(F.element_at(lookup, F.col(_GID))).alias("__run"))

        center_schema = StructType([StructField("__run", IntegerType())] + [
            StructField(f"__c{j}_{i}", DoubleType()) for j in range(k) for i in range(dim)])

        def with_centers(rows, todo):
            """Join each (row, run) to its run's centres - a table of one row
            per run, broadcast."""
            table = []
            for key, cs in todo.items():
                flat = [None] * (k * dim)
                for j, c in enumerate(cs):
                    for i, v in enumerate(c):
                        flat[j * dim + i] = float(v)
                table.append((index[key], *flat))
            centers = spark.createDataFrame(table, center_schema)
            return rows.join(F.broadcast(centers), "__run")

        # Starting centres: one aggregate per step picks a centre in every run.
        vector = F.array(*xs)
        # A run whose rows all lie on its centres gets no further one.
        for step in range(k):
            todo = {key: cs for key, cs in runs.items() if len(cs) == step}
            if not todo:
                break
            rows = expand(todo)
            u = _uniform(seed, id_col, F.col("__run") % restarts, step)  # whatever other groups there are
            if step == 0:
                pick_key = u
            else:
                rows = with_centers(rows, todo)
                w = _nearest_flat(xs, step, dim)["d"]
                if init == "random":
                    w = F.when(w > 0, F.lit(1.0)).otherwise(F.lit(0.0))
                pick_key = F.when(w > 0, F.log(u) / w)
            picks = (rows.withColumn("__key", pick_key).filter(F.col("__key").isNotNull())
                     .groupBy("__run").agg(F.max_by(vector, "__key").alias("c")).collect())
            for p in picks:
                runs[keys[p["__run"]]].append(list(p["c"]))
        runs = {key: cs for key, cs in runs.items() if cs}
        active = dict(runs)
        costs: dict = {}
        iters: dict = {}
        for it in range(1, max_iter + 1):
            if not active:
                break
            near = _nearest_flat(xs, k, dim)
            step_df = (with_centers(expand(active), active)
                       .select("__run", near.alias("n"), *xs)
                       .groupBy("__run", F.col("n.i").alias("label"))
                       .agg(F.count(F.lit(1)).alias("cnt"), F.sum("n.d").alias("cost"),
                            *[F.sum(xs[j]).alias(f"s{j}") for j in range(dim)]))
            sums: dict = {}
            for r in step_df.collect():
                sums.setdefault(keys[r["__run"]], []).append(r)
            # A centre without rows moves to the row that lies farthest from its own.
            left = {key: next((j for j in range(len(cs)) if all(r["label"] != j for r in sums.get(key, []))), None)
                    for key, cs in active.items()}
            empty = {key: active[key] for key, j in left.items() if j is not None}
            far = {keys[r["__run"]]: r["c"] for r in with_centers(expand(empty), empty).groupBy("__run").agg(
                F.max_by(vector, near["d"]).alias("c")).collect()} if empty else {}
            for key, cs in list(active.items()):
                new = [list(c) for c in cs]
                if key in far:
                    new[left[key]] = list(far[key])
                cost = 0.0
                for r in sums.get(key, []):
                    new[r["label"]] = [r[f"s{j}"] / r["cnt"] for j in range(dim)]
                    cost += r["cost"]
                shift = max((sum((a - b) ** 2 for a, b in zip(o, n)) for o, n in zip(cs, new)), default=0.0)
                runs[key] = new
                costs[key] = cost
                iters[key] = it
                if shift <= tol:
                    del active[key]
                else:
                    active[key] = new
        # Cost of the final centres for runs that stopped at max_iter.
        if active:
            near = _nearest_flat(xs, k, dim)
            for r in with_centers(expand(active), active).groupBy("__run").agg(F.sum(near["d"]).alias("cost")).collect():
                costs[keys[r["__run"]]] = r["cost"]
        best: dict = {}
        for key in sorted(runs):
            g = key[0]
            if g not in best or costs[key] < costs[best[g]]:
                best[g] = key
        fitted.update({g: (runs[key], costs[key], iters.get(key, 0)) for g, key in best.items()})
        out_rows = [(g, label, *[float(v) for v in c]) for g, (cs, _, _) in fitted.items() for label, c in enumerate(cs)]
        schema = StructType([StructField(_GID, LongType()), StructField("label", IntegerType())]
                            + [StructField(f, DoubleType()) for f in features])
        centers = spark.createDataFrame(out_rows, schema)
        if text_group:
            names = df.select(gid.alias(_GID), group_col).distinct()
            centers = centers.join(names, _GID).select(group_col, "label", *features)
        elif group_col:
            centers = (centers.withColumn(_GID, F.col(_GID).cast(df.schema[group_col].dataType))
                       .withColumnRenamed(_GID, group_col))
        else:
            centers = centers.drop(_GID)
        return KMeansFit(centers=centers, costs={g: cost for g, (_, cost, _) in fitted.items()},
                         iterations={g: turns for g, (_, _, turns) in fitted.items()},
                         seconds=time.perf_counter() - started)
    finally:
        data.unpersist()


def rank_centers(centers: DataFrame, ideal: DataFrame, features: Sequence[str],
                 group_col: str | None = None, label_col: str = "label") -> DataFrame:
    """Rank centres 0.. by rising Euclidean distance to the ideal point of
    their group (ties: lower label).  Both tables are tiny."""
    from pyspark.sql import Window
    keys = [group_col] if group_col else []
    ideal_cols = ideal.select(*keys, *[F.col(c).alias(f"__i_{c}") for c in features])
    if keys:
        joined = centers.join(F.broadcast(ideal_cols), keys)
    else:
        joined = (centers.withColumn("__one", F.lit(0))
                  .join(F.broadcast(ideal_cols.withColumn("__one", F.lit(0))), "__one").drop("__one"))
    dist = F.sqrt(_sum([(F.col(c) - F.col(f"__i_{c}")) ** 2 for c in features]))
    w = Window.partitionBy(*keys).orderBy(F.col("distance_to_ideal"), F.col(label_col))
    return (joined.withColumn("distance_to_ideal", dist)
            .withColumn("cluster_class", (F.row_number().over(w) - 1).cast("int"))
            .drop(*[f"__i_{c}" for c in features]))


RANKING_SPACES = ("mixed", "consistent")


def rank_in_space(prepared: DataFrame, features: Sequence[str], cluster_col: str, space: str = "mixed") -> DataFrame:
    """Rank the clusters of prepared rows against their ideal, the column means.

    Centres are always means of z-scores.  In the ``mixed`` space the ideal keeps the
    units of the prepared rows, so that scales and weights of features count; in the
    ``consistent`` space it is turned into z-scores as well.  Rows without a cluster
    count in the statistics only.
    """
    if space not in RANKING_SPACES:
        raise ConfigError(f"unknown ranking space {space!r}; use one of {RANKING_SPACES}")
    ideal = prepared.agg(*[F.avg(c).alias(c) for c in features])
    centers = (zscore_scale(prepared, features).filter(F.col(cluster_col).isNotNull())
               .groupBy(F.col(cluster_col).alias("label")).agg(*[F.avg(c).alias(c) for c in features]))
    if space == "consistent":  # the mean of z-scores
        ideal = ideal.select(*[F.lit(0.0).alias(c) for c in features])
    return rank_centers(centers, ideal, features)


def _sum(terms):
    total = F.lit(0.0)
    for t in terms:
        total = total + t
    return total


def assign_to_ranked(rows: DataFrame, ranked: DataFrame, features: Sequence[str],
                     group_col: str | None = None) -> DataFrame:
    """Each row's class: the rank of its nearest centre (ties: lower rank).
    Adds ``cluster_class`` and ``distance_to_centroid``.  The ranked centres
    are collected into one array per group; that table is broadcast when a
    count shows it is small (always, without grouping: it is one row)."""
    keys = [group_col] if group_col else []
    packed = (ranked.groupBy(*keys) if keys else ranked.groupBy(F.lit(0).alias("__one")))
    packed = packed.agg(F.sort_array(F.collect_list(F.struct(F.col("cluster_class"), _vector(features).alias("v"))))
                        .alias("__ranked"))
    packed = packed.select(*(keys or ["__one"]), F.transform("__ranked", lambda s: s["v"]).alias("__cs"),
                           F.transform("__ranked", lambda s: s["cluster_class"]).alias("__cls"))
    if keys:
        joined = rows.join(packed, keys, "left")
    else:
        joined = rows.withColumn("__one", F.lit(0)).join(F.broadcast(packed), "__one", "left").drop("__one")
    near = _nearest(_vector(features), F.col("__cs"))
    return (joined.withColumn("__n", near)
            .withColumn("cluster_class", F.get(F.col("__cls"), F.col("__n.i")).cast("int"))
            .withColumn("distance_to_centroid", F.sqrt(F.col("__n.d")))
            .drop("__n", "__cs", "__cls"))
