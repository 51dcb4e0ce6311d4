"""Record-set ids: one id per identity key, reusing known ids.

New ids are dense and numbered without a global sort: the distinct new keys
are materialized once (so their numbering cannot change on a retry), each
key's position within its partition comes from ``monotonically_increasing_id``,
and a running total of the (few) partition sizes turns it into a dense
number.  Keys are compared NULL-safely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir

_MID = "__mid"
_LOW33 = (1 << 33) - 1


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the session's shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def dense_numbering(keys: DataFrame, start, id_col: str = "record_set_id") -> DataFrame:
    """Number the rows of ``keys`` start, start + 1, ... (order open).

    ``start`` may be a Python int or a one-value Column expression (e.g. a
    scalar subquery)."""
    fixed = materialize(keys.withColumn(_MID, F.monotonically_increasing_id()))
    part = F.shiftright(F.col(_MID), 33)
    sizes = fixed.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__off", F.coalesce(F.sum("__n").over(w), F.lit(0))).drop("__n")
    base = start if isinstance(start, Column) else F.lit(start)
    return (fixed.join(F.broadcast(offsets), part == F.col("__part"))
            .withColumn(id_col, (base + F.col("__off") + F.col(_MID).bitwiseAND(F.lit(_LOW33))).cast("long"))
            .drop(_MID, "__part", "__off"))


def assign_record_sets(rows: DataFrame, keys: Sequence[str], known: DataFrame | None = None,
                       id_col: str = "record_set_id", first_id: int = 1) -> DataFrame:
    """Add ``id_col``: rows with equal keys (NULL equal to NULL) share an id;
    a key in ``known`` (key columns plus ``id_col``) keeps its id; each new
    key gets a new id above every known id (from ``first_id`` when none)."""
    keys = list(keys)
    distinct = rows.select(*keys).distinct()
    if known is not None:
        known = known.select(*keys, id_col)
        new_keys = distinct.join(known, _null_safe_on(distinct, known, keys), "left_anti")
        start = F.coalesce(known.select(F.max(id_col)).scalar() + 1, F.lit(first_id))
        numbered = dense_numbering(new_keys, start, id_col).unionByName(known)
    else:
        numbered = dense_numbering(distinct, first_id, id_col)
    numbered = materialize(numbered)
    renamed = numbered.select(*[F.col(k).alias(f"__k_{k}") for k in keys], id_col)
    cond = None
    for k in keys:
        c = rows[k].eqNullSafe(renamed[f"__k_{k}"])
        cond = c if cond is None else cond & c
    return rows.join(renamed, cond, "left").drop(*[f"__k_{k}" for k in keys])


def repair_record_sets(rows: DataFrame, keys: Sequence[str], order_col: str,
                       id_col: str = "record_set_id") -> DataFrame:
    """Every row of a key takes the id of the key's first row (lowest
    ``order_col``); a key whose first id is 0 gets a new id above every
    existing id.  One aggregate per key (partial, so a hot key is fine)."""
    keys = list(keys)
    firsts = rows.groupBy(*keys).agg(F.min_by(F.col(id_col), F.col(order_col)).alias("__first"))
    zero = firsts.filter(F.col("__first") == 0).select(*keys)
    start = rows.select(F.max(id_col)).scalar() + 1
    fresh = dense_numbering(zero, start, "__fresh")
    table = materialize(_join_fresh(firsts, fresh, keys))
    table = table.select(*[F.col(k).alias(f"__k_{k}") for k in keys],
                         F.when(F.col("__first") == 0, F.col("__fresh")).otherwise(F.col("__first")).alias("__id"))
    cond = None
    for k in keys:
        c = rows[k].eqNullSafe(table[f"__k_{k}"])
        cond = c if cond is None else cond & c
    joined = rows.join(table, cond, "left")
    return joined.withColumn(id_col, F.col("__id").cast("long")).drop("__id", *[f"__k_{k}" for k in keys])


def _join_fresh(firsts: DataFrame, fresh: DataFrame, keys: Sequence[str]) -> DataFrame:
    renamed = fresh.select(*[F.col(k).alias(f"__f_{k}") for k in keys], "__fresh")
    cond = None
    for k in keys:
        c = firsts[k].eqNullSafe(renamed[f"__f_{k}"])
        cond = c if cond is None else cond & c
    return firsts.join(renamed, cond, "left").drop(*[f"__f_{k}" for k in keys])


def extend_dimension(dimension: DataFrame, names: DataFrame, name_col: str = "class_name",
                     id_col: str = "class_id") -> DataFrame:
    """The dimension plus every unseen non-NULL name, numbered above the
    current maximum id."""
    seen = names.select(F.col(name_col)).filter(F.col(name_col).isNotNull()).distinct()
    new = seen.join(dimension.select(name_col), name_col, "left_anti")
    start = F.coalesce(dimension.select(F.max(id_col)).scalar() + 1, F.lit(1))
    return dimension.select(name_col, id_col).unionByName(dense_numbering(new, start, id_col))
