"""Table maintenance: keyed updates, column resets and schema extension.

Parquet tables cannot be updated in place, so each operator returns the
updated table as a DataFrame; a job writes it to a new location or partition,
never over a path it is reading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..errors import DataError

_MATCH = "__update_matched"


def keyed_update(target: DataFrame, updates: DataFrame, key: str | Sequence[str],
                 columns: Sequence[str] | None = None, condition=None,
                 check_unique: bool = True) -> DataFrame:
    """Overwrite ``columns`` of ``target`` where the key matches an update row.

    NULLs in the updates are written too (this is not a ``coalesce``).  Update
    rows matching no target row add nothing; columns missing from ``target``
    are added as NULL first.  ``condition`` (a Column over target columns)
    limits which target rows may change.  Update keys must be unique; with
    ``check_unique`` a repeated key raises instead of duplicating rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    columns = [c for c in (columns or updates.columns) if c not in keys]
    if check_unique:
        repeated = updates.groupBy(*keys).count().filter("count > 1").limit(1).collect()
        if repeated:
            raise DataError(f"update keys repeat, e.g. {repeated[0].asDict()}")
    for c in columns:
        if c not in target.columns:
            target = target.withColumn(c, F.lit(None).cast(updates.schema[c].dataType))
    upd = updates.select(*keys, *[F.col(c).alias(f"__new_{c}") for c in columns], F.lit(True).alias(_MATCH))
    joined = target.join(upd, keys, "left")
    hit = F.coalesce(F.col(_MATCH), F.lit(False))
    if condition is not None:
        hit = hit & F.coalesce(condition, F.lit(False))
    out = []
    for c in target.columns:
        if c in columns:
            out.append(F.when(hit, F.col(f"__new_{c}")).otherwise(F.col(c)).cast(target.schema[c].dataType).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def reset_column(df: DataFrame, column: str, value=None, data_type: str = "double") -> DataFrame:
    """Set a whole column to one constant (or NULL), adding it if absent.  The
    type of an existing column is kept."""
    if column in df.columns:
        dtype = df.schema[column].dataType
        return df.withColumn(column, F.lit(value).cast(dtype))
    return df.withColumn(column, F.lit(value).cast(data_type))


def extend_from_catalog(df: DataFrame, feature_names: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Add a NULL double column for each lower-cased feature name the table
    lacks (compared lower-cased).  Returns the table and the added names."""
    have = {c.lower() for c in df.columns}
    added: list[str] = []
    for name in feature_names:
        if name is None:
            continue
        low = name.lower()
        if low not in have and low not in added:
            added.append(low)
    if added:
        df = df.withColumns({c: F.lit(None).cast("double") for c in added})
    return df, added


