"""Column selection steps: drop constant, drop named, keep numeric, stage features."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, FloatType, NumericType, StructType

from ..functions.numeric import nan_to_null


def constant_columns(df: DataFrame, columns: Sequence[str] | None = None) -> list[str]:
    """Columns holding at most one distinct non-NULL value (NaN counts as
    NULL), found with a single aggregate of min and max per column."""
    columns = list(columns or df.columns)
    if not columns:
        return []
    exprs = []
    for c in columns:
        dtype = df.schema[c].dataType
        v = nan_to_null(c) if isinstance(dtype, (DoubleType, FloatType)) else F.col(c)
        if not _orderable(dtype):
            v = F.to_json(F.struct(v))
        exprs.append((F.count(v) == 0) | (F.min(v) == F.max(v)))
    flags = df.agg(*[e.alias(f"c{i}") for i, e in enumerate(exprs)]).first()
    return [c for i, c in enumerate(columns) if flags[f"c{i}"]]


def _orderable(dtype) -> bool:
    from pyspark.sql.types import MapType
    return not isinstance(dtype, (ArrayType, MapType, StructType))


def drop_constant_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop columns with at most one distinct non-NULL value; ``keep`` names
    identifier columns that are never dropped."""
    candidates = [c for c in df.columns if c not in keep]
    drop = set(constant_columns(df, candidates))
    return df.select(*[c for c in df.columns if c not in drop])


def drop_named_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the listed columns; unknown names are ignored; case-sensitive."""
    names = set(names)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in names])


def numeric_columns(df: DataFrame) -> list[str]:
    """Integer, decimal and floating columns (booleans are not numeric)."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and not isinstance(f.dataType, BooleanType)]


def keep_numeric_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    numeric = set(numeric_columns(df)) | set(keep)
    return df.select(*[c for c in df.columns if c in numeric])


def column_positions(df: DataFrame, original: DataFrame):
    """(column_name, 1-based position in ``original``) for the columns of ``df``."""
    pos = {c: i + 1 for i, c in enumerate(original.columns)}
    return [(c, pos[c]) for c in df.columns]


def stage_feature_columns(columns: Sequence[str], stage: int, prefix: str = "num_days_ss",
                          stage_col: str = "stage") -> list[str]:
    """Columns kept for stage ``stage``: the stage column goes, and so does
    every ``<prefix>N`` with N > stage (N compared as an integer)."""
    pattern = re.compile(rf"^{re.escape(prefix)}(\d+)$")
    out = []
    for c in columns:
        if c == stage_col:
            continue
        m = pattern.match(c)
        if m and int(m.group(1)) > stage:
            continue
        out.append(c)
    return out


def flatten(df: DataFrame) -> DataFrame:
    """Flatten one level of nesting, whatever the columns.

    A struct's fields become ``parent_child`` columns.  A list of structs gives a
    row per element, several lists one per combination; an empty or NULL list
    keeps the row with NULLs.  Other columns are copied.
    """
    lists = [f.name for f in df.schema.fields
             if isinstance(f.dataType, ArrayType) and isinstance(f.dataType.elementType, StructType)]
    for name in lists:
        df = df.select(*[F.explode_outer(f"`{c}`").alias(c) if c == name else F.col(f"`{c}`") for c in df.columns])
    out = []
    for f in df.schema.fields:
        column = F.col(f"`{f.name}`")
        if isinstance(f.dataType, StructType):
            out += [column.getField(c).alias(f"{f.name}_{c}") for c in f.dataType.fieldNames()]
        else:
            out.append(column)
    return df.select(*out)
