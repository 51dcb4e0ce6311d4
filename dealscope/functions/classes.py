"""Opportunity class codes and their names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class code to name: -1 is the ideal point, 0..4 rank clusters by closeness to it.
CLASS_NAMES = {
    -1: "IDEAL",
    0: "EXTREMELY_LIKELY",
    1: "LIKELY",
    2: "SWING",
    3: "UNLIKELY",
    4: "EXTREMELY_UNLIKELY",
}

# Plot offsets (x, y) that move each class into its own quadrant.
CLASS_OFFSETS = {0: (4.0, 4.0), 1: (1.0, 4.0), 2: (2.5, 2.5), 3: (4.0, 1.0), 4: (1.0, 1.0)}


def class_name(code: Column) -> Column:
    """Name of a class code; NULL for NULL or unknown codes."""
    expr = F.lit(None).cast("string")
    for k in sorted(CLASS_NAMES, reverse=True):
        expr = F.when(code == k, F.lit(CLASS_NAMES[k])).otherwise(expr)
    return expr
