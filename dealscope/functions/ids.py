"""Identifier conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hex_to_decimal(col: Column) -> Column:
    """Unsigned value of 1 to 16 hex digits (either case) as decimal text,
    NULL otherwise.  ``conv`` works on unsigned 64-bit values, so
    ffffffffffffffff does not overflow."""
    return F.when(col.rlike(r"^[0-9a-fA-F]{1,16}\z"), F.conv(col, 16, 10))
