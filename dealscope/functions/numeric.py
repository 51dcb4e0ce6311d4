"""Numeric column expressions: NaN handling, the 1..100 index, distances."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL; everything else is kept.  Spark's max and avg return
    NaN when one is present, so NaN is removed on entry."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def bounded_index(x: Column, lo: Column, hi: Column, low: int = 1, high: int = 100,
                  zero_range_value: float | None = 0.0) -> Column:
    """Scale ``x`` from [lo, hi] to an index near [low, high].

    index = r4( r3((high - low) * r3(x - lo)) / r3(hi - lo) ) + 1, where rN rounds
    half to even at N places.  When r3(hi - lo) is 0 the index is
    ``zero_range_value``.  A NULL ``x`` gives NULL.
    """
    span = F.bround(hi - lo, 3)
    scaled = F.bround(F.lit(float(high - low)) * F.bround(x - lo, 3), 3)
    index = F.bround(F.try_divide(scaled, span), 4) + F.lit(1.0)
    return (F.when(x.isNull(), F.lit(None).cast("double"))
            .when(span == 0, F.lit(zero_range_value).cast("double"))
            .otherwise(index))


def paired_distance(pairs: Sequence[tuple[Column, Column]]) -> Column:
    """Euclidean distance over (a, b) pairs, skipping a pair with a NULL side;
    0 when no pair remains."""
    if not pairs:
        return F.lit(0.0)
    terms = [F.coalesce(F.pow(a - b, 2), F.lit(0.0)) for a, b in pairs]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return F.sqrt(total)
