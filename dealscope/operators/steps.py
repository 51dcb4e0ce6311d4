"""Feature preparation as a chain of numbered steps that users arrange themselves."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ..errors import DataError
from .prepare import check_prepared


@dataclass(frozen=True)
class Step:
    """``apply(rows, features)`` returns the new rows.  Columns it drops are no
    longer features; columns it adds become features if ``adds`` names them."""

    apply: Callable[[DataFrame, list[str]], DataFrame]
    number: float | None = None
    enabled: bool = True
    adds: tuple[str, ...] = ()


def run_steps(rows: DataFrame, features: Iterable[str], steps: Iterable[Step]) -> tuple[DataFrame, list[str]]:
    """Run steps by rising number and return the rows and the features left.

    A later step with the number of an earlier one replaces it, and steps without a
    number run last, in the order given.  A step that leaves no row or no feature
    raises an error, as does a missing value at the end."""
    numbered, unnumbered = {}, []
    for step in steps:
        if step.number is None:
            unnumbered.append(step)
        else:
            numbered[step.number] = step
    features = list(features)
    for step in [*(numbered[n] for n in sorted(numbered)), *unnumbered]:
        if not step.enabled:
            continue
        rows = step.apply(rows, features)
        features = [c for c in [*features, *step.adds] if c in rows.columns]
        if not features:
            raise DataError(f"preparation step {step.number} left no feature column")
        if rows.isEmpty():
            raise DataError(f"preparation step {step.number} left no rows")
    check_prepared(rows, features)
    return rows, features
