"""Vectors of Arrow columns as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def finite_vectors(column: pa.Array, width: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The rows whose vector is there and has finite components only, and their vectors
    as one matrix of doubles, at least `width` wide.  Shorter vectors end in zeros."""
    size = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # NULLs become NaN
    row = np.repeat(np.arange(len(size)), size)
    bad = np.bincount(row[~np.isfinite(values)], minlength=len(size)) > 0
    matrix = np.zeros((len(size), int(size.max(initial=width))))
    matrix[row, np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)] = values
    rows = np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False) & ~bad)
    return rows, matrix[rows]
