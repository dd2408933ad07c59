"""Arrow list columns of numbers as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def usable(column: pa.Array) -> np.ndarray:
    """Which vectors can be compared: not null, not all zero, all components finite."""
    flat = column.flatten()
    values = flat.cast(pa.float64()).to_numpy(zero_copy_only=False)  # nulls become NaN
    lengths = np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    row = np.repeat(np.arange(len(column)), lengths)
    bad = np.bincount(row, ~np.isfinite(values), len(column)) > 0
    return ~bad & (np.bincount(row, values != 0, len(column)) > 0)


def matrix(column: pa.Array) -> np.ndarray:
    """The rows of a column of usable vectors of one length, in double precision."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Each row divided by its length; scaled first, so that no square overflows."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))
