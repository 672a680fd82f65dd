"""Vectors of Arrow columns as whole numbers, so that sums and comparisons are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def complete(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def scaled(column: pa.Array | pa.ChunkedArray, width: int, scale: int, limit: int) -> np.ndarray:
    """floor(scale * x) of every component as rows of ``width`` numbers; shorter vectors end in zeros.
    Raises ValueError beyond ``limit``, where sums of products would not be exact any more."""
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = np.floor(rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if len(values) and np.abs(values).max() > limit:
        raise ValueError(f"a component lies beyond {limit / scale:g}, too far for exact sums")
    out = np.zeros((len(rows), width), np.int64)
    out[np.arange(width) < rows.value_lengths().to_numpy(zero_copy_only=False)[:, None]] = values.astype(np.int64)
    return out
