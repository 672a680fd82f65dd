"""Content-derived 64-bit surrogate keys.

``content_key`` hashes the values of a row in column order with xxHash64, a built-in,
code-generated expression. Spark's hash skips NULL inputs, which would make ``(a, NULL)`` and
``(NULL, a)`` collide, so a bit mask of the NULL positions is hashed first: equal content
always gives the same key, across runs and partitionings, and moving a NULL changes it.
Collision odds are about n^2 / 2^65, so keyed tables are checked for repeated keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _null_masks(cols: list[Column]) -> list[Column]:
    masks = []
    for start in range(0, len(cols), 62):
        chunk = cols[start:start + 62]
        mask = F.lit(0).cast("long")
        for i, c in enumerate(chunk):
            mask = mask + F.when(c.isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
        masks.append(mask)
    return masks


def content_key(*cols: Column | str) -> Column:
    """Deterministic 64-bit id of the given values, NULL-position aware."""
    columns = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.xxhash64(*_null_masks(columns), *columns)
