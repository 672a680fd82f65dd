"""Duplicate handling.

* ``keep_singletons`` keeps rows that occur exactly once and drops *every* copy of a repeated
  row (``A, A, B`` gives ``B``); it is not ``dropDuplicates``. NULLs group together.
* ``first_per_key`` / ``last_per_key`` keep one row per key by table position.

All three are one hash aggregation: Spark combines map-side first, so a key that holds a
large share of all rows shrinks to one partial row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagegrid.functions.keys import content_key


def keep_singletons(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``df`` (projected to ``columns``, default all) that occur exactly once."""
    cols = list(columns or df.columns)
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
            .where(F.col("_copies") == 1)
            .select(*cols))


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One copy of each row, the usual ``SELECT DISTINCT``."""
    cols = list(columns or df.columns)
    return df.select(*cols).distinct()


def distinct_lines(df: DataFrame, *columns: Column | str) -> DataFrame:
    """``columns`` of each line, lines equal in every column of ``df`` (NULL equal to NULL) counted once.
    Lines are told apart by 128 bits of content hash, so the shuffle carries only ``columns`` and two numbers."""
    keys = [content_key(*df.columns).alias("_hash"), F.xxhash64(F.lit("row"), *df.columns).alias("_second")]
    return df.select(*columns, *keys).distinct().drop("_hash", "_second")


def _pick_per_key(df: DataFrame, keys: Sequence[str], order: Column | str, pick) -> DataFrame:
    keys = list(keys)
    order_col = F.col(order) if isinstance(order, str) else order
    order_name = order if isinstance(order, str) else None
    others = [c for c in df.columns if c not in keys and c != order_name]
    picked = pick(F.struct(*[F.col(c) for c in others]), order_col).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col("_row")[c].alias(c) for c in others])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """One row per key: the one with the smallest ``order`` (e.g. table position)."""
    return _pick_per_key(df, keys, order, F.min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """One row per key: the one with the largest ``order`` (later lines overwrite)."""
    return _pick_per_key(df, keys, order, F.max_by)
