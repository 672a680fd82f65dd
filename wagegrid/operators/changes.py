"""Bulk table changes. Each takes a table (DataFrame) and returns its next version; the
caller publishes versions through ``sources.store.TableStore`` so readers switch atomically.

Single-row statements (INSERT ... VALUES, UPDATE ... WHERE, DELETE ... WHERE, an upsert
batch) become one set operation over the whole table, which is how they scale."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def insert_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Append ``rows``; columns they omit become NULL."""
    return target.unionByName(rows, allowMissingColumns=True).select(*target.columns)


def upsert_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert source rows with new keys and replace target rows with existing keys.
    ``source`` must be unique per key (see ``operators.dedup``). NULL key parts are equal."""
    src = source.select(*target.columns)
    new = src.select(*[F.col(k).alias(f"_new_{k}") for k in keys])
    same = [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in keys]
    return target.join(new, same, "left_anti").unionByName(src)


def update_where(target: DataFrame, predicate: Column, assignments: Mapping[str, Column],
                 observation: Observation | None = None) -> DataFrame:
    """Set columns on rows where ``predicate`` is true (NULL keeps the row unchanged).
    With ``observation``, the number of matched rows is gathered while the result is written."""
    hit = F.coalesce(predicate, F.lit(False))
    out = target.withColumns({c: F.when(hit, e).otherwise(F.col(c)) for c, e in assignments.items()})
    if observation is not None:
        out = out.observe(observation, F.count_if(hit).alias("rows"))
    return out


def delete_where(target: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where ``predicate`` is true; a NULL predicate keeps the row."""
    return target.where(~F.coalesce(predicate, F.lit(False)))


def delete_keys(target: DataFrame, column: str, keys: DataFrame, key_column: str) -> DataFrame:
    """Remove rows whose ``column`` equals any ``keys.key_column`` (an anti-join, so the key
    set may be as large as the table)."""
    k = keys.select(F.col(key_column).alias("_k")).distinct()
    return target.join(k, target[column] == F.col("_k"), "left_anti")
