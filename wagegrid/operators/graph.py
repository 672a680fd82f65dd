"""Property graphs as DataFrames: one node table per label and one edge table per type.

Fixed-length path patterns are chains of equi-joins between edge tables, so a path query
is an ordinary Catalyst plan (filters pushed to the scans, joins chosen at run time). There
are no variable-length paths, so no iterative graph engine is needed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def edge_list(edges: Mapping[str, DataFrame]) -> DataFrame:
    """All edges as distinct (rel, src, dst) rows with ids written as text."""
    parts = [e.select(F.lit(rel).alias("rel"), F.col("src").cast("string").alias("src"),
                      F.col("dst").cast("string").alias("dst"))
             for rel, e in edges.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def node_counts(nodes: Mapping[str, DataFrame], key: Mapping[str, str]) -> DataFrame:
    """Distinct node keys per label (0 for an empty label) and an 'all' row with the sum."""
    parts = [n.agg(F.lit(label).alias("label"),
                   F.count_distinct(F.col(key[label])).cast("bigint").alias("nodes"))
             for label, n in nodes.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    total = out.agg(F.lit("all").alias("label"), F.sum("nodes").cast("bigint").alias("nodes"))
    return out.unionByName(total)


def property_variants(rows: DataFrame, label: str, key: str, props: list[str]) -> DataFrame:
    """Node keys whose source rows disagree on the properties: (label, key, variants > 1).
    NULL counts as a value, text is exact."""
    distinct = rows.where(F.col(key).isNotNull()).select(key, *props).distinct()
    per_key = distinct.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("variants"))
    return per_key.where(F.col("variants") > 1).select(
        F.lit(label).alias("label"), F.col(key).cast("string").alias("node_key"), "variants")


def detach_delete(edges: Mapping[str, DataFrame], removed: DataFrame,
                  endpoints: Mapping[str, tuple[str, ...]]) -> dict[str, DataFrame]:
    """Remove every edge with an endpoint among ``removed.id`` (the removed nodes of one
    label); ``endpoints[rel]`` names which of src / dst hold that label for each type."""
    ids = removed.select(F.col("id").alias("_gone")).distinct()
    out = {}
    for rel, e in edges.items():
        kept = e
        for side in endpoints.get(rel, ()):
            kept = kept.join(ids, kept[side] == F.col("_gone"), "left_anti")
        out[rel] = kept
    return out
