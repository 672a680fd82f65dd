"""Employer identity: group the many spellings of one employer into a cluster.

Names are normalized to a key (upper case, trimmed, inner white space collapsed). Keys are
linked when they appear on petition lines with the same tax id and ZIP, or on filing lines
with the same street address and postal code; a cluster is a connected set of keys. Each
shared (tax id, ZIP) or (address, postal code) value is a group of the membership graph, so
no pairs of names are ever enumerated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.operators.components import min_label_components
from wagegrid.sources.inputs import read_input


def name_key(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(F.regexp_replace(F.upper(col), r"\s+", " "))


def name_memberships(filings: DataFrame, petitions: DataFrame) -> DataFrame:
    """Name keys (``key``) with the tax id or address they occur with (``grp``), each table read once.

    Most lines repeat a name with its address or tax id, so each such combination is taken once
    before names are normalized. A combination with a NULL part links nothing, but keeps its name."""
    def members(lines: DataFrame, name: str, kind: str, first: str, second: str) -> DataFrame:
        known = F.col(first).isNotNull() & F.col(second).isNotNull()
        return (lines.where(F.col(name).isNotNull()).select(name, first, second).distinct()
                .select(name_key(name).alias("key"),
                        F.when(known, F.to_json(F.struct(F.lit(kind).alias("k"), first, second))).alias("grp")))

    return members(petitions, "employer", "t", "tax_id", "zip_code").unionByName(
        members(filings, "employer_name", "a", "employer_address", "employer_postal_code"))


def employer_identity_clusters(filings: DataFrame, petitions: DataFrame) -> DataFrame:
    """One row per name key: its cluster id (the smallest key of the cluster) and size."""
    labels = min_label_components(name_memberships(filings, petitions), item="key", group="grp")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    return (labels.join(sizes, "label")
            .select(F.col("item").alias("employer_key"), F.col("label").alias("cluster_id"), "cluster_size"))


def run_employer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return employer_identity_clusters(read_input(spark, source_dir, "lca_filings"),
                                      read_input(spark, source_dir, "employer_petitions"))
