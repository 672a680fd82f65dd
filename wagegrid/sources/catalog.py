"""Catalog helpers: name published tables and reports so SQL users can query them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from wagegrid.sources.inputs import read_input
from wagegrid.sources.store import TableStore


def create_namespace(spark: SparkSession, name: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")


def register_tables(spark: SparkSession, store: TableStore, names: Iterable[str] | None = None) -> list[str]:
    """Register the published snapshot of each table as a temporary view of the same name,
    so ``spark.sql`` queries (and pipelines that start from SQL) read the current version."""
    manifest = store.manifest()
    registered = []
    for name in names or [n for n in manifest if not n.startswith("_")]:
        store.table(name).createOrReplaceTempView(name)
        registered.append(name)
    return registered


def publish_views(spark: SparkSession, store: TableStore, namespace: str, names: Iterable[str] | None = None) -> list[str]:
    """Give the published tables durable names: one catalog view ``namespace.name`` for each, over its
    current snapshot. Unlike temporary views they outlive the session: all sessions that share the
    catalog read them, and publishing again switches them to the new version. Where the catalog
    itself does not last, a later session calls this again to get the same views from the store."""
    create_namespace(spark, namespace)
    manifest = store.manifest()
    published = []
    for name in names or [n for n in manifest if not n.startswith("_")]:
        folders = manifest[name].get("parts") or [manifest[name]["path"]]
        rows = " UNION ALL ".join(f"SELECT * FROM parquet.`{f}`" for f in folders)
        spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.`{name}` AS {rows}")
        published.append(name)
    return published


def load_tables(spark: SparkSession, source_dir: str, names: Iterable[str], store: TableStore) -> dict[str, dict]:
    """Load a set of related raw tables (declared schemas) and publish them together."""
    return store.publish({n: read_input(spark, source_dir, n) for n in names})


def create_tables(spark: SparkSession, store: TableStore, ddl: Mapping[str, str], run_id: str | None = None) -> list[str]:
    """Create empty typed tables for names not yet published (existing ones are kept)."""
    current = store.manifest()
    missing = {n: spark.createDataFrame([], StructType.fromDDL(d)) for n, d in ddl.items() if n not in current}
    if missing:
        store.publish(missing, run_id)
    return sorted(missing)


def drop_view(spark: SparkSession, namespace: str, name: str) -> None:
    """Take a durable name away; the table behind it stays published."""
    spark.sql(f"DROP VIEW IF EXISTS `{namespace}`.`{name}`")
