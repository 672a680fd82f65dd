"""Food-product documents: filters, projections, counts and single-document changes over a
products collection (one row per document, a missing field read as NULL)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wagegrid.operators import changes


def products_in_category(products: DataFrame, categories: str) -> DataFrame:
    """Names of products whose whole comma-separated category text equals ``categories``
    (the text is compared as a whole, not split)."""
    return products.where(F.col("categories") == categories).select("_id", "product_name")


def products_modified_since(products: DataFrame, epoch_seconds: int = 1601856000) -> DataFrame:
    return products.where(F.col("last_modified_t") >= epoch_seconds).select("_id", "code", "product_name")


def product_counts(products: DataFrame, packaging: str = "Plastic") -> DataFrame:
    """All products, and those packaged in ``packaging``, counted in one pass."""
    return products.agg(F.count(F.lit(1)).alias("products"),
                        F.count_if(F.col("packaging") == packaging).alias("packaged"))


def products_by_place_store(products: DataFrame, place: str, store: str) -> DataFrame:
    return (products.where((F.col("manufacturing_places") == place) & (F.col("stores") == store))
            .select("_id", "code", "creator", "product_name", "brands"))


def named_brand_products(products: DataFrame, brand: str, limit: int = 7) -> DataFrame:
    """Products of ``brand`` that have a name, the first ``limit`` by name."""
    return (products.where((F.col("brands") == brand) & F.col("product_name").isNotNull())
            .orderBy("product_name", "_id").limit(limit)
            .select("_id", "code", "creator", "product_name", "brands"))


def products_of_brands(products: DataFrame, brands: Sequence[str], limit: int = 8) -> DataFrame:
    """Products of any of ``brands``, the first ``limit`` by name with missing names first."""
    return (products.where(F.col("brands").isin(*brands))
            .orderBy(F.col("product_name").asc_nulls_first(), "_id").limit(limit)
            .select("_id", "code", "product_name", "brands"))


def product_changes(products: DataFrame, new_doc: dict, match_field: str, match_value: str,
                    new_name: str) -> DataFrame:
    """Insert ``new_doc``, rename the first document matching ``match_field = match_value``
    (a single-document update), read it back, then remove every match. Returns the two
    read-backs and the remaining match count as rows with a ``stage``."""
    spark = products.sparkSession
    # A document may omit any field, so the new row's schema allows NULL everywhere.
    schema = StructType([StructField(f.name, f.dataType, True) for f in products.schema.fields])
    doc = spark.createDataFrame([tuple(new_doc.get(f.name) for f in schema.fields)], schema)
    inserted = changes.insert_rows(products, doc)
    matches = inserted.where(F.col(match_field) == match_value)
    first_id = matches.select(F.min("_id")).scalar()
    renamed = changes.update_where(inserted, F.col("_id") == first_id, {"product_name": F.lit(new_name)})
    removed = changes.delete_where(renamed, F.col(match_field) == match_value)
    cols = ["_id", "code", "brands", "product_name", "manufacturing_places"]
    return (matches.select(F.lit("inserted").alias("stage"), *cols)
            .unionByName(renamed.where(F.col(match_field) == match_value).select(F.lit("renamed").alias("stage"), *cols))
            .unionByName(removed.where(F.col(match_field) == match_value).select(F.lit("removed").alias("stage"), *cols)))
