"""Typed table and field profile of a schemaless collection of product documents (product_id,
document as JSON text)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.session import checkpoint_root
from wagegrid.sources.inputs import read_input
from wagegrid.sources.store import TableStore

TEXT_FIELDS = ("code", "product_name", "brands", "categories", "packaging", "manufacturing_places", "stores", "creator")
TIME_FIELD = "last_modified_t"


def _opened(products: DataFrame) -> DataFrame:
    """Documents as VARIANT values with their top-level names; both are NULL unless the text is one JSON object."""
    names = F.json_object_keys("document")
    value = F.try_parse_json("document")
    return products.select("product_id", "document", F.when(names.isNotNull(), value).alias("_value"),
                           F.when(value.isNotNull(), names).alias("_names"))


def load_products(products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows, documents set aside with a ``reason``). Codes kept as numbers become their digits, times kept
    as text become numbers, and the names of fields without a column of their own are listed."""
    opened = _opened(products)
    readable = F.col("_value").isNotNull() & F.col("_names").isNotNull()

    def text(name: str) -> Column:
        return F.try_variant_get("_value", f"$.{name}", "string")

    time = text(TIME_FIELD)
    own = F.array(*[F.lit(n) for n in (*TEXT_FIELDS, TIME_FIELD)])
    rows = opened.where(readable).select(
        "product_id", *[text(n).alias(n) for n in TEXT_FIELDS],
        F.when(time.rlike(r"^-?[0-9]+$"), time.try_cast("bigint")).alias(TIME_FIELD),
        F.array_sort(F.array_except("_names", own)).alias("other_fields"))
    return rows, opened.where(~readable).select("product_id", "document", F.lit("not a JSON object").alias("reason"))


def _kind(value: Column) -> Column:
    schema = F.schema_of_variant(value)
    return (F.when(schema.startswith("OBJECT"), "object").when(schema.startswith("ARRAY"), "list")
            .when(schema == "STRING", "text").when(schema == "BOOLEAN", "boolean").when(schema == "VOID", "null")
            .otherwise("number"))


def product_field_profile(products: DataFrame) -> DataFrame:
    """Per path of field names and kind of value, the documents that have it and their share of all readable ones.
    Objects are opened level by level, as deep as the deepest document; lists are not."""
    spark = products.sparkSession
    checkpoint_root(spark)
    opened = _opened(products).where("_value is not null and _names is not null")
    total = opened.agg(F.count(F.lit(1)).alias("_total"))
    inner = opened.select(F.lit("").alias("above"), F.col("_value").alias("value"))
    levels = []
    while not levels or not inner.isEmpty():
        fields = spark.sql("SELECT concat(above, f.key) AS path, f.value FROM {inner}, LATERAL variant_explode(value) AS f",
                           inner=inner).withColumn("kind", _kind(F.col("value")))
        levels.append(fields.groupBy("path", "kind").agg(F.count(F.lit(1)).alias("documents")))
        inner = (fields.where("kind = 'object'")
                 .select(F.concat("path", F.lit(".")).alias("above"), "value").checkpoint())
    counted = reduce(DataFrame.unionByName, levels)
    return counted.select("path", "kind", "documents", (F.col("documents") / total.scalar()).alias("share"))


def run_load_products(spark: SparkSession, source_dir: str) -> DataFrame:
    rows, aside = load_products(read_input(spark, source_dir, "products"))
    store = TableStore.for_source(spark, "products", source_dir)
    return store.snapshot(store.publish({"products": rows, "products_quarantine": aside})["products"])


def run_product_field_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_field_profile(read_input(spark, source_dir, "products"))
