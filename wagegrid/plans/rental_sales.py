"""Sales of a film-rental chain by film category and by store.

Payments are summed per film copy before they meet the inventory, so a copy or store with a large
share of all payments costs one row per task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.sources.inputs import read_input

STORE = ("store_id", "city", "country", "manager_staff_id")


def _per_copy(payment: DataFrame, inventory: DataFrame) -> DataFrame:
    paid = payment.groupBy("inventory_id").agg(
        F.count(F.lit(1)).alias("_payments"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("_sales"))
    return inventory.join(paid, "inventory_id")


def _totals(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("_payments").alias("payments"), F.sum("_sales").alias("total_sales"))


def sales_by_film_category(payment: DataFrame, inventory: DataFrame) -> DataFrame:
    """Payments and their total per film category, highest first. A film in two categories counts in both."""
    each = _per_copy(payment, inventory).select("_payments", "_sales", F.explode(F.array_distinct("categories")).alias("category"))
    return _totals(each.where("category is not null"), "category").orderBy(F.desc("total_sales"), "category")


def sales_by_store(payment: DataFrame, inventory: DataFrame) -> DataFrame:
    """Payments and their total per store that lent the film, with its place and manager."""
    return _totals(_per_copy(payment, inventory), *STORE)


def run_sales_by_film_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_by_film_category(read_input(spark, source_dir, "payment"), read_input(spark, source_dir, "inventory"))


def run_sales_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_by_store(read_input(spark, source_dir, "payment"), read_input(spark, source_dir, "inventory"))


SALES_BY_FILM_CATEGORY_SQL = """
SELECT category, count(*) AS payments, coalesce(sum(amount), 0)::DOUBLE AS total_sales
FROM (SELECT inventory_id, unnest(list_distinct(categories)) AS category FROM inventory)
JOIN payment USING (inventory_id)
WHERE category IS NOT NULL
GROUP BY category
"""

SALES_BY_STORE_SQL = """
SELECT store_id, city, country, manager_staff_id, count(*) AS payments, coalesce(sum(amount), 0)::DOUBLE AS total_sales
FROM inventory JOIN payment USING (inventory_id)
GROUP BY store_id, city, country, manager_staff_id
"""
