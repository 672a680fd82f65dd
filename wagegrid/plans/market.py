"""Market report over the stored documents of the app marketplace.

The documents are written as three collections, and the report is answered from what was written. Only
the nested fields it needs are read: of an app's reviews the ratings, no texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.plans import app_store


def category_market_report(categories: DataFrame, apps: DataFrame, plans: DataFrame) -> DataFrame:
    """Per category document: its apps, their reviews and mean rating, and how many have a paid plan
    and the cheapest. An app linked twice counts once; without apps the counts are 0."""
    ratings = F.col("reviews.rating")
    rated = F.filter(ratings, lambda r: r.isNotNull())
    of_app = apps.select(F.col("id").alias("app_id"), F.coalesce(F.size("reviews"), F.lit(0)).alias("reviews"), F.size(rated).alias("rated"),
                         F.aggregate(rated, F.lit(0).cast("bigint"), lambda total, r: total + r).alias("stars"))
    paid = plans.where(F.col("price") > 0).groupBy("app_id").agg(F.min("price").alias("cheapest"))
    links = categories.select(F.col("id").alias("category_id"), F.explode(F.array_distinct("app_id")).alias("app_id"))
    totals = (links.join(of_app, "app_id").join(paid, "app_id", "left").groupBy("category_id").agg(
        F.count(F.lit(1)).alias("apps"), F.sum(F.greatest("reviews", F.lit(0))).alias("reviews"),
        (F.sum("stars") / F.sum(F.when(F.col("rated") > 0, F.col("rated")))).alias("mean_rating"),
        F.count("cheapest").alias("paid_apps"), F.min("cheapest").alias("cheapest_paid_plan")))
    return (categories.select(F.col("id").alias("category_id"), "cat_title").join(totals, "category_id", "left")
            .select("category_id", "cat_title", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("apps", "reviews")], "mean_rating",
                    F.coalesce("paid_apps", F.lit(0)).cast("bigint").alias("paid_apps"), "cheapest_paid_plan"))


def run_category_market_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores the three document collections and reports from them."""
    return category_market_report(app_store.run_build_category_documents(spark, source_dir), app_store.run_build_app_documents(spark, source_dir),
                                  app_store.run_build_plan_documents(spark, source_dir))


CATEGORY_MARKET_REPORT_SQL = """
WITH l AS (SELECT DISTINCT category_id, app_id FROM app_categories WHERE app_id IN (SELECT id FROM apps)),
r AS (SELECT category_id, count(*) AS reviews, avg(rating) AS mean_rating FROM l JOIN app_reviews USING (app_id) GROUP BY 1),
p AS (SELECT category_id, count(DISTINCT app_id) AS paid_apps, min(price) AS cheapest FROM l JOIN pricing_plans USING (app_id) WHERE price > 0 GROUP BY 1),
n AS (SELECT category_id, count(*) AS apps FROM l GROUP BY 1)
SELECT c.id AS category_id, c.title AS cat_title, coalesce(apps, 0) AS apps, coalesce(reviews, 0) AS reviews, mean_rating,
       coalesce(paid_apps, 0) AS paid_apps, cheapest AS cheapest_paid_plan
FROM categories c LEFT JOIN n ON n.category_id = c.id LEFT JOIN r ON r.category_id = c.id LEFT JOIN p ON p.category_id = c.id"""
