"""Listings that share reviewers, to recommend where else to stay.

Joining listings through their reviewers pairs all listings of one reviewer, so a reviewer of a third of all
listings would pair a third of them with each other. Such busy reviewers are kept apart. Listings are
paired through the others only, and each pair then adds the busy reviewers it shares by comparing two short
sets. Listings that share nothing but busy reviewers are found by set: among all listings with the same busy reviewers,
the similarity to any other listing falls with the number of reviewers, so the smallest few of each set stand for
the rest. The result is exact; no partner is dropped by a cap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagegrid.session import checkpoint_root
from wagegrid.sources.inputs import read_input

BUSY = 500  # listings of one reviewer


def similar_listings(listings: DataFrame, reviews: DataFrame, k: int = 5, busy: int = BUSY) -> DataFrame:
    """For each listing the ``k`` others with the largest share of common reviewers among all reviewers of either;
    ties go to more shared reviewers, then to the smaller id. A reviewer counts once for each listing."""
    checkpoint_root(listings.sparkSession)
    known = listings.select("listing_id").distinct()
    members = (reviews.select("listing_id", "reviewer_id").where(F.col("reviewer_id").isNotNull()).distinct()
               .join(known, "listing_id", "left_semi"))
    busy_ones = members.groupBy("reviewer_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > busy).select("reviewer_id", F.lit(True).alias("_busy"))
    members = members.join(busy_ones, "reviewer_id", "left").select("listing_id", "reviewer_id", F.col("_busy").isNotNull().alias("busy")).checkpoint()
    facts = members.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("size"),
        F.sort_array(F.collect_list(F.when(F.col("busy"), F.col("reviewer_id")))).alias("busy_set")).checkpoint()

    usual = members.where(~F.col("busy")).select("reviewer_id", "listing_id")
    one, other = usual.withColumnRenamed("listing_id", "a"), usual.withColumnRenamed("listing_id", "b")
    pairs = one.join(other, "reviewer_id").where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))
    side = {c: facts.select(F.col("listing_id").alias(c), F.col("size").alias(f"size_{c}"), F.col("busy_set").alias(f"busy_{c}")) for c in "ab"}
    pairs = (pairs.join(side["a"], "a").join(side["b"], "b")
             .withColumn("shared", F.col("shared") + F.size(F.array_intersect("busy_a", "busy_b"))))
    both_ways = F.explode(F.array(F.struct(F.col("a").alias("listing_id"), F.col("size_a").alias("size"), F.col("b").alias("similar_id"), F.col("size_b").alias("other_size")),
                                  F.struct(F.col("b").alias("listing_id"), F.col("size_b").alias("size"), F.col("a").alias("similar_id"), F.col("size_a").alias("other_size"))))
    through_usual = pairs.select("shared", both_ways.alias("_p")).select("_p.*", "shared")

    smallest_first = [F.col("other_size"), F.col("similar_id")]
    sets = facts.where(F.size("busy_set") > 0)
    first = (sets.select(F.col("busy_set").alias("other_set"), F.col("size").alias("other_size"), F.col("listing_id").alias("similar_id"))
             .withColumn("_rank", F.row_number().over(Window.partitionBy("other_set").orderBy(*smallest_first)))
             .where(F.col("_rank") <= k + 1).drop("_rank"))  # one more, as a listing is not its own partner
    of_set = sets.select("busy_set").distinct().select("busy_set", F.explode("busy_set").alias("reviewer_id"))
    overlaps = (of_set.join(of_set.withColumnRenamed("busy_set", "other_set"), "reviewer_id")
                .groupBy("busy_set", "other_set").agg(F.count(F.lit(1)).alias("shared")))
    candidates = (overlaps.join(first, "other_set")
                  .withColumn("_rank", F.row_number().over(Window.partitionBy("busy_set", "shared").orderBy(*smallest_first)))
                  .where(F.col("_rank") <= k + 1).select("busy_set", "shared", "similar_id", "other_size"))
    through_busy = (sets.join(candidates, "busy_set").where("listing_id != similar_id")
                    .select("listing_id", "size", "similar_id", "other_size", "shared"))

    # A pair found both ways shares more than its busy reviewers: the larger number is the true one.
    found = (through_usual.unionByName(through_busy).groupBy("listing_id", "size", "similar_id", "other_size")
             .agg(F.max("shared").cast("bigint").alias("shared_reviewers"))
             .withColumn("similarity", F.col("shared_reviewers") / (F.col("size") + F.col("other_size") - F.col("shared_reviewers"))))
    best = Window.partitionBy("listing_id").orderBy(F.desc("similarity"), F.desc("shared_reviewers"), "similar_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("listing_id", "rank", "similar_id", "shared_reviewers", "similarity"))


def run_similar_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return similar_listings(read_input(spark, source_dir, "listings"), read_input(spark, source_dir, "listing_reviews"))


SIMILAR_LISTINGS_SQL = """
WITH m AS (SELECT DISTINCT listing_id, reviewer_id FROM listing_reviews WHERE listing_id IN (SELECT listing_id FROM listings)),
n AS (SELECT listing_id, count(*) AS size FROM m GROUP BY 1),
p AS (SELECT a.listing_id, b.listing_id AS similar_id, count(*) AS shared FROM m a JOIN m b USING (reviewer_id)
      WHERE a.listing_id <> b.listing_id GROUP BY 1, 2),
s AS (SELECT p.*, CAST(shared AS DOUBLE) / (x.size + y.size - shared) AS similarity
      FROM p JOIN n x ON x.listing_id = p.listing_id JOIN n y ON y.listing_id = p.similar_id),
r AS (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY similarity DESC, shared DESC, similar_id) AS rank FROM s)
SELECT listing_id, CAST(rank AS INT) AS rank, similar_id, CAST(shared AS BIGINT) AS shared_reviewers, similarity FROM r WHERE rank <= 5"""
