"""Connected components of links by contraction.

In each round every item joins the neighbour (or itself) with the smallest hashed number, and the
links between the items so chosen are what is left for the next round. Numbers are hashed anew
each round, so a chain of links shrinks by a constant share too, and the rounds grow with the
logarithm of the number of items. All steps are joins and combined aggregations of narrow
written tables, which Spark splits where one item has very many links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagegrid.llm.scratch import Scratch


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(item, component) of every item in ``links`` (a, b): the smallest item reachable from it."""
    edges = scratch.keep(links.select("a", "b").where("a != b").distinct())
    joined, turn = [], 0
    while True:
        def number(item: str, turn: int = turn) -> Column:
            return F.struct(F.xxhash64(item, F.lit(turn)).alias("hash"), F.col(item).alias("item"))

        near = edges.union(edges.select("b", "a")).groupBy("a").agg(F.min(number("b")).alias("low"))
        step = scratch.keep(near.select(F.col("a").alias("item"), F.least("low", number("a"))["item"].alias("to")))
        joined.append(step)
        left = (edges.join(step.select(F.col("item").alias("a"), F.col("to").alias("to_a")), "a")
                .join(step.select(F.col("item").alias("b"), F.col("to").alias("to_b")), "b")
                .where("to_a != to_b"))
        edges = scratch.keep(left.select(F.least("to_a", "to_b").alias("a"),
                                         F.greatest("to_a", "to_b").alias("b")).distinct())
        if edges.isEmpty():
            break
        turn += 1
    ends = joined[0]
    for step in joined[1:]:
        ends = ends.join(step.select(F.col("item").alias("to"), F.col("to").alias("next")), "to", "left") \
            .select("item", F.coalesce("next", "to").alias("to"))
    ends = scratch.keep(ends)
    lowest = scratch.keep(ends.groupBy("to").agg(F.min("item").alias("component")))
    return scratch.keep(ends.join(lowest, "to").select("item", "component"))
