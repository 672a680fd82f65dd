"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected in the mix equally often: the source's target words
divided by its words. The documents of a source stand in one order, their expected copies are
summed along it from one random offset, and a document is emitted once for each whole number
its stretch of the sum crosses. The mix so keeps to its expectation all along the order, and as
documents are ordered by size, to the target words too. Of a few draws of the offset, spread evenly
from a random one, a source takes the one whose words come nearest to its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagegrid.llm.scratch import Scratch

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
STRETCH = 2048  # documents whose order one task settles
DRAWS = 16  # offsets tried for a source


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   most: float = MOST_COPIES) -> DataFrame:
    """Target words of each source of ``sizes`` (source, size): source, source_size, documents, target.

    Sources in code point order, null last, have the given weights in turn and share all words by
    them. A target stops at ``most`` times its source's words, and what is above is shared by weight
    among the others, until none is above. So a level exists at which each source gets the smaller of
    weight x level and its limit. Taking the sources in the order in which a rising level meets their
    limits, and the first k as stopped, gives one level for each k; the highest is the one."""
    every = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(every) - 1) % len(weights)
    total = Window.partitionBy()
    order = Window.orderBy("meets", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    table = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
             .withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn + 1))
             .withColumn("limit", F.col("source_size") * float(most))
             .withColumn("meets", F.col("limit") / F.col("weight")))
    level = ((F.sum("source_size").over(total) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / (F.sum("weight").over(total) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (table.withColumn("level", level)
            .withColumn("level", F.max("level").over(total))
            .select("source", "source_size", "documents",
                    F.least("limit", F.col("weight") * F.col("level")).alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES,
                seed: int = 0, stretch: int = STRETCH, draws: int = DRAWS) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of ``docs``: doc_id, size (its words), source_size, target (words wanted
    of its source), copies and taken (copies x size). The same rows give the same mix, however they
    are stored. A null text has no words; null sources are one source. Repeated rows are sampled
    one by one. ``docs`` may hold other columns; they are not read."""
    scratch = Scratch(docs.sparkSession)
    sizes = scratch.keep(docs.select("doc_id", "source", F.coalesce(
        F.regexp_count("text", F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long").alias("size")))
    targets = scratch.keep(source_targets(sizes, weights, most)
                           .withColumn("stretches", F.ceil(F.col("documents") / stretch)))
    # A source is ordered stretch by stretch, so no task has to hold all of a large one. Sizes rise
    # in one stretch and fall in the next: neighbours along the whole order are of similar size.
    placed = (sizes.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
              .select("doc_id", "s.source", "size", "source_size", "target",
                      F.pmod(F.xxhash64("doc_id", F.lit("stretch")), F.col("stretches")).alias("stretch")))
    counts = placed.groupBy("source", "stretch").agg(F.count("*").alias("n"))
    before = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = scratch.keep(counts.select("source", "stretch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead")))
    along = Window.partitionBy("source", "stretch").orderBy(
        F.when(F.col("stretch") % 2 == 0, F.col("size")).otherwise(-F.col("size")), "doc_id")
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    ranked = (placed.withColumn("rank", F.row_number().over(along)).alias("p")
              .join(offsets.alias("o"), F.col("p.source").eqNullSafe(F.col("o.source"))
                    & (F.col("p.stretch") == F.col("o.stretch")))
              .select("p.source", "doc_id", "size", "source_size", "target", each.alias("each"),
                      (F.col("ahead") + F.col("rank")).alias("place")))
    ranked = scratch.keep(ranked)

    first = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    starts = [F.pmod(first + k / draws, F.lit(1.0)) for k in range(draws)]
    words = [F.sum(_copies(start, most) * F.col("size")) for start in starts]
    nearest = F.least(*(F.struct(F.abs(total - F.first("target")).alias("off"), F.lit(k).alias("draw"))
                        for k, total in enumerate(words)))
    chosen = scratch.keep(ranked.groupBy("source").agg(nearest.alias("nearest"))
                          .select("source", F.element_at(F.array(*starts), F.col("nearest.draw") + 1).alias("start")))
    return (ranked.alias("r").join(chosen.alias("c"), F.col("r.source").eqNullSafe(F.col("c.source")))
            .select("doc_id", "size", "source_size", "target", _copies(F.col("start"), most).alias("copies"))
            .withColumn("taken", F.col("copies") * F.col("size")))


def _copies(start: Column, most: int) -> Column:
    """Whole numbers that the document's stretch of the sum crosses."""
    crossed = [F.floor((F.col("place") - back) * F.col("each") + start) for back in (0, 1)]
    return F.least(crossed[0] - crossed[1], F.lit(most)).cast("int")


def run_mix_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return mix_sources(spark.read.parquet(f"{source_dir}/documents.parquet"))
