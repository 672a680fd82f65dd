"""Exact de-duplication by naming blocks.

Each text, without white space, is cut into blocks of a fixed size. The distinct blocks are
sorted and numbered, so equal blocks, and only they, share an integer name. Then adjacent
names are paired and the distinct pairs numbered in the same way, halving the number of names
of each document until one is left. That name, with the number of halvings, is the document's
identity: two documents share it exactly when their texts are equal. No step compares or groups
whole texts, so a very long text is only more rows, and the text crosses the network once, one
copy of each distinct block per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.llm.scratch import Scratch

BLOCK_BYTES = 16384


def without_white_space(text: Column) -> Column:
    """The text without space, tab, line feed, vertical tab, form feed and carriage return."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[ \\t-\\r]+", "")


def exact_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Finds documents whose texts are equal apart from white space.

    Returns one row per row of ``docs``: doc_id, keep_id (the doc_id of the row that stays: the
    one with the most characters, then the smallest doc_id), group_size, kept, and text_sha256 of
    the text without white space. A null text counts as empty, and all empty texts are equal. A
    null doc_id comes after all others. Of rows that agree in everything, one is kept. Other
    columns of ``docs`` are not read."""
    scratch = Scratch(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("length"),
                        without_white_space(F.col("text")).cast("binary").alias("bare"))
    last = F.greatest(F.ceil(F.octet_length("bare") / block_bytes) - 1, F.lit(0)).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), last), lambda i: F.substr(
        F.col("bare"), i * block_bytes + 1, F.lit(block_bytes)))
    digest = F.unhex(F.sha2("block", 256))

    names = (texts.select(F.explode(blocks).alias("block")).distinct().sortWithinPartitions("block")
             .select(digest.alias("digest"), F.monotonically_increasing_id().alias("name")))
    level = scratch.keep(
        texts.withColumn("row", F.monotonically_increasing_id())
        .select("row", "doc_id", "length", F.sha2("bare", 256).alias("text_sha256"),
                (last + 1).alias("names"), F.posexplode(blocks).alias("at", "block"))
        .withColumn("digest", digest).drop("block").join(names, "digest").drop("digest"))

    about = ["row", "doc_id", "length", "text_sha256"]
    halvings, done = 0, []
    while True:
        done.append(level.where("names = 1").select(*about, F.lit(halvings).alias("halvings"), "name"))
        if level.where("names > 1").isEmpty():
            break
        level, halvings = _name_pairs(level.where("names > 1"), about, scratch), halvings + 1
    identities = done[0]
    for more in done[1:]:
        identities = identities.union(more)
    return _choose(identities, scratch)


def _name_pairs(level: DataFrame, about: list[str], scratch: Scratch) -> DataFrame:
    """Replaces each document's names 2i and 2i + 1 by the name of that pair."""
    side = F.col("at") % 2
    pairs = scratch.keep(
        level.groupBy(*about, "names", F.floor(F.col("at") / 2).cast("int").alias("at"))
        .agg(F.max(F.when(side == 0, F.col("name"))).alias("left"),
             F.coalesce(F.max(F.when(side == 1, F.col("name"))), F.lit(-1)).alias("right")))
    names = scratch.keep(pairs.select("left", "right").distinct().sortWithinPartitions("left", "right")
                         .withColumn("name", F.monotonically_increasing_id()))
    return scratch.keep(pairs.join(names, ["left", "right"])
                        .select(*about, F.ceil(F.col("names") / 2).cast("int").alias("names"), "at", "name"))


def _choose(identities: DataFrame, scratch: Scratch) -> DataFrame:
    """Only identities that several rows share are joined back, so most rows meet no partner."""
    identity = ["halvings", "name"]
    order = F.struct((-F.col("length")).alias("length"), F.col("doc_id").isNull().alias("without_id"),
                     "doc_id", "row")
    shared = scratch.keep(identities.groupBy(*identity)
                          .agg(F.count("*").alias("size"), F.min(order).alias("best")).where("size > 1"))
    chosen = F.col("best").isNotNull()
    return identities.join(shared, identity, "left").select(
        "doc_id", F.when(chosen, F.col("best.doc_id")).otherwise(F.col("doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("best.row") == F.col("row"), F.lit(True)).alias("kept"), "text_sha256")


def run_exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents repeat the text of another one, apart from white space."""
    return exact_copies(spark.read.parquet(f"{source_dir}/documents.parquet"))
