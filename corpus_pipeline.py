"""Cleans a corpus of documents and turns it into tokens, in stages that each write a table.

``python corpus_pipeline.py SOURCE_DIR OUTPUT`` reads documents.parquet and labels.parquet from SOURCE_DIR and
writes the tokens. Each stage takes (spark, docs, source_dir) and returns what goes on to the next.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.llm import exact_copies, mixing, near_copies, quality, tokens
from wagegrid.llm.scratch import Scratch


def keep_good_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that the quality classifier, trained on all labels, rejects. Documents without text are
    judged by their structure like others."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    metadata = [name for name in quality.METADATA if name in docs.columns]
    machine = quality.train_quality(spark.read.parquet(f"{source_dir}/documents.parquet"), labels, metadata)
    return quality.keep_good(docs, machine, metadata)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of those whose texts are equal but for white space, the longest. Of rows that agree
    in doc_id and text one is kept; rows with the same doc_id and other texts stand for themselves."""
    kept = (exact_copies.exact_copies(docs).where("kept")
            .select(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_text")))
    digest = F.sha2(exact_copies.without_white_space(F.col("text")), 256)
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"), digest.alias("own_text"))
    found = rows.join(kept, F.col("own_id").eqNullSafe(F.col("kept_id")) & (F.col("own_text") == F.col("kept_text")))
    return found.dropDuplicates(["own_id", "own_text"]).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group that agrees in four fifths of its runs of five words. Rows without
    doc_id are in no group and stay."""
    dropped = (near_copies.near_copies(docs).where(~F.col("kept")).select(F.col("doc_id").alias("dropped_id")).distinct())
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeats or drops documents so that the sources' words meet their target weights. Rows with the
    same doc_id get the copies of the one taken most often."""
    copies = (mixing.mix_sources(docs).where("copies > 0").groupBy(F.col("doc_id").alias("mixed_id"))
              .agg(F.max("copies").alias("mixed_copies")))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"))
    return (rows.join(copies, F.col("own_id").eqNullSafe(F.col("mixed_id")))
            .select("row", F.explode(F.sequence(F.lit(1), F.col("mixed_copies")))).select("row.*"))


def encode_to_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """(doc_id, ids, decoded): the token ids of each document, and the text they stand for."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return tokens.encode_and_decode(docs, tokens.read_tokenizer(path))


STAGES = [
    ("quality", keep_good_texts),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix_to_weights),
    ("tokens", encode_to_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``source_dir``."""
    scratch = Scratch(spark)
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, source_dir))
    return docs


if __name__ == "__main__":
    from wagegrid.session import build_session

    run(build_session(app_name="corpus"), sys.argv[1]).write.parquet(sys.argv[2])
