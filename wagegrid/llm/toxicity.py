"""Toxicity scores from a factorization machine over the words of a text.

Beside the weight of each word, pairs of words count: an insult next to the mention of a group
says more than both apart, which a sum of single weights would miss.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.llm.factorization import (
    Machine,
    distinct_terms,
    fit,
    hashed,
    held_out,
    labelled_sample,
    packed,
    presence,
    probability,
    unpacked,
)
from wagegrid.llm.words import slices, words_of

SAMPLE = 12_000  # labelled documents that the machine learns from


def _terms(part: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = words_of(pc.utf8_lower(part), terms=True)
    return hashed(words.code), words.first


def _sample_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, part in slices(batch.column("text")):
            yield pa.RecordBatch.from_arrays([batch.column("label").slice(at, len(part)).cast(pa.int32()),
                                              packed(distinct_terms(*_terms(part)))], ["label", "terms"])


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Machine:
    """Learns ``labels.toxic`` from the texts of up to ``sample`` labelled documents."""
    rows = labelled_sample(docs.select("doc_id", "text"), labels, "toxic", sample).select("doc_id", "text", "label")
    table = rows.mapInArrow(_sample_terms, "label int, terms binary").toArrow()
    return fit(unpacked(table.column("terms")), table.column("label").to_numpy())


def _scores(batches: Iterator[pa.RecordBatch], machine: Machine) -> Iterator[pa.RecordBatch]:
    index = machine.index()
    for batch in batches:
        for at, part in slices(batch.column("text")):
            has = presence(*_terms(part), index, len(machine.terms))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(part)),
                                              pa.array(probability(machine.logits(has)))], ["doc_id", "score"])


def score_toxicity(docs: DataFrame, machine: Machine) -> DataFrame:
    """(doc_id, score) of each row of ``docs``: from 0 to 1, higher for texts that are likelier toxic. A null
    or empty text gets the score of a text without known words. Only doc_id and text are read."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _scores(batches, machine), f"doc_id {kind}, score double")


def run_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    apart = held_out(F.col("doc_id"), 5, 0)
    machine = train_toxicity(docs, labels.where(~apart))
    return score_toxicity(docs, machine).select(
        "doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
