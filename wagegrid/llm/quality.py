"""Text quality from a factorization machine over words, structure and metadata.

Statistics of a text's structure and numeric metadata are cut into steps, and each step is a
term like a word is. The machine so learns single weights and what goes together, such as many
capitals in a long text, with one kind of input.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.llm.factorization import (
    Machine,
    fit,
    hashed,
    held_out,
    labelled_sample,
    packed,
    presence,
    probability,
    unpacked,
)
from wagegrid.llm.words import PART, mix, releasing, slices, text_bytes, words_of

SAMPLE = 12_000  # labelled documents that the machine learns from
METADATA = ("n_chars",)
ROWS = 2048  # documents scored at a time; each takes a row of all terms that the machine knows

_KINDS = [np.array([test(b) for b in range(256)]) for test in (
    lambda b: 65 <= b <= 90,  # capitals
    lambda b: 48 <= b <= 57,  # digits
    lambda b: b in b".,;:'\"?-()",  # punctuation of prose
    lambda b: b < 128 and not chr(b).isalnum() and b not in b" \t\n\v\f\r.,;:'\"?-()",  # other signs
    lambda b: b == 10)]  # line ends


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[first[1:]] - sums[first[:-1]]


def structure(part: pa.Array) -> np.ndarray:
    """Steps of each text's statistics: one row per text, one column per statistic."""
    buffer, bounds = text_bytes(part)
    words = words_of(part)
    size, count = np.maximum(np.diff(bounds), 1), np.maximum(np.diff(words.first), 1)
    inside = buffer[bounds[0]:bounds[-1]]
    shares = [_per_text(kind[inside], bounds - bounds[0]) / size for kind in _KINDS]
    first = words.first - words.first[0]
    again = np.zeros(len(words.code), bool)
    again[1:] = words.code[1:] == words.code[:-1]
    again[first[:-1][np.diff(first) > 0]] = False
    distinct = np.array([len(np.unique(words.code[a:b])) for a, b in zip(first[:-1], first[1:])])
    shares += [_per_text(again, first) / count, distinct / count]
    steps = [np.ceil(np.sqrt(s) * 12) for s in shares]  # finer where shares are small
    steps += [np.round(2 * np.log2(size / count)), np.round(np.log2(count))]
    return np.stack(steps, 1).astype(np.int64)


def _step_terms(steps: np.ndarray) -> np.ndarray:
    kinds = np.arange(1, steps.shape[1] + 1, dtype=np.uint64) << np.uint64(32)
    return hashed(mix(steps.astype(np.uint64) + kinds))


def _terms(batch: pa.RecordBatch, metadata: Sequence[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Position, terms and bounds of each part of a batch."""
    for at, part in slices(batch.column("text"), PART, ROWS):
        steps = [structure(part)]
        for name in metadata:
            values = pc.fill_null(batch.column(name).slice(at, len(part)).cast(pa.float64()), 0).to_numpy(zero_copy_only=False)
            steps.append(np.round(np.log2(1 + np.maximum(np.nan_to_num(values), 0))).astype(np.int64)[:, None])
        extra = _step_terms(np.concatenate(steps, 1))
        words = words_of(pc.utf8_lower(part), terms=True)
        first = words.first - words.first[0]
        every = np.insert(hashed(words.code), np.repeat(first[1:], extra.shape[1]), extra.ravel())
        yield at, every, first + np.arange(len(first)) * extra.shape[1]


def _sample_terms(batches: Iterator[pa.RecordBatch], metadata: Sequence[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, terms, first in _terms(batch, metadata):
            found = [np.unique(terms[a:b]) for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("label").slice(at, len(found)).cast(pa.int32()), packed(found)],
                                             ["label", "terms"])


def train_quality(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = METADATA, sample: int = SAMPLE) -> Machine:
    """Learns ``labels.quality`` from up to ``sample`` labelled documents. ``metadata`` names numeric columns."""
    rows = labelled_sample(docs.select("doc_id", "text", *metadata), labels, "quality", sample)
    table = rows.mapInArrow(lambda batches: releasing(_sample_terms(batches, metadata)), "label int, terms binary").toArrow()
    return fit(unpacked(table.column("terms")), table.column("label").to_numpy())


def _scored(batches: Iterator[pa.RecordBatch], machine: Machine,
            metadata: Sequence[str]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The batches in small parts, each with the scores of its rows."""
    index = machine.index()
    for batch in batches:
        for at, terms, first in _terms(batch, metadata):
            scores = probability(machine.logits(presence(terms, first, index, len(machine.terms))))
            yield batch.slice(at, len(scores)), scores


def score_quality(docs: DataFrame, machine: Machine, metadata: Sequence[str] = METADATA) -> DataFrame:
    """(doc_id, score) of each row of ``docs``: from 0 to 1, higher for texts that are likelier good. Null and
    empty texts are scored by their structure and metadata; missing metadata counts as 0."""
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, score in _scored(batches, machine, metadata):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", *metadata).mapInArrow(
        lambda batches: releasing(scores(batches)), f"doc_id {kind}, score double")


def keep_good(docs: DataFrame, machine: Machine, metadata: Sequence[str] = METADATA) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose score is 0.5 or more."""
    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, score in _scored(batches, machine, metadata):
            yield part.filter(pa.array(score >= 0.5))

    return docs.mapInArrow(lambda batches: releasing(good(batches)), docs.schema)


def run_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    apart = held_out(F.col("doc_id"), 3, 1)
    machine = train_quality(docs, labels.where(~apart))
    return score_quality(docs, machine).select(
        "doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
